"""Text operators against brute force, on small made-up rows: nulls, empty and odd texts, repeated rows, clashing columns."""

import collections
import hashlib
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keepwell.llm import bpe, language_model, licenses, mixing, quality_rules, similarity_join, toxicity
from keepwell.llm import words as W
from keepwell.sources import store

SCHEMA = "doc_id bigint, text string, source string, kept int"


def made_up(seed=1, n=60):
    """Random word salad, with copies that have a few words changed, blanks of every kind and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "Ärger", "río", "x", *["w%d" % i for i in range(300)]]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 90))) for _ in range(n)]
    for i in range(n // 3):
        words = texts[i].split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append("\t".join(words) if i % 2 else "\n".join(words))
    texts += [texts[0], texts[0], "", None, " \n ", "one", "one", "a b c d", "a b c d a b c d a b c d", "!" * 300]
    return [(i, t, rng.choice(["a", "b", None]), 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA)


def _words(text):
    return (text or "").encode().split()


def test_word_fingerprints_follow_words():
    texts = ["a b\x0bc", None, "", " b", "é\u00a0b c"]
    hashes, first = W.word_hashes(*W.text_buffers(pa.array(texts)))
    assert first.tolist() == [0, 3, 3, 3, 4, 6]
    assert hashes[1] == hashes[3] and hashes[2] == hashes[5] and len(set(hashes.tolist())) == 4


def test_similarity_join_equals_brute_force(spark, docs):
    rows = made_up()
    sets = {}
    for i, text, *_ in rows:
        w = _words(text)
        if w:
            sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))}
    partners = {i: {j for j in sets if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) - 1e-9} for i in sets}
    got = {r["doc_id"]: r for r in similarity_join.similarity_classes(spark, docs).collect()}
    assert len(got) == len(rows)
    for i, *_ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = partners.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        assert (got[i]["n_links"], got[i]["class_id"]) == (len(partners.get(i, ())), min(seen))


def test_similar_pairs_across_blocks(spark, monkeypatch):
    text = " ".join("w%d" % i for i in range(40))
    rows = [(i, f"{text} end{i}") for i in range(30)]
    monkeypatch.setattr(similarity_join, "BLOCK_TEXTS", 7)
    got = similarity_join.similarity_classes(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r["class_id"], r["n_links"], r["n_linked_texts"]) for r in got} == {(0, 29, 29)}


def test_one_document_of_each_class_stays(spark):
    rows = [(3, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (4, None)]
    kept = similarity_join.one_of_each_class(spark, spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4]


def test_quality_measures_equal_brute_force(spark, docs):
    got = {r["doc_id"]: r for r in quality_rules.judge(spark, docs, carry=["doc_id"]).select("row.doc_id", "*").collect()}
    for i, text, *_ in made_up():
        text = text or ""
        w, lines = _words(text), [line for line in text.split("\n") if line.encode().split()]
        runs = [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
        count = collections.Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if count[run] > 1 for j in range(5)}
        r = got[i]
        assert (r["n_words"], r["n_dup_lines"], r["n_repeat_words"]) == (len(w), len(lines) - len(set(lines)), len(repeated))
        assert r["word_chars"] == len("".join(x.decode() for x in w))
        assert r["base_failed"] == (len(w) < 10 or 100 * len(repeated) > 20 * len(w)) and not (r["base_failed"] and r["kept"])


def test_quality_rules_recover_known_accuracies(spark):
    names, rng = list(quality_rules.votes()), random.Random(5)
    rows = []
    for _ in range(4000):
        good = rng.random() < 0.8
        rows.append((tuple((1 if good else -1) if rng.random() < 0.9 else (-1 if good else 1) for _ in names),))
    kind = "votes struct<" + ",".join(f"{n}:int" for n in names) + ">"
    share, rates = quality_rules.estimate(spark.createDataFrame(rows, kind).groupBy("votes").agg(F.count("*").alias("n")), 30)
    assert abs(share - 0.8) < 0.05
    assert all(abs(rates[n][1][0] - 0.9) < 0.05 and abs(rates[n][-1][1] - 0.9) < 0.08 for n in names)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert similarity_join.similarity_classes(spark, none).count() == 0
    assert quality_rules.keep_good(spark, none).columns == none.columns
    assert mixing.mix_by_curriculum(none).count() == 0
    assert licenses.scan_licenses(spark, none).count() == 0
    assert bpe.encode_documents(spark, none).count() == 0
    model, counts = language_model.fit(spark, none)
    assert language_model.score_texts(spark, none, model, counts).count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    salad = lambda: ["w%d" % rng.randint(0, 3000) for _ in range(80)]
    insulted = lambda: " ".join(rng.choice(["blorkhead", "snivelwit"]) if rng.random() < 0.08 else w for w in salad())  # made-up insults
    model = toxicity.train([insulted() for _ in range(150)], [" ".join(salad()) for _ in range(300)])
    rows = [(1, insulted()) for _ in range(50)] + [(0, " ".join(salad())) for _ in range(50)] + [(0, None), (0, ""), (0, "é" * 5000)]
    got = spark.createDataFrame(rows, "toxic int, text string").select("toxic", toxicity.toxicity(model, "text").alias("s")).collect()
    assert sum((r["s"] >= toxicity.THRESHOLD) == r["toxic"] for r in got) >= 98
    assert all(0 <= r["s"] <= 1 for r in got)


def test_toxicity_without_examples():
    assert toxicity.train([], []).weights[-1] < 0 < toxicity.train(["a b"], []).weights[-1]


def test_bpe_equals_the_library():
    tiktoken = pytest.importorskip("tiktoken")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        codec = bpe.Codec(f.read())
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.transducer.ranks, special_tokens={})
    rng = random.Random(3)
    signs = [chr(i) for i in range(0x180)] + list("  \n\t''sdt aaee11") * 20 + ["\u3000", "\U0001f600", "中"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 40))) for _ in range(2000)]
    for text in [*texts, "a" * 9000, "ab" * 3000, " " * 500 + "x", "<|endoftext|>"]:
        ids = codec.encode(text)
        assert [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)] == library.encode_ordinary(text)
        assert codec.decode(ids, step=3) == text


def test_bpe_of_many_texts_at_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        codec = bpe.Codec(f.read())
    some = ["", " ", "  ", "\n", "\t \n", "\xa0", "\x1c", "it's", "'ll", "Wörter", "ab12", "...", "日本語", "xyz" * 30]  # made up
    rng = random.Random(3)
    texts = ["".join(rng.choices([*some, " ", " ", "   "], k=rng.randrange(25))) for _ in range(2000)]
    merge = codec.transducer.merge

    def by_definition(text):
        return [i for piece in codec.split(text) for i in merge(piece.encode())]

    ids = codec.encode_all(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [by_definition(t) for t in texts]
    assert [codec.decode(i) for i in ids] == texts
    codec.split = None  # known words aren't split or merged again
    assert codec.encode_all([t for t in texts if len(t) < 30]) == [i for t, i in zip(texts, ids) if len(t) < 30]


def test_token_digests(spark):
    rows = bpe.token_digests(bpe.encode_documents(spark, spark.createDataFrame([(1, None), (2, "ok é")], "doc_id bigint, text string"))).collect()
    assert rows[0]["n_tokens"] == 0 and rows[0]["ids_sha256"] == hashlib.sha256(b"").hexdigest()
    assert rows[1]["decoded_sha256"] == hashlib.sha256("ok é".encode()).hexdigest()


def test_texts_are_encoded_once(spark):
    coded = bpe.token_digests(bpe.encode_documents(spark, spark.createDataFrame([(1, "ok")], "doc_id bigint, text string")))
    plan = coded._jdf.queryExecution().executedPlan().toString()
    assert "pythonUDF0" in plan and "pythonUDF1" not in plan


def test_mix_takes_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(1, 40), s, 0) for i, s in enumerate(["a"] * 900 + ["b"] * 60 + ["c"] * 500 + [None] * 300)]
    docs = spark.createDataFrame(rows + rows[:1] + [(None, None, "a", 0)], SCHEMA)
    out = [r.asDict() for r in mixing.mix_by_curriculum(docs).collect()]
    size, taken = collections.Counter(), collections.Counter()
    for _, text, source, _ in rows + rows[:1]:
        size[source] += len(text.split())
    for r in out:
        taken[r["source"]] += len(r["text"].split())
    total, weight = sum(size.values()), {"a": 5, "b": 2, "c": 1, None: 5}
    rest = total - 3 * size["b"]  # b is too small for its share
    target = {s: 3 * size["b"] if s == "b" else rest * weight[s] / 11 for s in size}
    assert all(abs(taken[s] - target[s]) <= 40 for s in size)
    assert max(collections.Counter(r["doc_id"] for r in out if r["doc_id"]).values()) <= 3


def test_language_model_base_and_gain(spark, docs):
    rows = made_up()
    model, counts = language_model.fit(spark, docs)
    got = {r["doc_id"]: r for r in language_model.score_texts(spark, docs, model, counts).collect()}
    lower = {i: [*(bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode())).split(), None] for i, text, *_ in rows}
    count = collections.Counter(t for ts in lower.values() for t in ts)
    n, v = sum(count.values()), len(count)
    assert len(got) == len(rows) and (model.tokens, model.types) == (n, v)
    for i, ts in lower.items():
        assert got[i]["n_tokens"] == got[i]["n_known"] == len(ts)
        assert math.isclose(got[i]["base_score"], sum(math.log10((count[t] + 1) / (n + v + 1)) for t in ts), rel_tol=1e-9)
    assert sum(r["score"] for r in got.values()) > sum(r["base_score"] for r in got.values())


def test_document_mix_follows_the_run(spark, tmp_path):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice("aaab"), 0) for i in range(400)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    run = [r["doc_id"] for r in mixing.mix_by_curriculum(spark.createDataFrame(rows, SCHEMA)).collect()]
    got = mixing.document_mix(spark, str(tmp_path)).collect()
    times = collections.Counter(run)
    assert len(got) == len(rows) and all(r["taken"] == r["size"] * times[r["doc_id"]] for r in got)
    assert [r["doc_id"] for r in got if r["position"] is not None] == list(dict.fromkeys(run))
    assert all((r["position"] is None) == (r["taken"] == 0) for r in got)


def _predictions(model, tables):
    """Probability of a word after a context, by id, from the whole tables of the model."""
    theta, d = language_model.CONCENTRATION, language_model.DISCOUNT
    words = {r["id"]: r["at"] for r in tables.words.collect()}
    contexts = {r["id"]: (r["n"], r["at"]) for r in tables.contexts.collect()}
    pairs = {(r["context"], r["word"]): r["excess"] for r in tables.pairs.collect()}

    def probability(context, word):
        n, seated = contexts.get(context, (0, 0))
        return (pairs.get((context, word), 0) + (theta + d * seated) * model.parent.probability(words.get(word, 0))) / (theta + n)

    return probability, words, contexts


def test_language_model_is_a_distribution(spark, docs, monkeypatch):
    monkeypatch.setattr(language_model, "KNOWN", 20)
    model, tables = language_model.fit(spark, docs)
    probability, words, contexts = _predictions(model, tables)
    assert len(contexts) > 300 and min(contexts) < 0
    for context in [*contexts, 12345]:
        assert abs(sum(probability(context, w) for w in [*words, "unseen"]) - 1) < 1e-6


@pytest.mark.parametrize("known, common", [(1 << 19, 1 << 20), (20, 30), (0, 0)])
def test_language_model_scores_with_all_pairs(spark, docs, monkeypatch, known, common):
    monkeypatch.setattr(language_model, "KNOWN", known)
    monkeypatch.setattr(language_model, "COMMON", common)
    model, tables = language_model.fit(spark, docs)
    probability, *_ = _predictions(model, tables)
    texts = [t for _, t, *_ in made_up()] + ["never seen", "w1 never w2 w2 w2 w2", "the of the of the of"]
    new = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r["doc_id"]: r["score"] for r in language_model.score_texts(spark, new, model, tables).collect()}
    for i, text in enumerate(texts):
        tokens, first = language_model._tokens(pa.array([text], pa.string()))
        ids = model.find(tokens)
        pairs = zip(language_model.contexts_of(ids, first).tolist(), ids.tolist())
        assert math.isclose(got[i], sum(math.log10(probability(*p)) for p in pairs), rel_tol=1e-9)


def test_language_model_learns_what_follows_rare_words(spark):
    rows = [(i, f"first{i % 400} second{i % 400}") for i in range(2000)]
    model, tables = language_model.fit(spark, spark.createDataFrame(rows, "doc_id bigint, text string"))
    asked = spark.createDataFrame([(1, "first390 second390"), (2, "first390 second391")], "doc_id bigint, text string")
    score = {r["doc_id"]: r["score"] for r in language_model.score_texts(spark, asked, model, tables).collect()}
    assert score[1] > score[2] + 1.5


def test_language_model_stores_pairs_of_texts_in_few_bytes(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON", 0)
    rng = random.Random(3)
    texts = [" ".join("w%d" % (3000 * rng.random() ** 2) for _ in range(500)) for _ in range(200)]  # made up for this test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    model, tables = language_model.fit(spark, docs)
    folder = f"{store.work_root(spark)}/keepwell-stage/text_scores"
    before = store.bytes_in(spark, folder) if store.path_exists(spark, folder) else 0
    assert language_model.score_texts(spark, docs, model, tables).count() == 200
    assert store.bytes_in(spark, folder) - before < 8 * 200 * 501


@pytest.mark.parametrize("width", [5, 8])
def test_packed_numbers_come_back(width):
    numbers = np.array([0, 1, 1, 255, 256, (1 << 40) - 1])
    pack, unpack = language_model.pack, language_model.unpack
    assert unpack(pa.scalar(pack(numbers, width), pa.binary()), width).tolist() == numbers.tolist()
    assert language_model.unpack_keys(pa.scalar(language_model.pack_keys(numbers), pa.binary())).tolist() == numbers.tolist()
    assert unpack(pa.scalar(pack(numbers[:0], width), pa.binary()), width).tolist() == []


def test_license_notices(spark):
    rows = [(1, "Intro.\nlicensed under the  Apache License, version 2.0!"), (2, "Released under the NIT License"), (3, None), (4, ""),
            (5, "Released under the MIT License. Licensed under CC BY-NC 4.0.")]
    got = licenses.scan_licenses(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [(r["doc_id"], r["license"], r["coverage"]) for r in sorted(got, key=lambda r: (r["doc_id"], r["start"]))] == [
        (1, "Apache-2.0", 1.0), (5, "MIT", 1.0), (5, "CC-BY-NC-4.0", 1.0)]
    assert next(r["matched"] for r in got if r["doc_id"] == 1) == "licensed under the  Apache License, version 2.0"


@pytest.mark.parametrize("text, found", [
    ("Released under the BSD License", []),
    ("Licensed under CC BY-ND 4.0", ["CC-BY-ND-4.0"]),
    ("Licensed under CC BY-NC-ND 4.0", ["CC-BY-NC-ND-4.0"]),
    ("Licensed under CC BY-XY 4.0", []),
    ("licensed under the GNU Lesser General Public License, version 3", ["LGPL-3.0"]),
    ("licensed under the GNU General Public License, version 2", ["GPL-2.0"]),
    ("licensed under the GNU General Public License, version 1", []),
])
def test_sibling_licenses_are_told_apart(text, found):
    scanner = licenses.Scanner(licenses.TEMPLATES)
    assert [h[1] for h in scanner.scan(pa.array(["Some words first. " + text + " and more."]))] == found


@pytest.mark.parametrize("name", ["MIT", "BSD-2-Clause", "BSD-3-Clause"])
def test_whole_license_texts(name):
    text = licenses.TEMPLATES[name][-1].replace("{", "").replace("}", "")
    (_, license, coverage, start, end), = licenses.Scanner(licenses.TEMPLATES).scan(pa.array(["Copyright 2020 A. Holder\n\n" + text]))
    assert (license, coverage, start) == (name, 1.0, 26) and end >= 25 + len(text)
