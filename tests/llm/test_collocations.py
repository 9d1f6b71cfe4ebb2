"""Collocations against counting every phrase, on made-up texts with copies and odd rows."""

import collections
import random
import re

import pytest

from keepwell.llm import collocations as co

SCHEMA = "text string, lang string, chunk int, key string"  # the last two clash with names used inside


def made_up():
    rng = random.Random(5)
    vocabulary = ["the", "The", "of", "Ärger", "río", "new york", "new\tyork city", "a.b", "x", *["w%d" % i for i in range(40)]]
    texts = []
    for _ in range(150):
        marks = rng.choices([" ", "  ", "\t", ". ", "\n", ", "], [20, 1, 1, 2, 1, 1], k=rng.randint(0, 120))
        texts.append("".join(rng.choice(vocabulary) + m for m in marks))
    texts += texts[:20] + ["q r " * 3000, "", None, " .. ", "one"]
    return [(t, rng.choice(["en", "en", "de", "und", None]), 1, "k") for t in texts]


def by_counting(rows, top):
    counts, totals = collections.Counter(), collections.Counter()
    for text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = tuple(w for w in re.split("[ \t]+", piece) if w)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = collections.defaultdict(list)
    for (lang, p), a in counts.items():
        longer = [b for (l2, q), b in counts.items() if l2 == lang and len(q) > len(p) and b >= 10 and p in (q[:len(p)], q[1:len(p) + 1])]
        if len(p) > 1 and a >= 10 and not any(100 * b >= 50 * a for b in longer):
            cuts = [(10 ** 6 * a * a // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            out[lang].append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return {(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
            for lang, found in out.items() for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])}


@pytest.mark.parametrize("held", [1 << 21, 50])
def test_equals_counting_every_phrase(spark, monkeypatch, held):
    monkeypatch.setattr(co, "_HELD", held)
    rows = made_up()
    got = co.collocations(spark, spark.createDataFrame(rows, SCHEMA), top=60).collect()
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == by_counting(rows, 60)


def test_copies_share_their_chunks(spark):
    rng = random.Random(2)
    text = " ".join(rng.choice("abcdefghijklmnop") for _ in range(2000))
    docs = spark.createDataFrame([(f"{i} {text} {i}",) for i in range(50)], "text string").selectExpr("text", "'en' AS lang")
    chunks = co.parse(spark, docs).collect()
    alone = co.parse(spark, docs.limit(1)).count()
    assert len(chunks) < 5 * alone and sum(c.words * c.n for c in chunks) == 50 * 2002


def test_empty_table(spark):
    assert co.collocations(spark, spark.createDataFrame([], SCHEMA)).collect() == []
