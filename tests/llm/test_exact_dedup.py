"""The digest index against brute force, over several deliveries and odd rows."""

import hashlib
import random

from keepwell.llm import exact_dedup

SCHEMA = "doc_id bigint, text string, digest int, place string"  # the last two clash with names used inside


def _sha(text):
    return hashlib.sha256((text or "").encode()).digest()


def test_largest_id_stays_over_all_deliveries(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b\n", "é", "", None, " a", "x" * 100000, f"own {i}"]), 1, "p") for i in range(80)]
    rng.shuffle(rows)
    folder, best = str(tmp_path / "index"), {}
    for part in (rows[:30], rows[30:60], rows[60:]):
        for i, text, *_ in part:
            best[_sha(text)] = max(best.get(_sha(text), -1), i)
        kept = exact_dedup.drop_copies(spark, spark.createDataFrame(part, SCHEMA), folder).collect()
        assert sorted(tuple(r) for r in kept) == sorted(r for r in part if best[_sha(r[1])] == r[0])
    index = exact_dedup.DigestIndex(spark, folder)
    stored = [(bytes(r.digest), r.id) for r in index.entries().collect()]
    assert {d: max(i for e, i in stored if e == d) for d, _ in stored} == best
    again = exact_dedup.drop_copies(spark, spark.createDataFrame(rows, SCHEMA), folder)
    assert again.count() == len(best) and index.entries().count() == len(stored)  # a repeated delivery adds nothing


def test_repeated_rows_null_ids_and_empty_tables(spark, tmp_path):
    rows = [(5, "a", 1, "p"), (5, "a", 1, "p"), (None, "a", 1, "p"), (None, "n", 1, "p"), (None, "n", 1, "p")]
    kept = exact_dedup.drop_copies(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path / "odd"))
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == [(5, "a"), (None, "n")]
    assert exact_dedup.drop_copies(spark, spark.createDataFrame([], SCHEMA), str(tmp_path / "none")).count() == 0


def test_common_text_is_joined_apart(spark, tmp_path):
    docs = spark.range(5000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'common', concat('t', id)) AS text")
    marked = exact_dedup.store.stage(spark, exact_dedup.mark(docs), "digests")
    index = exact_dedup.DigestIndex(spark, str(tmp_path / "hot"), buckets=3)
    index.add(marked)
    rows = exact_dedup.verdicts(index, marked).collect()
    assert len(rows) == 5000 and sum(r.kept for r in rows) == 5000 - 1667 + 1
    assert {(r.keep_id, r.group_size) for r in rows if r.id % 3 == 0} == {(4998, 1667)}
    assert exact_dedup.DigestIndex(spark, str(tmp_path / "hot")).buckets == 3
