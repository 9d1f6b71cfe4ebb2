"""Similarity join of texts on the Jaccard similarity of their word shingles.

1. Texts with the same words in the same order collapse to one representative.
2. Every representative gets a MinHash signature that is cut into equally long
   bands, one key each.  The length is the same for all texts: the longest at which
   the expected recall at the similarity asked for reaches the target.
3. Texts that share a key form candidate groups.  Inside a group the shingle
   sets of all members are compared exactly, in pairs of bounded blocks.

No pair leaves a task: a task returns, per text, its number of partners and the
smallest text that it is connected to inside the block pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.llm import words as W
from keepwell.operators.components import connected_components
from keepwell.sources.store import stage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 32
RECALL = 0.999
BLOCK_TEXTS = 1500
BLOCK_BYTES = 24 << 20


def prefix_length(similarity: float, trees: int, recall: float, longest: int = 16) -> int:
    """Longest prefix at which texts of this similarity meet in one tree at least with the recall asked for."""
    for length in range(longest, 1, -1):
        if 1 - (1 - similarity ** length) ** trees >= recall:
            return length
    return 1


def _signature(text: pa.Array, length: int, trees: int, shingle: int) -> pa.StructArray:
    """Identity of the word sequence (two 64-bit values) and one prefix key per tree; null for texts without words."""
    rng = np.random.default_rng(20240229)
    odd = rng.integers(0, 1 << 31, (trees, length), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    add = rng.integers(0, 1 << 32, (trees, length), dtype=np.uint32)
    ids, keys, empty = [], [], []
    for part in W.chunks(pa.record_batch([text], names=["text"])):
        runs, start = W.shingle_hashes(*W.word_hashes(*W.text_buffers(part.column(0))), shingle)
        full = np.diff(start) > 0
        at = start[:-1][full]
        empty.append(~full)
        key = np.zeros((trees, len(full)), np.uint64)
        same = np.zeros((2, len(full)), np.uint64)
        if len(at):
            place = (np.arange(len(runs)) - np.repeat(at, np.diff(start)[full])).astype(np.uint64)
            for k in range(2):
                value = W.mix(runs + place * np.uint64(0xD6E8FEB86659FD93 + 2 * k) + np.uint64(k))
                same[k, full] = np.add.reduceat(value, at)
            short = (runs >> np.uint64(32)).astype(np.uint32)
            for t in range(trees):
                total = np.full(len(at), t + 1, np.uint64)
                for level in range(length):
                    least = np.minimum.reduceat(short * odd[t, level] + add[t, level], at)
                    total = W.mix(total * np.uint64(0x9E3779B97F4A7C15) + least)
                key[t, full] = total
        ids.append(same)
        keys.append(key.T)
    if not ids:
        ids, keys, empty = [np.zeros((2, 0), np.uint64)], [np.zeros((0, trees), np.uint64)], [np.zeros(0, bool)]
    same = np.concatenate(ids, axis=1).view(np.int64)
    flat = np.ascontiguousarray(np.concatenate(keys)).view(np.int64).ravel()
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(text) + 1, dtype=np.int32) * trees), pa.array(flat))
    return pa.StructArray.from_arrays([pa.array(same[0]), pa.array(same[1]), lists], names=["k1", "k2", "keys"],
                                      mask=pa.array(np.concatenate(empty)))


def similar_pairs(runs: np.ndarray, start: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of texts (first index below the second) whose shingle sets are as similar as asked, exactly.

    ``runs`` holds the shingles of all texts, ``start`` where each text's begin.
    """
    m = len(start) - 1
    text = np.repeat(np.arange(m), np.diff(start))
    order = np.lexsort((text, runs))
    runs, text = runs[order], text[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    runs, text = runs[new], text[new]
    size = np.bincount(text, minlength=m)
    first = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]])) if len(runs) else np.zeros(0, np.int64)
    count = np.diff(np.concatenate([first, [len(runs)]]))
    common = np.zeros((m, m), np.float32)
    few = 16
    # shingles of a few texts: count their pairs one by one
    rare = np.repeat(count <= few, count)
    r, t = runs[rare], text[rare]
    for step in range(1, few):
        hit = np.flatnonzero(r[step:] == r[:-step]) if len(r) > step else np.zeros(0, np.int64)
        if not len(hit):
            break
        np.add.at(common, (t[hit], t[hit + step]), np.float32(1))
    # shingles of many texts: products of incidence matrices
    wide = np.flatnonzero(count > few)
    for k in range(0, len(wide), 2048):
        some = wide[k:k + 2048]
        column = np.repeat(np.arange(len(some)), count[some])
        entry = np.repeat(first[some] - np.concatenate([[0], np.cumsum(count[some])[:-1]]), count[some]) + np.arange(len(column))
        member = np.zeros((m, len(some)), np.float32)
        member[text[entry], column] = 1
        common += member @ member.T
    union = size[:, None] + size[None, :] - common
    return np.nonzero(np.triu((common >= similarity * union - 1e-6) & (common > 0), 1))


def _roots(m: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index connected to each of ``m`` indices by the pairs (a, b)."""
    root = np.arange(m)
    while True:
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _compare(key: tuple, table: pa.Table, similarity: float, shingle: int) -> pa.Table:
    """Partners of the texts of one block, or between two blocks, of a candidate group."""
    table = table.sort_by("rep")
    parts = [W.word_hashes(*W.text_buffers(c.column("text"))) for b in table.combine_chunks().to_batches() for c in W.chunks(b)]
    hashes = np.concatenate([h for h, _ in parts])
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f) for _, f in parts]))])
    a, b = similar_pairs(*W.shingle_hashes(hashes, first, shingle), similarity)
    block = table["block"].to_numpy()
    if key[1].as_py() != key[2].as_py():
        apart = block[a] != block[b]
        a, b = a[apart], b[apart]
    copies, m = table["copies"].to_numpy(), table.num_rows
    texts = np.bincount(a, minlength=m) + np.bincount(b, minlength=m)
    rows = (np.bincount(a, copies[b], m) + np.bincount(b, copies[a], m)).astype(np.int64)
    found = pa.array(np.flatnonzero(texts))
    return pa.table({"rep": table["rep"].take(found), "texts": pa.array(texts).take(found), "rows": pa.array(rows).take(found),
                     "root": table["rep"].take(pa.array(_roots(m, a, b)).take(found))})


def similarity_classes(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS, trees: int = TREES,
                       recall: float = RECALL) -> DataFrame:
    """Class and number of partners of every document.

    Two documents are partners when the Jaccard similarity of their sets of
    ``shingle_words`` consecutive words is ``similarity`` or more; a text with
    fewer words counts as one shingle.  Classes are the connected components.

    Returns one row per row of ``docs``: ``doc_id``, ``class_id`` (smallest id of
    the class), ``n_links`` (partners, copies included) and ``n_linked_texts``
    (partners with different texts).  Null texts and texts without words have no
    partner.  Rows with a null id take no part and have a null class.  Rows that
    repeat an id are one document with several texts.  Other columns are ignored.
    """
    length = prefix_length(similarity, trees, recall)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    @F.arrow_udf("struct<k1 bigint, k2 bigint, keys array<bigint>>")
    def signature(text: pa.Array) -> pa.Array:
        return _signature(text, length, trees, shingle_words)

    signed = stage(spark, rows.select("doc_id", F.octet_length("text").alias("bytes"), signature("text").alias("s"))
                   .select("doc_id", "bytes", "s.*"), "signatures")
    known = signed.filter("doc_id is not null and k1 is not null")
    reps = stage(spark, known.groupBy("k1", "k2").agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"),
                                                      F.max("bytes").alias("bytes"), F.min_by("keys", "doc_id").alias("keys")), "representatives")
    groups = _candidate_groups(spark, reps)
    found = stage(spark, _verified(groups, reps, rows, similarity, shingle_words), "partners")
    classes = connected_components(spark, found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("rep").agg(F.sum("texts").alias("texts"), F.sum("rows").alias("linked"))
    by_text = (reps.select("k1", "k2", "rep", "copies").join(links, "rep", "left")
               .join(classes.withColumnRenamed("node", "rep"), "rep", "left")
               .select("k1", "k2", F.coalesce("component", "rep").alias("class_id"),
                       (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("texts", F.lit(0)).alias("n_linked_texts")))
    return (signed.select("doc_id", "k1", "k2").join(by_text, ["k1", "k2"], "left")
            .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"),
                    F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
                    F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("n_linked_texts", F.lit(0))).cast("long")
                    .alias("n_linked_texts")))


def _candidate_groups(spark: SparkSession, reps: DataFrame) -> DataFrame:
    """(node, component): representatives that share a prefix, directly or through others."""
    keys = reps.select("rep", F.explode("keys").alias("key"))  # the tree's number is part of its keys
    met = keys.groupBy("key").agg(F.min("rep").alias("least"), F.max("rep").alias("most")).filter("least < most")
    return connected_components(spark, keys.join(met, "key").select(F.col("rep").alias("a"), F.col("least").alias("b")))


def _verified(groups: DataFrame, reps: DataFrame, rows: DataFrame, similarity: float, shingle: int) -> DataFrame:
    """Exact comparison inside candidate groups, which are dealt into blocks of bounded size.

    Blocks are planned on ids and sizes alone.  Texts join by their own id, and every
    pair of blocks is dealt out by itself, so a very large group spreads over all tasks.
    """
    members = (groups.select(F.col("node").alias("rep"), "component")
               .join(reps.groupBy("rep").agg(F.max("copies").alias("copies"), F.sum("bytes").alias("bytes")), "rep"))
    size = members.groupBy("component").agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS),
                                                       F.ceil(F.sum("bytes") / BLOCK_BYTES)).cast("int").alias("blocks"))
    texts = rows.withColumnRenamed("doc_id", "rep").filter("text is not null").dropDuplicates(["rep", "text"])
    dealt = (members.join(size, "component").withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
             .join(texts, "rep")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     "block", "rep", "copies", "text"))

    def compare(key, table):
        return _compare(key, table, similarity, shingle)

    # dealt out explicitly: rows that lie together by component would count as grouped already, and stay in one task
    return (dealt.repartition("component", "i", "j").groupBy("component", "i", "j")
            .applyInArrow(compare, "rep bigint, texts bigint, rows bigint, root bigint"))


def one_of_each_class(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without near copies: of each class the document with the smallest id stays, with all its columns.

    Rows with a null id stay.  Of rows that repeat an id one stays.
    """
    classes = similarity_classes(spark, docs, id_col, text_col, **options)
    first = classes.filter("doc_id = class_id").select(F.col("doc_id").alias(id_col)).distinct()
    kept = docs.join(first, id_col, "left_semi").dropDuplicates([id_col])
    return kept.unionByName(docs.filter(F.col(id_col).isNull())).select(docs.columns)


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy class and number of partners of every row of ``documents``."""
    return similarity_classes(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
