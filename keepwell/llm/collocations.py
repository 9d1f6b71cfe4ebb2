"""Find word combinations that occur together far more often than their parts, per language.

Texts are cut by prefix-free parsing: wherever the fingerprint of a pair of neighbouring words
falls into a fixed class, one chunk ends after the pair and the next one begins with it.
Cuts depend on the words around them alone, so copies and shared passages fall into the
same chunks, whatever stands before them.  The distinct chunks form a dictionary with their
frequencies, and only the dictionary is searched for phrases: one found in a chunk counts as
often as the chunk occurs.  Neighbouring chunks share two words; phrases that begin there
belong to the later chunk, so none is counted twice or lost.

Most phrases are rare.  They are sorted out by counts of shorter phrases before any text moves
(see ``frequent_phrases``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keepwell.llm import words as wd
from keepwell.sources.store import stage

LONGEST = 3
SHARED = LONGEST - 1  # words that neighbouring chunks have in common
CHUNK_WORDS = 32  # mean distance of two cuts
COUNTED = 2  # longest phrases that are counted by fingerprint first
FILTER_BITS = 1 << 27  # works best with eight or more for every frequent phrase
LEAST_COUNT = 10
COVERED_PCT = 50
TOP = 2000
RANK_PARTS = 64
BREAKS = b".,;:!?\n\x0b\x0c\r"
UNKNOWN = "und"

_STEP = np.uint64(0xD1342543DE82EF95)
_HELD = 1 << 21  # phrases that a task gathers before it adds them up
_BREAK = np.isin(np.arange(256), list(BREAKS))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FLAT = np.where(_BREAK, 32, _LOWER).astype(np.uint8)


class _Words:
    """Words of all texts of a column: their bytes, fingerprints, texts and the pieces they stand in."""

    def __init__(self, texts: pa.Array):
        self.data, self.at = wd.text_buffers(texts)
        flat = _FLAT[self.data]
        self.start, self.end, self.first = wd.word_spans(flat, self.at)
        self.hash = wd.span_hashes(flat, self.start, self.end)
        self.text = np.repeat(np.arange(len(self.at) - 1), np.diff(self.first))
        self.stop = self.first[1:][self.text]  # word after the last one of the same text
        self.piece = np.cumsum(_BREAK[self.data])[self.start] if len(self.start) else self.start

    def runs(self, seed: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For 1 to ``LONGEST`` words: their number, and first word and fingerprint of all such runs inside a text."""
        begin = np.arange(len(self.start))
        key = self.hash if seed is None else wd.mix(self.hash + seed[self.text])
        for n in range(1, LONGEST + 1):
            if n > 1:
                inside = begin + n - 1 < self.stop[begin]
                begin = begin[inside]
                key = wd.mix(key[inside] * _STEP + self.hash[begin + n - 1])
            yield n, begin, key


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut ``text`` into chunks: ``lang``, the lower-case ``chunk``, whether it is the ``last`` of its text, and its own ``words``."""
    for batch in batches:
        for part in wd.chunks(batch):
            w = _Words(part.column("text"))
            cut = np.zeros(len(w.start), bool)
            cut[w.first[:-1][np.diff(w.first) > 0]] = True
            begin, key = next((b, k) for n, b, k in w.runs() if n == SHARED)
            cut[begin[key % np.uint64(CHUNK_WORDS) == 0]] = True
            begin = np.flatnonzero(cut)
            if not len(begin):
                continue
            until = np.append(begin[1:], len(w.start))
            last = until == w.stop[begin]
            final = np.where(last, until, until + SHARED) - 1
            lower = _LOWER[w.data].tobytes()
            pieces = [lower[a:b] for a, b in zip(w.start[begin].tolist(), w.end[final].tolist())]
            yield pa.record_batch({"lang": part.column("lang").take(pa.array(w.text[begin])), "chunk": pa.array(pieces, pa.binary()).cast(pa.string()),
                                   "last": pa.array(last), "words": pa.array(until - begin)})


def parse(spark: SparkSession, docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Dictionary of the chunks of all texts: ``lang``, ``chunk``, ``last``, ``words`` and its frequency ``n``; a stored table."""
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    found = texts.mapInArrow(_chunks, "lang string, chunk string, last boolean, words long")
    each = found.groupBy("lang", "chunk", "last", "words").agg(F.count(F.lit(1)).alias("n"))
    return stage(spark, each, "chunks")


def _seed(lang: str) -> int:
    data = np.frombuffer(b" " + lang.encode(), np.uint8)
    return int(wd.span_hashes(data, np.array([0]), np.array([len(data)]))[0])


def _phrases(part: pa.RecordBatch) -> tuple[_Words, Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """Words of dictionary chunks, and for 1 to ``LONGEST`` words: their number, first words and fingerprints of all phrases,
    and which of them the chunk counts."""
    w = _Words(part.column("chunk"))
    langs = part.column("lang").dictionary_encode()
    seed = np.array([_seed(x) for x in langs.dictionary.to_pylist()], np.uint64)[np.asarray(langs.indices)]
    own = w.first[1:] - np.where(np.asarray(part.column("last")), 0, SHARED)  # the rest begins in the next chunk as well

    def found():
        for length, begin, key in w.runs(seed):
            ok = w.piece[begin] == w.piece[begin + length - 1]
            begin, key = begin[ok], key[ok]
            yield length, begin, key, begin < own[w.text[begin]]

    return w, found()


def _groups(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts ``key``, and where each different value begins in it."""
    order = np.argsort(key)
    key = key[order]
    return order, np.flatnonzero(np.append(True, key[1:] != key[:-1]))


def _short_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of phrases of up to ``COUNTED`` words with their counts, added up as far as they are in memory."""
    held = []
    for batch in batches:
        for part in wd.chunks(batch, "chunk"):
            n = np.asarray(part.column("n"))
            w, phrases = _phrases(part)
            held += [(key[own], n[w.text[begin[own]]]) for length, begin, key, own in phrases if length <= COUNTED]
            if sum(len(key) for key, _ in held) >= _HELD:
                yield _added_up(held)
                held = []
    if held:
        yield _added_up(held)


def _added_up(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    key, n = (np.concatenate(x) for x in zip(*held))
    order, first = _groups(key)
    return pa.record_batch({"key": pa.array(key[order[first]].view(np.int64)),
                            "n": pa.array(np.add.reduceat(n[order], first) if len(key) else n)})


def _frequent_bits(chunks: DataFrame, least: int) -> np.ndarray:
    """Bits of a filter of fixed size that every phrase of up to ``COUNTED`` words with ``least`` occurrences passes."""
    counts = (chunks.select("lang", "chunk", "last", "n").mapInArrow(_short_counts, "key long, n long")
              .repartition("key").groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))
    bit = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    found = counts.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 AS int))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[np.asarray(found["at"])] = np.asarray(found["bits"])
    return bits.view(np.uint64)


def _texts(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Phrases whose parts all pass the filter, with their counts inside each slice of the dictionary."""
    for batch in batches:
        for part in wd.chunks(batch, "chunk"):
            n, langs = np.asarray(part.column("n")), part.column("lang")
            w, phrases = _phrases(part)
            lower, start, end, passed = w.data.tobytes(), w.start, w.end, np.zeros(len(w.start) + 1, bool)
            for length, begin, key, own in phrases:
                if length <= COUNTED:
                    ok = (bits[(key & np.uint64(FILTER_BITS - 1)) >> np.uint64(6)] >> (key & np.uint64(63)) & np.uint64(1)).astype(bool)
                else:
                    ok = passed[begin] & passed[begin + 1]
                passed = np.zeros(len(w.start) + 1, bool)
                passed[begin[ok]] = True
                begin, key = begin[ok & own], key[ok & own]
                if not len(begin):
                    continue
                order, first = _groups(key)
                one = begin[order[first]]
                spans = [zip(start[one + k].tolist(), end[one + k].tolist()) for k in range(length)]
                text = [b" ".join([lower[a:b] for a, b in words]) for words in zip(*spans)]
                yield pa.record_batch({"lang": langs.take(pa.array(w.text[one])), "phrase": pa.array(text, pa.binary()).cast(pa.string()),
                                       "n": pa.array(np.add.reduceat(n[w.text[begin[order]]], first))})


def frequent_phrases(spark: SparkSession, chunks: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Phrases of 1 to ``LONGEST`` words that occur ``least`` times or more: ``lang``, ``phrase`` (an array of words) and ``a``; a stored table.

    A phrase is as rare as its rarest part at least.  So short phrases are counted by
    fingerprint first, and the frequent ones go into a filter that all tasks get.  Only phrases
    whose parts pass it are then counted by their text.  What passes by chance costs a row in the
    shuffle and is dropped by its exact count.
    """
    bits = spark.sparkContext.broadcast(_frequent_bits(chunks, least))
    found = chunks.select("lang", "chunk", "last", "n").mapInArrow(lambda b: _texts(b, bits.value), "lang string, phrase string, n long")
    counts = found.groupBy("lang", "phrase").agg(F.sum("n").alias("a")).filter(F.col("a") >= least)
    return stage(spark, counts.withColumn("phrase", F.split("phrase", " ")), "phrases")


def _parts(least: int, most: Column) -> Column:
    """All runs of ``least`` to ``most`` words inside ``phrase``."""
    lengths = F.filter(F.sequence(F.lit(1), F.size("phrase")), lambda n: (n >= least) & (n <= most))
    return F.flatten(F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(1), F.size("phrase") - n + 1), lambda i: F.slice("phrase", i, n))))


def collocations(spark: SparkSession, docs: DataFrame, lang_col: str = "lang", text_col: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language (null: ``und``) whose words belong together most.

    Texts are lower-cased (A-Z) and cut into pieces at ``BREAKS`` and into words at blanks and
    tabs.  A phrase of two to three words that occurs ``LEAST_COUNT`` times is cut in two where
    a^2 / (l r) is lowest, of its own count and those of both parts; this, in millionths, is its
    score.  Phrases that occur mostly inside one longer phrase are left out.  Null and empty texts
    have no words.  All rows of ``docs`` count, repeated ones too.
    """
    chunks = parse(spark, docs, lang_col, text_col)
    totals = chunks.groupBy("lang").agg(F.sum(F.col("words") * F.col("n")).alias("n"))
    known = frequent_phrases(spark, chunks)
    several = known.filter(F.size("phrase") > 1)
    longer = (several.filter(F.size("phrase") > 2).select("lang", "a", F.explode(F.array_distinct(_parts(2, F.size("phrase") - 1))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("inside")))
    left = several.join(longer, ["lang", "phrase"], "left").filter(F.col("inside").isNull() | (100 * F.col("inside") < COVERED_PCT * F.col("a")))
    cut = left.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k")).withColumns({
        "head": F.slice("phrase", 1, F.col("k")), "tail": F.slice("phrase", F.col("k") + 1, F.size("phrase"))})
    for part, count in (("head", "l"), ("tail", "r")):
        cut = cut.join(known.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)), ["lang", part])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    # a phrase is no more frequent than its parts, so the quotient fits 64 bits
    score = F.call_function("div", (exact["a"] * exact["a"]).cast("decimal(32,0)") * F.lit(1000000), exact["l"] * exact["r"])
    best = (cut.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", F.array_join("phrase", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score"))
    # ranked in parts first, so that the task that ranks a large language gets a fixed number of rows
    order = [F.desc("score"), F.desc("a"), "phrase"]
    best = best.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)))
    best = best.withColumn("rank", F.row_number().over(W.partitionBy("lang", "part").orderBy(*order))).filter(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    return (best.join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collocations of all ``documents``."""
    return collocations(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
