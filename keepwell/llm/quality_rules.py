"""Text quality by weak supervision, with DataFrame expressions only.

Simple rules vote good (1), bad (-1) or abstain (0) on every text.  How far each
rule can be trusted is estimated from the votes alone, without labels:
expectation-maximisation over the counts of vote patterns finds, for good and for
bad texts, how often a rule gives each vote.  The posterior probability of "good"
then weighs all votes of a text against each other.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.sources.store import stage

BLANKS, NO_BLANK = "[\\x20\\x09-\\x0D]", "[^\\x20\\x09-\\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
KEEP_FROM = 0.5
ROUNDS = 15
SETTLED = 1e-3  # rounds end when no rate moves further than this

def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where ``use`` reads it for every element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside runs of ``WINDOW`` words that occur twice or more (runs are compared by 64-bit fingerprints)."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def covered(h: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)),
                           lambda i: F.xxhash64(*[F.get(h, i + (k - 1)) for k in range(WINDOW)]))
        return _bound(runs, repeated)

    def repeated(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        places = _bound(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: (x["run"] == F.get(s, i - 1)["run"]) | (x["run"] == F.get(s, i + 1)["run"])),
            lambda x: x["at"])))
        words_in = _bound(places, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.coalesce(F.get(p, i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda total, n: total + n))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(words_in)

    return F.when(F.size(words) <= WINDOW, 0).otherwise(_bound(hashes, covered)).cast("long")


def measures(text: Column) -> dict[str, Column]:
    """Counts that the rules look at, for a text that is not null."""
    solid = F.regexp_replace(text, f"{BLANKS}+", "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NO_BLANK))
    return {
        "words": F.array_remove(F.split(text, f"{BLANKS}+"), ""),
        "word_chars": F.length(solid).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_dup_lines": _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_marks": F.length(F.regexp_replace(solid, r"[\p{L}\p{N}]+", "")).cast("long"),
        "n_capitals": F.length(F.regexp_replace(solid, r"\P{Lu}+", "")).cast("long"),
    }


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes() -> dict[str, Column]:
    """The rules, over the columns of ``with_measures``: each is good (1), bad (-1) or abstains (0)."""
    n = F.greatest("n_words", F.lit(1))
    chars = F.greatest("word_chars", F.lit(1))
    return {
        "symbols": _vote(F.col("n_symbols") * 100 <= n, F.col("n_symbols") * 5 >= n),
        "repeats": _vote(F.col("n_repeat_words") * 20 <= n, F.col("n_repeat_words") * 5 >= n),
        "lines": _vote(F.col("n_dup_lines") == 0, F.col("n_dup_lines") >= 3),
        "shouting": _vote(F.col("n_capitals") * 10 <= chars, F.col("n_capitals") * 3 >= chars),
        "marks": _vote(F.col("n_marks") * 10 <= 3 * n, F.col("n_marks") * 5 >= 2 * n),
        "length": _vote(F.col("n_words") >= 30, F.col("n_words") < 10),
        "word_length": _vote((chars >= 3 * n) & (chars <= 9 * n), (chars < 2 * n) | (chars > 14 * n)),
    }


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_MORE = ["n_marks", "n_capitals"]


def _measured(docs: DataFrame, text_col: str, carry: list[str]) -> DataFrame:
    """Measures and votes of every row, beside the struct ``row`` of the columns to carry."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"),
                        F.struct(*[v.alias(k) for k, v in measures(text).items()]).alias("m"))
    counted = found.select("row", F.size("m.words").cast("long").alias("n_words"), "m.word_chars", "m.n_symbols", "m.n_dup_lines",
                           _bound(F.col("m.words"), _repeated_words).alias("n_repeat_words"), *[f"m.{c}" for c in _MORE])
    return counted.select("row", *MEASURES, F.struct(*[v.cast("int").alias(k) for k, v in votes().items()]).alias("votes"))


def estimate(patterns: DataFrame, rounds: int = ROUNDS) -> tuple[float, dict[str, dict[int, tuple[float, float]]]]:
    """Share of good texts, and for every rule and vote how often good and bad texts get it.

    ``patterns`` has ``votes`` and ``n``, at most 3 to the power of the number of
    rules rows.  Each round is one aggregation over it that returns a single row.
    Counts are smoothed by one text in a thousand, so unanimous votes stay finite.
    """
    rules = list(votes())
    against = reduce(lambda a, b: a + b, [F.when(F.col(f"votes.{r}") == -1, 1).otherwise(0) for r in rules])
    good = F.when(against == 0, 0.95).when(against == 1, 0.3).otherwise(0.05)  # first guess: good texts have no vote against them
    share, rates = 0.5, {}
    for _ in range(rounds):
        n = F.col("n").cast("double")
        sums = [F.sum(n * good).alias("good"), F.sum(n).alias("all")]
        for r in rules:
            for v in (-1, 0, 1):
                hit = F.when(F.col(f"votes.{r}") == v, n).otherwise(0.0)
                sums += [F.sum(hit * good).alias(f"{r}{v}good"), F.sum(hit).alias(f"{r}{v}all")]
        s = patterns.agg(*sums).first().asDict()
        total, ok = s["all"] or 0.0, s["good"] or 0.0
        few = 1e-3 * total + 1e-3
        share, last = (ok + few) / (total + 2 * few), (share, rates)
        rates = {r: {v: (((s[f"{r}{v}good"] or 0.0) + few) / (ok + 3 * few),
                         ((s[f"{r}{v}all"] or 0.0) - (s[f"{r}{v}good"] or 0.0) + few) / (total - ok + 3 * few)) for v in (-1, 0, 1)}
                 for r in rules}
        if last[1] and max(abs(share - last[0]), *[abs(a - b) for r in rules for v in (-1, 0, 1)
                                                   for a, b in zip(rates[r][v], last[1][r][v])]) < SETTLED:
            break
        good = posterior(share, rates)
    return share, rates


def posterior(share: float, rates: dict[str, dict[int, tuple[float, float]]]) -> Column:
    """Probability that a row with the column ``votes`` is good."""
    odds = F.lit(math.log(share / (1 - share)))
    for rule, by_vote in rates.items():
        weight = {v: math.log(a / b) for v, (a, b) in by_vote.items()}
        odds = odds + F.when(F.col(f"votes.{rule}") == -1, weight[-1]).when(F.col(f"votes.{rule}") == 1, weight[1]).otherwise(weight[0])
    return 1 / (1 + F.exp(-odds))


def judge(spark: SparkSession, docs: DataFrame, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` (its columns, or those in ``carry``, in the struct ``row``) with its measures, ``base_failed``, ``quality`` (posterior) and ``kept``.

    A text fails outright with fewer than ten words or with more than a fifth of
    them in repeated runs.  A null text is an empty one.  Rows are staged in the
    shared checkpoint folder, so texts are measured once.
    """
    measured = stage(spark, _measured(docs, text_col, carry or docs.columns), "quality")
    patterns = measured.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).coalesce(1).persist(StorageLevel.MEMORY_AND_DISK)
    share, rates = estimate(patterns)
    patterns.unpersist()
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measured.withColumn("base_failed", failed).withColumn("quality", posterior(share, rates))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_FROM)))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict for every row of ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return judge(spark, docs, carry=["doc_id"]).select("row.doc_id", *MEASURES, "base_failed", "kept", "quality")


def keep_good(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns."""
    return judge(spark, docs).filter("kept").select("row.*")
