"""Mix sources along a training run by a curriculum of changing weights, with DataFrame functions only.

Every source has a weight at the start and at the end of the run and demands
tokens in proportion to the weight in between.  The integral over the run is the
source's target.  A source lays its documents out in a fixed shuffled order, again
and again if the target is larger than the source; where the cumulative demand
reaches a document's place is that document's position in the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
TILT = 0.5
BUCKETS = 1 << 16
#: Documents above this share of their source come first, largest first, so that the last one taken is a small one.
LARGE_SHARE = 0.005


def n_words(text: Column) -> Column:
    """Words of a text between ASCII blanks; 0 for null."""
    plain = F.translate(text, "\t\n\x0b\x0c\r", " " * 5)
    return F.coalesce(F.size(F.filter(F.split(plain, " "), lambda w: w != "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Tokens to take from each source, from ``sizes`` (``source``, ``source_size``).

    Sources in code-point order (null last) weigh ``weights`` in turn and share the
    sum of all sizes.  No target exceeds ``most_repeats`` times its source's size;
    what is over goes to the others by weight.  A source is at its limit when its
    limit per weight is below the final level, so the level follows from running
    sums over the sources in order of that ratio.  One row per source; a source
    without words has target 0.
    """
    order = W.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    places = F.array(*[F.lit(float(w)) for w in weights])
    s = sizes.withColumn("weight", F.get(places, F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))))
    s = s.withColumn("most", F.col("source_size") * float(most_repeats)).withColumn("ratio", F.col("most") / F.col("weight"))
    every = W.orderBy("ratio", F.col("source").isNull(), "source")
    before = every.rowsBetween(W.unboundedPreceding, -1)
    s = (s.withColumn("full", F.coalesce(F.sum("most").over(before), F.lit(0.0)))
         .withColumn("open", F.sum("weight").over(every.rowsBetween(0, W.unboundedFollowing)))
         .withColumn("level", (F.sum("source_size").over(W.partitionBy()) - F.col("full")) / F.col("open")))
    # the first source that stays below its limit sets the level for all after it
    level = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(W.partitionBy())["level"]
    return s.select("source", "source_size", "weight",
                    F.least("most", F.col("weight") * F.coalesce(level, F.lit(float("inf")))).alias("target"))


def with_curriculum(targets: DataFrame, tilt: float = TILT) -> DataFrame:
    """Start and end rates (tokens per unit of progress) that integrate to each source's target.

    Heavier sources start below their mean rate and end above it, lighter ones the
    other way round; all rates together stay constant.
    """
    every = W.partitionBy()
    mean = F.sum(F.col("target") * F.col("weight")).over(every) / F.sum("target").over(every)
    lean = (F.col("weight") - mean) / F.greatest(F.max(F.abs(F.col("weight") - mean)).over(every), F.lit(1e-9)) * tilt
    return (targets.withColumn("_lean", F.coalesce(lean, F.lit(0.0)))
            .select("source", "source_size", "target", (F.col("target") * (1 - F.col("_lean"))).alias("start_rate"),
                    (F.col("target") * (1 + F.col("_lean"))).alias("end_rate")))


def progress(demand: Column, start_rate: Column, end_rate: Column) -> Column:
    """When (0 to 1) the cumulative demand start*t + (end - start)*t^2/2 reaches ``demand``."""
    bend = end_rate - start_rate
    return 2 * demand / (start_rate + F.sqrt(F.greatest(start_rate * start_rate + 2 * bend * demand, F.lit(0.0))))


def _placed(docs: DataFrame, id_col: str, source_col: str, size: Column, targets=source_targets) -> DataFrame:
    """``docs`` in the struct ``row`` with the size, the source's figures and the number of words before it in its source."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(source_col).alias("source"),
                       F.col(id_col).alias("id"), size.alias("size"))
    plan = with_curriculum(targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))).withColumnRenamed("source", "of")
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    shuffled = F.xxhash64("id", F.lit(17))
    large = F.col("size") > F.col("source_size") * LARGE_SHARE
    rows = (rows.withColumn("rank", F.when(large, -F.col("size")).otherwise(0)).withColumn("shuffled", shuffled)
            .withColumn("bucket", F.when(large, -1).otherwise(F.pmod("shuffled", F.lit(BUCKETS))).cast("int")))
    # words before a bucket, then words before a document inside its bucket: no task holds a whole source
    rows = rows.withColumn("of", F.coalesce("source", F.lit(""))).withColumn("none", F.col("source").isNull())
    place = ["of", "none", "bucket"]  # never null, so that rows stay where the window has put them when the sums join them
    sums = rows.groupBy(place).agg(F.sum("size").alias("sum"))
    ahead = W.partitionBy("of", "none").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    sums = sums.select(*place, F.coalesce(F.sum("sum").over(ahead), F.lit(0)).alias("ahead"))
    inside = W.partitionBy(place).orderBy("rank", "shuffled", "id", "size").rowsBetween(W.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(sums, place)
            .withColumn("before", F.col("ahead") + F.col("inside"))
            .select("row", "id", "size", "source_size", "target", "start_rate", "end_rate", "before"))


def _times() -> Column:
    """How often a document is taken: once per pass in which half of it lies before the target."""
    passes = F.ceil((F.col("target") - F.col("before") - F.col("size") / 2) / F.col("source_size"))
    return F.when(F.col("size") == 0, 0).otherwise(F.greatest(F.least(passes, F.lit(MOST_REPEATS)), F.lit(0))).cast("int")


def _positions() -> Column:
    """Positions in the run (0 to 1) at which a document is taken, one for each pass that takes it."""
    passes = F.filter(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), lambda k: k < _times())
    demand = lambda k: F.least(F.col("before") + k * F.col("source_size") + F.col("size") / 2, F.col("target"))
    return F.transform(passes, lambda k: progress(demand(k), F.col("start_rate"), F.col("end_rate")))


def mix_by_curriculum(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs`` in training order, each row as often as the mix takes it, with all its columns.

    Texts without words are never taken.  A null source is a source of its own.
    Null and repeated ids are allowed; rows that agree in id, source and size may
    swap places.
    """
    placed = _placed(docs, id_col, source_col, n_words(F.col(text_col)))
    taken = placed.select("row", "id", F.posexplode(_positions()).alias("pass", "position"))
    return taken.orderBy("position", "id", "pass").select("row.*")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every row of ``documents`` in the order in which the run first takes it, those that it never takes last.

    ``taken`` counts the words that the run takes of it over all passes, ``position`` is where
    it first does (0 to 1, null for never); its size and its source's size and target stand beside them.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", n_words(F.col("text")).alias("size"))
    placed = _placed(docs, "doc_id", "source", F.col("size")).withColumn("positions", _positions())
    return placed.select("row.doc_id", "size", "source_size", F.col("target").cast("double").alias("target"),
                         (F.col("size") * F.size("positions")).alias("taken"), F.get("positions", F.lit(0)).alias("position")
                         ).orderBy(F.asc_nulls_last("position"), "doc_id")
