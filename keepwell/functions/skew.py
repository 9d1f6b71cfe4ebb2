"""Hot-key splitting for joins of a large feed with a dimension on a possibly skewed key."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hot_keys(spark: SparkSession, df: DataFrame, key: str, share: float | None = None) -> DataFrame:
    """Keys of ``df`` holding more than ``share`` of its rows, as a one-column DataFrame.

    By default a key is hot when it has more rows than an average shuffle task of
    a session with 1,000 partitions or more.  There can be at most ``1 / share``
    such keys, so the list is collected and can be broadcast: its size is bounded
    by construction, whatever the data.  The counts read only the key column and
    combine on the map side before their shuffle.
    """
    share = share or 1 / max(1000, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # per-key counts over the key column alone, pinned while the total and the hot list are read from them
    counts = (df.select(key).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    total = counts.agg(F.sum("n")).first()[0] or 0
    limit = max(1, int(total * share))
    ids = [r[0] for r in counts.filter(F.col(key).isNotNull() & (F.col("n") > limit)).select(key).collect()]
    counts.unpersist()
    field = df.schema[key]
    return spark.createDataFrame([(i,) for i in ids], f"{key} {field.dataType.simpleString()}")


def split_join(spark: SparkSession, big: DataFrame, small: DataFrame, key: str, how: str = "left",
               share: float | None = None, key_source: DataFrame | None = None) -> DataFrame:
    """``big.join(small, key, how)`` with the hot keys of ``big`` joined through a broadcast.

    Rows of hot keys meet the (at most ``1 / share``) matching rows of
    ``small`` in a broadcast hash join, so no single task receives a hot key;
    the remaining rows use the ordinary shuffle join.  ``key_source`` (default
    ``big``) is where the keys are counted: a cheaper upstream table with the
    same key column, e.g. the raw feed before deduplication.
    """
    source = (key_source if key_source is not None else big).select(key)
    hot = F.broadcast(hot_keys(spark, source, key, share))
    hot_rows = big.join(hot, key, "left_semi")
    cold_rows = big.join(hot, key, "left_anti")
    small_hot = small.join(hot, key, "left_semi")
    return (cold_rows.join(small, key, how)
            .unionByName(hot_rows.join(F.broadcast(small_hot), key, how)))
