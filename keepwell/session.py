"""SparkSession settings the jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Settings every job relies on: UTC session time, AQE with partition
    coalescing and skew-join splitting, no SQL on raw file paths."""
    b = (builder
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.runSQLOnFiles", "false")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def local_session(cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for tests and trial runs.

    ``checkpoint_dir`` is applied only when the session has none configured.
    """
    b = configure(SparkSession.builder.master(f"local[{cores}]").appName("keepwell"), cores)
    b = b.config("spark.driver.memory", "8g")
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
