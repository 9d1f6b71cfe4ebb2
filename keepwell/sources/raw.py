"""Readers for the raw tables handed over by the core-banking, digital and service systems.

Every table is read with its declared schema.  Feeds that may deliver a row twice
(transactions, logins) have a helper that keeps one copy per id; the copies are
identical, so any copy will do, and the shuffle is keyed by the id, which spreads
evenly even when one holder owns a large share of the feed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from keepwell.sources import store
from keepwell.sources.schemas import RAW_TABLES

PART_BYTES = 8 << 20
_PART_SIZE, _PARTS = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def raw_path(raw_dir: str, name: str) -> str:
    """Location of one raw table inside a folder of Parquet tables."""
    return os.path.join(raw_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(raw_path(raw_dir, name))


class RawTables:
    """Lazy accessor for the eight raw tables of one extract folder.

    Tables are read on first use; each attribute is an ordinary DataFrame, so
    Catalyst still prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark = spark
        self.raw_dir = raw_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.raw_dir, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @contextmanager
    def small_tasks(self) -> Iterator[None]:
        """While plans over the transaction feed run, cut their shuffles into parts of 8 MB, as many as the feed needs.

        A megabyte of shuffled postings takes some fifty in the sorts, windows and hash maps of a task.
        With parts of a fixed size, a larger feed means more tasks, not more memory in each.
        Smaller parts that the session asks for are kept, and its settings return afterwards.
        """
        conf, as_bytes = self.spark.conf, self.spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        before = {k: conf.get(k, None) for k in (_PART_SIZE, _PARTS)}
        parts = store.bytes_in(self.spark, raw_path(self.raw_dir, "account_txns")) // PART_BYTES
        conf.set(_PART_SIZE, min(PART_BYTES, as_bytes(conf.get(_PART_SIZE))))
        conf.set(_PARTS, max(parts, int(before[_PARTS] or conf.get("spark.sql.shuffle.partitions"))))
        try:
            yield
        finally:
            for k, v in before.items():
                conf.unset(k) if v is None else conf.set(k, v)


def one_copy(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per id of a feed whose repeated deliveries are identical rows."""
    return df.dropDuplicates([key])
