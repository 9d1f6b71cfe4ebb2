"""Drop exact copies of texts against a persistent index, with DataFrame functions only.

The index holds the SHA-256 of every text seen so far with the id of the document
that stays, bucketed and sorted by digest.  A new delivery is reduced to one row per
text, anti-joined with the index by a sort-merge join that leaves the index where it
lies, and what is left is appended.  Of equal texts the one with the largest id
stays, whatever the order of the deliveries: a later delivery with a larger id adds an
entry that overrules the earlier one, and a repeated delivery adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.sources import store

BUCKETS = 64
#: Texts with a larger share of all rows than this are joined through a broadcast; there are at most 1 / HOT_SHARE of them.
HOT_SHARE = 1e-3


class DigestIndex:
    """The index stored in ``folder``; it is created there with ``buckets`` buckets if there is none.

    ``id_type`` is the SQL type of the document ids.  One bucket for every ten million
    texts or so keeps its sort in memory.
    """

    def __init__(self, spark: SparkSession, folder: str, id_type: str = "bigint", buckets: int = BUCKETS):
        self.spark = spark
        layout = next((d for d in store.list_dirs(spark, folder) if d.startswith("buckets-")), f"buckets-{buckets}")
        self.buckets = int(layout.partition("-")[2])
        self.table = f"digests_{uuid.uuid4().hex}"
        place = f"{folder}/{layout}".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, id {id_type}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{place}'")

    def entries(self) -> DataFrame:
        """All entries; the one with the largest id of a digest counts."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def add(self, marked: DataFrame) -> None:
        """Append the texts of ``marked`` (``digest``, ``id``) that the index lacks or knows under smaller ids only."""
        new = marked.groupBy("digest").agg(F.max("id").alias("id"))
        known = self.entries().select(F.col("digest").alias("old"), F.col("id").alias("old_id")).hint("merge")
        covered = (F.col("digest") == F.col("old")) & (F.col("id").isNull() | (F.col("old_id") >= F.col("id")))
        fresh = new.join(known, covered, "left_anti")
        # dealt out like the buckets, so that every task writes the file of one bucket
        fresh.repartition(self.buckets, "digest").write.insertInto(self.table)


    def close(self) -> None:
        """Take the index out of the session's catalog; its files stay."""
        self.spark.sql(f"DROP TABLE {self.table}")


def mark(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *carry: str) -> DataFrame:
    """``digest`` of every text (null: an empty one), its ``id`` and a number for the row, beside the columns ``carry``."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    return docs.select(F.unhex(F.sha2(text, 256)).alias("digest"), F.col(f"`{id_col}`").alias("id"),
                       F.monotonically_increasing_id().alias("place"), *carry)


def verdicts(index: DigestIndex, marked: DataFrame) -> DataFrame:
    """For every row of ``marked``, a stored table: the id that stays, how many rows share its text, and whether it stays.

    Of rows that also share their id, one stays.
    """
    last = F.struct("id", "place")
    groups = marked.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), F.max(last).alias("last"))
    stays = index.entries().groupBy("digest").agg(F.max("id").alias("keep_id"))
    groups = store.stage(index.spark, groups.join(stays, "digest"), "copies")
    most = groups.agg(F.sum("group_size")).first()[0] or 0
    hot = F.broadcast(groups.filter(F.col("group_size") > F.lit(most * HOT_SHARE)))
    rare = marked.join(hot, "digest", "left_anti").join(groups, "digest")
    both = rare.unionByName(marked.join(hot, "digest"))
    here = (F.col("last.place") == F.col("place")) & F.col("id").eqNullSafe(F.col("keep_id"))
    return both.select("id", "digest", "place", "keep_id", "group_size", here.alias("kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of a delivery that stay, with all their columns, after it has been added to the index in ``folder``.

    Rows whose text the index knows under a larger id go; a text that it knows under the
    same id only, as when a delivery is repeated, stays.
    """
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    marked = store.stage(spark, mark(docs, id_col, text_col, columns), "delivery")
    index = DigestIndex(spark, folder, docs.schema[id_col].dataType.simpleString())
    index.add(marked)
    stay = verdicts(index, marked.drop("row")).filter("kept").select("place")
    index.close()
    return marked.join(stay, "place", "left_semi").select("row.*")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every row of ``documents`` with the document that stays for its text.

    The table is taken in as two deliveries into a new index.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    marked = store.stage(spark, mark(docs), "digests")
    index = DigestIndex(spark, f"{store.work_root(spark)}/keepwell-digests/{store.new_version_name()}")
    first = F.xxhash64("id") < 0
    index.add(marked.filter(first))
    index.add(marked.filter(~first))
    rows = verdicts(index, marked)
    index.close()
    return rows.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                       F.lower(F.hex("digest")).alias("text_sha256"))
