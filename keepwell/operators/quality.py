"""Data-quality jobs run before a build: feed cleaning with quarantine, and key checks.

Neither sends a hot key to one task: key checks aggregate the feed per
referenced id first (a hot holder becomes one partial row per task) and only
then compare the id list with the dimension; feed cleaning joins the accounts
that carry a large share of the feed through a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keepwell.functions.skew import split_join
from keepwell.sources import store
from keepwell.sources.raw import RawTables, one_copy
from keepwell.sources.schemas import ACCOUNT_TXNS, RAW_TABLES

TXN_COLUMNS = [f.name for f in ACCOUNT_TXNS.fields]
CLEAN = "clean"


def label_txns(raw: RawTables) -> DataFrame:
    """Each delivered transaction once, with the first failed check as ``reason`` (null if good).

    Checks in order: null_amount, unknown_account, owner_mismatch,
    booked_before_posted.  Copies of a txn_id are identical, so one is kept
    before the join (combining on the map side).  Accounts that carry a large
    share of the feed are joined through a broadcast of their few account
    rows, so a very busy account never lands in one task.
    """
    t = one_copy(raw.account_txns, "txn_id")
    acc = raw.deposit_accounts.select("account_id", F.col("holder_id").alias("_owner"), F.lit(True).alias("_known"))
    j = split_join(raw.spark, t, acc, "account_id", "left", key_source=raw.account_txns)
    reason = (F.when(F.col("amount").isNull(), "null_amount")
              .when(F.col("_known").isNull(), "unknown_account")
              .when(F.col("holder_id") != F.col("_owner"), "owner_mismatch")
              .when(F.col("booked_at") < F.col("posted_at"), "booked_before_posted"))
    return j.select(*TXN_COLUMNS, reason.alias("reason"))


def clean_account_txns(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the good transactions (one copy each) and the quarantined ones with their reason.

    The feed is written once, partitioned by reason, to a new version folder under
    ``out_dir`` (default: under the checkpoint folder): good rows lie in
    ``reason=clean``, the other partitions are the quarantine.  Returns the clean
    table as written.
    """
    path = f"{out_dir or store.work_root(spark) + '/keepwell-clean'}/{store.new_version_name()}"
    labelled = label_txns(RawTables(spark, raw_dir)).withColumn("reason", F.coalesce("reason", F.lit(CLEAN)))
    labelled.write.partitionBy("reason").parquet(path)
    return _labelled_txns(spark, path).filter(F.col("reason") == CLEAN).select(TXN_COLUMNS)


def quarantined_txns(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined rows of a version folder written by :func:`clean_account_txns`, with their reason."""
    return _labelled_txns(spark, path).filter(F.col("reason") != CLEAN)


def _labelled_txns(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(list(ACCOUNT_TXNS.fields) + [T.StructField("reason", T.StringType())])
    return spark.read.schema(schema).parquet(path)


# Foreign keys checked per table: (check name, column, referenced table, referenced column).
_REFERENCES = {
    "deposit_accounts": [("unknown_holder", "holder_id", "holders", "holder_id"),
                         ("unknown_branch", "branch_id", "branches", "branch_id")],
    "account_txns": [("unknown_holder", "holder_id", "holders", "holder_id"),
                     ("unknown_account", "account_id", "deposit_accounts", "account_id")],
    "logins": [("unknown_holder", "holder_id", "holders", "holder_id")],
    "complaints": [("unknown_holder", "holder_id", "holders", "holder_id"),
                   ("unknown_account", "account_id", "deposit_accounts", "account_id")],
    "surveys": [("unknown_holder", "holder_id", "holders", "holder_id")],
    "holdings": [("unknown_holder", "holder_id", "holders", "holder_id")],
    "holders": [("unknown_branch", "home_branch_id", "branches", "branch_id")],
}


def _table_checks(raw: RawTables, name: str) -> DataFrame:
    """All checks of one table from a single scan.

    One ``GROUPING SETS`` count over the id column and each referenced key
    column gives, in one shuffle, the rows per id (null ids, repeats, total)
    and the rows per referenced key; the per-key counts, a few rows per
    holder or account after partial aggregation, are then compared with the
    referenced table by an anti join.
    """
    df = raw.table(name)
    key = df.columns[0]
    refs = _REFERENCES.get(name, [])
    ref_cols = list(dict.fromkeys(col for _, col, _, _ in refs))
    cols = [key] + [c for c in ref_cols if c != key]
    gid = F.grouping_id(*cols)
    counts = (df.groupingSets([[c] for c in cols], *cols)
              .agg(F.count(F.lit(1)).alias("n"), gid.alias("gid")))
    full = (1 << len(cols)) - 1

    def of(col: str) -> DataFrame:
        bit = 1 << (len(cols) - 1 - cols.index(col))
        return counts.filter(F.col("gid") == full - bit).select(col, "n")

    ids = of(key)
    per_table = ids.agg(
        F.sum("n").alias("total"),
        F.sum(F.when(F.col(key).isNull(), F.col("n"))).alias("null_id"),
        F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n"))).alias("repeated_id"))
    none = F.lit(None).cast("long")
    checks = ["null_id", "repeated_id"] + [check for check, *_ in refs]
    # one-row results are stacked as (check, bad, total) parts and folded per check
    parts = [per_table.select(F.lit(c).alias("check"), none.alias("bad"), F.col("total")) for c in checks]
    parts += [per_table.select(F.lit("null_id").alias("check"), F.col("null_id").alias("bad"), none.alias("total")),
              per_table.select(F.lit("repeated_id").alias("check"), F.col("repeated_id").alias("bad"),
                               none.alias("total"))]
    for check, col, ref_table, ref_col in refs:
        ref = raw.table(ref_table).select(F.col(ref_col).alias(col)).filter(F.col(col).isNotNull()).distinct()
        bad = (of(col).filter(F.col(col).isNotNull()).join(ref, col, "left_anti")
               .agg(F.sum("n").alias("bad")))
        parts.append(bad.select(F.lit(check).alias("check"), F.col("bad").cast("long"), none.alias("total")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    folded = out.groupBy("check").agg(F.max("bad").alias("bad"), F.max("total").alias("total"))
    return folded.select(F.lit(name).alias("table_name"), "check",
                         F.coalesce(F.col("bad"), F.lit(0)).cast("long").alias("bad_rows"),
                         F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total_rows"))


def validate_raw_inputs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per table and check, how many rows break it (null_id, repeated_id, unknown_*)."""
    raw = RawTables(spark, raw_dir)
    out = None
    for name in RAW_TABLES:
        part = _table_checks(raw, name)
        out = part if out is None else out.unionByName(part)
    table_order = F.array_position(F.array(*[F.lit(t) for t in RAW_TABLES]), F.col("table_name"))
    return out.orderBy(table_order, "check")


# Reference SQL (DuckDB, over the raw tables).
CLEAN_ACCOUNT_TXNS_SQL = """
SELECT DISTINCT t.* FROM account_txns t JOIN deposit_accounts a ON a.account_id = t.account_id
WHERE t.amount IS NOT NULL AND t.holder_id = a.holder_id AND t.booked_at >= t.posted_at"""


def _checks_sql() -> str:
    parts = []
    for name, schema in RAW_TABLES.items():
        key = schema.fields[0].name
        parts.append(f"SELECT '{name}' AS table_name, 'null_id' AS \"check\", "
                     f"CAST(count(*) FILTER (WHERE {key} IS NULL) AS BIGINT) AS bad_rows, "
                     f"CAST(count(*) AS BIGINT) AS total_rows FROM {name}")
        parts.append(f"SELECT '{name}', 'repeated_id', CAST(coalesce((SELECT sum(c) FROM (SELECT count(*) AS c "
                     f"FROM {name} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1) r), 0) AS BIGINT), "
                     f"CAST(count(*) AS BIGINT) FROM {name}")
        for check, col, ref_table, ref_col in _REFERENCES.get(name, []):
            parts.append(f"SELECT '{name}', '{check}', CAST(count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN "
                         f"(SELECT {ref_col} FROM {ref_table} WHERE {ref_col} IS NOT NULL)) AS BIGINT), "
                         f"CAST(count(*) AS BIGINT) FROM {name}")
    return "\nUNION ALL\n".join(parts)


VALIDATE_RAW_INPUTS_SQL = _checks_sql()
