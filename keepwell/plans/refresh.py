"""Refresh the stored retention table for a new as-of moment without re-aggregating the whole feed.

Every build stores, next to the table, the daily transaction grain it was
derived from (per holder, account and posting day).  Both tables can be changed
bucket by bucket, a bucket being a fixed share of the holders.  A refresh from A0 to A:

1. finds the posting days that changed: days with postings from A0 on, days
   of rows booked since (late deliveries), and days of postings that the
   accounts' extract balances did not contain yet;
2. aggregates these days anew from the raw feed, with the map-side combining
   of a full build.  The list of days is as long as the calendar at most, so it
   is broadcast, and the scan starts at the first of them;
3. merges them into the stored grain: buckets with a holder whose days differ
   are rewritten, the others keep their files;
4. derives the holders' rows from the merged grain and the small tables, and
   merges them into the stored table in the same way.  Day counts, windows and
   anniversaries move with A, so holders without new rows change as well; at
   an unchanged A, only holders with new or corrected raw rows do.

A stop leaves the previous table in place, and a rerun ends with the same one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.functions.exprs import as_of_literal, days_ago, ts_lit
from keepwell.operators import features as ft
from keepwell.plans import build
from keepwell.sources import store
from keepwell.sources.raw import RawTables
from keepwell.sources.schemas import RETENTION, RETENTION_NAMES

DEFAULT_PREVIOUS_AS_OF = "2025-12-01 00:00:00"


def changed_days(raw: RawTables, state: DataFrame, previous_as_of) -> DataFrame:
    """Posting dates whose stored grain may differ from the feed of now."""
    a0 = ts_lit(previous_as_of)
    moved = raw.account_txns.filter((F.col("posted_at") >= a0) | (F.col("booked_at") >= a0))
    return (moved.select(F.to_date("posted_at").alias("posted_date"))
            .unionByName(state.filter(~F.col("settled")).select("posted_date")).distinct())


def refresh_grain(spark: SparkSession, raw: RawTables, state: store.BucketTable, previous_as_of: dt.datetime, as_of: dt.datetime) -> DataFrame:
    """Bring the stored daily grain up to ``as_of``; returns all of it."""
    stored = state.rows()
    days = store.stage(spark, changed_days(raw, stored, previous_as_of), "changed-days")
    first = days.agg(F.min("posted_date")).first()[0]
    if first is not None:
        v = ft.ledger_txns(raw, as_of).filter(F.col("posted_at") >= F.lit(first).cast("timestamp_ntz"))
        v = v.join(F.broadcast(days), F.to_date("posted_at") == F.col("posted_date"), "left_semi")
        kinds = {f.name: f.dataType for f in stored.schema}
        fresh = ft.daily_activity(v, as_of).select([F.col(c).cast(kinds[c]).alias(c) for c in ft.GRAIN])
        fresh = store.stage(spark, fresh, "changed-days-grain")
        before = stored.filter(F.col("posted_date") >= F.lit(first)).join(F.broadcast(days), "posted_date", "left_semi")
        replaced = store.changed_buckets(fresh, before)
        kept = stored.join(F.broadcast(days), "posted_date", "left_anti")
        merged = kept.select(ft.GRAIN).unionByName(fresh).withColumn("ago", days_ago("posted_date", as_of)).withColumn("as_of", ts_lit(as_of))
        state.replace(merged.select(stored.columns), replaced, as_of)
    return state.rows().withColumn("ago", days_ago("posted_date", as_of)).drop("as_of")


def refresh_retention_table(spark: SparkSession, raw_dir: str, table_dir: str, previous_as_of=None, as_of=None,
                            with_csv: bool = False) -> DataFrame:
    """Move the stored table to ``as_of``, at or after the moment it stands at; returns the stored rows.

    With ``previous_as_of``, fails unless the table has stood at that moment.
    """
    a = as_of_literal(as_of)
    state = store.BucketTable(spark, f"{table_dir}/{store.STATE}")
    if state.base is None:
        raise FileNotFoundError(f"no stored transaction state under {table_dir}/{store.STATE}; run a full build")
    built = spark.read.parquet(state.base).select("as_of").first()
    moments = [moment for _, moment, _ in state.changes] + ([built["as_of"]] if built else [])
    if moments and moments[0] > a:
        raise ValueError(f"the stored table stands at {moments[0]}, after {a}")
    if moments and previous_as_of is not None and as_of_literal(previous_as_of) not in moments:
        raise ValueError(f"no stored state of {previous_as_of}, only of {', '.join(map(str, moments))}")
    raw = RawTables(spark, raw_dir)
    daily = refresh_grain(spark, raw, state, moments[0] if moments else dt.datetime.min.replace(year=1900), a)
    table = store.BucketTable(spark, f"{table_dir}/{store.PARQUET}")
    fresh = store.stage(spark, build.retention_frame(raw, a, daily=daily), "refreshed")
    table.replace(fresh, store.changed_buckets(fresh, table.rows(RETENTION)), a, ["customer_status"])
    rows = table.rows(RETENTION).select(RETENTION_NAMES)
    if with_csv:
        store.write_csv(rows, f"{table_dir}/{store.CSV}/{store.new_version_name()}")
    return rows


def incremental_retention_refresh(spark: SparkSession, raw_dir: str, table_dir: str | None = None,
                                  previous_as_of=DEFAULT_PREVIOUS_AS_OF, as_of=None) -> DataFrame:
    """Refresh the stored table to ``as_of``; a table folder without a build is first built at ``previous_as_of``."""
    if table_dir is None:
        table_dir = f"{store.work_root(spark)}/keepwell-refresh/{store.new_version_name()}"
    if store.latest_version(spark, f"{table_dir}/{store.STATE}") is None:
        build.build_retention_table(spark, raw_dir, table_dir, previous_as_of, with_csv=False, report=False)
        return refresh_retention_table(spark, raw_dir, table_dir, previous_as_of, as_of)
    return refresh_retention_table(spark, raw_dir, table_dir, None, as_of)
