"""Build the wide per-holder retention table from the raw tables.

Plan shape: one scan of each raw table; the transaction feed is reduced, with
map-side combining before each of its two shuffles, to one copy per
transaction and then to a daily grain per (holder, account, date), which is
staged once and shared by the activity, cash flow, salary and low-balance
features; per-holder aggregates, all hash-partitioned by ``holder_id``, are
joined to ``holders``; then the rules as column expressions.  The only
broadcast is the fixed 24-row branch list.
"""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from keepwell.functions.exprs import as_of_literal, ts_lit
from keepwell.operators import features as ft
from keepwell.operators.rules import apply_exit_week, apply_rules
from keepwell.sources import store
from keepwell.sources.raw import RawTables
from keepwell.sources.schemas import RETENTION_NAMES


def retention_frame(raw: RawTables, as_of=None, daily: DataFrame | None = None,
                    keep_helpers: bool = False) -> DataFrame:
    """Lazy plan of the retention table R at ``as_of`` (one row per holder).

    ``daily`` may be a pre-computed (e.g. staged) daily transaction grain; by
    default it is derived from the raw feed inside the same plan.  With
    ``keep_helpers`` the helper columns fd_maturing and last_closed_at stay.
    """
    a = as_of_literal(as_of)
    if daily is None:
        daily = ft.daily_activity(ft.ledger_txns(raw, a), a)
    per_account_low = ft.account_low_balance(daily, raw.deposit_accounts, a)
    df = (ft.profile(raw.holders, raw.branches, a)
          .join(ft.deposits_agg(raw.deposit_accounts, a), "holder_id", "left")
          .join(ft.products_agg(raw.holdings, a), "holder_id", "left")
          .join(ft.holder_txn_agg(daily), "holder_id", "left")
          .join(ft.login_agg(raw.logins, a), "holder_id", "left")
          .join(ft.holder_low_balance_agg(per_account_low), "holder_id", "left")
          .join(ft.nps_agg(raw.surveys, a), "holder_id", "left")
          .join(ft.complaints_agg(raw.complaints, a), "holder_id", "left"))
    for finish in (ft.finish_deposits, ft.finish_products, ft.finish_cash_flows, ft.finish_txn_activity,
                   ft.finish_salary, ft.finish_login, ft.finish_low_balance, ft.finish_complaints):
        df = finish(df)
    df = apply_exit_week(apply_rules(df), a)
    cols = RETENTION_NAMES + (["fd_maturing", "last_closed_at"] if keep_helpers else [])
    return df.select(cols)


def staged_daily(spark: SparkSession, raw: RawTables, as_of: dt.datetime) -> DataFrame:
    """The daily transaction grain, written once under the checkpoint folder."""
    with raw.small_tasks():
        return store.stage(spark, ft.daily_activity(ft.ledger_txns(raw, as_of), as_of), "daily-activity")


def build_retention_table(spark: SparkSession, raw_dir: str, table_dir: str | None = None, as_of=None,
                          with_csv: bool = True, report: bool = True, with_state: bool = True) -> DataFrame:
    """Build R, store it as a new version (partitioned by status, with a CSV copy)
    and return the stored rows.

    ``table_dir`` defaults to a folder under the checkpoint folder.  With
    ``report`` the build prints its profile (status, live risk levels, exit
    reasons, signal shares), a few dozen aggregated rows.  With ``with_state``
    the daily transaction grain is stored beside the table for incremental
    refreshes.
    """
    a = as_of_literal(as_of)
    raw = RawTables(spark, raw_dir)
    table_dir = table_dir or default_table_dir(spark, raw_dir, a)
    version = store.new_version_name()
    if with_state:
        daily = ft.daily_activity(ft.ledger_txns(raw, a), a).withColumn("as_of", ts_lit(a))
        with raw.small_tasks():
            daily = store.write_state(spark, daily, table_dir, version).drop("as_of")
    else:
        daily = staged_daily(spark, raw, a)
    r = retention_frame(raw, a, daily=daily)
    with raw.small_tasks():
        paths = store.write_retention(spark, r, table_dir, with_csv=with_csv, version=version)
    stored = store.read_retention_parquet(spark, paths["parquet"])
    if report:
        from keepwell.plans.profile import data_profile_report
        for row in data_profile_report(spark, stored).collect():
            print(f"{row.section:<11} {row.label:<24} {row.customers if row.customers is not None else '':>8} "
                  f"{row.pct if row.pct is not None else '':>6}")
    return stored


def load_retention_table(spark: SparkSession, raw_dir: str, table_dir: str | None = None,
                         as_of=None) -> DataFrame:
    """Open the stored retention table (CSV copy as fallback) for the reports.

    A named ``table_dir`` without a stored build fails with ``FileNotFoundError``
    naming the paths looked at.  Without ``table_dir`` the per-source default
    folder is used, and built from ``raw_dir`` the first time.  The rows are
    registered as the ``customers`` view.
    """
    if table_dir is None:
        table_dir = default_table_dir(spark, raw_dir, as_of)
        if (store.latest_version(spark, f"{table_dir}/{store.PARQUET}") is None
                and store.latest_version(spark, f"{table_dir}/{store.CSV}") is None):
            build_retention_table(spark, raw_dir, table_dir, as_of, report=False)
    return store.load_retention(spark, table_dir)


def export_retention_csv(spark: SparkSession, source, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Write R as a CSV folder with a header, read it back with the declared schema
    and confirm both hold the same rows, by counts and row hashes; returns the rows read back."""
    r = retention(spark, source, as_of)
    out_dir = out_dir or f"{store.work_root(spark)}/keepwell-exports"
    path = f"{out_dir}/{store.new_version_name()}"
    store.write_csv(r, path)
    back = store.read_retention_csv(spark, path)
    if store.changed_buckets(back, r):
        raise AssertionError(f"CSV export at {path} does not read back to the same rows")
    return back


# Built tables of this process, keyed by application, source folder and as-of.
_BUILT: dict[tuple, DataFrame] = {}


def _source_key(raw_dir: str) -> str:
    """A stable name for a source folder; URIs (hdfs://, s3a://) are kept as they are."""
    return raw_dir.rstrip("/") if "://" in raw_dir else os.path.abspath(raw_dir)


def default_table_dir(spark: SparkSession, raw_dir: str, as_of=None, root: str | None = None) -> str:
    """Folder for stored retention tables of one source and one as-of moment, under ``root`` or the checkpoint folder."""
    tag = re.sub(r"[^A-Za-z0-9]+", "_", _source_key(raw_dir)).strip("_")
    moment = re.sub(r"[^0-9]+", "", str(as_of_literal(as_of)))
    return f"{(root or store.work_root(spark)).rstrip('/')}/keepwell-retention/{tag}/{moment}"


def retention_table_as_of(spark: SparkSession, raw_dir: str, as_of="2025-12-01 00:00:00", root: str | None = None) -> DataFrame:
    """The stored retention table of one as-of moment, also in a later session; it is built and stored the first time.

    Tables lie under ``root``, by default the folder that ``spark.checkpoint.dir``
    names, which all sessions with that setting share.  Each moment has a folder of
    its own, so other builds never change the result.  A source folder whose tables
    change needs a new ``root``.
    """
    table_dir = default_table_dir(spark, raw_dir, as_of, root or spark.conf.get("spark.checkpoint.dir", None))
    if store.latest_version(spark, f"{table_dir}/{store.PARQUET}") is None:
        build_retention_table(spark, raw_dir, table_dir, as_of, with_csv=False, report=False, with_state=False)
    return store.load_retention(spark, table_dir, view_name=None)


def retention(spark: SparkSession, source, as_of=None) -> DataFrame:
    """R for the reports.

    ``source`` is either a DataFrame already holding R (returned as is) or a
    folder of raw tables; a folder is built once per application and as-of
    moment, stored under the checkpoint folder (partitioned by status) and
    kept in executor memory for the session's reports.
    """
    if isinstance(source, DataFrame):
        return source
    a = as_of_literal(as_of)
    key = (spark.sparkContext.applicationId, _source_key(source), a)
    if key not in _BUILT:
        stored = build_retention_table(spark, source, default_table_dir(spark, source, a), a, with_csv=False,
                                       report=False, with_state=False)
        # one row per holder: pinned for the session's reports; a lost block is re-read from the stored files
        _BUILT[key] = stored.persist(StorageLevel.MEMORY_AND_DISK)
    return _BUILT[key]


# Reference SQL (DuckDB) of the retention table over the raw tables; ends in a
# ``customers`` CTE that report reference queries select from.
RETENTION_TABLE_SQL = open(os.path.join(os.path.dirname(__file__), "retention_table.sql"), encoding="utf-8").read()
RETENTION_COLUMNS_SQL = RETENTION_TABLE_SQL + "\nSELECT " + ", ".join(RETENTION_NAMES) + " FROM customers"


def reference_sql(tail: str) -> str:
    """A report's reference SQL: the retention table CTEs followed by ``tail``."""
    return RETENTION_TABLE_SQL + "\n" + tail


def forget(spark: SparkSession, source: str, as_of=None) -> bool:
    """Release the session's pinned table for ``source`` (it is rebuilt on next use).

    Returns whether a table was held.  The stored files stay where they are.
    """
    key = (spark.sparkContext.applicationId, _source_key(source), as_of_literal(as_of))
    df = _BUILT.pop(key, None)
    if df is None:
        return False
    df.unpersist()
    return True
