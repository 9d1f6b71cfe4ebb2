"""Log each holder's moves between Active, Inactive and Churned while the transaction feed arrives.

Most moves happen because nothing is posted, so they can't wait for a row of that holder.
The stream therefore keeps, per holder, the spells of own postings: days in a row with less
than half a year between them.  The end of a spell fixes the days on which the
holder turns Inactive and Churned, long before they come, and a posting that arrives in
time, or late, extends or joins spells and so takes those moves back.  The log of
any day follows from the spells and the accounts alone.

Posting days are a set, so repeated deliveries and arrival order change nothing.  Days that no
longer matter at the first moment of the log are not kept, which bounds a holder's state to two years.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keepwell.functions.exprs import as_of_literal, day_start, ts_lit
from keepwell.sources.raw import RawTables
from keepwell.sources.schemas import ACCOUNT_TXNS
from keepwell.streaming.recency import current_rows, upsert_log

DAYS = 364
INACTIVE_AFTER, CHURNED_AFTER = 180, 366


def posting_spells(txns: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Spells of own postings (``first`` and ``last`` day) per holder, from a table or a stream of transactions."""
    own = txns.filter(F.col("amount").isNotNull() & (F.col("initiated_by") == "CUSTOMER") & (F.col("posted_at") < ts_lit(as_of))
                      & (F.col("posted_at") >= day_start(as_of, DAYS + CHURNED_AFTER)))
    days = own.groupBy("holder_id").agg(F.sort_array(F.collect_set(F.to_date("posted_at"))).alias("days"))

    def edge(step: int) -> Column:
        """Days without another posting day less than half a year away in the direction of ``step``."""
        # the lambda's second argument is the place in the array
        return F.filter("days", lambda d, i: F.coalesce(F.abs(F.datediff(_at("days", i + step), d)) >= INACTIVE_AFTER, F.lit(True)))

    return days.select("holder_id", F.arrays_zip(edge(-1).alias("first"), edge(1).alias("last")).alias("spells"))


def _at(array: str, i: Column) -> Column:
    return F.when(i >= 0, F.get(array, i))


def _first_midnight(at: str) -> Column:
    """The first start of a day at or after a timestamp."""
    day = F.to_date(at)
    return F.when(F.col(at) == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))


def changes_from_spells(raw: RawTables, spells: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Moves of every holder on the last ``DAYS`` days up to ``as_of``, a start of a day.

    A holder is looked at on the few days on which a spell or an account can change
    something, not on every day.  Days count from the day after the holder joined.
    """
    if as_of.time() != dt.time():
        raise ValueError(f"{as_of} is not the start of a day")
    accounts = raw.deposit_accounts.groupBy("holder_id").agg(F.collect_list(F.struct(
        _first_midnight("opened_at").alias("opened"), _first_midnight("closed_at").alias("closed"))).alias("accounts"))
    none = {c: F.coalesce(c, F.array()) for c in ("spells", "accounts")}
    rows = raw.holders.select("holder_id", "joined_at").join(spells, "holder_id", "left").join(accounts, "holder_id", "left").withColumns(none)
    # in a spell, the day before counts as the last posting: no gap in it is long enough to matter
    ends = F.flatten(F.transform("spells", lambda s: F.array(F.date_add(s["first"], 1), F.date_add(s["last"], INACTIVE_AFTER),
                                                            F.date_add(s["last"], CHURNED_AFTER))))
    turns = F.flatten(F.transform("accounts", lambda a: F.array(a["opened"], a["closed"])))
    first = F.lit(as_of.date() - dt.timedelta(days=DAYS - 1))

    def status(day: Column) -> Column:
        quiet = F.datediff(day, F.array_max(F.transform("spells", lambda s: F.when(s["first"] < day, F.least(s["last"], F.date_sub(day, 1))))))
        opened = F.filter("accounts", lambda a: a["opened"] <= day)
        closed = (F.size(opened) > 0) & ~F.exists(opened, lambda a: a["closed"].isNull() | (a["closed"] > day))
        return (F.when(closed | quiet.isNull() | (quiet >= CHURNED_AFTER), "Churned").when(quiet >= INACTIVE_AFTER, "Inactive").otherwise("Active"))

    on = F.col("changed_on")
    return (rows.withColumn("changed_on", F.explode(F.array_distinct(F.concat(ends, turns))))
            .filter(on.between(first, F.lit(as_of.date())) & (F.col("joined_at") < F.date_sub(on, 1).cast("timestamp_ntz")))
            .select("holder_id", "changed_on", status(F.date_sub(on, 1)).alias("previous_status"), status(on).alias("customer_status"))
            .filter("previous_status <> customer_status"))


def status_stream(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint_dir: str, as_of=None,
                  max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the holders' posting spells current under ``out_dir``."""
    src = spark.readStream.schema(ACCOUNT_TXNS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(feed_dir)
    w = (posting_spells(src, as_of_literal(as_of)).writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
         .foreachBatch(upsert_log(out_dir)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def logged_changes(spark: SparkSession, raw_dir: str, out_dir: str, as_of=None, today: dt.date | None = None) -> DataFrame:
    """The log of a stream that was started for ``as_of``, after what has arrived so far.

    A stream that runs ahead of its moment is read up to ``today``; moves due to time alone
    are in the log from the day on which they happen.
    """
    spells = current_rows(spark, out_dir, ["spells"])
    if spells is None:
        spells = spark.createDataFrame([], "holder_id bigint, spells array<struct<first date, last date>>")
    log = changes_from_spells(RawTables(spark, raw_dir), spells, as_of_literal(as_of))
    return log if today is None else log.filter(F.col("changed_on") <= F.lit(today))


def daily_status_changes(spark: SparkSession, raw_dir: str, as_of=None) -> DataFrame:
    """The same log from the stored transactions, in one batch."""
    a, raw = as_of_literal(as_of), RawTables(spark, raw_dir)
    return changes_from_spells(raw, posting_spells(raw.account_txns, a), a)


# Reference SQL (DuckDB, over the raw tables) at the default as-of moment: every holder's status at every midnight.
STATUS_CHANGES_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS d, d AS m FROM range(TIMESTAMP '2025-01-02', TIMESTAMP '2026-01-02', INTERVAL 1 DAY) r(d)),
own AS (SELECT DISTINCT holder_id, CAST(posted_at AS DATE) AS pd FROM account_txns WHERE amount IS NOT NULL AND initiated_by = 'CUSTOMER'),
grid AS (SELECT h.holder_id, h.joined_at, days.d, days.m FROM holders h, days),
quiet AS (
    SELECT g.holder_id, g.joined_at, g.d, g.m, date_diff('day', o.pd, g.d) AS n
    FROM grid g ASOF LEFT JOIN own o ON o.holder_id = g.holder_id AND o.pd < g.d),
closed AS (
    SELECT g.holder_id, g.d, count(*) FILTER (WHERE a.closed_at IS NULL OR a.closed_at > g.m) = 0 AS gone
    FROM grid g JOIN deposit_accounts a ON a.holder_id = g.holder_id AND a.opened_at <= g.m GROUP BY 1, 2),
states AS (
    SELECT q.*, CASE WHEN coalesce(c.gone, false) OR coalesce(q.n, 9999) >= 366 THEN 'Churned' WHEN q.n >= 180 THEN 'Inactive' ELSE 'Active' END AS s
    FROM quiet q LEFT JOIN closed c USING (holder_id, d))
SELECT a.holder_id, a.d AS changed_on, b.s AS previous_status, a.s AS customer_status
FROM states a JOIN states b ON b.holder_id = a.holder_id AND b.d = a.d - 1
WHERE a.s <> b.s AND a.joined_at < b.m"""
