"""Week-by-week views of the trailing year: status history and weekly active holders.

Both work from compact per-holder inputs instead of expanding every
transaction into every week:

* the status history needs, per holder and week end, only the last own
  posting before it.  Own postings are first reduced to distinct days (a holder
  with a huge feed has at most a few hundred), each day covers the weeks up to
  the next posting day, and those weeks are generated arithmetically with
  ``sequence`` + ``explode``; the output is at most 52 rows per holder;
* weekly active holders are counted from distinct (holder, week) pairs, so the
  feed is partially aggregated before any shuffle and only the pairs meet the
  holders' home branch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepwell.functions.exprs import NO_DAYS, as_of_literal, day_start, days_ago, ts_lit
from keepwell.operators.features import completed_years, profile
from keepwell.sources.raw import RawTables

WEEKS = 52


def _last_own_posting_per_week(raw: RawTables, as_of: dt.datetime) -> DataFrame:
    """(holder_id, week, days_since_txn) for weeks that follow at least one own posting."""
    day0 = as_of.date()
    tod = F.make_dt_interval(hours=F.lit(as_of.hour), mins=F.lit(as_of.minute),
                             secs=F.lit(as_of.second + as_of.microsecond / 1e6))
    own = raw.account_txns.filter(F.col("amount").isNotNull() & (F.col("initiated_by") == "CUSTOMER")
                                  & (F.col("posted_at") < ts_lit(as_of)))
    # posted_at < week_end  <=>  the day of (posted_at - time of day of A) is before the week-end day
    days = (own.groupBy("holder_id", F.to_date(F.col("posted_at") - tod).alias("sd"))
            .agg(F.max(F.to_date("posted_at")).alias("last_date")))
    w = Window.partitionBy("holder_id").orderBy("sd")
    d0 = F.lit(day0)
    spans = days.withColumn("next_sd", F.lead("sd").over(w))
    # week_end day M_w = day0 - (52 - w) * 7; this posting is the latest for sd < M_w <= next_sd
    lo = F.lit(WEEKS) - F.floor((F.datediff(d0, F.col("sd")) - 1) / 7)
    hi = F.when(F.col("next_sd").isNull(), F.lit(WEEKS)).otherwise(
        F.lit(WEEKS) - F.ceil(F.datediff(d0, F.col("next_sd")) / 7))
    lo = F.greatest(lo, F.lit(1)).cast("int")
    hi = F.least(hi, F.lit(WEEKS)).cast("int")
    weeks = spans.filter(lo <= hi).select(
        "holder_id", "last_date", F.explode(F.sequence(lo, hi)).alias("week"))
    week_day = F.date_sub(d0, (F.lit(WEEKS) - F.col("week")) * 7)
    return weeks.select("holder_id", F.col("week").cast("long").alias("week"),
                        F.datediff(week_day, F.col("last_date")).cast("long").alias("days_since_txn"))


def _accounts_per_week(raw: RawTables, as_of: dt.datetime) -> DataFrame:
    """(holder_id, week, n_opened, n_open): accounts opened by, and open at, each week end.

    Each account spells out the weeks it counts for (at most 52 rows), and the
    rows are summed per (holder, week) with partial aggregation, so a holder
    with a very large number of accounts never meets the week grid in a join.
    """
    week_us = 7 * 86400 * 1_000_000
    a_us = F.unix_micros(ts_lit(as_of).cast("timestamp"))
    since_open = a_us - F.unix_micros(F.col("opened_at").cast("timestamp"))
    since_close = a_us - F.unix_micros(F.col("closed_at").cast("timestamp"))
    # first week whose end is at or after the opening; last week whose end is before the closing
    first = F.lit(WEEKS) - F.floor(since_open / week_us)
    last = F.when(F.col("closed_at").isNull(), F.lit(WEEKS)).otherwise(
        F.lit(WEEKS) - F.floor(since_close / week_us) - 1)
    first = F.greatest(first, F.lit(1)).cast("int")
    acc = (raw.deposit_accounts.filter(F.col("opened_at") <= ts_lit(as_of))
           .select("holder_id", first.alias("first"), F.least(last, F.lit(WEEKS)).cast("int").alias("last")))
    weeks = acc.select("holder_id", "last", F.explode(F.sequence(F.col("first"), F.lit(WEEKS))).alias("week"))
    return (weeks.groupBy("holder_id", F.col("week").cast("long").alias("week"))
            .agg(F.count(F.lit(1)).alias("n_opened"),
                 F.count(F.when(F.col("week") <= F.col("last"), 1)).alias("n_open")))


def weekly_status_history(spark: SparkSession, raw_dir: str, as_of=None) -> DataFrame:
    """Each holder's status at the end of each of the last 52 weeks (holders who had joined by then).

    Status follows the retention rules using only the own-transaction recency
    and the deposit-closure state at each week end.
    """
    a = as_of_literal(as_of)
    raw = RawTables(spark, raw_dir)
    week = F.explode(F.sequence(F.lit(1), F.lit(WEEKS))).alias("week")
    grid = (raw.holders.select("holder_id", "joined_at", week)
            .withColumn("week", F.col("week").cast("long"))
            .withColumn("week_end", ts_lit(a) - F.make_dt_interval(days=(F.lit(WEEKS) - F.col("week")) * 7))
            .filter(F.col("joined_at") < F.col("week_end")))
    recency = _last_own_posting_per_week(raw, a)
    j = (grid.join(recency, ["holder_id", "week"], "left")
         .join(_accounts_per_week(raw, a), ["holder_id", "week"], "left"))
    return j.select("holder_id", "week", _status("days_since_txn", "n_opened", "n_open").alias("customer_status"))


def _status(days_since_txn: str, n_opened: str, n_open: str) -> Column:
    """Status from the last own transaction and the accounts opened by, and open at, a moment (null: none)."""
    dst = F.coalesce(F.col(days_since_txn), F.lit(NO_DAYS))
    is_closed = (F.coalesce(F.col(n_opened), F.lit(0)) > 0) & (F.coalesce(F.col(n_open), F.lit(0)) == 0)
    return F.when(is_closed | (dst >= 366), "Churned").when(dst >= 180, "Inactive").otherwise("Active")


def tenure_survival(spark: SparkSession, raw_dir: str, as_of=None) -> DataFrame:
    """Churn over the last 52 weeks by completed years with the bank, and the share surviving each year, per segment.

    Counts the holders who were live 52 weeks before ``as_of``.  ``survival`` is the
    product of the yearly survival rates up to that tenure; years without holders
    are skipped.
    """
    a = as_of_literal(as_of)
    raw, ends = RawTables(spark, raw_dir), {"then": a - dt.timedelta(weeks=WEEKS), "now": a}
    own = raw.account_txns.filter(F.col("amount").isNotNull() & (F.col("initiated_by") == "CUSTOMER"))
    last = own.groupBy("holder_id").agg(*[
        F.min(F.when(F.col("posted_at") < ts_lit(m), days_ago("posted_at", m))).alias(f"days_{k}") for k, m in ends.items()])
    opened, closed = F.col("opened_at"), F.col("closed_at")
    accounts = raw.deposit_accounts.groupBy("holder_id").agg(*[c for k, m in ends.items() for c in (
        F.count_if(opened <= ts_lit(m)).alias(f"opened_{k}"),
        F.count_if((opened <= ts_lit(m)) & (closed.isNull() | (closed > ts_lit(m)))).alias(f"open_{k}"))])
    then, now = [_status(f"days_{k}", f"opened_{k}", f"open_{k}") for k in ends]
    years = completed_years(F.to_date("joined_at"), ends["then"].date())
    by_year = (profile(raw.holders, raw.branches, a).filter(F.col("joined_at") < ts_lit(ends["then"]))
               .join(last, "holder_id", "left").join(accounts, "holder_id", "left").filter(then != "Churned")
               .groupBy("segment", years.alias("tenure_years"))
               .agg(F.count(F.lit(1)).alias("holders"), F.count_if(now == "Churned").alias("churned"))
               .withColumn("churn_rate", F.col("churned") / F.col("holders")))
    # a few dozen rows per segment: one per year of tenure
    stayed = F.collect_list(1 - F.col("churn_rate")).over(Window.partitionBy("segment").orderBy("tenure_years"))
    return (by_year.withColumn("survival", F.aggregate(stayed, F.lit(1.0), lambda x, rate: x * rate))
            .orderBy(F.col("segment").asc_nulls_last(), "tenure_years"))


def weekly_status_transitions(spark: SparkSession, raw_dir: str, as_of=None) -> DataFrame:
    """Holders moving between statuses per week: (week, from_status, to_status, holders).

    A move is a change from a holder's status at the end of the previous week;
    a holder's first week has no move.  The window runs over one holder's at
    most 52 history rows.
    """
    hist = weekly_status_history(spark, raw_dir, as_of)
    prev = F.lag("customer_status").over(Window.partitionBy("holder_id").orderBy("week"))
    moves = (hist.withColumn("from_status", prev)
             .filter(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("customer_status"))))
    return (moves.groupBy("week", "from_status", F.col("customer_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("holders"))
            .orderBy("week", "from_status", "to_status"))


def approx_weekly_active_holders(spark: SparkSession, raw_dir: str, as_of=None) -> DataFrame:
    """Distinct holders with an own transaction per (home branch, week) of the last 52.

    The feed is first reduced to distinct (holder, week) pairs: partial
    aggregation collapses even the busiest holder to one row per week and task
    before any shuffle, and only those pairs are joined to the holders' home
    branch.  Counting the pairs per (branch, week) then gives the exact number
    at no extra cost; a HyperLogLog sketch would save no shuffle here and is off
    by one on small groups (several percent on a group of a few dozen).
    """
    a = as_of_literal(as_of)
    day0 = a.date()
    raw = RawTables(spark, raw_dir)
    ago = F.datediff(F.lit(day0), F.to_date("posted_at"))
    week = (F.lit(WEEKS) - F.floor((ago - 1) / 7)).cast("long")
    own = raw.account_txns.filter(F.col("amount").isNotNull() & (F.col("initiated_by") == "CUSTOMER")
                                  & (F.col("posted_at") < ts_lit(a)) & (ago >= 1)
                                  & (F.col("posted_at") >= day_start(a, WEEKS * 7)))
    pairs = own.select("holder_id", week.alias("week")).distinct()
    branch = profile(raw.holders, raw.branches, a).select("holder_id", "branch")
    return (pairs.join(branch, "holder_id")
            .groupBy("branch", "week")
            .agg(F.count(F.lit(1)).cast("double").alias("active_holders"))
            .orderBy(F.col("branch").asc_nulls_last(), "week"))


# Reference SQL (DuckDB, over the raw tables) of the status history at the default as-of
# moment, by brute force: every holder-week against every own transaction.
WEEKLY_STATUS_HISTORY_SQL = """
WITH weeks AS (
    SELECT CAST(w AS BIGINT) AS week, TIMESTAMP '2026-01-01 00:00:00' - to_days(CAST(7 * (52 - w) AS INTEGER)) AS we
    FROM range(1, 53) t(w)),
grid AS (SELECT h.holder_id, weeks.week, weeks.we FROM holders h, weeks WHERE h.joined_at < weeks.we),
rec AS (
    SELECT g.holder_id, g.week, min(date_diff('day', CAST(t.posted_at AS DATE), CAST(g.we AS DATE))) AS dst
    FROM grid g JOIN account_txns t ON t.holder_id = g.holder_id
    WHERE t.amount IS NOT NULL AND t.initiated_by = 'CUSTOMER' AND t.posted_at < g.we
    GROUP BY 1, 2),
cl AS (
    SELECT g.holder_id, g.week,
           count(*) FILTER (WHERE a.opened_at <= g.we) AS n_opened,
           count(*) FILTER (WHERE a.opened_at <= g.we AND (a.closed_at IS NULL OR a.closed_at > g.we)) AS n_open
    FROM grid g JOIN deposit_accounts a ON a.holder_id = g.holder_id GROUP BY 1, 2)
SELECT g.holder_id, g.week,
       CASE WHEN (coalesce(cl.n_opened, 0) > 0 AND coalesce(cl.n_open, 0) = 0) OR coalesce(rec.dst, 9999) >= 366
            THEN 'Churned' WHEN coalesce(rec.dst, 9999) >= 180 THEN 'Inactive' ELSE 'Active' END AS customer_status
FROM grid g LEFT JOIN rec USING (holder_id, week) LEFT JOIN cl USING (holder_id, week)"""

# Exact distinct counts behind the weekly active-holder estimate (DuckDB, over the raw tables).
EXACT_WEEKLY_ACTIVE_HOLDERS_SQL = """
WITH own AS (
    SELECT t.holder_id, 52 - (date_diff('day', CAST(t.posted_at AS DATE), DATE '2026-01-01') - 1) // 7 AS week
    FROM account_txns t
    WHERE t.amount IS NOT NULL AND t.initiated_by = 'CUSTOMER' AND t.posted_at < TIMESTAMP '2026-01-01 00:00:00'
      AND date_diff('day', CAST(t.posted_at AS DATE), DATE '2026-01-01') BETWEEN 1 AND 364)
SELECT b.branch_name AS branch, CAST(own.week AS BIGINT) AS week,
       CAST(count(DISTINCT own.holder_id) AS DOUBLE) AS active_holders
FROM own JOIN holders h ON h.holder_id = own.holder_id LEFT JOIN branches b ON b.branch_id = h.home_branch_id
GROUP BY 1, 2"""

# Reference SQL (DuckDB) of the weekly status transitions, over the brute-force history.
WEEKLY_STATUS_TRANSITIONS_SQL = f"""
WITH hist AS ({WEEKLY_STATUS_HISTORY_SQL}),
moves AS (
    SELECT week, lag(customer_status) OVER (PARTITION BY holder_id ORDER BY week) AS from_status,
           customer_status AS to_status
    FROM hist)
SELECT week, from_status, to_status, count(*) AS holders FROM moves
WHERE from_status IS NOT NULL AND from_status <> to_status
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

# Reference SQL (DuckDB, over the raw tables) of tenure survival, with every status counted anew.
TENURE_SURVIVAL_SQL = """
WITH m AS (SELECT * FROM (VALUES (0, TIMESTAMP '2025-01-02 00:00:00'), (1, TIMESTAMP '2026-01-01 00:00:00')) t(k, moment)),
st AS (
    SELECT h.holder_id, m.k,
           (SELECT coalesce(min(date_diff('day', CAST(t.posted_at AS DATE), CAST(m.moment AS DATE))), 9999) FROM account_txns t
            WHERE t.holder_id = h.holder_id AND t.amount IS NOT NULL AND t.initiated_by = 'CUSTOMER' AND t.posted_at < m.moment) >= 366
           OR (SELECT count(*) > 0 AND count(*) FILTER (WHERE a.closed_at IS NULL OR a.closed_at > m.moment) = 0
               FROM deposit_accounts a WHERE a.holder_id = h.holder_id AND a.opened_at <= m.moment) AS gone
    FROM holders h, m),
g AS (
    SELECT CASE lower(trim(h.segment)) WHEN 'retail' THEN 'Retail' WHEN 'sme' THEN 'SME' WHEN 'hni' THEN 'HNI' END AS segment,
           CAST(date_part('year', age(DATE '2025-01-02', CAST(h.joined_at AS DATE))) AS BIGINT) AS tenure_years,
           count(*) AS holders, count(*) FILTER (WHERE b.gone) AS churned
    FROM holders h JOIN st a ON a.holder_id = h.holder_id AND a.k = 0 JOIN st b ON b.holder_id = h.holder_id AND b.k = 1
    WHERE h.joined_at < TIMESTAMP '2025-01-02 00:00:00' AND NOT a.gone GROUP BY 1, 2)
SELECT segment, tenure_years, holders, churned, churned / holders AS churn_rate,
       (SELECT product(1 - o.churned / o.holders) FROM g o
        WHERE o.segment IS NOT DISTINCT FROM g.segment AND o.tenure_years <= g.tenure_years) AS survival
FROM g ORDER BY segment NULLS LAST, tenure_years"""
