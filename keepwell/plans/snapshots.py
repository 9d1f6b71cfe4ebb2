"""Month-by-month history of holders and accounts, rebuilt from the raw tables, and reports over it.

The extract only knows today's balances and accounts.  Everything else has a date,
so past states can be rebuilt: balances by taking later postings off the extract
balance, accounts, complaints and products by their opening and closing moments.

All moments are computed in one plan.  The transaction feed is reduced to its daily
grain first; only that grain and the small tables are repeated per moment, and they
are summed per (moment, holder) before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepwell.functions.exprs import (AT_RISK_LEVELS, LIVE_STATUSES, as_of_literal, days_ago, is_at_risk, is_live, pct_of,
                                      round_money, ts_lit)
from keepwell.operators import features as ft
from keepwell.operators.rules import apply_rules
from keepwell.plans import build
from keepwell.plans.calllist import signals_text
from keepwell.sources import store
from keepwell.sources.raw import RawTables
from keepwell.sources.schemas import SIGNAL_COLUMNS

MONTHS = 12
SNAPSHOT_COLUMNS = ["as_of", "holder_id", "segment", "branch", "account_type", "balance", "customer_status", *SIGNAL_COLUMNS,
                    "risk_signal_count", "risk_level"]
_MOMENT = ["as_of", "holder_id"]


def month_starts(as_of: dt.datetime, back: range) -> list[dt.datetime]:
    """``as_of``, a month start, moved back by each number of months, earliest first."""
    if as_of != dt.datetime(as_of.year, as_of.month, 1):
        raise ValueError(f"{as_of} is not the start of a month")
    months = sorted(as_of.year * 12 + as_of.month - 1 - n for n in back)
    return [dt.datetime(m // 12, m % 12 + 1, 1) for m in months]


def holder_states(spark: SparkSession, raw: RawTables, moments: list[dt.datetime]) -> DataFrame:
    """Every holder's deposits, status, signals and risk level as they stood at each of ``moments``.

    Moments are starts of days.  Accounts opened after a moment do not exist at it;
    segment and branch have no history and are as recorded now.  One row per
    moment (``as_of``, a date) and holder who had joined by then.
    """
    if any(m.time() != dt.time() for m in moments):
        raise ValueError("moments must be starts of days")
    now, at = max(moments), F.col("as_of")
    accounts = raw.deposit_accounts
    daily = build.staged_daily(spark, raw, now)

    def at_each(df: DataFrame) -> DataFrame:
        return df.withColumn("as_of", F.explode(F.array(*[ts_lit(m) for m in moments])))

    activity = at_each(daily.drop("ago")).withColumn("ago", days_ago("posted_date", at)).filter("ago > 0")
    runs = ft.balance_segments(daily, accounts, min(moments).date() - dt.timedelta(days=365), now.date() - dt.timedelta(days=1))
    # one row per account until its runs are summed: only then it is repeated per moment
    each = [F.struct(ts_lit(m).alias("as_of"),
                     F.sum(ft.days_below(F.lit(m.date() - dt.timedelta(days=365)), F.lit(eve))).alias("low_balance_days"),
                     F.max(F.when(F.lit(eve).between(F.col("from_day"), F.col("to_day")), F.col("balance"))).alias("ledger_balance"))
            for m in moments for eve in [m.date() - dt.timedelta(days=1)]]
    with raw.small_tasks():
        then = store.stage(spark, runs.groupBy("account_id", "holder_id").agg(F.array(*each).alias("each")), "account-states")
    held = (accounts.drop("ledger_balance").join(then.select("account_id", "each"), "account_id")
            .select(*[c for c in accounts.columns if c != "ledger_balance"], F.inline("each")).filter(F.col("opened_at") <= at))
    then = then.select("account_id", "holder_id", F.inline("each"))
    # moments are starts of days, so a holder's last login of a day stands for all of them
    logins = (raw.logins.filter("outcome = 'SUCCESS'").groupBy("holder_id", F.to_date("login_at").alias("day"))
              .agg(F.max("login_at").alias("login_at")).withColumn("outcome", F.lit("SUCCESS")))
    df = at_each(ft.profile(raw.holders, raw.branches, now)).filter(F.col("joined_at") < at)
    for part in (ft.deposits_agg(held, at, "as_of"), ft.holder_txn_agg(activity, "as_of"), ft.holder_low_balance_agg(then, "as_of"),
                 ft.login_agg(at_each(logins), at, "as_of"), ft.nps_agg(at_each(raw.surveys), at, "as_of"),
                 ft.complaints_agg(at_each(raw.complaints), at, "as_of")):
        df = df.join(part, _MOMENT, "left")
    for finish in (ft.finish_deposits, ft.finish_txn_activity, ft.finish_salary, ft.finish_login, ft.finish_low_balance,
                   ft.finish_complaints):
        df = finish(df)
    return apply_rules(df).withColumn("as_of", F.to_date("as_of")).select(*SNAPSHOT_COLUMNS, "customer_id")


def _folder(spark: SparkSession, raw_dir: str, as_of: dt.datetime, name: str) -> str:
    return f"{build.default_table_dir(spark, raw_dir, as_of)}/{name}"


def monthly_retention_snapshots(spark: SparkSession, raw_dir: str, as_of=None, table_dir: str | None = None) -> DataFrame:
    """Every holder's status, signals, risk level and deposits at the start of each of the last twelve months.

    The rows are stored in a table partitioned by ``as_of`` (``table_dir``, by default
    under the checkpoint folder); ``store.read_parts`` reads all months stored so far.
    """
    a = as_of_literal(as_of)
    raw = RawTables(spark, raw_dir)
    states = holder_states(spark, raw, month_starts(a, range(MONTHS))).select(SNAPSHOT_COLUMNS)
    with raw.small_tasks():
        return store.write_parts(spark, states, table_dir or _folder(spark, raw_dir, a, "snapshots"), "as_of")


def snapshots(spark: SparkSession, source, as_of=None) -> DataFrame:
    """The monthly snapshots for reports: ``source`` if it is a DataFrame of them, else the stored ones of that folder of
    raw tables, built the first time."""
    if isinstance(source, DataFrame):
        return source
    table_dir = _folder(spark, source, as_of_literal(as_of), "snapshots")
    version = store.latest_version(spark, table_dir)
    if version is None:
        return monthly_retention_snapshots(spark, source, as_of, table_dir)
    return spark.read.parquet(version).select(SNAPSHOT_COLUMNS)


def retention_changes(spark: SparkSession, raw_dir: str, as_of=None, previous_as_of="2025-12-01 00:00:00") -> DataFrame:
    """Holders whose risk level moved since ``previous_as_of`` or who joined since, with the signals gained and lost."""
    a, p = as_of_literal(as_of), as_of_literal(previous_as_of)
    if p >= a:
        raise ValueError(f"previous as-of {p} must be before {a}")
    raw = RawTables(spark, raw_dir)
    states = holder_states(spark, raw, [p, a])
    with raw.small_tasks():
        states = store.stage(spark, states, "states")
    now = states.filter(F.col("as_of") == F.lit(a.date()))
    before = states.filter(F.col("as_of") == F.lit(p.date())).select(
        "holder_id", F.col("risk_level").alias("previous_risk_level"), F.col("balance").alias("previous_balance"),
        *[F.col(c).alias(f"previous_{c}") for c in SIGNAL_COLUMNS])

    def had(c: str) -> Column:
        return F.coalesce(F.col(f"previous_{c}"), F.lit(0)) == 1

    moved = now.join(before, "holder_id", "left").filter(~F.col("risk_level").eqNullSafe(F.col("previous_risk_level")))
    return moved.select("holder_id", "customer_id", "branch", "previous_risk_level", "risk_level",
                        signals_text(lambda c: (F.col(c) == 1) & ~had(c)).alias("signals_gained"),
                        signals_text(lambda c: (F.col(c) != 1) & had(c)).alias("signals_lost"), "previous_balance", "balance")


def signal_backtest(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Of the live holders with each signal or risk level, how many had churned six months later, per start date.

    ``other_churn_pct`` is the share among live holders without the marker.
    """
    h = snapshots(spark, source, as_of)
    later = h.select(F.add_months("as_of", -6).alias("as_of"), "holder_id", (F.col("customer_status") == "Churned").alias("left"))
    markers = [(c, F.col(c) == 1) for c in SIGNAL_COLUMNS]
    markers += [(level, F.col("risk_level") == level) for level in ("High", "Medium", "Low", "Safe")]
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("marker"), has.alias("has")) for name, has in markers]))
    rows = h.join(later, _MOMENT).select("as_of", "left", is_live().alias("live"), each.alias("m")).select("*", "m.*")
    live, has, left = F.col("live"), F.col("has"), F.col("left")
    sums = rows.groupBy("as_of", "marker").agg(
        F.count_if(live & has).alias("holders"), F.count_if(live & has & left).alias("churned"),
        F.count_if(live & ~has).alias("others"), F.count_if(live & ~has & left).alias("others_churned"))
    return sums.select("as_of", "marker", "holders", "churned", pct_of(F.col("churned"), F.col("holders")).alias("churn_pct"),
                       pct_of(F.col("others_churned"), F.col("others")).alias("other_churn_pct")).orderBy("as_of", "marker")


def branch_risk_trend(spark: SparkSession, source, as_of=None) -> DataFrame:
    """At-risk live holders and their deposits per branch and month, with the change since the month before."""
    first = month_starts(as_of_literal(as_of), range(MONTHS))[0].date()
    exposed = F.sum(F.when(is_at_risk(), F.col("balance").cast("decimal(28,2)")).otherwise(0))
    months = (snapshots(spark, source, as_of).filter(is_live()).groupBy("as_of", "branch")
              .agg(F.count(F.lit(1)).alias("total"), F.count_if(is_at_risk()).alias("at_risk"), exposed.alias("exposed"))
              .withColumn("risk_pct", pct_of(F.col("at_risk"), F.col("total")))
              .withColumn("deposits_exposed", round_money("exposed")))
    last = F.lag(F.struct("as_of", "at_risk", "deposits_exposed")).over(Window.partitionBy("branch").orderBy("as_of"))
    months = months.withColumn("last", F.when(last["as_of"] == F.add_months("as_of", -1), last))

    def change(c: str) -> Column:
        return F.when(F.col("as_of") > F.lit(first), F.col(c) - F.coalesce(F.col(f"last.{c}"), F.lit(0))).alias(f"{c}_change")

    return (months.select("as_of", "branch", "total", "at_risk", "risk_pct", "deposits_exposed", change("at_risk"),
                          change("deposits_exposed")).orderBy("as_of", F.col("branch").asc_nulls_last()))


def monthly_account_balances(spark: SparkSession, raw_dir: str, as_of=None, table_dir: str | None = None) -> DataFrame:
    """Balance history of every deposit account over the twelve months before ``as_of``, a month start.

    One row per account and month in which the account was open at the end of a day;
    average, lowest balance and days below the minimum are over such days.  The rows
    are stored in a table partitioned by ``month``.
    """
    a = as_of_literal(as_of)
    first, last = month_starts(a, range(1, MONTHS + 1))[0].date(), a.date() - dt.timedelta(days=1)
    raw, money = RawTables(spark, raw_dir), "decimal(28,2)"
    daily = build.staged_daily(spark, raw, a)
    month = F.col("month")
    flows = (daily.filter(F.col("settled") & F.col("posted_date").between(F.lit(first), F.lit(last)))
             .groupBy("account_id", F.trunc("posted_date", "month").alias("month"))
             .agg(F.sum("credit").alias("credits"), F.sum("debit").alias("debits")))
    runs = ft.balance_segments(daily, raw.deposit_accounts, first, last).withColumn("month", F.explode(F.sequence(
        F.trunc("from_day", "month"), F.trunc("to_day", "month"), F.expr("interval 1 month"))))
    days = ft.days_open(month, F.last_day(month))
    sums = runs.groupBy("account_id", "month", "holder_id").agg(
        F.max(F.when(F.col("to_day") >= F.last_day(month), F.col("balance"))).alias("closing"),
        F.sum(days).alias("days"), F.sum((F.col("balance") * days).cast("decimal(38,2)")).alias("total"),
        F.min(F.when(days > 0, F.col("balance"))).alias("lowest_balance"),
        F.sum(ft.days_below(month, F.last_day(month))).cast("long").alias("days_below_minimum")).filter("days > 0")
    credits, debits = [F.coalesce(F.col(c), F.lit(0)).cast(money) for c in ("credits", "debits")]
    out = sums.join(flows, ["account_id", "month"], "left").select(
        "account_id", "month", "holder_id", (F.col("closing") - credits + debits).cast(money).alias("opening_balance"),
        credits.alias("credits"), debits.alias("debits"), F.col("closing").alias("closing_balance"),
        F.round(F.col("total") / F.col("days"), 2).cast(money).alias("average_balance"), "lowest_balance", "days_below_minimum")
    with raw.small_tasks():
        return store.write_parts(spark, out, table_dir or _folder(spark, raw_dir, a, "balances"), "month")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables) at the default as-of moment.


def _states_sql(moment: dt.datetime) -> str:
    """Holder states at one moment: the retention table's SQL at that moment, over the accounts as they stood then."""
    sql = build.RETENTION_TABLE_SQL
    for old, new in (("SELECT TIMESTAMP '2026-01-01 00:00:00' AS a, DATE '2026-01-01' AS d0",
                      f"SELECT TIMESTAMP '{moment}' AS a, DATE '{moment.date()}' AS d0"),
                     ("held AS (SELECT * FROM deposit_accounts)", """held AS (
    SELECT d.* REPLACE (d.ledger_balance - coalesce(n.later, 0) AS ledger_balance)
    FROM deposit_accounts d CROSS JOIN params p
    LEFT JOIN (SELECT account_id, sum(net) AS later FROM daily_net, params WHERE pd >= d0 GROUP BY 1) n
           ON n.account_id = d.account_id
    WHERE d.opened_at <= p.a)""")):
        assert old in sql
        sql = sql.replace(old, new)
    return (f"SELECT DATE '{moment.date()}' AS as_of, c.* FROM ({sql}\nSELECT * FROM customers) c "
            f"JOIN holders USING (holder_id) WHERE joined_at < TIMESTAMP '{moment}'")


STATES_SQL = "WITH h AS (" + "\nUNION ALL\n".join(_states_sql(m) for m in month_starts(as_of_literal(None), range(MONTHS))) + ")\n"
_LIVE = "customer_status IN (" + ", ".join(f"'{s}'" for s in LIVE_STATUSES) + ")"
_RISKY = "risk_level IN (" + ", ".join(f"'{s}'" for s in AT_RISK_LEVELS) + ")"

MONTHLY_RETENTION_SNAPSHOTS_SQL = STATES_SQL + "SELECT " + ", ".join(SNAPSHOT_COLUMNS) + " FROM h"

SIGNAL_BACKTEST_SQL = STATES_SQL + ", marked AS (" + " UNION ALL ".join(
    f"SELECT as_of, holder_id, '{name}' AS marker, {has} AS has FROM h WHERE {_LIVE}" for name, has in
    [(c, f"{c} = 1") for c in SIGNAL_COLUMNS] + [(v, f"risk_level = '{v}'") for v in ("High", "Medium", "Low", "Safe")]) + """),
sums AS (
    SELECT m.as_of, marker, count(*) FILTER (WHERE has) AS n, count(*) FILTER (WHERE has AND l.attrition_flag = 1) AS c,
           count(*) FILTER (WHERE NOT has) AS n2, count(*) FILTER (WHERE NOT has AND l.attrition_flag = 1) AS c2
    FROM marked m JOIN h l ON l.holder_id = m.holder_id AND l.as_of = m.as_of + INTERVAL 6 MONTH GROUP BY 1, 2)
SELECT as_of, marker, n AS holders, c AS churned,
       CASE WHEN n > 0 THEN ((2000 * c + n) // (2 * n)) / 10.0 END AS churn_pct,
       CASE WHEN n2 > 0 THEN ((2000 * c2 + n2) // (2 * n2)) / 10.0 END AS other_churn_pct
FROM sums ORDER BY as_of, marker"""

BRANCH_RISK_TREND_SQL = STATES_SQL + f""", m AS (
    SELECT as_of, branch, count(*) AS total, count(*) FILTER (WHERE {_RISKY}) AS at_risk,
           CAST(round(coalesce(sum(CAST(balance AS DECIMAL(28, 2))) FILTER (WHERE {_RISKY}), 0), 0) AS DOUBLE) AS exposed
    FROM h WHERE {_LIVE} GROUP BY 1, 2)
SELECT m.as_of, m.branch, m.total, m.at_risk, ((2000 * m.at_risk + m.total) // (2 * m.total)) / 10.0 AS risk_pct,
       m.exposed AS deposits_exposed,
       CASE WHEN m.as_of > DATE '2025-02-01' THEN m.at_risk - coalesce(b.at_risk, 0) END AS at_risk_change,
       CASE WHEN m.as_of > DATE '2025-02-01' THEN m.exposed - coalesce(b.exposed, 0) END AS deposits_exposed_change
FROM m LEFT JOIN m b ON b.branch IS NOT DISTINCT FROM m.branch AND b.as_of + INTERVAL 1 MONTH = m.as_of
ORDER BY 1, 2 NULLS LAST"""

MONTHLY_ACCOUNT_BALANCES_SQL = """
WITH p AS (
    SELECT DISTINCT t.txn_id, t.account_id, CAST(t.posted_at AS DATE) AS d, t.direction, t.amount
    FROM account_txns t JOIN deposit_accounts a ON a.account_id = t.account_id
    WHERE t.amount IS NOT NULL AND t.posted_at <= a.extracted_at),
net AS (SELECT account_id, d, sum(CASE direction WHEN 'CR' THEN amount ELSE -amount END) AS net FROM p GROUP BY 1, 2),
days AS (SELECT CAST(x AS DATE) AS d FROM range(DATE '2024-12-31', DATE '2026-01-01', INTERVAL 1 DAY) r(x)),
eod AS (
    SELECT a.account_id, a.holder_id, a.min_balance, days.d, date_trunc('month', days.d) AS month,
           a.ledger_balance - coalesce(sum(n.net), 0) AS bal,
           CAST(a.opened_at AS DATE) <= days.d AND (a.closed_at IS NULL OR CAST(a.closed_at AS DATE) > days.d) AS is_open
    FROM deposit_accounts a CROSS JOIN days LEFT JOIN net n ON n.account_id = a.account_id AND n.d > days.d
    GROUP BY a.account_id, a.holder_id, a.min_balance, a.ledger_balance, a.opened_at, a.closed_at, days.d),
months AS (
    SELECT account_id, holder_id, month, arg_max(bal, d) AS closing, min(bal) FILTER (WHERE is_open) AS lowest,
           CAST(sum(bal * 100) FILTER (WHERE is_open) AS HUGEINT) AS cents, count(*) FILTER (WHERE is_open) AS n,
           count(*) FILTER (WHERE is_open AND bal < min_balance) AS below
    FROM eod GROUP BY 1, 2, 3),
flows AS (
    SELECT account_id, date_trunc('month', d) AS month, sum(amount) FILTER (WHERE direction = 'CR') AS cr,
           sum(amount) FILTER (WHERE direction = 'DR') AS dr FROM p GROUP BY 1, 2)
SELECT m.account_id, CAST(m.month AS DATE) AS month, m.holder_id, CAST(o.bal AS DECIMAL(28, 2)) AS opening_balance,
       CAST(coalesce(f.cr, 0) AS DECIMAL(28, 2)) AS credits, CAST(coalesce(f.dr, 0) AS DECIMAL(28, 2)) AS debits,
       CAST(m.closing AS DECIMAL(28, 2)) AS closing_balance,
       CAST(CAST(sign(m.cents) * ((2 * abs(m.cents) + m.n) // (2 * m.n)) AS DECIMAL(26, 0)) * 0.01 AS DECIMAL(28, 2)) AS average_balance,
       CAST(m.lowest AS DECIMAL(28, 2)) AS lowest_balance, m.below AS days_below_minimum
FROM months m JOIN eod o ON o.account_id = m.account_id AND o.d = m.month - INTERVAL 1 DAY
LEFT JOIN flows f ON f.account_id = m.account_id AND f.month = m.month
WHERE m.n > 0 AND m.month >= DATE '2025-01-01'"""
