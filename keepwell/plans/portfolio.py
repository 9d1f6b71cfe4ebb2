"""Portfolio overview: headline figures, breakdowns, signal shares, top balances and drills.

Every function takes ``(spark, source, ...)`` where ``source`` is either the
retention table as a DataFrame or a folder of raw tables (built once, see
:func:`keepwell.plans.build.retention`).  All of them read the live portfolio
(Active and Inactive holders); on the stored table that filter prunes the
Churned partition.  Group keys have a handful of values, so every breakdown is
one partial + final hash aggregate, and every capped list is a
``TakeOrderedAndProject`` (no full sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.functions import sqltext as S
from keepwell.functions.exprs import (SIGNAL_LABELS, is_at_risk, is_live, pct_of, risk_order_rank,
                                      risk_rank, round_money)
from keepwell.plans.build import retention
from keepwell.sources.schemas import SIGNAL_COLUMNS

MONEY = "decimal(38,2)"


def live(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Active and Inactive holders of the retention table."""
    return retention(spark, source, as_of).filter(is_live())


def _money_sum(c: str, cond=None):
    v = F.col(c).cast(MONEY)
    return F.sum(v if cond is None else F.when(cond, v).otherwise(F.lit(0).cast(MONEY)))


def portfolio_summary(spark: SparkSession, source, as_of=None) -> DataFrame:
    """One row: live holders, at-risk holders, exposed and total deposits and loans."""
    ar = is_at_risk()
    return live(spark, source, as_of).agg(
        F.count(F.lit(1)).alias("total_active"),
        F.count(F.when(ar, 1)).alias("at_risk_count"),
        F.round(_money_sum("balance", ar), 0).cast("double").alias("deposits_exposed"),
        F.round(_money_sum("balance"), 0).cast("double").alias("total_balance"),
        F.round(_money_sum("loan_outstanding", ar), 0).cast("double").alias("loan_exposed"),
        F.round(_money_sum("loan_outstanding"), 0).cast("double").alias("total_loan"),
    )


def portfolio_ratios(spark: SparkSession, source, as_of=None) -> DataFrame:
    """At-risk share of holders, exposed share of deposits and of loans (0 when undefined)."""
    s = portfolio_summary(spark, source, as_of)
    return s.select(
        F.coalesce(pct_of(F.col("at_risk_count"), F.col("total_active")), F.lit(0.0)).alias("at_risk_share"),
        F.coalesce(pct_of(F.col("deposits_exposed"), F.col("total_balance")), F.lit(0.0)).alias("deposit_share"),
        F.coalesce(pct_of(F.col("loan_exposed"), F.col("total_loan")), F.lit(0.0)).alias("loan_share"),
    )


def risk_level_counts(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Live holders per risk level, in the order High, Medium, Low, Safe."""
    return (live(spark, source, as_of).groupBy("risk_level").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(risk_order_rank()).select("risk_level", "customers"))


def at_risk_by(spark: SparkSession, source, key: str, order_by_count: bool = False, as_of=None) -> DataFrame:
    """At-risk count, total and at-risk percentage of live holders per ``key``."""
    g = (live(spark, source, as_of).groupBy(key)
         .agg(F.count(F.when(is_at_risk(), 1)).alias("at_risk"), F.count(F.lit(1)).alias("total"))
         .withColumn("risk_pct", pct_of(F.col("at_risk"), F.col("total"))))
    first = F.col("at_risk").desc() if order_by_count else F.col("risk_pct").desc()
    return g.orderBy(first, F.col(key).asc_nulls_last()).select(key, "at_risk", "total", "risk_pct")


def at_risk_by_segment(spark: SparkSession, source, as_of=None) -> DataFrame:
    """At-risk count, total and at-risk % of live holders per segment, highest share first."""
    return at_risk_by(spark, source, "segment", as_of=as_of)


def at_risk_by_account_type(spark: SparkSession, source, as_of=None) -> DataFrame:
    """At-risk count, total and at-risk % of live holders per primary account type."""
    return at_risk_by(spark, source, "account_type", as_of=as_of)


def at_risk_by_branch(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per branch; ordered by the at-risk count (the chart ranks branches by it)."""
    return at_risk_by(spark, source, "branch", order_by_count=True, as_of=as_of)


BREAKDOWN_KEYS = ["segment", "account_type", "branch"]


def at_risk_breakdowns(spark: SparkSession, source, as_of=None) -> DataFrame:
    """The segment, account-type and branch breakdowns in one pass over the table.

    One ``GROUPING SETS`` aggregate replaces three scans; ``dimension`` names
    the breakdown and ``value`` its group (a null group stays null).
    """
    gid = F.grouping_id(*BREAKDOWN_KEYS)
    g = (live(spark, source, as_of)
         .groupingSets([[k] for k in BREAKDOWN_KEYS], *BREAKDOWN_KEYS)
         .agg(F.count(F.when(is_at_risk(), 1)).alias("at_risk"), F.count(F.lit(1)).alias("total"), gid.alias("gid")))
    # grouping_id has a 1 bit for every key that is aggregated away; the set's own key is the 0 bit
    bits = {k: (1 << (len(BREAKDOWN_KEYS) - 1 - i)) for i, k in enumerate(BREAKDOWN_KEYS)}
    full = (1 << len(BREAKDOWN_KEYS)) - 1
    dim = F.lit(None).cast("string")
    val = F.lit(None).cast("string")
    for k in BREAKDOWN_KEYS:
        own = F.col("gid") == (full - bits[k])
        dim = F.when(own, F.lit(k)).otherwise(dim)
        val = F.when(own, F.col(k)).otherwise(val)
    return g.select(dim.alias("dimension"), val.alias("value"), "at_risk", "total",
                    pct_of(F.col("at_risk"), F.col("total")).alias("risk_pct"))


SIGNAL_PCT_NAMES = {
    "sig_salary_diverted": "salary_diverted_pct",
    "sig_txn_inactive": "txn_inactive_pct",
    "sig_low_balance": "low_balance_pct",
    "sig_complaints": "complaints_pct",
    "sig_digital_inactive": "digital_inactive_pct",
    "sig_fd_maturing": "fd_maturing_pct",
    "sig_low_nps": "low_nps_pct",
}


def signal_shares(df: DataFrame) -> DataFrame:
    """One row: share (in %, one decimal) of rows carrying each signal; null over no rows."""
    n = F.count(F.lit(1))
    return df.agg(*[pct_of(F.sum(c), n).alias(SIGNAL_PCT_NAMES[c]) for c in SIGNAL_COLUMNS])


def signals_long(row: DataFrame) -> DataFrame:
    """Turn the one-row signal shares into (signal label, pct_customers) rows, ascending."""
    pairs = [F.struct(F.lit(SIGNAL_LABELS[c]).alias("signal"), F.col(SIGNAL_PCT_NAMES[c]).alias("pct_customers"))
             for c in SIGNAL_COLUMNS]
    return (row.select(F.inline(F.array(*pairs)))
            .orderBy(F.col("pct_customers").asc_nulls_last(), F.col("signal")))


def signal_frequency(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Share of live holders carrying each of the seven warning signals, in one row."""
    return signal_shares(live(spark, source, as_of))


def signal_frequency_long(spark: SparkSession, source, as_of=None) -> DataFrame:
    """The seven signal shares as (signal, pct_customers) rows, ascending."""
    return signals_long(signal_frequency(spark, source, as_of))


def top_high_risk_balances(spark: SparkSession, source, k: int = 5, as_of=None) -> DataFrame:
    """The ``k`` live High-risk holders with the largest (rounded) deposits."""
    return (live(spark, source, as_of).filter(F.col("risk_level") == "High")
            .withColumn("balance", round_money("balance"))
            .orderBy(F.col("balance").desc(), "customer_id", "holder_id").limit(k)
            .select("customer_id", "segment", "balance"))


KPI_METRICS = ("total_active", "at_risk_count", "deposits_exposed", "loan_exposed")


def kpi_drill_by_branch(spark: SparkSession, source, metric: str = "at_risk_count", as_of=None) -> DataFrame:
    """Per branch, one headline figure of the live portfolio.

    ``loan_exposed`` sums the loans of at-risk holders like the headline
    figure does.
    """
    ar = is_at_risk()
    values = {
        "total_active": F.count(F.lit(1)).cast("double"),
        "at_risk_count": F.count(F.when(ar, 1)).cast("double"),
        "deposits_exposed": F.round(_money_sum("balance", ar), 0).cast("double"),
        "loan_exposed": F.round(_money_sum("loan_outstanding", ar), 0).cast("double"),
    }
    if metric not in values:
        raise ValueError(f"unknown metric {metric!r}; expected one of {KPI_METRICS}")
    return (live(spark, source, as_of).groupBy("branch").agg(values[metric].alias("value"))
            .orderBy(F.col("value").desc(), F.col("branch").asc_nulls_last()))


CHARTS = ("segment", "account_type", "risk_level")


def chart_drill_by_branch(spark: SparkSession, source, chart: str = "segment", value: str = "Retail",
                          as_of=None) -> DataFrame:
    """Per branch, the holders behind one bar of the segment, account-type or risk-level chart.

    Segment and account-type bars count at-risk holders; a risk-level bar
    counts every holder of that level.
    """
    if chart not in CHARTS:
        raise ValueError(f"unknown chart {chart!r}; expected one of {CHARTS}")
    rows = live(spark, source, as_of).filter(F.col(chart) == F.lit(value))
    measure = F.count(F.lit(1)) if chart == "risk_level" else F.count(F.when(is_at_risk(), 1))
    return (rows.groupBy("branch").agg(measure.alias("value"))
            .orderBy(F.col("value").desc(), F.col("branch").asc_nulls_last()))


def branch_risk_breakdown(spark: SparkSession, source, branch: str | None = None, as_of=None) -> DataFrame:
    """Live holders of one branch per risk level (every branch when ``branch`` is None)."""
    rows = live(spark, source, as_of)
    if branch is not None:
        rows = rows.filter(F.col("branch") == F.lit(branch))
    return (rows.groupBy("risk_level").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(risk_order_rank()).select("risk_level", "customers"))


def drill_filters(chart: str | None = None, value: str | None = None, kpi: str | None = None,
                  branch: str | None = None) -> dict:
    """Filters of the customer list behind a click on the overview.

    A segment or account-type bar lists that group's at-risk holders; a
    risk-level bar lists that level; a bar of the per-branch risk breakdown
    lists the branch's holders of the clicked level; otherwise the at-risk and
    exposed-deposit figures list at-risk holders, and the loan figure lists
    every live holder.
    """
    f: dict = {"branch": branch}
    if chart in ("segment", "account_type"):
        f.update({chart: value, "at_risk_only": True})
    elif chart == "risk_level" or chart == "branch_risk":
        f["risk_level"] = value
    elif kpi in ("at_risk_count", "deposits_exposed"):
        f["at_risk_only"] = True
    return f


DRILL_COLUMNS = ["customer_id", "customer_status", "risk_level", "segment", "account_type", "balance",
                 "tenure_years", "days_since_txn", "risk_signal_count", "nps_score", "complaint_count"]


def customer_drill(spark: SparkSession, source, branch: str | None = None, segment: str | None = None,
                   account_type: str | None = None, risk_level: str | None = None,
                   at_risk_only: bool = False, limit: int = 200, as_of=None) -> DataFrame:
    """Live holders behind a clicked figure, riskiest and richest first, capped at ``limit``."""
    rows = live(spark, source, as_of)
    for col, val in (("branch", branch), ("segment", segment), ("account_type", account_type),
                     ("risk_level", risk_level)):
        if val is not None:
            rows = rows.filter(F.col(col) == F.lit(val))
    if at_risk_only:
        rows = rows.filter(is_at_risk())
    return (rows.orderBy(risk_rank(), F.col("balance").desc(), "customer_id", "holder_id").limit(limit)
            .withColumn("balance", round_money("balance")).select(DRILL_COLUMNS))


# Reference SQL (DuckDB, over the ``customers`` CTE) of each query at its default parameters.
PORTFOLIO_SUMMARY_SQL = f"""
SELECT count(*) AS total_active,
       count(*) FILTER (WHERE {S.AT_RISK}) AS at_risk_count,
       CAST(round(sum(CASE WHEN {S.AT_RISK} THEN {S.money('balance')} ELSE 0 END), 0) AS DOUBLE) AS deposits_exposed,
       CAST(round(sum({S.money('balance')}), 0) AS DOUBLE) AS total_balance,
       CAST(round(sum(CASE WHEN {S.AT_RISK} THEN {S.money('loan_outstanding')} ELSE 0 END), 0) AS DOUBLE)
           AS loan_exposed,
       CAST(round(sum({S.money('loan_outstanding')}), 0) AS DOUBLE) AS total_loan
FROM customers WHERE {S.LIVE}"""

PORTFOLIO_RATIOS_SQL = f"""
SELECT coalesce({S.pct('at_risk_count', 'total_active')}, 0) AS at_risk_share,
       coalesce({S.pct('deposits_exposed', 'total_balance')}, 0) AS deposit_share,
       coalesce({S.pct('loan_exposed', 'total_loan')}, 0) AS loan_share
FROM ({PORTFOLIO_SUMMARY_SQL}) s"""

RISK_LEVEL_COUNTS_SQL = f"""
SELECT risk_level, count(*) AS customers FROM customers WHERE {S.LIVE}
GROUP BY risk_level ORDER BY {S.RISK_ORDER}"""


def _at_risk_by_sql(key: str, by_count: bool) -> str:
    first = "at_risk DESC" if by_count else "risk_pct DESC"
    return f"""
SELECT {key}, at_risk, total, {S.pct('at_risk', 'total')} AS risk_pct FROM (
    SELECT {key}, count(*) FILTER (WHERE {S.AT_RISK}) AS at_risk, count(*) AS total
    FROM customers WHERE {S.LIVE} GROUP BY {key}) g
ORDER BY {first}, {key} ASC NULLS LAST"""


AT_RISK_BY_SEGMENT_SQL = _at_risk_by_sql("segment", False)
AT_RISK_BY_ACCOUNT_TYPE_SQL = _at_risk_by_sql("account_type", False)
AT_RISK_BY_BRANCH_SQL = _at_risk_by_sql("branch", True)

SIGNAL_FREQUENCY_SQL = "SELECT " + ",\n       ".join(
    f"{S.pct(f'sum({c})', 'count(*)')} AS {SIGNAL_PCT_NAMES[c]}" for c in SIGNAL_COLUMNS) + \
    f"\nFROM customers WHERE {S.LIVE}"

SIGNAL_FREQUENCY_LONG_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{SIGNAL_LABELS[c]}' AS signal, {SIGNAL_PCT_NAMES[c]} AS pct_customers FROM ({SIGNAL_FREQUENCY_SQL}) f"
    for c in SIGNAL_COLUMNS) + "\n) u ORDER BY pct_customers ASC NULLS LAST, signal"

TOP_HIGH_RISK_BALANCES_SQL = f"""
SELECT customer_id, segment, balance FROM (
    SELECT customer_id, holder_id, segment, {S.round0('balance')} AS balance
    FROM customers WHERE {S.LIVE} AND risk_level = 'High') q
ORDER BY balance DESC, customer_id, holder_id LIMIT 5"""

KPI_DRILL_BY_BRANCH_SQL = f"""
SELECT branch, CAST(count(*) FILTER (WHERE {S.AT_RISK}) AS DOUBLE) AS value
FROM customers WHERE {S.LIVE} GROUP BY branch ORDER BY value DESC, branch ASC NULLS LAST"""

CHART_DRILL_BY_BRANCH_SQL = f"""
SELECT branch, count(*) FILTER (WHERE {S.AT_RISK}) AS value
FROM customers WHERE {S.LIVE} AND segment = 'Retail' GROUP BY branch ORDER BY value DESC, branch ASC NULLS LAST"""

BRANCH_RISK_BREAKDOWN_SQL = RISK_LEVEL_COUNTS_SQL

CUSTOMER_DRILL_SQL = f"""
SELECT customer_id, customer_status, risk_level, segment, account_type, {S.round0('raw_balance')} AS balance,
       tenure_years, days_since_txn, risk_signal_count, nps_score, complaint_count
FROM (SELECT *, balance AS raw_balance FROM customers WHERE {S.LIVE}) q
ORDER BY {S.RISK_RANK}, raw_balance DESC, customer_id, holder_id LIMIT 200"""
