"""Cold runs of the three dashboard reports, each over one cached copy of the table.

A report reads the retention table once into the executor cache and answers
all of its panels from that copy; the panels come back together as one long
table (panel, key, value) so a single action runs the whole report.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.plans import drivers, portfolio, trends
from keepwell.plans.build import retention


def _long(panel: str, df: DataFrame, key_cols: list[str], value_cols: list[str]) -> DataFrame:
    """One panel as (panel, key, measure, value) rows."""
    key: Column = (F.concat_ws(" | ", *[F.coalesce(F.col(k).cast("string"), F.lit("(none)")) for k in key_cols])
                   if key_cols else F.lit(""))
    pairs = F.array(*[F.struct(F.lit(v).alias("measure"), F.col(v).cast("double").alias("value"))
                      for v in value_cols])
    return df.select(F.lit(panel).alias("panel"), key.alias("key"), F.inline(pairs))


def cached(spark: SparkSession, source, as_of=None) -> DataFrame:
    """The retention table pinned in executor memory (spilling to disk) for the report run.

    A table built in this session is pinned already; a table passed in is
    pinned here and stays pinned until the caller unpersists it.
    """
    r = retention(spark, source, as_of)
    return r if r.is_cached else r.persist(StorageLevel.MEMORY_AND_DISK)


def overview_report(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Headline figures, risk levels, three at-risk breakdowns, signal shares and top balances."""
    r = cached(spark, source, as_of)
    parts = [
        _long("portfolio_summary", portfolio.portfolio_summary(spark, r), [],
              ["total_active", "at_risk_count", "deposits_exposed", "total_balance", "loan_exposed", "total_loan"]),
        _long("risk_level_counts", portfolio.risk_level_counts(spark, r), ["risk_level"], ["customers"]),
        _long("at_risk_breakdowns", portfolio.at_risk_breakdowns(spark, r), ["dimension", "value"],
              ["at_risk", "total", "risk_pct"]),
        _long("signal_frequency", portfolio.signal_frequency_long(spark, r), ["signal"], ["pct_customers"]),
        _long("top_high_risk_balances", portfolio.top_high_risk_balances(spark, r), ["customer_id", "segment"],
              ["balance"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def churn_trends_report(spark: SparkSession, source, weeks: int = 13, as_of=None) -> DataFrame:
    """Weekly series, breakdowns by reason, segment and branch, and headline churn figures."""
    r = cached(spark, source, as_of)
    parts = [
        _long("weekly_churn", trends.weekly_churn(spark, r, weeks), ["exit_week"], ["churned"]),
        _long("weekly_churn_by_exit_type", trends.weekly_churn_by_exit_type(spark, r, weeks),
              ["exit_week", "exit_type"], ["churned"]),
        _long("weekly_churn_by_segment", trends.weekly_churn_by_segment(spark, r, weeks),
              ["exit_week", "segment"], ["churned"]),
        _long("churn_by_branch", trends.churn_by_branch(spark, r, weeks), ["branch"], ["churned"]),
        _long("churn_by_exit_type", trends.churn_by_exit_type(spark, r, weeks), ["exit_type"], ["churned"]),
        _long("churn_summary_kpis", trends.churn_summary_kpis(spark, r, weeks), [],
              ["total_churned", "pct_with_loans", "avg_signal_count", "avg_per_week"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def risk_drivers_report(spark: SparkSession, source, segment: str = "All", branch: str = "All",
                        as_of=None) -> DataFrame:
    """Branch list, signal rates, score and complaint bands and three segment profiles."""
    r = cached(spark, source, as_of)
    parts = [
        _long("branch_list", drivers.branch_list(spark, r), ["branch"], ["position"]),
        _long("signal_risk_rates", drivers.signal_risk_rates(spark, r, segment, branch), ["signal"],
              ["at_risk_pct"]),
        _long("nps_band_risk", drivers.nps_band_risk(spark, r, segment, branch), ["nps_band"],
              ["at_risk_pct", "customers"]),
        _long("complaint_band_risk", drivers.complaint_band_risk(spark, r, segment, branch), ["complaints"],
              ["at_risk_pct", "customers"]),
        _long("segment_balance_profile", drivers.segment_balance_profile(spark, r, segment, branch),
              ["segment", "status"], ["avg_balance"]),
        _long("segment_activity_profile", drivers.segment_activity_profile(spark, r, segment, branch),
              ["segment", "status"], ["avg_days"]),
        _long("segment_products_profile", drivers.segment_products_profile(spark, r, segment, branch),
              ["segment", "status"], ["avg_products"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

