"""Churn trends over a trailing window of the 52-week exit axis.

``weeks`` is one of 4, 8, 13, 26 or 52 (default 13); the window keeps Churned
holders whose exit_week is at least ``53 - weeks``.  On the stored table the
status filter prunes to the Churned partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.functions import sqltext as S
from keepwell.functions.exprs import in_churn_window, mean_rounded, pct_of
from keepwell.plans.build import retention

WINDOWS = (4, 8, 13, 26, 52)


def churned_in(spark: SparkSession, source, weeks: int = 13, as_of=None) -> DataFrame:
    """Churned holders whose exit week falls in the trailing ``weeks``."""
    if int(weeks) not in WINDOWS:
        raise ValueError(f"weeks must be one of {WINDOWS}, got {weeks}")
    return retention(spark, source, as_of).filter(in_churn_window(int(weeks)))


def _count(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("churned"))


def weekly_churn(spark: SparkSession, source, weeks: int = 13, as_of=None) -> DataFrame:
    """Churned holders per exit week; weeks without churn are absent."""
    return _count(churned_in(spark, source, weeks, as_of), "exit_week").orderBy("exit_week")


def weekly_churn_by_exit_type(spark: SparkSession, source, weeks: int = 13, as_of=None) -> DataFrame:
    """Churned holders per exit week and exit reason; missing pairs are absent."""
    return (_count(churned_in(spark, source, weeks, as_of), "exit_week", "exit_type")
            .orderBy("exit_week", F.col("exit_type").asc_nulls_last()))


def weekly_churn_by_segment(spark: SparkSession, source, weeks: int = 13, as_of=None) -> DataFrame:
    """Churned holders per exit week and segment; missing pairs are absent."""
    return (_count(churned_in(spark, source, weeks, as_of), "exit_week", "segment")
            .orderBy("exit_week", F.col("segment").asc_nulls_last()))


def churn_by_branch(spark: SparkSession, source, weeks: int = 13, as_of=None) -> DataFrame:
    """Churned holders per branch over the window, most first."""
    return (_count(churned_in(spark, source, weeks, as_of), "branch")
            .orderBy(F.col("churned").desc(), F.col("branch").asc_nulls_last()))


def churn_by_exit_type(spark: SparkSession, source, weeks: int = 13, as_of=None) -> DataFrame:
    """Churned holders per exit reason over the window, most first."""
    return (_count(churned_in(spark, source, weeks, as_of), "exit_type")
            .orderBy(F.col("churned").desc(), F.col("exit_type").asc_nulls_last()))


def churn_summary_kpis(spark: SparkSession, source, weeks: int = 13, as_of=None) -> DataFrame:
    """One row: churned count, % with a loan, mean signal count and mean per week of the window.

    The weekly mean divides by the window length, not by the weeks that had churn.
    """
    n = F.count(F.lit(1))
    return churned_in(spark, source, weeks, as_of).agg(
        n.alias("total_churned"),
        pct_of(F.sum("has_loan"), n).alias("pct_with_loans"),
        mean_rounded(F.sum("risk_signal_count"), n, 1).alias("avg_signal_count"),
        mean_rounded(n, F.lit(int(weeks)), 1).alias("avg_per_week"),
    )


DRILL_DIMS = {"exit_type": "exit_type", "branch": "branch", "week": "exit_week", "segment": "segment"}
DRILL_COLUMNS = ["customer_id", "segment", "account_type", "branch", "exit_type", "exit_week", "tenure_years",
                 "risk_signal_count", "has_loan", "nps_score"]


def churned_customer_drill(spark: SparkSession, source, weeks: int = 13, dim: str | None = None,
                           value=None, limit: int = 200, as_of=None) -> DataFrame:
    """Churned holders of the window behind a clicked bar, longest-tenured first.

    ``dim`` is exit_type, branch, week or segment; no dimension (or an unknown
    one) adds no filter.
    """
    rows = churned_in(spark, source, weeks, as_of)
    col = DRILL_DIMS.get(dim) if dim else None
    if col is not None and value is not None:
        v = F.lit(int(value)) if col == "exit_week" else F.lit(value)
        rows = rows.filter(F.col(col) == v)
    return (rows.orderBy(F.col("tenure_years").desc_nulls_last(), "customer_id", "holder_id").limit(limit)
            .select(DRILL_COLUMNS))


# Reference SQL (DuckDB, over the ``customers`` CTE) of each query at its default window of 13 weeks.
_CH13 = "customer_status = 'Churned' AND exit_week >= 40"
WEEKLY_CHURN_SQL = f"""
SELECT exit_week, count(*) AS churned FROM customers WHERE {_CH13} GROUP BY exit_week ORDER BY exit_week"""
WEEKLY_CHURN_BY_EXIT_TYPE_SQL = f"""
SELECT exit_week, exit_type, count(*) AS churned FROM customers WHERE {_CH13}
GROUP BY exit_week, exit_type ORDER BY exit_week, exit_type ASC NULLS LAST"""
WEEKLY_CHURN_BY_SEGMENT_SQL = f"""
SELECT exit_week, segment, count(*) AS churned FROM customers WHERE {_CH13}
GROUP BY exit_week, segment ORDER BY exit_week, segment ASC NULLS LAST"""
CHURN_BY_BRANCH_SQL = f"""
SELECT branch, count(*) AS churned FROM customers WHERE {_CH13}
GROUP BY branch ORDER BY churned DESC, branch ASC NULLS LAST"""
CHURN_BY_EXIT_TYPE_SQL = f"""
SELECT exit_type, count(*) AS churned FROM customers WHERE {_CH13}
GROUP BY exit_type ORDER BY churned DESC, exit_type ASC NULLS LAST"""
CHURN_SUMMARY_KPIS_SQL = f"""
SELECT count(*) AS total_churned,
       {S.pct('sum(has_loan)', 'count(*)')} AS pct_with_loans,
       {S.mean_int('sum(risk_signal_count)', 'count(*)', 1)} AS avg_signal_count,
       {S.mean_int('count(*)', '13', 1)} AS avg_per_week
FROM customers WHERE {_CH13}"""
CHURNED_CUSTOMER_DRILL_SQL = f"""
SELECT customer_id, segment, account_type, branch, exit_type, exit_week, tenure_years, risk_signal_count,
       has_loan, nps_score
FROM customers WHERE {_CH13} ORDER BY tenure_years DESC NULLS LAST, customer_id, holder_id LIMIT 200"""
