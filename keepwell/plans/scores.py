"""Per-holder rule outputs and propensity scores, as views of the retention table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keepwell.operators.rules import closure_score, non_renewal_score
from keepwell.plans.build import retention
from keepwell.sources.schemas import SIGNAL_COLUMNS


def retention_rules(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Status, the seven signals, signal count, risk level, exit reason and attrition flag."""
    return retention(spark, source, as_of).select(
        "holder_id", "customer_status", *SIGNAL_COLUMNS, "risk_signal_count", "risk_level", "exit_type",
        "attrition_flag")


def holder_exit_week(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per holder, the week of the trailing year in which a churned holder left (0 otherwise)."""
    return retention(spark, source, as_of).select("holder_id", "exit_week")


def closure_propensity_score(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per holder, the rule-based propensity to close the account."""
    return retention(spark, source, as_of).select("holder_id", "customer_id",
                                                  closure_score().alias("closure_score"))


def non_renewal_propensity(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per holder, the propensity that a single-product FD/RD is not renewed (null otherwise)."""
    return retention(spark, source, as_of).select("holder_id", "customer_id",
                                                  non_renewal_score().alias("non_renewal_score"))


# Reference SQL (DuckDB, over the ``customers`` CTE).
RETENTION_RULES_SQL = ("SELECT holder_id, customer_status, " + ", ".join(SIGNAL_COLUMNS)
                       + ", risk_signal_count, risk_level, exit_type, attrition_flag FROM customers")
HOLDER_EXIT_WEEK_SQL = "SELECT holder_id, exit_week FROM customers"
CLOSURE_PROPENSITY_SCORE_SQL = """
SELECT holder_id, customer_id,
       CAST(4 + CASE WHEN nps_score < 30 THEN 5 ELSE 0 END + CASE WHEN complaint_count >= 2 THEN 4 ELSE 0 END
            + CASE WHEN tenure_years <= 2 THEN 2 ELSE 0 END AS DOUBLE) / 100 AS closure_score
FROM customers"""
NON_RENEWAL_SCORE_SQL = """
SELECT holder_id, customer_id,
       CASE WHEN account_type IN ('FD', 'RD') AND num_products = 1 AND tenure_years IS NOT NULL
                 AND nps_score IS NOT NULL
            THEN CAST(least(350, greatest(50, 200 - 10 * tenure_years - nps_score)) AS DOUBLE) / 1000 END
           AS non_renewal_score
FROM customers"""
