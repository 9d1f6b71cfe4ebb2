"""Named questions analysts ask of the retention table, as parameterised DataFrame queries.

Each answers one plain-language question ("which branch has the most at-risk
holders?") with a fixed, tested reading.  Lists are capped at 200 rows and sort
on a unique tail (customer_id, holder_id) so a cap never cuts between ties at
random.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.functions import sqltext as S
from keepwell.functions.exprs import (in_churn_window, is_at_risk, is_live, mean_rounded, pct_of, risk_order_rank,
                                      round_money)
from keepwell.plans.build import retention

CAP = 200


def _r(spark: SparkSession, source, as_of) -> DataFrame:
    return retention(spark, source, as_of)


def _in_branch(df: DataFrame, branch: str | None) -> DataFrame:
    """Rows of one branch; None keeps every branch."""
    return df if branch is None else df.filter(F.col("branch") == F.lit(branch))


def high_risk_in_branch(spark: SparkSession, source, branch: str | None = None, as_of=None) -> DataFrame:
    """High-risk live holders of a branch, largest deposits first."""
    rows = _in_branch(_r(spark, source, as_of).filter(is_live() & (F.col("risk_level") == "High")), branch)
    return (rows.orderBy(F.col("balance").desc(), "customer_id", "holder_id").limit(CAP)
            .select("customer_id", "branch", "segment", "account_type",
                    round_money("balance").alias("balance"), "risk_signal_count"))


def branch_most_at_risk(spark: SparkSession, source, as_of=None) -> DataFrame:
    """The branch with the most at-risk live holders (ties to the smaller name)."""
    g = (_r(spark, source, as_of).filter(is_live()).groupBy("branch")
         .agg(F.count(F.when(is_at_risk(), 1)).alias("at_risk")))
    return g.orderBy(F.col("at_risk").desc(), F.col("branch").asc_nulls_last()).limit(1)


def hni_balance_by_risk(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Mean balance of HNI holders per risk level, churned holders included."""
    n = F.count(F.lit(1))
    return (_r(spark, source, as_of).filter(F.col("segment") == "HNI").groupBy("risk_level")
            .agg(mean_rounded(F.sum(F.col("balance").cast("decimal(38,2)")), n, 0).alias("avg_balance"),
                 n.alias("customers"))
            .orderBy(risk_order_rank()))


def churned_with_loan(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Churned holders who still owe on a loan, largest loan first (capped at 200)."""
    rows = _r(spark, source, as_of).filter((F.col("customer_status") == "Churned") & (F.col("has_loan") == 1))
    return (rows.orderBy(F.col("loan_outstanding").desc(), "customer_id", "holder_id").limit(CAP)
            .select("customer_id", "branch", "segment", "exit_type", "exit_week",
                    round_money("loan_outstanding").alias("loan_outstanding")))


def inactive_per_segment(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Inactive holders per segment, most first."""
    return (_r(spark, source, as_of).filter(F.col("customer_status") == "Inactive").groupBy("segment")
            .agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.col("customers").desc(), F.col("segment").asc_nulls_last()))


def top_high_risk_loans(spark: SparkSession, source, k: int = 10, as_of=None) -> DataFrame:
    """The ``k`` High-risk holders with the largest loan outstanding."""
    rows = _r(spark, source, as_of).filter(F.col("risk_level") == "High")
    return (rows.orderBy(F.col("loan_outstanding").desc(), "customer_id", "holder_id").limit(k)
            .select("customer_id", "branch", "segment", round_money("loan_outstanding").alias("loan_outstanding"),
                    round_money("balance").alias("balance")))


def attrition_rate_by_account_type(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Share of churned holders per primary account type, over every holder."""
    n = F.count(F.lit(1))
    return (_r(spark, source, as_of).groupBy("account_type")
            .agg(n.alias("customers"), pct_of(F.sum("attrition_flag"), n).alias("attrition_rate"))
            .orderBy(F.col("attrition_rate").desc(), F.col("account_type").asc_nulls_last()))


def active_with_many_complaints(spark: SparkSession, source, n: int = 4, as_of=None) -> DataFrame:
    """Active holders with at least ``n`` open complaints (4 = 'more than 3', 3 = '3 or more')."""
    rows = _r(spark, source, as_of).filter((F.col("customer_status") == "Active") & (F.col("complaint_count") >= n))
    return (rows.orderBy(F.col("complaint_count").desc(), "customer_id", "holder_id").limit(CAP)
            .select("customer_id", "branch", "segment", "complaint_count", "nps_score", "risk_level",
                    round_money("balance").alias("balance")))


def high_risk_large_loans_in_branch(spark: SparkSession, source, branch: str | None = None, x: float = 10000,
                                    as_of=None) -> DataFrame:
    """Live High-risk holders of a branch (every branch when None) owing more than ``x`` on loans."""
    rows = _r(spark, source, as_of).filter(is_live() & (F.col("risk_level") == "High")
                                           & (F.col("loan_outstanding") > F.lit(x)))
    rows = _in_branch(rows, branch)
    return (rows.orderBy(F.col("loan_outstanding").desc(), "customer_id", "holder_id").limit(CAP)
            .select("customer_id", "branch", "segment", round_money("balance").alias("balance"),
                    round_money("loan_outstanding").alias("loan_outstanding"), "risk_level"))


def inactive_sme_high_balance(spark: SparkSession, source, x: float = 50000, as_of=None) -> DataFrame:
    """Inactive SME holders with more than ``x`` on deposit, largest first."""
    rows = _r(spark, source, as_of).filter((F.col("customer_status") == "Inactive") & (F.col("segment") == "SME")
                                           & (F.col("balance") > F.lit(x)))
    return (rows.orderBy(F.col("balance").desc(), "customer_id", "holder_id").limit(CAP)
            .select("customer_id", "branch", round_money("balance").alias("balance"), "days_since_txn",
                    "risk_level"))


def top_at_risk_hni_loans(spark: SparkSession, source, k: int = 10, as_of=None) -> DataFrame:
    """The ``k`` at-risk HNI holders with the largest loan outstanding."""
    rows = _r(spark, source, as_of).filter((F.col("segment") == "HNI") & is_at_risk())
    return (rows.orderBy(F.col("loan_outstanding").desc(), "customer_id", "holder_id").limit(k)
            .select("customer_id", "branch", "segment", round_money("balance").alias("balance"),
                    round_money("loan_outstanding").alias("loan_outstanding"), "risk_level"))


def branch_highest_risk_rate(spark: SparkSession, source, as_of=None) -> DataFrame:
    """The branch with the highest at-risk share of its live holders."""
    g = (_r(spark, source, as_of).filter(is_live()).groupBy("branch")
         .agg(F.count(F.when(is_at_risk(), 1)).alias("at_risk"), F.count(F.lit(1)).alias("total"))
         .withColumn("risk_pct", pct_of(F.col("at_risk"), F.col("total"))))
    return (g.orderBy(F.col("risk_pct").desc(), F.col("at_risk").desc(), F.col("branch").asc_nulls_last())
            .limit(1).select("branch", "at_risk", "total", "risk_pct"))


def high_risk_per_branch(spark: SparkSession, source, as_of=None) -> DataFrame:
    """High-risk holders per branch, most first."""
    return (_r(spark, source, as_of).filter(F.col("risk_level") == "High").groupBy("branch")
            .agg(F.count(F.lit(1)).alias("high_risk"))
            .orderBy(F.col("high_risk").desc(), F.col("branch").asc_nulls_last()))


def balance_by_risk_and_segment(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Mean balance and holder count per (risk level, segment), churned holders included."""
    n = F.count(F.lit(1))
    return (_r(spark, source, as_of).groupBy("risk_level", "segment")
            .agg(mean_rounded(F.sum(F.col("balance").cast("decimal(38,2)")), n, 0).alias("avg_balance"),
                 n.alias("customers"))
            .orderBy(risk_order_rank(), F.col("segment").asc_nulls_last()))


def active_salary_diverted_count(spark: SparkSession, source, as_of=None) -> DataFrame:
    """How many Active holders have their salary diverted."""
    return _r(spark, source, as_of).agg(
        F.count(F.when((F.col("salary_diverted") == 1) & (F.col("customer_status") == "Active"), 1))
        .alias("customers"))


def inactive_fd_maturing_share(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Inactive holders and the share of them with a fixed deposit maturing within 30 days."""
    n = F.count(F.lit(1))
    return (_r(spark, source, as_of).filter(F.col("customer_status") == "Inactive")
            .agg(n.alias("inactive"), pct_of(F.sum("sig_fd_maturing"), n).alias("fd_maturing_pct")))


def recent_salary_diversion_exits(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Holders who left through salary diversion in the last 26 weeks."""
    rows = _r(spark, source, as_of).filter(in_churn_window(26) & (F.col("exit_type") == "Salary Diversion"))
    return (rows.orderBy(F.col("exit_week").desc(), "customer_id", "holder_id").limit(CAP)
            .select("customer_id", "branch", "segment", "account_type", "exit_week"))


def exits_with_many_signals(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Churned holders who carried three or more warning signals, most signals first."""
    rows = _r(spark, source, as_of).filter((F.col("customer_status") == "Churned")
                                           & (F.col("risk_signal_count") >= 3))
    return (rows.orderBy(F.col("risk_signal_count").desc(), "customer_id", "holder_id").limit(CAP)
            .select("customer_id", "branch", "exit_type", "exit_week", "risk_signal_count"))


def branch_most_recent_diversions(spark: SparkSession, source, as_of=None) -> DataFrame:
    """The branch with the most salary-diversion exits in the last four weeks."""
    rows = _r(spark, source, as_of).filter(in_churn_window(4) & (F.col("exit_type") == "Salary Diversion"))
    return (rows.groupBy("branch").agg(F.count(F.lit(1)).alias("exits"))
            .orderBy(F.col("exits").desc(), F.col("branch").asc_nulls_last()).limit(1))


# Reference SQL (DuckDB, over the ``customers`` CTE) of each question at its default parameters.
HIGH_RISK_IN_BRANCH_SQL = f"""
SELECT customer_id, branch, segment, account_type, {S.round0('raw_balance')} AS balance, risk_signal_count
FROM (SELECT *, balance AS raw_balance FROM customers WHERE {S.LIVE} AND risk_level = 'High') q
ORDER BY raw_balance DESC, customer_id, holder_id LIMIT 200"""
BRANCH_MOST_AT_RISK_SQL = f"""
SELECT branch, count(*) FILTER (WHERE {S.AT_RISK}) AS at_risk FROM customers WHERE {S.LIVE}
GROUP BY branch ORDER BY at_risk DESC, branch ASC NULLS LAST LIMIT 1"""
HNI_BALANCE_BY_RISK_SQL = f"""
SELECT risk_level, {S.mean_money(f"sum({S.money('balance')})", 'count(*)')} AS avg_balance, count(*) AS customers
FROM customers WHERE segment = 'HNI' GROUP BY risk_level ORDER BY {S.RISK_ORDER}"""
CHURNED_WITH_LOAN_SQL = f"""
SELECT customer_id, branch, segment, exit_type, exit_week, {S.round0('raw_loan')} AS loan_outstanding
FROM (SELECT *, loan_outstanding AS raw_loan FROM customers WHERE customer_status = 'Churned' AND has_loan = 1) q
ORDER BY raw_loan DESC, customer_id, holder_id LIMIT 200"""
INACTIVE_PER_SEGMENT_SQL = """
SELECT segment, count(*) AS customers FROM customers WHERE customer_status = 'Inactive'
GROUP BY segment ORDER BY customers DESC, segment ASC NULLS LAST"""
TOP_HIGH_RISK_LOANS_SQL = f"""
SELECT customer_id, branch, segment, {S.round0('raw_loan')} AS loan_outstanding, {S.round0('balance')} AS balance
FROM (SELECT *, loan_outstanding AS raw_loan FROM customers WHERE risk_level = 'High') q
ORDER BY raw_loan DESC, customer_id, holder_id LIMIT 10"""
ATTRITION_RATE_BY_ACCOUNT_TYPE_SQL = f"""
SELECT account_type, count(*) AS customers, {S.pct('sum(attrition_flag)', 'count(*)')} AS attrition_rate
FROM customers GROUP BY account_type ORDER BY attrition_rate DESC, account_type ASC NULLS LAST"""
ACTIVE_WITH_MANY_COMPLAINTS_SQL = f"""
SELECT customer_id, branch, segment, complaint_count, nps_score, risk_level, {S.round0('balance')} AS balance
FROM customers WHERE customer_status = 'Active' AND complaint_count >= 4
ORDER BY complaint_count DESC, customer_id, holder_id LIMIT 200"""
HIGH_RISK_LARGE_LOANS_IN_BRANCH_SQL = f"""
SELECT customer_id, branch, segment, {S.round0('balance')} AS balance, {S.round0('raw_loan')} AS loan_outstanding,
       risk_level
FROM (SELECT *, loan_outstanding AS raw_loan FROM customers
      WHERE {S.LIVE} AND risk_level = 'High' AND loan_outstanding > 10000) q
ORDER BY raw_loan DESC, customer_id, holder_id LIMIT 200"""
INACTIVE_SME_HIGH_BALANCE_SQL = f"""
SELECT customer_id, branch, {S.round0('raw_balance')} AS balance, days_since_txn, risk_level
FROM (SELECT *, balance AS raw_balance FROM customers
      WHERE customer_status = 'Inactive' AND segment = 'SME' AND balance > 50000) q
ORDER BY raw_balance DESC, customer_id, holder_id LIMIT 200"""
TOP_AT_RISK_HNI_LOANS_SQL = f"""
SELECT customer_id, branch, segment, {S.round0('balance')} AS balance, {S.round0('raw_loan')} AS loan_outstanding,
       risk_level
FROM (SELECT *, loan_outstanding AS raw_loan FROM customers WHERE segment = 'HNI' AND {S.AT_RISK}) q
ORDER BY raw_loan DESC, customer_id, holder_id LIMIT 10"""
BRANCH_HIGHEST_RISK_RATE_SQL = f"""
SELECT branch, at_risk, total, {S.pct('at_risk', 'total')} AS risk_pct FROM (
    SELECT branch, count(*) FILTER (WHERE {S.AT_RISK}) AS at_risk, count(*) AS total
    FROM customers WHERE {S.LIVE} GROUP BY branch) g
ORDER BY risk_pct DESC, at_risk DESC, branch ASC NULLS LAST LIMIT 1"""
HIGH_RISK_PER_BRANCH_SQL = """
SELECT branch, count(*) AS high_risk FROM customers WHERE risk_level = 'High'
GROUP BY branch ORDER BY high_risk DESC, branch ASC NULLS LAST"""
BALANCE_BY_RISK_AND_SEGMENT_SQL = f"""
SELECT risk_level, segment, {S.mean_money(f"sum({S.money('balance')})", 'count(*)')} AS avg_balance,
       count(*) AS customers
FROM customers GROUP BY risk_level, segment ORDER BY {S.RISK_ORDER}, segment ASC NULLS LAST"""
ACTIVE_SALARY_DIVERTED_COUNT_SQL = """
SELECT count(*) FILTER (WHERE salary_diverted = 1 AND customer_status = 'Active') AS customers FROM customers"""
INACTIVE_FD_MATURING_SHARE_SQL = f"""
SELECT count(*) AS inactive, {S.pct('sum(sig_fd_maturing)', 'count(*)')} AS fd_maturing_pct
FROM customers WHERE customer_status = 'Inactive'"""
RECENT_SALARY_DIVERSION_EXITS_SQL = """
SELECT customer_id, branch, segment, account_type, exit_week FROM customers
WHERE customer_status = 'Churned' AND exit_week >= 27 AND exit_type = 'Salary Diversion'
ORDER BY exit_week DESC, customer_id, holder_id LIMIT 200"""
EXITS_WITH_MANY_SIGNALS_SQL = """
SELECT customer_id, branch, exit_type, exit_week, risk_signal_count FROM customers
WHERE customer_status = 'Churned' AND risk_signal_count >= 3
ORDER BY risk_signal_count DESC, customer_id, holder_id LIMIT 200"""
BRANCH_MOST_RECENT_DIVERSIONS_SQL = """
SELECT branch, count(*) AS exits FROM customers
WHERE customer_status = 'Churned' AND exit_week >= 49 AND exit_type = 'Salary Diversion'
GROUP BY branch ORDER BY exits DESC, branch ASC NULLS LAST LIMIT 1"""
