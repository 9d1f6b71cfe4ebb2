"""The retention call list: who to call first, why, and what to offer.

Signal labels and recommended actions are column expressions (``concat_ws`` and
``coalesce`` over ``when``), so the list is computed inside whole-stage codegen
with no Python per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepwell.functions import sqltext as S
from keepwell.functions.exprs import AT_RISK_LEVELS, is_live, risk_rank, round_money
from keepwell.plans.build import retention
from keepwell.sources import store

ALL = "All"

CALL_LIST_COLUMNS = ["customer_id", "branch", "segment", "account_type", "customer_status", "risk_level",
                     "risk_signal_count", "balance", "tenure_years", "days_since_txn", "nps_score",
                     "complaint_count", "sig_salary_diverted", "sig_txn_inactive", "sig_low_balance",
                     "sig_complaints", "sig_digital_inactive", "sig_fd_maturing", "sig_low_nps"]

# Call-list labels of the warning signals, in display order.
SIGNAL_TEXT = [
    ("sig_salary_diverted", "💸 Salary Diverted"),
    ("sig_txn_inactive", "💤 Txn Inactive"),
    ("sig_low_balance", "📉 Low Balance"),
    ("sig_complaints", "⚠️ Complaints"),
    ("sig_digital_inactive", "📵 Digital Inactive"),
    ("sig_fd_maturing", "📅 FD Maturing"),
    ("sig_low_nps", "😞 Low NPS"),
]
NO_SIGNALS = "—"

# Recommended action per signal, highest priority first.
ACTIONS = [
    ("sig_salary_diverted", "Call customer — offer salary account benefit / loyalty reward"),
    ("sig_fd_maturing", "Proactive FD renewal call — offer preferred rate"),
    ("sig_complaints", "Escalate to branch manager — resolve complaint within 48hrs"),
    ("sig_low_balance", "RM visit — explore financial difficulties or competitor offer"),
    ("sig_txn_inactive", "Send reactivation offer — cashback or fee waiver"),
    ("sig_digital_inactive", "Offer digital onboarding session — simplify app usage"),
    ("sig_low_nps", "Service recovery call — understand dissatisfaction root cause"),
]
MONITOR = "Monitor — no urgent action"

# Display badge per risk level.
RISK_BADGES = {"High": "🔴 High", "Medium": "🟠 Medium", "Low": "🟡 Low", "Safe": "🟢 Safe"}


def signals_text(carried: Callable[[str], Column] = lambda c: F.col(c) == 1) -> Column:
    """Comma-joined labels of the signals a holder carries (or that ``carried`` is true for), '—' when none."""
    joined = F.concat_ws(", ", *[F.when(carried(c), F.lit(label)) for c, label in SIGNAL_TEXT])
    return F.when(joined == "", F.lit(NO_SIGNALS)).otherwise(joined)


def top_action() -> Column:
    """Recommended action for the highest-priority signal the holder carries."""
    return F.coalesce(*[F.when(F.col(c) == 1, F.lit(text)) for c, text in ACTIONS], F.lit(MONITOR))


def risk_badge() -> Column:
    """Display badge of the risk level."""
    r = F.col("risk_level")
    expr = F.lit(None).cast("string")
    for level, badge in reversed(list(RISK_BADGES.items())):
        expr = F.when(r == level, badge).otherwise(expr)
    return expr


def call_list(spark: SparkSession, source, branch: str = ALL, segment: str = ALL, account_type: str = ALL,
              levels=tuple(AT_RISK_LEVELS), limit: int = 500, as_of=None) -> DataFrame:
    """Live holders passing the filters, riskiest and richest (rounded balance) first.

    ``levels`` is a set of risk levels; an empty set keeps every level.
    """
    rows = retention(spark, source, as_of).filter(is_live())
    for col, val in (("branch", branch), ("segment", segment), ("account_type", account_type)):
        if val != ALL:
            rows = rows.filter(F.col(col) == F.lit(val))
    levels = list(levels or [])
    if levels:
        rows = rows.filter(F.col("risk_level").isin(*levels))
    return (rows.withColumn("balance", round_money("balance"))
            .orderBy(risk_rank(), F.col("balance").desc(), "customer_id", "holder_id").limit(limit)
            .select(CALL_LIST_COLUMNS))


def call_list_signal_text(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per holder, the labels of the signals carried."""
    return retention(spark, source, as_of).select("holder_id", "customer_id", signals_text().alias("signals"))


def call_list_top_action(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per holder, the recommended retention action."""
    return retention(spark, source, as_of).select("holder_id", "customer_id", top_action().alias("action"))


def call_list_summary(spark: SparkSession, source, branch: str = ALL, segment: str = ALL,
                      account_type: str = ALL, levels=tuple(AT_RISK_LEVELS), as_of=None) -> DataFrame:
    """Counts and exposed deposits over the capped list itself (holders past the cap not counted)."""
    lst = call_list(spark, source, branch, segment, account_type, levels, as_of=as_of)
    r = F.col("risk_level")
    return lst.agg(
        F.count(F.lit(1)).alias("listed"),
        F.count(F.when(r == "High", 1)).alias("high"),
        F.count(F.when(r == "Medium", 1)).alias("medium"),
        F.sum(F.when(r.isin(*AT_RISK_LEVELS), F.col("balance").cast("decimal(38,2)"))).cast("double")
        .alias("deposits_exposed"),
    )


def display_table(lst: DataFrame, extra: list | None = None) -> DataFrame:
    """The call list as shown to branch staff: badges, formatted balance, signals and action."""
    return lst.select(*(extra or []),
        "customer_id", "branch", "segment",
        F.col("account_type").alias("account"),
        F.col("customer_status").alias("status"),
        risk_badge().alias("risk"),
        F.format_number(F.col("balance").cast("long"), 0).alias("balance"),
        "days_since_txn",
        signals_text().alias("signals"),
        top_action().alias("recommended_action"),
    )


def export_file_name(branch: str) -> str:
    """File name of a branch's call-list export (blanks become '_')."""
    return f"action_list_{branch.replace(' ', '_')}.csv"


def call_list_export(spark: SparkSession, source, out_dir: str | None = None, branch: str = ALL,
                     segment: str = ALL, account_type: str = ALL, levels=tuple(AT_RISK_LEVELS),
                     as_of=None) -> DataFrame:
    """Write the display table as one UTF-8 CSV file ``action_list_<branch>.csv`` and return it.

    An empty list writes nothing and says so.  Without ``out_dir`` the file
    goes to a new folder under the checkpoint folder.  The list is capped at
    500 rows, so writing it through one task is fine.
    """
    table = display_table(call_list(spark, source, branch, segment, account_type, levels, as_of=as_of))
    # computed once: staged with its display position, then read back in that order
    staged = store.stage(spark, table.coalesce(1).withColumn("_pos", F.monotonically_increasing_id()), "call-list")
    table = staged.orderBy("_pos").drop("_pos")
    if table.isEmpty():
        print("No customers match the selected filters; nothing exported.")
        return table
    target_dir = out_dir or f"{store.work_root(spark)}/keepwell-exports/{store.new_version_name()}"
    path = store.export_single_csv(spark, table, target_dir, export_file_name(branch))
    print(f"Call list written to {path}")
    return table


# Reference SQL (DuckDB, over the ``customers`` CTE) at the default filters (all branches, High and Medium).
CALL_LIST_SQL = f"""
SELECT {", ".join(CALL_LIST_COLUMNS)} FROM (
    SELECT * REPLACE ({S.round0('balance')} AS balance) FROM customers
    WHERE {S.LIVE} AND risk_level IN ('High', 'Medium')) q
ORDER BY {S.RISK_RANK}, balance DESC, customer_id, holder_id LIMIT 500"""

_SIGNALS_TEXT_SQL = ("coalesce(nullif(concat_ws(', ', "
                     + ", ".join(f"CASE WHEN {c} = 1 THEN '{label}' END" for c, label in SIGNAL_TEXT)
                     + f"), ''), '{NO_SIGNALS}')")
_TOP_ACTION_SQL = ("CASE " + " ".join(f"WHEN {c} = 1 THEN '{text}'" for c, text in ACTIONS)
                   + f" ELSE '{MONITOR}' END")

CALL_LIST_SIGNAL_TEXT_SQL = f"SELECT holder_id, customer_id, {_SIGNALS_TEXT_SQL} AS signals FROM customers"
CALL_LIST_TOP_ACTION_SQL = f"SELECT holder_id, customer_id, {_TOP_ACTION_SQL} AS action FROM customers"

CALL_LIST_SUMMARY_SQL = f"""
SELECT count(*) AS listed, count(*) FILTER (WHERE risk_level = 'High') AS high,
       count(*) FILTER (WHERE risk_level = 'Medium') AS medium,
       CAST(sum({S.money('balance')}) FILTER (WHERE risk_level IN ('High', 'Medium')) AS DOUBLE) AS deposits_exposed
FROM ({CALL_LIST_SQL}) l"""

CALL_LIST_EXPORT_SQL = f"""
SELECT customer_id, branch, segment, account_type AS account, customer_status AS status,
       CASE risk_level {" ".join(f"WHEN '{k}' THEN '{v}'" for k, v in RISK_BADGES.items())} END AS risk,
       format('{{:,}}', CAST(balance AS BIGINT)) AS balance, days_since_txn,
       {_SIGNALS_TEXT_SQL} AS signals, {_TOP_ACTION_SQL} AS recommended_action
FROM ({CALL_LIST_SQL}) l"""


def call_lists_by_branch(spark: SparkSession, source, out_dir: str | None = None, levels=tuple(AT_RISK_LEVELS),
                         limit: int = 500, as_of=None) -> DataFrame:
    """Every branch's call list in one pass, written as one CSV folder per branch.

    Rank within a branch follows the single-branch list (riskiest, then richest
    rounded balance, then customer id).  ``row_number() <= limit`` over a
    branch window lets Spark keep only each branch's top rows on the map side
    before the shuffle, so a branch with a huge share of holders is no hot
    task.  Holders without a home branch form their own list.  Returns the
    display rows with ``branch`` and ``position``.
    """
    rows = retention(spark, source, as_of).filter(is_live())
    levels = list(levels or [])
    if levels:
        rows = rows.filter(F.col("risk_level").isin(*levels))
    ranked = rows.withColumn("balance", round_money("balance")).withColumn(
        "position", F.row_number().over(Window.partitionBy("branch").orderBy(
            risk_rank(), F.col("balance").desc(), "customer_id", "holder_id")))
    top = ranked.filter(F.col("position") <= limit)
    table = display_table(top, extra=[F.col("position").cast("long").alias("position")])
    staged = store.stage(spark, table, "branch-call-lists")
    target = out_dir or f"{store.work_root(spark)}/keepwell-exports/{store.new_version_name()}"
    (staged.repartition("branch").sortWithinPartitions("branch", "position").write
     .partitionBy("branch").option("header", True).option("encoding", "UTF-8").csv(target))
    return staged.orderBy(F.col("branch").asc_nulls_last(), "position")

CALL_LISTS_BY_BRANCH_SQL = f"""
SELECT CAST(position AS BIGINT) AS position, customer_id, branch, segment, account_type AS account,
       customer_status AS status,
       CASE risk_level {" ".join(f"WHEN '{k}' THEN '{v}'" for k, v in RISK_BADGES.items())} END AS risk,
       format('{{:,}}', CAST(balance AS BIGINT)) AS balance, days_since_txn,
       {_SIGNALS_TEXT_SQL} AS signals, {_TOP_ACTION_SQL} AS recommended_action
FROM (
    SELECT *, row_number() OVER (PARTITION BY branch ORDER BY {S.RISK_RANK}, balance DESC, customer_id, holder_id)
           AS position
    FROM (SELECT * REPLACE ({S.round0('balance')} AS balance) FROM customers
          WHERE {S.LIVE} AND risk_level IN ('High', 'Medium')) q) r
WHERE position <= 500
ORDER BY branch ASC NULLS LAST, position"""
