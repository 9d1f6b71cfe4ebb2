"""Risk drivers: which signals, score bands and complaint bands go with risk, per scope.

The scope is the live portfolio narrowed by an optional segment and branch
('All' means no filter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepwell.functions import sqltext as S
from keepwell.functions.exprs import (LOW_RISK_LEVELS, SIGNAL_LABELS, is_at_risk, is_live, mean_rounded, pct_of,
                                      risk_rank, round_money)
from keepwell.plans.build import retention
from keepwell.sources.schemas import SIGNAL_COLUMNS

ALL = "All"


def scope(spark: SparkSession, source, segment: str = ALL, branch: str = ALL, as_of=None) -> DataFrame:
    """Live holders, narrowed to one segment and one branch unless 'All'."""
    rows = retention(spark, source, as_of).filter(is_live())
    if segment != ALL:
        rows = rows.filter(F.col("segment") == F.lit(segment))
    if branch != ALL:
        rows = rows.filter(F.col("branch") == F.lit(branch))
    return rows


def branch_list(spark: SparkSession, source, as_of=None) -> DataFrame:
    """'All' at position 1, then every distinct branch of the table in code-point order.

    The distinct set is bounded by the branch reference list, so numbering it
    with one ordered window is cheap.
    """
    names = retention(spark, source, as_of).filter(F.col("branch").isNotNull()).select("branch").distinct()
    numbered = names.select((F.row_number().over(Window.orderBy("branch")) + 1).cast("long").alias("position"),
                            "branch")
    head = spark.range(1).select(F.lit(1).cast("long").alias("position"), F.lit(ALL).alias("branch"))
    return head.unionByName(numbered).orderBy("position")


def signal_risk_rates(spark: SparkSession, source, segment: str = ALL, branch: str = ALL, as_of=None) -> DataFrame:
    """Per signal, the % of holders carrying it who are at risk (null when nobody carries it)."""
    rows = scope(spark, source, segment, branch, as_of)
    ar = is_at_risk()
    aggs = []
    for c in SIGNAL_COLUMNS:
        aggs += [F.count(F.when((F.col(c) == 1) & ar, 1)).alias(f"{c}__ar"),
                 F.count(F.when(F.col(c) == 1, 1)).alias(f"{c}__n")]
    one = rows.agg(*aggs)
    pairs = [F.struct(F.lit(SIGNAL_LABELS[c]).alias("signal"),
                      pct_of(F.col(f"{c}__ar"), F.col(f"{c}__n")).alias("at_risk_pct")) for c in SIGNAL_COLUMNS]
    return (one.select(F.inline(F.array(*pairs)))
            .orderBy(F.col("at_risk_pct").asc_nulls_last(), "signal"))


# Recommend-score bands in chart order; the last one holds holders without a score.
NPS_BANDS = ["Detractor (≤30)", "Passive (31–70)", "Promoter (>70)", "Unknown"]


def nps_band() -> Column:
    """Recommend-score band label of a holder ('Unknown' without a score)."""
    s = F.col("nps_score")
    return (F.when(s.isNull(), NPS_BANDS[3]).when(s <= 30, NPS_BANDS[0])
            .when(s <= 70, NPS_BANDS[1]).otherwise(NPS_BANDS[2]))


def _band_rank(col: str, bands: list[str]) -> Column:
    expr = F.lit(len(bands) + 1)
    for i, b in reversed(list(enumerate(bands, start=1))):
        expr = F.when(F.col(col) == b, i).otherwise(expr)
    return expr


def _band_risk(rows: DataFrame, band: Column, name: str, bands: list[str]) -> DataFrame:
    return (rows.withColumn(name, band).groupBy(name)
            .agg(F.count(F.when(is_at_risk(), 1)).alias("ar"), F.count(F.lit(1)).alias("customers"))
            .select(name, pct_of(F.col("ar"), F.col("customers")).alias("at_risk_pct"), "customers")
            .orderBy(_band_rank(name, bands)))


def nps_band_risk(spark: SparkSession, source, segment: str = ALL, branch: str = ALL, as_of=None) -> DataFrame:
    """At-risk % and holder count per recommend-score band."""
    return _band_risk(scope(spark, source, segment, branch, as_of), nps_band(), "nps_band", NPS_BANDS)


COMPLAINT_BANDS = ["0", "1", "2", "3+"]


def complaint_band() -> Column:
    """Open-complaint band label: '0', '1', '2' or '3+'."""
    c = F.col("complaint_count")
    return F.when(c >= 3, "3+").otherwise(c.cast("string"))


def complaint_band_risk(spark: SparkSession, source, segment: str = ALL, branch: str = ALL,
                        as_of=None) -> DataFrame:
    """At-risk % and holder count per open-complaint band 0, 1, 2, 3+."""
    return _band_risk(scope(spark, source, segment, branch, as_of), complaint_band(), "complaints",
                      COMPLAINT_BANDS)


def _profile(rows: DataFrame, col: str, out: str, digits: int, exact_cast: str) -> DataFrame:
    """Per segment, rounded mean of ``col`` over at-risk rows and over Low/Safe rows, long form."""
    v = F.col(col).cast(exact_cast)
    safe = F.col("risk_level").isin(*LOW_RISK_LEVELS)
    g = rows.groupBy("segment").agg(
        F.sum(F.when(is_at_risk(), v)).alias("ar_sum"), F.count(F.when(is_at_risk(), 1)).alias("ar_n"),
        F.sum(F.when(safe, v)).alias("safe_sum"), F.count(F.when(safe, 1)).alias("safe_n"))
    pairs = F.array(
        F.struct(F.lit("At-Risk").alias("status"), mean_rounded(F.col("ar_sum"), F.col("ar_n"), digits).alias(out)),
        F.struct(F.lit("Safe").alias("status"), mean_rounded(F.col("safe_sum"), F.col("safe_n"), digits).alias(out)))
    return (g.select("segment", F.inline(pairs))
            .orderBy(F.col("segment").asc_nulls_last(), "status"))


def segment_balance_profile(spark: SparkSession, source, segment: str = ALL, branch: str = ALL,
                            as_of=None) -> DataFrame:
    """Mean balance (whole units) of at-risk vs Low/Safe live holders per segment."""
    return _profile(scope(spark, source, segment, branch, as_of), "balance", "avg_balance", 0, "decimal(38,2)")


def segment_activity_profile(spark: SparkSession, source, segment: str = ALL, branch: str = ALL,
                             as_of=None) -> DataFrame:
    """Mean days since the last own transaction, at-risk vs Low/Safe, per segment."""
    return _profile(scope(spark, source, segment, branch, as_of), "days_since_txn", "avg_days", 0, "long")


def segment_products_profile(spark: SparkSession, source, segment: str = ALL, branch: str = ALL,
                             as_of=None) -> DataFrame:
    """Mean product count (two decimals, exact half-up) at-risk vs Low/Safe, per segment."""
    return _profile(scope(spark, source, segment, branch, as_of), "num_products", "avg_products", 2, "long")


DRIVER_DRILL_COLUMNS = ["customer_id", "customer_status", "risk_level", "segment", "account_type", "balance",
                        "tenure_years", "days_since_txn", "nps_score", "complaint_count", "risk_signal_count"]

_LABEL_TO_SIGNAL = {label: c for c, label in SIGNAL_LABELS.items()}


def driver_filter(dim: str | None, value) -> Column | None:
    """Predicate of a clicked risk-driver bar; None for an unknown dimension or value."""
    if dim == "signal":
        c = value if value in SIGNAL_COLUMNS else _LABEL_TO_SIGNAL.get(value)
        return (F.col(c) == 1) if c else None
    if dim == "nps":
        s = F.col("nps_score")
        key = str(value).split(" ")[0] if value is not None else None
        return {"Detractor": s <= 30, "Passive": s.between(31, 70), "Promoter": s > 70}.get(key)
    if dim == "complaints":
        c = F.col("complaint_count")
        return {"0": c == 0, "1": c == 1, "2": c == 2, "3+": c >= 3}.get(str(value))
    return None


def driver_drill(spark: SparkSession, source, segment: str = ALL, branch: str = ALL, dim: str | None = "signal",
                 value="sig_low_nps", limit: int = 200, as_of=None) -> DataFrame:
    """Live holders behind a clicked risk-driver bar, riskiest and richest first."""
    rows = scope(spark, source, segment, branch, as_of)
    pred = driver_filter(dim, value)
    if pred is not None:
        rows = rows.filter(pred)
    return (rows.orderBy(risk_rank(), F.col("balance").desc(), "customer_id", "holder_id").limit(limit)
            .withColumn("balance", round_money("balance")).select(DRIVER_DRILL_COLUMNS))


# Reference SQL (DuckDB, over the ``customers`` CTE) of each query for segment and branch 'All'.
BRANCH_LIST_SQL = """
SELECT * FROM (
    SELECT CAST(1 AS BIGINT) AS position, 'All' AS branch
    UNION ALL
    SELECT CAST(row_number() OVER (ORDER BY branch) + 1 AS BIGINT), branch
    FROM (SELECT DISTINCT branch FROM customers WHERE branch IS NOT NULL) b) u
ORDER BY position"""

SIGNAL_RISK_RATES_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{SIGNAL_LABELS[c]}' AS signal, "
    f"{S.pct(f'count(*) FILTER (WHERE {c} = 1 AND {S.AT_RISK})', f'count(*) FILTER (WHERE {c} = 1)')} "
    f"AS at_risk_pct FROM customers WHERE {S.LIVE}" for c in SIGNAL_COLUMNS) + \
    "\n) u ORDER BY at_risk_pct ASC NULLS LAST, signal"

NPS_BAND_RISK_SQL = f"""
SELECT nps_band, {S.pct('ar', 'customers')} AS at_risk_pct, customers FROM (
    SELECT CASE WHEN nps_score IS NULL THEN 'Unknown' WHEN nps_score <= 30 THEN '{NPS_BANDS[0]}'
                WHEN nps_score <= 70 THEN '{NPS_BANDS[1]}' ELSE '{NPS_BANDS[2]}' END AS nps_band,
           count(*) FILTER (WHERE {S.AT_RISK}) AS ar, count(*) AS customers, min(nps_score) AS lo
    FROM customers WHERE {S.LIVE} GROUP BY 1) g
ORDER BY lo ASC NULLS LAST"""

COMPLAINT_BAND_RISK_SQL = f"""
SELECT complaints, {S.pct('ar', 'customers')} AS at_risk_pct, customers FROM (
    SELECT CASE WHEN complaint_count >= 3 THEN '3+' ELSE CAST(complaint_count AS VARCHAR) END AS complaints,
           count(*) FILTER (WHERE {S.AT_RISK}) AS ar, count(*) AS customers, min(complaint_count) AS lo
    FROM customers WHERE {S.LIVE} GROUP BY 1) g
ORDER BY lo"""


def _profile_sql(col: str, out: str, digits: int, is_money: bool) -> str:
    safe = "risk_level IN ('Low', 'Safe')"
    if is_money:
        ar = S.mean_money(f"sum({S.money(col)}) FILTER (WHERE {S.AT_RISK})", f"count(*) FILTER (WHERE {S.AT_RISK})")
        sf = S.mean_money(f"sum({S.money(col)}) FILTER (WHERE {safe})", f"count(*) FILTER (WHERE {safe})")
    else:
        ar = S.mean_int(f"sum({col}) FILTER (WHERE {S.AT_RISK})", f"count(*) FILTER (WHERE {S.AT_RISK})", digits)
        sf = S.mean_int(f"sum({col}) FILTER (WHERE {safe})", f"count(*) FILTER (WHERE {safe})", digits)
    return f"""
SELECT * FROM (
    SELECT segment, 'At-Risk' AS status, {ar} AS {out} FROM customers WHERE {S.LIVE} GROUP BY segment
    UNION ALL
    SELECT segment, 'Safe' AS status, {sf} AS {out} FROM customers WHERE {S.LIVE} GROUP BY segment) u
ORDER BY segment ASC NULLS LAST, status"""


SEGMENT_BALANCE_PROFILE_SQL = _profile_sql("balance", "avg_balance", 0, True)
SEGMENT_ACTIVITY_PROFILE_SQL = _profile_sql("days_since_txn", "avg_days", 0, False)
SEGMENT_PRODUCTS_PROFILE_SQL = _profile_sql("num_products", "avg_products", 2, False)

DRIVER_DRILL_SQL = f"""
SELECT customer_id, customer_status, risk_level, segment, account_type, {S.round0('raw_balance')} AS balance,
       tenure_years, days_since_txn, nps_score, complaint_count, risk_signal_count
FROM (SELECT *, balance AS raw_balance FROM customers WHERE {S.LIVE} AND sig_low_nps = 1) q
ORDER BY {S.RISK_RANK}, raw_balance DESC, customer_id, holder_id LIMIT 200"""
