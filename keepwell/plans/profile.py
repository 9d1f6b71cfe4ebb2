"""Profile of a freshly built retention table: status mix, live risk levels, exit reasons, signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepwell.functions import sqltext as S
from keepwell.functions.exprs import pct_of, status_rank
from keepwell.plans.build import retention
from keepwell.plans.portfolio import signal_shares, signals_long


def status_breakdown(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Holders and share per status, in the order Active, Inactive, Churned.

    The share's denominator is a window total over the three grouped rows,
    not a second pass over the table.
    """
    g = retention(spark, source, as_of).groupBy("customer_status").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    return (g.withColumn("pct", pct_of(F.col("customers"), total)).orderBy(status_rank())
            .select("customer_status", "customers", "pct"))


def risk_level_breakdown(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Live holders per risk level after a build, most frequent first."""
    return (retention(spark, source, as_of).filter(F.col("customer_status") != "Churned")
            .groupBy("risk_level").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.col("customers").desc(), "risk_level"))


def exit_type_breakdown(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Churned holders per exit reason after a build, most frequent first."""
    return (retention(spark, source, as_of).filter(F.col("customer_status") == "Churned")
            .groupBy("exit_type").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.col("customers").desc(), "exit_type"))


def data_profile_report(spark: SparkSession, source, as_of=None) -> DataFrame:
    """The four profile parts in one long table (section, label, customers, pct), in report order.

    Sections come in the order status, risk_level, exit_type, signal; rows
    within a section keep that part's own order.  Signal shares are over live
    (not churned) holders.
    """
    r = retention(spark, source, as_of)
    none_l, none_d = F.lit(None).cast("long"), F.lit(None).cast("double")
    st = status_breakdown(spark, r).select(
        F.lit(1).alias("s"), status_rank().alias("o"), F.lit("status").alias("section"),
        F.col("customer_status").alias("label"), "customers", "pct")
    rl = risk_level_breakdown(spark, r).select(
        F.lit(2).alias("s"), (-F.col("customers")).alias("o"), F.lit("risk_level").alias("section"),
        F.col("risk_level").alias("label"), "customers", none_d.alias("pct"))
    ex = exit_type_breakdown(spark, r).select(
        F.lit(3).alias("s"), (-F.col("customers")).alias("o"), F.lit("exit_type").alias("section"),
        F.col("exit_type").alias("label"), "customers", none_d.alias("pct"))
    sg = signals_long(signal_shares(r.filter(F.col("customer_status") != "Churned"))).select(
        F.lit(4).alias("s"), F.col("pct_customers").alias("o"), F.lit("signal").alias("section"),
        F.col("signal").alias("label"), none_l.alias("customers"), F.col("pct_customers").alias("pct"))
    parts = [p.withColumn("o", F.col("o").cast("double")) for p in (st, rl, ex, sg)]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return out.orderBy("s", F.col("o").asc_nulls_last(), "label").drop("s", "o")


# Reference SQL (DuckDB, over the ``customers`` CTE).
STATUS_BREAKDOWN_SQL = f"""
SELECT customer_status, customers, {S.pct('customers', 'total')} AS pct FROM (
    SELECT customer_status, count(*) AS customers, sum(count(*)) OVER () AS total
    FROM customers GROUP BY customer_status) g
ORDER BY CASE customer_status WHEN 'Active' THEN 1 WHEN 'Inactive' THEN 2 WHEN 'Churned' THEN 3 ELSE 4 END"""
RISK_LEVEL_BREAKDOWN_SQL = """
SELECT risk_level, count(*) AS customers FROM customers WHERE customer_status <> 'Churned'
GROUP BY risk_level ORDER BY customers DESC, risk_level"""
EXIT_TYPE_BREAKDOWN_SQL = """
SELECT exit_type, count(*) AS customers FROM customers WHERE customer_status = 'Churned'
GROUP BY exit_type ORDER BY customers DESC, exit_type"""
