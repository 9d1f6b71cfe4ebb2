"""Frequent orders in which warning signals appear, and how often holders on such a path leave afterwards.

Paths grow one signal at a time.  Per holder and path only the earliest month in which the
path can be complete is kept, since any later signal that follows some occurrence of it follows
the earliest one too.  A path that too few holders follow has no frequent continuation, so it
is dropped before the next step.  There are as many steps as months at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepwell.functions.exprs import as_of_literal, is_live, pct_of
from keepwell.plans import snapshots
from keepwell.sources.schemas import SIGNAL_COLUMNS
from keepwell.sources.store import stage

MONTHS_AHEAD = 6


def appearances(states: DataFrame) -> DataFrame:
    """(holder_id, as_of, signal) where a signal is set that wasn't set a month before, or the holder has no row then."""
    last = F.lag(F.struct("as_of", *SIGNAL_COLUMNS)).over(Window.partitionBy("holder_id").orderBy("as_of"))
    rows = states.select("holder_id", "as_of", *SIGNAL_COLUMNS, last.alias("last"))
    before = F.col("last.as_of") == F.add_months("as_of", -1)
    new = [F.when((F.col(c) == 1) & ~F.coalesce(before & (F.col(f"last.{c}") == 1), F.lit(False)), F.lit(c)) for c in SIGNAL_COLUMNS]
    return rows.select("holder_id", "as_of", F.explode(F.array_compact(F.array(*new))).alias("signal"))


def exit_paths(spark: SparkSession, source, as_of=None, least_pct: float = 1) -> DataFrame:
    """Paths of signals that ``least_pct`` percent of the live holders followed up to six months before ``as_of``, with their churn since.

    ``source`` is a folder of raw tables or a DataFrame of monthly snapshots.  A holder follows a
    path if its signals appear in this order, each in a later month, whatever else appears in between.
    ``other_churn_pct`` is the share among live holders off the path; null if there are none.
    """
    a = as_of_literal(as_of)
    middle = F.add_months(F.lit(a.date()), -MONTHS_AHEAD)
    states = snapshots.snapshots(spark, source, as_of)
    left = states.filter((F.col("as_of") == F.lit(a.date())) & (F.col("customer_status") == "Churned")).select("holder_id", F.lit(1).alias("left"))
    people = (states.filter((F.col("as_of") == middle) & is_live()).select("holder_id").join(left, "holder_id", "left")
              .select("holder_id", F.coalesce("left", F.lit(0)).alias("left")))
    people = stage(spark, people, "live-holders")
    everyone, gone = people.agg(F.count(F.lit(1)), F.coalesce(F.sum("left"), F.lit(0))).first()
    seen = stage(spark, appearances(states.filter(F.col("as_of") <= middle)).join(people, "holder_id"), "signals")

    step = seen.groupBy("holder_id", "left", F.col("signal").alias("path")).agg(F.min("as_of").alias("done"))
    found = None
    while True:
        step = stage(spark, step, "paths")
        counts = step.groupBy("path").agg(F.count(F.lit(1)).alias("holders"), F.sum("left").alias("churned"))
        counts = stage(spark, counts.filter(100 * F.col("holders") >= least_pct * everyone), "frequent-paths")
        found = counts if found is None else found.unionByName(counts)
        if counts.isEmpty():
            break
        step = (step.join(counts.select("path"), "path").join(seen.select("holder_id", "as_of", "signal"), "holder_id").filter("as_of > done")
                .groupBy("holder_id", "left", F.concat_ws(" > ", "path", "signal").alias("path")).agg(F.min("as_of").alias("done")))
    others = F.lit(everyone) - F.col("holders")
    return found.select("path", "holders", "churned", pct_of(F.col("churned"), F.col("holders")).alias("churn_pct"),
                        pct_of(F.lit(gone) - F.col("churned"), others).alias("other_churn_pct")).orderBy(F.desc("churn_pct"), "path")


# Reference SQL (DuckDB, over the raw tables) at the default as-of moment: every path of every holder.
EXIT_PATHS_SQL = snapshots.STATES_SQL.replace("WITH h AS", "WITH RECURSIVE h AS", 1) + ", flags AS (" + " UNION ALL ".join(
    f"SELECT holder_id, as_of, '{c}' AS signal FROM h WHERE {c} = 1 AND as_of <= DATE '2025-07-01'" for c in SIGNAL_COLUMNS) + """),
seen AS (
    SELECT f.* FROM flags f LEFT JOIN flags b ON b.holder_id = f.holder_id AND b.signal = f.signal AND b.as_of = f.as_of - INTERVAL 1 MONTH
    WHERE b.signal IS NULL),
people AS (
    SELECT m.holder_id, coalesce(e.customer_status = 'Churned', false) AS gone FROM h m
    LEFT JOIN h e ON e.holder_id = m.holder_id AND e.as_of = DATE '2026-01-01'
    WHERE m.as_of = DATE '2025-07-01' AND m.customer_status IN ('Active', 'Inactive')),
paths AS (
    SELECT holder_id, as_of, signal AS path FROM seen
    UNION SELECT p.holder_id, s.as_of, p.path || ' > ' || s.signal FROM paths p JOIN seen s ON s.holder_id = p.holder_id AND s.as_of > p.as_of),
follow AS (SELECT DISTINCT path, people.* FROM paths JOIN people USING (holder_id)),
n AS (SELECT count(*) AS everyone, count(*) FILTER (WHERE gone) AS gone FROM people),
c AS (SELECT path, count(*) AS holders, count(*) FILTER (WHERE gone) AS churned FROM follow GROUP BY 1)
SELECT path, holders, churned, (2000 * churned + holders) // (2 * holders) / 10.0 AS churn_pct,
       CASE WHEN everyone > holders
            THEN (2000 * (gone - churned) + everyone - holders) // (2 * (everyone - holders)) / 10.0 END AS other_churn_pct
FROM c, n WHERE 100 * holders >= everyone ORDER BY churn_pct DESC, path"""
