"""Check the rule-based propensity scores against what happened, and turn them into probabilities.

Holders are scored as they stood half a year before the as-of moment and compared with the
accounts closed since.  The calibrated share of a score never falls as the score rises:
neighbouring scores whose outcomes contradict their order are pooled until none do.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.functions.exprs import as_of_literal, ts_lit
from keepwell.operators import features as ft
from keepwell.operators.rules import closure_score, non_renewal_score
from keepwell.plans import snapshots
from keepwell.sources.raw import RawTables

MONTHS_AHEAD = 6
_RESULT = "score_name string, score decimal(4,3), holders bigint, closed bigint, closed_share double, calibrated_share double"


def scored_holders(spark: SparkSession, raw_dir: str, as_of=None) -> DataFrame:
    """Both scores of every holder with an open account half a year before ``as_of``, and whether all accounts were closed since.

    A loan that was closed since counts as owed then: its amount is no longer known.
    """
    a = as_of_literal(as_of)
    then = snapshots.month_starts(a, range(MONTHS_AHEAD, MONTHS_AHEAD + 1))[0]
    raw = RawTables(spark, raw_dir)
    opened, closed = F.col("opened_at"), F.col("closed_at")
    open_at = {k: (opened <= ts_lit(m)) & (closed.isNull() | (closed > ts_lit(m))) for k, m in (("then", then), ("now", a))}
    accounts = raw.deposit_accounts.groupBy("holder_id").agg(*[F.max(c).alias(f"open_{k}") for k, c in open_at.items()]).filter("open_then")
    owed = F.when(F.col("product").startswith("LOAN_") & closed.isNotNull(), 1).otherwise(F.col("outstanding"))
    products = ft.products_agg(raw.holdings.withColumn("outstanding", owed), then)
    kinds = snapshots.snapshots(spark, raw_dir, as_of).filter(F.col("as_of") == F.lit(then.date())).select("holder_id", "account_type")
    df = ft.profile(raw.holders, raw.branches, then).filter(F.col("joined_at") < ts_lit(then)).join(accounts, "holder_id")
    for part in (kinds, products, ft.nps_agg(raw.surveys, then), ft.complaints_agg(raw.complaints, then)):
        df = df.join(part, "holder_id", "left")
    df = ft.finish_complaints(ft.finish_products(df))
    return df.select("holder_id", closure_score().alias("closure"), non_renewal_score().alias("non_renewal"), (~F.col("open_now")).alias("closed"))


def _pooled(rows: pd.DataFrame) -> pd.DataFrame:
    """Pool adjacent violators.  A score has three decimals, so there are a thousand rows at most."""
    rows, blocks = rows.sort_values("score"), []
    for holders, closed in zip(rows["holders"].tolist(), rows["closed"].tolist()):
        blocks.append((holders, closed, 1))
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = tuple(x + y for x, y in zip(blocks[-1], last))
    shares = [closed / holders for holders, closed, n in blocks for _ in range(n)]
    return rows.assign(closed_share=rows["closed"] / rows["holders"], calibrated_share=shares)


def score_calibration(spark: SparkSession, raw_dir: str, as_of=None) -> DataFrame:
    """Per score and value: holders, those who closed all accounts within six months, their share, and the calibrated share."""
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("score_name"), F.col(c).cast("decimal(4,3)").alias("score")) for c in ("closure", "non_renewal")]))
    counts = (scored_holders(spark, raw_dir, as_of).select(each.alias("s"), "closed").select("s.*", "closed").filter("score IS NOT NULL")
              .groupBy("score_name", "score").agg(F.count(F.lit(1)).alias("holders"), F.count_if("closed").alias("closed")))
    return counts.groupBy("score_name").applyInPandas(_pooled, _RESULT).orderBy("score_name", "score")


# Reference SQL (DuckDB, over the raw tables) at the default as-of moment.  The best rising shares are, for every score, the
# largest over all starts up to it of the smallest mean from that start to any end from it on.
SCORE_CALIBRATION_SQL = snapshots.STATES_SQL + """, p AS (
    SELECT h.holder_id, h.segment, k.account_type, CAST(date_part('year', age(DATE '2025-07-01', CAST(h.joined_at AS DATE))) AS BIGINT) AS tenure,
           (SELECT arg_max(s.score, (s.answered_at, s.response_id)) FROM surveys s
            WHERE s.holder_id = h.holder_id AND s.score IS NOT NULL AND s.answered_at < TIMESTAMP '2025-07-01') AS nps,
           (SELECT count(*) FROM complaints c WHERE c.holder_id = h.holder_id AND c.opened_at <= TIMESTAMP '2025-07-01'
              AND (c.resolved_at IS NULL OR c.resolved_at > TIMESTAMP '2025-07-01')) AS cases,
           (SELECT count(*) FROM holdings g WHERE g.holder_id = h.holder_id AND g.opened_at <= TIMESTAMP '2025-07-01'
              AND (g.closed_at IS NULL OR g.closed_at > TIMESTAMP '2025-07-01')
              AND (g.product NOT LIKE 'LOAN%' OR g.closed_at IS NOT NULL OR g.outstanding > 0)) AS others,
           (SELECT count(*) FROM deposit_accounts d WHERE d.holder_id = h.holder_id AND d.opened_at <= TIMESTAMP '2026-01-01'
              AND (d.closed_at IS NULL OR d.closed_at > TIMESTAMP '2026-01-01')) = 0 AS gone
    FROM holders h JOIN h k ON k.holder_id = h.holder_id AND k.as_of = DATE '2025-07-01'
    WHERE EXISTS (SELECT 1 FROM deposit_accounts d WHERE d.holder_id = h.holder_id AND d.opened_at <= TIMESTAMP '2025-07-01'
                  AND (d.closed_at IS NULL OR d.closed_at > TIMESTAMP '2025-07-01'))),
s AS (
    SELECT 'closure' AS score_name, 40 + CASE WHEN nps < 30 THEN 50 ELSE 0 END + CASE WHEN cases >= 2 THEN 40 ELSE 0 END
           + CASE WHEN tenure <= 2 THEN 20 ELSE 0 END AS v, gone FROM p
    UNION ALL
    SELECT 'non_renewal', least(350, greatest(50, 200 - 10 * tenure - nps)), gone FROM p
    WHERE account_type IN ('FD', 'RD') AND others = 0 AND tenure IS NOT NULL AND nps IS NOT NULL),
c AS (SELECT score_name, v, count(*) AS holders, count(*) FILTER (WHERE gone) AS closed FROM s GROUP BY 1, 2),
m AS (
    SELECT a.score_name, a.v AS lo, b.v AS hi, sum(x.closed) / sum(x.holders) AS mean
    FROM c a JOIN c b ON b.score_name = a.score_name AND b.v >= a.v JOIN c x ON x.score_name = a.score_name AND x.v BETWEEN a.v AND b.v GROUP BY 1, 2, 3)
SELECT score_name, CAST(v * 0.001 AS DECIMAL(4, 3)) AS score, holders, closed, closed / holders AS closed_share,
       (SELECT max(least_mean) FROM (SELECT min(m.mean) AS least_mean FROM m WHERE m.score_name = c.score_name AND m.lo <= c.v AND m.hi >= c.v GROUP BY m.lo))
           AS calibrated_share
FROM c ORDER BY 1, 2"""
