"""Monthly history of holders and accounts against brute-force DuckDB."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keepwell.operators import features
from keepwell.plans import build, history, snapshots
from keepwell.sources import store
from keepwell.sources.raw import RawTables

from .conftest import duck
from .helpers import same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("query,sql,ordered", [
    (snapshots.monthly_retention_snapshots, snapshots.MONTHLY_RETENTION_SNAPSHOTS_SQL, False),
    (snapshots.signal_backtest, snapshots.SIGNAL_BACKTEST_SQL, True),
    (snapshots.branch_risk_trend, snapshots.BRANCH_RISK_TREND_SQL, True),
    (snapshots.monthly_account_balances, snapshots.MONTHLY_ACCOUNT_BALANCES_SQL, False),
    (history.tenure_survival, history.TENURE_SURVIVAL_SQL, True),
], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_reference_sql(spark, source, query, sql, ordered):
    con = duck(source)
    expected = con.execute(sql).fetchall()
    columns = [c[0] for c in con.description]
    df = query(spark, source)
    assert df.columns == columns
    assert len(expected) > 0 and same_rows(expected, df.collect(), ordered)


def test_changes_agree_with_snapshots(spark, source):
    h = {(r.as_of, r.holder_id): r for r in snapshots.snapshots(spark, source).collect()}
    now, before = dt.date(2026, 1, 1), dt.date(2025, 12, 1)
    expected = {i: (h[before, i].risk_level if (before, i) in h else None, r.risk_level) for (d, i), r in h.items() if d == now}
    expected = {i: x for i, x in expected.items() if x[0] != x[1]}
    got = snapshots.retention_changes(spark, source).collect()
    assert len(got) == len(expected) > 0
    assert {r.holder_id: (r.previous_risk_level, r.risk_level) for r in got} == expected
    for r in got:
        gained = sum(h[now, r.holder_id][c] == 1 and not ((before, r.holder_id) in h and h[before, r.holder_id][c])
                     for c in snapshots.SIGNAL_COLUMNS)
        assert gained == (0 if r.signals_gained == "—" else len(r.signals_gained.split(", ")))


def test_rerun_replaces_months(spark, sf001, tmp_path):
    table = str(tmp_path / "snapshots")
    first = snapshots.monthly_retention_snapshots(spark, sf001, "2025-11-01 00:00:00", table)
    last = snapshots.monthly_retention_snapshots(spark, sf001, None, table)
    stored = store.read_parts(spark, table, "as_of", last.schema)
    assert stored.select("as_of").distinct().count() == 14
    early = first.filter(F.col("as_of") < "2025-02-01")
    assert stored.count() == last.count() + early.count()


def test_postings_after_the_moment_are_taken_off(spark, sf001):
    """Low-balance days at an earlier moment, by walking over the days of every account."""
    con, a = duck(sf001), dt.datetime(2025, 9, 15, 12)
    expected = con.execute("""
        WITH p AS (SELECT DISTINCT txn_id, account_id, CAST(posted_at AS DATE) d, CASE direction WHEN 'CR' THEN amount ELSE -amount END x
                   FROM account_txns WHERE amount IS NOT NULL),
        eod AS (SELECT a.account_id, a.min_balance, a.ledger_balance - coalesce((SELECT sum(x) FROM p WHERE p.account_id = a.account_id
                       AND p.d > CAST(r.day AS DATE)), 0) bal
                FROM deposit_accounts a, range(DATE '2024-09-15', DATE '2025-09-15', INTERVAL 1 DAY) r(day)
                WHERE CAST(opened_at AS DATE) <= r.day AND (closed_at IS NULL OR CAST(closed_at AS DATE) > r.day))
        SELECT a.account_id, a.holder_id, (SELECT count(*) FROM eod WHERE eod.account_id = a.account_id AND bal < eod.min_balance)
        FROM deposit_accounts a""").fetchall()
    assert same_rows(expected, features.account_low_balance_days(spark, sf001, a).collect(), ordered=False)


def test_accounts_extracted_at_different_moments(spark, sf001):
    """Made-up extract moments: postings after an account's own extract are not in its balance."""
    raw = RawTables(spark, sf001)
    early = dt.datetime(2025, 10, 1, 8)
    raw._cache["deposit_accounts"] = raw.deposit_accounts.withColumn("extracted_at", F.when(
        F.col("account_id") % 2 == 0, F.lit(early).cast("timestamp_ntz")).otherwise(F.col("extracted_at")))
    v = features.ledger_txns(raw, dt.datetime(2026, 1, 1)).join(raw.deposit_accounts.select("account_id", "extracted_at"), "account_id")
    assert v.filter(F.col("settled") != (F.col("posted_at") <= F.col("extracted_at"))).isEmpty()
    assert not v.filter(~F.col("settled")).isEmpty()
