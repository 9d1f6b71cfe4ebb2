"""Weekly status history and weekly active holders against brute-force DuckDB."""

import pytest
from pyspark.sql import functions as F

from keepwell.plans import build
from keepwell.plans.history import (EXACT_WEEKLY_ACTIVE_HOLDERS_SQL, WEEKLY_STATUS_HISTORY_SQL,
                                    WEEKLY_STATUS_TRANSITIONS_SQL, approx_weekly_active_holders,
                                    weekly_status_history, weekly_status_transitions)

from .conftest import duck
from .helpers import same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


def test_status_history_matches_brute_force(spark, source):
    expected = duck(source).execute(WEEKLY_STATUS_HISTORY_SQL).fetchall()
    got = weekly_status_history(spark, source).collect()
    assert len(got) == len(expected) > 0
    assert same_rows(expected, got, ordered=False)


def test_last_week_agrees_with_table(spark, source):
    hist = weekly_status_history(spark, source).filter(F.col("week") == 52)
    r = build.retention(spark, source).select("holder_id", F.col("customer_status").alias("now"))
    assert hist.join(r, "holder_id").filter(F.col("customer_status") != F.col("now")).count() == 0


def test_weekly_active_within_three_percent(spark, source):
    exact = {(b, w): n for b, w, n in duck(source).execute(EXACT_WEEKLY_ACTIVE_HOLDERS_SQL).fetchall()}
    got = {(r.branch, r.week): r.active_holders for r in approx_weekly_active_holders(spark, source).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.03 * n


def test_transitions_match_brute_force(spark, source):
    expected = duck(source).execute(WEEKLY_STATUS_TRANSITIONS_SQL).fetchall()
    got = weekly_status_transitions(spark, source).collect()
    assert len(got) > 0
    assert same_rows(expected, got, ordered=True)
