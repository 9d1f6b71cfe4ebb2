"""Laws that hold for any extract: counts add up, statuses and levels agree, windows nest."""

import pytest
from pyspark.sql import functions as F

from keepwell.plans import build, portfolio, profile, trends


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def r(request, spark, data_root):
    return build.retention(spark, f"{data_root}/{request.param}")


def test_one_row_per_holder(spark, r, data_root):
    assert r.count() == r.select("holder_id").distinct().count()


def test_status_and_risk_agree(r):
    bad = r.filter(
        ((F.col("customer_status") == "Churned") != (F.col("risk_level") == "Churned"))
        | ((F.col("attrition_flag") == 1) != (F.col("exit_week") > 0))
        | ((F.col("customer_status") == "Churned") != (F.col("attrition_flag") == 1))
        | ((F.col("customer_status") == "Inactive") & (F.col("risk_level") == "Safe"))
        | (F.col("num_txn_3m") > F.col("num_txn_6m")) | (F.col("num_txn_6m") > F.col("num_txn_12m"))
        | ((F.col("customer_status") != "Churned") & (F.col("exit_type") != "None"))
        | (F.col("exit_week") > 52))
    assert bad.count() == 0


def test_breakdowns_add_up(spark, r):
    total_active = portfolio.portfolio_summary(spark, r).first().total_active
    for f in (portfolio.at_risk_by_segment, portfolio.at_risk_by_account_type, portfolio.at_risk_by_branch):
        assert f(spark, r).agg(F.sum("total")).first()[0] == total_active
    assert portfolio.risk_level_counts(spark, r).agg(F.sum("customers")).first()[0] == total_active
    assert profile.status_breakdown(spark, r).agg(F.sum("customers")).first()[0] == r.count()


@pytest.mark.parametrize("weeks", [4, 8, 13, 26, 52])
def test_churn_views_agree(spark, r, weeks):
    total = trends.churn_summary_kpis(spark, r, weeks).first().total_churned
    for f in (trends.weekly_churn, trends.churn_by_branch, trends.churn_by_exit_type):
        assert (f(spark, r, weeks).agg(F.sum("churned")).first()[0] or 0) == total


def test_empty_selection_gives_one_row(spark, r):
    empty = r.filter(F.lit(False))
    row = portfolio.portfolio_summary(spark, empty).first()
    assert row.total_active == 0 and row.total_balance is None
    assert portfolio.portfolio_ratios(spark, empty).first().at_risk_share == 0.0
    assert trends.churn_summary_kpis(spark, empty).first().pct_with_loans is None
    assert portfolio.signal_frequency(spark, empty).first().low_nps_pct is None


def test_null_profile_cell_survives(spark, r):
    """A segment without at-risk holders keeps its At-Risk row with a null mean."""
    from keepwell.plans.drivers import segment_balance_profile
    no_risk = r.filter(~F.col("risk_level").isin("High", "Medium"))
    rows = segment_balance_profile(spark, no_risk).collect()
    assert rows and all(x.avg_balance is None for x in rows if x.status == "At-Risk")


def test_drill_filters_follow_the_click(spark, r):
    f = portfolio.drill_filters(chart="segment", value="Retail", branch=None)
    rows = portfolio.customer_drill(spark, r, **f).collect()
    assert all(x.segment == "Retail" and x.risk_level in ("High", "Medium") for x in rows)
    assert portfolio.drill_filters(kpi="loan_exposed") == {"branch": None}
    assert portfolio.drill_filters(kpi="deposits_exposed")["at_risk_only"] is True


def test_fused_breakdowns_equal_single_ones(spark, r):
    fused = portfolio.at_risk_breakdowns(spark, r)
    for key, single in (("segment", portfolio.at_risk_by_segment), ("account_type", portfolio.at_risk_by_account_type),
                        ("branch", portfolio.at_risk_by_branch)):
        part = fused.filter(F.col("dimension") == key).select(F.col("value").alias(key), "at_risk", "total", "risk_pct")
        one = single(spark, r)
        assert part.exceptAll(one).isEmpty() and one.exceptAll(part).isEmpty()
