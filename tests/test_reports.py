"""Every panel of a report holds what the panel's own query returns."""

import pytest
from pyspark.sql import functions as F

from keepwell.plans import drivers, portfolio, profile, reports, trends
from keepwell.plans.build import retention

# Per report: the panels with their queries and the columns that name a row.
PANELS = {
    reports.overview_report: {
        "portfolio_summary": (portfolio.portfolio_summary, []),
        "risk_level_counts": (portfolio.risk_level_counts, ["risk_level"]),
        "signal_frequency": (portfolio.signal_frequency_long, ["signal"]),
        "top_high_risk_balances": (portfolio.top_high_risk_balances, ["customer_id", "segment"]),
    },
    reports.churn_trends_report: {
        "weekly_churn": (trends.weekly_churn, ["exit_week"]),
        "weekly_churn_by_exit_type": (trends.weekly_churn_by_exit_type, ["exit_week", "exit_type"]),
        "weekly_churn_by_segment": (trends.weekly_churn_by_segment, ["exit_week", "segment"]),
        "churn_by_branch": (trends.churn_by_branch, ["branch"]),
        "churn_by_exit_type": (trends.churn_by_exit_type, ["exit_type"]),
        "churn_summary_kpis": (trends.churn_summary_kpis, []),
    },
    reports.risk_drivers_report: {
        "branch_list": (drivers.branch_list, ["branch"]),
        "signal_risk_rates": (drivers.signal_risk_rates, ["signal"]),
        "nps_band_risk": (drivers.nps_band_risk, ["nps_band"]),
        "complaint_band_risk": (drivers.complaint_band_risk, ["complaints"]),
        "segment_balance_profile": (drivers.segment_balance_profile, ["segment", "status"]),
        "segment_activity_profile": (drivers.segment_activity_profile, ["segment", "status"]),
        "segment_products_profile": (drivers.segment_products_profile, ["segment", "status"]),
    },
}


def _values(df, keys, panel):
    """Sorted (panel, key, measure, value) of a query's rows."""
    out = []
    for row in df.collect():
        key = " | ".join("(none)" if row[k] is None else str(row[k]) for k in keys)
        out += [(panel, key, c, None if row[c] is None else float(row[c])) for c in df.columns if c not in keys]
    return sorted(out, key=str)


@pytest.mark.parametrize("report", PANELS, ids=lambda r: r.__name__)
def test_report_equals_its_queries(spark, sf01, report):
    table = retention(spark, sf01)
    rows = [tuple(r) for r in report(spark, table).collect()]
    for panel, (query, keys) in PANELS[report].items():
        expected = _values(query(spark, table), keys, panel)
        assert expected and sorted((r for r in rows if r[0] == panel), key=str) == expected
    assert {r[0] for r in rows} - set(PANELS[report]) <= {"at_risk_breakdowns"}


def test_overview_breakdowns_equal_their_queries(spark, sf01):
    table = retention(spark, sf01)
    rows = [tuple(r) for r in reports.overview_report(spark, table).filter("panel = 'at_risk_breakdowns'").collect()]
    expected = []
    for key, query in (("segment", portfolio.at_risk_by_segment), ("account_type", portfolio.at_risk_by_account_type),
                       ("branch", portfolio.at_risk_by_branch)):
        single = query(spark, table)
        single = single.select(F.lit(key).alias("dimension"), F.col(key).alias("value"), "at_risk", "total", "risk_pct")
        expected += _values(single, ["dimension", "value"], "at_risk_breakdowns")
    assert sorted(rows, key=str) == sorted(expected, key=str)


def test_data_profile_equals_its_queries(spark, sf01):
    table = retention(spark, sf01)
    expected = [("status", r.customer_status, r.customers, r.pct) for r in profile.status_breakdown(spark, table).collect()]
    expected += [("risk_level", r.risk_level, r.customers, None) for r in profile.risk_level_breakdown(spark, table).collect()]
    expected += [("exit_type", r.exit_type, r.customers, None) for r in profile.exit_type_breakdown(spark, table).collect()]
    expected += [("signal", r.signal, None, r.pct_customers) for r in portfolio.signal_frequency_long(spark, table).collect()]
    assert [tuple(r) for r in profile.data_profile_report(spark, table).collect()] == expected
