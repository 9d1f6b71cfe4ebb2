"""Edge inputs on a small hand-made retention table (all rows are made up for the test)."""

import pytest
from pyspark.sql import Row

from keepwell.plans import drivers, portfolio, trends
from keepwell.sources.schemas import RETENTION, RETENTION_NAMES, SIGNAL_COLUMNS


def _row(i, **kw):
    base = {n: 0 for n in RETENTION_NAMES}
    base.update(holder_id=i, customer_id=f"CU{i:012d}", age=40, gender="Female", tenure_years=5, segment="Retail",
                branch="North", account_type="Savings", balance=0.0, loan_outstanding=0.0,
                avg_monthly_credits=0.0, avg_monthly_debits=0.0, days_since_txn=10, days_since_login=5,
                nps_score=50, customer_status="Active", risk_level="Safe", exit_type="None", num_products=1)
    base.update(kw)
    return Row(**{n: base[n] for n in RETENTION_NAMES})


@pytest.fixture(scope="module")
def table(spark):
    rows = [
        _row(1, risk_level="High", risk_signal_count=1, sig_salary_diverted=1, balance=1000.4),
        _row(2, risk_level="High", risk_signal_count=3, sig_txn_inactive=1, sig_complaints=1, sig_low_nps=1,
             balance=999.6, segment="HNI"),
        _row(3, risk_level="Low", risk_signal_count=1, sig_digital_inactive=1, segment="SME"),
        _row(4, customer_status="Churned", risk_level="Churned", exit_type="Extended Inactivity", exit_week=1),
        _row(5, customer_status="Churned", risk_level="Churned", exit_type="Account Closure", exit_week=40),
        _row(6, customer_status="Churned", risk_level="Churned", exit_type="Account Closure", exit_week=49),
        _row(7, customer_status="Churned", risk_level="Churned", exit_type="Salary Diversion", exit_week=52),
    ]
    return spark.createDataFrame(rows, RETENTION)


def test_tie_at_the_cap_goes_to_smaller_id(spark, table):
    top = portfolio.top_high_risk_balances(spark, table, k=1).collect()
    assert [(r.customer_id, r.balance) for r in top] == [("CU000000000001", 1000.0)]


def test_zero_totals_give_zero_shares(spark, table):
    r = portfolio.portfolio_ratios(spark, table.withColumn("balance", table.balance * 0)).first()
    assert (r.deposit_share, r.loan_share) == (0.0, 0.0)


def test_segment_without_risk(spark, table):
    sme = {r.segment: r for r in portfolio.at_risk_by_segment(spark, table).collect()}["SME"]
    assert (sme.at_risk, sme.total, sme.risk_pct) == (0, 1, 0.0)


@pytest.mark.parametrize("weeks,expected", [(4, [49, 52]), (13, [40, 49, 52]), (52, [1, 40, 49, 52])])
def test_week_windows(spark, table, weeks, expected):
    assert [r.exit_week for r in trends.weekly_churn(spark, table, weeks).collect()] == expected
    assert trends.churn_summary_kpis(spark, table, weeks).first().avg_per_week == round(len(expected) / weeks + 1e-12, 1)


def test_signal_nobody_has_sorts_last_as_null(spark, table):
    rates = drivers.signal_risk_rates(spark, table).collect()
    assert rates[-1].at_risk_pct is None and rates[-1].signal in ("Low Balance >30d", "FD/RD Maturing")
    assert {r.signal: r.at_risk_pct for r in rates}["Salary Diverted"] == 100.0
    assert len(rates) == len(SIGNAL_COLUMNS)
