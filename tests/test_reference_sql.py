"""Every report and feature query equals its DuckDB reference SQL on the same Parquet tables."""

import pytest

from keepwell.operators import features
from keepwell.plans import build, calllist, drivers, portfolio, profile, questions, scores, trends

from .conftest import duck
from .helpers import same_rows

# (query, reference SQL tail over the retention table's CTEs, whether row order is part of the result)
PAIRS = [
    (features.holder_profile, features.HOLDER_PROFILE_SQL, False),
    (features.holder_deposits, features.HOLDER_DEPOSITS_SQL, False),
    (features.holder_products, features.HOLDER_PRODUCTS_SQL, False),
    (features.holder_cash_flows, features.HOLDER_CASH_FLOWS_SQL, False),
    (features.holder_txn_activity, features.HOLDER_TXN_ACTIVITY_SQL, False),
    (features.holder_digital_engagement, features.HOLDER_DIGITAL_ENGAGEMENT_SQL, False),
    (features.account_low_balance_days, features.ACCOUNT_LOW_BALANCE_DAYS_SQL, False),
    (features.holder_latest_nps, features.HOLDER_LATEST_NPS_SQL, False),
    (features.holder_open_complaints, features.HOLDER_OPEN_COMPLAINTS_SQL, False),
    (features.holder_salary_diversion, features.HOLDER_SALARY_DIVERSION_SQL, False),
    (scores.retention_rules, scores.RETENTION_RULES_SQL, False),
    (scores.holder_exit_week, scores.HOLDER_EXIT_WEEK_SQL, False),
    (scores.closure_propensity_score, scores.CLOSURE_PROPENSITY_SCORE_SQL, False),
    (scores.non_renewal_propensity, scores.NON_RENEWAL_SCORE_SQL, False),
    (portfolio.portfolio_summary, portfolio.PORTFOLIO_SUMMARY_SQL, True),
    (portfolio.portfolio_ratios, portfolio.PORTFOLIO_RATIOS_SQL, True),
    (portfolio.risk_level_counts, portfolio.RISK_LEVEL_COUNTS_SQL, True),
    (portfolio.at_risk_by_segment, portfolio.AT_RISK_BY_SEGMENT_SQL, True),
    (portfolio.at_risk_by_account_type, portfolio.AT_RISK_BY_ACCOUNT_TYPE_SQL, True),
    (portfolio.at_risk_by_branch, portfolio.AT_RISK_BY_BRANCH_SQL, True),
    (portfolio.signal_frequency, portfolio.SIGNAL_FREQUENCY_SQL, True),
    (portfolio.signal_frequency_long, portfolio.SIGNAL_FREQUENCY_LONG_SQL, True),
    (portfolio.top_high_risk_balances, portfolio.TOP_HIGH_RISK_BALANCES_SQL, True),
    (portfolio.kpi_drill_by_branch, portfolio.KPI_DRILL_BY_BRANCH_SQL, True),
    (portfolio.chart_drill_by_branch, portfolio.CHART_DRILL_BY_BRANCH_SQL, True),
    (portfolio.branch_risk_breakdown, portfolio.BRANCH_RISK_BREAKDOWN_SQL, True),
    (portfolio.customer_drill, portfolio.CUSTOMER_DRILL_SQL, True),
    (trends.weekly_churn, trends.WEEKLY_CHURN_SQL, True),
    (trends.weekly_churn_by_exit_type, trends.WEEKLY_CHURN_BY_EXIT_TYPE_SQL, True),
    (trends.weekly_churn_by_segment, trends.WEEKLY_CHURN_BY_SEGMENT_SQL, True),
    (trends.churn_by_branch, trends.CHURN_BY_BRANCH_SQL, True),
    (trends.churn_by_exit_type, trends.CHURN_BY_EXIT_TYPE_SQL, True),
    (trends.churn_summary_kpis, trends.CHURN_SUMMARY_KPIS_SQL, True),
    (trends.churned_customer_drill, trends.CHURNED_CUSTOMER_DRILL_SQL, True),
    (drivers.branch_list, drivers.BRANCH_LIST_SQL, True),
    (drivers.signal_risk_rates, drivers.SIGNAL_RISK_RATES_SQL, True),
    (drivers.nps_band_risk, drivers.NPS_BAND_RISK_SQL, True),
    (drivers.complaint_band_risk, drivers.COMPLAINT_BAND_RISK_SQL, True),
    (drivers.segment_balance_profile, drivers.SEGMENT_BALANCE_PROFILE_SQL, True),
    (drivers.segment_activity_profile, drivers.SEGMENT_ACTIVITY_PROFILE_SQL, True),
    (drivers.segment_products_profile, drivers.SEGMENT_PRODUCTS_PROFILE_SQL, True),
    (drivers.driver_drill, drivers.DRIVER_DRILL_SQL, True),
    (calllist.call_list, calllist.CALL_LIST_SQL, True),
    (calllist.call_list_signal_text, calllist.CALL_LIST_SIGNAL_TEXT_SQL, False),
    (calllist.call_list_top_action, calllist.CALL_LIST_TOP_ACTION_SQL, False),
    (calllist.call_list_summary, calllist.CALL_LIST_SUMMARY_SQL, True),
    (calllist.call_lists_by_branch, calllist.CALL_LISTS_BY_BRANCH_SQL, True),
    (questions.high_risk_in_branch, questions.HIGH_RISK_IN_BRANCH_SQL, True),
    (questions.branch_most_at_risk, questions.BRANCH_MOST_AT_RISK_SQL, True),
    (questions.hni_balance_by_risk, questions.HNI_BALANCE_BY_RISK_SQL, True),
    (questions.churned_with_loan, questions.CHURNED_WITH_LOAN_SQL, True),
    (questions.inactive_per_segment, questions.INACTIVE_PER_SEGMENT_SQL, True),
    (questions.top_high_risk_loans, questions.TOP_HIGH_RISK_LOANS_SQL, True),
    (questions.attrition_rate_by_account_type, questions.ATTRITION_RATE_BY_ACCOUNT_TYPE_SQL, True),
    (questions.active_with_many_complaints, questions.ACTIVE_WITH_MANY_COMPLAINTS_SQL, True),
    (questions.high_risk_large_loans_in_branch, questions.HIGH_RISK_LARGE_LOANS_IN_BRANCH_SQL, True),
    (questions.inactive_sme_high_balance, questions.INACTIVE_SME_HIGH_BALANCE_SQL, True),
    (questions.top_at_risk_hni_loans, questions.TOP_AT_RISK_HNI_LOANS_SQL, True),
    (questions.branch_highest_risk_rate, questions.BRANCH_HIGHEST_RISK_RATE_SQL, True),
    (questions.high_risk_per_branch, questions.HIGH_RISK_PER_BRANCH_SQL, True),
    (questions.balance_by_risk_and_segment, questions.BALANCE_BY_RISK_AND_SEGMENT_SQL, True),
    (questions.active_salary_diverted_count, questions.ACTIVE_SALARY_DIVERTED_COUNT_SQL, True),
    (questions.inactive_fd_maturing_share, questions.INACTIVE_FD_MATURING_SHARE_SQL, True),
    (questions.recent_salary_diversion_exits, questions.RECENT_SALARY_DIVERSION_EXITS_SQL, True),
    (questions.exits_with_many_signals, questions.EXITS_WITH_MANY_SIGNALS_SQL, True),
    (questions.branch_most_recent_diversions, questions.BRANCH_MOST_RECENT_DIVERSIONS_SQL, True),
    (profile.status_breakdown, profile.STATUS_BREAKDOWN_SQL, True),
    (profile.risk_level_breakdown, profile.RISK_LEVEL_BREAKDOWN_SQL, True),
    (profile.exit_type_breakdown, profile.EXIT_TYPE_BREAKDOWN_SQL, True),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("query,sql,ordered", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_reference_sql(spark, source, query, sql, ordered):
    con = duck(source)
    expected = con.execute(build.reference_sql(sql)).fetchall()
    columns = [c[0] for c in con.description]
    df = query(spark, source)
    assert df.columns == columns
    assert same_rows(expected, df.collect(), ordered)


def test_retention_table_matches_reference_sql(spark, source):
    con = duck(source)
    expected = con.execute(build.RETENTION_COLUMNS_SQL).fetchall()
    got = build.retention(spark, source).collect()
    assert len(got) == len(expected) > 0
    assert same_rows(expected, got, ordered=False)
