"""Declared schemas of the raw banking tables and of the retention table.

Raw tables are always read with these schemas, never with type inference, so a
change in the delivered files fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

BRANCHES = T.StructType([
    T.StructField("branch_id", T.IntegerType()),
    T.StructField("branch_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
])

HOLDERS = T.StructType([
    T.StructField("holder_id", T.LongType()),
    T.StructField("customer_ref", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("segment", T.StringType()),
    T.StructField("home_branch_id", T.IntegerType()),
    T.StructField("joined_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

DEPOSIT_ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("holder_id", T.LongType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("branch_id", T.IntegerType()),
    T.StructField("opened_at", T.TimestampNTZType()),
    T.StructField("closed_at", T.TimestampNTZType()),
    T.StructField("maturity_date", T.DateType()),
    T.StructField("auto_renew", T.BooleanType()),
    T.StructField("min_balance", MONEY),
    T.StructField("ledger_balance", MONEY),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

ACCOUNT_TXNS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("holder_id", T.LongType()),
    T.StructField("posted_at", T.TimestampNTZType()),
    T.StructField("booked_at", T.TimestampNTZType()),
    T.StructField("direction", T.StringType()),
    T.StructField("txn_code", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("initiated_by", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("narrative", T.StringType()),
])

LOGINS = T.StructType([
    T.StructField("login_id", T.LongType()),
    T.StructField("holder_id", T.LongType()),
    T.StructField("login_at", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
    T.StructField("device_os", T.StringType()),
    T.StructField("app_version", T.StringType()),
    T.StructField("outcome", T.StringType()),
])

COMPLAINTS = T.StructType([
    T.StructField("complaint_id", T.LongType()),
    T.StructField("holder_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("opened_at", T.TimestampNTZType()),
    T.StructField("resolved_at", T.TimestampNTZType()),
    T.StructField("category", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("description", T.StringType()),
])

SURVEYS = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("holder_id", T.LongType()),
    T.StructField("answered_at", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("comment", T.StringType()),
])

HOLDINGS = T.StructType([
    T.StructField("holding_id", T.LongType()),
    T.StructField("holder_id", T.LongType()),
    T.StructField("product", T.StringType()),
    T.StructField("opened_at", T.TimestampNTZType()),
    T.StructField("closed_at", T.TimestampNTZType()),
    T.StructField("outstanding", MONEY),
])

RAW_TABLES: dict[str, T.StructType] = {
    "branches": BRANCHES,
    "holders": HOLDERS,
    "deposit_accounts": DEPOSIT_ACCOUNTS,
    "account_txns": ACCOUNT_TXNS,
    "logins": LOGINS,
    "complaints": COMPLAINTS,
    "surveys": SURVEYS,
    "holdings": HOLDINGS,
}

_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()

# The wide per-holder retention table, in column order.
RETENTION_COLUMNS: list[tuple[str, T.DataType]] = [
    ("holder_id", _L),
    ("customer_id", _S),
    ("age", _L),
    ("gender", _S),
    ("tenure_years", _L),
    ("segment", _S),
    ("branch", _S),
    ("account_type", _S),
    ("balance", _D),
    ("num_accounts", _L),
    ("num_products", _L),
    ("has_loan", _L),
    ("loan_outstanding", _D),
    ("has_investment", _L),
    ("has_credit_card", _L),
    ("avg_monthly_credits", _D),
    ("avg_monthly_debits", _D),
    ("num_txn_3m", _L),
    ("num_txn_6m", _L),
    ("num_txn_12m", _L),
    ("days_since_txn", _L),
    ("days_since_login", _L),
    ("low_balance_days", _L),
    ("nps_score", _L),
    ("complaint_count", _L),
    ("digital_banking_active", _L),
    ("last_branch_visit_days", _L),
    ("salary_diverted", _L),
    ("account_closed", _L),
    ("customer_status", _S),
    ("risk_level", _S),
    ("risk_signal_count", _L),
    ("sig_salary_diverted", _L),
    ("sig_txn_inactive", _L),
    ("sig_low_balance", _L),
    ("sig_complaints", _L),
    ("sig_digital_inactive", _L),
    ("sig_fd_maturing", _L),
    ("sig_low_nps", _L),
    ("exit_week", _L),
    ("exit_type", _S),
    ("attrition_flag", _L),
]

RETENTION = T.StructType([T.StructField(n, t) for n, t in RETENTION_COLUMNS])
RETENTION_NAMES = [n for n, _ in RETENTION_COLUMNS]

SIGNAL_COLUMNS = [
    "sig_salary_diverted",
    "sig_txn_inactive",
    "sig_low_balance",
    "sig_complaints",
    "sig_digital_inactive",
    "sig_fd_maturing",
    "sig_low_nps",
]
