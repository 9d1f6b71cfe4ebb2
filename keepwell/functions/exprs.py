"""Column expressions shared by the feature job and the reports.

Everything here returns a pyspark ``Column`` so it stays inside whole-stage
codegen; nothing runs as Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)

# Risk levels in report order; Churned holders carry their own level.
RISK_ORDER = ["High", "Medium", "Low", "Safe", "Churned"]
LIVE_STATUSES = ["Active", "Inactive"]
AT_RISK_LEVELS = ["High", "Medium"]
LOW_RISK_LEVELS = ["Low", "Safe"]

# Chart labels of the seven warning signals, in column order.
SIGNAL_LABELS = {
    "sig_salary_diverted": "Salary Diverted",
    "sig_txn_inactive": "Txn Inactive >90d",
    "sig_low_balance": "Low Balance >30d",
    "sig_complaints": "Complaints ≥2",
    "sig_digital_inactive": "Digital Inactive",
    "sig_fd_maturing": "FD/RD Maturing",
    "sig_low_nps": "NPS ≤30",
}

NO_DAYS = 9999  # day count used when a holder never did the thing being measured


def as_of_literal(as_of: dt.datetime | str | None) -> dt.datetime:
    """Normalise an as-of argument to a naive datetime (default 2026-01-01 00:00)."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        return dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    return as_of


def ts_lit(as_of: dt.datetime | Column) -> Column:
    """The as-of moment as a timestamp without time zone; a column is returned as it is."""
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp_ntz")


def day_start(as_of: dt.datetime, days: int) -> Column:
    """Midnight at the start of the day ``days`` days before the as-of date; a plain bound that scans can use."""
    return ts_lit(dt.datetime.combine(as_of.date() - dt.timedelta(days=days), dt.time()))


def day_of(as_of: dt.datetime | Column) -> Column:
    """Date of an as-of moment, which may be a column."""
    return F.to_date(as_of) if isinstance(as_of, Column) else F.lit(as_of.date())


def days_ago(c: Column | str, as_of: dt.datetime | Column) -> Column:
    """Whole days from the date of ``c`` to the date of the as-of moment."""
    col = F.col(c) if isinstance(c, str) else c
    return F.datediff(day_of(as_of), F.to_date(col))


def flag(cond: Column) -> Column:
    """A 0/1 long flag; a null condition counts as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("long")


def is_live() -> Column:
    """Active or Inactive holder (still with the bank)."""
    return F.col("customer_status").isin(*LIVE_STATUSES)


def is_at_risk() -> Column:
    """High or Medium risk."""
    return F.col("risk_level").isin(*AT_RISK_LEVELS)


def in_churn_window(weeks: int) -> Column:
    """Churned within the trailing ``weeks`` of the 52-week exit axis."""
    return (F.col("customer_status") == "Churned") & (F.col("exit_week") >= F.lit(53 - int(weeks)))


def risk_rank() -> Column:
    """Sort rank of the risk level: High 1, Medium 2, Low 3, anything else 4."""
    r = F.col("risk_level")
    return (F.when(r == "High", 1).when(r == "Medium", 2).when(r == "Low", 3).otherwise(4))


def risk_order_rank() -> Column:
    """Position of the risk level in High, Medium, Low, Safe, Churned (unknown last)."""
    r = F.col("risk_level")
    expr = F.lit(len(RISK_ORDER) + 1)
    for i, lvl in reversed(list(enumerate(RISK_ORDER, start=1))):
        expr = F.when(r == lvl, i).otherwise(expr)
    return expr


def status_rank() -> Column:
    """Sort rank of the status: Active, Inactive, Churned."""
    s = F.col("customer_status")
    return F.when(s == "Active", 1).when(s == "Inactive", 2).when(s == "Churned", 3).otherwise(4)


def round_money(c: Column | str, digits: int = 0) -> Column:
    """Round a two-decimal amount half away from zero, exactly, returned as double."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col.cast("decimal(38,2)"), digits).cast("double")


def round_ratio(num: Column, den: Column, digits: int, scale: int = 1) -> Column:
    """``round(num * scale / den, digits)`` half away from zero, computed exactly.

    ``num`` must be an exact number (integer or decimal with at most two
    decimals) and ``den`` a positive integer.  The quotient is formed in
    integer arithmetic on decimal(38, 0), so no binary fraction or early
    decimal cut can move a value sitting on a half.  Null when ``den`` is 0
    or null.
    """
    n0 = (num.cast("decimal(38,2)") * F.lit(100)).cast("decimal(38,0)")  # exact integer (hundredths)
    d0 = den.cast("decimal(38,0)")
    negative = (n0 < 0) != (d0 < 0)
    n = F.abs(n0)
    d = F.abs(d0)
    factor = F.lit(10 ** digits * scale).cast("decimal(38,0)")
    # value * 10^digits = n * factor / (100 d); round half away from zero on |.|
    top = (n * factor * F.lit(2) + d * F.lit(100)).cast("decimal(38,0)")
    bottom = (d * F.lit(200)).cast("decimal(38,0)")
    # exact floor division: subtract the remainder first, so the division has no fraction to round
    q = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    signed = F.when(negative & (q != 0), -q).otherwise(q)
    return F.when(d.isNull() | (d == 0), F.lit(None)).otherwise(signed.cast("double") / F.lit(10.0 ** digits))


def pct_of(num: Column, den: Column, digits: int = 1) -> Column:
    """Exact ``round(num * 100 / den, digits)``."""
    return round_ratio(num, den, digits, scale=100)


def mean_rounded(total: Column, count: Column, digits: int) -> Column:
    """Exact ``round(total / count, digits)`` for a sum of exact values."""
    return round_ratio(total, count, digits, scale=1)
