"""Retention rules: status, warning signals, risk level, exit reason and exit week.

All rules are ordered ``when`` chains over the feature columns; the order of the
branches is the rule order, so the first match wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwell.functions.exprs import NO_DAYS, flag
from keepwell.sources.schemas import SIGNAL_COLUMNS


def churned() -> Column:
    """A holder has left: every deposit account closed, or no own transaction for 366 days or more."""
    return (F.col("account_closed") == 1) | (F.col("days_since_txn") >= 366)


def apply_rules(df: DataFrame) -> DataFrame:
    """Add status, the seven signals, signal count, risk level, exit type and attrition flag.

    Needs the feature columns account_closed, days_since_txn, salary_diverted,
    low_balance_days, complaint_count, days_since_login, nps_score and fd_maturing.
    """
    gone = churned()
    dst = F.col("days_since_txn")
    out = df.withColumns({
        "customer_status": F.when(gone, "Churned").when(dst >= 180, "Inactive").otherwise("Active"),
        "sig_salary_diverted": F.coalesce(F.col("salary_diverted"), F.lit(0)).cast("long"),
        "sig_txn_inactive": flag(dst >= 90),
        "sig_low_balance": flag(F.col("low_balance_days") >= 30),
        "sig_complaints": flag(F.col("complaint_count") >= 2),
        "sig_digital_inactive": flag(F.col("days_since_login") >= 60),
        "sig_fd_maturing": F.coalesce(F.col("fd_maturing"), F.lit(0)).cast("long"),
        "sig_low_nps": flag(F.col("nps_score") <= 30),
    })
    count = sum((F.col(c) for c in SIGNAL_COLUMNS[1:]), F.col(SIGNAL_COLUMNS[0]))
    out = out.withColumn("risk_signal_count", count.cast("long"))
    n = F.col("risk_signal_count")
    return out.withColumns({
        "risk_level": (F.when(gone, "Churned")
                       .when((F.col("sig_salary_diverted") == 1) | (n >= 3), "High")
                       .when(n == 2, "Medium").when(n == 1, "Low").otherwise("Safe")),
        "exit_type": (F.when(~gone, "None")
                      .when(F.col("account_closed") == 1, "Account Closure")
                      .when(F.col("salary_diverted") == 1, "Salary Diversion")
                      .when(dst >= 366, "Extended Inactivity")
                      .when(F.col("sig_low_balance") == 1, "Balance Dormancy")
                      .otherwise("Transaction Inactivity")),
        "attrition_flag": flag(gone),
    })


def apply_exit_week(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Week (1-52, 52 = latest) of the trailing year in which a churned holder left; 0 otherwise.

    Exit day: the last account closing for closed holders, else one year and a
    day after the last own transaction, else the as-of day.  Needs
    ``last_closed_at`` (latest closed_at over the holder's deposit accounts).
    """
    day0 = F.lit(as_of.date())
    dst = F.col("days_since_txn")
    exit_day = (F.when(F.col("account_closed") == 1, F.to_date("last_closed_at"))
                .when(dst < NO_DAYS, F.date_add(F.date_sub(day0, dst.cast("int")), 366))
                .otherwise(day0))
    weeks_back = F.floor(F.datediff(day0, exit_day) / F.lit(7))
    week = F.greatest(F.lit(1), F.lit(52) - weeks_back)
    return df.withColumn("exit_week",
                         F.when(F.col("customer_status") == "Churned", week).otherwise(F.lit(0)).cast("long"))


def closure_score() -> Column:
    """Rule-based closure propensity in [0.04, 0.15], from hundredths so the sum is exact."""
    hundredths = (F.lit(4)
                  + F.when(F.col("nps_score") < 30, 5).otherwise(0)
                  + F.when(F.col("complaint_count") >= 2, 4).otherwise(0)
                  + F.when(F.col("tenure_years") <= 2, 2).otherwise(0))
    return (hundredths / F.lit(100.0)).cast("double")


def non_renewal_score() -> Column:
    """Propensity that a single-product FD/RD is not renewed, clipped to [0.05, 0.35].

    Null unless the primary account is FD/RD and the deposit is the only product.
    """
    thousandths = F.lit(200) - F.col("tenure_years") * 10 - F.col("nps_score")
    clipped = F.least(F.lit(350), F.greatest(F.lit(50), thousandths)) / F.lit(1000.0)
    eligible = (F.col("account_type").isin("FD", "RD") & (F.col("num_products") == 1)
                & F.col("tenure_years").isNotNull() & F.col("nps_score").isNotNull())
    return F.when(eligible, clipped).cast("double")
