"""Rule truth tables: each threshold on both sides, rule order, and the two scores."""

import pytest
from pyspark.sql import functions as F

from keepwell.operators.rules import apply_rules, closure_score, non_renewal_score

# A calm holder: Savings, 1 day since a transaction and a login, no low-balance days,
# no complaints, recommend score 80, no salary or deposit flags, account open.
CALM = dict(account_type="Savings", days_since_txn=1, days_since_login=1, low_balance_days=0, complaint_count=0,
            nps_score=80, salary_diverted=0, fd_maturing=0, account_closed=0)

CASES = [
    # (case, changes, status, signal count, risk, exit)
    ("calm", {}, "Active", 0, "Safe", "None"),
    ("txn 89", {"days_since_txn": 89}, "Active", 0, "Safe", "None"),
    ("txn 90", {"days_since_txn": 90}, "Active", 1, "Low", "None"),
    ("txn 179", {"days_since_txn": 179}, "Active", 1, "Low", "None"),
    ("txn 180", {"days_since_txn": 180}, "Inactive", 1, "Low", "None"),
    ("txn 365", {"days_since_txn": 365}, "Inactive", 1, "Low", "None"),
    ("txn 366", {"days_since_txn": 366}, "Churned", 1, "Churned", "Extended Inactivity"),
    ("low balance 29", {"low_balance_days": 29}, "Active", 0, "Safe", "None"),
    ("low balance 30", {"low_balance_days": 30}, "Active", 1, "Low", "None"),
    ("complaints 1", {"complaint_count": 1}, "Active", 0, "Safe", "None"),
    ("complaints 2", {"complaint_count": 2}, "Active", 1, "Low", "None"),
    ("login 59", {"days_since_login": 59}, "Active", 0, "Safe", "None"),
    ("login 60", {"days_since_login": 60}, "Active", 1, "Low", "None"),
    ("nps 31", {"nps_score": 31}, "Active", 0, "Safe", "None"),
    ("nps 30", {"nps_score": 30}, "Active", 1, "Low", "None"),
    ("nps missing", {"nps_score": None}, "Active", 0, "Safe", "None"),
    ("two signals", {"complaint_count": 2, "nps_score": 30}, "Active", 2, "Medium", "None"),
    ("three signals", {"complaint_count": 2, "nps_score": 30, "days_since_login": 60}, "Active", 3, "High", "None"),
    ("salary only", {"salary_diverted": 1}, "Active", 1, "High", "None"),
    ("FD maturing", {"account_type": "FD", "fd_maturing": 1}, "Active", 1, "Low", "None"),
    ("closed recent", {"account_closed": 1}, "Churned", 0, "Churned", "Account Closure"),
    ("closed diverted 400", {"account_closed": 1, "salary_diverted": 1, "days_since_txn": 400},
     "Churned", 2, "Churned", "Account Closure"),
    ("diverted 400", {"salary_diverted": 1, "days_since_txn": 400}, "Churned", 2, "Churned", "Salary Diversion"),
    ("never transacted", {"days_since_txn": 9999}, "Churned", 1, "Churned", "Extended Inactivity"),
]

SCHEMA = ("case string, account_type string, days_since_txn long, days_since_login long, low_balance_days long, "
          "complaint_count long, nps_score long, salary_diverted long, fd_maturing long, account_closed long")


@pytest.fixture(scope="module")
def ruled(spark):
    rows = []
    for case, change, *_ in CASES:
        r = dict(CALM, **change)
        rows.append((case, r["account_type"], r["days_since_txn"], r["days_since_login"], r["low_balance_days"],
                     r["complaint_count"], r["nps_score"], r["salary_diverted"], r["fd_maturing"],
                     r["account_closed"]))
    out = apply_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    return {r["case"]: r for r in out}


@pytest.mark.parametrize("case,change,status,count,risk,exit_type", CASES, ids=[c[0] for c in CASES])
def test_truth_table(ruled, case, change, status, count, risk, exit_type):
    r = ruled[case]
    assert (r.customer_status, r.risk_signal_count, r.risk_level, r.exit_type) == (status, count, risk, exit_type)
    assert r.attrition_flag == (1 if status == "Churned" else 0)


def test_inactive_is_never_safe(ruled):
    for r in ruled.values():
        if r.customer_status == "Inactive":
            assert r.risk_level != "Safe"


SCORE_ROWS = [
    # nps, complaints, tenure, account type, products, closure score, non-renewal score
    (29, 0, 5, "Savings", 1, 0.09, None),
    (30, 0, 5, "Savings", 1, 0.04, None),
    (80, 1, 3, "Savings", 1, 0.04, None),
    (80, 2, 3, "Savings", 1, 0.08, None),
    (80, 0, 2, "FD", 1, 0.06, 0.10),
    (10, 5, 0, "RD", 1, 0.15, 0.19),
    (0, 0, 0, "FD", 1, 0.11, 0.20),
    (100, 0, 30, "FD", 1, 0.04, 0.05),
    (0, 0, -20, "FD", 1, 0.11, 0.35),
    (50, 0, 5, "FD", 2, 0.04, None),
    (None, 0, 5, "FD", 1, 0.04, None),
]


def test_scores(spark):
    df = spark.createDataFrame(
        SCORE_ROWS, "nps_score long, complaint_count long, tenure_years long, account_type string, "
                    "num_products long, e1 double, e2 double")
    for r in df.select("*", closure_score().alias("c"), non_renewal_score().alias("n")).collect():
        assert r.c == pytest.approx(r.e1, abs=1e-12)
        if r.e2 is None:
            assert r.n is None
        else:
            assert r.n == pytest.approx(r.e2, abs=1e-12)


def test_closure_score_is_exact_decimal(spark):
    v = spark.range(1).select(F.lit(29).alias("nps_score"), F.lit(2).alias("complaint_count"),
                              F.lit(1).alias("tenure_years")).select(closure_score()).first()[0]
    assert v == 0.15
