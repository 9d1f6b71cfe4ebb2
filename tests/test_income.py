"""Regular incomes on made-up series, and against the salary code where it can be trusted."""

import datetime as dt
import os

from pyspark.sql import functions as F

from keepwell.operators.income import regular_income
from keepwell.sources.raw import read_raw
from keepwell.sources.schemas import RAW_TABLES

NOON = dt.datetime(2025, 12, 20, 12)


def _credits(holder, text, days_back, amount=500):
    """Made-up credits of one payer, the last one ``days_back[0]`` days before 20 December."""
    return [(holder, f"{text} {i}7/ref", NOON - dt.timedelta(days=d), amount + i) for i, d in enumerate(days_back)]


def test_rhythms(spark, tmp_path):
    rows = _credits(1, "Pension fund", range(0, 300, 30)) + _credits(1, "rent flat b", [0, 13, 28, 43, 56, 71])
    rows += _credits(2, "Mill Wages", range(100, 180, 7)) + _credits(2, "friend", [3, 9, 50, 53, 120, 300])
    rows += _credits(3, "Gaps Ltd", [2, 32, 93, 124, 153, 183]) + _credits(3, "pennies", range(0, 300, 30), 1) + _credits(4, "new job", [0, 30, 60])
    rows += _credits(5, "", range(0, 300, 30))
    txns = [(i, *r) for i, r in enumerate(rows)]
    txns += txns[:25]  # delivered twice
    schema = RAW_TABLES["account_txns"]
    fixed = {"account_id": 1, "direction": "CR", "txn_code": "TRANSFER_IN", "channel": "ONLINE", "initiated_by": "THIRD_PARTY"}
    df = spark.createDataFrame(txns, "txn_id long, holder_id long, narrative string, posted_at timestamp_ntz, amount int")
    df = df.withColumn("booked_at", F.col("posted_at")).withColumns({c: F.lit(v) for c, v in fixed.items()})
    df.select([F.col(f.name).cast(f.dataType) for f in schema]).write.parquet(str(tmp_path / "account_txns.parquet"))
    got = {(r.holder_id, r.payer): r for r in regular_income(spark, str(tmp_path)).collect()}
    assert {k: (r.rhythm, r.payments, r.stopped_on is None) for k, r in got.items()} == {
        (1, "PENSION FUND"): ("monthly", 10, True), (1, "RENT FLAT B"): ("fortnightly", 6, True),
        (2, "MILL WAGES"): ("weekly", 12, False), (3, "GAPS LTD"): ("monthly", 6, True)}
    assert got[2, "MILL WAGES"].stopped_on == dt.date(2025, 9, 26) and got[1, "PENSION FUND"].typical_amount == 504.5


def test_finds_salaries_without_their_code(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    paid = read_raw(spark, path, "account_txns").filter("txn_code = 'SALARY' AND amount IS NOT NULL")
    salaried = {r[0] for r in paid.groupBy("holder_id").agg(F.countDistinct("txn_id").alias("n")).filter("n >= 4").collect()}
    found = {r.holder_id for r in regular_income(spark, path).collect()}
    assert len(found & salaried) >= 0.98 * max(len(found), len(salaried))  # precision and recall
