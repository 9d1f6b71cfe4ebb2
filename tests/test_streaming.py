"""Streaming feeds: two batches with a restart in between equal the batch features."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from keepwell.operators import features
from keepwell.sources.raw import raw_path
from keepwell.streaming import recency, status

from .conftest import duck


def _land(spark, df, feed_dir, tag):
    """Write ``df`` beside the feed folder, then move its files in (one arriving batch)."""
    staging = f"{feed_dir}-staging-{tag}"
    df.write.parquet(staging)
    for name in os.listdir(staging):
        if name.startswith("part-"):
            os.rename(os.path.join(staging, name), os.path.join(feed_dir, f"{tag}-{name}"))


@pytest.mark.parametrize("table,start,read,batch", [
    ("account_txns", recency.txn_activity_stream, recency.current_txn_activity, features.holder_txn_activity),
    ("account_txns", status.status_stream, status.logged_changes, status.daily_status_changes),
    ("logins", recency.login_recency_stream, recency.current_login_recency, features.holder_digital_engagement),
])
def test_stream_with_restart_equals_batch(spark, odd, tmp_path, table, start, read, batch):
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(feed)
    rows = spark.read.parquet(raw_path(odd, table)).withColumn("k", F.monotonically_increasing_id())
    cut = rows.approxQuantile("k", [0.5], 0.0)[0]
    first, second = rows.filter(F.col("k") <= cut).drop("k"), rows.filter(F.col("k") > cut).drop("k")
    # copies of rows from the first half arriving again in the second batch
    again = first.limit(50)
    _land(spark, first, feed, "a")
    start(spark, feed, out, ckpt).awaitTermination()
    _land(spark, second.unionByName(again), feed, "b")
    start(spark, feed, out, ckpt).awaitTermination()
    got, expected = read(spark, odd, out), batch(spark, odd)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_nothing_arrived_gives_defaults(spark, odd, tmp_path):
    got = recency.current_txn_activity(spark, odd, str(tmp_path / "empty"))
    assert got.filter((F.col("days_since_txn") != 9999) | (F.col("num_txn_12m") != 0)).count() == 0


def test_compaction_keeps_the_result(spark, odd, tmp_path):
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(feed)
    logins = spark.read.parquet(raw_path(odd, "logins")).withColumn("k", F.monotonically_increasing_id())
    cut = logins.approxQuantile("k", [0.5], 0.0)[0]
    _land(spark, logins.filter(F.col("k") <= cut).drop("k"), feed, "a")
    recency.login_recency_stream(spark, feed, out, ckpt).awaitTermination()
    assert recency.compact(spark, out, ["days_since_login"]) is not None
    _land(spark, logins.filter(F.col("k") > cut).drop("k"), feed, "b")
    recency.login_recency_stream(spark, feed, out, ckpt).awaitTermination()
    got, expected = recency.current_login_recency(spark, odd, out), features.holder_digital_engagement(spark, odd)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_status_changes_equal_every_day_looked_at(spark, data_root, folder):
    expected = duck(f"{data_root}/{folder}").execute(status.STATUS_CHANGES_SQL).fetchall()
    got = [tuple(r) for r in status.daily_status_changes(spark, f"{data_root}/{folder}").collect()]
    assert len(got) == len(expected) > 100 and set(got) == set(expected)


def test_quiet_holders_move_without_new_rows(spark, sf001, tmp_path):
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(feed)
    txns = spark.read.parquet(raw_path(sf001, "account_txns"))
    mine = txns.filter("holder_id = 2 AND amount IS NOT NULL").limit(1).withColumn("initiated_by", F.lit("CUSTOMER"))

    def post(day, tag):  # made-up postings
        _land(spark, mine.withColumn("posted_at", F.lit(f"{day} 12:00:00").cast("timestamp_ntz")), feed, tag)
        status.status_stream(spark, feed, out, ckpt).awaitTermination()

    def log(today):
        rows = status.logged_changes(spark, sf001, out, today=dt.date.fromisoformat(today)).filter("holder_id = 2").orderBy("changed_on").collect()
        return [(str(r.changed_on), r.customer_status) for r in rows]

    post("2025-02-01", "a")
    assert log("2025-07-30") == [("2025-02-02", "Active")]
    assert log("2025-07-31") == [("2025-02-02", "Active"), ("2025-07-31", "Inactive")]
    post("2025-06-01", "b")  # a late posting takes the move back
    assert log("2025-11-27") == [("2025-02-02", "Active")]
    assert log("2025-11-28") == [("2025-02-02", "Active"), ("2025-11-28", "Inactive")]
