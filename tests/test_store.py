"""Stored retention table: versions, CSV copy round trip, loader fallback and clear failure."""

import uuid

import pytest
from pyspark.sql import Row

from keepwell.plans import build
from keepwell.sources import store
from keepwell.sources.schemas import RETENTION, RETENTION_NAMES


def _odd_rows(spark):
    """Made-up retention rows for the test: text 'None', commas, accents, quotes and nulls."""
    base = {n: None for n in RETENTION_NAMES}
    a = dict(base, holder_id=1, customer_id="CU000000000001", gender="Female", segment="Retail",
             branch="Harbor, Square", account_type="Savings", balance=1234.56, customer_status="Active",
             risk_level="Safe", exit_type="None", exit_week=0, nps_score=None, age=None)
    b = dict(base, holder_id=2, customer_id='CU "quoted" Zoë', branch="Sévres Quay", balance=-12.5,
             customer_status="Churned", risk_level="Churned", exit_type="Account Closure", exit_week=52, age=41)
    c = dict(base, holder_id=3, customer_id="CU000000000003", customer_status="Inactive", exit_type="None",
             balance=0.1 + 0.2)
    return spark.createDataFrame([Row(**{n: r[n] for n in RETENTION_NAMES}) for r in (a, b, c)], RETENTION)


def test_csv_round_trip_keeps_rows(spark, tmp_path):
    df = _odd_rows(spark)
    path = str(tmp_path / "csv")
    store.write_csv(df, path)
    back = store.read_retention_csv(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())
    assert back.filter("exit_type = 'None'").count() == 2


def test_load_prefers_parquet_then_csv_then_fails(spark, tmp_path):
    table_dir = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError, match="table"):
        store.load_retention(spark, table_dir)
    df = _odd_rows(spark)
    store.write_csv(df, f"{table_dir}/{store.CSV}/{store.new_version_name()}")
    from_csv = store.load_retention(spark, table_dir, view_name="customers_from_csv")
    assert sorted(from_csv.collect()) == sorted(df.collect())
    assert spark.table("customers_from_csv").count() == 3
    store.write_retention(spark, df.filter("holder_id < 3"), table_dir, with_csv=False)
    assert store.load_retention(spark, table_dir).count() == 2


def test_newest_complete_version_wins(spark, tmp_path):
    table_dir = str(tmp_path / "versions")
    df = _odd_rows(spark)
    store.write_retention(spark, df, table_dir, with_csv=False)
    store.write_retention(spark, df.filter("holder_id = 1"), table_dir, with_csv=False)
    assert store.load_retention(spark, table_dir).count() == 1


def test_build_writes_partitioned_table_and_csv(spark, sf001, tmp_path):
    table_dir = str(tmp_path / f"built-{uuid.uuid4().hex[:6]}")
    stored = build.build_retention_table(spark, sf001, table_dir, report=False)
    latest = store.latest_version(spark, f"{table_dir}/{store.PARQUET}")
    assert set(store.list_dirs(spark, latest)) <= {"customer_status=Active", "customer_status=Inactive",
                                                   "customer_status=Churned"}
    csv_copy = store.read_retention_csv(spark, store.latest_version(spark, f"{table_dir}/{store.CSV}"))
    assert stored.exceptAll(csv_copy).isEmpty() and csv_copy.exceptAll(stored).isEmpty()
    loaded = build.load_retention_table(spark, sf001, table_dir)
    assert loaded.count() == stored.count() > 0


def test_export_reads_back_equal(spark, odd, tmp_path):
    back = build.export_retention_csv(spark, odd, str(tmp_path / "export"))
    assert back.count() == build.retention(spark, odd).count()


def test_named_empty_table_folder_fails_clearly(spark, sf001, tmp_path):
    missing = str(tmp_path / "nothing-here")
    with pytest.raises(FileNotFoundError, match="nothing-here"):
        build.load_retention_table(spark, sf001, missing)


def test_forget_releases_the_session_table(spark, sf001):
    r = build.retention(spark, sf001)
    assert r.is_cached
    assert build.forget(spark, sf001) is True
    assert not r.is_cached
    assert build.forget(spark, sf001) is False
    assert build.retention(spark, sf001).count() == r.count()
