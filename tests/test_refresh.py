"""An incremental refresh equals the full build at the new as-of moment."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keepwell.plans import build, refresh
from keepwell.plans.build import retention_frame
from keepwell.sources import store
from keepwell.sources.raw import RawTables, read_raw
from keepwell.sources.schemas import RAW_TABLES


@pytest.mark.parametrize("previous", ["2025-12-01 00:00:00", "2025-06-15 12:30:00"])
def test_refresh_equals_full_build(spark, odd, tmp_path, previous):
    table_dir = str(tmp_path / "table")
    got = refresh.incremental_retention_refresh(spark, odd, table_dir, previous_as_of=previous)
    full = build.retention(spark, odd)
    assert got.count() == full.count()
    assert got.exceptAll(full).isEmpty() and full.exceptAll(got).isEmpty()


def test_rerun_gives_same_table(spark, sf001, tmp_path):
    table_dir = str(tmp_path / "table")
    first = refresh.incremental_retention_refresh(spark, sf001, table_dir, as_of="2025-12-15 00:00:00",
                                                  previous_as_of="2025-11-01 00:00:00")
    again = refresh.refresh_retention_table(spark, sf001, table_dir, "2025-11-01 00:00:00", "2025-12-15 00:00:00")
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
    full = retention_frame(RawTables(spark, sf001), "2025-12-15 00:00:00")
    assert first.exceptAll(full).isEmpty() and full.exceptAll(first).isEmpty()


def test_stored_tables_keep_their_moment(spark, sf001, tmp_path):
    import pytest
    from keepwell.plans import build, refresh
    root, early = str(tmp_path / "tables"), "2025-07-01 00:00:00"
    first = build.retention_table_as_of(spark, sf001, early, root).collect()
    build.retention_table_as_of(spark, sf001, "2025-12-01 00:00:00", root)
    assert sorted(build.retention_table_as_of(spark, sf001, early, root).collect()) == sorted(first)
    table = str(tmp_path / "moved")
    build.build_retention_table(spark, sf001, table, early, with_csv=False, report=False)
    with pytest.raises(ValueError):
        refresh.refresh_retention_table(spark, sf001, table, "2025-12-01 00:00:00")
    got, want = refresh.incremental_retention_refresh(spark, sf001, table), build.retention(spark, sf001)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def _copy(spark, source, target, **changed):
    """A folder of raw tables with some of them replaced."""
    for name in RAW_TABLES:
        df = changed.get(name)
        (df if df is not None else read_raw(spark, source, name)).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def _files(root):
    return {str(p.relative_to(root)): p.stat().st_mtime_ns for p in root.rglob("*.parquet")}


def test_corrections_rewrite_only_their_buckets(spark, sf001, tmp_path):
    table_dir, a = tmp_path / "table", "2026-01-01 00:00:00"
    build.build_retention_table(spark, sf001, str(table_dir), a, with_csv=False, report=False)
    built = _files(table_dir)
    # made up: one holder resolves all complaints, another gets a late posting, a third one leaves the records
    resolved, late, gone = 3, 5, 8
    complaints = read_raw(spark, sf001, "complaints").withColumn("resolved_at", F.when(F.col("holder_id") == resolved, F.col("opened_at")).otherwise(F.col("resolved_at")))
    txns = read_raw(spark, sf001, "account_txns")
    one = txns.filter((F.col("holder_id") == late) & F.col("amount").isNotNull()).limit(1).withColumns({
        "txn_id": F.lit(10 ** 12), "amount": F.lit(77).cast("decimal(18,2)"), "posted_at": F.lit("2025-12-20 10:00:00").cast("timestamp_ntz"),
        "booked_at": F.lit("2026-01-02 00:00:00").cast("timestamp_ntz")})
    holders = read_raw(spark, sf001, "holders").filter(F.col("holder_id") != gone)
    raw = _copy(spark, sf001, tmp_path / "raw", complaints=complaints, account_txns=txns.unionByName(one), holders=holders)
    got = refresh.refresh_retention_table(spark, raw, str(table_dir), as_of=a)
    want = retention_frame(RawTables(spark, raw), a)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    loaded = store.load_retention(spark, str(table_dir), view_name=None)
    assert loaded.exceptAll(want).isEmpty() and want.exceptAll(loaded).isEmpty()

    touched = {r[0] for r in spark.createDataFrame([(i,) for i in (resolved, late, gone)], "holder_id long").select(store.holder_bucket()).collect()}
    table = store.BucketTable(spark, f"{table_dir}/{store.PARQUET}")
    assert table.changes[0][2] and table.changes[0][2] <= touched  # a resolved complaint may leave a row as it was
    assert len(store.BucketTable(spark, f"{table_dir}/{store.STATE}").changes[0][2]) == 1  # the late posting's bucket
    now = _files(table_dir)
    assert built.items() <= now.items()

    # a second, empty refresh changes nothing, and one to a later moment starts from here
    refresh.refresh_retention_table(spark, raw, str(table_dir), as_of=a)
    assert store.BucketTable(spark, f"{table_dir}/{store.PARQUET}").changes[0][2] == set()
    moved, want = refresh.refresh_retention_table(spark, raw, str(table_dir), as_of="2026-02-01"), retention_frame(RawTables(spark, raw), "2026-02-01")
    assert moved.exceptAll(want).isEmpty() and want.exceptAll(moved).isEmpty()


def test_unfinished_change_is_not_seen(spark, sf001, tmp_path):
    table_dir = str(tmp_path / "table")
    full = build.build_retention_table(spark, sf001, table_dir, with_csv=False, report=False)
    table = store.BucketTable(spark, f"{table_dir}/{store.PARQUET}")
    table.replace(full.limit(0), [1, 2], dt.datetime(2026, 1, 1))
    assert store.load_retention(spark, table_dir).count() == full.filter(~store.holder_bucket().isin(1, 2)).count()
    record = next((tmp_path / "table").glob(f"{store.PARQUET}-changes/*/{store.RECORD}/_SUCCESS"))
    record.rename(record.with_name("_STOPPED"))
    assert store.load_retention(spark, table_dir).count() == full.count()
