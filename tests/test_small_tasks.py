from keepwell.functions.exprs import as_of_literal
from keepwell.plans import build, snapshots
from keepwell.sources import raw as raw_tables

SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
LEAST = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def test_a_larger_feed_gets_more_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(raw_tables, "PART_BYTES", 4096)
    raw, before = raw_tables.RawTables(spark, sf001), spark.conf.get(SIZE)
    spark.conf.set(LEAST, "1k")
    try:
        files = build.staged_daily(spark, raw, as_of_literal(None)).inputFiles()
    finally:
        spark.conf.unset(LEAST)
    assert len(files) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spark.conf.get(SIZE) == before


def test_a_larger_feed_gets_more_tasks_for_the_monthly_states(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(raw_tables, "PART_BYTES", 4096)
    spark.conf.set(LEAST, "1k")
    try:
        files = snapshots.monthly_retention_snapshots(spark, sf001, table_dir=str(tmp_path / "months")).inputFiles()
    finally:
        spark.conf.unset(LEAST)
    january = [f for f in files if "as_of=2026-01-01" in f]
    assert len(january) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_settings_return_after_an_error_and_smaller_parts_stay(spark, sf001):
    raw = raw_tables.RawTables(spark, sf001)
    spark.conf.set(SIZE, "1m")
    try:
        try:
            with raw.small_tasks():
                assert int(spark.conf.get(SIZE).rstrip("b")) == 1 << 20
                raise KeyError
        except KeyError:
            assert spark.conf.get(SIZE) == "1m"
    finally:
        spark.conf.unset(SIZE)
