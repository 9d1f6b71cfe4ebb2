"""The command-line jobs run end to end on a small extract."""

import os

from keepwell.__main__ import main
from keepwell.sources import store


def test_build_then_reports_and_exports(spark, sf001, tmp_path, capsys):
    table = str(tmp_path / "table")
    main(["build", sf001, table])
    assert store.latest_version(spark, f"{table}/{store.PARQUET}") is not None
    assert store.latest_version(spark, f"{table}/{store.CSV}") is not None
    main(["report", table, "overview"])
    assert "portfolio_summary" in capsys.readouterr().out
    main(["call-list", table, str(tmp_path / "out")])
    assert os.listdir(tmp_path / "out") == ["action_list_All.csv"]
    main(["refresh", sf001, table, "--from", "2026-01-01 00:00:00", "--as-of", "2026-01-15 00:00:00"])
    assert store.load_retention(spark, table).count() == store.load_retention(spark, table).select("holder_id").distinct().count()


def test_validate_and_clean_jobs(spark, odd, tmp_path, capsys):
    main(["validate", odd])
    out = capsys.readouterr().out
    assert "repeated_id" in out and "account_txns" in out
    main(["clean", odd, str(tmp_path / "clean")])
    version, = (tmp_path / "clean").iterdir()
    assert {"reason=clean", "reason=null_amount"} <= set(os.listdir(version))
