"""Command-line jobs: ``python -m keepwell <job> ...`` or ``spark-submit keepwell/__main__.py <job> ...``.

Jobs:
  build     RAW TABLE_DIR [--as-of TS]          build and store the retention table (+ CSV copy, profile)
  refresh   RAW TABLE_DIR --from TS [--as-of TS] move a stored table to a new as-of moment
  validate  RAW                                  print per-table key checks
  clean     RAW OUT_DIR                          write the cleaned feed and the quarantine
  call-list TABLE_DIR OUT_DIR [--branch NAME]    export the branch call list as one CSV file
  report    TABLE_DIR overview|trends|drivers    print one report run

The session comes from the submitting environment (master, executors,
``spark.checkpoint.dir``); the job only adds keepwell's SQL settings.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from keepwell.session import configure


def main(argv: list[str] | None = None) -> None:
    """Parse the job name and arguments and run the job."""
    p = argparse.ArgumentParser(prog="keepwell")
    sub = p.add_subparsers(dest="job", required=True)
    b = sub.add_parser("build")
    b.add_argument("raw")
    b.add_argument("table_dir")
    b.add_argument("--as-of")
    r = sub.add_parser("refresh")
    r.add_argument("raw")
    r.add_argument("table_dir")
    r.add_argument("--from", dest="previous", required=True)
    r.add_argument("--as-of")
    v = sub.add_parser("validate")
    v.add_argument("raw")
    c = sub.add_parser("clean")
    c.add_argument("raw")
    c.add_argument("out_dir")
    cl = sub.add_parser("call-list")
    cl.add_argument("table_dir")
    cl.add_argument("out_dir")
    cl.add_argument("--branch", default="All")
    rp = sub.add_parser("report")
    rp.add_argument("table_dir")
    rp.add_argument("name", choices=["overview", "trends", "drivers"])
    args = p.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"keepwell-{args.job}")).getOrCreate()
    from keepwell.operators import quality
    from keepwell.plans import build, calllist, refresh, reports
    from keepwell.sources import store

    if args.job == "build":
        build.build_retention_table(spark, args.raw, args.table_dir, args.as_of)
    elif args.job == "refresh":
        refresh.refresh_retention_table(spark, args.raw, args.table_dir, args.previous, args.as_of, with_csv=True)
    elif args.job == "validate":
        quality.validate_raw_inputs(spark, args.raw).orderBy("table_name", "check").show(100, truncate=False)
    elif args.job == "clean":
        quality.clean_account_txns(spark, args.raw, args.out_dir)
    elif args.job == "call-list":
        calllist.call_list_export(spark, store.load_retention(spark, args.table_dir), args.out_dir, branch=args.branch)
    elif args.job == "report":
        run = {"overview": reports.overview_report, "trends": reports.churn_trends_report,
               "drivers": reports.risk_drivers_report}[args.name]
        run(spark, store.load_retention(spark, args.table_dir)).show(500, truncate=False)


if __name__ == "__main__":
    main()
