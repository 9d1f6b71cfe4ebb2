"""Call-list labels, actions, badges and the single-file export."""

import csv
import os

from pyspark.sql import functions as F

from keepwell.plans import calllist

FLAGS = ["sig_salary_diverted", "sig_txn_inactive", "sig_low_balance", "sig_complaints", "sig_digital_inactive",
         "sig_fd_maturing", "sig_low_nps"]


def _rows(spark, cases):
    data = [(name, *[1 if f in on else 0 for f in FLAGS]) for name, on in cases]
    return spark.createDataFrame(data, "customer_id string, " + ", ".join(f"{f} long" for f in FLAGS))


def test_labels_and_actions(spark):
    cases = [("none", []), ("all", FLAGS), ("nps+fd", ["sig_low_nps", "sig_fd_maturing"])] + \
            [(f, [f]) for f in FLAGS]
    out = {r.customer_id: r for r in _rows(spark, cases).select(
        "customer_id", calllist.signals_text().alias("s"), calllist.top_action().alias("a")).collect()}
    assert out["none"].s == "—" and out["none"].a == "Monitor — no urgent action"
    assert out["all"].s == ", ".join(label for _, label in calllist.SIGNAL_TEXT)
    assert out["all"].a == calllist.ACTIONS[0][1]
    assert out["nps+fd"].a == "Proactive FD renewal call — offer preferred rate"
    assert out["nps+fd"].s == "📅 FD Maturing, 😞 Low NPS"
    for f, text in calllist.ACTIONS:
        assert out[f].a == text


def test_export_writes_one_named_file(spark, sf01, tmp_path):
    out_dir = str(tmp_path / "exports")
    table = calllist.call_list_export(spark, sf01, out_dir, branch="All")
    files = os.listdir(out_dir)
    assert files == ["action_list_All.csv"]
    with open(os.path.join(out_dir, files[0]), encoding="utf-8", newline="") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == table.columns and len(lines) > 1
    assert lines[1:] == [["" if v is None else str(v) for v in row] for row in table.collect()]


def test_export_of_empty_list_writes_nothing(spark, sf01, tmp_path):
    out_dir = str(tmp_path / "none")
    table = calllist.call_list_export(spark, sf01, out_dir, branch="No Such Branch")
    assert table.count() == 0 and not os.path.exists(out_dir)


def test_summary_counts_the_capped_list(spark, sf01):
    lst = calllist.call_list(spark, sf01, levels=[])
    s = calllist.call_list_summary(spark, sf01, levels=[]).first()
    assert s.listed == lst.count() <= 500
    assert s.high == lst.filter(F.col("risk_level") == "High").count()


def test_lists_by_branch_match_single_branch_lists(spark, sf01, tmp_path):
    out = str(tmp_path / "branches")
    allb = calllist.call_lists_by_branch(spark, sf01, out, limit=5)
    counts = {r.branch: r.n for r in allb.groupBy("branch").agg(F.count("*").alias("n")).collect()}
    assert counts and max(counts.values()) <= 5
    for branch in sorted(b for b in counts if b is not None)[:3]:
        single = calllist.display_table(calllist.call_list(spark, sf01, branch=branch, limit=5)).collect()
        mine = allb.filter(F.col("branch") == branch).orderBy("position").drop("position").collect()
        assert [tuple(r) for r in mine] == [tuple(r) for r in single]
        assert any(d.startswith("branch=") for d in os.listdir(out))
