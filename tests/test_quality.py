"""Feed cleaning and key checks against brute-force DuckDB counts."""

from keepwell.operators import quality

from .conftest import duck


def test_clean_and_quarantine(spark, odd, tmp_path):
    clean = quality.clean_account_txns(spark, odd, str(tmp_path / "clean"))
    con = duck(odd)
    expected = con.execute("""
        SELECT count(DISTINCT t.txn_id) FROM account_txns t JOIN deposit_accounts a USING (account_id)
        WHERE t.amount IS NOT NULL AND t.holder_id = a.holder_id AND t.booked_at >= t.posted_at""").fetchall()[0][0]
    assert clean.count() == expected == clean.select("txn_id").distinct().count()
    total = con.execute("SELECT count(DISTINCT txn_id) FROM account_txns").fetchall()[0][0]
    q = quality.quarantined_txns(spark, str(next((tmp_path / "clean").iterdir())))
    assert q.count() + clean.count() == total
    assert q.select("txn_id").distinct().count() == q.count()
    nulls = con.execute("SELECT count(DISTINCT txn_id) FROM account_txns WHERE amount IS NULL").fetchall()[0][0]
    assert q.filter("reason = 'null_amount'").count() == nulls


def test_validate_raw_inputs(spark, odd):
    got = {(r.table_name, r.check): (r.bad_rows, r.total_rows) for r in quality.validate_raw_inputs(spark, odd).collect()}
    con = duck(odd)
    n = con.execute("SELECT count(*) FROM account_txns").fetchall()[0][0]
    rep = con.execute("""SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM account_txns
                         GROUP BY txn_id HAVING count(*) > 1)""").fetchall()[0][0]
    unknown = con.execute("""SELECT count(*) FROM account_txns WHERE holder_id IS NOT NULL
                             AND holder_id NOT IN (SELECT holder_id FROM holders)""").fetchall()[0][0]
    assert got[("account_txns", "repeated_id")] == (rep, n)
    assert got[("account_txns", "unknown_holder")] == (unknown, n)
    assert got[("branches", "null_id")] == (0, 24)
    assert len(got) == 8 * 2 + 6 + 2 + 2


def test_matches_reference_sql(spark, odd, tmp_path):
    from .helpers import same_rows
    con = duck(odd)
    assert same_rows(con.execute(quality.VALIDATE_RAW_INPUTS_SQL).fetchall(),
                     quality.validate_raw_inputs(spark, odd).collect(), ordered=False)
    clean = quality.clean_account_txns(spark, odd, str(tmp_path / "clean"))
    assert same_rows(con.execute(quality.CLEAN_ACCOUNT_TXNS_SQL).fetchall(), clean.collect(), ordered=False)
