"""Per-holder feature aggregates of the retention table, computed from the raw tables.

Each feature comes in two halves:

* an *aggregate* keyed by ``holder_id`` (or ``account_id``) holding only holders
  that have rows in the source table; these are plain ``groupBy`` jobs whose
  partial aggregation runs before the shuffle, so a holder that owns a large
  share of the transaction feed costs one partial row per task, not a hot task;
* a *finish* step applied after a left join to ``holders`` that fills the
  defaults for holders without rows (9999 days, 0 counts, 0 amounts).

The transaction features share one pass over ``account_txns``,
reduced to a daily grain per (holder, account, posting date) by
:func:`daily_activity`.  The retention build materialises that grain once and
derives holder activity, cash flows, salary diversion and low-balance days from
it; the standalone feature functions derive it on the fly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepwell.functions.exprs import NO_DAYS, as_of_literal, day_of, day_start, days_ago, flag, ts_lit
from keepwell.sources.raw import RawTables

# ---------------------------------------------------------------------------
# transactions


TXN_COLUMNS = ["txn_id", "account_id", "holder_id", "posted_at", "direction", "txn_code", "channel", "initiated_by", "amount"]


def valid_txns(raw: RawTables, as_of: dt.datetime, days: int | None = None) -> DataFrame:
    """Transactions that count as activity at ``as_of``: amount present and posted before the
    as-of moment, at most ``days`` days before its date if that is given.  Only the
    columns the features use are kept, so the narrative text never leaves the
    scan.  Repeated deliveries are still present; the daily grain keeps one copy
    of each."""
    t = raw.account_txns
    if days is not None:
        t = t.filter(F.col("posted_at") >= day_start(as_of, days))
    return (t.filter(F.col("amount").isNotNull() & (F.col("posted_at") < ts_lit(as_of)))
            .select(*TXN_COLUMNS, F.lit(True).alias("settled")))


def ledger_txns(raw: RawTables, as_of: dt.datetime) -> DataFrame:
    """``valid_txns`` and every later transaction that the accounts' extract balances contain.

    Balances are rebuilt backwards from the extract, so postings between the as-of
    moment and the extract have to be taken off as well.  ``settled`` says whether a
    row was posted up to the extract of its account.  Accounts extracted in one run
    share that moment, and a plain comparison does; otherwise the rows from the
    first extract on, the tail of the feed, look up their account's.
    """
    first, last = raw.deposit_accounts.agg(F.min("extracted_at"), F.max("extracted_at")).first()
    first, last = first or as_of, last or as_of
    t = raw.account_txns.filter(F.col("amount").isNotNull() & (F.col("posted_at") <= ts_lit(max(last, as_of))))
    at = F.col("posted_at")
    if first == last:
        v = t.select(*TXN_COLUMNS, (at <= ts_lit(last)).alias("settled"))
    else:
        accounts = raw.deposit_accounts.select("account_id", "extracted_at")
        v = (t.filter(at <= ts_lit(first)).select(*TXN_COLUMNS, F.lit(True).alias("settled"))
             .unionByName(t.filter(at > ts_lit(first)).join(accounts, "account_id", "left")
                          .select(*TXN_COLUMNS, F.coalesce(at <= F.col("extracted_at"), F.lit(False)).alias("settled"))))
    return v.filter(F.col("settled") | (at < ts_lit(as_of)))


DAY_KEY = ["holder_id", "account_id", "posted_date", "known", "settled"]
GRAIN = [*DAY_KEY, "own_n", "branch_n", "credit", "debit", "salary_n"]


def daily_activity(v: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Daily grain of transactions per (holder, account, posting date), one copy per txn_id.

    Two aggregates, each with partial aggregation before its shuffle: the
    first keeps one copy per txn_id (copies are identical rows, so they share
    the day key too), the second sums the day.  Map-side combining collapses a
    transaction delivered any number of times, and a holder or day with a
    huge share of the feed, to one row per map task before anything moves.  The
    first one carries flags and amounts instead of the texts they come from:
    fixed-width values let Spark aggregate by hash, without sorting the feed.

    Columns: holder_id, account_id, posted_date, known (posted before the as-of
    moment; only these count as activity), settled (contained in the extract
    balance), ago (days before the as-of date), own_n (customer-initiated rows),
    branch_n (branch-channel rows), credit, debit (exact decimal sums) and
    salary_n (salary credits).
    """
    d = F.col("direction")
    once = (v.withColumn("posted_date", F.to_date("posted_at")).withColumn("known", F.col("posted_at") < ts_lit(as_of))
            .groupBy(*DAY_KEY, "txn_id")
            .agg(F.first(F.col("initiated_by") == "CUSTOMER").alias("own"),
                 F.first(F.col("channel") == "BRANCH").alias("branch"),
                 F.first(F.when(d == "CR", F.col("amount"))).alias("credit"),
                 F.first(F.when(d == "DR", F.col("amount"))).alias("debit"),
                 F.first((F.col("txn_code") == "SALARY") & (d == "CR")).alias("salary")))
    return (once.groupBy(*DAY_KEY)
            .agg(F.count_if("own").alias("own_n"), F.count_if("branch").alias("branch_n"),
                 F.sum("credit").alias("credit"), F.sum("debit").alias("debit"), F.count_if("salary").alias("salary_n"))
            .withColumn("ago", days_ago("posted_date", as_of)))


def finish_txn_activity(df: DataFrame) -> DataFrame:
    """Defaults for holders without own transactions: 9999 days, 0 counts."""
    return df.withColumns({
        "days_since_txn": F.coalesce("days_since_txn", F.lit(NO_DAYS)).cast("long"),
        "num_txn_3m": F.coalesce("num_txn_3m", F.lit(0)).cast("long"),
        "num_txn_6m": F.coalesce("num_txn_6m", F.lit(0)).cast("long"),
        "num_txn_12m": F.coalesce("num_txn_12m", F.lit(0)).cast("long"),
        "last_branch_visit_days": F.coalesce("last_branch_visit_days", F.lit(NO_DAYS)).cast("long"),
    })


def _monthly(total: str) -> Column:
    # exact decimal sum / 12, rounded half up at two decimals (decimal round is HALF_UP)
    return F.round(F.coalesce(F.col(total), F.lit(0)).cast("decimal(38,2)") / F.lit(12), 2).cast("double")


def finish_cash_flows(df: DataFrame) -> DataFrame:
    """Monthly averages from the twelve-month totals (0 without transactions)."""
    return (df.withColumn("avg_monthly_credits", _monthly("credit_12m"))
            .withColumn("avg_monthly_debits", _monthly("debit_12m"))
            .drop("credit_12m", "debit_12m"))


def holder_txn_agg(daily: DataFrame, *more_keys: str) -> DataFrame:
    """Activity, cash-flow and salary aggregates in one pass (one shuffle) over the daily grain.

    Own-transaction recency and 3/6/12-month counts, branch recency, exact
    twelve-month credit and debit totals, and whether salary credits arrived
    91-365 days back and within the last 90 days.  A caller that needs only
    some of them gets the others pruned from the plan.
    """
    ago = F.col("ago")
    own = F.col("own_n")
    in_year = ago <= 365
    sal = F.col("salary_n") > 0
    return daily.filter("known").groupBy("holder_id", *more_keys).agg(
        F.min(F.when(own > 0, ago)).alias("days_since_txn"),
        F.sum(F.when(ago <= 91, own).otherwise(0)).alias("num_txn_3m"),
        F.sum(F.when(ago <= 182, own).otherwise(0)).alias("num_txn_6m"),
        F.sum(F.when(in_year, own).otherwise(0)).alias("num_txn_12m"),
        F.min(F.when(F.col("branch_n") > 0, ago)).alias("last_branch_visit_days"),
        F.sum(F.when(in_year, F.col("credit"))).alias("credit_12m"),
        F.sum(F.when(in_year, F.col("debit"))).alias("debit_12m"),
        F.max(flag(sal & (ago >= 91) & in_year)).alias("salary_before"),
        F.max(flag(sal & (ago <= 90))).alias("salary_recent"),
    )


def finish_salary(df: DataFrame) -> DataFrame:
    """salary_diverted needs ``account_type`` (the primary account) on the frame."""
    diverted = (F.col("account_type").isin("Savings", "Current")
                & (F.coalesce("salary_before", F.lit(0)) == 1)
                & (F.coalesce("salary_recent", F.lit(0)) == 0))
    return df.withColumn("salary_diverted", flag(diverted)).drop("salary_before", "salary_recent")


# ---------------------------------------------------------------------------
# low-balance days, per account


def balance_segments(daily: DataFrame, accounts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """End-of-day balances of every account from day ``first`` to day ``last``, as runs of days with one balance.

    The end-of-day balance of day d is the extract balance minus the signed
    amounts posted after d.  It only changes on posting dates, so instead of
    one row per account and day there is one per posting date, plus one for
    ``first``, from a running sum over the account's daily rows.

    Columns: account_id, holder_id, min_balance, from_day, to_day, balance,
    opened_on and last_open (last day that ended with the account open; null
    while it is open).
    """
    # only postings after the first day move any balance of the range (several holders may post to
    # one account on one day: the range frame sums a whole day, all but its last row get an empty run)
    nets = (daily.filter(F.col("settled") & (F.col("posted_date") > F.lit(first)))
            .select("account_id", "posted_date",
                    (F.coalesce("credit", F.lit(0)) - F.coalesce("debit", F.lit(0))).cast("decimal(38,2)")
                    .alias("net")))
    start = accounts.select("account_id", F.lit(first).alias("posted_date"), F.lit(0).cast("decimal(38,2)").alias("net"))
    w = Window.partitionBy("account_id").orderBy("posted_date")
    runs = (nets.unionByName(start)
            .withColumn("upto", F.sum("net").over(w.rangeBetween(Window.unboundedPreceding, 0)))
            .withColumn("total", F.sum("net").over(Window.partitionBy("account_id")))
            .withColumn("to_day", F.least(F.date_sub(F.lead("posted_date").over(w), 1), F.lit(last)))
            .filter(F.col("posted_date") <= F.col("to_day")))
    acc = accounts.select("account_id", "holder_id", "min_balance", "ledger_balance", F.to_date("opened_at").alias("opened_on"),
                          F.date_sub(F.to_date("closed_at"), 1).alias("last_open"))
    return runs.join(acc, "account_id").select(
        "account_id", "holder_id", "min_balance", F.col("posted_date").alias("from_day"), "to_day",
        (F.col("ledger_balance") - (F.col("total") - F.col("upto"))).cast("decimal(28,2)").alias("balance"),
        "opened_on", "last_open")


def days_open(first: Column, last: Column) -> Column:
    """Days from ``first`` to ``last`` in a run of ``balance_segments`` that ended with the account open."""
    return F.greatest(F.datediff(F.least("to_day", "last_open", last), F.greatest("from_day", "opened_on", first)) + 1, F.lit(0))


def days_below(first: Column, last: Column) -> Column:
    """Those of ``days_open`` with a balance under the account's minimum."""
    return F.when(F.col("balance") < F.col("min_balance"), days_open(first, last)).otherwise(0)


def account_low_balance(daily: DataFrame, accounts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Days of the last year on which an account's end-of-day balance was below its minimum."""
    first, last = as_of.date() - dt.timedelta(days=365), as_of.date() - dt.timedelta(days=1)
    per_acc = (balance_segments(daily, accounts, first, last).groupBy("account_id")
               .agg(F.sum(days_below(F.lit(first), F.lit(last))).alias("low_balance_days")))
    return accounts.select("account_id", "holder_id").join(per_acc, "account_id", "left").select(
        "account_id", "holder_id", F.coalesce("low_balance_days", F.lit(0)).cast("long").alias("low_balance_days"))


def holder_low_balance_agg(per_account: DataFrame, *more_keys: str) -> DataFrame:
    """Per holder, the largest low-balance day count over its accounts."""
    return per_account.groupBy("holder_id", *more_keys).agg(F.max("low_balance_days").alias("low_balance_days"))


def finish_low_balance(df: DataFrame) -> DataFrame:
    """0 low-balance days for holders without accounts."""
    return df.withColumn("low_balance_days", F.coalesce("low_balance_days", F.lit(0)).cast("long"))


# ---------------------------------------------------------------------------
# deposits


def deposits_agg(accounts: DataFrame, as_of: dt.datetime | Column, *more_keys: str) -> DataFrame:
    """Primary account, open balance and count, closure and maturing-deposit flags."""
    a = ts_lit(as_of)
    is_open = (F.col("opened_at") <= a) & (F.col("closed_at").isNull() | (F.col("closed_at") > a))
    fixed = F.col("account_type").isin("FD", "RD")
    maturing = (is_open & fixed & (F.col("maturity_date") >= day_of(as_of))
                & (F.col("maturity_date") <= F.date_add(day_of(as_of), 30)))
    neg_id = -F.col("account_id")
    return accounts.groupBy("holder_id", *more_keys).agg(
        F.max(F.when(is_open, F.struct(F.col("ledger_balance"), neg_id.alias("k"),
                                       F.col("account_type").alias("t")))).alias("open_pick"),
        F.max(F.when(~is_open, F.struct(F.col("closed_at"), neg_id.alias("k"),
                                        F.col("account_type").alias("t")))).alias("closed_pick"),
        F.sum(F.when(is_open, F.col("ledger_balance"))).alias("open_balance"),
        F.count(F.when(is_open, 1)).alias("num_accounts"),
        F.count(F.lit(1)).alias("n_all"),
        F.max(flag(maturing)).alias("any_maturing"),
        F.max("closed_at").alias("last_closed_at"),
    )


def finish_deposits(df: DataFrame) -> DataFrame:
    """Primary account type, balance, open count, closure and maturing flags from the deposit aggregate."""
    acct_type = F.coalesce(F.col("open_pick.t"), F.col("closed_pick.t"))
    n_all = F.coalesce("n_all", F.lit(0))
    n_open = F.coalesce("num_accounts", F.lit(0))
    return (df.withColumn("account_type", acct_type)
            .withColumn("balance", F.coalesce(F.col("open_balance"), F.lit(0)).cast("double"))
            .withColumn("num_accounts", n_open.cast("long"))
            .withColumn("account_closed", flag((n_all > 0) & (n_open == 0)))
            .withColumn("fd_maturing", flag(F.col("account_type").isin("FD", "RD")
                                            & (F.coalesce("any_maturing", F.lit(0)) == 1)))
            .drop("open_pick", "closed_pick", "open_balance", "n_all", "any_maturing"))


# ---------------------------------------------------------------------------
# products


def products_agg(holdings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Open loan total and investment / card presence per holder."""
    a = ts_lit(as_of)
    is_open = (F.col("opened_at") <= a) & (F.col("closed_at").isNull() | (F.col("closed_at") > a))
    p = F.col("product")
    return holdings.groupBy("holder_id").agg(
        F.sum(F.when(is_open & p.startswith("LOAN_"), F.coalesce("outstanding", F.lit(0)))).alias("loan_sum"),
        F.max(flag(is_open & p.startswith("INVESTMENT_"))).alias("has_investment"),
        F.max(flag(is_open & (p == "CREDIT_CARD"))).alias("has_credit_card"),
    )


def finish_products(df: DataFrame) -> DataFrame:
    """Loan amount and flags with defaults, and the product count (the deposit counts as one)."""
    loan = F.coalesce(F.col("loan_sum"), F.lit(0))
    return (df.withColumn("loan_outstanding", loan.cast("double"))
            .withColumn("has_loan", flag(loan > 0))
            .withColumn("has_investment", F.coalesce("has_investment", F.lit(0)).cast("long"))
            .withColumn("has_credit_card", F.coalesce("has_credit_card", F.lit(0)).cast("long"))
            .withColumn("num_products", (F.lit(1) + F.col("has_loan") + F.col("has_investment")
                                         + F.col("has_credit_card")).cast("long"))
            .drop("loan_sum"))


# ---------------------------------------------------------------------------
# logins, surveys, complaints


def login_agg(logins: DataFrame, as_of: dt.datetime | Column, *more_keys: str) -> DataFrame:
    """Most recent successful login; repeated deliveries cannot change a minimum."""
    ok = (F.col("outcome") == "SUCCESS") & (F.col("login_at") < ts_lit(as_of))
    return (logins.filter(ok).groupBy("holder_id", *more_keys)
            .agg(F.min(days_ago("login_at", as_of)).alias("days_since_login")))


def finish_login(df: DataFrame) -> DataFrame:
    """9999 days for holders without a successful login, and the digital-activity flag."""
    d = F.coalesce(F.col("days_since_login"), F.lit(NO_DAYS)).cast("long")
    return df.withColumn("days_since_login", d).withColumn("digital_banking_active", flag(d < 60))


def nps_agg(surveys: DataFrame, as_of: dt.datetime | Column, *more_keys: str) -> DataFrame:
    """Score of the latest answered survey; ties go to the larger response id."""
    ok = F.col("score").isNotNull() & (F.col("answered_at") < ts_lit(as_of))
    return (surveys.filter(ok).groupBy("holder_id", *more_keys)
            .agg(F.max(F.struct("answered_at", "response_id", "score")).alias("latest"))
            .select("holder_id", *more_keys, F.col("latest.score").cast("long").alias("nps_score")))


def complaints_agg(complaints: DataFrame, as_of: dt.datetime | Column, *more_keys: str) -> DataFrame:
    """Complaints open at the as-of moment per holder."""
    a = ts_lit(as_of)
    unresolved = (F.col("opened_at") <= a) & (F.col("resolved_at").isNull() | (F.col("resolved_at") > a))
    return (complaints.filter(unresolved).groupBy("holder_id", *more_keys)
            .agg(F.count(F.lit(1)).alias("complaint_count")))


def finish_complaints(df: DataFrame) -> DataFrame:
    """0 complaints for holders without any."""
    return df.withColumn("complaint_count", F.coalesce("complaint_count", F.lit(0)).cast("long"))


# ---------------------------------------------------------------------------
# profile


def completed_years(born: Column, day0: dt.date) -> Column:
    """Whole years from ``born`` to ``day0``, counting a birthday once reached."""
    y = F.lit(day0.year) - F.year(born)
    before = (F.lit(day0.month) < F.month(born)) | (
        (F.lit(day0.month) == F.month(born)) & (F.lit(day0.day) < F.dayofmonth(born)))
    return (y - F.when(before, 1).otherwise(0)).cast("long")


def _clean_text(c: str) -> Column:
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def profile(holders: DataFrame, branches: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Display id, age, gender, segment, home branch name and tenure per holder.

    ``branches`` is a fixed reference list (24 rows), so it is broadcast.
    """
    day0 = as_of.date()
    g = _clean_text("gender")
    s = _clean_text("segment")
    b = branches.select(F.col("branch_id").alias("home_branch_id"), F.col("branch_name").alias("branch"))
    return (holders.join(F.broadcast(b), "home_branch_id", "left")
            .select("holder_id",
                    F.col("customer_ref").alias("customer_id"),
                    completed_years(F.col("birth_date"), day0).alias("age"),
                    F.when(g.isin("m", "male"), "Male").when(g.isin("f", "female"), "Female").alias("gender"),
                    F.when(s == "retail", "Retail").when(s == "sme", "SME").when(s == "hni", "HNI").alias("segment"),
                    "branch", "joined_at",
                    completed_years(F.to_date("joined_at"), day0).alias("tenure_years")))


# ---------------------------------------------------------------------------
# standalone per-holder feature tables (one row per holders row)


def _per_holder(raw: RawTables, agg: DataFrame) -> DataFrame:
    return raw.holders.select("holder_id").join(agg, "holder_id", "left")


def _raw(spark: SparkSession, raw_dir: str) -> RawTables:
    return RawTables(spark, raw_dir)


def holder_profile(spark: SparkSession, raw_dir: str, as_of=None) -> DataFrame:
    """Per holder: display id, age, gender, segment, home branch name and tenure."""
    a = as_of_literal(as_of)
    raw = _raw(spark, raw_dir)
    return profile(raw.holders, raw.branches, a).select(
        "holder_id", "customer_id", "age", "gender", "segment", "branch", "tenure_years")


def holder_txn_activity(spark: SparkSession, raw_dir: str, as_of=None) -> DataFrame:
    """Per holder: own-transaction recency, 3/6/12-month counts and days since a branch transaction."""
    a = as_of_literal(as_of)
    raw = _raw(spark, raw_dir)
    daily = daily_activity(valid_txns(raw, a), a)
    return finish_txn_activity(_per_holder(raw, holder_txn_agg(daily))).select(
        "holder_id", "days_since_txn", "num_txn_3m", "num_txn_6m", "num_txn_12m", "last_branch_visit_days")


def holder_cash_flows(spark: SparkSession, raw_dir: str, as_of=None) -> DataFrame:
    """Per holder: average monthly credits and debits over the last twelve months."""
    a = as_of_literal(as_of)
    raw = _raw(spark, raw_dir)
    daily = daily_activity(valid_txns(raw, a, days=365), a)
    return finish_cash_flows(_per_holder(raw, holder_txn_agg(daily))).select(
        "holder_id", "avg_monthly_credits", "avg_monthly_debits")


def holder_deposits(spark: SparkSession, raw_dir: str, as_of=None) -> DataFrame:
    """Per holder: primary account type, open balance and count, closure and maturing-deposit flags."""
    a = as_of_literal(as_of)
    raw = _raw(spark, raw_dir)
    return finish_deposits(_per_holder(raw, deposits_agg(raw.deposit_accounts, a))).select(
        "holder_id", "account_type", "balance", "num_accounts", "account_closed", "fd_maturing")


def holder_products(spark: SparkSession, raw_dir: str, as_of=None) -> DataFrame:
    """Per holder: loan, investment and card holdings, loan outstanding and product count."""
    a = as_of_literal(as_of)
    raw = _raw(spark, raw_dir)
    return finish_products(_per_holder(raw, products_agg(raw.holdings, a))).select(
        "holder_id", "has_loan", "loan_outstanding", "has_investment", "has_credit_card", "num_products")


def holder_open_complaints(spark: SparkSession, raw_dir: str, as_of=None) -> DataFrame:
    """Per holder: complaints still unresolved at the as-of moment."""
    a = as_of_literal(as_of)
    raw = _raw(spark, raw_dir)
    return finish_complaints(_per_holder(raw, complaints_agg(raw.complaints, a))).select(
        "holder_id", "complaint_count")


def holder_digital_engagement(spark: SparkSession, raw_dir: str, as_of=None) -> DataFrame:
    """Per holder: days since the last successful login and the digital-activity flag."""
    a = as_of_literal(as_of)
    raw = _raw(spark, raw_dir)
    return finish_login(_per_holder(raw, login_agg(raw.logins, a))).select(
        "holder_id", "days_since_login", "digital_banking_active")


def holder_latest_nps(spark: SparkSession, raw_dir: str, as_of=None) -> DataFrame:
    """Per holder: the most recent recommend score."""
    a = as_of_literal(as_of)
    raw = _raw(spark, raw_dir)
    return _per_holder(raw, nps_agg(raw.surveys, a)).select("holder_id", "nps_score")


def holder_salary_diversion(spark: SparkSession, raw_dir: str, as_of=None) -> DataFrame:
    """Per holder: whether salary credits that used to arrive have stopped (Savings/Current only)."""
    a = as_of_literal(as_of)
    raw = _raw(spark, raw_dir)
    daily = daily_activity(valid_txns(raw, a, days=365), a)
    dep = finish_deposits(_per_holder(raw, deposits_agg(raw.deposit_accounts, a)))
    return finish_salary(dep.join(holder_txn_agg(daily), "holder_id", "left")).select("holder_id", "salary_diverted")


def account_low_balance_days(spark: SparkSession, raw_dir: str, as_of=None) -> DataFrame:
    """Per deposit account: days of the last year whose rebuilt end-of-day balance was under the minimum."""
    a = as_of_literal(as_of)
    raw = _raw(spark, raw_dir)
    daily = daily_activity(ledger_txns(raw, a), a)
    return account_low_balance(daily, raw.deposit_accounts, a)


# Reference SQL (DuckDB) of each feature table: a tail over the CTEs of the
# retention table's reference SQL (``customers`` and, per account, ``low_acct``).
HOLDER_PROFILE_SQL = "SELECT holder_id, customer_id, age, gender, segment, branch, tenure_years FROM customers"
HOLDER_DEPOSITS_SQL = ("SELECT holder_id, account_type, balance, num_accounts, account_closed, fd_maturing "
                       "FROM customers")
HOLDER_PRODUCTS_SQL = ("SELECT holder_id, has_loan, loan_outstanding, has_investment, has_credit_card, num_products "
                       "FROM customers")
HOLDER_CASH_FLOWS_SQL = "SELECT holder_id, avg_monthly_credits, avg_monthly_debits FROM customers"
HOLDER_TXN_ACTIVITY_SQL = ("SELECT holder_id, days_since_txn, num_txn_3m, num_txn_6m, num_txn_12m, "
                           "last_branch_visit_days FROM customers")
HOLDER_DIGITAL_ENGAGEMENT_SQL = "SELECT holder_id, days_since_login, digital_banking_active FROM customers"
HOLDER_LATEST_NPS_SQL = "SELECT holder_id, nps_score FROM customers"
HOLDER_OPEN_COMPLAINTS_SQL = "SELECT holder_id, complaint_count FROM customers"
HOLDER_SALARY_DIVERSION_SQL = "SELECT holder_id, salary_diverted FROM customers"
ACCOUNT_LOW_BALANCE_DAYS_SQL = ("SELECT account_id, holder_id, CAST(low_days AS BIGINT) AS low_balance_days "
                                "FROM low_acct")
