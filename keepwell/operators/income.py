"""Find holders' regular incomes by the rhythm in which a payer's credits arrive.

Transaction codes are set by the paying side and are missing or wrong for pensions, rents or
wages paid by plain transfer.  Here the credits of one payer to one holder form a series, and a
series whose gaps keep to a week, a fortnight or a month is an income, whatever its code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keepwell.functions.exprs import as_of_literal, day_start, ts_lit
from keepwell.sources.raw import RawTables

#: Usual days between two payments, and how far a payment may shift around weekends and holidays.
PERIODS = {"weekly": (7, 1), "fortnightly": (14, 2), "monthly": (30, 4)}
LEAST_PAYMENTS = 4
FITTING_SHARE = 0.75
LEAST_AMOUNT = 50
DAYS = 730


def payer(narrative: str = "narrative") -> Column:
    """Who pays: the posting text up to its first digit, where references and dates begin; empty for null."""
    return F.coalesce(F.upper(F.trim(F.regexp_extract(narrative, r"^[^0-9]*", 0))), F.lit(""))


def payment_days(raw: RawTables, as_of) -> DataFrame:
    """Money per holder, payer and day over the last two years, each transaction counted once.

    Both sums combine before their shuffle, and no later step sees more than one row a day and payer.
    """
    credits = raw.account_txns.filter((F.col("direction") == "CR") & F.col("amount").isNotNull() & (F.col("posted_at") < ts_lit(as_of))
                                      & (F.col("posted_at") >= day_start(as_of, DAYS)))
    day = F.to_date("posted_at").alias("day")
    once = credits.groupBy("holder_id", payer().alias("payer"), day, "txn_id").agg(F.max("amount").alias("amount"))
    return once.groupBy("holder_id", "payer", "day").agg(F.sum("amount").alias("amount"))


def regular_income(spark: SparkSession, raw_dir: str, as_of=None) -> DataFrame:
    """One row per regular income: its payer, rhythm, typical amount and span, and since when it is overdue.

    ``regularity`` is the share of gaps that keep to the rhythm; a single missed payment
    counts as kept.  ``stopped_on`` is the day on which a payment, and the one after it, had failed
    to come; null while the income runs.
    """
    a = as_of_literal(as_of)
    series = W.partitionBy("holder_id", "payer").orderBy("day")
    gap = F.datediff("day", F.lag("day").over(series))
    # gaps of one period, and those of two, in which one payment was missed
    fits = {f"{name}{times}": F.col("gap").between(times * days - slack, times * days + slack)
            for name, (days, slack) in PERIODS.items() for times in (1, 2)}
    rows = payment_days(RawTables(spark, raw_dir), a).filter("payer <> ''").withColumn("gap", gap)
    found = rows.groupBy("holder_id", "payer").agg(
        F.count(F.lit(1)).alias("payments"), F.min("day").alias("first_on"), F.max("day").alias("last_on"),
        F.percentile("amount", F.lit(0.5)).alias("typical_amount"), *[F.count_if(fit).alias(name) for name, fit in fits.items()])
    best = F.array_max(F.array(*[F.struct(F.col(f"{name}1").alias("on_time"), (F.col(f"{name}1") + F.col(f"{name}2")).alias("kept"), F.lit(-days).alias("days"), F.lit(slack).alias("slack"), F.lit(name).alias("name"))
                                 for name, (days, slack) in PERIODS.items()]))
    overdue = F.date_add("last_on", (-2 * F.col("best.days") + F.col("best.slack")).cast("int"))
    return (found.filter((F.col("payments") >= LEAST_PAYMENTS) & (F.col("typical_amount") >= LEAST_AMOUNT)).withColumn("best", best)
            .withColumn("regularity", F.col("best.kept") / (F.col("payments") - 1)).filter(F.col("regularity") >= FITTING_SHARE)
            .select("holder_id", "payer", F.col("best.name").alias("rhythm"), "payments", F.round("typical_amount", 2).alias("typical_amount"),
                    "first_on", "last_on", "regularity", F.when(overdue < F.lit(a.date()), overdue).alias("stopped_on")))
