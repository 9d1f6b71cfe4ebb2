"""Exact half-away-from-zero rounding of ratios and means."""

import pytest
from pyspark.sql import functions as F

from keepwell.functions.exprs import mean_rounded, pct_of, round_money


@pytest.mark.parametrize("num,den,digits,expected", [
    (201, 200, 2, 1.01),      # 1.005 -> 1.01 (a binary double would give 1.0)
    (57, 200, 2, 0.29),       # 0.285 -> 0.29
    (1, 3, 1, 0.3),
    (2, 3, 0, 1.0),
    (5, 2, 0, 3.0),
    (-5, 2, 0, -3.0),         # away from zero
    (-1, 3, 0, -0.0),
    (0, 7, 1, 0.0),
])
def test_mean_rounded(spark, num, den, digits, expected):
    v = spark.range(1).select(mean_rounded(F.lit(num), F.lit(den), digits)).first()[0]
    assert v == expected


def test_mean_of_money_and_zero_count(spark):
    row = spark.range(1).select(
        mean_rounded(F.lit("2.50").cast("decimal(18,2)"), F.lit(1), 0).alias("a"),
        mean_rounded(F.lit("-2.50").cast("decimal(18,2)"), F.lit(1), 0).alias("b"),
        mean_rounded(F.lit(3), F.lit(0), 1).alias("c"),
        pct_of(F.lit(1), F.lit(8)).alias("d"),
        pct_of(F.lit(1), F.lit(16), 1).alias("e"),
    ).first()
    assert (row.a, row.b, row.c, row.d, row.e) == (3.0, -3.0, None, 12.5, 6.3)


def test_round_money(spark):
    row = spark.range(1).select(round_money(F.lit(2.5)).alias("a"), round_money(F.lit(-12000.5)).alias("b"),
                                round_money(F.lit(1234567.49)).alias("c")).first()
    assert (row.a, row.b, row.c) == (3.0, -12001.0, 1234567.0)


def test_round_ratio_matches_decimal_half_up(spark):
    """Random exact ratios, including many that sit exactly on a half, against Python's Decimal."""
    from decimal import ROUND_HALF_UP, Decimal

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from keepwell.functions.exprs import round_ratio

    cases = []

    @settings(max_examples=300, derandomize=True)
    @given(st.integers(-10**9, 10**9), st.integers(1, 10**6), st.integers(0, 2), st.sampled_from([1, 100]))
    def collect(num, den, digits, scale):
        cases.append((num, den, digits, scale))

    collect()
    cases += [(2 * k + 1, 2, d, 1) for k in range(-5, 5) for d in (0, 1)]  # exact halves
    df = spark.createDataFrame([(i, n, d) for i, (n, d, _, _) in enumerate(cases)], "i long, n long, d long")
    cols = [round_ratio(F.col("n"), F.col("d"), dg, sc).alias(f"r{dg}_{sc}") for dg in (0, 1, 2) for sc in (1, 100)]
    got = {r.i: r for r in df.select("i", *cols).collect()}
    for i, (n, d, dg, sc) in enumerate(cases):
        exact = (Decimal(n) * sc / Decimal(d)).quantize(Decimal(1).scaleb(-dg), rounding=ROUND_HALF_UP)
        assert got[i][f"r{dg}_{sc}"] == float(exact), (n, d, dg, sc)
