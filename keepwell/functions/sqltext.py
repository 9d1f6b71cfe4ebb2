"""DuckDB SQL fragments used by the reference SQL of the reports.

The reports' reference SQL runs in DuckDB over the same Parquet tables and is
compared with the Spark results in the tests.  Rounding there is written in
integer arithmetic so both sides round exact values half away from zero.
"""

from __future__ import annotations


def pct(num: str, den: str, digits: int = 1) -> str:
    """round(num * 100 / den, digits) for non-negative integer ``num``; NULL when den = 0."""
    f = 10 ** digits
    d = f"CAST({den} AS HUGEINT)"
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"CAST((2 * {100 * f} * CAST({num} AS HUGEINT) + {d}) // (2 * {d}) AS DOUBLE) / {f} END)")


def mean_int(total: str, den: str, digits: int) -> str:
    """round(total / den, digits) for a non-negative integer total; NULL when den = 0."""
    f = 10 ** digits
    d = f"CAST({den} AS HUGEINT)"
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"CAST((2 * {f} * CAST({total} AS HUGEINT) + {d}) // (2 * {d}) AS DOUBLE) / {f} END)")


def mean_money(total: str, den: str) -> str:
    """round(total / den, 0) half away from zero for a two-decimal money sum; NULL when den = 0."""
    c = f"CAST(({total}) * 100 AS HUGEINT)"
    return (f"(CASE WHEN ({den}) = 0 OR ({total}) IS NULL THEN NULL ELSE "
            f"CAST(sign({c}) * ((2 * abs({c}) + 100 * ({den})) // (200 * ({den}))) AS DOUBLE) END)")


def money(col: str) -> str:
    """A double money column as an exact two-decimal number."""
    return f"CAST({col} AS DECIMAL(18, 2))"


def round0(col: str) -> str:
    """round(col, 0) of a two-decimal money column, as double."""
    return f"CAST(round(CAST({col} AS DECIMAL(18, 2)), 0) AS DOUBLE)"


RISK_RANK = "CASE risk_level WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 3 ELSE 4 END"
RISK_ORDER = ("CASE risk_level WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 3 WHEN 'Safe' THEN 4 "
              "WHEN 'Churned' THEN 5 ELSE 6 END")
LIVE = "customer_status IN ('Active', 'Inactive')"
AT_RISK = "risk_level IN ('High', 'Medium')"
