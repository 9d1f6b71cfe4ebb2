"""Duplicate holders against comparing all pairs, with made-up misspellings."""

import datetime as dt
import os
import random

import duckdb
import pytest

from keepwell.operators import identity
from keepwell.sources.schemas import RAW_TABLES


def _mistyped(rng, name):
    i, letter = rng.randrange(max(1, len(name))), rng.choice("abc\u00e9\u00a0X")
    return rng.choice([name[:i] + letter + name[i:], name[:i] + name[i + 1:], name[:i] + letter + name[i + 1:],
                       name[:i] + name[i + 1:i + 2] + name[i:i + 1] + name[i + 2:], name.upper(), f" {name} ", name])


def _people(n):
    """Made-up holders: few surnames, birth dates close together, and several generations of typing errors."""
    rng = random.Random(n)
    day = lambda: dt.date(rng.choice([1980, 1981]), rng.randint(1, 12), rng.randint(1, 28))
    rows = [(rng.choice(["Ana", "Anna", "Bo", "Zoë", "José"]) + rng.choice([" Smith", " Smyth", " Li", ""]), day()) for _ in range(n)]
    for _ in range(2 * n):
        name, born = rng.choice(rows)
        rows.append((_mistyped(rng, name), born) if rng.random() < 0.6 else (name, rng.choice([day(), born.replace(day=rng.randint(1, 28)), born.replace(month=3)])))
    rows += [(None, dt.date(1980, 1, 1)), ("", dt.date(1980, 1, 1)), ("Bo Li", None), ("Bo Li", None), ("a", dt.date(1970, 1, 1)), ("b", dt.date(1970, 1, 1))]
    return [(i * 7 % 1009, *r) for i, r in enumerate(rows)]


@pytest.mark.parametrize("n", [20, 80])
def test_equals_comparing_all_pairs(spark, tmp_path, n):
    schema = RAW_TABLES["holders"]
    rows = [{"holder_id": i, "full_name": name, "birth_date": born} for i, name, born in _people(n)]
    spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema).coalesce(1).write.parquet(str(tmp_path / "holders.parquet"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW holders AS SELECT * FROM read_parquet('{tmp_path}/holders.parquet/*.parquet')")
    expected = con.execute(identity.DUPLICATE_HOLDERS_SQL).fetchall()
    got = [tuple(r) for r in identity.duplicate_holders(spark, str(tmp_path)).collect()]
    assert len(got) == len(rows) and sorted(got) == sorted(expected)
    assert len({p for _, p, _ in got}) < len(rows) * 0.9


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_holders_table(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW holders AS SELECT * FROM read_parquet('{path}/holders.parquet')")
    got = [tuple(r) for r in identity.duplicate_holders(spark, path).collect()]
    assert sorted(got) == sorted(con.execute(identity.DUPLICATE_HOLDERS_SQL).fetchall())
