"""Paths of warning signals against listing every path of every holder."""

import pytest

from keepwell.plans.exit_paths import EXIT_PATHS_SQL, exit_paths

from .conftest import duck
from .helpers import same_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_equals_every_path_of_every_holder(spark, data_root, folder):
    con = duck(f"{data_root}/{folder}")
    expected = con.execute(EXIT_PATHS_SQL).fetchall()
    df = exit_paths(spark, f"{data_root}/{folder}")
    assert df.columns == [c[0] for c in con.description]
    assert any(" > " in r[0] for r in expected) and same_rows(expected, df.collect(), ordered=True)


def test_rare_paths_are_left_out(spark, sf01):
    every, common = exit_paths(spark, sf01, least_pct=0), exit_paths(spark, sf01, least_pct=5)
    total = {r.path: tuple(r) for r in every.collect()}
    assert 0 < common.count() < len(total) and all(total[r.path] == tuple(r) for r in common.collect())
