"""Calibrated scores against the closed form of rising shares."""

import pytest

from keepwell.plans.calibration import SCORE_CALIBRATION_SQL, score_calibration

from .conftest import duck
from .helpers import same_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_equals_closed_form(spark, data_root, folder):
    con = duck(f"{data_root}/{folder}")
    expected = con.execute(SCORE_CALIBRATION_SQL).fetchall()
    df = score_calibration(spark, f"{data_root}/{folder}")
    rows = df.collect()
    assert df.columns == [c[0] for c in con.description]
    assert len(expected) > 8 and same_rows(expected, rows, ordered=True)
    for name in ("closure", "non_renewal"):
        mine = [r for r in rows if r.score_name == name]
        assert sum(r.holders * r.calibrated_share for r in mine) == pytest.approx(sum(r.closed for r in mine))
