"""Potential installs estimated from demographics."""

from __future__ import annotations

import pytest

from zipmart.plans.estimates import PREDICTORS, estimate_potential_installs

CENSUS = "zip_code string, " + ", ".join(f"{c} double" for c in PREDICTORS)
ROOFS = "zip_code string, potential_installs long"


def _estimates(spark, census, roofs):
    rows = estimate_potential_installs(spark.createDataFrame(census, CENSUS), spark.createDataFrame(roofs, ROOFS))
    return {r.zip_code: (r.measured_installs, r.estimated_installs) for r in rows.collect()}


def _homes(count):
    """ZIPs whose columns other than the number of homes follow no pattern of it."""
    return [(f"{i:05}", 100.0 * (i * 7 % 50), *[float((i * k) % 13) for k in range(2, 9)]) for i in range(count)]


def test_installs_in_proportion_to_homes_are_found(spark):
    census = _homes(60)
    found = _estimates(spark, census, [(r[0], int(r[1] / 2)) for r in census[:40]])
    for zip_code, homes, *_ in census:
        assert found[zip_code][1] == pytest.approx(homes / 2, abs=150)
    assert [found[r[0]][0] for r in census[40:]] == [None] * 20


def test_own_measurement_does_not_count(spark):
    census = _homes(30)
    roofs = [(r[0], i * i % 97) for i, r in enumerate(census[:20])]
    before = _estimates(spark, census, roofs)
    after = _estimates(spark, census, [(roofs[0][0], 5000), *roofs[1:]])
    assert after["00000"][1] == pytest.approx(before["00000"][1], rel=1e-6, abs=1e-6)
    assert after["00001"][1] != pytest.approx(before["00001"][1])


def test_missing_values_and_single_measurement(spark):
    census = [("00001", *[None] * 8), ("00002", *[1.0] * 8), ("00003", *[2.0] * 8)]
    found = _estimates(spark, census, [("00002", 10), ("00002", 5), ("00003", None)])
    assert found["00002"] == (15, None)
    assert found["00001"][1] is not None and found["00003"][0] is None and found["00003"][1] is not None
    assert all(estimate is None for _, estimate in _estimates(spark, census, []).values())
