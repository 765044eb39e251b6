"""Market studies and exact quantiles, against reference SQL and on rows invented for the test."""

from __future__ import annotations

import math
import random
import statistics

import numpy as np
import pytest

from tests.compare import assert_same_rows
from zipmart import jobs
from zipmart.operators.quantiles import exact_quantiles
from zipmart.plans import market_studies
from zipmart.plans import reference_sql as ref

STUDIES = [
    ("adoption_by_demographics", ref.ADOPTION_BY_DEMOGRAPHICS),
    ("match_installer_names", ref.MATCH_INSTALLER_NAMES),
    ("rank_office_sites", ref.RANK_OFFICE_SITES),
    ("zip_solar_savings", ref.ZIP_SOLAR_SAVINGS),
]


@pytest.mark.parametrize("name,sql", STUDIES, ids=[n for n, _ in STUDIES])
def test_study_matches_reference(spark, source_dir, name, sql):
    assert assert_same_rows(getattr(jobs, name)(spark, source_dir), source_dir, sql) > 0


@pytest.mark.parametrize("at_once", [5, 1_000_000])
def test_quantiles_are_exact_however_often_ranges_are_narrowed(spark, at_once):
    drawn = random.Random(3)
    groups = {
        "even": [drawn.gauss(0, 1) for _ in range(3000)],
        "ties": [float(drawn.choice([0, 0, 0, 0, 1, 2, 1e300, -1e300])) for _ in range(999)],
        "two": [4.0, 1.0],
        "one": [7.5],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [("none", None), (None, 3.0), ("one", None)]
    shares = {"low": 0.25, "mid": 0.5, "high": 0.9, "top": 1.0}
    found = exact_quantiles(spark.createDataFrame(rows, "k string, v double"), "k", "v", shares, at_once)
    found = {r.k: r for r in found.collect()}
    assert set(found) == set(groups)
    for key, values in groups.items():
        assert found[key].mid == pytest.approx(statistics.median(values))
        for name, share in shares.items():
            assert found[key][name] == pytest.approx(np.quantile(values, share)), (key, name)


def test_installer_spellings_differ_in_blanks_and_case_only(spark):
    # Company names made up for the test.
    rows = [("Sun Co", 1), ("Sun Co", 1), (" sun  CO\t", 2), (" sun  CO\t", 3), ("Sun Co.", 4), ("Straße", 5), ("STRASSE", 6), ("-9999", 7), (None, 8), ("SUN CO", 1)]
    found = market_studies.match_installer_names(spark.createDataFrame(rows, "installer_name string, system_id long"))
    assert {tuple(r) for r in found.collect()} == {
        ("Sun Co", 1, " sun  CO\t", 3), (" sun  CO\t", 2, " sun  CO\t", 3), ("SUN CO", 1, " sun  CO\t", 3),
        ("Sun Co.", 1, "Sun Co.", 1), ("Straße", 1, "STRASSE", 2), ("STRASSE", 1, "STRASSE", 2),
    }


def test_office_sites_reach_over_the_date_line_and_the_pole(spark):
    sites = [("00001", 51.0, 179.9), ("00002", 51.0, -179.9), ("00003", 89.9, 0.0), ("00004", 89.9, 180.0), ("00005", None, 1.0), ("00006", math.nan, 1.0)]
    zips = spark.createDataFrame(sites, "zip_code string, latitude double, longitude double")
    roofs = spark.createDataFrame([("00001", 5), ("00001", -2), ("00002", 10), ("00006", 99)], "zip_code string, potential_installs long")
    near = market_studies.rank_office_sites(zips, roofs, 30.0).collect()
    assert sorted(map(tuple, near)) == [(1, "00001", 2, 13), (2, "00002", 2, 13), (3, "00003", 2, None), (4, "00004", 2, None)]
    alone = market_studies.rank_office_sites(zips, roofs, 0.0).collect()
    assert sorted(map(tuple, alone)) == [(1, "00002", 1, 10), (2, "00001", 1, 3), (3, "00003", 1, None), (4, "00004", 1, None)]
