"""Source profiles, ZIP checks and fact statistics against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from zipmart import jobs
from zipmart.plans import reference_sql as ref

UNORDERED = [
    ("source_key_counts", ref.SOURCE_KEY_COUNTS),
    ("check_key_shape_raw", ref.CHECK_KEY_SHAPE_RAW),
    ("install_survey_counts", ref.INSTALL_SURVEY_COUNTS),
    ("bridge_duplicate_rows", ref.BRIDGE_DUPLICATE_ROWS),
    ("dedupe_bridge", ref.DEDUPE_BRIDGE),
    ("roof_duplicate_keys", ref.ROOF_DUPLICATE_KEYS),
    ("zip_directory_counts", ref.ZIP_DIRECTORY_COUNTS),
    ("orphan_zips_by_source", ref.ORPHAN_ZIPS_BY_SOURCE),
    ("zip_source_coverage", ref.ZIP_SOURCE_COVERAGE),
    ("profile_nulls", ref.PROFILE_NULLS),
    ("describe_source_columns", ref.DESCRIBE_SOURCE_COLUMNS),
    ("quality_report", ref.QUALITY_REPORT),
    ("check_join_fanout", ref.CHECK_JOIN_FANOUT),
]

ORDERED = [
    ("install_value_counts", ref.INSTALL_VALUE_COUNTS),
    ("profile_fact_numeric", ref.PROFILE_FACT_NUMERIC),
]


@pytest.mark.parametrize("name,sql", UNORDERED, ids=[n for n, _ in UNORDERED])
def test_profile_matches_reference(spark, source_dir, name, sql):
    assert assert_same_rows(getattr(jobs, name)(spark, source_dir), source_dir, sql) > 0


@pytest.mark.parametrize("name,sql", ORDERED, ids=[n for n, _ in ORDERED])
def test_ordered_profile_matches_reference(spark, source_dir, name, sql):
    assert assert_same_rows(getattr(jobs, name)(spark, source_dir), source_dir, sql, ordered=True) > 0


def test_approx_distinct_keys_within_five_percent(spark, source_dir):
    _, exact = duckdb_rows(source_dir, ref.SOURCE_KEY_COUNTS)
    exact = {row[0]: (row[1], row[2]) for row in exact}
    got = jobs.approx_distinct_keys(spark, source_dir).collect()
    assert {r.source for r in got} == set(exact)
    for r in got:
        rows, distinct = exact[r.source]
        assert r.rows == rows
        assert abs(r.approx_distinct_keys - distinct) <= 0.05 * distinct


def test_approx_fact_quartiles_within_one_percent_rank(spark, source_dir):
    fact = jobs.build_fact(spark, source_dir).toPandas()
    for r in jobs.approx_fact_quartiles(spark, source_dir).collect():
        values = fact[r.column_name].dropna().astype(float).sort_values().to_numpy()
        assert r["count"] == len(values)
        if len(values) == 0:
            assert r.q25 is None and r.median is None and r.q75 is None
            continue
        for p, q in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            lo = (values < q).sum()
            hi = (values <= q).sum()
            target = p * len(values)
            # the value's rank range must come within 1% of count of the exact rank
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1, (r.column_name, p, q)
            assert q in set(values)


def test_preview_fact_rows_are_the_smallest_zip_codes(spark, source_dir):
    fact = jobs.build_fact(spark, source_dir)
    preview = jobs.preview_fact_rows(spark, source_dir).collect()
    smallest = sorted(r.zip_code for r in fact.select("zip_code").collect())[:5]
    assert [r.zip_code for r in preview] == smallest
    assert preview and set(preview[0].asDict()) == set(fact.columns)
