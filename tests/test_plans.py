"""Physical plans: the warehouse jobs stay in the JVM and never pair rows blindly."""

from __future__ import annotations

import contextlib
import io

import pytest

from zipmart import jobs

READ_ONLY_JOBS = [
    "build_zip_dim", "clean_installs", "build_installer_dim", "build_install_metrics", "clean_utility_bridge",
    "build_utility_metrics", "build_utility_dim", "build_utility_rates", "build_census_metrics",
    "build_roof_metrics", "build_fact", "build_fact_inner", "join_outer_anchored", "top_zips_by_installs",
    "top_cities_by_installs", "top_cities_by_kw", "top_n_cohort", "cohort_average_bill", "cohort_average_income",
    "cohort_top_manufacturer", "cohort_bill_in_rank_order", "cohort_income_in_rank_order", "city_market_scorecard",
    "installer_market_share", "source_key_counts", "approx_distinct_keys", "check_key_shape_raw",
    "install_value_counts", "install_survey_counts", "bridge_duplicate_rows", "dedupe_bridge", "roof_duplicate_keys",
    "zip_directory_counts", "orphan_zips_by_source", "zip_source_coverage", "profile_nulls", "profile_fact_numeric",
    "approx_fact_quartiles", "preview_fact_rows", "quality_report", "check_join_fanout",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="extended")
    return buffer.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_job_plan_has_no_python_or_cartesian_step(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    found = [op for op in FORBIDDEN if op in text]
    assert not found, found


def test_source_scans_read_only_the_columns_used(spark, sf0001):
    text = plan_text(jobs.top_cities_by_installs(spark, sf0001))
    survey_scans = [line for line in text.splitlines() if "installs.parquet" in line and "ReadSchema" in line]
    assert survey_scans
    for line in survey_scans:
        read_schema = line.split("ReadSchema: ")[1]
        assert "system_size_kw" not in read_schema and "tilt_1" not in read_schema


def test_validity_gate_is_a_broadcast_semi_join(spark, sf0001):
    text = plan_text(jobs.clean_installs(spark, sf0001))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
