"""Every warehouse job against its DuckDB reference SQL on the generated sources."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from zipmart import jobs
from zipmart.plans import reference_sql as ref

UNORDERED = [
    ("build_zip_dim", ref.BUILD_ZIP_DIM),
    ("clean_installs", ref.CLEAN_INSTALLS),
    ("build_installer_dim", ref.BUILD_INSTALLER_DIM),
    ("build_install_metrics", ref.BUILD_INSTALL_METRICS),
    ("clean_utility_bridge", ref.CLEAN_UTILITY_BRIDGE),
    ("build_utility_metrics", ref.BUILD_UTILITY_METRICS),
    ("build_utility_dim", ref.BUILD_UTILITY_DIM),
    ("build_utility_rates", ref.BUILD_UTILITY_RATES),
    ("build_census_metrics", ref.BUILD_CENSUS_METRICS),
    ("build_roof_metrics", ref.BUILD_ROOF_METRICS),
    ("build_fact", ref.BUILD_FACT),
    ("build_fact_inner", ref.BUILD_FACT_INNER),
    ("join_outer_anchored", ref.JOIN_OUTER_ANCHORED),
    ("cohort_average_bill", ref.COHORT_AVERAGE_BILL),
    ("cohort_top_manufacturer", ref.COHORT_TOP_MANUFACTURER),
    ("city_market_scorecard", ref.CITY_MARKET_SCORECARD),
    ("city_competition_by_year", ref.CITY_COMPETITION_BY_YEAR),
    ("city_utility_rates", ref.CITY_UTILITY_RATES),
    ("load_install_fact", ref.LOAD_INSTALL_FACT),
]

ORDERED = [
    ("top_zips_by_installs", ref.TOP_ZIPS_BY_INSTALLS),
    ("top_cities_by_installs", ref.TOP_CITIES_BY_INSTALLS),
    ("top_cities_by_kw", ref.TOP_CITIES_BY_KW),
    ("top_n_cohort", ref.TOP_N_COHORT),
    ("cohort_average_income", ref.COHORT_AVERAGE_INCOME),
    ("cohort_bill_in_rank_order", ref.COHORT_BILL_IN_RANK_ORDER),
    ("cohort_income_in_rank_order", ref.COHORT_INCOME_IN_RANK_ORDER),
    ("installer_market_share", ref.INSTALLER_MARKET_SHARE),
]


@pytest.mark.parametrize("name,sql", UNORDERED, ids=[n for n, _ in UNORDERED])
def test_job_matches_reference(spark, source_dir, name, sql):
    assert assert_same_rows(getattr(jobs, name)(spark, source_dir), source_dir, sql) > 0


@pytest.mark.parametrize("name,sql", ORDERED, ids=[n for n, _ in ORDERED])
def test_ranking_matches_reference_in_order(spark, source_dir, name, sql):
    assert assert_same_rows(getattr(jobs, name)(spark, source_dir), source_dir, sql, ordered=True) > 0


@pytest.fixture(scope="module")
def loaded_warehouse(spark, sf001):
    import tempfile

    from zipmart.plans import warehouse
    from zipmart.sources.tables import read_sources

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warehouse.run_etl(spark, read_sources(spark, sf001), "sql_questions", f"{scratch}/staged", f"{scratch}/db")
    return "sql_questions"


@pytest.mark.parametrize(
    "question",
    [
        "top_zips_by_installs",
        "top_cities_by_installs",
        "top_cities_by_kw",
        "cohort_average_bill",
        "cohort_average_income",
        "cohort_top_manufacturer",
    ],
)
def test_sql_questions_over_loaded_tables_match(spark, sf001, loaded_warehouse, question):
    from zipmart.plans import warehouse_sql

    answer = warehouse_sql.ask(spark, question, loaded_warehouse)
    assert assert_same_rows(answer, sf001, getattr(ref, question.upper())) > 0
