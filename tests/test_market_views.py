"""Market views on a few rows invented for the test, and jobs that read what others stored."""

from __future__ import annotations

from zipmart import jobs
from zipmart.plans import analytics


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_market_gap_takes_off_the_larger_count_of_systems(spark):
    roofs = spark.createDataFrame(
        [("00001", 100, 30), ("00001", 20, None), ("00002", 90, 0), ("00003", None, 5), ("00004", 10, 40)],
        "region_name string, count_qualified long, existing_installs_count long",
    )
    survey = spark.createDataFrame([("00001", 1), ("00001", 1), ("00002", 2), ("00002", 3), ("00009", 4)], "zip_code string, system_id long")
    found = analytics.zip_market_gap(roofs, survey).select("rank", "zip_code", "qualified_roofs", "roof_installs", "survey_systems", "market_gap")
    assert rows(found) == [(1, "00001", 120, 30, 1, 90), (2, "00002", 90, 0, 2, 88), (3, "00004", 10, 40, 0, -30)]


def test_city_roof_coverage_counts_zips_and_homes(spark):
    zips = spark.createDataFrame(
        [("00001", "A", "X"), ("00002", "A", "X"), ("00003", "A", "Y")], "zip_code string, city_name string, state_name string"
    )
    roofs = spark.createDataFrame([("00001", 5), ("00001", 6), ("00002", None)], "zip_code string, potential_installs long")
    census = spark.createDataFrame([("00001", 30), ("00002", 10), ("00003", None)], "zip_code string, family_homes long")
    assert rows(analytics.city_roof_coverage(zips, roofs, census)) == [("A", "X", 2, 1, 40, 30, 0.75), ("A", "Y", 1, 0, None, None, None)]


def test_utility_install_counts_follow_territories_to_their_utility(spark):
    installs = spark.createDataFrame(
        [(1, "T1", "RES"), (1, "T1", "RES"), (2, "T2", "RES"), (3, "T1", "COM"), (4, "T3", "RES"), (5, "none", "RES")],
        "system_id long, utility_service_territory string, customer_segment string",
    )
    territories = spark.createDataFrame([("T1", 7), ("T2", 7), ("T3", 8), ("T4", None)], "territory_name string, utility_number long")
    sales = spark.createDataFrame(
        [(7, "Seven", "400"), (7, "Seven", "100"), (9, "Nine", ".")], "utility_number long, utility_name string, residential_customers_count string"
    )
    assert rows(analytics.utility_install_counts(installs, territories, sales)) == [
        (7, "Seven", 2, 500.0, 4.0), (8, None, 1, None, None), (9, "Nine", 0, None, None),
    ]


def test_sql_question_catalog_extract_and_fact_snapshot(spark, sf0001):
    counted = jobs.query_warehouse(spark, sf0001, "SELECT count(*) AS n FROM solar_metrics f JOIN zipcodes z ON f.zip_code = z.zip_code")
    fact = rows(jobs.build_fact(spark, sf0001))
    assert counted.first().n == len(fact)
    assert rows(jobs.fact_snapshot_reuse(spark, sf0001, load=False)) == fact == rows(jobs.fact_snapshot_reuse(spark, sf0001))
    extract = jobs.scan_table_query(spark, sf0001)
    assert extract.count() == spark.read.parquet(f"{sf0001}/census_zip.parquet").count() and "family_homes" in extract.columns
