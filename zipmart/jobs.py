"""One function per warehouse job, each taking ``(spark, source_dir)``.

``source_dir`` is a folder holding the six raw sources as Parquet tables
(``zip_directory``, ``installs``, ``utility_zips``, ``utility_sales``,
``census_zip``, ``roof_potential``).  Each function reads them, composes the
operators and returns a lazy DataFrame; jobs that must write (the warehouse
load, snapshots, exports) write under the session's checkpoint directory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipmart.operators.keys import valid_zip_keys
from zipmart.plans import analytics, estimates, extract, install_fact, market_studies, profiles, warehouse, warehouse_sql
from zipmart.schemas import SOURCES
from zipmart.session import checkpoint_root, lasting_root, work_path
from zipmart.sinks import star as star_tables
from zipmart.sources.snapshot import content_key, read_through_snapshot
from zipmart.plans.fact import join_outer_anchored as _anchored_merge
from zipmart.plans.star import build_per_zip, build_star, fact_of
from zipmart.sources.tables import read_catalog_table, read_sources, read_table, stored_sources


def _valid(spark: SparkSession, source_dir: str):
    sources = read_sources(spark, source_dir)
    return sources, valid_zip_keys(sources.zip_directory)


# --------------------------------------------------------------------------- dimensions and per-ZIP tables


def build_zip_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active ZIP codes with city, state and position."""
    return extract.build_zip_dim(read_sources(spark, source_dir).zip_directory)


def clean_installs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survey rows with markers nulled and ZIPs normalised, in active ZIPs only."""
    sources, valid = _valid(spark, source_dir)
    return extract.clean_installs(sources.installs, valid, replace_sentinels=True)


def build_installer_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per installer name with a dense ID and its most used module manufacturer."""
    sources, valid = _valid(spark, source_dir)
    survey = extract.clean_installs(sources.installs, valid, replace_sentinels=False)
    return extract.build_installer_dim(extract.survey_aggregates(survey))


def build_install_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per active ZIP: battery share, mean feed-in payment and primary installer with its ID."""
    return build_per_zip(read_sources(spark, source_dir)).install_metrics


def clean_utility_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both utility-to-ZIP lists with padded ZIPs, in active ZIPs only."""
    sources, valid = _valid(spark, source_dir)
    return extract.clean_utility_bridge(sources.utility_zips, valid)


def build_utility_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per active ZIP: customer-weighted bill and kWh with the modal utility attributes."""
    sources, valid = _valid(spark, source_dir)
    bridge = extract.clean_utility_bridge(sources.utility_zips, valid)
    return extract.build_utility_metrics(sources.utility_sales, bridge)


def build_utility_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per active ZIP: its most common utility name, ownership and service type."""
    return extract.build_utility_dim(build_utility_metrics(spark, source_dir))


def build_utility_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per report row spread to its ZIPs: bill, kWh and implied price beside the published rate."""
    sources, valid = _valid(spark, source_dir)
    bridge = extract.clean_utility_bridge(sources.utility_zips, valid)
    return extract.build_utility_rates(sources.utility_sales, bridge)


def build_census_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per active ZIP: census demographics with family homes and recent movers."""
    sources, valid = _valid(spark, source_dir)
    return extract.build_census_metrics(sources.census_zip, valid)


def build_roof_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per active ZIP: rooftop potential with repeats resolved by coverage."""
    sources, valid = _valid(spark, source_dir)
    return extract.build_roof_metrics(sources.roof_potential, valid)


# --------------------------------------------------------------------------- fact


def build_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The solar metrics fact: one row per ZIP seen in any source (times its roof rows)."""
    return fact_of(build_per_zip(read_sources(spark, source_dir)), "full")


def build_fact_inner(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact restricted to ZIPs present in all four per-ZIP tables."""
    return fact_of(build_per_zip(read_sources(spark, source_dir)), "inner")


def join_outer_anchored(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prototype merge anchored on the roof ZIP, kept to expose join fan-out."""
    sources, valid = _valid(spark, source_dir)
    per_zip = build_per_zip(sources, with_ids=False)
    bridge = extract.clean_utility_bridge(sources.utility_zips, valid)
    rates = extract.build_utility_rates(sources.utility_sales, bridge)
    return _anchored_merge(per_zip.roof_metrics, per_zip.census_metrics, per_zip.install_metrics, rates)


# --------------------------------------------------------------------------- market questions


def _star(spark: SparkSession, source_dir: str):
    return build_star(read_sources(spark, source_dir), with_ids=False)


def top_zips_by_installs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 100 ZIP codes by summed potential installs."""
    return analytics.top_zips_by_installs(_star(spark, source_dir).solar_metrics)


def top_cities_by_installs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 100 cities by summed potential installs over their ZIPs."""
    star = _star(spark, source_dir)
    return analytics.top_cities_by_installs(star.solar_metrics, star.zipcodes)


def top_cities_by_kw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 100 cities by the sum of their ZIPs' median system size."""
    star = _star(spark, source_dir)
    return analytics.top_cities_by_kw(star.solar_metrics, star.zipcodes)


def top_n_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten leading cities by potential installs, with their rank."""
    star = _star(spark, source_dir)
    return analytics.top_n_cohort(star.solar_metrics, star.zipcodes)


def cohort_average_bill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean yearly electric bill over each cohort city's ZIPs."""
    star = _star(spark, source_dir)
    return analytics.cohort_average_bill(star.solar_metrics, star.zipcodes)


def cohort_average_income(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean ZIP-level median income per cohort city, highest first."""
    star = _star(spark, source_dir)
    return analytics.cohort_average_income(star.solar_metrics, star.zipcodes)


def cohort_top_manufacturer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cohort city, the most common primary module manufacturer of its primary installers."""
    star = _star(spark, source_dir)
    return analytics.cohort_top_manufacturer(star.solar_metrics, star.zipcodes, star.installer)


def cohort_bill_in_rank_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort cities' mean bills in rank order."""
    star = _star(spark, source_dir)
    return analytics.cohort_bill_in_rank_order(star.solar_metrics, star.zipcodes)


def cohort_income_in_rank_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort cities' mean median incomes in rank order."""
    star = _star(spark, source_dir)
    return analytics.cohort_income_in_rank_order(star.solar_metrics, star.zipcodes)


def city_market_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """All five market answers for every city."""
    star = _star(spark, source_dir)
    return analytics.city_market_scorecard(star.solar_metrics, star.zipcodes, star.installer)


# --------------------------------------------------------------------------- source profiles and checks


def source_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw source: rows, distinct and null ZIP keys, and rows with a repeated key."""
    return profiles.source_key_counts(read_sources(spark, source_dir))


def approx_distinct_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw source: rows and a sketch estimate of distinct ZIP keys."""
    return profiles.approx_distinct_keys(read_sources(spark, source_dir))


def check_key_shape_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five-character unique-key check on raw source keys."""
    return profiles.check_key_shape_raw(read_sources(spark, source_dir))


def install_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value frequencies of the survey's installer, manufacturer, segment and self-install columns."""
    return profiles.install_value_counts(read_sources(spark, source_dir).installs)


def install_survey_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline counts of the raw survey."""
    return profiles.install_survey_counts(read_sources(spark, source_dir).installs)


def bridge_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, repeated rows and distinct ZIPs of the utility-to-ZIP lists."""
    return profiles.bridge_duplicate_rows(read_sources(spark, source_dir).utility_zips)


def dedupe_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The utility-to-ZIP lists without repeated rows."""
    return profiles.dedupe_bridge(read_sources(spark, source_dir).utility_zips)


def roof_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roof rows whose ZIP repeats, with whether the coverage rule keeps each."""
    return profiles.roof_duplicate_keys(read_sources(spark, source_dir).roof_potential)


def zip_directory_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct, decommissioned and leading-zero ZIPs of the directory."""
    return profiles.zip_directory_counts(read_sources(spark, source_dir).zip_directory)


def orphan_zips_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source: keys and rows that fall outside the active ZIP directory."""
    sources, valid = _valid(spark, source_dir)
    return profiles.orphan_zips_by_source(sources, valid)


def zip_source_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which sources supply each fact ZIP, counted per combination."""
    return profiles.zip_source_coverage(build_per_zip(read_sources(spark, source_dir), with_ids=False))


def profile_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type and non-null count of every column of the six sources and the fact."""
    sources = read_sources(spark, source_dir)
    tables = dict(sources.as_dict())
    tables["build_fact"] = fact_of(build_per_zip(sources))
    return profiles.profile_nulls(tables)


def profile_fact_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, stddev, min, exact quartiles and max of every numeric fact column."""
    return profiles.profile_fact_numeric(build_fact(spark, source_dir))


def approx_fact_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based quartiles of every numeric fact column."""
    return profiles.approx_fact_quartiles(build_fact(spark, source_dir))


def preview_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five fact rows by ZIP code."""
    return profiles.preview_fact_rows(build_fact(spark, source_dir))


def describe_source_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source's columns with position, type and nullability, without reading rows."""
    return profiles.describe_source_columns(spark, stored_sources(spark, source_dir))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six ZIP data-quality checks, one row each."""
    return profiles.quality_report(build_per_zip(read_sources(spark, source_dir), with_ids=False))


def check_join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and distinct keys of the anchored prototype merge and of the fact."""
    return profiles.check_join_fanout(
        {
            "anchored": (join_outer_anchored(spark, source_dir), "full_zip"),
            "fact": (build_fact(spark, source_dir), "zip_code"),
        }
    )


# --------------------------------------------------------------------------- warehouse load, exports and snapshots

WAREHOUSE_DATABASE = "solar_dwh"


def _warehouse_location(spark: SparkSession) -> str:
    """The database's folder below ``spark.zipmart.warehouse.dir``.

    Sessions whose catalog ends with them can do without the setting: their
    tables then lie beside their checkpoints.
    """
    root = spark.conf.get("spark.zipmart.warehouse.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/{WAREHOUSE_DATABASE}.db"


def _snapshot_path(spark: SparkSession, source_dir: str, name: str, tables: Iterable[str]) -> str:
    """Where the result of ``name`` over the present content of ``tables`` is kept, across sessions."""
    key = content_key(spark, [f"{source_dir.rstrip('/')}/{table}.parquet" for table in tables])
    return f"{lasting_root(spark)}/snapshots/{name}-{key}"


def run_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the warehouse; returns the loaded ``solar_metrics`` table."""
    result = warehouse.run_etl(
        spark,
        read_sources(spark, source_dir),
        database=WAREHOUSE_DATABASE,
        staging_dir=work_path(spark, "staged"),
        database_location=_warehouse_location(spark),
    )
    return result.solar_metrics


def check_star_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the warehouse, then check the declared keys of the four loaded tables."""
    run_etl(spark, source_dir)
    return profiles.check_star_keys(warehouse.current_star(spark, WAREHOUSE_DATABASE).as_dict())


def stage_star_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the four star tables as CSV folders with a header; returns rows written per table."""
    star = build_star(read_sources(spark, source_dir), with_ids=True)
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return star_tables.stage_star_csv(spark, star.as_dict(), f"{lasting_root(spark)}/exports/{digest}")


def census_snapshot_reuse(spark: SparkSession, source_dir: str, load: bool = True, save: bool = True) -> DataFrame:
    """Census metrics from a committed snapshot of the same inputs when one exists, else computed and saved."""
    path = _snapshot_path(spark, source_dir, "census_metrics", ["census_zip", "zip_directory"])
    return read_through_snapshot(spark, lambda: build_census_metrics(spark, source_dir), path, load, save)


def roof_snapshot_reuse(spark: SparkSession, source_dir: str, load: bool = True, save: bool = True) -> DataFrame:
    """Roof metrics from a committed snapshot of the same inputs when one exists, else computed and saved."""
    path = _snapshot_path(spark, source_dir, "roof_metrics", ["roof_potential", "zip_directory"])
    return read_through_snapshot(spark, lambda: build_roof_metrics(spark, source_dir), path, load, save)


def fact_snapshot_reuse(spark: SparkSession, source_dir: str, load: bool = True, save: bool = True) -> DataFrame:
    """The merged fact from a committed snapshot of the same inputs when one exists, else merged and saved."""
    path = _snapshot_path(spark, source_dir, "solar_metrics", SOURCES)
    return read_through_snapshot(spark, lambda: build_fact(spark, source_dir), path, load, save)


# --------------------------------------------------------------------------- market views


def zip_market_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """ZIPs ranked by roofs fit for panels that have no system yet."""
    sources, valid = _valid(spark, source_dir)
    survey = extract.clean_installs(sources.installs, valid)
    return analytics.zip_market_gap(extract.valid_roofs(sources.roof_potential, valid), survey)


def city_roof_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city: ZIPs and family homes, and those of them with roof data."""
    roofs, census = build_roof_metrics(spark, source_dir), build_census_metrics(spark, source_dir)
    return analytics.city_roof_coverage(build_zip_dim(spark, source_dir), roofs, census)


def utility_install_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per utility: residential systems in its territory against its residential customers."""
    sources = read_sources(spark, source_dir)
    return analytics.utility_install_counts(sources.installs, read_table(spark, source_dir, "utility_territories"), sources.utility_sales)


def query_warehouse(spark: SparkSession, source_dir: str, question: str = warehouse_sql.UTILITY_POTENTIAL) -> DataFrame:
    """Load the warehouse and answer a SQL question on ``solar_metrics``, ``zipcodes``, ``utility`` and ``installer``."""
    run_etl(spark, source_dir)
    return warehouse_sql.answer(spark, question, warehouse.current_star(spark, WAREHOUSE_DATABASE))


def scan_table_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chosen and computed demographic columns of the census table, read through the catalog."""
    read_table(spark, source_dir, "census_zip").createOrReplaceTempView("census_zip_source")
    return read_catalog_table(spark, "census_zip_source", extract.demographic_extract())


def installer_market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per installer: ZIPs where it is the primary installer and their share."""
    per_zip = build_per_zip(read_sources(spark, source_dir))
    return analytics.installer_market_share(per_zip.install_metrics, per_zip.installer)


def city_competition_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city and year: systems installed, active installers and newcomers."""
    return analytics.city_competition_by_year(clean_installs(spark, source_dir), build_zip_dim(spark, source_dir))


def city_utility_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city: yearly residential bill, energy use and implied price per kWh."""
    sources, valid = _valid(spark, source_dir)
    bridge = extract.clean_utility_bridge(sources.utility_zips, valid)
    return analytics.city_utility_rates(extract.sales_measures(sources.utility_sales), bridge, build_zip_dim(spark, source_dir))


def estimate_potential_installs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Potential installs of every census ZIP, measured and estimated from its demographics."""
    return estimates.estimate_potential_installs(build_census_metrics(spark, source_dir), build_roof_metrics(spark, source_dir))


def load_install_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load ``install`` (one row per system) and ``module_manufacturer`` into the warehouse; returns the former."""
    sources, valid = _valid(spark, source_dir)
    survey = extract.clean_installs(sources.installs, valid, replace_sentinels=False)
    makers = install_fact.build_manufacturer_dim(survey)
    systems = install_fact.build_install_fact(survey, build_installer_dim(spark, source_dir), makers)
    star_tables.create_database(spark, WAREHOUSE_DATABASE, _warehouse_location(spark))
    star_tables.replace_tables({"install": systems, "module_manufacturer": makers}, WAREHOUSE_DATABASE)
    return star_tables.table(spark, WAREHOUSE_DATABASE, "install")


def adoption_by_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """How strongly age, income, ownership, education and moving go with solar systems per home."""
    sources, valid = _valid(spark, source_dir)
    people = sources.census_zip.select(F.col("geo_id").alias("zip_code"), "total_pop")
    census = extract.build_census_metrics(sources.census_zip, valid).join(people, "zip_code")
    return market_studies.adoption_by_demographics(census, extract.clean_installs(sources.installs, valid))


def match_installer_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each spelling of an installer's name beside the company it belongs to."""
    return market_studies.match_installer_names(read_sources(spark, source_dir).installs)


def rank_office_sites(spark: SparkSession, source_dir: str, radius_km: float = 50.0) -> DataFrame:
    """ZIPs ranked as office sites by the potential installs within reach."""
    return market_studies.rank_office_sites(build_zip_dim(spark, source_dir), build_roof_metrics(spark, source_dir), radius_km)


def zip_solar_savings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly saving, cost and payback time of one kW of panels in each ZIP."""
    sources, valid = _valid(spark, source_dir)
    roofs = extract.valid_roofs(sources.roof_potential, valid)
    return market_studies.zip_solar_savings(roofs, build_utility_metrics(spark, source_dir), extract.clean_installs(sources.installs, valid))
