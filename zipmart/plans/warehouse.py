"""Loading the warehouse: in full, or from new survey files alone.

``run_etl`` extracts all six sources, builds the three dimensions and the
fact, checks ZIP quality, stages the four tables as CSV and reloads them.
``take_in_surveys`` does the same from stored counts of the survey, and reads
only survey files that no load before it took in.

Both write the four tables and the quality report as one load (see
:mod:`zipmart.sinks.loads`), so readers see all tables of the old load or all of
the new one.  The catalog holds views of the current load.

The per-ZIP tables feed the fact, the checks and the utility dimension, so they
are persisted for the run (Spark recomputes a lost cached block from its
lineage); the fact is sorted and cached once when its IDs are assigned.  All
caches are released when the load is done.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from zipmart.operators import quality
from zipmart.operators.keys import keep_valid, valid_zip_keys
from zipmart.plans import extract, profiles
from zipmart.plans.star import PerZip, Star, build_per_zip, fact_of, with_fact_ids
from zipmart.plans.survey_counts import take_in_new_files
from zipmart.schemas import STAR
from zipmart.sinks import loads
from zipmart.sinks import star as star_tables
from zipmart.sources.tables import Sources

log = logging.getLogger(__name__)

REPORTS = "load_reports"
CHANGED_ZIPS = "changed_zips"


@dataclass(frozen=True)
class EtlResult:
    """What a refresh produced: the loaded fact, the check reports and the staged export."""

    solar_metrics: DataFrame
    report: list[Row]
    failed: list[Row]
    key_rules: list[Row]
    staged: dict[str, str]


def _persisted(per_zip: PerZip) -> PerZip:
    level = StorageLevel.MEMORY_AND_DISK
    return PerZip(
        zipcodes=per_zip.zipcodes.persist(level),
        installer=per_zip.installer,
        install_metrics=per_zip.install_metrics.persist(level),
        utility_metrics=per_zip.utility_metrics.persist(level),
        census_metrics=per_zip.census_metrics.persist(level),
        roof_metrics=per_zip.roof_metrics.persist(level),
    )


def run_etl(
    spark: SparkSession,
    sources: Sources,
    database: str,
    staging_dir: str,
    database_location: str | None = None,
    ceiling: int = quality.DEFAULT_ZIP_CEILING,
    on_failure: str = "warn",
) -> EtlResult:
    """Full refresh: build, check, stage and reload the four star tables.

    The ZIP quality report and the star key rules (unique, non-null keys)
    are produced before any table is replaced.  With ``on_failure='warn'``
    failed checks are logged and the load goes on; ``'raise'`` blocks the
    load and leaves the old tables in place.  Each run replaces all four tables
    in one step, so reruns over the same sources leave the same tables.
    """
    star_tables.create_database(spark, database, database_location)
    cached: list[DataFrame] = []
    per_zip = build_per_zip(sources, cached)
    return _load(spark, per_zip, cached, database, loads.new_load(), staging_dir, ceiling, on_failure)


def take_in_surveys(
    spark: SparkSession,
    survey_dir: str,
    sources: Sources,
    database: str,
    staging_dir: str | None = None,
    database_location: str | None = None,
    ceiling: int = quality.DEFAULT_ZIP_CEILING,
    on_failure: str = "warn",
) -> DataFrame:
    """Bring the star tables up to date from new survey files in ``survey_dir``; returns the ZIPs concerned.

    Only files that no earlier call for this database took in are read; the
    others count through what was stored about them (see
    :mod:`zipmart.plans.survey_counts`).  The other five sources are read in full,
    and ``sources.installs`` isn't read at all.  The tables then equal those that
    :func:`run_etl` loads from all files.  Without new files nothing is loaded.

    One row per ZIP with new rows: ``new_rows``, its ``battery_system_fraction``,
    and its most frequent installer before (null if it had none) and after.
    """
    star_tables.create_database(spark, database, database_location)
    root, load = star_tables.database_root(spark, database), loads.new_load()
    before, new = take_in_new_files(spark, survey_dir, root, load)
    if new is None:
        return spark.createDataFrame(
            [], "zip_code string, new_rows long, battery_system_fraction double, installer_before string, installer_after string"
        )
    valid = valid_zip_keys(sources.zip_directory)
    earlier = new.limit(0) if before is None else before

    def changed_zips(per_zip: PerZip) -> dict[str, DataFrame]:
        old = extract.install_summary(extract.aggregates_of_counts(keep_valid(earlier, "zip_code", valid)))
        rows = keep_valid(new, "zip_code", valid).groupBy("zip_code").agg(F.sum("rows").alias("new_rows"))
        after = per_zip.install_metrics.select("zip_code", "battery_system_fraction", F.col("installer_name").alias("installer_after"))
        changed = rows.join(after, "zip_code").join(old.select("zip_code", F.col("installer_name").alias("installer_before")), "zip_code", "left")
        return {CHANGED_ZIPS: changed.select("zip_code", "new_rows", "battery_system_fraction", "installer_before", "installer_after")}

    cached: list[DataFrame] = []
    per_zip = build_per_zip(sources, cached, counts=earlier.unionByName(new))
    _load(spark, per_zip, cached, database, load, staging_dir, ceiling, on_failure, changed_zips)
    return loads.read_current(spark, root, CHANGED_ZIPS)


def _load(
    spark: SparkSession,
    per_zip: PerZip,
    cached: list[DataFrame],
    database: str,
    load: str,
    staging_dir: str | None,
    ceiling: int,
    on_failure: str,
    more: Callable[[PerZip], dict[str, DataFrame]] = lambda per_zip: {},
) -> EtlResult:
    """Build, check and write the star tables and ``more`` as ``load``, then make it the current one."""
    root = star_tables.database_root(spark, database)
    per_zip = _persisted(per_zip)
    try:
        star = Star(
            solar_metrics=with_fact_ids(fact_of(per_zip)),
            zipcodes=per_zip.zipcodes,
            utility=extract.build_utility_dim(per_zip.utility_metrics),
            installer=per_zip.installer,
        )
        tables = star.as_dict()
        report = profiles.quality_report(per_zip, ceiling).collect()
        key_rules = profiles.check_star_keys(tables).collect()
        failed = quality.enforce(report, on_failure, "ZIP quality check")
        failed += quality.enforce(key_rules, on_failure, "star key rule")
        if staging_dir:
            star_tables.stage_star_csv(spark, tables, staging_dir)
        reports = spark.createDataFrame(report, "check string, subject string, observed long, expected long, passed boolean")
        tables = {name: star_tables.as_declared(name, df) for name, df in tables.items()}
        for name, df in (tables | {REPORTS: reports} | more(per_zip)).items():
            loads.write_table(df, root, name, load)
        loads.publish(spark, root, load)
        for name, schema in STAR.items():
            loads.create_view(spark, f"`{database}`.`{name}`", root, name, schema.fieldNames())
    finally:
        for df in (per_zip.zipcodes, per_zip.install_metrics, per_zip.utility_metrics,
                   per_zip.census_metrics, per_zip.roof_metrics, *cached):
            df.unpersist()
    log.info("warehouse %s reloaded; %d of %d checks failed", database, len(failed), len(report))
    return EtlResult(
        solar_metrics=loads.read_current(spark, root, "solar_metrics"),
        report=report,
        failed=failed,
        key_rules=key_rules,
        staged={name: f"{staging_dir.rstrip('/')}/{name}" for name in star_tables.STAR_TABLES} if staging_dir else {},
    )


def compare_load_reports(spark: SparkSession, database: str) -> DataFrame:
    """The quality report of every load, each check beside what the load before observed.

    ``shrunk`` marks a check that observed less than half of that, such as a source
    of which a file was forgotten.
    """
    reports = loads.read_history(spark, star_tables.database_root(spark, database), REPORTS)
    before = F.lag("observed").over(Window.partitionBy("check", "subject").orderBy("number"))
    return reports.withColumn("previous_observed", before).select(
        F.col("number").cast("int").alias("load"),
        "check", "subject", "observed", "expected", "passed", "previous_observed",
        F.coalesce(2 * F.col("observed") < F.col("previous_observed"), F.lit(False)).alias("shrunk"),
    )


def current_star(spark: SparkSession, database: str) -> Star:
    """The four star tables of one and the same load, also if the next one is published meanwhile."""
    root = star_tables.database_root(spark, database)
    load = loads.current_load(spark, root)[1]
    return Star(**{name: spark.read.parquet(f"{root}/{name}/load={load}") for name in star_tables.STAR_TABLES})
