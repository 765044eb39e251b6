"""Results follow their sources: replaced files, vanished keys, old files, lost sources."""

from __future__ import annotations

import os
import shutil
import time

import pyarrow.parquet as pq
import pytest

from zipmart import jobs
from zipmart.operators.indexing import dense_index
from zipmart.plans import refresh
from zipmart.sources.tables import read_table

TABLES = ["zip_directory", "installs", "utility_zips", "utility_sales", "census_zip", "roof_potential"]


@pytest.fixture()
def own_sources(spark, sf0001, scratch_dir):
    for name in TABLES:
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), scratch_dir)
        os.chmod(os.path.join(scratch_dir, f"{name}.parquet"), 0o644)
    return scratch_dir


def replace(spark, folder: str, name: str, rows) -> None:
    """Put ``rows`` in the place of a source table's file."""
    pq.write_table(rows.toArrow(), os.path.join(folder, f"{name}.parquet"), coerce_timestamps="us")


def test_load_and_snapshots_follow_replaced_sources(spark, own_sources):
    before = jobs.run_etl(spark, own_sources).where("battery_system_fraction is not null").count()
    jobs.census_snapshot_reuse(spark, own_sources)
    few = read_table(spark, own_sources, "installs").limit(5)
    replace(spark, own_sources, "installs", few)
    replace(spark, own_sources, "census_zip", read_table(spark, own_sources, "census_zip").limit(7))
    after = jobs.run_etl(spark, own_sources).where("battery_system_fraction is not null").count()
    assert after <= 5 < before
    assert jobs.census_snapshot_reuse(spark, own_sources).count() == jobs.build_census_metrics(spark, own_sources).count() <= 7


def test_caches_of_unchanged_files_stay(spark, own_sources):
    read_table(spark, own_sources, "census_zip")
    few = read_table(spark, own_sources, "census_zip").limit(3)
    cached = read_table(spark, own_sources, "census_zip").cache()
    rows = cached.count()
    read_table(spark, own_sources, "census_zip")
    assert cached.storageLevel.useMemory and spark._jsparkSession.sharedState().cacheManager().lookupCachedData(cached._jdf).isDefined()
    replace(spark, own_sources, "census_zip", few)
    assert read_table(spark, own_sources, "census_zip").count() == 3 < rows


def test_reports_keep_a_row_for_an_empty_source(spark, own_sources):
    replace(spark, own_sources, "roof_potential", read_table(spark, own_sources, "roof_potential").limit(0))
    assert jobs.quality_report(spark, own_sources).count() == 6
    for job, rows in ((jobs.source_key_counts, 5), (jobs.approx_distinct_keys, 5), (jobs.check_key_shape_raw, 4), (jobs.orphan_zips_by_source, 4)):
        assert job(spark, own_sources).count() == rows


def test_missing_source_column_is_an_error(spark, own_sources):
    replace(spark, own_sources, "zip_directory", read_table(spark, own_sources, "zip_directory").drop("decommissioned"))
    with pytest.raises(ValueError, match="decommissioned"):
        read_table(spark, own_sources, "zip_directory")


def test_merge_empties_buckets_and_keeps_the_stored_bucket_count(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    refresh.create_keyed_table(spark.range(50).selectExpr("cast(id as string) k", "1 + id / 7 v"), path, "k", buckets=8)
    fresh = spark.range(3).selectExpr("cast(id as string) k", "1 + id / 7 + 2e-16 v")
    changed = refresh.merge_by_key(spark, path, fresh, "k")
    assert changed.count() == 47
    assert sorted(r.k for r in refresh.read_keyed_table(spark, path).collect()) == ["0", "1", "2"]


def test_merge_computes_the_fresh_rows_once(spark, scratch_dir):
    path, computed = os.path.join(scratch_dir, "table"), spark.sparkContext.accumulator(0)
    refresh.create_keyed_table(spark.range(50).selectExpr("cast(id as string) k", "id v"), path, "k", buckets=8)

    def noted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    fresh = spark.range(40).selectExpr("cast(id as string) k", "id % 30 v").mapInArrow(noted, "k string, v long")
    assert refresh.merge_by_key(spark, path, fresh, "k").count() == 20
    assert computed.value == 40


def test_dense_index_does_not_need_the_cache(spark):
    rows = spark.range(20000).selectExpr("id", "(id * 7919) % 20000 as k").repartition(7)
    numbered = dense_index(rows, ["k"], "position")
    spark.catalog.clearCache()
    assert numbered.where("position != k").count() == 0
