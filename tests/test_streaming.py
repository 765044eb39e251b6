"""Streaming jobs on small survey files written here: restarts, repeats and re-delivered files."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from tests.compare import normalise
from zipmart.operators.keys import valid_zip_keys
from zipmart.plans import extract
from zipmart.schemas import INSTALLS, ZIP_DIRECTORY
from zipmart.streaming.install_metrics import read_install_metrics, start_install_metrics_stream


def _directory(spark):
    # A made-up three-ZIP directory (real place names, invented flags).
    rows = [(501, "HOLTSVILLE", "NY", False), (94110, "SAN FRANCISCO", "CA", False), (2134, "ALLSTON", "MA", True)]
    base = spark.createDataFrame(rows, "zipcode long, city string, state string, decommissioned boolean")
    return base.select(*[
        F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in ZIP_DIRECTORY.fields
    ])


def _survey(spark, rows):
    """Made-up survey rows: (system_id, reported year, zip text, installer, battery, feed-in)."""
    base = spark.createDataFrame(
        [(sid, dt.datetime(year, 6, 1), z, name, battery, feedin) for sid, year, z, name, battery, feedin in rows],
        "system_id long, reported_at timestamp, zip_code string, installer_name string, battery_system long, feedin_tariff double",
    )
    return base.select(*[
        F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in INSTALLS.fields
    ]).withColumn("module_manufacturer_1", F.lit("M"))


ROWS = [
    (1, 2010, " 501", "Acme", 1, -9999.0),
    (2, 2011, "00501-1234", "Acme", 0, 100.0),
    (3, 2012, "00501", "-9999", -9999, 50.0),
    (3, 2012, "00501", "-9999", -9999, 50.0),
    (4, 2013, "94110", "Zeta", None, None),
    (5, 2014, "94110", "Beta", 1, 0.0),
    (6, 2015, "2134", "Acme", 1, 10.0),
    (7, 2016, None, "Acme", 1, 10.0),
    (8, 2017, "94110", "Zeta", 0, 20.0),
]


def _batch_metrics(spark, survey, directory):
    valid = valid_zip_keys(directory)
    aggregates = extract.survey_aggregates(extract.clean_installs(survey, valid, replace_sentinels=False))
    return extract.build_install_metrics(aggregates, extract.build_installer_dim(aggregates))


def test_stream_with_restart_equals_batch_metrics(spark, scratch_dir):
    directory = _directory(spark)
    survey = _survey(spark, ROWS)
    inbox, checkpoint, output = f"{scratch_dir}/inbox", f"{scratch_dir}/ck", f"{scratch_dir}/out"
    early = survey.where(F.year("reported_at") < 2014)
    late = survey.where(F.year("reported_at") >= 2014)
    early.repartition(2).write.mode("append").parquet(inbox)
    start_install_metrics_stream(spark, inbox, directory, checkpoint, output, files_per_batch=1).awaitTermination()
    late.repartition(2).write.mode("append").parquet(inbox)
    start_install_metrics_stream(
        spark, inbox, directory, checkpoint, output, files_per_batch=1, table_name="streamed_install_metrics"
    ).awaitTermination()
    got = sorted(normalise(read_install_metrics(spark, output).collect()))
    assert sorted(normalise(spark.table("streamed_install_metrics").collect())) == got
    want = sorted(normalise(_batch_metrics(spark, survey, directory).collect()))
    assert got == want
    by_zip = {r.zip_code: r for r in read_install_metrics(spark, output).collect()}
    assert set(by_zip) == {"00501", "94110"}
    assert by_zip["00501"].installer_name == "-9999"
    assert by_zip["00501"].battery_system_fraction == 0.25


def test_stream_stopped_mid_way_resumes_without_loss_or_double_count(spark, scratch_dir):
    import time

    directory = _directory(spark)
    survey = _survey(spark, ROWS)
    inbox, checkpoint, output = f"{scratch_dir}/inbox", f"{scratch_dir}/ck", f"{scratch_dir}/out"
    survey.repartition(4).write.mode("append").parquet(inbox)
    running = start_install_metrics_stream(
        spark, inbox, directory, checkpoint, output, files_per_batch=1, available_now=False, trigger_interval="1 second"
    )
    deadline = time.time() + 120
    while time.time() < deadline and not any(p.get("batchId", -1) >= 0 for p in running.recentProgress):
        time.sleep(0.5)
    running.stop()
    assert any(p.get("batchId", -1) >= 0 for p in running.recentProgress)
    start_install_metrics_stream(spark, inbox, directory, checkpoint, output, files_per_batch=1).awaitTermination()
    got = sorted(normalise(read_install_metrics(spark, output).collect()))
    assert got == sorted(normalise(_batch_metrics(spark, survey, directory).collect()))
