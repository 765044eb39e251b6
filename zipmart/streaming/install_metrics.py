"""Per-ZIP install metrics kept current while survey files stream in.

The stream is filtered to active ZIPs (a stream-static semi join against the
ZIP directory) and aggregated by (ZIP, installer) in Spark's state store;
the aggregate's counts and sums are everything the metrics need, so each
micro-batch re-derives the per-ZIP metrics, with installer IDs over all names
seen so far, and publishes them in one step (see :mod:`zipmart.sinks.loads`), so
readers always find a whole result.  Progress and state live in the
checkpoint location: a restart resumes after the last committed batch, and a
batch replayed after a stop recomputes the same complete result, so no row is
counted twice or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zipmart.functions import sentinel_as_zero
from zipmart.operators.keys import valid_zip_keys
from zipmart.plans.extract import clean_installs
from zipmart.plans.refresh import install_metrics_from_counts
from zipmart.schemas import INSTALLS
from zipmart.sinks import loads
from zipmart.streaming.ingest import ANY_AGE

TABLE = "install_metrics"
#: Results that a running stream keeps for queries that still read them.
KEPT_RESULTS = 10


def zip_installer_counts(survey: DataFrame) -> DataFrame:
    """Rows, battery and feed-in sums (-9999 as 0) and their non-null counts per (ZIP, installer)."""
    return survey.groupBy("zip_code", "installer_name").agg(
        F.count("*").alias("rows"),
        F.sum(sentinel_as_zero(F.col("battery_system"))).alias("battery_sum"),
        F.count("battery_system").alias("battery_n"),
        F.sum(sentinel_as_zero(F.col("feedin_tariff"))).alias("feedin_sum"),
        F.count("feedin_tariff").alias("feedin_n"),
    )


def start_install_metrics_stream(
    spark: SparkSession,
    input_dir: str,
    zip_directory: DataFrame,
    checkpoint_dir: str,
    output_path: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    table_name: str | None = None,
    trigger_interval: str = "30 seconds",
) -> StreamingQuery:
    """Start (or resume) the stream from Parquet survey files arriving in ``input_dir``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it runs a micro-batch every ``trigger_interval``.  ``files_per_batch``
    bounds each micro-batch.
    The result is read with :func:`read_install_metrics`, or as the catalog view
    ``table_name``.  The stream deletes its own results once ten newer ones exist.
    """
    written: list[str] = []

    reader = spark.readStream.schema(INSTALLS).option("maxFileAge", ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    survey = clean_installs(reader.parquet(input_dir), valid_zip_keys(zip_directory), replace_sentinels=False)
    counts = zip_installer_counts(survey)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read for the names and for the metrics
        metrics, load = install_metrics_from_counts(batch), loads.new_load()
        loads.write_table(metrics, output_path, TABLE, load)
        loads.publish(spark, output_path, load)
        batch.unpersist()
        if table_name and not written:
            loads.create_view(spark, table_name, output_path, TABLE, metrics.columns)
        written.append(load)
        if len(written) > KEPT_RESULTS:
            loads.remove_load(spark, output_path, written.pop(0), [TABLE])

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def read_install_metrics(spark: SparkSession, output_path: str) -> DataFrame:
    """The latest whole result of the stream that writes to ``output_path``."""
    return loads.read_current(spark, output_path, TABLE)
