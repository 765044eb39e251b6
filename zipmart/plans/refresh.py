"""Incremental refreshes: merge recomputed rows into a stored table by key.

The stored table is Parquet partitioned by a hash bucket of its key.  A
merge finds the keys whose set of rows changed (a multiset difference,
nulls equal), then rewrites only the buckets holding such
keys with dynamic partition overwrite; every other bucket's files are left
untouched.  The rewritten buckets are materialised first, so the write never
reads the files it replaces.

Tables built from the installation survey are merged from counts that are kept
per survey file, so a merge reads only the files that are new.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from zipmart.operators.indexing import dense_index
from zipmart.functions import ratio
from zipmart.plans.extract import with_installer_ids
from zipmart.plans.survey_counts import take_in_new_files
from zipmart.session import checkpoint_root
from zipmart.sinks import loads
from zipmart.sources.files import exists

BUCKET = "key_bucket"
DEFAULT_BUCKETS = 64


#: Marks one row per rewritten bucket, so that a bucket whose keys all vanished is replaced too.
PLACEHOLDER = "is_placeholder"
#: Tells stored rows (-1) from fresh ones (1) while they are compared.
SIDE = "_side"


def with_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Add the bucket of ``key``; its name holds the number of buckets, which later merges read back."""
    number = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("string")
    return df.withColumn(BUCKET, F.concat(number, F.lit(f"-of-{buckets}")))


def create_keyed_table(df: DataFrame, path: str, key: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Store ``df`` at ``path`` partitioned by the hash bucket of ``key`` (replacing what was there).

    One placeholder keeps the columns of a table without rows.
    """
    stored = with_bucket(df, key, buckets).withColumn(PLACEHOLDER, F.lit(False))
    first = df.sparkSession.range(1).select(F.lit(f"0-of-{buckets}").alias(BUCKET), F.lit(True).alias(PLACEHOLDER))
    stored.unionByName(first, allowMissingColumns=True).write.mode("overwrite").partitionBy(BUCKET).parquet(path)


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(~F.col(PLACEHOLDER)).drop(BUCKET, PLACEHOLDER)


def stored_buckets(spark: SparkSession, path: str) -> int:
    """The number of buckets that the table at ``path`` was created with."""
    first = spark.read.parquet(path).select(BUCKET).first()
    return int(first[0].rpartition("-")[2]) if first else DEFAULT_BUCKETS


def changed_keys(stored: DataFrame, fresh: DataFrame, key: str) -> DataFrame:
    """Keys whose multiset of rows differs between ``stored`` and ``fresh`` (added and removed keys included).

    Doubles are compared to eleven digits: sums depend on the order of their rows in the last ones.
    """
    doubles = {f.name for f in fresh.schema if f.dataType == DoubleType()}
    columns = [F.format_string("%.10e", c).alias(c) if c in doubles else F.col(c) for c in fresh.columns]
    old, new = stored.select(*columns, F.lit(-1).alias(SIDE)), fresh.select(*columns, F.lit(1).alias(SIDE))
    surplus = old.union(new).groupBy(*fresh.columns).agg(F.sum(SIDE).alias(SIDE))
    return surplus.where(F.col(SIDE) != 0).select(key).distinct()


def merge_by_key(spark: SparkSession, path: str, fresh: DataFrame, key: str) -> DataFrame:
    """Replace, as groups, the rows of every key whose rows changed; insert new keys, delete vanished ones.

    Returns the changed keys (materialised) for reporting.
    """
    checkpoint_root(spark)
    fresh = fresh.checkpoint(eager=True)  # read for the comparison and for the rows to write
    spark.catalog.refreshByPath(path)
    buckets = stored_buckets(spark, path)
    stored = read_keyed_table(spark, path)
    changed = changed_keys(stored, fresh, key).checkpoint(eager=True)
    touched = with_bucket(changed, key, buckets).select(BUCKET).distinct()
    kept = with_bucket(stored.join(changed, key, "left_anti"), key, buckets).join(touched, BUCKET, "left_semi")
    replaced = with_bucket(fresh.join(changed, key, "left_semi"), key, buckets)
    # Only the touched buckets are written; materialised so the write does not read what it replaces.
    rows = kept.unionByName(replaced).withColumn(PLACEHOLDER, F.lit(False))
    rewrite = rows.unionByName(touched.withColumn(PLACEHOLDER, F.lit(True)), allowMissingColumns=True).checkpoint(eager=True)
    (
        rewrite.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )
    return changed


def merge_new_surveys(
    spark: SparkSession, survey_dir: str, root: str, build: Callable[[DataFrame], DataFrame], key: str = "zip_code"
) -> DataFrame | None:
    """Merge the survey files in ``survey_dir`` that are new into the keyed table at ``<root>/merged``.

    ``build`` makes the table's rows from survey counts per ZIP, installer and
    manufacturer; those of earlier files are stored below ``root`` and their files
    aren't read again.  Returns the changed keys, or ``None`` if no file is new.  A
    merge that stops half-way leaves its files new, so the next one repeats it.
    """
    load = loads.new_load()
    before, new = take_in_new_files(spark, survey_dir, root, load)
    if new is None:
        return None
    fresh = build(new if before is None else before.unionByName(new))
    path = merged_path(root)
    if exists(spark, path):
        changed = merge_by_key(spark, path, fresh, key)
    else:
        create_keyed_table(fresh, path, key)
        changed = read_keyed_table(spark, path).select(key).distinct()
    loads.publish(spark, root, load)
    return changed


def merged_path(root: str) -> str:
    return f"{root}/merged"


def install_metrics_from_counts(zip_installer: DataFrame) -> DataFrame:
    """Per-ZIP install metrics from partial counts and sums per (ZIP, installer).

    Means are ratios of summed sums to summed counts; the primary installer is
    the name with the most rows (ties to the smallest); IDs number the names
    present in code-point order.
    """
    names = zip_installer.where(F.col("installer_name").isNotNull()).select("installer_name").distinct()
    ids = dense_index(names, ["installer_name"], "installer_id")
    best = F.min(
        F.when(
            F.col("installer_name").isNotNull(),
            F.struct((-F.col("rows")).alias("_neg"), F.col("installer_name").alias("_name")),
        )
    )
    summary = zip_installer.groupBy("zip_code").agg(
        ratio(F.sum("battery_sum"), F.sum("battery_n")).alias("battery_system_fraction"),
        ratio(F.sum("feedin_sum"), F.sum("feedin_n")).alias("mean_annual_feedin_tariff"),
        best.alias("_best"),
    )
    named = summary.select(
        "zip_code", "battery_system_fraction", "mean_annual_feedin_tariff", F.col("_best._name").alias("installer_name")
    )
    return with_installer_ids(named, ids)
