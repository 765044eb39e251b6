"""The second fact of the warehouse: one row per installed system, with its module manufacturers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipmart.functions import null_sentinels
from zipmart.operators.indexing import dense_index


def build_manufacturer_dim(valid_installs: DataFrame) -> DataFrame:
    """One row per first module manufacturer ('-9999' is a name), numbered from 0 in code-point order."""
    names = valid_installs.select(F.col("module_manufacturer_1").alias("manufacturer_name")).distinct()
    return dense_index(names.where(F.col("manufacturer_name").isNotNull()), ["manufacturer_name"], "manufacturer_id")


def build_install_fact(valid_installs: DataFrame, installer: DataFrame, manufacturer: DataFrame) -> DataFrame:
    """One row per system of the survey in active ZIPs, with the IDs of its installer and module manufacturer.

    Of repeated rows of a system the smallest is taken, so a rerun gives the
    same table.  Markers are nulled, but for the two names behind the IDs.
    """
    measures = ["module_model_1", "module_efficiency_1", "feedin_tariff"]
    names = ["zip_code", "installation_date", "installer_name", "module_manufacturer_1"]
    rows = null_sentinels(valid_installs.select("system_id", *names, *measures), measures)
    systems = rows.groupBy("system_id").agg(F.min(F.struct(*names, *measures)).alias("_row")).select("system_id", "_row.*")
    makers = manufacturer.withColumnRenamed("manufacturer_name", "module_manufacturer_1")
    joined = systems.join(installer.select("installer_id", "installer_name"), "installer_name", "left")
    return joined.join(makers, "module_manufacturer_1", "left").select(
        "system_id",
        "zip_code",
        "installation_date",
        "installer_id",
        "manufacturer_id",
        F.col("module_model_1").alias("module_model_id"),
        F.col("module_efficiency_1").alias("module_efficiency"),
        "feedin_tariff",
    )
