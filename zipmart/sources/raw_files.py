"""The six sources read from the files that their publishers deliver.

Only the columns that the warehouse load uses are read.  They are found by the
publishers' header names, so more files, other column orders and further
columns change nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipmart import schemas
from zipmart.sources.csv import LATIN_1, read_csv_by_header
from zipmart.sources.tables import Sources
from zipmart.sources.workbooks import scan_workbooks

# Header names of the columns used, and the declared columns that they fill.
ZIP_DIRECTORY_HEADERS = {
    "Zipcode": "zipcode", "City": "city", "State": "state", "Lat": "lat", "Long": "lng", "Decommisioned": "decommissioned",
}
INSTALLS_HEADERS = {
    "Zip Code": "zip_code",
    "Installer Name": "installer_name",
    "Module Manufacturer #1": "module_manufacturer_1",
    "Battery System": "battery_system",
    "Feed-in Tariff (Annual Payment)": "feedin_tariff",
}
UTILITY_ZIPS_HEADERS = {"zip": "zip", "eiaid": "eiaid"}
CENSUS_HEADERS = {c: c for c in schemas.CENSUS_ZIP.fieldNames() if c != "total_pop"}
ROOF_HEADERS = {
    c: c
    for c in (
        "region_name", "percent_covered", "percent_qualified", "number_of_panels_total", "kw_median", "count_qualified",
        "existing_installs_count",
    )
}


@dataclass(frozen=True)
class RawFiles:
    """Where each source's files lie: folders, files or lists of them; the utility report is a folder of workbooks."""

    zip_directory: str | list[str]
    installs: str | list[str]
    investor_owned_zips: str | list[str]
    other_utility_zips: str | list[str]
    utility_sales: str
    census_zip: str | list[str]
    roof_potential: str | list[str]


def _read(
    spark: SparkSession, paths: str | list[str], declared: T.StructType, headers: Mapping[str, str], encoding: str = "UTF-8"
) -> DataFrame:
    return read_csv_by_header(spark, paths, T.StructType([declared[c] for c in headers.values()]), encoding, headers)


def read_raw_sources(spark: SparkSession, files: RawFiles) -> Sources:
    """The sources with the columns that the warehouse load uses; a missing one is an error at once."""
    owned, other = [
        _read(spark, paths, schemas.UTILITY_ZIPS, UTILITY_ZIPS_HEADERS).withColumn("is_iou", F.lit(investor_owned))
        for paths, investor_owned in ((files.investor_owned_zips, True), (files.other_utility_zips, False))
    ]
    return Sources(
        zip_directory=_read(spark, files.zip_directory, schemas.ZIP_DIRECTORY, ZIP_DIRECTORY_HEADERS),
        installs=_read(spark, files.installs, schemas.INSTALLS, INSTALLS_HEADERS, LATIN_1),
        utility_zips=owned.unionByName(other),
        utility_sales=scan_workbooks(spark, files.utility_sales),
        census_zip=_read(spark, files.census_zip, schemas.CENSUS_ZIP, CENSUS_HEADERS),
        roof_potential=_read(spark, files.roof_potential, schemas.ROOF_POTENTIAL, ROOF_HEADERS),
    )
