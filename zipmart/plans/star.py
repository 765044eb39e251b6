"""Assembling the star schema from the six sources.

The survey aggregates are persisted when first computed, so every question in
a session shares them.  Without IDs nothing runs until a table is read; tables
with IDs are sorted and stored when they are defined (see
:func:`zipmart.operators.indexing.dense_index`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from zipmart.operators.indexing import dense_index
from zipmart.operators.keys import keep_valid, valid_zip_keys
from zipmart.plans import extract
from zipmart.plans.fact import build_fact
from zipmart.schemas import FACT_COLUMNS
from zipmart.sources.tables import Sources


@dataclass(frozen=True)
class PerZip:
    """The per-source tables the fact is merged from, plus the dimensions built beside them."""

    zipcodes: DataFrame
    installer: DataFrame
    install_metrics: DataFrame
    utility_metrics: DataFrame
    census_metrics: DataFrame
    roof_metrics: DataFrame


@dataclass(frozen=True)
class Star:
    """The four warehouse tables."""

    solar_metrics: DataFrame
    zipcodes: DataFrame
    utility: DataFrame
    installer: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "solar_metrics": self.solar_metrics,
            "zipcodes": self.zipcodes,
            "utility": self.utility,
            "installer": self.installer,
        }


def build_per_zip(
    sources: Sources, cached: list[DataFrame] | None = None, with_ids: bool = True, counts: DataFrame | None = None
) -> PerZip:
    """Validate keys and reduce every source to one row per active ZIP.

    The survey, the one source that grows with the data, is read once: a
    single aggregate reduces it map-side to one row per ZIP and one per
    installer, and that small result is cached because the installer
    dimension and the install metrics both read it.  Without ``with_ids`` an
    installer's name is its ID: numbering sorts and stores the dimension at
    once, which jobs that report no ID can do without.  With ``counts``, those
    that :mod:`zipmart.plans.survey_counts` keeps, the survey isn't read at all.
    """
    valid = valid_zip_keys(sources.zip_directory)
    if counts is None:
        aggregates = extract.survey_aggregates(extract.clean_installs(sources.installs, valid, replace_sentinels=False))
    else:
        aggregates = extract.aggregates_of_counts(keep_valid(counts, "zip_code", valid))
    aggregates = aggregates.persist(StorageLevel.MEMORY_AND_DISK)
    if cached is not None:
        cached.append(aggregates)
    installer = extract.build_installer_dim(aggregates) if with_ids else extract.installers_by_name(aggregates)
    bridge = extract.clean_utility_bridge(sources.utility_zips, valid)
    return PerZip(
        zipcodes=extract.build_zip_dim(sources.zip_directory),
        installer=installer,
        install_metrics=extract.build_install_metrics(aggregates, installer),
        utility_metrics=extract.build_utility_metrics(sources.utility_sales, bridge),
        census_metrics=extract.build_census_metrics(sources.census_zip, valid),
        roof_metrics=extract.build_roof_metrics(sources.roof_potential, valid),
    )


def fact_of(per_zip: PerZip, how: str = "full") -> DataFrame:
    """The 17-column fact merged from the per-ZIP tables."""
    return build_fact(
        per_zip.utility_metrics, per_zip.install_metrics, per_zip.census_metrics, per_zip.roof_metrics, how
    )


def with_fact_ids(fact: DataFrame) -> DataFrame:
    """The loaded fact: ``id`` from 0 ascending with ``zip_code`` in front of the fact columns."""
    return dense_index(fact, ["zip_code"], "id").select("id", *FACT_COLUMNS)


def build_star(sources: Sources, with_ids: bool = True) -> Star:
    """All four star tables from the six sources.

    Without ``with_ids`` the fact lacks the ``id`` column and installers are
    identified by name.  The analytic questions report neither ID, and
    numbering costs a sort and a stored copy of each table.
    """
    per_zip = build_per_zip(sources, with_ids=with_ids)
    fact = fact_of(per_zip)
    return Star(
        solar_metrics=with_fact_ids(fact) if with_ids else fact,
        zipcodes=per_zip.zipcodes,
        utility=extract.build_utility_dim(per_zip.utility_metrics),
        installer=per_zip.installer,
    )
