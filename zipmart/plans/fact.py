"""The ``solar_metrics`` fact: the four per-ZIP tables merged on ZIP code.

Each input is already one row per ZIP (roofs may repeat a ZIP), so the merge
works on small, ZIP-bounded tables.  The key is one column throughout, so a
ZIP missing from one input still meets the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipmart.operators.ranking import stack_by_name
from zipmart.schemas import FACT_COLUMNS


def _fact_inputs(
    utility: DataFrame, installs: DataFrame, census: DataFrame, roofs: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The four per-ZIP tables projected to their fact columns under fact names."""
    u = utility.select(
        "zip_code",
        F.col("average_yearly_bill").alias("average_yearly_electric_bill"),
        F.col("average_yearly_kwh").alias("average_yearly_kwh_used"),
    )
    i = installs.select("zip_code", "primary_installer_id", "battery_system_fraction", "mean_annual_feedin_tariff")
    c = census.select(
        "zip_code",
        "median_income",
        "median_age",
        "occupied_housing_units",
        "owner_occupied_housing_units",
        "family_homes",
        F.col("bachelors_degree_2").alias("collegiates"),
        "moved_recently",
    )
    r = roofs.select(
        "zip_code",
        F.col("percent_qualified").alias("percent_qualified_bldgs"),
        F.col("number_of_panels_total").alias("number_potential_panels"),
        "kw_median",
        "potential_installs",
    )
    return u, i, c, r


def _stack_per_zip(tables: list[DataFrame]) -> DataFrame:
    """One row per ZIP from tables that each hold at most one row per ZIP.

    The tables are stacked with the other tables' columns as nulls and grouped
    by ZIP once, which merges them in a single shuffle instead of a chain of
    full outer joins; every column comes from exactly one table, so ``max``
    picks that table's value (null where it lacks the ZIP).
    """
    columns = [c for df in tables for c in df.columns if c != "zip_code"]
    stacked = stack_by_name(tables)
    return stacked.groupBy("zip_code").agg(*[F.max(c).alias(c) for c in columns])


def build_fact(
    utility: DataFrame, installs: DataFrame, census: DataFrame, roofs: DataFrame, how: str = "full"
) -> DataFrame:
    """Merge utility, install, census and roof metrics into the 17 fact columns.

    ``how='full'`` keeps every ZIP seen in any input (a column is null where its
    source lacks the ZIP); ``how='inner'`` keeps ZIPs present in all four.  A ZIP
    appears once per roof row it has.  The three one-row-per-ZIP inputs are
    merged by one grouped pass; only the roof table, which may repeat a ZIP,
    is joined, and the grouped side is already partitioned by ZIP.
    """
    u, i, c, r = _fact_inputs(utility, installs, census, roofs)
    if how == "full":
        merged = _stack_per_zip([u, i, c]).join(r, "zip_code", "full")
    elif how == "inner":
        merged = u.join(i, "zip_code").join(c, "zip_code").join(r, "zip_code")
    else:
        raise ValueError(f"unsupported merge {how!r}: use 'full' or 'inner'")
    return merged.select(*FACT_COLUMNS)


def join_outer_anchored(roofs: DataFrame, census: DataFrame, installs: DataFrame, rates: DataFrame) -> DataFrame:
    """The prototype merge: every full outer join matches on the roof table's ZIP.

    Rows lacking a roof ZIP never meet later inputs, and the many rate rows per
    ZIP fan out; ``full_zip`` is coalesced only at the end.  Kept to measure the
    fan-out that the per-ZIP fact avoids.
    """
    r = roofs.select(
        F.col("zip_code").alias("_r_zip"),
        F.col("percent_qualified").alias("percent_qualified_bldgs"),
        F.col("number_of_panels_total").alias("number_potential_panels"),
        "kw_median",
        "potential_installs",
    )
    c = census.select(
        F.col("zip_code").alias("_c_zip"),
        "median_income",
        "median_age",
        "occupied_housing_units",
        "owner_occupied_housing_units",
        "family_homes",
        F.col("bachelors_degree_2").alias("collegiates"),
        "moved_recently",
    )
    i = installs.select(F.col("zip_code").alias("_i_zip"), "battery_system_fraction", "mean_annual_feedin_tariff")
    e = rates.select(
        F.col("zip_code").alias("_e_zip"),
        F.col("average_yearly_bill").alias("average_yearly_electric_bill"),
        F.col("average_yearly_kwh").alias("average_yearly_kwh_used"),
    )
    anchor = F.col("_r_zip")
    merged = (
        r.join(c, anchor == F.col("_c_zip"), "full")
        .join(i, anchor == F.col("_i_zip"), "full")
        .join(e, anchor == F.col("_e_zip"), "full")
    )
    full_zip = F.coalesce(F.col("_e_zip"), F.col("_i_zip"), F.col("_c_zip"), F.col("_r_zip")).alias("full_zip")
    return merged.select(full_zip, *[c for c in FACT_COLUMNS if c not in ("zip_code", "primary_installer_id")])
