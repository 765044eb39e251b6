"""Extract and transform jobs: from raw sources to one table per source and ZIP.

Every source is gated by the active ZIP directory (a semi join) before it is
reduced, and every reduction happens before any join between sources, so the
fact merge only ever joins per-ZIP tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipmart.functions import add_all, null_sentinels, number_from_text, ratio, sentinel_as_zero, zip_from_int, zip_from_text
from zipmart.operators.aggregates import mode, ratio_of_sums
from zipmart.operators.indexing import dense_index
from zipmart.operators.keys import is_active, keep_valid

# --------------------------------------------------------------------------- ZIP directory


def build_zip_dim(zip_directory: DataFrame) -> DataFrame:
    """The ``zipcodes`` dimension: active ZIPs with city, state and position, values unchanged."""
    return zip_directory.where(is_active()).select(
        zip_from_int(F.col("zipcode")).alias("zip_code"),
        F.col("city").alias("city_name"),
        F.col("state").alias("state_name"),
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
    )


# --------------------------------------------------------------------------- installation survey


def clean_installs(installs: DataFrame, valid: DataFrame, replace_sentinels: bool = True) -> DataFrame:
    """Survey rows in active ZIPs, with the ZIP normalised and (optionally) markers nulled.

    Markers are nulled before ZIP normalisation, so a '-9999' ZIP becomes null and
    drops; with ``replace_sentinels=False`` it stays '-9999' and drops as invalid.
    Repeated rows stay repeated; every other column keeps its value.
    """
    df = null_sentinels(installs) if replace_sentinels else installs
    df = df.withColumn("zip_code", zip_from_text(F.col("zip_code")))
    return keep_valid(df, "zip_code", valid)


SURVEY_BY_ZIP = "zip"
SURVEY_BY_INSTALLER = "installer"


def survey_aggregates(valid_installs: DataFrame) -> DataFrame:
    """Per-ZIP and per-installer survey aggregates in one pass over the survey.

    Each survey row is emitted twice, once keyed by its ZIP and once by its
    installer, beside the value whose most frequent one is wanted.  Rows are
    first counted per key and value, which a hash aggregate combines map-side,
    and the modes come from these counts.

    Per ZIP: mean battery flag and feed-in payment (-9999 counted as 0, nulls
    skipped) and the most frequent installer name ('-9999' is a name).  Per
    installer: the most frequent first module manufacturer.
    """
    by_zip = F.struct(
        F.lit(SURVEY_BY_ZIP).alias("grouping"),
        F.col("zip_code").alias("key"),
        F.col("installer_name").alias("value"),
        sentinel_as_zero(F.col("battery_system")).cast("double").alias("battery"),
        sentinel_as_zero(F.col("feedin_tariff")).alias("feedin"),
    )
    by_installer = F.struct(
        F.lit(SURVEY_BY_INSTALLER).alias("grouping"),
        F.col("installer_name").alias("key"),
        F.col("module_manufacturer_1").alias("value"),
        F.lit(None).cast("double").alias("battery"),
        F.lit(None).cast("double").alias("feedin"),
    )
    copies = valid_installs.select(F.explode(F.array(by_zip, by_installer)).alias("_row")).select("_row.*")
    counted = copies.where(F.col("key").isNotNull()).groupBy("grouping", "key", "value").agg(
        F.count("*").alias("rows"),
        *[f(c).alias(f"{c}_{n}") for c in ("battery", "feedin") for f, n in ((F.sum, "sum"), (F.count, "n"))],
    )
    return _with_modes(counted)


def aggregates_of_counts(counts: DataFrame) -> DataFrame:
    """:func:`survey_aggregates` from counts per ZIP, installer and manufacturer in active ZIPs."""
    measures = ["rows", "battery_sum", "battery_n", "feedin_sum", "feedin_n"]

    def copy(grouping: str, key: str, value: str, taken: list[str]) -> Column:
        values = [(F.col(c) if c in taken else F.lit(None).cast(counts.schema[c].dataType)).alias(c) for c in measures]
        return F.struct(F.lit(grouping).alias("grouping"), F.col(key).alias("key"), F.col(value).alias("value"), *values)

    by_zip = copy(SURVEY_BY_ZIP, "zip_code", "installer_name", measures)
    by_installer = copy(SURVEY_BY_INSTALLER, "installer_name", "module_manufacturer_1", ["rows"])
    copies = counts.select(F.explode(F.array(by_zip, by_installer)).alias("_row")).select("_row.*")
    summed = copies.where(F.col("key").isNotNull()).groupBy("grouping", "key", "value")
    return _with_modes(summed.agg(*[F.sum(c).alias(c) for c in measures]))


def _with_modes(counted: DataFrame) -> DataFrame:
    """Means and most frequent values per key: the most rows win, then the smallest value in code-point order."""
    best = F.min(F.when(F.col("value").isNotNull(), F.struct(-F.col("rows"), F.col("value"))))["value"]
    return counted.groupBy("grouping", "key").agg(
        ratio(F.sum("battery_sum"), F.sum("battery_n")).alias("battery_system_fraction"),
        ratio(F.sum("feedin_sum"), F.sum("feedin_n")).alias("mean_annual_feedin_tariff"),
        F.when(F.col("grouping") == SURVEY_BY_ZIP, best).alias("installer_name"),
        F.when(F.col("grouping") == SURVEY_BY_INSTALLER, best).alias("installer_primary_module_manufacturer"),
    )


def build_installer_dim(aggregates: DataFrame) -> DataFrame:
    """The ``installer`` dimension from :func:`survey_aggregates`.

    One row per distinct installer name of the survey rows in active ZIPs
    (exact text, '-9999' included, nulls left out), numbered from 0 in
    code-point order, with the mode of its first module manufacturer.
    """
    dim = installers_by_name(aggregates).drop("installer_id")
    return dense_index(dim, ["installer_name"], "installer_id").select(
        "installer_id", "installer_name", "installer_primary_module_manufacturer"
    )


def installers_by_name(aggregates: DataFrame) -> DataFrame:
    """The installer dimension with each installer's name as its ID."""
    return aggregates.where(F.col("grouping") == SURVEY_BY_INSTALLER).select(
        F.col("key").alias("installer_id"), F.col("key").alias("installer_name"), "installer_primary_module_manufacturer"
    )


def install_summary(aggregates: DataFrame) -> DataFrame:
    """Per ZIP from :func:`survey_aggregates`: battery share, mean feed-in payment, primary installer name."""
    return aggregates.where(F.col("grouping") == SURVEY_BY_ZIP).select(
        F.col("key").alias("zip_code"), "battery_system_fraction", "mean_annual_feedin_tariff", "installer_name"
    )


def with_installer_ids(summary: DataFrame, installer_dim: DataFrame) -> DataFrame:
    """Per-ZIP install metrics with the primary installer's ID from the installer dimension.

    The lookup side is grouped by name, which makes its uniqueness visible to
    Catalyst: a job that never reads ``primary_installer_id`` then drops the
    join, and with it the whole installer numbering.
    """
    ids = installer_dim.groupBy("installer_name").agg(F.min("installer_id").alias("installer_id"))
    return summary.join(ids, "installer_name", "left").select(
        "zip_code",
        "battery_system_fraction",
        "mean_annual_feedin_tariff",
        "installer_name",
        F.col("installer_id").alias("primary_installer_id"),
    )


def build_install_metrics(aggregates: DataFrame, installer_dim: DataFrame) -> DataFrame:
    """Per active ZIP: battery share, mean feed-in payment and the primary installer with its ID."""
    return with_installer_ids(install_summary(aggregates), installer_dim)


# --------------------------------------------------------------------------- utilities


def clean_utility_bridge(utility_zips: DataFrame, valid: DataFrame) -> DataFrame:
    """Both utility-to-ZIP lists with ``zip`` padded to five characters, active ZIPs only."""
    padded = utility_zips.withColumn("zip", zip_from_int(F.col("zip")))
    return keep_valid(padded, "zip", valid)


def sales_measures(utility_sales: DataFrame) -> DataFrame:
    """The utility report with residential revenue, sales and customers as numbers ('.' is null)."""
    return utility_sales.select(
        "utility_number",
        "utility_name",
        "service_type",
        "ownership",
        number_from_text(F.col("residential_revenues_thousand_dollars")).alias("revenue_thousand_dollars"),
        number_from_text(F.col("residential_sales_megawatthours")).alias("sales_mwh"),
        number_from_text(F.col("residential_customers_count")).alias("customers"),
    )


def _sales_bridge_pairs(utility_sales: DataFrame, bridge: DataFrame) -> DataFrame:
    """Every report row paired with every bridge row of the same utility number; repeats multiply."""
    zips = bridge.select(F.col("zip").alias("zip_code"), F.col("eiaid"))
    return sales_measures(utility_sales).join(zips, F.col("utility_number") == F.col("eiaid"))


def build_utility_metrics(utility_sales: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per ZIP: customer-weighted yearly bill and kWh, and the most common utility attributes.

    ``1000 * sum(revenue) / sum(customers)`` over the ZIP's report-bridge pairs,
    each sum skipping nulls on its own; name, service type and ownership are
    independent modes, so together they may match no single utility.
    """
    pairs = _sales_bridge_pairs(utility_sales, bridge)
    return pairs.groupBy("zip_code").agg(
        ratio_of_sums("revenue_thousand_dollars", "customers", 1000.0).alias("average_yearly_bill"),
        ratio_of_sums("sales_mwh", "customers", 1000.0).alias("average_yearly_kwh"),
        mode("utility_name").alias("utility_name"),
        mode("service_type").alias("service_type"),
        mode("ownership").alias("ownership"),
    )


def build_utility_dim(utility_metrics: DataFrame) -> DataFrame:
    """The ``utility`` dimension: one row per ZIP with its modal utility attributes."""
    return utility_metrics.select("zip_code", "utility_name", "ownership", "service_type")


def build_utility_rates(utility_sales: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per report row spread to its ZIPs: yearly bill and kWh, implied price beside the published rate.

    The implied price (bill / kWh) cross-checks the bridge's ``res_rate``.
    Distinct rows only, since repeated bridge rows would repeat them.
    """
    per_row = sales_measures(utility_sales).select(
        "utility_number",
        "utility_name",
        "service_type",
        "ownership",
        ratio(F.col("revenue_thousand_dollars"), F.col("customers"), 1000.0).alias("average_yearly_bill"),
        ratio(F.col("sales_mwh"), F.col("customers"), 1000.0).alias("average_yearly_kwh"),
    )
    zips = bridge.select(F.col("zip").alias("zip_code"), "eiaid", "res_rate")
    joined = per_row.join(zips, F.col("utility_number") == F.col("eiaid"))
    return joined.select(
        "zip_code",
        "utility_number",
        "utility_name",
        "service_type",
        "ownership",
        "res_rate",
        "average_yearly_bill",
        "average_yearly_kwh",
        ratio(F.col("average_yearly_bill"), F.col("average_yearly_kwh")).alias("implied_price"),
    ).distinct()


# --------------------------------------------------------------------------- census


def demographic_extract() -> dict[str, Column | str]:
    """Taken and computed columns of the census table; a sum is null if any term is."""
    homes = ["dwellings_1_units_detached", "dwellings_1_units_attached", "dwellings_2_units", "dwellings_3_to_4_units"]
    moves = ["different_house_year_ago_different_city", "different_house_year_ago_same_city"]
    taken = ["geo_id", "median_age", "housing_units", "median_income", "owner_occupied_housing_units", "occupied_housing_units"]
    return {
        **{c: c for c in taken},
        "family_homes": add_all(*map(F.col, homes)),
        "bachelors_degree_2": "bachelors_degree_2",
        "moved_recently": add_all(*map(F.col, moves)),
    }


def build_census_metrics(census_zip: DataFrame, valid: DataFrame) -> DataFrame:
    """Per active ZIP: census demographics plus family homes and recent movers."""
    columns = [(F.col(e) if isinstance(e, str) else e).alias(name) for name, e in demographic_extract().items()]
    return keep_valid(census_zip, "geo_id", valid).select(*columns).withColumnRenamed("geo_id", "zip_code")


# --------------------------------------------------------------------------- rooftop potential


def with_key_occurrences(df: DataFrame, key: str, column: str = "occurrences") -> DataFrame:
    """``df`` with the number of rows sharing its ``key`` (null keys get no count and drop).

    An aggregate joined back rather than a window: a hot key is pre-counted
    map-side, and adaptive execution can split it in the join.
    """
    counts = df.groupBy(key).agg(F.count("*").alias(column))
    return df.join(counts, key)


def resolve_duplicate_keys(roofs: DataFrame, min_coverage: float = 5.0) -> DataFrame:
    """Keep rows whose ZIP occurs once; of a repeated ZIP keep rows with coverage above the threshold.

    A repeated ZIP can so keep zero, one or several rows.
    """
    counted = with_key_occurrences(roofs, "region_name", "_occurrences")
    kept = counted.where((F.col("_occurrences") == 1) | (F.col("percent_covered") > F.lit(min_coverage)))
    return kept.drop("_occurrences")


def valid_roofs(roof_potential: DataFrame, valid: DataFrame) -> DataFrame:
    """Roof rows in active ZIPs, repeats resolved over all rows before the ZIP gate."""
    return keep_valid(resolve_duplicate_keys(roof_potential), "region_name", valid)


def build_roof_metrics(roof_potential: DataFrame, valid: DataFrame) -> DataFrame:
    """Per active ZIP: rooftop potential with repeats resolved and potential installs derived.

    ``potential_installs`` is ``count_qualified - existing_installs_count`` and may be negative.
    """
    return valid_roofs(roof_potential, valid).select(
        F.col("region_name").alias("zip_code"),
        "percent_covered",
        "percent_qualified",
        "number_of_panels_total",
        "kw_median",
        (F.col("count_qualified") - F.col("existing_installs_count")).alias("potential_installs"),
    )
