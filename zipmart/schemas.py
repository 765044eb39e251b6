"""Declared schemas of the six raw sources and of the four star tables.

Sources are bound by column name to these types; nothing is inferred, because
inference reads the ZIP ``00501`` as the number 501.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D, _B, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ZIP_DIRECTORY = _struct(
    ("zipcode", _L), ("zipcode_type", _S), ("city", _S), ("state", _S), ("location_type", _S),
    ("lat", _D), ("lng", _D), ("location_text", _S), ("decommissioned", _B),
    ("tax_returns_filed", _L), ("estimated_population", _L), ("total_wages", _L), ("notes", _S),
)

INSTALLS = _struct(
    ("system_id", _L), ("source_file", _S), ("data_provider", _S), ("installation_date", _TS),
    ("reported_at", _TS), ("system_size_kw", _D), ("total_installed_price", _D), ("customer_segment", _S),
    ("zip_code", _S), ("city", _S), ("state", _S), ("third_party_owned", _L), ("self_installed", _L),
    ("installer_name", _S), ("module_manufacturer_1", _S), ("module_manufacturer_2", _S),
    ("module_manufacturer_3", _S), ("module_model_1", _S), ("module_efficiency_1", _D),
    ("inverter_manufacturer_1", _S), ("utility_service_territory", _S), ("tilt_1", _D), ("azimuth_1", _D),
    ("battery_system", _L), ("feedin_tariff", _D),
)

UTILITY_ZIPS = _struct(
    ("zip", _L), ("eiaid", _L), ("utility_name", _S), ("state", _S), ("service_type", _S),
    ("ownership", _S), ("comm_rate", _D), ("ind_rate", _D), ("res_rate", _D), ("is_iou", _B),
)

UTILITY_SALES = _struct(
    ("utility_number", _L), ("data_year", _L), ("utility_name", _S), ("part", _S), ("service_type", _S),
    ("data_type", _S), ("state", _S), ("ownership", _S), ("ba_code", _S),
    ("residential_revenues_thousand_dollars", _S), ("residential_sales_megawatthours", _S),
    ("residential_customers_count", _S),
)

CENSUS_ZIP = _struct(
    ("geo_id", _S), ("total_pop", _D), ("median_age", _D), ("housing_units", _L), ("median_income", _D),
    ("owner_occupied_housing_units", _L), ("occupied_housing_units", _L),
    ("dwellings_1_units_detached", _L), ("dwellings_1_units_attached", _L), ("dwellings_2_units", _L),
    ("dwellings_3_to_4_units", _L), ("bachelors_degree_2", _L),
    ("different_house_year_ago_different_city", _L), ("different_house_year_ago_same_city", _L),
)

ROOF_POTENTIAL = _struct(
    ("region_name", _S), ("state_name", _S), ("lat_avg", _D), ("lng_avg", _D),
    ("yearly_sunlight_kwh_kw_threshold_avg", _D), ("count_qualified", _L), ("percent_covered", _D),
    ("percent_qualified", _D), ("number_of_panels_total", _L), ("kw_median", _D), ("kw_total", _D),
    ("yearly_sunlight_kwh_total", _D), ("carbon_offset_metric_tons", _D), ("existing_installs_count", _L),
    ("install_size_kw_buckets_json", _S),
)

SOURCES: dict[str, T.StructType] = {
    "zip_directory": ZIP_DIRECTORY,
    "installs": INSTALLS,
    "utility_zips": UTILITY_ZIPS,
    "utility_sales": UTILITY_SALES,
    "census_zip": CENSUS_ZIP,
    "roof_potential": ROOF_POTENTIAL,
}

# Raw ZIP key column of each source, as stored.
RAW_ZIP_KEYS: dict[str, str] = {
    "zip_directory": "zipcode",
    "installs": "zip_code",
    "utility_zips": "zip",
    "census_zip": "geo_id",
    "roof_potential": "region_name",
}

# The fact columns in warehouse order (the loaded table adds ``id`` in front).
FACT = _struct(
    ("zip_code", _S), ("percent_qualified_bldgs", _D), ("number_potential_panels", _L), ("kw_median", _D),
    ("potential_installs", _L), ("median_income", _D), ("median_age", _D), ("occupied_housing_units", _L),
    ("owner_occupied_housing_units", _L), ("family_homes", _L), ("collegiates", _L), ("moved_recently", _L),
    ("average_yearly_electric_bill", _D), ("average_yearly_kwh_used", _D), ("primary_installer_id", _L),
    ("battery_system_fraction", _D), ("mean_annual_feedin_tariff", _D),
)
FACT_COLUMNS: list[str] = FACT.fieldNames()

SOLAR_METRICS = T.StructType([T.StructField("id", _L, True), *FACT.fields])
ZIPCODES = _struct(("zip_code", _S), ("city_name", _S), ("state_name", _S), ("latitude", _D), ("longitude", _D))
UTILITY = _struct(("zip_code", _S), ("utility_name", _S), ("ownership", _S), ("service_type", _S))
INSTALLER = _struct(("installer_id", _L), ("installer_name", _S), ("installer_primary_module_manufacturer", _S))

STAR: dict[str, T.StructType] = {
    "solar_metrics": SOLAR_METRICS,
    "zipcodes": ZIPCODES,
    "utility": UTILITY,
    "installer": INSTALLER,
}

# Declared keys of the star tables: (rule, table, column).
STAR_KEY_RULES: list[tuple[str, str, str]] = [
    ("primary_key", "solar_metrics", "id"),
    ("primary_key", "zipcodes", "zip_code"),
    ("primary_key", "utility", "zip_code"),
    ("primary_key", "installer", "installer_id"),
    ("not_null", "solar_metrics", "zip_code"),
]
