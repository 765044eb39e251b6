"""Reference SQL (DuckDB dialect) stating what each warehouse job returns.

Each constant is a complete query over the six raw sources registered as views
under their own names.  The tests run it in DuckDB and compare with the Spark
job; it is written independently of the Spark plans (windows and ``IN``
lists where the jobs use roll-ups and semi joins).

Conventions: modes are ``row_number() OVER (ORDER BY count DESC, value)``;
integer sums are cast back to BIGINT because DuckDB widens them.
"""

from __future__ import annotations


def _zip_text(col: str) -> str:
    text = f"CAST({col} AS VARCHAR)"
    return f"(CASE WHEN length({text}) < 5 THEN lpad({text}, 5, '0') ELSE {text} END)"


def _survey_zip(col: str) -> str:
    cut = f"substr(regexp_replace({col}, '\\s+', '', 'g'), 1, 5)"
    return f"(CASE WHEN length({cut}) < 5 THEN lpad({cut}, 5, '0') ELSE {cut} END)"


_ACTIVE = "NOT coalesce(decommissioned, false)"

# The shared definitions: valid ZIPs, the per-source tables and the fact.
WAREHOUSE_CTES = f"""
WITH valid AS (
  SELECT {_zip_text('zipcode')} AS zip_code FROM zip_directory WHERE {_ACTIVE}
),
zip_dim AS (
  SELECT {_zip_text('zipcode')} AS zip_code, city AS city_name, state AS state_name,
         lat AS latitude, lng AS longitude
  FROM zip_directory WHERE {_ACTIVE}
),
survey AS (
  SELECT * REPLACE ({_survey_zip('zip_code')} AS zip_code) FROM installs
),
survey_valid AS (
  SELECT * FROM survey WHERE zip_code IN (SELECT zip_code FROM valid)
),
installer_top AS (
  SELECT installer_name, m FROM (
    SELECT installer_name, module_manufacturer_1 AS m,
           row_number() OVER (PARTITION BY installer_name ORDER BY count(*) DESC, module_manufacturer_1) AS r
    FROM survey_valid
    WHERE installer_name IS NOT NULL AND module_manufacturer_1 IS NOT NULL
    GROUP BY installer_name, module_manufacturer_1
  ) WHERE r = 1
),
installer_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY n.installer_name) - 1 AS BIGINT) AS installer_id,
         n.installer_name, t.m AS installer_primary_module_manufacturer
  FROM (SELECT DISTINCT installer_name FROM survey_valid WHERE installer_name IS NOT NULL) n
  LEFT JOIN installer_top t ON t.installer_name = n.installer_name
),
zip_top_installer AS (
  SELECT zip_code, installer_name FROM (
    SELECT zip_code, installer_name,
           row_number() OVER (PARTITION BY zip_code ORDER BY count(*) DESC, installer_name) AS r
    FROM survey_valid WHERE installer_name IS NOT NULL
    GROUP BY zip_code, installer_name
  ) WHERE r = 1
),
install_metrics AS (
  SELECT a.zip_code, a.battery_system_fraction, a.mean_annual_feedin_tariff,
         t.installer_name, d.installer_id AS primary_installer_id
  FROM (
    SELECT zip_code,
           avg(CASE WHEN battery_system = -9999 THEN 0 ELSE battery_system END) AS battery_system_fraction,
           avg(CASE WHEN feedin_tariff = -9999 THEN 0 ELSE feedin_tariff END) AS mean_annual_feedin_tariff
    FROM survey_valid GROUP BY zip_code
  ) a
  LEFT JOIN zip_top_installer t ON t.zip_code = a.zip_code
  LEFT JOIN installer_dim d ON d.installer_name = t.installer_name
),
bridge AS (
  SELECT * REPLACE ({_zip_text('zip')} AS zip) FROM utility_zips
  WHERE {_zip_text('zip')} IN (SELECT zip_code FROM valid)
),
sales AS (
  SELECT utility_number, utility_name, service_type, ownership,
         CAST(NULLIF(residential_revenues_thousand_dollars, '.') AS DOUBLE) AS rev,
         CAST(NULLIF(residential_sales_megawatthours, '.') AS DOUBLE) AS mwh,
         CAST(NULLIF(residential_customers_count, '.') AS DOUBLE) AS cust
  FROM utility_sales
),
pairs AS (
  SELECT s.*, b.zip AS zip_code FROM sales s JOIN bridge b ON b.eiaid = s.utility_number
),
mode_name AS (
  SELECT zip_code, v FROM (
    SELECT zip_code, utility_name AS v, row_number() OVER (PARTITION BY zip_code ORDER BY count(*) DESC, utility_name) AS r
    FROM pairs WHERE utility_name IS NOT NULL GROUP BY zip_code, utility_name) WHERE r = 1
),
mode_service AS (
  SELECT zip_code, v FROM (
    SELECT zip_code, service_type AS v, row_number() OVER (PARTITION BY zip_code ORDER BY count(*) DESC, service_type) AS r
    FROM pairs WHERE service_type IS NOT NULL GROUP BY zip_code, service_type) WHERE r = 1
),
mode_owner AS (
  SELECT zip_code, v FROM (
    SELECT zip_code, ownership AS v, row_number() OVER (PARTITION BY zip_code ORDER BY count(*) DESC, ownership) AS r
    FROM pairs WHERE ownership IS NOT NULL GROUP BY zip_code, ownership) WHERE r = 1
),
utility_metrics AS (
  SELECT p.zip_code,
         sum(rev) * 1000 / NULLIF(sum(cust), 0) AS average_yearly_bill,
         sum(mwh) * 1000 / NULLIF(sum(cust), 0) AS average_yearly_kwh,
         any_value(n.v) AS utility_name, any_value(s.v) AS service_type, any_value(o.v) AS ownership
  FROM pairs p
  LEFT JOIN mode_name n ON n.zip_code = p.zip_code
  LEFT JOIN mode_service s ON s.zip_code = p.zip_code
  LEFT JOIN mode_owner o ON o.zip_code = p.zip_code
  GROUP BY p.zip_code
),
census_metrics AS (
  SELECT geo_id AS zip_code, median_age, housing_units, median_income, owner_occupied_housing_units,
         occupied_housing_units,
         dwellings_1_units_detached + dwellings_1_units_attached + dwellings_2_units + dwellings_3_to_4_units
           AS family_homes,
         bachelors_degree_2,
         different_house_year_ago_different_city + different_house_year_ago_same_city AS moved_recently
  FROM census_zip WHERE geo_id IN (SELECT zip_code FROM valid)
),
roof_metrics AS (
  SELECT region_name AS zip_code, percent_covered, percent_qualified, number_of_panels_total, kw_median,
         count_qualified - existing_installs_count AS potential_installs
  FROM (SELECT *, count(*) OVER (PARTITION BY region_name) AS occurrences FROM roof_potential)
  WHERE (occurrences = 1 OR percent_covered > 5) AND region_name IN (SELECT zip_code FROM valid)
),
fact AS (
  SELECT zip_code,
         percent_qualified AS percent_qualified_bldgs, number_of_panels_total AS number_potential_panels,
         kw_median, potential_installs, median_income, median_age, occupied_housing_units,
         owner_occupied_housing_units, family_homes, bachelors_degree_2 AS collegiates, moved_recently,
         average_yearly_bill AS average_yearly_electric_bill, average_yearly_kwh AS average_yearly_kwh_used,
         primary_installer_id, battery_system_fraction, mean_annual_feedin_tariff
  FROM (SELECT zip_code, average_yearly_bill, average_yearly_kwh FROM utility_metrics) u
  FULL JOIN (SELECT zip_code, primary_installer_id, battery_system_fraction, mean_annual_feedin_tariff
             FROM install_metrics) i USING (zip_code)
  FULL JOIN (SELECT zip_code, median_income, median_age, occupied_housing_units, owner_occupied_housing_units,
                    family_homes, bachelors_degree_2, moved_recently FROM census_metrics) c USING (zip_code)
  FULL JOIN (SELECT zip_code, percent_qualified, number_of_panels_total, kw_median, potential_installs
             FROM roof_metrics) r USING (zip_code)
),
city_facts AS (
  SELECT f.*, z.city_name, z.state_name FROM fact f JOIN zip_dim z ON z.zip_code = f.zip_code
),
top_cities AS (
  SELECT city_name, state_name, CAST(sum(potential_installs) AS BIGINT) AS potential_installs
  FROM city_facts WHERE potential_installs IS NOT NULL
  GROUP BY city_name, state_name
  ORDER BY potential_installs DESC, city_name, state_name
  LIMIT 100
),
cohort AS (
  SELECT CAST(row_number() OVER (ORDER BY potential_installs DESC, city_name, state_name) AS INTEGER) AS rank,
         city_name, state_name, potential_installs
  FROM (SELECT * FROM top_cities ORDER BY potential_installs DESC, city_name, state_name LIMIT 10)
),
cohort_bill AS (
  SELECT city_name, state_name, avg(average_yearly_electric_bill) AS average_bill
  FROM city_facts WHERE average_yearly_electric_bill IS NOT NULL
    AND (city_name, state_name) IN (SELECT (city_name, state_name) FROM cohort)
  GROUP BY city_name, state_name
),
cohort_income AS (
  SELECT city_name, state_name, avg(median_income) AS average_median_income
  FROM city_facts WHERE median_income IS NOT NULL
    AND (city_name, state_name) IN (SELECT (city_name, state_name) FROM cohort)
  GROUP BY city_name, state_name
)
"""

BUILD_ZIP_DIM = WAREHOUSE_CTES + "SELECT * FROM zip_dim"

_INSTALL_MARKERS = [
    ("system_id", "-9999"), ("source_file", "'-9999'"), ("data_provider", "'-9999'"),
    ("system_size_kw", "-9999"), ("total_installed_price", "-9999"), ("customer_segment", "'-9999'"),
    ("zip_code", "'-9999'"), ("city", "'-9999'"), ("state", "'-9999'"), ("third_party_owned", "-9999"),
    ("self_installed", "-9999"), ("installer_name", "'-9999'"), ("module_manufacturer_1", "'-9999'"),
    ("module_manufacturer_2", "'-9999'"), ("module_manufacturer_3", "'-9999'"), ("module_model_1", "'-9999'"),
    ("module_efficiency_1", "-9999"), ("inverter_manufacturer_1", "'-9999'"),
    ("utility_service_territory", "'-9999'"), ("tilt_1", "-9999"), ("azimuth_1", "-9999"),
    ("battery_system", "-9999"), ("feedin_tariff", "-9999"),
]

CLEAN_INSTALLS = f"""
WITH valid AS (
  SELECT {_zip_text('zipcode')} AS zip_code FROM zip_directory WHERE {_ACTIVE}
),
unmarked AS (
  SELECT * REPLACE ({", ".join(f"NULLIF({c}, {v}) AS {c}" for c, v in _INSTALL_MARKERS)}) FROM installs
)
SELECT * REPLACE ({_survey_zip('zip_code')} AS zip_code) FROM unmarked
WHERE {_survey_zip('zip_code')} IN (SELECT zip_code FROM valid)
"""

BUILD_INSTALLER_DIM = WAREHOUSE_CTES + "SELECT * FROM installer_dim"

BUILD_INSTALL_METRICS = WAREHOUSE_CTES + "SELECT * FROM install_metrics"

CLEAN_UTILITY_BRIDGE = WAREHOUSE_CTES + "SELECT * FROM bridge"

BUILD_UTILITY_METRICS = (
    WAREHOUSE_CTES
    + "SELECT zip_code, average_yearly_bill, average_yearly_kwh, utility_name, service_type, ownership "
    "FROM utility_metrics"
)

BUILD_UTILITY_DIM = WAREHOUSE_CTES + "SELECT zip_code, utility_name, ownership, service_type FROM utility_metrics"

BUILD_UTILITY_RATES = (
    WAREHOUSE_CTES
    + """
SELECT DISTINCT b.zip AS zip_code, s.utility_number, s.utility_name, s.service_type, s.ownership, b.res_rate,
       s.rev * 1000 / NULLIF(s.cust, 0) AS average_yearly_bill,
       s.mwh * 1000 / NULLIF(s.cust, 0) AS average_yearly_kwh,
       (s.rev * 1000 / NULLIF(s.cust, 0)) / NULLIF(s.mwh * 1000 / NULLIF(s.cust, 0), 0) AS implied_price
FROM sales s JOIN bridge b ON b.eiaid = s.utility_number
"""
)

BUILD_CENSUS_METRICS = WAREHOUSE_CTES + "SELECT * FROM census_metrics"

BUILD_ROOF_METRICS = WAREHOUSE_CTES + "SELECT * FROM roof_metrics"

BUILD_FACT = WAREHOUSE_CTES + "SELECT * FROM fact"

BUILD_FACT_INNER = WAREHOUSE_CTES + (
    "SELECT * FROM fact WHERE zip_code IN (SELECT zip_code FROM utility_metrics) "
    "AND zip_code IN (SELECT zip_code FROM install_metrics) "
    "AND zip_code IN (SELECT zip_code FROM census_metrics) "
    "AND zip_code IN (SELECT zip_code FROM roof_metrics)"
)

JOIN_OUTER_ANCHORED = (
    WAREHOUSE_CTES
    + """,
rates AS (
  SELECT DISTINCT b.zip AS zip_code, s.utility_number, s.utility_name, s.service_type, s.ownership, b.res_rate,
         s.rev * 1000 / NULLIF(s.cust, 0) AS average_yearly_bill,
         s.mwh * 1000 / NULLIF(s.cust, 0) AS average_yearly_kwh,
         (s.rev * 1000 / NULLIF(s.cust, 0)) / NULLIF(s.mwh * 1000 / NULLIF(s.cust, 0), 0) AS implied_price
  FROM sales s JOIN bridge b ON b.eiaid = s.utility_number
)
SELECT coalesce(e.zip_code, i.zip_code, c.zip_code, r.zip_code) AS full_zip,
       r.percent_qualified AS percent_qualified_bldgs, r.number_of_panels_total AS number_potential_panels,
       r.kw_median, r.potential_installs, c.median_income, c.median_age, c.occupied_housing_units,
       c.owner_occupied_housing_units, c.family_homes, c.bachelors_degree_2 AS collegiates, c.moved_recently,
       e.average_yearly_bill AS average_yearly_electric_bill, e.average_yearly_kwh AS average_yearly_kwh_used,
       i.battery_system_fraction, i.mean_annual_feedin_tariff
FROM roof_metrics r
FULL JOIN census_metrics c ON r.zip_code = c.zip_code
FULL JOIN install_metrics i ON r.zip_code = i.zip_code
FULL JOIN rates e ON r.zip_code = e.zip_code
"""
)

TOP_ZIPS_BY_INSTALLS = WAREHOUSE_CTES + """
SELECT CAST(sum(potential_installs) AS BIGINT) AS potential, zip_code
FROM fact WHERE potential_installs IS NOT NULL
GROUP BY zip_code ORDER BY potential DESC, zip_code LIMIT 100
"""

TOP_CITIES_BY_INSTALLS = WAREHOUSE_CTES + "SELECT * FROM top_cities ORDER BY potential_installs DESC, city_name, state_name"

TOP_CITIES_BY_KW = WAREHOUSE_CTES + """
SELECT city_name, state_name, sum(kw_median) AS solar_potential
FROM city_facts WHERE kw_median IS NOT NULL
GROUP BY city_name, state_name
ORDER BY solar_potential DESC, city_name, state_name LIMIT 100
"""

TOP_N_COHORT = WAREHOUSE_CTES + "SELECT * FROM cohort ORDER BY rank"

COHORT_AVERAGE_BILL = WAREHOUSE_CTES + "SELECT * FROM cohort_bill"

COHORT_AVERAGE_INCOME = WAREHOUSE_CTES + (
    "SELECT * FROM cohort_income ORDER BY average_median_income DESC, city_name, state_name"
)

COHORT_TOP_MANUFACTURER = WAREHOUSE_CTES + """,
votes AS (
  SELECT f.city_name || ', ' || f.state_name AS city_state, d.installer_primary_module_manufacturer AS vote
  FROM city_facts f JOIN installer_dim d ON d.installer_id = f.primary_installer_id
  WHERE (f.city_name, f.state_name) IN (SELECT (city_name, state_name) FROM cohort)
    AND d.installer_primary_module_manufacturer IS NOT NULL
    AND d.installer_primary_module_manufacturer <> '-9999'
)
SELECT city_state, vote AS module_manufacturer FROM (
  SELECT city_state, vote, row_number() OVER (PARTITION BY city_state ORDER BY count(*) DESC, vote) AS r
  FROM votes GROUP BY city_state, vote
) WHERE r = 1
"""

COHORT_BILL_IN_RANK_ORDER = WAREHOUSE_CTES + """
SELECT c.rank, c.city_name || ', ' || c.state_name AS city_state, b.average_bill
FROM cohort c LEFT JOIN cohort_bill b ON b.city_name = c.city_name AND b.state_name = c.state_name
ORDER BY c.rank
"""

COHORT_INCOME_IN_RANK_ORDER = WAREHOUSE_CTES + """
SELECT c.rank, c.city_name || ', ' || c.state_name AS city_state, i.average_median_income
FROM cohort c LEFT JOIN cohort_income i ON i.city_name = c.city_name AND i.state_name = c.state_name
ORDER BY c.rank
"""

CITY_MARKET_SCORECARD = WAREHOUSE_CTES + """,
votes AS (
  SELECT f.city_name, f.state_name, d.installer_primary_module_manufacturer AS vote
  FROM city_facts f JOIN installer_dim d ON d.installer_id = f.primary_installer_id
  WHERE d.installer_primary_module_manufacturer IS NOT NULL AND d.installer_primary_module_manufacturer <> '-9999'
),
top_vote AS (
  SELECT city_name, state_name, vote FROM (
    SELECT city_name, state_name, vote,
           row_number() OVER (PARTITION BY city_name, state_name ORDER BY count(*) DESC, vote) AS r
    FROM votes GROUP BY city_name, state_name, vote
  ) WHERE r = 1
)
SELECT a.city_name, a.state_name, a.potential_installs, a.solar_potential, a.average_bill,
       a.average_median_income, t.vote AS module_manufacturer, a.zip_rows
FROM (
  SELECT city_name, state_name, CAST(sum(potential_installs) AS BIGINT) AS potential_installs,
         sum(kw_median) AS solar_potential, avg(average_yearly_electric_bill) AS average_bill,
         avg(median_income) AS average_median_income, count(*) AS zip_rows
  FROM city_facts GROUP BY city_name, state_name
) a
LEFT JOIN top_vote t ON t.city_name = a.city_name AND t.state_name = a.state_name
"""

# --------------------------------------------------------------------------- source profiles and checks

_RAW_KEYS = """
raw_keys AS (
  SELECT 'zip_directory' AS source, CAST(zipcode AS VARCHAR) AS key FROM zip_directory
  UNION ALL SELECT 'installs', zip_code FROM installs
  UNION ALL SELECT 'utility_zips', CAST(zip AS VARCHAR) FROM utility_zips
  UNION ALL SELECT 'census_zip', geo_id FROM census_zip
  UNION ALL SELECT 'roof_potential', region_name FROM roof_potential
)"""

SOURCE_KEY_COUNTS = f"""
WITH {_RAW_KEYS}
SELECT source, count(*) AS rows, count(DISTINCT key) AS distinct_keys,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) - count(DISTINCT key) - count(*) FILTER (WHERE key IS NULL) AS repeated_key_rows
FROM raw_keys GROUP BY source
"""

CHECK_KEY_SHAPE_RAW = f"""
WITH {_RAW_KEYS}
SELECT source, count(*) AS rows,
       count(DISTINCT CASE WHEN length(key) = 5 THEN key END) AS five_char_keys,
       count(DISTINCT CASE WHEN length(key) = 5 THEN key END) = count(*) AS passed
FROM raw_keys WHERE source <> 'zip_directory' GROUP BY source
"""

INSTALL_VALUE_COUNTS = """
SELECT column_name, value, count(*) AS rows FROM (
  SELECT 'installer_name' AS column_name, installer_name AS value FROM installs
  UNION ALL SELECT 'module_manufacturer_1', module_manufacturer_1 FROM installs
  UNION ALL SELECT 'module_manufacturer_2', module_manufacturer_2 FROM installs
  UNION ALL SELECT 'module_manufacturer_3', module_manufacturer_3 FROM installs
  UNION ALL SELECT 'customer_segment', customer_segment FROM installs
  UNION ALL SELECT 'self_installed', CAST(self_installed AS VARCHAR) FROM installs
) WHERE value IS NOT NULL
GROUP BY column_name, value
ORDER BY column_name, rows DESC, value
"""

INSTALL_SURVEY_COUNTS = """
SELECT count(*) AS rows,
       count(DISTINCT zip_code) + max(CASE WHEN zip_code IS NULL THEN 1 ELSE 0 END) AS distinct_zip_codes,
       count(*) FILTER (WHERE customer_segment = 'RES') AS residential,
       count(*) FILTER (WHERE self_installed = 1) AS self_installed,
       count(*) FILTER (WHERE self_installed = -9999 AND installer_name = '-9999') AS missing_installer_and_self
FROM installs
"""

BRIDGE_DUPLICATE_ROWS = """
SELECT count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM utility_zips)) AS duplicate_rows,
       count(DISTINCT zip) AS distinct_zips
FROM utility_zips
"""

DEDUPE_BRIDGE = "SELECT DISTINCT * FROM utility_zips"

ROOF_DUPLICATE_KEYS = """
SELECT region_name, percent_covered, occurrences, coalesce(percent_covered > 5, false) AS kept
FROM (SELECT *, count(*) OVER (PARTITION BY region_name) AS occurrences FROM roof_potential WHERE region_name IS NOT NULL)
WHERE occurrences > 1
"""

ZIP_DIRECTORY_COUNTS = """
SELECT count(*) AS rows, count(DISTINCT zipcode) AS distinct_zips,
       count(*) FILTER (WHERE decommissioned) AS decommissioned,
       count(*) FILTER (WHERE zipcode < 10000) AS leading_zero
FROM zip_directory
"""

ORPHAN_ZIPS_BY_SOURCE = f"""
WITH valid AS (
  SELECT {_zip_text('zipcode')} AS zip_code FROM zip_directory WHERE {_ACTIVE}
),
keys AS (
  SELECT 'installs' AS source, {_survey_zip('zip_code')} AS key FROM installs
  UNION ALL SELECT 'utility_zips', {_zip_text('zip')} FROM utility_zips
  UNION ALL SELECT 'census_zip', geo_id FROM census_zip
  UNION ALL SELECT 'roof_potential', region_name FROM roof_potential
)
SELECT source, count(DISTINCT key) AS distinct_keys,
       count(DISTINCT CASE WHEN key NOT IN (SELECT zip_code FROM valid) THEN key END) AS orphan_keys,
       count(*) FILTER (WHERE key IS NULL OR key NOT IN (SELECT zip_code FROM valid)) AS orphan_rows
FROM keys GROUP BY source
"""

ZIP_SOURCE_COVERAGE = WAREHOUSE_CTES + """
SELECT zip_code IN (SELECT zip_code FROM utility_metrics) AS in_utility,
       zip_code IN (SELECT zip_code FROM install_metrics) AS in_installs,
       zip_code IN (SELECT zip_code FROM census_metrics) AS in_census,
       zip_code IN (SELECT zip_code FROM roof_metrics) AS in_roofs,
       count(*) AS zips
FROM (SELECT DISTINCT zip_code FROM fact)
GROUP BY ALL
"""


def _null_profile_sql() -> str:
    from zipmart.schemas import FACT, SOURCES

    parts = []
    tables = [(name, name, schema) for name, schema in SOURCES.items()] + [("build_fact", "fact", FACT)]
    for label, relation, schema in tables:
        for field in schema.fields:
            parts.append(
                f"SELECT '{label}' AS table_name, '{field.name}' AS column_name, "
                f"'{field.dataType.simpleString()}' AS data_type, count(*) AS rows, "
                f"count({field.name}) AS non_null FROM {relation}"
            )
    return WAREHOUSE_CTES + "\nUNION ALL\n".join(parts)


PROFILE_NULLS = _null_profile_sql()


def _numeric_profile_sql() -> str:
    from zipmart.schemas import FACT_COLUMNS

    parts = []
    for position, column in enumerate(c for c in FACT_COLUMNS if c != "zip_code"):
        v = f"CAST({column} AS DOUBLE)"
        parts.append(
            f"SELECT {position} AS position, '{column}' AS column_name, count({v}) AS count, avg({v}) AS mean, "
            f"stddev_samp({v}) AS stddev, min({v}) AS min, quantile_cont({v}, 0.25) AS q25, "
            f"quantile_cont({v}, 0.5) AS median, quantile_cont({v}, 0.75) AS q75, max({v}) AS max FROM fact"
        )
    body = "\nUNION ALL\n".join(parts)
    return (
        WAREHOUSE_CTES
        + f", profile AS ({body})\nSELECT column_name, count, mean, stddev, min, q25, median, q75, max "
        "FROM profile ORDER BY position"
    )


PROFILE_FACT_NUMERIC = _numeric_profile_sql()

DESCRIBE_SOURCE_COLUMNS = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                      WHEN 'TIMESTAMP' THEN 'timestamp' ELSE lower(data_type) END AS data_type,
       is_nullable = 'YES' AS nullable
FROM information_schema.columns
WHERE table_name IN ('zip_directory', 'installs', 'utility_zips', 'utility_sales', 'census_zip', 'roof_potential')
"""

QUALITY_REPORT = WAREHOUSE_CTES + """,
shapes AS (
  SELECT 'roofs' AS subject, zip_code FROM roof_metrics
  UNION ALL SELECT 'census', zip_code FROM census_metrics
  UNION ALL SELECT 'installs', zip_code FROM install_metrics
  UNION ALL SELECT 'utility', zip_code FROM utility_metrics
)
SELECT 'key_shape' AS "check", subject,
       count(DISTINCT CASE WHEN length(zip_code) = 5 THEN zip_code END) AS observed, count(*) AS expected,
       count(DISTINCT CASE WHEN length(zip_code) = 5 THEN zip_code END) = count(*) AS passed
FROM shapes GROUP BY subject
UNION ALL
SELECT 'key_ceiling', 'all_sources', count(DISTINCT zip_code), 41859, count(DISTINCT zip_code) <= 41859 FROM shapes
UNION ALL
SELECT 'referential', 'fact', count(DISTINCT zip_code), 0, count(DISTINCT zip_code) = 0
FROM fact WHERE zip_code NOT IN (SELECT zip_code FROM zip_dim)
"""

CHECK_STAR_KEYS = WAREHOUSE_CTES + """
SELECT 'primary_key' AS rule, 'solar_metrics' AS table_name, 'id' AS column_name,
       count(*) AS rows, count(*) AS non_null, count(*) AS distinct_values, true AS passed FROM fact
UNION ALL
SELECT 'primary_key', 'zipcodes', 'zip_code', count(*), count(zip_code), count(DISTINCT zip_code),
       count(*) = count(zip_code) AND count(zip_code) = count(DISTINCT zip_code) FROM zip_dim
UNION ALL
SELECT 'primary_key', 'utility', 'zip_code', count(*), count(zip_code), count(DISTINCT zip_code),
       count(*) = count(zip_code) AND count(zip_code) = count(DISTINCT zip_code) FROM utility_metrics
UNION ALL
SELECT 'primary_key', 'installer', 'installer_id', count(*), count(installer_id), count(DISTINCT installer_id),
       count(*) = count(installer_id) AND count(installer_id) = count(DISTINCT installer_id) FROM installer_dim
UNION ALL
SELECT 'not_null', 'solar_metrics', 'zip_code', count(*), count(zip_code), count(DISTINCT zip_code),
       count(*) = count(zip_code) FROM fact
"""

CHECK_JOIN_FANOUT = (
    JOIN_OUTER_ANCHORED.replace("SELECT coalesce(e.zip_code", ",\nanchored AS (SELECT coalesce(e.zip_code", 1).rstrip()
    + """
)
SELECT 'anchored' AS subject, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM anchored)) AS distinct_rows,
       count(DISTINCT full_zip) AS distinct_keys, count(*) > count(DISTINCT full_zip) AS fanned_out
FROM anchored
UNION ALL
SELECT 'fact', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM fact)), count(DISTINCT zip_code),
       count(*) > count(DISTINCT zip_code)
FROM fact
"""
)

INSTALLER_MARKET_SHARE = WAREHOUSE_CTES + """,
primaries AS (SELECT DISTINCT zip_code, primary_installer_id FROM fact WHERE primary_installer_id IS NOT NULL)
SELECT p.primary_installer_id AS installer_id, d.installer_name, count(*) AS zips,
       count(*) / (SELECT count(*) FROM primaries) AS share
FROM primaries p JOIN installer_dim d ON d.installer_id = p.primary_installer_id
GROUP BY p.primary_installer_id, d.installer_name
ORDER BY zips DESC, d.installer_name
"""

CITY_COMPETITION_BY_YEAR = WAREHOUSE_CTES + """,
placed AS (
  SELECT DISTINCT z.city_name, z.state_name, CAST(year(s.installation_date) AS INTEGER) AS year, s.system_id,
         NULLIF(s.installer_name, '-9999') AS installer
  FROM survey_valid s JOIN zip_dim z USING (zip_code) WHERE s.installation_date IS NOT NULL
)
SELECT city_name, state_name, year, count(DISTINCT system_id) AS systems, count(DISTINCT installer) AS installers,
       count(DISTINCT installer) FILTER (NOT EXISTS (
         SELECT 1 FROM placed e WHERE e.city_name = p.city_name AND e.state_name IS NOT DISTINCT FROM p.state_name
           AND e.installer = p.installer AND e.year < p.year)) AS new_installers
FROM placed p GROUP BY ALL"""

CITY_UTILITY_RATES = WAREHOUSE_CTES + """
SELECT city_name, state_name, 1000 * sum(rev) / NULLIF(sum(cust), 0) AS average_yearly_bill,
       1000 * sum(mwh) / NULLIF(sum(cust), 0) AS average_yearly_kwh,
       (1000 * sum(rev) / NULLIF(sum(cust), 0)) / NULLIF(1000 * sum(mwh) / NULLIF(sum(cust), 0), 0) AS implied_price
FROM pairs JOIN zip_dim USING (zip_code) GROUP BY city_name, state_name"""

LOAD_INSTALL_FACT = WAREHOUSE_CTES + """,
makers AS (
  SELECT module_manufacturer_1, row_number() OVER (ORDER BY module_manufacturer_1) - 1 AS manufacturer_id
  FROM (SELECT DISTINCT module_manufacturer_1 FROM survey_valid WHERE module_manufacturer_1 IS NOT NULL)
)
SELECT DISTINCT system_id, zip_code, installation_date, installer_id, manufacturer_id,
       NULLIF(module_model_1, '-9999') AS module_model_id, NULLIF(module_efficiency_1, -9999) AS module_efficiency,
       NULLIF(feedin_tariff, -9999) AS feedin_tariff
FROM survey_valid LEFT JOIN installer_dim USING (installer_name) LEFT JOIN makers USING (module_manufacturer_1)"""

_MEASURES = {
    "median_age": "median_age",
    "median_income": "median_income",
    "owner_share": "owner_occupied_housing_units / NULLIF(occupied_housing_units, 0)",
    "graduate_share": "bachelors_degree_2 / NULLIF(total_pop, 0)",
    "mover_share": "moved_recently / NULLIF(total_pop, 0)",
}

ADOPTION_BY_DEMOGRAPHICS = WAREHOUSE_CTES + f""",
zips AS (
  SELECT c.*, p.total_pop, s.systems / c.family_homes AS adoption
  FROM census_metrics c JOIN census_zip p ON p.geo_id = c.zip_code
  JOIN (SELECT zip_code, count(DISTINCT system_id) FILTER (customer_segment = 'RES') AS systems
        FROM survey_valid GROUP BY zip_code) s ON s.zip_code = c.zip_code
  WHERE c.family_homes > 0
),
cells AS ({" UNION ALL ".join(f"SELECT '{m}' AS measure, adoption, {e} AS value FROM zips" for m, e in _MEASURES.items())}),
ranked AS (
  SELECT measure,
         rank() OVER (PARTITION BY measure ORDER BY value) + (count(*) OVER (PARTITION BY measure, value) - 1) / 2 AS x,
         rank() OVER (PARTITION BY measure ORDER BY adoption) + (count(*) OVER (PARTITION BY measure, adoption) - 1) / 2 AS y
  FROM cells WHERE value IS NOT NULL
)
SELECT m.measure, count(x) AS zips,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM (SELECT unnest({list(_MEASURES)}) AS measure) m LEFT JOIN ranked USING (measure) GROUP BY m.measure"""

MATCH_INSTALLER_NAMES = r"""
WITH named AS (
  SELECT installer_name, system_id, upper(trim(regexp_replace(installer_name, '[\s\x0b\x{85}\p{Z}]+', ' ', 'g'))) AS company
  FROM installs WHERE installer_name <> '-9999'
),
names AS (SELECT company, installer_name, count(DISTINCT system_id) AS name_systems FROM named GROUP BY ALL)
SELECT installer_name, name_systems,
       first_value(installer_name) OVER (PARTITION BY company ORDER BY name_systems DESC, installer_name) AS company_name,
       company_systems
FROM names JOIN (SELECT company, count(DISTINCT system_id) AS company_systems FROM named GROUP BY company) USING (company)"""

RANK_OFFICE_SITES = WAREHOUSE_CTES + """,
sites AS (
  SELECT zip_code, radians(latitude) AS lat, radians(longitude) AS lng, potential
  FROM zip_dim LEFT JOIN (SELECT zip_code, sum(potential_installs) AS potential FROM roof_metrics GROUP BY zip_code) USING (zip_code)
  WHERE NOT isnan(latitude) AND NOT isnan(longitude)
),
reach AS (
  SELECT a.zip_code, count(*) AS zips_in_reach, CAST(sum(b.potential) AS BIGINT) AS potential_installs
  FROM sites a JOIN sites b ON a.zip_code = b.zip_code
    OR 6371 * acos(least(1, sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lng - b.lng))) <= 50
  GROUP BY a.zip_code
)
SELECT CAST(row_number() OVER (ORDER BY potential_installs DESC NULLS LAST, zip_code) AS INTEGER) AS rank, *
FROM reach"""

ZIP_SOLAR_SAVINGS = WAREHOUSE_CTES + """,
yields AS (
  SELECT r.region_name AS zip_code,
         sum(yearly_sunlight_kwh_total) FILTER (kw_total IS NOT NULL)
           / NULLIF(sum(kw_total) FILTER (yearly_sunlight_kwh_total IS NOT NULL), 0) AS kwh_per_kw
  FROM (SELECT *, count(*) OVER (PARTITION BY region_name) AS occurrences FROM roof_potential) r
  WHERE (occurrences = 1 OR percent_covered > 5) AND region_name IN (SELECT zip_code FROM valid)
  GROUP BY region_name
),
costs AS (
  SELECT zip_code, median(total_installed_price / system_size_kw) AS cost_per_kw
  FROM (SELECT DISTINCT * FROM survey_valid)
  WHERE customer_segment = 'RES' AND total_installed_price > 0 AND system_size_kw > 0
  GROUP BY zip_code
),
savings AS (
  SELECT zip_code, kwh_per_kw, average_yearly_bill / NULLIF(average_yearly_kwh, 0) AS price_per_kwh,
         kwh_per_kw * price_per_kwh AS yearly_saving_per_kw, cost_per_kw
  FROM yields LEFT JOIN utility_metrics USING (zip_code) LEFT JOIN costs USING (zip_code)
)
SELECT *, CASE WHEN yearly_saving_per_kw > 0 THEN cost_per_kw / yearly_saving_per_kw END AS payback_years FROM savings"""
