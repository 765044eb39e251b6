"""The market questions as Spark SQL over the loaded catalog tables.

For users who query the warehouse in SQL.  Limits and the cohort size are
named parameters bound by Spark (never pasted into the text), and the cohort
is a subquery, so it stays on the cluster.  Each returns the same rows as the
DataFrame function of the same name in :mod:`zipmart.plans.analytics`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zipmart.plans.star import Star

_CITY_FACTS = """
  SELECT f.*, z.city_name, z.state_name
  FROM {db}.solar_metrics f JOIN {db}.zipcodes z ON f.zip_code = z.zip_code
"""

TOP_ZIPS_BY_INSTALLS = """
SELECT SUM(potential_installs) AS potential, zip_code
FROM {db}.solar_metrics
WHERE potential_installs IS NOT NULL
GROUP BY zip_code
ORDER BY potential DESC, zip_code
LIMIT :k
"""

TOP_CITIES_BY_INSTALLS = f"""
SELECT city_name, state_name, SUM(potential_installs) AS potential_installs
FROM ({_CITY_FACTS}) WHERE potential_installs IS NOT NULL
GROUP BY city_name, state_name
ORDER BY potential_installs DESC, city_name, state_name
LIMIT :k
"""

TOP_CITIES_BY_KW = f"""
SELECT city_name, state_name, SUM(kw_median) AS solar_potential
FROM ({_CITY_FACTS}) WHERE kw_median IS NOT NULL
GROUP BY city_name, state_name
ORDER BY solar_potential DESC, city_name, state_name
LIMIT :k
"""

_COHORT = f"""
  SELECT city_name, state_name FROM ({_CITY_FACTS}) WHERE potential_installs IS NOT NULL
  GROUP BY city_name, state_name
  ORDER BY SUM(potential_installs) DESC, city_name, state_name
  LIMIT :cohort
"""

COHORT_AVERAGE_BILL = f"""
SELECT city_name, state_name, AVG(average_yearly_electric_bill) AS average_bill
FROM ({_CITY_FACTS})
WHERE average_yearly_electric_bill IS NOT NULL AND (city_name, state_name) IN ({_COHORT})
GROUP BY city_name, state_name
"""

COHORT_AVERAGE_INCOME = f"""
SELECT city_name, state_name, AVG(median_income) AS average_median_income
FROM ({_CITY_FACTS})
WHERE median_income IS NOT NULL AND (city_name, state_name) IN ({_COHORT})
GROUP BY city_name, state_name
ORDER BY average_median_income DESC, city_name, state_name
"""

COHORT_TOP_MANUFACTURER = f"""
SELECT concat(f.city_name, ', ', f.state_name) AS city_state,
       mode(i.installer_primary_module_manufacturer, true) AS module_manufacturer
FROM ({_CITY_FACTS}) f JOIN {{db}}.installer i ON f.primary_installer_id = i.installer_id
WHERE (f.city_name, f.state_name) IN ({_COHORT})
  AND i.installer_primary_module_manufacturer IS NOT NULL
  AND i.installer_primary_module_manufacturer <> '-9999'
GROUP BY concat(f.city_name, ', ', f.state_name)
"""

QUESTIONS = {
    "top_zips_by_installs": TOP_ZIPS_BY_INSTALLS,
    "top_cities_by_installs": TOP_CITIES_BY_INSTALLS,
    "top_cities_by_kw": TOP_CITIES_BY_KW,
    "cohort_average_bill": COHORT_AVERAGE_BILL,
    "cohort_average_income": COHORT_AVERAGE_INCOME,
    "cohort_top_manufacturer": COHORT_TOP_MANUFACTURER,
}


UTILITY_POTENTIAL = """
SELECT u.utility_name, COUNT(DISTINCT f.zip_code) AS zips, SUM(f.potential_installs) AS potential_installs,
       AVG(f.average_yearly_electric_bill) AS average_bill
FROM solar_metrics f JOIN utility u ON f.zip_code = u.zip_code
GROUP BY u.utility_name
"""


def answer(spark: SparkSession, question: str, star: Star) -> DataFrame:
    """The whole result of any SQL query on the tables of ``star``, under their own names."""
    for name, df in star.as_dict().items():
        df.createOrReplaceTempView(name)
    return spark.sql(question)


def ask(spark: SparkSession, question: str, database: str, k: int = 100, cohort: int = 10) -> DataFrame:
    """Run one market question as SQL against the star tables of ``database``."""
    text = QUESTIONS[question].replace("{db}", f"`{database}`")
    params = {name: value for name, value in (("k", k), ("cohort", cohort)) if f":{name}" in text}
    return spark.sql(text, args=params)
