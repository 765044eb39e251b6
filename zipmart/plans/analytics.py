"""The market questions, answered over the star tables.

Every question joins the fact to the ZIP dimension on ``zip_code`` (inner, so
fact rows whose ZIP is not in the dimension do not count) and treats a city
as the exact pair ``(city_name, state_name)``.  The "cohort" is the top ten
cities by potential installs.  A cohort question is one aggregate per city
(potential installs beside the asked measure) followed by the top-ten
ranking, so the fact is read once and the cohort never leaves the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipmart.functions import city_label, is_text_sentinel, number_from_text, ratio
from zipmart.operators.aggregates import mode
from zipmart.operators.indexing import dense_index
from zipmart.operators.ranking import sort_small, stack_by_name, top_k, with_rank

CITY = ["city_name", "state_name"]
TOP_K = 100
COHORT_SIZE = 10


def city_facts(fact: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Fact rows with their city and state (inner join on ZIP)."""
    return fact.join(zipcodes.select("zip_code", *CITY), "zip_code")


def top_zips_by_installs(fact: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` ZIPs with the most summed potential installs; ties by ZIP ascending."""
    per_zip = (
        fact.where(F.col("potential_installs").isNotNull())
        .groupBy("zip_code")
        .agg(F.sum("potential_installs").alias("potential"))
    )
    return top_k(per_zip, "potential", ["zip_code"], k).select("potential", "zip_code")


def _city_sum(fact: DataFrame, zipcodes: DataFrame, measure: str, alias: str) -> DataFrame:
    rows = city_facts(fact.where(F.col(measure).isNotNull()), zipcodes)
    return rows.groupBy(*CITY).agg(F.sum(measure).alias(alias))


def top_cities_by_installs(fact: DataFrame, zipcodes: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` cities with the most summed potential installs over their ZIPs."""
    per_city = _city_sum(fact, zipcodes, "potential_installs", "potential_installs")
    return top_k(per_city, "potential_installs", CITY, k).select(*CITY, "potential_installs")


def top_cities_by_kw(fact: DataFrame, zipcodes: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` cities with the largest sum of their ZIPs' median system size (kW)."""
    per_city = _city_sum(fact, zipcodes, "kw_median", "solar_potential")
    return top_k(per_city, "solar_potential", CITY, k).select(*CITY, "solar_potential")


def _ranked_cities(per_city: DataFrame, n: int) -> DataFrame:
    """The first ``n`` cities by potential installs (cities with none left out), with their rank."""
    ranked = per_city.where(F.col("potential_installs").isNotNull())
    return with_rank(top_k(ranked, "potential_installs", CITY, n), "potential_installs", CITY)


def city_summary(fact: DataFrame, zipcodes: DataFrame, installer: DataFrame | None = None) -> DataFrame:
    """One aggregate pass over the fact per city: every market answer side by side.

    Sums and means skip nulls (null when a city has no value); with
    ``installer`` each fact row also votes for its primary installer's primary
    manufacturer ('-9999' and null are no vote).  Catalyst drops the
    aggregates a caller does not select.
    """
    rows = city_facts(fact, zipcodes)
    if installer is not None:
        rows = _manufacturer_votes(rows, installer, "left")
    measures = [
        F.sum("potential_installs").alias("potential_installs"),
        F.sum("kw_median").alias("solar_potential"),
        F.avg("average_yearly_electric_bill").alias("average_bill"),
        F.avg("median_income").alias("average_median_income"),
        F.count("*").alias("zip_rows"),
    ]
    if installer is not None:
        measures.insert(4, mode("vote").alias("module_manufacturer"))
    return rows.groupBy(*CITY).agg(*measures)


def top_n_cohort(fact: DataFrame, zipcodes: DataFrame, n: int = COHORT_SIZE) -> DataFrame:
    """The first ``n`` cities of the potential-installs ranking with their rank from 1."""
    per_city = _city_sum(fact, zipcodes, "potential_installs", "potential_installs")
    return _ranked_cities(per_city, n).select("rank", *CITY, "potential_installs")


def _cohort_answer(summary: DataFrame, measure: str, n: int = COHORT_SIZE) -> DataFrame:
    """The cohort cities (ranked) with one measure from the same per-city pass."""
    return _ranked_cities(summary, n).select("rank", *CITY, measure)


def cohort_average_bill(fact: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Unweighted mean yearly electric bill over each cohort city's ZIPs (row order open).

    Cities whose ZIPs carry no bill have no row.
    """
    answer = _cohort_answer(city_summary(fact, zipcodes), "average_bill")
    return answer.where(F.col("average_bill").isNotNull()).select(*CITY, "average_bill")


def cohort_average_income(fact: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Mean ZIP-level median income per cohort city, highest first, ties by city."""
    answer = _cohort_answer(city_summary(fact, zipcodes), "average_median_income")
    present = answer.where(F.col("average_median_income").isNotNull()).select(*CITY, "average_median_income")
    return sort_small(present, F.col("average_median_income").desc(), *CITY)


def _manufacturer_votes(rows: DataFrame, installer: DataFrame, how: str) -> DataFrame:
    """One vote per fact row: its primary installer's primary manufacturer; '-9999' and null count as no vote."""
    dim = installer.select(
        F.col("installer_id").alias("_installer_id"),
        F.col("installer_primary_module_manufacturer").alias("_vote"),
    )
    joined = rows.join(dim, F.col("primary_installer_id") == F.col("_installer_id"), how)
    vote = F.when(~is_text_sentinel(F.col("_vote")), F.col("_vote"))
    return joined.withColumn("vote", vote).drop("_installer_id", "_vote")


def cohort_top_manufacturer(fact: DataFrame, zipcodes: DataFrame, installer: DataFrame) -> DataFrame:
    """Per cohort city, the module manufacturer most often primary among its ZIPs' primary installers."""
    answer = _cohort_answer(city_summary(fact, zipcodes, installer), "module_manufacturer")
    return answer.where(F.col("module_manufacturer").isNotNull()).select(
        city_label(F.col("city_name"), F.col("state_name")).alias("city_state"), "module_manufacturer"
    )


def in_rank_order(ranked: DataFrame, measure: str) -> DataFrame:
    """Present one per-city answer of the ranked cohort in rank order (null where a city has no value)."""
    return sort_small(ranked, "rank").select(
        "rank", city_label(F.col("city_name"), F.col("state_name")).alias("city_state"), measure
    )


def cohort_bill_in_rank_order(fact: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Each cohort city's mean bill, listed in potential-installs rank order."""
    return in_rank_order(_cohort_answer(city_summary(fact, zipcodes), "average_bill"), "average_bill")


def cohort_income_in_rank_order(fact: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Each cohort city's mean median income, listed in potential-installs rank order."""
    answer = _cohort_answer(city_summary(fact, zipcodes), "average_median_income")
    return in_rank_order(answer, "average_median_income")


def city_market_scorecard(fact: DataFrame, zipcodes: DataFrame, installer: DataFrame) -> DataFrame:
    """All five market answers for every city in one aggregate pass.

    Restricted to the cohort, each column agrees with the cohort questions.
    """
    return city_summary(fact, zipcodes, installer).select(
        *CITY,
        "potential_installs",
        "solar_potential",
        "average_bill",
        "average_median_income",
        "module_manufacturer",
        "zip_rows",
    )


def installer_market_share(install_metrics: DataFrame, installer: DataFrame) -> DataFrame:
    """Per installer: the ZIPs where it is the primary installer and their share of such ZIPs.

    A competitor view for the market questions: an installer that is primary
    in many ZIPs leaves less room to new entrants.  Ordered by ZIPs
    descending, ties by installer name.
    """
    primaries = install_metrics.where(F.col("primary_installer_id").isNotNull())
    per_installer = primaries.groupBy("primary_installer_id").agg(F.count("*").alias("zips"))
    # The number of ZIPs with a primary installer, as a scalar subquery evaluated once.
    total = primaries.agg(F.count("*")).scalar()
    named = per_installer.join(
        installer.select(F.col("installer_id").alias("primary_installer_id"), "installer_name"), "primary_installer_id"
    )
    return named.select(
        F.col("primary_installer_id").alias("installer_id"),
        "installer_name",
        "zips",
        (F.col("zips") / total).alias("share"),
    ).orderBy(F.col("zips").desc(), "installer_name")


def zip_market_gap(roofs: DataFrame, survey: DataFrame) -> DataFrame:
    """ZIPs ranked by the room left for installers: roofs fit for panels less the systems already there.

    The roof table and the survey count the same systems, so the larger count is taken off.
    """
    known = roofs.where(F.col("count_qualified").isNotNull()).groupBy(F.col("region_name").alias("zip_code")).agg(
        F.sum("count_qualified").alias("qualified_roofs"), F.coalesce(F.sum("existing_installs_count"), F.lit(0)).alias("roof_installs")
    )
    systems = survey.select("zip_code", "system_id").distinct().groupBy("zip_code").agg(F.count("system_id").alias("survey_systems"))
    gaps = known.join(systems, "zip_code", "left").na.fill(0, ["survey_systems"])
    gaps = gaps.withColumn("market_gap", F.col("qualified_roofs") - F.greatest("roof_installs", "survey_systems"))
    return dense_index(gaps, [F.desc("market_gap"), "zip_code"], "rank", first=1).withColumn("rank", F.col("rank").cast("int"))


def city_roof_coverage(zipcodes: DataFrame, roofs: DataFrame, census: DataFrame) -> DataFrame:
    """Per city: ZIPs and family homes, and how many of them have roof data."""
    covered = roofs.where(F.col("potential_installs").isNotNull()).select("zip_code", F.lit(True).alias("covered")).distinct()
    homes = census.groupBy("zip_code").agg(F.sum("family_homes").alias("homes"))
    rows = zipcodes.join(covered, "zip_code", "left").join(homes, "zip_code", "left")
    total = F.sum("homes")
    with_roofs = F.when(total.isNotNull(), F.coalesce(F.sum(F.when(F.col("covered"), F.col("homes"))), F.lit(0)))
    return rows.groupBy(*CITY).agg(
        F.count("*").alias("zips"), F.count("covered").alias("roof_zips"), total.alias("family_homes"),
        with_roofs.alias("covered_family_homes"), ratio(with_roofs, total).alias("covered_share"),
    )


def utility_install_counts(installs: DataFrame, territories: DataFrame, sales: DataFrame) -> DataFrame:
    """Per utility: distinct residential systems in its territories, and per 1,000 residential customers."""
    names = territories.where(F.col("utility_number").isNotNull()).select(
        F.col("territory_name").alias("utility_service_territory"), "utility_number"
    )
    homes = installs.where(F.col("customer_segment") == "RES").select("system_id", "utility_service_territory").distinct()
    systems = homes.join(names, "utility_service_territory").select("utility_number", "system_id").distinct()
    systems = systems.groupBy("utility_number").agg(F.count("*").alias("systems"))
    reported = sales.where(F.col("utility_number").isNotNull()).groupBy("utility_number").agg(
        mode("utility_name").alias("utility_name"),
        F.sum(number_from_text(F.col("residential_customers_count"))).alias("residential_customers"),
    )
    joined = reported.join(systems, "utility_number", "full").na.fill(0, ["systems"])
    return joined.select(
        "utility_number", "utility_name", "systems", "residential_customers",
        ratio(1000 * F.col("systems"), F.col("residential_customers")).alias("systems_per_1000_customers"),
    )


def city_competition_by_year(survey: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Per city and year: systems installed, active installers, and those of them new to the city.

    ``survey`` holds cleaned rows, whose missing installer names are null.
    """
    # Years are those of UTC, whatever the session's time zone.
    year = F.year(F.convert_timezone(None, F.lit("UTC"), F.col("installation_date")))
    rows = survey.where(F.col("installation_date").isNotNull()).select("zip_code", "system_id", "installer_name", year.alias("year"))
    rows = rows.join(zipcodes.select("zip_code", *CITY), "zip_code")
    systems = rows.groupBy(*CITY, "year").agg(F.count_distinct("system_id").alias("systems"))
    # One row per installer and city, holding its few active years.
    active = rows.where(F.col("installer_name").isNotNull()).groupBy(*CITY, "installer_name").agg(F.collect_set("year").alias("years"))
    active = active.select(*CITY, F.array_min("years").alias("first"), F.explode("years").alias("year"))
    installers = active.groupBy(*CITY, "year").agg(
        F.count("*").alias("installers"), F.count_if(F.col("year") == F.col("first")).alias("new_installers")
    )
    counts = ["systems", "installers", "new_installers"]
    return stack_by_name([systems, installers]).groupBy(*CITY, "year").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])


def city_utility_rates(sales: DataFrame, bridge: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Per city: customer-weighted yearly bill and energy use of its utilities, and the price per kWh they imply.

    A report row counts once per ZIP list row of its utility in the city.
    ``sales`` holds the report's measures as numbers.
    """
    in_city = bridge.join(zipcodes.select(F.col("zip_code").alias("zip"), *CITY), "zip")
    served = in_city.groupBy(*CITY, "eiaid").agg(F.count("*").alias("_times"))
    pairs = served.join(sales, F.col("eiaid") == F.col("utility_number"))
    revenue, energy, customers = [F.sum(F.col(c) * F.col("_times")) for c in ("revenue_thousand_dollars", "sales_mwh", "customers")]
    per_city = pairs.groupBy(*CITY).agg(
        ratio(revenue, customers, 1000.0).alias("average_yearly_bill"), ratio(energy, customers, 1000.0).alias("average_yearly_kwh")
    )
    return per_city.withColumn("implied_price", ratio(F.col("average_yearly_bill"), F.col("average_yearly_kwh")))
