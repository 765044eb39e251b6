"""Studies of the solar market: who adopts, who competes, where to open an office, what a household saves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zipmart.functions import is_text_sentinel, ratio
from zipmart.operators.indexing import dense_index
from zipmart.operators.quantiles import exact_quantiles

EARTH_RADIUS_KM = 6371.0
#: White space as Unicode defines it.
_BLANKS = r"[\t-\r\x{85}\p{Z}]+"


def _number(value: Column | str) -> Column:
    """The value as double, with NaN as null."""
    value = (F.col(value) if isinstance(value, str) else value).cast("double")
    return F.when(~F.isnan(value), value)


def is_residential() -> Column:
    return F.col("customer_segment") == "RES"


# --------------------------------------------------------------------------- adoption


def _mean_rank(value: str) -> Column:
    """Rank among the measure's ZIPs, equal values sharing the mean of theirs.

    A measure has at most one value per US ZIP code, so its window is bounded.
    """
    ordered = Window.partitionBy("measure").orderBy(value)
    return F.rank().over(ordered) + (F.count("*").over(Window.partitionBy("measure", value)) - 1) / 2


def adoption_by_demographics(census: DataFrame, survey: DataFrame) -> DataFrame:
    """Rank correlation of five demographic measures with solar systems per family home.

    ``census`` has the columns of the per-ZIP census metrics and ``total_pop``.
    Counts ZIPs with family homes and survey rows.  The correlation is null if
    either side has fewer than two different values.
    """
    systems = survey.groupBy("zip_code").agg(F.count_distinct(F.when(is_residential(), F.col("system_id"))).alias("systems"))
    measures = {
        "median_age": _number("median_age"),
        "median_income": _number("median_income"),
        "owner_share": _number(ratio(F.col("owner_occupied_housing_units"), F.col("occupied_housing_units"))),
        "graduate_share": _number(ratio(F.col("bachelors_degree_2"), F.col("total_pop"))),
        "mover_share": _number(ratio(F.col("moved_recently"), F.col("total_pop"))),
    }
    zips = census.where(_number("family_homes") > 0).join(systems, "zip_code")
    cells = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()]))
    rows = zips.select((F.col("systems") / F.col("family_homes")).alias("adoption"), cells.alias("cell")).select("adoption", "cell.*")
    ranked = rows.where("value is not null").select("measure", _mean_rank("value").alias("x"), _mean_rank("adoption").alias("y"))
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    found = ranked.groupBy("measure").agg(F.count("*").alias("zips"), F.when(varied, F.corr("x", "y")).alias("correlation"))
    names = census.sparkSession.createDataFrame([(name,) for name in measures], "measure string")
    return names.join(found, "measure", "left").select("measure", F.coalesce("zips", F.lit(0)).alias("zips"), "correlation")


# --------------------------------------------------------------------------- competitors


def match_installer_names(installs: DataFrame) -> DataFrame:
    """Each installer name beside its company: the spelling with most systems among those alike.

    Names are alike if they differ in white space and letter case only.
    Systems are told apart by ID, so repeated survey rows count once.
    """
    named = installs.where(F.col("installer_name").isNotNull() & ~is_text_sentinel(F.col("installer_name")))
    company = F.upper(F.trim(F.regexp_replace("installer_name", _BLANKS, " ")))
    pairs = named.select("installer_name", "system_id").distinct().withColumn("company", company)
    names = pairs.groupBy("company", "installer_name").agg(F.count("system_id").alias("name_systems"))
    first = F.min(F.struct((-F.col("name_systems")).alias("order"), "installer_name"))["installer_name"]
    leading = names.groupBy("company").agg(first.alias("company_name"))
    systems = pairs.select("company", "system_id").distinct().groupBy("company").agg(F.count("system_id").alias("company_systems"))
    return names.join(leading, "company").join(systems, "company").select("installer_name", "name_systems", "company_name", "company_systems")


# --------------------------------------------------------------------------- office sites


def _distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the positions of two sites (haversine formula)."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    turn = F.radians(f"{a}.longitude") - F.radians(f"{b}.longitude")
    h = F.pow(F.sin((lat_a - lat_b) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(turn / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def rank_office_sites(zip_dim: DataFrame, roofs: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """ZIPs ranked by the potential installs within ``radius_km``, whatever the city or state.

    Space is cut into cubes as wide as the radius, so a site is only compared
    with those in its own and the adjoining cubes.  That holds at the poles
    and the date line too.  Sites without a position are left out.
    """
    potential = roofs.groupBy("zip_code").agg(F.sum("potential_installs").alias("potential_installs"))
    placed = zip_dim.select("zip_code", _number("latitude").alias("latitude"), _number("longitude").alias("longitude")).dropna()
    sites = placed.join(potential, "zip_code", "left")

    lat, lng = F.radians("latitude"), F.radians("longitude")
    side = radius_km * 1.001 + 0.001  # a little wider than the radius, against rounding
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    cubes = sites.select("*", *[F.floor(EARTH_RADIUS_KM * at / side).alias(axis) for axis, at in axes.items()])
    around = cubes
    for axis in axes:
        steps = F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)]))
        around = around.withColumn(axis, steps)

    near = around.alias("a").join(cubes.alias("b"), list(axes))
    near = near.where((F.col("a.zip_code") == F.col("b.zip_code")) | (_distance_km("a", "b") <= radius_km))
    reach = near.groupBy("a.zip_code").agg(F.count("*").alias("zips_in_reach"), F.sum("b.potential_installs").alias("potential_installs"))
    ranked = dense_index(reach, [F.col("potential_installs").desc_nulls_last(), F.col("zip_code")], "rank", first=1)
    return ranked.select(F.col("rank").cast("int"), "zip_code", "zips_in_reach", "potential_installs")


# --------------------------------------------------------------------------- savings


def zip_solar_savings(roofs: DataFrame, utilities: DataFrame, survey: DataFrame) -> DataFrame:
    """Per ZIP with roof data: yearly saving and cost of one kW of panels, and the years to pay it back.

    ``roofs`` are the raw roof rows of active ZIPs and ``utilities`` the
    per-ZIP utility metrics.  The cost is the exact median of residential
    systems; a system reported several times counts once.
    """
    sunlight, size = _number("yearly_sunlight_kwh_total"), _number("kw_total")
    both = sunlight.isNotNull() & size.isNotNull()
    yields = roofs.groupBy(F.col("region_name").alias("zip_code")).agg(
        ratio(F.sum(F.when(both, sunlight)), F.sum(F.when(both, size))).alias("kwh_per_kw")
    )
    prices = utilities.select("zip_code", ratio(F.col("average_yearly_bill"), F.col("average_yearly_kwh")).alias("price_per_kwh"))
    price, kw = _number("total_installed_price"), _number("system_size_kw")
    systems = survey.where(is_residential() & (price > 0) & (kw > 0))
    systems = systems.select("zip_code", "system_id", price.alias("price"), kw.alias("kw")).distinct()
    costs = exact_quantiles(systems.select("zip_code", (F.col("price") / F.col("kw")).alias("cost")), "zip_code", "cost", {"cost_per_kw": 0.5})

    saving = F.col("kwh_per_kw") * F.col("price_per_kwh")
    joined = yields.join(prices, "zip_code", "left").join(costs, "zip_code", "left").withColumn("yearly_saving_per_kw", saving)
    payback = F.when(F.col("yearly_saving_per_kw") > 0, ratio(F.col("cost_per_kw"), F.col("yearly_saving_per_kw")))
    return joined.select("zip_code", "kwh_per_kw", "price_per_kwh", "yearly_saving_per_kw", "cost_per_kw", payback.alias("payback_years"))
