"""Source profiles and ZIP checks of the warehouse.

These answer the questions asked of the raw sources before and after
cleaning: how many keys, how many repeats, how many orphans, which sources
cover which ZIPs, and whether the load keeps its key promises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipmart.functions import is_five_chars, zip_from_int, zip_from_text
from zipmart.operators import profiling, quality
from zipmart.operators.aggregates import count_distinct
from zipmart.operators.keys import flag_valid
from zipmart.operators.ranking import preview_rows, stack_by_name
from zipmart.plans.extract import with_key_occurrences
from zipmart.plans.star import PerZip
from zipmart.schemas import FACT_COLUMNS, RAW_ZIP_KEYS, STAR_KEY_RULES
from zipmart.sources.tables import Sources

SURVEY_PROFILED = [
    "installer_name",
    "module_manufacturer_1",
    "module_manufacturer_2",
    "module_manufacturer_3",
    "customer_segment",
    "self_installed",
]


def _raw_keys(sources: Sources, names: list[str]) -> DataFrame:
    tables = sources.as_dict()
    return profiling.tagged_keys({n: (tables[n], RAW_ZIP_KEYS[n]) for n in names})


def source_key_counts(sources: Sources) -> DataFrame:
    """Per raw source: rows, distinct and null ZIP keys as stored, and rows whose key repeats."""
    names = ["zip_directory", "installs", "utility_zips", "census_zip", "roof_potential"]
    counts = profiling.every_subject(profiling.key_counts(_raw_keys(sources, names)), "source", names)
    return counts.select("source", "rows", "distinct_keys", "null_keys", "repeated_key_rows")


def approx_distinct_keys(sources: Sources, relative_error: float = 0.01) -> DataFrame:
    """Per raw source: exact rows and an estimate of distinct non-null ZIP keys (sketch-based)."""
    names = ["zip_directory", "installs", "utility_zips", "census_zip", "roof_potential"]
    counts = profiling.approx_key_counts(_raw_keys(sources, names), relative_error=relative_error)
    return profiling.every_subject(counts, "source", names)


def check_key_shape_raw(sources: Sources) -> DataFrame:
    """The five-character unique-key check applied to raw keys before any cleaning."""
    names = ["installs", "utility_zips", "census_zip", "roof_potential"]
    keys = _raw_keys(sources, names)
    stats = keys.groupBy("source").agg(
        F.count("*").alias("rows"),
        F.count_distinct(F.when(is_five_chars(F.col("key")), F.col("key"))).alias("five_char_keys"),
    )
    stats = profiling.every_subject(stats, "source", names)
    return stats.select("source", "rows", "five_char_keys", (F.col("five_char_keys") == F.col("rows")).alias("passed"))


def install_value_counts(installs: DataFrame) -> DataFrame:
    """Frequency of each survey installer, manufacturer, segment and self-install value, largest first."""
    return profiling.value_counts(installs, SURVEY_PROFILED)


def install_survey_counts(installs: DataFrame) -> DataFrame:
    """Headline survey counts: rows, distinct ZIP text (null as one value), residential, self-installed."""
    return installs.agg(
        F.count("*").alias("rows"),
        count_distinct("zip_code", include_null=True).cast("long").alias("distinct_zip_codes"),
        F.count_if(F.col("customer_segment") == "RES").alias("residential"),
        F.count_if(F.col("self_installed") == 1).alias("self_installed"),
        F.count_if((F.col("self_installed") == -9999) & (F.col("installer_name") == "-9999")).alias(
            "missing_installer_and_self"
        ),
    )


def bridge_duplicate_rows(utility_zips: DataFrame) -> DataFrame:
    """Rows, fully repeated rows and distinct ZIPs of the stacked utility-to-ZIP lists."""
    profile = profiling.duplicate_profile(utility_zips, "zip")
    return profile.select("rows", "duplicate_rows", F.col("distinct_keys").alias("distinct_zips"))


def dedupe_bridge(utility_zips: DataFrame) -> DataFrame:
    """The utility-to-ZIP lists without fully repeated rows (nulls equal to nulls)."""
    return utility_zips.distinct()


def roof_duplicate_keys(roof_potential: DataFrame, min_coverage: float = 5.0) -> DataFrame:
    """Rows whose ZIP repeats, with the repeat count and whether the coverage rule keeps them."""
    counted = with_key_occurrences(roof_potential, "region_name")
    return counted.where(F.col("occurrences") > 1).select(
        "region_name",
        "percent_covered",
        "occurrences",
        F.coalesce(F.col("percent_covered") > F.lit(min_coverage), F.lit(False)).alias("kept"),
    )


def zip_directory_counts(zip_directory: DataFrame) -> DataFrame:
    """Rows, distinct ZIPs, decommissioned ZIPs and ZIPs whose text starts with a zero."""
    return zip_directory.agg(
        F.count("*").alias("rows"),
        F.count_distinct("zipcode").alias("distinct_zips"),
        F.count_if(F.col("decommissioned")).alias("decommissioned"),
        F.count_if(F.col("zipcode") < 10000).alias("leading_zero"),
    )


def orphan_zips_by_source(sources: Sources, valid: DataFrame) -> DataFrame:
    """Per source: distinct normalised keys, those outside the active directory, and rows dropped."""
    keys = profiling.tagged_keys(
        {
            "installs": (sources.installs, zip_from_text(F.col("zip_code"))),
            "utility_zips": (sources.utility_zips, zip_from_int(F.col("zip"))),
            "census_zip": (sources.census_zip, "geo_id"),
            "roof_potential": (sources.roof_potential, "region_name"),
        }
    )
    # Rows are counted per key before anything else, so the survey is neither
    # joined with the directory nor expanded per distinct count.
    per_key = flag_valid(keys.groupBy("source", "key").agg(F.count("*").alias("_rows")), "key", valid, "_valid")
    orphans = per_key.groupBy("source").agg(
        F.count("key").alias("distinct_keys"),
        F.count_if(F.col("key").isNotNull() & ~F.col("_valid")).alias("orphan_keys"),
        F.coalesce(F.sum(F.when(~F.col("_valid"), F.col("_rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
    )
    return profiling.every_subject(orphans, "source", ["installs", "utility_zips", "census_zip", "roof_potential"])


def zip_source_coverage(per_zip: PerZip) -> DataFrame:
    """For the fact's ZIPs: which of the four per-ZIP tables supply each, and ZIPs per combination.

    The fact's ZIPs are exactly the union of the four tables' ZIPs, so the
    flags come from one grouped pass over that union.
    """
    members = profiling.tagged_keys(
        {
            "utility": (per_zip.utility_metrics, "zip_code"),
            "installs": (per_zip.install_metrics, "zip_code"),
            "census": (per_zip.census_metrics, "zip_code"),
            "roofs": (per_zip.roof_metrics, "zip_code"),
        },
        key="zip_code",
    ).where(F.col("zip_code").isNotNull())
    flags = members.groupBy("zip_code").agg(
        *[F.max(F.col("source") == name).alias(f"in_{name}") for name in ("utility", "installs", "census", "roofs")]
    )
    return flags.groupBy("in_utility", "in_installs", "in_census", "in_roofs").agg(F.count("*").alias("zips"))


def profile_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: type, table rows and non-null values (markers count as values)."""
    return quality.union_all([profiling.null_profile(df, name) for name, df in tables.items()])


def profile_fact_numeric(fact: DataFrame) -> DataFrame:
    """Summary statistics of every numeric fact column in fact column order."""
    columns = [c for c in FACT_COLUMNS if c != "zip_code"]
    return profiling.numeric_profile(fact, columns)


def approx_fact_quartiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact counts and sketch-based quartiles of every numeric fact column."""
    columns = [c for c in FACT_COLUMNS if c != "zip_code"]
    return profiling.approx_quartiles(fact, columns, accuracy)


def preview_fact_rows(fact: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` fact rows with the smallest ZIP codes (text order)."""
    return preview_rows(fact, ["zip_code"], n)


def describe_source_columns(spark: SparkSession, sources: Sources, prefix: str = "zipmart_source_") -> DataFrame:
    """Each source's columns with position, type and nullability, from the catalog only.

    The sources are registered as temporary views named ``prefix + name``;
    only file footers are read, never rows.
    """
    names = []
    for name, df in sources.as_dict().items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    described = profiling.describe_columns(spark, names)
    return described.withColumn("table_name", F.substring(F.col("table_name"), len(prefix) + 1, 1 << 16))


_TOTAL = "(all)"


def quality_report(per_zip: PerZip, ceiling: int = quality.DEFAULT_ZIP_CEILING) -> DataFrame:
    """The six ZIP checks: key shape of the four per-ZIP tables, the ZIP ceiling, and referential integrity.

    One pass: the four tables' ZIPs are stacked with their subject, flagged
    against the ZIP dimension (a broadcast-sized table), and one rollup
    aggregate yields each subject's counts and the totals.  The fact holds
    exactly the ZIPs of the four tables, so its orphans are the stacked ZIPs
    missing from the dimension.
    """
    subjects = {
        "roofs": per_zip.roof_metrics,
        "census": per_zip.census_metrics,
        "installs": per_zip.install_metrics,
        "utility": per_zip.utility_metrics,
    }
    stacked = profiling.tagged_keys({s: (df, "zip_code") for s, df in subjects.items()}, tag="subject", key="zip_code")
    flagged = flag_valid(stacked, "zip_code", per_zip.zipcodes, "_in_dim")
    zip_code = F.col("zip_code")
    stats = flagged.rollup("subject").agg(
        F.grouping("subject").alias("_total"),
        F.count("*").alias("_rows"),
        F.count_distinct(F.when(is_five_chars(zip_code), zip_code)).alias("_five"),
        F.count_distinct(zip_code).alias("_distinct"),
        F.count_distinct(F.when(~F.col("_in_dim"), zip_code)).alias("_orphans"),
    )

    def check(name: str, subject: Column, observed: str, expected: Column, passed: Column) -> Column:
        return F.struct(
            F.lit(name).alias("check"),
            subject.alias("subject"),
            F.col(observed).cast("long").alias("observed"),
            expected.cast("long").alias("expected"),
            passed.alias("passed"),
        )

    # The total is one more subject; each subject has a row even without any ZIP.
    named = stats.withColumn("subject", F.when(F.col("_total") == 1, _TOTAL).otherwise(F.col("subject")))
    every = profiling.every_subject(named, "subject", [*subjects, _TOTAL])
    shape = check("key_shape", F.col("subject"), "_five", F.col("_rows"), F.col("_five") == F.col("_rows"))
    most = check("key_ceiling", F.lit("all_sources"), "_distinct", F.lit(ceiling), F.col("_distinct") <= ceiling)
    known = check("referential", F.lit("fact"), "_orphans", F.lit(0), F.col("_orphans") == 0)
    return every.select(F.inline(F.when(F.col("subject") == _TOTAL, F.array(most, known)).otherwise(F.array(shape))))


def check_star_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """The declared primary keys and not-null column of the four star tables, one row per rule.

    All rules are counted in one aggregate over the stacked key values (as
    text, which keeps distinct values distinct); the rule list is joined back
    so a table with no rows still reports, and passes.
    """
    spark = next(iter(tables.values())).sparkSession
    stacked = stack_by_name(
        [
            tables[table].select(
                F.lit(rule).alias("rule"),
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("_value"),
            )
            for rule, table, column in STAR_KEY_RULES
        ]
    )
    counts = stacked.groupBy("rule", "table_name", "column_name").agg(
        F.count("*").alias("rows"),
        F.count("_value").alias("non_null"),
        F.count_distinct("_value").alias("distinct_values"),
    )
    rules = spark.createDataFrame(STAR_KEY_RULES, "rule string, table_name string, column_name string")
    joined = rules.join(counts, ["rule", "table_name", "column_name"], "left")
    filled = joined.select(
        "rule", "table_name", "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "non_null", "distinct_values")],
    )
    primary = (F.col("rows") == F.col("non_null")) & (F.col("non_null") == F.col("distinct_values"))
    passed = F.when(F.col("rule") == "primary_key", primary).otherwise(F.col("rows") == F.col("non_null"))
    return filled.withColumn("passed", passed)


def check_join_fanout(subjects: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per merged table: rows, distinct rows, distinct keys and whether rows outnumber keys."""
    parts = []
    for subject, (df, key) in subjects.items():
        profile = profiling.duplicate_profile(df, key)
        parts.append(
            profile.select(
                F.lit(subject).alias("subject"),
                "rows",
                "distinct_rows",
                "distinct_keys",
                (F.col("rows") > F.col("distinct_keys")).alias("fanned_out"),
            )
        )
    return quality.union_all(parts)
