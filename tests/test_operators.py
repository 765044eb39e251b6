"""Edge cases of the operators on small frames built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from zipmart.functions import (
    add_all,
    city_label,
    is_text_sentinel,
    null_sentinels,
    number_from_text,
    sentinel_as_zero,
    strict_long,
    zip_from_int,
    zip_from_text,
)
from zipmart.operators import quality
from zipmart.operators.aggregates import duplicate_row_counts, mode, ratio_of_sums
from zipmart.operators.indexing import dense_index
from zipmart.operators.keys import drop_valid, keep_valid, valid_zip_keys
from zipmart.operators.ranking import top_k, with_rank
from zipmart.plans import analytics, extract
from zipmart.plans.fact import build_fact, join_outer_anchored
from zipmart.schemas import FACT


def values(df, col="v"):
    return [r[col] for r in df.collect()]


def test_zip_from_int_pads_short_and_keeps_long(spark):
    df = spark.createDataFrame([(501,), (94110,), (123456,), (None,)], "z long")
    assert values(df.select(zip_from_int(F.col("z")).alias("v"))) == ["00501", "94110", "123456", None]


def test_zip_from_text_strips_cuts_and_pads(spark):
    raw = ["\t2134 ", "94110-1234", "2134-1234", "-9999", " 9 4 1 1 0 ", "941101234", "", None]
    df = spark.createDataFrame([(z,) for z in raw], "z string")
    got = values(df.select(zip_from_text(F.col("z")).alias("v")))
    assert got == ["02134", "94110", "2134-", "-9999", "94110", "94110", "00000", None]


def test_zip_from_text_is_idempotent(spark):
    raw = ["\t2134 ", "94110-1234", "123", "00501"]
    df = spark.createDataFrame([(z,) for z in raw], "z string")
    once = df.select(zip_from_text(F.col("z")).alias("z"))
    twice = once.select(zip_from_text(F.col("z")).alias("z"))
    assert values(once, "z") == values(twice, "z")


def test_null_sentinels_by_type(spark):
    df = spark.createDataFrame(
        [(-9999, "-9999", -9999.0, "."), (1, "a", 1.5, "1.5"), (None, None, None, None)],
        "n long, s string, d double, t string",
    )
    rows = null_sentinels(df).collect()
    assert tuple(rows[0]) == (None, None, None, ".")
    assert tuple(rows[1]) == (1, "a", 1.5, "1.5")
    assert df.columns == null_sentinels(df).columns


def test_sentinel_as_zero_in_a_mean(spark):
    df = spark.createDataFrame([(1,), (0,), (-9999,), (-9999,), (None,)], "b long")
    assert df.agg(F.avg(sentinel_as_zero(F.col("b")))).first()[0] == 0.25


def test_text_sentinel_filter_keeps_null_out_of_votes(spark):
    df = spark.createDataFrame([("-9999",), (None,), ("a",)], "v string")
    assert values(df.where(~is_text_sentinel(F.col("v")))) == [None, "a"]


def test_number_from_text_nulls_the_dot(spark):
    df = spark.createDataFrame([(".",), ("1.5",), (None,), ("-3",)], "v string")
    assert values(df.select(number_from_text(F.col("v")).alias("v"))) == [None, 1.5, None, -3.0]


def test_strict_long_rejects_fractions(spark):
    ok = spark.createDataFrame([("12.0",), (None,), ("7",)], "v string")
    assert values(ok.select(strict_long(F.col("v")).alias("v"))) == [12, None, 7]
    bad = spark.createDataFrame([("2.7",)], "v string")
    with pytest.raises(Exception):
        bad.select(strict_long(F.col("v")).alias("v")).collect()


def test_add_all_is_null_if_any_term_is(spark):
    df = spark.createDataFrame([(10, 5, None, 1), (1, 2, 3, 4)], "a long, b long, c long, d long")
    got = values(df.select(add_all(*[F.col(c) for c in "abcd"]).alias("v")))
    assert got == [None, 10]


def test_city_label_is_null_if_a_part_is(spark):
    df = spark.createDataFrame([("Austin", "TX"), ("Nowhere", None)], "c string, s string")
    assert values(df.select(city_label(F.col("c"), F.col("s")).alias("v"))) == ["Austin, TX", None]


def test_mode_ties_to_smallest_and_all_null_is_null(spark):
    df = spark.createDataFrame(
        [(1, "b"), (1, "b"), (1, "a"), (1, "a"), (1, None), (1, None), (1, None), (2, None), (3, "Z"), (3, "a")],
        "k int, v string",
    )
    got = {r.k: r.m for r in df.groupBy("k").agg(mode("v").alias("m")).collect()}
    assert got == {1: "a", 2: None, 3: "Z"}


def test_modes_are_independent(spark):
    df = spark.createDataFrame([("a", "y"), ("a", "z"), ("b", "x"), ("c", "x")], "p string, q string")
    row = df.agg(mode("p").alias("p"), mode("q").alias("q")).first()
    assert (row.p, row.q) == ("a", "x")


def test_ratio_of_sums_is_not_a_mean_of_ratios(spark):
    df = spark.createDataFrame([(1, 100.0, 100.0), (1, 900.0, 300.0)], "k int, r double, c double")
    assert df.groupBy("k").agg(ratio_of_sums("r", "c", 1000.0).alias("v")).first().v == 2500000.0 / 1000


def test_ratio_of_sums_skips_nulls_and_zero_denominator(spark):
    df = spark.createDataFrame(
        [(1, 100.0, 100.0), (1, None, 100.0), (2, 100.0, 0.0)], "k int, r double, c double"
    )
    got = {r.k: r.v for r in df.groupBy("k").agg(ratio_of_sums("r", "c").alias("v")).collect()}
    assert got == {1: 0.5, 2: None}


def test_resolve_duplicate_keys_by_coverage(spark):
    rows = [("A", 2.0), ("B", 90.0), ("B", 1.0), ("C", 5.0), ("C", 3.0), ("D", 60.0), ("D", 40.0), (None, 50.0)]
    df = spark.createDataFrame(rows, "region_name string, percent_covered double")
    kept = sorted((r.region_name, r.percent_covered) for r in extract.resolve_duplicate_keys(df).collect())
    assert kept == [("A", 2.0), ("B", 90.0), ("D", 40.0), ("D", 60.0)]


def test_dense_index_numbers_in_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("A",), ("-9999",), ("é",), ("a ",)], "name string").repartition(3)
    got = {r.name: r.id for r in dense_index(df, ["name"], "id").collect()}
    assert got == {"-9999": 0, "A": 1, "a ": 2, "b": 3, "é": 4}


def test_dense_index_over_many_partitions_is_dense(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    rows = dense_index(df, ["k"], "id", first=10).collect()
    assert sorted(r.id for r in rows) == list(range(10, 5010))
    assert all(r.id == r.k + 10 for r in rows)


def test_keep_valid_drops_nulls_and_orphans(spark):
    # A made-up directory: decommission flags invented for the test.
    directory = spark.createDataFrame(
        [(501, False), (94110, True), (2134, None)], "zipcode long, decommissioned boolean"
    )
    rows = spark.createDataFrame([("00501",), ("94110",), ("02134",), (None,), ("99999",)], "z string")
    kept = values(keep_valid(rows, "z", valid_zip_keys(directory)), "z")
    assert sorted(kept) == ["00501", "02134"]
    dropped = values(drop_valid(rows, "z", valid_zip_keys(directory)), "z")
    assert sorted(dropped, key=repr) == sorted([None, "94110", "99999"], key=repr)


def _per_zip(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "zip_code string")


def test_full_outer_merge_coalesces_the_key(spark):
    u = _per_zip(spark, ["1"]).select("zip_code", F.lit(1.0).alias("average_yearly_bill"), F.lit(2.0).alias("average_yearly_kwh"))
    i = _per_zip(spark, ["2"]).select(
        "zip_code",
        F.lit(1).cast("long").alias("primary_installer_id"),
        F.lit(0.5).alias("battery_system_fraction"),
        F.lit(0.0).alias("mean_annual_feedin_tariff"),
    )
    c = _per_zip(spark, ["2", "3"]).select(
        "zip_code",
        *[F.lit(None).cast(t).alias(n) for n, t in [
            ("median_income", "double"), ("median_age", "double"), ("occupied_housing_units", "long"),
            ("owner_occupied_housing_units", "long"), ("family_homes", "long"), ("bachelors_degree_2", "long"),
            ("moved_recently", "long")]],
    )
    r = _per_zip(spark, ["3"]).select(
        "zip_code",
        F.lit(50.0).alias("percent_qualified"),
        F.lit(10).cast("long").alias("number_of_panels_total"),
        F.lit(5.0).alias("kw_median"),
        F.lit(-2).cast("long").alias("potential_installs"),
    )
    fact = build_fact(u, i, c, r)
    assert sorted(values(fact, "zip_code")) == ["1", "2", "3"]
    anchored = join_outer_anchored(
        r.withColumn("percent_covered", F.lit(1.0)),
        c,
        i,
        u.select("zip_code", "average_yearly_bill", "average_yearly_kwh"),
    )
    # Anchored on the roof key: census 2 and installs 2 never meet, so ZIP 2 appears twice.
    assert sorted(values(anchored, "full_zip")) == ["1", "2", "2", "3"]


def test_top_k_breaks_ties_by_keys(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "k string, m long")
    assert [r.k for r in top_k(df, "m", ["k"], 3).collect()] == ["c", "a", "b"]
    ranked = with_rank(top_k(df, "m", ["k"], 3), "m", ["k"]).orderBy("rank").collect()
    assert [(r.rank, r.k) for r in ranked] == [(1, "c"), (2, "a"), (3, "b")]


def test_cohort_keeps_same_name_in_two_states_and_quotes(spark):
    # Made-up ZIPs and figures; only the city names are real.
    zipcodes = spark.createDataFrame(
        [("00001", "SPRINGFIELD", "IL"), ("00002", "SPRINGFIELD", "MO"), ("00003", "O'FALLON", "MO")],
        "zip_code string, city_name string, state_name string",
    )
    given = spark.createDataFrame(
        [("00001", 10, 100.0), ("00002", 20, None), ("00003", 30, 300.0)],
        "zip_code string, potential_installs long, average_yearly_electric_bill double",
    )
    fact = given.select(
        *[F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FACT.fields]
    )
    cohort = analytics.top_n_cohort(fact, zipcodes).collect()
    assert [(r.rank, r.city_name, r.state_name) for r in cohort] == [
        (1, "O'FALLON", "MO"), (2, "SPRINGFIELD", "MO"), (3, "SPRINGFIELD", "IL")
    ]
    ordered = analytics.cohort_bill_in_rank_order(fact, zipcodes).collect()
    assert [(r.city_state, r.average_bill) for r in ordered] == [
        ("O'FALLON, MO", 300.0), ("SPRINGFIELD, MO", None), ("SPRINGFIELD, IL", 100.0)
    ]


def test_key_shape_check_fails_on_repeats_and_short_keys(spark):
    repeated = spark.createDataFrame([("00501",), ("00501",)], "zip_code string")
    short = spark.createDataFrame([("501",)], "zip_code string")
    empty = spark.createDataFrame([], "zip_code string")
    assert quality.check_key_shape(repeated, "zip_code", "x").first().passed is False
    assert quality.check_key_shape(short, "zip_code", "x").first().passed is False
    assert quality.check_key_shape(empty, "zip_code", "x").first().passed is True


def test_key_ceiling_passes_at_the_ceiling(spark):
    keys = spark.createDataFrame([(str(i),) for i in range(3)], "zip_code string")
    assert quality.check_key_ceiling(keys, "zip_code", 3).first().passed is True
    assert quality.check_key_ceiling(keys, "zip_code", 2).first().passed is False


def test_enforce_raises_or_warns(spark):
    keys = spark.createDataFrame([("1",), ("2",)], "zip_code string")
    rows = quality.check_key_ceiling(keys, "zip_code", 1).collect()
    with pytest.raises(quality.QualityCheckError):
        quality.enforce(rows, "raise")
    assert len(quality.enforce(rows, "warn")) == 1


def test_primary_key_rule_catches_nulls_and_repeats(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "id long")
    row = quality.key_rule(df, "t", "id", "primary_key").first()
    assert (row.rows, row.non_null, row.distinct_values, row.passed) == (3, 2, 1, False)
    empty = spark.createDataFrame([], "id long")
    assert quality.key_rule(empty, "t", "id", "primary_key").first().passed is True


def test_duplicate_row_counts_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "a")], "a long, b string")
    row = duplicate_row_counts(df).first()
    assert (row.rows, row.duplicate_rows) == (4, 2)


def test_union_and_except_keys(spark):
    from zipmart.operators.keys import except_keys, union_distinct_keys

    a = spark.createDataFrame([("1",), ("2",), (None,), ("2",)], "zip_code string")
    b = spark.createDataFrame([("2",), ("3",)], "zip_code string")
    assert sorted(values(union_distinct_keys([a, b]), "zip_code")) == ["1", "2", "3"]
    assert values(except_keys(a, b), "zip_code") == ["1"]


def test_count_distinct_can_count_null_as_a_value(spark):
    from zipmart.operators.aggregates import count_distinct

    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "v string")
    row = df.agg(count_distinct("v").alias("plain"), count_distinct("v", include_null=True).alias("with_null")).first()
    assert (row.plain, row.with_null) == (2, 3)
    no_null = spark.createDataFrame([("a",)], "v string")
    assert no_null.agg(count_distinct("v", include_null=True)).first()[0] == 1


def test_read_catalog_table_selects_and_computes(spark):
    from zipmart.sources.tables import read_catalog_table

    spark.createDataFrame([(1, 2, 3)], "a long, b long, c long").createOrReplaceTempView("three_numbers")
    row = read_catalog_table(spark, "three_numbers", {"a": "a", "b_plus_c": F.col("b") + F.col("c")}).first()
    assert row.asDict() == {"a": 1, "b_plus_c": 5}


def test_merge_by_key_rewrites_only_changed_keys(spark, scratch_dir):
    import os

    from zipmart.plans import refresh

    stored = spark.createDataFrame(
        [("00001", 1.0), ("00002", 2.0), ("00002", 2.5), ("00003", None)], "zip_code string, v double"
    )
    path = f"{scratch_dir}/keyed"
    refresh.create_keyed_table(stored, path, "zip_code", buckets=8)
    before = {d: os.path.getmtime(f"{path}/{d}") for d in os.listdir(path) if d.startswith(refresh.BUCKET)}
    fresh = spark.createDataFrame(
        [("00001", 1.0), ("00002", 2.0), ("00003", 3.0), ("00004", 4.0)], "zip_code string, v double"
    )
    changed = sorted(r.zip_code for r in refresh.merge_by_key(spark, path, fresh, "zip_code").collect())
    assert changed == ["00002", "00003", "00004"]
    merged = sorted(map(tuple, refresh.read_keyed_table(spark, path).collect()), key=repr)
    assert merged == sorted(map(tuple, fresh.collect()), key=repr)
    untouched = refresh.with_bucket(spark.createDataFrame([("00001",)], "zip_code string"), "zip_code", 8).first()
    others = {refresh.with_bucket(spark.createDataFrame([(z,)], "zip_code string"), "zip_code", 8).first()[refresh.BUCKET]
              for z in changed}
    bucket_dir = f"{refresh.BUCKET}={untouched[refresh.BUCKET]}"
    if untouched[refresh.BUCKET] not in others:
        assert os.path.getmtime(f"{path}/{bucket_dir}") == before[bucket_dir]


def test_preview_rows_head_and_tail(spark):
    from zipmart.operators.ranking import preview_rows

    df = spark.createDataFrame([(str(i),) for i in [5, 1, 4, 2, 3]], "k string")
    assert values(preview_rows(df, ["k"], 2), "k") == ["1", "2"]
    assert values(preview_rows(df, ["k"], 2, last=True), "k") == ["5", "4"]


def test_stack_by_name_fills_missing_columns(spark):
    from zipmart.operators.ranking import stack_by_name

    a = spark.createDataFrame([("1", 1.0)], "zip_code string, x double")
    b = spark.createDataFrame([(5, "2")], "y long, zip_code string")
    rows = sorted(map(tuple, stack_by_name([a, b]).select("zip_code", "x", "y").collect()))
    assert rows == [("1", 1.0, None), ("2", None, 5)]


def test_referential_check_counts_distinct_orphans(spark):
    fact = spark.createDataFrame([("00001",), ("00002",), ("00002",), ("00009",), (None,)], "zip_code string")
    dim = spark.createDataFrame([("00001",), ("00002",)], "zip_code string")
    row = quality.check_referential(fact, "zip_code", dim).first()
    assert (row.observed, row.expected, row.passed) == (1, 0, False)
    assert quality.check_referential(dim, "zip_code", dim).first().passed is True


def test_star_key_rules_report_every_rule_even_for_empty_tables(spark):
    from zipmart.plans.profiles import check_star_keys
    from zipmart.schemas import STAR

    tables = {name: spark.createDataFrame([], schema) for name, schema in STAR.items()}
    tables["installer"] = spark.createDataFrame([(0, "a", None), (0, "b", None)], STAR["installer"])
    rows = {(r.rule, r.table_name, r.column_name): r for r in check_star_keys(tables).collect()}
    assert len(rows) == 5
    assert rows[("primary_key", "solar_metrics", "id")].passed is True
    assert rows[("primary_key", "solar_metrics", "id")].rows == 0
    bad = rows[("primary_key", "installer", "installer_id")]
    assert (bad.rows, bad.non_null, bad.distinct_values, bad.passed) == (2, 2, 1, False)
