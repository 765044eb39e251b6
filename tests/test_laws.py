"""Relations the jobs must keep among themselves, on the generated sources and the odd copy."""

from __future__ import annotations

from tests.compare import normalise
from zipmart import jobs


def _rows(df):
    return sorted(normalise(df.collect()), key=repr)


def test_scorecard_agrees_with_the_cohort_questions(spark, source_dir):
    cohort = {(r.city_name, r.state_name): r for r in jobs.top_n_cohort(spark, source_dir).collect()}
    card = {(r.city_name, r.state_name): r for r in jobs.city_market_scorecard(spark, source_dir).collect()}
    bills = {(r.city_name, r.state_name): r.average_bill for r in jobs.cohort_average_bill(spark, source_dir).collect()}
    incomes = {(r.city_name, r.state_name): r.average_median_income for r in jobs.cohort_average_income(spark, source_dir).collect()}
    makers = {r.city_state: r.module_manufacturer for r in jobs.cohort_top_manufacturer(spark, source_dir).collect()}
    for city, ranked in cohort.items():
        row = card[city]
        assert row.potential_installs == ranked.potential_installs
        assert normalise([(row.average_bill,)]) == normalise([(bills.get(city),)])
        assert normalise([(row.average_median_income,)]) == normalise([(incomes.get(city),)])
        assert row.module_manufacturer == makers.get(f"{city[0]}, {city[1]}")


def test_inner_merge_rows_are_fact_rows(spark, source_dir):
    fact = _rows(jobs.build_fact(spark, source_dir))
    inner = _rows(jobs.build_fact_inner(spark, source_dir))
    remaining = list(fact)
    for row in inner:
        remaining.remove(row)
    inner_zips = {r[0] for r in inner}
    assert all(r[0] not in inner_zips for r in remaining)
    everywhere = None
    for name in ("build_utility_metrics", "build_install_metrics", "build_census_metrics", "build_roof_metrics"):
        zips = {r.zip_code for r in getattr(jobs, name)(spark, source_dir).select("zip_code").collect()}
        everywhere = zips if everywhere is None else everywhere & zips
    assert inner_zips == everywhere


def test_dedupe_count_is_rows_minus_repeats(spark, source_dir):
    counts = jobs.bridge_duplicate_rows(spark, source_dir).first()
    assert jobs.dedupe_bridge(spark, source_dir).count() == counts.rows - counts.duplicate_rows


def test_coverage_sums_to_the_fact_zips(spark, source_dir):
    coverage = jobs.zip_source_coverage(spark, source_dir).collect()
    fact_zips = jobs.build_fact(spark, source_dir).select("zip_code").distinct().count()
    assert sum(r.zips for r in coverage) == fact_zips
    assert not any(not (r.in_utility or r.in_installs or r.in_census or r.in_roofs) for r in coverage)


def test_snapshot_reuse_equals_the_computed_metrics(spark, source_dir):
    assert _rows(jobs.census_snapshot_reuse(spark, source_dir)) == _rows(jobs.build_census_metrics(spark, source_dir))
    again = jobs.roof_snapshot_reuse(spark, source_dir)
    assert _rows(again) == _rows(jobs.roof_snapshot_reuse(spark, source_dir)) == _rows(jobs.build_roof_metrics(spark, source_dir))
    assert again.schema == jobs.build_roof_metrics(spark, source_dir).schema


def test_fact_keys_are_the_union_of_source_keys(spark, source_dir):
    fact_zips = {r.zip_code for r in jobs.build_fact(spark, source_dir).select("zip_code").distinct().collect()}
    union = set()
    for name in ("build_utility_metrics", "build_install_metrics", "build_census_metrics", "build_roof_metrics"):
        union |= {r.zip_code for r in getattr(jobs, name)(spark, source_dir).select("zip_code").collect()}
    assert fact_zips == union
    assert None not in fact_zips
