"""Operators checked against brute-force Python on generated and skewed input."""

from __future__ import annotations

import random
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from zipmart.functions import zip_from_text
from zipmart.functions.zips import WHITE_SPACE
from zipmart.operators.aggregates import mode
from zipmart.operators.indexing import dense_index
from zipmart.plans import extract

ZIP_TEXT = st.one_of(
    st.none(),
    st.text(alphabet="0123456789- \t\n\r\x0b\x0cAé", max_size=12),
)


def python_zip(text):
    if text is None:
        return None
    cut = "".join(ch for ch in text if ch not in WHITE_SPACE)[:5]
    # Plain left padding: unlike str.zfill, a leading '-' gets no special place.
    return cut.rjust(5, "0")


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ZIP_TEXT, min_size=1, max_size=30))
def test_zip_from_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "z string")
    got = [r.v for r in df.select(zip_from_text(F.col("z")).alias("v")).collect()]
    assert got == [python_zip(t) for t in texts]


def python_mode(values):
    counts = Counter(v for v in values if v is not None)
    if not counts:
        return None
    best = max(counts.values())
    return min(v for v, n in counts.items() if n == best)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.sampled_from(["a", "B", "b", "é", " a", "-9999"]))), min_size=1, max_size=60))
def test_mode_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "k int, v string").repartition(3)
    got = {r.k: r.m for r in df.groupBy("k").agg(mode("v").alias("m")).collect()}
    groups: dict[int, list] = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    assert got == {k: python_mode(vs) for k, vs in groups.items()}


def test_survey_aggregates_on_a_hot_installer_and_zip(spark):
    rng = random.Random(7)
    # Made-up survey rows: one installer and one ZIP each hold about a third of them.
    rows = []
    for i in range(3000):
        hot = rng.random() < 0.34
        zip_code = "00501" if hot or rng.random() < 0.1 else f"{rng.randrange(1000, 1100):05d}"
        installer = "Hot Solar" if hot else rng.choice(["A", "B", "-9999", None, "b"])
        battery = rng.choice([0, 1, -9999, None])
        feedin = rng.choice([0.0, 12.5, -9999.0, None])
        maker = rng.choice(["M1", "M2", "-9999", None])
        rows.append((zip_code, installer, maker, battery, feedin))
    schema = "zip_code string, installer_name string, module_manufacturer_1 string, battery_system long, feedin_tariff double"
    df = spark.createDataFrame(rows, schema).repartition(6)
    got = {(r.grouping, r.key): r for r in extract.survey_aggregates(df).collect()}

    def mean(values):
        kept = [0 if v == -9999 else v for v in values if v is not None]
        return sum(kept) / len(kept) if kept else None

    by_zip: dict[str, list] = {}
    by_installer: dict[str, list] = {}
    for row in rows:
        by_zip.setdefault(row[0], []).append(row)
        if row[1] is not None:
            by_installer.setdefault(row[1], []).append(row)
    assert len(got) == len(by_zip) + len(by_installer)
    for zip_code, members in by_zip.items():
        r = got[("zip", zip_code)]
        assert r.installer_name == python_mode([m[1] for m in members])
        assert r.battery_system_fraction == mean([m[3] for m in members])
        assert abs((r.mean_annual_feedin_tariff or 0) - (mean([m[4] for m in members]) or 0)) < 1e-9
    for name, members in by_installer.items():
        assert got[("installer", name)].installer_primary_module_manufacturer == python_mode([m[2] for m in members])


def test_dense_index_does_not_depend_on_partitioning(spark):
    names = [f"n{i:04d}" for i in range(500)]
    base = spark.createDataFrame([(n,) for n in names], "name string")
    first = {r.name: r.id for r in dense_index(base.repartition(1), ["name"]).collect()}
    second = {r.name: r.id for r in dense_index(base.repartition(13), ["name"]).collect()}
    assert first == second == {n: i for i, n in enumerate(sorted(names))}
