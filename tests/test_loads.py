"""Loads from new survey files, tables that change together, and the history of quality reports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise
from zipmart.plans import refresh, warehouse
from zipmart.plans.star import build_per_zip
from zipmart.sinks import loads
from zipmart.sources.tables import Sources, read_sources


def rows_of(df, without: str = "id") -> list:
    return sorted(normalise(df.drop(without).collect()), key=repr)


def star_rows(spark, database: str) -> dict[str, list]:
    return {name: rows_of(df) for name, df in warehouse.current_star(spark, database).as_dict().items()}


def with_installs(sources: Sources, installs) -> Sources:
    return Sources(**{**sources.as_dict(), "installs": installs})


def spoil(folder: str) -> list[str]:
    """Overwrite the data files in a folder without changing what is known about them: reading one fails from now on."""
    files = [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")]
    for file in files:
        times = os.stat(file)
        with open(file, "r+b") as content:
            content.write(b"\0" * times.st_size)
        os.utime(file, ns=(times.st_atime_ns, times.st_mtime_ns))
    return files


def test_new_survey_files_bring_the_warehouse_up_to_date(spark, sf0001, scratch_dir, monkeypatch):
    sources, inbox = read_sources(spark, sf0001), f"{scratch_dir}/inbox"
    early = F.coalesce(F.year("reported_at") < 2017, F.lit(False))
    first, second = sources.installs.where(early), sources.installs.where(~early)

    def take_in():
        return warehouse.take_in_surveys(spark, inbox, sources, "taken_in", database_location=f"{scratch_dir}/taken_in")

    first.write.parquet(f"{inbox}/first")
    take_in()
    warehouse.run_etl(spark, with_installs(sources, first), "in_full", f"{scratch_dir}/a", f"{scratch_dir}/in_full")
    before = star_rows(spark, "taken_in")
    assert before == star_rows(spark, "in_full") and all(before.values())

    # A load that stops before its last step leaves all old tables, and its files are still new to the next one.
    second.write.parquet(f"{inbox}/second")
    spoil(f"{inbox}/first")
    with monkeypatch.context() as patched:
        patched.setattr(loads, "publish", lambda *_: (_ for _ in ()).throw(RuntimeError("made-up stop")))
        with pytest.raises(RuntimeError, match="made-up stop"):
            take_in()
    assert star_rows(spark, "taken_in") == before
    assert rows_of(spark.table("taken_in.solar_metrics")) == before["solar_metrics"]

    changed = take_in().collect()
    warehouse.run_etl(spark, sources, "in_full", f"{scratch_dir}/b", f"{scratch_dir}/in_full")
    after = star_rows(spark, "taken_in")
    assert after == star_rows(spark, "in_full") != before
    assert rows_of(spark.table("taken_in.installer")) == after["installer"]

    old, new = (build_per_zip(with_installs(sources, df), with_ids=False).install_metrics for df in (first, sources.installs))
    was, now = ({r.zip_code: r for r in df.collect()} for df in (old, new))
    assert changed and sum(r.new_rows for r in changed) <= second.count()
    for row in changed:
        assert row.installer_before == (was[row.zip_code].installer_name if row.zip_code in was else None)
        assert row.installer_after == now[row.zip_code].installer_name
        assert row.battery_system_fraction == pytest.approx(now[row.zip_code].battery_system_fraction, nan_ok=True)

    number = loads.current_load(spark, f"{scratch_dir}/taken_in")
    assert take_in().isEmpty() and loads.current_load(spark, f"{scratch_dir}/taken_in") == number


def test_merges_follow_replaced_and_deleted_files(spark, sf0001, scratch_dir):
    sources, inbox = read_sources(spark, sf0001), f"{scratch_dir}/inbox"
    installs = sources.installs

    def merged(counts):
        return build_per_zip(sources, counts=counts).install_metrics

    def expected(df) -> list:
        return rows_of(build_per_zip(with_installs(sources, df)).install_metrics)

    def stored() -> list:
        return rows_of(refresh.read_keyed_table(spark, refresh.merged_path(scratch_dir)))

    for part in range(2):
        installs.where(f"pmod(system_id, 3) = {part}").coalesce(1).write.parquet(f"{inbox}/{part}")
    installs.limit(0).write.parquet(f"{inbox}/none")
    assert refresh.merge_new_surveys(spark, inbox, scratch_dir, merged).count() > 0
    assert stored() == expected(installs.where("pmod(system_id, 3) < 2"))
    assert refresh.merge_new_surveys(spark, inbox, scratch_dir, merged) is None
    # One file is replaced by other rows, one is deleted.
    installs.where("pmod(system_id, 3) = 2").coalesce(1).write.mode("overwrite").parquet(f"{inbox}/0")
    os.remove(spoil(f"{inbox}/1")[0])
    refresh.merge_new_surveys(spark, inbox, scratch_dir, merged)
    assert stored() == expected(installs.where("pmod(system_id, 3) = 2"))


def test_merge_into_a_table_without_rows(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    rows = spark.createDataFrame([("a", 1)], "k string, v int")
    refresh.create_keyed_table(rows.limit(0), path, "k", buckets=8)
    assert refresh.merge_by_key(spark, path, rows, "k").count() == 1
    assert [tuple(r) for r in refresh.read_keyed_table(spark, path).collect()] == [("a", 1)]


def test_a_source_that_lost_half_its_rows_is_flagged(spark, sf0001, scratch_dir):
    sources = read_sources(spark, sf0001)
    few = Sources(**{**sources.as_dict(), "census_zip": sources.census_zip.limit(2)})
    for number, given in enumerate((sources, few)):
        warehouse.run_etl(spark, given, "reported", f"{scratch_dir}/{number}", f"{scratch_dir}/reported")
    history = warehouse.compare_load_reports(spark, "reported").collect()
    assert len(history) == 12
    assert {(r.load, r.check, r.subject) for r in history if r.shrunk} == {(2, "key_shape", "census")}
    observed = {(r.load, r.check, r.subject): r.observed for r in history}
    assert all(r.previous_observed == observed.get((r.load - 1, r.check, r.subject)) for r in history)
