"""The command line, run in-process against the test session."""

from __future__ import annotations

from zipmart.__main__ import main


def test_job_writes_its_result(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/top-cities"
    assert main(["job", "top_cities_by_installs", "--sources", sf0001, "--output", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and set(rows[0].asDict()) == {"city_name", "state_name", "potential_installs"}


def test_unknown_job_is_refused(sf0001):
    assert main(["job", "no_such_job", "--sources", sf0001]) == 2


def test_refresh_reports_and_loads(spark, sf0001, scratch_dir, capsys):
    code = main(["run-etl", "--sources", sf0001, "--database", "cli_dwh", "--staging", f"{scratch_dir}/staged"])
    assert code == 0
    printed = capsys.readouterr().out
    assert "key_shape" in printed and "primary_key" in printed
    assert spark.table("cli_dwh.solar_metrics").count() > 0
