"""End-to-end CLI tests for ingesting landed files and running jobs."""

from __future__ import annotations

import gzip
import json

import pytest

from roadmart.cli import main
from tests.compare import assert_rows, run_cross_check
from tests.made_up import MONDAY, make_csv_text, make_feed_row, hours


@pytest.fixture
def run(warehouse, capsys):
    def run_command(command: str, *args: object) -> tuple[int, str]:
        exit_code = main([command, warehouse.root, *map(str, args)])
        return exit_code, capsys.readouterr().out

    return run_command


def test_ingest_processes_each_landed_file_once(run, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "7_1.csv").write_text(
        make_csv_text([make_feed_row(), make_feed_row()])
    )
    (landing_dir / "7_2.csv").write_text(
        make_csv_text([make_feed_row(), make_feed_row(temp="mild")])
    )
    run("ingest", landing_dir)
    (landing_dir / "8_3.csv.gz").write_bytes(
        gzip.compress(make_csv_text([make_feed_row(at=MONDAY - hours(900))]).encode())
    )
    (landing_dir / "8_4.csv").write_text(
        make_csv_text([make_feed_row()]).replace("temp", "kelvin")
    )
    run("ingest", landing_dir)

    assert_rows(
        warehouse.raw.read().select("station_id", "batch_id"),
        [(7, "file-1"), (7, "file-1"), (8, "file-3")],
    )
    assert_rows(
        warehouse.unusable_files.read().select("file_id", "missing_columns"),
        [(4, "temp")],
    )
    assert_rows(
        warehouse.quarantine.read("network-files-0").select("file_id", "temp"),
        [(2, "mild")],
    )


def test_load_stations_loads_only_stations_passing_quality_gate(
    run, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "7_1.csv").write_text(make_csv_text([make_feed_row()]))
    (landing_dir / "8_2.csv").write_text(
        make_csv_text([make_feed_row(), make_feed_row(temp="mild")])
    )
    assert (
        "gate_failed"
        in run("load-stations", "--csv", landing_dir, "--batch-id", "night")[1]
    )
    assert_rows(warehouse.raw.read().select("batch_id"), [("night-7",)])


def test_jobs_are_listed_and_run_by_name(spark, odd_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0 and "dim_date: " in capsys.readouterr().out
    assert main(["run", "dim_date", odd_dir, "--output", str(tmp_path / "dates")]) == 0
    assert_rows(
        spark.read.parquet(str(tmp_path / "dates")),
        run_cross_check(odd_dir, "dim_date")[1],
    )
