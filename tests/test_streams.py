"""Tests that final streaming output is unaffected by arrival order and micro-batch replays."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest

from roadmart.jobs import streams
from roadmart.jobs.workspace import read_raw
from roadmart.plans.build import build_fact
from roadmart.plans.group_load import file_id_from_batch_id
from roadmart.plans.load import read_watermark
from roadmart.sources.datasets import read_dataset
from roadmart.sources.schemas import FEED_ROWS_SCHEMA, OBSERVATIONS_SCHEMA
from roadmart.streaming import alerts, ingest, sessions, summaries
from roadmart.streaming.landing import LandingZone
from roadmart.streaming.run_checks import match_runs_and_checks
from tests.compare import (
    assert_rows,
    read_dataset_rows,
    group_rows,
    get_cross_check_records,
    run_cross_check,
)
from tests.made_up import MONDAY, make_feed_row, hours, observation, write_rows
from tests.settings import MANY_PARTITIONS, NO_BROADCASTS, settings
from tests.waves import NUM_ARRIVAL_BATCHES, Backlog


@pytest.fixture
def scrambled(spark, odd_dir, tmp_path):
    return lambda dataset, *hash_columns: Backlog(
        read_dataset(spark, odd_dir, dataset), tmp_path / dataset, *hash_columns
    )


def run_with_replays(build_job, folder: Path, *backlogs: Backlog):
    """Run every micro-batch twice to simulate a query failing after its writes but before its commit."""
    for batch_index in range(NUM_ARRIVAL_BATCHES):
        for backlog in backlogs:
            backlog.land(batch_index)
        build_job(*[backlog.landing.stream() for backlog in backlogs]).catch_up()
        (commit_file,) = folder.rglob(f"commits/{batch_index}")
        commit_file.unlink()
        commit_file.with_name(f".{batch_index}.crc").unlink()
        job = build_job(*[backlog.landing.stream() for backlog in backlogs])
        job.catch_up()
        assert commit_file.exists()
    return job.result()


def assert_matches_cross_check(result_df, data_dir: str, name: str) -> None:
    columns, expected_rows = run_cross_check(data_dir, name)
    assert expected_rows
    assert_rows(result_df.select(columns), expected_rows)


@pytest.mark.parametrize(
    "name, build, dataset, unit",
    [
        (
            "stream_weather_mart",
            summaries.weather_mart,
            "feed_rows",
            "source_row_number",
        ),
        ("stream_distinct_readings", ingest.distinct_readings, "feed_rows", "file_id"),
        (
            "stream_rejection_alerts",
            alerts.rejection_alerts,
            "feed_rows",
            "source_row_number",
        ),
        (
            "stream_daily_volume",
            summaries.daily_volume,
            "raw_observations",
            "observation_id",
        ),
        (
            "stream_heavy_sessions",
            sessions.heavy_sessions,
            "raw_observations",
            "observation_id",
        ),
    ],
)
def test_single_input_stream_matches_cross_check(
    scrambled, odd_dir, tmp_path, name, build, dataset, unit
):
    backlog = scrambled(dataset, unit)
    assert_matches_cross_check(
        run_with_replays(lambda df: build(df, str(tmp_path)), tmp_path, backlog),
        odd_dir,
        name,
    )


def test_baselines_stay_fixed_across_restarts(spark, scrambled, odd_dir, tmp_path):
    raw_df = read_raw(spark, odd_dir)
    histories = iter([raw_df])

    def build_job(feed_df):
        return alerts.build_baseline_alerts_job(
            feed_df, next(histories, raw_df.filter("false")), str(tmp_path)
        )

    result_df = run_with_replays(
        build_job, tmp_path, scrambled("feed_rows", "source_row_number")
    )
    assert_matches_cross_check(result_df, odd_dir, "stream_baseline_alerts")


def test_each_delivery_is_ingested_and_logged_exactly_once(
    scrambled, odd_dir, warehouse
):
    backlog = scrambled("feed_rows", "file_id")
    folder = Path(warehouse.root)
    raw_df = run_with_replays(
        lambda _: ingest.ingest_deliveries(backlog.landing, warehouse), folder, backlog
    )
    assert_matches_cross_check(
        raw_df.select("*", file_id_from_batch_id()), odd_dir, "stream_ingest"
    )

    expected_rows = get_cross_check_records(odd_dir, "stream_ingest")
    delivery_count = len(group_rows(expected_rows, "file_id"))
    assert (warehouse.runs.read().count(), warehouse.checks.read().count()) == (
        delivery_count,
        3 * delivery_count,
    )
    assert read_watermark(warehouse) == max(row["observed_at"] for row in expected_rows)
    quarantined_count = sum(
        warehouse.quarantine.read(f"network-stream-{batch_index}").count()
        for batch_index in range(NUM_ARRIVAL_BATCHES)
    )
    assert quarantined_count == len(get_cross_check_records(odd_dir, "quarantine_rows"))


@pytest.mark.parametrize("session", [{}, {streams.MAX_BYTES_SETTING: "1"}])
def test_quality_gate_checks_entire_multi_file_delivery_regardless_of_batch_limit(
    spark, tmp_path, session
):
    (tmp_path / "feed_rows.parquet").mkdir()
    for part, temp in enumerate(["280", "mild"]):
        row_numbers = range(10 * part, 10 * part + 10)
        rows = [make_feed_row(number, temp=temp) for number in row_numbers] + [
            make_feed_row(number, file_id=2) for number in row_numbers
        ]
        write_rows(
            tmp_path / "feed_rows.parquet" / f"part-{part}.parquet",
            FEED_ROWS_SCHEMA,
            rows,
        )
    with settings(spark, session):
        assert_rows(
            streams.stream_ingest(spark, str(tmp_path)).groupBy("file_id").count(),
            [(2, 20)],
        )


def test_baseline_alerts_for_hot_key_are_spread_across_tasks(spark, tmp_path):
    (tmp_path / "feed_rows.parquet").mkdir()
    for part in range(4):
        low_volume_rows = [
            make_feed_row(number, file_id=part, traffic_volume="1")
            for number in range(1000)
        ]
        write_rows(
            tmp_path / "feed_rows.parquet" / f"part-{part}.parquet",
            FEED_ROWS_SCHEMA,
            low_volume_rows,
        )
    write_rows(
        tmp_path / "raw_observations.parquet",
        OBSERVATIONS_SCHEMA,
        list(map(observation, range(5))),
    )
    with settings(spark, NO_BROADCASTS | MANY_PARTITIONS):
        alerts_per_task = (
            streams.stream_baseline_alerts(spark, str(tmp_path))
            .groupBy("_metadata.file_name")
            .count()
            .collect()
        )
    assert (
        sum(count for _, count in alerts_per_task) == 4000
        and max(count for _, count in alerts_per_task) < 2500
    )


def test_fact_merge_keeps_latest_version(spark, scrambled, odd_dir, warehouse):
    warehouse.raw.overwrite(read_raw(spark, odd_dir))
    build_fact(warehouse)
    backlog = scrambled("staged_observations", "observation_id", "ingested_at")
    fact_df = run_with_replays(
        lambda df: ingest.merge_fact_versions(df, warehouse),
        Path(warehouse.root),
        backlog,
    )
    assert_matches_cross_check(fact_df, odd_dir, "stream_fact_merge")


def get_matched_attempts(data_dir: str) -> set[tuple]:
    checks_by_batch = group_rows(
        read_dataset_rows(data_dir, "check_records"), "batch_id"
    )
    attempts = set()
    for run in read_dataset_rows(data_dir, "run_records"):
        matched_checks = {
            (check["check_name"], check["recorded_at"], check["passed"])
            for check in checks_by_batch[run["batch_id"]]
            if run["finished_at"]
            <= check["recorded_at"]
            <= run["finished_at"] + timedelta(minutes=2)
        }
        check_summary = (
            len(matched_checks),
            sum(not passed for *_, passed in matched_checks),
            len({name for name, *_ in matched_checks}) >= 3,
        )
        attempts.add(
            (
                run["batch_id"],
                run["finished_at"],
                run["station_id"],
                run["status"],
                *check_summary,
            )
        )
    return attempts


def test_stream_run_check_join(spark, data_dir):
    assert_rows(
        streams.stream_run_check_join(spark, data_dir), get_matched_attempts(data_dir)
    )


def test_run_check_join_handles_out_of_order_arrival(scrambled, odd_dir, tmp_path):
    run_backlog = scrambled("run_records", "finished_at")
    check_backlog = scrambled("check_records", "recorded_at", "check_name")
    result_df = run_with_replays(
        lambda *logs: match_runs_and_checks(*logs, str(tmp_path)),
        tmp_path,
        run_backlog,
        check_backlog,
    )
    assert_rows(result_df, get_matched_attempts(odd_dir))


def test_late_row_merges_two_sessions_in_running_query(spark, tmp_path):
    def land_and_process(file_name: str, *hour_offsets: float) -> None:
        write_rows(
            tmp_path / file_name,
            OBSERVATIONS_SCHEMA,
            [observation(hour, MONDAY + hours(hour)) for hour in hour_offsets],
        )
        (tmp_path / file_name).rename(landing_dir / file_name)
        query.processAllAvailable()

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = sessions.heavy_sessions(
        LandingZone(spark, str(landing_dir), OBSERVATIONS_SCHEMA, 1 << 20).stream(),
        str(tmp_path / "out"),
    )
    query = job.start(every="100 milliseconds")
    try:
        land_and_process("first.parquet", 0, 4, 6.25)
        assert job.result().count() == 3
        land_and_process("late.parquet", 2)
    finally:
        query.stop()
    isolated_time = MONDAY + hours(6.25)
    assert_rows(
        job.result(),
        [
            (7, MONDAY, MONDAY + hours(4), 3, 4200),
            (7, isolated_time, isolated_time, 1, 4200),
        ],
    )
