"""Tests for query plan properties that matter only at scale and are not visible in query results."""

from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roadmart.jobs.catalog import discover_jobs
from roadmart.jobs.workspace import read_raw
from roadmart.models import feed, marts, star
from roadmart.operators import gate, table_merge
from roadmart.operators.sieve import BloomFilter
from roadmart.operators.validation import in_time_window
from roadmart.plans import build
from roadmart.plans.load import LoadOptions, load
from roadmart.runtime import create_small_dataframe
from roadmart.sources.datasets import read_dataset
from roadmart.sources.schemas import FEED_ROWS_SCHEMA
from tests.compare import assert_rows, list_data_files
from tests.made_up import MONDAY, make_feed_row, hours
from tests.settings import NO_BROADCASTS, settings

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def delivered(spark, odd_dir):
    return read_dataset(spark, odd_dir, "feed_rows")


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_validation_runs_in_one_stage_and_parses_each_field_once(explain, delivered):
    in_window = in_time_window(F.col("observed_at"), MONDAY, MONDAY + hours(24))
    plan = explain(feed.get_valid_readings(delivered).filter(in_window))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract") == len(feed.MEASURE_FIELDS) + 1
    assert plan.index("2024-01-02") < plan.index("as double")


def test_time_window_filter_is_pushed_down_for_string_timestamps(explain, delivered):
    plan = explain(feed.validate_window(delivered, MONDAY, MONDAY + hours(24)))
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert (
        "GreaterThanOrEqual(date_time,2024-01-01)" in pushed_filters
        and "LessThan(date_time,2024-01-02" in pushed_filters
    )


def test_generated_code_stays_below_jit_size_limit(spark, explain, delivered, odd_dir):
    validated_df = feed.validate_feed(delivered)
    fact_df = star.fact_observations(read_raw(spark, odd_dir))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (
            validated_df,
            gate.summarize_batch(validated_df, "file_id"),
            fact_df,
        ):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", explain(df, "codegen")
            )
            assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_id_hash_is_pruned_when_not_selected(explain, delivered):
    plan = explain(
        feed.get_valid_readings(delivered).select("station_id", "observed_at")
    )
    assert "sha2" not in plan and "holiday" not in get_scanned_columns(plan)[0]


def test_mart_prunes_columns_and_aggregates_before_shuffle(spark, explain, odd_dir):
    plan = explain(
        marts.mart_hourly_patterns(star.fact_observations(read_raw(spark, odd_dir)))
    )
    assert get_scanned_columns(plan) == [{"observed_at", "traffic_volume"}]
    assert plan.count("hashpartitioning") == 1 and "partial_percentile" in plan


def test_incremental_fact_cutoff_is_pushed_down(spark, explain, odd_dir):
    raw_df = read_raw(spark, odd_dir)
    assert "GreaterThan(ingested_at" in explain(
        build.get_fact_delta(raw_df, star.fact_observations(raw_df))
    )


@pytest.fixture
def year_loaded(spark, warehouse):
    history = [
        make_feed_row(month, datetime(2023, month, 9)) for month in range(1, 13)
    ] + [make_feed_row(13, MONDAY)]
    load(warehouse, create_small_dataframe(spark, FEED_ROWS_SCHEMA, history))
    return warehouse


def corrupt_partitions(table, month_glob: str) -> None:
    """Corrupt the files in the 2023 partitions matching `month_glob` so that reading them fails."""
    for file in Path(table.path).glob(f"period=2023-{month_glob}-01/*.parquet"):
        file.write_bytes(b"made-up damage")


def test_daily_refresh_does_not_search_or_rewrite_old_partitions(
    spark, year_loaded, monkeypatch
):
    def spy_located(table, rows, keys):
        searched_files.extend(file for file in rows.inputFiles() if "period=" in file)
        return original_located(table, rows, keys)

    build.build_fact(year_loaded)
    files_before = {
        table: list_data_files(table) for table in (year_loaded.raw, year_loaded.fact)
    }
    searched_files = []
    original_located = table_merge.located
    monkeypatch.setattr(table_merge, "located", spy_located)
    load(
        year_loaded,
        create_small_dataframe(spark, FEED_ROWS_SCHEMA, [make_feed_row()]),
        LoadOptions(batch_id="daily"),
    )
    build.build_fact(year_loaded)
    assert len(searched_files) == 2 and all(
        "period=2024-01-01" in file for file in searched_files
    )
    assert all(files < list_data_files(table) for table, files in files_before.items())


def test_single_month_query_prunes_other_partitions(year_loaded):
    corrupt_partitions(year_loaded.raw, "?[!5]")
    for table in ("raw.traffic_observations", "staging.stg_traffic_observations"):
        may_df = year_loaded.sql(
            f"SELECT observed_at FROM {table} WHERE period = '2023-05-01'"
        )
        assert_rows(may_df, [(datetime(2023, 5, 9),)])
        for start_day, end_day, expected_count in ((1, 9, 1), (9, 31, 1), (10, 31, 0)):
            bounds = datetime(2023, 5, start_day), datetime(2023, 5, end_day)
            assert (
                len(year_loaded.sql(f"SELECT * FROM {table}", *bounds).collect())
                == expected_count
            )


def test_bloom_filter_drops_stored_ids_before_shuffle(spark, explain):
    stored_df = spark.range(100_000)
    batch_df = spark.range(0, 200_000, 1000)
    candidates_df = BloomFilter.of(batch_df, ["id"]).passing(stored_df, ["id"])
    assert candidates_df.count() == 100
    assert re.findall(r"hashpartitioning\((\w+)", explain(candidates_df)) == [
        "_groupingexpression"
    ]


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("stg_observations", 0),
        ("csv_header_check", 0),
        ("passing_tests", 0),
        ("current_readings", 1),
        ("station_hourly_patterns", 1),
        ("approx_volume_quantiles", 1),
        ("rolling_volume", 2),
        ("hourly_gap_fill", 2),
        ("congestion_episodes", 2),
        ("station_peak_hours", 2),
        ("sensor_faults", 2),
        ("clipped_baselines", 2),
        ("level_shift_detection", 2),
        ("traffic_state_outlook", 2),
        ("station_weather_sensitivity", 2),
    ],
)
def test_analysis_job_has_one_scan_and_expected_shuffle_count(
    spark, explain, odd_dir, name, shuffles
):
    with settings(spark, NO_BROADCASTS):
        plan = explain(discover_jobs()[name](spark, odd_dir))
    assert len(get_scanned_columns(plan)) == 1
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)
