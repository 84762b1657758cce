"""Test correctness and per-row shuffle and I/O costs for batches above the broadcast threshold."""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import asdict
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.models.feed import get_valid_readings, validate_feed
from roadmart.models.star import fact_observations
from roadmart.operators.declared_tests import (
    accepted_values,
    not_null,
    relationships,
    run_checks,
    unique,
)
from roadmart.operators.gate import summarize_batch, apply_quality_gate
from roadmart.operators.table_merge import upsert_into
from roadmart.plans.build import build_dimensions, build_fact, run_model_tests
from roadmart.plans.load import LoadOptions, load
from roadmart.plans.load_report import LoadRejectedError
from roadmart.runtime import OPEN_FILES_SETTING, unsorted_writes, written
from roadmart.sources.schemas import FEED_ROWS_SCHEMA
from roadmart.sources.table import Table
from roadmart.streaming.ingest import ingest_deliveries
from roadmart.streaming.landing import LandingZone
from tests.compare import assert_rows
from tests.costs import measured
from tests.settings import NO_BROADCASTS, settings

NUM_ROWS = 40_000
ROWS_PER_FILE = 40


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, {**NO_BROADCASTS, "spark.roadmart.sieve.words": "512"}):
        yield


@pytest.fixture
def feed(spark) -> DataFrame:
    """Return valid synthetic readings spanning three months."""
    return spark.range(0, NUM_ROWS, 1, 2).selectExpr(
        f"id DIV {ROWS_PER_FILE} AS file_id",
        f"id % {ROWS_PER_FILE} AS source_row_number",
        "1L AS station_id",
        "TIMESTAMP '2024-04-01' AS landed_at",
        "'None' AS holiday",
        "CAST(250 + pmod(hash(id), 5000) / 100 AS string) AS temp",
        "'0' AS rain_1h",
        "'0' AS snow_1h",
        "CAST(id % 100 AS string) AS clouds_all",
        "'Fair' AS weather_main",
        "'open sky' AS weather_description",
        "concat('2024-0', id % 3 + 1, '-09 08:00:00') AS date_time",
        "CAST(id % 50 * 100 AS string) AS traffic_volume",
    )


def test_load_rerun_shuffles_only_compact_keys(spark, warehouse, feed):
    load(warehouse, feed, LoadOptions(batch_id="daily"))
    rows_before = warehouse.raw.read().drop("ingested_at").collect()
    with measured(spark) as metrics:
        report = load(warehouse, feed, LoadOptions(batch_id="daily"))
    assert (
        report.distinct_observations,
        report.inserted_rows,
        report.updated_rows,
    ) == (NUM_ROWS, 0, NUM_ROWS)
    assert sorted(warehouse.raw.read().drop("ingested_at").collect()) == sorted(
        rows_before
    )
    assert 0 < metrics.shuffled < 80 * NUM_ROWS and 0 < metrics.written < 40 * NUM_ROWS


def test_load_counts_batch_only_once(spark, warehouse, feed):
    with measured(spark) as metrics:
        load(warehouse, feed)
    # Parsing, the summary, the draft write and the duplicate ID check take one scan each; table coverage takes under two.
    assert NUM_ROWS < metrics.rows_read < 6 * NUM_ROWS


def test_interrupted_load_and_retry_quarantine_without_scanning_accepted_rows(
    spark, warehouse, feed
):
    def interrupt(step: str) -> None:
        raise InterruptedError(step)

    null_row_by_column = {"temp": 0, "weather_main": 1, "date_time": 2}
    row_index = F.col("file_id") * ROWS_PER_FILE + F.col("source_row_number")
    feed = feed.withColumns(
        {
            name: F.when(row_index != null_row, F.col(name))
            for name, null_row in null_row_by_column.items()
        }
    )
    options = LoadOptions(batch_id="daily")
    with measured(spark) as metrics, pytest.raises(
        InterruptedError, match="quarantine"
    ):
        load(warehouse, feed, options, on_step=interrupt)
    assert NUM_ROWS < metrics.rows_read < 4.5 * NUM_ROWS
    assert load(warehouse, feed, options).warehouse_raw_rows == NUM_ROWS - len(
        null_row_by_column
    )
    assert_rows(
        warehouse.quarantine.read("daily").select(
            "source_row_number", "rejection_reason"
        ),
        [
            (0, "invalid_measurement"),
            (1, "missing_weather_classification"),
            (2, "invalid_observation_time"),
        ],
    )


def test_large_feed_with_no_rows_in_window_is_rejected_as_empty(warehouse, feed):
    with pytest.raises(LoadRejectedError, match="empty") as exc_info:
        load(warehouse, feed, LoadOptions(start_at=datetime(2030, 1, 1)))
    report = exc_info.value.report
    assert (report.source_rows, report.window_rows, report.distinct_observations) == (
        NUM_ROWS,
        0,
        0,
    )
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize(
    "valid_from, status", [(1, "gate_failed"), (ROWS_PER_FILE, "empty")]
)
def test_large_batch_with_nulls_and_duplicate_ids_matches_direct_quality_gate_result(
    warehouse, feed, valid_from, status
):
    subset_df = feed.filter("file_id < 3").withColumn(
        "temp", F.when(F.col("source_row_number") >= valid_from, F.col("temp"))
    )
    duplicated_df = subset_df.union(subset_df.filter("file_id < 2")).union(
        subset_df.filter("file_id = 0")
    )
    with pytest.raises(LoadRejectedError, match=status) as exc_info:
        load(warehouse, duplicated_df)
    expected = (
        apply_quality_gate(summarize_batch(validate_feed(duplicated_df)))
        .first()
        .asDict(recursive=True)
    )
    report = asdict(exc_info.value.report)
    assert {name: report[name] for name in expected} == expected


def test_draft_is_committed_to_raw_table_only_after_passing_quality_gate(
    warehouse, feed
):
    def with_invalid_rows(invalid_per_file: int) -> DataFrame:
        return subset_df.withColumn(
            "temp",
            F.when(F.col("source_row_number") >= invalid_per_file, F.col("temp")),
        )

    subset_df = feed.filter("file_id < 2")
    options = LoadOptions(batch_id="full", full_refresh=True)
    with pytest.raises(LoadRejectedError, match="empty"):
        load(warehouse, with_invalid_rows(ROWS_PER_FILE), options)
    assert not Path(warehouse.root).exists()

    load(warehouse, subset_df, options)
    paths_before = set(Path(warehouse.root, "raw").rglob("*"))
    with pytest.raises(LoadRejectedError, match="rejection_rate"):
        load(warehouse, with_invalid_rows(1), options)
    assert set(Path(warehouse.root, "raw").rglob("*")) == paths_before
    assert warehouse.quarantine.read("full").count() == 2
    assert_rows(
        warehouse.raw.read().select("observation_id"),
        get_valid_readings(subset_df).select("observation_id").collect(),
    )


def test_upsert_matches_exact_keys_in_fully_and_partially_matched_files(
    spark, tmp_path
):
    schema = "key string, value int, place int"
    table = Table(spark, str(tmp_path / "plain"), schema)
    fully_matched = [("ab", 1, 1), ("0c", 1, 2), ("", 1, None)]
    partially_matched = [
        ("AB", 1, 3),
        ("c", 1, 4),
        ("é", 1, 5),
        (None, 1, 6),
        ("61", 1, 7),
        ("dd", 1, 8),
        ("dd", 1, 8),
    ]
    for rows in (fully_matched, partially_matched):
        table.append(spark.createDataFrame(rows, schema).coalesce(1))
    batch = [
        ("ab", 2, 1),
        ("0c", 2, 2),
        ("0c", 3, 9),
        ("", 2, 9),
        ("é", 2, None),
        ("a", 2, 9),
        ("dd", 2, 8),
    ]
    assert (
        upsert_into(table, spark.createDataFrame(batch, schema), ["key"], ["place"])
        == 6
    )
    updated = [
        ("ab", 2, 1),
        ("0c", 2, 2),
        ("0c", 3, 2),
        ("", 2, None),
        ("é", 2, 5),
        ("dd", 2, 8),
        ("dd", 2, 8),
    ]
    assert_rows(
        table.read(),
        [*updated, ("a", 2, 9), ("AB", 1, 3), ("c", 1, 4), (None, 1, 6), ("61", 1, 7)],
    )


@pytest.mark.parametrize("place, rewritten", [(1, False), (9, True)])
def test_upsert_rewrites_draft_only_if_preserved_columns_differ(
    spark, tmp_path, place, rewritten
):
    schema = "key string, value int, place int"
    table = Table(spark, str(tmp_path / "plain"), schema)
    table.append(
        spark.createDataFrame([("ab", 1, 1), ("cd", 1, 2)], schema).coalesce(1)
    )
    with table.draft() as draft:
        draft.overwrite(spark.createDataFrame([("ab", 2, place), ("ef", 2, 3)], schema))
        draft_files = set(draft.parts())
        assert upsert_into(table, draft, ["key"], ["place"]) == 1
    assert (
        draft_files.isdisjoint(table.parts()) == rewritten
        and not Path(draft.path).exists()
    )
    assert_rows(table.read(), [("ab", 2, 1), ("cd", 1, 2), ("ef", 2, 3)])


@pytest.mark.parametrize("words", ["1", "512"])
def test_distinct_id_count_is_exact_for_stored_batch(spark, words):
    ids_by_file = {1: [*range(200), *range(30), 0], 2: [*range(190, 300), None]}
    rows = [
        (file_id, None if obs_id is None else str(obs_id))
        for file_id, ids in ids_by_file.items()
        for obs_id in ids
    ]
    validated_df = spark.createDataFrame(
        rows, "file_id int, observation_id string"
    ).withColumns(
        {
            "observed_at": F.localtimestamp(),
            "rejection_reason": F.when(F.isnull("observation_id"), "invalid"),
        }
    )
    with settings(spark, {"spark.roadmart.sieve.words": words}):
        summary = summarize_batch(written(validated_df), "file_id", stored=True)
    assert_rows(
        summary.select("file_id", "accepted_rows", "distinct_observations"),
        [(1, 231, 200), (2, 110, 110)],
    )


def test_streaming_ingest_does_not_shuffle_full_rows_of_accepted_deliveries(
    spark, warehouse, feed, tmp_path
):
    in_first_batch = F.col("file_id") % 100 == 1
    in_invalid_file = F.col("file_id") % 100 == 2
    feed = feed.withColumn(
        "temp",
        F.when(~in_invalid_file | (F.col("source_row_number") > 0), F.col("temp")),
    )
    landing = LandingZone(spark, str(tmp_path / "landing"), FEED_ROWS_SCHEMA)
    for batch_filter in (in_first_batch, ~in_first_batch):
        feed.filter(batch_filter).write.mode("append").parquet(landing.path)
        with measured(spark) as metrics:
            ingest_deliveries(landing, warehouse).catch_up()
    raw_df = warehouse.raw.read()
    accepted_df = get_valid_readings(feed).filter(~in_invalid_file)
    expected = accepted_df.select(
        "observation_id", F.concat(F.lit("file-"), "file_id")
    ).collect()
    assert sorted(raw_df.select("observation_id", "batch_id").collect()) == sorted(
        expected
    )
    assert_rows(
        raw_df.groupBy("ingested_at").count().select("count"),
        [(NUM_ROWS // 100,), (NUM_ROWS * 98 // 100,)],
    )
    # Each row shuffles only its ID hash for the quality gate and its packed ID for the merge with the first batch.
    assert 0 < metrics.shuffled < 50 * NUM_ROWS


def test_refresh_writes_new_facts_once_and_checks_ids_without_shuffling_them(
    spark, warehouse, feed
):
    load(warehouse, feed.filter("file_id < 2"))
    build_fact(warehouse)
    load(warehouse, feed.filter("file_id > 0"), LoadOptions(feed_name="other"))
    with measured(spark) as merge_metrics:
        build_fact(warehouse)
    assert sorted(warehouse.fact.read().collect()) == sorted(
        fact_observations(warehouse.raw.read()).collect()
    )
    build_dimensions(warehouse)
    with measured(spark) as check_metrics:
        assert [result["status"] for result in run_model_tests(warehouse)] == [
            "pass"
        ] * 15
    assert (
        0 < merge_metrics.written < 30 * NUM_ROWS
        and 0 < check_metrics.shuffled < 30 * NUM_ROWS
    )


@pytest.mark.parametrize("words", ["1", "512"])
def test_duplicate_count_is_exact_for_stored_table(spark, words):
    rows = [
        *[(str(number), number % 2) for number in (*range(100), 0, 0, 1)],
        ("2", 1),
        (None, 0),
        (None, 0),
    ]
    tables = {"plain": written(spark.createDataFrame(rows, "key string, part int"))}
    with settings(spark, {"spark.roadmart.sieve.words": words}):
        results = run_checks(
            tables,
            [unique("plain", "key"), unique("plain", "key", "part")],
            stored=True,
        )
    assert_rows(
        results.select("column_name", "failures", "failing_rows"),
        [("key", 3, 7), ("key,part", 2, 5)],
    )


def test_checks_scan_valid_stored_table_twice_in_total(spark):
    tables = {"plain": written(spark.range(NUM_ROWS))}
    with measured(spark) as metrics:
        results = run_checks(
            tables, [not_null("plain", "id"), unique("plain", "id")], stored=True
        ).collect()
    assert [result["status"] for result in results] == ["pass", "pass"]
    assert metrics.rows_read == 2 * NUM_ROWS


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], [(0, 0)] * 4),
        ([("a", 1)], [(0, 0)] * 4),
        ([(None, None)] * 3, [(3, 3), (0, 0), (0, 0), (0, 0)]),
        (
            [("", 1), ("", 7), ("", 7), ("a", None), (None, 1)],
            [(1, 1), (1, 3), (1, 2), (2, 2)],
        ),
    ],
)
def test_all_check_types_count_failures_on_stored_table_edge_cases(
    spark, rows, expected
):
    tables = {
        "plain": written(spark.createDataFrame(rows, "key string, part int")),
        "parts": spark.range(2),
    }
    checks = [
        not_null("plain", "key"),
        unique("plain", "key"),
        accepted_values("plain", "part", [0, 1]),
        relationships("plain", "part", "parts", "id"),
    ]
    results = run_checks(tables, checks, stored=True).select(
        "test_name", "failures", "failing_rows"
    )
    assert_rows(
        results,
        [(check.kind, *counts) for check, counts in zip(checks, expected, strict=True)],
    )


def test_partitioned_write_does_not_sort_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path / "dated"), "id bigint, day date", "day")
    df = spark.range(0, NUM_ROWS, 1, 1).selectExpr(
        "id", "date_add(DATE '2023-01-01', CAST(id % 365 AS int)) AS day"
    )
    with measured(spark) as metrics:
        table.overwrite(df, gather=False)
    assert metrics.written > 0 and metrics.held == 0
    assert (
        len(table.read().inputFiles()) == 12
        and sorted(table.read().collect()) == df.collect()
    )


def test_unsorted_writes_restores_session_config(spark):
    first = unsorted_writes(spark)
    second = unsorted_writes(spark)
    with ExitStack() as stack:
        with first:
            stack.enter_context(second)
        assert spark.conf.get(OPEN_FILES_SETTING, None) is not None
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None
    with settings(spark, {OPEN_FILES_SETTING: "3"}):
        with unsorted_writes(spark):
            assert spark.conf.get(OPEN_FILES_SETTING) == "3"
        assert spark.conf.get(OPEN_FILES_SETTING) == "3"
