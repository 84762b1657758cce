"""Tests that tables are stored as plain Parquet, writes are crash-safe, and merges rewrite only affected files."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from itertools import count

import duckdb
import pytest
from pyspark.sql import functions as F

from roadmart.jobs import audits, models
from roadmart.jobs.workspace import OUTPUT_SETTING
from roadmart.operators.table_merge import (
    compact,
    find_matching_files,
    insert_missing_into,
    replace_where,
    upsert_into,
    upsert_newer_into,
)
from roadmart.runtime import create_small_dataframe
from roadmart.sources.filesystem import Folder
from roadmart.sources.schemas import OBSERVATIONS_SCHEMA
from roadmart.sources.table import PARTITION_COLUMN, Table, period_of
from tests.compare import assert_rows, list_data_files
from tests.made_up import DEFAULT_TIMESTAMP, hours, observation
from tests.settings import NO_BROADCASTS, settings

MERGE_KEY = ["observation_id"]
JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 9) for month in (1, 2, 3))
INITIAL_ROWS = (
    observation("a", JANUARY, 1),
    observation("b", JANUARY, 2),
    observation("c", FEBRUARY, 3),
)
INITIAL_VOLUMES = [("a", 1), ("b", 2), ("c", 3)]


@pytest.fixture
def frame(spark):
    return lambda *rows: create_small_dataframe(spark, OBSERVATIONS_SCHEMA, rows)


@pytest.fixture
def table(spark, tmp_path, frame) -> Table:
    table = Table(
        spark, str(tmp_path / "raw rows_1"), OBSERVATIONS_SCHEMA, "observed_at"
    )
    table.overwrite(frame(*INITIAL_ROWS))
    return table


def read_volumes(table: Table) -> list[tuple[str, int]]:
    """Return sorted (ID, volume) pairs, asserting that DuckDB reads the same rows from the table's files."""
    spark_rows = sorted(
        map(tuple, table.read().select("observation_id", "traffic_volume").collect())
    )
    duckdb_result = duckdb.sql(
        f"SELECT observation_id, traffic_volume FROM '{table.path}/**/*.parquet'"
    )
    assert spark_rows == sorted(duckdb_result.fetchall())
    return spark_rows


def test_read_before_first_write_requires_schema(spark, tmp_path):
    assert (
        Table(spark, str(tmp_path / "typed"), OBSERVATIONS_SCHEMA).read().count() == 0
    )
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "untyped")).read()


def test_append_rejects_folder_with_externally_written_files(spark, tmp_path, frame):
    frame(*INITIAL_ROWS).write.parquet(str(tmp_path / "foreign"))
    with pytest.raises(ValueError, match="not written as this table"):
        Table(
            spark, str(tmp_path / "foreign"), OBSERVATIONS_SCHEMA, "observed_at"
        ).append(frame())


@pytest.mark.parametrize("session", [{}, NO_BROADCASTS])
def test_upsert_rewrites_only_files_with_matching_keys(spark, table, frame, session):
    january_file, february_file = sorted(list_data_files(table))
    batch_df = frame(
        observation("a", JANUARY, 9, source_row_number=5),
        observation("d", FEBRUARY, 4, source_row_number=6),
    )
    with settings(spark, session):
        assert (
            upsert_into(
                table, batch_df, MERGE_KEY, keep=["source_row_number"], same_period=True
            )
            == 1
        )
    assert february_file in list_data_files(
        table
    ) and january_file not in list_data_files(table)
    stored_df = spark.read.parquet(table.path).select(
        "observation_id", "traffic_volume", "source_row_number"
    )
    assert_rows(stored_df, [("a", 9, 0), ("b", 2, 0), ("c", 3, 0), ("d", 4, 6)])


def test_upsert_handles_nulls_in_updated_and_preserved_columns(spark, tmp_path):
    schema = "key string, value int, place int"
    table = Table(spark, str(tmp_path / "plain"), schema)
    table.overwrite(
        spark.createDataFrame([("a", 1, None), ("b", 2, 20), ("c", 3, 30)], schema)
    )
    batch_df = spark.createDataFrame(
        [("a", 7, 70), ("b", None, 80), ("d", 9, 90)], schema
    )
    for _ in range(2):
        upsert_into(table, batch_df, ["key"], ["place"])
        assert_rows(
            table.read(), [("a", 7, None), ("b", None, 20), ("c", 3, 30), ("d", 9, 90)]
        )


def test_replayed_upsert_does_not_rewrite_rest_of_partition(table, frame):
    batch_df = frame(observation("a", JANUARY, 9))
    upsert_into(table, batch_df, MERGE_KEY)
    unmatched_files = (
        table.read()
        .filter("observation_id != 'a'")
        .select(F.input_file_name())
        .collect()
    )
    upsert_into(table, batch_df, MERGE_KEY)
    assert set(
        table.read()
        .filter("observation_id != 'a'")
        .select(F.input_file_name())
        .collect()
    ) == set(unmatched_files)


def test_upsert_moves_row_to_new_partition_when_timestamp_changes(table, frame):
    upsert_into(table, frame(observation("a", MARCH, 7)), MERGE_KEY)
    assert_rows(
        table.scan()
        .filter(F.col(PARTITION_COLUMN) == date(2024, 3, 1))
        .select("observation_id"),
        [("a",)],
    )
    assert upsert_into(table, frame(observation("a", JANUARY, 8)), MERGE_KEY) == 1
    assert read_volumes(table) == [("a", 8), ("b", 2), ("c", 3)]


def test_insert_missing_skips_existing_keys_and_upsert_newer_skips_stale_rows(
    table, frame
):
    insert_missing_into(
        table,
        frame(observation("a", JANUARY, 9), observation("d", MARCH, 4)),
        MERGE_KEY,
        same_period=True,
    )
    stale_row = observation("b", volume=9, ingested_at=DEFAULT_TIMESTAMP - hours(1))
    same_timestamp_row = observation("c", volume=9)
    upsert_newer_into(
        table, frame(stale_row, same_timestamp_row), MERGE_KEY, "ingested_at"
    )
    assert read_volumes(table) == [("a", 1), ("b", 2), ("c", 9), ("d", 4)]


def test_replace_where_replaces_only_matching_rows(table, frame):
    replace_where(
        table,
        F.nullif("traffic_volume", F.lit(2)) == 1,
        frame(observation("d", MARCH, 4)),
    )
    assert read_volumes(table) == [("b", 2), ("c", 3), ("d", 4)]


def test_failed_write_leaves_table_unchanged_with_no_orphan_files(table, frame):
    leftovers_before = table.leftovers()
    failing_df = (
        frame(observation("a", JANUARY))
        .repartition(2)
        .withColumn("holiday", F.raise_error("made-up fault"))
    )
    with pytest.raises(Exception, match="made-up fault"):
        upsert_into(table, failing_df, MERGE_KEY)
    assert (
        read_volumes(table) == INITIAL_VOLUMES and table.leftovers() == leftovers_before
    )


@pytest.mark.parametrize("whole", [False, True])
def test_write_is_atomic_when_interrupted_at_any_file_move(
    table, frame, monkeypatch, whole
):
    def move_or_fail(*args) -> None:
        if next(move_counter) == fail_at:
            raise InterruptedError
        original_move(*args)

    original_move = Folder.move
    batch_df = frame(observation("a", JANUARY, 9), observation("d", MARCH, 4))
    committed_volumes = (
        [("a", 9), ("d", 4)] if whole else [("a", 9), ("c", 3), ("d", 4)]
    )
    commit_outcomes = []
    for fail_at in range(7):
        move_counter, table_with_notes = count(), table.with_notes(attempt=fail_at)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Folder, "move", move_or_fail)
            (
                table_with_notes.overwrite(batch_df)
                if whole
                else table_with_notes.replace([min(list_data_files(table))], batch_df)
            )
        commit_outcomes.append(table.stored_notes().get("attempt") == fail_at)
        assert read_volumes(table) == (
            committed_volumes if commit_outcomes[-1] else INITIAL_VOLUMES
        )
        table.overwrite(frame(*INITIAL_ROWS))
    assert commit_outcomes == [False] * 2 + [True] * 5


def test_compaction_rewrites_partitions_over_file_limit_and_preserves_metadata(
    table, frame
):
    initial_files = list_data_files(table)
    for batch_index in range(5):
        table.with_notes(micro_batch=batch_index).append(
            frame(observation(batch_index, MARCH, batch_index))
        )
    state_before = read_volumes(table), table.stored_notes()
    compact(table, max_files=3)
    assert [period_of(file) for file in list_data_files(table) - initial_files] == [
        "2024-03-01"
    ]
    assert (read_volumes(table), table.stored_notes()) == state_before


def test_upsert_rewrites_only_affected_daily_partitions(tmp_path, table, frame):
    daily_table = replace(table, path=str(tmp_path / "daily"), grain="day")
    daily_table.overwrite(
        frame(
            *[observation(number, JANUARY + hours(12 * number)) for number in range(10)]
        )
    )
    files_before = list_data_files(daily_table)
    upsert_into(daily_table, frame(observation(2, JANUARY + hours(72))), MERGE_KEY)
    assert set(map(period_of, files_before ^ list_data_files(daily_table))) == {
        "2024-01-10",
        "2024-01-12",
    }
    with pytest.raises(ValueError, match="filed by day"):
        replace(daily_table, grain="month").read()


def test_job_overwrites_its_previous_output(spark, odd_dir, empty_dir, tmp_path):
    with settings(spark, {OUTPUT_SETTING: str(tmp_path)}):
        for data_dir in (odd_dir, odd_dir, empty_dir):
            rows = models.dim_date(spark, data_dir).collect()
            assert_rows(spark.read.parquet(str(tmp_path / "dim_date")), rows)
    assert rows == []


@pytest.mark.parametrize("job", [audits.stale_dimension_orphans])
def test_read_only_job_writes_no_output(spark, odd_dir, tmp_path, job):
    with settings(spark, {OUTPUT_SETTING: str(tmp_path)}):
        assert job(spark, odd_dir).count() > 0
    assert not list(tmp_path.iterdir())


def test_finds_matching_files_across_multiple_tables(spark, tmp_path):
    unwritten_table, matched_table, unmatched_table = (
        Table(spark, str(tmp_path / name))
        for name in ("unwritten", "holding", "lacking")
    )
    matched_table.overwrite(spark.range(0, 3, 1, 1))
    expected_files = set(matched_table.parts())
    matched_table.append(spark.range(3, 6, 1, 1))
    unmatched_table.overwrite(spark.range(3, 6, 1, 1))
    assert find_matching_files(
        [unwritten_table, matched_table, unmatched_table], F.col("id") < 2
    ) == [set(), expected_files, set()]
