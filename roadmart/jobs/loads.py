"""Jobs that load the feed into a warehouse, one per load scenario."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.jobs.workspace import (
    write_files_to_folder,
    create_empty_warehouse,
    create_seeded_warehouse,
)
from roadmart.models.control import get_station_watermarks
from roadmart.plans.group_load import load_stations
from roadmart.plans.load import LoadOptions, load, read_watermark
from roadmart.plans.load_report import REPORT_SCHEMA, LoadRejectedError
from roadmart.plans.refresh import read_usable_feed
from roadmart.plans.store import get_raw_coverage
from roadmart.plans.warehouse import Warehouse
from roadmart.runtime import create_small_dataframe
from roadmart.sources.datasets import read_dataset, read_feed

BACKFILL = LoadOptions(
    start_at=datetime(2024, 1, 20),
    end_at=datetime(2024, 1, 28, 23),
    batch_id="backfill",
)
FAULTY_DAYS = LoadOptions(
    start_at=datetime(2024, 4, 9), end_at=datetime(2024, 4, 10, 23), batch_id="faulty"
)
EMPTY_MONTH = LoadOptions(
    start_at=datetime(2025, 1, 1), end_at=datetime(2025, 1, 31, 23), batch_id="vacant"
)
FIRST_RUN_AT = datetime(2024, 3, 1, tzinfo=UTC)

ROW_COUNT_COLUMNS = (
    "source_rows",
    "window_rows",
    "accepted_rows",
    "rejected_rows",
    "rejection_rate",
)
RECORD_COUNT_COLUMNS = ("quarantined_rows", "ledger_rows", "check_rows")
POST_LOAD_COLUMNS = ("warehouse_raw_rows", "mark_after")
OUTCOME_SCHEMA = f"{REPORT_SCHEMA}, mark_after timestamp_ntz, quarantined_rows bigint, ledger_rows bigint, check_rows bigint"


class LoadInterrupted(Exception):
    """Raised to simulate a failure between two write steps of a load."""


def _attempt_load(warehouse: Warehouse, feed: DataFrame, options: LoadOptions) -> dict:
    """Run a load and return its report with the resulting raw table coverage and watermark, even if rejected."""
    try:
        outcome = asdict(load(warehouse, feed, options))
    except LoadRejectedError as exc:
        outcome = asdict(exc.report) | get_raw_coverage(warehouse)
    return outcome | {"mark_after": read_watermark(warehouse, options.feed_name)}


def load_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load from a directory of CSV files and return the new raw table."""
    warehouse = create_empty_warehouse(spark)
    files_df = read_dataset(spark, data_dir, "csv_files")
    with suppress(LoadRejectedError):
        load(
            warehouse,
            read_usable_feed(
                warehouse, write_files_to_folder(files_df, "csv"), files_df
            ),
            LoadOptions(batch_id="initial"),
        )
    return warehouse.raw.read().drop("ingested_at")


def load_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw table with the full feed if it passes the quality gate, and return the outcome."""
    options = LoadOptions(batch_id="full", full_refresh=True)
    outcome = _attempt_load(
        create_seeded_warehouse(spark, data_dir), read_feed(spark, data_dir), options
    )
    return create_small_dataframe(spark, OUTCOME_SCHEMA, [outcome]).select(
        "status",
        *ROW_COUNT_COLUMNS,
        "warehouse_raw_rows",
        "warehouse_min_at",
        "warehouse_max_at",
        "mark_after",
    )


def load_incremental(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Run three incremental loads: rows that landed before `first_run_at`, the full feed, and a replay."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    feed_df = read_feed(spark, data_dir)
    batches = {
        "first": feed_df.filter(F.col("landed_at") < first_run_at),
        "second": feed_df,
        "replay": feed_df,
    }
    outcomes = [
        _attempt_load(warehouse, batch_df, LoadOptions(batch_id=batch_id))
        for batch_id, batch_df in batches.items()
    ]
    return create_small_dataframe(spark, OUTCOME_SCHEMA, outcomes).select(
        "batch_id",
        "status",
        "start_at",
        *ROW_COUNT_COLUMNS,
        "inserted_rows",
        "updated_rows",
        *POST_LOAD_COLUMNS,
    )


def load_backfill(
    spark: SparkSession, data_dir: str, period: LoadOptions = BACKFILL
) -> DataFrame:
    """Backfill a period that precedes the lookback window and return the outcome."""
    outcome = _attempt_load(
        create_seeded_warehouse(spark, data_dir), read_feed(spark, data_dir), period
    )
    accepted_stats_columns = (
        "distinct_observations",
        "min_observed_at",
        "max_observed_at",
    )
    return create_small_dataframe(spark, OUTCOME_SCHEMA, [outcome]).select(
        "status",
        "run_mode",
        *ROW_COUNT_COLUMNS,
        *accepted_stats_columns,
        *POST_LOAD_COLUMNS,
    )


def load_refused_batches(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[LoadOptions] = (FAULTY_DAYS, EMPTY_MONTH),
) -> DataFrame:
    """Attempt to load periods with many invalid rows or no rows, and report the warehouse state after each."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    feed_df = read_feed(spark, data_dir)
    outcomes = []
    for options in periods:
        outcome = _attempt_load(warehouse, feed_df, options)
        quarantined_df = warehouse.quarantine.read(options.batch_id)
        row_counts = {
            "quarantined_rows": (
                None if quarantined_df is None else quarantined_df.count()
            ),
            "ledger_rows": warehouse.runs.read().count(),
            "check_rows": warehouse.checks.read().count(),
        }
        outcomes.append(outcome | row_counts)
    return create_small_dataframe(spark, OUTCOME_SCHEMA, outcomes).select(
        "batch_id",
        "status",
        "window_rows",
        "rejected_rows",
        "rejection_rate",
        *RECORD_COUNT_COLUMNS,
        *POST_LOAD_COLUMNS,
    )


def load_restart(
    spark: SparkSession, data_dir: str, stop_after: str = "rows"
) -> DataFrame:
    """Test failure recovery: interrupt the daily load after a write step, rerun it and return the raw table."""

    def inject_failure(step: str) -> None:
        if step == stop_after:
            raise LoadInterrupted

    warehouse = create_seeded_warehouse(spark, data_dir)
    feed_df = read_feed(spark, data_dir)
    options = LoadOptions(batch_id="daily")
    with suppress(LoadInterrupted, LoadRejectedError):
        load(warehouse, feed_df, options, on_step=inject_failure)
    reopened_warehouse = Warehouse(spark, warehouse.root)
    with suppress(LoadRejectedError):
        load(reopened_warehouse, feed_df, options)
    return reopened_warehouse.raw.read().select(
        "observation_id",
        "station_id",
        "observed_at",
        "traffic_volume",
        "source_row_number",
        "batch_id",
    )


def load_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each station with its own watermark and quality gate, and return the per-station outcomes."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    results_df = load_stations(warehouse, read_feed(spark, data_dir))
    row_counts_df = (
        warehouse.raw.read()
        .groupBy("station_id")
        .agg(F.count("*").alias("warehouse_raw_rows"))
    )
    watermarks_df = get_station_watermarks(warehouse.marks.read()).select(
        "station_id", F.col("last_event_at").alias("mark_after")
    )
    return (
        results_df.join(row_counts_df, "station_id", "left")
        .join(watermarks_df, "station_id", "left")
        .fillna(0, "warehouse_raw_rows")
        .select(
            "station_id",
            "status",
            "start_at",
            "window_rows",
            "accepted_rows",
            "rejected_rows",
            *POST_LOAD_COLUMNS,
        )
    )
