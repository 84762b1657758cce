"""Jobs that merge staged batches and logs into warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.jobs.workspace import (
    cast_decimals_to_double,
    create_empty_warehouse,
    read_raw,
    read_staged,
    create_seeded_warehouse,
    stored,
)
from roadmart.models import control
from roadmart.models.star import WEATHER_LABELS, lowercase_weather_labels
from roadmart.operators.merge import merge_versions
from roadmart.plans import store
from roadmart.plans.congestion_upkeep import merge_and_update_mart
from roadmart.sources.datasets import read_dataset
from roadmart.sources.table import PARTITION_COLUMN

BUSINESS_KEY = ("station_id", "observed_at", *WEATHER_LABELS)

# Named event-time ranges as (start, end). Both bounds are inclusive; None means unbounded.
EXTRACTS = {
    "history": (None, datetime(2024, 1, 1) - store.TIMESTAMP_INCREMENT),
    "month": (datetime(2024, 1, 1), datetime(2024, 2, 1) - store.TIMESTAMP_INCREMENT),
    "recent": (datetime(2024, 2, 1), None),
    "night": (datetime(2024, 1, 31, 22), datetime(2024, 2, 1, 5)),
}


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batches into the raw table by observation ID and return the table."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    store.merge_staged(warehouse, read_staged(spark, data_dir))
    return warehouse.raw.read()


def read_by_event_time(
    spark: SparkSession, data_dir: str, extracts: Mapping[str, tuple] = EXTRACTS
) -> DataFrame:
    """Merge the staged batches, then query each event-time range in SQL with monthly partition pruning."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    store.merge_staged(warehouse, read_staged(spark, data_dir))
    query = f"SELECT * EXCEPT ({PARTITION_COLUMN}) FROM raw.traffic_observations"
    extract_dfs = [
        warehouse.sql(query, *extracts[name]).select(F.lit(name).alias("period"), "*")
        for name in extracts
    ]
    return reduce(DataFrame.union, extract_dfs)


def upsert_by_business_key(
    spark: SparkSession, data_dir: str, key: Sequence[str] = BUSINESS_KEY
) -> DataFrame:
    """Upsert by business key (station, time and weather) so that corrections replace the original readings."""
    raw_df = lowercase_weather_labels(read_raw(spark, data_dir))
    staged_df = lowercase_weather_labels(read_staged(spark, data_dir))
    merged_df = merge_versions(
        raw_df,
        staged_df,
        key,
        "ingested_at",
        ties=["source_row_number", "observation_id"],
    )
    readings_df = stored(merged_df, "readings")
    return readings_df.select(
        *key, "observation_id", "traffic_volume", "batch_id", "replaced_rows"
    )


def record_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the runs table from the loader's log, keeping the first successful run of each batch."""
    warehouse = create_empty_warehouse(spark)
    store.record_runs(
        warehouse,
        control.get_first_successful_runs(read_dataset(spark, data_dir, "run_records")),
    )
    return cast_decimals_to_double(warehouse.runs.read().drop("status"))


def record_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the check results table from the loader's log, keeping the latest record of each check."""
    warehouse = create_empty_warehouse(spark)
    store.record_checks(
        warehouse,
        control.get_latest_checks(read_dataset(spark, data_dir, "check_records")),
    )
    return cast_decimals_to_double(warehouse.checks.read())


def advance_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each station's watermark from the staged batches and flag the watermarks that advanced."""
    warehouse = create_empty_warehouse(spark)
    initial_watermarks_df = read_dataset(spark, data_dir, "load_marks")
    warehouse.marks.overwrite(initial_watermarks_df)
    store.store_watermarks(
        warehouse,
        control.get_station_progress(
            initial_watermarks_df, read_staged(spark, data_dir)
        ),
    )
    previous_df = control.get_station_watermarks(initial_watermarks_df).select(
        "station_id", F.col("last_event_at").alias("earlier")
    )
    watermarks_df = control.get_station_watermarks(warehouse.marks.read()).join(
        previous_df, "station_id", "left"
    )
    has_advanced = ~F.col("last_event_at").eqNullSafe(F.col("earlier"))
    return watermarks_df.select(
        "station_id", "last_event_at", "last_batch_id", has_advanced.alias("advanced")
    )


def maintain_congestion_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the congestion mart from the staged rows and the rows they replace."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    merge_and_update_mart(warehouse, read_staged(spark, data_dir))
    return warehouse.congestion_mart.read()
