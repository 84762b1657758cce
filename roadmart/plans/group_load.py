"""Load many stations or deliveries in one job, with a quality gate per group so one failure does not block the rest.

Gate results stay in Spark as a table with one row per group. Rows are joined only against the failed groups and are
never processed in a per-group task, so a station or file that holds a third of all rows does not cause skew.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.functions.times import subtract_hours
from roadmart.models.control import (
    DEFAULT_LOOKBACK_HOURS,
    NETWORK_FEED,
    with_station_feeds,
)
from roadmart.models.feed import (
    accepted_rows,
    parse_event_time,
    rejected_rows,
    require_feed_columns,
    validate_feed,
)
from roadmart.operators.gate import (
    SUCCESS,
    explode_batch_checks,
    summarize_batch,
    apply_quality_gate,
)
from roadmart.operators.joins import join_lookup, exclude_keys
from roadmart.operators.merge import inherit_target_columns
from roadmart.operators.validation import with_batch_metadata
from roadmart.plans import store
from roadmart.plans.warehouse import Warehouse
from roadmart.runtime import (
    HIGH_COMPRESSION_CODEC,
    run_concurrently,
    written,
    written_for_now,
)

DELIVERY_BATCH_PREFIX = "file-"


def load_stations(
    warehouse: Warehouse,
    feed_df: DataFrame,
    job_id: str | None = None,
    lookback_hours: int = DEFAULT_LOOKBACK_HOURS,
) -> DataFrame:
    """Load each station from its own watermark minus the lookback, and return the gate result per station.

    A station's batch id is `<job_id>-<station_id>`; all rejected rows are quarantined under the job id.
    When a job is rerun, the stations that it has already loaded reuse their recorded load windows.
    """
    require_feed_columns(feed_df)
    job_id = job_id or uuid.uuid4().hex
    start_at = F.col("start_at")
    batch_id = F.concat_ws("-", F.lit(job_id), "station_id")
    stations_df = feed_df.groupBy("station_id").agg(F.count("*").alias("source_rows"))
    watermark_windows_df = with_station_feeds(
        stations_df, warehouse.marks.read()
    ).select(
        "station_id",
        "source_rows",
        "feed_name",
        batch_id.alias("batch_id"),
        subtract_hours("last_event_at", lookback_hours).alias("start_at"),
    )
    previous_runs_df = warehouse.runs.read().filter(
        F.col("batch_id").startswith(f"{job_id}-")
    )
    windows_df = written(
        inherit_target_columns(
            watermark_windows_df, previous_runs_df, ["batch_id"], ["start_at"]
        )
    )
    joined_df = join_lookup(
        feed_df, windows_df.select("station_id", "start_at"), ["station_id"]
    )
    in_window_df = joined_df.filter(
        start_at.isNull() | (parse_event_time() >= start_at)
    ).drop("start_at")
    with written_for_now(
        validate_feed(in_window_df), compression=HIGH_COMPRESSION_CODEC
    ) as validated_df:
        summaries_df = windows_df.join(
            summarize_batch(validated_df, "station_id", stored=True),
            "station_id",
            "left",
        ).fillna(0)
        gate_results_df = _store_passing_groups(
            warehouse, validated_df, summaries_df, "station_id", batch_id, job_id
        )
    store.store_watermarks(
        warehouse, gate_results_df.filter(F.col("status") == SUCCESS)
    )
    return gate_results_df


def load_deliveries(
    warehouse: Warehouse, feed_df: DataFrame, job_id: str, feed_name: str = NETWORK_FEED
) -> DataFrame:
    """Load each file in full, with no time window, and return the gate result per file.

    A file's batch id is `file-<file_id>`, so reloading it replaces its rows without recording another run.
    """
    batch_id = F.concat(F.lit(DELIVERY_BATCH_PREFIX), "file_id")
    run_details = {
        "batch_id": batch_id,
        "feed_name": F.lit(feed_name),
        "source_rows": F.col("window_rows"),
        "start_at": F.lit(None).cast("timestamp_ntz"),
    }
    with written_for_now(
        validate_feed(feed_df), compression=HIGH_COMPRESSION_CODEC
    ) as validated_df:
        summaries_df = summarize_batch(
            validated_df, "file_id", stored=True, station_id=F.min("station_id")
        )
        gate_results_df = _store_passing_groups(
            warehouse,
            validated_df,
            summaries_df.withColumns(run_details),
            "file_id",
            batch_id,
            job_id,
        )
    latest_batch = F.max(F.struct("max_observed_at", "batch_id")).alias("newest")
    watermarks_df = (
        gate_results_df.filter(F.col("status") == SUCCESS)
        .groupBy("feed_name")
        .agg(latest_batch)
    )
    store.store_watermarks(
        warehouse,
        watermarks_df.select("feed_name", "newest.*", F.lit(None).alias("station_id")),
    )
    return gate_results_df


def file_id_from_batch_id() -> Column:
    """Extract `file_id` from the batch id of a row written by `load_deliveries`."""
    return (
        F.substr("batch_id", F.lit(len(DELIVERY_BATCH_PREFIX) + 1))
        .try_cast("long")
        .alias("file_id")
    )


def _store_passing_groups(
    warehouse: Warehouse,
    validated_df: DataFrame,
    summaries_df: DataFrame,
    group_key: str,
    batch_id: Column,
    job_id: str,
) -> DataFrame:
    """Apply the quality gate to each group and write the groups that pass.

    A row's `batch_id` is derived from its `group_key`, so no join is needed to assign it.
    """
    spark = warehouse.spark
    started_at = datetime.now(UTC)
    gate_results_df, ingested_at, _ = run_concurrently(
        spark,
        lambda: written(apply_quality_gate(summaries_df)),
        lambda: store.next_load_timestamp(warehouse),
        lambda: warehouse.quarantine.write(rejected_rows(validated_df), job_id),
    )
    passed_groups_df = gate_results_df.filter(F.col("status") == SUCCESS)
    failed_keys_df = gate_results_df.filter(F.col("status") != SUCCESS).select(
        group_key
    )
    accepted_df, (min_observed_at, max_observed_at) = run_concurrently(
        spark,
        lambda: exclude_keys(
            accepted_rows(validated_df).filter(F.col(group_key).isNotNull()),
            failed_keys_df,
            [group_key],
        ),
        passed_groups_df.agg(F.min("min_observed_at"), F.max("max_observed_at")).first,
    )
    needs_repartition = min_observed_at is not None and warehouse.raw.needs_gathering(
        max_observed_at - min_observed_at
    )
    store.upsert_accepted_rows(
        warehouse,
        with_batch_metadata(accepted_df, batch_id, ingested_at),
        ingested_at,
        gather=needs_repartition,
    )

    run_details = {
        "run_mode": "incremental",
        "started_at": started_at,
        "finished_at": datetime.now(UTC),
        "end_at": None,
    }
    runs_df = passed_groups_df.withColumns(
        {name: F.lit(value) for name, value in run_details.items()}
    )
    run_concurrently(
        spark,
        lambda: store.record_runs(warehouse, runs_df),
        lambda: store.record_checks(
            warehouse, explode_batch_checks(passed_groups_df, "batch_id")
        ),
    )
    return gate_results_df
