"""The loader's control state: watermarks, the run ledger and check results."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.operators.gate import SUCCESS
from roadmart.operators.merge import earliest_per_key, latest_per_key

NETWORK_FEED = "network"
DEFAULT_LOOKBACK_HOURS = 24


def get_station_watermarks(watermarks: DataFrame) -> DataFrame:
    """Return one watermark per station, choosing the one whose feed name sorts first."""
    return earliest_per_key(
        watermarks.filter(F.col("station_id").isNotNull()),
        ["station_id"],
        ["feed_name"],
    )


def with_station_feeds(stations: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add each station's `feed_name` and watermark (`last_event_at`).

    A station without a watermark gets the feed name `station-<id>`, with a random suffix if that name is in use.
    """
    station_watermarks = get_station_watermarks(watermarks).select(
        "station_id", "feed_name", "last_event_at"
    )
    existing_names = watermarks.select(F.col("feed_name").alias("taken"))
    default_name = F.format_string("station-%s", "station_id")
    new_name = F.concat_ws(
        "-", default_name, F.when(F.col("taken").isNotNull(), uuid.uuid4().hex[:8])
    )
    joined = stations.join(station_watermarks, "station_id", "left").join(
        existing_names, default_name == F.col("taken"), "left"
    )
    return joined.withColumn("feed_name", F.coalesce("feed_name", new_name)).drop(
        "taken"
    )


def advance_watermarks(
    watermarks: DataFrame, progress: DataFrame, now: datetime
) -> DataFrame:
    """Return all watermarks, advanced for the feeds that loaded a batch.

    `progress` has one row per feed: `feed_name`, `station_id`, `batch_id` and `max_observed_at`.
    A watermark never moves backwards, but its batch ID and update time are refreshed even if it does not advance.
    """
    return merge_watermark_versions(build_watermark_versions(watermarks, progress, now))


def build_watermark_versions(
    watermarks: DataFrame, progress: DataFrame, now: datetime
) -> DataFrame:
    """Union the stored watermarks with the updates from `progress`, which are flagged as `new`."""
    updates = progress.select(
        "feed_name",
        "station_id",
        "max_observed_at",
        "batch_id",
        F.lit(now),
        F.lit(True),
    )
    stored = watermarks.select(
        "feed_name", "station_id", "last_event_at", "last_batch_id", "updated_at"
    )
    return stored.withColumn("new", F.lit(False)).union(updates)


def merge_watermark_versions(versions: DataFrame) -> DataFrame:
    """Merge the output of `build_watermark_versions` into one watermark per feed."""

    def coalesce_preferred(name: str, is_preferred: Column) -> Column:
        return F.coalesce(F.max(F.when(is_preferred, F.col(name))), F.max(name)).alias(
            name
        )

    is_new = F.col("new")
    return versions.groupBy("feed_name").agg(
        coalesce_preferred("station_id", ~is_new),
        F.max("last_event_at").alias("last_event_at"),
        coalesce_preferred("last_batch_id", is_new),
        coalesce_preferred("updated_at", is_new),
    )


def get_station_progress(watermarks: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute per-station progress for `advance_watermarks` from observations with ingestion metadata."""
    progress = observations.groupBy("station_id").agg(
        F.max("observed_at").alias("max_observed_at"),
        F.max(F.struct("ingested_at", "batch_id"))["batch_id"].alias("batch_id"),
    )
    return with_station_feeds(progress, watermarks)


def get_first_successful_runs(run_log: DataFrame) -> DataFrame:
    """Return the earliest successful run of each batch, as stored in the run ledger."""
    return earliest_per_key(
        run_log.filter(F.col("status") == SUCCESS), ["batch_id"], ["finished_at"]
    )


def get_latest_successful_runs(run_log: DataFrame, *keys: str) -> DataFrame:
    """Return the most recently finished successful run per key, breaking ties by smallest batch ID."""
    latest_first = [-F.unix_micros("finished_at"), "batch_id"]
    return earliest_per_key(
        run_log.filter(F.col("status") == SUCCESS), keys, latest_first
    )


def get_latest_checks(check_log: DataFrame) -> DataFrame:
    """Return the latest record for each batch and check, as stored in the check results."""
    return latest_per_key(check_log, ["batch_id", "check_name"], ["recorded_at"]).drop(
        "recorded_at"
    )
