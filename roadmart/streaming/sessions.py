"""Incremental sessionization of heavy traffic from out-of-order observations.

Spark's `session_window` emits a session only after a watermark closes it, and drops late rows.
Here stored sessions stay open: each micro-batch is merged with the sessions close to it in time.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.functions.times import to_epoch_hour
from roadmart.models.star import is_heavy
from roadmart.operators.joins import with_join_hint
from roadmart.operators.merge import semi_join
from roadmart.operators.sequences import assign_session_ids
from roadmart.operators.table_merge import FILE_COLUMN, located
from roadmart.sources.table import Table, period_of
from roadmart.streaming.job import StreamJob, maintain_aggregates

SESSIONS_SCHEMA = "station_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, heavy_rows bigint, peak_volume int"
SESSION_KEY = ["station_id", "first_at"]


def _aggregate_intervals(intervals: DataFrame, group_col: str) -> DataFrame:
    aggregated_df = intervals.groupBy("station_id", group_col).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("heavy_rows").alias("heavy_rows"),
        F.max("peak_volume").alias("peak_volume"),
    )
    return aggregated_df.drop(group_col)


def merge_intervals(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each station's intervals that overlap or are at most `gap` apart."""
    return _aggregate_intervals(
        assign_session_ids(
            intervals, ["station_id"], "first_at", "last_at", F.lit(gap)
        ),
        "session",
    )


def sessions_of(observations: DataFrame, gap: timedelta) -> DataFrame:
    """Group heavy-traffic observations into sessions.

    Rows are pre-aggregated by clock hour, which bounds the number of rows a task sorts per station.
    """
    point_intervals = observations.filter(is_heavy()).select(
        "station_id",
        to_epoch_hour("observed_at").alias("hour"),
        F.col("observed_at").alias("first_at"),
        F.col("observed_at").alias("last_at"),
        F.lit(1).alias("heavy_rows"),
        F.col("traffic_volume").alias("peak_volume"),
    )
    return merge_intervals(_aggregate_intervals(point_intervals, "hour"), gap)


def _explode_by_day(sessions: DataFrame, margin: timedelta) -> DataFrame:
    days = F.sequence(
        *[
            F.unix_date(F.to_date(bound))
            for bound in (F.col("first_at") - margin, F.col("last_at") + margin)
        ]
    )
    return sessions.withColumn("day", F.explode(days))


def merge_sessions(table: Table, fresh: DataFrame, gap: timedelta) -> None:
    """Merge new sessions into the table, matching them to candidate stored sessions by station and day.

    Sessions are partitioned by end time, so partitions too old to merge with any new session are pruned.
    """
    parts = table.parts()
    start_periods = parts and table.periods_of(
        fresh.select((F.col("first_at") - gap).alias("last_at"))
    )
    if not (
        candidate_parts := [
            part
            for part in parts
            if start_periods and period_of(part) >= min(start_periods)
        ]
    ):
        table.append(fresh)
        return
    existing_df = table.scan(candidate_parts).withColumn(FILE_COLUMN, table.file())
    affected_days = with_join_hint(_explode_by_day(fresh, gap))
    candidates = (
        semi_join(
            _explode_by_day(existing_df, timedelta()),
            affected_days,
            ["station_id", "day"],
        )
        .drop("day")
        .distinct()
    )
    with located(table, candidates, SESSION_KEY) as matches:
        matches.replace_with(
            merge_intervals(fresh.unionByName(matches.rows.select(fresh.columns)), gap)
        )


def heavy_sessions(
    observations: DataFrame, folder: str, gap_hours: int = 2
) -> StreamJob:
    """Maintain per-station sessions of heavy-traffic rows at most `gap_hours` apart. Late rows can merge sessions."""
    if gap_hours < 1:
        raise ValueError(
            "Sessions are built from clock hours, so the gap must be one hour or more"
        )
    gap = timedelta(hours=gap_hours)
    table = Table(
        observations.sparkSession, f"{folder}/sessions", SESSIONS_SCHEMA, "last_at"
    )
    volumes = observations.select("station_id", "observed_at", "traffic_volume")
    return maintain_aggregates(
        volumes,
        folder,
        table,
        partial(sessions_of, gap=gap),
        partial(merge_sessions, gap=gap),
    )
