"""Streaming aggregations: the weather mart and daily volumes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.models import marts, star
from roadmart.models.feed import get_valid_readings
from roadmart.operators.table_merge import combine_into, delete_insert_into
from roadmart.runtime import written_for_now
from roadmart.sources.table import Table
from roadmart.streaming.job import (
    StreamJob,
    build_foreach_batch_writer,
    maintain_aggregates,
)


def weather_mart(feed: DataFrame, folder: str) -> StreamJob:
    """Incrementally update the weather mart from the feed's valid rows.

    The state is a few exact sums per pair of labels, and only the pairs that changed are written.
    """
    readings = star.lowercase_weather_labels(get_valid_readings(feed))
    mart = marts.compute_weather_metrics(
        readings.withColumn(
            "temp_celsius", star.celsius_hundredths(F.col("temp_kelvin")) / 100
        )
        .groupBy(*star.WEATHER_LABELS)
        .agg(*marts.weather_aggregates())
    )
    table = Table(feed.sparkSession, f"{folder}/mart", mart.schema.toNullable().toDDL())

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with written_for_now(batch_df) as updates:
            delete_insert_into(table, updates, star.WEATHER_LABELS)

    return StreamJob(
        build_foreach_batch_writer(mart, folder, process_batch, [table]).outputMode(
            "update"
        ),
        table.read,
    )


def daily_volume(observations: DataFrame, folder: str) -> StreamJob:
    """Maintain daily volume metrics per station. A late row updates its day, no matter how old."""
    group_keys = ["station_id", "observation_date"]

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        peak = F.max("traffic_volume").alias("peak_traffic_volume")
        daily_groups = batch_df.withColumn(
            "observation_date", F.to_date("observed_at")
        ).groupBy(group_keys)
        return daily_groups.agg(*marts.volume_aggregates(), peak).select(
            "*", marts.mean_volume()
        )

    def merge_aggregates(partials: DataFrame) -> DataFrame:
        peak = F.max("peak_traffic_volume").alias("peak_traffic_volume")
        return (
            partials.groupBy(group_keys)
            .agg(*marts.volume_rollup_aggregates(), peak)
            .select("*", marts.mean_volume())
        )

    table = Table(
        observations.sparkSession, f"{folder}/days", time_column="observation_date"
    )
    volumes = observations.select("station_id", "observed_at", "traffic_volume")
    return maintain_aggregates(
        volumes,
        folder,
        table,
        aggregate_batch,
        partial(combine_into, keys=group_keys, combine=merge_aggregates),
    )
