"""Mart aggregations. Each observation is counted once, even when several share a station and hour."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.functions.exact import exact_median, rounded_ratio
from roadmart.models.star import WEATHER_LABELS, is_heavy, weather_key
from roadmart.runtime import written

HOURLY_MART = "mart_hourly_patterns"
WEATHER_MART = "mart_weather_impact"
CONGESTION_MART = "mart_congestion_profile"

HOUR_OF_DAY = ("hour_of_day", "is_weekend")
HOUR_OF_WEEK = ("iso_day_of_week", *HOUR_OF_DAY)
VOLUME_TOTALS = ("observation_count", "total_volume", "heavy_rows")


def volume_aggregates(weight: Column | int = 1) -> list[Column]:
    """Return aggregates that are additive across batches, used to derive means and rates."""
    row_weight = F.lit(weight).cast("long")
    return [
        F.sum(row_weight).alias("observation_count"),
        F.sum(row_weight * F.col("traffic_volume")).alias("total_volume"),
        F.sum(F.when(is_heavy(), row_weight).otherwise(0)).alias("heavy_rows"),
    ]


def volume_rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up volume totals."""
    return [F.sum(name).alias(name) for name in VOLUME_TOTALS]


@cache
def mean_volume(places: int = 1) -> Column:
    """Compute `avg_traffic_volume` from volume totals."""
    return rounded_ratio(
        F.col("total_volume"), F.col("observation_count"), places
    ).alias("avg_traffic_volume")


@cache
def heavy_rate() -> Column:
    """Compute `heavy_traffic_rate_percent` from volume totals."""
    rate = rounded_ratio(F.col("heavy_rows") * 100, F.col("observation_count"))
    return rate.alias("heavy_traffic_rate_percent")


def compute_hourly_metrics(totals_df: DataFrame, *keys: str) -> DataFrame:
    """Compute the hourly mart's columns from volume totals that include the median."""
    return totals_df.select(
        *keys,
        *HOUR_OF_DAY,
        "observation_count",
        mean_volume(),
        "median_traffic_volume",
        heavy_rate(),
    )


def mart_hourly_patterns(fact_df: DataFrame, *keys: str) -> DataFrame:
    """Compute mean volume, exact median and heavy traffic rate by hour, weekend flag and optional `keys`."""
    median = exact_median("traffic_volume").alias("median_traffic_volume")
    return compute_hourly_metrics(
        fact_df.groupBy(*keys, *HOUR_OF_DAY).agg(*volume_aggregates(), median), *keys
    )


def weather_aggregates() -> list[Column]:
    """Return the volume aggregates plus the sum of `temp_celsius` in hundredths of a degree."""
    return [
        *volume_aggregates(),
        F.sum(F.rint(F.col("temp_celsius") * 100).cast("long")).alias(
            "total_hundredths"
        ),
    ]


def compute_weather_metrics(totals_df: DataFrame) -> DataFrame:
    """Compute the weather mart's columns from weather totals that include the labels."""
    mean_celsius = rounded_ratio(
        F.col("total_hundredths"), F.col("observation_count") * 100
    )
    return totals_df.select(
        "weather_main",
        "weather_description",
        "observation_count",
        mean_volume(),
        mean_celsius.alias("avg_temp_celsius"),
        heavy_rate(),
    )


def mart_weather_impact(
    key_totals_df: DataFrame, dim_weather_df: DataFrame
) -> DataFrame:
    """Compute traffic and temperature metrics per weather condition from totals per `weather_key`.

    Aggregating the fact table before the join avoids skew from a dominant condition and the need to
    broadcast the dimension, which grows with label cardinality. Facts with no dimension row are dropped.
    """
    return compute_weather_metrics(
        key_totals_df.join(dim_weather_df.hint("merge"), "weather_key")
    )


def weather_mart_from_label_totals(label_totals_df: DataFrame) -> DataFrame:
    """Build the weather mart from totals per label pair, which avoids hashing a key for every reading."""
    key_window = Window.partitionBy("weather_key")
    key_totals = {
        name: F.sum(name).over(key_window)
        for name in (*VOLUME_TOTALS, "total_hundredths")
    }
    return compute_weather_metrics(
        label_totals_df.select("*", weather_key()).withColumns(key_totals)
    )


def weather_mart_from_staging(staging_df: DataFrame) -> DataFrame:
    """Build the weather mart in a single scan of the staging model."""
    return weather_mart_from_label_totals(
        staging_df.groupBy(*WEATHER_LABELS).agg(*weather_aggregates())
    )


def compute_congestion_metrics(totals_df: DataFrame) -> DataFrame:
    """Compute the congestion mart's columns from volume totals that include the peak."""
    return totals_df.select(
        *HOUR_OF_WEEK,
        "observation_count",
        mean_volume(),
        heavy_rate(),
        "peak_traffic_volume",
    )


def mart_congestion_profile(fact_df: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Compute mean, heavy traffic rate and peak by hour of week. Each row counts as `weight` observations."""
    peak = F.max("traffic_volume").alias("peak_traffic_volume")
    return compute_congestion_metrics(
        fact_df.groupBy(*HOUR_OF_WEEK).agg(*volume_aggregates(weight), peak)
    )


def compute_all_mart_totals(
    readings_df: DataFrame, weather_columns: Sequence[str] = ("weather_key",)
) -> DataFrame:
    """Compute totals and date ranges for all three marts in one scan; filter them with `select_mart_totals`.

    Readings are pre-aggregated by weather condition, and by hour of week and volume, so the medians are
    computed over at most 168 x 10,001 rows.
    """
    histogram_keys = [*HOUR_OF_WEEK, "volume"]
    by_hour = F.col("by_hour")
    volume = F.col("volume")
    date_bounds = F.min("observation_date").alias("first"), F.max(
        "observation_date"
    ).alias("last")
    preaggregated_df = (
        readings_df.withColumn("volume", F.col("traffic_volume"))
        .groupingSets(
            [histogram_keys, list(weather_columns)], *histogram_keys, *weather_columns
        )
        .agg(
            *weather_aggregates(),
            *date_bounds,
            (F.grouping(volume) == 0).alias("by_hour"),
        )
    )
    finest_grain = ["by_hour", *HOUR_OF_WEEK, *weather_columns]
    mart_name = F.when(
        F.grouping_id() == 0, F.when(by_hour, CONGESTION_MART).otherwise(WEATHER_MART)
    )
    return preaggregated_df.groupingSets(
        [finest_grain, ["by_hour", *HOUR_OF_DAY]], *finest_grain
    ).agg(
        mart_name.when(by_hour, HOURLY_MART).alias("mart"),
        exact_median(volume, F.col("observation_count")).alias("median_traffic_volume"),
        F.max(volume).alias("peak_traffic_volume"),
        F.min("first").alias("min_date"),
        F.max("last").alias("max_date"),
        F.sum("total_hundredths").alias("total_hundredths"),
        *volume_rollup_aggregates(),
    )


def select_mart_totals(mart_name: str, all_totals_df: DataFrame) -> DataFrame:
    """Filter the output of `compute_all_mart_totals` to the given mart."""
    return all_totals_df.filter(F.col("mart") == mart_name)


def calendar_rollup(fact_df: DataFrame) -> DataFrame:
    """Roll up traffic by month, quarter, year and overall, with exact distinct day and station counts.

    The fact table is scanned once and aggregated to one row per station and month, with the observed
    days stored in a bitmask. Only those rows are exploded to the four grains.
    """
    month = F.col("month")
    period_labels = {
        "month": F.format_string("%04d-%02d", F.year(month), F.month(month)),
        "quarter": F.format_string("%04d-Q%d", F.year(month), F.quarter(month)),
        "year": F.format_string("%04d", F.year(month)),
        "all": F.lit("all"),
    }
    periods = F.inline(
        F.array(
            *[
                F.struct(label.alias("period"), F.lit(grain).alias("grain"))
                for grain, label in period_labels.items()
            ]
        )
    )
    day_bit = F.expr("shiftleft(1L, day(observation_date))")
    station_months_df = written(
        fact_df.groupBy(
            "station_id", F.trunc("observation_date", "month").alias("month")
        ).agg(*volume_aggregates(), F.bit_or(day_bit).alias("days"))
    )
    totals_df = (
        station_months_df.select("*", periods)
        .groupBy("period", "grain")
        .agg(
            *volume_rollup_aggregates(),
            F.count_distinct("station_id").alias("stations"),
        )
    )
    day_counts_df = (
        station_months_df.groupBy("month")
        .agg(F.bit_count(F.bit_or("days")).alias("days"))
        .select("days", periods)
        .groupBy("period", "grain")
        .agg(F.sum("days").alias("observed_days"))
    )
    return totals_df.join(day_counts_df, ["period", "grain"]).select(
        "period",
        "grain",
        "observation_count",
        "observed_days",
        "stations",
        mean_volume(),
        heavy_rate(),
    )
