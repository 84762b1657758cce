"""Metrics for the dashboard and monitoring gauges. Rendering is left to other tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadmart.functions.text import title
from roadmart.models.marts import (
    HOURLY_MART,
    heavy_rate,
    mean_volume,
    volume_rollup_aggregates,
    select_mart_totals,
    volume_aggregates,
)

# Maximum number of conditions in the weather panel, and minimum observations per condition.
WEATHER_PANEL_ROWS = 8
WEATHER_PANEL_MIN_SUPPORT = 100

# Maximum and minimum weather bar length, and maximum height of the hourly curve.
BAR_MAX_SIZE = 100
BAR_MIN_SIZE = 3
CURVE_MAX_HEIGHT = 130

# Monitoring gauges as (metric name, state label, source column).
GAUGES = (
    ("traffic_ingestion_rows", "source", "source_rows"),
    ("traffic_ingestion_rows", "accepted", "accepted_rows"),
    ("traffic_ingestion_rows", "rejected", "rejected_rows"),
    ("traffic_ingestion_rejection_rate", "", "rejection_rate"),
    ("traffic_warehouse_raw_rows", "", "warehouse_raw_rows"),
)


def compute_table_coverage(raw_df: DataFrame) -> DataFrame:
    """Compute the raw table's row count and event time range."""
    return raw_df.agg(
        F.count("*").alias("warehouse_raw_rows"),
        F.min("observed_at").alias("warehouse_min_at"),
        F.max("observed_at").alias("warehouse_max_at"),
    )


def compute_hourly_totals(fact_df: DataFrame) -> DataFrame:
    """Compute volume totals and date range per hour of day, for the headline KPIs and the hourly curve."""
    date_bounds = F.min("observation_date").alias("min_date"), F.max(
        "observation_date"
    ).alias("max_date")
    return fact_df.groupBy("hour_of_day").agg(*volume_aggregates(), *date_bounds)


def hourly_totals_from_mart_totals(all_totals_df: DataFrame) -> DataFrame:
    """Derive the same result as `compute_hourly_totals` from the output of `compute_all_mart_totals`."""
    date_bounds = F.min("min_date").alias("min_date"), F.max("max_date").alias(
        "max_date"
    )
    return (
        select_mart_totals(HOURLY_MART, all_totals_df)
        .groupBy("hour_of_day")
        .agg(*volume_rollup_aggregates(), *date_bounds)
    )


def headline_kpis_from_hourly_totals(hourly_totals_df: DataFrame) -> DataFrame:
    """Roll up hourly totals into overall KPIs."""
    overall_df = hourly_totals_df.agg(
        *volume_rollup_aggregates(),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
    )
    return overall_df.select(
        F.coalesce("observation_count", F.lit(0)).alias("observations"),
        "min_date",
        "max_date",
        mean_volume(places=0),
        heavy_rate().alias("heavy_traffic_rate"),
    )


def headline_kpis(fact_df: DataFrame) -> DataFrame:
    """Return one row of overall KPIs. An empty fact table yields a count of 0 and null metrics."""
    return headline_kpis_from_hourly_totals(compute_hourly_totals(fact_df))


def volume_by_hour(fact_df: DataFrame) -> DataFrame:
    """Compute the mean volume per hour of day, rounded to a whole number."""
    return compute_hourly_totals(fact_df).select("hour_of_day", mean_volume(places=0))


def weather_frequency_order() -> list[Column]:
    """Return the report sort order for the weather mart: most frequent first, then by label."""
    return [
        F.desc("observation_count"),
        F.asc("weather_main"),
        F.asc("weather_description"),
    ]


def get_top_weather_conditions(
    weather_mart_df: DataFrame,
    limit: int = WEATHER_PANEL_ROWS,
    min_support: int = WEATHER_PANEL_MIN_SUPPORT,
) -> DataFrame:
    """Return the most frequent weather conditions with at least `min_support` observations."""
    eligible_df = weather_mart_df.filter(F.col("observation_count") >= min_support)
    return eligible_df.orderBy(weather_frequency_order()).limit(limit)


def scale_to_max(
    value: Column, window: WindowSpec, max_size: float, min_size: float = 0
) -> Column:
    """Scale values so the window maximum maps to `max_size`, with a lower bound of `min_size`."""
    return F.greatest(
        F.try_divide(value * max_size, F.max(value).over(window)),
        F.lit(float(min_size)),
    )


def build_dashboard_panels(
    hourly_totals_df: DataFrame, weather_mart_df: DataFrame
) -> DataFrame:
    """Build the `headline`, `weather` and `hour` panels as one table of at most 33 rows."""
    panel_window = Window.partitionBy("panel")
    kpis_df = headline_kpis_from_hourly_totals(hourly_totals_df)
    hourly_df = hourly_totals_df.select("hour_of_day", mean_volume(places=0))
    headline_df = kpis_df.withColumnsRenamed(
        {"observations": "observation_count", "heavy_traffic_rate": "heavy_rate"}
    )
    weather_df = get_top_weather_conditions(weather_mart_df).withColumnRenamed(
        "heavy_traffic_rate_percent", "heavy_rate"
    )
    panels_df = (
        headline_df.withColumn("panel", F.lit("headline"))
        .unionByName(
            weather_df.withColumn("panel", F.lit("weather")), allowMissingColumns=True
        )
        .unionByName(
            hourly_df.withColumn("panel", F.lit("hour")), allowMissingColumns=True
        )
    )
    scaled = F.when(
        F.col("panel") == "weather",
        scale_to_max(F.col("heavy_rate"), panel_window, BAR_MAX_SIZE, BAR_MIN_SIZE),
    ).when(
        F.col("panel") == "hour",
        scale_to_max(F.col("avg_traffic_volume"), panel_window, CURVE_MAX_HEIGHT),
    )
    return panels_df.select(
        "panel",
        F.coalesce(
            "hour_of_day",
            F.row_number().over(panel_window.orderBy(weather_frequency_order())),
        ).alias("position"),
        title(F.col("weather_description")).alias("label"),
        "observation_count",
        "min_date",
        "max_date",
        "avg_traffic_volume",
        "heavy_rate",
        scaled.alias("scaled"),
    )


def build_ingestion_gauges(runs_df: DataFrame, *keys: str) -> DataFrame:
    """Unpivot each run into five gauge rows. `runs_df` must also include `warehouse_raw_rows`."""
    gauges = [
        F.struct(F.lit(metric), F.lit(state), F.col(column).cast("double"))
        for metric, state, column in GAUGES
    ]
    return runs_df.select(
        *keys, F.inline(F.array(*gauges)).alias("metric", "state", "value")
    )
