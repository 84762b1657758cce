"""Holiday and weather impact on traffic, measured against each station's baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmart.analysis import slots
from roadmart.runtime import written


def compute_holiday_impact(raw: DataFrame) -> DataFrame:
    """Compare each holiday's mean volume with the non-holiday baseline for the same stations, weekdays and hours.

    Source files label only some of a holiday's rows, so one labeled row flags the whole date for all stations.
    """
    holidays = written(slots.get_holiday_dates(raw))
    readings = slots.with_holiday_date(raw, holidays)
    hour_of_week = (F.weekday("observed_at") * 24 + F.hour("observed_at")).alias(
        "week_hour"
    )
    baseline_mean = F.when(
        F.col("holiday_date").isNull(), F.col("volume") / F.col("rows")
    )
    daily_totals = (
        slots.aggregate_volume(readings, "station_id", hour_of_week, "holiday_date")
        .withColumn(
            "usual",
            F.max(baseline_mean).over(Window.partitionBy("station_id", "week_hour")),
        )
        .dropna(subset=["holiday_date", "usual"])
        .groupBy(F.col("holiday_date").alias("date"))
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("volume").alias("volume"),
            F.sum(F.col("rows") * F.col("usual")).alias("usual"),
        )
    )
    return (
        holidays.join(daily_totals, "date", "left")
        .groupBy("holiday")
        .agg(
            F.count("*").alias("holiday_dates"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("compared_rows"),
            (F.sum("volume") / F.sum("rows")).alias("avg_traffic_volume"),
            (F.sum("usual") / F.sum("rows")).alias("avg_usual_volume"),
        )
    )


def compute_adjusted_weather_impact(raw: DataFrame) -> DataFrame:
    """Compute the ratio of actual to expected volume per weather class, controlling for station and hour.

    An unadjusted mean would be confounded by time of day, e.g. attributing low overnight traffic to fog.
    """
    slot_totals = slots.aggregate_volume(
        slots.with_slot(raw), *slots.SLOT_KEYS, slots.weather_class()
    )
    return (
        slots.with_expected_volume(slot_totals)
        .groupBy("weather_main")
        .agg(
            F.sum("rows").alias("observation_count"),
            F.count_distinct("station_id").alias("stations"),
            (F.sum("volume") / F.sum("rows")).alias("avg_traffic_volume"),
            (F.sum("expected") / F.sum("rows")).alias("avg_expected_volume"),
        )
        .withColumn(
            "volume_index", F.try_divide("avg_traffic_volume", "avg_expected_volume")
        )
    )
