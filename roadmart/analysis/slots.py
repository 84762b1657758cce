"""Grouping keys and helpers for comparing readings against a baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.functions.times import is_weekend

# A slot is a combination of station, hour of day and weekend flag.
SLOT_KEYS = ["station_id", "hour_of_day", "is_weekend"]


def with_slot(readings: DataFrame, timestamp_col: str = "observed_at") -> DataFrame:
    """Add the `hour_of_day` and `is_weekend` slot columns."""
    return readings.withColumns(
        {"hour_of_day": F.hour(timestamp_col), "is_weekend": is_weekend(timestamp_col)}
    )


def weather_class() -> Column:
    """Return the weather class, lowercased for case-insensitive grouping."""
    return F.lower("weather_main").alias("weather_main")


def aggregate_volume(readings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the row count (`rows`) and total `volume` per key.

    Analyses start from these totals so that partial aggregation reduces skewed stations before any shuffle.
    """
    return readings.groupBy(*keys).agg(
        F.count("*").alias("rows"), F.sum("traffic_volume").alias("volume")
    )


def with_expected_volume(slot_totals: DataFrame) -> DataFrame:
    """Add `expected`: each group's row count multiplied by its slot's mean volume."""
    window = Window.partitionBy(SLOT_KEYS)
    return slot_totals.withColumn(
        "expected",
        F.col("rows") * (F.sum("volume").over(window) / F.sum("rows").over(window)),
    )


def get_holiday_dates(raw: DataFrame) -> DataFrame:
    """Return the distinct (`holiday`, `date`) pairs reported by any station."""
    return (
        raw.filter(F.col("holiday") != "")
        .select("holiday", F.to_date("observed_at").alias("date"))
        .distinct()
    )


def with_holiday_date(
    readings: DataFrame, holidays: DataFrame, timestamp_col: str = "observed_at"
) -> DataFrame:
    """Add `holiday_date`: the reading's date if it is a holiday, otherwise null."""
    # Safe to broadcast: at most one row per calendar date, regardless of the number of readings.
    holiday_dates = F.broadcast(
        holidays.select(F.col("date").alias("holiday_date")).distinct()
    )
    return readings.join(
        holiday_dates, F.to_date(timestamp_col) == F.col("holiday_date"), "left"
    )
