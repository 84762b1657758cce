"""The star schema: a staging view over the raw table, two dimensions and the fact table."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.functions.exact import integer_divide
from roadmart.functions.identity import surrogate_key
from roadmart.functions.times import is_weekend, iso_day_of_week
from roadmart.operators.declared_tests import (
    accepted_values,
    not_null,
    relationships,
    unique,
)

STAGING = "stg_traffic_observations"
FACT = "fct_traffic_observation"
DIM_DATE = "dim_date"
DIM_WEATHER = "dim_weather"

# Traffic states, and the minimum vehicles per hour for moderate and heavy traffic.
TRAFFIC_STATES = ("light", "moderate", "heavy")
MODERATE_MIN_VOLUME = 2000
HEAVY_MIN_VOLUME = 4000

FREEZING_POINT_PICOKELVIN = 273_150_000_000_000
PICOKELVIN_PER_HUNDREDTH = 10**10

WEATHER_LABELS = ("weather_main", "weather_description")

FACT_COLUMNS = (
    "observation_id",
    "station_id",
    "observed_at",
    "observation_date",
    "hour_of_day",
    "iso_day_of_week",
    "is_weekend",
    "holiday",
    "weather_key",
    "temp_celsius",
    "rain_1h",
    "snow_1h",
    "clouds_all",
    "traffic_volume",
    "traffic_state",
    "batch_id",
    "ingested_at",
)

MODEL_TESTS = (
    not_null(STAGING, "observation_id"),
    unique(STAGING, "observation_id"),
    not_null(STAGING, "observed_at"),
    not_null(STAGING, "weather_key"),
    not_null(STAGING, "traffic_volume"),
    accepted_values(STAGING, "traffic_state", TRAFFIC_STATES),
    not_null(DIM_WEATHER, "weather_key"),
    unique(DIM_WEATHER, "weather_key"),
    not_null(DIM_DATE, "date_key"),
    unique(DIM_DATE, "date_key"),
    not_null(FACT, "observation_id"),
    unique(FACT, "observation_id"),
    relationships(FACT, "weather_key", DIM_WEATHER, "weather_key"),
    relationships(FACT, "observation_date", DIM_DATE, "date_key"),
    not_null(FACT, "traffic_volume"),
)


def is_heavy() -> Column:
    """Return whether `traffic_volume` meets the heavy traffic threshold."""
    return F.col("traffic_volume") >= HEAVY_MIN_VOLUME


def traffic_state() -> Column:
    """Classify `traffic_volume` as light, moderate or heavy."""
    light, moderate, heavy = TRAFFIC_STATES
    return (
        F.when(is_heavy(), heavy)
        .when(F.col("traffic_volume") >= MODERATE_MIN_VOLUME, moderate)
        .otherwise(light)
    )


def celsius_hundredths(kelvin: Column) -> Column:
    """Convert Kelvin to integer hundredths of a degree Celsius, rounding half away from zero.

    Uses integer subtraction because floating-point error would put 273.155 K just below the rounding midpoint.
    """
    above_freezing = F.rint(kelvin * 1e12).try_cast("long") - FREEZING_POINT_PICOKELVIN
    rounding_offset = F.when(above_freezing < 0, -1).otherwise(1) * (
        PICOKELVIN_PER_HUNDREDTH // 2
    )
    return integer_divide(above_freezing + rounding_offset, PICOKELVIN_PER_HUNDREDTH)


def lowercase_weather_labels(df: DataFrame) -> DataFrame:
    """Lowercase both weather labels."""
    return df.withColumns({name: F.lower(name) for name in WEATHER_LABELS})


def weather_key() -> Column:
    """Build the surrogate key from the two weather labels, which must already be lowercased."""
    return surrogate_key(*map(F.col, WEATHER_LABELS)).alias("weather_key")


def hour_of_week() -> list[Column]:
    """Extract the hour of day, ISO weekday and weekend flag from `observed_at`."""
    return [
        F.hour("observed_at").alias("hour_of_day"),
        iso_day_of_week("observed_at").alias("iso_day_of_week"),
        is_weekend("observed_at").alias("is_weekend"),
    ]


@cache
def _staging_columns() -> tuple[Column | str, ...]:
    return (
        "observation_id",
        "station_id",
        "observed_at",
        F.to_date("observed_at").alias("observation_date"),
        *hour_of_week(),
        F.nullif(F.col("holiday"), F.lit("")).alias("holiday"),
        (celsius_hundredths(F.col("temp_kelvin")) / 100).alias("temp_celsius"),
        "rain_1h",
        "snow_1h",
        "clouds_all",
        "weather_main",
        "weather_description",
        weather_key(),
        "traffic_volume",
        traffic_state().alias("traffic_state"),
        "source_row_number",
        "batch_id",
        "ingested_at",
    )


def stg_observations(raw_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Stage each raw row with date parts, Celsius temperature, lowercased labels, weather key and traffic state."""
    return lowercase_weather_labels(raw_df).select(
        *_staging_columns(), *passthrough_columns
    )


def fact_observations(raw_df: DataFrame) -> DataFrame:
    """Build fact rows from raw rows: the staging columns without the weather labels and source row number."""
    return stg_observations(raw_df).select(*FACT_COLUMNS)


def dim_date(staging_df: DataFrame) -> DataFrame:
    """Build the date dimension with one row per observed date. Gaps are not filled."""
    dates_df = staging_df.select(F.col("observation_date").alias("date_key")).distinct()
    date_parts = {
        "day_of_month": F.dayofmonth,
        "month_number": F.month,
        "quarter_number": F.quarter,
        "year_number": F.year,
        "iso_day_of_week": iso_day_of_week,
        "is_weekend": is_weekend,
    }
    return dates_df.withColumns(
        {name: extract("date_key") for name, extract in date_parts.items()}
    )


def dim_weather(staging_df: DataFrame) -> DataFrame:
    """Build the weather dimension with one row per label pair, hashing the key per pair rather than per reading."""
    return staging_df.select(*WEATHER_LABELS).distinct().select(weather_key(), "*")
