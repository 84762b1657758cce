"""Jobs that run exact and error-bounded approximate analyses on the stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadmart.analysis import estimates, hourly, impact, outliers
from roadmart.jobs.workspace import read_raw, read_staged, stored
from roadmart.sources.datasets import read_dataset


def current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current reading for each station and hour."""
    return hourly.current_readings(read_raw(spark, data_dir))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly coverage and outages for each station."""
    return hourly.compute_station_coverage(read_raw(spark, data_dir))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps of up to six hours in each station's hourly series."""
    return hourly.hourly_gap_fill(read_raw(spark, data_dir))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of continuous heavy traffic at each station."""
    return hourly.congestion_episodes(read_raw(spark, data_dir))


def rolling_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly readings with their trailing averages and the volume one week earlier."""
    return hourly.rolling_volume(read_raw(spark, data_dir))


def station_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's 30 busiest hours per year, which are used for road capacity planning."""
    return hourly.station_peak_hours(read_raw(spark, data_dir))


def sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods with stuck counters, failed temperature sensors or implausible rainfall."""
    return hourly.sensor_faults(read_raw(spark, data_dir))


def holiday_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic on each holiday with baseline traffic at the same stations."""
    return impact.compute_holiday_impact(read_raw(spark, data_dir))


def weather_adjusted_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weather class's effect on traffic, controlling for station, hour and weekend."""
    return impact.compute_adjusted_weather_impact(read_raw(spark, data_dir))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect volume outliers relative to the station's median for that hour."""
    return outliers.volume_anomalies(read_raw(spark, data_dir))


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's baseline hourly volume, iteratively removing outliers until none remain."""
    return outliers.clipped_baselines(read_raw(spark, data_dir))


def level_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of the largest level shift in each station's traffic."""
    return outliers.detect_level_shifts(read_raw(spark, data_dir))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate volume percentiles by month and weather class."""
    return estimates.estimate_volume_quantiles(read_raw(spark, data_dir))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize monthly sketches of the raw and staged rows, and estimate distinct counts per period."""
    observations_df = read_raw(spark, data_dir).unionByName(
        read_staged(spark, data_dir)
    )
    return estimates.estimate_distinct_counts(
        stored(estimates.build_monthly_sketches(observations_df), "monthly_sketches")
    )


def approx_frequent_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weather descriptions that account for at least 1% of the feed."""
    return estimates.find_frequent_weather(read_dataset(spark, data_dir, "feed_rows"))


def sampled_hourly_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a weighted 1% stratified sample and use it to estimate the hourly means."""
    return estimates.estimate_hourly_means(
        stored(estimates.sample_by_hour(read_raw(spark, data_dir)), "sample")
    )
