"""Jobs that build and test the star schema and its marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.jobs.workspace import (
    read_raw,
    read_staged,
    create_seeded_warehouse,
    stored,
)
from roadmart.models import marts, star
from roadmart.plans import build
from roadmart.plans.store import merge_staged


def _build_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.stg_observations(read_raw(spark, data_dir))


def stg_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staging model as a temporary view and return it."""
    staging_df = _build_staging(spark, data_dir)
    staging_df.createOrReplaceTempView(star.STAGING)
    return staging_df


def fact_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: one row per observation, with foreign keys to both dimensions."""
    return star.fact_observations(read_raw(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the date dimension."""
    return stored(star.dim_date(_build_staging(spark, data_dir)), star.DIM_DATE)


def dim_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the weather dimension."""
    return stored(star.dim_weather(_build_staging(spark, data_dir)), star.DIM_WEATHER)


def mart_hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the mart of traffic by hour of day, for weekdays and weekends."""
    return stored(
        marts.mart_hourly_patterns(fact_observations(spark, data_dir)),
        marts.HOURLY_MART,
    )


def mart_weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the mart of traffic by weather condition."""
    return stored(
        marts.weather_mart_from_staging(_build_staging(spark, data_dir)),
        marts.WEATHER_MART,
    )


def mart_congestion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the mart of congestion by hour of the week."""
    return stored(
        marts.mart_congestion_profile(fact_observations(spark, data_dir)),
        marts.CONGESTION_MART,
    )


def station_hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly patterns mart per station."""
    return marts.mart_hourly_patterns(fact_observations(spark, data_dir), "station_id")


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic by month, quarter and year, with a grand total."""
    return marts.calendar_rollup(fact_observations(spark, data_dir))


def _compute_control_totals(spark: SparkSession, model: str) -> DataFrame:
    model_df = spark.table(model)
    observation_count = F.lit(None)
    total_volume = F.lit(None)
    if "traffic_volume" in model_df.columns:
        observation_count = F.count("*")
        total_volume = F.coalesce(F.sum("traffic_volume"), F.lit(0))
    elif model in build.MARTS:
        observation_count = F.coalesce(F.sum("observation_count"), F.lit(0))
    return model_df.agg(
        F.lit(model).alias("model"),
        F.lit("view" if model == star.STAGING else "table").alias("materialized"),
        F.count("*").alias("row_count"),
        observation_count.cast("long").alias("observations"),
        total_volume.cast("long").alias("volume_total"),
    )


def build_models_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish all seven models, then query each by name and return its control totals."""
    build.build_models(create_seeded_warehouse(spark, data_dir), full=True)
    control_totals = [
        _compute_control_totals(spark, model)
        for model in (*build.STAR_MODELS, *build.MARTS)
    ]
    return reduce(DataFrame.unionByName, control_totals)


def build_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, then update it incrementally after merging the staged batches into the raw table."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    build.build_fact(warehouse)
    merge_staged(warehouse, read_staged(spark, data_dir))
    build.build_fact(warehouse)
    return warehouse.fact.read()


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged batches, build and test the models, and return the stored test results."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    merge_staged(warehouse, read_staged(spark, data_dir))
    build.build_models(warehouse, full=True)
    build.run_model_tests(warehouse)
    return warehouse.test_results.read().drop("failing_rows")
