"""Jobs that validate and profile the feed without loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.analysis import audits
from roadmart.jobs.workspace import create_empty_warehouse
from roadmart.models import feed
from roadmart.operators import gate
from roadmart.operators.declared_tests import (
    accepted_values,
    not_null,
    relationships,
    run_checks,
    unique,
)
from roadmart.operators.validation import REASON_COLUMN
from roadmart.sources.datasets import read_dataset, read_feed

# The weather classes that stations are expected to report.
KNOWN_WEATHER_CLASSES = (
    "fair",
    "cloudy",
    "mizzle",
    "showers",
    "tempest",
    "snowfall",
    "slush",
    "murk",
)

FEED_TESTS = (
    not_null("feed", "observed_at"),
    not_null("feed", "traffic_volume"),
    not_null("feed", "weather_main"),
    unique("feed", "station_id", "observed_at"),
    accepted_values("feed", "weather_main", KNOWN_WEATHER_CLASSES),
    relationships("feed", "station_id", "marks", "station_id"),
)


def parse_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every feed row into typed columns. Fields that fail to parse become null."""
    return feed.parse_feed(read_feed(spark, data_dir)).select(
        *feed.LINEAGE_COLUMNS, *feed.READING_COLUMNS
    )


def accepted_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid feed rows with their hash-based observation IDs."""
    valid_df = feed.get_valid_readings(read_feed(spark, data_dir))
    return valid_df.select(
        "file_id",
        "source_row_number",
        "observation_id",
        "station_id",
        *feed.READING_COLUMNS,
    )


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed rows as batch `audit` and return their parsed values and rejection reasons."""
    quarantine = create_empty_warehouse(spark).quarantine
    batch_id = "audit"
    quarantine.write(
        feed.rejected_rows(feed.validate_feed(read_feed(spark, data_dir))), batch_id
    )
    return quarantine.read(batch_id).select(
        "file_id",
        "source_row_number",
        F.lit(batch_id).alias("batch_id"),
        "station_id",
        "observed_at",
        *[F.col(f"parsed_{measure}").alias(measure) for measure in feed.VALID_RANGES],
        REASON_COLUMN,
    )


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a full refresh: return row counts and the quality gate result for the whole feed as one batch."""
    return gate.apply_quality_gate(
        gate.summarize_batch(feed.validate_feed(read_feed(spark, data_dir)))
    ).drop("checks")


def file_batch_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the three batch checks and the quality gate for each source file."""
    summaries_df = gate.summarize_batch(
        feed.validate_feed(read_feed(spark, data_dir)), "file_id"
    )
    return gate.explode_batch_checks(gate.apply_quality_gate(summaries_df), "file_id")


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column for missing, unparsable and out-of-range values."""
    return audits.profile_feed_columns(read_feed(spark, data_dir))


def feed_declared_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `FEED_TESTS` on the parsed feed, before invalid rows are filtered out."""
    parsed_df = feed.parse_feed(read_feed(spark, data_dir)).withColumn(
        "weather_main", F.lower("weather_main")
    )
    results_df = run_checks(
        {"feed": parsed_df, "marks": read_dataset(spark, data_dir, "load_marks")},
        FEED_TESTS,
    )
    return results_df.select(
        "test_name", "column_name", "failures", "failing_rows", "status"
    )
