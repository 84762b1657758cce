"""Parsing, validation and ID generation for raw feed records.

A feed has the nine source fields plus the lineage columns `file_id`, `source_row_number`
and `station_id`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cache
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.functions.identity import row_fingerprint
from roadmart.functions.parsing import (
    coerce_numeric,
    coerce_timestamp,
    time_range_prefilter,
)
from roadmart.functions.text import to_string_or_empty, clean_text
from roadmart.operators import validation
from roadmart.operators.columns import with_column_once
from roadmart.operators.merge import latest_per_key
from roadmart.operators.validation import REASON_COLUMN
from roadmart.sources.schemas import SOURCE_FIELDS

LINEAGE_COLUMNS = ("file_id", "source_row_number", "station_id")
PARSED_NAMES = {"temp": "temp_kelvin", "date_time": "observed_at"}

# The inclusive range of each measure, and the measures that are stored as integers.
VALID_RANGES = {
    "temp_kelvin": (0, 330),
    "rain_1h": (0, inf),
    "snow_1h": (0, inf),
    "clouds_all": (0, 100),
    "traffic_volume": (0, 10_000),
}
INTEGER_MEASURES = ("clouds_all", "traffic_volume")
MEASURE_FIELDS = tuple(
    field for field in SOURCE_FIELDS if PARSED_NAMES.get(field, field) in VALID_RANGES
)

# Rejection reasons, in order of precedence.
MISSING_WEATHER = "missing_weather_classification"
INVALID_TIME = "invalid_observation_time"
INVALID_MEASUREMENT = "invalid_measurement"

# Value columns, in the order they are hashed into the ID. The ID also includes the file and row number,
# so identical readings from different source rows are all kept, while a replayed row gets the same ID.
READING_COLUMNS = (
    "observed_at",
    "holiday",
    "temp_kelvin",
    "rain_1h",
    "snow_1h",
    "clouds_all",
    "weather_main",
    "weather_description",
    "traffic_volume",
)
IDENTITY_COLUMNS = (*READING_COLUMNS, "source_row_number", "file_id")

QUARANTINE_RECORD = "quarantine_record"
QUARANTINE_SCHEMA = ", ".join(
    [
        *[f"{name} bigint" for name in LINEAGE_COLUMNS],
        *[f"{name} string" for name in SOURCE_FIELDS],
        "observed_at timestamp_ntz",
        *[f"parsed_{name} double" for name in VALID_RANGES],
        f"{REASON_COLUMN} string",
    ]
)


@dataclass(frozen=True)
class FeedDialect:
    """Per-feed settings for ID generation and timestamp parsing.

    `identity` lists the parsed columns hashed into the ID. With a business key, such as station, time
    and weather, a correction replaces the original reading. `time_format` is a Spark datetime
    pattern for feeds with non-ISO timestamps.
    """

    identity: tuple[str, ...] = IDENTITY_COLUMNS
    time_format: str | None = None

    def __post_init__(self):
        if "observed_at" not in self.identity:
            raise ValueError(
                "An id must hash observed_at, because a load seeks it only in the period of that time"
            )

    @property
    def is_business_key(self) -> bool:
        """Whether different source rows can have the same ID."""
        return not {"file_id", "source_row_number"} <= set(self.identity)


def require_feed_columns(feed_df: DataFrame) -> DataFrame:
    """Raise `ValueError` if any source field or lineage column is missing."""
    return validation.require_columns(feed_df, (*LINEAGE_COLUMNS, *SOURCE_FIELDS))


def parse_event_time(dialect: FeedDialect = FeedDialect()) -> Column:
    """Parse `date_time` as a timestamp, returning null if it is invalid."""
    return coerce_timestamp(F.col("date_time"), dialect.time_format)


# The expressions below are cached because building them takes hundreds of JVM calls.
@cache
def _parsed_values() -> Mapping[str, Column]:
    measures = {
        PARSED_NAMES.get(field, field): coerce_numeric(F.col(field))
        for field in MEASURE_FIELDS
    }
    labels = {
        field: clean_text(F.col(field))
        for field in ("weather_main", "weather_description")
    }
    return {
        "holiday": to_string_or_empty(clean_text(F.col("holiday"))),
        **measures,
        **labels,
    }


@cache
def broken_rules() -> Mapping[str, Column]:
    """Map each rejection reason to its failure condition on a parsed row."""
    return {
        MISSING_WEATHER: validation.missing_text("weather_main", "weather_description"),
        INVALID_TIME: validation.invalid_time("observed_at"),
        INVALID_MEASUREMENT: validation.out_of_range(VALID_RANGES),
    }


@cache
def _quarantine_record(*extra_columns: str) -> Column:
    """Build the quarantine struct: lineage, raw and parsed values, rejection reason and any extra columns."""
    raw_record = F.col("_delivered")
    return F.struct(
        *LINEAGE_COLUMNS,
        *[raw_record[name].alias(name) for name in SOURCE_FIELDS],
        "observed_at",
        *[F.col(name).alias(f"parsed_{name}") for name in VALID_RANGES],
        REASON_COLUMN,
        *[
            raw_record[name].cast("string").alias(f"extra_{name}")
            for name in extra_columns
        ],
    )


@cache
def _observation_id(*identity: str) -> Column:
    return row_fingerprint(*map(F.col, identity))


def parse_feed(feed_df: DataFrame, dialect: FeedDialect = FeedDialect()) -> DataFrame:
    """Replace the source fields with their parsed, typed values, preserving other columns.

    The timestamp is parsed first, so rows dropped by a downstream filter on it skip the remaining parsing.
    """
    timestamped_df = with_column_once(
        require_feed_columns(feed_df), "observed_at", parse_event_time(dialect)
    )
    return timestamped_df.withColumns(_parsed_values()).drop(*PARSED_NAMES)


def validate_feed(
    feed_df: DataFrame, dialect: FeedDialect = FeedDialect()
) -> DataFrame:
    """Parse and validate every row in one pass without a shuffle.

    Accepted rows get an `observation_id`. Rejected rows get a `rejection_reason` and a
    `quarantine_record`, which preserves the raw input.
    """
    is_valid = F.col(REASON_COLUMN).isNull()
    extra_columns = [
        name
        for name in feed_df.columns
        if name not in (*LINEAGE_COLUMNS, *SOURCE_FIELDS)
    ]
    parsed_df = parse_feed(feed_df.withColumn("_delivered", F.struct("*")), dialect)
    validated_df = with_column_once(
        parsed_df, REASON_COLUMN, validation.rejection_reason(broken_rules())
    )
    with_quarantine_df = validated_df.withColumn(
        QUARANTINE_RECORD, F.when(~is_valid, _quarantine_record(*extra_columns))
    )
    typed_df = validation.truncate_to_integers(
        with_quarantine_df.drop("_delivered"), INTEGER_MEASURES
    )
    return with_observation_ids(typed_df, dialect)


def with_observation_ids(
    validated_df: DataFrame, dialect: FeedDialect = FeedDialect()
) -> DataFrame:
    """Add `observation_id` to a validated feed, leaving it null for rejected rows."""
    return validated_df.withColumn(
        "observation_id",
        F.when(F.col(REASON_COLUMN).isNull(), _observation_id(*dialect.identity)),
    )


def validate_window(
    feed_df: DataFrame,
    start: datetime | None,
    end: datetime | None,
    dialect: FeedDialect = FeedDialect(),
) -> DataFrame:
    """Validate rows within optional, inclusive time bounds. Setting either drops rows with an invalid timestamp."""
    if dialect.time_format is None:
        feed_df = feed_df.filter(time_range_prefilter(F.col("date_time"), start, end))
    return validate_feed(feed_df, dialect).filter(
        validation.in_time_window(F.col("observed_at"), start, end)
    )


def drop_superseded_rows(validated_df: DataFrame) -> DataFrame:
    """Deduplicate accepted rows by ID, keeping the latest row with the earliest row's `source_row_number`."""
    accepted_df = validated_df.filter(F.col(REASON_COLUMN).isNull())
    rejected_df = validated_df.filter(F.col(REASON_COLUMN).isNotNull())
    order_by = [
        name
        for name in ("landed_at", "file_id", "source_row_number")
        if name in validated_df.columns
    ]
    return latest_per_key(
        accepted_df, ["observation_id"], order_by, keep_first=["source_row_number"]
    ).union(rejected_df)


def accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the accepted rows of a validated feed, with their storage types."""
    accepted_df, _ = validation.split_accepted_rejected(validated_df)
    return accepted_df.drop(QUARANTINE_RECORD)


def rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows of a validated feed as quarantine records."""
    _, rejected_df = validation.split_accepted_rejected(validated_df)
    return rejected_df.select(f"{QUARANTINE_RECORD}.*")


def get_valid_readings(feed_df: DataFrame) -> DataFrame:
    """Return accepted rows without applying a time window or quality gate. Supports streaming DataFrames."""
    return accepted_rows(validate_feed(feed_df))
