"""Health checks that span multiple loads: incorrect watermarks, duplicate files and unresolved rejections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.functions.times import subtract_hours
from roadmart.models.control import DEFAULT_LOOKBACK_HOURS, get_station_watermarks
from roadmart.models.feed import validate_feed
from roadmart.operators.joins import join_lookup
from roadmart.operators.validation import REASON_COLUMN
from roadmart.runtime import written
from roadmart.sources.schemas import SOURCE_FIELDS


def audit_watermarks(
    watermarks: DataFrame, raw: DataFrame, lookback_hours: int = DEFAULT_LOOKBACK_HOURS
) -> DataFrame:
    """Compare each station's watermark with its latest stored reading and report a `finding`.

    A watermark that is `ahead` by more than the lookback makes every load silently skip new
    readings. One that is `behind` or `unset` only causes rows to be reread.
    """
    latest_stored = raw.groupBy("station_id").agg(
        F.max("observed_at").alias("latest_stored_at")
    )
    watermark = F.col("last_event_at")
    latest_stored_at = F.col("latest_stored_at")
    finding = (
        F.when(watermark.isNull(), "unset")
        .when(latest_stored_at.isNull(), "no_rows")
        .when(subtract_hours(watermark, lookback_hours) > latest_stored_at, "ahead")
        .when(watermark < latest_stored_at, "behind")
        .otherwise("ok")
    )
    compared = get_station_watermarks(watermarks).join(
        latest_stored, "station_id", "full"
    )
    return compared.select(
        "station_id", watermark, latest_stored_at, finding.alias("finding")
    )


def resent_deliveries(feed: DataFrame) -> DataFrame:
    """Find files that are line-for-line duplicates of an earlier delivery from the same station.

    Duplicate files are ingested again, so their readings are double-counted in every mart. The digest XORs
    two 64-bit hashes of each numbered line. It is order-independent, so a file's rows need not be colocated.
    """
    hash_cols = [
        F.col("source_row_number"),
        *SOURCE_FIELDS,
        *map(F.isnull, SOURCE_FIELDS),
    ]
    digest = F.struct(
        *[F.bit_xor(F.xxhash64(F.lit(seed), *hash_cols)) for seed in (1, 2)]
    )
    files = written(
        feed.groupBy("station_id", "file_id").agg(
            F.min("landed_at").alias("landed_at"),
            F.count("*").alias("file_rows"),
            digest.alias("digest"),
        )
    )
    dedup_keys = ["station_id", "file_rows", "digest"]
    first_file_id = F.min(F.struct("landed_at", "file_id"))["file_id"].alias(
        "first_file_id"
    )
    duplicate_groups = written(
        files.groupBy(dedup_keys)
        .agg(first_file_id, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = join_lookup(files, duplicate_groups, dedup_keys).filter(
        F.col("file_id") != F.col("first_file_id")
    )
    return duplicates.select("station_id", "file_id", "first_file_id", "file_rows")


def find_unresolved_rejections(feed: DataFrame) -> DataFrame:
    """Find each station's event times that have only rejected rows and need redelivery."""
    return (
        validate_feed(feed)
        .filter(F.col("observed_at").isNotNull())
        .groupBy("station_id", "observed_at")
        .agg(
            F.count(REASON_COLUMN).alias("rejected_rows"),
            F.max("landed_at").alias("last_landed_at"),
            F.bool_or(F.isnull(REASON_COLUMN)).alias("made_good"),
        )
        .filter("NOT made_good")
        .drop("made_good")
    )
