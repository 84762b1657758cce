"""The final write steps shared by all load types. Each is idempotent."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.models import control
from roadmart.operators.joins import get_broadcast_threshold
from roadmart.operators.merge import latest_per_key
from roadmart.operators.table_merge import (
    delete_insert_into,
    insert_missing_into,
    upsert_into,
)
from roadmart.plans.warehouse import Warehouse
from roadmart.runtime import written_for_now
from roadmart.sources.table import Table

OBSERVATION_KEY = ["observation_id"]
# Size of a row that holds only a 32-digit hex id.
ID_ROW_BYTES = 56
PRESERVED_ON_MATCH = ["source_row_number"]
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
TIMESTAMP_INCREMENT = timedelta(microseconds=1)


def next_load_timestamp(warehouse: Warehouse) -> datetime:
    """Return the current time, or just after the latest stored load timestamp if the clock is behind it.

    The fact table only picks up rows newer than its own latest load timestamp, so timestamps must strictly
    increase. A load saves its timestamp in the table metadata; the table is scanned only if the last write
    was not a load.
    """
    if stored_timestamp := warehouse.raw.stored_notes().get("stamp"):
        latest_timestamp = datetime.fromisoformat(stored_timestamp)
    else:
        (micros,) = (
            warehouse.raw.read().agg(F.unix_micros(F.max("ingested_at"))).first()
        )
        latest_timestamp = EPOCH + TIMESTAMP_INCREMENT * (micros or 0)
    return max(datetime.now(UTC), latest_timestamp + TIMESTAMP_INCREMENT)


def ids_determine_partitions(warehouse: Warehouse) -> bool:
    """Return whether only loads have written the raw table. Their ids hash the event time, so each maps to one partition."""
    return warehouse.raw.stored_notes().get("only_loaded", not warehouse.raw.exists())


def upsert_accepted_rows(
    warehouse: Warehouse,
    accepted: DataFrame | Table,
    load_timestamp: datetime,
    replace_all: bool = False,
    gather: bool = True,
    row_count: int | None = None,
) -> int:
    """Upsert a load's accepted rows, which carry `load_timestamp`, and return the number of existing rows matched.

    `accepted` may be a draft of the raw table. The ids are broadcast only if `row_count` is given and their
    estimated size is within the broadcast threshold.
    """
    only_loaded = replace_all or ids_determine_partitions(warehouse)
    raw = warehouse.raw.with_notes(
        stamp=load_timestamp.isoformat(), only_loaded=only_loaded
    )
    if replace_all:
        if isinstance(accepted, Table):
            raw.overwrite_with_draft(accepted)
        else:
            raw.overwrite(accepted, gather)
        return 0
    can_broadcast = (
        row_count is not None
        and row_count * ID_ROW_BYTES <= get_broadcast_threshold(warehouse.spark)
    )
    return upsert_into(
        raw,
        accepted,
        OBSERVATION_KEY,
        PRESERVED_ON_MATCH,
        same_period=only_loaded,
        gather=gather,
        few_keys=can_broadcast,
    )


def collapse_batches(staged: DataFrame) -> DataFrame:
    """Deduplicate staged batches into a single batch, equivalent to applying them in `ingested_at` order."""
    return latest_per_key(
        staged, OBSERVATION_KEY, ["ingested_at"], keep_first=PRESERVED_ON_MATCH
    )


def merge_staged(warehouse: Warehouse, staged: DataFrame) -> None:
    """Upsert validated batches. A correction may change the event time, so all partitions are searched."""
    with written_for_now(collapse_batches(staged)) as batch:
        upsert_into(warehouse.raw, batch, OBSERVATION_KEY, PRESERVED_ON_MATCH)


def record_runs(warehouse: Warehouse, runs: DataFrame) -> None:
    """Insert run records, one row per batch id. A batch's existing record is left unchanged."""
    insert_missing_into(warehouse.runs, runs, ["batch_id"])


def record_checks(warehouse: Warehouse, checks: DataFrame) -> None:
    """Upsert check results, one row per batch id and check. A new result replaces the existing one."""
    delete_insert_into(warehouse.checks, checks, ["batch_id", "check_name"])


def get_raw_coverage(warehouse: Warehouse) -> dict:
    """Return the raw table's row count (from Parquet footers) and time range (from its first and last partitions)."""
    partitions = warehouse.raw.parts()
    rows_to_count = warehouse.raw.scan().select(
        F.lit(True).alias("counted"), F.lit(None).alias("observed_at")
    )
    boundary_rows = warehouse.raw.scan({*partitions[:1], *partitions[-1:]}).select(
        F.lit(False), "observed_at"
    )
    coverage = rows_to_count.union(boundary_rows).agg(
        F.count_if("counted").alias("warehouse_raw_rows"),
        F.min("observed_at").alias("warehouse_min_at"),
        F.max("observed_at").alias("warehouse_max_at"),
    )
    return coverage.first().asDict()


def store_watermark(warehouse: Warehouse, feed_name: str, progress: DataFrame) -> None:
    """Like `store_watermarks`, for one feed's single progress row. Other watermarks are copied without a shuffle."""
    watermarks = warehouse.marks.read()
    feed_filter = F.col("feed_name").eqNullSafe(feed_name)
    versions = control.build_watermark_versions(
        watermarks.filter(feed_filter), progress, datetime.now(UTC)
    )
    warehouse.marks.overwrite(
        watermarks.filter(~feed_filter).unionByName(
            control.merge_watermark_versions(versions.coalesce(1))
        )
    )


def store_watermarks(warehouse: Warehouse, progress: DataFrame) -> None:
    """Advance the stored watermarks. This is a load's last write, so a retry reads the same window."""
    warehouse.marks.overwrite(
        control.advance_watermarks(warehouse.marks.read(), progress, datetime.now(UTC))
    )
