"""Incrementally maintain the congestion mart from changed rows only.

A maximum cannot be updated incrementally when rows are removed, so the mart is backed by observation counts per
hour of the week and traffic volume: at most 168 x 10,001 rows, regardless of the size of the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.models.marts import HOUR_OF_WEEK, mart_congestion_profile
from roadmart.models.star import hour_of_week
from roadmart.operators.table_merge import find_matches
from roadmart.plans.store import PRESERVED_ON_MATCH, OBSERVATION_KEY, collapse_batches
from roadmart.plans.warehouse import Warehouse
from roadmart.runtime import written_for_now
from roadmart.sources.table import Table

VOLUME_COUNT_KEYS = (*HOUR_OF_WEEK, "traffic_volume")


def _get_volume_counts_table(warehouse: Warehouse, slot: int) -> Table:
    """Return one of the two double-buffered volume count tables."""
    return Table(
        warehouse.spark, f"{warehouse.root}/analytics/congestion_counts_{slot}"
    )


def _to_signed_counts(observations_df: DataFrame, sign: int) -> DataFrame:
    return observations_df.select(
        *hour_of_week(), "traffic_volume", F.lit(sign).cast("long").alias("rows")
    )


def _sum_counts(counts_df: DataFrame) -> DataFrame:
    return (
        counts_df.groupBy(*VOLUME_COUNT_KEYS)
        .agg(F.sum("rows").alias("rows"))
        .filter("rows > 0")
    )


def merge_and_update_mart(warehouse: Warehouse, staged_df: DataFrame) -> None:
    """Merge staged batches into the raw table and update the mart from the inserted and replaced rows.

    The new counts are written first, and the raw table write then commits them by recording their slot in
    its metadata. A run that fails in between leaves the raw table and the active counts unchanged, and
    reapplying the same rows is idempotent. The counts are fully recomputed only if another writer was the
    last to modify the raw table.
    """
    committed_slot = warehouse.raw.stored_notes().get("counted_in")
    slot = committed_slot or 0
    current_counts = _get_volume_counts_table(warehouse, slot)
    next_counts = _get_volume_counts_table(warehouse, 1 - slot)
    if committed_slot is None:
        current_counts.overwrite(
            _sum_counts(_to_signed_counts(warehouse.raw.read(), 1))
        )

    raw_table = warehouse.raw.with_notes(counted_in=1 - slot)
    count_input_cols = ["observed_at", "traffic_volume"]
    with (
        written_for_now(collapse_batches(staged_df)) as batch_df,
        find_matches(
            raw_table,
            batch_df,
            OBSERVATION_KEY,
            [*count_input_cols, *PRESERVED_ON_MATCH],
        ) as matches,
    ):
        next_counts.overwrite(
            _sum_counts(
                current_counts.read()
                .unionByName(_to_signed_counts(batch_df, 1))
                .unionByName(_to_signed_counts(matches.rows, -1))
            )
        )
        matches.replace_with(matches.pass_on(batch_df, PRESERVED_ON_MATCH))
    warehouse.congestion_mart.overwrite(
        mart_congestion_profile(next_counts.read(), weight=F.col("rows"))
    )
