"""Join helpers that measure size before broadcasting and handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from roadmart.operators.sieve import BloomFilter
from roadmart.runtime import written

SLOT_BYTES = 8

# Together these cap the hot key broadcast at 40 MiB.
MAX_HOT_KEYS = 10_000
HOT_ROW_BYTES = 4096


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if nothing may be broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(SLOT_BYTES),
        )
    elif isinstance(data_type, ArrayType):
        header_bytes = F.lit(SLOT_BYTES).cast("long")
        payload_bytes = F.aggregate(
            value,
            header_bytes,
            lambda total, item: total
            + _estimate_value_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        keys_type = ArrayType(data_type.keyType)
        values_type = ArrayType(data_type.valueType)
        payload_bytes = _estimate_value_bytes(
            F.map_keys(value), keys_type
        ) + _estimate_value_bytes(F.map_values(value), values_type)
    else:
        return F.lit(SLOT_BYTES)
    return F.coalesce(payload_bytes.cast("long"), F.lit(0)) + SLOT_BYTES


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, including strings and nested values."""
    return _estimate_value_bytes(F.struct(*df.columns), df.schema)


def estimate_fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate of a materialized DataFrame fits the broadcast threshold. Runs no job."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= get_broadcast_threshold(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame fits the session's broadcast threshold.

    Spark's estimate is based on file size, so millions of keys or long labels can look small if they
    compress well. If the estimate fits, the row sizes are also measured.
    """
    if not estimate_fits_broadcast(df):
        return False
    return (
        df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    ) <= get_broadcast_threshold(df.sparkSession)


def with_join_hint(df: DataFrame, small: bool | None = None) -> DataFrame:
    """Add a broadcast or sort-merge hint to a materialized DataFrame. Its size is checked unless `small` is given."""
    small = fits_broadcast(df) if small is None else small
    return F.broadcast(df) if small else df.hint("merge")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Join (inner, left or left anti) to a materialized lookup table that has one row per key.

    A small lookup is broadcast in full. For a larger one, only the rows for the `hot_keys` most frequent
    keys are broadcast, and the rest use a shuffle join. No remaining key can account for more than
    1 / `hot_keys` of the rows, which prevents skew from a hot station, file or label. To bound the
    broadcast size, keys or lookup rows larger than `HOT_ROW_BYTES` are left to adaptive query execution.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)

    join_key = F.struct(*keys)
    key_counts_df = df.groupBy(*keys).count()
    oversized_df = (
        lookup_df.filter(estimate_row_bytes(lookup_df) > HOT_ROW_BYTES)
        .select(*keys)
        .hint("merge")
    )
    eligible_keys_df = key_counts_df.filter(
        estimate_row_bytes(key_counts_df) <= HOT_ROW_BYTES
    ).join(oversized_df, keys, "left_anti")
    # Materialize so that both branches see the same keys, even with tied counts and task retries.
    hot_keys_df = F.broadcast(
        written(
            eligible_keys_df.orderBy(F.desc("count"))
            .limit(hot_keys)
            .select(join_key.alias("_hot"))
        )
    )

    def join_hot_keys(input_df: DataFrame, join_type: str) -> DataFrame:
        return input_df.join(hot_keys_df, join_key == F.col("_hot"), join_type)

    hot_joined_df = join_hot_keys(df, "left_semi").join(
        F.broadcast(join_hot_keys(lookup_df, "left_semi")), keys, how
    )
    return hot_joined_df.unionByName(
        join_hot_keys(df, "left_anti").join(lookup_df.hint("merge"), keys, how)
    )


def exclude_keys(
    df: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join `df` against the distinct keys in `excluded_df`. Both must be materialized, with matching key types.

    If the excluded keys are too large to broadcast, only rows that match their Bloom filter are shuffled.
    """
    if fits_broadcast(excluded_df):
        return df.join(F.broadcast(excluded_df), list(keys), "left_anti")
    candidates_df, unmatched_df = (
        BloomFilter.of(excluded_df, keys).stored().split(df, keys)
    )
    return join_lookup(candidates_df, excluded_df, keys, "left_anti").unionByName(
        unmatched_df
    )
