"""Duplicate detection that shuffles hashes instead of the values themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.operators.joins import estimate_fits_broadcast
from roadmart.operators.sieve import BloomFilter

HASH_COLUMN = "_hash"
HASHES_PER_TASK = 500_000
MAX_TASKS = 1 << 16


def flag_possible_duplicates(
    df: DataFrame, value: Column, flag_col: str, row_count: int | None = None
) -> DataFrame:
    """Add `flag_col` to a materialized DataFrame, set to true wherever a non-null `value` may be duplicated.

    Only 64-bit hashes are shuffled. False positives are rare but possible, so flagged rows need an exact check.
    If the input is too small to justify the extra pass, every row is flagged. Otherwise it is counted first to size
    the shuffle, unless `row_count` is provided. If no hash is duplicated, filtering on the flag reads no data.
    """
    if estimate_fits_broadcast(df):
        return df.withColumn(flag_col, F.lit(True))
    hashed_df = df.withColumn(HASH_COLUMN, F.xxhash64(value))
    row_count = df.count() if row_count is None else row_count
    # Nearly all hashes are distinct, so map-side aggregation would only make each task buffer its entire input.
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        min(row_count // HASHES_PER_TASK + 1, MAX_TASKS),
    )
    repartitioned_df = (
        hashed_df.filter(value.isNotNull())
        .select(HASH_COLUMN)
        .repartition(num_partitions, HASH_COLUMN)
    )
    duplicate_hashes_df = (
        repartitioned_df.groupBy(HASH_COLUMN).count().filter(F.col("count") > 1)
    )
    bloom_filter = BloomFilter.of(duplicate_hashes_df, [HASH_COLUMN]).stored()
    if bloom_filter.bits.isEmpty():
        return df.withColumn(flag_col, F.lit(False))
    return bloom_filter.flagging(hashed_df, [HASH_COLUMN], flag_col).drop(HASH_COLUMN)


def find_duplicate_values(df: DataFrame, value: Column, row_count: int) -> DataFrame:
    """Return each duplicated non-null `value` and its count (`rows`) in a materialized `df` of `row_count` rows."""
    flagged_df = flag_possible_duplicates(df, value, "_may_repeat", row_count)
    candidates_df = flagged_df.filter(F.col("_may_repeat") & value.isNotNull())
    return (
        candidates_df.groupBy(value.alias("value"))
        .agg(F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
