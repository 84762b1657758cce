"""Stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.operators.joins import join_lookup
from roadmart.operators.sequences import cumulative_frame
from roadmart.runtime import written

# Hash buckets widen geometrically, so the cutoff bucket that gets ranked holds 0.3 percent of a sample of any size.
RANGES_PER_DOUBLING = 256


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_col: str,
    sample_size_fn: Callable[[Column], Column],
    seed: int,
) -> DataFrame:
    """Sample exactly `sample_size_fn(stratum_rows)` rows per stratum, adding `stratum_rows` and `weight`.

    The rows with the lowest seeded hash of their unique id are selected, so the sample is deterministic
    across input partitionings and task retries. To avoid sorting a whole stratum, row counts per hash
    bucket locate the cutoff, and only the bucket that contains it is ranked.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 1)
    bucketed_df = df.withColumn(
        "_bucket", F.floor(F.log2(row_hash + 1.0) * RANGES_PER_DOUBLING)
    )
    stratum_window = Window.partitionBy(*strata)
    sample_size = sample_size_fn(F.col("stratum_rows"))
    count = F.col("count")
    cutoffs_df = written(
        bucketed_df.groupBy(*strata, "_bucket")
        .count()
        .withColumn("stratum_rows", F.sum(count).over(stratum_window))
        .withColumn(
            "_needed",
            sample_size
            - F.sum(count).over(cumulative_frame(stratum_window.orderBy("_bucket")))
            + count,
        )
        .filter(F.col("_needed").between(1, count))
        .withColumn("weight", F.col("stratum_rows") / sample_size)
        .select(
            *strata,
            F.col("_bucket").alias("_edge"),
            "_needed",
            "stratum_rows",
            "weight",
        )
    )
    joined_df = join_lookup(bucketed_df, cutoffs_df, strata)
    cutoff_sample_df = (
        joined_df.filter(F.col("_bucket") == F.col("_edge"))
        .withColumn(
            "_rank", F.row_number().over(stratum_window.orderBy(row_hash, id_col))
        )
        .filter(F.col("_rank") <= F.col("_needed"))
    )
    columns = [*df.columns, "stratum_rows", "weight"]
    return (
        joined_df.filter(F.col("_bucket") < F.col("_edge"))
        .select(columns)
        .unionByName(cutoff_sample_df.select(columns))
    )
