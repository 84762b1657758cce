"""Operators over ordered rows: consecutive runs, sessionization, running maxima and streaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    """Return the window with a frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window with a frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def assign_run_ids(df: DataFrame, keys: Sequence[str], position_col: str) -> DataFrame:
    """Add a `run` id shared by a key's rows at consecutive integer positions (gaps and islands).

    Positions must be unique within a key. With hours or days as positions, the time range therefore
    bounds the number of rows that one task sorts.
    """
    window = Window.partitionBy(*keys).orderBy(position_col)
    return df.withColumn("run", F.col(position_col) - F.row_number().over(window))


def assign_session_ids(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: Column,
) -> DataFrame:
    """Add a `session` id shared by a key's intervals that overlap or are at most `gap` apart."""
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    is_new_session = (
        F.col(start_col) > F.max(end_col).over(preceding_rows_frame(window)) + gap
    )
    flagged_df = intervals_df.withColumn(
        "session", F.coalesce(is_new_session, F.lit(True)).cast("int")
    )
    return flagged_df.withColumn("session", F.sum("session").over(window))


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], order_col: str, block: Column, value_col: str
) -> DataFrame:
    """Add `greatest_before`: the maximum of `value_col` over the key's preceding rows, null for the first row.

    `order_col` must be unique within a key. `block` is `order_col` at a coarser grain, such as its day.
    Only one aggregated row per block is carried forward, so no task has to process all rows of a key.
    """
    with_block_df = df.withColumn("_block", block)
    block_window = preceding_rows_frame(Window.partitionBy(*keys).orderBy("_block"))
    row_window = preceding_rows_frame(
        Window.partitionBy(*keys, "_block").orderBy(order_col)
    )
    preceding_max_df = with_block_df.groupBy(*keys, "_block").agg(
        F.max(F.max(value_col)).over(block_window).alias("_carried")
    )
    return (
        with_block_df.join(preceding_max_df, [*keys, "_block"])
        .withColumn(
            "greatest_before", F.greatest("_carried", F.max(value_col).over(row_window))
        )
        .drop("_block", "_carried")
    )


def summarize_streaks(
    df: DataFrame, key: str, order_cols: Sequence[str], flag_col: str
) -> DataFrame:
    """Summarize each key's sequence of boolean flags: `length`, `raised`, `flips`, `longest_streak`, `last`.

    Range partitioning splits even a heavily skewed key into evenly sized segments. Each segment is
    aggregated to one row, and these partial aggregates are then combined in order.
    """
    flag, position = F.col(flag_col), F.col("place")
    row_window = Window.partitionBy(key, "segment").orderBy(*order_cols)
    false_position = F.when(~flag, position)
    segments_df = (
        df.repartitionByRange(key, *order_cols)
        .withColumn("segment", F.spark_partition_id())
        .withColumns(
            {
                "place": F.row_number().over(row_window),
                "flipped": flag != F.lag(flag).over(row_window),
            }
        )
        .withColumn(
            "streak",
            position
            - F.coalesce(
                F.max(false_position).over(cumulative_frame(row_window)), F.lit(0)
            ),
        )
        .groupBy(key, "segment")
        .agg(
            F.count("*").alias("length"),
            F.count_if(flag).alias("raised"),
            F.count_if("flipped").alias("flips"),
            F.max("streak").alias("longest"),
            F.count_if(F.col("streak") == position).alias("opening_streak"),
            F.max(false_position).alias("last_lowered"),
            F.max_by(flag, position).alias("last"),
        )
    )
    segment_window = Window.partitionBy(key).orderBy("segment")
    offset = F.col("offset")
    opening_streak = F.col("opening_streak")
    prev_false_position = F.coalesce(
        F.max(offset + F.col("last_lowered")).over(
            preceding_rows_frame(segment_window)
        ),
        F.lit(0),
    )
    return (
        segments_df.withColumn(
            "offset",
            F.coalesce(
                F.sum("length").over(preceding_rows_frame(segment_window)), F.lit(0)
            ),
        )
        .withColumn("continued_streak", offset - prev_false_position + opening_streak)
        .withColumn(
            "flipped", (opening_streak > 0) != F.lag("last").over(segment_window)
        )
        .groupBy(key)
        .agg(
            F.sum("length").alias("length"),
            F.sum("raised").alias("raised"),
            (F.sum("flips") + F.count_if("flipped")).alias("flips"),
            F.max(F.greatest("longest", "continued_streak")).alias("longest_streak"),
            F.max_by("last", "segment").alias("last"),
        )
    )
