"""Deduplication and upserts by key, as plain DataFrame functions. Keys must not be null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    keep_first: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row per key by `order_by`, taking the `keep_first` columns from the earliest row.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    sort_key = F.struct(*order_by)
    value_columns = [name for name in df.columns if name not in (*keys, *keep_first)]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[f"`{name}`" for name in value_columns]), sort_key).alias(
            "_last"
        ),
        F.count("*").alias("_rows"),
        *[F.min_by(name, sort_key).alias(name) for name in keep_first],
    )
    columns = [
        f"_last.`{name}`" if name in value_columns else name for name in df.columns
    ]
    return latest_df.select(
        *columns, *([F.col("_rows").alias(count_as)] if count_as else [])
    )


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the earliest row per key by `order_by`."""
    earliest_row = F.min_by(F.struct(*df.columns), F.struct(*order_by))
    return df.groupBy(*keys).agg(earliest_row.alias("_first")).select("_first.*")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `other_df`."""
    return df.join(other_df.select(*keys), list(keys), "left_anti").select(*df.columns)


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in `other_df`."""
    return df.join(other_df.select(*keys), list(keys), "left_semi").select(*df.columns)


def inherit_target_columns(
    batch_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Overwrite `columns` in the batch with the target's values wherever the key matches."""
    if not columns:
        return batch_df
    joined_df = batch_df.join(
        target_df.select(*keys, F.struct(*columns).alias("_stored")), list(keys), "left"
    )
    target_row = F.col("_stored")
    inherited_columns = {
        name: F.when(target_row.isNull(), F.col(name)).otherwise(target_row[name])
        for name in columns
    }
    return joined_df.withColumns(inherited_columns).select(*batch_df.columns)


def delete_insert(
    target_df: DataFrame, delta_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert by dropping target rows whose key is in the delta, then appending the delta."""
    return anti_join(target_df, delta_df, keys).unionByName(delta_df)


def merge_versions(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    version_column: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key by `version_column`, with a `replaced_rows` count.

    Both sides may have duplicate keys. Ties are broken in favor of the batch, then by the greatest `ties` values.
    """
    versions_df = target_df.withColumn("_arriving", F.lit(False)).unionByName(
        batch_df.withColumn("_arriving", F.lit(True))
    )
    latest_df = latest_per_key(
        versions_df,
        keys,
        [version_column, "_arriving", *ties],
        count_as="replaced_rows",
    )
    return latest_df.withColumn("replaced_rows", F.col("replaced_rows") - 1).drop(
        "_arriving"
    )


def rows_newer_than(
    source_df: DataFrame,
    target_df: DataFrame,
    timestamp_column: str,
    default_watermark: Column,
) -> DataFrame:
    """Return source rows strictly after the target's high watermark, or after `default_watermark` if it has none.

    The watermark is collected first, so that it is pushed down to the Parquet scan as a literal.
    """
    (watermark,) = target_df.agg(
        F.unix_micros(F.coalesce(F.max(timestamp_column), default_watermark))
    ).first()
    return source_df.filter(
        F.col(timestamp_column) > F.timestamp_micros(F.lit(watermark))
    )
