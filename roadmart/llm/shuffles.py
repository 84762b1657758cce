"""Aggregations and joins for data with skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.operators.joins import join_lookup
from roadmart.runtime import written

AggSpec = tuple[Callable[[Column | str], Column], Column | str]


def _with_salt(rows: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    # One salt per shuffle partition keeps each salted group within the average partition size, even for hot keys.
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn("_salt", F.pmod(F.hash(*salt_cols), F.lit(num_salts)))


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    **aggregates: AggSpec,
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without shuffling a whole group to one task.

    Each aggregate pairs `F.sum`, `F.min` or `F.max` with its input column. Groups are salted by `salt_cols`
    and pre-aggregated, so the final aggregation sees only one row per key and salt. Keys must not be null,
    and `rows` is read twice.
    """
    salted = _with_salt(rows, salt_cols)
    salted_keys = [*keys, "_salt"]
    window = Window.partitionBy(*keys)
    partials = salted.groupBy(*salted_keys).agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
    )
    totals = partials.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()}
    )
    return salted.join(totals.hint("merge"), salted_keys).drop("_salt")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join a lookup with one row per key, replicating each lookup row only for the salts in use."""
    salted = _with_salt(rows, salt_cols)
    salted_keys = [*keys, "_salt"]
    salted_lookup = (
        salted.select(*salted_keys).distinct().join(lookup.hint("merge"), list(keys))
    )
    return salted.join(salted_lookup.hint("merge"), salted_keys, how).drop("_salt")


def assign_tiles(
    rows: DataFrame, salt_cols: Sequence[str], tile_rows: int
) -> DataFrame:
    """Partition hash table entries and probes into tiles so that each probe-entry pair in a bucket occurs once.

    `rows` needs `bucket` and `is_probe` columns and is read twice. A skewed bucket is split into a grid of tiles
    with about `tile_rows` rows per side. The result replaces `bucket` with `tile`, and each tile's rows are contiguous.
    """
    is_probe = F.col("is_probe")
    block_counts = rows.groupBy("bucket").agg(
        F.ceil(F.count_if(is_probe) / tile_rows).alias("probe_blocks"),
        F.ceil(F.count_if(~is_probe) / tile_rows).alias("entry_blocks"),
    )
    skewed_buckets = written(
        block_counts.filter(F.greatest("probe_blocks", "entry_blocks") > 1)
    )
    probe_blocks, entry_blocks = (
        F.greatest(name, F.lit(1)) for name in ("probe_blocks", "entry_blocks")
    )
    block = F.pmod(
        F.xxhash64(*salt_cols), F.when(is_probe, probe_blocks).otherwise(entry_blocks)
    )
    other_block = F.col("_other")
    tile = F.when(is_probe, F.xxhash64("bucket", block, other_block)).otherwise(
        F.xxhash64("bucket", other_block, block)
    )
    return (
        join_lookup(rows, skewed_buckets, ["bucket"], "left")
        .withColumn(
            "_other",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(is_probe, entry_blocks).otherwise(probe_blocks) - 1
                )
            ),
        )
        .select(
            tile.alias("tile"), *[name for name in rows.columns if name != "bucket"]
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
