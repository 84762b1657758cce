"""Model traffic as a product of station, hour, weekday and weather factors using iterative proportional fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.analysis.slots import aggregate_volume
from roadmart.functions.times import iso_day_of_week
from roadmart.operators.joins import with_join_hint, fits_broadcast
from roadmart.runtime import cached, written

CONTEXT_COLUMNS = ["hour", "weekday", "weather"]
CONTEXT_FACTORS = [f"{dimension}_factor" for dimension in CONTEXT_COLUMNS]


def _multiply_factors(dimensions: list[str]) -> Column:
    return F.expr(" * ".join(f"{dimension}_factor" for dimension in dimensions))


def _calibration_factor(dimension: str, exposure: Column) -> Column:
    """Return the factor that scales modelled volume to observed volume for each level of `dimension`."""
    level_window = Window.partitionBy(dimension)
    return F.coalesce(
        F.try_divide(
            F.sum("volume").over(level_window), F.sum(exposure).over(level_window)
        ),
        F.lit(0.0),
    )


def _update_station_factors(
    cells: DataFrame, contexts: DataFrame | None, few: bool
) -> DataFrame:
    """Add the three context factors to each cell and recompute the station factor."""
    if contexts is None:
        cell_factors = cells.withColumns({name: F.lit(1.0) for name in CONTEXT_FACTORS})
    else:
        cell_factors = cells.join(
            with_join_hint(contexts.select(*CONTEXT_COLUMNS, *CONTEXT_FACTORS), few),
            CONTEXT_COLUMNS,
        )
    return cell_factors.withColumn(
        "station_factor",
        _calibration_factor(
            "station", F.col("rows") * _multiply_factors(CONTEXT_COLUMNS)
        ),
    )


def _update_context_factors(cell_factors: DataFrame, few: bool) -> DataFrame:
    """Recompute the hour, weekday and weather factors, returning one row per context.

    Set `few` when the context table is small, to coalesce it to one partition and avoid three shuffles.
    """
    contexts = cell_factors.groupBy(CONTEXT_COLUMNS).agg(
        F.sum("rows").alias("rows"),
        F.sum("volume").alias("volume"),
        F.sum(F.col("rows") * F.col("station_factor")).alias("exposure"),
        *[F.max(name).alias(name) for name in CONTEXT_FACTORS],
    )
    if few:
        contexts = contexts.coalesce(1)
    for dimension in CONTEXT_COLUMNS:
        other_factors = _multiply_factors(
            [other for other in CONTEXT_COLUMNS if other != dimension]
        )
        contexts = contexts.withColumn(
            f"{dimension}_factor",
            _calibration_factor(dimension, F.col("exposure") * other_factors),
        )
    return contexts


def _unpivot_factors(factors: DataFrame, dimensions: list[str]) -> DataFrame:
    stack_args = [
        arg
        for name in dimensions
        for arg in (F.lit(name), F.col(name).cast("string"), F.col(f"{name}_factor"))
    ]
    return factors.select(
        "rows",
        F.stack(F.lit(len(dimensions)), *stack_args).alias("kind", "level", "factor"),
    )


def traffic_factors(raw_df: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Fit a factor for each level of station, hour, weekday and weather, updated in that order per iteration.

    The raw rows are read once and aggregated into cells, which are cached and partitioned by station.
    A station has at most 168 cells per weather class, and each iteration scans the cells once. The
    other three dimensions only need totals per context (hour, weekday and weather), a small table
    that is materialized to truncate the lineage.
    """
    group_keys = [
        F.col("station_id").alias("station"),
        F.hour("observed_at").alias("hour"),
        iso_day_of_week("observed_at").alias("weekday"),
        F.lower("weather_main").alias("weather"),
    ]
    with cached(
        aggregate_volume(raw_df, *group_keys)
        .repartition("station")
        .sortWithinPartitions("station")
    ) as cells:
        cell_factors = _update_station_factors(cells, contexts=None, few=False)
        contexts = written(_update_context_factors(cell_factors, few=False))
        can_broadcast = fits_broadcast(contexts)
        for _ in range(num_iterations - 1):
            cell_factors = _update_station_factors(cells, contexts, can_broadcast)
            contexts = written(_update_context_factors(cell_factors, can_broadcast))
        grouped_factors = (
            _unpivot_factors(cell_factors, ["station"])
            .unionByName(_unpivot_factors(contexts, CONTEXT_COLUMNS))
            .groupBy("kind", "level")
        )
        return written(
            grouped_factors.agg(
                F.sum("rows").alias("observation_count"),
                F.max("factor").alias("factor"),
            )
        )
