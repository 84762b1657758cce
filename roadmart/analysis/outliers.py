"""Volume outlier detection per slot and level shift detection per station.

Robust statistics are computed from each slot's histogram. Validation restricts volumes to between 0 and
10,000, so a histogram has at most 10,001 entries regardless of the slot's row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.analysis.slots import (
    SLOT_KEYS,
    aggregate_volume,
    with_expected_volume,
    with_slot,
)
from roadmart.functions.arrays import let
from roadmart.functions.exact import WIDE_INTEGER, exact_median
from roadmart.operators.joins import join_lookup
from roadmart.operators.sequences import cumulative_frame
from roadmart.runtime import written

TIE_TOLERANCE = 1e-12
MOMENTS_SCHEMA = f"struct<count: bigint, total: bigint, squares: {WIDE_INTEGER}>"


def _build_histograms(raw: DataFrame) -> DataFrame:
    return (
        with_slot(raw)
        .groupBy(*SLOT_KEYS, "traffic_volume")
        .agg(F.count("*").alias("rows"))
    )


def volume_anomalies(
    raw: DataFrame, mad_threshold: float = 5, min_rows: int = 8
) -> DataFrame:
    """Return observations more than `mad_threshold` median absolute deviations (MAD) from their slot's median."""
    volume = F.col("traffic_volume")
    row_count = F.col("rows")
    mad = F.col("median_deviation")
    deviation = volume - F.col("median_volume")
    slot_stats = (
        _build_histograms(raw)
        .withColumn(
            "median_volume",
            exact_median(volume, row_count).over(Window.partitionBy(SLOT_KEYS)),
        )
        .groupBy(*SLOT_KEYS, "median_volume")
        .agg(
            exact_median(F.abs(deviation), row_count).alias("median_deviation"),
            F.sum(row_count).alias("rows"),
        )
        .filter((row_count >= min_rows) & (mad > 0))
    )
    return (
        join_lookup(with_slot(raw), written(slot_stats), SLOT_KEYS)
        .filter(F.abs(deviation) > mad * mad_threshold)
        .select(
            "observation_id",
            "station_id",
            "observed_at",
            "traffic_volume",
            "median_volume",
            "median_deviation",
            F.when(deviation > 0, "high").otherwise("low").alias("direction"),
        )
    )


def _compute_moments(histogram: Column) -> Column:
    """Compute the exact count, sum and sum of squares of a histogram's volumes."""

    def merge(acc: Column, entry: Column) -> Column:
        total = entry["rows"] * entry["traffic_volume"]
        sum_of_squares = (
            acc["squares"] + total.cast(WIDE_INTEGER) * entry["traffic_volume"]
        )
        return F.struct(
            acc["count"] + entry["rows"], acc["total"] + total, sum_of_squares
        ).cast(MOMENTS_SCHEMA)

    return F.aggregate(
        histogram, F.struct(F.lit(0), F.lit(0), F.lit(0)).cast(MOMENTS_SCHEMA), merge
    )


def _sigma_clip_once(histogram: Column, n_sigma: int) -> Column:
    """Keep entries within `n_sigma` standard deviations of the mean, using exact integer arithmetic."""

    def drop_outliers(moments: Column) -> Column:
        total = moments["total"].cast(WIDE_INTEGER)
        threshold = (moments["squares"] * moments["count"] - total * total) * n_sigma**2

        def squared_deviation(entry: Column) -> Column:
            scaled_deviation = (
                entry["traffic_volume"] * moments["count"] - moments["total"]
            ).cast(WIDE_INTEGER)
            return scaled_deviation * scaled_deviation

        return let(
            threshold,
            lambda limit: F.filter(
                histogram, lambda entry: squared_deviation(entry) <= limit
            ),
        )

    return let(_compute_moments(histogram), drop_outliers)


def clipped_baselines(raw: DataFrame, n_sigma: int = 3) -> DataFrame:
    """Compute each slot's mean volume after sigma clipping to convergence.

    All iterations run in a single fold over the slot's histogram. Each iteration either removes an entry
    or converges, so one step per entry is always enough and no iteration limit is needed.
    """

    def make_state(inliers: Column, iterations: Column, converged: Column) -> Column:
        return F.struct(
            inliers.alias("kept"),
            iterations.alias("passes"),
            converged.alias("settled"),
        )

    def clip_step(state: Column, _: Column) -> Column:
        def update_state(inliers: Column) -> Column:
            removed_any = F.size(inliers) < F.size(state["kept"])
            return make_state(
                inliers, state["passes"] + removed_any.cast("int"), ~removed_any
            )

        return F.when(state["settled"], state).otherwise(
            let(_sigma_clip_once(state["kept"], n_sigma), update_state)
        )

    histogram = F.col("histogram")
    inlier_count = F.col("moments.count")
    # Skip small slots: among n values, none can be more than sqrt(n - 1) standard deviations from the mean.
    initial_state = make_state(
        histogram, F.lit(0), converged=F.col("rows") <= n_sigma**2 + 1
    )
    return (
        _build_histograms(raw)
        .groupBy(SLOT_KEYS)
        .agg(
            F.collect_list(F.struct("traffic_volume", "rows")).alias("histogram"),
            F.sum("rows").alias("rows"),
        )
        .withColumn("final", F.aggregate(histogram, initial_state, clip_step))
        .withColumn("moments", _compute_moments(F.col("final.kept")))
        .select(
            *SLOT_KEYS,
            F.col("final.passes").alias("rounds"),
            inlier_count.alias("kept_rows"),
            (F.col("rows") - inlier_count).alias("dropped_rows"),
            (F.col("moments.total") / inlier_count).alias("baseline_volume"),
            F.array_min("final.kept.traffic_volume").alias("min_kept_volume"),
            F.array_max("final.kept.traffic_volume").alias("max_kept_volume"),
        )
    )


def detect_level_shifts(
    raw: DataFrame, min_days: int = 14, min_segment_days: int = 5
) -> DataFrame:
    """Find the best single change point in each station's daily ratio of actual to expected volume.

    Cumulative sums score every candidate split in one pass over the station's daily series.
    """
    station_window = Window.partitionBy("station_id")
    date_window = station_window.orderBy("date")
    slot_totals = aggregate_volume(
        with_slot(raw), *SLOT_KEYS, F.to_date("observed_at").alias("date")
    ).repartition("station_id")
    daily_index = (
        with_expected_volume(slot_totals)
        .groupBy("station_id", "date")
        .agg(F.try_divide(F.sum("volume"), F.sum("expected")).alias("index"))
        .filter(F.col("index").isNotNull())
        .withColumns(
            {
                "observed_days": F.count("*").over(station_window),
                "mean": F.avg("index").over(station_window),
            }
        )
    )
    days_before = F.col("days_before")
    cusum = F.col("excess")
    mean = F.col("mean")
    days_after = F.col("observed_days") - days_before
    splits = daily_index.withColumns(
        {
            "days_before": F.row_number().over(date_window),
            "excess": F.sum(F.col("index") - mean).over(cumulative_frame(date_window)),
            "shift_date": F.lead("date").over(date_window),
        }
    ).filter(
        (F.col("observed_days") >= min_days)
        & (days_before >= min_segment_days)
        & (days_after >= min_segment_days)
    )

    # Gain is the reduction in the sum of squared errors, so the best split maximizes it.
    gain = cusum * cusum * (1 / days_before + 1 / days_after)
    split = F.struct(
        "observed_days",
        "shift_date",
        (mean + cusum / days_before).alias("index_before"),
        (mean - cusum / days_after).alias("index_after"),
    )
    return (
        splits.withColumn("best_gain", F.max(gain).over(station_window))
        .filter(gain >= F.col("best_gain") - TIE_TOLERANCE)
        .groupBy("station_id")
        .agg(F.min(split).alias("split"))
        .select("station_id", "split.*")
    )
