"""Approximate aggregations that use sketches and sampling to trade a known error for much less computation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.analysis.slots import weather_class, with_slot
from roadmart.functions.exact import integer_divide
from roadmart.functions.text import clean_text
from roadmart.functions.times import to_epoch_hour
from roadmart.operators.sampling import stratified_sample

PERCENTILES = (50, 85, 95)

# 2**15 registers give a standard error of 0.6 percent in at most 32 KiB.
HLL_LG_CONFIG_K = 15
COVERAGE_MEASURES = ("observations", "stations", "station_hours")

# This many counters keep the count error below 0.05 percent of the total row count.
MAX_TRACKED_LABELS = 6000
SKETCH_BUCKETS = 64

STRATA = ["hour_of_day", "is_weekend"]


def estimate_volume_quantiles(raw: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median and upper percentiles of volume by month and weather class, within `rank_error`."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    monthly_stats = raw.groupBy(
        F.trunc(F.to_date("observed_at"), "month").alias("month_start"), weather_class()
    ).agg(
        F.count("*").alias("observation_count"),
        F.percentile_approx("traffic_volume", quantiles, round(1 / rank_error)).alias(
            "volumes"
        ),
    )
    percentile_cols = {
        f"p{percentile}_volume": F.col("volumes")[i]
        for i, percentile in enumerate(PERCENTILES)
    }
    return monthly_stats.withColumns(percentile_cols).drop("volumes")


def build_monthly_sketches(observations: DataFrame) -> DataFrame:
    """Compute monthly row counts and HyperLogLog sketches of observation ids, stations and station-hours."""
    values = (
        F.col("observation_id"),
        F.col("station_id"),
        F.xxhash64("station_id", to_epoch_hour("observed_at")),
    )
    sketches = [
        F.hll_sketch_agg(value, HLL_LG_CONFIG_K).alias(name)
        for name, value in zip(COVERAGE_MEASURES, values)
    ]
    by_month = observations.groupBy(
        F.year("observed_at").alias("year"), F.month("observed_at").alias("month")
    )
    return by_month.agg(F.count("*").alias("row_count"), *sketches)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and overall distinct counts using only the monthly sketches."""
    periods = F.array(
        F.format_string("%04d-%02d", "year", "month"),
        F.format_string("%04d", "year"),
        F.lit("all"),
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in COVERAGE_MEASURES
    ]
    by_period = sketches.withColumn("period", F.explode(periods)).groupBy("period")
    return by_period.agg(F.sum("row_count").alias("row_count"), *estimates)


def find_frequent_weather(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find weather descriptions that make up at least `min_share` of the feed, using a frequent-items sketch.

    The threshold is 90 percent of `min_share` so that sketch error cannot cause false negatives.
    Per-task sketches are merged by bucket first, which keeps the final merge small at any cluster size.
    """

    def call_top_k(operation: str, column: str) -> Column:
        return F.call_function(
            f"approx_top_k_{operation}", column, F.lit(MAX_TRACKED_LABELS)
        )

    label = F.lower(clean_text(F.col("weather_description"))).alias("label")
    bucket_sketches = (
        feed.select(label, (F.spark_partition_id() % SKETCH_BUCKETS).alias("lane"))
        .filter(F.col("label") != "")
        .groupBy("lane")
        .agg(
            call_top_k("accumulate", "label").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so an empty feed returns no rows instead of merging zero sketches.
    merged = bucket_sketches.groupBy(F.lit("all")).agg(
        call_top_k("combine", "sketch").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    candidates = F.inline(call_top_k("estimate", "sketch")).alias(
        "weather_description", "estimated_rows"
    )
    is_frequent = F.col("estimated_rows") >= F.col("total_rows") * (0.9 * min_share)
    return merged.select(candidates, "total_rows").filter(is_frequent)


def sample_by_hour(
    raw: DataFrame, percent: int = 1, min_rows: int = 30, seed: int = 1
) -> DataFrame:
    """Draw a weighted sample of the given percentage of rows, stratified by hour of day and weekend flag."""

    def sample_size(stratum_rows: Column) -> Column:
        return F.least(
            stratum_rows,
            F.greatest(
                integer_divide(stratum_rows * percent + 99, 100), F.lit(min_rows)
            ),
        )

    return stratified_sample(
        with_slot(raw), STRATA, "observation_id", sample_size, seed
    )


def estimate_hourly_means(sample: DataFrame) -> DataFrame:
    """Estimate each stratum's mean volume from the sample."""
    return sample.groupBy(STRATA).agg(
        F.max("stratum_rows").alias("observation_count"),
        F.count("*").alias("sample_rows"),
        F.avg("traffic_volume").alias("estimated_volume"),
    )
