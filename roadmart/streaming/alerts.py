"""Streaming alerts on the feed: high rejection rates and traffic far below baseline."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.analysis.slots import SLOT_KEYS, aggregate_volume, with_slot
from roadmart.functions.times import utc_date
from roadmart.models import feed as rules
from roadmart.operators.joins import join_lookup
from roadmart.operators.table_merge import combine_into
from roadmart.operators.validation import REASON_COLUMN
from roadmart.sources.table import Table
from roadmart.streaming.job import StreamJob, maintain_aggregates

REASON_COUNTS = {
    "weather_rows": rules.MISSING_WEATHER,
    "time_rows": rules.INVALID_TIME,
    "measurement_rows": rules.INVALID_MEASUREMENT,
}


def rejection_alerts(
    feed: DataFrame,
    folder: str,
    length: str = "24 hours",
    slide: str = "6 hours",
    percent: int = 1,
) -> StreamJob:
    """Alert when a station's rejection rate is at least `percent` in a sliding window over arrival time.

    All windows are stored with an `alerting` flag, since later rows can raise or clear an alert.
    """
    window_keys = ["station_id", "window_start"]
    count_exprs = {
        "window_rows": F.count("*"),
        "rejected_rows": F.count(REASON_COLUMN),
        **{
            name: F.count_if(F.col(REASON_COLUMN) == reason)
            for name, reason in REASON_COUNTS.items()
        },
    }

    def merge_aggregates(partials: DataFrame) -> DataFrame:
        totals = partials.groupBy(window_keys).agg(
            *[F.sum(name).alias(name) for name in count_exprs]
        )
        return totals.withColumn(
            "alerting", F.col("rejected_rows") * 100 >= F.col("window_rows") * percent
        )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        # Pre-aggregate by station and arrival time so only the counts are replicated across overlapping windows.
        arrival_counts = batch_df.groupBy("station_id", "landed_at").agg(
            *[expr.alias(name) for name, expr in count_exprs.items()]
        )
        return merge_aggregates(
            arrival_counts.withColumn(
                "window_start", F.window("landed_at", length, slide)["start"]
            )
        )

    table = Table(
        feed.sparkSession, f"{folder}/windows", time_column=utc_date("window_start")
    )
    validated_df = rules.validate_feed(feed).select(
        "station_id", "landed_at", REASON_COLUMN
    )
    job = maintain_aggregates(
        validated_df,
        folder,
        table,
        aggregate_batch,
        partial(combine_into, keys=window_keys, combine=merge_aggregates),
    )
    return replace(job, result=lambda: job.result().filter("alerting").drop("alerting"))


def build_baseline_alerts_job(
    feed: DataFrame, history: DataFrame, folder: str, min_rows: int = 5
) -> StreamJob:
    """Append an alert for each valid reading below half of its slot's mean in `history`.

    Baselines are stored on the first run and stay fixed across restarts. They are broadcast if small enough;
    otherwise only the hot slots' baselines are broadcast, to keep their readings out of the shuffle.
    """
    spark = feed.sparkSession
    row_count = F.col("rows")
    total_volume = F.col("volume")
    baselines = Table(spark, f"{folder}/baselines")
    if not baselines.exists():
        baselines.overwrite(
            aggregate_volume(with_slot(history), *SLOT_KEYS).filter(
                row_count >= min_rows
            )
        )

    def detect_low_volume(batch_df: DataFrame) -> DataFrame:
        return (
            join_lookup(with_slot(batch_df), baselines.read(), SLOT_KEYS)
            .filter(row_count * F.col("traffic_volume") * 2 < total_volume)
            .select(*batch_df.columns, (total_volume / row_count).alias("usual_volume"))
        )

    readings = rules.get_valid_readings(feed).select(
        *rules.LINEAGE_COLUMNS, "observed_at", "traffic_volume"
    )
    return maintain_aggregates(
        readings,
        folder,
        Table(spark, f"{folder}/alerts"),
        detect_low_volume,
        Table.append,
    )
