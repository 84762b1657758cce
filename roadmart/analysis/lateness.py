"""Late-arriving data analysis: lookback evaluation, backfill planning and backlog replay."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.functions.arrays import let
from roadmart.functions.exact import safe_rate
from roadmart.functions.times import subtract_hours, utc_date
from roadmart.models.control import DEFAULT_LOOKBACK_HOURS
from roadmart.models.feed import get_valid_readings, validate_feed
from roadmart.operators.gate import REJECTION_RATE_THRESHOLD, SUCCESS, gate_status
from roadmart.operators.joins import join_lookup
from roadmart.operators.sequences import with_preceding_max, assign_run_ids
from roadmart.operators.validation import REASON_COLUMN
from roadmart.runtime import written, written_for_now

LOOKBACK_CHOICES = (0, 24, 72, 168, 720)

WINDOW_TOTALS_SCHEMA = "struct<rows: bigint, rejected: bigint, latest: timestamp_ntz>"
DAILY_RUNS_SCHEMA = """array<struct<
    run_date: date, start_at: timestamp_ntz, window_rows: bigint, rejected_rows: bigint, status: string,
    mark_after: timestamp_ntz
>>"""
REPLAY_STATE_SCHEMA = f"""struct<
    runs: {DAILY_RUNS_SCHEMA},
    window: array<struct<stretch: timestamp_ntz, rows: bigint, rejected: bigint, latest: timestamp_ntz>>
>"""


@contextmanager
def with_arrival_marks(feed: DataFrame) -> Iterator[DataFrame]:
    """Yield valid rows with their watermark, `mark`: the max event time of the station's earlier arrivals.

    The DataFrame is only usable inside the `with` block.
    """
    arrival_keys = ["station_id", "landed_at"]
    with written_for_now(
        get_valid_readings(feed).select(*arrival_keys, "file_id", "observed_at")
    ) as readings:
        arrivals = readings.groupBy(arrival_keys).agg(
            F.max("observed_at").alias("latest")
        )
        arrival_hour = F.floor(F.unix_seconds("landed_at") / 3600)
        preceding_max = with_preceding_max(
            arrivals, ["station_id"], "landed_at", arrival_hour, "latest"
        )
        with written_for_now(
            preceding_max.select(*arrival_keys, F.col("greatest_before").alias("mark"))
        ) as watermarks:
            yield join_lookup(readings, watermarks, arrival_keys)


def _is_missed(lookback_hours: int) -> Column:
    return F.col("observed_at") < subtract_hours("mark", lookback_hours)


def evaluate_lookbacks(
    feed: DataFrame, lookbacks: Sequence[int] = LOOKBACK_CHOICES
) -> DataFrame:
    """Count the missed rows and affected stations for each candidate lookback."""
    missed_counts = [
        F.count_if(_is_missed(hours)).alias(f"missed_{hours}") for hours in lookbacks
    ]
    with with_arrival_marks(feed) as readings:
        station_counts = written(
            readings.groupBy("station_id").agg(
                F.count("*").alias("rows"), *missed_counts
            )
        )
    lookback_stats = [
        F.struct(
            F.lit(hours).alias("lookback_hours"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("accepted_rows"),
            F.coalesce(F.sum(f"missed_{hours}"), F.lit(0)).alias("missed_rows"),
            F.count_if(F.col(f"missed_{hours}") > 0).alias("stations_affected"),
        )
        for hours in lookbacks
    ]
    return station_counts.agg(F.array(*lookback_stats).alias("outcomes")).select(
        F.inline("outcomes")
    )


def backfill_plan(
    feed: DataFrame, lookback_hours: int = DEFAULT_LOOKBACK_HOURS
) -> DataFrame:
    """Return one backfill window per station and run of consecutive dates with missed rows."""
    day_keys = ["station_id", "day"]
    aggregates = (
        F.min("observed_at").alias("start_at"),
        F.max("observed_at").alias("end_at"),
        F.count("*").alias("missed_rows"),
        F.count_distinct("file_id").alias("files"),
    )
    epoch_day = F.unix_date(F.to_date("observed_at"))
    with (
        with_arrival_marks(feed) as readings,
        written_for_now(
            readings.filter(_is_missed(lookback_hours)).withColumn("day", epoch_day)
        ) as missed,
        written_for_now(
            assign_run_ids(missed.select(day_keys).distinct(), ["station_id"], "day")
        ) as runs,
    ):
        return written(
            join_lookup(missed, runs, day_keys)
            .groupBy("station_id", "run")
            .agg(*aggregates)
            .drop("run")
        )


def _count_arrivals(feed: DataFrame) -> DataFrame:
    """Count rows by station, arrival date and event time."""
    event_time = F.col("observed_at")
    return (
        validate_feed(feed)
        .groupBy(
            "station_id",
            utc_date("landed_at").alias("run_date"),
            F.to_date(event_time).alias("day"),
            event_time,
        )
        .agg(F.count("*").alias("rows"), F.count(REASON_COLUMN).alias("rejected"))
        .withColumn("latest", F.when(F.col("rows") > F.col("rejected"), event_time))
    )


def _aggregate_backlog(arrivals: DataFrame, lookback_hours: int) -> DataFrame:
    """Count rows by station, arrival date and event-time bucket.

    A watermark is always the max accepted event time as of some arrival date, so each date contributes only
    one possible window start. Event times can be bucketed at those starts and at midnight without affecting
    the replay. A station's bucket count is therefore bounded by the date range, regardless of its row count.
    """
    event_time = F.col("observed_at")
    watermark = F.max(F.max("latest")).over(
        Window.partitionBy("station_id").orderBy("run_date")
    )
    window_starts = (
        arrivals.groupBy("station_id", "run_date")
        .agg(subtract_hours(watermark, lookback_hours).alias("start"))
        .groupBy("station_id", F.to_date("start").alias("day"))
        .agg(F.collect_set("start").alias("starts"))
    )
    midnight = F.col("day").cast("timestamp_ntz")
    bucket_start = F.coalesce(
        F.array_max(F.filter("starts", lambda start: start <= event_time)), midnight
    )
    return (
        arrivals.join(window_starts, ["station_id", "day"], "left")
        .groupBy("station_id", "run_date", bucket_start.alias("stretch"))
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("rejected").alias("rejected"),
            F.max("latest").alias("latest"),
        )
    )


def _window_totals(buckets: Column) -> Column:
    def merge(acc: Column, bucket: Column) -> Column:
        sums = [(acc[name] + bucket[name]).alias(name) for name in ("rows", "rejected")]
        return F.struct(
            *sums, F.greatest(acc["latest"], bucket["latest"]).alias("latest")
        )

    return F.aggregate(
        buckets,
        F.struct(F.lit(0), F.lit(0), F.lit(None)).cast(WINDOW_TOTALS_SCHEMA),
        merge,
    )


def replay_daily_loads(
    feed: DataFrame, lookback_hours: int = DEFAULT_LOOKBACK_HOURS
) -> DataFrame:
    """Simulate each station's daily loads from an unset watermark, returning each run's window, status and watermark.

    Each run depends on the previous one, so the replay folds over the station's arrival dates. This covers all
    days and stations in one pass over the feed instead of one job per day. Watermarks never decrease, so a
    bucket that leaves the window can be evicted from the state.
    """

    def replay_day(state: Column, daily_arrivals: Column) -> Column:
        watermark = F.try_element_at(state["runs"], F.lit(-1))["mark_after"]
        start_at = subtract_hours(watermark, lookback_hours)

        def filter_to_window(start: Column) -> Column:
            buckets = F.concat(state["window"], daily_arrivals["cells"])
            return F.filter(
                buckets, lambda bucket: start.isNull() | (bucket["stretch"] >= start)
            )

        def evaluate_run(totals: Column) -> Column:
            rows = totals["rows"]
            rejected = totals["rejected"]
            status = gate_status(
                rows - rejected, safe_rate(rejected, rows) < REJECTION_RATE_THRESHOLD
            )
            new_watermark = F.greatest(
                watermark, F.when(status == SUCCESS, totals["latest"])
            )
            return F.array(
                F.struct(
                    daily_arrivals["run_date"],
                    start_at,
                    rows,
                    rejected,
                    status,
                    new_watermark,
                )
            ).cast(DAILY_RUNS_SCHEMA)

        def update_state(window: Column) -> Column:
            return F.struct(
                F.concat(state["runs"], let(_window_totals(window), evaluate_run)),
                window,
            ).cast(REPLAY_STATE_SCHEMA)

        return let(let(start_at, filter_to_window), update_state)

    with written_for_now(_count_arrivals(feed)) as arrivals:
        backlog = written(_aggregate_backlog(arrivals, lookback_hours))
    final_state = F.aggregate(
        "dates", F.struct(F.array(), F.array()).cast(REPLAY_STATE_SCHEMA), replay_day
    )
    return (
        backlog.repartition("station_id")
        .groupBy("station_id", "run_date")
        .agg(
            F.collect_list(F.struct("stretch", "rows", "rejected", "latest")).alias(
                "cells"
            )
        )
        .groupBy("station_id")
        .agg(F.sort_array(F.collect_list(F.struct("run_date", "cells"))).alias("dates"))
        .select("station_id", F.inline(final_state["runs"]))
    )
