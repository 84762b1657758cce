"""Match the stream of load attempts with the stream of their check results.

A stream-stream outer join requires a watermark, which would drop late events and delay the latest
attempts. Instead, both logs are deduplicated and stored, and each micro-batch recomputes the counts
for the attempts its events can affect.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.functions.times import utc_date
from roadmart.operators.gate import BATCH_CHECKS
from roadmart.operators.joins import with_join_hint
from roadmart.operators.merge import semi_join
from roadmart.operators.table_merge import delete_insert_into, insert_missing_into
from roadmart.runtime import written_for_now
from roadmart.sources.table import Table
from roadmart.streaming.job import StreamJob, build_foreach_batch_writer

LOG_LINES_SCHEMA = """
    batch_id string, at timestamp, is_check boolean, check_name string, passed boolean,
    station_id bigint, status string
"""
MATCHED_ATTEMPTS_SCHEMA = """
    batch_id string, finished_at timestamp, station_id bigint, status string,
    checks_seen bigint, checks_failed bigint, complete boolean
"""
LOG_LINE_KEY = ["batch_id", "at", "is_check", "check_name"]
TIME_BUCKET_KEY = ["batch_id", "block"]


def union_logs(attempts: DataFrame, checks: DataFrame) -> DataFrame:
    """Union the attempt and check logs, with the event time in `at`."""
    attempt_events = attempts.selectExpr(
        "batch_id",
        "finished_at AS at",
        "false AS is_check",
        "'' AS check_name",
        "station_id",
        "status",
    )
    check_events = checks.selectExpr(
        "batch_id", "recorded_at AS at", "true AS is_check", "check_name", "passed"
    )
    return attempt_events.unionByName(check_events, allowMissingColumns=True)


def assign_time_buckets(events: DataFrame, window_micros: int) -> DataFrame:
    """Assign events to time buckets of width `window_micros`. Checks are also copied to the preceding bucket."""
    start = F.col("time") - F.pmod("time", window_micros)
    buckets = F.when(
        F.col("is_check"), F.array(start, start - window_micros)
    ).otherwise(F.array(start))
    return events.withColumn("time", F.unix_micros("at")).withColumn(
        "block", F.explode(buckets)
    )


def count_matching_checks(bucketed_df: DataFrame, window_micros: int) -> DataFrame:
    """For each attempt, count the checks of its batch recorded up to `window_micros` after it.

    Counts are differences of running totals, so attempts and checks are never joined and a batch
    ID with many retries costs no more than sorting its buckets.
    """
    is_check = F.col("is_check")
    event_time = F.col("time")
    is_failed = is_check & ~F.col("passed")

    def running_count(condition: Column, order_col: Column, frame_end: int) -> Column:
        window_spec = (
            Window.partitionBy(TIME_BUCKET_KEY)
            .orderBy(order_col)
            .rangeBetween(Window.unboundedPreceding, frame_end)
        )
        return F.count_if(condition).over(window_spec)

    # Count distinct names: a check counts only for attempts that match it but not the previous check of that name.
    prev_time = F.lag(event_time).over(
        Window.partitionBy(*TIME_BUCKET_KEY, is_check, "check_name").orderBy(event_time)
    )
    distinct_from = F.when(
        is_check, F.greatest(event_time - window_micros, prev_time + 1)
    ).otherwise(event_time)
    distinct_check_count = running_count(
        is_check, F.col("new_from"), 0
    ) - running_count(is_check, event_time, -1)
    metrics = {
        "checks_seen": running_count(is_check, event_time, window_micros)
        - running_count(is_check, event_time, -1),
        "checks_failed": running_count(is_failed, event_time, window_micros)
        - running_count(is_failed, event_time, -1),
        "complete": distinct_check_count >= len(BATCH_CHECKS),
    }
    attempts = (
        bucketed_df.repartition(*TIME_BUCKET_KEY)
        .withColumn("new_from", distinct_from)
        .withColumns(metrics)
        .filter(~is_check)
    )
    return attempts.select(
        "batch_id", F.col("at").alias("finished_at"), "station_id", "status", *metrics
    )


def match_runs_and_checks(
    attempts: DataFrame,
    checks: DataFrame,
    folder: str,
    match_window: timedelta = timedelta(minutes=2),
) -> StreamJob:
    """Maintain per-attempt counts of checks recorded up to `match_window` after it finishes. Duplicates count once."""
    spark = attempts.sparkSession
    window_micros = match_window // timedelta(microseconds=1)
    log_table = Table(spark, f"{folder}/log", LOG_LINES_SCHEMA, utc_date("at"))
    results_table = Table(
        spark, f"{folder}/attempts", MATCHED_ATTEMPTS_SCHEMA, utc_date("finished_at")
    )

    def scan_nearby_partitions(events: DataFrame) -> DataFrame:
        bounds = events.select(
            F.explode(
                F.array(F.col("at") - 2 * match_window, F.col("at") + 2 * match_window)
            ).alias("at")
        )
        return log_table.scan(log_table.parts_for(bounds))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with written_for_now(batch_df.distinct()) as events:
            insert_missing_into(log_table, events, LOG_LINE_KEY, same_period=True)
            affected_df = semi_join(
                assign_time_buckets(scan_nearby_partitions(events), window_micros),
                with_join_hint(assign_time_buckets(events, window_micros)),
                TIME_BUCKET_KEY,
            )
            with written_for_now(
                count_matching_checks(affected_df, window_micros)
            ) as updates:
                delete_insert_into(
                    results_table,
                    updates,
                    ["batch_id", "finished_at"],
                    same_period=True,
                )

    return StreamJob(
        build_foreach_batch_writer(
            union_logs(attempts, checks),
            folder,
            process_batch,
            [log_table, results_table],
        ),
        results_table.read,
    )
