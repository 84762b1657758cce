"""Summaries of test run history, built from parsed result documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.functions.text import readable_label
from roadmart.operators.sequences import summarize_streaks
from roadmart.runtime import written, written_for_now
from roadmart.sources.result_documents import PASS_STATUS, has_failed, explode_results

DATA_TEST_PREFIX = "test."


def summarize_checks(documents: DataFrame) -> DataFrame:
    """Count executed, passed and failed checks per document. Counts are null for unreadable documents."""
    statuses = F.col("results.status")
    return documents.select(
        "report_id",
        statuses.isNotNull().alias("readable"),
        F.array_size(statuses).cast("long").alias("executed"),
        F.array_size(F.filter(statuses, lambda status: status == PASS_STATUS))
        .cast("long")
        .alias("passed"),
        F.array_size(F.filter(statuses, has_failed)).cast("long").alias("failed"),
    )


def passing_tests(documents: DataFrame) -> DataFrame:
    """Return each document's passing tests with a human-readable label and duration."""
    passed = explode_results(documents).filter(F.col("status") == PASS_STATUS)
    return passed.select(
        "report_id",
        "position",
        readable_label(F.col("unique_id")).alias("label"),
        "seconds",
    )


def summarize_test_flakiness(documents: DataFrame) -> DataFrame:
    """Count each data test's failures and status changes across all runs, and flag currently failing tests."""
    order_cols = ["reported_at", "report_id", "position"]
    results = explode_results(documents).filter(
        F.col("unique_id").startswith(DATA_TEST_PREFIX)
    )
    # Range partitioning scans its input twice, so materialize it to avoid parsing every document twice.
    with written_for_now(
        results.select(
            "unique_id", *order_cols, has_failed(F.col("status")).alias("failed")
        )
    ) as outcomes:
        streaks = written(
            summarize_streaks(outcomes, "unique_id", order_cols, "failed")
        )
    return streaks.withColumnsRenamed(
        {
            "length": "runs",
            "raised": "failures",
            "longest_streak": "longest_failure_streak",
            "last": "failing_now",
        }
    )
