"""The quality gate: summarize validated batches, run batch checks and decide which can be loaded."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.functions.exact import safe_rate
from roadmart.operators.uniqueness import (
    flag_possible_duplicates,
    find_duplicate_values,
)
from roadmart.operators.validation import REASON_COLUMN

SUCCESS = "success"
EMPTY = "empty"
GATE_FAILED = "gate_failed"

# Check names as they appear in the stored results, and the rejection rate a batch must stay below.
RATE_CHECK = "rejection_rate_below_1_percent"
ROWS_CHECK = "accepted_rows_positive"
IDS_CHECK = "observation_ids_are_unique"
BATCH_CHECKS = (RATE_CHECK, ROWS_CHECK, IDS_CHECK)
REJECTION_RATE_THRESHOLD = 0.01


def _build_check(
    name: str, value: Column, threshold: Column | float, passed: Column
) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        value.cast("double").alias("check_value"),
        F.lit(threshold).cast("double").alias("threshold"),
        passed.alias("passed"),
    )


def summarize_batch(
    validated_df: DataFrame,
    *keys: str,
    stored: bool = False,
    **extra_aggregates: Column,
) -> DataFrame:
    """Compute counts and any `extra_aggregates` for a validated batch, or for one batch per value of `keys`.

    `validated_df` has a rejection reason on rejected rows and an `observation_id` on the others. The
    distinct count shuffles on the ID, so a large batch is distributed across all tasks. A materialized
    (`stored`) batch is scanned twice instead, so that only possible duplicate IDs are shuffled.
    If the batch has no IDs yet, complete its summary with `with_distinct_id_count`.
    """
    observation_id = F.col("observation_id")
    is_possible_duplicate = F.lit(True)
    if stored:
        validated_df = flag_possible_duplicates(
            validated_df, observation_id, "_may_repeat"
        )
        is_possible_duplicate = F.col("_may_repeat")
    distinct_id_count = F.count(
        F.when(~is_possible_duplicate, observation_id)
    ) + F.count_distinct(F.when(is_possible_duplicate, observation_id))
    is_accepted = F.col(REASON_COLUMN).isNull()
    accepted_time = F.when(is_accepted, F.col("observed_at"))
    counts_df = validated_df.groupBy(*keys).agg(
        F.count("*").alias("window_rows"),
        F.count_if(is_accepted).alias("accepted_rows"),
        F.count(REASON_COLUMN).alias("rejected_rows"),
        *(
            [distinct_id_count.alias("distinct_observations")]
            if "observation_id" in validated_df.columns
            else []
        ),
        F.min(accepted_time).alias("min_observed_at"),
        F.max(accepted_time).alias("max_observed_at"),
        *[aggregate.alias(name) for name, aggregate in extra_aggregates.items()],
    )
    return counts_df.withColumn(
        "rejection_rate", safe_rate(F.col("rejected_rows"), F.col("window_rows"))
    )


def with_distinct_id_count(
    summary_df: DataFrame, accepted_df: DataFrame, row_count: int
) -> DataFrame:
    """Add `distinct_observations` to one batch's summary after its `row_count` accepted rows are written with IDs."""
    duplicates_df = find_duplicate_values(
        accepted_df, F.col("observation_id"), row_count
    )
    (duplicate_count,) = duplicates_df.agg(F.sum(F.col("rows") - 1)).first()
    return summary_df.withColumn(
        "distinct_observations", F.col("accepted_rows") - (duplicate_count or 0)
    )


def gate_status(accepted_count: Column, checks_passed: Column) -> Column:
    """Return the batch status, distinguishing a batch with no accepted rows from one that failed a check."""
    return (
        F.when(accepted_count == 0, EMPTY)
        .when(checks_passed, SUCCESS)
        .otherwise(GATE_FAILED)
    )


@cache
def _build_batch_checks() -> Column:
    rejection_rate = F.col("rejection_rate")
    accepted_count = F.col("accepted_rows")
    distinct_id_count = F.col("distinct_observations")
    return F.array(
        _build_check(
            RATE_CHECK,
            rejection_rate,
            REJECTION_RATE_THRESHOLD,
            rejection_rate < REJECTION_RATE_THRESHOLD,
        ),
        _build_check(ROWS_CHECK, accepted_count, 1, accepted_count >= 1),
        _build_check(
            IDS_CHECK,
            distinct_id_count,
            accepted_count,
            distinct_id_count == accepted_count,
        ),
    )


def apply_quality_gate(summary_df: DataFrame) -> DataFrame:
    """Add the three `checks` and the resulting `status` to each batch summary."""
    status = gate_status(
        F.col("accepted_rows"), checks_passed=F.array_min("checks.passed")
    )
    return summary_df.withColumn("checks", _build_batch_checks()).withColumn(
        "status", status
    )


def explode_batch_checks(gate_results_df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per batch and check, with the check result and the overall gate result."""
    return gate_results_df.select(
        *keys, F.inline("checks"), (F.col("status") == SUCCESS).alias("gate_passed")
    )
