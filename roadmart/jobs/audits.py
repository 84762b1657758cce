"""Jobs that audit loads, model builds and data test runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadmart.analysis import audits, evidence, feed_health, lateness
from roadmart.jobs.workspace import read_raw, read_staged, stored
from roadmart.models.star import (
    WEATHER_LABELS,
    dim_date,
    dim_weather,
    fact_observations,
    stg_observations,
)
from roadmart.operators.joins import with_join_hint
from roadmart.operators.merge import delete_insert, semi_join
from roadmart.operators.sieve import BloomFilter
from roadmart.plans.build import get_fact_delta
from roadmart.plans.store import OBSERVATION_KEY, collapse_batches
from roadmart.runtime import cached, written, written_for_now
from roadmart.sources.datasets import read_dataset, read_feed
from roadmart.sources.result_documents import parse_documents


def _read_test_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_documents(read_dataset(spark, data_dir, "test_reports"))


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find differences between an incremental fact build and a full rebuild after merging the staged batches.

    Rows unaffected by the batches are identical in both builds, so they are excluded from the shuffle.
    """
    raw_df = read_raw(spark, data_dir)
    with written_for_now(collapse_batches(read_staged(spark, data_dir))) as batch_df:
        candidates_df = BloomFilter.of(batch_df, OBSERVATION_KEY).passing(
            raw_df, OBSERVATION_KEY
        )
        replaced_df = fact_observations(
            semi_join(
                candidates_df, with_join_hint(batch_df, small=False), OBSERVATION_KEY
            )
        )
        incremental_df = delete_insert(
            replaced_df,
            get_fact_delta(batch_df, fact_observations(raw_df)),
            OBSERVATION_KEY,
        )
        return written(
            audits.reconcile_facts(fact_observations(batch_df), incremental_df)
        )


def stale_dimension_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows whose date or weather key is missing from the dimensions built from the raw layer."""
    incoming_df = fact_observations(collapse_batches(read_staged(spark, data_dir)))
    dim_values_df = (
        stg_observations(read_raw(spark, data_dir))
        .select("observation_date", *WEATHER_LABELS)
        .distinct()
    )
    with (
        written_for_now(
            incoming_df.select("observation_id", "observation_date", "weather_key")
        ) as fact_keys_df,
        written_for_now(dim_values_df) as dim_source_df,
    ):
        return written(
            audits.find_orphan_keys(
                fact_keys_df, dim_date(dim_source_df), dim_weather(dim_source_df)
            )
        )


def batch_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each batch's lineage across the raw table, run log and check log."""
    log_dfs = read_dataset(spark, data_dir, "run_records"), read_dataset(
        spark, data_dir, "check_records"
    )
    return audits.audit_batch_lineage(read_raw(spark, data_dir), *log_dfs)


def mark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose watermark is unset, behind their stored readings, or so far ahead that loads skip rows."""
    return feed_health.audit_watermarks(
        read_dataset(spark, data_dir, "load_marks"), read_raw(spark, data_dir)
    )


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files that were redelivered under a new ID and would be double-counted."""
    return feed_health.resent_deliveries(read_dataset(spark, data_dir, "feed_rows"))


def open_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rejected readings that no other delivery has corrected."""
    return feed_health.find_unresolved_rejections(read_feed(spark, data_dir))


def test_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each test run's result counts and passing tests, and return the counts."""
    with cached(_read_test_reports(spark, data_dir)) as reports_df:
        stored(evidence.passing_tests(reports_df), "passing_tests")
        return stored(evidence.summarize_checks(reports_df), "test_counts")


def passing_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's passing tests with their readable labels and durations."""
    return evidence.passing_tests(_read_test_reports(spark, data_dir))


def flaky_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each data test has failed and changed status, and whether it is currently failing."""
    return evidence.summarize_test_flakiness(_read_test_reports(spark, data_dir))


def lookback_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving rows that each candidate lookback window would miss."""
    return lateness.evaluate_lookbacks(read_feed(spark, data_dir))


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan backfill windows to recover the rows missed by the default lookback window."""
    return lateness.backfill_plan(read_feed(spark, data_dir))


def replay_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each station's daily loads over the full backlog, reporting the window, status and watermark."""
    return lateness.replay_daily_loads(read_feed(spark, data_dir))
