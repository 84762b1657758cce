"""Tests that results are unaffected by key skew, disabled broadcast joins and task retries."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.jobs.catalog import discover_jobs
from roadmart.operators.joins import with_join_hint, fits_broadcast, join_lookup
from roadmart.operators.sieve import BloomFilter
from roadmart.plans.load import LoadOptions, load
from roadmart.plans.store import merge_staged
from roadmart.runtime import get_shared_folder, written, written_for_now
from roadmart.sources.datasets import read_dataset, read_feed
from roadmart.sources.filesystem import Folder
from tests.compare import (
    assert_rows,
    collect_records,
    get_cross_check_records,
    run_cross_check,
)
from tests.settings import NO_BROADCASTS, settings


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted all its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("hot_keys", [1, 7])
def test_lookup_join_matches_plain_join(spark, how, hot_keys):
    df = spark.range(600).selectExpr(
        "if(id % 3 = 0, 5, nullif(id % 40, 1)) AS key", "id % 2 = 0 AS flag", "id"
    )
    lookup_df = written(
        spark.range(30).selectExpr(
            "nullif(id, 2) AS key", "true AS flag", "-id AS value"
        )
    )
    with settings(spark, NO_BROADCASTS):
        joined_df = join_lookup(df, lookup_df, ["key", "flag"], how, hot_keys)
        assert Counter(joined_df.collect()) == Counter(
            df.join(lookup_df, ["key", "flag"], how).collect()
        )


def test_many_keys_are_not_broadcast_despite_small_compressed_size(spark, capsys):
    keys_df = written(spark.range(2_000_000).selectExpr("repeat('a', 32) AS key"))
    assert sum(Folder(spark, file).size() for file in keys_df.inputFiles()) < 1 << 20
    assert not fits_broadcast(keys_df) and fits_broadcast(written(keys_df.limit(1000)))
    keys_df.join(with_join_hint(keys_df), "key", "left_semi").explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "value",
    ["repeat('a', 2000)", "map(1, array(named_struct('label', repeat('a', 2000))))"],
)
def test_long_labels_are_not_broadcast_despite_low_row_count(spark, value):
    labels_df = written(spark.range(300_000).selectExpr(f"{value} AS label"))
    assert sum(Folder(spark, file).size() for file in labels_df.inputFiles()) < 1 << 20
    assert not fits_broadcast(labels_df) and fits_broadcast(
        written(labels_df.limit(1000))
    )


@pytest.mark.parametrize("words, most_passing", [(1, 5000), (1 << 12, 520)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_passing
):
    candidates, non_members = BloomFilter.of(
        spark.range(0, 5000, 10), ["id"], words
    ).split(spark.range(5000), ["id"])
    candidates, non_members = (
        [row.id for row in df.collect()] for df in (candidates, non_members)
    )
    assert sorted(candidates + non_members) == list(range(5000))
    assert (
        set(range(0, 5000, 10)) <= set(candidates) and len(candidates) <= most_passing
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(0, 24_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    lookup_df = written(spark.range(1000).toDF("key"))
    with settings(
        spark,
        NO_BROADCASTS | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        partition_sizes = Counter(
            join_lookup(skewed_df, lookup_df, ["key"], hot_keys=10)
            .select(F.spark_partition_id())
            .collect()
        )
    assert (
        partition_sizes.total() == 24_000 and max(partition_sizes.values()) < 24_000 / 8
    )


@pytest.mark.parametrize(
    "name",
    [
        "load_per_station",
        "build_fact_incremental",
        "stale_dimension_orphans",
        "manifest_audit",
        "resent_deliveries",
        "backfill_plan",
        "volume_anomalies",
        "sampled_hourly_estimates",
        "volume_forecast",
        "traffic_factors",
    ],
)
def test_job_returns_same_rows_without_broadcasts(spark, odd_dir, name):
    expected = [
        row.values() for row in collect_records(discover_jobs()[name](spark, odd_dir))
    ]
    with settings(spark, NO_BROADCASTS):
        assert expected
        assert_rows(discover_jobs()[name](spark, odd_dir), expected)


def test_load_writes_each_row_once_despite_task_retries(spark, odd_dir, warehouse):
    report = load(
        warehouse,
        fail_first_task_attempt(read_feed(spark, odd_dir)),
        LoadOptions(batch_id="shaky"),
    )
    accepted_ids = [
        (row["observation_id"],)
        for row in get_cross_check_records(odd_dir, "accepted_observations")
    ]
    assert_rows(warehouse.raw.read().select("observation_id"), accepted_ids)
    assert (
        warehouse.quarantine.read("shaky").count()
        == report.source_rows - len(accepted_ids)
        > 0
    )


def test_merge_writes_each_row_once_despite_task_retries(spark, odd_dir, warehouse):
    warehouse.raw.overwrite(read_dataset(spark, odd_dir, "raw_observations"))
    merge_staged(
        warehouse,
        fail_first_task_attempt(read_dataset(spark, odd_dir, "staged_observations")),
    )
    assert_rows(
        warehouse.raw.read(), run_cross_check(odd_dir, "upsert_observations")[1]
    )


def test_temporary_intermediates_use_shared_folder_and_are_cleaned_up(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    with written_for_now(spark.range(3)) as df:
        files = df.inputFiles()
        assert all(
            get_shared_folder(spark) in file and Folder(spark, file).exists()
            for file in files
        )
    assert not any(Folder(spark, file).exists() for file in files)
