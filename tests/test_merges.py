"""Tests for the DataFrame-level merge functions."""

from __future__ import annotations

import pytest

from roadmart.operators import merge
from tests.compare import assert_rows

SCHEMA = "key string, value int, place int, stamp int"
MERGE_KEY = ["key"]


@pytest.fixture
def target(spark):
    return spark.createDataFrame(
        [("a", 1, None, 5), ("b", 2, 20, 5), ("c", 3, 30, 5)], SCHEMA
    )


@pytest.fixture
def batch(spark):
    return spark.createDataFrame(
        [("a", 7, 70, 4), ("b", None, 80, 5), ("d", 9, 90, 6)], SCHEMA
    )


def test_delete_insert_fully_replaces_matched_rows(target, batch):
    assert_rows(
        merge.delete_insert(target, batch, MERGE_KEY),
        [("c", 3, 30, 5), *batch.collect()],
    )


def test_merge_versions_keeps_latest_and_prefers_batch_on_tie(target, batch):
    merged_df = merge.merge_versions(target, batch, MERGE_KEY, "stamp").select(
        "key", "place", "replaced_rows"
    )
    assert_rows(merged_df, [("a", None, 1), ("b", 80, 1), ("c", 30, 0), ("d", 90, 0)])
