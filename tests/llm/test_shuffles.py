"""Tests that the hot-key helpers match standard Spark operations while avoiding partition skew."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadmart.llm.batches import (
    dictionary_encode_words,
    chunk_at_whitespace,
    rebatch_by_key,
)
from roadmart.llm.shuffles import assign_tiles, salted_join, with_group_aggregates
from tests.settings import MANY_PARTITIONS, NO_BROADCASTS, settings


@pytest.fixture
def skewed(spark):
    return spark.range(0, 9000, 1, 4).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 500) AS key"
    )


def test_group_aggregates_match_window_without_partition_skew(spark, skewed):
    with settings(spark, MANY_PARTITIONS):
        aggregated_df = with_group_aggregates(
            skewed, ["key"], ["id"], total=(F.sum, "id"), least=(F.min, "id")
        )
        rows = aggregated_df.select(
            "id", "total", "least", F.spark_partition_id()
        ).collect()
    window = Window.partitionBy("key")
    expected = skewed.select(
        "id", F.sum("id").over(window), F.min("id").over(window)
    ).collect()
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert max(Counter(row[3] for row in rows).values()) < 9000 / 8


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, 800, 2).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed, lookup_df, ["key"], ["id"], how)
    assert Counter(joined_df.collect()) == Counter(
        skewed.join(lookup_df, "key", how).collect()
    )


@pytest.mark.parametrize("session", [{}, NO_BROADCASTS])
def test_tiles_are_bounded_and_cover_each_probe_entry_pair_once(spark, session):
    df = spark.range(600).selectExpr(
        "id", "if(id < 400, 0, id % 40) AS bucket", "id % 7 < 3 AS is_probe"
    )
    tiles = defaultdict(lambda: ([], []))
    with settings(spark, session):
        for row in assign_tiles(df, ["id"], 20).collect():
            tiles[row.tile][row.is_probe].append(row.id)
    pairs_df = df.filter("NOT is_probe").join(
        df.filter("is_probe").toDF("probe", "bucket", "_"), "bucket"
    )
    assert sorted(
        pair for sides in tiles.values() for pair in product(*sides)
    ) == sorted(pairs_df.select("id", "probe").collect())
    assert max(len(side) for sides in tiles.values() for side in sides) < 40


def test_rebatch_by_key_does_not_split_groups():
    batches = [
        pa.record_batch({"key": keys})
        for keys in ([1, 1, 2], [2, 2], [2, 3], [4], [4, 5, 5])
    ]
    keys_per_table = [
        table["key"].to_pylist() for table in rebatch_by_key(batches, "key")
    ]
    assert sum(keys_per_table, []) == [1, 1, 2, 2, 2, 2, 3, 4, 4, 5, 5]
    assert (
        sum(len(set(keys)) for keys in keys_per_table) == 5 and len(keys_per_table) > 2
    )


def test_words_are_split_on_ascii_whitespace_only():
    texts = ["skipped", "", " a\tb\x0b\x0ca \r\n", " ", "x\u00a0y\x1cz"]
    words, codes, offsets = dictionary_encode_words(pa.array(texts)[1:])
    words_per_text = [
        words.take(codes[start:end]).to_pylist()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert words_per_text == [[], ["a", "b", "a"], [], ["x\u00a0y\x1cz"]]
    assert list(chunk_at_whitespace(b"one two\nthree four", 5)) == [
        b"one two",
        b"\nthree",
        b" four",
    ]
