"""Tests for approximate nearest neighbour search, checked against brute-force cosine similarity."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadmart.llm import jobs
from roadmart.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from roadmart.llm.neighbours import NeighbourIndex
from tests.compare import assert_rows, group_rows, collect_records
from tests.llm.corpus import write_table


def write_vectors(data_dir, rows: list[tuple]) -> str:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return write_table(data_dir, "embeddings", table)


def compute_recall(result_df, data_dir: str) -> float:
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    unit_vectors = np.array(table["embedding"].to_pylist())
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    rows_by_query = group_rows(collect_records(result_df), "query_id")
    hits = []
    assert sorted(rows_by_query) == list(range(0, len(unit_vectors), 50))
    for query_id, rows in rows_by_query.items():
        rows.sort(key=lambda row: (-row["score"], row["vec_id"]))
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -2
        assert [row["rank"] for row in rows] == [1, 2, 3, 4, 5]
        assert [row["score"] for row in rows] == pytest.approx(
            [similarities[row["vec_id"]] for row in rows], abs=1e-14
        )
        hits += [row["score"] >= np.sort(similarities)[-5] - 1e-14 for row in rows]
    return np.mean(hits)


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    assert np.allclose(hadamard_transform(np.eye(16)), matrix)


def test_probes_are_ordered_by_cost():
    lsh = CrossPolytopeLSH(width=8, bits=10, tables=1, seed=1)
    vector = np.random.default_rng(0).normal(size=(1, 8))
    costs = [
        sum(axis_costs)
        for axis_costs in product(
            *[polytope[0] for polytope in lsh._axis_costs(vector, 0)]
        )
    ]
    assert len(costs) == 2**10
    assert [costs[bucket] for bucket in lsh.buckets(vector, 40)[0, 0]] == pytest.approx(
        sorted(costs)[:40]
    )


def test_nearest_neighbours_meets_recall_target(spark, sample_dir):
    assert compute_recall(jobs.nearest_neighbours(spark, sample_dir), sample_dir) >= 0.9


def test_clustered_vectors_need_few_probes_despite_bucket_skew(spark, tmp_path):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(200, 24))[rng.integers(200, size=6000)] + rng.normal(
        scale=0.3, size=(6000, 24)
    )
    points[::3] = points[0]
    data_dir = write_vectors(tmp_path, list(enumerate(points.tolist())))
    vectors_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    index = NeighbourIndex.fit(vectors_df, bucket_rows=4)
    result_df = index.search(vectors_df.filter("vec_id % 50 = 0"), tile_rows=30)
    assert index.hashes.bits == 11 and index.probes < 10
    assert compute_recall(result_df, data_dir) >= 0.9
    assert_rows(
        result_df.filter("query_id = 150").select("rank", "vec_id"),
        enumerate([0, 3, 6, 9, 12], 1),
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 0.0],
        [nan, 1.0, 0.0],
        [1.0, inf, 0.0],
        [-inf, 1.0, 0.0],
    ]
    rows = [
        (0, [1e-30, 0.0, 0.0]),
        (1, [-3e38, 0.0, 0.0]),
        (3, [0.0, 2.0]),
        (2, [0.0, 0.0, 1.0]),
        (2, [0.0, 0.0, 1.0]),
    ]
    rows += [(None, [1.0, 0.0, 0.0]), *zip(range(50, 400, 50), invalid_vectors)]
    result_df = jobs.nearest_neighbours(spark, write_vectors(tmp_path, rows))
    assert_rows(result_df, [(0, 1, 2, 0.0), (0, 2, 3, 0.0), (0, 3, 1, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, [1.0, 2.0])] * 2])
def test_returns_no_rows_without_candidates(spark, tmp_path, rows):
    assert_rows(jobs.nearest_neighbours(spark, write_vectors(tmp_path, rows)), [])
