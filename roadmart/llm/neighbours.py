"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Every vector is indexed in each hash table. Queries are shuffled to the buckets they probe and scored against the
entries by exact cosine similarity. Only the top candidates from each bucket are passed downstream. The number of
probes is tuned to the data by measuring recall on sampled rows against a brute-force search.

Vectors are `(vec_id, embedding)` rows; other columns are ignored. A row is excluded if its id is null, or its
vector is null, zero, or has a null or non-finite component. Shorter vectors are padded with zeros. Matches that
share an id are deduplicated, keeping the highest score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmart.llm.batches import find_run_boundaries, rebatch_by_key
from roadmart.llm.cross_polytope import CrossPolytopeLSH
from roadmart.llm.shuffles import assign_tiles
from roadmart.runtime import written

PAIR_SCHEMA = "query_id long, vec_id long, score double"
TILE_ROWS = 2048
BUCKETS_PER_BATCH = 1 << 14
ROUNDING_TOLERANCE = 1e-12


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a non-zero embedding whose components are all finite and non-null."""
    embedding = F.col("embedding")
    max_abs = F.greatest(F.abs(F.array_max(embedding)), F.abs(F.array_min(embedding)))
    # Spark ranks NaN above infinity, and sorts nulls first.
    is_valid = (
        (max_abs > 0)
        & (max_abs < float("inf"))
        & F.get(F.sort_array(embedding), 0).isNotNull()
    )
    return vectors.filter(F.col("vec_id").isNotNull() & is_valid).select(
        F.col("vec_id").cast("long"), embedding
    )


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """L2-normalize the embeddings and return them as rows of a float64 matrix with `width` columns."""
    lengths = np.asarray(pc.list_value_length(embeddings))
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(
        pc.list_flatten(embeddings)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :width]


def _top_k_in_block(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    unit_vectors: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Find each query's top `k` neighbours in a block. Pairs are rescored individually so scores are block-independent."""
    approx_scores = queries @ unit_vectors.T
    approx_scores[query_ids[:, None] == vec_ids] = -np.inf
    n_candidates = min(k + len(vec_ids) - len(np.unique(vec_ids)), len(vec_ids))
    thresholds = (
        np.maximum(
            np.partition(approx_scores, -n_candidates, axis=1)[:, -n_candidates], -2
        )
        - ROUNDING_TOLERANCE
    )
    neighbour_ids, scores = [], []
    for query, cosines, threshold in zip(queries, approx_scores, thresholds):
        candidates = np.flatnonzero(cosines >= threshold)
        exact_scores = np.clip((unit_vectors[candidates] * query).sum(axis=1), -1, 1)
        top_indices = np.lexsort((vec_ids[candidates], -exact_scores))[:n_candidates]
        neighbour_ids.append(vec_ids[candidates[top_indices]])
        scores.append(exact_scores[top_indices])
    repeated_query_ids = np.repeat(query_ids, [len(ids) for ids in neighbour_ids])
    return pa.record_batch(
        {
            "query_id": repeated_query_ids,
            "vec_id": np.concatenate(neighbour_ids),
            "score": np.concatenate(scores),
        }
    )


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    """Keep the top `k` matches per query. Spark applies a partial limit within each task before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _brute_force_search(
    vectors: DataFrame, queries: pa.Table, width: int, k: int
) -> DataFrame:
    """Find exact neighbours for a small set of queries, which each task scores against its rows batch by batch."""
    query_arrays = queries["vec_id"].to_numpy(), _to_unit_vectors(
        queries["embedding"], width
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _top_k_in_block(
                *query_arrays,
                batch["vec_id"].to_numpy(),
                _to_unit_vectors(batch["embedding"], width),
                k,
            )

    return _top_k_per_query(vectors.mapInArrow(score_batches, PAIR_SCHEMA), k)


def _rerank_tiles(
    batches: Iterable[pa.RecordBatch], width: int, k: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        ids, is_probe, unit_vectors = (
            batch["vec_id"].to_numpy(),
            batch["is_probe"].to_numpy(),
            _to_unit_vectors(batch["embedding"], width),
        )
        tile_bounds = find_run_boundaries(batch["tile"].to_numpy())
        for start, end in zip(tile_bounds, tile_bounds[1:]):
            probes, entries = (
                start + np.flatnonzero(mask)
                for mask in (is_probe[start:end], ~is_probe[start:end])
            )
            if len(probes) and len(entries):
                yield _top_k_in_block(
                    ids[probes],
                    unit_vectors[probes],
                    ids[entries],
                    unit_vectors[entries],
                    k,
                )


def _sample_neighbour_pairs(
    vectors: DataFrame, width: int, k: int, sample_rows: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `sample_rows * k` (sampled vector, exact neighbour) pairs as two row-aligned matrices."""
    sample = (
        vectors.orderBy(F.xxhash64("vec_id", F.lit(seed)), "embedding")
        .limit(sample_rows)
        .toArrow()
    )
    pairs = (
        vectors.join(
            F.broadcast(_brute_force_search(vectors, sample, width, k)), "vec_id"
        )
        .groupBy("query_id", "vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .toArrow()
    )
    query_embeddings = sample["embedding"].take(
        pc.index_in(pairs["query_id"], sample["vec_id"])
    )
    return _to_unit_vectors(query_embeddings, width), _to_unit_vectors(
        pairs["embedding"], width
    )


@dataclass(frozen=True)
class NeighbourIndex:
    """An LSH index over `vectors`, with the number of `probes` per table that achieved `sampled_recall`."""

    vectors: DataFrame
    hashes: CrossPolytopeLSH
    probes: int
    k: int
    sampled_recall: float

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        k: int = 5,
        recall: float = 0.97,
        tables: int = 8,
        bucket_rows: int = 256,
        sample_rows: int = 200,
        seed: int = 0,
    ) -> NeighbourIndex:
        """Size the buckets to about `bucket_rows` rows, and increase the probe count until it reaches `recall`.

        Only `sample_rows` vectors and their `k` nearest neighbours are collected to the driver to estimate recall.
        """
        vectors = filter_valid_vectors(vectors)
        n_vectors, max_dim = vectors.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        width = 1 << ((max_dim or 1) - 1).bit_length()
        lsh = CrossPolytopeLSH(
            width,
            max(width.bit_length(), (n_vectors // bucket_rows).bit_length()),
            tables,
            seed,
        )
        if n_vectors < 2:
            return cls(vectors, lsh, 1 << lsh.bits, k, 1.0)

        queries, true_neighbours = _sample_neighbour_pairs(
            vectors, width, k, sample_rows, seed
        )
        neighbour_buckets = lsh.buckets(true_neighbours)
        n_probes = 1
        while (
            n_missed := (lsh.buckets(queries, n_probes) != neighbour_buckets)
            .all(axis=(1, 2))
            .sum()
        ) > (1 - recall) * len(neighbour_buckets):
            n_probes += 1 + n_probes // 4
        return cls(
            vectors,
            lsh,
            n_probes,
            k,
            float(1 - n_missed / max(len(neighbour_buckets), 1)),
        )

    def _with_buckets(self, vectors: DataFrame, is_probe: bool) -> DataFrame:
        lsh = self.hashes
        n_probes = self.probes if is_probe else 1
        batch_size = max(BUCKETS_PER_BATCH // n_probes, 1)

        @F.arrow_udf("array<long>")
        def compute_buckets(embeddings: pa.Array) -> pa.Array:
            batches = (
                embeddings[start : start + batch_size]
                for start in range(0, len(embeddings), batch_size)
            )
            bucket_ids = np.concatenate(
                [
                    lsh.buckets(_to_unit_vectors(batch, lsh.width), n_probes)
                    for batch in batches
                ]
            )
            return pa.ListArray.from_arrays(
                np.arange(len(bucket_ids) + 1) * bucket_ids[0].size, bucket_ids.ravel()
            )

        return vectors.withColumns(
            {"is_probe": F.lit(is_probe), "buckets": compute_buckets("embedding")}
        )

    def search(self, queries: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
        """Return each query's approximate top `k` as `query_id`, one-based `rank`, `vec_id` and exact cosine `score`.

        A query never matches its own id, and ties go to the smaller id. `tile_rows` does not affect the results.
        """
        entries_and_probes = self._with_buckets(self.vectors, False).union(
            self._with_buckets(filter_valid_vectors(queries), True)
        )
        bucketed_rows = (
            written(entries_and_probes)
            .withColumn("bucket", F.explode("buckets"))
            .drop("buckets")
        )
        rerank = partial(_rerank_tiles, width=self.hashes.width, k=self.k)
        return _top_k_per_query(
            assign_tiles(bucketed_rows, ["vec_id"], tile_rows).mapInArrow(
                rerank, PAIR_SCHEMA
            ),
            self.k,
        )
