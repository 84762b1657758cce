"""Pack document chunks into training windows by best-fit decreasing (Ding et al., 2024).

Chunks are hash-partitioned into shards of bounded size. Each shard therefore has the same length distribution as
the corpus, and packing it independently wastes at most about one more window than packing all chunks at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.llm.tokens import TOKEN_ID_DTYPE
from roadmart.runtime import written

PIECES_PER_SHARD = 50_000


class OpenWindows:
    """Partially filled windows, indexed by remaining capacity using a segment tree of counts."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._windows: dict[int, list[int]] = defaultdict(list)

    def _count(self, free_space: int, delta: int) -> None:
        node = self._leaves + free_space
        while node:
            self._counts[node] += delta
            node //= 2

    def add(self, window_id: int, free_space: int) -> None:
        """Add a window with `free_space` tokens of remaining capacity."""
        self._windows[free_space].append(window_id)
        self._count(free_space, 1)

    def take_tightest(self, required_space: int) -> tuple[int, int] | None:
        """Remove the best-fitting window and return its id and free space, or return None if no window fits."""
        node = self._leaves + required_space
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        free_space = node - self._leaves
        self._count(free_space, -1)
        return self._windows[free_space].pop(), free_space


def best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield the window id and offset for each length in order, opening a new window only if no existing one fits."""
    open_windows, n_windows = OpenWindows(capacity), 0
    for length in lengths:
        window_id, free_space = open_windows.take_tightest(length) or (
            n_windows,
            capacity,
        )
        n_windows = max(n_windows, window_id + 1)
        if free_space > length:
            open_windows.add(window_id, free_space - length)
        yield window_id, capacity - free_space


def pack_pieces(
    chunks: DataFrame, window_size: int, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in that sequence. Sequences are filled contiguously from 0.

    Raises `ValueError` unless every chunk has a `length` from 1 to `window_size`, as `tokenize_into_chunks` produces.
    Existing `sequence_id` and `offset` columns are replaced and all others are preserved. Duplicate rows are
    packed separately.
    """
    row_id = F.monotonically_increasing_id().alias("number")
    length = F.col("length")
    indexed_chunks = written(
        chunks.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"), length, row_id
        )
    )
    total_count, valid_count = indexed_chunks.agg(
        F.count("*"), F.count_if(length.between(1, window_size))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 1 to {window_size}"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("number", "ascending")])
        window_ids, offsets = np.array(
            list(best_fit(shard["length"].to_pylist(), window_size))
        ).T
        base_sequence_id = shard["shard"][0].as_py() << 32
        return pa.table(
            {
                "number": shard["number"],
                "sequence_id": base_sequence_id + window_ids,
                "offset": offsets,
            }
        )

    shard = F.pmod(F.xxhash64("number"), F.lit(total_count // shard_pieces + 1)).alias(
        "shard"
    )
    shards = indexed_chunks.select("number", length, shard).groupBy("shard")
    assignments = shards.applyInArrow(
        pack_shard, "number long, sequence_id long, offset long"
    )
    return indexed_chunks.join(assignments.hint("merge"), "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed_chunks: DataFrame, window_size: int, pad_id: int
) -> DataFrame:
    """Concatenate packed chunks into training sequences: `sequence_id`, `n_tokens`, chunk `offsets` and token `ids`.

    Each sequence is padded to `window_size`, unless its length is a power of two.
    """
    n_tokens = F.col("n_tokens")
    chunks = F.col("pieces")
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(window_size).cast("int")
    )
    token_ids = F.aggregate(chunks.ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids))
    padded_ids = F.rpad(
        token_ids,
        padded_length * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            n_tokens,
            chunks.offset.alias("offsets"),
            padded_ids.alias("ids"),
        )
    )
