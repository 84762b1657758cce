"""Group near-duplicate documents using SimHash fingerprints and multi-index hashing (Norouzi et al., 2012).

Fingerprints within Hamming distance d differ by at most d // m bits in at least one of their m segments. Each
segment therefore has a hash table, each distinct fingerprint probes a small Hamming ball around its segments, and
candidates are verified on all 64 bits. Long segments keep the buckets sparse even with billions of
fingerprints. Each task emits only a spanning forest of its edges, never all pairs in a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadmart.llm.batches import (
    chunk_at_whitespace,
    find_run_boundaries,
    rebatch_by_key,
)
from roadmart.llm.components import (
    EDGE_SCHEMA,
    EDGES_PER_TASK,
    find_connected_components,
    contract_edges,
)
from roadmart.llm.documents import ROW_KEY, row_key, text_bytes, row_struct
from roadmart.llm.shuffles import assign_tiles, salted_join, with_group_aggregates
from roadmart.operators.sieve import BloomFilter
from roadmart.runtime import written

SEED = 42
SPLIT_CHUNK_SIZE = 1 << 20


def _shingle_hashes(text: bytes, width: int) -> Iterator[np.ndarray]:
    words, has_full_shingle = [], False
    for chunk in chunk_at_whitespace(text, SPLIT_CHUNK_SIZE):
        words += chunk.lower().split()
        if (count := len(words) - width + 1) > 0:
            shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
            yield np.fromiter(
                map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", count
            )
            words, has_full_shingle = words[count:], True
    if words and not has_full_shingle:
        yield np.array([xxh64_intdigest(b" ".join(words), SEED)], "<u8")


def _compute_simhash(text: bytes, width: int) -> int:
    votes = np.zeros(64, np.int64)
    for hashes in _shingle_hashes(text, width):
        votes += 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(
            axis=0, dtype=np.int32
        ) - len(hashes)
    return int(np.packbits(votes > 0).view("<i8")[0])


def simhash_fingerprint(data: Column, shingle_words: int) -> Column:
    """Return the SimHash of UTF-8 text as a long. A bit is set if it is set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace and only A to Z are lowercased. Text shorter than `shingle_words`
    words forms a single shingle, and text with no words has fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(data)


def _find_verified_pairs(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for rows in rebatch_by_key(batches, "tile"):
        fingerprints = rows["fingerprint"].to_numpy()
        is_probe = rows["is_probe"].to_numpy()
        bounds = find_run_boundaries(rows["tile"].to_numpy())
        has_distinct = np.minimum.reduceat(
            fingerprints, bounds[:-1]
        ) != np.maximum.reduceat(fingerprints, bounds[:-1])
        for start, end in zip(bounds[:-1][has_distinct], bounds[1:][has_distinct]):
            probes = fingerprints[start:end][is_probe[start:end]]
            entries = fingerprints[start:end][~is_probe[start:end]]
            probe_idx, entry_idx = np.nonzero(
                np.bitwise_count((probes[:, None] ^ entries).view(np.uint64))
                <= max_distance
            )
            yield probes[probe_idx], entries[entry_idx]


def _link_tiles(
    batches: Iterable[pa.RecordBatch], max_distance: int, at_once: int
) -> Iterator[pa.RecordBatch]:
    return contract_edges(_find_verified_pairs(batches, max_distance), at_once)


@dataclass(frozen=True)
class HammingSearch:
    """Links fingerprints within Hamming distance `max_distance`. The other settings do not affect the result."""

    max_distance: int = 3
    segments: int = 2
    tile_rows: int = 512
    links_per_task: int = EDGES_PER_TASK

    def _balls(self, radii: Iterable[int]) -> Column:
        """Generate one row per segment and bit-flip mask, for each Hamming distance in `radii`."""

        def to_bitmask(bits: Iterable[int]) -> int:
            return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)

        bounds = [64 * segment // self.segments for segment in range(self.segments + 1)]
        mask_pairs = [
            (to_bitmask(range(low, high)), to_bitmask(flipped_bits))
            for radius in radii
            for low, high in zip(bounds, bounds[1:])
            for flipped_bits in combinations(range(low, high), radius)
        ]
        segment_masks, flip_masks = np.array(mask_pairs, np.int64).reshape(-1, 2).T
        return F.inline(F.arrays_zip(F.lit(segment_masks), F.lit(flip_masks))).alias(
            "segment", "flip"
        )

    def roots(self, fingerprints: DataFrame) -> DataFrame:
        """Add `root`, the connected component's minimum fingerprint, to a materialized table of distinct fingerprints."""
        fingerprint = F.col("fingerprint")
        flip_mask = F.col("flip")
        bucket = F.xxhash64(
            "segment", fingerprint.bitwiseXOR(flip_mask).bitwiseAND(F.col("segment"))
        ).alias("bucket")
        entries = fingerprints.select(fingerprint, self._balls([0])).select(
            fingerprint, bucket
        )

        # When two segments differ, only the larger probes for the smaller, which halves the number of probes.
        neighbours = fingerprints.select(
            fingerprint, self._balls(range(1, self.max_distance // self.segments + 1))
        )
        smaller_neighbours = neighbours.filter(
            fingerprint.bitwiseXOR(flip_mask) < fingerprint
        ).select(fingerprint, bucket)
        neighbour_probes = (
            BloomFilter.of(entries, ["bucket"])
            .stored()
            .passing(smaller_neighbours, ["bucket"])
        )
        exact_bucket_rows = entries.withColumn(
            "is_probe", F.explode(F.lit([False, True]))
        )
        rows = exact_bucket_rows.unionByName(
            neighbour_probes.withColumn("is_probe", F.lit(True))
        )

        find_edges = partial(
            _link_tiles, max_distance=self.max_distance, at_once=self.links_per_task
        )
        edges = assign_tiles(rows, ["fingerprint"], self.tile_rows).mapInArrow(
            find_edges, EDGE_SCHEMA
        )
        roots = find_connected_components(edges, self.links_per_task).withColumnRenamed(
            "node", "fingerprint"
        )
        return fingerprints.join(roots.hint("merge"), "fingerprint", "left").withColumn(
            "root", F.coalesce("root", fingerprint)
        )


def _assign_components(
    docs: DataFrame, shingle_words: int, search: HammingSearch
) -> DataFrame:
    """Return each row's key and fingerprint with its component's representative (`leader`) and `group_size`."""
    rows = written(
        docs.select(
            "doc_id",
            *row_key(),
            simhash_fingerprint(text_bytes(), shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", *ROW_KEY)
    fingerprints = written(
        rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )
    groups = with_group_aggregates(
        search.roots(fingerprints),
        ["root"],
        ["fingerprint"],
        leader=(F.min, "first"),
        group_size=(F.sum, "copies"),
    )
    return salted_join(
        rows,
        groups.select("fingerprint", "leader", "group_size"),
        ["fingerprint"],
        ROW_KEY,
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, search: HammingSearch = HammingSearch()
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` (the component's smallest ID) and `group_size` per input row.

    Null and blank texts have fingerprint zero and are matched like any other. Rows are matched on text
    only, even if they share an ID. `component_id` is null only if every ID in the component is null. Other
    columns are ignored.
    """
    groups = _assign_components(docs, shingle_words, search)
    return groups.select(
        "doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, search: HammingSearch = HammingSearch()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest ID, with all columns unchanged."""
    is_leader = F.struct(*ROW_KEY) == F.struct(
        *[F.col("leader")[name] for name in ROW_KEY]
    )
    flagged = written(
        _assign_components(docs, shingle_words, search).select(
            *ROW_KEY, "group_size", is_leader.alias("leads")
        )
    )
    duplicate_filter = BloomFilter.of(flagged.filter(F.col("group_size") > 1), ROW_KEY)
    candidates, singletons = duplicate_filter.split(
        docs.select(row_struct(), *row_key()), ROW_KEY
    )
    leader_keys = flagged.filter("leads").select(*ROW_KEY).distinct()
    return (
        candidates.dropDuplicates(ROW_KEY)
        .join(leader_keys.hint("merge"), ROW_KEY)
        .unionByName(singletons)
        .select("row.*")
    )
