"""Remove long duplicate substrings from a corpus using a sharded suffix array.

A window is the first `length` bytes of a suffix. Only suffixes with equal windows need to sort next to each
other, so the suffix array is sharded by a key that equal windows share: their anchor (minimizer), the minimum
hash of their shorter substrings. Consecutive windows with the same anchor are grouped into one text segment.

1. Split each text into segments. Skip non-periodic segments with a unique anchor, as they cannot match.
2. Deduplicate identical segments and count their copies, so a passage found in a third of all documents
   is sorted only once. Up to this point only hashes and offsets are shuffled.
3. Partition the segment bytes by anchor, sort each shard with the difference-cover algorithm, and
   compare adjacent suffixes byte by byte.
4. Split anchors whose text exceeds the shard size using longer anchors, up to the full window length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from roadmart.llm.batches import find_run_boundaries, rebatch_by_key
from roadmart.llm.documents import ROW_KEY, row_key, text_bytes
from roadmart.llm.shuffles import with_group_aggregates
from roadmart.llm.suffix_array import find_repeated_starts
from roadmart.operators.sequences import assign_session_ids
from roadmart.operators.sieve import BloomFilter
from roadmart.runtime import written, written_for_now

SHARD_BYTES = 3 << 19
SORT_BATCH_SIZE = 1 << 16
HASH_CHUNK_SIZE = 1 << 16
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

FRAGMENT_KEY = [*ROW_KEY, "origin"]
SEGMENTS_SCHEMA = "array<struct<offset: int, size: int, anchor: bigint, periodic: boolean, digest: binary>>"


def _rolling_hashes(data: bytes, width: int) -> np.ndarray:
    """Hash every `width`-byte substring by doubling. Hashes only partition windows, so collisions are harmless."""
    covered = 8 if width >= 8 else 1
    hashes = (
        np.ndarray(len(data) - covered + 1, f"<u{covered}", data, strides=(1,))
        * HASH_MULTIPLIER
    )
    while covered < width:
        step = min(covered, width - covered)
        hashes = (
            hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))
        ) * HASH_MULTIPLIER + hashes[step:]
        covered += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _split_text(data: bytes, length: int, anchor_bytes: int) -> Iterator[tuple]:
    """Split a text into segments. A `periodic` segment contains its anchor more than once and may repeat internally.

    Long runs of the same anchor are split into equal-sized segments so that they deduplicate well.
    """
    hashes_per_window = length - anchor_bytes + 1
    for chunk_start in range(0, len(data) - length + 1, HASH_CHUNK_SIZE):
        chunk = data[chunk_start : chunk_start + HASH_CHUNK_SIZE + length - 1]
        hashes = _rolling_hashes(chunk, anchor_bytes)
        anchors = _sliding_minimum(hashes, hashes_per_window)
        signed_anchors, bounds = (
            anchors.view(np.int64),
            find_run_boundaries(anchors).tolist(),
        )
        starts = [
            start
            for first, end in pairwise(bounds)
            for start in range(first, end, hashes_per_window)
        ]
        for start, stop in pairwise([*starts, len(anchors)]):
            segment = chunk[start : stop + length - 1]
            is_periodic = (
                np.count_nonzero(
                    hashes[start : stop + hashes_per_window - 1] == anchors[start]
                )
                > 1
            )
            yield chunk_start + start, len(segment), int(signed_anchors[start]), bool(
                is_periodic
            ), xxh3_128_digest(segment)


def _build_segments(fragments: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    fields = {
        "offset": pa.int32(),
        "size": pa.int32(),
        "anchor": pa.int64(),
        "periodic": pa.bool_(),
    }
    arrow_type = pa.list_(pa.struct({**fields, "digest": pa.binary()}))

    @F.arrow_udf(SEGMENTS_SCHEMA)
    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(_split_text(text.as_py(), length, anchor_bytes)) for text in texts],
            arrow_type,
        )

    segments = fragments.select(*FRAGMENT_KEY, "weight", F.inline(split_texts("data")))
    position_cols = {
        "start": F.col("origin") + F.col("offset"),
        "number": F.monotonically_increasing_id(),
    }
    return segments.withColumns(position_cols).drop("offset")


def _with_segment_bytes(segments: DataFrame, fragments: DataFrame) -> DataFrame:
    """Fetch the bytes of materialized segments. Only fragments that may contain one are shuffled, once each."""

    @F.arrow_udf("array<binary>")
    def extract_bytes(
        texts: pa.Array, origins: pa.Array, starts: pa.Array, sizes: pa.Array
    ) -> pa.Array:
        segment_bytes = [
            [
                text[start - origin : start - origin + size]
                for start, size in zip(*starts_and_sizes)
            ]
            for text, origin, *starts_and_sizes in zip(
                *(column.to_pylist() for column in (texts, origins, starts, sizes))
            )
        ]
        return pa.array(segment_bytes, pa.list_(pa.binary()))

    segment = F.struct("anchor", "start", "size", "weight", "crowded")
    segments_by_fragment = segments.groupBy(*FRAGMENT_KEY).agg(
        F.collect_list(segment).alias("piece")
    )
    candidate_fragments = BloomFilter.of(segments, FRAGMENT_KEY).passing(
        fragments.drop("weight"), FRAGMENT_KEY
    )
    return (
        candidate_fragments.dropDuplicates(FRAGMENT_KEY)
        .join(segments_by_fragment.hint("merge"), FRAGMENT_KEY)
        .withColumn(
            "data", extract_bytes("data", "origin", "piece.start", "piece.size")
        )
        .select(*ROW_KEY, F.inline(F.arrays_zip("piece", "data")))
        .select(*ROW_KEY, "piece.*", "data")
    )


def _find_shard_repeats(shard: pa.Table, length: int) -> pa.Table:
    """Return the byte ranges covered by repeated windows in a shard's segments."""
    sizes = shard["size"].to_numpy()
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(shard["data"].to_pylist()), np.uint8)
    starts = find_repeated_starts(
        data, np.arange(len(data)) + length <= np.repeat(ends, sizes), length
    )
    first = starts[np.diff(starts, prepend=-2) > 1]
    last = starts[np.diff(starts, append=len(data) + 1) > 1]
    segment_idx = np.searchsorted(ends, first, side="right")
    shift = (shard["start"].to_numpy() - (ends - sizes))[segment_idx]
    keys = {name: shard[name].take(segment_idx) for name in ROW_KEY}
    return pa.table({**keys, "start": first + shift, "end": last + length + shift})


def _find_repeats_by_shard(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for segments in rebatch_by_key(batches, "anchor"):
        anchor_bounds = find_run_boundaries(segments["anchor"].to_numpy())
        byte_offsets = np.concatenate([[0], np.cumsum(segments["size"].to_numpy())])[
            anchor_bounds[:-1]
        ]
        shard_bounds = anchor_bounds[
            find_run_boundaries(byte_offsets // SORT_BATCH_SIZE)
        ]
        ranges = [
            _find_shard_repeats(segments[start:end], length)
            for start, end in pairwise(shard_bounds)
        ]
        yield from pa.concat_tables(ranges).combine_chunks().to_batches()


def _find_repeated_ranges(
    fragments: DataFrame,
    length: int,
    anchor_sizes: Sequence[int],
    shard_bytes: int,
    exit_stack: ExitStack,
) -> Iterator[DataFrame]:
    """Yield DataFrames of possibly overlapping ranges covered by repeated windows. A fragment counts `weight` times."""

    def materialize_temp(df: DataFrame) -> DataFrame:
        return exit_stack.enter_context(written_for_now(df))

    anchor_bytes, *larger_sizes = anchor_sizes
    with written_for_now(_build_segments(fragments, length, anchor_bytes)) as segments:
        with_anchor_counts = with_group_aggregates(
            segments, ["anchor"], ["number"], sharers=(F.sum, "weight")
        )
        candidates = materialize_temp(
            with_anchor_counts.filter((F.col("sharers") > 1) | F.col("periodic"))
        )

    aggregates = {"copies": (F.sum, "weight"), "first": (F.min, "number")}
    with_copies = materialize_temp(
        with_group_aggregates(candidates, ["digest"], ["number"], **aggregates)
    )
    yield with_copies.filter(F.col("copies") > 1).select(
        *ROW_KEY, "start", (F.col("start") + F.col("size")).alias("end")
    )

    # An anchor needs no further work if all of its segments have exact duplicates.
    distinct = with_copies.filter(F.col("number") == F.col("first")).withColumn(
        "weight", F.col("copies")
    )
    with_stats = with_group_aggregates(
        distinct, ["anchor"], ["digest"], load=(F.sum, "size"), rarest=(F.min, "weight")
    )
    is_oversized = (F.col("load") > shard_bytes) & F.lit(bool(larger_sizes))
    unresolved = with_stats.filter(F.col("rarest") == 1)
    to_fetch = materialize_temp(
        unresolved.select(
            *FRAGMENT_KEY,
            "anchor",
            "start",
            "size",
            "weight",
            is_oversized.alias("crowded"),
        )
    )
    with_bytes = materialize_temp(_with_segment_bytes(to_fetch, fragments))
    shards = (
        with_bytes.filter(~F.col("crowded"))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    yield shards.mapInArrow(
        partial(_find_repeats_by_shard, length=length),
        "id_hash long, text_hash long, start long, end long",
    )

    overflow = with_bytes.filter("crowded").select(
        *ROW_KEY, F.col("start").alias("origin"), "weight", "data"
    )
    if overflow.count():
        yield from _find_repeated_ranges(
            overflow, length, larger_sizes, shard_bytes, exit_stack
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts = []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        bounds = [
            0,
            *(bound for span in text_spans for bound in (span["start"], span["end"])),
            len(text),
        ]
        cleaned_texts.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    return pa.array(cleaned_texts, pa.binary())


def remove_repeats(
    docs: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every `length`-byte substring that occurs more than once, within a document or across documents.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal removed `spans` (byte offsets `start` and `end`)
    and the remaining bytes in `kept`. Spans may split a multibyte character. All occurrences are removed, including
    overlapping ones, and matches never span documents. Null text is treated as empty, and duplicate rows count as
    repeats. IDs pass through and may be null or duplicated. Other columns are ignored. `shard_bytes` does not
    affect the result.
    """
    if length < 2:
        raise ValueError("A repeat needs at least two bytes")
    texts = docs.select("doc_id", *row_key(), text_bytes().alias("data"))
    fragment_cols = {"origin": F.lit(0).cast("long"), "weight": F.lit(1).cast("long")}
    anchor_sizes = sorted({length // 2, length - length // 16, length})
    with ExitStack() as exit_stack:
        ranges = _find_repeated_ranges(
            texts.drop("doc_id").withColumns(fragment_cols),
            length,
            anchor_sizes,
            shard_bytes,
            exit_stack,
        )
        spans = written(
            assign_session_ids(
                reduce(DataFrame.unionByName, ranges).distinct(),
                ROW_KEY,
                "start",
                "end",
                F.lit(0),
            )
            .groupBy(*ROW_KEY, "session")
            .agg(
                F.struct(
                    F.min("start").alias("start"), F.max("end").alias("end")
                ).alias("span")
            )
            .groupBy(*ROW_KEY)
            .agg(F.sort_array(F.collect_list("span")).alias("spans"))
        )

    candidates, unaffected = BloomFilter.of(spans, ROW_KEY).split(texts, ROW_KEY)
    empty_spans = F.array().cast(spans.schema["spans"].dataType)
    with_spans = candidates.join(spans.hint("merge"), ROW_KEY, "left").withColumn(
        "spans", F.coalesce("spans", empty_spans)
    )
    return (
        with_spans.withColumn(
            "kept", F.arrow_udf(_remove_spans, "binary")("data", "spans")
        )
        .unionByName(
            unaffected.withColumns({"spans": empty_spans, "kept": F.col("data")})
        )
        .select(
            "doc_id",
            F.octet_length("data").cast("long").alias("n_bytes"),
            "spans",
            "kept",
        )
    )
