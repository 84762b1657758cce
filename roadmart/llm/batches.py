"""Helpers for processing Arrow batches within a task."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE_PATTERN = re.compile(rb"[ \t-\r]")


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by `key` so that no key is split across tables. Group sizes must be bounded."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if last_run_start := int(find_run_boundaries(batch[key].to_numpy())[-2]):
            yield pa.Table.from_batches([*pending, batch.slice(0, last_run_start)])
            pending = []
        pending.append(batch.slice(last_run_start))
    if pending:
        yield pa.Table.from_batches(pending)


def chunk_at_whitespace(text: bytes, target_bytes: int) -> Iterator[bytes]:
    """Split a text into chunks of about `target_bytes` without breaking words."""
    start = 0
    while match := WHITESPACE_PATTERN.search(text, start + target_bytes):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def iter_text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each covering about `target_bytes`."""
    boundaries = find_run_boundaries(
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // target_bytes
    ).tolist()
    return map(slice, boundaries, boundaries[1:])


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and dictionary-encode them, so expensive work can run once per distinct word.

    Returns the dictionary of distinct words, each word's dictionary index, and the offsets of each text's words.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.values.dictionary_encode()
    offsets = word_lists.offsets.to_numpy()
    # Release the split words' memory, which Arrow would otherwise retain for the worker's lifetime.
    del word_lists
    pa.default_memory_pool().release_unused()
    indices = encoded.indices.to_numpy()
    empty_positions = np.flatnonzero(
        indices == pc.index(encoded.dictionary, "").as_py()
    )
    return (
        encoded.dictionary,
        np.delete(indices, empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
    )
