"""Per-shard suffix array construction with DC3, difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Up to this many symbols, three ranks fit in one 64-bit sort key.
MAX_SYMBOLS = 3_000_000
COMPARE_BATCH_SIZE = 4096


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix offsets, sorted by at least the first `depth` symbols. `symbols` must be positive.

    Each rank represents three symbols, so the recursion ends after log3(depth) levels regardless of repeat length.
    """
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = int(text.max()) + 1

    # The first half of the sample always ends in padding, which separates it from the second in the recursion.
    sample = np.concatenate(
        [np.arange(1, size + (size % 3 == 1), 3), np.arange(2, size, 3)]
    )
    triples = (text[sample] * base + text[sample + 1]) * base + text[sample + 2]
    order = np.argsort(triples)
    ranks = np.empty(len(sample), np.int64)
    ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    del triples
    if depth > 3 and ranks[order[-1]] < len(sample):
        order = build_suffix_array(ranks, -(-depth // 3))
    return _merge_remaining(text, base, sample[order])


def _merge_remaining(
    text: np.ndarray, base: int, sorted_sample: np.ndarray
) -> np.ndarray:
    """Sort the suffixes at multiples of three and merge them into the sorted sample.

    Advancing both offsets by one or two puts them in the sample, so two symbols and a rank decide each comparison.
    """
    size = len(text) - 3
    rank = np.zeros(len(text), np.int64)
    rank[sorted_sample] = np.arange(1, len(sorted_sample) + 1)

    def one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return text[starts] * len(text) + rank[starts + 1]

    def two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return (text[starts] * base + text[starts + 1]) * len(text) + rank[starts + 2]

    remaining = 3 * np.argsort(one_symbol_key(np.arange(0, size, 3)))
    sorted_sample = sorted_sample[sorted_sample < size]
    is_mod1 = sorted_sample % 3 == 1
    insert_positions = np.searchsorted(
        one_symbol_key(sorted_sample[is_mod1]), one_symbol_key(remaining)
    )
    insert_positions += np.searchsorted(
        two_symbol_key(sorted_sample[~is_mod1]), two_symbol_key(remaining)
    )
    return np.insert(sorted_sample, np.maximum.accumulate(insert_positions), remaining)


def find_repeated_starts(
    data: np.ndarray, eligible: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted `eligible` offsets whose `length`-byte window also occurs at another eligible offset."""
    if len(data) > MAX_SYMBOLS:
        raise ValueError(f"A shard may hold {MAX_SYMBOLS} bytes, not {len(data)}")
    suffixes = build_suffix_array(data.astype(np.int64) + 1, length)
    suffixes = suffixes[eligible[suffixes]]
    windows = sliding_window_view(data, length)
    is_repeated = np.zeros(len(data), bool)
    for batch_start in range(0, len(suffixes), COMPARE_BATCH_SIZE):
        adjacent = suffixes[batch_start : batch_start + COMPARE_BATCH_SIZE + 1]
        prefixes = windows[adjacent]
        is_equal = (prefixes[1:] == prefixes[:-1]).all(axis=1)
        is_repeated[adjacent[1:][is_equal]] = is_repeated[adjacent[:-1][is_equal]] = (
            True
        )
    return np.flatnonzero(is_repeated)
