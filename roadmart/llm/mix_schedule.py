"""Compute per-source token targets for a data mix, and assign source blocks to output slots."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

FEISTEL_ROUNDS = 4
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: int
) -> list[Fraction]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    targets = [Fraction(0)] * len(sizes)
    source_weights = [
        (source, Fraction(weight))
        for source, weight in enumerate(weights)
        if weight > 0
    ]
    remaining_budget = Fraction(total)
    remaining_weight = sum(weight for _, weight in source_weights)
    for source, weight in sorted(
        source_weights, key=lambda pair: sizes[pair[0]] / pair[1]
    ):
        targets[source] = min(
            remaining_budget * weight / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        remaining_budget = remaining_budget - targets[source]
        remaining_weight = remaining_weight - weight
    return targets


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (
            values ^ (values >> np.uint64(31))
        ) * GOLDEN_RATIO_64 + GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(32))


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of `range(size)`, in constant memory.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the value is in range.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    keys = _mix_bits(keys.astype(np.uint64))
    half_widths = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        half_width = half_widths[pending]
        mask = (np.uint64(1) << half_width) - np.uint64(1)
        left = values[pending] >> half_width
        right = values[pending] & mask
        for round_index in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (
                _mix_bits(right ^ _mix_bits(keys[pending] + np.uint64(round_index)))
                & mask
            )
        values[pending] = left << half_width | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _sample_source_counts(
    rng: np.random.Generator, n_slots: int, available: np.ndarray
) -> np.ndarray:
    """Sample multinomial source counts that sum to `n_slots`, resampling draws that exceed a source's capacity."""
    counts = np.zeros_like(available)
    while n_unassigned := n_slots - counts.sum():
        remaining = available - counts
        counts += np.minimum(
            rng.multinomial(n_unassigned, remaining / remaining.sum()), remaining
        )
    return counts


@dataclass(frozen=True)
class Schedule:
    """Samples `quotas` tokens from sources of `sizes` tokens, with one block per slot and `shard_slots` slots per shard.

    A source's blocks are read once per epoch, in a new order each time. Its final partial block comes last in
    each epoch, and its last slot is truncated to meet the quota exactly.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    block_tokens: int
    shard_slots: int
    seed: int

    def _slots(self) -> np.ndarray:
        full_epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return full_epochs * -(-self.sizes // self.block_tokens) - (
            -remainder // self.block_tokens
        )

    def shards(self) -> int:
        """Return the number of output shards."""
        return -(-int(self._slots().sum()) // self.shard_slots)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each source's slot count in `shard` and its cumulative count over all preceding shards.

        The shard range is bisected repeatedly, with a seeded draw for each lower half. Each task can therefore
        compute its own counts in a logarithmic number of draws, while the totals still match the quotas.
        """
        counts = self._slots()
        low = 0
        high = self.shards()
        preceding_counts = np.zeros_like(counts)
        while high - low > 1:
            middle = (low + high) // 2
            lower_counts = _sample_source_counts(
                np.random.default_rng([self.seed, low, high]),
                (middle - low) * self.shard_slots,
                counts,
            )
            if shard < middle:
                counts, high = lower_counts, middle
            else:
                counts = counts - lower_counts
                preceding_counts = preceding_counts + lower_counts
                low = middle
        return counts, preceding_counts

    def fill(self, shard: int) -> dict[str, np.ndarray]:
        """Return a shard's slot assignments as columns: each slot's source, block, epoch and number of tokens used."""
        counts, preceding_counts = self.source_counts(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        source_slot_index = (
            preceding_counts[source]
            + np.arange(len(source))
            - (np.cumsum(counts) - counts)[source]
        )
        size = self.sizes[source]
        epoch, index = np.divmod(source_slot_index, -(-size // self.block_tokens))
        remaining_tokens = (
            np.minimum(size, self.quotas[source] - epoch * size)
            - index * self.block_tokens
        )

        block = index.copy()
        n_full_blocks = size // self.block_tokens
        is_full = index < n_full_blocks
        key = (self.seed << 44) + (source << 20) + epoch
        block[is_full] = permute_indices(
            index[is_full], n_full_blocks[is_full], key[is_full]
        )
        return {
            "shard": np.full(len(source), shard),
            "slot": np.random.default_rng([self.seed, shard]).permutation(len(source)),
            "stream": source,
            "block": block,
            "epoch": epoch,
            "used": np.minimum(remaining_tokens, self.block_tokens),
        }
