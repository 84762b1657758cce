"""Cross-polytope locality-sensitive hashing (LSH) for angular distance (Andoni et al., 2015)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NUM_ROTATIONS = 3


def hadamard_transform(rows: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Hadamard transform to each row. The row length must be a power of two."""
    columns = rows.T.copy()
    width, stride = len(columns), 1
    while stride < width:
        pairs = columns.reshape(width // (2 * stride), 2, stride, len(rows))
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
        stride *= 2
    return columns.T / np.sqrt(width)


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with `tables` hash functions of `bits` bits each, for unit vectors of dimension `width` (a power of two).

    Each vector is randomly rotated and hashed to the nearest signed axis. A bucket id concatenates as many of
    these hashes as are needed to fill `bits`; the last one uses fewer dimensions.
    """

    width: int
    bits: int
    tables: int
    seed: int

    def _axis_costs(self, unit_vectors: np.ndarray, table: int) -> list[np.ndarray]:
        """Return the cost of each signed axis relative to the nearest one, for each of a table's polytopes."""
        costs = []
        bits_per_polytope = self.width.bit_length()
        for bit_offset in range(0, self.bits, bits_per_polytope):
            rotated = unit_vectors
            for signs in np.random.default_rng([self.seed, table, bit_offset]).choice(
                [-1.0, 1.0], (NUM_ROTATIONS, self.width)
            ):
                rotated = hadamard_transform(rotated * signs)
            truncated = rotated[
                :, : 1 << (min(bits_per_polytope, self.bits - bit_offset) - 1)
            ]
            similarities = np.hstack([truncated, -truncated])
            costs.append(similarities.max(axis=1, keepdims=True) - similarities)
        return costs

    def buckets(self, unit_vectors: np.ndarray, num_probes: int = 1) -> np.ndarray:
        """Return the `num_probes` most likely neighbour buckets per vector and table, starting with the vector's own."""
        buckets_by_table = []
        for table in range(self.tables):
            buckets = np.full((len(unit_vectors), 1), table)
            costs = np.zeros((len(unit_vectors), 1))
            for axis_costs in self._axis_costs(unit_vectors, table):
                axes = np.argsort(axis_costs, axis=1, kind="stable")
                # Prune candidates: i * j - 1 combinations outrank the i-th best prefix paired with the j-th best axis.
                rank_products = np.outer(
                    np.arange(1, buckets.shape[1] + 1), np.arange(1, axes.shape[1] + 1)
                )
                prefix_ranks, axis_ranks = np.nonzero(rank_products <= num_probes)
                costs = costs[:, prefix_ranks] + np.take_along_axis(
                    axis_costs, axes[:, axis_ranks], axis=1
                )
                buckets = buckets[:, prefix_ranks] * axes.shape[1] + axes[:, axis_ranks]
                top_indices = np.argsort(costs, axis=1, kind="stable")[:, :num_probes]
                costs = np.take_along_axis(costs, top_indices, axis=1)
                buckets = np.take_along_axis(buckets, top_indices, axis=1)
            buckets_by_table.append(buckets)
        return np.stack(buckets_by_table, axis=1)
