"""Sparse feature vectors of hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from roadmart.llm.batches import dictionary_encode_words, iter_text_slices

ENCODE_BATCH_BYTES = 4 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Word shape features other than length: capitalization, letters, digits and trailing punctuation.
SHAPE_PATTERNS = (
    r"^\p{Lu}",
    r"\p{Lu}{2}",
    r"\pL",
    r"\pN",
    r"[.,;:?!]$",
    r"[^\pL\pN.,;:?!]$",
    r"[^\pL\pN]{2}$",
)
SHAPE_LENGTHS = (5, 16)


def _encode_word_shapes(words: pa.Array) -> np.ndarray:
    shapes = np.searchsorted(
        SHAPE_LENGTHS, pc.utf8_length(words).to_numpy(), side="right"
    )
    for pattern in SHAPE_PATTERNS:
        shapes = 2 * shapes + np.asarray(pc.match_substring_regex(words, pattern))
    return shapes.astype(np.uint64)


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes n-grams of up to `order` words into `2 ** bits` features.

    Each n-gram is hashed twice: once by its words and once by their shapes, which also flag a repeat of the
    previous word. Shape features let a model trained on a few hundred labels generalize to unseen words.
    """

    order: int = 2
    bits: int = 20

    def _vector(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ngram_hashes = [tokens * HASH_MULTIPLIER]
        for offset in range(1, self.order):
            prefix_hashes = ngram_hashes[-1][:, :-1]
            ngram_hashes.append(
                (
                    (prefix_hashes ^ (prefix_hashes >> np.uint64(29)))
                    + tokens[:, offset:]
                )
                * HASH_MULTIPLIER
            )
        feature_indices = (
            np.concatenate(ngram_hashes, axis=None) >> np.uint64(64 - self.bits)
        ).astype(np.int32)
        unique_indices, counts = np.unique(feature_indices, return_counts=True)
        return unique_indices, np.sqrt(counts / max(len(feature_indices), 1))

    def vectors(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a sparse unit vector per text: distinct feature indices and square roots of their relative frequencies."""
        for batch_slice in iter_text_slices(texts, ENCODE_BATCH_BYTES):
            vocabulary, word_ids, text_bounds = dictionary_encode_words(
                texts[batch_slice]
            )
            word_hashes = np.fromiter(
                map(xxh3_64_intdigest, vocabulary.cast(pa.binary()).to_pylist()),
                np.uint64,
            )
            tokens = np.stack(
                [word_hashes, 2 * _encode_word_shapes(vocabulary) + np.uint64(2)]
            )
            for start, end in zip(text_bounds, text_bounds[1:]):
                text_word_ids = word_ids[start:end]
                sequence = tokens[:, text_word_ids]
                sequence[1, 1:] += text_word_ids[1:] == text_word_ids[:-1]
                yield self._vector(sequence)
