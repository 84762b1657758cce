"""Tokenize texts with a `tokenizers` file and split the token IDs into chunks that fit a training context window."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadmart.llm.batches import dictionary_encode_words, iter_text_slices
from roadmart.llm.documents import text_or_empty

CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
TOKEN_ID_DTYPE = np.dtype("<u4")
TEXT_BATCH_BYTES = 16 << 20
ENCODE_BATCH_BYTES = 2 << 20
WORDS_PER_CALL = 256
REMEMBERED_WORDS = 600_000
SEPARATOR = "\n"

# Precomposed Latin letters with at most one trailing punctuation mark. "İ" is excluded because
# lowercasing it produces a combining dot that would be grouped with the punctuation.
PUNCTUATION = ".,;:?!"
PLAIN_WORD_PATTERN = rf"^[A-Za-zÀ-ÖØ-öø-įı-ɏ]+[{PUNCTUATION}]?$"

# A slice of texts, their concatenated token IDs, and the offsets that delimit each text's IDs.
EncodedBatch = tuple[slice, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, read on the driver, and the end-of-document token ID.

    Set `drops_blanks` if the tokenizer splits on whitespace and discards it. A word's IDs are then independent of
    its neighbours, so each distinct word in a batch is encoded only once, which is several times faster.
    Also set `shares_stems` if it lowercases text and splits letters from punctuation, so that "Word," and "word."
    can reuse the IDs of "word".
    """

    path: str
    end_id: int
    drops_blanks: bool = False
    shares_stems: bool = False


def _encode(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[EncodedBatch]:
    for row_slice in iter_text_slices(texts, ENCODE_BATCH_BYTES):
        encoded = [
            np.array(_encode(tokenizer, text.as_py()), TOKEN_ID_DTYPE)
            for text in texts[row_slice]
        ]
        yield row_slice, np.concatenate(encoded), np.cumsum([0, *map(len, encoded)])


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return each word's token IDs. Words are encoded in batches, delimited by a token that no word can contain."""
    tokenizer.add_special_tokens([SEPARATOR])
    batches = (
        words[start : start + WORDS_PER_CALL].to_pylist()
        for start in range(0, len(words), WORDS_PER_CALL)
    )
    ids = np.fromiter(
        chain.from_iterable(
            _encode(tokenizer, SEPARATOR.join([*batch, ""])) for batch in batches
        ),
        TOKEN_ID_DTYPE,
    )
    ends = np.flatnonzero(ids == tokenizer.token_to_id(SEPARATOR))
    return pa.ListArray.from_arrays(
        np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
    )


def _encode_words_cached(
    tokenizer: Tokenizer, words: pa.Array, memory: list[pa.Array]
) -> pa.ListArray:
    """Like `_encode_words`, but encode only words missing from `memory`, a bounded cache of words and their IDs."""
    cached_words, encodings = memory or (words[:0], _encode_words(tokenizer, words[:0]))
    matches = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
    indices = np.full(len(words), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    new_words = words.filter(indices < 0)
    indices[indices < 0] = len(cached_words) + np.arange(len(new_words))
    encodings = pa.concat_arrays([encodings, _encode_words(tokenizer, new_words)])
    if free_slots := REMEMBERED_WORDS - len(cached_words):
        memory[:] = (
            pa.concat_arrays([cached_words, new_words[:free_slots]]),
            encodings[:REMEMBERED_WORDS],
        )
    return encodings.take(indices)


def _encode_words_normalized(
    tokenizer: Tokenizer, words: pa.Array, memory: list[pa.Array]
) -> pa.ListArray:
    """Like `_encode_words_cached`, but encode a plain word's lowercased stem and trailing punctuation separately."""
    is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN)
    stems = pc.if_else(
        is_plain, pc.ascii_lower(pc.ascii_rtrim(words, PUNCTUATION)), words
    )
    has_punctuation = pc.less(pc.binary_length(stems), pc.binary_length(words))
    parts = pa.concat_arrays(
        [stems, pc.if_else(has_punctuation, pc.utf8_slice_codeunits(words, -1), "")]
    ).dictionary_encode()
    interleaved_indices = parts.indices.to_numpy().reshape(2, len(words)).T.ravel()
    encodings = _encode_words_cached(tokenizer, parts.dictionary, memory).take(
        interleaved_indices
    )
    return pa.ListArray.from_arrays(encodings.offsets.to_numpy()[::2], encodings.values)


def _encode_by_word(
    spell: Callable[[pa.Array], pa.ListArray], texts: pa.Array
) -> Iterator[EncodedBatch]:
    words, codes, bounds = dictionary_encode_words(texts)
    word_encodings = spell(words)
    pa.default_memory_pool().release_unused()
    for row_slice in iter_text_slices(texts, ENCODE_BATCH_BYTES):
        word_bounds = bounds[row_slice.start : row_slice.stop + 1]
        encoded = word_encodings.take(codes[word_bounds[0] : word_bounds[-1]])
        yield row_slice, encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            word_bounds - word_bounds[0]
        ].astype(np.int64)


def _build_chunks(
    doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, end_id: int, window: int
) -> pa.RecordBatch:
    ids = np.insert(ids, bounds[1:], end_id)
    doc_tokens = np.diff(bounds) + 1
    chunk_counts = -(-doc_tokens // window)
    doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    start = (
        np.arange(len(doc_idx)) - (np.cumsum(chunk_counts) - chunk_counts)[doc_idx]
    ) * window
    length = np.minimum(doc_tokens[doc_idx] - start, window)
    offsets = np.append(0, np.cumsum(length) * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(), len(doc_idx), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": packed,
        }
    )


def _tokenize_batch(
    batch: pa.RecordBatch,
    tokenizer: Tokenizer,
    vocabulary: Vocabulary,
    window: int,
    memory: list[pa.Array],
) -> Iterator[pa.RecordBatch]:
    word_encoder = partial(
        _encode_words_normalized if vocabulary.shares_stems else _encode_words_cached,
        tokenizer,
        memory=memory,
    )
    encode = (
        partial(_encode_by_word, word_encoder)
        if vocabulary.drops_blanks
        else partial(_encode_full_texts, tokenizer)
    )
    for batch_slice in iter_text_slices(batch["text"], TEXT_BATCH_BYTES):
        doc_ids, texts = batch[batch_slice].columns
        for row_slice, ids, bounds in encode(texts):
            yield _build_chunks(
                doc_ids[row_slice], ids, bounds, vocabulary.end_id, window
            )


def tokenize_into_chunks(
    docs: DataFrame, vocabulary: Vocabulary, window: int
) -> DataFrame:
    """Tokenize each row, append the end token, and split into chunks of `window` tokens; the last may be shorter.

    Each chunk has `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens, and `ids` packed
    as little-endian uint32. Null or empty text produces only the end token. Rows with a null or duplicate
    `doc_id` are processed like any other, and other columns are ignored.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(vocabulary.path).read_text(encoding="utf-8")
    )
    # Each Python worker has its own copy of a broadcast value and reuses it across tasks.
    word_cache = docs.sparkSession.sparkContext.broadcast([])

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            yield from _tokenize_batch(
                batch, tokenizer, vocabulary, window, word_cache.value
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(tokenize_partition, CHUNK_SCHEMA)
