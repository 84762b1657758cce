"""Tests for tokenization and sequence packing, checked against full-text encoding and brute-force best fit."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadmart.llm import jobs, tokens
from roadmart.llm.packing import assemble_sequences, best_fit, pack_pieces
from roadmart.llm.tokens import Vocabulary, tokenize_into_chunks
from tests.compare import group_rows, collect_records
from tests.llm.corpus import Doc, make_docs_df, make_docs, make_edge_case_docs


def tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def compute_expected_chunks(
    docs: list[Doc], tokenizer_file: str, max_length: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    chunks = []
    for doc, encoded in zip(
        docs,
        tokenizer.encode_batch(
            [doc.text or "" for doc in docs], add_special_tokens=False
        ),
    ):
        ids = np.array([*encoded.ids, 2], "<u4")
        for start in range(0, len(ids), max_length):
            chunks.append(
                (doc.doc_id, start, len(ids), ids[start : start + max_length].tobytes())
            )
    return chunks


def get_packed_sequence_sizes(rows: list[dict], max_length: int) -> list[int]:
    sizes = []
    for chunks in group_rows(rows, "sequence_id").values():
        sizes.append(0)
        for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
            assert chunk["offset"] == sizes[-1]
            sizes[-1] += chunk["length"]
    assert max(sizes, default=0) <= max_length
    return sizes


@settings(deadline=None, database=None)
@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=60)
        )
    )
)
def test_best_fit_selects_fullest_bin_with_enough_capacity(case):
    (capacity, lengths), bin_sizes = case, []
    for length, (bin_index, offset) in zip(
        lengths, best_fit(lengths, capacity), strict=True
    ):
        assert offset == max(
            (size for size in bin_sizes if size + length <= capacity), default=0
        )
        bin_sizes += [0] * (offset == 0)
        assert bin_sizes[bin_index] == offset
        bin_sizes[bin_index] += length


def test_packed_sequences_matches_reference(spark, corpus):
    data_dir, docs = corpus
    rows = collect_records(jobs.packed_sequences(spark, data_dir))
    columns = "doc_id", "start", "doc_tokens", "length", "ids_crc32"
    assert Counter(tuple(row[column] for column in columns) for row in rows) == Counter(
        (*metadata, len(ids) // 4, zlib.crc32(ids))
        for *metadata, ids in compute_expected_chunks(docs, jobs.TOKENIZER_FILE, 4096)
    )
    sizes = get_packed_sequence_sizes(rows, 4096)
    assert len(sizes) <= 1.01 * sum(sizes) / 4096 + 1


@pytest.mark.parametrize(
    "name, drops_blanks", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_chunks_round_trip_through_packed_sequences(
    spark, tmp_path, name, drops_blanks
):
    docs = make_edge_case_docs() + make_docs(
        ["a<|endoftext|>b <|ENDOFTEXT|>", "they 're\n\n'd x\u0085y \u00a0 z"]
    )
    chunks_df = tokenize_into_chunks(
        make_docs_df(spark, tmp_path, docs),
        Vocabulary(tokenizer_path(name), 2, drops_blanks),
        100,
    )
    packed_df = pack_pieces(chunks_df, 100, shard_pieces=200)
    sequences = {
        row["sequence_id"]: row
        for row in collect_records(assemble_sequences(packed_df, 100, pad_id=7))
    }
    rows = collect_records(packed_df)
    actual_chunks = []
    for row in rows:
        token_bytes = sequences[row["sequence_id"]]["ids"][4 * row["offset"] :]
        actual_chunks.append(
            (
                row["doc_id"],
                row["start"],
                row["doc_tokens"],
                token_bytes[: 4 * row["length"]],
            )
        )
    assert Counter(actual_chunks) == Counter(compute_expected_chunks(docs, name, 100))
    assert sorted(get_packed_sequence_sizes(rows, 100)) == sorted(
        row["n_tokens"] for row in sequences.values()
    )
    for row in sequences.values():
        padding = np.frombuffer(row["ids"], "<u4")[row["n_tokens"] :].tolist()
        assert padding == (
            [] if row["n_tokens"].bit_count() == 1 else [7] * (100 - row["n_tokens"])
        )


@pytest.mark.parametrize("remembered", [50, 1_000_000])
def test_stem_sharing_and_word_cache_preserve_token_ids(monkeypatch, remembered):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", remembered)
    rng = random.Random(6)
    fragments = [
        *"aAIJsSéÉßİΣ×7.,;:?!'-   \n\u00a0\u0301\u0307\u030c",
        "The",
        "'s",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = [f"A{chr(code)}, {chr(code)}B. {chr(code)}" for code in range(0x400)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    docs = make_docs([*[""] * 500, *texts])
    word_cache = []
    chunks = []
    vocabulary = Vocabulary(
        tokenizer_path(jobs.TOKENIZER_FILE), 2, drops_blanks=True, shares_stems=True
    )
    tokenizer = Tokenizer.from_file(vocabulary.path)
    table = pa.table(
        {"doc_id": [doc.doc_id for doc in docs], "text": [doc.text for doc in docs]}
    )
    for batch in table.to_batches(500):
        for chunk_batch in tokens._tokenize_batch(
            batch, tokenizer, vocabulary, 16, word_cache
        ):
            chunks += zip(*chunk_batch.drop_columns("length").to_pydict().values())
    assert chunks == compute_expected_chunks(docs, jobs.TOKENIZER_FILE, 16)
    assert 50 <= len(word_cache[0]) == len(word_cache[1]) <= remembered


@pytest.mark.parametrize("length", ["0", "11", "NULL"])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.sql(f"SELECT CAST({length} AS long) AS length"), 10)
