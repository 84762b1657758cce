"""Tests for suffix arrays and substring deduplication, checked against brute-force sliding-window counts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadmart.llm import jobs
from roadmart.llm.repeats import remove_repeats
from roadmart.llm.suffix_array import MAX_SYMBOLS, build_suffix_array
from tests.compare import assert_rows
from tests.llm.corpus import Doc, make_docs_df, make_docs, generate_text


def compute_expected_removals(docs: list[Doc], length: int) -> list[tuple]:
    texts = [(doc.text or "").encode() for doc in docs]
    window_hashes = [
        [hash(text[start : start + length]) for start in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    rows = []
    for doc, text, doc_hashes in zip(docs, texts, window_hashes):
        removal_mask = bytearray(len(text))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                removal_mask[start : start + length] = b"\1" * length
        retained = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        rows.append(
            (
                doc.doc_id,
                len(text),
                tuple(run.span() for run in re.finditer(b"\1+", removal_mask)),
                retained,
            )
        )
    return rows


def assert_removals_match_reference(result_df, docs: list[Doc], length: int) -> None:
    rows = [
        (doc_id, size, tuple(map(tuple, spans)), bytes(retained))
        for doc_id, size, spans, retained in result_df.collect()
    ]
    assert Counter(rows) == Counter(compute_expected_removals(docs, length))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.integers(1, 6),
    st.integers(0, 2),
    st.integers(1, 200),
)
def test_suffixes_are_sorted_to_requested_depth(pattern, repeats, tail_length, depth):
    symbols = pattern * repeats + pattern[:tail_length]
    suffix_array = build_suffix_array(np.array(symbols, np.int64), depth).tolist()
    assert sorted(suffix_array) == list(range(len(symbols)))
    prefixes = [symbols[start : start + depth] for start in suffix_array]
    assert prefixes == sorted(prefixes)


def test_repeated_passages_matches_reference(spark, corpus):
    data_dir, docs = corpus
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in compute_expected_removals(docs, 400)
    ]
    assert_rows(jobs.repeated_passages(spark, data_dir), expected)


def test_repeat_must_reach_min_length_within_one_document(spark, tmp_path):
    rng = random.Random(1)
    exact, short, split_text, intra_doc, after_multibyte = (
        rng.randbytes(200).hex() for _ in range(5)
    )
    texts = [
        f"<{exact}>",
        f"[[{exact}]]",
        f"<{short[1:]}>",
        f"[{short[1:]}]",
        split_text,
        split_text[:200],
        split_text[200:],
        f"x{intra_doc}y{intra_doc}z",
        "q" * 400,
        "r" * 401,
        "st" * 40_000,
        f"é{after_multibyte}",
        f"ĩ{after_multibyte}",
        f"({exact}{after_multibyte})",
    ]
    docs = make_docs(texts, 0)
    result_df = remove_repeats(make_docs_df(spark, tmp_path, docs))
    spans = {
        row.doc_id: list(map(tuple, row.spans))
        for row in result_df.collect()
        if row.spans
    }
    assert spans == {
        0: [(1, 401)],
        1: [(2, 402)],
        7: [(1, 401), (402, 802)],
        9: [(0, 401)],
        10: [(0, 80_000)],
        11: [(1, 402)],
        12: [(1, 402)],
        13: [(1, 801)],
    }


@pytest.mark.parametrize("length, shard_bytes", [(9, 100_000), (64, 600)])
def test_finds_all_repeats_with_skewed_anchors_and_periodic_texts(
    spark, tmp_path, length, shard_bytes
):
    rng = random.Random(length)
    passage = generate_text(rng, 25)
    excerpts = [passage[rng.randrange(70) : rng.randrange(70, 160)] for _ in range(90)]
    texts = [
        f"{generate_text(rng, 9)} {excerpt} {generate_text(rng, 9)}"
        for excerpt in excerpts
    ]
    texts += [
        "".join(rng.choice(["a", "b", "ab"]) * rng.randrange(40) for _ in range(6))
        for _ in range(60)
    ]
    docs = make_docs(texts)
    assert_removals_match_reference(
        remove_repeats(make_docs_df(spark, tmp_path, docs), length, shard_bytes),
        docs,
        length,
    )


def test_single_byte_runs_of_many_lengths_do_not_overflow_shard(spark, tmp_path):
    sizes = range(400, 2700)
    assert sum(sizes) > MAX_SYMBOLS
    docs_df = make_docs_df(
        spark, tmp_path, [Doc(size, f"{chr(size)}{'-' * size}") for size in sizes]
    )
    result_df = remove_repeats(docs_df, shard_bytes=10_000).selectExpr(
        "octet_length(kept) <= 2 AS only_the_letter"
    )
    assert_rows(result_df.groupBy("only_the_letter").count(), [(True, len(sizes))])
