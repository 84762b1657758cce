"""Tests for SimHash fingerprints and near-duplicate grouping, checked against all-pairs comparison."""

from __future__ import annotations

import random
import re
from functools import cache

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from roadmart.llm import jobs, simhash
from roadmart.llm.components import find_connected_components
from roadmart.llm.simhash import HammingSearch, drop_near_duplicates
from roadmart.runtime import create_small_dataframe
from tests.compare import assert_rows
from tests.llm.corpus import (
    Doc,
    make_docs_df,
    make_docs,
    make_edge_case_docs,
    generate_text,
)
from tests.settings import settings


@cache
def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def linked_groups(fingerprints: set[int], max_distance: int) -> list[list[int]]:
    groups, unvisited = [], set(fingerprints)
    while unvisited:
        groups.append([unvisited.pop()])
        for member in groups[-1]:
            neighbours = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            groups[-1] += neighbours
            unvisited -= neighbours
    return groups


def compute_expected_groups(docs: list[Doc]) -> list[tuple]:
    rows = []
    for group in map(
        set, linked_groups({plain_fingerprint(doc.text) for doc in docs}, 3)
    ):
        members = [doc for doc in docs if plain_fingerprint(doc.text) in group]
        min_doc_id = min(
            (doc.doc_id for doc in members if doc.doc_id is not None), default=None
        )
        rows.append(
            [
                (
                    doc.doc_id,
                    f"{plain_fingerprint(doc.text):016x}",
                    min_doc_id,
                    len(members),
                )
                for doc in members
            ]
        )
    return rows


def test_near_copies_matches_reference(spark, corpus):
    data_dir, docs = corpus
    assert_rows(
        jobs.near_copies(spark, data_dir), sum(compute_expected_groups(docs), [])
    )


def test_chunking_does_not_change_fingerprint(spark):
    text = f"a{' ' * simhash.SPLIT_CHUNK_SIZE} B {'c' * simhash.SPLIT_CHUNK_SIZE} d E f"
    df = create_small_dataframe(spark, "text binary", [{"text": text.encode()}])
    assert df.select(simhash.simhash_fingerprint(F.col("text"), 3)).first()[
        0
    ] % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize(
    "search",
    [HammingSearch(3, 2, tile_rows=8), HammingSearch(3, 4), HammingSearch(7, 3)],
)
def test_hamming_search_finds_all_matches_regardless_of_bit_positions(spark, search):
    rng, fingerprints = random.Random(3), set()
    for fingerprint in [
        0,
        2**63,
        2**64 - 1,
        *[rng.getrandbits(64) for _ in range(150)],
    ]:
        for _ in range(4):
            fingerprints.add(fingerprint)
            bits = rng.sample(
                [0, 21, 31, 32, 42, 63, *rng.sample(range(1, 21), 3)],
                search.max_distance + 1,
            )
            fingerprint ^= sum(1 << bit for bit in bits[rng.randrange(2) :])
    fingerprints |= {0xABCD << 40 | rng.getrandbits(20) for _ in range(120)}
    signed = {value - (value >> 63 << 64) for value in fingerprints}
    roots_df = search.roots(
        create_small_dataframe(
            spark, "fingerprint long", [{"fingerprint": value} for value in signed]
        )
    )
    groups = linked_groups(signed, search.max_distance)
    assert_rows(
        roots_df, [(member, min(group)) for group in groups for member in group]
    )


def test_connected_components_merge_across_tasks(spark):
    nodes = random.Random(5).sample(range(-100, 100), 60)
    chain = nodes[:30]
    hub = nodes[30]
    spokes = nodes[31:]
    edges = sorted(
        [*zip(chain, chain[1:]), *[(hub, spoke) for spoke in spokes]], key=sum
    )
    edges_df = create_small_dataframe(
        spark,
        "node long, root long",
        [{"node": max(edge), "root": min(edge)} for edge in edges],
    )
    expected = [
        (node, min(group))
        for group in (chain, nodes[30:])
        for node in group
        if node != min(group)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "6"}):
        assert_rows(find_connected_components(edges_df, links_per_task=6), expected)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark, tmp_path):
    text = generate_text(random.Random(2), 3000)
    docs = make_edge_case_docs() + make_docs(
        [text, text.upper().replace("SS", "ß").replace("É", "é"), f"{text} more"]
    )
    docs_df = make_docs_df(spark, tmp_path, docs)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and set(
        deduplicated_df.collect()
    ) <= set(docs_df.collect())
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(group[0][2],) for group in compute_expected_groups(docs)],
    )
    assert_rows(
        deduplicated_df.filter("doc_id BETWEEN 1000 AND 1002").select("doc_id"),
        [(1000,)],
    )
