"""Tests for source mixing: target allocation, block scheduling and output documents."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from roadmart.llm import jobs
from roadmart.llm.mix_schedule import Schedule, allocate_capped_targets, permute_indices
from roadmart.llm.mixing import Mix
from tests.compare import group_rows, collect_records
from tests.llm.corpus import Doc, make_docs_df, make_edge_case_docs
from tests.settings import MANY_PARTITIONS, settings


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_expected_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        if not (
            over_cap := [name for name in shares if shares[name] > 3 * sizes[name]]
        ):
            return targets | shares
        for name in over_cap:
            targets[name] = 3 * sizes[name]
            del uncapped_weights[name]


def test_excess_from_capped_sources_is_redistributed_iteratively():
    assert allocate_capped_targets([1, 10, 0, 89, 50], [2, 1, 3, 1, 0], 100, 3) == [
        3,
        30,
        0,
        67,
        0,
    ]
    assert allocate_capped_targets([1, 2], [1, 1], 100, 3) == [3, 6]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000])
def test_permute_indices_returns_key_dependent_permutation(size):
    first, second = (
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key)
        ).tolist()
        for key in (0, 1)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or first != second != sorted(first)


def test_shards_approximate_weights_and_sum_to_quotas():
    sizes = np.array([100_003, 40_000, 5, 0])
    quotas = np.array([50_001, 120_000, 12, 0])
    schedule = Schedule(sizes, quotas, block_tokens=10, shard_slots=1000, seed=3)
    shards = [schedule.fill(shard) for shard in range(schedule.shards())]
    first_stream_counts = [
        np.count_nonzero(shard["stream"] == 0) for shard in shards[:-1]
    ]
    assert all(sorted(shard["slot"]) == list(range(1000)) for shard in shards[:-1])
    assert len(set(first_stream_counts)) > 5 and all(
        abs(count - 294) < 70 for count in first_stream_counts
    )
    slots = {
        name: np.concatenate([shard[name] for shard in shards]) for name in shards[0]
    }
    assert np.bincount(slots["stream"], slots["used"], 4).tolist() == quotas.tolist()
    assert len(set(zip(slots["stream"], slots["epoch"], slots["block"]))) == len(
        slots["block"]
    )
    assert (slots["block"] * 10 + slots["used"] <= sizes[slots["stream"]]).all()


def test_source_mix_matches_reference(spark, corpus):
    data_dir, docs = corpus
    rows = collect_records(jobs.source_mix(spark, data_dir))
    assert Counter(
        (row["doc_id"], row["source"], row["size"]) for row in rows
    ) == Counter((doc.doc_id, doc.source, len(words(doc.text))) for doc in docs)
    rows_by_source = group_rows(rows, "source")
    sizes = {
        name: sum(row["size"] for row in source_rows)
        for name, source_rows in rows_by_source.items()
    }
    for name, target in compute_expected_targets(sizes).items():
        assert abs(sum(row["taken"] for row in rows_by_source[name]) - target) <= 0.5
        epochs = target / max(sizes[name], 1)
        for row in rows_by_source[name]:
            assert (row["source_size"], row["target"]) == (
                sizes[name],
                pytest.approx(target),
            )
            assert (
                np.floor(epochs) * row["size"]
                <= row["taken"]
                <= np.ceil(epochs) * row["size"]
                <= 3 * row["size"]
            )


def test_blocks_are_full_and_independent_of_partitioning(spark, tmp_path):
    def collect_segments(docs: list[Doc], num_files: int) -> list[dict]:
        docs_df = make_docs_df(spark, tmp_path / str(num_files), docs, num_files)
        return collect_records(
            Mix.plan(docs_df, weights, block_tokens=64, shard_slots=16)
            .segments()
            .drop("number")
        )

    weights = {"web": 1, "Books": 1, None: 5}
    baseline = collect_segments(make_edge_case_docs(), 1)
    with settings(spark, MANY_PARTITIONS):
        assert sorted(
            map(str, collect_segments(make_edge_case_docs()[::-1], 5))
        ) == sorted(map(str, baseline))
    block_sizes = []
    for segments in group_rows(baseline, "shard", "slot").values():
        segments.sort(key=lambda segment: segment["position"])
        ends = np.cumsum([segment["n_words"] for segment in segments]).tolist()
        assert [segment["position"] for segment in segments] == [0, *ends[:-1]]
        block_sizes.append(ends[-1])
    assert max(block_sizes) == 64 and sum(size < 64 for size in block_sizes) <= 3 * len(
        weights
    )


def test_mixed_documents_contain_exactly_the_sampled_words(spark, tmp_path):
    def make_text(doc_id: int) -> str:
        return " " + "".join(f"{doc_id}.{i}{' \n'[i % 2]}" for i in range(doc_id % 40))

    docs = [
        Doc(doc_id, make_text(doc_id), ["big", "big", "big", None][doc_id % 4])
        for doc_id in range(120)
    ]
    docs_df = make_docs_df(
        spark, tmp_path, [*docs, *docs[30:36], Doc(None, None, None)]
    )
    mix = Mix.plan(docs_df, {"big": 1, None: 1}, block_tokens=16, shard_slots=8)
    mixed_df = mix.documents()
    assert mixed_df.dtypes == docs_df.dtypes
    texts = [row.text for row in mixed_df.collect()]
    assert Counter(word for text in texts for word in words(text)) == Counter(
        f"{segment.doc_id}.{segment.first_word + i}"
        for segment in mix.segments().collect()
        for i in range(segment.n_words)
    )
    assert make_text(39) in texts
