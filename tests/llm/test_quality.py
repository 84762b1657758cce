"""Tests for the quality classifier's weight updates and held-out accuracy. Low-quality examples are synthetic."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadmart.llm import jobs
from roadmart.llm.ngram_features import HashedNgrams
from roadmart.llm.quality import FtrlOptimizer, QualityModel
from tests.llm.corpus import (
    make_docs_df,
    make_docs,
    make_edge_case_docs,
    generate_text,
    write_docs,
    write_labels,
)


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_single_ftrl_update_matches_closed_form():
    optimizer = FtrlOptimizer(alpha=2, beta=1, l1=0.1, l2=0.5, epochs=1)
    weights = optimizer.learn([(np.array([0, 2]), np.array([0.8, 0.1]), 1.0)], 3)
    assert weights.tolist() == pytest.approx(
        [(0.4 - 0.1) / (1.4 / 2 + 0.5), 0, 0, (0.5 - 0.1) / (1.5 / 2 + 0.5)]
    )


def test_feature_vectors_are_normalized_order_sensitive_and_independent_of_adjacent_rows():
    texts = ["a b c", "", "c b a", " a\tb\n c ", "solo"]
    baseline, empty, reordered, extra_whitespace, single_word = HashedNgrams().vectors(
        pa.array(texts)
    )
    assert (
        math.isclose((baseline[1] ** 2).sum(), 1)
        and len(empty[0]) == 0
        and len(single_word[0]) == 2
    )
    assert baseline[0].tolist() == extra_whitespace[0].tolist() != reordered[0].tolist()


def test_quality_scores_meets_held_out_accuracy_target(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    rows = jobs.quality_scores(spark, sample_dir).collect()
    assert len(rows) == pq.read_table(f"{sample_dir}/documents.parquet").num_rows
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.7)
        for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_scores_edge_case_rows_without_leaking_held_out_labels(spark, tmp_path):
    def compute_scores(subdir: str, held_out_label: int) -> Counter:
        labels = [
            (
                doc.doc_id,
                (
                    held_out_label
                    if is_held_out(doc.doc_id)
                    else int(doc not in low_quality_docs)
                ),
            )
            for doc in docs
        ]
        write_labels(tmp_path / subdir, [*labels, (None, 0), (3, None), (999_999, 0)])
        return Counter(
            jobs.quality_scores(spark, write_docs(tmp_path / subdir, docs)).collect()
        )

    rng = random.Random(6)
    low_quality_docs = make_docs(
        generate_text(rng, 40).upper().replace(" ", "!! ") for _ in range(30)
    )
    docs = make_edge_case_docs() + low_quality_docs
    rows = compute_scores("ones", 1)
    assert rows == compute_scores("zeros", 0)
    assert Counter(row.doc_id for row in rows.elements()) == Counter(
        doc.doc_id for doc in docs
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert {row.predicted for row in rows if row.doc_id in range(1000, 1030)} == {0}
    assert {row.predicted for row in rows if row.doc_id in range(100, 130)} == {1}


def test_shard_averaged_model_learns_bigram_only_signal(spark, tmp_path):
    rng = random.Random(8)
    docs = make_docs(
        (
            f"{generate_text(rng, 6)} {['spam not', 'not spam'][i % 2]}"
            for i in range(900)
        ),
        0,
    )
    docs_df = make_docs_df(spark, tmp_path, docs)
    labels_df = spark.range(700).selectExpr("id AS doc_id", "id % 2 AS label")
    model = QualityModel.fit(docs_df, labels_df, max_examples=600, shard_examples=200)
    held_out_rows = (
        docs_df.filter("doc_id >= 700").select("doc_id", model.score()).collect()
    )
    assert (
        np.mean([(score > 0.5) == doc_id % 2 for doc_id, score in held_out_rows]) > 0.97
    )


@pytest.mark.parametrize("texts", [[], ["some text", None]])
def test_scores_are_neutral_without_labels(spark, tmp_path, texts):
    write_labels(tmp_path, [])
    rows = jobs.quality_scores(spark, write_docs(tmp_path, make_docs(texts))).collect()
    assert [row.score for row in rows] == [0.5] * len(texts)
