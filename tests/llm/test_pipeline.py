"""End-to-end tests for the corpus pipeline, where each stage transforms the previous stage's output."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from roadmart.runtime import written
from tests.llm.corpus import (
    Doc,
    make_docs_df,
    make_docs,
    make_edge_case_docs,
    generate_text,
    write_docs,
    write_labels,
)


def test_each_stage_transforms_previous_output(spark, tmp_path):
    rng = random.Random(9)
    text = generate_text(rng, 3000)
    # Synthetic low-quality documents: uppercase text with "!!" between words.
    low_quality_docs = make_docs(
        generate_text(rng, 40).upper().replace(" ", "!! ") for _ in range(30)
    )
    docs = [
        *make_edge_case_docs(),
        *low_quality_docs,
        Doc(500, text),
        Doc(501, f"{text} more"),
    ]
    data_dir = write_labels(
        tmp_path, [(doc.doc_id, int(doc not in low_quality_docs)) for doc in docs]
    )
    stage_dfs = [make_docs_df(spark, tmp_path, docs)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(written(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    _, filtered, exact_deduped, near_deduped, mixed, chunks = (
        df.collect() for df in stage_dfs
    )
    ids = [
        {row.doc_id for row in rows}
        for rows in (filtered, exact_deduped, near_deduped, mixed)
    ]
    assert ids[0] > ids[1] > ids[2] >= ids[3]
    assert (
        not ids[0] & {doc.doc_id for doc in low_quality_docs}
        and set(range(100, 130)) <= ids[0]
    )
    assert sorted(row.text or "" for row in exact_deduped) == sorted(
        {row.text or "" for row in filtered}
    )
    assert {129, 500, 501} <= ids[1] and {129, 500, 501} & ids[2] == {129, 500}

    def count_words(rows: list) -> int:
        return sum(len((row.text or "").encode().split()) for row in rows)

    assert abs(count_words(mixed) - count_words(near_deduped)) <= 3 and all(
        row.n_chars == len(row.text) for row in mixed
    )
    assert Counter(row.doc_id for row in chunks if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    write_labels(tmp_path, [])
    chunks_df = corpus_pipeline.run(spark, write_docs(tmp_path, []))
    assert chunks_df.count() == 0 and "sequence_id" in chunks_df.columns
