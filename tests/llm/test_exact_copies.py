"""Tests for exact deduplication, checked against grouping by the full text."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from roadmart.llm import jobs
from roadmart.llm.exact_copies import drop_exact_duplicates, mark_copies
from tests.compare import assert_rows
from tests.llm.corpus import Doc, make_docs_df, make_docs, make_edge_case_docs


def group_ids_by_text(docs: list[Doc]) -> dict[str, list[int | None]]:
    groups = defaultdict(list)
    for doc in sorted(
        docs, key=lambda doc: (doc.doc_id is not None, doc.doc_id), reverse=True
    ):
        groups[doc.text or ""].append(doc.doc_id)
    return groups


def test_exact_copies_matches_reference(spark, corpus):
    data_dir, docs = corpus
    expected = [
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in group_ids_by_text(docs).items()
        for rank, doc_id in enumerate(ids)
    ]
    assert_rows(jobs.exact_copies(spark, data_dir), expected)


def test_full_hash_is_computed_only_when_length_and_prefix_match(
    spark, tmp_path, capsys
):
    texts = [
        "same start A",
        "same start B",
        "same start A",
        "Same start A",
        "same start AA",
        "same start A ",
    ]
    marked_df = mark_copies(
        make_docs_df(spark, tmp_path, make_docs(texts, 0)), prefix_bytes=12
    )
    assert_rows(marked_df.where("group_size > 1"), [(0, 2, 2, False), (2, 2, 2, True)])
    materialized_df = spark.read.schema("doc_id long, full_hash binary").parquet(
        *marked_df.inputFiles()
    )
    hashed_df = materialized_df.where("full_hash IS NOT NULL")
    assert_rows(hashed_df.select("doc_id"), [(0,), (2,), (4,), (5,)])
    marked_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_drop_exact_duplicates_preserves_full_rows_regardless_of_column_names(
    spark, tmp_path
):
    docs_df = make_docs_df(spark, tmp_path, make_edge_case_docs())
    deduplicated_df = drop_exact_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.dtypes == docs_df.dtypes and set(rows) <= set(
        docs_df.collect()
    )
    assert sorted((row.text or "", row.doc_id) for row in rows) == sorted(
        (text, ids[0]) for text, ids in group_ids_by_text(make_edge_case_docs()).items()
    )
