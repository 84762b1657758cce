"""Tests that operators which assign row IDs return the same result when every input task is retried."""

from __future__ import annotations

from collections import Counter

import pytest

from roadmart.llm import jobs
from roadmart.llm.exact_copies import mark_copies
from roadmart.llm.repeats import remove_repeats
from tests.llm.corpus import make_docs_df, make_edge_case_docs
from tests.test_resilience import fail_first_task_attempt


def mix_usage(docs):
    return jobs.plan_source_mix(docs).usage()


@pytest.mark.parametrize(
    "operator", [mark_copies, remove_repeats, mix_usage, jobs.packing_plan]
)
def test_task_retries_do_not_change_results(spark, tmp_path, operator):
    docs = make_docs_df(spark, tmp_path, make_edge_case_docs()).select(
        "doc_id", "text", "source"
    )
    baseline, retried = (
        Counter(map(str, operator(df).collect()))
        for df in (docs, fail_first_task_attempt(docs))
    )
    assert baseline == retried
