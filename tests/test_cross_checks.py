"""Check that every job with a reference SQL query matches DuckDB's result on the same datasets."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest

from roadmart.jobs.catalog import discover_jobs
from roadmart.jobs.cross_check import has_cross_check
from roadmart.jobs.workspace import OUTPUT_SETTING
from roadmart.runtime import run_concurrently
from tests.compare import assert_rows, run_cross_check

JOBS = {name: job for name, job in discover_jobs().items() if has_cross_check(name)}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(
    spark, sample_dir, odd_dir, empty_dir, tmp_path, name
):
    def assert_matches_sql(data_dir: str) -> None:
        # The three runs are concurrent, so each needs its own temporary views and output directory.
        session = spark.newSession()
        session.conf.set(OUTPUT_SETTING, str(tmp_path / Path(data_dir).name))
        expected_columns, expected_rows = run_cross_check(data_dir, name)
        result_df = JOBS[name](session, data_dir)
        assert result_df.columns == expected_columns
        assert_rows(result_df, expected_rows)

    run_concurrently(
        spark,
        *[
            partial(assert_matches_sql, data_dir)
            for data_dir in (sample_dir, odd_dir, empty_dir)
        ],
    )
