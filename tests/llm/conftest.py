"""Fixtures that provide a corpus directory and its documents."""

from __future__ import annotations

import pytest

from tests.llm.corpus import Doc, make_edge_case_docs, read_sample_docs, write_docs


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus(request, tmp_path_factory) -> tuple[str, list[Doc]]:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    if request.param == "sample":
        folder = request.getfixturevalue("sample_dir")
        return folder, read_sample_docs(folder)
    docs = make_edge_case_docs() if request.param == "odd" else []
    return write_docs(tmp_path_factory.mktemp(request.param), docs), docs
