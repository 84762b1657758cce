"""Tests for license detection, checked against brute-force phrase matching."""

from __future__ import annotations

import re

import pytest

from roadmart.llm import jobs
from roadmart.llm.license_templates import NOTICES, Template
from roadmart.llm.licenses import find_licenses
from tests.compare import assert_rows
from tests.llm.corpus import Doc, make_docs_df, make_docs, write_docs

LICENSE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def named_licences(doc: Doc) -> tuple:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), doc.text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for phrase, label in (
            (name.split(), label) for name, label in LICENSE_LABELS.items()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc.doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def assert_scan(spark, data_dir: str, docs: list[Doc]) -> None:
    result_df = jobs.license_scan(spark, data_dir)
    assert_rows(result_df.drop("labels", "score"), map(named_licences, docs))
    for row in result_df.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_license_scan_matches_reference(spark, corpus):
    assert_scan(spark, *corpus)


def test_counts_every_contiguous_license_name_match(spark, tmp_path):
    texts = [
        "cc by",
        "by cc",
        "CC-BY cc_by cc cc by by",
        "MIT\n\nLicense",
        "mit the license",
        "MİT license",
        "emit license",
        "apache licenses",
        "apache\u00a0license",
        "gnu general public",
        "general public license",
        "x GNU General Public License; apache license mit license",
        "license",
        "mit cc by " * 40_000,
    ]
    docs = make_docs(texts) * 2
    assert_scan(spark, write_docs(tmp_path, docs), docs)


def test_every_notice_fully_matches_its_template(spark, tmp_path):
    docs = make_docs(
        f"Two words {re.sub('[{}]', '', notice.text).title()}." for notice in NOTICES
    )
    rows = sorted(find_licenses(make_docs_df(spark, tmp_path, docs)).collect())
    for notice, row in zip(NOTICES, rows, strict=True):
        assert [match for match in row.matches if not match.mention] == [
            (2, notice.label, False, 1.0)
        ]


def test_fuzzy_match_allows_rewording_but_requires_key_phrases(spark, tmp_path):
    template = Template(
        "toy", "you may {freely copy} this small work under the {toy terms} of use"
    )
    texts = [
        "you may freely copy this small work under the toy terms of use",
        "you can freely copy this truly very small work under the toy terms of use",
        "you may freely copy this small work under the toy rules of use",
        "you may copy freely this small work under the toy terms of use",
        "you may freely copy this small work a b c d under the toy terms of use",
        "freely copy a b c d e toy terms",
    ]
    rows = sorted(
        find_licenses(
            make_docs_df(spark, tmp_path, make_docs(texts)), [template]
        ).collect()
    )
    exact_scores, reworded_scores, *other_scores = (
        [match.score for match in row.matches] for row in rows
    )
    assert (
        exact_scores == [1.0]
        and 0.8 < reworded_scores[0] < 1
        and other_scores == [[]] * 4
    )
    with pytest.raises(ValueError, match="key phrases"):
        Template("toy", "nothing is mandatory").key_phrases()
