"""Tests for secret scanning. All keys, passwords and addresses here are fake."""

from __future__ import annotations

import hashlib
import random
import re

from roadmart.llm import jobs
from roadmart.llm.credentials import MAX_LINK_DISTANCE, find_credentials
from tests.compare import assert_rows
from tests.llm.corpus import Doc, make_docs_df, make_docs, write_docs

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET = "madeUp/0nly+ForThisTest/NotARealSecretXy"
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)


def find_expected_secrets(doc: Doc) -> tuple[tuple, list[str]]:
    matches = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(pattern, doc.text or "")
        if len(match[group]) >= min_length
    )
    spans = [span for *_, span in matches]
    counts = [
        sum(span.startswith(kind) for span in spans) for kind, *_ in SECRET_PATTERNS
    ]
    return (
        doc.doc_id,
        *counts,
        hashlib.sha256(",".join(spans).encode()).hexdigest(),
    ), spans


def test_secret_scan(spark, corpus):
    folder, docs = corpus
    assert_rows(
        jobs.secret_scan(spark, folder).drop("spans"),
        [find_expected_secrets(doc)[0] for doc in docs],
    )


def test_reports_high_confidence_secret_counts_and_spans_in_random_text(
    spark, tmp_path
):
    rng = random.Random(4)
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "PassWd",
        "to\u212aen",
        "ſecret",
        "=",
        " = ",
        ": '",
        '"',
        " ",
        "😀",
        "\n",
        "1234567",
        "abcdefgh",
        "0a" * 15,
        "f",
        "AKIA",
        FAKE_ACCESS_KEY_ID,
        FAKE_ACCESS_KEY_ID[:15],
        "user=",
        "https://",
    ]
    docs = make_docs("".join(rng.choices(fragments, k=60)) for _ in range(300))
    rows = {
        row.doc_id: row
        for row in jobs.secret_scan(spark, write_docs(tmp_path, docs)).collect()
    }
    for doc in docs:
        expected_summary, expected_spans = find_expected_secrets(doc)
        assert rows[doc.doc_id][:5] == expected_summary
        assert [
            span
            for span in rows[doc.doc_id].spans.split(",")
            if re.match("assign|access|hex", span)
        ] == expected_spans


def test_low_confidence_matches_require_nearby_complementary_match_in_same_scope(
    spark, tmp_path
):
    cases = {
        f"key {FAKE_SECRET}": [],
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("opaque", FAKE_SECRET),
        ],
        f"{FAKE_ACCESS_KEY_ID}{' ' * MAX_LINK_DISTANCE}{FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("opaque", FAKE_SECRET),
        ],
        f"{FAKE_SECRET}{'é' * (MAX_LINK_DISTANCE + 1)}{FAKE_ACCESS_KEY_ID}": [
            ("access", FAKE_ACCESS_KEY_ID)
        ],
        f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET}": [("access", FAKE_ACCESS_KEY_ID)],
        "user=ann\npwd=h@x!\nhost: db.invalid": [
            ("account", "user=ann"),
            ("phrase", "pwd=h@x!"),
            ("host", "host: db.invalid"),
        ],
        "user=ann\n[other]\npwd=h@x!": [],
        "user=ann at https://db.invalid/x": [],
        f"pwd=h@x! {FAKE_SECRET}": [],
        "login: ann token=12345678": [
            ("account", "login: ann"),
            ("assign", "token=12345678"),
        ],
        "see db://ann:hx@db.invalid": [
            ("url", "db://ann:hx@db.invalid"),
            ("userinfo", "//ann:hx@"),
        ],
    }
    docs = make_docs(cases)
    split_credential_docs = [
        Doc(1, "user=ann"),
        Doc(1, "pwd=h@x!"),
        Doc(None, "user=bob"),
        Doc(None, "pwd=b0b!"),
    ]
    rows = find_credentials(
        make_docs_df(spark, tmp_path, [*docs, *docs, *split_credential_docs])
    ).collect()
    assert len(rows) == 2 * len(docs) + len(split_credential_docs)
    text_by_id = dict(doc[:2] for doc in docs)
    for doc_id, spans in rows:
        text = text_by_id.get(doc_id)
        assert [
            (span.kind, text[span.start : span.end]) for span in spans
        ] == cases.get(text, [])


def test_links_all_matches_in_large_scope(spark, tmp_path):
    docs = make_docs_df(
        spark, tmp_path, [Doc(1, "user=ann pwd=h@x!\n" * 20_000 + "z" * 500_000)]
    )
    assert_rows(find_credentials(docs).selectExpr("size(spans)"), [(40_000,)])
