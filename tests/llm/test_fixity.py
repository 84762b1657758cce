"""Tests for WARC splitting and the fixity audit, using synthetic archives with injected corruption."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
from itertools import accumulate

import pytest

from roadmart.llm.fixity import MerkleTrees
from roadmart.llm.warc import hash_contents, hash_folders, split_records
from roadmart.runtime import create_small_dataframe
from tests.compare import assert_rows

REPLICAS = ["a", "b", "c"]


def make_record(record_id: int, payload: bytes) -> bytes:
    header = f"WARC/1.1\r\nWARC-Record-ID: <urn:{record_id}>\r\nwarc-target-uri: http://pages.invalid/{record_id}\r\n"
    return (
        f"{header}Content-Length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


def make_records(count: int, compressed: bool = False) -> list[bytes]:
    rng = random.Random(count)
    payloads = [
        b"",
        make_record(99, b"nested"),
        rng.randbytes(70_000),
        *[rng.randbytes(90) for _ in range(count - 3)],
    ]
    records = [
        make_record(record_id, payload) for record_id, payload in enumerate(payloads)
    ]
    return (
        [gzip.compress(record, mtime=0) for record in records]
        if compressed
        else records
    )


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def build_merkle_trees(
    spark, files: list[tuple], replicas: list[str] = REPLICAS, **tree_options
) -> MerkleTrees:
    rows = [
        {"replica": replica, "archive": archive, "content": content}
        for replica, archive, content in files
    ]
    files_df = create_small_dataframe(
        spark,
        "replica string, archive string, content binary, offset string, node string",
        rows,
    )
    return MerkleTrees.build(hash_contents(files_df), replicas, **tree_options)


@pytest.mark.parametrize("compressed", [False, True])
def test_splits_file_into_records(compressed):
    records = make_records(6, compressed)
    assert list(split_records(io.BytesIO(b"".join(records)))) == [
        (
            offset,
            len(record),
            hashlib.sha256(record).digest(),
            f"<urn:{record_id}>",
            f"http://pages.invalid/{record_id}",
        )
        for record_id, (offset, record) in enumerate(
            zip(accumulate(map(len, records), initial=0), records)
        )
    ]


@pytest.mark.parametrize("compressed", [False, True])
def test_split_hashes_every_byte_and_recovers_records_after_corruption(compressed):
    records = make_records(6, compressed)[3:]
    original = b"".join(records)
    for position in range(len(records[0]) + len(records[1])):
        for corrupted in (original[:position], flip_bit(original, position)):
            rows = list(split_records(io.BytesIO(corrupted)))
            parts = [corrupted[offset : offset + length] for offset, length, *_ in rows]
            assert b"".join(parts) == corrupted
            assert [row[2] for row in rows] == [
                hashlib.sha256(part).digest() for part in parts
            ]
        assert parts[-1] == records[-1]


def test_audit_reports_corrupted_records_and_skips_intact_subtrees(spark):
    records = make_records(60)
    original = b"".join(records)
    offsets = list(accumulate(map(len, records), initial=0))
    copies = {
        "fine": [original] * 3,
        "rotten": [
            flip_bit(original, offsets[9] - 9),
            flip_bit(original, offsets[41] - 9),
            original,
        ],
        "uneven": [original, original[: offsets[59]], original + b"junk"],
        "lost": [original, original],
    }
    files = [
        (replica, archive, content)
        for archive in copies
        for replica, content in zip(REPLICAS, copies[archive])
    ]
    trees = build_merkle_trees(spark, files + files[:2], range_bytes=512, fanout=8)
    assert len(trees.levels) == 5
    assert_rows(
        trees.findings().drop("target_uri"),
        [
            ("rotten", "a", offsets[8], len(records[8]), "<urn:8>", "altered", "b"),
            ("rotten", "b", offsets[40], len(records[40]), "<urn:40>", "altered", "a"),
            ("uneven", "b", offsets[59], len(records[59]), "<urn:59>", "missing", "a"),
            ("uneven", "c", len(original), 4, None, "unexpected", None),
            *[
                ("lost", "c", offsets[i], len(records[i]), f"<urn:{i}>", "missing", "a")
                for i in range(60)
            ],
        ],
    )
    roots = trees.roots().collect()
    assert {
        (row.archive, row.replica, row.status)
        for row in roots
        if row.status != "intact"
    } == {
        *[
            (archive, replica, "disputed")
            for archive in ("rotten", "uneven")
            for replica in REPLICAS
        ],
        ("lost", "c", "absent"),
    }
    assert (
        len(
            {
                (row.root, row.n_records, row.n_bytes)
                for row in roots
                if row.status == "intact"
            }
        )
        == 1
    )
    suspect_counts = dict(trees._suspect_records().groupBy("archive").count().collect())
    assert "fine" not in suspect_counts and suspect_counts["rotten"] <= 18


def test_folders_are_audited_by_relative_path(spark, tmp_path):
    records = make_records(5, compressed=True)
    original = b"".join(records)
    for replica, content in zip(
        REPLICAS, [original, flip_bit(original, len(original) - 20), original]
    ):
        (tmp_path / f"site {replica}" / "2024").mkdir(parents=True)
        (tmp_path / f"site {replica}" / "2024" / "crawl 1.warc.gz").write_bytes(content)
        (tmp_path / f"site {replica}" / "notes.txt").write_text(replica)
    hashed_df = hash_folders(
        spark, {replica: str(tmp_path / f"site {replica}") for replica in REPLICAS}
    )
    audit_df = (
        MerkleTrees.build(hashed_df, REPLICAS)
        .audit()
        .select("archive", "replica", "status", "record_id")
    )
    outcomes = [
        ("a", "intact", None),
        ("b", "damaged", "<urn:4>"),
        ("c", "intact", None),
    ]
    assert_rows(audit_df, [("2024/crawl 1.warc.gz", *outcome) for outcome in outcomes])


def test_audit_handles_nulls_ties_and_empty_input(spark):
    files = [
        ("a", None, None),
        ("b", None, b""),
        ("a", "x", b"one"),
        ("b", "x", b"two"),
        (None, "x", b"one"),
    ]
    audit_df = (
        build_merkle_trees(spark, files, ["a", "b"])
        .audit()
        .select("archive", "replica", "status", "finding")
    )
    disputed_rows = [("x", replica, "disputed", "disputed") for replica in "ab"]
    assert_rows(
        audit_df, [("", "a", "intact", None), ("", "b", "intact", None), *disputed_rows]
    )
    assert_rows(build_merkle_trees(spark, []).audit(), [])
