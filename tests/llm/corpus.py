"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Names that the operators use for their internal and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "data",
    "number",
    "length",
    "size",
    "start",
    "offset",
    "score",
    "label",
    "kept",
    "spans",
    "fingerprint",
    "id_hash",
    "text_hash",
    "weight",
    "words",
    "bucket",
    "group_size",
    "_salt",
    "_word",
    "_bits",
    "odd.name",
)
SYLLABLES = ("ka", "lo", "mi", "nu", "pre", "sto", "é", "ßa", "zi", "tor", "un", "ve")


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    source: str | None = "web"


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_docs(texts: Iterable[str | None], start_id: int = 1000) -> list[Doc]:
    return [Doc(doc_id, text) for doc_id, text in enumerate(texts, start_id)]


def make_edge_case_docs() -> list[Doc]:
    """Build edge-case documents.

    Covers nulls in every column, blank and very long texts, duplicate rows and IDs, and one text
    shared by a third of the rows.
    """
    rng = random.Random(7)
    common_text = generate_text(rng, 90)
    duplicate_text = generate_text(rng, 120)
    sources = ["web"] * 4 + ["Books", "news", "ärchiv", "", None]
    regular_docs = [
        Doc(doc_id, generate_text(rng, rng.randint(1, 200)), rng.choice(sources))
        for doc_id in range(40)
    ]
    return [
        *regular_docs,
        *[Doc(doc_id, common_text, rng.choice(sources)) for doc_id in range(100, 130)],
        *[Doc(200, duplicate_text)] * 3,
        Doc(200, generate_text(rng, 50), "news"),
        Doc(None, duplicate_text, None),
        *[Doc(None, generate_text(rng, 30))] * 2,
        Doc(-5, None, "hollow"),
        Doc(201, None, None),
        Doc(202, ""),
        Doc(203, " \t\r\n\x0b\x0c"),
        Doc(204, "One"),
        Doc(
            205,
            "  ÉCLAIR\u00a0İstanbul \u212a 😀\x00 x\u2003y\x1cz e\u0301 \u0301a ΟΔΟΣ it's 2024!?\n",
        ),
        Doc(2**62, generate_text(rng, 30_000), "Books"),
    ]


def write_table(folder: Path, name: str, table: pa.Table, num_files: int = 3) -> str:
    """Write a dataset as several Parquet files, adding extra columns to test for name collisions."""
    for column in CONFLICTING_COLUMNS:
        if column not in table.column_names:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
    (folder / f"{name}.parquet").mkdir(parents=True)
    for part in range(num_files):
        row_indices = pa.array(range(part, len(table), num_files), pa.int64())
        pq.write_table(
            table.take(row_indices), folder / f"{name}.parquet" / f"part-{part}.parquet"
        )
    return str(folder)


def write_docs(folder: Path, docs: Iterable[Doc], num_files: int = 3) -> str:
    schema = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    rows = [
        doc._asdict() | {"n_chars": doc.text and len(doc.text) or None} for doc in docs
    ]
    table = pa.Table.from_pylist(rows, pa.schema({**schema, "n_chars": pa.int64()}))
    return write_table(folder, "documents", table, num_files)


def write_labels(folder: Path, labels: Iterable[tuple[int | None, int | None]]) -> str:
    rows = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in labels]
    return write_table(
        folder,
        "labels",
        pa.Table.from_pylist(rows, pa.schema({"doc_id": "int64", "quality": "int32"})),
    )


def make_docs_df(
    spark: SparkSession, folder: Path, docs: Iterable[Doc], num_files: int = 3
) -> DataFrame:
    return spark.read.parquet(
        f"{write_docs(folder, docs, num_files)}/documents.parquet"
    )


def read_sample_docs(data_dir: str) -> list[Doc]:
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=list(Doc._fields))
    return [Doc(**row) for row in table.to_pylist()]
