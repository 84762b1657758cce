"""Split WARC files into records and hash them, tolerating corrupt files.

Files are either uncompressed or have one gzip member per record. Every byte belongs to exactly one row:
unparseable bytes get their own row, which extends to the next possible record start. Files are read as streams.
"""

from __future__ import annotations

import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roadmart.sources.file_io import TaskFolder
from roadmart.sources.filesystem import Folder

BLOCK_BYTES = 1 << 14
HEADER_BYTES = 1 << 16
RECORDS_PER_BATCH = 10_000
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
RECORD_START = re.compile(VERSION_LINE.pattern + b"|" + GZIP_MAGIC)
MAX_RECORD_START_BYTES = len(b"WARC/0.18\r\n")

RECORD_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)


def _parse_header(head: bytes) -> tuple[dict[str, str], int]:
    """Return the fields and size of the WARC header at the start of `head`, or `({}, 0)` if there is none."""
    size = head.find(BLANK_LINE)
    if size < 0 or not VERSION_LINE.match(head):
        return {}, 0
    lines = (
        line.partition(":")
        for line in head[:size].decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, size + len(
        BLANK_LINE
    )


def _read_plain_record(
    file: BinaryIO, start: int, file_size: int
) -> tuple[int, dict[str, str]] | None:
    fields, header_size = _parse_header(file.read(HEADER_BYTES))
    if not re.fullmatch(r"[0-9]{1,18}", length := fields.get("content-length", "")):
        return None
    file.seek(min(start + header_size + int(length), file_size))
    return (file.tell(), fields) if file.read(len(BLANK_LINE)) == BLANK_LINE else None


def _read_gzip_record(file: BinaryIO) -> tuple[int, dict[str, str]] | None:
    decompressor = zlib.decompressobj(wbits=31)
    head = b""
    try:
        while not decompressor.eof and (block := file.read(BLOCK_BYTES)):
            head += decompressor.decompress(block)[: HEADER_BYTES - len(head)]
    except zlib.error:
        return None
    return (
        (file.tell() - len(decompressor.unused_data), _parse_header(head)[0])
        if decompressor.eof
        else None
    )


def _find_next_record_start(file: BinaryIO, after: int, file_size: int) -> int:
    for start in range(after + 1, file_size, BLOCK_BYTES):
        file.seek(start)
        if match := RECORD_START.search(
            file.read(BLOCK_BYTES + MAX_RECORD_START_BYTES)
        ):
            return start + match.start()
    return file_size


def split_records(
    file: BinaryIO,
) -> Iterator[tuple[int, int, bytes, str | None, str | None]]:
    """Yield each record's offset, stored length, SHA-256, ID and target URI. An empty file yields one zero-length row."""
    start, file_size = 0, file.seek(0, io.SEEK_END)
    while True:
        file.seek(start)
        is_gzip = file.read(len(GZIP_MAGIC)) == GZIP_MAGIC
        file.seek(start)
        record = (
            _read_gzip_record(file)
            if is_gzip
            else _read_plain_record(file, start, file_size)
        )
        end, fields = record or (_find_next_record_start(file, start, file_size), {})
        digest = hashlib.sha256()
        file.seek(start)
        for offset in range(start, end, BLOCK_BYTES):
            digest.update(file.read(min(BLOCK_BYTES, end - offset)))
        yield start, end - start, digest.digest(), fields.get(
            "warc-record-id"
        ), fields.get("warc-target-uri")
        if (start := end) >= file_size:
            return


def _record_batches(
    replica: str | None, archive: str | None, file: BinaryIO
) -> Iterator[pa.RecordBatch]:
    records = ((replica, archive, *record) for record in split_records(file))
    while batch := list(islice(records, RECORDS_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*batch)], schema=RECORD_SCHEMA
        )


def hash_contents(files: DataFrame) -> DataFrame:
    """Hash the records of files given as `replica`, `archive` and binary `content`. Null content is treated as empty."""

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for replica, archive, content in zip(*batch.columns):
                yield from _record_batches(
                    replica.as_py(), archive.as_py(), io.BytesIO(content.as_py())
                )

    return files.select("replica", "archive", "content").mapInArrow(
        hash_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def hash_folders(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Hash the records of `*.warc` and `*.warc.gz` files under each replica's folder. `archive` is the relative path."""
    folder_uris = {
        replica: Folder(spark, path).uri() for replica, path in replicas.items()
    }
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    listings = [
        reader.load(uri).select(
            F.lit(replica).alias("replica"),
            F.substr("path", F.lit(len(uri) + 2)).alias("archive"),
        )
        for replica, uri in folder_uris.items()
    ]

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for replica, archive in zip(*batch.to_pydict().values()):
                with TaskFolder(folder_uris[replica]).open(archive) as file:
                    yield from _record_batches(replica, archive, file)

    return reduce(DataFrame.union, listings).mapInArrow(
        hash_partition, from_arrow_schema(RECORD_SCHEMA)
    )
