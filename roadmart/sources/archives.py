"""Read and unpack ZIP archives that each contain a gzipped CSV file.

Spark lists the archives and distributes them across tasks, which stream them. Gzip is not splittable, so each
archive is decompressed by a single task; the lines of a large archive are then repartitioned for parallel parsing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.runtime import written
from roadmart.sources.csv_folder import (
    header_validation_columns,
    explode_numbered_lines,
    extract_fields,
    with_field_positions,
)
from roadmart.sources.deliveries import (
    delivery_file_name,
    map_files,
    repartition_files,
    estimate_task_count,
    with_delivery_ids,
)
from roadmart.sources.file_io import UNREADABLE, BadArchiveError, TaskFolder
from roadmart.sources.filesystem import Folder
from roadmart.sources.schemas import SOURCE_FIELDS

UNPACKED = "unpacked"
MISSING_COLUMNS = "missing_columns"

LARGE_MEMBER_BYTES = 4 << 20

INSPECTION_SCHEMA = "file_name string, member_name string, header string, member_bytes bigint, damage string"
LINE_BLOCK_SCHEMA = """
    file_id bigint, station_id bigint, member_name string, positions array<int>, first_row bigint, lines array<string>
"""
UNPACK_RESULT_SCHEMA = """
    file_id bigint, status string, archive_bytes bigint, archive_sha256 string,
    output_path string, output_bytes bigint, output_sha256 string
"""


@dataclass(frozen=True)
class ArchiveFolder:
    """A reader for the archives in the flat folder at `path`."""

    spark: SparkSession
    path: str
    fields: Sequence[str] = SOURCE_FIELDS

    def deliveries(self) -> DataFrame:
        """Return one row per archive, with provenance taken from file system metadata."""
        listing = self.spark.read.format("binaryFile").load(self.path)
        file_name = F.substring_index("path", "/", -1).alias("file_name")
        provenance = F.col("path").alias("source_url"), F.col("modificationTime").alias(
            "downloaded_at"
        )
        return with_delivery_ids(listing.select(file_name, *provenance))

    def rows(self) -> DataFrame:
        """Return one row per data line of every archive whose member is intact and has all required fields."""
        uri = Folder(self.spark, self.path).uri()

        def read_archives(archives: Iterator[dict]) -> Iterator[dict]:
            folder = TaskFolder(uri)
            for archive in archives:
                first_row = -1
                for lines in folder.member_lines(archive["file_name"]):
                    yield {**archive, "first_row": first_row, "lines": lines}
                    first_row += len(lines)

        def read_line_blocks(condition: Column) -> DataFrame:
            usable = with_field_positions(
                self._inspected.filter(condition), self.fields
            )
            return map_files(
                repartition_files(usable, self._tasks), read_archives, LINE_BLOCK_SCHEMA
            )

        is_large = F.col("member_bytes") > LARGE_MEMBER_BYTES
        blocks = read_line_blocks(~is_large)
        if self._inspected.filter(is_large).take(1):
            blocks = blocks.unionByName(
                read_line_blocks(is_large).repartition(
                    self._tasks, "file_id", "first_row"
                )
            )
        data_lines = explode_numbered_lines(blocks).filter(
            F.col("source_row_number") >= 0
        )
        return extract_fields(data_lines, self.fields, "member_name")

    def unusable(self, expected: DataFrame | None = None) -> DataFrame:
        """Return the archives that `rows` skips, each with its `cause`.

        Spark does not list zero-byte files. To also report empty and missing archives, pass an
        `expected` DataFrame with the `file_id` of every expected archive.
        """
        archives = self._inspected
        if expected is not None:
            archives = archives.join(expected.select("file_id"), "file_id", "full")
        read_error = F.when(F.col("file_name").isNull(), UNREADABLE).otherwise(
            F.col("damage")
        )
        cause = F.coalesce(read_error, F.lit(MISSING_COLUMNS)).alias("cause")
        unusable_df = archives.select(
            "*", *header_validation_columns(self.fields)
        ).filter("NOT usable")
        missing_columns = F.when(read_error.isNull(), F.col("missing_columns")).alias(
            "missing_columns"
        )
        return unusable_df.select("file_id", "file_name", cause, missing_columns)

    def unpack(self, archives: DataFrame, csv_folder: str) -> DataFrame:
        """Lazily unpack the given archives, returning a status and checksums for each.

        Files are written when the result is evaluated. Each write is atomic, and task retries are idempotent.
        """
        target = Folder(self.spark, csv_folder)
        target.create()
        source_uri = Folder(self.spark, self.path).uri()
        target_uri = target.uri()
        unpacked_status = UNPACKED

        def unpack_archives(files: Iterator[dict]) -> Iterator[dict]:
            source = TaskFolder(source_uri)
            destination = TaskFolder(target_uri)
            for file in files:
                try:
                    size_and_checksum = destination.write(
                        file["output_path"], source.member_blocks(file["file_name"])
                    )
                except BadArchiveError as error:
                    yield {"file_id": file["file_id"], "status": str(error)}
                else:
                    file["output_bytes"], file["output_sha256"] = size_and_checksum
                    file["archive_bytes"], file["archive_sha256"] = source.checksum(
                        file["file_name"]
                    )
                    yield {**file, "status": unpacked_status}

        files_df = archives.select(
            "file_id", "file_name", delivery_file_name("csv").alias("output_path")
        )
        return map_files(
            repartition_files(files_df, self._tasks),
            unpack_archives,
            UNPACK_RESULT_SCHEMA,
        )

    @cached_property
    def _tasks(self) -> int:
        return estimate_task_count(self.spark, self.path)

    @cached_property
    def _inspected(self) -> DataFrame:
        """Each archive's member and header, or its read error in `damage`. Corruption may only show at the last byte."""
        uri = Folder(self.spark, self.path).uri()

        def inspect_archives(archives: Iterator[dict]) -> Iterator[dict]:
            folder = TaskFolder(uri)
            for archive in archives:
                try:
                    member_name, header, size = folder.inspect_member(
                        archive["file_name"]
                    )
                    yield {
                        **archive,
                        "member_name": member_name,
                        "header": header,
                        "member_bytes": size,
                    }
                except BadArchiveError as error:
                    yield {**archive, "damage": str(error)}

        files_df = repartition_files(self.deliveries().select("file_name"), self._tasks)
        return written(
            with_delivery_ids(map_files(files_df, inspect_archives, INSPECTION_SCHEMA))
        )
