"""Read CSV files with headers by column name, preserving each row's position in its file.

Each file is divided into fixed-size splits; a compressed file is a single split. A first pass reads each file's
header and counts the lines in every split but the last. Only this metadata is materialized. Each task uses it to
number the lines in its own splits, so no lines are shuffled or copied. Spark's text reader cannot do this because
its split boundaries depend on the executors available at the time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadmart.functions import csv_text
from roadmart.functions.text import null_if_token
from roadmart.operators.columns import with_column_once
from roadmart.operators.sequences import preceding_rows_frame, cumulative_frame
from roadmart.runtime import written
from roadmart.sources.deliveries import BYTES_PER_TASK, map_files, with_delivery_ids
from roadmart.sources.file_io import CODECS, BadArchiveError, TaskFolder
from roadmart.sources.schemas import SOURCE_FIELDS

SPLIT_SCHEMA = "file_name string, folder string, name string, start bigint, end bigint, first_line string, lines bigint"
LINE_BLOCK_SCHEMA = "file_id bigint, station_id bigint, positions array<int>, first_row bigint, lines array<string>"


def with_field_positions(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace `header` with the `positions` of the fields, dropping rows whose header is missing any field."""
    parsed_df = df.withColumn("header", csv_text.split_fields(F.col("header")))
    positions = F.array(
        *[csv_text.find_field_index(F.col("header"), name) for name in fields]
    )
    # Nulls sort first, so checking the first element is enough.
    has_all_fields = F.sort_array("positions")[0].isNotNull()
    return (
        with_column_once(parsed_df, "positions", positions)
        .filter(has_all_fields)
        .drop("header")
    )


def explode_numbered_lines(blocks_df: DataFrame) -> DataFrame:
    """Explode `lines` into one row per line, with `source_row_number` starting at `first_row`."""
    lines_df = blocks_df.select("*", F.posexplode("lines").alias("place", "line"))
    row_number = F.col("first_row") + F.col("place").cast("long")
    return lines_df.withColumn("source_row_number", row_number).drop(
        "lines", "place", "first_row"
    )


def extract_fields(
    lines_df: DataFrame, fields: Sequence[str], *id_columns: str
) -> DataFrame:
    """Extract the fields at `positions` from each `line` without trimming, converting null tokens to null."""
    cells_df = lines_df.withColumn("cells", csv_text.split_fields(F.col("line")))
    field_cells = {
        name: F.get("cells", F.col("positions")[index])
        for index, name in enumerate(fields)
    }
    unquoted_df = cells_df.withColumns(
        {name: csv_text.unquote(cell) for name, cell in field_cells.items()}
    )
    values = [null_if_token(F.col(name)).alias(name) for name in fields]
    return unquoted_df.select(
        "file_id", "source_row_number", "station_id", *id_columns, *values
    )


def split_header_and_lines(files_df: DataFrame, text_column: str) -> DataFrame:
    """Split a column of file contents into `header` and data `lines`, dropping the original column."""
    lines = F.col("lines")
    df = with_column_once(
        files_df, "lines", csv_text.extract_non_blank_lines(F.col(text_column))
    ).drop(text_column)
    return df.withColumns(
        {"header": F.get(lines, 0), "lines": F.slice(lines, 2, F.size(lines))}
    )


def header_validation_columns(fields: Sequence[str] = SOURCE_FIELDS) -> list[Column]:
    """Return the `usable`, `missing_columns` and `extra_columns` expressions for the `header` column."""
    names = csv_text.column_names(F.col("header"))
    missing = csv_text.format_missing_columns(names, fields)
    return [
        (missing == "").alias("usable"),
        missing.alias("missing_columns"),
        csv_text.format_extra_columns(names, fields).alias("extra_columns"),
    ]


def file_listing(binary_files_df: DataFrame) -> DataFrame:
    """Select file names, paths and sizes from Spark's `binaryFile` source without reading file contents."""
    return binary_files_df.select("_metadata.file_name", "path", "length")


@dataclass(frozen=True)
class CsvFiles:
    """Reader for plain or compressed CSV files in a `file_listing`. `split_bytes` does not affect the results."""

    listing: DataFrame
    fields: Sequence[str] = SOURCE_FIELDS
    split_bytes: int = BYTES_PER_TASK

    @classmethod
    def at(cls, spark: SparkSession, path: str, **options) -> CsvFiles:
        """Create a reader for a flat folder or a single file."""
        return cls(file_listing(spark.read.format("binaryFile").load(path)), **options)

    def rows(self) -> DataFrame:
        """Return one row per data line from every file that has all required fields."""

        def read_splits(splits: Iterator[dict]) -> Iterator[dict]:
            get_folder = cache(TaskFolder)
            for split in splits:
                first_row = split["lines_before"] - 1
                for lines in get_folder(split["folder"]).lines(
                    split["name"], split["start"], split["end"]
                ):
                    yield {**split, "first_row": first_row, "lines": lines}
                    first_row += len(lines)

        blocks_df = map_files(
            self._spread(with_field_positions(self._splits, self.fields)),
            read_splits,
            LINE_BLOCK_SCHEMA,
        )
        return extract_fields(
            explode_numbered_lines(blocks_df).filter(F.col("source_row_number") >= 0),
            self.fields,
        )

    def unusable(self, expected_df: DataFrame | None = None) -> DataFrame:
        """Return the files that `rows` skips, with their missing columns (all, for a corrupt compressed file).

        Spark ignores zero-byte files. To report empty and missing files too, pass the expected
        `file_id` values in `expected_df`.
        """
        headers_df = self._splits.groupBy("file_id", "file_name").agg(
            F.max("header").alias("header")
        )
        if expected_df is not None:
            headers_df = headers_df.join(
                expected_df.select("file_id"), "file_id", "full"
            )
        return headers_df.select(
            "file_id", "file_name", *header_validation_columns(self.fields)
        ).filter("NOT usable")

    def _spread(self, splits_df: DataFrame) -> DataFrame:
        return splits_df.repartition(self._tasks, "file_name", "start")

    @cached_property
    def _tasks(self) -> int:
        (total_bytes,) = self.listing.agg(F.sum("length")).first()
        return max(
            self.listing.sparkSession.sparkContext.defaultParallelism,
            (total_bytes or 0) // BYTES_PER_TASK,
        )

    @cached_property
    def _splits(self) -> DataFrame:
        """One row per split, with its file's `header` and its line offset in `lines_before`."""

        def scan_splits(splits: Iterator[dict]) -> Iterator[dict]:
            get_folder = cache(TaskFolder)
            for split in splits:
                blocks = get_folder(split["folder"]).lines(
                    split["name"], split["start"], split["end"]
                )
                try:
                    first_block = next(blocks, [])
                    needs_full_scan = (
                        split["compressed"] or split["end"] < split["length"]
                    )
                    line_count = (
                        len(first_block) + sum(map(len, blocks))
                        if needs_full_scan
                        else None
                    )
                except BadArchiveError:
                    first_block, line_count = [], None
                yield {
                    **split,
                    "first_line": next(iter(first_block), None),
                    "lines": line_count,
                }

        name = F.substring_index("path", "/", -1)
        is_compressed = F.substring_index(name, ".", -1).isin(*CODECS)
        last_byte = F.when(is_compressed, 0).otherwise(
            F.greatest(F.col("length") - 1, F.lit(0))
        )
        splits_df = self.listing.select(
            "file_name",
            "length",
            F.left("path", F.length("path") - F.length(name) - 1).alias("folder"),
            name.alias("name"),
            is_compressed.alias("compressed"),
            F.explode(F.sequence(F.lit(0), last_byte, F.lit(self.split_bytes))).alias(
                "start"
            ),
        ).withColumn("end", F.col("start") + self.split_bytes)

        file_window = Window.partitionBy("folder", "name").orderBy("start")
        window_columns = {
            "header": F.first("first_line", ignorenulls=True).over(
                cumulative_frame(file_window)
            ),
            "lines_before": F.coalesce(
                F.sum("lines").over(preceding_rows_frame(file_window)), F.lit(0)
            ),
        }
        scanned_df = map_files(
            self._spread(splits_df), scan_splits, SPLIT_SCHEMA
        ).withColumns(window_columns)
        return written(with_delivery_ids(scanned_df).drop("first_line", "lines"))
