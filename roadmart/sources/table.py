"""Tables as plain Parquet folders, which any tool can read: `<table>/period=2024-01-01/part-....parquet`."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from functools import cached_property
from operator import ge, le

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadmart.functions.times import timestamp_ntz_lit
from roadmart.runtime import (
    HIGH_COMPRESSION_CODEC,
    parquet_writer,
    create_small_dataframe,
    unsorted_writes,
)
from roadmart.sources.filesystem import Folder
from roadmart.sources.swap import DirectorySwap

# Holds each row's time truncated to the start date of its month, week or day.
PARTITION_COLUMN = "period"
PARTITION_GRAINS = {
    "month": timedelta(days=31),
    "week": timedelta(weeks=1),
    "day": timedelta(days=1),
}

# Approximate number of partitions a task can write to before its files get too small.
PERIODS_PER_TASK = 4

# Parquet readers skip files whose names start with an underscore.
METADATA_FILE = "_notes.json"


def period_of(part: str) -> str:
    """Extract the partition value, as an ISO date, from a partition name or relative file path."""
    return part.removeprefix(f"{PARTITION_COLUMN}=").partition("/")[0]


@dataclass(frozen=True, eq=False)
class Table:
    """A single-writer Parquet table at `path`. An interrupted write loses no rows (see `DirectorySwap`).

    If `schema` is set, rows are cast to it and the table reads as empty before its first write.
    If `time_column` is set, rows are partitioned by its month, week or day, according to `grain`.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    time_column: Column | str | None = None
    grain: str = "month"
    notes: dict = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return self._folder().exists()

    def stored_notes(self) -> dict:
        """Return the last write's metadata. `filling` is a generation ID that changes only on a full overwrite."""
        folder = self._folder()
        metadata = (
            json.loads(folder.read_text(METADATA_FILE))
            if folder.contains(METADATA_FILE)
            else {}
        )
        if not metadata and self.parts():
            raise ValueError(
                f"{self.path} holds files that were not written as this table"
            )
        if metadata.get("grain", self.grain) != self.grain:
            raise ValueError(
                f"{self.path} is filed by {metadata['grain']}, not by {self.grain}"
            )
        return metadata

    def with_notes(self, **notes: object) -> Table:
        """Return a copy that commits the given metadata, such as a micro-batch ID, with its next write."""
        return replace(self, notes=notes)

    def parts(self) -> list[str]:
        """List the partition names, or the file names if the table is unpartitioned."""
        return [
            name for name in self._folder().names() if not name.startswith(("_", "."))
        ]

    def parts_for(self, rows: DataFrame) -> list[str]:
        """List the existing partitions that `rows` map to."""
        parts = self.parts()
        periods = self.periods_of(rows) if parts else ()
        return [part for part in parts if period_of(part) in periods]

    def periods_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of `rows`. The result is bounded by the number of calendar periods."""
        return {
            str(period)
            for (period,) in rows.select(self._period(self.time_column))
            .distinct()
            .collect()
        }

    def scan(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions or files, including the partition column."""
        schema = self._schema(self.stored_notes())
        if schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        if self.time_column is not None:
            schema.add(PARTITION_COLUMN, "date")
        paths = (
            [self.path] if parts is None else [f"{self.path}/{part}" for part in parts]
        )
        if not paths or not self.exists():
            return create_small_dataframe(self.spark, schema, [])
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def between(self, start: datetime | None, end: datetime | None) -> DataFrame:
        """Scan the rows between two optional, inclusive wall-clock times, with partition pruning."""
        df = self.scan()
        time_col = (
            F.col(self.time_column)
            if isinstance(self.time_column, str)
            else self.time_column
        )
        for bound, compare in ((start, ge), (end, le)):
            if bound is not None:
                bound_lit = timestamp_ntz_lit(bound)
                df = df.filter(
                    compare(F.col(PARTITION_COLUMN), self._period(bound_lit))
                    & compare(time_col, bound_lit)
                )
        return df

    def read(self) -> DataFrame:
        """Read all rows, without the partition column."""
        return self.scan().drop(PARTITION_COLUMN)

    def file(self) -> Column:
        """Return each scanned row's relative file path, in the format `scan` and `replace` expect."""
        return F.substring_index(
            "_metadata.file_path", "/", -1 if self.time_column is None else -2
        )

    def needs_gathering(self, span: timedelta) -> bool:
        """Return whether unsorted rows covering `span` need repartitioning to avoid too many small files."""
        return span > PERIODS_PER_TASK * PARTITION_GRAINS[self.grain]

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Range-partition rows by time so each file covers a short interval. A hash salt spreads hot timestamps."""
        if self.time_column is None:
            return rows
        return rows.repartitionByRange(self.time_column, F.xxhash64(*rows.columns[:2]))

    def overwrite(self, rows: DataFrame, gather: bool = True) -> None:
        """Overwrite the table. Pass `gather=False` to skip repartitioning if rows are already ordered by time."""
        self._write(self.gathered(rows) if gather else rows, self.parts(), {})

    def append(self, rows: DataFrame) -> None:
        """Append rows without reading or rewriting existing data."""
        self.replace([], self.gathered(rows))

    def replace(
        self,
        parts: Collection[str],
        rows: DataFrame | None,
        staging_table: Table | None = None,
    ) -> None:
        """Replace the given partitions or files with `rows` and a staging table's files, without repartitioning."""
        self._write(rows, parts, self.stored_notes(), staging_table)

    @contextmanager
    def draft(self) -> Iterator[Table]:
        """Yield an empty, temporary staging table with the same layout. Its files can be moved in without a rewrite."""
        schema = self._schema(self.stored_notes())
        with self._swap.scratch() as path:
            yield replace(self, path=path, schema=schema.toDDL() if schema else None)

    def overwrite_with_draft(self, staging_table: Table) -> None:
        """Overwrite the table with the files of a staging table."""
        self._write(None, self.parts(), {}, staging_table)

    def leftovers(self) -> list[str]:
        """List the sibling directories that hold replaced files. These are never read."""
        return self._swap.leftovers()

    def _write(
        self,
        rows: DataFrame | None,
        replaced: Collection[str],
        prev_metadata: dict,
        staging_table: Table | None = None,
    ) -> None:
        schema = (
            self._schema(prev_metadata)
            or (
                staging_table.read() if rows is None else rows.drop(PARTITION_COLUMN)
            ).schema
        )
        generation_id = prev_metadata.get("filling") or uuid.uuid4().hex
        metadata = {
            **self.notes,
            "schema": schema.toNullable().jsonValue(),
            "grain": self.grain,
            "filling": generation_id,
        }
        with self._swap.staging([*replaced, METADATA_FILE]) as staging_path:
            folder = Folder(self.spark, staging_path)
            if rows is not None:
                self._save(rows, schema, staging_path)
            if staging_table is not None:
                for part in staging_table.parts():
                    staging_table._swap.target.merge(part, folder)
            folder.add_text(METADATA_FILE, json.dumps(metadata))

    def _save(self, rows: DataFrame, schema: StructType, path: str) -> None:
        typed_df = rows.selectExpr(
            *[
                f"CAST(`{column.name}` AS {column.dataType.simpleString()})"
                for column in schema
            ]
        )
        partition_cols = (
            {}
            if self.time_column is None
            else {PARTITION_COLUMN: self._period(self.time_column)}
        )
        with unsorted_writes(rows.sparkSession):
            parquet_writer(typed_df.withColumns(partition_cols)).partitionBy(
                list(partition_cols)
            ).save(path, compression=HIGH_COMPRESSION_CODEC)

    @cached_property
    def _swap(self) -> DirectorySwap:
        return DirectorySwap(self.spark, self.path)

    def _folder(self) -> Folder:
        self._swap.finish()
        return self._swap.target

    def _period(self, time_col: Column | str) -> Column:
        day = F.to_date(time_col)
        return day if self.grain == "day" else F.trunc(day, self.grain)

    def _schema(self, notes: dict) -> StructType | None:
        """Return the declared schema, or else the one in the metadata, which exists even for an empty table."""
        if self.schema:
            return StructType.fromDDL(self.schema)
        return StructType.fromJson(notes["schema"]) if notes else None


def materialize(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    table = Table(rows.sparkSession, path)
    table.overwrite(rows)
    return table.read()
