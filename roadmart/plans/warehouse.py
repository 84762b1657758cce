"""Table definitions and storage locations for a warehouse."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadmart.models import marts, star
from roadmart.models.feed import QUARANTINE_SCHEMA
from roadmart.operators.table_merge import compact
from roadmart.sources import schemas
from roadmart.sources.quarantine import Quarantine
from roadmart.sources.table import PARTITION_COLUMN, Table

LAYERS = ("files", "raw", "staging", "analytics", "quality", "reports")

# Matches SQL string literals and comments.
SQL_LITERAL_OR_COMMENT_PATTERN = (
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--.*|/\*(?s:.*?)\*/"""
)


class Warehouse:
    """The tables and files stored under `root`. Each table is created on its first write.

    `grain` is the partition granularity of the raw and fact tables: month, week or day. Loads and queries
    rely on partition pruning, so use daily partitions once a month holds many terabytes.
    """

    def __init__(self, spark: SparkSession, root: str, grain: str = "month"):
        self.spark = spark
        self.root = root
        self.tables: dict[str, Table] = {}
        self.unpacked_folder = f"{root}/unpacked"
        self.quarantine = Quarantine(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)

        self.manifest = self._table("files", "file_manifest", schemas.MANIFEST_SCHEMA)
        self.acquisitions = self._table("files", "acquisitions")
        self.unusable_files = self._table("files", "unusable_files")

        self.raw = self._table(
            "raw",
            "traffic_observations",
            schemas.OBSERVATIONS_SCHEMA,
            "observed_at",
            grain,
        )
        self.runs = self._table("raw", "pipeline_runs", schemas.RUNS_SCHEMA)
        self.checks = self._table("raw", "data_quality_results", schemas.CHECKS_SCHEMA)
        self.marks = self._table(
            "raw", "pipeline_watermarks", schemas.WATERMARKS_SCHEMA
        )

        self.fact = self._table("analytics", star.FACT, None, "observed_at", grain)
        self.dim_date = self._table("analytics", star.DIM_DATE)
        self.dim_weather = self._table("analytics", star.DIM_WEATHER)
        self.hourly_mart = self._table("analytics", marts.HOURLY_MART)
        self.weather_mart = self._table("analytics", marts.WEATHER_MART)
        self.congestion_mart = self._table("analytics", marts.CONGESTION_MART)

        self.test_results = self._table("quality", "test_results")
        self.test_summary = self._table("quality", "test_summary")

        self.load_summaries = self._table("reports", "load_summaries")
        self.run_summary = self._table("reports", "run_summary")
        self.dashboard = self._table("reports", "dashboard")
        self.gauges = self._table("reports", "gauges")

    def _table(self, layer: str, name: str, *table_args: str | None) -> Table:
        self.tables[name] = Table(
            self.spark, f"{self.root}/{layer}/{name}", *table_args
        )
        return self.tables[name]

    def read(
        self, name: str, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read a table or the staging view by name.

        The optional, inclusive bounds filter the raw table, staging view and fact table by event time and
        prune partitions outside that range. Filtering on their `period` column also prunes partitions.
        """
        if name == star.STAGING:
            return star.stg_observations(self.raw.between(start, end), PARTITION_COLUMN)
        table = self.tables[name]
        return table.scan() if table.time_column is None else table.between(start, end)

    def register_views(
        self, *names: str, start: datetime | None = None, end: datetime | None = None
    ) -> None:
        """Register the result of `read` for each name as a temporary view, valid until the table's next write."""
        for name in names:
            self.read(name, start, end).createOrReplaceTempView(name)

    def sql(
        self, statement: str, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Run Spark SQL against the tables exposed by `read`. Names may be qualified by layer: `raw.pipeline_runs`."""
        readable_names = [
            star.STAGING,
            *[
                name
                for name, table in self.tables.items()
                if table.schema or table.exists()
            ],
        ]
        name_pattern = "|".join(readable_names)
        referenced_names = set(
            re.findall(
                rf"\b({name_pattern})\b",
                re.sub(SQL_LITERAL_OR_COMMENT_PATTERN, " ", statement.lower()),
            )
        )
        self.register_views(*referenced_names, start=start, end=end)
        # Temporary views cannot be schema-qualified, so strip the layer prefix from table names.
        layer_pattern = rf"\b(?:{'|'.join(LAYERS)})\.(?=(?:{name_pattern})\b)"
        return self.spark.sql(
            re.sub(
                rf"({SQL_LITERAL_OR_COMMENT_PATTERN})|{layer_pattern}",
                r"\1",
                statement,
                flags=re.IGNORECASE,
            )
        )

    def load_tables(self) -> list[Table]:
        """Return the tables that every load adds files to."""
        return [
            self.raw,
            self.runs,
            self.checks,
            self.manifest,
            self.unusable_files,
            self.load_summaries,
        ]

    def compact(self) -> None:
        """Compact the small files that frequent loads leave in incrementally written tables."""
        for table in (*self.load_tables(), self.fact):
            compact(table)
