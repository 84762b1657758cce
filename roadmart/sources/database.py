"""Publish tables atomically to a relational database over JDBC.

Executors load staging tables in parallel. A single database transaction then applies them
all, so reporting tools see either the previous state or the new one.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from math import inf
from operator import or_

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from roadmart.runtime import run_concurrently, new_work_folder
from roadmart.sources.filesystem import Folder

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.roadmart.jdbc"


@dataclass(frozen=True)
class TableExport:
    """Rows to upsert into a database table on its primary key `keys`, or to overwrite it if `replace_all` is set.

    Any `required` columns present in `rows` are declared NOT NULL.
    """

    table: str
    rows: DataFrame
    keys: Sequence[str]
    required: Sequence[str] = ()
    replace_all: bool = False


def _quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


def _text_columns(df: DataFrame) -> list[str]:
    return [
        column.name for column in df.schema if isinstance(column.dataType, StringType)
    ]


def _prepare_for_staging(df: DataFrame) -> DataFrame:
    """Encode null strings with flag columns, since some databases reject the typed nulls that Spark sends."""
    text_columns = _text_columns(df)
    flagged_df = df.withColumns(
        {f"{name}_is_set": F.col(name).isNotNull().cast("int") for name in text_columns}
    )
    return flagged_df.fillna("", text_columns)


def _build_constraint_statements(export: TableExport) -> list[str]:
    """Build the statements that add NOT NULL and primary key constraints to a new table."""
    table, keys = export.table, export.keys
    required_columns = [
        name for name in export.rows.columns if name in (*keys, *export.required)
    ]
    not_null_statements = [
        f'ALTER TABLE {table} ALTER COLUMN "{name}" SET NOT NULL'
        for name in required_columns
    ]
    return [
        *not_null_statements,
        f"ALTER TABLE {table} ADD PRIMARY KEY ({_quote_identifiers(keys)})",
    ]


def _build_delete_statements(export: TableExport, staging_table: str) -> list[str]:
    """Build the statements that delete the target rows being replaced by the staged rows."""
    target_table = export.table
    keys = export.keys
    if export.replace_all:
        return [f"DELETE FROM {target_table}"]
    join_condition = " AND ".join(
        f'{staging_table}."{key}" = {target_table}."{key}"' for key in keys
    )
    return [
        f"CREATE INDEX {staging_table}_key ON {staging_table} ({_quote_identifiers(keys)})",
        f"DELETE FROM {target_table} WHERE EXISTS (SELECT 1 FROM {staging_table} WHERE {join_condition})",
    ]


def _build_insert_statement(
    export: TableExport, staging_table: str, distinct: bool
) -> str:
    columns = export.rows.columns
    text_columns = _text_columns(export.rows)
    values = ", ".join(
        (
            f'CASE WHEN "{name}_is_set" = 1 THEN "{name}" END'
            if name in text_columns
            else f'"{name}"'
        )
        for name in columns
    )
    select = "SELECT DISTINCT" if distinct else "SELECT"
    return f"INSERT INTO {export.table} ({_quote_identifiers(columns)}) {select} {values} FROM {staging_table}"


@dataclass(frozen=True)
class Database:
    """Client for the database at a JDBC `url`; `properties` holds settings such as `user` and `password`.

    Rain and snow values are unbounded; `has_infinity` indicates whether the database can store infinite values.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16
    text_type: str = "VARCHAR(32672)"
    has_infinity: bool = True

    def read(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        """Read a table with one partition per predicate."""
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=dict(self.properties)
        )

    def count(self, table: str) -> int:
        """Return a table's row count, computed in the database."""
        with self._transaction() as statement:
            result_set = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
            result_set.next()
            return result_set.getLong(1)

    def has_rows(self, table: str) -> bool:
        """Return whether a table has any rows."""
        with self._transaction() as statement:
            statement.setMaxRows(1)
            return statement.executeQuery(f"SELECT 1 FROM {table}").next()

    def execute(self, statements: Iterable[str]) -> None:
        """Run statements in one transaction."""
        with self._transaction() as statement:
            for sql in statements:
                statement.execute(sql)

    def primary_key(self, table: str) -> set[str]:
        """Return a table's primary key columns."""
        with self._transaction() as statement:
            connection = statement.getConnection()
            metadata = connection.getMetaData()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            result_set = metadata.getPrimaryKeys(
                None, connection.getSchema(), stored_name
            )
            columns = set()
            while result_set.next():
                columns.add(result_set.getString("COLUMN_NAME"))
            return columns

    def publish(self, exports: Sequence[TableExport]) -> dict[str, int]:
        """Apply all exports in one transaction, creating missing tables and deduplicating identical rows.

        Infinite values are written as null if the database cannot store them. Logs a warning and returns
        the number of such rows for each affected table.
        """
        run_id = uuid.uuid4().hex[:8]
        staging_tables = []
        statements = []
        nulled_counts = {}
        try:
            for export in exports:
                staging_table = f"{export.table}_{run_id}"
                staging_df = _prepare_for_staging(export.rows)
                self._write(export.rows.limit(0), export.table, "ignore")
                self._write(staging_df.limit(0), staging_table, "errorifexists")
                staging_tables.append(staging_table)
                key_count, nulled_count = self._stage(
                    staging_df, export.keys, staging_table
                )
                if nulled_count:
                    nulled_counts[export.table] = nulled_count
                    log.warning(
                        "%d rows of %s get null for an infinite value",
                        nulled_count,
                        export.table,
                    )
                if self.has_rows(export.table):
                    statements += _build_delete_statements(export, staging_table)
                # Task retries after an executor is lost can stage the same row twice.
                statements.append(
                    _build_insert_statement(
                        export,
                        staging_table,
                        distinct=self.count(staging_table) > key_count,
                    )
                )
                if not self.primary_key(export.table):
                    statements += _build_constraint_statements(export)
            self.execute(statements)
        finally:
            self.execute(
                f"DROP TABLE {staging_table}" for staging_table in staging_tables
            )
        return nulled_counts

    def _stage(
        self, df: DataFrame, keys: Sequence[str], staging_table: str
    ) -> tuple[int, int]:
        """Load a staging table and return the counts of distinct keys and of rows with an infinity set to null."""
        finite_columns = (
            []
            if self.has_infinity
            else [col.name for col in df.schema if col.dataType == DoubleType()]
        )
        inf_checks = {name: F.abs(name) == inf for name in finite_columns}
        output_df = df.withColumns(
            {name: F.when(~is_inf, F.col(name)) for name, is_inf in inf_checks.items()}
        )
        stats_df = df.agg(
            F.count_distinct(*keys),
            F.count_if(reduce(or_, inf_checks.values(), F.lit(False))),
        )
        return run_concurrently(
            self.spark,
            stats_df.first,
            lambda: self._write(output_df, staging_table, "append"),
        )[0]

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        options = {**self.properties, "numPartitions": str(self.max_connections)}
        if text_columns := _text_columns(df):
            options["createTableColumnTypes"] = ", ".join(
                f"`{name}` {self.text_type}" for name in text_columns
            )
        df.write.jdbc(self.url, table, mode, options)


def get_session_database(spark: SparkSession) -> Database:
    """Return the database configured by `spark.roadmart.jdbc.url`, `.user` and `.password`.

    These settings are optional in local mode, which falls back to a new embedded Derby database.
    It starts no server and is not accessible from other processes.
    """
    settings = {
        name: spark.conf.get(f"{SETTING_PREFIX}.{name}", None)
        for name in ("url", "user", "password")
    }
    if url := settings.pop("url"):
        return Database(
            spark, url, {name: value for name, value in settings.items() if value}
        )
    folder = Folder(spark, new_work_folder(spark, "database"))
    scheme, _, path = folder.uri().partition(":")
    if scheme != "file" or not re.fullmatch(
        r"local(\[.*\])?", spark.sparkContext.master
    ):
        raise RuntimeError(
            f"Set {SETTING_PREFIX}.url to a database that all executors can reach"
        )
    folder.create()
    spark._jvm.System.setProperty("derby.stream.error.file", f"{path}/derby.log")
    return Database(
        spark, f"jdbc:derby:{path}/reporting;create=true", has_infinity=False
    )
