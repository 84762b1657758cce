"""Declarative data tests, evaluated together.

Each table is scanned once. Every row emits the values its tests need, and a single aggregation
counts them by test and value. Relationship tests send the parent keys through the same
aggregation, which avoids large joins and partially aggregates hot keys before the shuffle.
A large materialized table gets one extra narrow scan per uniqueness test, which shuffles mostly hashes.
The first scan supplies its row count, and the values are re-read only if there are duplicate hashes.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from roadmart.operators.joins import join_lookup, estimate_fits_broadcast
from roadmart.operators.uniqueness import find_duplicate_values
from roadmart.runtime import create_small_dataframe

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"


@dataclass(frozen=True)
class DataTest:
    """A data test on one or more columns of the table named by `model`."""

    kind: str
    model: str
    columns: tuple[str, ...]
    values: tuple = ()
    parent: tuple[str, str] | None = None


def not_null(model: str, column: str) -> DataTest:
    """Declare a test that counts one failure per row where the column is null."""
    return DataTest(NOT_NULL, model, (column,))


def unique(model: str, *columns: str) -> DataTest:
    """Declare a test that counts one failure per duplicated combination of non-null values."""
    return DataTest(UNIQUE, model, columns)


def accepted_values(model: str, column: str, values: Sequence) -> DataTest:
    """Declare a test that counts one failure per distinct non-null value not in `values`."""
    return DataTest(ACCEPTED_VALUES, model, (column,), values=tuple(values))


def relationships(model: str, column: str, parent: str, parent_key: str) -> DataTest:
    """Declare a test that counts one failure per row whose non-null foreign key is missing from the parent."""
    return DataTest(RELATIONSHIPS, model, (column,), parent=(parent, parent_key))


def find_orphan_rows(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows whose non-null foreign key is missing from the materialized parent."""
    parent_keys_df = parent_df.select(F.col(parent_key).alias(column))
    return join_lookup(
        child_df.filter(F.col(column).isNotNull()),
        parent_keys_df,
        [column],
        "left_anti",
    )


def _serialize_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Serialize the columns into one string key for equality comparison, or null if any of them is null."""
    timestamp_columns = {
        field.name for field in df.schema if field.dataType == TimestampType()
    }
    parts = [
        (F.unix_micros(name) if name in timestamp_columns else F.col(name)).cast(
            "string"
        )
        for name in columns
    ]
    length_prefixed = [
        F.concat(F.octet_length(part), F.lit(":"), part) for part in parts[:-1]
    ]
    return F.concat(*length_prefixed, parts[-1])


def _candidate_value(df: DataFrame, test: DataTest) -> Column:
    """Return the value a row contributes to a test, or null if the row cannot fail it."""
    column = F.col(test.columns[0])
    if test.kind == NOT_NULL:
        return F.when(column.isNull(), "")
    if test.kind == ACCEPTED_VALUES:
        return F.when(~column.isin(*test.values), _serialize_key(df, test.columns))
    return _serialize_key(df, test.columns)


def _build_probe(test_id: int, value: Column, from_parent: bool) -> Column:
    return F.struct(
        F.lit(test_id).alias("test"),
        value.alias("value"),
        F.lit(from_parent).alias("from_parent"),
    )


def _extract_probes(
    table_name: str,
    df: DataFrame,
    tests: Sequence[DataTest],
    deferred_ids: Collection[int],
) -> DataFrame:
    """Explode each row into its test values. Rows that pass all row-level tests emit no probes for those tests.

    Deferred tests get a constant value, so the aggregation only counts their rows.
    """
    key_probes, row_probes, violations = [], [], []
    for test_id, test in enumerate(tests):
        if test.model == table_name:
            value = F.lit("") if test_id in deferred_ids else _candidate_value(df, test)
            is_row_level = test.kind in (NOT_NULL, ACCEPTED_VALUES)
            (row_probes if is_row_level else key_probes).append(
                _build_probe(test_id, value, False)
            )
            violations += [value] if is_row_level else []
        if test.parent and test.parent[0] == table_name:
            key_probes.append(
                _build_probe(test_id, _serialize_key(df, test.parent[1:]), True)
            )
    has_violation = F.coalesce(*violations, F.lit(None)).isNotNull()
    return df.select(
        F.inline(
            F.when(has_violation, F.array(*key_probes, *row_probes)).otherwise(
                F.array(*key_probes)
            )
        )
    )


def _value_counts(
    tables: Mapping[str, DataFrame],
    tests: Sequence[DataTest],
    deferred_ids: Collection[int],
) -> DataFrame:
    table_names = {test.model for test in tests} | {
        test.parent[0] for test in tests if test.parent
    }
    probe_dfs = [
        _extract_probes(name, tables[name], tests, deferred_ids)
        for name in sorted(table_names)
    ]
    return (
        reduce(DataFrame.unionByName, probe_dfs)
        .filter(F.col("value").isNotNull())
        .groupBy("test", "value")
        .agg(
            F.count_if(~F.col("from_parent")).alias("rows"),
            F.bool_or("from_parent").alias("has_parent"),
        )
    )


def _count_failures(value_counts_df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Count `failures` and `failing_rows` for each failing test."""

    def is_test_kind(*kinds: str) -> Column:
        return F.col("test").isin(
            [test_id for test_id, test in enumerate(tests) if test.kind in kinds]
        )

    row_count = F.col("rows")
    return (
        value_counts_df.filter(
            F.when(is_test_kind(UNIQUE), row_count > 1).otherwise(~F.col("has_parent"))
        )
        .groupBy("test")
        .agg(
            F.sum(
                F.when(is_test_kind(UNIQUE, ACCEPTED_VALUES), 1).otherwise(row_count)
            ).alias("failures"),
            F.sum(row_count).alias("failing_rows"),
        )
    )


def _with_deferred_failures(
    totals_df: DataFrame,
    tables: Mapping[str, DataFrame],
    tests: Sequence[DataTest],
    deferred_ids: Collection[int],
) -> DataFrame:
    """Run the deferred uniqueness tests and replace their placeholder totals (table row counts) with the results."""
    totals = totals_df.collect()
    completed_totals = [
        total.asDict() for total in totals if total["test"] not in deferred_ids
    ]
    row_counts = {
        total["test"]: total["failing_rows"]
        for total in totals
        if total["test"] in deferred_ids
    }
    result_dfs = [
        create_small_dataframe(
            totals_df.sparkSession, totals_df.schema, completed_totals
        )
    ]
    for test_id, row_count in row_counts.items():
        df = tables[tests[test_id].model]
        duplicates_df = find_duplicate_values(
            df, _serialize_key(df, tests[test_id].columns), row_count
        )
        result_dfs.append(
            _count_failures(
                duplicates_df.withColumns(
                    {"test": F.lit(test_id), "has_parent": F.lit(False)}
                ),
                tests,
            )
        )
    return reduce(DataFrame.unionByName, result_dfs)


def run_checks(
    tables: Mapping[str, DataFrame], tests: Sequence[DataTest], stored: bool = False
) -> DataFrame:
    """Run the tests and return one row per test with its `failures`, `failing_rows` and `status`.

    Set `stored` if the tables are materialized and cheap to scan twice.
    """
    deferred_ids = {
        test_id
        for test_id, test in enumerate(tests)
        if stored
        and test.kind == UNIQUE
        and not estimate_fits_broadcast(tables[test.model])
    }
    totals_df = _count_failures(_value_counts(tables, tests, deferred_ids), tests)
    if deferred_ids:
        totals_df = _with_deferred_failures(totals_df, tables, tests, deferred_ids)
    tests_df = create_small_dataframe(
        totals_df.sparkSession,
        "test int, model string, column_name string, test_name string",
        [
            {
                "test": test_id,
                "model": test.model,
                "column_name": ",".join(test.columns),
                "test_name": test.kind,
            }
            for test_id, test in enumerate(tests)
        ],
    )
    # Safe to broadcast: the totals have at most one row per test.
    results_df = (
        tests_df.join(F.broadcast(totals_df), "test", "left").drop("test").fillna(0)
    )
    return results_df.withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail")
    )
