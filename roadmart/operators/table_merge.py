"""Merge a batch into a stored table while rewriting as few files as possible.

A merge first scans only the key columns, prefiltered by a Bloom filter of the batch, to find the matching target
rows. Later steps join against these matches, which are usually few, rather than the full batch or table.
Only files that contain a match are rewritten, so a batch of new keys requires no rewrite.
A replayed batch matches whole files and has no target values to inherit, so only its keys are shuffled.

Each function evaluates its batch more than once, so materialize or cache a batch that is expensive to compute.
Pass `same_period` when a key can only match within its own time partition, to prune the others. Disable `gather`
when each task's rows span few time partitions, to avoid shuffling the batch. Pass `few_keys` when the batch's keys
are known to fit the broadcast threshold; they are then broadcast joined, with no Bloom filter and no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import reduce
from posixpath import dirname

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadmart.functions.identity import pack_key, unpack_key
from roadmart.operators.joins import (
    with_join_hint,
    get_broadcast_threshold,
    estimate_row_bytes,
)
from roadmart.operators.merge import inherit_target_columns, semi_join, anti_join
from roadmart.operators.sieve import BloomFilter
from roadmart.runtime import cached
from roadmart.sources.table import PARTITION_COLUMN, Table

FILE_COLUMN = "_file"
# False for a matched row whose values the batch is known to have already, so there is nothing to inherit.
CHANGED_COLUMN = "_differs"
SMALL_FILE_BYTES = 8 << 20


@dataclass(frozen=True)
class MatchedRows:
    """The `rows` of a target table whose `keys` match a batch.

    `tallies` holds their row count and estimated size in bytes, grouped by `FILE_COLUMN` and `CHANGED_COLUMN`.
    """

    table: Table
    keys: Sequence[str]
    rows: DataFrame
    tallies: Sequence[Row] = ()

    @property
    def files(self) -> list[str]:
        """The files that contain matched rows."""
        return sorted({stats[FILE_COLUMN] for stats in self.tallies})

    @property
    def count(self) -> int:
        """The number of matched rows."""
        return sum(stats["rows"] for stats in self.tallies)

    @property
    def fit_broadcast(self) -> bool:
        """Whether the matched rows fit the session's broadcast threshold."""
        return sum(stats["bytes"] for stats in self.tallies) <= get_broadcast_threshold(
            self.table.spark
        )

    def differing(self) -> MatchedRows:
        """Return the matches whose values may differ from the batch."""
        return self._without(CHANGED_COLUMN, {False}) if self.count else self

    def pass_on(self, batch: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the batch with `columns` copied from the target rows wherever the keys match."""
        changed = self.differing()
        if not changed.count:
            return batch
        return inherit_target_columns(
            batch,
            with_join_hint(changed.rows, changed.fit_broadcast),
            self.keys,
            columns,
        )

    def others(self, rows: DataFrame) -> DataFrame:
        """Anti-join `rows` against the matched keys."""
        return (
            anti_join(rows, with_join_hint(self.rows, self.fit_broadcast), self.keys)
            if self.count
            else rows
        )

    def replace_with(self, incoming_df: DataFrame, gather: bool = True) -> int:
        """Replace the matched rows with `incoming_df` and return the number of rows replaced."""
        table = self.table
        output_df = table.gathered(incoming_df) if gather else incoming_df
        if (retained_df := self._survivors()) is not None:
            output_df = retained_df.union(output_df.select(retained_df.columns))
        table.replace(self.files, output_df)
        return self.count

    def replace_with_draft(self, draft: Table) -> int:
        """Like `replace_with`, for rows already staged in a draft of the table."""
        self.table.replace(self.files, self._survivors(), draft)
        return self.count

    def _survivors(self) -> DataFrame | None:
        """Return the unmatched rows of the files being rewritten, or None if there are known to be none."""
        matches = (
            self._without(FILE_COLUMN, self._filled_files())
            if self.count and not self.fit_broadcast
            else self
        )
        if not matches.count:
            return None
        # A broadcast join preserves the time order of the retained rows.
        retained_df = matches.others(
            self.table.scan(matches.files).drop(PARTITION_COLUMN)
        )
        return (
            retained_df if matches.fit_broadcast else self.table.gathered(retained_df)
        )

    def _filled_files(self) -> set[str]:
        """Return the files in which every row is matched, leaving none to retain."""
        row_counts_df = self.table.scan(self.files).groupBy(self.table.file()).count()
        unmatched_counts = dict(row_counts_df.collect())
        for stats in self.tallies:
            unmatched_counts[stats[FILE_COLUMN]] -= stats["rows"]
        return {file for file, count in unmatched_counts.items() if not count}

    def _without(self, column: str, values: set) -> MatchedRows:
        remaining_stats = [
            stats for stats in self.tallies if stats[column] not in values
        ]
        return replace(
            self,
            rows=self.rows.filter(~F.col(column).isin(values)),
            tallies=remaining_stats,
        )


@contextmanager
def located(
    table: Table, rows: DataFrame, keys: Sequence[str]
) -> Iterator[MatchedRows]:
    """Yield `MatchedRows` for target rows that include `FILE_COLUMN`, caching them until the context exits."""
    if CHANGED_COLUMN not in rows.columns:
        rows = rows.withColumn(CHANGED_COLUMN, F.lit(True))
    with cached(rows):
        aggs = F.count("*").alias("rows"), F.sum(
            estimate_row_bytes(rows.drop(FILE_COLUMN, CHANGED_COLUMN))
        ).alias("bytes")
        yield MatchedRows(
            table,
            keys,
            rows,
            rows.groupBy(FILE_COLUMN, CHANGED_COLUMN).agg(*aggs).collect(),
        )


def _match_and_compare(
    stored: DataFrame, source_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key is in `source_df`.

    If `columns` are given, add `CHANGED_COLUMN`, which is false only when the key is unique
    in `stored` and all source rows with that key have the same `columns` as the stored row.
    """
    if not columns:
        return semi_join(stored, source_df.hint("merge"), keys)
    values = F.struct(*columns)
    # Duplicate keys are rare, so partial aggregation before the shuffle would only add a sort.
    bounds_df = (
        source_df.repartition(*keys)
        .groupBy(*keys)
        .agg(F.min(values).alias("_low"), F.max(values).alias("_high"))
    )
    is_unique_key = F.count("*").over(Window.partitionBy(*keys)) == 1
    is_unchanged = (
        is_unique_key & (values == F.col("_low")) & (values == F.col("_high"))
    )
    return stored.join(bounds_df.hint("merge"), list(keys)).select(
        *stored.columns, (~is_unchanged).alias(CHANGED_COLUMN)
    )


def _match_with_shuffle(
    stored: DataFrame, source_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Like `_match_and_compare`, but Bloom filter the stored rows and pack string keys to reduce shuffle size."""
    string_keys = [key for key in keys if stored.schema[key].dataType == StringType()]
    packed_keys = {key: pack_key(F.col(key)) for key in string_keys}
    candidates_df = BloomFilter.of(source_df, keys).passing(stored, keys)
    matched_df = _match_and_compare(
        candidates_df.withColumns(packed_keys),
        source_df.withColumns(packed_keys),
        keys,
        columns,
    )
    return matched_df.withColumns({key: unpack_key(F.col(key)) for key in string_keys})


def find_matches(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
    same_period: bool = False,
    few_keys: bool = False,
    compare: bool = False,
) -> AbstractContextManager[MatchedRows]:
    """Find the target rows whose key is in the batch, reading only their keys and `columns`.

    With `compare`, `pass_on` can skip matches whose `columns` already equal those of the batch.
    """
    parts = table.parts_for(batch) if same_period else table.parts()
    if not parts:
        return nullcontext(MatchedRows(table, keys, batch.limit(0)))
    target_df = table.scan(parts).select(
        *keys, *columns, table.file().alias(FILE_COLUMN)
    )
    compare_cols = columns if compare else ()
    source_df = batch.select(
        *[
            F.col(name).cast(target_df.schema[name].dataType)
            for name in (*keys, *compare_cols)
        ]
    )
    if few_keys:
        return located(table, semi_join(target_df, F.broadcast(source_df), keys), keys)
    return located(
        table, _match_with_shuffle(target_df, source_df, keys, compare_cols), keys
    )


def delete_insert_into(
    table: Table,
    batch: DataFrame | Table,
    keys: Sequence[str],
    same_period: bool = False,
    gather: bool = True,
    few_keys: bool = False,
) -> int:
    """Delete the target rows whose key is in the batch, insert the batch, and return the deleted row count."""
    return upsert_into(
        table, batch, keys, same_period=same_period, gather=gather, few_keys=few_keys
    )


def upsert_into(
    table: Table,
    batch: DataFrame | Table,
    keys: Sequence[str],
    keep: Sequence[str] = (),
    same_period: bool = False,
    gather: bool = True,
    few_keys: bool = False,
) -> int:
    """Upsert the batch, preserving the `keep` columns of matched rows, and return the matched row count.

    A batch staged in a draft of the table is rewritten only if it has target values to inherit.
    """
    batch_df = batch.read() if isinstance(batch, Table) else batch
    with find_matches(
        table, batch_df, keys, keep, same_period, few_keys, compare=True
    ) as matches:
        if isinstance(batch, Table) and not (keep and matches.differing().count):
            return matches.replace_with_draft(batch)
        return matches.replace_with(matches.pass_on(batch_df, keep), gather)


def upsert_newer_into(
    table: Table, batch: DataFrame, keys: Sequence[str], stamp: str
) -> None:
    """Upsert a batch with one row per key, skipping rows whose `stamp` is older than the target row's."""
    with find_matches(table, batch, keys, [stamp]) as matches:
        if not matches.count:
            table.append(batch)
            return
        target_timestamps_df = matches.rows.select(
            *keys, F.col(stamp).alias("_stored_stamp")
        )
        should_upsert = F.col("_stored_stamp").isNull() | (
            F.col(stamp) >= F.col("_stored_stamp")
        )
        upserts_df = (
            batch.join(target_timestamps_df, list(keys), "left")
            .filter(should_upsert)
            .select(batch.columns)
        )
        with located(
            table, semi_join(matches.rows, upserts_df, keys), keys
        ) as outdated:
            outdated.replace_with(upserts_df)


def combine_into(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Replace the matched target rows with the result of applying `combine` to their union with the batch.

    The keys must determine the time partition.
    """
    with find_matches(
        table, batch, keys, batch.drop(*keys).columns, same_period=True
    ) as matches:
        union_df = batch.unionByName(matches.rows.select(batch.columns))
        matches.replace_with(combine(union_df) if matches.count else batch)


def insert_missing_into(
    table: Table, batch: DataFrame, keys: Sequence[str], same_period: bool = False
) -> None:
    """Append the rows whose key is not yet in the table (first write wins)."""
    with find_matches(table, batch, keys, same_period=same_period) as matches:
        table.append(matches.others(batch))


def find_matching_files(tables: Sequence[Table], condition: Column) -> list[set[str]]:
    """Return each table's files with rows matching `condition`, using one scan with predicate pushdown.

    The condition must be selective, since one result per matching row is collected to the driver.
    """
    scans = [
        table.scan().filter(condition).select(F.lit(index), table.file())
        for index, table in enumerate(tables)
        if table.exists()
    ]
    matches = reduce(DataFrame.union, scans).collect() if scans else []
    return [
        {file for table_index, file in matches if table_index == index}
        for index in range(len(tables))
    ]


def replace_where(
    table: Table, condition: Column, rows: DataFrame, files: set[str] | None = None
) -> None:
    """Replace the rows matching `condition` with `rows`. Both sets should be small.

    The affected `files` are looked up unless provided.
    """
    if files is None:
        (files,) = find_matching_files([table], condition)
    if files:
        retained_df = (
            table.scan(files).drop(PARTITION_COLUMN).filter(~condition.eqNullSafe(True))
        )
        rows = retained_df.union(rows.select(retained_df.columns))
    table.replace(files, rows)


def compact(table: Table, max_files: int = 32) -> None:
    """Compact the small files in each partition where frequent writes have left more than `max_files` of them."""
    if not table.exists():
        return
    small_files_df = (
        table.scan()
        .filter(F.col("_metadata.file_size") < SMALL_FILE_BYTES)
        .select(table.file())
        .distinct()
    )
    files = [file for (file,) in small_files_df.collect()]
    files_per_partition = Counter(map(dirname, files))
    if files_to_compact := [
        file for file in files if files_per_partition[dirname(file)] > max_files
    ]:
        df = table.scan(files_to_compact)
        compacted_df = (
            df.hint("rebalance") if table.time_column is None else table.gathered(df)
        )
        table.with_notes(**table.stored_notes()).replace(files_to_compact, compacted_df)
