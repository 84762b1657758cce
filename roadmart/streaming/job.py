"""Streaming job execution and idempotent sinks that tolerate micro-batch replays."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadmart.operators.table_merge import compact
from roadmart.runtime import create_small_dataframe, written_for_now
from roadmart.sources.table import Table

COMPACTION_INTERVAL_BATCHES = 32


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer that resumes from its checkpoint, and a callable that reads its output."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start and return a query that triggers at the given interval until it is stopped."""
        return self.writer.trigger(processingTime=every).start()


def build_foreach_batch_writer(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], object],
    tables: Sequence[Table],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch and its ID to `process_batch` and periodically compacts `tables`.

    The checkpoint is stored in `folder` alongside the output, since neither is usable without the other.
    """

    def process_and_compact(batch_df: DataFrame, micro_batch_id: int) -> None:
        process_batch(batch_df, micro_batch_id)
        if (micro_batch_id + 1) % COMPACTION_INTERVAL_BATCHES == 0:
            for table in tables:
                compact(table)

    return stream.writeStream.foreachBatch(process_and_compact).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )


def maintain_aggregates(
    stream: DataFrame,
    folder: str,
    table: Table,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge: Callable[[Table, DataFrame], object],
) -> StreamJob:
    """Incrementally maintain mergeable aggregates of a stream in a table.

    Without a watermark, Spark's state store would hold every key indefinitely, so the table serves as
    the state: `aggregate_batch` aggregates a micro-batch and `merge` commits the result to the table.
    The micro-batch ID is committed with the rows, so no batch is applied twice.
    """

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        if table.stored_notes().get("micro_batch", -1) >= micro_batch_id:
            return
        with written_for_now(aggregate_batch(batch_df)) as updates:
            merge(table.with_notes(micro_batch=micro_batch_id), updates)

    def read_result() -> DataFrame:
        return (
            table.read()
            if table.exists()
            else aggregate_batch(create_small_dataframe(table.spark, stream.schema, []))
        )

    return StreamJob(
        build_foreach_batch_writer(stream, folder, process_batch, [table]), read_result
    )
