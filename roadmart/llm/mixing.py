"""Mix sources to target weights, in fixed-size token blocks.

Each source's documents are concatenated in pseudorandom order, and the resulting stream is split into blocks. Each
output shard samples its slot count per source and maps those slots to block numbers (see `Schedule`). A join on
block number then assigns document segments to slots. Only sizes and offsets are shuffled until the text is
requested. Tokens are words delimited by ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmart.llm.documents import ROW_KEY, row_key, row_struct, text_or_empty
from roadmart.llm.mix_schedule import Schedule, allocate_capped_targets
from roadmart.operators.sequences import cumulative_frame
from roadmart.runtime import create_small_dataframe, written

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
OFFSET_BUCKETS = 4096
MAX_SOURCES = 100_000
DOCUMENT_KEY = [*ROW_KEY, "source_hash"]
SOURCE_SCHEMA = "source_hash long, stream long, source_size long, target double"
SLOT_SCHEMA = "shard long, slot long, stream long, block long, epoch long, used long"

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


def _document_key() -> list:
    return [*row_key(), F.xxhash64("source").alias("source_hash")]


def _with_stream_offsets(doc_sizes: DataFrame) -> DataFrame:
    """Add each document's `offset` in its source's stream, summing per hash bucket so no task reads a whole source."""
    bucketed_docs = doc_sizes.withColumn(
        "lane", F.pmod(F.xxhash64(*ROW_KEY), F.lit(OFFSET_BUCKETS))
    )
    stream_window = cumulative_frame(Window.partitionBy("stream").orderBy("lane"))
    bucket_window = cumulative_frame(
        Window.partitionBy("stream", "lane").orderBy(*ROW_KEY, "number")
    )
    bucket_offsets = bucketed_docs.groupBy("stream", "lane").agg(
        (F.sum(F.sum("size")).over(stream_window) - F.sum("size")).alias("before")
    )
    offset = F.col("before") + F.sum("size").over(bucket_window) - F.col("size")
    return (
        bucketed_docs.join(bucket_offsets.hint("merge"), ["stream", "lane"])
        .withColumn("offset", offset)
        .drop("lane", "before")
    )


@dataclass(frozen=True)
class Mix:
    """A planned mix of `docs`: their materialized `layout` in the source streams, and the output `schedule`."""

    docs: DataFrame
    layout: DataFrame
    schedule: Schedule

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: Weights,
        share: float = 1.0,
        max_epochs: int = 3,
        block_tokens: int = 2048,
        shard_slots: int = 4096,
        seed: int = 0,
    ) -> Mix:
        """Plan a mix that samples `share` of all words, weighted by `source`, using each at most `max_epochs` times.

        `weights` is either a mapping from source to weight, where missing sources default to zero, or a function
        that takes all source names sorted by code point with null last. Each source contributes its target,
        rounded to whole words, and the result is independent of input partitioning. Null counts as its own source,
        null text is treated as empty, and duplicate rows are counted separately. Raises `ValueError` if there are
        more than `MAX_SOURCES` sources.
        """
        size = (
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size")
        )
        row_id = F.monotonically_increasing_id().alias("number")
        doc_sizes = written(
            docs.select("doc_id", "source", *_document_key(), size, row_id)
        )
        source_totals = (
            doc_sizes.groupBy("source", "source_hash")
            .agg(F.sum("size").alias("size"))
            .limit(MAX_SOURCES + 1)
            .collect()
        )
        if len(source_totals) > MAX_SOURCES:
            raise ValueError(f"A mix takes at most {MAX_SOURCES} sources")
        source_totals.sort(key=lambda row: (row.source is None, row.source))
        names = [row.source for row in source_totals]
        sizes = [row.size for row in source_totals]
        source_weights = (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        )
        targets = allocate_capped_targets(
            sizes, source_weights, share * sum(sizes), max_epochs
        )

        source_rows = [
            {
                "source_hash": row.source_hash,
                "stream": stream,
                "source_size": row.size,
                "target": float(target),
            }
            for stream, (row, target) in enumerate(zip(source_totals, targets))
        ]
        stream_lookup = F.broadcast(
            create_small_dataframe(docs.sparkSession, SOURCE_SCHEMA, source_rows)
        )
        quotas = np.array([round(target) for target in targets], np.int64)
        schedule = Schedule(
            np.array(sizes, np.int64), quotas, block_tokens, shard_slots, seed
        )
        return cls(
            docs,
            written(_with_stream_offsets(doc_sizes.join(stream_lookup, "source_hash"))),
            schedule,
        )

    def slots(self) -> DataFrame:
        """Return one row per slot in each output shard, with its assigned block."""
        schedule = self.schedule

        def generate_slots(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    pa.record_batch(schedule.fill(shard))
                    for shard in batch["id"].to_pylist()
                )

        return self.docs.sparkSession.range(schedule.shards()).mapInArrow(
            generate_slots, SLOT_SCHEMA
        )

    def segments(self) -> DataFrame:
        """Return one row per document segment: `n_words` from `first_word`, at `position` in a `shard` and `slot`."""
        block_tokens = self.schedule.block_tokens
        offset = F.col("offset")
        blocks = F.sequence(
            F.expr(f"offset div {block_tokens}"),
            F.expr(f"(offset + size - 1) div {block_tokens}"),
        )
        block_start = F.col("block") * block_tokens
        start = F.greatest(offset, block_start)
        end = F.least(offset + F.col("size"), block_start + F.col("used"))
        segment_columns = {
            "position": start - block_start,
            "first_word": start - offset,
            "n_words": end - start,
        }
        return (
            self.layout.filter(F.col("size") > 0)
            .withColumn("block", F.explode(blocks))
            .join(self.slots().hint("merge"), ["stream", "block"])
            .filter(start < end)
            .withColumns(segment_columns)
            .select(
                "shard",
                "slot",
                "doc_id",
                "epoch",
                *segment_columns,
                "size",
                "number",
                *DOCUMENT_KEY,
            )
        )

    def usage(self) -> DataFrame:
        """Return each input row's `doc_id`, `size`, `source_size`, source `target`, words `taken` and `source`."""
        sampled_counts = (
            self.segments().groupBy("number").agg(F.sum("n_words").alias("taken"))
        )
        return self.layout.join(sampled_counts.hint("merge"), "number", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, with `text` trimmed to the sampled words.

        Rows with the same id, text and source all take their column values from one representative row.
        """
        span = F.struct("first_word", "n_words")
        epoch_spans = (
            self.segments()
            .groupBy("number", *DOCUMENT_KEY, "epoch")
            .agg(
                F.when(
                    F.sum("n_words") < F.max("size"), F.sort_array(F.collect_list(span))
                ).alias("runs")
            )
        )
        deduplicated_docs = self.docs.select(
            row_struct(), *_document_key()
        ).dropDuplicates(DOCUMENT_KEY)
        text, spans = F.col("row.text"), F.col("runs")
        words = F.when(
            spans.isNotNull(),
            F.regexp_extract_all(text, F.lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0),
        )
        sampled_words = F.flatten(
            F.transform(
                spans,
                lambda segment: F.slice(
                    "words", segment.first_word + 1, segment.n_words
                ),
            )
        )
        return (
            deduplicated_docs.join(epoch_spans.hint("merge"), DOCUMENT_KEY)
            .select("row", spans, F.explode(F.array(words)).alias("words"))
            .select(
                F.col("row")
                .withField("text", F.coalesce(F.array_join(sampled_words, ""), text))
                .alias("row")
            )
            .select("row.*")
        )
