"""Find exact duplicate texts by progressive refinement, using only built-in functions.

Texts are grouped by length and then by prefix hash, and only those that collide on both are hashed in full.
The first two steps run on a narrow table of signatures. The resulting candidate groups are applied to the
second scan of the texts as a `BloomFilter`, so a text that is known to be unique is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm.documents import text_bytes
from roadmart.llm.shuffles import with_group_aggregates
from roadmart.operators.sieve import BloomFilter
from roadmart.runtime import written, written_for_now

PREFIX_BYTES = 256
SIGNATURE_COLUMNS = ["length", "prefix_hash"]


def _with_signature(
    docs: DataFrame, columns: Sequence[Column | str], prefix_bytes: int
) -> DataFrame:
    """Pack `columns` into a `row` struct, alongside the text bytes as `data` and the `SIGNATURE_COLUMNS`."""
    return docs.select(
        F.struct(*columns).alias("row"), "doc_id", text_bytes().alias("data")
    ).withColumns(
        {
            "length": F.octet_length("data"),
            "prefix_hash": F.xxhash64(F.substring("data", 1, prefix_bytes)),
        }
    )


def _build_duplicate_key_filter(
    signatures_df: DataFrame, keys: Sequence[str]
) -> BloomFilter:
    return BloomFilter.of(
        signatures_df.groupBy(*keys).count().filter(F.col("count") > 1), keys
    )


def _build_candidate_filter(signatures_df: DataFrame) -> BloomFilter:
    same_length_df = _build_duplicate_key_filter(signatures_df, ["length"]).passing(
        signatures_df, ["length"]
    )
    return _build_duplicate_key_filter(same_length_df, SIGNATURE_COLUMNS).stored()


def _group_by_full_hash(candidates_df: DataFrame) -> DataFrame:
    """Group candidates by full text hash and return each `row` with `keep_id`, `group_size` and `kept`."""
    # Materialize the rows so that the tie-breaking row ids are stable across task retries.
    full_hash = F.unhex(F.sha2("data", 256))
    row_id = F.monotonically_increasing_id()
    hashed_df = written(
        candidates_df.select(
            "row", "doc_id", full_hash.alias("full_hash"), row_id.alias("number")
        )
    )
    sort_key = F.struct("doc_id", "number")
    max_key = F.col("best")
    groups_df = with_group_aggregates(
        hashed_df,
        ["full_hash"],
        ["number"],
        group_size=(F.sum, F.lit(1)),
        best=(F.max, sort_key),
    )
    return groups_df.select(
        "row",
        max_key.doc_id.alias("keep_id"),
        "group_size",
        (sort_key == max_key).alias("kept"),
    )


def mark_copies(
    docs: DataFrame,
    columns: Sequence[Column | str] = ("doc_id",),
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return each row's `columns` with its duplicate group's `keep_id` and `group_size`, and a `kept` flag.

    Among identical texts the row with the largest id is kept; if rows tie, exactly one is kept. Null ids sort
    lowest, and null text is treated as empty. Unselected columns are ignored.
    """
    texts_df = _with_signature(docs, columns, prefix_bytes)
    signatures_df = written(texts_df.drop("data"))
    candidate_filter = _build_candidate_filter(signatures_df)
    _, unique_df = candidate_filter.split(signatures_df, SIGNATURE_COLUMNS)
    singletons_df = unique_df.select(
        "row", "doc_id", F.lit(1).cast("long"), F.lit(True)
    )
    marked_df = _group_by_full_hash(
        candidate_filter.passing(texts_df, SIGNATURE_COLUMNS)
    ).union(singletons_df)
    return marked_df.select("row.*", "keep_id", "group_size", "kept")


def drop_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Deduplicate by text, returning the rows that `mark_copies` keeps with all their columns unchanged."""
    texts_df = _with_signature(docs, ["*"], prefix_bytes)
    with written_for_now(texts_df.select(SIGNATURE_COLUMNS)) as signatures_df:
        candidates_df, unique_df = _build_candidate_filter(signatures_df).split(
            texts_df, SIGNATURE_COLUMNS
        )
    return (
        _group_by_full_hash(candidates_df)
        .filter("kept")
        .select("row.*")
        .union(unique_df.select("row.*"))
    )
