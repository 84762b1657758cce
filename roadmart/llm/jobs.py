"""Predefined corpus jobs. Each applies one operator to a full Parquet dataset in `data_dir` and returns per-row results.

The datasets are `documents` (doc_id, text, source), `labels` (doc_id, quality) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.llm.credentials import find_credentials
from roadmart.llm.documents import text_bytes
from roadmart.llm.exact_copies import mark_copies
from roadmart.llm.licenses import find_licenses
from roadmart.llm.mixing import Mix
from roadmart.llm.neighbours import NeighbourIndex
from roadmart.llm.packing import pack_pieces
from roadmart.llm.quality import QualityModel
from roadmart.llm.repeats import remove_repeats
from roadmart.llm.simhash import HammingSearch, find_near_duplicate_groups
from roadmart.llm.tokens import Vocabulary, tokenize_into_chunks
from roadmart.sources.datasets import dataset_path

log = logging.getLogger(__name__)

MIN_REPEAT_BYTES = 400
QUERY_ID_MODULUS = 50
NUM_NEIGHBOURS = 5
CONTEXT_LENGTH = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SHINGLE_WORDS = 3
NEAR_DUPLICATE_SEARCH = HammingSearch(max_distance=3)
MIN_QUALITY = 0.7


def _read_dataset(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def _count(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")


def _is_held_out() -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )


def _cycling_weights(sources: Sequence[str | None]) -> list[int]:
    return [index % 3 + 1 for index in range(len(sources))]


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a model to predict `labels.quality`, holding out a quarter of the ids for evaluation."""
    labels_df = _read_dataset(docs.sparkSession, data_dir, "labels").filter(
        ~_is_held_out()
    )
    return QualityModel.fit(
        docs, labels_df.select("doc_id", F.col("quality").alias("label"))
    )


def plan_source_mix(docs: DataFrame) -> Mix:
    """Plan a corpus-sized mix, with source weights cycling through 1, 2 and 3 and at most three epochs per source."""
    return Mix.plan(docs, _cycling_weights, share=1.0, max_epochs=3)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the position of each chunk of `docs` in 4,096-token sequences, with a checksum instead of its token ids."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks_df = tokenize_into_chunks(
        docs,
        Vocabulary(tokenizer_path, EOS_TOKEN_ID, drops_blanks=True, shares_stems=True),
        CONTEXT_LENGTH,
    )
    return pack_pieces(
        chunks_df.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        ),
        CONTEXT_LENGTH,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in duplicated 400-byte passages, with a checksum of the remaining text."""
    return remove_repeats(_read_dataset(spark, data_dir), MIN_REPEAT_BYTES).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        _count("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a checksum of strong matches, and all spans including linked weak ones."""
    spans = F.col("spans")

    def count_kind(kind: str) -> Column:
        return _count(F.filter(spans, lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    def format_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    return find_credentials(_read_dataset(spark, data_dir)).select(
        "doc_id",
        *map(count_kind, ("assign", "access", "hex")),
        F.sha2(format_spans(F.filter(spans, lambda span: ~span.weak)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    embeddings_df = _read_dataset(spark, data_dir, "embeddings")
    index = NeighbourIndex.fit(embeddings_df, NUM_NEIGHBOURS)
    log.info(
        "%d probes per table reach a recall of %.3f on the sample",
        index.probes,
        index.sampled_recall,
    )
    return index.search(embeddings_df.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, marking the document with the largest id as kept."""
    marked_df = mark_copies(
        _read_dataset(spark, data_dir),
        ["doc_id", F.sha2(text_bytes(), 256).alias("text_sha256")],
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and pack all documents into training sequences with little padding, returning one row per chunk."""
    return packing_plan(_read_dataset(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a licence family, all licences it mentions or applies, and the top score."""
    mentions = F.filter("matches", lambda match: match.mention)

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    return find_licenses(_read_dataset(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _count(mentions).alias("n_base"),
        F.array_min(mentions.start).alias("first_word"),
        F.array_max(mentions.start).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the source mix uses from each document, along with its source's size and target."""
    return plan_source_mix(_read_dataset(spark, data_dir)).usage()


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its near-duplicate group, linked by Hamming distance <= 3."""
    groups_df = find_near_duplicate_groups(
        _read_dataset(spark, data_dir), SHINGLE_WORDS, NEAR_DUPLICATE_SEARCH
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality, whether it is at least 0.7, and whether its label was held out."""
    docs = _read_dataset(spark, data_dir)
    scored_df = docs.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        train_quality_model(docs, data_dir).score().alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY).cast("int")
    )
