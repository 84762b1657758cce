"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage's output is written to shared storage as Parquet and read back as the next stage's input, so
losing an executor never triggers recomputation of earlier stages.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.llm import jobs
from roadmart.llm.exact_copies import drop_exact_duplicates
from roadmart.llm.simhash import drop_near_duplicates
from roadmart.runtime import written, written_for_now
from roadmart.sources.datasets import dataset_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the quality classifier. Null text is scored as empty; without labels, no rows pass."""
    return docs.filter(
        jobs.train_quality_model(docs, sf_dir).score() >= jobs.MIN_QUALITY
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.NEAR_DUPLICATE_SEARCH)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and truncate rows to match the source mix. Null counts as a source; texts with no words are dropped."""
    return (
        jobs.plan_source_mix(docs)
        .documents()
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its sequence position. Duplicate rows are each packed; null text is one token."""
    return jobs.packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good),
    ("exact_dedup", keep_one_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` dataset in `sf_dir`, which also contains the `labels` dataset."""
    docs = spark.read.parquet(dataset_path(sf_dir, "documents"))
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in intermediate_stages:
            docs = stack.enter_context(written_for_now(stage(spark, docs, sf_dir)))
        return written(final_stage(spark, docs, sf_dir))
