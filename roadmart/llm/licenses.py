"""Find licence notices through a positional index of rare words, with built-in functions only.

Texts are split into words once, and stored with every word that no template uses blanked out. From those the
inverse document frequency (IDF) of each licence word is counted. A template is indexed under the highest-IDF
word of its key phrases, which no match can lack. Where a text has that word, the template's other postings are
looked up at their positions relative to it, and its key phrases are verified. Only the index, which the
templates bound, is broadcast, and only matches are shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm.documents import text_or_empty
from roadmart.llm.license_templates import TEMPLATES, WORD_PATTERN, Template
from roadmart.operators.columns import with_column_once
from roadmart.runtime import create_small_dataframe, written, written_for_now

MENTION_SCORE = 0.5
INDEX_SCHEMA = """
    word string, place int, label string, mention boolean, length int,
    postings array<struct<shift: int, word: string, idf: double>>,
    phrases array<struct<shift: int, words: array<string>, drift: int>>
"""
MATCHES_SCHEMA = (
    "array<struct<start: bigint, label: string, mention: boolean, score: double>>"
)


def _extract_license_words(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    lowered = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.transform(
        F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0),
        lambda word: F.when(word.isin(vocabulary), word),
    )
    numbered = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("number"), words.alias("words")
    )
    return numbered.withColumn("n_words", F.size("words").cast("long"))


def _compute_idf(files: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    used = files.select(F.explode(F.array_distinct("words")).alias("word"))
    holders = dict(used.groupBy("word").count().collect())
    count = files.count()
    return {
        word: 1 + math.log((count + 1) / (holders.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_index_entry(
    template: Template, idf: Mapping[str, float], drift: int
) -> dict:
    """A template's postings and key phrases, placed relative to its rarest mandatory word."""
    words = template.words()
    phrases = template.key_phrases()
    place = max(
        (position for phrase in phrases for position in phrase),
        key=lambda position: idf[words[position]],
    )
    return {
        "word": words[place],
        "place": place,
        "label": template.label,
        "mention": template.mention,
        "length": len(words),
        "postings": [
            (position - place, word, idf[word]) for position, word in enumerate(words)
        ],
        "phrases": [
            (
                phrase.start - place,
                words[phrase.start : phrase.stop],
                0 if place in phrase else drift,
            )
            for phrase in phrases
        ],
    }


def _phrase_occurs_near(words: Column, shift: Column, drift: Column) -> Column:
    """Whether `words` follow each other in the context, at most `drift` words from where they are expected."""
    expected = F.col("position") - F.col("context_start") + shift
    return F.exists(
        F.sequence(expected - drift, expected + drift),
        lambda at: F.when(
            at >= 0, F.slice("context", at + 1, F.size(words)) == words
        ).otherwise(False),
    )


def _match_templates(
    files: DataFrame, index: DataFrame, drift: int, min_coverage: float
) -> DataFrame:
    start = F.col("position") - F.col("place")
    hits = (
        files.select("number", "words", F.posexplode("words").alias("position", "word"))
        .join(F.broadcast(index), "word")
        .withColumn("context_start", F.greatest(start - drift, F.lit(0)))
    )
    # Cut out first, so that no later step has to copy all words of a text for each of its hits.
    around = F.slice("words", F.col("context_start") + 1, F.col("length") + 2 * drift)
    candidates = with_column_once(hits, "context", around).drop("words")

    def weight(postings: Column) -> Column:
        return F.aggregate(
            postings, F.lit(0.0), lambda total, posting: total + posting.idf
        )

    present = F.filter(
        "postings",
        lambda posting: _phrase_occurs_near(
            F.array(posting.word), posting.shift, F.lit(drift)
        ),
    )
    score = F.col("coverage") * F.when(F.col("mention"), MENTION_SCORE).otherwise(1.0)
    match = F.struct(
        F.greatest(start, F.lit(0)).cast("long").alias("start"),
        "label",
        "mention",
        score.alias("score"),
    )
    return (
        candidates.filter(
            F.forall(
                "phrases",
                lambda phrase: _phrase_occurs_near(
                    phrase.words, phrase.shift, phrase.drift
                ),
            )
        )
        .transform(
            with_column_once, "coverage", weight(present) / weight(F.col("postings"))
        )
        .filter(F.col("coverage") >= min_coverage)
        .groupBy("number")
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    drift: int = 3,
    min_coverage: float = 0.6,
) -> DataFrame:
    """One row per input row: `doc_id`, `n_words`, and its `matches` as `start`, `label`, `mention` and `score`.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowered, and are counted from 0. A
    match has all key phrases of its template and `min_coverage` of its IDF weight, each at most `drift` words
    from its place. That share is its score, halved for a mere mention. A null text has no words. Rows are scanned
    separately even if their ids are null or repeated, and other columns are ignored.
    """
    vocabulary = sorted({word for template in templates for word in template.words()})
    matches = F.coalesce("matches", F.array().cast(MATCHES_SCHEMA)).alias("matches")
    with written_for_now(_extract_license_words(docs, vocabulary)) as files:
        idf = _compute_idf(files, vocabulary)
        index = create_small_dataframe(
            docs.sparkSession,
            INDEX_SCHEMA,
            [_build_index_entry(template, idf, drift) for template in templates],
        )
        found = files.join(
            _match_templates(files, index, drift, min_coverage).hint("merge"),
            "number",
            "left",
        )
        return written(found.select("doc_id", "n_words", matches))
