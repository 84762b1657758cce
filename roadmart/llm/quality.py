"""Score text quality with logistic regression on hashed word n-grams.

The weights are learned with FTRL-Proximal (McMahan et al., 2013): one model is trained per shard of examples, each
in a single task, and the models are averaged. Scoring is one sparse dot product per text and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm.documents import text_or_empty
from roadmart.llm.ngram_features import HashedNgrams
from roadmart.runtime import written_for_now

SPARSE_VECTOR_SCHEMA = "struct<features: array<int>, amounts: array<float>>"


def _sigmoid(margin: float | np.ndarray) -> float | np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularised-leader optimizer, with a per-weight learning rate `alpha / (beta + |past gradients|)`."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 5

    def _weights(
        self, linear_terms: np.ndarray, grad_sq_sums: np.ndarray
    ) -> np.ndarray:
        soft_thresholded = np.clip(linear_terms, -self.l1, self.l1) - linear_terms
        return soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )

    def learn(
        self, examples: Sequence[tuple[np.ndarray, np.ndarray, float]], n_features: int
    ) -> np.ndarray:
        """Train on (distinct feature indices, values, label) examples. Return `n_features` weights, then the intercept."""
        linear_terms = np.zeros(n_features + 1)
        grad_sq_sums = np.zeros(n_features + 1)
        for epoch in range(self.epochs):
            for example_index in np.random.default_rng(epoch).permutation(
                len(examples)
            ):
                indices, values, label = examples[example_index]
                indices = np.append(indices, n_features)
                values = np.append(values, 1.0)
                old_sq_sums = grad_sq_sums[indices]
                weights = self._weights(linear_terms[indices], old_sq_sums)
                gradient = (_sigmoid((weights * values).sum()) - label) * values
                grad_sq_sums[indices] = new_sq_sums = old_sq_sums + gradient**2
                linear_terms[indices] += (
                    gradient
                    - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums))
                    / self.alpha
                    * weights
                )
        return self._weights(linear_terms, grad_sq_sums)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, ngrams: HashedNgrams, max_examples: int
) -> DataFrame:
    """Sample and vectorize labelled documents. The sample size bounds the broadcast; only sampled texts are shuffled."""

    @F.arrow_udf(SPARSE_VECTOR_SCHEMA)
    def vectorize(texts: pa.Array) -> pa.Array:
        feature_indices, feature_values = zip(
            *(
                (indices, values.astype(np.float32))
                for indices, values in ngrams.vectors(texts)
            )
        )
        return pa.StructArray.from_arrays(
            [pa.array(feature_indices), pa.array(feature_values)],
            ["features", "amounts"],
        )

    mean_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sampled_labels = mean_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", _valid_utf8_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated_texts = texts.groupBy("doc_id", "label").agg(
        F.min("text").alias("text")
    )
    return deduplicated_texts.select(
        "doc_id", "label", vectorize("text").alias("vector")
    ).select("doc_id", "label", "vector.*")


@dataclass(frozen=True)
class QualityModel:
    """A sparse linear model with `weights` at the indices in `features`. The intercept follows the hashed features."""

    ngrams: HashedNgrams
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        ngrams: HashedNgrams = HashedNgrams(),
        optimizer: FtrlOptimizer = FtrlOptimizer(),
        max_examples: int = 20_000,
        shard_examples: int = 2_500,
    ) -> QualityModel:
        """Train a model to predict `label` (0 or 1) from text alone, joining `labels` to `docs` on `doc_id`.

        Uses at most `max_examples` labelled ids, sampled by hash. Null ids and labels are dropped. For duplicate
        ids, the labels are averaged and the lexicographically smallest text is used. With no training examples,
        every text scores 0.5.
        """

        def train_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("doc_id")
            vector_columns = (
                [row.values.to_numpy() for row in shard[name]]
                for name in ("features", "amounts")
            )
            weights = optimizer.learn(
                list(zip(*vector_columns, shard["label"].to_pylist())), 1 << ngrams.bits
            )
            nonzero_indices = np.flatnonzero(weights)
            return pa.table(
                {
                    "feature": nonzero_indices,
                    "weight": weights[nonzero_indices] * len(shard),
                }
            )

        with written_for_now(
            _sample_training_examples(docs, labels, ngrams, max_examples)
        ) as examples:
            n_examples = examples.count()
            shard = F.pmod(
                F.hash("doc_id"), F.lit(max(-(-n_examples // shard_examples), 1))
            )
            shard_models = examples.groupBy(shard.alias("shard")).applyInArrow(
                train_shard, "feature long, weight double"
            )
            # Sum as decimals so that the weights do not depend on the order in which shards arrive.
            weight_sum = F.sum(F.col("weight").cast("decimal(28,12)")).cast("double")
            model = (
                shard_models.groupBy("feature")
                .agg(weight_sum.alias("weight"))
                .toArrow()
            )
        return cls(
            ngrams,
            model["feature"].to_numpy(),
            model["weight"].to_numpy() / max(n_examples, 1),
        )

    def score(self) -> Column:
        """Return the probability of label 1 for the `text` column. Null or empty text is scored by the intercept alone."""
        ngrams = self.ngrams
        model_indices = self.features
        model_weights = self.weights

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            weights = np.zeros((1 << ngrams.bits) + 1)
            weights[model_indices] = model_weights
            margins = [
                (weights[indices] * values).sum()
                for indices, values in ngrams.vectors(texts)
            ]
            return pa.array(_sigmoid(np.array(margins) + weights[-1]))

        return predict_probability(_valid_utf8_text())
