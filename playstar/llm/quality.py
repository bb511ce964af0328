"""Text quality classification using supervised subword embeddings.

Words and character n-grams are hashed to learned embeddings, which are averaged per text and passed to a softmax
layer (Joulin et al., "Bag of tricks for efficient text classification", 2016). Case and punctuation are preserved
because they are strong signals of low-quality text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from xxhash import xxh3_64_intdigest

from playstar.llm.arrays import to_code_points, count_hashed_ngrams, run_start_mask
from playstar.llm.training import (
    sample_labelled_texts,
    apply_text_udf,
    softmax,
    train_in_shards,
)
from playstar.storage.scratch import scratch_scope

_NGRAM_SIZES = (2, 3, 4)
_HASH_BITS = 18
_NUM_CLASSES = 2
_MIN_TRAINING_STEPS = 3000
_OUTPUT_LEARNING_RATE = 0.01
# Special tokens that cannot match a real word. The relative frequency of _END_OF_TEXT encodes text length.
_END_OF_TEXT, _SAME_WORD_AGAIN = (
    np.uint64(xxh3_64_intdigest(name)) for name in (b"end of text", b"same word")
)


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier with one embedding per hashed word or n-gram and one output vector per class."""

    embeddings: np.ndarray
    output: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column with the probability of label 1.

        The full text is scored, and null text is treated as empty.
        """
        # Averaging commutes with the linear output layer, so tasks only need two precomputed logits per feature.
        logits = self.embeddings.astype(np.float64) @ self.output.T

        def predict_probability(text: str) -> float:
            indices, frequencies = _extract_features(text)
            return softmax(frequencies @ logits.take(indices, axis=0))[1]

        return docs.withColumn(
            "score", apply_text_udf(predict_probability, "double", pa.float64())
        )

    def learn(
        self, indices: np.ndarray, frequencies: np.ndarray, label: int, rate: float
    ) -> None:
        """Apply one SGD step, normalized so that the update to the mean embedding is independent of text length."""
        vectors = self.embeddings.take(indices, axis=0)
        mean_embedding = frequencies @ vectors
        errors = softmax(self.output @ mean_embedding)
        errors[label] -= 1
        self.embeddings[indices] = vectors - np.outer(
            frequencies, (rate / (frequencies @ frequencies)) * (errors @ self.output)
        )
        self.output[:] -= (
            rate * _OUTPUT_LEARNING_RATE * np.outer(errors, mean_embedding)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    dimensions: int = 8,
    epochs: int = 4,
    learning_rate: float = 1.0,
) -> QualityModel:
    """Fit a quality classifier on at most ``max_examples`` labelled documents.

    ``labels`` contains ``doc_id`` and a ``label`` of 0 or 1. Other values, nulls and labels with no matching
    document are ignored. If no valid labels remain, every text scores 0.5.
    """

    def build_model(parameters: np.ndarray) -> QualityModel:
        return QualityModel(parameters[:-_NUM_CLASSES], parameters[-_NUM_CLASSES:])

    def train_shard(parameters: np.ndarray, shard: pa.Table, epoch: int) -> None:
        model = build_model(parameters)
        n_steps = max(len(shard), _MIN_TRAINING_STEPS)
        examples = [
            (*_extract_features(row["text"]), row["label"]) for row in shard.to_pylist()
        ]
        for step, index in enumerate(
            np.random.default_rng(epoch).permutation(n_steps) % len(examples)
        ):
            model.learn(
                *examples[index],
                rate=learning_rate * (1 - (epoch + step / n_steps) / epochs),
            )

    # Initialize embeddings to zero so that words unseen in training contribute nothing to the logits.
    parameters = np.zeros(((1 << _HASH_BITS) + _NUM_CLASSES, dimensions), np.float32)
    parameters[-_NUM_CLASSES:] = np.random.default_rng(0).normal(
        0, dimensions**-0.5, (_NUM_CLASSES, dimensions)
    )
    binary_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    with scratch_scope(docs.sparkSession):
        sample = sample_labelled_texts(docs, binary_labels, max_examples)
        return build_model(
            train_in_shards(
                sample, octet_length("text"), parameters, train_shard, epochs
            )
        )


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed feature indices and relative frequencies of a text's words and character n-grams."""
    words = text.encode().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    tokens = np.append(
        np.where(run_start_mask(hashes), hashes, _SAME_WORD_AGAIN), _END_OF_TEXT
    )
    indices, counts = count_hashed_ngrams(
        to_code_points(f" {b' '.join(words).decode()} "),
        _NGRAM_SIZES,
        _HASH_BITS,
        also=[tokens],
    )
    return indices, (counts / counts.sum()).astype(np.float32)
