"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod

from playstar.llm.arrays import (
    to_code_points,
    count_hashed_ngrams,
    to_arrow_lists,
    from_arrow_lists,
    run_start_mask,
)
from playstar.llm.columns import sanitize_text
from playstar.llm.training import (
    sample_labelled_texts,
    apply_text_udf,
    softmax,
    train_in_shards,
)
from playstar.storage.scratch import scratch_scope

UNDETERMINED = "und"

_NGRAM_SIZES = (1, 2, 3)
_HASH_BITS = 18
_SPACE = ord(" ")
_IS_SEPARATOR = np.array([not chr(code).isalpha() for code in range(128)] + [False])
_EXCERPT_CHARS = (8, 160)
_TEMPERATURES = np.geomspace(0.02, 20, 301)


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularized-leader with elastic-net penalties (McMahan et al., "Ad click prediction", 2013).

    The state holds a linear accumulator and a sum of squared gradients for each weight. A weight is exactly zero
    unless the magnitude of its linear accumulator exceeds ``l1``.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        linear, sum_sq = state
        return (linear.clip(-self.l1, self.l1) - linear) / (
            (self.beta + np.sqrt(sum_sq)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the state in place from one sparse example."""
        linear, sum_sq = active_state = state.take(indices, axis=1)
        weights = self.weights(active_state)
        errors = softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        new_sum_sq = sum_sq + gradient**2
        state[0, indices] = (
            linear
            + gradient
            - (np.sqrt(new_sum_sq) - np.sqrt(sum_sq)) / self.alpha * weights
        )
        state[1, indices] = new_sum_sq


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``weights`` has one row per hashed n-gram and one column per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        indices, values = _compute_tf_idf(text, self.idf)
        return (values @ self.weights.take(indices, axis=0)).astype(
            np.float64
        ) / self.temperature

    def prediction(self) -> Column:
        """Return a struct of ``lang_pred`` and its calibrated probability ``score``, based on the full ``text``.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        """

        def predict_language(text: str) -> tuple[str, float]:
            if not self.languages or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0
            probabilities = softmax(self.logits(text))
            return self.languages[probabilities.argmax()], probabilities.max()

        arrow_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return apply_text_udf(
            predict_language, "struct<lang_pred: string, score: double>", arrow_type
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the ``lang_pred`` and ``score`` columns from :meth:`prediction`, replacing them if they exist."""
        prediction = self.prediction()
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score")}
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Keep rows classified as a known language with a probability of at least ``min_score``.

        A model with no languages cannot score texts, so it only drops rows whose text contains no letters.
        """
        if not self.languages:
            return docs.filter(col("text").rlike(r"\p{L}"))
        prediction = self.prediction()
        return docs.filter(
            (prediction["lang_pred"] != UNDETERMINED)
            & (prediction["score"] >= min_score)
        )


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 12_000,
    epochs: int = 3,
    optimiser: FtrlOptimizer = FtrlOptimizer(),
) -> LanguageModel:
    """Fit a language classifier on documents with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all labelled documents. Weights are fitted on a class-balanced sample of
    at most ``max_examples``, with about 20% held out for temperature calibration. Each text is augmented with a
    short excerpt, since short texts are the most likely to be misclassified.
    """
    labelled_docs = docs.select(
        "doc_id", "text", col("lang").cast("string").alias("label")
    ).filter("label IS NOT NULL")
    idf = _compute_idf(labelled_docs)
    with scratch_scope(docs.sparkSession):
        sample = sample_labelled_texts(
            labelled_docs, labelled_docs, max_examples, balanced=True
        ).filter(col("text").rlike(r"\p{L}"))
        min_draw_by_label = dict(sample.groupBy("label").agg(F.min("draw")).collect())
        languages = tuple(sorted(min_draw_by_label))
        is_calibration = (pmod(F.hash("draw"), lit(5)) == 0) & ~col("draw").isin(
            *min_draw_by_label.values()
        )

        def train_shard(state: np.ndarray, shard: pa.Table, epoch: int) -> None:
            for text, label in _augment_with_excerpts(shard, epoch):
                optimiser.learn(
                    state, *_compute_tf_idf(text, idf), languages.index(label)
                )

        state = np.zeros((2, 1 << _HASH_BITS, len(languages)), np.float32)
        state = train_in_shards(
            sample.filter(~is_calibration),
            octet_length("text"),
            state,
            train_shard,
            epochs,
        )
        model = LanguageModel(languages, idf, optimiser.weights(state))
        return replace(
            model,
            temperature=_calibrate_temperature(model, sample.filter(is_calibration)),
        )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Count hashed n-grams after lowercasing the text and collapsing each run of ASCII non-letters to one space."""
    code_points = to_code_points(f" {text.lower()} ")
    code_points = np.where(
        _IS_SEPARATOR.take(code_points, mode="clip"), _SPACE, code_points
    )
    return count_hashed_ngrams(
        code_points[(code_points != _SPACE) | run_start_mask(code_points)],
        _NGRAM_SIZES,
        _HASH_BITS,
    )


def _compute_tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    indices, counts = _count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(indices)
    return indices, values / np.sqrt(values @ values)


def _compute_idf(docs: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(1 << _HASH_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                doc_freqs[_count_ngrams(text.as_py())[0]] += 1
        yield pa.record_batch(
            {"slot": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partition_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_doc_freqs, "slot long, holders long"
    )
    totals = (
        partition_counts.groupBy("slot")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(1 << _HASH_BITS)
    doc_freqs[totals["slot"].to_numpy()] = totals["holders"].to_numpy()
    # Every text contains the space unigram, so the maximum document frequency equals the document count.
    return (1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))).astype(np.float32)


def _augment_with_excerpts(
    examples: pa.Table | pa.RecordBatch, seed: int
) -> Iterator[tuple[str, str]]:
    for example in examples.to_pylist():
        text = example["text"]
        rng = np.random.default_rng([seed, abs(example["draw"])])
        length = int(np.exp(rng.uniform(*np.log(_EXCERPT_CHARS))))
        start = rng.integers(max(len(text) - length, 0) + 1)
        yield text, example["label"]
        yield text[start : start + length], example["label"]


def _calibrate_temperature(model: LanguageModel, examples: DataFrame) -> float:
    """Return the temperature that minimizes held-out cross-entropy (Guo et al., 2017), or 1 with no examples."""

    def compute_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = list(_augment_with_excerpts(batch, 0))
            labels = pa.array(
                [model.languages.index(label) for _, label in pairs], pa.int64()
            )
            logits = to_arrow_lists(
                [model.logits(text) for text, _ in pairs], np.float64
            )
            yield pa.record_batch({"label": labels, "logits": logits})

    scored = examples.mapInArrow(
        compute_logits, "label long, logits array<double>"
    ).toArrow()
    if not len(scored):
        return 1.0
    logits = np.stack(from_arrow_lists(scored["logits"]))
    n_classes = len(model.languages)
    # Label smoothing allows for one unseen error, so a perfectly classified sample cannot drive the temperature to 0.
    smoothing = 1 / (len(scored) + 2)
    targets = (
        np.eye(n_classes)[scored["label"].to_numpy()] * (1 - smoothing)
        + smoothing / n_classes
    )
    return float(
        min(
            _TEMPERATURES,
            key=lambda t: -(targets * np.log(softmax(logits / t) + 1e-300)).sum(),
        )
    )
