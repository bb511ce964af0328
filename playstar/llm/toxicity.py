"""A toxicity classifier trained to be invariant to the identity terms in a sentence.

Abusive text often names the group it targets, so a naive classifier learns to flag the identity term itself. Here,
each labelled sentence with an identity term is paired with counterfactuals that name other groups, and differences
in their scores are penalised (Garg et al., "Counterfactual fairness in text classification through robustness", 2019).

The model is a sparse noisy-OR: each word or stem present has an independent probability of making the text toxic. A
single insult is therefore enough, regardless of text length, and non-toxic words cannot offset it.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, length, lit, pmod

from playstar.llm.arrays import from_arrow_lists
from playstar.llm.training import sample_labelled_texts, apply_text_udf, train_in_shards
from playstar.session import run_concurrently
from playstar.storage.scratch import materialize, scratch_scope

# Groups of English identity terms. Terms within a group are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "european",
        "latino",
        "indian",
        "chinese",
        "mexican",
    ),
    (
        "asians",
        "africans",
        "arabs",
        "europeans",
        "latinos",
        "indians",
        "mexicans",
        "immigrants",
        "refugees",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "straight",
        "heterosexual",
        "homosexual",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)

_WORD = re.compile(r"\w+")
_SENTENCE_END = re.compile(r"[.!?\n]+")
# Wildcard suffixes match a word to variants that have one extra letter or differ in the last one to four letters.
_SUFFIX_MASKS = ((None, "?"), (-1, "?"), (-2, "??"), (-3, "???"), (-4, "????"))
_MIN_STEM_LENGTH = 3
# Chosen by cross-validation: low thresholds admit noise on large datasets; high ones drop real features on small ones.
_CHI_SQUARE_THRESHOLDS = (40, 20, 10, 5, 2.5, 0)
_NUM_FOLDS = 5
_NUM_SWEEPS = 60
_MAX_STEP_SIZE = 0.5
_MIN_EVIDENCE = 1e-3
_TRAINING_SCHEMA = pa.schema(
    {"draw": pa.int64(), "label": pa.int32(), "entries": pa.list_(pa.int32())}
)


@dataclass(frozen=True)
class ToxicityModel:
    """Positive weights for the selected features. A feature is a word, or a stem with one ``?`` per masked letter.

    A text's evidence is the bias plus the sum of its feature weights. It is non-toxic with probability e ** -evidence.
    """

    weights: Mapping[str, float]
    bias: float

    def probability(self, text: str) -> float:
        return -math.expm1(
            -self.bias
            - math.fsum(
                self.weights[feature]
                for feature in self.weights.keys() & _extract_features(text)
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column with the probability of label 1.

        Texts are not truncated. A null or empty text gets the same score as any text with no known features.
        """
        return docs.withColumn(
            "score", apply_text_udf(self.probability, "double", pa.float64())
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    fairness: float = 200.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_features: int = 20_000,
    l1: float = 1.0,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` rows of ``labels``, which has ``doc_id`` and a ``label`` of 0 or 1.

    The objective is the log loss, plus ``fairness`` times the squared change in evidence for each counterfactual
    pair, plus ``l1`` times the L1 norm of the weights. Candidates are the ``max_features`` features most associated
    with the label. Cross-validation on the same labels selects the chi-square threshold, which may be zero.
    Non-binary labels, null labels and labels without a document are ignored; if none remain, every text scores 0.5.
    """
    binary_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    with scratch_scope(docs.sparkSession):
        sample = sample_labelled_texts(docs, binary_labels, max_examples)
        *fold_rankings, full_ranking = _rank_features(sample, max_features)
        features = sorted(set(full_ranking).union(*fold_rankings))
        feature_ids = {
            feature: feature_id for feature_id, feature in enumerate(features, 1)
        }
        rows = materialize(_build_training_rows(sample, feature_ids, identity_terms))
        initial_weights = np.array([math.log(2), *[0.0] * len(features)])

        def fit(
            train_rows: DataFrame,
            ranking: Mapping[str, float],
            thresholds: Sequence[float],
        ) -> np.ndarray:
            """Fit one row of weights for each minimum chi-square in ``thresholds``."""
            selected_ids = [
                np.array(
                    [
                        0,
                        *[
                            feature_ids[feature]
                            for feature in ranking
                            if ranking[feature] >= threshold
                        ],
                    ]
                )
                for threshold in thresholds
            ]

            def train(models: np.ndarray, shard: pa.Table, _: int) -> None:
                for model, trainable_ids in zip(models, selected_ids):
                    _run_coordinate_descent(model, trainable_ids, shard, fairness, l1)

            return train_in_shards(
                train_rows,
                2 * F.size("entries"),
                np.tile(initial_weights, (len(thresholds), 1)),
                train,
                epochs=1,
            )

        def validate(fold: int) -> np.ndarray:
            is_validation = pmod("draw", lit(_NUM_FOLDS)) == fold
            models = fit(
                rows.filter(~is_validation), fold_rankings[fold], _CHI_SQUARE_THRESHOLDS
            )
            return _sum_squared_errors(rows.filter(is_validation), models)

        errors = sum(
            run_concurrently(
                docs.sparkSession,
                [partial(validate, fold) for fold in range(_NUM_FOLDS)],
            )
        )
        weights = fit(rows, full_ranking, [_CHI_SQUARE_THRESHOLDS[errors.argmin()]])[
            0
        ].tolist()
    return ToxicityModel(
        {feature: weight for feature, weight in zip(features, weights[1:]) if weight},
        weights[0],
    )


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> Iterator[tuple[str, str]]:
    """Yield a case-folded (sentence, counterfactual) pair for every possible substitution of one identity term."""
    alternatives = {term: terms for terms in identity_terms for term in terms}
    for sentence in _SENTENCE_END.split(text.casefold()):
        for term in sorted(alternatives.keys() & _WORD.findall(sentence)):
            parts = re.split(rf"\b{re.escape(term)}\b", sentence)
            yield from (
                (sentence, replacement.join(parts))
                for replacement in alternatives[term]
                if replacement != term
            )


def _extract_features(text: str) -> set[str]:
    words = set(_WORD.findall(text.casefold()))
    stems = [
        stem + mask
        for end, mask in _SUFFIX_MASKS
        for word in words
        if len(stem := word[:end]) >= _MIN_STEM_LENGTH
    ]
    return words.union(stems)


def _rank_features(sample: DataFrame, max_features: int) -> list[dict[str, float]]:
    """Rank the features that at least double the odds of label 1 by descending chi-square.

    Returns one ranking for each fold's training split, followed by one for the full sample.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_frequencies = defaultdict(Counter)
            for text, label, fold in zip(
                batch["text"], batch["label"].to_pylist(), batch["fold"].to_pylist()
            ):
                doc_frequencies[label, fold].update(_extract_features(text.as_py()))
            for (label, fold), counts in doc_frequencies.items():
                if size := len(counts):
                    columns = {
                        "cue": [*counts],
                        "label": [label] * size,
                        "fold": [fold] * size,
                    }
                    yield pa.record_batch(columns | {"n": [*counts.values()]})

    def sum_training_counts(label: int) -> Column:
        return array(
            *[
                expr(f"sum(IF(label = {label} AND fold != {fold}, n, 0))")
                for fold in range(_NUM_FOLDS + 1)
            ]
        )

    with_folds = sample.withColumn("fold", pmod("draw", lit(_NUM_FOLDS)))
    count_exprs = sum_training_counts(1).alias("toxic"), sum_training_counts(0).alias(
        "clean"
    )
    class_counts = with_folds.withColumn("n", lit(1)).agg(*count_exprs).first()
    feature_counts = (
        with_folds.mapInArrow(
            count_features, "cue string, label long, fold long, n long"
        )
        .groupBy("cue")
        .agg(*count_exprs)
    )
    candidates = materialize(feature_counts.filter(col("toxic")[_NUM_FOLDS] > 0))

    def rank(fold: int) -> dict[str, float]:
        num_toxic = class_counts.toxic[fold] or 0
        num_clean = class_counts.clean[fold] or 0
        total = num_toxic + num_clean
        chi_square = expr(
            f"try_divide({total} * excess * excess, n * ({total} - n) * {num_toxic * num_clean})"
        )
        ranked = (
            candidates.selectExpr(
                "cue", f"double(toxic[{fold}]) AS a", f"double(clean[{fold}]) AS b"
            )
            .selectExpr(
                "cue",
                "a + b AS n",
                f"a * ({num_clean} - b) AS pro",
                f"b * ({num_toxic} - a) AS contra",
            )
            .withColumn("excess", expr(f"greatest(pro - contra - {total} / 2, 0)"))
            .withColumn("chi_square", chi_square)
            .filter("n > 1 AND chi_square IS NOT NULL AND pro >= 2 * contra")
            .orderBy(
                desc("chi_square"),
                col("cue").endswith("?"),
                length("cue").desc(),
                "cue",
            )
        )
        return {row.cue: row.chi_square for row in ranked.limit(max_features).collect()}

    return [
        *run_concurrently(
            sample.sparkSession, [partial(rank, fold) for fold in range(_NUM_FOLDS + 1)]
        )
    ]


def _build_training_rows(
    sample: DataFrame,
    feature_ids: Mapping[str, int],
    identity_terms: Sequence[Sequence[str]],
) -> DataFrame:
    """Build a sparse row for each text, and an unlabelled row for each counterfactual pair's feature difference.

    ``entries`` holds feature IDs, negated where the weight is subtracted. ID 0 is the bias.
    """

    def get_feature_ids(text: str) -> set[int]:
        return {
            feature_ids[feature]
            for feature in feature_ids.keys() & _extract_features(text)
        }

    def generate_rows(text: str, label: int, draw: int) -> Iterator[dict]:
        yield {"draw": draw, "label": label, "entries": [0, *get_feature_ids(text)]}
        for sentence, counterfactual in generate_counterfactuals(text, identity_terms):
            before, after = get_feature_ids(sentence), get_feature_ids(counterfactual)
            if before != after:
                yield {
                    "draw": draw,
                    "entries": [
                        *before - after,
                        *[-feature_id for feature_id in after - before],
                    ],
                }

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    row
                    for example in batch.to_pylist()
                    for row in generate_rows(**example)
                ],
                _TRAINING_SCHEMA,
            )

    return sample.mapInArrow(encode, "draw long, label int, entries array<int>")


def _sum_squared_errors(rows: DataFrame, models: np.ndarray) -> np.ndarray:
    """Return the sum of squared errors between scores and labels for each row of weights in ``models``.

    Unlike the log loss, this metric is robust to the few toxic texts that contain no known features.
    """

    def compute_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        errors = np.zeros(len(models))
        for batch in batches:
            for row in batch.to_pylist():
                errors += (
                    row["label"]
                    + np.expm1(-models[:, row["entries"]].sum(axis=1, dtype=np.float64))
                ) ** 2
        yield pa.record_batch({"errors": [errors]})

    partition_errors = (
        rows.filter("label IS NOT NULL")
        .mapInArrow(compute_errors, "errors array<double>")
        .collect()
    )
    return sum(
        (np.array(row.errors) for row in partition_errors), np.zeros(len(models))
    )


def _run_coordinate_descent(
    weights: np.ndarray,
    trainable_ids: np.ndarray,
    rows: pa.Table,
    fairness: float,
    l1: float,
) -> None:
    """Minimise the convex loss by coordinate descent with clipped Newton steps, starting from zero weights.

    Updates only the weights indexed by ``trainable_ids``, in place and in that order.
    """
    is_counterfactual = rows["label"].is_null().to_numpy()
    labels = rows["label"].fill_null(0).to_numpy()
    row_entries = from_arrow_lists(rows["entries"])
    entries = np.concatenate(row_entries)
    row_indices = np.repeat(np.arange(len(rows)), list(map(len, row_entries)))
    order = np.argsort(np.abs(entries), kind="stable")
    bounds = np.searchsorted(np.abs(entries[order]), np.arange(1, len(weights)))
    columns = list(
        zip(
            np.split(row_indices[order], bounds),
            np.split(np.where(entries[order] < 0, -1.0, 1.0), bounds),
        )
    )

    weights[0] = _MIN_EVIDENCE
    evidence = np.full(len(rows), _MIN_EVIDENCE)
    for sweep in range(_NUM_SWEEPS):
        # Most weights stay at zero, so revisit zero weights only on every tenth sweep.
        for feature_id in (
            trainable_ids
            if sweep % 10 == 0
            else trainable_ids[weights[trainable_ids] != 0]
        ):
            feature_rows, signs = columns[feature_id]
            row_evidence = evidence[feature_rows]
            is_pair = is_counterfactual[feature_rows]
            is_toxic = labels[feature_rows] == 1
            odds_against = 1 / np.expm1(row_evidence[is_toxic].clip(_MIN_EVIDENCE, 50))
            gradient = (
                l1
                + np.count_nonzero(~is_pair & ~is_toxic)
                - odds_against.sum()
                + 2 * fairness * (signs * row_evidence) @ is_pair
            )
            curvature = (
                odds_against @ (1 + odds_against) + 2 * fairness * is_pair.sum() + 1e-9
            )
            lower_bound = max(
                weights[feature_id] - _MAX_STEP_SIZE,
                0.0 if feature_id else _MIN_EVIDENCE,
            )
            new_weight = min(
                max(weights[feature_id] - gradient / curvature, lower_bound),
                weights[feature_id] + _MAX_STEP_SIZE,
            )
            evidence[feature_rows] = (
                row_evidence + (new_weight - weights[feature_id]) * signs
            )
            weights[feature_id] = new_weight
