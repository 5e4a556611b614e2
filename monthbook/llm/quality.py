"""A quality classifier trained with positive-unlabelled (PU) learning, so it needs no negative examples.

The corpus is a mixture of positive (high-quality) and negative (low-quality) text, and the positive fraction is the
class prior. The negative risk therefore equals the loss on the whole corpus minus the positive class's contribution,
which is estimated from trusted documents. Training minimises this unbiased risk estimate while keeping its negative
class term non-negative, following Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    lit,
    stddev_pop,
    tanh,
    when,
    width_bucket,
)

from monthbook.llm.arrays import slice_text_batches
from monthbook.llm.corpus import (
    Batches,
    sample_by_hash,
    map_batches,
    stored,
    prepare_texts,
)

_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
}
FEATURE_NAMES = (
    *_CHARACTER_CLASSES,
    "stutter",
    "repeated_words",
    "commonest_word",
    "repeated_lines",
    "word_length",
    "words",
)

_CLASS_OF_BYTE = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in _CHARACTER_CLASSES.values()
    ]
)
_PRIOR_ROUNDS = 3
_PRIOR_BINS = 500
_TRAINING_STEPS = 400
_FINAL_TRAINING_STEPS = 100
_LEARNING_RATE = 0.08


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over :data:`FEATURE_NAMES`, with the class prior used to train it."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def margin(self) -> Column:
        """Return the log-odds that a feature row belongs to the positive class."""
        return sum(
            (col(name) * weight for name, weight in zip(FEATURE_NAMES, self.weights)),
            lit(self.bias),
        )

    def score(self, signals: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return ``doc_id``, a ``score`` in [0, 1], and ``predicted``, which is 1 when ``score >= threshold``."""
        score = when(col("words") > 0, (1 + tanh(self.margin() / 2)) / 2)
        scored = signals.select("doc_id", score.alias("score"))
        return scored.fillna({"score": 0.0}).withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    threshold: float = 0.7,
    sample_rows: int = 100_000,
) -> DataFrame:
    """Train with the ``trusted`` document ids as positives and return each document's ``score`` and ``predicted``.

    The weights are fitted on at most ``sample_rows`` trusted documents against the whole corpus, which is also used to
    estimate the class prior. Scores depend only on the full text, so identical texts get identical scores. Null, empty
    and blank texts score 0. If there are no trusted documents, all other texts score 1. See :mod:`monthbook.llm` for
    the handling of null ids, duplicate ids, extra columns and empty tables.
    """
    features = stored(extract_text_features(docs))
    return fit_quality_model(features, trusted, sample_rows).score(features, threshold)


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with the vocabulary-independent text features in :data:`FEATURE_NAMES`."""

    def featurise_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            features = np.array(
                [
                    _compute_features(text)
                    for text in batch["text"].cast(pa.binary()).to_pylist()
                ]
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **dict(zip(FEATURE_NAMES, features.T))}
            )

    return map_batches(
        prepare_texts(docs),
        featurise_batches,
        ", ".join(["doc_id long", *(f"{name} double" for name in FEATURE_NAMES)]),
    )


def fit_quality_model(
    signals: DataFrame,
    trusted: DataFrame,
    sample_rows: int = 100_000,
    prior: float | None = None,
) -> QualityModel:
    """Fit a model using at most ``sample_rows`` trusted rows as positives and all rows as unlabelled examples.

    For a corpus larger than ``sample_rows``, the model is fitted on a sample and then refined with one full scan per
    step. Feature means and standard deviations are computed over all rows, as is the class prior unless it is given.
    """
    trusted_flags = trusted.selectExpr("doc_id", "true AS trusted").distinct()
    features_with_fold = signals.filter("words > 0").selectExpr(
        "doc_id", *FEATURE_NAMES, "xxhash64(doc_id) & 1 AS half"
    )
    corpus = stored(features_with_fold.join(trusted_flags, "doc_id", "left"))
    positive = _sample_features(corpus.filter("trusted"), sample_rows)
    if not len(positive):
        return QualityModel((0.0,) * len(FEATURE_NAMES), math.inf, 1.0)
    moments = corpus.agg(
        array(*map(avg, FEATURE_NAMES)), array(*map(stddev_pop, FEATURE_NAMES))
    ).first()
    # Round away floating-point differences caused by the order in which partitions are summed.
    mean, stddev = np.round(moments, 6)
    sample = _TrainingSample(
        positive, _sample_features(corpus, sample_rows), mean, stddev + 1e-3
    )
    prior = _estimate_prior(corpus, sample) if prior is None else prior
    return sample.fit(
        prior, corpus if corpus.count() > len(sample.unlabelled) else None
    )


@dataclass(frozen=True)
class _TrainingSample:
    """Training rows from :func:`_sample_features`, with the statistics used to standardise their features."""

    positive: np.ndarray
    unlabelled: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def fit(self, prior: float, corpus: DataFrame | None = None) -> QualityModel:
        """Fit on this sample, then refine with the full ``corpus`` as the unlabelled set if it is given."""
        positive, unlabelled = (
            _scale_features(rows[:, 1:], self.centre, self.scale)
            for rows in (self.positive, self.unlabelled)
        )
        weights = minimise_risk(
            positive,
            partial(_mean_score, unlabelled),
            prior,
            np.zeros(positive.shape[1]),
            _TRAINING_STEPS,
        )
        if corpus is not None:
            score_corpus = partial(
                _mean_corpus_score,
                corpus.select(*FEATURE_NAMES),
                self.centre,
                self.scale,
            )
            weights = minimise_risk(
                positive, score_corpus, prior, weights, _FINAL_TRAINING_STEPS
            )
        weights, bias = weights[:-1] / self.scale, weights[-1]
        return QualityModel(
            tuple(weights.tolist()), float(bias - self.centre @ weights), prior
        )

    def without(self, fold: int) -> _TrainingSample:
        """Exclude one fold, or return the full sample if that would leave no positive or no unlabelled rows."""
        positive, unlabelled = (
            rows[rows[:, 0] != fold] for rows in (self.positive, self.unlabelled)
        )
        return (
            replace(self, positive=positive, unlabelled=unlabelled)
            if len(positive) and len(unlabelled)
            else self
        )


def _estimate_prior(corpus: DataFrame, sample: _TrainingSample) -> float:
    """Estimate the fraction of positive documents in the corpus using best-bin estimation (Garg et al., 2021).

    A threshold that only positives reach selects the same fraction of trusted documents as of all positives. The prior
    is the ratio of the corpus fraction to the trusted fraction at the threshold that minimises the ratio's upper
    confidence bound. Scoring itself needs a prior, so the two are updated alternately. Each of the two folds is scored
    by a model trained on the other.
    """
    prior = 0.5
    for _ in range(_PRIOR_ROUNDS):
        first_fold, second_fold = (
            _bin_scores(corpus.filter(col("half") == fold), sample.without(fold), prior)
            for fold in (0, 1)
        )
        bins = (
            first_fold.union(second_fold)
            .groupBy("bin")
            .agg(F.count("trusted"), F.count("*"))
            .collect()
        )
        tail_counts = np.cumsum(
            [counts for _, *counts in sorted(bins, reverse=True)], axis=0
        )
        trusted_fraction, corpus_fraction = (
            tail_counts[tail_counts[:, 0] > 0] / tail_counts[-1]
        ).T
        error_bound = np.sqrt(math.log(40) / (2 * tail_counts[-1])).sum()
        best_bin = np.argmin((corpus_fraction + error_bound) / trusted_fraction)
        prior = float(min(corpus_fraction[best_bin] / trusted_fraction[best_bin], 1.0))
    return prior


def _bin_scores(rows: DataFrame, sample: _TrainingSample, prior: float) -> DataFrame:
    """Return each row's ``trusted`` flag and margin ``bin``. Bins span the trusted mean +/- 5 standard deviations."""
    model = sample.fit(prior)
    margins = sample.positive[:, 1:] @ model.weights + model.bias
    z_scores = (model.margin() - float(margins.mean())) / (float(margins.std()) + 1e-6)
    return rows.select(
        "trusted", width_bucket(z_scores, lit(-5.0), lit(5.0), _PRIOR_BINS).alias("bin")
    )


def _sample_features(rows: DataFrame, max_rows: int) -> np.ndarray:
    """Sample at most ``max_rows`` rows into a matrix with the fold in the first column, followed by the features."""
    sampled = sample_by_hash(rows, "doc_id", max_rows).selectExpr(
        "tinyint(half)", *FEATURE_NAMES
    )
    return np.column_stack([column.to_numpy() for column in sampled.toArrow().columns])


def _scale_features(
    signals: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Standardise the features and append a column of ones for the bias."""
    return np.column_stack([(signals - centre) / scale, np.ones(len(signals))])


def minimise_risk(
    positive: np.ndarray,
    score_unlabelled: Callable[[np.ndarray], tuple[float, np.ndarray]],
    prior: float,
    weights: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Fit linear weights to minimise non-negative sigmoid risk, using Adam with a learning rate decaying to zero."""
    first_moment, second_moment = np.zeros((2, len(weights)))
    weight_decay = 1e-4 + 0.1 / len(positive)
    for step in range(1, steps + 1):
        positive_score, positive_grad = _mean_score(positive, weights)
        unlabelled_score, unlabelled_grad = score_unlabelled(weights)
        negative_risk = unlabelled_score - prior * positive_score
        negative_grad = unlabelled_grad - prior * positive_grad
        # A risk below zero indicates overfitting, so use gradient ascent on that term to correct it.
        gradient = (
            negative_grad - prior * positive_grad
            if negative_risk >= 0
            else -negative_grad
        ) + weight_decay * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights = weights - _LEARNING_RATE * (1 - step / steps) * direction
    return weights


def _mean_score(rows: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean score (the loss if all rows are labelled negative) and its gradient."""
    scores = (1 + np.tanh(rows @ weights / 2)) / 2
    return scores.mean(), scores * (1 - scores) @ rows / len(rows)


def _mean_corpus_score(
    signals: DataFrame, centre: np.ndarray, scale: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean score over a DataFrame and its gradient. Each task emits one row of partial sums."""

    def sum_partition(batches: Batches) -> Batches:
        sums = np.zeros(2 + len(weights))
        for batch in batches:
            rows = _scale_features(
                np.column_stack([column.to_numpy() for column in batch.columns]),
                centre,
                scale,
            )
            sums += len(rows) * np.hstack([1, *_mean_score(rows, weights)])
        yield pa.record_batch({"sums": [sums]})

    totals = np.sum(
        [
            row.sums
            for row in map_batches(
                signals, sum_partition, "sums array<double>"
            ).collect()
        ],
        axis=0,
    )
    return totals[1] / totals[0], totals[2:] / totals[0]


def _compute_features(text: bytes) -> list[float]:
    """Compute a text's features. Proportions are smoothed and square-rooted so that short texts are not outliers."""
    words = text.lower().split()
    lines = [line for line in text.splitlines() if line]
    word_counts = Counter(words)
    char_ratios = (
        _CLASS_OF_BYTE
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / (len(text) + 20)
    )
    repeat_counts = [
        sum(map(operator.eq, words, words[1:])),
        len(words) - len(word_counts),
        max(word_counts.values(), default=1) - 1,
    ]
    duplicate_line_ratio = (len(lines) - len(set(lines))) / (len(lines) + 4)
    ratios = [
        *char_ratios,
        *(count / (len(words) + 4) for count in repeat_counts),
        duplicate_line_ratio,
    ]
    return [
        *map(math.sqrt, ratios),
        math.log((len(text) + 24) / (len(words) + 4)),
        math.log1p(len(words)),
    ]
