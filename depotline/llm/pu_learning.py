"""Positive-unlabelled (PU) learning of linear classifiers by non-negative risk minimisation.

Unlabelled examples are a mixture of both classes, in which the fraction of positives is ``prior``.
The negative-class risk is therefore the risk of labelling all unlabelled examples negative, minus
``prior`` times the risk of labelling the positives negative. A model can push this estimate below
zero by overfitting the positives; when that happens, training takes a gradient ascent step on it
instead (Kiryo et al., 2017).
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.llm.corpus import select_sampled_rows, sample_keys

TRAINING_STEPS = 300
LEARNING_RATE = 0.1
WEIGHT_DECAY = 1e-5
PRIOR_ESTIMATION_ROUNDS = 5

# Term features are numerous and sparse, so they use a lower learning rate and stronger regularisation.
TERM_LEARNING_RATE = 0.03
TERM_WEIGHT_DECAY = 1e-3


class SparseFeatures(NamedTuple):
    """A sparse matrix in COO format, with one row per example and ``width`` columns."""

    rows: np.ndarray = np.zeros(0, int)
    columns: np.ndarray = np.zeros(0, int)
    values: np.ndarray = np.zeros(0)
    width: int = 0


@dataclass(frozen=True)
class Examples:
    """Dense ``features`` and sparse ``terms`` per example, with positive and unlabelled masks."""

    features: np.ndarray
    positive: np.ndarray
    unlabelled: np.ndarray
    terms: SparseFeatures = SparseFeatures()

    def standardised(
        self, least_scale: float
    ) -> tuple["Examples", np.ndarray, np.ndarray]:
        """Return the examples with standardised dense features, plus the mean and scale used."""
        features = (
            self.features
            if len(self.features)
            else np.zeros((1, self.features.shape[1]))
        )
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), least_scale)
        return replace(self, features=(self.features - mean) / scale), mean, scale


@dataclass(frozen=True)
class Classifier:
    """The weights of a linear model and the class prior it was trained with."""

    weights: np.ndarray
    term_weights: np.ndarray
    bias: float
    prior: float

    def scores(
        self, features: np.ndarray, terms: SparseFeatures = SparseFeatures()
    ) -> np.ndarray:
        weighted_terms = terms.values * self.term_weights[terms.columns]
        dense_logits = np.einsum("ij,j", features, self.weights)
        return sigmoid(
            dense_logits
            + np.bincount(terms.rows, weighted_terms, len(dense_logits))
            + self.bias
        )


def sample_training_examples(
    documents: DataFrame, positives: DataFrame, sample_size: int
) -> DataFrame:
    """Sample rows of ``doc_id`` and ``text``, flagged as ``positive``, ``unlabelled`` or both.

    Samples up to ``sample_size`` ids from ``positives``, and up to as many from all of ``documents``.
    """
    samples = [
        sample_keys(df, "doc_id", sample_size).withColumn(
            "positive", F.lit(is_positive)
        )
        for df, is_positive in [(positives, True), (documents, False)]
    ]
    grouped = samples[0].union(samples[1]).groupBy("doc_id")
    keys = grouped.agg(
        F.max("positive").alias("positive"), (~F.min("positive")).alias("unlabelled")
    )
    return select_sampled_rows(documents.select("doc_id", "text"), keys)


def fit(
    examples: Examples,
    prior: float | None = None,
    decay: float = WEIGHT_DECAY,
    least_weight: float = -np.inf,
) -> Classifier:
    """Train a classifier for ``prior``; if None, alternate training and prior estimation from 0.5.

    ``decay`` and ``least_weight`` are the weight decay and the lower bound for the dense feature
    weights. If there are no positive or no unlabelled examples, every score is the initial prior.
    """
    initial_prior = 0.5 if prior is None else prior
    if not examples.positive.any() or not examples.unlabelled.any():
        zero_weights = map(np.zeros, (examples.features.shape[1], examples.terms.width))
        return Classifier(*zero_weights, logit(initial_prior), initial_prior)
    classifier = _minimise_risk(examples, initial_prior, decay, least_weight)
    # The ranking of high scores corrects an overestimated prior but overshoots slightly, because it
    # favours the training positives. The final rounds therefore clip scores at 0.5.
    for max_score in (1, 0.5) if prior is None else ():
        for _ in range(PRIOR_ESTIMATION_ROUNDS):
            scores = classifier.scores(examples.features, examples.terms).clip(
                max=max_score
            )
            estimated_prior = estimate_prior(
                scores[examples.positive], scores[examples.unlabelled]
            )
            if abs(estimated_prior - classifier.prior) < 0.001:
                break
            classifier = _minimise_risk(examples, estimated_prior, decay, least_weight)
    return classifier


def non_negative_risk(
    scores: np.ndarray, examples: Examples, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative risk under the sigmoid loss, and the training gradient per score."""
    positive_weights = prior * examples.positive / examples.positive.sum()
    negative_weights = (
        examples.unlabelled / examples.unlabelled.sum() - positive_weights
    )
    positive_risk = positive_weights @ (1 - scores)
    negative_risk = negative_weights @ scores
    if negative_risk < 0:
        return positive_risk, -negative_weights
    return positive_risk + negative_risk, negative_weights - positive_weights


def estimate_prior(positive_scores: np.ndarray, unlabelled_scores: np.ndarray) -> float:
    """Estimate the positive fraction of the unlabelled data by best-bin estimation (Garg et al., 2021).

    For any threshold, the fraction of unlabelled scores above it divided by the fraction of positive
    scores above it is an upper bound on the prior, and is exact when only positives remain. The
    threshold with the lowest upper confidence bound is used. The margin is wide because the scores
    come from the training examples.
    """
    thresholds = np.unique(positive_scores)
    positive_tail, unlabelled_tail = (
        1 - np.searchsorted(np.sort(scores), thresholds) / len(scores)
        for scores in (positive_scores, unlabelled_scores)
    )
    margin = sum(
        3 / np.sqrt(len(scores)) for scores in (positive_scores, unlabelled_scores)
    )
    best = np.argmin((unlabelled_tail + margin) / positive_tail)
    return float(min(unlabelled_tail[best] / positive_tail[best], 1))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def logit(probability: float) -> float:
    probability = min(max(probability, 1e-9), 1 - 1e-9)
    return float(np.log(probability / (1 - probability)))


def _minimise_risk(
    examples: Examples, prior: float, decay: float, least_weight: float
) -> Classifier:
    """Fit the dense weights, term weights and bias with full-batch Adam."""
    features = examples.features
    terms = examples.terms
    sizes = [features.shape[1], terms.width, 1]
    learning_rates = np.repeat(
        [LEARNING_RATE, TERM_LEARNING_RATE, LEARNING_RATE], sizes
    )
    weight_decays = np.repeat([decay, TERM_WEIGHT_DECAY, 0], sizes)
    parameters, first_moment, second_moment = np.zeros((3, sum(sizes)))
    weights, term_weights = np.split(parameters[:-1], sizes[:1])
    for step in range(1, TRAINING_STEPS + 1):
        scores = Classifier(weights, term_weights, parameters[-1], prior).scores(
            features, terms
        )
        logit_gradient = (
            non_negative_risk(scores, examples, prior)[1] * scores * (1 - scores)
        )
        term_gradient = np.bincount(
            terms.columns, logit_gradient[terms.rows] * terms.values, terms.width
        )
        gradient = (
            np.r_[logit_gradient @ features, term_gradient, logit_gradient.sum()]
            + weight_decays * parameters
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-10)
        )
        parameters -= learning_rates * update
        np.maximum(weights, least_weight, out=weights)
    return Classifier(weights, term_weights, float(parameters[-1]), prior)
