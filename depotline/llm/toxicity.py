"""Toxicity classifier trained on confirmed toxic documents and unlabelled text (PU learning).

No word list or negative examples are needed. The model is linear in the densities of hashed words
and character n-grams, and minimises the non-negative risk for the corpus's toxic class prior. A
term's weight is its individual weight plus weights shared by all terms that are similarly
associated with the toxic examples. This lets the model rank texts from only a few examples and
improve as more are added. During training, term association is computed leave-one-out, excluding
each text's own votes, to avoid overfitting to chance correlations.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.llm import pu_learning
from depotline.llm.batches import (
    to_list_array,
    flatten_lists,
    map_batches,
    offsets_to_row_indices,
    with_batch_columns,
)
from depotline.llm.ngrams import count_votes, hash_terms, is_short_term
from depotline.llm.words import normalize_texts
from depotline.sources.scratch import materialize, materialize_with_metrics

# A text contributes one vote per distinct word containing a term, capped at this value.
MAX_VOTES = 3

# Terms share a weight for each pair of G statistic and lift thresholds that they reach. Lift is
# the ratio of a term's frequency in the toxic examples to its frequency in the other texts.
EVIDENCE_THRESHOLDS = (4, 7, 10, 15, 25, 50)
LIFT_THRESHOLDS = (2, 4, 8)


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with ``weights`` for the sorted hash ``buckets``; all others have zero weight."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        terms = hash_terms(normalize_texts(texts), self.buckets)
        contributions = (
            terms.densities * self.weights[np.searchsorted(self.buckets, terms.buckets)]
        )
        return [
            pu_learning.sigmoid(
                np.bincount(terms.rows, contributions, len(texts)) + self.bias
            )
        ]


def fit_toxicity_model(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float | None = None,
    sample_size: int = 10_000,
) -> ToxicityModel:
    """Train a toxicity classifier on ``documents``, using the ``confirmed`` ids as positives.

    ``prior`` is the fraction of toxic documents in the corpus and is estimated if omitted. Samples
    up to ``sample_size`` confirmed and ``sample_size`` unlabelled documents, deduplicated by
    ``doc_id``; rows with a null id are ignored. If no term is associated with the confirmed texts
    (e.g. none or all of the texts are confirmed), every text scores ``prior``, or 0 if omitted.
    """
    texts = pu_learning.sample_training_examples(documents, confirmed, sample_size)
    texts = with_batch_columns(
        texts, "text", lambda raw: [normalize_texts(raw)], "text string"
    )
    texts = materialize(texts)
    buckets, votes, totals = _select_indicative_terms(texts)
    if not len(buckets):
        return ToxicityModel(
            buckets, np.zeros(0), pu_learning.logit(prior or 0), prior or 0
        )

    examples, centre, scale = _build_examples(
        texts, buckets, votes, totals
    ).standardised(least_scale=1)
    classifier = pu_learning.fit(examples, prior, decay=1e-3, least_weight=0)
    shared_weights = classifier.weights / scale
    weights = (
        _shared_weight_mask(_bin_terms(buckets, votes, totals)) @ shared_weights
        + classifier.term_weights
    )
    return ToxicityModel(
        buckets, weights, classifier.bias - centre @ shared_weights, classifier.prior
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score"
) -> DataFrame:
    """Add a ``score`` column in [0, 1] for each full text; 0.5 or higher means likely toxic.

    Case and punctuation are ignored. Null and empty texts score the same as any text with no
    weighted terms, and identical texts get the same score. All rows and other columns are
    preserved, an existing ``score`` column is overwritten, and empty input gives empty output.
    Scoring a text takes about 30 times its size in memory.
    """
    return with_batch_columns(documents, text, model.predict, f"{score} double")


def _bin_terms(
    buckets: np.ndarray, votes: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return each term's bin indices, with one row each for G statistic, lift and shortness."""
    expected = np.maximum(votes.sum(axis=0), 1) * totals[:, None] / totals.sum()
    g_statistic = 2 * (votes * np.log(np.maximum(votes, 1) / expected)).sum(axis=0)
    lift = votes[0] / totals[0] * totals[1] / (votes[1] + 1)
    bins = [
        np.digitize(g_statistic, EVIDENCE_THRESHOLDS),
        np.digitize(lift, LIFT_THRESHOLDS),
    ]
    return np.stack([*bins, 1 + is_short_term(buckets)])


_BIN_COUNTS = (len(EVIDENCE_THRESHOLDS), len(LIFT_THRESHOLDS), 2)


def _shared_weight_mask(bins: np.ndarray) -> np.ndarray:
    """Return a boolean matrix indicating which shared weights apply to each term."""
    bin_thresholds = np.indices(_BIN_COUNTS).reshape(len(bins), 1, -1)
    return (bins[:, :, None] > bin_thresholds).all(axis=0)


def _select_indicative_terms(
    texts: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted buckets meeting the lowest thresholds, their class votes, and class totals."""
    total_exprs = {
        label: F.greatest(F.sum(label), F.lit(1)) for label in ("positive", "others")
    }
    vote_counts, metrics = materialize_with_metrics(
        count_votes(texts, MAX_VOTES), **total_exprs
    )
    totals = np.array([metrics[label] for label in total_exprs])

    def filter_indicative(*columns: pa.Array) -> np.ndarray:
        table = np.array(columns, np.int32)
        return table[:, _bin_terms(table[0], table[1:], totals).all(axis=0)]

    selected = map_batches(
        vote_counts, filter_indicative, "bucket int, positive int, others int"
    ).toArrow()
    buckets, *votes = (
        column.to_numpy() for column in selected.sort_by("bucket").columns
    )
    return buckets, np.array(votes), totals


def _build_examples(
    texts: DataFrame, buckets: np.ndarray, votes: np.ndarray, totals: np.ndarray
) -> pu_learning.Examples:
    """Build examples from each text's indicative term densities and their sums per shared weight."""

    def extract_term_features(normalized_texts: pa.Array) -> list[pa.Array]:
        terms = hash_terms(normalized_texts, buckets)
        offsets = np.searchsorted(terms.rows, np.arange(len(normalized_texts) + 1))
        columns = np.searchsorted(buckets, terms.buckets)
        fields = [columns, np.minimum(terms.forms, MAX_VOTES), terms.densities]
        return [to_list_array(field, offsets) for field in fields]

    schema = "columns array<int>, votes array<byte>, densities array<float>"
    table = (
        with_batch_columns(texts, "text", extract_term_features, schema)
        .drop("text")
        .toArrow()
    )
    table = table.sort_by("doc_id")
    positive, unlabelled = (
        table[name].to_numpy() for name in ("positive", "unlabelled")
    )
    columns, own_votes, densities = (
        flatten_lists(field)[0].to_numpy() for field in table.columns[-3:]
    )
    rows = offsets_to_row_indices(flatten_lists(table["columns"])[1])

    leave_one_out_votes = (
        votes[:, columns] - own_votes * np.stack([positive, ~positive])[:, rows]
    )
    bins = _bin_terms(buckets[columns], leave_one_out_votes, totals)
    is_indicative = bins.all(axis=0)
    density_by_bin = np.zeros((len(table), *_BIN_COUNTS))
    np.add.at(
        density_by_bin,
        (rows[is_indicative], *bins[:, is_indicative] - 1),
        densities[is_indicative],
    )
    all_bins = np.indices(_BIN_COUNTS).reshape(len(bins), -1) + 1
    features = density_by_bin.reshape(len(table), -1) @ _shared_weight_mask(all_bins)
    terms = pu_learning.SparseFeatures(
        rows[is_indicative],
        columns[is_indicative],
        densities[is_indicative],
        len(buckets),
    )
    return pu_learning.Examples(features, positive, unlabelled, terms)
