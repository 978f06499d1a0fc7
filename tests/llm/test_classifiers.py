"""Tests for positive-unlabelled (PU) learning and the toxicity and quality classifiers."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from depotline.llm import ngrams, pu_learning, stages
from depotline.llm.corpus import read_table
from depotline.llm.quality import fit_quality_model, score_quality
from depotline.llm.queries import quality_scores, toxicity_scores
from depotline.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    index_by_id,
    create_documents_df,
    create_edge_case_documents_df,
    prose,
    read_rows,
)

# Synthetic placeholders for toxic terms.
SLURS = ["blorgh", "zzyxqa", "grumpf"]


def make_toxic_text(seed: int) -> str:
    return f"{prose(seed, 50)} {SLURS[seed % 3].title()}! {prose(-seed, 50)} {SLURS[seed % 2]}"


def make_low_quality_text(seed: int) -> str:
    """Return text deliberately corrupted in one of three ways, depending on the seed."""
    words = prose(seed).split()
    variants = [" | ".join(words), " ".join(words[:3] * 40), "!! ".join(words).upper()]
    return variants[seed % 3]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    corpus_df = create_documents_df(
        spark, [make_toxic_text(n) if n % 8 == 0 else prose(n) for n in range(800)]
    )
    return fit_toxicity_model(
        corpus_df, corpus_df.filter("doc_id % 8 = 0 AND doc_id < 400")
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    corpus_df = create_documents_df(
        spark,
        [make_low_quality_text(n) if n % 4 == 0 else prose(n) for n in range(600)],
    )
    return fit_quality_model(corpus_df, corpus_df.filter("doc_id % 4 = 1"))


def test_negative_class_risk_is_clamped_at_zero():
    positive = np.array([1, 1, 0, 0], bool)
    unlabelled = np.array([0, 0, 1, 1], bool)
    examples = pu_learning.Examples(np.zeros((4, 0)), positive, unlabelled)
    risk, weights = pu_learning.non_negative_risk(
        np.array([0.8, 0.6, 0.9, 0.3]), examples, 0.5
    )
    assert risk == pytest.approx(0.5 * 0.3 + (0.6 - 0.5 * 0.7))
    assert weights.tolist() == [-0.5, -0.5, 0.5, 0.5]
    risk, weights = pu_learning.non_negative_risk(
        np.array([0.8, 0.6, 0.1, 0.1]), examples, 0.5
    )
    assert risk == pytest.approx(0.5 * 0.3)
    assert weights.tolist() == [0.25, 0.25, -0.5, -0.5]


@pytest.mark.parametrize("prior", [0.1, 0.5, 0.9])
def test_fit_recovers_true_labels_and_class_prior(prior):
    rng = np.random.default_rng(1)
    is_labelled = np.arange(5000) < 1000
    y_true = is_labelled | (rng.random(5000) < prior)
    features = rng.normal(size=(5000, 4)) + np.where(y_true, 1.3, -1.3)[:, None]
    classifier = pu_learning.fit(
        pu_learning.Examples(features, is_labelled, ~is_labelled)
    )
    assert classifier.prior == pytest.approx(prior, abs=0.03)
    assert np.mean((classifier.scores(features) >= 0.5) == y_true) > 0.97


def test_fit_reaches_grid_search_minimum_risk():
    def compute_risk(weights: tuple[float, float], bias: float) -> float:
        scores = 1 / (1 + np.exp(-features @ weights - bias))
        negative_risk = scores[~is_labelled].mean() - 0.3 * scores[is_labelled].mean()
        penalty = 0.01 / 2 * np.dot(weights, weights)
        return 0.3 * (1 - scores[is_labelled]).mean() + max(negative_risk, 0) + penalty

    rng = np.random.default_rng(2)
    is_labelled = np.arange(400) < 100
    y_true = is_labelled | (rng.random(400) < 0.3)
    features = rng.normal(size=(400, 2)) + np.outer(y_true - 0.3, [2.5, -1])
    classifier = pu_learning.fit(
        pu_learning.Examples(features, is_labelled, ~is_labelled), 0.3, 0.01
    )
    min_risk = min(
        compute_risk(point[:2], point[2])
        for point in product(np.linspace(-4, 4, 33), repeat=3)
    )
    assert compute_risk(classifier.weights, classifier.bias) <= min_risk + 1e-3


def test_hash_terms_matches_reference_implementation():
    texts = [prose(1, 300), None, "ab ab abcdefghi abcde", prose(2, 7, "east")]
    expected = []
    for row, words in enumerate((text or "").split() for text in texts):
        densities = {}
        for word in set(words):
            for term in {
                word,
                *(word[:length] for length in (4, 5, 6, 7)),
                f" {word[-3:]}",
            }:
                densities.setdefault(term, []).append(
                    min(100 * words.count(word) / len(words), 1)
                )
        expected += [
            (row, len(t) <= 4, len(values), round(sum(values), 6))
            for t, values in densities.items()
        ]
    actual = ngrams.hash_terms(pa.array(texts))
    columns = (
        actual.rows,
        ngrams.is_short_term(actual.buckets),
        actual.forms,
        actual.densities.round(6),
    )
    assert sorted(zip(*columns)) == sorted(expected)


def test_toxicity_model_ranks_unseen_texts_with_few_labels(spark, sample):
    toxic_by_id = {row["doc_id"]: row["toxic"] for row in read_rows(sample, "labels")}
    corpus_df, labels_df = (
        read_table(spark, sample, name) for name in ("documents", "labels")
    )
    train_filter = "doc_id < 250"
    model = fit_toxicity_model(
        corpus_df.filter(train_filter),
        labels_df.filter(f"{train_filter} AND toxic = 1"),
        0.12,
    )
    rows = score_toxicity(corpus_df.filter(f"NOT {train_filter}"), model).collect()
    clean_scores, toxic_scores = (
        [row.score for row in rows if toxic_by_id.get(row.doc_id) == n] for n in (0, 1)
    )
    # A third of the toxic texts are in languages that this small training set barely covers.
    assert np.greater.outer(toxic_scores, clean_scores).mean() > 0.7


def test_quality_model_rarely_rejects_clean_text_with_few_labels(spark, sample):
    corpus_df, labels_df = (
        read_table(spark, sample, name) for name in ("documents", "labels")
    )
    positives_df = labels_df.filter("quality = 1")
    model = fit_quality_model(
        corpus_df.filter("doc_id < 200"), positives_df.filter("doc_id < 200")
    )
    scores = (
        score_quality(corpus_df.join(positives_df, "doc_id"), model)
        .select("score")
        .collect()
    )
    assert np.mean(np.array(scores) >= 0.3) > 0.98


def test_gibberish_scores_low_when_absent_from_training_data(spark, sample):
    positive_ids = {
        row["doc_id"] for row in read_rows(sample, "labels") if row["quality"]
    }
    texts = [
        row["text"].split()
        for row in read_rows(sample, "documents")
        if row["doc_id"] in positive_ids
    ]
    rng, texts = random.Random(1), [words for words in texts if len(words) >= 100][:100]
    # These texts are deliberately corrupted.
    shuffled = [" ".join(rng.sample(words, len(words))) for words in texts]
    consonants = [
        " ".join(
            "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=len(word))) for word in words
        )
        for words in texts
    ]
    model = stages.train_quality_model(
        spark, read_table(spark, sample, "documents"), sample
    )
    scored_df = score_quality(
        create_documents_df(spark, ["x", *shuffled, *consonants]), model
    )
    assert scored_df.filter("score >= 0.3").collect() == []


def test_toxicity_model_classifies_unseen_texts(spark, toxicity_model):
    assert toxicity_model.prior == pytest.approx(1 / 8, abs=0.02)
    texts = [make_toxic_text(n) if n % 2 else prose(n) for n in range(1000, 1100)]
    rows = score_toxicity(create_documents_df(spark, texts), toxicity_model).collect()
    assert all((row.score >= 0.5) == row.doc_id % 2 for row in rows)


def test_detects_unseen_inflections_of_short_toxic_stem(spark):
    def make_inflected_text(seed: int) -> str:
        """Return text with three inflections of a synthetic toxic stem, unique to this seed."""
        return " ".join(
            [prose(seed), *(f"gruz{chr(0x4E00 + 3 * seed + n)}" for n in range(3))]
        )

    corpus_df = create_documents_df(
        spark, [make_inflected_text(n) if n % 8 == 0 else prose(n) for n in range(400)]
    )
    model = fit_toxicity_model(
        corpus_df, corpus_df.filter("doc_id % 8 = 0 AND doc_id < 80"), 1 / 8
    )
    texts = [make_inflected_text(n) if n % 2 else prose(n) for n in range(1000, 1040)]
    rows = score_toxicity(create_documents_df(spark, texts), model).collect()
    assert all((row.score >= 0.5) == row.doc_id % 2 for row in rows)


def test_quality_model_classifies_unseen_texts(spark, quality_model):
    assert quality_model.prior == pytest.approx(3 / 4, abs=0.02)
    texts = [prose(n) if n % 2 else make_low_quality_text(n) for n in range(1000, 1100)]
    rows = score_quality(create_documents_df(spark, texts), quality_model).collect()
    assert all((row.score >= 0.3) == row.doc_id % 2 for row in rows)


def test_scoring_does_not_truncate_long_texts(spark, toxicity_model, quality_model):
    clean_prefix = prose(1, 3000)
    toxic_df = create_documents_df(spark, [clean_prefix + f" {SLURS[0]}" * 100])
    assert score_toxicity(toxic_df, toxicity_model).first().score > 0.5
    spam_df = create_documents_df(
        spark, [clean_prefix + make_low_quality_text(2) * 400]
    )
    assert score_quality(spam_df, quality_model).first().score < 0.3


def test_scores_edge_case_rows(spark, toxicity_model, quality_model):
    input_df = create_edge_case_documents_df(spark, "score", "positive", "row")
    scored_df = score_quality(
        score_toxicity(input_df, toxicity_model), quality_model, score="quality"
    )
    rows = index_by_id(scored_df)
    assert scored_df.count() == input_df.count()
    assert all(0 <= row.score < 0.5 and 0 <= row.quality <= 1 for row in rows.values())
    assert [rows[n].quality for n in (0, 1, 2)] == [0, 0, 0]
    assert min(rows[n].quality for n in (51, None)) > 0.5
    assert {(row.positive, row.row) for row in rows.values()} == {("mine", "mine")}


@pytest.mark.parametrize(
    "corpus_rows, known_rows", [(0, 0), (99, 0), (0, 99), (99, 99)]
)
def test_models_fitted_on_edge_case_or_empty_input_accept_clean_text(
    spark, corpus_rows, known_rows
):
    edge_case_df = create_edge_case_documents_df(spark, "positive", "key")
    corpus_df = edge_case_df.limit(corpus_rows)
    positives_df = edge_case_df.limit(known_rows)
    clean_df = create_documents_df(spark, [prose(1)])
    assert (
        score_toxicity(clean_df, fit_toxicity_model(corpus_df, positives_df))
        .first()
        .score
        < 0.5
    )
    assert (
        score_quality(clean_df, fit_quality_model(corpus_df, positives_df))
        .first()
        .score
        >= 0.5
    )


@pytest.mark.parametrize(
    "query, label, least_recall",
    [(toxicity_scores, "toxic", 0.6), (quality_scores, "quality", 0.98)],
)
def test_held_out_accuracy_on_sample_data(spark, sample, query, label, least_recall):
    rows = index_by_id(query(spark, sample))
    assert len(rows) == len(read_rows(sample, "documents"))
    held_out_labels = [
        row for row in read_rows(sample, "labels") if rows[row["doc_id"]].held_out
    ]
    positive_rates = [
        np.mean(
            [
                rows[row["doc_id"]].predicted
                for row in held_out_labels
                if row[label] == value
            ]
        )
        for value in (0, 1)
    ]
    assert positive_rates[0] <= 0.02 and positive_rates[1] >= least_recall
