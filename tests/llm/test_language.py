"""Tests for language identification: the n-gram kernel, held-out accuracy and edge cases."""

import numpy as np
import pytest

from depotline.llm import language
from depotline.llm.language import fit_language_model, identify_languages
from depotline.llm.queries import document_languages
from tests.llm.support import (
    SYLLABLES,
    index_by_id,
    create_documents_df,
    create_df,
    create_edge_case_documents_df,
    prose,
    read_rows,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    langs = ["north"] * 300 + ["south"] * 30 + ["east"] * 5
    rows = [(n, prose(n, language=lang), lang) for n, lang in enumerate(langs)]
    rows += [
        (1000, None, "north"),
        (1001, "12", "digits"),
        (1002, "abc", None),
        (None, "a", "x"),
    ]
    return fit_language_model(
        create_df(spark, LABELLED_SCHEMA, rows * 2), sample_size=90, landmarks=24
    )


def spectrum(text: str) -> np.ndarray:
    ngram_mask = np.zeros(language.SPECTRUM_SIZE, bool)
    language.mark_ngrams(text, ngram_mask)
    return ngram_mask


def test_hashed_kernel_counts_shared_ngrams_of_all_lengths(monkeypatch):
    def extract_ngrams(text: str) -> set[str]:
        padded = f" {text.lower()} "
        return {
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded) - n + 1)
        }

    text_a, text_b = prose(1), prose(2)
    shared_count = np.count_nonzero(spectrum(text_a) & spectrum(text_b))
    assert shared_count == pytest.approx(
        len(extract_ngrams(text_a) & extract_ngrams(text_b)), rel=0.03
    )
    unchunked_spectrum = spectrum(text_a)
    monkeypatch.setattr(language, "CHARACTERS_PER_STEP", 7)
    assert (spectrum(text_a) == unchunked_spectrum).all()


def test_identifies_rare_and_common_languages_in_unseen_texts(spark, model):
    assert model.languages == sorted(SYLLABLES)
    rows = [
        (n, prose(5000 + n, 12, lang), lang) for n in range(40) for lang in SYLLABLES
    ]
    for row in identify_languages(
        create_df(spark, LABELLED_SCHEMA, rows), model
    ).collect():
        assert row.lang_pred == row.lang and 0.5 < row.score <= 1


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    def compute_kernel_matrix(texts: list[str]) -> np.ndarray:
        x, x_train = (
            np.array(list(map(spectrum, batch)), float)
            for batch in (texts, train_texts)
        )
        return x @ x_train.T / np.sqrt(np.outer(x.sum(axis=1), x_train.sum(axis=1)))

    langs = sorted(SYLLABLES)
    train_texts = [prose(n, 30, langs[n % 3]) for n in range(30)]
    mixed_texts = [
        f"{prose(n, n, langs[n % 3])} {prose(-n, 6, langs[n % 2])}"
        for n in range(1, 20)
    ]
    targets = np.tile(np.eye(3), (10, 1))
    class_scores = compute_kernel_matrix(mixed_texts) @ np.linalg.solve(
        compute_kernel_matrix(train_texts) + 0.1 * np.eye(30), targets
    )

    labelled_df = create_df(
        spark,
        LABELLED_SCHEMA,
        [(n, text, langs[n % 3]) for n, text in enumerate(train_texts)],
    )
    model = fit_language_model(labelled_df, landmarks=30, ridge=0.1)
    rows = sorted(
        identify_languages(create_documents_df(spark, mixed_texts), model).collect()
    )
    assert [row.lang_pred for row in rows] == [
        langs[i] for i in class_scores.argmax(axis=1)
    ]
    expected_scores = class_scores.max(axis=1) / class_scores.clip(0).sum(axis=1)
    assert [row.score for row in rows] == pytest.approx(expected_scores, abs=1e-3)


def test_does_not_truncate_long_texts(spark, model):
    text = "0 " * 300_000 + prose(1, language="south")
    assert (
        identify_languages(create_documents_df(spark, [text]), model).first().lang_pred
        == "south"
    )


def test_handles_edge_case_rows(spark, model):
    input_df = create_edge_case_documents_df(spark, "score", "lang", "spectrum")
    result_df = identify_languages(input_df, model)
    rows = index_by_id(result_df)
    assert result_df.count() == input_df.count()
    assert {(rows[n].lang_pred, rows[n].score) for n in (0, 1, 2, 3, 5, 6)} == {
        ("und", 0)
    }
    assert {rows[n].lang_pred for n in (50, 51, None)} == {"north"}
    assert all(
        rows[n].lang_pred in SYLLABLES and 0 <= rows[n].score <= 1 for n in (4, 7, 8)
    )
    assert {row.spectrum for row in rows.values()} == {"mine"}


def test_model_fitted_on_empty_table_predicts_undetermined(spark):
    empty_df = create_df(spark, LABELLED_SCHEMA, [])
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    assert identify_languages(create_documents_df(spark, ["words"]), model).first()[
        2:
    ] == ("und", 0)


def test_held_out_accuracy_on_sample_data(spark, sample):
    expected_langs = {
        row["doc_id"]: row["lang"] for row in read_rows(sample, "documents")
    }
    rows = document_languages(spark, sample).collect()
    assert len(rows) == len(expected_langs)
    assert (
        np.mean(
            [
                row.lang_pred == expected_langs[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        > 0.98
    )
