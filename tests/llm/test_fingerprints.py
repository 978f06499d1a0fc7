"""Tests that weighted fingerprint collision rates match generalised Jaccard similarity."""

import hashlib
import math
from collections import Counter

import pytest

from depotline.llm import fingerprints
from depotline.llm.fingerprints import evaluate_edit_sensitivity, fingerprint
from depotline.llm.queries import document_fingerprints
from tests.llm.support import (
    index_by_id,
    create_documents_df,
    create_df,
    create_edge_case_documents_df,
    prose,
)


def generalised_jaccard(text_a: str, text_b: str) -> float:
    counts_a, counts_b = (Counter(text.lower().split()) for text in (text_a, text_b))
    return (counts_a & counts_b).total() / (counts_a | counts_b).total()


def test_collision_rate_matches_generalised_jaccard(spark):
    pairs = [
        ("a " * 10 + "b", "a " + "b " * 10),
        ("a " * 30, "A " * 70),
        (prose(1, 400), prose(1, 300)),
        (prose(1, 400), prose(1, 400) + " extra" * 300),
        (prose(1), prose(2, language="east")),
    ]
    num_samples = 512
    documents_df = create_documents_df(spark, [text for pair in pairs for text in pair])
    rows = index_by_id(fingerprint(documents_df, samples=num_samples))
    for i, pair in enumerate(pairs):
        hash_pairs = zip(rows[2 * i].signature, rows[2 * i + 1].signature)
        collisions = sum(a == b for a, b in hash_pairs)
        expected = generalised_jaccard(*pair)
        # Allow three standard deviations, plus one accidental collision of 16-bit samples.
        tolerance = 3 * math.sqrt(num_samples * expected * (1 - expected)) + 1
        assert collisions == pytest.approx(num_samples * expected, abs=tolerance)


def test_term_pruning_does_not_change_signatures(spark, monkeypatch):
    documents_df = create_documents_df(
        spark, [prose(seed, 20 * seed) for seed in range(1, 80)]
    )
    pruned_rows = index_by_id(evaluate_edit_sensitivity(documents_df))
    # With the lower cutoffs, some or all samples have no selected term after the first pass.
    for rank_cutoff in (math.inf, 5, 0):
        monkeypatch.setattr(fingerprints, "_RANK_HORIZON", rank_cutoff)
        assert index_by_id(evaluate_edit_sensitivity(documents_df)) == pruned_rows


def test_handles_edge_case_rows(spark):
    input_df = create_edge_case_documents_df(
        spark, "term", "sample", "signature", "words"
    )
    rows = index_by_id(fingerprint(input_df))
    assert len(rows) == input_df.count() - 1
    assert rows[0].signature == rows[1].signature == rows[2].signature
    assert len({tuple(row.signature) for row in rows.values()}) == len(rows) - 2
    assert (
        rows[51].signature
        == fingerprint(create_documents_df(spark, [prose(51)])).first().signature
    )
    assert evaluate_edit_sensitivity(input_df).count() == len(rows) - 1
    assert evaluate_edit_sensitivity(input_df.limit(0)).collect() == []


def test_duplicate_id_uses_max_term_weights_and_edits_longest_text(spark):
    data = [(1, "a a b"), (1, "b b b c"), (2, "a a b b b c")]
    input_df = create_df(spark, "doc_id long, text string", data)
    rows = index_by_id(fingerprint(input_df))
    assert rows[1].signature == rows[2].signature
    assert index_by_id(evaluate_edit_sensitivity(input_df))[1].n_chars == 7


def test_physical_plan_has_no_python_udfs(spark):
    documents_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    signatures_df = fingerprints._compute_partial_signatures(
        documents_df, samples=4, horizon=1
    )
    plan = signatures_df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))


@pytest.mark.parametrize(
    "texts",
    [
        {
            -7: "abcdefgh",
            3: "🙂é",
            40: None,
            41: "one two three four",
            10**15: "x" * 40,
        },
        {5: "only one text"},
    ],
)
def test_edit_replaces_suffix_with_prefix_of_next_document(spark, as_if_large, texts):
    rows = index_by_id(
        evaluate_edit_sensitivity(
            create_df(spark, "doc_id long, text string", texts.items())
        )
    )
    ids = sorted(texts)
    for doc_id, next_id in zip(ids, ids[1:] + ids[:1]):
        text, row = texts[doc_id] or "", rows[doc_id]
        edit_length = len(text) // 4
        edited = text[: len(text) - edit_length] + (texts[next_id] or "")[:edit_length]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (row.near_edited == 1) == (edited == text)
        assert (row.near_next == 1) == (row.fingerprint == rows[next_id].fingerprint)


def test_edited_copy_is_more_similar_than_next_document(spark, sample):
    rows = document_fingerprints(spark, sample).collect()
    assert sum(row.near_edited > row.near_next for row in rows) > 0.98 * len(rows)
