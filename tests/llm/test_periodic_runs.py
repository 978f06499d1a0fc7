"""Tests for periodic run detection against a brute-force reference, using synthetic texts."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from depotline.llm.periodic_runs import find_all_runs, collapse_runs
from tests.llm.support import (
    index_by_id,
    create_documents_df,
    create_edge_case_documents_df,
    prose,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Return each run's (start, length, period) by comparing the text with shifts of itself."""
    word_ids = np.array([words.index(word) for word in words])
    min_period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        for match in re.finditer(
            b"\1+", (word_ids[period:] == word_ids[:-period]).tobytes()
        ):
            if (length := len(match[0]) + period) >= max(
                min_words, min_repeats * period
            ):
                min_period_by_span.setdefault((match.start(), length), period)
    runs = [(*span, period) for span, period in min_period_by_span.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: list[str], runs: list[tuple]) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def fibonacci_word(steps: int) -> list[str]:
    previous, current = ["a"], ["a", "b"]
    for _ in range(steps):
        previous, current = current, current + previous
    return current


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=5), st.integers(1, 6)),
        max_size=8,
    )
)
def test_finds_all_runs_with_at_least_two_repeats(phrases):
    symbols = [symbol for phrase, repeats in phrases for symbol in phrase * repeats]
    runs = find_all_runs(np.array(symbols, np.int64)).T.tolist()
    assert [
        (start, end - start, period) for start, end, period in runs
    ] == brute_force_runs(symbols, 2, 2)


def test_collapses_nested_and_overlapping_runs(spark):
    texts = [
        "so no no no no no so",
        "so\tno no\n\nno no no\x0bno No",
        "a b a b a b a b a a a a a a",
        "x x x x x x y " * 4,
        "one two " * 3 + "one",
        "two one two",
    ]
    rows = index_by_id(collapse_runs(create_documents_df(spark, texts)))
    assert [(list(map(tuple, rows[n].runs)), rows[n].collapsed) for n in range(6)] == [
        ([], texts[0]),
        ([(1, 6, 1)], "so no No"),
        ([(0, 9, 2), (8, 6, 1)], "a b"),
        ([(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)], "x y"),
        ([], texts[4]),
        ([], texts[5]),
    ]


@pytest.mark.parametrize("limits", [(6, 4), (2, 2)])
def test_matches_brute_force_with_small_batches(spark, monkeypatch, limits):
    monkeypatch.setattr("depotline.llm.periodic_runs.SLAB_SIZE", 300)
    rng = random.Random(1)
    texts = [" ".join(rng.choices("aab", k=rng.randrange(200))) for _ in range(100)]
    texts += [" ".join(fibonacci_word(14)), f"{prose(1, 300)} " * 5, *["la " * 7] * 3]
    for row in collapse_runs(create_documents_df(spark, texts), *limits).collect():
        expected_runs = brute_force_runs(split_words(row.text), *limits)
        assert list(map(tuple, row.runs)) == expected_runs
        assert row.collapsed == collapsed(split_words(row.text), expected_runs)


def test_handles_edge_cases(spark):
    df = create_edge_case_documents_df(spark, "runs", "collapsed", "start")
    rows = collapse_runs(df).collect()
    assert len(rows) == df.count()
    for row in rows:
        assert (row.runs, row.collapsed, row.start) == (
            [],
            " ".join(split_words(row.text)),
            "mine",
        )
    [long_run_row] = collapse_runs(
        create_documents_df(spark, ["go " * 500_000])
    ).collect()
    assert (long_run_row.runs, long_run_row.collapsed) == ([(0, 500_000, 1)], "go")
    assert collapse_runs(create_documents_df(spark, [None])).first().collapsed == ""
    assert collapse_runs(df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="at least twice"):
        collapse_runs(df, min_repeats=1)
