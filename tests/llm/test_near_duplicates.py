"""Tests that near-duplicate clusters match a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from depotline.llm import near_duplicates as operator
from depotline.llm.min_max_hash import SimilarityConfig, compute_signatures
from depotline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from depotline.llm.queries import duplicate_groups
from tests.llm.support import (
    index_by_id,
    create_documents_df,
    create_df,
    create_edge_case_documents_df,
    prose,
    read_rows,
)
from tests.support import find_connected_components


def brute_force_clusters(
    texts: dict[int, str | None], threshold_percent: int
) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            b" ".join(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        } - {b""}

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    edges = (
        pair
        for pair in combinations(shingles, 2)
        if is_similar(*map(shingles.get, pair))
    )
    roots = find_connected_components(shingles, edges)
    return {n: (n, len(shingles[n]), roots[n], roots[n] == n) for n in shingles}


def add_typos(text: str, count: int, seed: int) -> str:
    """Return a copy of the text with a random letter appended to `count` of its words."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), count):
        words[position] += rng.choice("xyz")
    return " ".join(words)


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    values = np.random.default_rng(1).integers(2**64, size=300, dtype=np.uint64)
    signature_a, signature_b = compute_signatures(
        [values[:200], values[50:]], permutations=4000
    )
    for offset in (0, 1):
        assert np.mean(
            signature_a[offset::2] == signature_b[offset::2]
        ) == pytest.approx(0.5, abs=0.025)


@pytest.mark.parametrize("percent, cell_size", [(85, 256), (80, 8)])
def test_matches_brute_force_on_large_clusters_chains_and_shared_passages(
    spark, percent, cell_size
):
    base, passage = prose(1, 150), prose(2, 100)
    texts = [base] * 100 + [add_typos(base, 1 + n % 5, n) for n in range(150)]
    texts += [f"{passage} {prose(n // 2, 10 + n)}" for n in range(60)]
    texts += [" ".join(prose(3, 900).split()[8 * n :][:120]) for n in range(60)]
    texts += ["Two WORDS", "two\twords\n", "two words more", "É", "é", "a\xa0b", "a b"]
    random.Random(1).shuffle(texts)
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(percent), cell_size
    )
    assert index_by_id(result_df) == brute_force_clusters(
        dict(enumerate(texts)), percent
    )


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_prefix_filter_has_no_false_negatives(percent):
    rng = random.Random(percent)
    config = SimilarityConfig(percent, shingle_words=1)
    word_sets = [
        set(rng.sample("abcdefghijklmn", rng.randint(1, 14))) for _ in range(200)
    ]
    texts = pa.array([" ".join(sorted(words)) for words in word_sets])
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(200), 2)
        if 100 * len(word_sets[a] & word_sets[b])
        >= percent * len(word_sets[a] | word_sets[b])
    ]
    assert similar_pairs
    for pivot in range(30):
        sizes, size_bounds, prefixes = config.prefixes(texts, np.arange(200) == pivot)
        prefixes = [set(prefix) for prefix in prefixes.to_pylist()]
        for a, b in similar_pairs:
            assert prefixes[a] & prefixes[b] or (
                sizes[a] <= size_bounds[b] and sizes[b] <= size_bounds[a]
            )


@pytest.fixture
def placed_rows(monkeypatch) -> list[int]:
    """Record the number of rows assigned to cells in each comparison round."""
    original_compare = operator._compare_within_cells
    row_counts = []

    def compare_spy(assignments_df, *args):
        row_counts.append(assignments_df.count())
        return original_compare(assignments_df, *args)

    monkeypatch.setattr(operator, "_compare_within_cells", compare_spy)
    return row_counts


def assert_single_group_matches_brute_force(
    spark, texts: list[str], cell_size: int
) -> None:
    input_df = create_documents_df(spark, texts)
    candidates_df = input_df.selectExpr("0L AS leader", "doc_id", "100L AS n_shingles")
    edge_dfs = operator._verify_candidate_links(
        candidates_df, input_df, SimilarityConfig(), cell_size
    )
    edges = [row for df in edge_dfs for row in df.select("doc_id", "root").collect()]
    roots = find_connected_components(range(len(texts)), edges)
    expected = brute_force_clusters(dict(enumerate(texts)), 80)
    assert [roots[n] for n in expected] == [row[2] for row in expected.values()]


def test_work_is_linear_when_leader_lacks_second_shared_passage(spark, placed_rows):
    texts = [f"{prose(0, 60)} {prose(-1, 60)} {prose(n, 40)}" for n in range(1, 401)]
    texts += [f"{text} again" for text in texts[:10]]
    assert_single_group_matches_brute_force(
        spark, [prose(0, 160), *texts], cell_size=16
    )
    assert sum(placed_rows) < 3 * len(texts)


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, placed_rows):
    texts = [f"{prose(0, 100)} {prose(n, 30)}" for n in range(1, 601)]
    texts += [f"{text} again" for text in texts[:20]]
    result_df = find_near_duplicates(create_documents_df(spark, texts), cell_size=16)
    assert index_by_id(result_df) == brute_force_clusters(dict(enumerate(texts)), 80)
    assert placed_rows[1] < placed_rows[0]


def test_finds_matches_across_cells_of_one_candidate_group(spark):
    passage, base = prose(0, 100), prose(1, 150)
    texts = [f"{passage} {prose(2, 40)}"]
    texts += [f"{passage} {prose(n, n % 40)}" for n in range(3, 60)]
    texts += [f"{passage} {prose(n // 2, 50)} end{n}" for n in range(200, 240)]
    texts += [add_typos(base, 1 + n % 5, n) for n in range(40)]
    assert_single_group_matches_brute_force(spark, texts, cell_size=4)


def test_duplicate_id_is_matched_on_both_texts(spark):
    short_text, long_text = sorted([prose(1, 50), prose(2, 80)], key=len)
    input_df = create_df(
        spark,
        "doc_id long, text string",
        [(1, short_text), (1, long_text), (2, short_text), (3, long_text)],
    )
    assert index_by_id(find_near_duplicates(input_df)) == {
        1: (1, 76, 1, True),
        2: (2, 46, 1, False),
        3: (3, 76, 1, False),
    }
    assert drop_near_duplicates(input_df).collect() == [(1, max(short_text, long_text))]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(104)]
    texts = [" ".join(words), " ".join(words[:89]), " ".join(words[-88:])]
    rows = index_by_id(
        find_near_duplicates(create_documents_df(spark, texts), SimilarityConfig(85))
    )
    assert [rows[n][1:3] for n in range(3)] == [(100, 0), (85, 0), (84, 2)]


def test_handles_edge_case_rows(spark):
    input_df = create_edge_case_documents_df(
        spark, "digest", "kept", "row", "place", "a.b"
    )
    input_df = input_df.union(
        input_df.filter("doc_id = 50").withColumn("doc_id", input_df.doc_id + 10)
    )
    texts = {
        row.doc_id: row.text for row in input_df.filter("doc_id IS NOT NULL").collect()
    }
    assert index_by_id(find_near_duplicates(input_df)) == brute_force_clusters(
        texts, 80
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sorted(deduplicated_df.collect()) == [
        (n, texts[n], *["mine"] * 5) for n in sorted(texts)[:-1]
    ]
    assert drop_near_duplicates(input_df.limit(0)).collect() == []


def test_matches_brute_force_on_sample_data(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}
    assert index_by_id(duplicate_groups(spark, sample)) == brute_force_clusters(
        texts, 85
    )
