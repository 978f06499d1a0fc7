"""Tests for the vector index, validated against brute-force nearest-neighbour search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from depotline.llm import neighbours
from depotline.llm.centroids import balanced_clusters, fit_centroid_graph
from depotline.llm.neighbours import (
    build_index,
    calibrate_probe_ratio,
    evaluate_index,
    search,
)
from depotline.llm.queries import nearest_neighbours
from tests.llm.support import create_df, read_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(vectors: np.ndarray, query_id: int, k: int) -> list[int]:
    scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
    return [n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id][:k]


def collect_ranked_ids(result_df) -> dict[int, list[int]]:
    ranked_ids = defaultdict(list)
    for row in sorted(result_df.collect()):
        ranked_ids[row.query_id].append(row.vec_id)
        assert row["rank"] == len(ranked_ids[row.query_id])
    return ranked_ids


def recall_at_k(ranked_ids: dict[int, list[int]], vectors: np.ndarray, k: int) -> float:
    return np.mean(
        [
            len({*ids} & {*brute_force_neighbours(vectors, n, k)}) / k
            for n, ids in ranked_ids.items()
        ]
    )


def random_unit_vectors(count: int, dimensions: int) -> np.ndarray:
    points = np.random.default_rng(1).normal(size=(count, dimensions))
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def test_clusters_are_balanced_on_skewed_data():
    points = np.vstack(
        [random_unit_vectors(900, 8) * 0.01 + 1, random_unit_vectors(100, 8)]
    )
    assert {len(cluster) for cluster in balanced_clusters(points, 13)} <= {76, 77}


def test_graph_search_finds_nearest_centroid_without_full_scan():
    points = random_unit_vectors(8000, 6)
    graph = fit_centroid_graph(points, 1000)
    for point in points[:100]:
        list_ids, _ = graph.search(point, ratio=1.0, beam=8)
        assert list_ids[0] == np.argmax(graph.centroids @ point) and len(list_ids) < 500


def test_only_boundary_points_are_replicated():
    graph = fit_centroid_graph(np.eye(3, dtype=np.float32), 3)
    points = np.array([[1, 0, 0], [0.72, 0.69, 0]], np.float32)
    assert (graph.assign(points, replicas=3, ratio=1.2) >= 0).sum(axis=1).tolist() == [
        1,
        2,
    ]


def test_recall_with_varying_norms_duplicate_vectors_and_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "VECTORS_PER_BLOCK", 40)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 30)
    vectors = (
        random_unit_vectors(3000, 12)
        * np.linspace(0.2, 3, 3000, dtype=np.float32)[:, None]
    )
    vectors[::3] = vectors[-1]
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(vectors_df, sample_size=1000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert index.postings.filter("is_home").count() == 3000 < index.postings.count()

    ratio = calibrate_probe_ratio(index, queries_df, k=10)
    measured_recall, _ = evaluate_index(index, queries_df, 10, ratio)
    ranked_ids = collect_ranked_ids(search(index, queries_df, 10, ratio))
    assert len(ranked_ids) == 150 and {len(ids) for ids in ranked_ids.values()} == {10}
    assert (
        recall_at_k(ranked_ids, vectors, 10) == pytest.approx(measured_recall)
        and measured_recall >= 0.95
    )
    exhaustive_ids = collect_ranked_ids(search(index, queries_df, 10, ratio=1e9))
    assert exhaustive_ids == {
        query_id: brute_force_neighbours(vectors, query_id, 10)
        for query_id in ranked_ids
    }


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [2.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (3, [-1.0, 0.5]),
    ]
    valid_rows.append((3, [7.0, 7.0]))
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 4), (None, [9.0, 9.0])],
    )
    vectors_df = vectors_df.selectExpr("*", "'mine' AS list_id", "'mine' AS score")
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id = 0 OR vec_id > 3")
    result_df = search(
        index, queries_df, 20, calibrate_probe_ratio(index, queries_df, 20)
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]]])
def test_search_returns_no_rows_without_candidates(spark, vectors):
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors))
    index = build_index(vectors_df)
    assert (
        search(
            index, vectors_df, 5, calibrate_probe_ratio(index, vectors_df, 5)
        ).collect()
        == []
    )


def test_recall_and_scores_on_sample_data(spark, sample):
    rows = sorted(read_rows(sample, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    result_df = nearest_neighbours(spark, sample)
    ranked_ids = collect_ranked_ids(result_df)
    assert sorted(ranked_ids) == list(range(0, len(rows), 20))
    assert recall_at_k(ranked_ids, vectors, 20) >= 0.9
    for row in result_df.collect():
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-14
        )


@pytest.mark.parametrize("clusters, most_scored", [(0, 0.7), (60, 0.05)])
def test_held_out_queries_reach_high_recall_without_full_scan(
    spark, clusters, most_scored
):
    vectors = random_unit_vectors(6000, 64)
    if clusters:
        vectors = (
            vectors / 2
            + vectors[np.random.default_rng(2).integers(clusters, size=6000)]
        )
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    ratio = calibrate_probe_ratio(index, vectors_df.filter("vec_id % 20 > 0"), k=20)
    assert (
        recall_at_k(
            collect_ranked_ids(search(index, queries_df, 20, ratio)), vectors, 20
        )
        >= 0.92
    )
    assert evaluate_index(index, queries_df, 20, ratio)[1] < most_scored
