"""Approximate nearest neighbour search by inner product, over balanced posting lists.

Each vector is assigned to the list of its nearest centroid, and boundary vectors are replicated to
a few more. A query searches an in-memory centroid graph and probes the lists whose distance is
within a ratio of the nearest lists' distance (Chen et al., 2021). Lists are kept small to limit
wasted scoring. Neighbouring lists are grouped into blocks, and a query is shuffled once to each
block it probes.

An extra coordinate gives all vectors the same norm, which reduces maximum inner product search to
minimum distance search. It is only used to select lists; scores come from the original vectors.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotline.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    list_array_to_matrix,
    map_batches,
    chunk_slices,
    with_batch_columns,
)
from depotline.llm.centroids import (
    BEAM_WIDTH,
    CentroidGraph,
    fit_centroid_graph,
    count_lists_to_probe,
)
from depotline.llm.corpus import sample_keys
from depotline.sources.scratch import materialize, materialize_with_metrics

VECTORS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 1024

VECTORS_PER_LIST = 16
TARGET_RECALL = 0.95

# Maximum number of lists per boundary vector, and candidate limits on the squared distance ratio.
# Replication means fewer lists to probe but longer lists, so each ratio is evaluated on a sample.
MAX_REPLICAS = 4
REPLICA_RATIOS = np.array([1.02, 1.05, 1.1, 1.2, 1.5])
TRIAL_QUERIES, TRIAL_NEIGHBOURS = 128, 10

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"

# Pairs of a query vector and, for each of its true neighbours, the ids of the lists containing it.
_GroundTruth = list[tuple[np.ndarray, list[list[int]]]]


@dataclass(frozen=True)
class QueryRouter:
    """Selects the posting lists to probe for a query.

    ``sizes`` counts all vectors in each list; ``home_sizes`` excludes replicas.
    """

    graph: CentroidGraph
    sizes: np.ndarray
    home_sizes: np.ndarray

    @property
    def block_starts(self) -> np.ndarray:
        """The first list id of each block, which also serves as the block id."""
        return np.array(
            [
                chunk.start
                for chunk in chunk_slices(
                    lengths_to_offsets(self.sizes), VECTORS_PER_BLOCK
                )
            ]
        )

    def lists_for(self, query: np.ndarray, k: int, ratio: float) -> np.ndarray:
        """Return the lists to probe, nearest first, covering at least ``k`` candidates if available."""
        point = _project_queries(query[None])[0]
        beam_width = BEAM_WIDTH
        while True:
            list_ids, distances = self.graph.search(point, ratio, beam_width)
            cumulative_sizes = np.cumsum(self.home_sizes[list_ids])
            if cumulative_sizes[-1] > k or len(list_ids) == len(self.home_sizes):
                break
            beam_width *= 2
        return list_ids[
            : max(
                np.searchsorted(cumulative_sizes, k, "right") + 1,
                count_lists_to_probe(distances, ratio),
            )
        ]


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index whose ``postings`` have ``list_id``, ``is_home``, ``vec_id`` and ``embedding``."""

    dimensions: int
    router: QueryRouter
    postings: DataFrame


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for the rows that are valid to index or query.

    Drops rows with a null id, and vectors that are null, empty, all zero, or contain a null or
    non-finite component. Deduplicates by id, keeping the lexicographically smallest vector. Other
    columns are ignored.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return (
        rows.filter(is_valid)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def build_index(
    rows: DataFrame, sample_size: int = 65_536, max_lists: int = 8_192
) -> VectorIndex:
    """Index the vectors that pass :func:`filter_valid_vectors`, treating shorter ones as zero-padded.

    The centroids (one per ``VECTORS_PER_LIST`` vectors, up to ``max_lists``) and the replica ratio
    are fitted on at most ``sample_size`` vectors. Empty input gives an index that returns no matches.
    """
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    vectors, metrics = materialize_with_metrics(
        filter_valid_vectors(rows).withColumn("squared_length", squared_norm),
        count=F.count("*"),
        dimensions=F.max(F.size("embedding")),
        squared_length=F.max("squared_length"),
    )
    dimensions = metrics["dimensions"] or 0
    radius = math.sqrt(metrics["squared_length"] or 1)

    def project_to_sphere(embeddings: pa.Array) -> np.ndarray:
        scaled = list_array_to_matrix(embeddings, dimensions, float) / radius
        extra_coordinate = np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))
        return np.column_stack([scaled, extra_coordinate]).astype(np.float32)

    sample = vectors.join(
        F.broadcast(sample_keys(vectors, "vec_id", sample_size)), "vec_id"
    )
    points = project_to_sphere(sample.select("embedding").toArrow()["embedding"])
    graph = fit_centroid_graph(
        points, min(metrics["count"] // VECTORS_PER_LIST, max_lists)
    )
    replica_ratio = _tune_replica_ratio(graph, np.unique(points, axis=0))

    def assign_lists(embeddings: pa.Array) -> list[pa.Array]:
        list_ids = graph.assign(
            project_to_sphere(embeddings), MAX_REPLICAS, replica_ratio
        )
        return [
            to_list_array(
                list_ids[list_ids >= 0], lengths_to_offsets((list_ids >= 0).sum(axis=1))
            )
        ]

    assigned = with_batch_columns(
        vectors, "embedding", assign_lists, "lists array<int>"
    )
    exploded = assigned.select("*", F.posexplode("lists").alias("replica", "list_id"))
    is_home = (F.col("replica") == 0).alias("is_home")
    postings = materialize(exploded.select("list_id", is_home, "vec_id", "embedding"))

    list_counts = (
        postings.groupBy("list_id").agg(F.count("*"), F.count_if("is_home")).toArrow()
    )
    sizes = np.zeros((2, len(graph.centroids)), np.int64)
    sizes[:, list_counts["list_id"].to_numpy()] = [
        column.to_numpy() for column in list_counts.columns[1:]
    ]
    return VectorIndex(dimensions, QueryRouter(graph, *sizes), postings)


def search(index: VectorIndex, queries: DataFrame, k: int, ratio: float) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` are validated like the indexed rows, and a query never matches its own id. The score
    is the inner product in double precision, with ties broken by the smaller id. A query returns
    fewer than ``k`` rows only if the index has too few vectors. ``ratio`` trades run time for
    recall; use :func:`calibrate_probe_ratio` to choose it.
    """
    router = index.router
    dimensions = index.dimensions
    block_starts = index.router.block_starts
    block_ends = dict(
        zip(block_starts.tolist(), [*block_starts[1:], len(router.sizes)])
    )
    list_to_block = np.repeat(block_starts, list(block_ends.values()) - block_starts)

    def build_probes(query: np.ndarray) -> list[tuple[int, bytes]]:
        """Return (block id, bitmask of lists to probe) pairs, with the nearest list's block first."""
        list_ids = router.lists_for(query, k, ratio)
        is_probed = np.bincount(list_ids, minlength=len(list_to_block))
        blocks = dict.fromkeys(list_to_block[list_ids].tolist())
        return [
            (block, np.packbits(is_probed[block : block_ends[block]]).tobytes())
            for block in blocks
        ]

    def route_queries(embeddings: pa.Array) -> list:
        return [
            list(map(build_probes, list_array_to_matrix(embeddings, dimensions, float)))
        ]

    schema = "probes array<struct<block: int, opened: binary>>"
    routed = with_batch_columns(
        _prepare_queries(index, queries), "embedding", route_queries, schema
    )
    routed = materialize(routed.withColumnRenamed("vec_id", "query_id"))
    block_id = F.expr(f"array({', '.join(map(str, list_to_block))})[list_id]")
    postings = materialize(
        _limit_duplicate_vectors(index.postings, k).withColumn("block", block_id)
    )

    def scan_blocks(rows: DataFrame, probes_expr: str) -> DataFrame:
        probes = rows.selectExpr(
            f"inline({probes_expr})", "query_id", "embedding", "floor"
        )
        return _scan_postings(
            postings, probes.fillna(-math.inf, "floor"), dimensions, k
        )

    def merge_remaining_blocks(top_k: DataFrame, rows: DataFrame) -> DataFrame:
        return _select_top_k(
            top_k.drop("rank").union(
                scan_blocks(rows, "slice(probes, 2, size(probes))")
            ),
            k,
        )

    nearest_block_matches = scan_blocks(
        routed.withColumn("floor", F.lit(-math.inf)), "slice(probes, 1, 1)"
    )
    top_k = materialize(_select_top_k(nearest_block_matches, k))
    # Use a high-ranking score from the nearest block as a speculative threshold (``floor``) for the
    # remaining blocks, so their output does not grow with the number of blocks. Queries whose
    # threshold turns out too high are retried with a lower one.
    threshold_rank = F.least(F.ceil(k / 4 + 2 * k / F.size("probes")), F.lit(k)).cast(
        "int"
    )
    thresholds = top_k.select("query_id", "rank", F.col("score").alias("floor"))
    with_threshold = routed.withColumn("rank", threshold_rank).join(
        thresholds, ["query_id", "rank"], "left"
    )
    top_k = materialize(merge_remaining_blocks(top_k, with_threshold))
    with_kth_score = with_threshold.join(
        top_k.filter(F.col("rank") == k)["query_id", "score"], "query_id", "left"
    )
    retry_queries = with_kth_score.filter(
        F.nvl("score", F.lit(-math.inf)) < F.col("floor")
    )
    return merge_remaining_blocks(
        top_k, materialize(retry_queries.withColumn("floor", F.col("score")))
    )


def calibrate_probe_ratio(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    sample_size: int = 256,
) -> float:
    """Find a small probe ratio that reaches ``target_recall`` on at most ``sample_size`` queries.

    Returns infinity, which probes all lists, if no sampled query has a neighbour.
    """
    ground_truth = _compute_ground_truth(index, queries, k, sample_size)
    required_ratios = [
        ratios[list_ids].min()
        for query, neighbour_lists in ground_truth
        for ratios in index.router.graph.ratios(_project_queries(query[None]))
        for list_ids in neighbour_lists
    ]
    # The graph search may miss a nearby list, so try larger ratios until the target is met.
    for quantile in np.linspace(target_recall, 1, 11) if required_ratios else []:
        ratio = float(np.quantile(required_ratios, quantile, method="higher")) * (
            1 + 1e-5
        )
        if (
            _evaluate_probe_ratio(index.router, ground_truth, k, ratio)[0]
            >= target_recall
        ):
            return ratio
    return math.inf


def evaluate_index(
    index: VectorIndex, queries: DataFrame, k: int, ratio: float, sample_size: int = 256
) -> tuple[float, float]:
    """Return the recall and the mean fraction of indexed vectors scored, on a sample of queries."""
    return _evaluate_probe_ratio(
        index.router, _compute_ground_truth(index, queries, k, sample_size), k, ratio
    )


def _evaluate_probe_ratio(
    router: QueryRouter, ground_truth: _GroundTruth, k: int, ratio: float
) -> tuple[float, float]:
    hits, scored_fractions = [], []
    for query, neighbour_lists in ground_truth:
        probed_lists = router.lists_for(query, k, ratio)
        is_probed = np.bincount(probed_lists, minlength=len(router.sizes))
        hits += [is_probed[list_ids].any() for list_ids in neighbour_lists]
        scored_fractions.append(
            router.sizes[probed_lists].sum() / router.home_sizes.sum()
        )
    return (
        (float(np.mean(hits)), float(np.mean(scored_fractions))) if hits else (1.0, 0.0)
    )


def _compute_ground_truth(
    index: VectorIndex, queries: DataFrame, k: int, sample_size: int
) -> _GroundTruth:
    """Find the exact neighbours of a sample of the queries by brute-force search."""
    queries = _prepare_queries(index, queries)
    dimensions = index.dimensions
    sample = queries.orderBy(F.xxhash64("vec_id")).limit(sample_size)
    sample = sample.select(
        F.col("vec_id").alias("query_id"), "embedding", F.lit(-math.inf)
    )
    query_table = sample.toArrow().rename_columns(["query_id", "embedding", "floor"])

    def score_batch(vec_ids: pa.Array, embeddings: pa.Array) -> list[np.ndarray]:
        return _matches(
            pa.table({"vec_id": vec_ids, "embedding": embeddings}),
            query_table,
            dimensions,
            k,
        )

    indexed_vectors = index.postings.filter("is_home").select("vec_id", "embedding")
    exact_top_k = _select_top_k(
        map_batches(indexed_vectors, score_batch, _MATCHES_SCHEMA), k
    )
    neighbour_lists = index.postings.join(F.broadcast(exact_top_k), "vec_id").groupBy(
        "query_id", "vec_id"
    )
    neighbour_lists = neighbour_lists.agg(
        F.collect_list("list_id").alias("lists")
    ).groupBy("query_id")
    neighbour_lists = dict(neighbour_lists.agg(F.collect_list("lists")).collect())
    vectors = list_array_to_matrix(query_table["embedding"], dimensions, float)
    query_ids = query_table["query_id"].to_pylist()
    return [
        (vector, neighbour_lists[key])
        for key, vector in zip(query_ids, vectors)
        if key in neighbour_lists
    ]


def _project_queries(queries: np.ndarray) -> np.ndarray:
    """Normalise queries onto the index's unit sphere, with the extra coordinate set to 0."""
    norms = np.maximum(
        np.linalg.norm(queries, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return np.pad(queries / norms, [(0, 0), (0, 1)]).astype(np.float32)


def _tune_replica_ratio(graph: CentroidGraph, points: np.ndarray) -> float:
    """Return the replica ratio with the lowest search cost, using some sample points as queries.

    Replicas also cost storage and shuffle, so four times the postings must halve the scoring work
    to break even.
    """
    if len(points) <= TRIAL_NEIGHBOURS + 1:
        return REPLICA_RATIOS[0]
    query_indices = np.unique(
        np.linspace(0, len(points) - 1, TRIAL_QUERIES).astype(int)
    )
    queries = _project_queries(points[query_indices, :-1].astype(float))
    products = queries @ points.T
    ratios = graph.ratios(queries)
    products[np.arange(len(query_indices)), query_indices] = -np.inf
    true_neighbours = np.array(
        [np.argsort(-row)[:TRIAL_NEIGHBOURS].tolist() for row in products]
    )

    def estimate_cost(list_ids: np.ndarray) -> float:
        neighbour_ratios = ratios[
            np.arange(len(query_indices))[:, None, None], list_ids[true_neighbours]
        ]
        ratio = np.quantile(
            np.where(list_ids[true_neighbours] < 0, np.inf, neighbour_ratios).min(
                axis=2
            ),
            TARGET_RECALL,
        )
        postings = list_ids[list_ids >= 0]
        return (ratios <= ratio).sum(axis=0)[postings].sum() * math.sqrt(len(postings))

    costs = [
        estimate_cost(list_ids)
        for list_ids in graph.assign(points, MAX_REPLICAS, REPLICA_RATIOS)
    ]
    return REPLICA_RATIOS[np.argmin(costs)]


def _prepare_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Truncate queries to the index's dimensions and drop invalid ones.

    Extra components would only be multiplied by zeros, so they cannot affect the scores.
    """
    truncated = F.slice("embedding", 1, index.dimensions)
    return filter_valid_vectors(queries.withColumn("embedding", truncated))


def _limit_duplicate_vectors(postings: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids among identical vectors; no others can reach a top ``k``."""
    duplicate_rank = F.row_number().over(
        Window.partitionBy("list_id", "embedding").orderBy("vec_id")
    )
    return (
        postings.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy", "is_home")
    )


def _scan_postings(
    postings: DataFrame, probes: DataFrame, dimensions: int, k: int
) -> DataFrame:
    """Score each block's probes against its vectors, salting oversized blocks into a grid."""

    def count_salts(rows: DataFrame, rows_per_salt: int, output_col: str) -> DataFrame:
        return rows.groupBy("block").agg(
            F.ceil(F.count("*") / rows_per_salt).alias(output_col)
        )

    grid = count_salts(postings, 2 * VECTORS_PER_BLOCK, "rows")
    grid = materialize(
        grid.join(count_salts(probes, QUERIES_PER_BLOCK, "columns"), "block")
    )

    def group_by_grid_cell(
        rows: DataFrame, key_col: str, hash_axis: str, replicate_axis: str
    ):
        """Hash each row to one salt on one grid axis and replicate it along the other."""
        rows = rows.join(F.broadcast(grid), "block")
        rows = rows.withColumn(hash_axis, F.pmod(F.xxhash64(key_col), hash_axis))
        rows = rows.withColumn(
            replicate_axis, F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1))
        )
        return rows.groupBy("block", "rows", "columns")

    def score_cell(posting_table: pa.Table, query_table: pa.Table) -> pa.Table:
        return pa.table(
            _matches(posting_table, query_table, dimensions, k),
            ["query_id", "vec_id", "score"],
        )

    grouped_postings = group_by_grid_cell(postings, "vec_id", "rows", "columns")
    grouped_probes = group_by_grid_cell(probes, "query_id", "columns", "rows")
    return grouped_postings.cogroup(grouped_probes).applyInArrow(
        score_cell, _MATCHES_SCHEMA
    )


def _matches(
    posting_table: pa.Table, query_table: pa.Table, dimensions: int, k: int
) -> list[np.ndarray]:
    """Return each query's top ``k`` vectors in a block, among those that reach its ``floor`` score.

    Rounding in a matrix product depends on a vector's position, so it is only used to shortlist
    candidates. Final scores are summed in a fixed order so that replicas and ties score identically.
    """
    query_ids = query_table["query_id"].to_numpy()
    vec_ids = posting_table["vec_id"].to_numpy()
    queries = list_array_to_matrix(query_table["embedding"], dimensions, float)
    vectors = list_array_to_matrix(posting_table["embedding"], dimensions, float)
    if "opened" in query_table.column_names:
        approx_scores = _score_probed_lists(
            queries, vectors, query_table["opened"], posting_table
        )
    else:
        approx_scores = queries @ vectors.T
    approx_scores[query_ids[:, None] == vec_ids] = -np.inf
    thresholds = query_table["floor"].to_numpy()
    if len(vectors) > k:
        thresholds = np.maximum(
            thresholds, np.partition(approx_scores, -k, axis=1)[:, -k]
        )
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max(initial=0)
    rows, columns = np.nonzero(approx_scores > (thresholds - tolerance)[:, None])

    scores = np.zeros(len(rows))
    for axis in range(dimensions):
        scores += queries[rows, axis] * vectors[columns, axis]
    order = np.lexsort([vec_ids[columns], -scores, rows])
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return [query_ids[rows[top_k]], vec_ids[columns[top_k]], scores[top_k]]


def _score_probed_lists(
    queries: np.ndarray,
    vectors: np.ndarray,
    probe_masks: pa.ChunkedArray,
    posting_table: pa.Table,
) -> np.ndarray:
    """Return the query-by-vector inner products, with ``-inf`` for lists a query does not probe."""
    products = np.full((len(vectors), len(queries)), -np.inf)
    if products.size:
        mask_bytes = np.frombuffer(b"".join(probe_masks.to_pylist()), np.uint8).reshape(
            len(queries), -1
        )
        is_probed = np.unpackbits(mask_bytes.T, axis=0)
        list_offsets = (
            posting_table["list_id"].to_numpy() - posting_table["block"].to_numpy()
        )
        for offset in np.unique(list_offsets):
            vector_indices = np.flatnonzero(list_offsets == offset)
            query_indices = np.flatnonzero(is_probed[offset])
            products[vector_indices[:, None], query_indices] = (
                vectors[vector_indices] @ queries[query_indices].T
            )
    return np.ascontiguousarray(products.T)


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` distinct matches; each task applies the limit before the shuffle."""
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.select(
        "query_id", F.dense_rank().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k).distinct()
