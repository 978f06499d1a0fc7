"""Tests for the generic operators against Python references, on small and sliced input."""

import logging
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from depotline.functions.numbers import ratio
from depotline.operators.all_or_nothing import build_claims, get_granted_requests
from depotline.operators.components import connected_components
from depotline.operators.graphs import get_ancestors, compute_heights
from depotline.operators.grouping import aggregate_by_key, deduplicate_and_sort
from depotline.operators.running import (
    with_row_number,
    with_preceding_max,
    with_running_sums,
)
from depotline.operators.slices import (
    SLICE_COLUMN,
    partition_into_slices,
    get_slice_count,
)
from depotline.sources.scratch import materialize
from tests.support import (
    select_sorted,
    get_physical_plan,
    session_settings,
    find_connected_components,
)


@pytest.fixture(params=["small", "sliced"])
def either_size(request):
    if request.param == "sliced":
        request.getfixturevalue("as_if_large")


def create_materialized_df(spark, rows, schema):
    return materialize(spark.createDataFrame(rows, schema))


def generate_skewed_keys(rng: random.Random, count: int) -> list[int | None]:
    """Generate keys where about two thirds are one hot key in the middle of the key range."""
    return [rng.choice([5, 5, rng.choice([None, *range(10)])]) for _ in range(count)]


def test_running_aggregates_carry_over_between_slices(spark, either_size):
    rng = random.Random(1)
    rows = [
        (key, position, rng.randint(-9, 9))
        for position, key in enumerate(generate_skewed_keys(rng, 600))
    ]
    expected = []
    sum_by_key = Counter()
    max_by_key = {}
    for key, position, value in rows:
        sum_by_key[key] += value
        expected.append((position, sum_by_key[key], max_by_key.get(key), position + 1))
        max_by_key[key] = max(value * position, max_by_key.get(key, value * position))

    result = create_materialized_df(
        spark, rng.sample(rows, len(rows)), "key long, turn long, value long"
    )
    result = with_running_sums(result, ["key"], ["turn"], total=F.col("value"))
    result = with_preceding_max(
        result, ["key"], ["turn"], peak=F.col("value") * F.col("turn")
    )
    result = with_row_number(result, [], ["turn"], "number")
    assert select_sorted(result, "turn", "total", "peak", "number") == expected


def test_slices_are_balanced_for_single_key_and_timestamp(spark, as_if_large):
    df = materialize(spark.range(8000).withColumns({"key": F.lit(1), "day": F.lit(1)}))
    sliced_df = partition_into_slices(df, ["key", "day", "id"], get_slice_count(df))
    sizes = [
        size
        for (size,) in select_sorted(sliced_df.groupBy(SLICE_COLUMN).count(), "count")
    ]
    assert len(sizes) == 8 and max(sizes) < 1600


def get_granted_request_ids(
    spark, claims_by_request: dict[int, dict[int, int]], stock: int, **options
) -> list[int]:
    rows = [
        (request_id, *claim)
        for request_id, claims in claims_by_request.items()
        for claim in claims.items()
    ]
    claims_df = create_materialized_df(
        spark, rows, "request_id long, product long, amount long"
    )
    claims_df = build_claims(
        claims_df, "stock", ["product"], F.col("amount"), F.lit(stock)
    )
    return [
        request_id
        for (request_id,) in select_sorted(
            get_granted_requests(claims_df, **options), "request_id"
        )
    ]


@pytest.mark.parametrize("serial_claims", [1, 40, 10_000])
def test_all_or_nothing_matches_serial_allocation_for_any_serial_limit(
    spark, serial_claims
):
    rng = random.Random(3)
    claims_by_request = {
        request_id: {
            rng.choice([0, rng.randrange(25)]): rng.randint(1, 9) for _ in range(3)
        }
        for request_id in range(150)
    }
    expected, allocated = [], Counter()
    for request_id, claims in claims_by_request.items():
        if all(allocated[product] + amount <= 20 for product, amount in claims.items()):
            allocated.update(claims)
            expected.append(request_id)
    assert (
        get_granted_request_ids(
            spark, claims_by_request, stock=20, serial_claims=serial_claims
        )
        == expected
    )


def test_resolves_long_chain_of_dependent_requests(spark):
    claims_by_request = {
        request_id: {request_id: 1, request_id + 1: 1} for request_id in range(3000)
    }
    assert get_granted_request_ids(spark, claims_by_request, stock=1) == list(
        range(0, 3000, 2)
    )


def test_join_with_per_key_aggregate_allows_aqe_skew_join(spark):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    }
    with session_settings(spark, settings):
        joined_df = df.join(
            aggregate_by_key(df, ["key"], first=F.min("id")), "key", "left"
        )
        assert len(joined_df.toArrow()) == 60_000
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_connected_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(300, 700)), (7, 7)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(300)
    ]
    components_df = connected_components(
        create_materialized_df(spark, [*edges, (None, 1)], "a long, b long")
    )
    expected = find_connected_components(range(1400), edges).items()
    assert select_sorted(components_df, "node", "component") == [
        (n, root) for n, root in expected if n != root
    ]


def test_height_is_null_for_nodes_that_reach_a_cycle(spark):
    edges = [
        (1, 2),
        (1, 3),
        (2, 3),
        (2, 3),
        (3, 4),
        (5, 6),
        (6, 5),
        (6, 4),
        (7, 5),
        (8, 8),
    ]
    heights_df, max_height = compute_heights(
        create_materialized_df(spark, edges, "parent long, child long"),
        "parent",
        "child",
    )
    assert dict(select_sorted(heights_df, "parent", "height")) == {
        1: 3,
        2: 2,
        3: 1,
        5: None,
        6: None,
        7: None,
        8: None,
    }
    assert max_height == 3


def test_get_ancestors_visits_each_node_in_a_cycle_once(spark):
    nodes_df = create_materialized_df(
        spark, [(1, 2), (2, 1), (3, 2), (4, 99)], "id long, parent long"
    )
    assert select_sorted(
        get_ancestors(nodes_df, "id", "parent"), "id", "ancestor_id"
    ) == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
        (3, 1),
        (3, 2),
        (3, 3),
        (4, 4),
    ]


def test_ratio_rounds_half_up_without_double_rounding(spark):
    pairs = [
        (1, 20_000),
        (-1, 20_000),
        (1, -20_000),
        (499_999, 10**10),
        (2, 3),
        (10**20 + 1, 3),
    ]
    rows = [
        (position, Decimal(numerator), Decimal(denominator))
        for position, (numerator, denominator) in enumerate(pairs)
    ]
    expected = [
        (position, (a / b).quantize(Decimal("0.0001"), ROUND_HALF_UP))
        for position, a, b in rows
    ]
    schema = "turn int, a decimal(38,4), b decimal(38,4)"
    operands_df = spark.createDataFrame([*rows, (99, Decimal(1), Decimal(0))], schema)
    result = operands_df.withColumn("ratio", ratio("a", "b", 4))
    assert select_sorted(result, "turn", "ratio") == [*expected, (99, None)]


def test_deduplicate_and_sort_uses_single_shuffle(spark):
    rows = [(n * 7 % 50, n % 3 or None) for n in range(400)]
    result = deduplicate_and_sort(
        spark.createDataFrame(rows, "id long, value long"), ["id"]
    )
    assert get_physical_plan(result).count(") Exchange") == 1
    actual = result.collect()
    assert Counter(map(tuple, actual)) == Counter(set(rows))
    assert [row.id for row in actual] == sorted(row.id for row in actual)
