"""Tests that every query with a DuckDB SQL equivalent returns the same rows as that SQL."""

import pytest

from depotline.catalog import QUERIES
from depotline.plans.plain_sql import get_duckdb_sql
from tests.support import assert_declared_types, assert_matches_sql

QUERIES_WITH_SQL = [query for query in QUERIES.values() if get_duckdb_sql(query)]
BUCKETED_QUERIES = [
    "backfill_document_numbers",
    "number_new_orders",
    "stock_card",
    "revenue_ranking",
]


@pytest.mark.parametrize("data", ["rough", "sample"])
def test_queries_match_duckdb_sql(spark, request, check_each, data):
    source = request.getfixturevalue(data)

    def check(query, _target):
        result = query(spark, source)
        assert_declared_types(query, result)
        assert_matches_sql(result, source, get_duckdb_sql(query))

    check_each(QUERIES_WITH_SQL, check)


def test_running_totals_and_numbering_match_duckdb_sql_when_sliced(
    spark, rough, check_each, as_if_large
):
    def check(query, _target):
        assert_matches_sql(query(spark, rough), rough, get_duckdb_sql(query))

    check_each(map(QUERIES.get, BUCKETED_QUERIES), check)
