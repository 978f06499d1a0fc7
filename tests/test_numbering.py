"""Tests that document numbers are written to the tables without gaps or duplicates."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from depotline.numbering.documents import (
    COUNTERS_TABLE,
    NUMBERED_TABLES,
    NUMBERS_TABLE,
    backfill_document_numbers,
    number_new_orders,
)
from depotline.numbering.lookup import document_number_lookup, register_number_lookup
from depotline.plans.plain_sql import get_duckdb_sql
from depotline.sources.store import Append, Replace, Store
from depotline.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    select_sorted,
    get_physical_plan,
    read_tables,
    read_stored_rows,
    write_tables,
)


def append_orders(spark, staging_dir, target: str, orders: list[dict]) -> None:
    new_orders_df = Tables(spark, write_tables(staging_dir, order_headers=orders))[
        "order_headers"
    ]
    Store(spark, target, target).commit(Append("order_headers", new_orders_df))


def test_backfill_rewrites_tables_and_is_idempotent(spark, rough, target):
    columns = ("doc_type", "doc_id", "new_number")
    numbers = select_sorted(backfill_document_numbers(spark, rough, target), *columns)
    counters = read_stored_rows(spark, target, COUNTERS_TABLE)
    assert (
        select_sorted(backfill_document_numbers(spark, rough, target), *columns)
        == numbers
    )
    assert select_sorted(
        read_stored_rows(spark, target, COUNTERS_TABLE), *counters[0]
    ) == select_sorted(counters, *counters[0])
    assert len(read_stored_rows(spark, target, "first_sales_numbers")) == 5
    for table, (doc_types, id_column, number_column) in NUMBERED_TABLES.items():
        expected = dict(
            select_sorted(read_tables(rough)[table], id_column, number_column)
        )
        expected |= {
            doc_id: new_number
            for doc_type, doc_id, new_number in numbers
            if doc_type in doc_types
        }
        assert select_sorted(
            read_stored_rows(spark, target, table), id_column, number_column
        ) == sorted(expected.items())


def test_incremental_numbering_matches_single_run(spark, rough, tmp_path, target):
    tables = read_tables(rough)
    later_orders = [
        row for row in tables["order_headers"] if row["created_at"].year > 2025
    ]
    tables["order_headers"] = [
        row for row in tables["order_headers"] if row not in later_orders
    ]
    number_new_orders(spark, write_tables(tmp_path / "first", **tables), target)
    append_orders(spark, tmp_path / "second", target, later_orders)
    assert not number_new_orders(spark, target, target).isEmpty()
    assert number_new_orders(spark, target, target).isEmpty()
    issued_numbers_df = Tables(spark, target)[NUMBERS_TABLE].drop("old_number")
    assert_matches_sql(issued_numbers_df, rough, get_duckdb_sql(number_new_orders))


def test_stored_counter_increments_past_five_digits(spark, tmp_path, target):
    order = {"order_type": "SO", "branch_id": 1, "created_at": datetime(2025, 1, 1)}
    branch = {"kind": "BRANCH", "code": "B"}
    source = write_tables(tmp_path, lookups=[branch], order_headers=[order])
    counter_sql = "'SO' doc_type, 'B' branch_code, 2024 year, 99999L last_sequence_no"
    Store(spark, source, target).commit(
        Replace(COUNTERS_TABLE, spark.sql(f"SELECT {counter_sql}"))
    )
    number_new_orders(spark, source, target)
    assert select_sorted(
        read_stored_rows(spark, target, "order_headers"), "order_number"
    ) == [("SO-B-2024-100000",)]
    assert select_sorted(
        read_stored_rows(spark, target, COUNTERS_TABLE), "last_sequence_no"
    ) == [(100_000,)]


def test_sql_lookup_reads_latest_committed_counters_on_each_call(
    spark, tmp_path, target
):
    def get_last_number(sql_args: str) -> str:
        return session.sql(f"SELECT last_document_number({sql_args})").first()[0]

    order = {"order_type": "SO", "branch_id": 1, "created_at": datetime(2024, 1, 1)}
    branch = {"kind": "BRANCH", "code": "B-1"}
    source = write_tables(
        tmp_path / "source", lookups=[branch], order_headers=[order] * 2
    )
    session = spark.newSession()
    backfill_document_numbers(spark, source, target)
    assert select_sorted(document_number_lookup(session, target), "doc_number") == [
        ("SO-B-1-2024-00002",)
    ]
    assert (
        get_last_number("'SO', 1, 2024")
        == get_last_number("'SO', 1, 2024")
        == "SO-B-1-2024-00002"
    )
    unmatched_args = [
        "'SH', 1, 2024",
        "'SO', 9, 2024",
        "'SO', NULL, 2024",
        "NULL, 1, NULL",
    ]
    assert list(map(get_last_number, unmatched_args)) == [
        "SH-B-1-2024-",
        "SO--2024-",
        "SO--2024-",
        "-B-1--",
    ]

    new_order = order | {"order_id": 3, "created_at": datetime(2024, 8, 1)}
    append_orders(spark, tmp_path / "new", target, [new_order])
    number_new_orders(spark, source, target)
    assert get_last_number("'SO', 1, 2024") == "SO-B-1-2024-00003"

    # Uncommitted files left by an interrupted job must be ignored.
    store = Store(spark, source, target)
    updated_counters_df = store[COUNTERS_TABLE].withColumn(
        "last_sequence_no", F.lit(123456).cast("long")
    )
    updated_counters_df.write.parquet(
        f"{target}/tables/{COUNTERS_TABLE}/9999999999-stopped"
    )
    assert get_last_number("'SO', 1, 2024") == "SO-B-1-2024-00003"
    store.commit(Replace(COUNTERS_TABLE, updated_counters_df))
    assert get_last_number("'SO', 1, 2024") == "SO-B-1-2024-123456"


def test_per_row_lookup_is_planned_as_equi_joins(spark, rough, target, as_if_large):
    document_number_lookup(spark, rough, target)
    lookup_expr = "last_document_number(order_type, branch_id, year(order_date))"
    numbers_df = Tables(spark, rough)["order_headers"].selectExpr(lookup_expr)
    assert not re.search("Cartesian|NestedLoop|Python", get_physical_plan(numbers_df))
    assert numbers_df.dropna().count() == len(read_tables(rough)["order_headers"])
    with pytest.raises(FileNotFoundError, match=COUNTERS_TABLE):
        register_number_lookup(spark, rough)
