"""Tests for the stored output and idempotency of the maintenance jobs."""

from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from depotline.maintenance.date_dimension import build_date_dimension
from depotline.maintenance.ledger_history import (
    MOVEMENT_COUNTS_TABLE,
    rebuild_ledger_history,
)
from depotline.maintenance.order_totals import recalculate_order_totals
from depotline.maintenance.purges import purge_order_years, purge_test_documents
from depotline.maintenance.repair import repair_data_gaps
from depotline.sources.sizes import estimate_input_bytes
from depotline.sources.store import ReplaceRangePartitioned, Store
from tests.support import (
    assert_same_rows,
    select_sorted,
    read_tables,
    read_stored_rows,
    write_tables,
)


def test_import_task_count_scales_with_table_size(spark, monkeypatch, tmp_path, target):
    ledger = [{"movement_id": i // 2} for i in range(8000)]
    store = Store(spark, write_tables(tmp_path, stock_movements=ledger), target)
    movements_df = store["stock_movements"]
    num_tasks = 2 * spark.sparkContext.defaultParallelism + 8
    monkeypatch.setattr(
        "depotline.sources.sizes.STORED_BYTES_PER_TASK",
        estimate_input_bytes(movements_df) // num_tasks,
    )
    store.commit(ReplaceRangePartitioned("stock_movements", movements_df))
    assert len(store["stock_movements"].inputFiles()) >= num_tasks
    assert select_sorted(store["stock_movements"], "movement_id") == list(
        zip(range(4000))
    )


def test_recalculation_updates_only_orders_with_changed_totals(spark, rough, target):
    changed_df = recalculate_order_totals(spark, rough, target).filter("changed")
    new_totals = dict(select_sorted(changed_df, "order_id", "new_total"))
    original_orders = {
        row["order_id"]: row for row in read_tables(rough)["order_headers"]
    }
    for order in read_stored_rows(spark, target, "order_headers"):
        expected = original_orders.pop(order["order_id"])
        if order["order_id"] in new_totals:
            assert order["order_type"] == "SO" and order["updated_at"] is not None
            expected.update(
                total_amount=new_totals[order["order_id"]],
                updated_at=order["updated_at"],
            )
        assert order == expected
    assert new_totals and not original_orders
    assert recalculate_order_totals(spark, rough, target).filter("changed").isEmpty()


def test_date_dimension_adds_only_missing_dates(spark, tmp_path, target):
    for years, expected_days in (([2024], 366), ([2023, 2024], 731), ([2024], 731)):
        orders = [{"order_date": datetime(year, 5, 5)} for year in years]
        source = write_tables(tmp_path / str(years[0]), order_headers=orders)
        assert build_date_dimension(spark, source, target).count() == expected_days


def test_purge_deletes_only_selected_years_and_is_idempotent(spark, rough, target):
    purge_order_years(spark, rough, target, years=[2024])
    tables = read_tables(rough)
    purged_ids = {
        row["order_id"]
        for row in tables["order_headers"]
        if row["order_date"].year == 2024
    }
    for name in ("order_headers", "order_lines", "deliveries"):
        expected = [row for row in tables[name] if row["order_id"] not in purged_ids]
        assert_same_rows(read_stored_rows(spark, target, name), expected)
    assert (
        select_sorted(
            purge_order_years(spark, rough, target, years=[2024]), "deleted_rows"
        )
        == [(0,)] * 5
    )


def test_purge_deletes_exactly_the_reported_test_documents(spark, rough, target):
    deleted_keys = set(
        select_sorted(
            purge_test_documents(spark, rough, target), "table_name", "row_id"
        )
    )
    tables = read_tables(rough)
    table_names = {name for name, _ in deleted_keys}
    assert len(table_names) == 5
    for name in table_names:
        expected = [
            row
            for row in tables[name]
            if (name, next(iter(row.values()))) not in deleted_keys
        ]
        assert_same_rows(read_stored_rows(spark, target, name), expected)


def test_repair_is_idempotent(spark, rough, target):
    first_run = dict(
        select_sorted(repair_data_gaps(spark, rough, target), "step", "row_count")
    )
    second_run = dict(
        select_sorted(repair_data_gaps(spark, rough, target), "step", "row_count")
    )
    assert second_run == dict.fromkeys(first_run, 0) | {
        "products_unsold": first_run["products_unsold"]
    }
    assert (
        len(read_stored_rows(spark, target, "unsold_products"))
        == first_run["products_unsold"]
    )
    assert len(read_stored_rows(spark, target, "date_dimension")) == 730
    assert set(
        select_sorted(
            read_stored_rows(spark, target, "rows_after_repair"), "rows_undated"
        )
    ) == {(0,)}


def test_placeholder_addresses_are_derived_from_partner_roles(spark, tmp_path, target):
    roles = [
        {"role_type": role, "is_active": False}
        for role in ("CARRIER", "SUPPLIER", "CARRIER")
    ]
    repair_data_gaps(
        spark, write_tables(tmp_path, partners=[{"partner_roles": roles}]), target
    )
    (partner,) = read_stored_rows(spark, target, "partners")
    assert select_sorted(partner["addresses"], "address_type", "is_primary") == [
        ("HQ", True),
        ("SHIPPING", True),
    ]


def test_repeated_ledger_rebuild_adds_no_duplicates_and_preserves_other_years(
    spark, rough, target
):
    rows_before = read_tables(rough)["stock_movements"]
    for _ in range(2):
        derived_df = rebuild_ledger_history(spark, rough, target, years=[2024])
    rows_after = read_stored_rows(spark, target, "stock_movements")
    rebuilt_rows = [row for row in rows_after if row["movement_date"].year == 2024]
    other_year_rows = [row for row in rows_before if row["movement_date"].year != 2024]
    assert_same_rows(
        [row for row in rows_after if row not in rebuilt_rows], other_year_rows
    )

    columns = derived_df.drop("item_no").columns
    assert rebuilt_rows and select_sorted(rebuilt_rows, *columns) == select_sorted(
        derived_df, *columns
    )
    ids = set(select_sorted(rebuilt_rows, "movement_id"))
    assert len(ids) == len(rebuilt_rows) and ids.isdisjoint(
        select_sorted(rows_before, "movement_id")
    )
    assert all(
        row["created_at"] == row["movement_date"] and row["ref_type"]
        for row in rebuilt_rows
    )
    group_keys = {
        row["movement_id"]: (row["movement_date"].year, row["movement_type"])
        for row in rows_after
    }
    counts = select_sorted(
        read_stored_rows(spark, target, MOVEMENT_COUNTS_TABLE),
        "year",
        "movement_type",
        "movement_count",
    )
    assert counts == [
        (*key, count) for key, count in sorted(Counter(group_keys.values()).items())
    ]
