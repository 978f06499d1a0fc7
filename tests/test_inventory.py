"""Tests for inventory balance and BOM job output, with a recursive reference for shortages."""

import logging
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_EVEN, Decimal
from functools import cache

import pytest
from depotline.inventory.recipes import bom_explosion, material_shortages
from tests.serial_posting import zero_if_null
from tests.support import select_sorted, read_tables, read_stored_rows, write_tables

BALANCE_COLUMNS = ("warehouse_id", "product_id", "on_hand_qty", "reserved_qty")
EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 12, 1)


def compute_shortages_recursively(source: str) -> list[tuple]:
    tables = read_tables(source)
    active_lines = [line for line in tables["bom_lines"] if line["is_active"]]
    latest_bom_ids = {
        line["product_id"]: line["bom_id"] for line in sorted(active_lines, key=bom_id)
    }
    bom_by_product = defaultdict(list)
    for line in active_lines:
        if line["bom_id"] == latest_bom_ids[line["product_id"]]:
            bom_by_product[line["product_id"]].append(line)
    available_stock = {
        (row["warehouse_id"], row["product_id"]): zero_if_null(row["on_hand_qty"])
        - zero_if_null(row["reserved_qty"])
        for row in tables["inventory_balances"]
    }

    def compute_demand(units: Decimal, line: dict) -> Decimal:
        return (units * line["quantity_per"]).quantize(Decimal("0.01"), ROUND_HALF_EVEN)

    def reaches_cycle(product_id: int, path: tuple = ()) -> bool:
        children = (
            line["component_product_id"] for line in bom_by_product.get(product_id, [])
        )
        return product_id in path or any(
            reaches_cycle(child, (*path, product_id)) for child in children
        )

    direct_demand = defaultdict(list)
    where_used = defaultdict(list)
    for order in tables["production_orders"]:
        remaining_qty = zero_if_null(order["planned_quantity"]) - zero_if_null(
            order["produced_quantity"]
        )
        if (
            order["status"] in ("DRAFT", "RELEASED", "IN_PROGRESS")
            and remaining_qty > 0
        ):
            for line in tables["bom_lines"]:
                if line["bom_id"] == order["bom_id"]:
                    key = order["source_warehouse_id"], line["component_product_id"]
                    direct_demand[key].append(compute_demand(remaining_qty, line))
    for product_id, lines in bom_by_product.items():
        for line in [] if reaches_cycle(product_id) else lines:
            where_used[line["component_product_id"]].append(line)

    @cache
    def compute_shortage_row(warehouse_id: int, product_id: int) -> tuple | None:
        demands = list(direct_demand.get((warehouse_id, product_id), []))
        for line in where_used.get(product_id, []):
            if (
                parent_row := compute_shortage_row(warehouse_id, line["product_id"])
            ) and parent_row[-1] > 0:
                demands.append(compute_demand(parent_row[-1], line))
        available = max(available_stock.get((warehouse_id, product_id), 0), 0)
        shortage = max(sum(demands) - available, 0)
        return (
            (warehouse_id, product_id, sum(demands), available, shortage)
            if demands
            else None
        )

    warehouses = {warehouse_id for warehouse_id, _ in direct_demand}
    components = {line["component_product_id"] for line in tables["bom_lines"]}
    return sorted(
        filter(
            None,
            (
                compute_shortage_row(warehouse_id, component_id)
                for warehouse_id in warehouses
                for component_id in components
            ),
        )
    )


def bom_id(line: dict) -> int:
    return line["bom_id"]


@pytest.mark.parametrize("data", ["rough", "sample"])
def test_shortages_match_recursive_reference(spark, request, data):
    source = request.getfixturevalue(data)
    shortages_df = material_shortages(spark, source)
    assert select_sorted(
        shortages_df, *shortages_df.columns
    ) == compute_shortages_recursively(source)


def test_bom_explosion_reports_products_excluded_by_cycles(spark, tmp_path):
    edges = [(1, 2), (2, 3), (3, 2), (4, 5), (4, 5), (5, 6)]
    lines = [
        {"product_id": parent, "component_product_id": child, "quantity_per": 3}
        for parent, child in edges
    ]
    exploded_df = bom_explosion(spark, write_tables(tmp_path, bom_lines=lines))
    assert select_sorted(exploded_df, *exploded_df.columns) == [
        (4, 5, 6, 1, 1, False),
        (4, 6, 18, 2, 2, True),
        (5, 6, 3, 1, 1, True),
    ]
    assert select_sorted(spark.table("recipe_loops"), "product_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_cyclic_products_are_stored_without_truncation(spark, caplog, tmp_path, target):
    lines = [{"product_id": n, "component_product_id": n} for n in range(150)]
    with caplog.at_level(logging.INFO, "depotline"):
        bom_explosion(spark, write_tables(tmp_path, bom_lines=lines), target)
    assert select_sorted(
        read_stored_rows(spark, target, "recipe_loops"), "product_id"
    ) == list(zip(range(150)))
    assert "of 150 rows" in caplog.text
