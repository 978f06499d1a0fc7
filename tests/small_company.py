"""Test data for a fictional company, small enough to calculate every report by hand.

Includes nulls, ties, a duplicate stock movement, and dangling foreign keys (IDs 9, 77 and 99).
"""

from datetime import datetime
from decimal import Decimal

from tests.support import Rows

parse_datetime = datetime.fromisoformat


def table(columns: str, *rows: tuple) -> Rows:
    """Build row dicts from positional tuples. Shorter tuples omit the trailing columns."""
    return [dict(zip(columns.split(), row)) for row in rows]


def make_delivery_lines(*quantities_by_line: tuple[int, int]) -> Rows:
    return [
        {"order_line_no": line_no, "quantity": Decimal(qty)}
        for line_no, qty in quantities_by_line
    ]


def make_feed_rows(entity: str, columns: str, *rows: tuple) -> Rows:
    return [row | {"entity": entity} for row in table(f"feed_id {columns}", *rows)]


ROLES = table(
    "role_type is_active", ("CUSTOMER", True), ("CUSTOMER", True), ("SUPPLIER", False)
)
ADDRESSES = table(
    "address_type is_primary line1 district_code", ("HQ", True, "1 Main", "D1")
)

TABLES = {
    "lookups": table(
        "lookup_id kind code name parent_id",
        (1, "BRANCH", "B1", "North"),
        (2, "BRANCH", "B2", "Idle"),
        (11, "WAREHOUSE", "W1", "Main", 1),
        (12, "WAREHOUSE", "W2", "Rented"),
        (21, "UNIT", "PCE", "piece"),
        (31, "CATEGORY", "C1", "Tools"),
        (32, "CATEGORY", "C2", "Saws", 31),
        (41, "CITY", "CI", "City"),
        (42, "TOWN", "T1", "Town", 41),
        (43, "DISTRICT", "D1", "Centre", 42),
    ),
    "partners": table(
        "partner_name partner_roles addresses", ("Ada", ROLES, ADDRESSES), ("Bo",)
    ),
    "products": table(
        "sku product_name unit_id category_id min_stock_level",
        ("P1", "Saw", 21, 32, 10),
        ("P2", "Blade", 99, 31),
        ("P3", "Loose", 21),
        ("P4", "Unsold", 21),
    ),
    "bom_lines": table(
        "bom_id product_id component_product_id quantity_per",
        (1, 1, 2, 0.125),
        (2, 1, 2, 2),
        (3, 2, 99, 1),
        (4, 3, 3, 1),
    ),
    "order_headers": table(
        "order_type order_number partner_id branch_id order_date status total_amount "
        "expected_delivery_date reserved_warehouse_id",
        (
            "SO",
            "SO-2024-01-1",
            1,
            1,
            parse_datetime("2024-01-10 23:00"),
            "SHIPPED",
            100,
        ),
        ("SO", "SO-2", 2, 1, parse_datetime("2024-03-05"), "RESERVED", 100, None, 11),
        ("SO", "SO-2", 9, None, parse_datetime("2023-06-01"), "CANCELLED", 7),
        (
            "PO",
            "PO-1",
            2,
            1,
            parse_datetime("2024-02-01"),
            "RECEIVED",
            40,
            parse_datetime("2024-02-11"),
        ),
        (
            "PO",
            "PO-2",
            2,
            1,
            parse_datetime("2024-02-20"),
            "APPROVED",
            0,
            parse_datetime("2024-02-25"),
        ),
    ),
    "order_lines": table(
        "order_id line_no product_id quantity unit_price total_price fulfilled_quantity",
        (1, 1, 1, 3, 20, 60, 1),
        (1, 2, 1, None, 25, 40),
        (2, 1, 2, 4),
        (2, 2, 3, 1, 25, 25, 0),
        (4, 1, 2, 8, 5, 40, 8),
        (5, 1, 2, 2),
        (77, 1, 1, 1),
    ),
    "deliveries": table(
        "delivery_type order_id warehouse_id delivery_date status delivery_lines "
        "customer_partner_id carrier_partner_id",
        (
            "SH",
            1,
            11,
            parse_datetime("2024-01-11 01:00"),
            "POSTED",
            make_delivery_lines((9, 5), (1, 1)),
            2,
            9,
        ),
        (
            "GR",
            4,
            11,
            parse_datetime("2024-02-04"),
            "POSTED",
            make_delivery_lines((1, 5)),
        ),
        (
            "GR",
            4,
            12,
            parse_datetime("2024-02-08"),
            "POSTED",
            make_delivery_lines((1, 3)),
        ),
        ("SH", 77, 11, parse_datetime("2022-05-01"), "DRAFT", None, 1),
    ),
    "production_orders": table(
        "product_id bom_id planned_quantity produced_quantity source_warehouse_id "
        "target_warehouse_id status branch_id start_date end_date",
        (
            1,
            1,
            3,
            1,
            11,
            99,
            "COMPLETED",
            1,
            parse_datetime("2024-04-01"),
            parse_datetime("2024-04-03"),
        ),
        (1, 2, 0, None, 11, 12, "IN_PROGRESS", 1, parse_datetime("2024-04-20")),
        (2, 3, 5, 0, 11, 12, "RELEASED"),
    ),
    "stock_movements": table(
        "movement_id warehouse_id product_id movement_type qty_in qty_out movement_date "
        "ref_type ref_id",
        (
            1,
            11,
            2,
            "PURCHASE_RECEIPT",
            5,
            None,
            parse_datetime("2024-11-02"),
            "GoodsReceipt",
            2,
        ),
        (
            2,
            11,
            2,
            "PRODUCTION_CONSUMPTION",
            0,
            1,
            parse_datetime("2024-11-02"),
            "ProductionOrder",
            1,
        ),
        (3, 11, 2, "ADJUSTMENT_OUT", None, 6, parse_datetime("2024-09-30")),
        (4, 12, 1, "SALES_SHIPMENT", 0, 1, parse_datetime("2025-01-05"), "Shipment", 1),
        (5, 12, 1, "SALES_SHIPMENT", 0, 2, parse_datetime("2025-01-06"), "Shipment", 2),
        (
            1,
            11,
            2,
            "PURCHASE_RECEIPT",
            5,
            None,
            parse_datetime("2024-11-02"),
            "GoodsReceipt",
            2,
        ),
    ),
    "inventory_balances": table(
        "warehouse_id product_id on_hand_qty reserved_qty",
        (11, 1, 10, 4),
        (11, 2, -2, None),
        (11, 3, 0, 0),
        (12, 3, None, 1),
    ),
    "master_feed": [
        *make_feed_rows(
            "ROLE",
            "partner_name role_type",
            (1, "Ada", "SUPPLIER"),
            (2, "Bo", "CARRIER"),
            (3, "Bo", "CARRIER"),
            (4, "bo", "CUSTOMER"),
        ),
        *make_feed_rows(
            "ADDRESS",
            "partner_name address_type line1 is_primary district town city",
            (5, "Ada", "HQ", "2 Side", True, "Centre", "Town", "City"),
            (6, "Bo", "HQ", " "),
            (7, "Bo", "BILLING", "3 Back", None, "Centre"),
        ),
        *make_feed_rows(
            "PRODUCT",
            "sku product_name product_type unit_code category_name",
            (8, "P1", "Saw", "FINISHED_GOOD", "PCE"),
            (9, "P5", "File", "FINISHED_GOOD", "pce"),
            (10, "P5", "File", "FINISHED_GOOD", "PCE", "Saws"),
            (11, "P5", "Rasp", "FINISHED_GOOD", "PCE"),
            (12, " ", "Nameless", "FINISHED_GOOD", "PCE"),
        ),
        *make_feed_rows(
            "BOM_LINE",
            "sku component_sku line_no quantity_per",
            (13, "P1", "P3", 1, 1),
            (14, "P1", "P3", 2, 1),
            (15, "P1", "P2", 2, 1),
            (16, "P4", "P1", 1, 1),
            (17, "P9", "P1"),
        ),
        *make_feed_rows(
            "PARTNER", "partner_name", (18, "Ada"), (19, "ada"), (20, "ada"), (21, None)
        ),
    ],
}
