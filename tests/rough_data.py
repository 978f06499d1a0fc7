"""Generate random dirty tables that satisfy only the declared key and NOT NULL constraints.

All data is synthetic, including the names, addresses and malformed strings. IDs are drawn from
small ranges and skewed toward one value to produce key collisions, contention and hot keys.
"""

import random
from collections.abc import Callable
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import Rows

PARTNERS = 14
PRODUCTS = 14
RECIPES = 20
ORDERS = 90
DELIVERIES = 90
RUNS = 40

NAMES = (
    "Alpha",
    "alpha",
    "Alpha ",
    " Beta",
    'Say "when", twice',
    "Two\nlines",
    "Back\\slash\r\n",
    "Çelik",
    "Çelik",
    "\U0001f527 tools",
    "￮",
    "",
    "#1",
)
ROLE_TYPES = ("CUSTOMER", "SUPPLIER", "CARRIER")
MOVEMENT_KINDS = (
    ("PURCHASE_RECEIPT", "GoodsReceipt"),
    ("SALES_SHIPMENT", "Shipment"),
    ("PRODUCTION_CONSUMPTION", "ProductionOrder"),
    ("PRODUCTION_OUTPUT", "ProductionOrder"),
    ("PRODUCTION_OUTPUT", "Shipment"),
    ("TRANSFER_IN", None),
    ("ADJUSTMENT_OUT", None),
    ("stocktake", "Other"),
)

# Columns: lookup_id, kind, code, name, parent_id, is_active.
LOOKUPS = (
    (1, "BRANCH", "VEL-001", "North", None, True),
    (2, "BRANCH", "ORM-001", "South", None, True),
    (3, "BRANCH", "A/B=%*", "Closed", None, False),
    (9, "BRANCH", "NEW-001", "Without orders", None, True),
    (11, "WAREHOUSE", "W1", "Main", 1, True),
    (12, "WAREHOUSE", "W2", "Closed", 2, False),
    (13, "WAREHOUSE", "W3", "Rented", None, True),
    (15, "WAREHOUSE", "W5", "Unused", 2, True),
    (21, "UNIT", "PCE", "piece", None, True),
    (31, "CATEGORY", "C1", "Root", None, True),
    (32, "CATEGORY", "C2", "Twin", 31, True),
    (33, "CATEGORY", "C3", "Twin", 32, False),
    (34, "CATEGORY", "C4", 'Loop, "one"', 35, True),
    (35, "CATEGORY", "C5", "Loop two ", 34, True),
    (36, "CATEGORY", "C6", "Below a loop", 35, True),
    (38, "CATEGORY", "C8", "Own parent", 38, True),
    (39, "CATEGORY", "C9", "Below a branch", 1, True),
    (41, "CITY", "CI1", "City", None, True),
    (42, "TOWN", "T1", "Town", 41, True),
    (43, "TOWN", "T2", "Lost town", None, True),
    (44, "DISTRICT", "D1", "Centre", 42, True),
    (45, "DISTRICT", "D2", "Twin", 42, True),
    (46, "DISTRICT", "D3", "Twin", 42, False),
    (47, "DISTRICT", "D4", "Centre", 43, True),
    (4, "DISTRICT", "D5", "Below a city", 41, True),
)


class RandomDataGenerator(random.Random):
    def one_of(self, *values):
        return self.choice(values)

    def maybe(self, value, null_rate: float = 0.08):
        return None if self.random() < null_rate else value

    def id(self, count: int, start: int = 1) -> int:
        """Return one of ``count`` IDs, skewed toward ``start``, or occasionally an out-of-range ID."""
        return start if self.random() < 0.2 else self.randint(start, start + count)

    def flag(self) -> bool:
        return self.random() < 0.8

    def quantity(self, max_units: int) -> Decimal | None:
        fraction = Decimal(self.one_of("0", "0", "0", "0.5", "0.005", "0.125"))
        return self.maybe(
            self.one_of(-1, 0, *[self.randint(1, max_units)] * 18) + fraction
        )

    def money(self) -> Decimal:
        return self.one_of(
            Decimal(0), Decimal("10.005"), Decimal(self.randint(-9, 999999)) / 10000
        )

    def moment(self) -> datetime:
        year = self.one_of(2021, 2022, 2023, 2023, 2024, 2024, 2024, 2025, 2026)
        day = datetime(
            year, self.one_of(1, 7, 12, self.randint(1, 12)), self.one_of(1, 28)
        )
        return day + timedelta(
            microseconds=self.one_of(0, 0, -1, self.randrange(10**11))
        )

    def number(self, prefix: str) -> str:
        rare_templates = ("{}-TEST-{}", " {}-TEST-{}", "{}-2024-é1-{}", "{}{}")
        template = self.one_of(*rare_templates, *["{}-VEL-{}"] * 6)
        return template.format(
            self.one_of(prefix, prefix, prefix, "SO"), self.randint(1, 120)
        )

    def some(
        self, element_factory: Callable[[], dict], max_size: int = 3
    ) -> list | None:
        return self.maybe(
            [
                self.maybe(element_factory(), 0.04)
                for _ in range(self.randint(0, max_size))
            ]
        )

    def with_repeats(self, rows: Rows) -> Rows:
        return rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * 20


def generate_dirty_tables(seed: int) -> dict[str, Rows]:
    rng = RandomDataGenerator(seed)
    lookup_columns = ("lookup_id", "kind", "code", "name", "parent_id", "is_active")
    orders = [_order(rng, key) for key in range(1, ORDERS + 1)]
    order_lines = _generate_order_lines(rng)
    deliveries = [
        _generate_delivery(rng, key, orders) for key in range(1, DELIVERIES + 1)
    ]
    requests = [
        _generate_request(rng, key * 3, order_lines, deliveries)
        for key in range(1, 1801)
    ]
    tables = {
        "lookups": [dict(zip(lookup_columns, row)) for row in LOOKUPS],
        "partners": [_generate_partner(rng, key) for key in range(1, PARTNERS + 1)],
        "products": [_generate_product(rng, key) for key in range(1, PRODUCTS + 1)],
        "bom_lines": _generate_bom_lines(rng),
        "order_headers": orders,
        "order_lines": order_lines,
        "deliveries": deliveries,
        "production_orders": [
            _production_order(rng, key) for key in range(1, RUNS + 1)
        ],
        "stock_movements": rng.with_repeats(
            [_generate_movement(rng, key) for key in range(1, 301)]
        ),
        "inventory_balances": _generate_balances(rng),
        "posting_requests": rng.with_repeats(requests),
        "master_feed": [_generate_feed_row(rng, key) for key in range(1, 401)],
    }
    shuffled = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    return shuffled | {
        "linked_requests": rng.with_repeats(
            _generate_request_chains(rng, order_lines, deliveries)
        )
    }


def _generate_address(rng: RandomDataGenerator) -> dict:
    return {
        "address_type": rng.maybe(rng.one_of("HQ", "BILLING")),
        "is_primary": rng.one_of(True, False, False, None),
        "line1": rng.maybe(
            rng.one_of("1 Main St", "1 Main St", "2 Side St", "2 side st", " ")
        ),
        "line2": rng.one_of(None, "Rear"),
        "postal_code": rng.one_of(None, "", "100"),
    }


def _generate_partner(rng: RandomDataGenerator, partner_id: int) -> dict:
    def generate_role() -> dict:
        role_type = rng.maybe(rng.choice(ROLE_TYPES))
        return {"role_type": role_type, "is_active": rng.maybe(rng.flag())}

    def generate_partner_address() -> dict:
        return _generate_address(rng) | {
            "district_code": rng.one_of("D1", "D4", "D5", "T1", None)
        }

    return {
        "partner_id": partner_id,
        "partner_name": rng.choice(NAMES),
        "is_active": rng.flag(),
        "branch_id": rng.maybe(rng.id(3)),
        "partner_roles": rng.some(generate_role, 5),
        "addresses": rng.some(generate_partner_address),
    }


def _generate_product(rng: RandomDataGenerator, product_id: int) -> dict:
    return {
        "product_id": product_id,
        "sku": f"SKU-{product_id}",
        "product_name": NAMES[product_id % len(NAMES)],
        "product_type": rng.one_of("RAW_MATERIAL", "FINISHED_GOOD"),
        "category_id": rng.maybe(rng.id(6, 31)),
        "unit_id": rng.one_of(21, 21, 21, 11),
        "min_stock_level": rng.quantity(30),
        "is_active": rng.flag(),
    }


def _get_bom_product_id(bom_id: int) -> int:
    return bom_id % (PRODUCTS - 2) + 3


def _generate_bom_lines(rng: RandomDataGenerator) -> Rows:
    """Generate bill of materials (BOM) lines.

    Components have lower IDs than their parent product, except for one cycle near the top of
    the hierarchy.
    """
    bom_lines = []
    for bom_id in range(1, RECIPES + 1):
        product_id = _get_bom_product_id(bom_id)
        component_ids = [
            rng.randint(max(1, product_id - 4), product_id - 1) for _ in range(3)
        ]
        component_ids += [product_id + 1] * (product_id == PRODUCTS - 2)
        for line_no, component_id in enumerate(component_ids, 1):
            quantity_per = Decimal(rng.one_of("2", "0.5", "0.125", "1.000001", "0"))
            line = {"bom_id": bom_id, "product_id": product_id, "line_no": line_no}
            line |= {"component_product_id": component_id, "quantity_per": quantity_per}
            is_active = rng.flag() or component_id > product_id
            bom_lines.append(
                line | {"bom_line_id": len(bom_lines) + 1, "is_active": is_active}
            )
    return bom_lines


def _order(rng: RandomDataGenerator, order_id: int) -> dict:
    order_type = rng.one_of(*["SO"] * 12, *["PO"] * 7, "so")
    final_status = "SHIPPED" if rng.maybe(order_type) == "SO" else "RECEIVED"
    statuses = (
        "DRAFT",
        "DRAFT",
        *["APPROVED"] * 5,
        "RESERVED",
        f"PARTIALLY_{final_status}",
        final_status,
        final_status,
    )
    return {
        "order_id": order_id,
        "order_type": order_type,
        "order_number": rng.number(order_type),
        "partner_id": rng.id(PARTNERS),
        "branch_id": rng.maybe(rng.id(3)),
        "order_date": rng.moment(),
        "expected_delivery_date": rng.maybe(rng.moment(), 0.3),
        "status": rng.one_of(*statuses, "CANCELLED", "draft"),
        "total_amount": rng.money(),
        "reserved_warehouse_id": rng.maybe(rng.id(3, 11), 0.6),
        "created_at": rng.moment(),
    }


def _generate_order_lines(rng: RandomDataGenerator) -> Rows:
    line_keys = [
        (order_id, line_no)
        for order_id in range(1, ORDERS + 2)
        for line_no in range(1, 9 if order_id == 1 else rng.one_of(1, 2, 3, 3, 4, 4))
    ]
    return [
        {
            "order_line_id": order_line_id,
            "order_id": order_id,
            "line_no": line_no,
            "product_id": rng.id(PRODUCTS),
            "quantity": rng.quantity(14),
            "unit_price": rng.maybe(rng.money()),
            "total_price": rng.maybe(rng.money()),
            "fulfilled_quantity": rng.one_of(None, 0, 0, rng.quantity(4)),
        }
        for order_line_id, (order_id, line_no) in enumerate(line_keys, 1)
    ]


def _generate_delivery(
    rng: RandomDataGenerator, delivery_id: int, orders: Rows
) -> dict:
    def generate_delivery_line() -> dict:
        line_numbers = {
            name: rng.maybe(rng.id(2)) for name in ("line_no", "order_line_no")
        }
        return line_numbers | {"quantity": rng.quantity(4)}

    order_id = rng.one_of(*[rng.id(ORDERS)] * 30, ORDERS + 1)
    is_purchase = orders[order_id % ORDERS - 1]["order_type"] == "PO"
    return {
        "delivery_id": delivery_id,
        "delivery_type": rng.one_of(
            *["GR" if is_purchase else "SH"] * 20, "SH", "GR", "RT"
        ),
        "delivery_number": rng.number("DL"),
        "order_id": order_id,
        "warehouse_id": rng.one_of(11, rng.id(3, 11)),
        "customer_partner_id": rng.maybe(rng.id(PARTNERS)),
        "carrier_partner_id": rng.maybe(rng.id(PARTNERS), 0.3),
        "delivery_date": rng.moment(),
        "status": rng.one_of(*["DRAFT"] * 6, "POSTED", "POSTED", "CANCELLED"),
        "delivery_lines": rng.some(generate_delivery_line),
    }


def _production_order(rng: RandomDataGenerator, production_order_id: int) -> dict:
    statuses = (
        "DRAFT",
        "DRAFT",
        "RELEASED",
        "RELEASED",
        *["IN_PROGRESS"] * 5,
        "COMPLETED",
    )
    return {
        "production_order_id": production_order_id,
        "order_number": rng.number("PROD"),
        "product_id": rng.id(PRODUCTS),
        "bom_id": rng.id(RECIPES),
        "planned_quantity": rng.quantity(40),
        "produced_quantity": rng.quantity(6),
        "source_warehouse_id": rng.one_of(11, rng.id(3, 11)),
        "target_warehouse_id": rng.one_of(11, rng.id(3, 11)),
        "status": rng.one_of(*statuses, "CANCELLED", "ON_HOLD"),
        "start_date": rng.maybe(rng.moment(), 0.2),
        "end_date": rng.maybe(rng.moment(), 0.4),
        "branch_id": rng.maybe(rng.id(3)),
        "created_at": rng.moment(),
    }


def _generate_movement(rng: RandomDataGenerator, movement_id: int) -> dict:
    movement_type, ref_type = rng.choice(MOVEMENT_KINDS)
    return {
        "movement_id": movement_id,
        "warehouse_id": rng.one_of(11, rng.id(3, 11)),
        "product_id": rng.one_of(1, rng.id(PRODUCTS), rng.id(PRODUCTS)),
        "movement_type": movement_type,
        "qty_in": rng.maybe(rng.quantity(20), 0.4),
        "qty_out": rng.maybe(rng.quantity(20), 0.4),
        "movement_date": rng.moment(),
        "ref_type": ref_type,
        "ref_id": rng.maybe(rng.id(DELIVERIES)),
        "note": rng.one_of(None, " long note " * 200),
        "created_at": rng.moment(),
    }


def _generate_balances(rng: RandomDataGenerator) -> Rows:
    return [
        {
            "warehouse_id": warehouse_id,
            "product_id": product_id,
            "on_hand_qty": 500 if warehouse_id == 12 else rng.quantity(40),
            "reserved_qty": rng.quantity(8),
            "updated_at": rng.moment(),
        }
        for warehouse_id in range(11, 15)
        for product_id in range(1, PRODUCTS + 2)
        if warehouse_id == 12 or rng.flag()
    ]


# Relative sampling weight of each request type.
REQUEST_TYPE_WEIGHTS = {
    "CREATE_SO": 2,
    "ADD_SO_LINE": 4,
    "APPROVE": 3,
    "RESERVE": 8,
    "UNRESERVE": 5,
    "CREATE_SHIPMENT": 3,
    "ADD_SHIPMENT_LINE": 10,
    "POST_SHIPMENT": 5,
    "CREATE_PO": 2,
    "CREATE_RECEIPT": 3,
    "ADD_RECEIPT_LINE": 10,
    "POST_RECEIPT": 5,
    "CREATE_PRODUCTION": 2,
    "RELEASE": 5,
    "START": 6,
    "CONSUME": 12,
    "OUTPUT": 10,
    "COMPLETE": 3,
    "CANCEL_PRODUCTION": 2,
}


def _generate_request(
    rng: RandomDataGenerator, request_id: int, order_lines: Rows, deliveries: Rows
) -> dict:
    """Generate a request with every argument field, whether or not its type uses it.

    Some IDs reference documents that are not in the stored tables.
    """
    delivery = deliveries[rng.id(DELIVERIES - 1) - 1]
    matching_lines = [
        line for line in order_lines if line["order_id"] == delivery["order_id"]
    ]
    line_id = rng.choice(rng.maybe(matching_lines) or order_lines)["order_line_id"]
    bom_id = rng.id(RECIPES)

    def pick_existing_or_new_id(existing_id: int, max_id: int) -> int | None:
        return rng.maybe(
            max_id + rng.randint(1, 4) if rng.random() < 0.15 else existing_id, 0.02
        )

    return {
        "request_id": request_id,
        "request_type": rng.choices(
            list(REQUEST_TYPE_WEIGHTS), list(REQUEST_TYPE_WEIGHTS.values())
        )[0],
        "requested_at": datetime(2025, 1, 1) + timedelta(minutes=rng.randrange(10000)),
        "doc_number": rng.one_of(
            None, " ", *[rng.number(rng.one_of("PO", "DL", "PROD"))] * 18
        ),
        "order_id": pick_existing_or_new_id(rng.id(ORDERS), ORDERS),
        "order_line_id": pick_existing_or_new_id(line_id, len(order_lines)),
        "delivery_id": pick_existing_or_new_id(delivery["delivery_id"], DELIVERIES),
        "production_order_id": pick_existing_or_new_id(rng.id(RUNS), RUNS),
        "partner_id": rng.maybe(rng.id(PARTNERS)),
        "product_id": rng.maybe(
            rng.one_of(_get_bom_product_id(bom_id), rng.id(PRODUCTS))
        ),
        "bom_id": rng.maybe(bom_id),
        "warehouse_id": rng.maybe(rng.one_of(11, rng.id(3, 11))),
        "target_warehouse_id": rng.maybe(rng.id(3, 11)),
        "quantity": rng.quantity(6),
        "unit_price": rng.maybe(rng.money()),
        "allow_partial": rng.one_of(True, False, None),
        "effective_date": rng.maybe(rng.moment(), 0.5),
        "expected_delivery_date": rng.maybe(rng.moment(), 0.5),
    }


# The request types in each chain, and the link column that references each create request.
SHIPPING = [
    "CREATE_SHIPMENT",
    "ADD_SHIPMENT_LINE",
    "ADD_SHIPMENT_LINE",
    "POST_SHIPMENT",
]
RECEIPT_STEPS = [
    "CREATE_RECEIPT",
    "ADD_RECEIPT_LINE",
    "ADD_RECEIPT_LINE",
    "POST_RECEIPT",
]
REQUEST_CHAINS = (
    [
        "CREATE_SO",
        "ADD_SO_LINE",
        "ADD_SO_LINE",
        "APPROVE",
        "RESERVE",
        "UNRESERVE",
        *SHIPPING * 2,
    ],
    ["CREATE_PO", "ADD_PO_LINE", "ADD_PO_LINE", "APPROVE", *RECEIPT_STEPS * 2],
    [
        "CREATE_PRODUCTION",
        "RELEASE",
        "START",
        "CONSUME",
        "CANCEL_PRODUCTION",
        "OUTPUT",
        "COMPLETE",
    ],
)
LINK_COLUMN_BY_REQUEST_TYPE = {
    **dict.fromkeys(["CREATE_SO", "CREATE_PO"], "order_request_id"),
    **dict.fromkeys(["ADD_SO_LINE", "ADD_PO_LINE"], "line_request_id"),
    **dict.fromkeys(["CREATE_SHIPMENT", "CREATE_RECEIPT"], "delivery_request_id"),
    "CREATE_PRODUCTION": "production_request_id",
}


def _generate_request_chains(
    rng: RandomDataGenerator, order_lines: Rows, deliveries: Rows
) -> Rows:
    """Generate chains of linked requests with IDs between and after the standalone requests.

    Some IDs collide with those of standalone requests, and some links are invalid.
    """
    id_pool = [
        request_id
        for request_id in rng.sample(range(1, 7000), 6999)
        if request_id % 3 or request_id % 40 == 0
    ]
    requests = []
    for chain in REQUEST_CHAINS * 25:
        links = dict.fromkeys(LINK_COLUMN_BY_REQUEST_TYPE.values())
        for request_type, request_id in zip(
            chain, sorted(id_pool.pop() for _ in chain)
        ):
            request = (
                _generate_request(rng, request_id, order_lines, deliveries)
                | {"request_type": request_type}
                | links
            )
            if rng.random() < 0.1:
                request[rng.choice(list(links))] = rng.one_of(
                    None, request_id, rng.randrange(7000)
                )
            if request_type in LINK_COLUMN_BY_REQUEST_TYPE:
                links[LINK_COLUMN_BY_REQUEST_TYPE[request_type]] = request_id
                request |= {
                    "doc_number": f"NEW-{request_id // 20}",
                    "quantity": rng.quantity(12),
                }
            requests.append(request)
    return requests


def _generate_feed_row(rng: RandomDataGenerator, feed_id: int) -> dict:
    def generate_sku() -> str | None:
        return rng.maybe(
            rng.one_of(" ", "sku-1", *[f"SKU-{rng.id(PRODUCTS + 8)}"] * 12)
        )

    return _generate_address(rng) | {
        "feed_id": feed_id,
        "entity": rng.one_of(
            "PARTNER", "ROLE", "ADDRESS", "PRODUCT", "BOM_LINE", "partner"
        ),
        "partner_name": rng.maybe(rng.one_of(*NAMES, "Newcomer", "  ")),
        "tax_number": rng.maybe(str(feed_id)),
        "role_type": rng.maybe(rng.choice(ROLE_TYPES)),
        "city": rng.maybe("City", 0.35),
        "town": rng.maybe(rng.one_of("Town", "Town", "Lost town"), 0.35),
        "district": rng.maybe(rng.one_of("Centre", "Twin"), 0.35),
        "sku": generate_sku(),
        "product_name": rng.maybe(rng.choice(NAMES)),
        "product_type": rng.maybe("RAW_MATERIAL"),
        "category_name": rng.one_of("Root", "Twin", "City", None),
        "unit_code": rng.one_of("PCE", "PCE", "PCE", "pce", "W1", None),
        "component_sku": generate_sku(),
        "line_no": rng.maybe(rng.randint(2, 5)),
        "quantity_per": rng.quantity(3),
    }
