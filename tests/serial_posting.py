"""In-memory reference implementation of the posting jobs that processes requests sequentially."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter

from depotline.sources.schemas import SCHEMAS
from tests.support import Rows

CHANGED_TABLES = (
    "order_headers",
    "order_lines",
    "deliveries",
    "production_orders",
    "stock_movements",
    "inventory_balances",
)
TARGET_TABLE_BY_REQUEST_TYPE = {
    "CREATE_SO": "order_headers",
    "CREATE_PO": "order_headers",
    "ADD_SO_LINE": "order_lines",
    "ADD_PO_LINE": "order_lines",
    "CREATE_SHIPMENT": "deliveries",
    "CREATE_RECEIPT": "deliveries",
    "CREATE_PRODUCTION": "production_orders",
}
TABLE_BY_LINK_COLUMN = {
    "order_request_id": "order_headers",
    "line_request_id": "order_lines",
    "delivery_request_id": "deliveries",
    "production_request_id": "production_orders",
}
SHIPPABLE_STATUSES = ("APPROVED", "RESERVED", "PARTIALLY_SHIPPED")


class RequestRejectedError(Exception):
    pass


def require(condition: object, reason: str) -> None:
    if not condition:
        raise RequestRejectedError(reason)


def zero_if_null(value: Decimal | None) -> Decimal:
    return value or Decimal(0)


def line_value(line: dict) -> Decimal:
    value = zero_if_null(line["quantity"]) * zero_if_null(line["unit_price"])
    return value.quantize(Decimal("0.0001"), ROUND_HALF_UP)


def get_remaining_quantity(line: dict) -> Decimal:
    return zero_if_null(line["quantity"]) - zero_if_null(line["fulfilled_quantity"])


def get_effective_date(request: dict):
    return request["effective_date"] or request["requested_at"]


def get_primary_key(table: str, row: dict):
    return itemgetter(*SCHEMAS[table].key)(row)


class SerialPosting:
    def __init__(self, tables: dict[str, Rows]):
        self.tables = {
            name: {get_primary_key(name, row): dict(row) for row in rows}
            for name, rows in tables.items()
        }
        self.orders = self.tables["order_headers"]
        self.deliveries = self.tables["deliveries"]
        self.runs = self.tables["production_orders"]
        self.balances = self.tables["inventory_balances"]
        self.warehouses = {
            key
            for key, row in self.tables["lookups"].items()
            if row["kind"] == "WAREHOUSE"
        }
        self.lines_of = defaultdict(list)
        for line in self.tables["order_lines"].values():
            self.lines_of[line["order_id"]].append(line)
        self.last_ids = {
            name: max(self.tables[name], default=0) for name in CHANGED_TABLES[:5]
        }
        order_ids = (
            row["order_id"] for name in CHANGED_TABLES[:3] for row in self.rows(name)
        )
        self.last_ids["order_headers"] = max(order_ids, default=0)
        self.queue = self.tables["linked_requests"] | self.tables["posting_requests"]
        self.created_ids = {}

    def run(self, request_types: Iterable[str], predicate=lambda request: True) -> Rows:
        """Process matching requests of the given types in ID order and return their results."""
        queue = [row for _, row in sorted(self.queue.items())]
        queue = [
            row
            for row in queue
            if row["request_type"] in request_types and predicate(row)
        ]
        return [self.take(request) for request in queue]

    def reserve_mentioned_ids(self) -> None:
        """Advance the ID sequences past every ID referenced by a request or stock movement."""
        table_by_ref_type = dict.fromkeys(("Shipment", "GoodsReceipt"), "deliveries")
        table_by_ref_type["ProductionOrder"] = "production_orders"
        requests = self.rows("posting_requests") + self.rows("linked_requests")
        for table in TABLE_BY_LINK_COLUMN.values():
            ids = [get_primary_key(table, request) for request in requests]
            ledger = self.rows("stock_movements")
            ids += [
                row["ref_id"]
                for row in ledger
                if table_by_ref_type.get(row["ref_type"]) == table
            ]
            self.last_ids[table] = max(
                self.last_ids[table], *(key or 0 for key in [None, *ids])
            )

    def rows(self, table: str) -> Rows:
        return list(self.tables[table].values())

    def take(self, request: dict) -> dict:
        request_type = request["request_type"]
        result = defaultdict(
            lambda: None, request_id=request["request_id"], request_type=request_type
        )
        if request_type in TARGET_TABLE_BY_REQUEST_TYPE:
            self.last_ids[TARGET_TABLE_BY_REQUEST_TYPE[request_type]] += 1
        resolved_ids = {
            SCHEMAS[table].key[0]: self.created_ids.get((table, request[link_column]))
            for link_column, table in TABLE_BY_LINK_COLUMN.items()
            if request.get(link_column) is not None
        }
        try:
            getattr(self, request_type.lower())(request | resolved_ids, result)
            result["outcome"] = "ACCEPTED"
            result["new_id"] = self.last_ids.get(
                TARGET_TABLE_BY_REQUEST_TYPE.get(request_type)
            )
            self.created_ids[
                TARGET_TABLE_BY_REQUEST_TYPE.get(request_type), request["request_id"]
            ] = result["new_id"]
        except RequestRejectedError as error:
            result["outcome"] = error.args[0]
        return result

    def _insert(self, table: str, **values) -> dict:
        row = dict.fromkeys(SCHEMAS[table].columns) | values
        row[SCHEMAS[table].key[0]] = self.last_ids[table]
        self.tables[table][self.last_ids[table]] = row
        return row

    def _stock(self, warehouse_id: int, product_id: int) -> tuple[Decimal, Decimal]:
        """Return the on-hand and available (unreserved) quantities."""
        balance = self.balances.get((warehouse_id, product_id), {})
        on_hand = zero_if_null(balance.get("on_hand_qty"))
        return on_hand, on_hand - zero_if_null(balance.get("reserved_qty"))

    def _book(
        self, request, warehouse_id, product_id, delta, movement_type, ref_type, ref_id
    ) -> None:
        self.last_ids["stock_movements"] += 1
        balance_key = {"warehouse_id": warehouse_id, "product_id": product_id}
        now = request["requested_at"]
        self._insert(
            "stock_movements",
            **balance_key,
            movement_type=movement_type,
            qty_in=max(delta, 0),
            qty_out=max(-delta, 0),
            movement_date=get_effective_date(request),
            ref_type=ref_type,
            ref_id=ref_id,
            created_at=now,
        )
        default_balance = balance_key | {
            "on_hand_qty": 0,
            "reserved_qty": 0,
            "updated_at": datetime(1970, 1, 1),
        }
        balance = self.balances.setdefault((warehouse_id, product_id), default_balance)
        balance["on_hand_qty"] = zero_if_null(balance["on_hand_qty"]) + delta

    @staticmethod
    def _check_number(request: dict, used_numbers: Iterable[str]) -> None:
        require((request["doc_number"] or "").strip(" "), "BLANK_NUMBER")
        require(request["doc_number"] not in used_numbers, "NUMBER_USED")

    def _order(self, request: dict, order_type: str = "SO") -> dict:
        order = self.orders.get(request["order_id"])
        require(order and order["order_type"] == order_type, "NOT_FOUND")
        return order

    def _draft(self, request: dict, delivery_type: str) -> dict:
        delivery = self.deliveries.get(request["delivery_id"])
        require(delivery and delivery["delivery_type"] == delivery_type, "NOT_FOUND")
        require(delivery["status"] == "DRAFT", "NOT_DRAFT")
        return delivery

    def _production_order(self, request: dict) -> dict:
        require(request["production_order_id"] in self.runs, "NOT_FOUND")
        return self.runs[request["production_order_id"]]

    def create_so(self, request, result, order_type="SO", role_type="CUSTOMER"):
        same_type = (
            row for row in self.orders.values() if row["order_type"] == order_type
        )
        self._check_number(request, (row["order_number"] for row in same_type))
        partner = self.tables["partners"].get(request["partner_id"])
        require(partner and partner["is_active"], "BAD_PARTNER")
        role = {"role_type": role_type, "is_active": True}
        require(role in (partner["partner_roles"] or []), "NO_ROLE")
        order = self._insert(
            "order_headers",
            order_type=order_type,
            order_number=request["doc_number"],
            partner_id=request["partner_id"],
            order_date=get_effective_date(request),
            status="DRAFT",
            total_amount=0,
            created_at=request["requested_at"],
        )
        result.update(
            order_date=get_effective_date(request), new_order_id=order["order_id"]
        )
        return order

    def create_po(self, request, result):
        order = self.create_so(request, result, "PO", "SUPPLIER")
        order["expected_delivery_date"] = request["expected_delivery_date"]

    def add_so_line(self, request, result, order_type="SO"):
        require(zero_if_null(request["quantity"]) > 0, "BAD_QUANTITY")
        order = self._order(request, order_type)
        require(order["status"] == "DRAFT", "NOT_DRAFT")
        require(request["product_id"] in self.tables["products"], "BAD_PRODUCT")
        lines = self.lines_of[order["order_id"]]
        line_no = max((line["line_no"] for line in lines), default=0) + 1
        copied_columns = ("order_id", "product_id", "quantity", "unit_price")
        line = self._insert(
            "order_lines", **{name: request[name] for name in copied_columns}
        )
        total_price = None if line["unit_price"] is None else line_value(line)
        line.update(line_no=line_no, total_price=total_price, fulfilled_quantity=0)
        lines.append(line)
        order.update(
            total_amount=sum(map(line_value, lines)), updated_at=request["requested_at"]
        )
        result.update(line_no=line_no, order_total=order["total_amount"])

    def add_po_line(self, request, result):
        self.add_so_line(request, result, "PO")

    def approve(self, request, result):
        order = self.orders.get(request["order_id"])
        result.update(
            order_id=request["order_id"], status_after=order and order["status"]
        )
        require(order, "NOT_FOUND")
        require(order["status"] == "DRAFT", "NOT_DRAFT")
        order.update(status="APPROVED", updated_at=request["requested_at"])
        result["status_after"] = "APPROVED"

    @staticmethod
    def _per_product(lines: Iterable[dict]) -> Counter:
        totals = Counter()
        for line in lines:
            totals[line["product_id"]] += get_remaining_quantity(line)
        return +totals

    def reserve(self, request, result):
        order = self._order(request)
        warehouse_id = request["warehouse_id"]
        require(order["status"] == "APPROVED", "NOT_APPROVED")
        require(order["reserved_warehouse_id"] is None, "ALREADY_RESERVED")
        require(warehouse_id in self.warehouses, "BAD_WAREHOUSE")
        demand_by_product = self._per_product(self.lines_of[order["order_id"]])
        for product_id, demand in demand_by_product.items():
            require(
                demand <= self._stock(warehouse_id, product_id)[1], "INSUFFICIENT_STOCK"
            )
        for product_id, demand in demand_by_product.items():
            balance = self.balances[warehouse_id, product_id]
            balance["reserved_qty"] = zero_if_null(balance["reserved_qty"]) + demand
        now = request["requested_at"]
        order.update(
            reserved_warehouse_id=warehouse_id, reserved_at=now, updated_at=now
        )
        result["reserved_quantity"] = demand_by_product.total()

    def unreserve(self, request, result):
        order = self._order(request)
        require(order["reserved_warehouse_id"] is not None, "NOT_RESERVED")
        require(order["status"] == "APPROVED", "NOT_APPROVED")
        lines = [
            line
            for line in self.lines_of[order["order_id"]]
            if line["quantity"] is not None
        ]
        result["freed_quantity"] = 0
        for product_id, release_qty in self._per_product(lines).items():
            if balance := self.balances.get(
                (order["reserved_warehouse_id"], product_id)
            ):
                reserved_before = zero_if_null(balance["reserved_qty"])
                balance["reserved_qty"] = max(reserved_before - release_qty, 0)
                result["freed_quantity"] += reserved_before - balance["reserved_qty"]
        order.update(reserved_warehouse_id=None, reserved_at=None)
        order["updated_at"] = request["requested_at"]

    def create_shipment(
        self,
        request,
        result,
        delivery_type="SH",
        order_type="SO",
        allowed_statuses=SHIPPABLE_STATUSES,
    ):
        result["delivery_type"] = delivery_type
        same_type = (
            row
            for row in self.deliveries.values()
            if row["delivery_type"] == delivery_type
        )
        self._check_number(request, (row["delivery_number"] for row in same_type))
        order = self._order(request, order_type)
        require(order["status"] in allowed_statuses, "BAD_STATUS")
        require(request["warehouse_id"] in self.warehouses, "BAD_WAREHOUSE")
        delivery = self._insert(
            "deliveries",
            delivery_type=delivery_type,
            delivery_number=request["doc_number"],
            order_id=order["order_id"],
            warehouse_id=request["warehouse_id"],
            status="DRAFT",
            delivery_date=get_effective_date(request),
            created_at=request["requested_at"],
            delivery_lines=[],
        )
        if delivery_type == "SH":
            delivery["customer_partner_id"] = order["partner_id"]
            delivery["carrier_partner_id"] = request["partner_id"]
        result.update(delivery, new_delivery_id=delivery["delivery_id"])

    def create_receipt(self, request, result):
        self.create_shipment(
            request, result, "GR", "PO", ("APPROVED", "PARTIALLY_RECEIVED")
        )

    def add_shipment_line(self, request, result, delivery_type="SH"):
        quantity = zero_if_null(request["quantity"])
        require(quantity > 0, "BAD_QUANTITY")
        delivery = self._draft(request, delivery_type)
        status = self.orders.get(delivery["order_id"], {}).get("status")
        require(delivery_type == "GR" or status in SHIPPABLE_STATUSES, "BAD_ORDER")
        line = self.tables["order_lines"].get(request["order_line_id"])
        require(line and line["order_id"] == delivery["order_id"], "BAD_LINE")
        require(delivery_type == "GR" or zero_if_null(line["quantity"]) > 0, "BAD_LINE")
        entries = [entry for entry in delivery["delivery_lines"] or [] if entry]
        existing_qty = sum(
            zero_if_null(e["quantity"])
            for e in entries
            if e["order_line_no"] == line["line_no"]
        )
        require(existing_qty + quantity <= get_remaining_quantity(line), "OVER_ORDERED")
        available = self._stock(delivery["warehouse_id"], line["product_id"])[1]
        require(delivery_type == "GR" or quantity <= available, "INSUFFICIENT_STOCK")
        line_no = (
            max((e["line_no"] for e in entries if e["line_no"] is not None), default=0)
            + 1
        )
        entry = {
            "line_no": line_no,
            "order_line_no": line["line_no"],
            "quantity": quantity,
        }
        delivery["delivery_lines"] = [*(delivery["delivery_lines"] or []), entry]
        result["line_no"] = line_no

    def add_receipt_line(self, request, result):
        self.add_shipment_line(request, result, "GR")

    def post_shipment(self, request, result, delivery_type="SH"):
        delivery = self._draft(request, delivery_type)
        warehouse_id = delivery["warehouse_id"]
        lines = {line["line_no"]: line for line in self.lines_of[delivery["order_id"]]}
        valid_lines = [
            (lines[entry["order_line_no"]], entry["quantity"])
            for entry in delivery["delivery_lines"] or []
            if entry
            and zero_if_null(entry["quantity"]) > 0
            and entry["order_line_no"] in lines
        ]
        require(valid_lines, "NO_LINES")
        for line, _ in valid_lines:
            total = sum(
                quantity for other_line, quantity in valid_lines if other_line is line
            )
            require(total <= get_remaining_quantity(line), "OVER_ORDERED")
        for product_id in {
            line["product_id"] for line, _ in valid_lines if delivery_type == "SH"
        }:
            total = sum(
                quantity
                for line, quantity in valid_lines
                if line["product_id"] == product_id
            )
            require(
                total <= self._stock(warehouse_id, product_id)[0], "INSUFFICIENT_STOCK"
            )

        sign, final_status, *movement_args = {
            "SH": (
                -1,
                "SHIPPED",
                "SALES_SHIPMENT",
                "Shipment",
                delivery["delivery_id"],
            ),
            "GR": (
                1,
                "RECEIVED",
                "PURCHASE_RECEIPT",
                "GoodsReceipt",
                delivery["delivery_id"],
            ),
        }[delivery_type]
        for line, quantity in valid_lines:
            line["fulfilled_quantity"] = (
                zero_if_null(line["fulfilled_quantity"]) + quantity
            )
            self._book(
                request,
                warehouse_id,
                line["product_id"],
                sign * quantity,
                *movement_args,
            )
        delivery["status"] = "POSTED"
        status = (
            f"PARTIALLY_{final_status}"
            if any(get_remaining_quantity(line) > 0 for line in lines.values())
            else final_status
        )
        order = self.orders.get(delivery["order_id"], {})
        order.update(status=status, updated_at=request["requested_at"])
        result.update(
            posted_quantity=sum(quantity for _, quantity in valid_lines),
            order_status=status,
        )

    def post_receipt(self, request, result):
        self.post_shipment(request, result, "GR")

    def create_production(self, request, result):
        self._check_number(
            request, (order["order_number"] for order in self.runs.values())
        )
        require(zero_if_null(request["quantity"]) > 0, "BAD_QUANTITY")
        bom_keys = (
            (line["bom_id"], line["product_id"]) for line in self.rows("bom_lines")
        )
        require((request["bom_id"], request["product_id"]) in bom_keys, "BAD_BOM")
        source_id = request["warehouse_id"]
        target_id = request["target_warehouse_id"]
        require({source_id, target_id} <= self.warehouses, "BAD_WAREHOUSE")
        order = self._insert(
            "production_orders",
            order_number=request["doc_number"],
            bom_id=request["bom_id"],
            product_id=request["product_id"],
            planned_quantity=request["quantity"],
            produced_quantity=0,
            source_warehouse_id=source_id,
            target_warehouse_id=target_id,
            status="DRAFT",
            created_at=request["requested_at"],
        )
        result.update(order, new_production_order_id=order["production_order_id"])

    def _advance(self, request, result, from_status, to_status, **dates):
        order = self._production_order(request)
        result.update(order, status_after=order["status"])
        require(order["status"] == from_status, "BAD_STATUS")
        is_fully_produced = zero_if_null(order["produced_quantity"]) >= zero_if_null(
            order["planned_quantity"]
        )
        require(
            to_status != "COMPLETED" or request["allow_partial"] or is_fully_produced,
            "INCOMPLETE",
        )
        order.update(status=to_status, **dates)
        result.update(order, status_after=to_status)

    def release(self, request, result):
        self._advance(request, result, "DRAFT", "RELEASED")

    def start(self, request, result):
        self._advance(
            request,
            result,
            "RELEASED",
            "IN_PROGRESS",
            start_date=get_effective_date(request),
        )

    def complete(self, request, result):
        self._advance(
            request,
            result,
            "IN_PROGRESS",
            "COMPLETED",
            end_date=get_effective_date(request),
        )

    def _running(self, request: dict) -> dict:
        require(zero_if_null(request["quantity"]) > 0, "BAD_QUANTITY")
        order = self._production_order(request)
        require(order["status"] == "IN_PROGRESS", "NOT_IN_PROGRESS")
        return order

    def consume(self, request, result):
        order = self._running(request)
        product_id = request["product_id"]
        require(
            self.tables["products"].get(product_id, {}).get("is_active"),
            "BAD_COMPONENT",
        )
        warehouse_id = order["source_warehouse_id"]
        on_hand_after = self._stock(warehouse_id, product_id)[0] - request["quantity"]
        require(on_hand_after >= 0, "INSUFFICIENT_STOCK")
        movement_args = (
            "PRODUCTION_CONSUMPTION",
            "ProductionOrder",
            order["production_order_id"],
        )
        self._book(
            request, warehouse_id, product_id, -request["quantity"], *movement_args
        )
        result.update(
            warehouse_id=warehouse_id,
            on_hand_after=on_hand_after,
            movement_date=get_effective_date(request),
        )

    def output(self, request, result):
        order = self._running(request)
        produced_qty = zero_if_null(order["produced_quantity"]) + request["quantity"]
        require(produced_qty <= zero_if_null(order["planned_quantity"]), "OVER_PLAN")
        order["produced_quantity"] = produced_qty
        warehouse_id = order["target_warehouse_id"]
        product_id = order["product_id"]
        movement_args = (
            "PRODUCTION_OUTPUT",
            "ProductionOrder",
            order["production_order_id"],
        )
        self._book(
            request, warehouse_id, product_id, request["quantity"], *movement_args
        )
        result.update(
            produced_after=produced_qty,
            product_id=product_id,
            warehouse_id=warehouse_id,
        )
        result["movement_date"] = get_effective_date(request)

    def cancel_production(self, request, result):
        result["production_order_id"] = order_id = request["production_order_id"]
        order = self._production_order(request)
        require(order["status"] != "CANCELLED", "ALREADY_CANCELLED")
        require(order["status"] != "COMPLETED", "ALREADY_COMPLETED")
        posted_movement_types = {
            movement["movement_type"]
            for movement in self.tables["stock_movements"].values()
            if (movement["ref_type"], movement["ref_id"])
            == ("ProductionOrder", order_id)
            and order["status"] == "IN_PROGRESS"
        }
        require(
            "PRODUCTION_CONSUMPTION" not in posted_movement_types, "HAS_CONSUMPTION"
        )
        require("PRODUCTION_OUTPUT" not in posted_movement_types, "HAS_OUTPUT")
        order["status"] = "CANCELLED"
