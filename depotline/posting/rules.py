"""Validation rules for each request type, listed in evaluation order.

Rules are evaluated against the state at the time the request is processed; a status is null if the
document does not exist. The rules for creating purchase orders, filling and posting shipments,
unreserving, consuming, producing and cancelling come from the operational system. The others are
inferred from how its callers use it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED = "ACCEPTED"
INSUFFICIENT_STOCK = "INSUFFICIENT_STOCK"

_NUMBER_RULES = {
    "BLANK_NUMBER": "coalesce(trim(doc_number), '') = ''",
    "NUMBER_USED": "number_used",
}
_QUANTITY_RULES = {"BAD_QUANTITY": "coalesce(quantity, 0) <= 0"}
_PARTNER_RULES = {
    "BAD_PARTNER": "partner_active IS NOT TRUE",
    "NO_ROLE": "has_role IS NOT TRUE",
}
_SALES_ORDER_RULES = {"NOT_FOUND": "order_type IS DISTINCT FROM 'SO'"}
_PURCHASE_ORDER_RULES = {"NOT_FOUND": "order_type IS DISTINCT FROM 'PO'"}
_NEW_LINE_RULES = {
    "NOT_DRAFT": "order_status != 'DRAFT'",
    "BAD_PRODUCT": "product_active IS NULL",
}
_WAREHOUSE_RULES = {"BAD_WAREHOUSE": "NOT warehouse_known"}
_DRAFT_DELIVERY_RULES = {
    "NOT_FOUND": "delivery_status IS NULL",
    "NOT_DRAFT": "delivery_status != 'DRAFT'",
}
_ENTRY_RULES = {"NO_LINES": "entered_qty IS NULL"}
_ORDERED_QUANTITY_RULES = {"OVER_ORDERED": "over_ordered"}
_STOCK_RULES = {INSUFFICIENT_STOCK: "short_of_stock"}
_PRODUCTION_ORDER_RULES = {"NOT_FOUND": "run_status IS NULL"}
_IN_PROGRESS_RULES = {
    **_QUANTITY_RULES,
    **_PRODUCTION_ORDER_RULES,
    "NOT_IN_PROGRESS": "run_status != 'IN_PROGRESS'",
}

VALIDATION_RULES = {
    "CREATE_SO": {**_NUMBER_RULES, **_PARTNER_RULES},
    "CREATE_PO": {**_NUMBER_RULES, **_PARTNER_RULES},
    "ADD_SO_LINE": {**_QUANTITY_RULES, **_SALES_ORDER_RULES, **_NEW_LINE_RULES},
    "ADD_PO_LINE": {**_QUANTITY_RULES, **_PURCHASE_ORDER_RULES, **_NEW_LINE_RULES},
    "APPROVE": {
        "NOT_FOUND": "order_status IS NULL",
        "NOT_DRAFT": "order_status != 'DRAFT'",
    },
    "RESERVE": {
        **_SALES_ORDER_RULES,
        "NOT_APPROVED": "order_status != 'APPROVED'",
        "ALREADY_RESERVED": "is_reserved",
        **_WAREHOUSE_RULES,
        **_STOCK_RULES,
    },
    "UNRESERVE": {
        **_SALES_ORDER_RULES,
        "NOT_RESERVED": "NOT is_reserved",
        "NOT_APPROVED": "order_status != 'APPROVED'",
    },
    "CREATE_SHIPMENT": {
        **_NUMBER_RULES,
        **_SALES_ORDER_RULES,
        "BAD_STATUS": "order_status NOT IN ('APPROVED', 'RESERVED', 'PARTIALLY_SHIPPED')",
        **_WAREHOUSE_RULES,
    },
    "CREATE_RECEIPT": {
        **_NUMBER_RULES,
        **_PURCHASE_ORDER_RULES,
        "BAD_STATUS": "order_status NOT IN ('APPROVED', 'PARTIALLY_RECEIVED')",
        **_WAREHOUSE_RULES,
    },
    "ADD_SHIPMENT_LINE": {
        **_QUANTITY_RULES,
        **_DRAFT_DELIVERY_RULES,
        "BAD_ORDER": "(order_status IN ('APPROVED', 'RESERVED', 'PARTIALLY_SHIPPED')) IS NOT TRUE",
        "BAD_LINE": "NOT line_known OR coalesce(ordered_qty, 0) <= 0",
        **_ORDERED_QUANTITY_RULES,
        **_STOCK_RULES,
    },
    "ADD_RECEIPT_LINE": {
        **_QUANTITY_RULES,
        **_DRAFT_DELIVERY_RULES,
        "BAD_LINE": "NOT line_known",
        **_ORDERED_QUANTITY_RULES,
    },
    "POST_SHIPMENT": {
        **_DRAFT_DELIVERY_RULES,
        **_ENTRY_RULES,
        **_ORDERED_QUANTITY_RULES,
        **_STOCK_RULES,
    },
    "POST_RECEIPT": {
        **_DRAFT_DELIVERY_RULES,
        **_ENTRY_RULES,
        **_ORDERED_QUANTITY_RULES,
    },
    "CREATE_PRODUCTION": {
        **_NUMBER_RULES,
        **_QUANTITY_RULES,
        "BAD_BOM": "NOT recipe_known",
        "BAD_WAREHOUSE": "NOT (warehouse_known AND target_warehouse_known)",
    },
    "RELEASE": {**_PRODUCTION_ORDER_RULES, "BAD_STATUS": "run_status != 'DRAFT'"},
    "START": {**_PRODUCTION_ORDER_RULES, "BAD_STATUS": "run_status != 'RELEASED'"},
    "COMPLETE": {
        **_PRODUCTION_ORDER_RULES,
        "BAD_STATUS": "run_status != 'IN_PROGRESS'",
        "INCOMPLETE": "allow_partial IS NOT TRUE AND unmade_qty > 0",
    },
    "CONSUME": {
        **_IN_PROGRESS_RULES,
        "BAD_COMPONENT": "product_active IS NOT TRUE",
        **_STOCK_RULES,
    },
    "OUTPUT": {**_IN_PROGRESS_RULES, "OVER_PLAN": "over_plan"},
    "CANCEL_PRODUCTION": {
        **_PRODUCTION_ORDER_RULES,
        "ALREADY_CANCELLED": "run_status = 'CANCELLED'",
        "ALREADY_COMPLETED": "run_status = 'COMPLETED'",
        "HAS_CONSUMPTION": "run_status = 'IN_PROGRESS' AND has_consumption",
        "HAS_OUTPUT": "run_status = 'IN_PROGRESS' AND has_output",
    },
}


def apply_rules(
    requests: DataFrame, *request_types: str, **rule_inputs: Column | bool
) -> DataFrame:
    """Set the ``rule_inputs`` columns and compute ``outcome``, which is null for other types.

    Jobs call this again as more inputs become available. The first pass typically assumes that
    there are no conflicting requests.
    """
    when_clauses = " ".join(
        f"WHEN '{request_type}' THEN {_build_outcome_sql(request_type)}"
        for request_type in request_types
    )
    enriched_requests = requests.withColumns(
        {name: F.lit(value) for name, value in rule_inputs.items()}
    )
    return enriched_requests.withColumn(
        "outcome", F.expr(f"CASE request_type {when_clauses} END")
    )


def is_type(*request_types: str) -> Column:
    return F.col("request_type").isin(*request_types)


def is_accepted(*request_types: str) -> Column:
    """Return a predicate matching accepted requests, optionally limited to the given types."""
    accepted = F.col("outcome").eqNullSafe(ACCEPTED)
    return accepted & is_type(*request_types) if request_types else accepted


def null_unless_accepted(**columns: Column | str) -> list[Column]:
    """Return the given columns, aliased by keyword and set to null for refused requests."""
    return [
        F.when(is_accepted(), F.col(value) if isinstance(value, str) else value).alias(
            name
        )
        for name, value in columns.items()
    ]


def _build_outcome_sql(request_type: str) -> str:
    when_clauses = (
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in VALIDATION_RULES[request_type].items()
    )
    return f"CASE {' '.join(when_clauses)} ELSE '{ACCEPTED}' END"
