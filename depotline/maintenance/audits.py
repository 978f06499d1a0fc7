"""Data integrity and reconciliation checks."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.conditions import Rules
from depotline.functions.numbers import coalesce_zero, quantity_sum
from depotline.operators.grouping import (
    aggregate_by_key,
    stack,
    with_exists_flag_unique,
)
from depotline.plans import dimensions, facts
from depotline.sources.tables import Tables

TOTAL_TOLERANCE = Decimal("0.01")


def integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per record and violated rule, or no rows if all checks pass.

    File-based tables do not enforce constraints, so this validates order number uniqueness, header
    totals against line totals, referential integrity, and that each shipment's customer matches
    its order.
    """
    tables = Tables(spark, source)
    checks = (_audit_orders, _audit_order_lines, _audit_deliveries, _audit_movements)
    return stack(check(tables) for check in checks)


def fulfilment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return order-product pairs whose line, posted delivery and ledger quantities differ."""
    tables = Tables(spark, source)
    lines = tables["order_lines"]
    deliveries = tables["deliveries"]
    grain = ["order_id", "product_id"]
    entries = facts.explode_delivery_entries(
        deliveries.filter(facts.has_status("POSTED"))
    )
    is_shipment = F.col("ref_type") == facts.DELIVERY_REF_TYPES["SH"]
    movements = facts.deduplicate_movements(
        tables["stock_movements"].filter(
            F.col("ref_type").isin(*facts.DELIVERY_REF_TYPES.values())
        ),
        "product_id",
        "ref_type",
        F.col("ref_id").alias("delivery_id"),
        F.when(is_shipment, F.col("qty_out"))
        .otherwise(F.col("qty_in"))
        .alias("moved_qty"),
    )
    delivery_refs = deliveries.select(
        "delivery_id", facts.delivery_ref_type(), "order_id"
    )
    quantity_dfs = [
        lines.select(*grain, "fulfilled_quantity"),
        entries.join(lines, ["order_id", "line_no"]).select(*grain, "entry_qty"),
        movements.join(delivery_refs, ["delivery_id", "ref_type"]).select(
            *grain, "moved_qty"
        ),
    ]
    return (
        stack(quantity_dfs)
        .groupBy(*grain)
        .agg(
            coalesce_zero(quantity_sum("fulfilled_quantity")).alias("line_qty"),
            coalesce_zero(quantity_sum("entry_qty")).alias("delivered_qty"),
            coalesce_zero(quantity_sum("moved_qty")).alias("ledger_qty"),
        )
        .filter("line_qty != delivered_qty OR line_qty != ledger_qty")
        .join(tables["order_headers"], "order_id")
        .select(
            *grain, "order_type", "status", "line_qty", "delivered_qty", "ledger_qty"
        )
    )


def _evaluate_rules(df: DataFrame, id_col: str, rules: Rules) -> DataFrame:
    violations = F.array(
        *(F.when(condition, finding) for finding, condition in rules.items())
    )
    return df.select(
        F.explode(violations).alias("finding"), F.col(id_col).alias("row_id")
    ).dropna()


def _audit_orders(tables: Tables) -> DataFrame:
    orders = tables["order_headers"]
    number_key = ["order_type", "order_number"]
    duplicate_numbers = aggregate_by_key(orders, number_key, uses=F.count("*")).filter(
        F.col("uses") > 1
    )
    line_totals = (
        tables["order_lines"]
        .groupBy("order_id")
        .agg(F.sum("total_price").alias("lines"))
    )
    enriched_orders = (
        orders.join(duplicate_numbers, number_key, "left")
        .join(line_totals, "order_id", "left")
        .join(dimensions.get_branches(tables), "branch_id", "left")
        .join(dimensions.get_partner_names(tables), "partner_id", "left")
    )
    rules = {
        "DUPLICATE_NUMBER": F.col("uses").isNotNull(),
        "TOTAL_MISMATCH": F.abs(F.col("total_amount") - coalesce_zero("lines"))
        > TOTAL_TOLERANCE,
        "NO_BRANCH": F.col("branch_code").isNull(),
        "NO_PARTNER": F.col("partner_name").isNull(),
    }
    return _evaluate_rules(enriched_orders, "order_id", rules)


def _audit_order_lines(tables: Tables) -> DataFrame:
    lines = with_exists_flag_unique(
        tables["order_lines"], tables["order_headers"], ["order_id"], "has_order"
    )
    lines = with_exists_flag_unique(
        lines, tables["products"], ["product_id"], "has_product"
    )
    is_orphan = ~(F.col("has_order") & F.col("has_product"))
    return _evaluate_rules(lines, "order_line_id", {"ORPHAN_LINE": is_orphan})


def _audit_deliveries(tables: Tables) -> DataFrame:
    orders = tables["order_headers"].select("order_id", "partner_id")
    has_order = F.col("partner_id").isNotNull()
    is_customer_mismatch = ~F.col("customer_partner_id").eqNullSafe(F.col("partner_id"))
    rules = {
        "ORPHAN_DELIVERY": ~has_order,
        "WRONG_CUSTOMER": (F.col("delivery_type") == "SH")
        & has_order
        & is_customer_mismatch,
    }
    return _evaluate_rules(
        tables["deliveries"].join(orders, "order_id", "left"), "delivery_id", rules
    )


def _audit_movements(tables: Tables) -> DataFrame:
    ref_types = [*facts.DELIVERY_REF_TYPES.values(), facts.PRODUCTION_REF_TYPE]
    ledger_refs = facts.get_ledger_references(
        tables["deliveries"], tables["production_orders"]
    )
    movements = tables["stock_movements"].filter(F.col("ref_type").isin(ref_types))
    orphans = movements.join(ledger_refs, ["ref_type", "ref_id"], "left_anti")
    return _evaluate_rules(
        facts.deduplicate_movements(orphans),
        "movement_id",
        {"ORPHAN_MOVEMENT": F.lit(True)},
    )
