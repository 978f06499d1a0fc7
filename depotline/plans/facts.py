"""Fact DataFrames and column expressions shared by multiple queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.functions.conditions import first_matching_rule
from depotline.functions.numbers import money_sum, coalesce_zero, quantity_sum
from depotline.plans.dimensions import (
    get_branch_warehouses,
    get_branches,
    get_products_with_category,
)
from depotline.sources.tables import Tables

# The columns that identify a stock balance.
BALANCE_KEY = ["warehouse_id", "product_id"]

# Ledger ``ref_type`` values for each delivery type and for production orders.
DELIVERY_REF_TYPES = {"SH": "Shipment", "GR": "GoodsReceipt"}
PRODUCTION_REF_TYPE = "ProductionOrder"


def has_status(*statuses: str) -> Column:
    return F.col("status").isin(*statuses)


def not_cancelled() -> Column:
    return F.col("status") != "CANCELLED"


def get_sales_orders(tables: Tables) -> DataFrame:
    return tables["order_headers"].filter(F.col("order_type") == "SO")


def get_non_cancelled_sales_orders(tables: Tables) -> DataFrame:
    """Return sales orders that were not cancelled."""
    return get_sales_orders(tables).filter(not_cancelled())


def get_purchase_orders(tables: Tables) -> DataFrame:
    return tables["order_headers"].filter(F.col("order_type") == "PO")


def get_trade_orders(tables: Tables) -> DataFrame:
    """Return sales and purchase orders."""
    return tables["order_headers"].filter(F.col("order_type").isin("SO", "PO"))


def get_goods_receipts(tables: Tables) -> DataFrame:
    return tables["deliveries"].filter(F.col("delivery_type") == "GR")


def get_purchase_orders_with_arrival(tables: Tables) -> DataFrame:
    """Return purchase orders with their first receipt's ``arrived_at`` and ``lead_days``, if any."""
    arrivals = (
        get_goods_receipts(tables)
        .groupBy("order_id")
        .agg(F.min("delivery_date").alias("arrived_at"))
    )
    orders = get_purchase_orders(tables).join(arrivals, "order_id", "left")
    return orders.withColumn("lead_days", F.datediff("arrived_at", "order_date"))


def explode_delivery_entries(deliveries: DataFrame) -> DataFrame:
    """Explode ``delivery_lines`` into one row per entry.

    Adds the entry's 1-based position ``entry_no``, its order line's ``line_no`` and ``entry_qty``.
    """
    entries = deliveries.select(
        "*", F.posexplode("delivery_lines").alias("entry_no", "entry")
    )
    return entries.withColumns(
        {
            "entry_no": F.col("entry_no") + 1,
            "line_no": F.col("entry.order_line_no"),
            "entry_qty": F.col("entry.quantity"),
        }
    ).drop("delivery_lines", "entry")


def deduplicate_movements(ledger: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per movement, with only ``movement_id`` and the given columns.

    The ledger is an at-least-once feed whose duplicates are exact copies, so it is safe to
    deduplicate after the projection, which keeps long notes out of the shuffle.
    """
    return ledger.select("movement_id", *columns).distinct()


def net_quantity() -> Column:
    """Return a movement's net stock change, treating null quantities as 0."""
    return coalesce_zero("qty_in") - coalesce_zero("qty_out")


def available_quantity() -> Column:
    """Return a balance's unreserved stock, treating null quantities as 0."""
    return coalesce_zero("on_hand_qty") - coalesce_zero("reserved_qty")


def get_production_movements(tables: Tables) -> DataFrame:
    """Return ledger rows that reference a ``production_order_id``, including duplicates."""
    movements = tables["stock_movements"].filter(
        F.col("ref_type") == PRODUCTION_REF_TYPE
    )
    return movements.withColumnRenamed("ref_id", "production_order_id")


def get_enriched_balances(tables: Tables) -> DataFrame:
    """Return balances inner-joined to their warehouse, branch, product and category."""
    balances = tables["inventory_balances"].join(
        get_products_with_category(tables), "product_id"
    )
    return balances.join(get_branch_warehouses(tables), "warehouse_id")


def get_started_production_orders(tables: Tables) -> DataFrame:
    """Return started production orders inner-joined to their branch, product and category."""
    return (
        tables["production_orders"]
        .filter(F.col("start_date").isNotNull())
        .join(get_products_with_category(tables), "product_id")
        .join(get_branches(tables), "branch_id")
        .withColumns(
            {
                "start_day": F.col("start_date").cast("date"),
                "end_day": F.col("end_date").cast("date"),
                "duration_days": F.datediff("end_date", "start_date"),
                "year": F.year("start_date"),
                "month": F.month("start_date"),
            }
        )
    )


def aggregate_monthly_product_sales(
    tables: Tables, orders: DataFrame, *measures: Column
) -> DataFrame:
    """Aggregate ``quantity``, ``revenue`` and ``order_count`` by month, branch and product.

    Only lines of ``orders`` with a matching branch, product and category are included. Dimensions
    are joined after the aggregation, which reduces a best-selling product to one row per month and
    branch and so avoids join skew.
    """
    order_months = orders.select(
        "order_id",
        "branch_id",
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
    )
    return (
        tables["order_lines"]
        .join(order_months, "order_id")
        .groupBy("year", "month", "branch_id", "product_id")
        .agg(
            quantity_sum("quantity").alias("quantity"),
            money_sum("total_price").alias("revenue"),
            F.count_distinct("order_id").alias("order_count"),
            *measures,
        )
        .join(get_products_with_category(tables), "product_id")
        .join(get_branches(tables), "branch_id")
    )


def delivery_ref_type() -> Column:
    """Map ``delivery_type`` to the ledger's ``ref_type``, or null for unknown types."""
    rules = {
        ref_type: F.col("delivery_type") == delivery_type
        for delivery_type, ref_type in DELIVERY_REF_TYPES.items()
    }
    return first_matching_rule(rules).alias("ref_type")


def get_ledger_references(
    deliveries: DataFrame, production_orders: DataFrame
) -> DataFrame:
    """Return the ``ref_type`` and ``ref_id`` by which the ledger references these documents."""
    delivery_refs = deliveries.select(
        delivery_ref_type(), F.col("delivery_id").alias("ref_id")
    )
    production_refs = production_orders.select(
        F.lit(PRODUCTION_REF_TYPE), "production_order_id"
    )
    return delivery_refs.union(production_refs)
