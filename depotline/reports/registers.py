"""Operational registers of documents, partners and stock.

Unlike the reporting views, these do not require a branch or a product category, so records
missing either one are still included.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.conditions import holds
from depotline.functions.dates import day_of, month_name, timestamp
from depotline.functions.document_numbers import number_parts
from depotline.functions.labels import (
    MOVEMENT_TYPE,
    PRODUCTION_REGISTER_STATUS,
    PURCHASE_REGISTER_STATUS,
    SALES_REGISTER_STATUS,
    SHIPMENT_STATUS,
    label,
)
from depotline.functions.numbers import coalesce_zero, progress_pct, quantity_sum
from depotline.operators.grouping import aggregate_by_key, top_n
from depotline.plans import dimensions, facts
from depotline.plans.facts import BALANCE_KEY
from depotline.plans.views import sql_view
from depotline.sources.schemas import QUANTITY_SUM
from depotline.sources.tables import Tables

MOVEMENT_DETAIL_COLUMNS = [
    *BALANCE_KEY,
    "movement_type",
    "movement_date",
    "qty_in",
    "qty_out",
    "ref_type",
]


@sql_view
def order_register(spark: SparkSession, source: str) -> DataFrame:
    """Return sales and purchase orders with their partner and reservation warehouse."""
    status_label = F.when(
        F.col("order_type") == "SO", label("status", SALES_REGISTER_STATUS)
    )
    status_label = status_label.otherwise(label("status", PURCHASE_REGISTER_STATUS))
    return _get_enriched_orders(Tables(spark, source)).select(
        "order_id",
        "order_type",
        "order_number",
        *number_parts(),
        "partner_name",
        "order_date",
        "expected_delivery_date",
        "status",
        status_label.alias("status_label"),
        "total_amount",
        "reserved_warehouse_code",
    )


@sql_view
def order_line_register(spark: SparkSession, source: str) -> DataFrame:
    """Return sales and purchase order lines with the quantity remaining to ship or receive.

    A null fulfilled quantity is treated as 0 on sales orders but as unknown on purchase orders.
    """
    tables = Tables(spark, source)
    fulfilled_qty = F.coalesce(
        "fulfilled_quantity", F.when(F.col("order_type") == "SO", 0)
    )
    return (
        tables["order_lines"]
        .join(_get_enriched_orders(tables), "order_id")
        .join(dimensions.get_product_names(tables), "product_id")
        .select(
            "order_line_id",
            "order_type",
            "order_number",
            day_of("order_date").alias("order_day"),
            "status",
            "partner_name",
            "total_amount",
            "line_no",
            "sku",
            "product_name",
            "quantity",
            "fulfilled_quantity",
            (F.col("quantity") - fulfilled_qty)
            .cast(QUANTITY_SUM)
            .alias("remaining_quantity"),
            "unit_price",
            "total_price",
            "reserved_warehouse_code",
        )
    )


@sql_view
def delivery_register(spark: SparkSession, source: str) -> DataFrame:
    """Return all shipments and goods receipts with their order, warehouse, customer and status."""
    return _get_enriched_deliveries(Tables(spark, source)).select(
        "delivery_id",
        "delivery_type",
        "delivery_number",
        "delivery_date",
        "status",
        "status_label",
        "order_number",
        "warehouse_code",
        "warehouse_name",
        "customer_name",
        "carrier_name",
    )


@sql_view
def shipment_line_register(spark: SparkSession, source: str) -> DataFrame:
    """Return the packing list: shipment lines with product, warehouse, customer and carrier."""
    tables = Tables(spark, source)
    shipments = _get_enriched_deliveries(tables).filter(F.col("delivery_type") == "SH")
    return (
        facts.explode_delivery_entries(shipments)
        .join(tables["order_lines"], ["order_id", "line_no"])
        .join(dimensions.get_product_names(tables), "product_id")
        .select(
            "delivery_id",
            "entry_no",
            "delivery_number",
            day_of("delivery_date").alias("shipment_day"),
            "status",
            "status_label",
            "order_number",
            "customer_name",
            "carrier_name",
            "warehouse_code",
            "sku",
            "product_name",
            F.col("entry_qty").alias("quantity"),
        )
    )


@sql_view
def production_order_register(spark: SparkSession, source: str) -> DataFrame:
    """Return production orders, started or not, with BOM version, warehouses and progress."""
    tables = Tables(spark, source)
    bom_versions = aggregate_by_key(
        tables["bom_lines"], ["bom_id"], bom_version=F.max("bom_version")
    )
    remaining_qty = F.col("planned_quantity") - F.col("produced_quantity")
    return (
        tables["production_orders"]
        .join(bom_versions, "bom_id")
        .join(dimensions.get_product_names(tables), "product_id")
        .join(dimensions.get_warehouse_codes(tables, "source"), "source_warehouse_id")
        .join(dimensions.get_warehouse_codes(tables, "target"), "target_warehouse_id")
        .select(
            "production_order_id",
            "order_number",
            *number_parts(type_length=3),
            day_of("start_date").alias("start_day"),
            day_of("end_date").alias("end_day"),
            "status",
            label("status", PRODUCTION_REGISTER_STATUS).alias("status_label"),
            "sku",
            "product_name",
            "planned_quantity",
            "produced_quantity",
            remaining_qty.cast(QUANTITY_SUM).alias("remaining_quantity"),
            progress_pct("produced_quantity", "planned_quantity").alias(
                "completion_pct"
            ),
            "source_warehouse_code",
            "target_warehouse_code",
            "bom_version",
        )
    )


@sql_view
def production_postings(
    spark: SparkSession, source: str, *, production_order_id: int | None = None
) -> DataFrame:
    """Return consumption and output postings, optionally filtered to one production order."""
    tables = Tables(spark, source)
    orders = tables["production_orders"].select("production_order_id", "order_number")
    if production_order_id is not None:
        orders = orders.filter(F.col("production_order_id") == production_order_id)
    movements = facts.get_production_movements(tables).filter(
        F.col("movement_type").isin("PRODUCTION_CONSUMPTION", "PRODUCTION_OUTPUT")
    )
    detail_columns = ["movement_type", "movement_date", "qty_in", "qty_out"]
    return (
        facts.deduplicate_movements(
            movements, "production_order_id", "product_id", *detail_columns
        )
        .join(orders, "production_order_id")
        .join(dimensions.get_product_names(tables), "product_id")
        .select(
            "movement_id", "production_order_id", "order_number", "sku", *detail_columns
        )
    )


@sql_view
def partner_directory(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per partner and address, with the partner's active roles.

    A partner without addresses gets a single row with ``address_no`` 0.
    """
    tables = Tables(spark, source)
    active_role_types = F.transform(
        "partner_roles", lambda role: F.when(role.is_active, role.role_type)
    )
    roles = F.array_sort(F.array_distinct(F.array_compact(active_role_types)))
    return (
        tables["partners"]
        .withColumn("roles", roles)
        .withColumn(
            "active_roles", F.when(F.size("roles") > 0, F.array_join("roles", " | "))
        )
        .select("*", F.posexplode_outer("addresses").alias("position", "address"))
        .select("*", "address.*")
        .join(dimensions.get_district_hierarchy(tables), "district_code", "left")
        .select(
            "partner_id",
            coalesce_zero(F.col("position") + 1).alias("address_no"),
            "partner_name",
            "tax_number",
            "email",
            "active_roles",
            "address_type",
            "is_primary",
            "line1",
            "postal_code",
            "district",
            "town",
            "city",
        )
    )


@sql_view
def stock_register(spark: SparkSession, source: str) -> DataFrame:
    """Return inventory balances by warehouse and product, treating null quantities as 0."""
    tables = Tables(spark, source)
    return (
        tables["inventory_balances"]
        .join(tables["products"], "product_id")
        .join(dimensions.warehouses(tables), "warehouse_id")
        .join(dimensions.get_units(tables), "unit_id")
        .join(dimensions.get_categories(tables), "category_id", "left")
        .select(
            *BALANCE_KEY,
            "warehouse_code",
            "warehouse_name",
            "sku",
            "product_name",
            "product_type",
            "category_name",
            "unit_code",
            coalesce_zero("on_hand_qty").alias("on_hand_qty"),
            coalesce_zero("reserved_qty").alias("reserved_qty"),
            facts.available_quantity().cast(QUANTITY_SUM).alias("available_qty"),
            "updated_at",
        )
    )


@sql_view
def warehouse_stock_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return the product count and stock totals for each warehouse.

    A branch's default warehouse is its active warehouse with the lowest ID.
    """
    tables = Tables(spark, source)
    warehouses = dimensions.warehouses(
        tables, branch_id="parent_id", is_active="is_active"
    )
    default_warehouses = (
        warehouses.filter("is_active")
        .join(dimensions.get_branches(tables), "branch_id")
        .groupBy("branch_id")
        .agg(F.min("warehouse_id").alias("default_id"))
    )
    totals = (
        tables["inventory_balances"]
        .groupBy("warehouse_id")
        .agg(
            F.count("*").alias("product_count"),
            quantity_sum("on_hand_qty").alias("on_hand_qty"),
            quantity_sum("reserved_qty").alias("reserved_qty"),
            quantity_sum(F.col("on_hand_qty") - F.col("reserved_qty")).alias(
                "available_qty"
            ),
        )
    )
    return (
        totals.join(warehouses, "warehouse_id")
        .join(default_warehouses, "branch_id", "left")
        .select(
            "warehouse_code",
            "warehouse_name",
            holds(F.col("warehouse_id") == F.col("default_id")).alias(
                "is_branch_default"
            ),
            "product_count",
            "on_hand_qty",
            "reserved_qty",
            "available_qty",
        )
    )


@sql_view
def movement_register(spark: SparkSession, source: str) -> DataFrame:
    """Return deduplicated stock movements for all warehouses, with their net quantity."""
    tables = Tables(spark, source)
    movements = facts.deduplicate_movements(
        tables["stock_movements"], *MOVEMENT_DETAIL_COLUMNS, "ref_id"
    )
    return _join_stock_dimensions(movements, tables).select(
        "movement_id",
        day_of("movement_date").alias("movement_day"),
        F.year("movement_date").alias("year"),
        month_name(spark, F.month("movement_date")),
        "movement_type",
        label("movement_type", MOVEMENT_TYPE).alias("type_label"),
        "warehouse_code",
        "warehouse_name",
        "sku",
        "product_name",
        "product_type",
        "qty_in",
        "qty_out",
        (F.col("qty_in") - F.col("qty_out")).cast(QUANTITY_SUM).alias("net_qty"),
        "ref_type",
        "ref_id",
    )


@sql_view
def latest_stock_movements(
    spark: SparkSession, source: str, *, count: int = 50
) -> DataFrame:
    """Return the ``count`` most recent stock movements, newest first.

    A date cutoff avoids shuffling the full ledger. The ``count`` most recently used balances each
    contribute one latest movement, so anything older than all of those can be filtered out first.
    """
    tables = Tables(spark, source)
    ledger = tables["stock_movements"]
    latest_date = F.max("movement_date").alias("latest")
    recent_balances = _join_stock_dimensions(
        ledger.groupBy(*BALANCE_KEY).agg(latest_date), tables
    )
    recent_balances = recent_balances.orderBy(F.desc("latest")).limit(count)
    cutoff = F.when(F.count("*") == count, F.min("latest")).otherwise(
        timestamp(date.min)
    )
    candidates = ledger.filter(
        F.col("movement_date") >= recent_balances.agg(cutoff).scalar()
    )
    movements = _join_stock_dimensions(
        facts.deduplicate_movements(candidates, *MOVEMENT_DETAIL_COLUMNS, "note"),
        tables,
    )
    newest_first = [F.desc("movement_date"), F.desc("movement_id")]
    return top_n(movements, count, newest_first, "recency_rank").select(
        "movement_id",
        "recency_rank",
        "movement_date",
        "warehouse_code",
        "product_name",
        "movement_type",
        "qty_in",
        "qty_out",
        "ref_type",
        "note",
    )


def _get_enriched_orders(tables: Tables) -> DataFrame:
    orders = facts.get_trade_orders(tables).join(
        dimensions.get_partner_names(tables), "partner_id"
    )
    reserved_warehouses = dimensions.get_warehouse_codes(tables, "reserved")
    return orders.join(reserved_warehouses, "reserved_warehouse_id", "left")


def _get_enriched_deliveries(tables: Tables) -> DataFrame:
    """Return deliveries inner-joined to their order and warehouse.

    Partner names and the status label are populated for shipments only.
    """
    is_shipment = F.col("delivery_type") == "SH"
    is_receipt = F.col("delivery_type") == "GR"
    return (
        tables["deliveries"]
        .join(tables["order_headers"].select("order_id", "order_number"), "order_id")
        .join(dimensions.warehouses(tables), "warehouse_id")
        .join(
            dimensions.get_partner_names(tables, "customer"),
            "customer_partner_id",
            "left",
        )
        .join(
            dimensions.get_partner_names(tables, "carrier"),
            "carrier_partner_id",
            "left",
        )
        .filter(is_receipt | (is_shipment & F.col("customer_name").isNotNull()))
        .withColumns(
            {
                "customer_name": F.when(is_shipment, F.col("customer_name")),
                "carrier_name": F.when(is_shipment, F.col("carrier_name")),
                "status_label": F.when(is_shipment, label("status", SHIPMENT_STATUS)),
            }
        )
    )


def _join_stock_dimensions(stock: DataFrame, tables: Tables) -> DataFrame:
    """Join the warehouse and product dimensions, dropping unmatched rows."""
    with_warehouse = stock.join(dimensions.warehouses(tables), "warehouse_id")
    return with_warehouse.join(tables["products"], "product_id")
