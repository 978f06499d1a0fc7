"""Bill of materials (BOM) reports: listing, explosion, consumption variance and shortages."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.conditions import holds
from depotline.functions.numbers import coalesce_zero, quantity_sum
from depotline.operators.graphs import compute_heights
from depotline.operators.grouping import aggregate_by_key, stack
from depotline.plans import dimensions, facts
from depotline.plans.facts import BALANCE_KEY
from depotline.plans.run_reports import log_report
from depotline.sources.schemas import QUANTITY_SUM
from depotline.sources.scratch import materialize
from depotline.sources.store import Replace, Store
from depotline.sources.tables import Tables

log = logging.getLogger(__name__)

COMPONENT_COLUMN = "component_product_id"
CYCLES_TABLE = "recipe_loops"


def get_current_bom_ids(tables: Tables) -> DataFrame:
    """Return the ID of each product's latest active BOM as ``current_bom_id``."""
    active_lines = tables["bom_lines"].filter("is_active")
    return aggregate_by_key(
        active_lines, ["product_id"], current_bom_id=F.max("bom_id")
    )


def get_bom_lines(tables: Tables) -> DataFrame:
    """Return all BOM lines, with ``is_current`` flagging those of each product's current BOM."""
    lines = tables["bom_lines"].join(get_current_bom_ids(tables), "product_id", "left")
    is_current = F.col("is_active") & (F.col("bom_id") == F.col("current_bom_id"))
    return lines.withColumn("is_current", holds(is_current))


def bom_listing(spark: SparkSession, source: str) -> DataFrame:
    """List all BOM lines with product and component names, flagging the current versions."""
    tables = Tables(spark, source)
    components = tables["products"].select(
        "product_id", "sku", "product_name", "unit_id"
    )
    components = components.toDF(
        COMPONENT_COLUMN, "component_sku", "component_name", "unit_id"
    )
    return (
        get_bom_lines(tables)
        .join(dimensions.get_product_names(tables), "product_id")
        .join(components, COMPONENT_COLUMN)
        .join(dimensions.get_units(tables), "unit_id", "left")
        .select(
            "bom_line_id",
            "bom_id",
            "bom_version",
            "is_current",
            "sku",
            "product_name",
            "line_no",
            "component_sku",
            "component_name",
            "unit_code",
            "quantity_per",
            "scrap_rate",
        )
    )


def recipe_levels(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of levels in each product's current BOM, and whether it reaches a cycle."""
    heights, _ = compute_heights(
        _get_current_bom_edges(Tables(spark, source)), "product_id", COMPONENT_COLUMN
    )
    return heights.select(
        "product_id",
        F.col("height").alias("levels"),
        F.col("height").isNull().alias("has_loop"),
    )


def bom_explosion(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the quantity of each component, at any depth, required per unit of each product.

    Paths are aggregated at every depth, so the cost scales with product-component pairs rather than
    with paths. Products whose BOMs reach a cycle are excluded and written to ``recipe_loops``,
    which is also registered as a temp view and summarized in the log.
    """
    edges = _get_current_bom_edges(Tables(spark, source))
    heights, max_height = compute_heights(edges, "product_id", COMPONENT_COLUMN)
    store = Store(spark, source, target)
    store.commit(
        Replace(
            CYCLES_TABLE, heights.filter(F.col("height").isNull()).select("product_id")
        )
    )
    cyclic_products = store[CYCLES_TABLE]
    cyclic_products.createOrReplaceTempView(CYCLES_TABLE)
    log_report(
        log, "Products left out because their recipes run into a loop", cyclic_products
    )

    direct_components = materialize(
        edges.join(cyclic_products, "product_id", "left_anti")
        .join(heights.toDF(COMPONENT_COLUMN, "height"), COMPONENT_COLUMN, "left")
        .groupBy(
            "product_id", COMPONENT_COLUMN, F.col("height").isNull().alias("is_leaf")
        )
        .agg(F.sum("quantity_per").cast("double").alias("quantity"))
    )
    paths_by_depth = [direct_components]
    while len(paths_by_depth) < max_height:
        paths_by_depth.append(
            materialize(_explode_next_level(paths_by_depth[-1], direct_components))
        )
    return (
        stack(
            paths.withColumn("depth", F.lit(depth))
            for depth, paths in enumerate(paths_by_depth, 1)
        )
        .groupBy("product_id", COMPONENT_COLUMN)
        .agg(
            F.sum("quantity").alias("quantity"),
            F.min("depth").alias("min_depth"),
            F.max("depth").alias("max_depth"),
            F.every("is_leaf").alias("is_leaf"),
        )
    )


def production_material_variance(spark: SparkSession, source: str) -> DataFrame:
    """Compare each production order's required components with its consumption in the ledger.

    The requirement is based on the order's own BOM and produced quantity, excluding scrap.
    """
    tables = Tables(spark, source)
    orders = tables["production_orders"].select(
        "production_order_id", "bom_id", "produced_quantity"
    )
    required = (
        orders.filter(F.col("produced_quantity") > 0)
        .join(tables["bom_lines"], "bom_id")
        .withColumn("required", required_component_qty("produced_quantity"))
        .select("production_order_id", COMPONENT_COLUMN, "required")
    )
    ledger = facts.get_production_movements(tables)
    ledger = ledger.filter(F.col("movement_type") == "PRODUCTION_CONSUMPTION")
    consumed = facts.deduplicate_movements(
        ledger,
        "production_order_id",
        F.col("product_id").alias(COMPONENT_COLUMN),
        "qty_out",
    ).join(orders, "production_order_id", "left_semi")
    totals = (
        stack([required, consumed])
        .groupBy("production_order_id", COMPONENT_COLUMN)
        .agg(
            coalesce_zero(quantity_sum("required")).alias("required_qty"),
            coalesce_zero(quantity_sum("qty_out")).alias("consumed_qty"),
        )
    )
    variance = F.col("consumed_qty") - F.col("required_qty")
    return totals.withColumn("variance_qty", variance.cast(QUANTITY_SUM))


def material_shortages(spark: SparkSession, source: str) -> DataFrame:
    """Return shortages for open production orders per source warehouse, across all BOM levels.

    A shortage of an assembly creates dependent demand for its components. Assemblies are processed
    top-down, so the total demand for each is known before it is netted against stock. Shortages of
    products whose BOMs reach a cycle are not exploded.
    """
    tables = Tables(spark, source)
    edges = _get_current_bom_edges(tables)
    heights, max_height = compute_heights(edges, "product_id", COMPONENT_COLUMN)

    def compute_component_demand(shortage_lines: DataFrame) -> DataFrame:
        totals = shortage_lines.groupBy(
            "warehouse_id", F.col(COMPONENT_COLUMN).alias("product_id")
        )
        totals = totals.agg(
            quantity_sum(required_component_qty("shortage_qty")).alias("need")
        )
        return materialize(totals.join(heights, "product_id", "left"))

    remaining_qty = coalesce_zero("planned_quantity") - coalesce_zero(
        "produced_quantity"
    )
    open_orders = (
        tables["production_orders"]
        .filter(
            facts.has_status("DRAFT", "RELEASED", "IN_PROGRESS") & (remaining_qty > 0)
        )
        .select("bom_id", "source_warehouse_id", remaining_qty)
        .toDF("bom_id", "warehouse_id", "shortage_qty")
    )
    demands = [
        compute_component_demand(open_orders.join(tables["bom_lines"], "bom_id"))
    ]
    for height in range(max_height, 0, -1):
        net_demand = _compare_with_stock(
            tables, stack(demands).filter(F.col("height") == height)
        )
        shortages = net_demand.filter(F.col("shortage_qty") > 0)
        demands.append(compute_component_demand(shortages.join(edges, "product_id")))
    return _compare_with_stock(tables, stack(demands))


def required_component_qty(units_col: str) -> Column:
    """Multiply ``units_col`` by a BOM line's ``quantity_per``, rounding half to even to two places.

    If ``units_col`` fits in 19 digits, the product keeps all nine decimals, so rounding is exact.
    """
    exact_qty = F.col(units_col).try_cast("decimal(19,3)") * F.col("quantity_per")
    return F.coalesce(
        F.bround(exact_qty, 2), F.bround(F.col(units_col) * F.col("quantity_per"), 2)
    )


def _get_current_bom_edges(tables: Tables) -> DataFrame:
    current_lines = get_bom_lines(tables).filter("is_current")
    return materialize(
        current_lines.select("product_id", COMPONENT_COLUMN, "quantity_per")
    )


def _explode_next_level(paths: DataFrame, direct_components: DataFrame) -> DataFrame:
    assemblies = paths.filter(~F.col("is_leaf")).select(
        "product_id", COMPONENT_COLUMN, "quantity"
    )
    return (
        assemblies.toDF("product_id", "assembly_id", "assemblies")
        .join(
            direct_components.withColumnRenamed("product_id", "assembly_id"),
            "assembly_id",
        )
        .groupBy("product_id", COMPONENT_COLUMN, "is_leaf")
        .agg(F.sum(F.col("assemblies") * F.col("quantity")).alias("quantity"))
    )


def _compare_with_stock(tables: Tables, demand: DataFrame) -> DataFrame:
    available = F.greatest(facts.available_quantity(), F.lit(0))
    shortage = F.greatest(F.col("required_qty") - available, F.lit(0))
    return (
        demand.groupBy(*BALANCE_KEY)
        .agg(quantity_sum("need").alias("required_qty"))
        .join(tables["inventory_balances"], BALANCE_KEY, "left")
        .select(
            *BALANCE_KEY,
            "required_qty",
            available.cast(QUANTITY_SUM).alias("available_qty"),
            shortage.cast(QUANTITY_SUM).alias("shortage_qty"),
        )
    )
