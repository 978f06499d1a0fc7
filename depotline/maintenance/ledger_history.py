"""Rebuild the historical stock ledger from source documents."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.dates import in_years
from depotline.inventory.recipes import required_component_qty
from depotline.operators.grouping import stack
from depotline.operators.running import with_new_ids
from depotline.plans import facts
from depotline.plans.run_reports import log_report
from depotline.sources.schemas import QUANTITY_SUM, conform_to_table
from depotline.sources.scratch import materialize
from depotline.sources.store import Replace, Store
from depotline.sources.tables import Tables

log = logging.getLogger(__name__)

LEDGER_TABLE = "stock_movements"
MOVEMENT_COUNTS_TABLE = "movements_per_year_and_type"
MOVEMENT_KEY = ["movement_type", "ref_id", "item_no"]


def rebuild_ledger_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    years: Sequence[int] = (2022, 2023),
) -> DataFrame:
    """Replace the stock movements in ``years`` with movements derived from those years' documents.

    Posted receipts and shipments generate one movement per entry. Production orders generate an
    output movement and one consumption movement per BOM component, excluding scrap. New movements
    are assigned unused ids in date order, with ``created_at`` set to the movement date. Balances
    are not updated and stock availability is not validated. Returns the new movements and writes
    the ledger's movement counts to ``movements_per_year_and_type``.
    """
    store = Store(spark, source, target)
    derived_movements = materialize(
        stack(
            [
                _build_delivery_movements(store, years),
                *_build_production_movements(store, years),
            ]
        )
    )
    ledger = store[LEDGER_TABLE]
    movements_with_ids = with_new_ids(
        derived_movements, ["movement_date", *MOVEMENT_KEY], "movement_id", ledger
    )
    rebuilt_movements = conform_to_table(
        movements_with_ids, LEDGER_TABLE, created_at="movement_date"
    )
    store.commit(
        Replace(
            LEDGER_TABLE,
            ledger.filter(~in_years("movement_date", years)).union(rebuilt_movements),
        )
    )

    year = F.year("movement_date").alias("year")
    stored_movements = facts.deduplicate_movements(
        store[LEDGER_TABLE], year, "movement_type"
    )
    counts = stored_movements.groupBy("year", "movement_type").agg(
        F.count("*").alias("movement_count")
    )
    store.commit(Replace(MOVEMENT_COUNTS_TABLE, counts))
    log_report(
        log,
        "Stored movements",
        store[MOVEMENT_COUNTS_TABLE].orderBy("year", "movement_type"),
    )
    return derived_movements.drop("ref_type")


def _build_delivery_movements(tables: Tables, years: Sequence[int]) -> DataFrame:
    is_posted = facts.has_status("POSTED") & F.col("delivery_type").isin(
        *facts.DELIVERY_REF_TYPES
    )
    deliveries = tables["deliveries"].filter(
        is_posted & in_years("delivery_date", years)
    )
    entries = facts.explode_delivery_entries(deliveries).filter(F.col("entry_qty") > 0)
    is_shipment = F.col("delivery_type") == "SH"
    return entries.join(tables["order_lines"], ["order_id", "line_no"]).select(
        F.when(is_shipment, "SALES_SHIPMENT")
        .otherwise("PURCHASE_RECEIPT")
        .alias("movement_type"),
        F.col("delivery_id").alias("ref_id"),
        F.col("entry_no").cast("bigint").alias("item_no"),
        *facts.BALANCE_KEY,
        *_build_quantity_columns(F.col("entry_qty"), is_outflow=is_shipment),
        F.col("delivery_date").alias("movement_date"),
        facts.delivery_ref_type(),
    )


def _build_production_movements(
    tables: Tables, years: Sequence[int]
) -> list[DataFrame]:
    produced_orders = tables["production_orders"].filter(F.col("produced_quantity") > 0)
    produced_orders = produced_orders.withColumn(
        "movement_date", F.coalesce("end_date", "start_date")
    )
    produced_orders = produced_orders.filter(in_years("movement_date", years))
    reference_cols = [
        F.col("production_order_id").alias("ref_id"),
        F.lit(facts.PRODUCTION_REF_TYPE).alias("ref_type"),
        "movement_date",
    ]
    output = produced_orders.select(
        F.lit("PRODUCTION_OUTPUT").alias("movement_type"),
        F.lit(0).alias("item_no"),
        F.col("target_warehouse_id").alias("warehouse_id"),
        "product_id",
        *_build_quantity_columns(F.col("produced_quantity"), is_outflow=F.lit(False)),
        *reference_cols,
    )
    consumption = produced_orders.join(tables["bom_lines"], "bom_id").select(
        F.lit("PRODUCTION_CONSUMPTION").alias("movement_type"),
        F.col("bom_line_id").alias("item_no"),
        F.col("source_warehouse_id").alias("warehouse_id"),
        F.col("component_product_id").alias("product_id"),
        *_build_quantity_columns(
            required_component_qty("produced_quantity"), is_outflow=F.lit(True)
        ),
        *reference_cols,
    )
    return [output, consumption]


def _build_quantity_columns(quantity: Column, is_outflow: Column) -> list[Column]:
    return [
        F.when(matches_direction, quantity).otherwise(0).cast(QUANTITY_SUM).alias(name)
        for name, matches_direction in (
            ("qty_in", ~is_outflow),
            ("qty_out", is_outflow),
        )
    ]
