"""Recalculate stored order totals from order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.dates import timestamp, utc_now
from depotline.functions.numbers import line_value, money_sum, coalesce_zero
from depotline.plans import facts
from depotline.sources.schemas import conform_to_table
from depotline.sources.scratch import materialize
from depotline.sources.store import Store, Upsert


def recalculate_order_totals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Recompute every sales order's total from quantities and prices, and update the headers.

    Only headers whose total changed are upserted, with a new ``updated_at``, so the job is
    idempotent. Purchase orders are not modified. Returns the old and new total per sales order.
    """
    store = Store(spark, source, target)
    line_totals = (
        store["order_lines"]
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"), money_sum(line_value()).alias("new_total")
        )
    )
    totals = materialize(
        facts.get_sales_orders(store)
        .join(line_totals, "order_id", "left")
        .select(
            "order_id",
            coalesce_zero("line_count").alias("line_count"),
            F.col("total_amount").alias("old_total"),
            coalesce_zero("new_total").alias("new_total"),
            (coalesce_zero("new_total") != F.col("total_amount")).alias("changed"),
        )
    )
    stale_headers = store["order_headers"].join(totals.filter("changed"), "order_id")
    now = timestamp(utc_now())
    updated_headers = conform_to_table(
        stale_headers, "order_headers", total_amount="new_total", updated_at=now
    )
    store.commit(Upsert("order_headers", updated_headers))
    return totals
