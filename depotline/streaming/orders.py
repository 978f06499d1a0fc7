"""Streaming jobs for incoming orders and order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.dates import year_month
from depotline.functions.document_numbers import SERIES
from depotline.functions.numbers import money_sum, quantity_sum, round_to_two_places
from depotline.numbering.counters import (
    get_updated_counters,
    assign_document_numbers,
    read_counters,
)
from depotline.operators.grouping import (
    filter_by_keys,
    build_id_range_filter,
    stack,
    with_exists_flag,
)
from depotline.plans import dimensions, facts
from depotline.sources.scratch import materialize, materialize_with_metrics
from depotline.sources.store import (
    Append,
    Change,
    ReplacePartitions,
    Store,
    Upsert,
    id_range_label,
)
from depotline.sources.tables import Tables
from depotline.streaming.runner import BACKLOG_CONFIG, StreamConfig, run_stream

NUMBERED_ORDERS_TABLE = "numbered_orders"
NUMBERED_ORDERS_SCHEMA = "order_id bigint, sequence_no bigint, new_number string"
COUNTERS_TABLE = "order_counters"

SNAPSHOT_TABLE = "live_product_performance"
SNAPSHOT_GRAIN = ["year", "month", "branch_code", "product_id"]
SNAPSHOT_SCHEMA = (
    "year int, month int, branch_code string, product_id bigint, "
    "quantity decimal(18,2), revenue decimal(18,2), order_count bigint"
)
COUNTED_TABLE = "counted_order_products"
COUNTED_KEY = ["product_id", "order_id"]


def stream_document_numbers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    feed: StreamConfig = BACKLOG_CONFIG
) -> DataFrame:
    """Number incoming sales and purchase orders per branch and year, writing to ``numbered_orders``.

    A backdated order continues the sequence of its own year, and issued numbers never change. Orders
    without a known branch are skipped and do not consume a sequence number.
    """
    store = Store(spark, source, target)
    branches_df = dimensions.get_branches(Tables(spark, source))

    def process_batch(batch_df: DataFrame) -> list[Change]:
        orders_df = batch_df.filter(F.col("order_type").isin("SO", "PO")).join(
            branches_df, "branch_id"
        )
        orders_df = orders_df.select(
            "order_id",
            "created_at",
            "branch_code",
            F.col("order_type").alias("doc_type"),
            F.year("order_date").alias("year"),
        )
        counters_df = read_counters(store, COUNTERS_TABLE)
        numbered_df = materialize(
            assign_document_numbers(orders_df, ["created_at", "order_id"], counters_df)
        )
        return [
            Append(
                NUMBERED_ORDERS_TABLE,
                numbered_df.select("order_id", "sequence_no", "new_number"),
            ),
            Upsert(COUNTERS_TABLE, get_updated_counters(numbered_df), SERIES),
        ]

    columns = ["order_id", "order_type", "branch_id", "order_date", "created_at"]
    run_stream(
        store,
        "document_numbers",
        source,
        "order_headers",
        feed,
        process_batch,
        columns,
        is_final=True,
    )
    return store.get(NUMBERED_ORDERS_TABLE, NUMBERED_ORDERS_SCHEMA)


def stream_snapshot_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    feed: StreamConfig = BACKLOG_CONFIG
) -> DataFrame:
    """Update ``live_product_performance`` from incoming order lines to match a full refresh.

    Each batch overwrites only the affected months and does not reread earlier lines: the snapshot
    stores unrounded sums, and a state table tracks the orders already counted for each product.
    If a store's lines are purged, the snapshot is rebuilt. To also handle order cancellations and
    apply deletes per month, use :func:`depotline.streaming.summaries.stream_summary_changes`.
    """
    store = Store(spark, source, target)

    def process_batch(lines_df: DataFrame) -> list[Change]:
        sales_df, metrics = materialize_with_metrics(
            _aggregate_sales_by_order_and_product(Tables(spark, source), lines_df),
            periods=F.collect_set("period"),
            ranges=F.collect_set(id_range_label("order_id")),
        )
        counted_df = (
            store.partitions(COUNTED_TABLE, metrics["ranges"])
            if COUNTED_TABLE in store
            else lines_df.limit(0)
        )
        sales_df = with_exists_flag(
            sales_df,
            filter_by_keys(counted_df, sales_df, COUNTED_KEY),
            COUNTED_KEY,
            "is_counted",
        )
        input_dfs = [
            sales_df.withColumn("order_count", (~F.col("is_counted")).cast("bigint"))
        ]
        if SNAPSHOT_TABLE in store:
            input_dfs.append(store.partitions(SNAPSHOT_TABLE, metrics["periods"]))
        monthly_df = (
            stack(input_dfs)
            .groupBy("period", *SNAPSHOT_GRAIN)
            .agg(
                round_to_two_places(F.sum("exact_quantity")).alias("quantity"),
                round_to_two_places(F.sum("exact_revenue")).alias("revenue"),
                F.sum("order_count").alias("order_count"),
                quantity_sum("exact_quantity").alias("exact_quantity"),
                money_sum("exact_revenue").alias("exact_revenue"),
            )
        )
        return [
            ReplacePartitions(
                SNAPSHOT_TABLE, monthly_df.hint("rebalance", "period"), "period"
            ),
            Upsert(
                COUNTED_TABLE,
                sales_df.filter(~F.col("is_counted")).select(*COUNTED_KEY),
                COUNTED_KEY,
            ),
        ]

    columns = ["order_line_id", *COUNTED_KEY, "quantity", "total_price"]
    state_tables = [SNAPSHOT_TABLE, COUNTED_TABLE]
    run_stream(
        store,
        "snapshot_refresh",
        source,
        "order_lines",
        feed,
        process_batch,
        columns,
        rebuilt=state_tables,
    )
    return store.get(SNAPSHOT_TABLE, SNAPSHOT_SCHEMA).drop(
        "period", "exact_quantity", "exact_revenue"
    )


def _aggregate_sales_by_order_and_product(
    tables: Tables, lines_df: DataFrame
) -> DataFrame:
    orders_df = facts.get_non_cancelled_sales_orders(tables).filter(
        build_id_range_filter(lines_df, "order_id")
    )
    orders_df = filter_by_keys(orders_df, lines_df, ["order_id"]).join(
        dimensions.get_branches(tables), "branch_id"
    )
    return (
        lines_df.groupBy(*COUNTED_KEY)
        .agg(
            F.sum("quantity").alias("exact_quantity"),
            F.sum("total_price").alias("exact_revenue"),
        )
        .join(
            orders_df.select("order_id", "branch_code", *year_month("order_date")),
            "order_id",
        )
        .join(dimensions.get_products_with_category(tables), "product_id", "left_semi")
        .withColumn("period", F.format_string("%04d-%02d", "year", "month"))
    )
