"""Incremental maintenance of the four snapshots and stock under inserts, updates and deletes.

The cost of a batch scales with the data it affects. It reads only the id ranges of its own
documents, adds their new contributions to exact monthly aggregates, subtracts their old ones, and
derives the changed months of each snapshot from those aggregates. Hot customer or product keys are
pre-aggregated within tasks before the shuffle. All changes from a batch are published in one commit.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.conditions import holds
from depotline.functions.dates import timestamp, utc_now, year_month
from depotline.functions.numbers import coalesce_zero, ratio, round_to_two_places
from depotline.operators.grouping import filter_by_keys, aggregate_by_key, stack
from depotline.plans import dimensions
from depotline.plans.facts import BALANCE_KEY, has_status, net_quantity, not_cancelled
from depotline.session import create_compact_file_session, map_concurrently
from depotline.snapshots.summaries import GRAIN, completion_pct, described
from depotline.sources.files import read_files
from depotline.sources.schemas import QUANTITY_SUM
from depotline.sources.scratch import (
    materialize,
    materialize_all,
    materialize_with_metrics,
)
from depotline.sources.store import Change, Store, Upsert
from depotline.sources.tables import Tables
from depotline.streaming.changes import CHANGE_SCHEMA, diff_versions
from depotline.streaming.deltas import (
    Replica,
    IncrementalAggregate,
    sum_columns,
    replace_periods,
    signed_sums,
)
from depotline.streaming.runner import (
    BACKLOG_CONFIG,
    StreamConfig,
    stream_commits,
    stream_files,
)
from depotline.streaming.stock import TOTALS_SCHEMA

STREAM_NAME = "summary_changes"
STOCK_TABLE = "current_stock"

# The non-key columns of each table that the summaries depend on.
TRACKED_COLUMNS = {
    "order_headers": "order_type partner_id branch_id order_date status total_amount".split(),
    "order_lines": ["product_id", "quantity", "total_price"],
    "deliveries": ["delivery_type", "delivery_date"],
    "production_orders": "branch_id start_date status planned_quantity produced_quantity".split(),
    "stock_movements": [*BALANCE_KEY, "qty_in", "qty_out", "movement_date"],
}

OVERVIEW_SCHEMA = (
    "summary string, year int, month int, branch_code string, warehouse_id bigint, "
    f"product_id bigint, record_count bigint, quantity {QUANTITY_SUM}, amount decimal(18,2), "
    "partner_count bigint, product_count bigint, mean_lead_days decimal(38,1)"
)

# Column renames that map each summary to the overview schema.
_ORDER_COUNT_MAPPING = {"order_count": "record_count"}
OVERVIEW_COLUMN_MAPPINGS = {
    "monthly_sales": _ORDER_COUNT_MAPPING | {"customer_count": "partner_count"},
    "monthly_purchasing": _ORDER_COUNT_MAPPING | {"supplier_count": "partner_count"},
    "monthly_production": _ORDER_COUNT_MAPPING | {"produced_quantity": "quantity"},
    "product_performance": _ORDER_COUNT_MAPPING | {"revenue": "amount"},
    "stock": {"movement_count": "record_count", "on_hand_qty": "quantity"},
}


def stream_summary_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    feed: StreamConfig = BACKLOG_CONFIG,
) -> DataFrame:
    """Keep five summaries equal to a full refresh while rows are inserted, updated and deleted.

    The summaries are stored in ``current_monthly_sales``, ``current_monthly_purchasing``,
    ``current_monthly_production``, ``current_product_performance`` and ``current_stock``. Groups
    that become empty are deleted, and distinct counts decrease accordingly. Duplicates, batch
    boundaries and arrival order do not affect the result.

    ``feed.folder`` receives files with :data:`depotline.streaming.changes.CHANGE_SCHEMA`. If it is
    unset, changes are derived by diffing the commits of ``source``, and a plain folder's rows are
    inserted once. Product and branch names are looked up in ``source`` when a month is written.
    Returns the main metrics of every stored row, labelled with the name of its ``summary``.

    The stream runs in a separate session configured to write compact files.
    """
    store = Store(create_compact_file_session(spark), source, target)

    def process_batch(changes: DataFrame) -> list[Change]:
        return compute_summary_changes(store, Tables(store.spark, source), changes)

    if feed.folder:
        stream_files(
            store, STREAM_NAME, feed.folder, CHANGE_SCHEMA, feed, process_batch
        )
    else:
        stream_commits(
            store,
            STREAM_NAME,
            source,
            feed,
            lambda *versions: process_batch(diff_versions(*versions)),
        )
    empty_df = read_files(spark, [], OVERVIEW_SCHEMA, "parquet")
    stored_tables = Tables(spark, store.location)
    summary_dfs = [
        stored_tables[table]
        .withColumnsRenamed(renames)
        .withColumn("summary", F.lit(summary))
        for summary, renames in OVERVIEW_COLUMN_MAPPINGS.items()
        if (table := f"current_{summary}") in stored_tables
    ]
    return stack([empty_df, *summary_dfs]).select(*empty_df.columns)


def compute_summary_changes(
    state: Tables, master_data: Tables, changes: DataFrame
) -> list[Change]:
    """Return the writes that apply a batch of ``changes`` to the summaries and aggregates in ``state``."""

    def build_replica(table: str) -> Replica:
        return Replica(state, table, TRACKED_COLUMNS[table], changes)

    replicas = dict(
        zip(
            TRACKED_COLUMNS,
            map_concurrently(state.spark, build_replica, list(TRACKED_COLUMNS)),
        )
    )
    *order_replicas, production, ledger = replicas.values()
    tasks = [replica.changes for replica in replicas.values()]
    if any(replica.ranges for replica in order_replicas):
        orders, lines, deliveries = _build_signed_order_deltas(*order_replicas)
        tasks.append(
            partial(_update_sales_summaries, state, master_data, orders, lines)
        )
        tasks.append(
            partial(_update_purchasing_summary, state, master_data, orders, deliveries)
        )
    if production.ranges:
        tasks.append(
            partial(
                _update_production_summary, state, master_data, production.signed_rows()
            )
        )
    if ledger.ranges:
        tasks.append(partial(_stock, state, ledger))
    return [
        change
        for task_changes in _run_concurrently(state, tasks)
        for change in task_changes
    ]


def _build_signed_order_deltas(
    headers: Replica, lines: Replica, deliveries: Replica
) -> list[DataFrame]:
    """Return signed rows that retract and re-add a whole order when any part of it changes."""
    return materialize_all(
        _with_year_month(headers.signed_rows(lines, deliveries), "order_date"),
        lines.signed_rows(headers, deliveries),
        deliveries.signed_rows(headers, lines),
    )


def _update_sales_summaries(
    state: Tables, master_data: Tables, orders: DataFrame, lines: DataFrame
) -> list[Change]:
    order_key = ["order_id", "sign"]
    orders = orders.filter(F.col("order_type") == "SO")
    # Weighted metrics count an order once per line, or once if it has no lines.
    weight = F.nvl("line_count", F.lit(1))
    amount = F.col("total_amount")
    customer_measures = {
        "order_count": F.lit(1),
        "live_orders": not_cancelled(),
        "amount": F.when(not_cancelled(), amount),
        "weighted_amount": F.when(not_cancelled(), amount * weight),
        "live_rows": F.when(not_cancelled(), weight),
        "shipped_rows": F.when(has_status("SHIPPED"), weight),
        "cancelled_rows": F.when(has_status("CANCELLED"), weight),
    }
    orders_with_counts = orders.join(
        aggregate_by_key(lines, order_key, line_count=F.count("*")), order_key, "left"
    )
    line_aggs = {
        "quantity": F.sum("quantity"),
        "quantities": F.count("quantity"),
        "revenue": F.sum("total_price"),
        "prices": F.count("total_price"),
    }
    product_measures = {"order_count": F.lit(1)} | {
        name: F.col(name) for name in line_aggs
    }
    product_sales = aggregate_by_key(lines, [*order_key, "product_id"], **line_aggs)
    product_sales = product_sales.join(orders.filter(not_cancelled()), order_key)
    customer_agg, product_agg = _run_concurrently(
        state,
        [
            partial(
                IncrementalAggregate,
                state,
                "customer_months",
                orders_with_counts,
                [*GRAIN, "partner_id"],
                customer_measures,
            ),
            partial(
                IncrementalAggregate,
                state,
                "product_months",
                product_sales,
                [*GRAIN, "product_id"],
                product_measures,
            ),
        ],
    )
    periods = customer_agg.periods | product_agg.periods
    monthly_df = _build_monthly_sales(
        master_data, customer_agg.rows(periods), product_agg.rows(periods)
    )
    performance_df = _build_product_performance(master_data, product_agg.rows())
    return [
        *customer_agg.changes(),
        *product_agg.changes(),
        *_replace_summary_periods("monthly_sales", monthly_df, periods),
        *_replace_summary_periods(
            "product_performance", performance_df, product_agg.periods
        ),
    ]


def _build_monthly_sales(
    master_data: Tables, customer_totals: DataFrame, product_totals: DataFrame
) -> DataFrame:
    combined = stack(
        [customer_totals, product_totals.select(*GRAIN, "product_id", "quantity")]
    )
    counts = sum_columns(combined, ["order_count", "shipped_rows", "cancelled_rows"])
    amounts = {
        "amount": F.sum("amount"),
        "weighted_amount": F.sum("weighted_amount"),
        "weighted_mean": ratio("sum(weighted_amount)", "sum(live_rows)", 2),
        "quantity": F.sum("quantity"),
    }
    totals = combined.groupBy(*GRAIN).agg(
        *counts,
        *(
            round_to_two_places(coalesce_zero(value)).alias(name)
            for name, value in amounts.items()
        ),
        F.count_if(F.col("live_orders") > 0).alias("customer_count"),
        F.count("product_id").alias("product_count"),
    )
    return described(master_data, totals)


def _build_product_performance(
    master_data: Tables, product_totals: DataFrame
) -> DataFrame:
    enriched = product_totals.join(
        dimensions.get_products_with_category(master_data), "product_id"
    )
    return enriched.join(dimensions.get_branches(master_data), "branch_id").select(
        "year",
        "month",
        "branch_code",
        "product_id",
        "product_name",
        "category_name",
        F.when(F.col("quantities") > 0, round_to_two_places("quantity")).alias(
            "quantity"
        ),
        F.when(F.col("prices") > 0, round_to_two_places("revenue")).alias("revenue"),
        "order_count",
    )


def _update_purchasing_summary(
    state: Tables, master_data: Tables, orders: DataFrame, deliveries: DataFrame
) -> list[Change]:
    order_key = ["order_id", "sign"]
    receipts = deliveries.filter(F.col("delivery_type") == "GR")
    first_receipts = aggregate_by_key(
        receipts, order_key, arrived_at=F.min("delivery_date")
    )
    orders = orders.filter(F.col("order_type") == "PO").join(
        first_receipts, order_key, "left"
    )
    measures = {
        "order_count": F.lit(1),
        "received_count": has_status("RECEIVED"),
        "cancelled_count": has_status("CANCELLED"),
        "amount": F.when(not_cancelled(), F.col("total_amount")),
        "lead_days": F.datediff("arrived_at", "order_date"),
        "arrivals": F.isnotnull("arrived_at"),
    }
    supplier_agg = IncrementalAggregate(
        state, "supplier_months", orders, [*GRAIN, "partner_id"], measures
    )
    totals = (
        supplier_agg.rows()
        .groupBy(*GRAIN)
        .agg(
            *sum_columns(
                supplier_agg.rows(),
                ["order_count", "received_count", "cancelled_count"],
            ),
            round_to_two_places(F.sum("amount")).alias("amount"),
            ratio("sum(lead_days)", "sum(arrivals)", 1).alias("mean_lead_days"),
            F.count_if(F.col("order_count") > F.col("cancelled_count")).alias(
                "supplier_count"
            ),
        )
    )
    monthly_df = described(master_data, totals)
    return [
        *supplier_agg.changes(),
        *_replace_summary_periods(
            "monthly_purchasing", monthly_df, supplier_agg.periods
        ),
    ]


def _update_production_summary(
    state: Tables, master_data: Tables, runs: DataFrame
) -> list[Change]:
    values = {name: F.col(name) for name in ("planned_quantity", "produced_quantity")}
    sums = [
        F.when(F.col(f"known_{name}") > 0, round_to_two_places(name)).alias(name)
        for name in values
    ]
    values["completion_pct"] = completion_pct()
    counts = {
        "order_count": F.lit(1),
        "completed_count": has_status("COMPLETED"),
        "cancelled_count": has_status("CANCELLED"),
    }
    measures = (
        counts
        | values
        | {f"known_{name}": F.isnotnull(column) for name, column in values.items()}
    )
    branch_agg = IncrementalAggregate(
        state,
        "production_months",
        _with_year_month(runs, "start_date"),
        GRAIN,
        measures,
    )
    mean_completion = ratio("completion_pct", "known_completion_pct", 1).alias(
        "mean_completion_pct"
    )
    monthly_df = described(
        master_data, branch_agg.rows().select(*GRAIN, *counts, *sums, mean_completion)
    )
    return [
        *branch_agg.changes(),
        *_replace_summary_periods("monthly_production", monthly_df, branch_agg.periods),
    ]


def _stock(state: Tables, ledger: Replica) -> list[Change]:
    """Upsert stock balances, rescanning the ledger only for keys whose latest movement was retracted."""
    signed_df = ledger.signed_rows()
    date = F.col("movement_date")
    measures = {
        "total_in": F.col("qty_in"),
        "total_out": F.col("qty_out"),
        "on_hand_qty": net_quantity(),
        "movement_count": F.lit(1),
    }
    last_added, last_retracted = (
        F.max(F.when(F.col("sign") == sign, date)) for sign in (1, -1)
    )
    date_aggs = {
        "last_movement_date": last_added,
        "last_taken_back": F.when(~holds(last_added >= last_retracted), last_retracted),
    }
    delta = signed_df.groupBy(*BALANCE_KEY).agg(
        *signed_sums(signed_df, measures),
        *(expr.alias(name) for name, expr in date_aggs.items()),
    )
    delta = materialize(delta)
    stored = state.get(STOCK_TABLE, TOTALS_SCHEMA)
    combined = stack([filter_by_keys(stored, delta, BALANCE_KEY), delta])
    has_movements = F.col("movement_count") > 0
    has_stale_date = has_movements & (
        F.col("last_taken_back") >= F.col("last_movement_date")
    )
    totals, metrics = materialize_with_metrics(
        combined.groupBy(*BALANCE_KEY).agg(
            *sum_columns(combined, measures), *(F.max(d).alias(d) for d in date_aggs)
        ),
        undated=F.count_if(has_stale_date),
    )
    if metrics["undated"]:
        remaining = filter_by_keys(
            ledger.all_rows(), totals.filter(has_stale_date), BALANCE_KEY
        )
        totals = totals.join(
            aggregate_by_key(remaining, BALANCE_KEY, latest=F.max(date)),
            BALANCE_KEY,
            "left",
        )
        totals = totals.withColumn(
            "last_movement_date", F.nvl("latest", "last_movement_date")
        )
    return [
        Upsert(
            STOCK_TABLE,
            totals.select(*stored.columns),
            BALANCE_KEY,
            deleted=~has_movements,
        )
    ]


def _with_year_month(df: DataFrame, date_col: str) -> DataFrame:
    """Drop rows with a null date or branch, and add year, month and period columns."""
    dated_df = df.dropna(subset=[date_col, "branch_id"]).select(
        "*", *year_month(date_col)
    )
    return _with_period(dated_df)


def _with_period(df: DataFrame) -> DataFrame:
    return df.withColumn("period", F.format_string("%04d-%02d", "year", "month"))


def _replace_summary_periods(
    summary: str, monthly_df: DataFrame, periods: set[str]
) -> list[Change]:
    timestamped_df = _with_period(
        monthly_df.withColumn("loaded_at", timestamp(utc_now()))
    )
    return replace_periods(f"current_{summary}", timestamped_df, periods)


def _run_concurrently(state: Tables, tasks: list[Callable]) -> list:
    return map_concurrently(state.spark, lambda task: task(), tasks)
