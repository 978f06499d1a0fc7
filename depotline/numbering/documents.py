"""Backfill and incremental jobs that assign document numbers.

Both store counters in ``document_counters`` and all assigned numbers in ``document_numbers``.
Documents without a known branch keep their existing number.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.dates import REPORTING_DAY, timestamp
from depotline.functions.document_numbers import SERIES, document_number
from depotline.numbering.counters import (
    get_updated_counters,
    assign_document_numbers,
    read_counters,
)
from depotline.operators.grouping import stack
from depotline.plans import dimensions, facts
from depotline.plans.run_reports import log_report
from depotline.sources.schemas import conform_to_table
from depotline.sources.scratch import materialize
from depotline.sources.store import Append, Replace, Store, Upsert
from depotline.sources.tables import Tables

log = logging.getLogger(__name__)

COUNTERS_TABLE = "document_counters"
COUNTER_DOC_TYPES = ("SO", "PO", "PRO")
NUMBERS_TABLE = "document_numbers"
NUMBER_COLUMNS = ["doc_type", "doc_id", "old_number", "sequence_no", "new_number"]

# Maps each document table to (document types, id column, number column).
NUMBERED_TABLES = {
    "order_headers": (("SO", "PO"), "order_id", "order_number"),
    "production_orders": (("PRO",), "production_order_id", "order_number"),
    "deliveries": (("SH", "GR"), "delivery_id", "delivery_number"),
}


def backfill_document_numbers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date = REPORTING_DAY
) -> DataFrame:
    """Renumber all orders, production orders, shipments and receipts in date order.

    Production orders with no start date default to ``as_of``. The counters for orders and
    production orders are set so that :func:`number_new_orders` can resume each series.
    """
    store = Store(spark, source, target)
    documents = stack(
        [
            _get_order_documents(store, unstarted=timestamp(as_of)),
            _get_delivery_documents(store),
        ]
    )
    documents = _with_series_keys(store, documents).drop("created_at")
    numbered_docs = materialize(
        assign_document_numbers(documents, ["dated_at", "doc_id"]).drop("dated_at")
    )
    sales_orders = numbered_docs.filter(F.col("doc_type") == "SO")
    reports = {
        COUNTERS_TABLE: get_updated_counters(
            numbered_docs.filter(F.col("doc_type").isin(*COUNTER_DOC_TYPES))
        ),
        "renumbered_documents": numbered_docs.groupBy("doc_type").agg(
            F.count("*").alias("documents")
        ),
        "first_sales_numbers": sales_orders.select("new_number")
        .orderBy("new_number")
        .limit(5),
    }
    store.commit(
        Replace(NUMBERS_TABLE, numbered_docs.select(*NUMBER_COLUMNS)),
        *(
            Replace(table, _apply_new_numbers(store, table, numbered_docs, "left"))
            for table in NUMBERED_TABLES
        ),
        *(Replace(name, df) for name, df in reports.items()),
    )
    for name in reports:
        log_report(log, name, store[name])
    return store[NUMBERS_TABLE]


def number_new_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    since: date = date(2024, 7, 1)
) -> DataFrame:
    """Number orders and production orders created on or after ``since``, in creation order.

    If no counters are stored yet, they are initialized to the count of documents created before
    ``since``. A backdated order continues the series for the year of its order date. Numbers and
    counters are published in a single commit, and documents that are already numbered are skipped.
    Returns the numbers assigned in this run.
    """
    store = Store(spark, source, target)
    documents = _with_series_keys(
        store, _get_order_documents(store, unstarted=F.col("created_at"))
    ).drop("dated_at")
    is_new = F.col("created_at") >= timestamp(since)
    if COUNTERS_TABLE not in store:
        store.commit(
            Replace(COUNTERS_TABLE, _build_counters(documents.filter(~is_new)))
        )
    pending_docs = documents.filter(is_new)
    if NUMBERS_TABLE in store:
        pending_docs = pending_docs.join(
            store[NUMBERS_TABLE], ["doc_type", "doc_id"], "left_anti"
        )

    counters = read_counters(store, COUNTERS_TABLE)
    numbered_docs = materialize(
        assign_document_numbers(pending_docs, ["created_at", "doc_id"], counters)
    )
    store.commit(
        Append(NUMBERS_TABLE, numbered_docs.select(*NUMBER_COLUMNS)),
        Upsert(COUNTERS_TABLE, get_updated_counters(numbered_docs), SERIES),
        *(
            Upsert(table, _apply_new_numbers(store, table, numbered_docs, "inner"))
            for table in ("order_headers", "production_orders")
        ),
    )
    return numbered_docs.select(*NUMBER_COLUMNS).drop("old_number")


def next_document_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Return each order and production order counter with its next document number.

    If no counters are stored yet, they are derived from the document count of each series.
    """
    tables = Tables(spark, source)
    if COUNTERS_TABLE in tables:
        counters = tables[COUNTERS_TABLE]
    else:
        counters = _build_counters(
            _with_series_keys(
                tables, _get_order_documents(tables, unstarted=F.col("created_at"))
            )
        )
    return counters.withColumn(
        "next_number", document_number(F.col("last_sequence_no") + 1)
    )


def count_documents_per_series(tables: Tables, as_of: date) -> DataFrame:
    """Count ``documents`` by type, branch id and year, including unknown branches."""
    documents = stack(
        [
            _get_order_documents(tables, unstarted=timestamp(as_of)),
            _get_delivery_documents(tables),
        ]
    )
    grouped_by_series = documents.groupBy(
        "doc_type", "branch_id", F.year("dated_at").alias("year")
    )
    return grouped_by_series.agg(F.count("*").alias("documents"))


def build_counters_from_sizes(tables: Tables, series_counts: DataFrame) -> DataFrame:
    """Build counters initialized to the document count of each series."""
    order_counts = series_counts.filter(F.col("doc_type").isin(*COUNTER_DOC_TYPES))
    counts_with_branch = order_counts.join(dimensions.get_branches(tables), "branch_id")
    return counts_with_branch.select(
        *SERIES, F.col("documents").alias("last_sequence_no")
    )


def _build_counters(documents: DataFrame) -> DataFrame:
    return documents.groupBy(*SERIES).agg(F.count("*").alias("last_sequence_no"))


def _get_order_documents(tables: Tables, unstarted: Column) -> DataFrame:
    """Union orders and production orders into a common document schema.

    ``unstarted`` is the fallback for a null production start date.
    """
    columns = [
        "doc_type",
        "doc_id",
        "old_number",
        "branch_id",
        "dated_at",
        "created_at",
    ]
    trade_orders = facts.get_trade_orders(tables).select(
        "order_type",
        "order_id",
        "order_number",
        "branch_id",
        "order_date",
        "created_at",
    )
    production_orders = tables["production_orders"].select(
        F.lit("PRO"),
        "production_order_id",
        "order_number",
        "branch_id",
        F.coalesce("start_date", unstarted),
        "created_at",
    )
    return stack([trade_orders.toDF(*columns), production_orders.toDF(*columns)])


def _get_delivery_documents(tables: Tables) -> DataFrame:
    return (
        tables["deliveries"]
        .filter(F.col("delivery_type").isin("SH", "GR"))
        .join(
            tables["order_headers"].select("order_id", "branch_id"), "order_id", "left"
        )
        .select(
            "delivery_type",
            "delivery_id",
            "delivery_number",
            "branch_id",
            "delivery_date",
        )
        .toDF("doc_type", "doc_id", "old_number", "branch_id", "dated_at")
    )


def _with_series_keys(tables: Tables, documents: DataFrame) -> DataFrame:
    docs_with_branch = documents.join(dimensions.get_branches(tables), "branch_id")
    return docs_with_branch.withColumn("year", F.year("dated_at")).drop(
        "branch_id", "branch_name"
    )


def _apply_new_numbers(
    tables: Tables, table: str, numbered_docs: DataFrame, how: str
) -> DataFrame:
    """Apply new numbers to a table, returning all rows (``left``) or updated rows (``inner``)."""
    doc_types, id_col, number_col = NUMBERED_TABLES[table]
    new_numbers = numbered_docs.filter(F.col("doc_type").isin(*doc_types))
    joined_df = tables[table].join(
        new_numbers.select(F.col("doc_id").alias(id_col), "new_number"), id_col, how
    )
    return conform_to_table(
        joined_df, table, **{number_col: F.coalesce("new_number", number_col)}
    )
