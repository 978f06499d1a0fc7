"""Enrich requests with the records they reference and the outcomes of earlier requests.

The original request columns are never modified. Keys of the target records are added under
separate names: ``order_key`` and ``delivery_key`` for documents, and ``stock_warehouse_id`` and
``stock_product_id`` for the balance.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.functions.conditions import holds
from depotline.functions.numbers import coalesce_zero
from depotline.operators.grouping import with_first_position
from depotline.plans import dimensions
from depotline.posting.flows import by_flow
from depotline.posting.rules import apply_rules, is_accepted
from depotline.sources.tables import Tables

STOCK_KEY = ["stock_warehouse_id", "stock_product_id"]


def business_date() -> Column:
    return F.coalesce("effective_date", "requested_at")


def requested_delivery_type() -> Column:
    return by_flow(lambda flow: flow.delivery_type)


def with_first_request(
    requests: DataFrame, keys: Sequence[str], condition: Column, output_col: str
) -> DataFrame:
    """Add the id and business date of the first request per key that matches ``condition``."""
    position = F.struct("request_id", business_date().alias("date"))
    return with_first_position(requests, keys, position, condition, output_col)


def is_before_request(milestone_col: str) -> Column:
    return holds(F.col(f"{milestone_col}.request_id") < F.col("request_id"))


def created_by_column() -> Column:
    """Return the ``created_by`` column, which tags an unpersisted row with its creating request."""
    return F.col("request_id").alias("created_by")


def exists_at_request() -> Column:
    """Check whether a row is already persisted or was created by an earlier request."""
    return ~holds(F.col("created_by") >= F.col("request_id"))


def validate_new_numbers(requests: DataFrame, *request_types: str) -> DataFrame:
    """Validate create requests, rejecting duplicate document numbers.

    Requires the ``number_stored`` column. A rejected request does not consume its number.
    """
    prevalidated = apply_rules(
        requests, *request_types, number_used=F.col("number_stored")
    )
    first_use_df = with_first_request(
        prevalidated, ["request_type", "doc_number"], is_accepted(), "first_use"
    )
    is_duplicate = F.col("number_stored") | is_before_request("first_use")
    return apply_rules(first_use_df, *request_types, number_used=is_duplicate)


def with_warehouse(
    requests: DataFrame, tables: Tables, role: str = "warehouse"
) -> DataFrame:
    """Add ``<role>_known``, which flags whether ``<role>_id`` references a known warehouse."""
    join_key, flag_col = f"{role}_id", f"{role}_known"
    warehouses = dimensions.get_lookups(
        tables, "WAREHOUSE", **{join_key: "lookup_id", flag_col: "code"}
    )
    return requests.join(warehouses, join_key, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def with_product(requests: DataFrame, tables: Tables) -> DataFrame:
    """Add ``product_active``, which is null for an unknown product."""
    products = tables["products"].select(
        "product_id", F.col("is_active").alias("product_active")
    )
    return requests.join(products, "product_id", "left")


def with_balance(df: DataFrame, balances: DataFrame, how: str = "left") -> DataFrame:
    """Add the stored ``on_hand_qty`` and ``reserved_qty``."""
    stock = balances.select("warehouse_id", "product_id", "on_hand_qty", "reserved_qty")
    return df.join(
        stock.toDF(*STOCK_KEY, "on_hand_qty", "reserved_qty"), STOCK_KEY, how
    )


def with_order(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the attributes of the request's order, or of its delivery's order if already resolved."""
    if "order_key" not in requests.columns:
        requests = requests.withColumn("order_key", F.col("order_id"))
    order_attrs = orders.select(
        F.col("order_id").alias("order_key"),
        "order_type",
        F.col("status").alias("order_status"),
        F.col("partner_id").alias("order_partner_id"),
        "reserved_warehouse_id",
        F.col("reserved_warehouse_id").isNotNull().alias("is_reserved"),
        *_get_created_by_columns(orders),
    )
    return _join_existing(requests, order_attrs, "order_key")


def with_delivery(requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add the attributes of the request's delivery, if it has the requested delivery type."""
    delivery_attrs = deliveries.select(
        F.col("delivery_id").alias("delivery_key"),
        "delivery_type",
        F.col("status").alias("delivery_status"),
        F.col("order_id").alias("order_key"),
        F.col("warehouse_id").alias("stock_warehouse_id"),
        coalesce_zero(F.array_max("delivery_lines.line_no")).alias("last_entry_no"),
        *_get_created_by_columns(deliveries),
    )
    join_keys = {
        "delivery_key": F.col("delivery_id"),
        "delivery_type": requested_delivery_type(),
    }
    return _join_existing(requests.withColumns(join_keys), delivery_attrs, *join_keys)


def with_production_order(
    requests: DataFrame, production_orders: DataFrame
) -> DataFrame:
    """Add the attributes of the request's production order."""
    production_attrs = production_orders.select(
        "production_order_id",
        F.col("status").alias("run_status"),
        F.col("product_id").alias("made_product_id"),
        "source_warehouse_id",
        F.col("target_warehouse_id").alias("output_warehouse_id"),
        coalesce_zero("planned_quantity").alias("planned_qty"),
        (coalesce_zero("planned_quantity") - coalesce_zero("produced_quantity")).alias(
            "unmade_qty"
        ),
        "start_date",
        "end_date",
        *_get_created_by_columns(production_orders),
    )
    return _join_existing(requests, production_attrs, "production_order_id")


def with_open_quantity(order_lines: DataFrame) -> DataFrame:
    """Return order lines with ``open_qty`` (ordered minus fulfilled), treating nulls as 0."""
    return order_lines.select(
        "order_line_id",
        F.col("order_id").alias("order_key"),
        F.col("line_no").alias("order_line_no"),
        F.col("product_id").alias("stock_product_id"),
        F.col("quantity").alias("ordered_qty"),
        (coalesce_zero("quantity") - coalesce_zero("fulfilled_quantity")).alias(
            "open_qty"
        ),
        *_get_created_by_columns(order_lines),
    )


def _get_created_by_columns(documents: DataFrame) -> list[str]:
    """Return ``["created_by"]`` if that column is present, otherwise an empty list.

    Documents created within the current batch store the creating request's id in this column.
    """
    return [name for name in documents.columns if name == "created_by"]


def _join_existing(requests: DataFrame, documents: DataFrame, *keys: str) -> DataFrame:
    joined = requests.join(documents, list(keys), "left")
    if not _get_created_by_columns(documents):
        return joined
    exists = exists_at_request()
    attr_cols = documents.drop(*keys, "created_by").columns
    masked_cols = {name: F.when(exists, F.col(name)) for name in attr_cols}
    return joined.withColumns(masked_cols).drop("created_by")
