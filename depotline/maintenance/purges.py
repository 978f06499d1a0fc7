"""Cascading deletes for documents and their dependent records.

The five document tables are published in a single commit, so readers never see orphaned lines or
deliveries. Stock balances are not adjusted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.conditions import holds
from depotline.functions.dates import in_years
from depotline.operators.grouping import count_rows_per_frame, stack
from depotline.plans.facts import get_ledger_references
from depotline.sources.scratch import materialize
from depotline.sources.store import Replace, Store
from depotline.sources.tables import Tables


def purge_order_years(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    years: Sequence[int] = (2022, 2023),
) -> DataFrame:
    """Delete documents and movements in ``years`` and return deleted and retained row counts."""
    store = Store(spark, source, target)
    retained_dfs = exclude_years(store, years)
    before_dfs = {name: get_unique_records(store, name) for name in retained_dfs}
    store.commit(*(Replace(name, df) for name, df in retained_dfs.items()))
    return count_deletions(
        before_dfs, {name: get_unique_records(store, name) for name in retained_dfs}
    )


def purge_test_documents(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete test orders with their lines, deliveries and movements, and return the deleted ids.

    Test order numbers start with ``SO-TEST-``, ``PO-TEST-`` or ``PROD-TEST-``, depending on the
    order type.
    """
    store = Store(spark, source, target)
    order_number = F.col("order_number")
    order_type = F.col("order_type")
    is_test_order = ((order_type == "SO") & order_number.startswith("SO-TEST-")) | (
        (order_type == "PO") & order_number.startswith("PO-TEST-")
    )
    is_test_production = order_number.startswith("PROD-TEST-")
    deleted_dfs, retained_dfs = {}, {}
    for name, is_test in (
        ("order_headers", is_test_order),
        ("production_orders", is_test_production),
    ):
        deleted_dfs[name], retained_dfs[name] = store[name].filter(is_test), store[
            name
        ].filter(~is_test)

    def cascade_delete(name: str, parent_df: DataFrame, join_keys: list[str]) -> None:
        deleted_dfs[name] = _filter_by_parent(
            store[name], parent_df, join_keys, "left_semi"
        )
        # Materialize the keys so Spark knows they are small enough to broadcast, avoiding a shuffle.
        retained_dfs[name] = _filter_by_parent(
            store[name],
            materialize(parent_df.select(*join_keys)),
            join_keys,
            "left_anti",
        )

    cascade_delete("order_lines", deleted_dfs["order_headers"], ["order_id"])
    cascade_delete("deliveries", deleted_dfs["order_headers"], ["order_id"])
    ledger_refs = get_ledger_references(
        deleted_dfs["deliveries"], deleted_dfs["production_orders"]
    )
    cascade_delete("stock_movements", ledger_refs, ["ref_type", "ref_id"])

    store.commit(*(Replace(name, df) for name, df in retained_dfs.items()))
    return stack(
        df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).alias("row_id"))
        for name, df in deleted_dfs.items()
    ).distinct()


def exclude_years(tables: Tables, years: Sequence[int]) -> dict[str, DataFrame]:
    """Return the five document tables with ``years`` filtered out.

    Lines and deliveries are filtered by the date of their parent order.
    """
    excluded_orders = tables["order_headers"].filter(in_years("order_date", years))

    def exclude_by_date(table: str, date_col: str) -> DataFrame:
        return tables[table].filter(~holds(in_years(date_col, years)))

    return {
        "order_headers": exclude_by_date("order_headers", "order_date"),
        "order_lines": _filter_by_parent(
            tables["order_lines"], excluded_orders, ["order_id"], "left_anti"
        ),
        "deliveries": _filter_by_parent(
            tables["deliveries"], excluded_orders, ["order_id"], "left_anti"
        ),
        "production_orders": exclude_by_date("production_orders", "start_date"),
        "stock_movements": exclude_by_date("stock_movements", "movement_date"),
    }


def get_unique_records(tables: Tables, table: str) -> DataFrame:
    """Return one row per record, reducing the stock ledger to its distinct movement ids."""
    df = tables[table]
    return df.select("movement_id").distinct() if table == "stock_movements" else df


def count_deletions(
    before_dfs: dict[str, DataFrame], after_dfs: dict[str, DataFrame]
) -> DataFrame:
    """Return ``deleted_rows`` and ``kept_rows`` per ``table_name`` from before and after counts."""
    counts = count_rows_per_frame(before_dfs, "table_name", "all_rows")
    counts = counts.join(
        count_rows_per_frame(after_dfs, "table_name", "kept_rows"), "table_name"
    )
    deleted_count = F.col("all_rows") - F.col("kept_rows")
    return counts.select("table_name", deleted_count.alias("deleted_rows"), "kept_rows")


def _filter_by_parent(
    df: DataFrame, parent_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    return df.join(parent_df, join_keys, how).select(*df.columns)
