"""Per-branch table extracts that restrict readers to their own branch's data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.operators.grouping import stack
from depotline.plans import dimensions
from depotline.sources.store import ReplacePartitions, Store
from depotline.sources.tables import Tables


def branch_scoped_extracts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish each branch's orders, deliveries, production and stock, and return the row counts.

    Each ``extract_<table>`` table is partitioned by branch, so file permissions can be set per
    partition directory. Rows without a known branch are excluded from all extracts.
    """
    tables = Tables(spark, source)
    store = Store(spark, source, target)
    extracts = _with_branch_codes(tables)
    store.commit(
        *(
            ReplacePartitions(f"extract_{name}", df, "branch_code", keep_others=False)
            for name, df in extracts.items()
        )
    )
    expected_partitions = dimensions.get_branches(tables).select(
        "branch_code", F.explode(F.lit(list(extracts))).alias("table_name")
    )
    stored_dfs = [
        store[f"extract_{name}"].select(
            "branch_code", F.lit(name).alias("table_name"), F.lit(True).alias("stored")
        )
        for name in extracts
    ]
    return (
        stack([expected_partitions, *stored_dfs])
        .groupBy("branch_code", "table_name")
        .agg(F.count("stored").alias("row_count"))
    )


def read_branch_extract(
    spark: SparkSession, store_path: str, branch_code: str, table_name: str
) -> DataFrame:
    """Read one branch's extract of a table, accessing only that branch's partition directory."""
    return (
        Tables(spark, store_path)
        .partitions(f"extract_{table_name}", [branch_code])
        .drop("branch_code")
    )


def _with_branch_codes(tables: Tables) -> dict[str, DataFrame]:
    """Add ``branch_code`` to each extracted table.

    Orders reference a branch directly; deliveries use their order's and stock uses its warehouse's.
    """
    branch_lookup = dimensions.get_branches(tables).select("branch_id", "branch_code")
    order_lookup = tables["order_headers"].join(branch_lookup, "branch_id")
    warehouse_lookup = dimensions.get_branch_warehouses(tables)
    lookups = {
        "order_headers": (branch_lookup, "branch_id"),
        "deliveries": (order_lookup, "order_id"),
        "production_orders": (branch_lookup, "branch_id"),
        "stock_movements": (warehouse_lookup, "warehouse_id"),
        "inventory_balances": (warehouse_lookup, "warehouse_id"),
    }
    extracts = {}
    for name, (lookup_df, join_key) in lookups.items():
        df = tables[name].distinct() if name == "stock_movements" else tables[name]
        joined_df = df.join(lookup_df.select(join_key, "branch_code"), join_key)
        extracts[name] = joined_df.select(*df.columns, "branch_code")
    return extracts
