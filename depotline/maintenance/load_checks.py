"""Row counts and data profiles for post-load sanity checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.dates import in_years
from depotline.functions.numbers import money_sum, coalesce_zero, ratio
from depotline.maintenance.imports import OPERATIONAL_TABLES
from depotline.operators.grouping import count_rows_per_frame, stack
from depotline.plans import dimensions, facts
from depotline.sources.tables import Tables


def table_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows in each operational table, including duplicates."""
    tables = Tables(spark, source)
    return count_rows_per_frame(
        {name: tables[name] for name in OPERATIONAL_TABLES}, "table_name"
    )


def yearly_row_counts(
    spark: SparkSession, source: str, *, years: Sequence[int] = (2022, 2023, 2024)
) -> DataFrame:
    """Count documents and movements by type for each of ``years``, other years and null dates."""
    tables = Tables(spark, source)
    movements = facts.deduplicate_movements(
        tables["stock_movements"], "movement_type", "movement_date"
    )
    dfs_by_table = {
        "order_headers": tables["order_headers"].select("order_type", "order_date"),
        "deliveries": tables["deliveries"].select("delivery_type", "delivery_date"),
        "production_orders": tables["production_orders"].select(
            F.lit("PRO"), "start_date"
        ),
        "stock_movements": movements.drop("movement_id"),
    }
    combined_df = stack(
        df.toDF("row_type", "dated_at").withColumn("table_name", F.lit(name))
        for name, df in dfs_by_table.items()
    )
    year = F.year("dated_at")
    return combined_df.groupBy("table_name", "row_type").agg(
        *(
            F.count_if(year == report_year).alias(f"rows_{report_year}")
            for report_year in years
        ),
        F.count_if(~year.isin(*years)).alias("rows_other"),
        F.count_if(year.isNull()).alias("rows_undated"),
        F.count("*").alias("rows_total"),
    )


def yearly_sales_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return yearly counts, revenue and line quantity statistics for sales orders of any status."""
    tables = Tables(spark, source)
    line_stats = (
        tables["order_lines"]
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            F.count("quantity").alias("quantities"),
            F.sum("quantity").alias("quantity"),
            F.min("quantity").alias("least"),
            F.max("quantity").alias("most"),
        )
    )
    orders = facts.get_sales_orders(tables).join(line_stats, "order_id", "left")
    return orders.groupBy(F.year("order_date").alias("year")).agg(
        F.count("*").alias("order_count"),
        money_sum("total_amount").alias("revenue"),
        coalesce_zero(F.sum("lines")).alias("line_count"),
        ratio("sum(quantity)", "sum(quantities)", 1).alias("mean_quantity"),
        F.min("least").alias("min_quantity"),
        F.max("most").alias("max_quantity"),
    )


def revenue_by_number_pattern(
    spark: SparkSession, source: str, *, pattern: str = "SO-2024-__-%"
) -> DataFrame:
    """Return monthly order counts and revenue for one bulk load.

    The load is identified by order numbers that match the SQL LIKE ``pattern``.
    """
    orders = facts.get_sales_orders(Tables(spark, source)).filter(
        F.col("order_number").like(pattern)
    )
    return orders.groupBy(F.month("order_date").alias("month")).agg(
        F.count("*").alias("order_count"), money_sum("total_amount").alias("revenue")
    )


def product_order_coverage(
    spark: SparkSession, source: str, *, year: int = 2024
) -> DataFrame:
    """Return each product's sales order count in ``year``, flagging active products with none."""
    tables = Tables(spark, source)
    return (
        get_product_order_counts(tables, year)
        .join(dimensions.get_categories(tables), "category_id", "left")
        .join(dimensions.get_units(tables), "unit_id", "left")
        .select(
            "product_id",
            "sku",
            "product_name",
            "product_type",
            "category_name",
            "unit_code",
            "is_active",
            "order_count",
            "unsold",
        )
    )


def get_product_order_counts(tables: Tables, year: int) -> DataFrame:
    """Return products with their ``order_count`` (any status) and ``unsold`` flag for ``year``."""
    orders = facts.get_sales_orders(tables).filter(in_years("order_date", [year]))
    counts = (
        tables["order_lines"]
        .join(orders, "order_id", "left_semi")
        .groupBy("product_id")
    )
    counts = counts.agg(F.count_distinct("order_id").alias("order_count"))
    return (
        tables["products"]
        .join(counts, "product_id", "left")
        .withColumns(
            {
                "order_count": coalesce_zero("order_count"),
                "unsold": F.col("is_active") & F.col("order_count").isNull(),
            }
        )
    )
