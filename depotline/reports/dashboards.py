"""Datasets for the dashboard's funnel, waterfall, treemap and rankings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotline.functions.dates import month_index, year_month_of_index
from depotline.functions.numbers import money_sum, coalesce_zero, percent, quantity_sum
from depotline.operators.graphs import get_ancestors
from depotline.operators.grouping import stack
from depotline.operators.running import with_running_sums
from depotline.plans import dimensions, facts
from depotline.sources.schemas import MONEY_SUM
from depotline.sources.scratch import materialize
from depotline.sources.tables import Tables


def order_status_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Return the distribution of sales, purchase and production orders by status."""
    tables = Tables(spark, source)
    trade_by_status = facts.get_trade_orders(tables).groupBy(
        F.col("order_type").alias("doc_type"), "status"
    )
    production_by_status = tables["production_orders"].groupBy(
        F.lit("PRO").alias("doc_type"), "status"
    )
    status_totals = stack(
        [
            trade_by_status.agg(
                F.count("*").alias("order_count"),
                money_sum("total_amount").alias("amount"),
            ),
            production_by_status.agg(
                F.count("*").alias("order_count"),
                coalesce_zero(quantity_sum("planned_quantity")).alias(
                    "planned_quantity"
                ),
                coalesce_zero(quantity_sum("produced_quantity")).alias(
                    "produced_quantity"
                ),
            ),
        ]
    )
    type_total = F.sum("order_count").over(Window.partitionBy("doc_type"))
    return status_totals.withColumn("type_total", type_total).select(
        "doc_type",
        "status",
        "order_count",
        percent("order_count", "type_total").alias("share_pct"),
        "amount",
        "planned_quantity",
        "produced_quantity",
    )


def sales_waterfall(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly sales per branch with the month-over-month change and year-to-date total.

    Gaps between a branch's first and last month of sales are filled with 0.
    """
    tables = Tables(spark, source)
    branch_window = Window.partitionBy("branch_id").orderBy("period")
    next_sales_period = F.coalesce(
        F.lead("period").over(branch_window), F.col("period") + 1
    )
    monthly_sales = (
        facts.get_non_cancelled_sales_orders(tables)
        .groupBy("branch_id", month_index("order_date").alias("period"))
        .agg(money_sum("total_amount").alias("amount"))
        .withColumn("covered", F.sequence("period", next_sales_period - 1))
        .select(
            "branch_id",
            "amount",
            F.posexplode("covered").alias("months_later", "period"),
        )
        .withColumn(
            "amount", F.when(F.col("months_later") == 0, F.col("amount")).otherwise(0)
        )
        .select("*", *year_month_of_index("period"))
    )
    amount_change = F.col("amount") - coalesce_zero(F.lag("amount").over(branch_window))
    year_to_date = F.sum("amount").over(
        Window.partitionBy("branch_id", "year").orderBy("month")
    )
    return monthly_sales.join(dimensions.get_branches(tables), "branch_id").select(
        "branch_code",
        "year",
        "month",
        "amount",
        amount_change.cast(MONEY_SUM).alias("amount_change"),
        year_to_date.cast(MONEY_SUM).alias("year_to_date"),
    )


def stock_by_category_tree(spark: SparkSession, source: str) -> DataFrame:
    """Return each category's own stock, plus product count and stock rolled up over its subtree."""
    tables = Tables(spark, source)
    categories = dimensions.get_categories(tables, parent_id="parent_id")
    product_stock = (
        tables["inventory_balances"]
        .groupBy("product_id")
        .agg(F.sum("on_hand_qty").alias("on_hand"))
    )
    category_totals = (
        tables["products"]
        .join(product_stock, "product_id", "left")
        .groupBy("category_id")
        .agg(F.count("*").alias("products"), F.sum("on_hand").alias("on_hand"))
    )
    is_subtree_root = F.col("category_id") == F.col("ancestor_id")
    subtree_totals = (
        get_ancestors(categories, "category_id", "parent_id")
        .join(category_totals, "category_id", "left")
        .groupBy("ancestor_id")
        .agg(
            coalesce_zero(F.sum("products")).alias("product_count"),
            coalesce_zero(
                quantity_sum(F.when(is_subtree_root, F.col("on_hand")))
            ).alias("own_on_hand"),
            coalesce_zero(quantity_sum("on_hand")).alias("total_on_hand"),
        )
        .withColumnRenamed("ancestor_id", "category_id")
    )
    parents = dimensions.get_categories(tables).toDF("parent_id", "parent_name")
    return (
        categories.join(subtree_totals, "category_id")
        .join(parents, "parent_id", "left")
        .select(
            "category_id",
            "category_name",
            "parent_name",
            "product_count",
            "own_on_hand",
            "total_on_hand",
        )
    )


def revenue_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank all customers and all products by revenue, with individual and cumulative shares.

    Ties have the same rank and cumulative share, so the running sums are computed over distinct
    revenue values and even a large tie collapses to a single row.
    """
    tables = Tables(spark, source)
    orders = facts.get_non_cancelled_sales_orders(tables)
    order_lines = tables["order_lines"].join(orders, "order_id", "left_semi")
    revenues = materialize(
        stack(
            [
                _sum_revenue(orders, "CUSTOMER", "partner_id", "total_amount"),
                _sum_revenue(order_lines, "PRODUCT", "product_id", "total_price"),
            ]
        )
    )
    running_totals = with_running_sums(
        revenues.groupBy("subject", "revenue").agg(F.count("*").alias("tied")),
        ["subject"],
        [F.desc("revenue")],
        rows_so_far=F.col("tied"),
        revenue_so_far=F.col("revenue") * F.col("tied"),
    )
    # Safe to broadcast: one row per subject, so at most two rows.
    totals = F.broadcast(
        revenues.groupBy("subject").agg(F.sum("revenue").alias("total"))
    )
    return (
        revenues.join(running_totals, ["subject", "revenue"])
        .join(totals, "subject")
        .select(
            "subject",
            "subject_id",
            "revenue",
            (F.col("rows_so_far") - F.col("tied") + 1).alias("revenue_rank"),
            percent("revenue", "total", 4).alias("share_pct"),
            percent("revenue_so_far", "total", 4).alias("cumulative_pct"),
        )
    )


def _sum_revenue(
    df: DataFrame, subject: str, key_col: str, amount_col: str
) -> DataFrame:
    grouped = df.groupBy(F.col(key_col).alias("subject_id"))
    return grouped.agg(
        F.lit(subject).alias("subject"),
        coalesce_zero(money_sum(amount_col)).alias("revenue"),
    )
