"""Sketch-based approximate metrics for dashboards that trade precision for speed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.dates import year_month
from depotline.functions.numbers import coalesce_zero
from depotline.operators.grouping import stack
from depotline.plans import dimensions, facts
from depotline.sources.tables import Tables

# 2**15 buckets give a standard error of about 0.6 percent at 32 kB per sketch.
SKETCH_LG_K = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def approx_customer_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct customers and products per branch for each month, year and all time.

    HyperLogLog sketches are built once per month, then merged for the yearly and all-time counts.
    """
    tables = Tables(spark, source)
    orders = facts.get_non_cancelled_sales_orders(tables).select(
        "*", *year_month("order_date")
    )
    grain = ["branch_id", "year", "month"]
    customer_sketches = orders.groupBy(*grain).agg(
        F.count("*").alias("orders"),
        F.hll_sketch_agg("partner_id", SKETCH_LG_K).alias("customers"),
    )
    product_sketches = (
        tables["order_lines"]
        .join(orders, "order_id")
        .groupBy(*grain)
        .agg(F.hll_sketch_agg("product_id", SKETCH_LG_K).alias("products"))
    )
    periods = F.array(
        F.format_string("%04d-%02d", "year", "month"),
        F.format_string("%04d", "year"),
        F.lit("all"),
    )
    return (
        stack([customer_sketches, product_sketches])
        .join(dimensions.get_branches(tables), "branch_id")
        .withColumn("period", F.explode(periods))
        .groupBy("branch_code", "period")
        .agg(
            F.sum("orders").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customer_estimate"
            ),
            coalesce_zero(F.hll_sketch_estimate(F.hll_union_agg("products"))).alias(
                "product_estimate"
            ),
        )
    )


def approx_lead_time_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate quantiles of days from order to posted delivery by delivery type, branch and year."""
    tables = Tables(spark, source)
    quantiles = F.percentile_approx("days", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        tables["deliveries"]
        .filter(facts.has_status("POSTED"))
        .join(
            tables["order_headers"].select("order_id", "order_date", "branch_id"),
            "order_id",
        )
        .join(dimensions.get_branches(tables), "branch_id")
        .withColumn("days", F.datediff("delivery_date", "order_date"))
        .groupBy("delivery_type", "branch_code", F.year("order_date").alias("year"))
        .agg(
            F.count("*").alias("delivery_count"),
            F.min("days").alias("min_days"),
            F.max("days").alias("max_days"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
