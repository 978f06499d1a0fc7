"""Inventory ledger reports: running balances, month-end stock and balance reconciliation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotline.functions.conditions import first_matching_rule
from depotline.functions.dates import month_index, year_month_of_index, year_start
from depotline.functions.numbers import coalesce_zero, quantity_sum
from depotline.operators.running import with_running_sums
from depotline.plans.facts import BALANCE_KEY, net_quantity, deduplicate_movements
from depotline.sources.schemas import QUANTITY_SUM
from depotline.sources.tables import Tables


def stock_card(spark: SparkSession, source: str) -> DataFrame:
    """Return the running stock balance after each movement, per warehouse and product.

    Movements are ordered by movement date, not by posting order. No movement is rejected, so a
    balance may be negative.
    """
    ledger = Tables(spark, source)["stock_movements"]
    movements = deduplicate_movements(
        ledger, *BALANCE_KEY, "movement_date", "qty_in", "qty_out"
    )
    balances = with_running_sums(
        movements, BALANCE_KEY, ["movement_date", "movement_id"], balance=net_quantity()
    )
    return balances.select(
        "movement_id",
        *BALANCE_KEY,
        "movement_date",
        net_quantity().cast(QUANTITY_SUM).alias("net_qty"),
        F.col("balance").cast(QUANTITY_SUM).alias("balance_after"),
    )


def month_end_stock(
    spark: SparkSession, source: str, *, first_year: int = 2022, last_year: int = 2024
) -> DataFrame:
    """Return opening stock, inflow, outflow and closing stock per warehouse, product and month.

    Each warehouse and product appears from the month of its first movement onward, including months
    with no movements. History before ``first_year`` is pre-aggregated into one row, so each window
    partition has at most one row per month.
    """
    start_period = first_year * 12
    end_period = (last_year + 1) * 12
    ledger = Tables(spark, source)["stock_movements"]
    ledger = ledger.filter(F.col("movement_date") < year_start(last_year + 1))
    period = F.greatest(month_index("movement_date"), F.lit(start_period - 1)).alias(
        "period"
    )
    flows = deduplicate_movements(
        ledger, *BALANCE_KEY, period, "qty_in", "qty_out"
    ).groupBy(*BALANCE_KEY, "period")
    flows = flows.agg(
        *(
            coalesce_zero(F.sum(qty_col)).alias(qty_col)
            for qty_col in ("qty_in", "qty_out")
        )
    )

    period_window = Window.partitionBy(*BALANCE_KEY).orderBy("period")
    running_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    covered_periods = F.sequence(
        "period", F.lead("period", 1, end_period).over(period_window) - 1
    )
    monthly_stock = (
        flows.withColumns(
            {
                "closing": F.sum(net_quantity()).over(running_window),
                "covered": covered_periods,
            }
        )
        .drop("period")
        .select("*", F.posexplode("covered").alias("quiet_months", "period"))
        .filter(F.col("period") >= start_period)
    )
    is_gap_month = F.col("quiet_months") > 0
    monthly_stock = monthly_stock.withColumns(
        {
            qty_col: F.when(is_gap_month, 0).otherwise(F.col(qty_col))
            for qty_col in ("qty_in", "qty_out")
        }
    )
    return monthly_stock.select(
        *BALANCE_KEY,
        *year_month_of_index("period"),
        (F.col("closing") - net_quantity()).cast(QUANTITY_SUM).alias("opening_qty"),
        F.col("qty_in").cast(QUANTITY_SUM),
        F.col("qty_out").cast(QUANTITY_SUM),
        F.col("closing").cast(QUANTITY_SUM).alias("closing_qty"),
    )


def ledger_balance_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Recompute stock from the full ledger and reconcile it with the stored balances."""
    tables = Tables(spark, source)
    movements = deduplicate_movements(
        tables["stock_movements"], *BALANCE_KEY, "qty_in", "qty_out"
    )
    ledger_totals = movements.groupBy(*BALANCE_KEY).agg(
        coalesce_zero(quantity_sum("qty_in")).alias("qty_in"),
        quantity_sum("qty_out").alias("qty_out"),
    )
    difference = coalesce_zero("on_hand_qty") - net_quantity()
    verdict_rules = {
        "NO_BALANCE": F.col("updated_at").isNull(),
        "NO_MOVEMENTS": F.col("qty_in").isNull(),
        "DIFFERENT": difference != 0,
    }
    return ledger_totals.join(tables["inventory_balances"], BALANCE_KEY, "full").select(
        *BALANCE_KEY,
        coalesce_zero("qty_in").alias("total_in"),
        coalesce_zero("qty_out").alias("total_out"),
        net_quantity().cast(QUANTITY_SUM).alias("ledger_qty"),
        coalesce_zero("on_hand_qty").cast(QUANTITY_SUM).alias("stored_qty"),
        difference.cast(QUANTITY_SUM).alias("difference"),
        first_matching_rule(verdict_rules, "EQUAL").alias("verdict"),
    )
