"""Parameterized reports, callable from Python or as SQL table functions.

Each report is a single SQL statement over a view, so Python and SQL callers get the same rows. A
null argument disables its filter; Spark constant-folds the unused predicates and pushes the rest
down to the scan. Calling a report from Python also registers its table function, for example::

    SELECT * FROM sales_report(DATE'2024-03-01', DATE'2024-03-31', branch => 'ORM-001')
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.dates import REPORTING_DAY, day_of, month_name, year_month
from depotline.functions.labels import segment_sql, stock_band
from depotline.functions.numbers import (
    exact_mean,
    money_sum,
    coalesce_zero,
    progress_pct,
    ratio_sql,
)
from depotline.plans import dimensions, facts
from depotline.sources.schemas import MONEY, MONEY_SUM, QUANTITY_SUM
from depotline.sources.tables import Tables

# Session config key for the collation of the branch and category filters. For example,
# "tr_CI_RTRIM" ignores case and trailing spaces.
COLLATION_SETTING = "spark.depotline.collation"


@dataclass(frozen=True)
class Report:
    """A parameterized SQL statement over the view ``<name>_rows``, with a sort order for display.

    ``sort_only`` lists columns that are needed only by ``order`` and are dropped from the output.
    """

    name: str
    rows: Callable[[Tables], DataFrame]
    parameters: str
    statement: str
    order: str
    sort_only: tuple[str, ...] = ()

    def register(self, tables: Tables) -> None:
        """Register the session-scoped table function ``name`` over ``tables``."""
        self.rows(tables).createOrReplaceTempView(f"{self.name}_rows")
        projection = (
            f"* EXCEPT ({', '.join(self.sort_only)})" if self.sort_only else "*"
        )
        self._define(
            tables.spark, self.name, f"SELECT {projection} FROM ({self.statement})"
        )

    def run(self, tables: Tables, *args: object, ordered: bool) -> DataFrame:
        self.register(tables)
        placeholders = ", ".join("?" for _ in args)
        query = f"SELECT * FROM {self.name}({placeholders})"
        if ordered:
            self._define(tables.spark, f"_sortable_{self.name}", self.statement)
            query = f"SELECT * FROM _sortable_{self.name}({placeholders}) ORDER BY {self.order}"
        return tables.spark.sql(query, args=list(args)).drop(*self.sort_only)

    def _define(self, spark: SparkSession, name: str, statement: str) -> None:
        collation = spark.conf.get(COLLATION_SETTING, "UTF8_BINARY")
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({self.parameters}) "
            f"RETURNS TABLE RETURN {statement.format(collation=collation)}"
        )


def _year_filter_sql(year: str) -> str:
    """Build a SQL filter for ``order_date`` in ``year``, as a range to allow predicate pushdown."""
    return f"(order_date >= make_date({year}, 1, 1) AND order_date < make_date({year} + 1, 1, 1))"


def _date_range_filter_sql(column: str) -> str:
    """Build a SQL filter from ``first_day`` to ``last_day`` inclusive; both bounds are optional."""
    return (
        f"(first_day IS NULL OR {column} >= first_day) "
        f"AND (last_day IS NULL OR {column} < date_add(last_day, 1))"
    )


_BRANCH_FILTER_SQL = "(branch IS NULL OR branch_code = branch COLLATE {collation})"
_CATEGORY_FILTER_SQL = (
    "(category IS NULL OR category_name = category COLLATE {collation})"
)


def _get_sales_lines(tables: Tables) -> DataFrame:
    orders = (
        facts.get_non_cancelled_sales_orders(tables)
        .join(dimensions.get_branches(tables), "branch_id")
        .join(dimensions.get_partner_names(tables), "partner_id")
    )
    order_lines = tables["order_lines"].join(orders, "order_id")
    return order_lines.join(
        dimensions.get_products_with_category(tables), "product_id"
    ).select(
        "order_line_id",
        "order_number",
        day_of("order_date").alias("order_day"),
        *year_month("order_date"),
        "branch_code",
        "branch_name",
        "partner_name",
        "product_name",
        "category_name",
        "quantity",
        "unit_price",
        "total_price",
        "total_amount",
        "status",
        "order_date",
    )


SALES_REPORT = Report(
    "sales_report",
    _get_sales_lines,
    "first_day DATE, last_day DATE, branch STRING DEFAULT NULL, category STRING DEFAULT NULL",
    f"""
    SELECT * FROM sales_report_rows
    WHERE {_date_range_filter_sql("order_date")} AND {_BRANCH_FILTER_SQL} AND {_CATEGORY_FILTER_SQL}
    """,
    order="order_date DESC, order_line_id",
    sort_only=("order_date",),
)


def sales_report(
    spark: SparkSession,
    source: str,
    *,
    first_day: date | None = date(2024, 1, 1),
    last_day: date | None = date(2024, 12, 31),
    branch: str | None = "VEL-001",
    category: str | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Return the lines of non-cancelled sales orders in a date range.

    ``branch`` is a branch code and ``category`` a category name. ``ordered`` sorts newest first.
    """
    return SALES_REPORT.run(
        Tables(spark, source), first_day, last_day, branch, category, ordered=ordered
    )


def _get_branch_sales(tables: Tables) -> DataFrame:
    orders = facts.get_non_cancelled_sales_orders(tables).join(
        dimensions.get_branches(tables), "branch_id"
    )
    return orders.select(
        "order_date",
        *year_month("order_date"),
        month_name(tables.spark, F.month("order_date")),
        "branch_code",
        "total_amount",
    )


PERIOD_COMPARISON_REPORT = Report(
    "period_comparison",
    _get_branch_sales,
    "first_year INT, second_year INT, branch STRING DEFAULT NULL",
    f"""
    SELECT *, {ratio_sql("100 * (second_amount - first_amount)", "first_amount", 1)} AS growth_pct
    FROM (
        SELECT month, branch_code, month_name,
               CAST(sum(if(is_first, total_amount, 0)) AS {MONEY_SUM}) AS first_amount,
               CAST(sum(if(is_second, total_amount, 0)) AS {MONEY_SUM}) AS second_amount,
               count_if(is_first) AS first_orders,
               count_if(is_second) AS second_orders
        FROM (
            SELECT *, year = first_year AS is_first, year = second_year AS is_second
            FROM period_comparison_rows
            WHERE ({_year_filter_sql("first_year")} OR {_year_filter_sql("second_year")}) AND {_BRANCH_FILTER_SQL}
        )
        GROUP BY month, branch_code, month_name
    )
    """,
    order="month, branch_code",
)


def period_comparison(
    spark: SparkSession,
    source: str,
    *,
    first_year: int = 2023,
    second_year: int = 2024,
    branch: str | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Compare sales for two years by month and branch, including the growth percentage.

    ``ordered`` sorts by month.
    """
    return PERIOD_COMPARISON_REPORT.run(
        Tables(spark, source), first_year, second_year, branch, ordered=ordered
    )


def _get_supplier_orders(tables: Tables) -> DataFrame:
    return (
        facts.get_purchase_orders_with_arrival(tables)
        .filter(facts.not_cancelled())
        .join(dimensions.get_branches(tables), "branch_id")
        .join(dimensions.get_partner_names(tables), "partner_id")
        .select(
            "order_date",
            "partner_name",
            "branch_code",
            "lead_days",
            F.datediff("arrived_at", "expected_delivery_date").alias("delay_days"),
            facts.has_status("RECEIVED").alias("is_received"),
        )
    )


SUPPLIER_DELIVERY_REPORT = Report(
    "supplier_delivery_report",
    _get_supplier_orders,
    "order_year INT, branch STRING DEFAULT NULL",
    f"""
    SELECT partner_name, branch_code, count(*) AS order_count,
           {ratio_sql("sum(lead_days)", "count(lead_days)", 1)} AS mean_lead_days,
           {ratio_sql("sum(delay_days)", "count(delay_days)", 1)} AS mean_delay_days,
           count_if(is_received) AS received_count,
           {ratio_sql("100 * count_if(is_received)", "count(*)", 1)} AS received_pct
    FROM supplier_delivery_report_rows
    WHERE (order_year IS NULL OR {_year_filter_sql("order_year")}) AND {_BRANCH_FILTER_SQL}
    GROUP BY partner_name, branch_code
    """,
    order="mean_lead_days, partner_name, branch_code",
)


def supplier_delivery_report(
    spark: SparkSession,
    source: str,
    *,
    year: int | None = 2024,
    branch: str | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Return mean lead time and delivery delay per supplier name and branch for one year.

    Delay is measured against the expected delivery date. ``received_pct`` is based on status only,
    not on dates. ``ordered`` sorts by mean lead time, ascending.
    """
    return SUPPLIER_DELIVERY_REPORT.run(
        Tables(spark, source), year, branch, ordered=ordered
    )


def _get_stock_levels(tables: Tables) -> DataFrame:
    quantities = {name: coalesce_zero(name) for name in ("on_hand_qty", "reserved_qty")}
    return (
        facts.get_enriched_balances(tables)
        .withColumns(quantities)
        .select(
            *facts.BALANCE_KEY,
            "branch_code",
            "branch_name",
            "warehouse_name",
            "sku",
            "product_name",
            "category_name",
            "on_hand_qty",
            "reserved_qty",
            facts.available_quantity().cast(QUANTITY_SUM).alias("available_qty"),
            "min_stock_level",
            stock_band(low_label="Dusuk").alias("band"),
            "updated_at",
        )
    )


LOW_STOCK_REPORT = Report(
    "low_stock_report",
    _get_stock_levels,
    "branch STRING DEFAULT NULL, category STRING DEFAULT NULL, only_low BOOLEAN DEFAULT TRUE",
    f"""
    SELECT * FROM low_stock_report_rows
    WHERE {_BRANCH_FILTER_SQL} AND {_CATEGORY_FILTER_SQL}
      AND (only_low IS NOT TRUE OR on_hand_qty <= 1.5 * min_stock_level)
    """,
    order="on_hand_qty, warehouse_id, product_id",
)


def low_stock_report(
    spark: SparkSession,
    source: str,
    *,
    branch: str | None = None,
    category: str | None = None,
    only_low: bool | None = True,
    ordered: bool = False,
) -> DataFrame:
    """Return balances at or below 1.5 times their minimum, or all of them if ``only_low`` is off.

    Null quantities are treated as 0. ``ordered`` sorts by on-hand quantity, ascending.
    """
    return LOW_STOCK_REPORT.run(
        Tables(spark, source), branch, category, only_low, ordered=ordered
    )


def _get_customer_totals(tables: Tables) -> DataFrame:
    totals = (
        facts.get_non_cancelled_sales_orders(tables)
        .groupBy("partner_id")
        .agg(
            F.count("*").alias("order_count"),
            money_sum("total_amount").alias("revenue"),
            exact_mean("total_amount", 4).cast(MONEY).alias("mean_amount"),
            F.min(day_of("order_date")).alias("first_order_day"),
            F.max(day_of("order_date")).alias("last_order_day"),
        )
    )
    return dimensions.get_partners_with_home_branch(tables).join(totals, "partner_id")


CUSTOMER_RFM_REPORT = Report(
    "customer_rfm_report",
    _get_customer_totals,
    "as_of DATE, branch STRING DEFAULT NULL, of_segment STRING DEFAULT NULL",
    f"""
    SELECT * FROM (
        SELECT *, {segment_sql(at_risk_label="Kayip Risk")} AS segment
        FROM (
            SELECT *, datediff(as_of, last_order_day) AS recency_days
            FROM customer_rfm_report_rows
            WHERE {_BRANCH_FILTER_SQL}
        )
    )
    WHERE of_segment IS NULL OR segment = of_segment
    """,
    order="revenue DESC, partner_id",
)


def customer_rfm_report(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = REPORTING_DAY,
    branch: str | None = None,
    segment: str | None = "VIP",
    ordered: bool = False,
) -> DataFrame:
    """Return the customers in a recency and frequency segment, with their order totals.

    ``branch`` is the customer's home branch. ``ordered`` sorts by revenue, descending.
    """
    return CUSTOMER_RFM_REPORT.run(
        Tables(spark, source), as_of, branch, segment, ordered=ordered
    )


def _get_production_results(tables: Tables) -> DataFrame:
    shortfall = F.col("planned_quantity") - F.col("produced_quantity")
    return facts.get_started_production_orders(tables).select(
        "production_order_id",
        "order_number",
        "start_day",
        "end_day",
        "duration_days",
        "year",
        "month",
        "status",
        "branch_code",
        "branch_name",
        "product_name",
        "category_name",
        "planned_quantity",
        "produced_quantity",
        shortfall.cast(QUANTITY_SUM).alias("shortfall"),
        progress_pct("produced_quantity", "planned_quantity").alias("completion_pct"),
        "start_date",
    )


PRODUCTION_PERFORMANCE_REPORT = Report(
    "production_performance_report",
    _get_production_results,
    "first_day DATE, last_day DATE, branch STRING DEFAULT NULL",
    f"""
    SELECT * EXCEPT (start_date) FROM production_performance_report_rows
    WHERE {_date_range_filter_sql("start_date")} AND {_BRANCH_FILTER_SQL}
    """,
    order="completion_pct, production_order_id",
)


def production_performance_report(
    spark: SparkSession,
    source: str,
    *,
    first_day: date | None = date(2024, 1, 1),
    last_day: date | None = date(2024, 12, 31),
    branch: str | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Compare planned and produced quantities for production orders started in a date range.

    ``ordered`` sorts by completion percentage, ascending.
    """
    tables = Tables(spark, source)
    return PRODUCTION_PERFORMANCE_REPORT.run(
        tables, first_day, last_day, branch, ordered=ordered
    )


REPORTS = (
    SALES_REPORT,
    PERIOD_COMPARISON_REPORT,
    SUPPLIER_DELIVERY_REPORT,
    LOW_STOCK_REPORT,
    CUSTOMER_RFM_REPORT,
    PRODUCTION_PERFORMANCE_REPORT,
)
