"""Reporting view for order fulfilment progress."""

from pyspark.sql import DataFrame, SparkSession

from depotline.plans.statements import run_statement
from depotline.plans.views import sql_view
from depotline.sources.schemas import QUANTITY_SUM
from depotline.sources.tables import Tables

ORDER_PROGRESS_SQL = f"""
    WITH lined AS (
        SELECT order_id, count(*) AS lines, sum(quantity) AS ordered,
               sum(greatest(quantity - nvl(fulfilled_quantity, 0), 0)) AS outstanding
        FROM order_lines GROUP BY order_id
    ), delivered AS (
        SELECT order_id, count(*) AS postings, max(delivery_date) AS last_delivery_date
        FROM deliveries WHERE status = 'POSTED' GROUP BY order_id
    )
    SELECT order_id, order_type, order_number, status, nvl(lines, 0) AS line_count,
           CAST(nvl(ordered, 0) AS {QUANTITY_SUM}) AS ordered_qty,
           CAST(nvl(outstanding, 0) AS {QUANTITY_SUM}) AS outstanding_qty,
           nvl(postings, 0) AS posted_deliveries, last_delivery_date
    FROM order_headers LEFT JOIN lined USING (order_id) LEFT JOIN delivered USING (order_id)
"""


@sql_view
def order_progress(spark: SparkSession, source: str) -> DataFrame:
    """Return each order with its ordered and outstanding quantities and posted delivery count.

    Over-delivery on one line does not offset a shortfall on another. The query needs no shuffle if
    the order tables are bucketed (:func:`depotline.maintenance.bucketing.bucket_order_tables`).
    """
    return run_statement(Tables(spark, source), ORDER_PROGRESS_SQL)
