"""A SQL UDF that returns the last document number assigned for a type, branch and year::

    SELECT last_document_number('SO', 1, 2024);
    SELECT order_id, last_document_number(order_type, branch_id, year(order_date)) FROM orders;

Spark inlines the function. With column arguments, its two scalar subqueries become joins.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from depotline.functions.dates import REPORTING_DAY
from depotline.numbering.documents import (
    COUNTERS_TABLE,
    build_counters_from_sizes,
    count_documents_per_series,
)
from depotline.plans import dimensions
from depotline.sources.scratch import materialize
from depotline.sources.sql_access import live_table_sql
from depotline.sources.store import Replace, Store
from depotline.sources.tables import Tables

FUNCTION_NAME = "last_document_number"

_CREATE_FUNCTION_SQL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION {FUNCTION_NAME}(of_type STRING, of_branch BIGINT, of_year INT)
    RETURNS STRING
    RETURN concat_ws(
        '-',
        nvl(of_type, ''),
        nvl((SELECT max(branch_code) FROM numbering_branches WHERE branch_id = of_branch), ''),
        nvl(string(of_year), ''),
        nvl((SELECT max(lpad(digits, greatest(length(digits), 5), '0'))
             FROM numbering_counters
             WHERE doc_type = of_type AND branch_id = of_branch AND year = of_year), '')
    )
"""


def document_number_lookup(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date = REPORTING_DAY,
) -> DataFrame:
    """Register the ``last_document_number`` SQL UDF and evaluate it for every non-empty series.

    The UDF reads counters from ``target`` if given, otherwise from ``source``. If no counters are
    stored yet, they are initialized to the count of orders and production orders in each series.
    Production orders with no start date default to ``as_of``.
    """
    tables = Tables(spark, source)
    if target or not tables.has_written(COUNTERS_TABLE):
        tables = Store(spark, source, target)
    series_counts = materialize(count_documents_per_series(tables, as_of))
    if not tables.has_written(COUNTERS_TABLE):
        counters = (
            tables[COUNTERS_TABLE]
            if COUNTERS_TABLE in tables
            else build_counters_from_sizes(tables, series_counts)
        )
        tables.commit(Replace(COUNTERS_TABLE, counters))
    register_number_lookup(spark, tables.location)
    key_cols = series_counts.drop("documents").columns
    return series_counts.selectExpr(
        *key_cols, f"{FUNCTION_NAME}({', '.join(key_cols)}) AS doc_number"
    )


def register_number_lookup(spark: SparkSession, store_location: str) -> None:
    """Register the UDF for this session against a store that already has document counters.

    Each query reads the current counters without incrementing them. Missing or null values produce
    an empty segment, as in ``SH-VEL-001-2024-`` or ``SO--2024-``.
    """
    tables = Tables(spark, store_location)
    if not tables.has_written(COUNTERS_TABLE):
        raise FileNotFoundError(f"{tables.location} has stored no {COUNTERS_TABLE}")
    dimensions.get_branches(tables).createOrReplaceTempView("numbering_branches")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW numbering_counters AS
        SELECT doc_type, branch_id, year, string(last_sequence_no) AS digits
        FROM ({live_table_sql(tables, COUNTERS_TABLE)}) JOIN numbering_branches USING (branch_code)
        """)
    spark.sql(_CREATE_FUNCTION_SQL)
