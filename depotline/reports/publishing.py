"""Publish the reporting views and snapshots so that later sessions can query them by name.

Reading a published location requires neither a server nor this library. Its layout is::

    catalog.sql      a Spark SQL script that defines all seventeen objects
    <snapshot>/      only the current Parquet files of each snapshot
    editions/        staged output and files left over from earlier publications

Any Spark session can load the catalog by running the script::

    spark.sql(spark.read.text(f"{location}/catalog.sql", wholetext=True).first().value)
    spark.sql("SELECT * FROM kpi_summary").show()

The script creates the views and tables in a database and sets it as the session's current database.
The operational tables that the views read are defined in a second database.
"""

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.dates import LANGUAGE_CONFIG_KEY, timestamp, utc_now
from depotline.functions.sql_text import quoted
from depotline.marts import company, production, purchasing, sales, stock
from depotline.plans.statements import build_standalone_sql
from depotline.session import map_concurrently, create_sibling_session
from depotline.snapshots.refresh import SNAPSHOTS
from depotline.sources.editions import Edition
from depotline.sources.folders import Folder
from depotline.sources.schemas import get_schema_ddl
from depotline.sources.scratch import new_scratch_path
from depotline.sources.sizes import estimate_task_count
from depotline.sources.sql_access import attach_tables_sql, external_table_sql, script
from depotline.sources.tables import Tables

CATALOG_SCRIPT = "catalog.sql"
SNAPSHOT_TABLES = {
    f"snapshot_{name}": build_snapshot for name, build_snapshot in SNAPSHOTS.items()
}


def build_view_statements(
    language: str = "en", line_task_count: int | None = None
) -> dict[str, str]:
    """Return the Spark SQL for each published view, identical to what the library itself runs.

    ``line_task_count`` is the number of tasks needed to hold all order lines.
    """
    return {
        "sales_line_detail": sales.sales_line_detail_sql(language),
        "purchase_line_detail": purchasing.PURCHASE_LINE_DETAIL,
        "production_order_detail": production.PRODUCTION_ORDER_DETAIL,
        "shipment_line_detail": sales.SHIPMENT_LINE_DETAIL,
        "stock_status": stock.STOCK_STATUS,
        "stock_movement_detail": stock.STOCK_MOVEMENT_DETAIL,
        "kpi_summary": company.KPI_SUMMARY,
        "supplier_performance": purchasing.SUPPLIER_PERFORMANCE,
        "customer_analysis": sales.customer_analysis_sql(),
        "branch_summary": company.BRANCH_SUMMARY,
        "product_sales_analysis": sales.product_sales_analysis_sql(line_task_count),
        "monthly_cash_flow": company.monthly_cash_flow_sql(language),
        "critical_stock": stock.critical_stock_sql(),
    }


def publish_reporting_catalog(
    spark: SparkSession, source: str, target: str | None = None, *, language: str = "en"
) -> DataFrame:
    """Publish the reporting views and fresh snapshots, replacing any existing ones at ``target``.

    Views reflect the tables at ``source`` as of when they are opened; snapshots do not change until
    the next publication. ``language`` sets the language of month names, ``en`` or ``tr``. Returns
    each object's kind and row count, as read by a new session through :func:`open_catalog`.
    """
    location = publish(spark, source, target, language)
    reader_session = create_sibling_session(spark)
    object_kinds = open_catalog(reader_session, location)
    row_counts = map_concurrently(
        reader_session,
        lambda name: reader_session.table(name).count(),
        list(object_kinds),
    )
    catalog_entries = F.arrays_zip(
        F.lit(list(object_kinds)), F.lit(list(object_kinds.values())), F.lit(row_counts)
    )
    catalog_df = (
        spark.range(1)
        .select(F.inline(catalog_entries))
        .toDF("object_name", "kind", "row_count")
    )
    return catalog_df.withColumn("row_count", F.col("row_count").cast("bigint"))


def publish(
    spark: SparkSession, source: str, target: str | None, language: str = "en"
) -> str:
    """Stage the snapshots and script, swap them in once all are written, and return the location."""
    location = Folder(spark, target or new_scratch_path(spark, "catalog")).path
    writer_session = create_sibling_session(spark)
    writer_session.conf.set(LANGUAGE_CONFIG_KEY, language)
    tables = Tables(writer_session, source)
    loaded_at = timestamp(utc_now())
    snapshots = {
        name: build_snapshot(tables).withColumn("loaded_at", loaded_at)
        for name, build_snapshot in SNAPSHOT_TABLES.items()
    }
    catalog_sql = _build_catalog_script(tables, location, snapshots, language)

    edition = Edition(writer_session, location)
    map_concurrently(
        writer_session,
        lambda name: edition.draft_table(name, snapshots[name]),
        list(SNAPSHOT_TABLES),
    )
    edition.draft_text(CATALOG_SCRIPT, catalog_sql)
    edition.release()
    return location


def open_catalog(spark: SparkSession, location: str) -> dict[str, str]:
    """Run the script at ``location`` and drop any temporary views that would shadow its objects.

    Returns a mapping from each object name in the database to ``VIEW`` or ``TABLE``.
    """
    run_script(spark, location, CATALOG_SCRIPT)
    object_names = [
        row.tableName
        for row in spark.sql("SHOW TABLES").collect()
        if not row.isTemporary
    ]
    for name in object_names:
        spark.catalog.dropTempView(name)
    view_names = {row.viewName for row in spark.sql("SHOW VIEWS").collect()}
    return {name: "VIEW" if name in view_names else "TABLE" for name in object_names}


def run_script(spark: SparkSession, location: str, script_name: str) -> None:
    folder = Folder(spark, location)
    if not folder.holds(script_name):
        raise FileNotFoundError(f"nothing is published at {folder.path}/{script_name}")
    spark.sql(folder.read_text(script_name))


def get_database_name(spark: SparkSession, location: str) -> str:
    """Derive a database name from ``location``, so that one session can open several catalogs."""
    return f"reporting_{zlib.crc32(Folder(spark, location).path.encode()):08x}"


def _build_catalog_script(
    tables: Tables, location: str, snapshots: dict[str, DataFrame], language: str
) -> str:
    reporting_db = get_database_name(tables.spark, location)
    operational_db = f"{reporting_db}_tables"
    referenced_tables = set()

    def resolve_table(table: str) -> str:
        referenced_tables.add(table)
        return f"{operational_db}.{table}"

    line_task_count = estimate_task_count(tables["order_lines"])
    view_statements = [
        f"CREATE OR REPLACE VIEW {reporting_db}.{name} AS\n{build_standalone_sql(statement, resolve_table)}"
        for name, statement in build_view_statements(language, line_task_count).items()
    ]
    statements = [
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {quoted(location)}"
        for database in (reporting_db, operational_db)
    ]
    statements.append(
        attach_tables_sql(tables, sorted(referenced_tables), operational_db)
    )
    for name, df in snapshots.items():
        quoted_path = quoted(f"{location}/{name}")
        statements += external_table_sql(
            f"{reporting_db}.{name}", get_schema_ddl(df), quoted_path
        )
    return script(
        "The reporting views and snapshots.",
        [*statements, *view_statements, f"USE {reporting_db}"],
    )
