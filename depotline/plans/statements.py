"""Views defined in Spark SQL, so that the same definition works with or without this library.

A statement can reference the operational tables and the shared relations below directly by name.
"""

import re
from collections.abc import Callable
from textwrap import dedent, indent

from pyspark.sql import DataFrame

from depotline.sources.schemas import SCHEMAS
from depotline.sources.tables import Tables

# Each relation may reference earlier ones. Columns are aliased to match the fact tables' join keys.
RELATIONS = {
    "branches": """
        SELECT lookup_id AS branch_id, code AS branch_code, name AS branch_name
        FROM lookups WHERE kind = 'BRANCH'""",
    "warehouses": """
        SELECT lookup_id AS warehouse_id, code AS warehouse_code, name AS warehouse_name,
               parent_id AS branch_id
        FROM lookups WHERE kind = 'WAREHOUSE'""",
    "branch_warehouses": "SELECT * FROM warehouses JOIN branches USING (branch_id)",
    "units": "SELECT lookup_id AS unit_id, code AS unit_code FROM lookups WHERE kind = 'UNIT'",
    "catalogue": """
        SELECT product_id, sku, product_name, product_type, name AS category_name, unit_id,
               min_stock_level
        FROM products JOIN lookups ON lookup_id = category_id AND kind = 'CATEGORY'""",
    "partner_names": "SELECT partner_id, partner_name FROM partners",
    "described_balances": """
        SELECT *, CAST(on_hand_qty - reserved_qty AS DECIMAL(38,3)) AS available_qty
        FROM inventory_balances
        JOIN catalogue USING (product_id)
        JOIN branch_warehouses USING (warehouse_id)""",
    "live_sales": "SELECT * FROM order_headers WHERE order_type = 'SO' AND status <> 'CANCELLED'",
    "purchases_with_lead": """
        SELECT *, datediff(arrived_at, order_date) AS lead_days
        FROM order_headers
        LEFT JOIN (SELECT order_id, min(delivery_date) AS arrived_at
                   FROM deliveries WHERE delivery_type = 'GR' GROUP BY order_id) USING (order_id)
        WHERE order_type = 'PO'""",
}


def run_statement(tables: Tables, statement: str) -> DataFrame:
    """Run a SQL statement against ``tables``, loading only the tables it references."""
    loaded_tables = {}

    def bind_table(table_name: str) -> str:
        loaded_tables[table_name] = tables[table_name]
        return f"{{{table_name}}}"

    sql = build_standalone_sql(statement, bind_table)
    return tables.spark.sql(sql, **loaded_tables)


def build_standalone_sql(statement: str, resolve_table: Callable[[str], str]) -> str:
    """Prepend a CTE for each table and relation that the statement depends on.

    ``resolve_table`` maps a table name to the SQL reference to select from.
    """
    ctes = []
    identifiers = _extract_identifiers(statement)
    for name in reversed([*SCHEMAS, *RELATIONS]):
        if name in identifiers:
            body = RELATIONS.get(name) or f"SELECT * FROM {resolve_table(name)}"
            ctes.insert(0, f"{name} AS {_parenthesize(body)}")
            identifiers |= _extract_identifiers(body)
    return "WITH " + ", ".join(ctes) + f"\nSELECT * FROM {_parenthesize(statement)}"


def _extract_identifiers(sql: str) -> set[str]:
    return set(re.findall(r"\w+", sql))


def _parenthesize(sql: str) -> str:
    return f"(\n{indent(dedent(sql).strip(), '  ')}\n)"
