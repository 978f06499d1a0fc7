"""Schemas of the operational tables: column types, primary keys and non-nullable columns."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID = "bigint"
TIMESTAMP = "timestamp_ntz"
QUANTITY = "decimal(18,3)"
MONEY = "decimal(18,4)"
QUANTITY_SUM = "decimal(38,3)"
MONEY_SUM = "decimal(38,4)"

ROLES = "array<struct<role_type:string,is_active:boolean>>"
ADDRESSES = (
    "array<struct<address_type:string,is_primary:boolean,line1:string,line2:string,"
    "postal_code:string,district_code:string>>"
)
DELIVERY_LINES = f"array<struct<line_no:int,order_line_no:int,quantity:{QUANTITY}>>"


@dataclass(frozen=True)
class TableSchema:
    """A table's ordered column types, primary key and other non-nullable columns."""

    columns: dict[str, str]
    key: tuple[str, ...]
    mandatory: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


SCHEMAS = {
    "lookups": TableSchema(
        {
            "lookup_id": ID,
            "kind": "string",
            "code": "string",
            "name": "string",
            "parent_id": ID,
            "is_active": "boolean",
        },
        key=("lookup_id",),
        mandatory=("kind", "code", "name", "is_active"),
    ),
    "partners": TableSchema(
        {
            "partner_id": ID,
            "partner_name": "string",
            "tax_number": "string",
            "email": "string",
            "phone": "string",
            "is_active": "boolean",
            "branch_id": ID,
            "partner_roles": ROLES,
            "addresses": ADDRESSES,
        },
        key=("partner_id",),
        mandatory=("partner_name", "is_active"),
    ),
    "products": TableSchema(
        {
            "product_id": ID,
            "sku": "string",
            "product_name": "string",
            "product_type": "string",
            "category_id": ID,
            "unit_id": ID,
            "brand": "string",
            "description": "string",
            "min_stock_level": QUANTITY,
            "is_active": "boolean",
        },
        key=("product_id",),
        mandatory=("sku", "product_name", "product_type", "unit_id", "is_active"),
    ),
    "bom_lines": TableSchema(
        {
            "bom_line_id": ID,
            "bom_id": ID,
            "product_id": ID,
            "bom_version": "string",
            "is_active": "boolean",
            "line_no": "int",
            "component_product_id": ID,
            "quantity_per": "decimal(18,6)",
            "scrap_rate": "decimal(9,4)",
        },
        key=("bom_line_id",),
        mandatory=(
            "bom_id",
            "product_id",
            "bom_version",
            "is_active",
            "line_no",
            "component_product_id",
            "quantity_per",
        ),
    ),
    "order_headers": TableSchema(
        {
            "order_id": ID,
            "order_type": "string",
            "order_number": "string",
            "partner_id": ID,
            "branch_id": ID,
            "order_date": TIMESTAMP,
            "expected_delivery_date": TIMESTAMP,
            "status": "string",
            "total_amount": MONEY,
            "reserved_warehouse_id": ID,
            "reserved_at": TIMESTAMP,
            "created_at": TIMESTAMP,
            "updated_at": TIMESTAMP,
        },
        key=("order_id",),
        mandatory=(
            "order_type",
            "order_number",
            "partner_id",
            "order_date",
            "status",
            "total_amount",
            "created_at",
        ),
    ),
    "order_lines": TableSchema(
        {
            "order_line_id": ID,
            "order_id": ID,
            "line_no": "int",
            "product_id": ID,
            "quantity": QUANTITY,
            "unit_price": MONEY,
            "total_price": MONEY,
            "fulfilled_quantity": QUANTITY,
        },
        key=("order_line_id",),
        mandatory=("order_id", "line_no", "product_id"),
    ),
    "deliveries": TableSchema(
        {
            "delivery_id": ID,
            "delivery_type": "string",
            "delivery_number": "string",
            "order_id": ID,
            "warehouse_id": ID,
            "customer_partner_id": ID,
            "carrier_partner_id": ID,
            "delivery_date": TIMESTAMP,
            "status": "string",
            "created_at": TIMESTAMP,
            "delivery_lines": DELIVERY_LINES,
        },
        key=("delivery_id",),
        mandatory=(
            "delivery_type",
            "delivery_number",
            "order_id",
            "warehouse_id",
            "delivery_date",
            "status",
            "created_at",
        ),
    ),
    "production_orders": TableSchema(
        {
            "production_order_id": ID,
            "order_number": "string",
            "product_id": ID,
            "bom_id": ID,
            "planned_quantity": QUANTITY,
            "produced_quantity": QUANTITY,
            "source_warehouse_id": ID,
            "target_warehouse_id": ID,
            "status": "string",
            "start_date": TIMESTAMP,
            "end_date": TIMESTAMP,
            "branch_id": ID,
            "created_at": TIMESTAMP,
        },
        key=("production_order_id",),
        mandatory=(
            "order_number",
            "product_id",
            "bom_id",
            "source_warehouse_id",
            "target_warehouse_id",
            "status",
            "created_at",
        ),
    ),
    "stock_movements": TableSchema(
        {
            "movement_id": ID,
            "warehouse_id": ID,
            "product_id": ID,
            "movement_type": "string",
            "qty_in": QUANTITY,
            "qty_out": QUANTITY,
            "movement_date": TIMESTAMP,
            "ref_type": "string",
            "ref_id": ID,
            "note": "string",
            "created_at": TIMESTAMP,
        },
        key=("movement_id",),
        mandatory=(
            "warehouse_id",
            "product_id",
            "movement_type",
            "movement_date",
            "created_at",
        ),
    ),
    "inventory_balances": TableSchema(
        {
            "warehouse_id": ID,
            "product_id": ID,
            "on_hand_qty": QUANTITY,
            "reserved_qty": QUANTITY,
            "updated_at": TIMESTAMP,
        },
        key=("warehouse_id", "product_id"),
        mandatory=("updated_at",),
    ),
    "posting_requests": TableSchema(
        {
            "request_id": ID,
            "request_type": "string",
            "requested_at": TIMESTAMP,
            "doc_number": "string",
            "order_id": ID,
            "order_line_id": ID,
            "delivery_id": ID,
            "production_order_id": ID,
            "partner_id": ID,
            "product_id": ID,
            "bom_id": ID,
            "warehouse_id": ID,
            "target_warehouse_id": ID,
            "quantity": QUANTITY,
            "unit_price": MONEY,
            "allow_partial": "boolean",
            "effective_date": TIMESTAMP,
            "expected_delivery_date": TIMESTAMP,
        },
        key=("request_id",),
        mandatory=("request_type", "requested_at"),
    ),
    "master_feed": TableSchema(
        {
            "feed_id": ID,
            "entity": "string",
            "received_at": TIMESTAMP,
            "partner_name": "string",
            "tax_number": "string",
            "email": "string",
            "phone": "string",
            "role_type": "string",
            "address_type": "string",
            "is_primary": "boolean",
            "line1": "string",
            "line2": "string",
            "postal_code": "string",
            "city": "string",
            "town": "string",
            "district": "string",
            "sku": "string",
            "product_name": "string",
            "product_type": "string",
            "category_name": "string",
            "unit_code": "string",
            "description": "string",
            "component_sku": "string",
            "line_no": "int",
            "quantity_per": "decimal(18,6)",
            "scrap_rate": "decimal(9,4)",
        },
        key=("feed_id",),
        mandatory=("entity", "received_at"),
    ),
}

# Callers cannot know a new row's ID in advance, so links reference the request that creates it.
REQUEST_LINK_COLUMNS = (
    "order_request_id",
    "line_request_id",
    "delivery_request_id",
    "production_request_id",
)
SCHEMAS["linked_requests"] = replace(
    SCHEMAS["posting_requests"],
    columns=SCHEMAS["posting_requests"].columns
    | dict.fromkeys(REQUEST_LINK_COLUMNS, ID),
)

# These tables hold pending changes rather than current business state.
INBOX_TABLES = ("posting_requests", "linked_requests", "master_feed")


def get_schema_ddl(rows: DataFrame) -> str:
    """Return the column names and types of ``rows`` as a DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in rows.dtypes)


def conform_to_table(
    rows: DataFrame, table: str, *extra_columns: Column, **overrides: Column | str
) -> DataFrame:
    """Select and cast ``rows`` to the schema of ``table``, then append ``extra_columns``.

    Each schema column comes from ``overrides`` (an expression or a column name), falling back to
    the column of the same name in ``rows``, and then to null.
    """
    column_mapping = {name: name for name in rows.columns} | overrides
    columns = []
    for name, data_type in SCHEMAS[table].columns.items():
        value = column_mapping.get(name, F.lit(None))
        columns.append(
            (F.col(value) if isinstance(value, str) else value)
            .cast(data_type)
            .alias(name)
        )
    return rows.select(*columns, *extra_columns)
