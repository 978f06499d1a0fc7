"""Helpers for building test tables and comparing results with DuckDB or Python references."""

import math
import tomllib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from depotline.sources import schemas
from depotline.sources.schemas import SCHEMAS
from depotline.sources.tables import Tables

Rows = list[dict]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    schemas.TIMESTAMP: pa.timestamp("us"),
    schemas.QUANTITY: pa.decimal128(18, 3),
    schemas.MONEY: pa.decimal128(18, 4),
    "decimal(18,6)": pa.decimal128(18, 6),
    "decimal(9,4)": pa.decimal128(9, 4),
    schemas.ROLES: pa.list_(
        pa.struct({"role_type": pa.string(), "is_active": pa.bool_()})
    ),
    schemas.ADDRESSES: pa.list_(
        pa.struct(
            {"address_type": pa.string(), "is_primary": pa.bool_()}
            | dict.fromkeys(
                ("line1", "line2", "postal_code", "district_code"), pa.string()
            )
        )
    ),
    schemas.DELIVERY_LINES: pa.list_(
        pa.struct(
            {
                "line_no": pa.int32(),
                "order_line_no": pa.int32(),
                "quantity": pa.decimal128(18, 3),
            }
        )
    ),
}

# Defaults for required columns that a test does not set.
DEFAULT_VALUES_BY_TYPE = {
    "string": "x",
    "boolean": True,
    schemas.TIMESTAMP: datetime(2024, 6, 1),
}

RESULT_TYPES = tomllib.loads(Path(__file__).with_name("result_types.toml").read_text())


def month_start(first_year: int, month: int) -> datetime:
    """Return the start of the ``month``-th month, where 1 is January of ``first_year``."""
    year_offset, month_offset = divmod(month - 1, 12)
    return datetime(first_year + year_offset, month_offset + 1, 1)


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write a Parquet file. Keys default to the row number, required columns to placeholders."""
    schema = SCHEMAS[table]
    records = []
    for row_number, overrides in enumerate(rows, 1):
        row = dict.fromkeys(schema.key, row_number)
        row |= {
            name: DEFAULT_VALUES_BY_TYPE.get(schema.columns[name], 1)
            for name in schema.mandatory
        }
        row |= overrides
        for name, value in row.items():
            if schema.columns[name].startswith("decimal") and value is not None:
                row[name] = Decimal(str(value))
        records.append(row)
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in schema.columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_tables(source_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to a directory. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(source_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(source_dir)


def read_tables(source_dir: str) -> dict[str, Rows]:
    return {
        table: pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()
        for table in SCHEMAS
    }


def read_stored_rows(spark: SparkSession, store_path: str, table: str) -> Rows:
    return as_dicts(Tables(spark, store_path)[table])


def as_dicts(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def select_sorted(rows: DataFrame | Rows, *columns: str) -> list[tuple]:
    """Return the selected columns as a sorted list of tuples."""
    records = as_dicts(rows) if isinstance(rows, DataFrame) else rows
    return sorted(
        (tuple(row[name] for name in columns) for row in records), key=_sort_key
    )


def run_sql(source_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(statement))


def assert_matches_sql(df: DataFrame, source_dir: str, statement: str) -> None:
    expected = run_sql(source_dir, statement)
    assert df.columns == expected.column_names
    assert_same_rows(as_dicts(df), expected.to_pylist())


def assert_declared_types(query: Callable, df: DataFrame) -> None:
    """Check column names, order and types for queries whose consumers depend on the schema."""
    if query.__name__ in RESULT_TYPES:
        assert [" ".join(column) for column in df.dtypes] == RESULT_TYPES[
            query.__name__
        ]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows are equal, ignoring order. Only floats are compared with a tolerance."""
    assert len(actual) == len(expected)
    columns = list(actual[0]) if actual else []
    for got, wanted in zip(
        select_sorted(actual, *columns), select_sorted(expected, *columns)
    ):
        assert all(
            map(_same_value, got, wanted)
        ), f"{columns}\ngot    {got}\nwanted {wanted}"


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including each scan's columns and pushed filters."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(values: Sequence) -> list:
    return [
        (value is not None, len(value) if isinstance(value, list) else value)
        for value in values
    ]
