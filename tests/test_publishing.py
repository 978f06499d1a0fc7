"""Tests that a new session can list and query a published catalog given only its location."""

import json
import subprocess
import sys

import pyarrow.parquet as pq
import pytest

from depotline.catalog import QUERIES
from depotline.plans.plain_sql import get_duckdb_sql
from depotline.reports.publishing import (
    SNAPSHOT_TABLES,
    open_catalog,
    publish_reporting_catalog,
    build_view_statements,
)
from tests.support import (
    run_sql,
)

OBJECT_TYPES = dict.fromkeys(build_view_statements(), "VIEW") | dict.fromkeys(
    SNAPSHOT_TABLES, "TABLE"
)

# Exports every catalog table and view to Parquet using only Spark, without depotline installed.
STANDALONE_READER_SCRIPT = """
import json, sys
from concurrent.futures import ThreadPoolExecutor
from importlib.util import find_spec
from pyspark.sql import SparkSession

location, copies = sys.argv[1:]
assert find_spec("depotline") is None
settings = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"}
spark = SparkSession.builder.master("local[4]").config(map=settings).getOrCreate()
spark.sql(spark.read.text(f"{location}/catalog.sql", wholetext=True).first().value)
kinds = {entry.name: entry.tableType for entry in spark.catalog.listTables()}
with ThreadPoolExecutor(4) as pool:
    list(pool.map(lambda name: spark.table(name).write.parquet(f"{copies}/{name}"), kinds))
print(json.dumps(kinds))
"""


def expected_rows(source: str, query_name: str) -> list[dict]:
    return run_sql(source, get_duckdb_sql(QUERIES[query_name])).to_pylist()


def open_reader(spark, location: str):
    reader_session = spark.newSession()
    assert open_catalog(reader_session, location) == OBJECT_TYPES
    return reader_session


def stop(*_args):
    raise ConnectionError("stopped for the test")


def test_open_catalog_raises_when_nothing_is_published(spark, target):
    with pytest.raises(FileNotFoundError, match="nothing is published"):
        open_catalog(spark, target)
