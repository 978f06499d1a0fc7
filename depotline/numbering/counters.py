"""Assign document numbers from persisted sequence counters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.functions.document_numbers import SERIES, document_number
from depotline.functions.numbers import coalesce_zero
from depotline.operators.running import SortOrder, with_row_number
from depotline.sources.tables import Tables

COUNTER_SCHEMA = (
    "doc_type string, branch_code string, year int, last_sequence_no bigint"
)


def read_counters(tables: Tables, table: str) -> DataFrame:
    return tables.get(table, COUNTER_SCHEMA)


def assign_document_numbers(
    documents: DataFrame, order_by: SortOrder, counters: DataFrame | None = None
) -> DataFrame:
    """Add ``sequence_no`` and ``new_number``, resuming each series from its counter, if any."""
    numbered_docs = with_row_number(documents, SERIES, order_by, "sequence_no")
    if counters is not None:
        numbered_docs = (
            numbered_docs.join(counters, SERIES, "left")
            .withColumn(
                "sequence_no", F.col("sequence_no") + coalesce_zero("last_sequence_no")
            )
            .drop("last_sequence_no")
        )
    return numbered_docs.withColumn("new_number", document_number("sequence_no"))


def get_updated_counters(numbered_docs: DataFrame) -> DataFrame:
    """Return the highest assigned sequence number for each series in ``numbered_docs``."""
    return numbered_docs.groupBy(*SERIES).agg(
        F.max("sequence_no").alias("last_sequence_no")
    )
