"""Change data capture (CDC) for the document tables: inserts, updates and deletes in one schema.

A change record has a ``change_no``, an ``operation``, and the full row in a struct column named
after its table: the new row or, for a delete, its last version. For changes to the same row, a
higher ``change_no`` is more recent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from depotline.functions.conditions import first_matching_rule
from depotline.operators.grouping import stack
from depotline.operators.id_sets import among, id_bit, id_set
from depotline.sources.files import read_files
from depotline.sources.schemas import SCHEMAS
from depotline.sources.scratch import materialize
from depotline.sources.tables import Tables

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"

# Key columns per table. Moving a line or delivery to another order is a delete plus an insert.
ROW_KEYS = {
    "order_headers": ["order_id"],
    "order_lines": ["order_line_id", "order_id"],
    "deliveries": ["delivery_id", "order_id"],
    "production_orders": ["production_order_id"],
    "stock_movements": ["movement_id"],
}

CHANGE_SCHEMA = "change_no bigint, operation string, " + ", ".join(
    f"{table} struct<{SCHEMAS[table].ddl}>" for table in ROW_KEYS
)

# Table versions are first compared using one checksum per block of this many consecutive ids.
IDS_PER_CHECKSUM = 8


def diff_versions(old_tables: Tables | None, new_tables: Tables) -> DataFrame:
    """Return the changes between two store versions, using the newer version as ``change_no``.

    Only the folders that differ are read. Without ``old_tables``, every row is an insert.
    """
    change_dfs = [read_files(new_tables.spark, [], CHANGE_SCHEMA, "parquet")]
    for table, key in ROW_KEYS.items():
        removed, added = new_tables.folders_since(old_tables, table)
        if not removed and not added:
            continue
        old_df, new_df = (
            new_tables.files[table].scan(new_tables.spark, folders)
            for folders in (removed, added)
        )
        diff_df = (
            _diff_with_checksums(old_df, new_df, key)
            if removed
            else new_df.select(F.lit(INSERT), F.struct("*"))
        )
        change_dfs.append(
            diff_df.toDF("operation", table).withColumn(
                "change_no", F.lit(new_tables.version)
            )
        )
    return stack(change_dfs)


def _diff_with_checksums(
    old_df: DataFrame, new_df: DataFrame, key: list[str]
) -> DataFrame:
    """Return the operation and row for each changed key, using checksums to minimize shuffling.

    Id blocks with matching 64-bit checksums are skipped. If a block's ids are unique across both
    versions, its old rows are deletes and its new rows are inserts. Only the rest is diffed by key.
    """
    row_id = f"nvl({key[0]}, 0)"
    block_id = f"{row_id} div {IDS_PER_CHECKSUM}"
    signed_df = old_df.withColumn("sign", F.lit(-1)).union(
        new_df.withColumn("sign", F.lit(1))
    )
    digest = F.xxhash64(
        *(
            _encode_for_hashing(F.col(field.name), field.dataType)
            for field in old_df.schema
        )
    )
    digests_df = signed_df.select(F.expr(block_id), id_bit(row_id), digest, "sign")
    # Sum the high and low 32 bits separately to avoid overflow.
    checksums_df = (
        digests_df.toDF("run", "bit", "digest", "sign")
        .groupBy("run")
        .agg(
            F.expr("sum(sign * shiftright(digest, 32))").alias("high"),
            F.expr("sum(sign * (digest & 4294967295))").alias("low"),
            (F.count("*") == F.bit_count(F.bit_or("bit"))).alias("is_single"),
        )
    )
    changed_blocks_df = materialize(
        id_set(checksums_df.filter("high <> 0 OR low <> 0"), "run", "is_single")
    )
    inserts_and_deletes_df = among(
        signed_df, block_id, changed_blocks_df.filter("is_single")
    ).select(
        F.when(F.col("sign") > 0, INSERT).otherwise(DELETE), F.struct(*old_df.columns)
    )
    remaining_dfs = (
        among(df, block_id, changed_blocks_df.filter("NOT is_single"))
        for df in (old_df, new_df)
    )
    return inserts_and_deletes_df.union(_diff_by_key(*remaining_dfs, key))


def _encode_for_hashing(value: Column, data_type: DataType) -> Column:
    """Add null flags and array lengths to a value, since the hash would otherwise ignore them."""
    parts = [value]
    if isinstance(data_type, StructType):
        parts = [
            _encode_for_hashing(value[field.name], field.dataType)
            for field in data_type
        ]
    elif isinstance(data_type, ArrayType):
        parts = [
            F.size(value),
            F.transform(value, lambda x: _encode_for_hashing(x, data_type.elementType)),
        ]
    return F.struct(F.isnull(value), *parts)


def _diff_by_key(old_df: DataFrame, new_df: DataFrame, key: list[str]) -> DataFrame:
    """Return the operation and row per changed key; grouping avoids join fan-out on duplicates."""
    sides = {"old": old_df, "new": new_df}
    combined_df = stack(
        df.select(*key, F.struct("*").alias(side)) for side, df in sides.items()
    )
    paired_df = combined_df.groupBy(*key).agg(
        *(F.any_value(side, True).alias(side) for side in sides)
    )
    operation = first_matching_rule(
        {INSERT: F.isnull("old"), DELETE: F.isnull("new")}, UPDATE
    )
    return paired_df.filter(~F.equal_null("old", "new")).select(
        operation, F.coalesce("new", "old")
    )
