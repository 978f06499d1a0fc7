"""Grouping, union and top-k helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining to a DataFrame that may have skewed keys.

    Spark splits a skewed join only if both sides come directly from a shuffle. The result of a
    plain ``groupBy`` is already partitioned by its keys, which would leave a hot key in one task.
    Grouping by a struct of the keys forces a separate shuffle on this smaller side of the join.
    """
    grouped = rows.groupBy(F.struct(*keys).alias("_key"))
    aggregated = grouped.agg(
        F.count("*"), *(expr.alias(name) for name, expr in aggregates.items())
    )
    return aggregated.select("_key.*", *aggregates)


def with_exists_flag(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag rows whose key exists in ``lookup_df``, which may contain duplicate keys."""
    return with_exists_flag_unique(
        rows, aggregate_by_key(lookup_df, keys), keys, flag_col
    )


def with_exists_flag_unique(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Like :func:`with_exists_flag`, but saves a shuffle; ``lookup_df`` must have unique keys."""
    existing_keys = lookup_df.select(*keys, F.lit(True).alias(flag_col))
    return rows.join(existing_keys, list(keys), "left").withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key exists in ``keys_df``; a small key set avoids shuffling ``rows``."""
    return rows.join(aggregate_by_key(keys_df, keys), list(keys), "left_semi").select(
        *rows.columns
    )


def build_id_range_filter(rows: DataFrame, id_col: str) -> Column:
    """Build a pushdown predicate that matches a superset of the ids in ``id_col`` of ``rows``.

    Ids are bucketed by the log2 of their distance from the maximum id, with one range per bucket.
    A few old outliers therefore do not widen the other ranges, and there are at most 66 ranges.
    """
    distance = rows.agg(F.max(id_col)).scalar().cast("double") - F.col(id_col)
    bucketed = rows.select(F.ceil(F.log2(distance + 1)).alias("age"), id_col)
    id_ranges = bucketed.groupBy("age").agg(F.min(id_col), F.max(id_col)).collect()
    return reduce(
        or_,
        (F.col(id_col).between(*id_range[1:]) for id_range in id_ranges),
        F.lit(False),
    )


def with_first_position(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column | str,
    condition: Column,
    output_col: str,
) -> DataFrame:
    """Add the minimum ``position`` per key among rows matching ``condition``, or null if none."""
    first_positions = aggregate_by_key(
        rows.filter(condition), keys, **{output_col: F.min(position)}
    )
    return rows.join(first_positions, list(keys), "left")


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def upsert_rows(rows: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert ``updates`` into ``rows``, replacing rows with matching keys and adding the rest."""
    return (
        rows.join(updates, keys, "left_anti").select(*rows.columns).unionByName(updates)
    )


def deduplicate_and_sort(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Deduplicate and sort by ``keys`` in one shuffle, as duplicates share a range partition."""
    partitioned = (
        rows.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else rows.repartitionByRange(*keys)
    )
    return partitioned.distinct().sortWithinPartitions(*keys)


def count_rows_per_frame(
    frames: Mapping[str, DataFrame], label_col: str, count_col: str = "row_count"
) -> DataFrame:
    """Return the name and row count of each DataFrame, using a single aggregation."""
    spark = next(iter(frames.values())).sparkSession
    zero_counts = create_values_df(spark, list(frames), label_col).withColumn(
        count_col, F.lit(0)
    )
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), F.lit(1).alias(count_col))
        for name, df in frames.items()
    ]
    return (
        stack([zero_counts, *labelled_dfs])
        .groupBy(label_col)
        .agg(F.sum(count_col).alias(count_col))
    )


def create_values_df(
    spark: SparkSession, values: Sequence[str | int], output_col: str
) -> DataFrame:
    """Create a single-column DataFrame from a small list of literals."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(output_col)
    )


def top_n(
    rows: DataFrame, n: int, order: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, ranked from 1; each task emits at most ``n``."""
    top_rows = rows.orderBy(*order).limit(n)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
