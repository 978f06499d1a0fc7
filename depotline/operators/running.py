"""Skew-tolerant running aggregates and gap-free sequence numbers.

A plain window sorts an entire group in one task. Here, large inputs are range-partitioned into
evenly sized slices instead. Each slice is aggregated independently, and keys that span slices are
then adjusted by the carry-over from their earlier slices. ``order`` must be unique within a key.

Callers that repeatedly scan the same keys can call :func:`has_hot_key` once and pass the result as
``skewed``. Without hot keys, a plain window needs one shuffle where slicing needs several.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotline.functions.numbers import coalesce_zero
from depotline.operators.slices import (
    SLICE_COLUMN,
    partition_into_slices,
    repartition_by_slice,
    get_slice_count,
)
from depotline.sources.scratch import materialize

SortOrder = Sequence[Column | str]
NamedColumns = dict[str, Column]

# A key with more rows than this would make its task a straggler.
HOT_KEY_THRESHOLD = 50_000


@dataclass(frozen=True)
class _ScanSpec:
    """A prefix scan's aggregate, carry-over merge function and window frame end offset."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    last_row: int


_RUNNING_SUM = _ScanSpec(
    F.sum, lambda local_sum, carry: local_sum + coalesce_zero(carry), last_row=0
)
_PRECEDING_MAX = _ScanSpec(F.max, F.greatest, last_row=-1)


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    return (
        not rows.groupBy(*keys)
        .count()
        .filter(F.col("count") > HOT_KEY_THRESHOLD)
        .isEmpty()
    )


def with_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    skewed: bool = True,
    **exprs: Column,
) -> DataFrame:
    """Add the running sum per key of each non-null expression, including the current row."""
    return _prefix_scan(rows, keys, order, exprs, _RUNNING_SUM, skewed)


def with_preceding_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    skewed: bool = True,
    **exprs: Column,
) -> DataFrame:
    """Add each expression's maximum over the key's preceding rows, or null if there is none."""
    return _prefix_scan(rows, keys, order, exprs, _PRECEDING_MAX, skewed)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, sorted by ``order``."""
    return with_running_sums(rows, keys, order, **{output_col: F.lit(1)})


def max_id_subquery(table: DataFrame) -> Column:
    """Return a scalar subquery for the maximum of the table's first column, defaulting to 0."""
    return table.agg(coalesce_zero(F.max(table.columns[0]))).scalar()


def with_new_ids(
    rows: DataFrame,
    order: SortOrder,
    id_col: str,
    table: DataFrame,
    condition: Column | None = None,
    max_reserved_id: int = 0,
) -> DataFrame:
    """Assign consecutive ids in ``order``, above all ids in ``table`` and ``max_reserved_id``.

    Rows that do not match ``condition`` get null and do not consume an id.
    """
    needs_id = F.lit(True) if condition is None else condition
    numbered = with_running_sums(
        rows, [], order, **{id_col: F.when(needs_id, 1).otherwise(0)}
    )
    id_offset = F.greatest(max_id_subquery(table), F.lit(max_reserved_id))
    return numbered.withColumn(id_col, F.when(needs_id, F.col(id_col) + id_offset))


def _prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    exprs: NamedColumns,
    spec: _ScanSpec,
    skewed: bool,
) -> DataFrame:
    def build_window_columns(partition_cols: Sequence[str]) -> NamedColumns:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        window = window.rowsBetween(Window.unboundedPreceding, spec.last_row)
        return {name: spec.aggregate(expr).over(window) for name, expr in exprs.items()}

    num_slices = get_slice_count(rows) if skewed else 1
    if num_slices == 1 and keys:
        return rows.withColumns(build_window_columns(keys))
    sliced = partition_into_slices(rows, [*keys, *order], num_slices)
    if num_slices == 1:
        return sliced.withColumns(build_window_columns([SLICE_COLUMN])).drop(
            SLICE_COLUMN
        )

    sliced = materialize(sliced)
    # Only a slice's first key can start in an earlier slice, so at most one row per slice is
    # broadcast.
    carries = F.broadcast(_compute_slice_carries(sliced, keys, exprs, spec))
    key_carry = F.when(
        F.col("_carried_key") == F.struct(SLICE_COLUMN, *keys), F.col("_carried")
    )
    return (
        repartition_by_slice(sliced, num_slices)
        .withColumns(build_window_columns([SLICE_COLUMN, *keys]))
        .join(carries, SLICE_COLUMN, "left")
        .withColumns({name: spec.merge(F.col(name), key_carry[name]) for name in exprs})
        .drop(SLICE_COLUMN, "_carried_key", "_carried")
    )


def _compute_slice_carries(
    sliced: DataFrame, keys: Sequence[str], exprs: NamedColumns, spec: _ScanSpec
) -> DataFrame:
    """For each slice that continues a key, compute that key's aggregates over earlier slices."""
    slice_totals = sliced.groupBy(SLICE_COLUMN, *keys).agg(
        *(spec.aggregate(expr).alias(name) for name, expr in exprs.items())
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = F.struct(
        *(spec.aggregate(name).over(preceding_slices).alias(name) for name in exprs)
    )
    return slice_totals.select(
        SLICE_COLUMN,
        F.struct(SLICE_COLUMN, *keys).alias("_carried_key"),
        F.when(F.count("*").over(preceding_slices) > 0, carry).alias("_carried"),
    ).filter(F.col("_carried").isNotNull())
