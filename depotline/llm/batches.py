"""Running numpy code over Arrow batches, whose size in bytes the session settings bound."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from depotline.session import apply_runtime_settings

# Takes one Arrow array per input column, and returns one array or list per output column.
BatchFunction = Callable[..., Sequence]


def with_batch_columns(
    rows: DataFrame, column: Column | str, function: BatchFunction, schema: str
) -> DataFrame:
    """Add the columns that ``function`` computes from ``column``, replacing any of those names.

    Only that one column travels to Python; the others stay in the JVM.
    """
    apply_runtime_settings(rows.sparkSession)
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    @F.arrow_udf(fields)
    def compute(values: pa.Array) -> pa.Array:
        return pa.record_batch(list(function(values)), layout).to_struct_array()

    # The optimizer would repeat a deterministic function for every filter on its result.
    packed = f"_{uuid.uuid4().hex}"
    result = compute.asNondeterministic()(column)
    unpacked = {name: F.col(packed)[name] for name in fields.names}
    return rows.withColumn(packed, result).withColumns(unpacked).drop(packed)


def map_batches(rows: DataFrame, function: BatchFunction, schema: str) -> DataFrame:
    """The rows, however many, that ``function`` makes of the columns of each batch."""
    apply_runtime_settings(rows.sparkSession)
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(list(function(*batch.columns)), layout)

    return rows.mapInArrow(compute, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of these lengths, each element's run and its number within it, from 0."""
    bounds = lengths_to_offsets(counts)
    owners = offsets_to_row_indices(bounds)
    return owners, np.arange(len(owners)) - bounds[owners]


def chunk_slices(bounds: np.ndarray, size: int) -> list[slice]:
    """At least one slice of whole runs; all but its last run hold fewer than ``size`` elements."""
    firsts = np.flatnonzero(np.diff(bounds[:-1] // size)) + 1
    cuts = [0, *firsts.tolist(), len(bounds) - 1]
    return list(map(slice, cuts, cuts[1:]))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The elements of all lists in a row, and the bounds of each list; null counts as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def list_array_to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """One matrix row per list of numbers, filled up with zeros."""
    values, bounds = flatten_lists(lists)
    matrix = np.zeros((len(lists), width), dtype)
    matrix[np.arange(width) < np.diff(bounds)[:, None]] = values.to_numpy()
    return matrix
