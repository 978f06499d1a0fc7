"""Range partitioning of ordered data into evenly sized slices, regardless of key skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.sources.scratch import materialize_with_count
from depotline.sources.sizes import estimate_input_bytes

SLICE_COLUMN = "_slice"

# Inputs up to this stored size in bytes are too small to benefit from slicing.
SMALL_INPUT_SETTING = "spark.depotline.smallInputBytes"
SMALL_INPUT_BYTES = 8 * 1024 * 1024


def get_slice_count(df: DataFrame) -> int:
    """Return the number of slices to use, which is 1 for small inputs.

    Larger inputs target a quarter of the small-input threshold per slice, with the slice count
    capped at the number of shuffle partitions.
    """
    conf = df.sparkSession.conf
    size_ratio = estimate_input_bytes(df) / int(
        conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_BYTES))
    )
    shuffle_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    return 1 if size_ratio <= 1 else min(math.ceil(4 * size_ratio), shuffle_partitions)


def partition_into_slices(
    df: DataFrame, order: Sequence[Column | str], num_slices: int
) -> DataFrame:
    """Range-partition ``df`` and store the partition id in ``SLICE_COLUMN``.

    The range boundaries are sampled, so the result must be materialized before it is reused.
    """
    return df.repartitionByRange(num_slices, *order).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def repartition_by_slice(sliced: DataFrame, num_slices: int) -> DataFrame:
    return sliced.repartitionById(num_slices, SLICE_COLUMN)


def split_into_id_ranges(
    df: DataFrame, id_col: str, batch_size: int
) -> list[DataFrame]:
    """Split ``df`` into one or more contiguous id ranges of about ``batch_size`` rows each."""
    df, row_count = materialize_with_count(df)
    num_batches = math.ceil(row_count / batch_size)
    if num_batches <= 1:
        return [df]
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = df.agg(F.percentile_approx(id_col, quantiles)).first()[0]
    tail_dfs = [df, *(df.filter(F.col(id_col) >= bound) for bound in bounds)]
    return [
        *(
            tail_df.filter(F.col(id_col) < bound)
            for tail_df, bound in zip(tail_dfs, bounds)
        ),
        tail_dfs[-1],
    ]
