"""Estimate a DataFrame's input size from plan statistics, without executing it."""

import math

from pyspark.sql import DataFrame

# In a hash table or sort buffer, rows take up roughly 30 times their Parquet size.
STORED_BYTES_PER_TASK = 6 * 1024 * 1024

# The size Spark reports for an input without statistics (Long.MaxValue).
UNKNOWN_BYTES = 2**63 - 1


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total input file size of ``df``; unknown sizes count as ``UNKNOWN_BYTES``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def estimate_task_count(df: DataFrame) -> int | None:
    """Estimate the tasks needed to process ``df`` in bounded memory, or None to defer to Spark.

    Spark sizes tasks by compressed shuffle bytes, up to a configured partition count. That default
    is used when the input size is unknown or one task per core is enough.
    """
    input_bytes = estimate_input_bytes(df)
    task_count = (
        math.ceil(input_bytes / STORED_BYTES_PER_TASK)
        if input_bytes < UNKNOWN_BYTES
        else 0
    )
    return (
        task_count
        if task_count > df.sparkSession.sparkContext.defaultParallelism
        else None
    )
