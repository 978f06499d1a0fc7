"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from depotline.session import map_concurrently

_STEP_FOLDER: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="depotline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    parent_dir = _STEP_FOLDER.get() or f"{get_checkpoint_dir(spark)}/depotline-{app_id}"
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory for one step of a long-running job, deleting it on exit.

    DataFrames materialized inside the context cannot be read after it exits.
    """
    step_dir = new_scratch_path(spark, "step")
    token = _STEP_FOLDER.set(step_dir)
    try:
        yield
    finally:
        _STEP_FOLDER.reset(token)
        path = spark._jvm.org.apache.hadoop.fs.Path(step_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the scratch directory and read them back.

    This truncates the lineage and gives the optimizer accurate sizes for downstream joins.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent DataFrames concurrently."""
    return map_concurrently(dfs[0].sparkSession, materialize, dfs)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect aggregate ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, row_count=F.count("*"))
    return materialized_df, metrics["row_count"]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage, preserving partitioning and row order within each partition."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
