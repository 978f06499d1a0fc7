"""Spark session builders and the configuration that the jobs depend on."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

RUNTIME_SETTINGS = {
    # Tables can be heavily skewed on a single product, customer or order. By default, AQE skips
    # skew join optimization when it would introduce an extra shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cap Arrow batches: Python workers use several times the batch size, and rows can be large.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024),
}

# Reduce overhead in jobs with many small steps: skip per-expression Python call site capture,
# cache more generated code, and avoid per-session classpath lookups when compiling it.
STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Shrink Parquet files with delta encoding for IDs and timestamps, and stronger compression.
COMPACT_FILE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.writer.version": "v2",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory and paths come from ``settings`` or the cluster."""
    options = {**STARTUP_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def build_local_session(app_name: str, cores: str = "*") -> SparkSession:
    """Build a local session tuned for small data, with few partitions and small memory pages."""
    settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "2m",
        "spark.broadcast.blockSize": "256k",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(app_name, settings)


def create_sibling_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same SQL settings but no temporary views or session variables."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def create_compact_file_session(spark: SparkSession) -> SparkSession:
    """Create a sibling session that writes smaller Parquet files, for rewrite-heavy jobs.

    Any compression or encoding that the user has configured takes precedence.
    """
    session = create_sibling_session(spark)
    for name, value in COMPACT_FILE_SETTINGS.items():
        session.conf.set(name, spark.conf.get(name, value))
    return session


def apply_runtime_settings(spark: SparkSession) -> None:
    """Apply ``RUNTIME_SETTINGS`` without overriding values that the user has already set."""
    for name, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group."""
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
