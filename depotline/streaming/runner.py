"""Exactly-once ingestion of a file stream into a store.

The jobs keep their state in stored tables and update it with batch operators, which split hot
keys; a state store would pin each key to one task. A batch's changes are committed atomically with
its batch id, so a batch that Spark replays after a restart is detected and skipped.

A duplicate row can arrive at any later time, because it was resent or its file was rewritten, so
the deduplication state cannot be bounded by a watermark. Seen ids are stored in a table partitioned
by id range, and each batch reads only the partitions that cover its own ids.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from depotline.operators.grouping import filter_by_keys
from depotline.sources.schemas import SCHEMAS
from depotline.sources.scratch import materialize, materialize_with_metrics, own_scratch
from depotline.sources.store import Change, Store, Upsert, id_range_label
from depotline.sources.tables import Tables


@dataclass(frozen=True)
class StreamConfig:
    """Input location and trigger settings for a stream.

    ``folder`` is a landing directory for Parquet files. By default the stream reads the source
    table; if the source is a store, it follows the store's commits. Without an ``interval``, such
    as ``"1 minute"``, a job processes the available data and returns; with one it runs until stopped.
    """

    folder: str | None = None
    files_per_batch: int | None = None
    interval: str | None = None


BACKLOG_CONFIG = StreamConfig()


class RetractedRowsError(RuntimeError):
    """Raised when source rows that a stream has already processed are updated or deleted."""


def run_stream(
    store: Store,
    name: str,
    source: str,
    table: str,
    config: StreamConfig,
    compute_changes: Callable[[DataFrame], Sequence[Change]],
    columns: Sequence[str],
    *,
    rebuilt: Sequence[str] = (),
    is_final: bool = False,
) -> None:
    """Stream ``columns`` of ``table`` and commit the result of ``compute_changes`` for new rows.

    A source store may also update or delete rows that were already processed. The tables in
    ``rebuilt`` are then recomputed from all rows, in the same commit. Set ``is_final`` if the results
    remain valid despite such retractions. Any other stream raises :class:`RetractedRowsError`.
    """
    spark = store.spark
    source_tables = Tables(store.spark, source)
    (key,), seen_table = SCHEMAS[table].key, f"{name}_seen_ids"
    if config.folder is None and not source_tables.has_files(table):
        raise FileNotFoundError(f"{source} has no table {table!r}")

    def process_batch(batch_df: DataFrame) -> list[Change]:
        unseen_df = _filter_unseen(store, seen_table, batch_df.select(*columns), key)
        return [
            Upsert(seen_table, unseen_df.select(key), [key]),
            *compute_changes(unseen_df),
        ]

    def process_version(previous: Tables | None, latest: Tables) -> list[Change]:
        removed, added = latest.folders_since(previous, table)
        old_df, new_df = (
            latest.files[table].scan(spark, paths)[list(columns)]
            for paths in (removed, added)
        )
        if is_final or not removed or old_df.subtract(new_df).isEmpty():
            return process_batch(new_df) if added else []
        if not rebuilt:
            raise RetractedRowsError(
                f"{table} has lost rows that {name} took; use a new target"
            )
        store.forget(seen_table, *rebuilt)
        return process_batch(latest[table])

    if config.folder is None and source_tables.version:
        stream_commits(store, name, source, config, process_version)
    else:
        # A glob pattern lets the path match either a single file or a directory.
        folder = config.folder or f"{source}/{{{table}}}.parquet"
        stream_files(store, name, folder, SCHEMAS[table].ddl, config, process_batch)


def stream_files(
    store: Store,
    name: str,
    folder: str,
    schema: str,
    config: StreamConfig,
    compute_changes: Callable[[DataFrame], Sequence[Change]],
) -> None:
    """Commit the result of ``compute_changes`` for each micro-batch of new files in ``folder``."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.marks.get(name, -1):
            with own_scratch(store.spark):
                store.commit(*compute_changes(batch_df), marks={name: batch_id})

    stream_df = read_file_stream(store.spark, folder, schema, config)
    run_streaming_query(
        stream_df.writeStream.foreachBatch(commit_batch),
        f"{store.location}/streams/{name}",
        config,
    )


def stream_commits(
    store: Store,
    name: str,
    source: str,
    config: StreamConfig,
    compute_changes: Callable[[Tables | None, Tables], Sequence[Change]],
) -> None:
    """Call ``compute_changes`` with the last processed (if any) and latest versions, and commit.

    A plain folder is treated as a single version.
    """
    spark = store.spark
    source_tables = Tables(store.spark, source)
    offset_key = f"{name} of {source_tables.location}"

    def process_latest(*_commit_files: object) -> None:
        last_version = store.marks.get(offset_key)
        latest = Tables(spark, source)
        previous = None if last_version is None else Tables(spark, source, last_version)
        with own_scratch(spark):
            if changes := compute_changes(previous, latest):
                store.commit(*changes, marks={offset_key: latest.version})

    if source_tables.version:
        commits_df = spark.readStream.text(source_tables.commits.path, wholetext=True)
        run_streaming_query(
            commits_df.writeStream.foreachBatch(process_latest),
            f"{store.location}/streams/{name}",
            config,
        )
    else:
        process_latest()


def read_file_stream(
    spark: SparkSession, folder: str, schema: str, config: StreamConfig
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", config.files_per_batch)
    return reader.parquet(folder)


def run_streaming_query(
    writer: DataStreamWriter, checkpoint: str, config: StreamConfig
) -> None:
    """Run a streaming query with the configured trigger, resuming from its checkpoint."""
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _filter_unseen(
    store: Store, seen_table: str, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the distinct rows of a batch whose id is not in ``seen_table``."""
    distinct_df, metrics = materialize_with_metrics(
        batch_df.distinct(), ranges=F.collect_set(id_range_label(key))
    )
    if seen_table not in store:
        return distinct_df
    duplicates_df = filter_by_keys(
        store.partitions(seen_table, metrics["ranges"]), distinct_df, [key]
    )
    return materialize(distinct_df.join(duplicates_df, key, "left_anti"))
