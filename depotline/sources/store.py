"""Table write access with atomic multi-table commits.

Each change is a regular Spark write to a new folder. A commit file publishes the changes only after
all writes have succeeded. Nothing is overwritten or deleted, so a job that fails at any point
leaves the previous state intact and is safe to rerun.
"""

import json
import math
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.operators.grouping import upsert_rows, deduplicate_and_sort
from depotline.session import map_concurrently
from depotline.sources.files import write_files
from depotline.sources.folders import Folder
from depotline.sources.schemas import INBOX_TABLES, SCHEMAS, get_schema_ddl
from depotline.sources.scratch import materialize_with_metrics, new_scratch_path
from depotline.sources.sizes import estimate_input_bytes, estimate_task_count
from depotline.sources.tables import (
    BUCKET_KEY,
    SOURCE_LABEL,
    TableFiles,
    Tables,
    get_catalog_table_name,
    get_commit_filename,
)

# Upserted tables larger than BYTES_PER_RANGE are partitioned into id ranges of about that size.
# Tables that start empty use ranges of IDS_PER_RANGE ids. Range numbers wrap modulo
# RANGES_PER_BATCH, which caps the partition count when ids are sparse.
BYTES_PER_RANGE = 32 * 1024 * 1024
IDS_PER_RANGE = 1_000_000
RANGES_PER_BATCH = 4096
RANGE_LABEL_PREFIX = "ids-"

# Compaction threshold that keeps tables with streaming appends fast to open.
MAX_FOLDERS = 64


@dataclass(frozen=True)
class Replace:
    """Overwrite a table with ``rows``."""

    table: str
    rows: DataFrame
    format: str = "parquet"

    def write(self, current: TableFiles | None, folder: str) -> TableFiles:
        write_files(self.rows, folder, self.format)
        label = folder.rpartition("/")[2]
        return TableFiles(get_schema_ddl(self.rows), {label: folder}, self.format)


@dataclass(frozen=True)
class ReplaceRangePartitioned:
    """Overwrite a table with deduplicated ``rows``, partitioned by id range for later upserts."""

    table: str
    rows: DataFrame
    range_bytes: int = BYTES_PER_RANGE

    def write(self, current: TableFiles | None, folder: str) -> TableFiles:
        key = SCHEMAS[self.table].key[::-1]
        width = _estimate_range_width(self.rows, key[0], self.range_bytes)
        df = deduplicate_and_sort(self.rows, key, estimate_task_count(self.rows))
        if not width:
            return Replace(self.table, df).write(None, folder)
        df = df.withColumn("part", id_range_label(key[0], width)).sortWithinPartitions(
            "part", *key
        )
        return TableFiles(
            get_schema_ddl(self.rows), _write_partitions(df, folder), range_width=width
        )


@dataclass(frozen=True)
class ReplaceBucketed:
    """Overwrite a table with ``rows``, writing one sorted file per bucket."""

    table: str
    rows: DataFrame
    buckets: int

    def write(self, current: TableFiles | None, folder: str) -> TableFiles:
        writer = self.rows.repartition(self.buckets, BUCKET_KEY).write.format("parquet")
        writer = writer.bucketBy(self.buckets, BUCKET_KEY).sortBy(BUCKET_KEY)
        writer.saveAsTable(get_catalog_table_name(folder), path=folder)
        label = folder.rpartition("/")[2]
        return TableFiles(
            get_schema_ddl(self.rows), {label: folder}, buckets=self.buckets
        )


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to a table, creating it if it does not exist.

    Once a table has too many folders, the smaller half of them is compacted into the same write.
    """

    table: str
    rows: DataFrame

    def write(self, current: TableFiles | None, folder: str) -> TableFiles:
        if current is None:
            return Replace(self.table, self.rows).write(None, folder)
        _validate_schema(self.table, self.rows, current)
        spark = self.rows.sparkSession
        df = self.rows
        retained = dict(current.folders)
        append_labels = [
            label for label in retained if not label.startswith(RANGE_LABEL_PREFIX)
        ]
        if len(append_labels) >= MAX_FOLDERS:
            candidates = [label for label in append_labels if label != SOURCE_LABEL]
            candidates.sort(
                key=lambda label: estimate_input_bytes(
                    current.scan(spark, [retained[label]])
                )
            )
            to_compact_df = current.scan(
                spark, [retained.pop(label) for label in candidates[: MAX_FOLDERS // 2]]
            )
            df = df.union(to_compact_df).hint("rebalance")
        written = Replace(self.table, df).write(None, folder)
        return replace(current, folders=retained | written.folders, buckets=0)


@dataclass(frozen=True)
class Upsert:
    """Upsert ``rows`` by key, replacing matching rows and inserting the rest.

    Only the id ranges containing those keys are rewritten, along with any rows that are not yet
    range-partitioned. ``key`` defaults to the table's declared key; its last column is the id. Rows
    matching ``deleted`` act as tombstones: they replace the stored rows and are then dropped.
    """

    table: str
    rows: DataFrame
    key: Sequence[str] = ()
    deleted: Column | None = None

    def write(self, current: TableFiles | None, folder: str) -> TableFiles:
        key = list(self.key or SCHEMAS[self.table].key)
        df = self.rows
        spark, retained, width = df.sparkSession, {}, IDS_PER_RANGE
        if current is not None:
            _validate_schema(self.table, df, current)
            ranges = {
                label
                for label in current.folders
                if label.startswith(RANGE_LABEL_PREFIX)
            }
            if ranges or current.range_width:
                width = current.range_width or width
            else:
                width = _estimate_range_width(
                    current.read(spark), key[-1], BYTES_PER_RANGE
                )
            affected_ranges = F.collect_set(id_range_label(key[-1], width))
            updates_df, metrics = materialize_with_metrics(df, ranges=affected_ranges)
            if not metrics["ranges"]:
                return current
            retained = {
                label: current.folders[label]
                for label in ranges - set(metrics["ranges"])
            }
            stale_paths = [
                path for label, path in current.folders.items() if label not in retained
            ]
            df = upsert_rows(current.scan(spark, stale_paths), updates_df, key)
        if self.deleted is not None:
            df = df.filter(~self.deleted)
        if not width:
            return Replace(self.table, df).write(None, folder)
        df = df.withColumn("part", id_range_label(key[-1], width)).hint(
            "rebalance", "part"
        )
        return TableFiles(
            get_schema_ddl(self.rows),
            retained | _write_partitions(df, folder),
            range_width=width,
        )


@dataclass(frozen=True)
class ReplaceRanges:
    """Overwrite the id ranges of ``column`` that are present in ``rows``.

    There is no shuffle, so each task writes one file per range it has rows for.
    """

    table: str
    rows: DataFrame
    column: str

    def write(self, current: TableFiles | None, folder: str) -> TableFiles:
        written = _write_partitions(
            self.rows.withColumn("part", id_range_label(self.column)), folder
        )
        existing = current.folders if current else {}
        return TableFiles(
            get_schema_ddl(self.rows), existing | written, range_width=IDS_PER_RANGE
        )


@dataclass(frozen=True)
class ReplacePartitions:
    """Overwrite the partitions present in ``rows``, with one folder per value of a string column.

    Existing partitions listed in ``emptied`` are dropped even if ``rows`` has no data for them.
    """

    table: str
    rows: DataFrame
    column: str
    keep_others: bool = True
    emptied: Collection[str] = ()

    def write(self, current: TableFiles | None, folder: str) -> TableFiles:
        written = _write_partitions(
            self.rows.withColumn("part", F.col(self.column)), folder
        )
        existing = current.folders if current and self.keep_others else {}
        retained = {
            value: path for value, path in existing.items() if value not in self.emptied
        }
        return TableFiles(get_schema_ddl(self.rows), retained | written)


Change = Replace | Append | Upsert | ReplaceRanges | ReplacePartitions


class Store(Tables):
    """A writable set of tables that supports a single writer at a time.

    A new store is initialized from the tables at ``source``, whose files it references but never
    modifies. An existing store resumes from its latest commit and picks up only the current request
    queues and master-data feed from ``source``. Without a ``target``, a new store is created in the
    shared scratch folder, which makes the job a dry run.
    """

    def __init__(self, spark: SparkSession, source: str, target: str | None = None):
        super().__init__(spark, target or new_scratch_path(spark, "store"))
        source_tables = Tables(spark, source)
        if self.version:
            available_inbox_tables = filter(source_tables.has_files, INBOX_TABLES)
            self.files |= {
                name: source_tables.files[name] for name in available_inbox_tables
            }
        else:
            self.files = source_tables.files

    def commit(self, *changes: Change, marks: Mapping[str, int] | None = None) -> None:
        """Atomically commit the changes, one per table, with the progress markers in ``marks``."""
        tables = [change.table for change in changes]
        if len(set(tables)) < len(tables):
            raise ValueError(f"a commit takes one change per table, not {tables}")
        version = self.version + 1
        label = f"{version:010d}-{uuid.uuid4().hex[:12]}"

        def write_change(change: Change) -> TableFiles:
            folder = f"{self.location}/tables/{change.table}/{label}"
            return change.write(self.files.get(change.table), folder)

        files = self.files | dict(
            zip(tables, map_concurrently(self.spark, write_change, changes))
        )
        all_marks = {**self.marks, **(marks or {})}
        entries = {name: asdict(entry) for name, entry in files.items()}
        commit_json = json.dumps({"tables": entries, "marks": all_marks}, indent=1)
        self.commits.publish_text(get_commit_filename(version), commit_json)
        self.version, self.files, self.marks = version, files, all_marks

    def forget(self, *tables: str) -> None:
        """Drop these tables from the store; readers still see them until the next commit."""
        self.files = {
            name: files for name, files in self.files.items() if name not in tables
        }

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the latest commit, for a retention job to expire."""
        referenced_paths = {
            path for files in self.files.values() for path in files.folders.values()
        }
        referenced_paths |= {path.rpartition("/")[0] for path in referenced_paths}
        root = f"{self.location}/tables"
        folders = [
            f"{root}/{table}/{label}"
            for table in Folder(self.spark, root).names()
            for label in Folder(self.spark, f"{root}/{table}").names()
        ]
        return [folder for folder in folders if folder not in referenced_paths]


def id_range_label(column: str, width: int = 0) -> Column:
    """Return the partition label that :class:`Upsert` assigns to the id in ``column``."""
    range_index = F.pmod(
        F.expr(f"{column} div {width or IDS_PER_RANGE}"), F.lit(RANGES_PER_BATCH)
    )
    return F.concat_ws("", F.lit(RANGE_LABEL_PREFIX), range_index)


def _estimate_range_width(df: DataFrame, column: str, range_bytes: int) -> int:
    """Estimate the ids per ``range_bytes`` of data, ignoring outliers; 0 if one range suffices."""
    num_ranges = min(estimate_input_bytes(df) / range_bytes, RANGES_PER_BATCH / 2)
    if num_ranges <= 1:
        return 0
    p10, p90 = df.agg(F.percentile_approx(column, [0.1, 0.9], 100)).first()[0] or (0, 0)
    return math.ceil((p90 - p10) / 0.8 / num_ranges)


def _write_partitions(df: DataFrame, folder: str) -> dict[str, str]:
    """Write ``df`` partitioned by ``part`` and return a mapping of partition value to path."""
    df.write.partitionBy("part").parquet(folder)
    return {
        unquote(name.removeprefix("part=")): f"{folder}/{name}"
        for name in Folder(df.sparkSession, folder).names()
        if name.startswith("part=")
    }


def _validate_schema(table: str, df: DataFrame, current: TableFiles) -> None:
    if get_schema_ddl(df) != current.schema:
        raise ValueError(
            f"{table} holds ({current.schema}), but the new rows ({get_schema_ddl(df)})"
        )
