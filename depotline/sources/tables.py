"""Read access to a set of tables, either in a plain Parquet folder or in a store.

A store consists of immutable Parquet folders plus numbered commit files that list the folders
belonging to each table. Readers use the latest commit, so they never see a job's partial writes.
See :mod:`depotline.sources.store` for write access.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from depotline.functions.sql_text import quoted
from depotline.session import apply_runtime_settings
from depotline.sources.files import read_files
from depotline.sources.folders import Folder
from depotline.sources.schemas import SCHEMAS

# Label for a table's files in the source folder, which a store references without copying.
SOURCE_LABEL = "source"

# Bucketing and sort column for bucketed tables.
BUCKET_KEY = "order_id"


@dataclass(frozen=True)
class TableFiles:
    """A table's ``folders``, keyed by partition value or by the commit that added them.

    If ``buckets`` is set, the table is a single folder written with that many Spark buckets. If
    ``range_width`` is set, the table is partitioned into ranges of that many ids.
    """

    schema: str
    folders: dict[str, str]
    format: str = "parquet"
    buckets: int = 0
    range_width: int = 0

    def scan(self, spark: SparkSession, paths: Iterable[str]) -> DataFrame:
        """Read the given subset of this table's folders."""
        return read_files(spark, paths, self.schema, self.format)

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.buckets:
            return self.scan(spark, self.folders.values())
        # Spark only picks up bucketing metadata from the catalog.
        (folder,) = self.folders.values()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {get_catalog_table_name(folder)} ({self.schema}) USING parquet "
            f"CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) INTO {self.buckets} BUCKETS "
            f"LOCATION {quoted(folder)}"
        )
        return spark.table(get_catalog_table_name(folder))


def get_catalog_table_name(folder: str) -> str:
    """Return the Spark catalog table name for a bucketed folder."""
    return f"default.buckets_{uuid.uuid5(uuid.NAMESPACE_URL, folder).hex}"


def get_commit_filename(version: int) -> str:
    return f"{version:010d}.json"


class Tables:
    """A snapshot of the tables at a location, as of opening it or as of an earlier ``version``."""

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        apply_runtime_settings(spark)
        self.spark = spark
        self.commits = Folder(spark, f"{location}/commits")
        self.location = self.commits.path.removesuffix("/commits")
        self.version = version or self._newest_version()
        if self.version:
            commit = json.loads(
                self.commits.read_text(get_commit_filename(self.version))
            )
            self.files = {
                name: TableFiles(**entry) for name, entry in commit["tables"].items()
            }
            self.marks = commit["marks"]
        else:
            self.files = {
                name: TableFiles(
                    schema.ddl, {SOURCE_LABEL: f"{self.location}/{name}.parquet"}
                )
                for name, schema in SCHEMAS.items()
            }
            self.marks = {}

    def __contains__(self, table: str) -> bool:
        return table in self.files

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self.files:
            raise KeyError(f"{self.location} has no table {table!r}")
        return self.files[table].read(self.spark)

    def has_files(self, table: str) -> bool:
        """Return whether the table exists; a plain folder may omit some declared tables."""
        if table not in self.files:
            return False
        parent, _, name = (
            self.files[table].folders.get(SOURCE_LABEL, "").rpartition("/")
        )
        return not name or Folder(self.spark, parent).holds(name)

    def has_written(self, table: str) -> bool:
        """Return whether the table has folders and all belong to this store, not its source."""
        folders = self.files[table].folders.values() if table in self else []
        return {path.startswith(f"{self.location}/tables/") for path in folders} == {
            True
        }

    def folders_since(
        self, previous: "Tables | None", table: str
    ) -> tuple[list[str], list[str]]:
        """Return the table's removed and added folders since the ``previous`` version."""
        previous_paths = (
            set(previous.files[table].folders.values()) if previous else set()
        )
        current_paths = set(self.files[table].folders.values())
        return sorted(previous_paths - current_paths), sorted(
            current_paths - previous_paths
        )

    def get(self, table: str, schema: str) -> DataFrame:
        """Return the table, or an empty DataFrame with ``schema`` if it does not exist yet."""
        return self.files.get(table, TableFiles(schema, {})).read(self.spark)

    def partitions(self, table: str, values: Iterable[str]) -> DataFrame:
        """Read the given partitions of a table without opening files in any other partition."""
        files = self.files[table]
        paths = [files.folders[value] for value in values if value in files.folders]
        return files.scan(self.spark, paths)

    def _newest_version(self) -> int:
        """Find the latest version by exponential search; commits are contiguous from 1, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self.commits.holds(get_commit_filename(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)
