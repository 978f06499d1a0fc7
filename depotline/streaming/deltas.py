"""Incremental aggregate maintenance under updates and deletes, using signed rows.

A changed document emits its old rows with ``sign`` -1 (retractions) and its new rows with +1.
Adding both to the stored totals updates sums and counts without rescanning any other data.
"""

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotline.operators.grouping import stack
from depotline.operators.id_sets import IDS_PER_PAGE, among, id_set, outside
from depotline.sources.scratch import materialize, materialize_with_metrics
from depotline.sources.sizes import estimate_input_bytes
from depotline.sources.store import (
    Change,
    ReplacePartitions,
    ReplaceRanges,
    id_range_label,
)
from depotline.sources.tables import Tables
from depotline.streaming.changes import DELETE, ROW_KEYS

# Changes to an id range are spread over at most TASKS_PER_RANGE tasks, in blocks of IDS_PER_RUN ids.
TASKS_PER_RANGE, IDS_PER_RUN = 16, 4096

# Ranges averaging more files than this are compacted on the next write.
FILES_PER_RANGE = 48

# Each task writes one file per period, so target a minimum input size per task to limit small files.
BYTES_PER_WRITER = 2 * 1024 * 1024
MAX_WRITERS = 4096


class Replica:
    """A stream's replica of selected ``columns`` of a table, plus one batch of changes to it.

    Each row stores its latest change number, and deleted rows remain as tombstones, so duplicate
    and stale out-of-order changes have no effect. The last key column is the document id. The
    replica is partitioned by document id range; ``ranges`` holds those affected by the batch.

    Changes are merged with their documents' stored rows in one shuffle; other rows are just copied.
    """

    def __init__(
        self, state: Tables, table: str, columns: Sequence[str], batch_df: DataFrame
    ):
        self._state = state
        self._name = f"tracked_{table}"
        self._key = ROW_KEYS[table]
        self._document = self._key[-1]
        is_deleted = F.col("operation") == DELETE
        changes_df = batch_df.filter(F.isnotnull(f"{table}.{self._key[0]}"))
        changes_df = changes_df.select(
            "change_no", is_deleted.alias("is_deleted"), f"{table}.*"
        )
        self._arrived = changes_df.select(
            *self._key, "change_no", "is_deleted", *columns
        )
        # Range boundaries are page-aligned, so each page maps to exactly one range.
        ranges = F.collect_set(id_range_label(f"(page * {IDS_PER_PAGE})"))
        self._touched, metrics = materialize_with_metrics(
            id_set(changes_df, self._document), ranges=ranges
        )
        self.ranges = set(metrics["ranges"])
        versions_df = self._versions_of(
            self._stored(self.ranges), ["is_deleted", *columns]
        )
        self._versions = (
            materialize(versions_df) if self.ranges else versions_df.limit(0)
        )

    def signed_rows(self, *related: "Replica") -> DataFrame:
        """Return signed before and after rows for documents changed in this or a ``related`` table."""
        df = self._versions
        if changed_replicas := [replica for replica in related if replica.ranges]:
            stored_df = self._untouched(
                set().union(*(replica.ranges for replica in changed_replicas))
            )
            unchanged_df = among(
                stored_df,
                self._document,
                stack(replica._touched for replica in changed_replicas),
            )
            flags = {"is_stored": F.lit(True), "is_current": F.lit(True)}
            df = stack([df, unchanged_df.withColumns(flags)])
        signed_df = df.filter(~F.col("is_deleted")).withColumn(
            "sign", F.explode(F.lit([-1, 1]))
        )
        signed_df = signed_df.filter("if(sign < 0, is_stored, is_current)")
        return signed_df.drop("change_no", "is_deleted", "is_stored", "is_current")

    def all_rows(self) -> DataFrame:
        """Return the full table after applying the batch, excluding tombstones."""
        ranges = (
            self._state.files[self._name].folders if self._name in self._state else ()
        )
        return self._rows_after(ranges).filter(~F.col("is_deleted"))

    def changes(self) -> list[Change]:
        if not self.ranges:
            return []
        df = self._rows_after(self.ranges)
        if len(self._stored(self.ranges).inputFiles()) > FILES_PER_RANGE * len(
            self.ranges
        ):
            labelled_df = df.withColumn("part", id_range_label(self._document))
            df = labelled_df.hint("rebalance", "part").drop("part")
        return [ReplaceRanges(self._name, df, self._document)]

    def _versions_of(
        self, stored_df: DataFrame, value_columns: Sequence[str]
    ) -> DataFrame:
        """Return the affected documents' rows, each flagged ``is_stored``, ``is_current`` or both."""
        sides = {
            True: among(stored_df, self._document, self._touched),
            False: self._arrived,
        }
        combined_df = stack(
            df.withColumn("is_stored", F.lit(is_stored))
            for is_stored, df in sides.items()
        )
        salt = F.expr(f"pmod({self._key[0]} div {IDS_PER_RUN}, {TASKS_PER_RANGE})")
        salted_df = combined_df.withColumn(
            "lot", F.hash(id_range_label(self._document), salt)
        ).repartition("lot")
        latest_first = Window.partitionBy("lot", *self._key[::-1]).orderBy(
            *map(F.desc, ["change_no", "is_stored", *value_columns])
        )
        ranked_df = salted_df.withColumn(
            "is_current", F.row_number().over(latest_first) == 1
        )
        return ranked_df.filter("is_stored OR is_current").drop("lot")

    def _rows_after(self, ranges: Collection[str]) -> DataFrame:
        current_df = self._versions.filter("is_current").select(*self._arrived.columns)
        return current_df.unionByName(self._untouched(ranges))

    def _untouched(self, ranges: Collection[str]) -> DataFrame:
        stored_df = self._stored(ranges)
        return (
            outside(stored_df, self._document, self._touched)
            if self.ranges
            else stored_df
        )

    def _stored(self, ranges: Collection[str]) -> DataFrame:
        table_exists = self._name in self._state
        return (
            self._state.partitions(self._name, ranges)
            if table_exists
            else self._arrived.limit(0)
        )


class IncrementalAggregate:
    """Exact sums by ``period`` and ``keys``, partitioned by period and updated from ``signed_df``.

    The first of the ``measures`` counts a group's members, and the group is dropped when it reaches
    0. A month's group count is therefore its distinct key count. ``periods`` holds changed periods.
    """

    def __init__(
        self,
        state: Tables,
        table: str,
        signed_df: DataFrame,
        keys: Sequence[str],
        measures: Mapping[str, Column],
    ):
        self._state, self._table = state, table
        sums = signed_sums(signed_df, measures)
        delta_df = signed_df.groupBy("period", *keys).agg(*sums)
        self._rows, metrics = materialize_with_metrics(
            delta_df.filter(" OR ".join(f"{name} <> 0" for name in measures)),
            periods=F.collect_set("period"),
        )
        self.periods = set(metrics["periods"])
        if self.periods and table in state:
            combined_df = self._rows.union(state.partitions(table, self.periods))
            totals_df = combined_df.groupBy("period", *keys).agg(
                *sum_columns(combined_df, measures)
            )
            self._rows = materialize(totals_df.filter(F.col(next(iter(measures))) > 0))

    def rows(self, periods: Collection[str] = ()) -> DataFrame:
        """Return the post-batch aggregates for the changed periods and any additional ``periods``."""
        unchanged_periods = set(periods) - self.periods
        if not unchanged_periods or self._table not in self._state:
            return self._rows
        return self._rows.union(self._state.partitions(self._table, unchanged_periods))

    def changes(self) -> list[Change]:
        return replace_periods(self._table, self._rows, self.periods)


def signed_sums(signed_df: DataFrame, measures: Mapping[str, Column]) -> list[Column]:
    """Build a sign-weighted sum for each measure, treating null as 0 and true as 1."""
    dtypes = dict(
        signed_df.select(
            *(measure.alias(name) for name, measure in measures.items())
        ).dtypes
    )
    sums = []
    for name, measure in measures.items():
        is_decimal = dtypes[name].startswith("decimal")
        widened_type = (
            f"decimal(38,{dtypes[name].partition(',')[2]}" if is_decimal else "bigint"
        )
        value = F.coalesce(measure.cast(widened_type), F.lit(0))
        sums.append(
            F.sum(F.when(F.col("sign") > 0, value).otherwise(-value)).alias(name)
        )
    return sums


def sum_columns(df: DataFrame, names: Collection[str]) -> list[Column]:
    """Build a sum for each named column, preserving the column names and order of ``df``."""
    return [F.sum(name).alias(name) for name in df.columns if name in names]


def replace_periods(
    table: str, df: DataFrame, periods: Collection[str]
) -> list[Change]:
    """Return the changes that overwrite ``periods`` with ``df``, dropping periods left empty.

    The write needs no shuffle. Each period is fully replaced, so small files do not accumulate.
    """
    if not periods:
        return []
    num_writers = (
        min(math.ceil(estimate_input_bytes(df) / BYTES_PER_WRITER), MAX_WRITERS) or 1
    )
    return [
        ReplacePartitions(table, df.coalesce(num_writers), "period", emptied=periods)
    ]
