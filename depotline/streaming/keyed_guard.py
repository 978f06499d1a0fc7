"""Stateful streaming version of the negative-stock guard, for a steady flow of small batches.

(warehouse, product) pairs are hashed into shards, each with one entry in Spark's state store. A
Python UDF call costs as much as processing thousands of movements, so it is made per shard rather
than per pair. A batch reads and writes only the affected entries, at 40 bytes per pair they contain,
and no table is rewritten. Each entry also stores the last movement id per pair, a high-water mark
that deduplicates redelivered movements without tracking any other ids.

The trade-off is that one task loads all of a shard's movements in a batch, at about 120 bytes each.
``batch_size`` and the feed's ``files_per_batch`` bound that volume. For backlogs,
:func:`depotline.streaming.stock.stream_negative_stock_guard` spreads the same work over all tasks.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from depotline.functions.numbers import from_thousandths, to_thousandths
from depotline.operators.slices import split_into_id_ranges
from depotline.plans.facts import BALANCE_KEY, net_quantity
from depotline.sources.files import read_files
from depotline.sources.folders import Folder
from depotline.sources.schemas import SCHEMAS, get_schema_ddl
from depotline.sources.scratch import new_scratch_path
from depotline.sources.tables import Tables
from depotline.streaming.runner import (
    BACKLOG_CONFIG,
    StreamConfig,
    read_file_stream,
    run_streaming_query,
)

LEDGER_TABLE = "stock_movements"
BATCH_SIZE = 5_000_000
VERDICTS_PER_FRAME = 10_000
VERDICTS_TABLE = "movement_verdicts"
_CHECKPOINT_PATH = f"streams/{VERDICTS_TABLE}"

# Changing the shard count invalidates existing checkpoints.
SHARDS = 4096

# Nulls would make pandas cast ids to float, so they are zero-filled and tracked in the ``nulls``
# bitmask. A shard's state entry packs the ``_STATE_COLUMNS`` of each pair as 64-bit integers.
_STATE_KEY = ["nulls", *BALANCE_KEY]
_STATE_COLUMNS = [*_STATE_KEY, "last_movement_id", "stock"]


def stream_movement_verdicts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    feed: StreamConfig = BACKLOG_CONFIG,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Accept or reject each incoming movement and report the resulting on-hand quantity.

    Stock starts at 0, and a movement that would make it negative is permanently rejected. Across
    batches, a pair's movements must first arrive in id order; a lower id is treated as a duplicate.
    Without a feed folder, the ledger at ``source`` is replayed in batches of about ``batch_size``,
    resuming where the last run stopped. Returns all verdicts so far, which are stored as Parquet
    files in ``<target>/movement_verdicts``.
    """
    root = Folder(spark, target or new_scratch_path(spark, "guard"))
    input_path = feed.folder or f"{root.path}/arrivals"
    output_path = f"{root.path}/{VERDICTS_TABLE}"

    def run_query() -> DataFrame:
        verdicts_df = validate_movements(
            read_file_stream(spark, input_path, SCHEMAS[LEDGER_TABLE].ddl, feed)
        )
        writer = verdicts_df.writeStream.format("parquet").option("path", output_path)
        run_streaming_query(writer, f"{root.path}/{_CHECKPOINT_PATH}", feed)
        return read_files(spark, [output_path], get_schema_ddl(verdicts_df), "parquet")

    if feed.folder:
        return run_query()
    if feed != BACKLOG_CONFIG:
        raise ValueError("an interval or a number of files needs a folder to watch")
    backlog_df = Tables(spark, source)[LEDGER_TABLE].select(
        "movement_id", *BALANCE_KEY, "qty_in", "qty_out"
    )
    if root.holds(VERDICTS_TABLE):
        last_id = run_query().agg(F.max("movement_id")).scalar()
        backlog_df = backlog_df.where(
            F.isnull(last_id) | (F.col("movement_id") > last_id)
        )
    for batch_df in split_into_id_ranges(backlog_df, "movement_id", batch_size):
        batch_df.write.mode("append").parquet(input_path)
        verdicts_df = run_query()
    return verdicts_df


def validate_movements(movements_df: DataFrame) -> DataFrame:
    """Return the ``accepted`` flag and resulting ``on_hand_qty`` for each movement in a stream."""

    def process_shard(
        _shard: tuple[int], pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        # A state row sorts by its last movement id, ahead of any duplicate of that movement.
        state_rows = np.frombuffer(state.get[0] if state.exists else b"", "<i8")
        state_rows = state_rows.reshape(-1, len(_STATE_COLUMNS))
        input_arrays = (
            np.column_stack([pdf[name] for name in columns]) for pdf in pdfs
        )
        rows = np.concatenate([state_rows, *input_arrays])
        sort_order = np.lexsort(rows.T[-2::-1])
        rows = rows[sort_order]
        state_idx = np.flatnonzero(sort_order < len(state_rows))

        differs_from_prev = rows[1:, :-1] != rows[:-1, :-1]
        is_pair_boundary = differs_from_prev[:, :-1].any(axis=1)
        pair_ids = np.r_[0, is_pair_boundary.cumsum()]
        next_state = rows[np.r_[is_pair_boundary, True]]
        first_new_idx, opening_stock = np.zeros((2, len(next_state)), np.int64)
        first_new_idx[pair_ids[state_idx]], opening_stock[pair_ids[state_idx]] = (
            state_idx + 1,
            rows[state_idx, -1],
        )
        is_new = np.r_[True, differs_from_prev.any(axis=1)] & (
            np.arange(len(rows)) >= first_new_idx[pair_ids]
        )

        new_idx = np.flatnonzero(is_new)
        stock_by_pair = opening_stock.tolist()
        for start in range(0, len(new_idx), VERDICTS_PER_FRAME):
            chunk_idx = new_idx[start : start + VERDICTS_PER_FRAME]
            accepted = []
            running_stock = []
            for pair_id, net_qty in zip(
                pair_ids[chunk_idx].tolist(), rows[chunk_idx, -1].tolist()
            ):
                accepted.append(stock_by_pair[pair_id] + net_qty >= 0)
                stock_by_pair[pair_id] += net_qty * accepted[-1]
                running_stock.append(stock_by_pair[pair_id])
            if chunk_idx[-1] == new_idx[-1]:
                next_state[:, -1] = stock_by_pair
                state.update((next_state.astype("<i8").tobytes(),))
            verdicts = {
                "accepted": np.array(accepted),
                "stock": np.array(running_stock, np.int64),
            }
            yield pd.DataFrame(dict(zip(columns, rows[chunk_idx, :-1].T)) | verdicts)

    columns = [*_STATE_KEY, "movement_id", "net"]
    encoded_df = movements_df.select(
        F.pmod(F.xxhash64(*BALANCE_KEY), F.lit(SHARDS)).alias("shard"),
        sum(
            F.isnull(name).cast("long") * 2**bit for bit, name in enumerate(BALANCE_KEY)
        ).alias("nulls"),
        *(F.zeroifnull(name).alias(name) for name in BALANCE_KEY),
        "movement_id",
        to_thousandths(net_quantity()).alias("net"),
    )
    verdicts_df = encoded_df.groupBy("shard").applyInPandasWithState(
        process_shard,
        ", ".join(f"{name} long" for name in columns[:-1])
        + ", accepted boolean, stock long",
        "accounts binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return verdicts_df.select(
        "movement_id", *_decode_balance_key(), "accepted", _on_hand_qty()
    )


def read_stock_state(spark: SparkSession, target: str) -> DataFrame:
    """Read each pair's stock and last movement id directly from the stream's state store."""

    def decode_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch["accounts"].to_pylist()), "<i8")
            yield pa.record_batch(
                list(values.reshape(-1, len(_STATE_COLUMNS)).T), _STATE_COLUMNS
            )

    state_df = spark.read.format("statestore").load(f"{target}/{_CHECKPOINT_PATH}")
    balances_df = state_df.select("value.groupState.accounts").mapInArrow(
        decode_state, ", ".join(f"{name} long" for name in _STATE_COLUMNS)
    )
    return balances_df.select(
        *_decode_balance_key(), "last_movement_id", _on_hand_qty()
    )


def _decode_balance_key() -> list[Column]:
    return [
        F.when(F.getbit("nulls", F.lit(bit)) == 0, F.col(name)).alias(name)
        for bit, name in enumerate(BALANCE_KEY)
    ]


def _on_hand_qty() -> Column:
    return from_thousandths("stock").alias("on_hand_qty")
