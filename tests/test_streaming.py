"""Tests that streaming results do not depend on micro-batch boundaries or restarts."""

import os
import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from depotline.maintenance.ledger_history import rebuild_ledger_history
from depotline.maintenance.purges import purge_test_documents
from depotline.sources.scratch import get_checkpoint_dir
from depotline.sources.store import Store
from depotline.streaming.keyed_guard import read_stock_state, stream_movement_verdicts
from depotline.streaming.orders import stream_document_numbers, stream_snapshot_refresh
from depotline.streaming.runner import StreamConfig
from depotline.streaming.stock import (
    stream_critical_stock_alerts,
    stream_negative_stock_guard,
    stream_stock_balances,
)
from tests.support import (
    Rows,
    as_dicts,
    assert_declared_types,
    assert_same_rows,
    select_sorted,
    read_tables,
    read_stored_rows,
    write_rows,
    write_tables,
)

STREAMED_TABLES = {
    stream_stock_balances: "stock_movements",
    stream_critical_stock_alerts: "stock_movements",
    stream_document_numbers: "order_headers",
    stream_snapshot_refresh: "order_lines",
}


def write_feed_files(feed_dir: Path, table: str, *batches: Rows) -> StreamConfig:
    """Add one Parquet file per batch to the feed directory, with increasing modification times."""
    for rows in batches:
        file_index = len(list(feed_dir.glob("*.parquet")))
        path = feed_dir / f"{file_index}.parquet"
        write_rows(path, table, rows)
        os.utime(path, (1_700_000_000 + file_index,) * 2)
    return StreamConfig(str(feed_dir), files_per_batch=1)


def split_into_thirds(rows: Rows) -> list[Rows]:
    size = len(rows) // 3 + 1
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def make_micro_batches(source: str, table: str) -> list[Rows]:
    """Return three batches in a valid arrival order; for movements, the last repeats some of the first."""
    rows = read_tables(source)[table]
    if table == "order_headers":
        return split_into_thirds(
            sorted(rows, key=lambda row: (row["created_at"], row["order_id"]))
        )
    if table == "order_lines":
        return split_into_thirds(random.Random(1).sample(rows, len(rows)))
    first, second, third = split_into_thirds(
        sorted(rows, key=lambda row: row["movement_id"])
    )
    return [first[::-1], second, third + first[::3]]


@pytest.fixture
def run_with_a_stop(spark, monkeypatch):
    """Fail a job after its second commit and restart it, so Spark replays the uncheckpointed batch."""
    original_commit = Store.commit

    def commit_then_fail(store, *changes, **options):
        original_commit(store, *changes, **options)
        if store.version == 2:
            raise ConnectionError("stopped for the test")

    def run(job, source: str, target: str, table: str):
        feed = write_feed_files(
            Path(f"{target}-feed"), table, *make_micro_batches(source, table)
        )
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            job(spark, source, target, feed=feed)
        return job(spark, source, target, feed=feed)

    monkeypatch.setattr(Store, "commit", commit_then_fail)
    return run


def assert_stock_guard_matches_serial(spark, result, source: str, target: str) -> None:
    movements = {
        row["movement_id"]: row for row in read_tables(source)["stock_movements"]
    }
    initial_state = {
        "on_hand_qty": 0,
        "accepted_count": 0,
        "refused_count": 0,
        "first_refused_id": None,
    }
    state_by_key = defaultdict(initial_state.copy)
    accepted = []
    refused = []
    for movement_id, movement in sorted(movements.items()):
        state = state_by_key[movement["warehouse_id"], movement["product_id"]]
        state.update(
            warehouse_id=movement["warehouse_id"], product_id=movement["product_id"]
        )
        qty_after = (
            state["on_hand_qty"]
            + (movement["qty_in"] or 0)
            - (movement["qty_out"] or 0)
        )
        if qty_after >= 0:
            state.update(
                on_hand_qty=qty_after, accepted_count=state["accepted_count"] + 1
            )
            accepted.append(movement)
        else:
            state["refused_count"] += 1
            state["first_refused_id"] = state["first_refused_id"] or movement_id
            refused.append(movement)
    assert_declared_types(stream_negative_stock_guard, result)
    assert_same_rows(as_dicts(result), list(state_by_key.values()))
    assert_same_rows(read_stored_rows(spark, target, "guarded_ledger"), accepted)
    assert_same_rows(read_stored_rows(spark, target, "refused_movements"), refused)


def test_stock_guard_matches_serial_processing_on_backlog(spark, sample, target):
    result = stream_negative_stock_guard(spark, sample, target)
    assert_stock_guard_matches_serial(spark, result, sample, target)


def test_stock_guard_skips_duplicates_of_refused_movements(
    spark, rough, target, as_if_large, run_with_a_stop
):
    result = run_with_a_stop(
        stream_negative_stock_guard, rough, target, "stock_movements"
    )
    assert_stock_guard_matches_serial(spark, result, rough, target)


@pytest.mark.parametrize("job", [stream_stock_balances, stream_snapshot_refresh])
def test_missing_source_raises(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="has no table"):
        job(spark, str(tmp_path / "nowhere"))


def test_micro_batches_clean_up_intermediate_results(spark, tmp_path, target):
    batches = [
        [{"movement_id": movement_id, "qty_in": 1}, {"qty_in": 1}]
        for movement_id in range(1, 7)
    ]
    feed = write_feed_files(tmp_path / "feed", "stock_movements", *batches)
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    scratch_pattern = f"**/depotline-{spark.sparkContext.applicationId}/*"
    paths_before = set(checkpoint_dir.glob(scratch_pattern))
    result = stream_stock_balances(spark, str(tmp_path), target, feed=feed)
    assert as_dicts(result)[0]["on_hand_qty"] == len(batches)
    assert set(checkpoint_dir.glob(scratch_pattern)) == paths_before


def assert_guarded_stock_matches_serial(
    spark, result, source: str, target: str
) -> None:
    movements = {
        row["movement_id"]: row for row in read_tables(source)["stock_movements"]
    }
    state_by_key, verdicts = {}, []
    for movement_id, movement in sorted(movements.items()):
        key = movement["warehouse_id"], movement["product_id"]
        qty_before = state_by_key.get(key, {}).get("on_hand_qty", 0)
        qty_after = qty_before + (movement["qty_in"] or 0) - (movement["qty_out"] or 0)
        verdict = {
            "accepted": qty_after >= 0,
            "on_hand_qty": qty_after if qty_after >= 0 else qty_before,
        }
        state_by_key[key] = movement | verdict | {"last_movement_id": movement_id}
        verdicts.append(state_by_key[key])
    assert_declared_types(stream_movement_verdicts, result)
    assert_same_rows(as_dicts(result), verdicts)
    assert_same_rows(
        as_dicts(read_stock_state(spark, target)), list(state_by_key.values())
    )


def test_keyed_state_survives_restart_and_batch_writes_only_updated_keys(
    spark, rough, tmp_path
):
    first, second, third = make_micro_batches(rough, "stock_movements")
    late_batch = [first[0] | {"movement_id": 10**9}, *first[1:20]]
    target = str(tmp_path / "guard")
    for batches in ([first, second], [third, late_batch]):
        feed = write_feed_files(tmp_path / "feed", "stock_movements", *batches)
        result = stream_movement_verdicts(spark, rough, target, feed=feed)
        # Delete the last commit log entry to force the restarted stream to replay that batch.
        if third not in batches:
            for commit_file in Path(target, "streams/movement_verdicts/commits").glob(
                "*1*"
            ):
                commit_file.unlink()
    combined_source = write_tables(
        tmp_path / "all", stock_movements=[*first, *second, *third, *late_batch]
    )
    assert_guarded_stock_matches_serial(spark, result, combined_source, target)
    change_feed_reader = spark.read.format("statestore").options(
        readChangeFeed=True, changeStartBatchId=3
    )
    assert change_feed_reader.load(f"{target}/streams/movement_verdicts").count() == 1


def test_keyed_guard_processes_backlog_in_bounded_batches(
    spark, rough, tmp_path, target
):
    first_batch, *_ = make_micro_batches(rough, "stock_movements")
    stream_movement_verdicts(
        spark, write_tables(tmp_path, stock_movements=first_batch), target
    )
    result = stream_movement_verdicts(spark, rough, target, batch_size=len(first_batch))
    assert_guarded_stock_matches_serial(spark, result, rough, target)
    assert (
        len(list(Path(target, "streams/movement_verdicts/commits").glob("[0-9]"))) == 3
    )


def test_state_store_entries_are_bounded_by_shard_count(
    spark, monkeypatch, rough, target
):
    monkeypatch.setattr("depotline.streaming.keyed_guard.SHARDS", 3)
    first_batch, *_ = make_micro_batches(rough, "stock_movements")
    result = stream_movement_verdicts(spark, rough, target, batch_size=len(first_batch))
    assert_guarded_stock_matches_serial(spark, result, rough, target)
    state_store_df = spark.read.format("statestore").load(
        f"{target}/streams/movement_verdicts"
    )
    assert state_store_df.count() == 3 < read_stock_state(spark, target).count()


def test_null_zero_and_large_ids_do_not_collide_within_a_shard(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("depotline.streaming.keyed_guard.SHARDS", 1)
    product_ids = [None, 0, 2**60, 2**60 + 1]
    movements = [
        {"product_id": product_id, "qty_in": 1} for product_id in product_ids * 2
    ]
    result = stream_movement_verdicts(
        spark, write_tables(tmp_path, stock_movements=movements)
    )
    assert select_sorted(result, "product_id", "on_hand_qty") == [
        (p, n) for p in product_ids for n in (1, 2)
    ]


def test_keyed_guard_returns_no_rows_for_empty_ledger(spark, empty):
    assert stream_movement_verdicts(spark, empty).count() == 0
