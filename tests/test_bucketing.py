"""Bucketed order tables join without a shuffle and give the same results as unbucketed tables."""

from depotline.maintenance.bucketing import ORDER_TABLES, bucket_order_tables
from depotline.marts.fulfilment import order_progress
from depotline.plans.plain_sql import get_duckdb_sql
from depotline.sources.store import Append, Store
from depotline.sources.tables import Tables
from tests.support import assert_matches_sql, select_sorted, read_tables, write_tables


def test_append_drops_bucketing_only_for_modified_table(spark, rough, tmp_path, target):
    tables = read_tables(rough)
    initial_lines = tables["order_lines"][::2]
    late_lines = tables["order_lines"][1::2]
    initial_source = write_tables(
        tmp_path / "begun", **tables | {"order_lines": initial_lines}
    )
    bucket_order_tables(spark, initial_source, target)
    store = Store(spark, initial_source, target)
    late_tables = Tables(spark, write_tables(tmp_path / "late", order_lines=late_lines))
    store.commit(Append("order_lines", late_tables["order_lines"]))
    assert [bool(store.files[name].buckets) for name in ORDER_TABLES] == [
        True,
        False,
        True,
    ]
    assert_matches_sql(
        order_progress(spark, target), rough, get_duckdb_sql(order_progress)
    )


def test_skewed_table_stays_unbucketed_to_allow_skew_join_splitting(spark, tmp_path):
    lines = [{"order_id": i if i % 3 else 0} for i in range(900)]
    source = write_tables(tmp_path, order_headers=[{}] * 900, order_lines=lines)
    layout_df = bucket_order_tables(spark, source, buckets=20, harmless_rows=100)
    assert select_sorted(layout_df.filter("NOT is_bucketed"), "table_name") == [
        ("order_lines",)
    ]
