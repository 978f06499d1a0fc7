"""Tests for report parameters, SQL access, sort order, approximations and branch isolation."""

import re
from collections import defaultdict

import pytest

from depotline.catalog import VIEWS
from depotline.functions.dates import LANGUAGE_CONFIG_KEY
from depotline.reports import parametric
from depotline.reports.branch_extracts import (
    branch_scoped_extracts,
    read_branch_extract,
)
from depotline.reports.estimates import (
    QUANTILES,
    approx_customer_reach,
    approx_lead_time_quantiles,
)
from depotline.reports.registers import latest_stock_movements
from tests.support import (
    as_dicts,
    assert_same_rows,
    select_sorted,
    get_physical_plan,
    read_tables,
    run_sql,
    session_settings,
)


@pytest.mark.parametrize(
    "report, column, descending",
    [
        (parametric.sales_report, "order_day", True),
        (parametric.period_comparison, "month", False),
        (parametric.supplier_delivery_report, "mean_lead_days", False),
        (parametric.low_stock_report, "on_hand_qty", False),
        (parametric.customer_rfm_report, "revenue", True),
        (parametric.production_performance_report, "completion_pct", False),
    ],
)
def test_ordered_option_sorts_report_rows(spark, sample, report, column, descending):
    rows = as_dicts(report(spark, sample, ordered=True))
    values = [row[column] for row in rows if row[column] is not None]
    assert len(values) > 10 and values == sorted(values, reverse=descending)


def test_month_names_use_session_language(spark, sample):
    with session_settings(spark, {LANGUAGE_CONFIG_KEY: "tr"}):
        month_names = dict(
            select_sorted(
                parametric.period_comparison(spark, sample), "month", "month_name"
            )
        )
    assert (month_names[2], month_names[12]) == ("Şubat", "Aralık")
    with session_settings(spark, {LANGUAGE_CONFIG_KEY: "xx"}), pytest.raises(
        ValueError, match="xx"
    ):
        parametric.period_comparison(spark, sample)


def test_filters_use_session_collation(spark, rough):
    expected = as_dicts(parametric.sales_report(spark, rough, category="Twin"))
    unnormalized_filters = {"branch": "vel-001 ", "category": "TWİN"}
    assert (
        expected
        and parametric.sales_report(spark, rough, **unnormalized_filters).isEmpty()
    )
    with session_settings(spark, {parametric.COLLATION_SETTING: "tr_CI_RTRIM"}):
        assert_same_rows(
            as_dicts(parametric.sales_report(spark, rough, **unnormalized_filters)),
            expected,
        )


def test_latest_movements_cutoff_is_pushed_down_to_file_scan(spark, sample):
    plan = get_physical_plan(latest_stock_movements(spark, sample))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(movement_date", plan)


def test_views_use_only_equi_joins_and_no_python_udfs(
    spark, sample, check_each, as_if_large
):
    def check(view, _target):
        plan = view(spark, sample)._jdf.queryExecution().sparkPlan().toString()
        assert not re.search("Cartesian|NestedLoop|Broadcast|Python|Arrow", plan)

    check_each(VIEWS, check)


def test_date_range_is_pushed_down_to_file_scan(spark, sample):
    plan = parametric.sales_report(spark, sample)._jdf.queryExecution().sparkPlan()
    leaves = plan.collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    pushed_filters = " ".join(scan.metadata().apply("PushedFilters") for scan in scans)
    assert (
        "GreaterThanOrEqual(order_date" in pushed_filters
        and "LessThan(order_date" in pushed_filters
    )


@pytest.mark.parametrize("data", ["rough", "sample"])
def test_approx_customer_reach_is_close_to_exact_counts(spark, request, data):
    source = request.getfixturevalue(data)
    exact_table = run_sql(
        source,
        """
        SELECT code, period, count(DISTINCT order_id) AS orders,
               count(DISTINCT partner_id) AS customers, count(DISTINCT product_id) AS products
        FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), year(order_date)::TEXT, 'all'])
                            AS period
              FROM order_headers WHERE order_type = 'SO' AND status <> 'CANCELLED')
        JOIN lookups ON lookup_id = branch_id AND kind = 'BRANCH'
        LEFT JOIN order_lines USING (order_id)
        GROUP BY ALL
        """,
    )
    approx_df = approx_customer_reach(spark, source)
    exact_counts = select_sorted(exact_table.to_pylist(), *exact_table.column_names)
    for actual, expected in zip(
        select_sorted(approx_df, *approx_df.columns), exact_counts, strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


@pytest.mark.parametrize("data", ["rough", "sample"])
def test_lead_time_quantiles_are_within_rank_error_bound(spark, request, data):
    source = request.getfixturevalue(data)
    lead_times_by_key = defaultdict(list)
    statement = """
        SELECT delivery_type, code, year(order_date), delivery_date::DATE - order_date::DATE
        FROM deliveries JOIN order_headers USING (order_id)
        JOIN lookups ON lookup_id = branch_id AND kind = 'BRANCH'
        WHERE deliveries.status = 'POSTED'
    """
    for row in run_sql(source, statement).to_pylist():
        *key, days = row.values()
        lead_times_by_key[tuple(key)].append(days)
    for row in as_dicts(approx_lead_time_quantiles(spark, source)):
        lead_times = lead_times_by_key.pop(
            (row["delivery_type"], row["branch_code"], row["year"])
        )
        assert row["delivery_count"] == len(lead_times)
        assert (row["min_days"], row["max_days"]) == (min(lead_times), max(lead_times))
        for column, quantile in QUANTILES.items():
            assert row[column] in lead_times
            assert sum(days < row[column] for days in lead_times) <= (
                quantile + 0.005
            ) * len(lead_times)
            assert sum(days <= row[column] for days in lead_times) >= (
                quantile - 0.005
            ) * len(lead_times)
    assert not lead_times_by_key


def test_branch_reads_only_its_partition_of_latest_extract(
    spark, sample, rough, target
):
    branch_scoped_extracts(spark, sample, target)
    branch_scoped_extracts(spark, rough, target)
    orders = read_tables(rough)["order_headers"]
    for branch_code, branch_id in {"VEL-001": 1, "A/B=%*": 3, "TAS-001": -1}.items():
        extract_df = read_branch_extract(spark, target, branch_code, "order_headers")
        branch_orders = [order for order in orders if order["branch_id"] == branch_id]
        assert_same_rows(as_dicts(extract_df), branch_orders)
        assert len(
            {file.rpartition("/")[0] for file in extract_df.inputFiles()}
        ) == bool(branch_orders)
