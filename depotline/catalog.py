"""Registry of all views, analyses and jobs, used by the CLI and for SQL registration."""

from pyspark.sql import SparkSession

from depotline import nightly
from depotline.demand import (
    baselines,
    branch_forecast,
    dataset,
    evaluation,
    features,
    forecast,
    training,
    trend_season,
)
from depotline.inventory import balances, ledger, recipes
from depotline.maintenance import (
    audits,
    bucketing,
    date_dimension,
    imports,
    ledger_history,
    load_checks,
    order_history,
    order_totals,
    purges,
    repair,
)
from depotline.marts import company, fulfilment, production, purchasing, sales, stock
from depotline.masterdata import addresses, full_load, matching, partners, products
from depotline.numbering import documents, lookup
from depotline.posting import cycles, deliveries, orders, reservations
from depotline.posting import production as production_posting
from depotline.reports import (
    branch_extracts,
    dashboards,
    estimates,
    parametric,
    publishing,
    registers,
    row_security,
)
from depotline.snapshots import refresh
from depotline.sources.tables import Tables
from depotline.streaming import keyed_guard, summaries
from depotline.streaming import orders as order_streams
from depotline.streaming import stock as stock_streams

# Queries that are also exposed as SQL views. Defining a view does not read any data.
VIEWS = (
    sales.sales_line_detail,
    sales.shipment_line_detail,
    sales.product_sales_analysis,
    sales.customer_analysis,
    purchasing.purchase_line_detail,
    purchasing.supplier_performance,
    production.production_order_detail,
    stock.stock_status,
    stock.critical_stock,
    stock.stock_movement_detail,
    company.kpi_summary,
    company.operations_kpi,
    company.branch_summary,
    company.monthly_cash_flow,
    fulfilment.order_progress,
    registers.order_register,
    registers.order_line_register,
    registers.delivery_register,
    registers.shipment_line_register,
    registers.production_order_register,
    registers.production_postings,
    registers.partner_directory,
    registers.stock_register,
    registers.warehouse_stock_totals,
    registers.movement_register,
    registers.latest_stock_movements,
)

# Other read-only queries.
ANALYSES = (
    parametric.sales_report,
    parametric.period_comparison,
    parametric.supplier_delivery_report,
    parametric.low_stock_report,
    parametric.customer_rfm_report,
    parametric.production_performance_report,
    dashboards.order_status_funnel,
    dashboards.sales_waterfall,
    dashboards.stock_by_category_tree,
    dashboards.revenue_ranking,
    estimates.approx_customer_reach,
    estimates.approx_lead_time_quantiles,
    ledger.stock_card,
    ledger.month_end_stock,
    ledger.ledger_balance_reconciliation,
    recipes.bom_listing,
    recipes.recipe_levels,
    recipes.production_material_variance,
    recipes.material_shortages,
    documents.next_document_numbers,
    matching.match_feed_keys,
    audits.integrity_audit,
    audits.fulfilment_reconciliation,
    load_checks.table_row_counts,
    load_checks.yearly_row_counts,
    load_checks.yearly_sales_profile,
    load_checks.revenue_by_number_pattern,
    load_checks.product_order_coverage,
    features.demand_features,
    baselines.seasonal_baseline_forecast,
    baselines.baseline_forecast_metrics,
    branch_forecast.branch_demand_next_month,
    evaluation.demand_feature_importance,
)

# Jobs that write to a target store.
JOBS = (
    nightly.nightly_close,
    refresh.refresh_all_snapshots,
    refresh.snapshot_monthly_sales,
    refresh.snapshot_monthly_purchasing,
    refresh.snapshot_monthly_production,
    refresh.snapshot_product_performance,
    branch_extracts.branch_scoped_extracts,
    publishing.publish_reporting_catalog,
    row_security.branch_row_security,
    recipes.bom_explosion,
    balances.apply_stock_movements,
    balances.complete_inventory_grid,
    documents.backfill_document_numbers,
    documents.number_new_orders,
    lookup.document_number_lookup,
    orders.create_sales_orders,
    orders.create_purchase_orders,
    orders.add_sales_order_lines,
    orders.approve_orders,
    reservations.reserve_sales_orders,
    reservations.unreserve_sales_orders,
    deliveries.create_deliveries,
    deliveries.add_shipment_lines,
    deliveries.add_receipt_lines,
    deliveries.post_shipments,
    deliveries.post_goods_receipts,
    production_posting.create_production_orders,
    production_posting.advance_production_orders,
    production_posting.post_production_consumption,
    production_posting.post_production_output,
    production_posting.cancel_production_orders,
    cycles.sales_cycle,
    cycles.purchase_cycle,
    cycles.production_cycle,
    cycles.post_all_requests,
    full_load.load_master_data,
    partners.load_partners,
    partners.load_partner_roles,
    addresses.upsert_partner_addresses,
    addresses.resolve_address_districts,
    products.load_products,
    products.load_bom_lines,
    imports.import_source_tables,
    bucketing.bucket_order_tables,
    order_history.load_order_history,
    order_totals.recalculate_order_totals,
    date_dimension.build_date_dimension,
    purges.purge_order_years,
    purges.purge_test_documents,
    repair.repair_data_gaps,
    ledger_history.rebuild_ledger_history,
    dataset.export_demand_dataset,
    trend_season.trend_season_forecast,
    training.train_demand_model,
    forecast.demand_forecast,
    evaluation.demand_holdout_evaluation,
    evaluation.demand_cross_validation,
    stock_streams.stream_stock_balances,
    stock_streams.stream_negative_stock_guard,
    stock_streams.stream_critical_stock_alerts,
    order_streams.stream_document_numbers,
    order_streams.stream_snapshot_refresh,
    summaries.stream_summary_changes,
    keyed_guard.stream_movement_verdicts,
)

QUERIES = {query.__name__: query for query in (*VIEWS, *ANALYSES, *JOBS)}


def register_sql(spark: SparkSession, source: str) -> list[str]:
    """Register all views and report functions over ``source`` in the session.

    Returns the sorted names of the temporary views and report functions in the session catalog.
    """
    for view in VIEWS:
        view(spark, source)
    tables = Tables(spark, source)
    for report in parametric.REPORTS:
        report.register(tables)
    view_names = [
        table.name for table in spark.catalog.listTables() if table.isTemporary
    ]
    report_names = [report.name for report in parametric.REPORTS]
    return sorted(view_names + list(filter(spark.catalog.functionExists, report_names)))
