"""Repair known data gaps."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.dates import in_years, timestamp
from depotline.functions.numbers import coalesce_zero
from depotline.inventory.balances import BALANCES, missing_balances
from depotline.maintenance.date_dimension import (
    CALENDAR_TABLE,
    build_missing_calendar_rows,
)
from depotline.maintenance.load_checks import (
    get_product_order_counts,
    yearly_row_counts,
)
from depotline.maintenance.purges import (
    count_deletions,
    get_unique_records,
    exclude_years,
)
from depotline.operators.grouping import count_rows_per_frame, create_values_df
from depotline.plans.run_reports import log_report
from depotline.sources.schemas import conform_to_table
from depotline.sources.store import Append, Replace, Store, Upsert
from depotline.sources.tables import Tables

log = logging.getLogger(__name__)

# Default dates for production orders with a null start date.
DEFAULT_PRODUCTION_DATES = {
    "start_date": date(2024, 1, 15),
    "end_date": date(2024, 1, 29),
}

DELETION_STEPS = {
    "orders_deleted": "order_headers",
    "order_lines_deleted": "order_lines",
    "deliveries_deleted": "deliveries",
    "production_deleted": "production_orders",
    "movements_deleted": "stock_movements",
}


def repair_data_gaps(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    calendar_years: Sequence[int] = (2022, 2023),
    trial_years: Sequence[int] = (2025, 2026),
    sales_year: int = 2024,
) -> DataFrame:
    """Repair the tables in a single commit and return the affected row count for each step.

    The job adds ``calendar_years`` to the date dimension, deletes trial data dated in
    ``trial_years``, backfills dates for production orders with no start date, and adds placeholder
    addresses and empty balances. Active products with no orders in ``sales_year`` are reported in
    ``unsold_products`` but not modified. Post-repair yearly row counts are written to
    ``rows_after_repair``.
    """
    store = Store(spark, source, target)
    missing_days = build_missing_calendar_rows(
        store, create_values_df(spark, calendar_years, "year")
    )
    updated_partners = _with_placeholder_addresses(store)
    new_balances = missing_balances(store)
    unsold_products = get_product_order_counts(store, sales_year).filter("unsold")
    dfs_by_step = {
        "calendar_days": missing_days,
        "production_dated": store["production_orders"].filter(F.isnull("start_date")),
        "addresses_added": updated_partners.select(F.explode("addresses")),
        "balances_added": new_balances,
        "products_unsold": unsold_products,
    }
    before_dfs = {
        step: get_unique_records(store, table) for step, table in DELETION_STEPS.items()
    }

    store.commit(
        *(
            Replace(name, df)
            for name, df in _repair_documents(store, trial_years).items()
        ),
        Append(CALENDAR_TABLE, missing_days),
        Upsert("partners", updated_partners),
        Append(BALANCES, new_balances),
        Replace(
            "unsold_products",
            unsold_products.select("product_id", "sku", "product_name"),
        ),
    )
    store.commit(Replace("rows_after_repair", yearly_row_counts(spark, store.location)))
    log_report(
        log, "Rows per table and year after the repair", store["rows_after_repair"]
    )

    after_dfs = {
        step: get_unique_records(store, table) for step, table in DELETION_STEPS.items()
    }
    deletion_counts = count_deletions(before_dfs, after_dfs).select(
        "table_name", "deleted_rows"
    )
    return count_rows_per_frame(dfs_by_step, "step").union(deletion_counts)


def _repair_documents(
    tables: Tables, trial_years: Sequence[int]
) -> dict[str, DataFrame]:
    """Return the document tables with trial data removed and production dates backfilled."""
    retained_dfs = exclude_years(tables, trial_years)
    backfilled_dates = {
        name: F.when(F.isnull("start_date"), timestamp(default_date)).otherwise(
            F.col(name)
        )
        for name, default_date in DEFAULT_PRODUCTION_DATES.items()
    }
    return retained_dfs | {
        "deliveries": retained_dfs["deliveries"].filter(
            ~in_years("delivery_date", trial_years)
        ),
        "production_orders": retained_dfs["production_orders"].withColumns(
            backfilled_dates
        ),
    }


def _with_placeholder_addresses(tables: Tables) -> DataFrame:
    """Return partners with roles but no address, adding a primary placeholder address per role."""
    roles = F.array_distinct(F.array_compact("partner_roles.role_type"))
    needs_address = (coalesce_zero(F.array_size("addresses")) == 0) & (
        F.array_size(roles) > 0
    )
    partners = tables["partners"].filter(needs_address)
    return conform_to_table(
        partners, "partners", addresses=F.transform(roles, _build_placeholder_address)
    )


def _build_placeholder_address(role: Column) -> Column:
    address_type = F.when(role.isin("CUSTOMER", "SUPPLIER"), "HQ").otherwise("SHIPPING")
    return F.struct(
        address_type.alias("address_type"),
        F.lit(True).alias("is_primary"),
        F.format_string("Address pending (%s)", role).alias("line1"),
        *(
            F.lit(None).alias(name)
            for name in ("line2", "postal_code", "district_code")
        ),
    )
