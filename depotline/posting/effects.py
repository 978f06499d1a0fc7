"""Build the table inserts and updates that result from accepted requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.functions.dates import timestamp
from depotline.functions.numbers import coalesce_zero
from depotline.inventory.balances import (
    BALANCES,
    NEVER_UPDATED,
    POSTED_KEY,
    POSTED_MOVEMENTS,
)
from depotline.operators.first_fit import first_fit
from depotline.operators.grouping import upsert_rows
from depotline.operators.running import with_new_ids
from depotline.plans.facts import BALANCE_KEY, net_quantity
from depotline.posting.context import (
    STOCK_KEY,
    business_date,
    requested_delivery_type,
    with_balance,
)
from depotline.posting.flows import PURCHASING, SALES, by_flow
from depotline.posting.rules import is_type
from depotline.sources.schemas import conform_to_table
from depotline.sources.scratch import materialize, materialize_all
from depotline.sources.store import Append, Change, Upsert
from depotline.sources.tables import Tables

# Sentinel quantity that exceeds any possible inventory balance.
UNLIMITED_STOCK = 9 * 10**15


def build_new_orders(requests: DataFrame, *extra_cols: Column) -> DataFrame:
    is_purchase = is_type(PURCHASING.create_order)
    return conform_to_table(
        requests,
        "order_headers",
        *extra_cols,
        order_id="new_id",
        order_type=by_flow(lambda flow: flow.order_type),
        order_number="doc_number",
        order_date=business_date(),
        expected_delivery_date=F.when(is_purchase, F.col("expected_delivery_date")),
        status=F.lit("DRAFT"),
        total_amount=F.lit(0),
        created_at="requested_at",
    )


def build_new_order_lines(requests: DataFrame, *extra_cols: Column) -> DataFrame:
    return conform_to_table(
        requests,
        "order_lines",
        *extra_cols,
        order_line_id="new_id",
        total_price=F.round(F.col("quantity") * F.col("unit_price"), 4),
        fulfilled_quantity=F.lit(0),
    )


def shipment_customer() -> Column:
    return F.when(is_type(SALES.create_delivery), F.col("order_partner_id"))


def build_new_deliveries(requests: DataFrame, *extra_cols: Column) -> DataFrame:
    return conform_to_table(
        requests,
        "deliveries",
        *extra_cols,
        delivery_id="new_id",
        delivery_type=requested_delivery_type(),
        delivery_number="doc_number",
        customer_partner_id=shipment_customer(),
        carrier_partner_id=F.when(is_type(SALES.create_delivery), F.col("partner_id")),
        delivery_date=business_date(),
        status=F.lit("DRAFT"),
        created_at="requested_at",
        delivery_lines=F.array(),
    )


def build_new_production_orders(requests: DataFrame, *extra_cols: Column) -> DataFrame:
    return conform_to_table(
        requests,
        "production_orders",
        *extra_cols,
        production_order_id="new_id",
        order_number="doc_number",
        planned_quantity="quantity",
        produced_quantity=F.lit(0),
        source_warehouse_id="warehouse_id",
        status=F.lit("DRAFT"),
        created_at="requested_at",
    )


def set_when(value: Column, condition: Column | bool = True) -> Column:
    """Build an update for :func:`apply_updates` that sets ``value`` where ``condition`` holds.

    The new value may be null.
    """
    return F.when(F.lit(condition), F.struct("request_id", value.alias("value")))


def apply_updates(
    df: DataFrame, accepted_requests: DataFrame, key: str, **updates: Column
) -> DataFrame:
    """Return the rows whose id matches ``key`` in an accepted request, with the updates applied.

    For each column, the latest request that sets it takes precedence.
    """
    id_col, dtypes = df.columns[0], dict(df.dtypes)
    latest_updates = accepted_requests.groupBy(F.col(key).alias(id_col)).agg(
        *(F.max(value).alias(f"last_{name}") for name, value in updates.items())
    )
    updated_cols = {
        name: F.when(F.isnull(f"last_{name}"), F.col(name)).otherwise(
            F.col(f"last_{name}.value").cast(dtypes[name])
        )
        for name in updates
    }
    return df.join(latest_updates, id_col).withColumns(updated_cols).select(*df.columns)


def append_delivery_entries(
    deliveries: DataFrame, accepted_requests: DataFrame
) -> DataFrame:
    """Append new entries to ``delivery_lines`` and return only the affected deliveries."""
    entry = F.struct("line_no", "order_line_no", "quantity")
    new_entries = accepted_requests.groupBy("delivery_id").agg(
        F.sort_array(F.collect_list(entry)).alias("added")
    )
    all_entries = F.concat(F.coalesce("delivery_lines", F.array()), "added")
    return conform_to_table(
        deliveries.join(new_entries, "delivery_id"),
        "deliveries",
        delivery_lines=all_entries,
    )


def update_fulfilled_quantities(
    order_lines: DataFrame, posted_entries: DataFrame
) -> DataFrame:
    """Add posted quantities to ``fulfilled_quantity`` and return only the affected order lines."""
    posted_totals = posted_entries.groupBy("order_line_id").agg(
        F.sum("entry_qty").alias("posted_qty")
    )
    fulfilled_qty = coalesce_zero("fulfilled_quantity") + F.col("posted_qty")
    delivered_lines = order_lines.join(posted_totals, "order_line_id")
    return conform_to_table(
        delivered_lines, "order_lines", fulfilled_quantity=fulfilled_qty
    )


def update_reservations(balances: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the affected balances with ``reserved_qty`` set to the latest ``reserved_after``."""
    latest_reservations = changes.groupBy(*STOCK_KEY).agg(
        F.max_by("reserved_after", "request_id")
    )
    changed_balances = balances.join(
        latest_reservations.toDF(*BALANCE_KEY, "reserved_after"), BALANCE_KEY
    )
    return conform_to_table(
        changed_balances, "inventory_balances", reserved_qty="reserved_after"
    )


def build_stock_moves(
    df: DataFrame, quantity_col: str, is_outflow: Column, **overrides: Column | str
) -> DataFrame:
    """Build stock ledger rows without movement ids, keeping ``request_id`` and ``entry_no``."""
    quantity = F.col(quantity_col)
    return conform_to_table(
        df,
        "stock_movements",
        F.col("request_id"),
        F.col("entry_no"),
        **dict(zip(BALANCE_KEY, STOCK_KEY)),
        qty_in=F.when(is_outflow, 0).otherwise(quantity),
        qty_out=F.when(is_outflow, quantity).otherwise(0),
        movement_date=business_date(),
        created_at="requested_at",
        **overrides,
    )


def assign_movement_ids(tables: Tables, moves: DataFrame) -> DataFrame:
    """Assign the next available movement ids in posting order."""
    ledger = tables["stock_movements"]
    moves_with_ids = with_new_ids(moves, ["request_id", "entry_no"], "new_id", ledger)
    return conform_to_table(moves_with_ids, "stock_movements", movement_id="new_id")


def apply_moves_to_balances(balances: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the balances updated or created by ``moves``; older pending movements stay pending."""
    deltas = moves.groupBy(*BALANCE_KEY).agg(F.sum(net_quantity()).alias("delta"))
    return conform_to_table(
        deltas.join(balances, BALANCE_KEY, "left"),
        BALANCES,
        on_hand_qty=coalesce_zero("on_hand_qty") + F.col("delta"),
        reserved_qty=F.when(F.isnull("updated_at"), 0).otherwise(F.col("reserved_qty")),
        updated_at=F.coalesce("updated_at", timestamp(NEVER_UPDATED)),
    )


def build_stock_changes(
    tables: Tables, moves: DataFrame, reservations: DataFrame | None = None
) -> list[Change]:
    """Build the changes that append moves to the ledger, mark them posted and upsert balances.

    ``reservations`` contains the ``held_qty`` of accepted requests: positive to reserve stock,
    negative to release it.
    """
    movements = materialize(assign_movement_ids(tables, moves))
    changed_balances = apply_moves_to_balances(tables[BALANCES], movements)
    if reservations is not None:
        changed_balances, replayed = materialize_all(
            changed_balances, _replay_reservations(reservations, tables[BALANCES])
        )
        reserved_balances = update_reservations(
            upsert_rows(tables[BALANCES], changed_balances, BALANCE_KEY), replayed
        )
        changed_balances = upsert_rows(changed_balances, reserved_balances, BALANCE_KEY)
    return [
        Append("stock_movements", movements),
        Append(POSTED_MOVEMENTS, movements.select(*POSTED_KEY)),
        Upsert(BALANCES, changed_balances),
    ]


def _replay_reservations(reservations: DataFrame, balances: DataFrame) -> DataFrame:
    """Add ``reserved_after``, which depends on request order because it is floored at 0."""
    return first_fit(
        with_balance(reservations, balances),
        STOCK_KEY,
        "request_id",
        on_hand=F.lit(UNLIMITED_STOCK),
        reserved=F.col("reserved_qty"),
        take=F.lit(0),
        hold=F.col("held_qty"),
    )
