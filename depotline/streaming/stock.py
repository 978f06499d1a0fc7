"""Streaming jobs over the stock ledger. Each starts from zero stock and counts every movement once.

Rejections and alerts cannot be retracted. The guard and alert streams therefore raise an error if
the source store's ledger is purged or rebuilt, and must then be restarted with a new target.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.labels import stock_band
from depotline.functions.numbers import coalesce_zero, quantity_sum
from depotline.operators.first_fit import first_fit
from depotline.operators.grouping import filter_by_keys, stack
from depotline.operators.running import with_running_sums
from depotline.plans.facts import BALANCE_KEY, net_quantity
from depotline.sources.schemas import QUANTITY_SUM, SCHEMAS
from depotline.sources.scratch import materialize
from depotline.sources.store import Append, Change, Store, Upsert
from depotline.sources.tables import Tables
from depotline.streaming.runner import BACKLOG_CONFIG, StreamConfig, run_stream

LEDGER_TABLE = "stock_movements"

_BALANCE_KEY_SCHEMA = "warehouse_id bigint, product_id bigint"
_MOVEMENT_COLUMNS = ["movement_id", *BALANCE_KEY, "movement_date", "qty_in", "qty_out"]

TOTALS_TABLE = "streamed_balances"
TOTALS_SCHEMA = (
    f"{_BALANCE_KEY_SCHEMA}, total_in {QUANTITY_SUM}, total_out {QUANTITY_SUM}, "
    f"on_hand_qty {QUANTITY_SUM}, movement_count bigint, last_movement_date timestamp_ntz"
)
GUARDED_TABLE = "guarded_balances"
GUARDED_SCHEMA = (
    f"{_BALANCE_KEY_SCHEMA}, on_hand_qty {QUANTITY_SUM}, "
    "accepted_count bigint, refused_count bigint, first_refused_id bigint"
)
WATCHED_TABLE = "watched_balances"
WATCHED_SCHEMA = f"{_BALANCE_KEY_SCHEMA}, on_hand_qty {QUANTITY_SUM}"
ALERTS_TABLE = "stock_alerts"
ALERTS_SCHEMA = (
    f"movement_id bigint, {_BALANCE_KEY_SCHEMA}, movement_date timestamp_ntz, "
    f"on_hand_qty {QUANTITY_SUM}, band string"
)


def stream_stock_balances(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    feed: StreamConfig = BACKLOG_CONFIG,
) -> DataFrame:
    """Incrementally maintain stock per warehouse and product in ``streamed_balances``.

    No movement is rejected or dropped as late, and arrival order does not matter. If the source
    store's ledger is purged or rebuilt, the balances are recomputed from scratch.
    """
    store = Store(spark, source, target)

    def update_balances(movements: DataFrame) -> list[Change]:
        deltas = movements.select(
            *BALANCE_KEY,
            coalesce_zero("qty_in").alias("total_in"),
            coalesce_zero("qty_out").alias("total_out"),
            net_quantity().alias("on_hand_qty"),
            F.lit(1).alias("movement_count"),
            F.col("movement_date").alias("last_movement_date"),
        )
        totals = _merge_with_stored(
            filter_by_keys(
                store.get(TOTALS_TABLE, TOTALS_SCHEMA), movements, BALANCE_KEY
            ),
            deltas,
            total_in=quantity_sum,
            total_out=quantity_sum,
            on_hand_qty=quantity_sum,
            movement_count=F.sum,
            last_movement_date=F.max,
        )
        return [Upsert(TOTALS_TABLE, totals, BALANCE_KEY)]

    run_stream(
        store,
        "stock_balances",
        source,
        LEDGER_TABLE,
        feed,
        update_balances,
        _MOVEMENT_COLUMNS,
        rebuilt=[TOTALS_TABLE],
    )
    return store.get(TOTALS_TABLE, TOTALS_SCHEMA)


def stream_negative_stock_guard(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    feed: StreamConfig = BACKLOG_CONFIG,
) -> DataFrame:
    """Apply movements in id order, rejecting any that would make stock negative.

    Accepted movements are appended to ``guarded_ledger``. Rejected ones are appended to
    ``refused_movements`` and are never retried. Returns ``guarded_balances``.
    """
    store = Store(spark, source, target)
    columns = list(SCHEMAS[LEDGER_TABLE].columns)

    def validate_movements(movements: DataFrame) -> list[Change]:
        balances = filter_by_keys(
            store.get(GUARDED_TABLE, GUARDED_SCHEMA), movements, BALANCE_KEY
        )
        flagged = materialize(
            first_fit(
                movements.join(
                    balances.select(*BALANCE_KEY, "on_hand_qty"), BALANCE_KEY, "left"
                ),
                BALANCE_KEY,
                "movement_id",
                on_hand=F.col("on_hand_qty"),
                take=-net_quantity(),
            )
        )
        is_accepted = F.col("fits")
        deltas = flagged.select(
            *BALANCE_KEY,
            F.when(is_accepted, net_quantity()).otherwise(0).alias("on_hand_qty"),
            is_accepted.cast("int").alias("accepted_count"),
            (~is_accepted).cast("int").alias("refused_count"),
            F.when(~is_accepted, F.col("movement_id")).alias("first_refused_id"),
        )
        balances = _merge_with_stored(
            balances,
            deltas,
            on_hand_qty=quantity_sum,
            accepted_count=F.sum,
            refused_count=F.sum,
            first_refused_id=F.min,
        )
        return [
            Append("guarded_ledger", flagged.filter(is_accepted).select(*columns)),
            Append("refused_movements", flagged.filter(~is_accepted).select(*columns)),
            Upsert(GUARDED_TABLE, balances, BALANCE_KEY),
        ]

    run_stream(
        store,
        "negative_stock_guard",
        source,
        LEDGER_TABLE,
        feed,
        validate_movements,
        columns,
    )
    return store.get(GUARDED_TABLE, GUARDED_SCHEMA)


def stream_critical_stock_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    feed: StreamConfig = BACKLOG_CONFIG,
) -> DataFrame:
    """Append to ``stock_alerts`` whenever a movement drops stock to or below its minimum or zero.

    Stock that stays low raises no further alert; dropping again after a recovery does. Movements
    of unknown products are ignored.
    """
    store = Store(spark, source, target)
    min_levels = Tables(spark, source)["products"].select(
        "product_id", "min_stock_level"
    )

    def detect_alerts(movements: DataFrame) -> list[Change]:
        balances = filter_by_keys(
            store.get(WATCHED_TABLE, WATCHED_SCHEMA), movements, BALANCE_KEY
        )
        running_totals = with_running_sums(
            movements, BALANCE_KEY, ["movement_id"], moved=net_quantity()
        )
        running_totals = running_totals.join(min_levels, "product_id").join(
            balances, BALANCE_KEY, "left"
        )
        stock = (coalesce_zero("on_hand_qty") + F.col("moved")).cast(QUANTITY_SUM)
        alerts = (
            running_totals.filter(_severity(stock) > _severity(stock - net_quantity()))
            .withColumn("on_hand_qty", stock)
            .withColumn("band", stock_band())
            .select("movement_id", *BALANCE_KEY, "movement_date", "on_hand_qty", "band")
        )
        matched_movements = movements.join(min_levels, "product_id", "left_semi")
        deltas = matched_movements.select(
            *BALANCE_KEY, net_quantity().alias("on_hand_qty")
        )
        return [
            Append(ALERTS_TABLE, alerts),
            Upsert(
                WATCHED_TABLE,
                _merge_with_stored(balances, deltas, on_hand_qty=quantity_sum),
                BALANCE_KEY,
            ),
        ]

    run_stream(
        store,
        "critical_stock_alerts",
        source,
        LEDGER_TABLE,
        feed,
        detect_alerts,
        _MOVEMENT_COLUMNS,
    )
    return store.get(ALERTS_TABLE, ALERTS_SCHEMA)


def _severity(stock: Column) -> Column:
    return F.when(stock <= 0, 2).when(stock <= F.col("min_stock_level"), 1).otherwise(0)


def _merge_with_stored(
    stored: DataFrame, deltas: DataFrame, **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Merge ``deltas`` into the stored row for each balance key, using one aggregate per column."""
    agg_exprs = (agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    return stack([stored, deltas]).groupBy(*BALANCE_KEY).agg(*agg_exprs)
