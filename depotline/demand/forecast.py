"""Yearly demand forecast job: reads demand files and writes forecast files."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.demand import evaluation, training
from depotline.demand.boosting import DEFAULT_BOOSTING
from depotline.demand.dataset import (
    FIRST_YEAR,
    HISTORY_MONTHS,
    HISTORY_YEARS,
    as_doubles,
    calendar_month,
    for_months,
    months_earlier,
    read_demand_files,
    write_demand_files,
)
from depotline.demand.features import feature_columns, featured_history, product_series
from depotline.demand.metrics import error_measures
from depotline.demand.model import DemandModel
from depotline.demand.trees import Boosting
from depotline.plans.run_reports import log_report
from depotline.sources.scratch import materialize
from depotline.sources.store import Replace, Store
from depotline.sources.tables import Tables

log = logging.getLogger(__name__)

# Relative weights for allocating a product's forecast to the branches.
BRANCH_WEIGHTS = {"VEL-001": 1.40, "ORM-001": 1.10, "TAS-001": 1.00, "KUN-001": 0.75}

FORECAST_TABLE = "demand_forecast"


def demand_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    demand_files: str | None = None,
    first_year: int = FIRST_YEAR,
    branch_weights: Mapping[str, float] = BRANCH_WEIGHTS,
    settings: Boosting = DEFAULT_BOOSTING,
    model_folder: str | None = None,
) -> DataFrame:
    """Forecast twelve months per product with one global model and allocate them to branches.

    Reads the CSV dataset at ``demand_files``, or exports it from ``source`` if no path is given.
    Writes the CSV table ``demand_forecast`` along with its summaries (top ten products, branch
    shares, monthly totals) and the model's holdout metrics and top features. If ``model_folder``
    is set, the fitted model is saved to or loaded from it.
    """
    store = Store(spark, source, target)
    demand_files = demand_files or write_demand_files(
        Tables(spark, source), store, first_year
    )
    series_df = materialize(
        product_series(read_demand_files(spark, demand_files), first_year)
    )
    features_df = materialize(featured_history(series_df, first_year))
    model = training.fit_on_training_years(features_df, settings, model_folder)
    totals_df = _forecast_next_year(series_df, model, first_year)
    forecast_df = _allocate_to_branches(totals_df, branch_weights)
    holdout_df = training.held_out_predictions(model, features_df)
    summaries = _build_summaries(totals_df, forecast_df) | {
        training.HOLDOUT_METRICS: holdout_df.agg(*error_measures().values()),
        "forecast_features": evaluation.leading_features(
            spark, model, evaluation.LEADING_FEATURES
        ),
    }
    store.commit(
        Replace(FORECAST_TABLE, forecast_df, "csv"),
        *(Replace(name, df) for name, df in summaries.items()),
    )
    for name in summaries:
        log_report(log, name, store[name])
    return store[FORECAST_TABLE]


def _forecast_next_year(
    series_df: DataFrame, model: DemandModel, first_year: int
) -> DataFrame:
    """Forecast all products recursively, appending each month's prediction to the history."""
    first_month = HISTORY_MONTHS + 1
    last_month = HISTORY_MONTHS + 12
    series_df = as_doubles(series_df).drop("exact")
    features = feature_columns(first_year)
    extended_history = F.array_append("history", F.bround("predicted", 1))
    for month_index in range(first_month, last_month + 1):
        scored_df = model.predict(
            series_df.withColumn("trend", F.lit(month_index)).withColumns(features)
        )
        series_df = materialize(
            scored_df.withColumn("history", extended_history).select(*series_df.columns)
        )
    return for_months(series_df, first_month, last_month).select(
        "product_id",
        "product_name",
        "category_name",
        F.lit(first_year + HISTORY_YEARS).alias("year"),
        calendar_month().alias("month"),
        months_earlier(0).alias("forecast_total"),
    )


def _allocate_to_branches(
    totals_df: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    weight_map = F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))
    allocation = F.col("forecast_total") * F.col("weight") / sum(weights.values())
    return totals_df.select(
        "*", F.explode(weight_map).alias("branch_code", "weight")
    ).select(
        "product_id",
        "month",
        "branch_code",
        "year",
        "product_name",
        "category_name",
        "forecast_total",
        F.round(allocation, 1).alias("forecast_branch"),
    )


def _build_summaries(
    totals_df: DataFrame, forecast_df: DataFrame
) -> dict[str, DataFrame]:
    total = F.round(F.sum("forecast_total"), 1).alias("total")
    product_totals_df = totals_df.groupBy("product_id", "product_name").agg(total)
    branch_totals_df = forecast_df.groupBy("branch_code").agg(
        F.round(F.sum("forecast_branch"), 1).alias("total")
    )
    share_pct = F.try_divide(
        100 * F.col("total"), branch_totals_df.agg(F.sum("total")).scalar()
    )
    return {
        "forecast_top_products": product_totals_df.orderBy(
            F.desc("total"), "product_id"
        ).limit(10),
        "forecast_branch_shares": branch_totals_df.withColumn(
            "share_pct", F.round(share_pct, 1)
        ),
        "forecast_monthly_totals": totals_df.groupBy("month")
        .agg(total)
        .orderBy("month"),
    }
