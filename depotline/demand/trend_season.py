"""Per-product forecast from trend and yearly seasonality, with prediction intervals."""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.demand.baselines import compute_baseline_errors
from depotline.demand.curves import TrendSeasonConfig, YearForecast, forecast_year
from depotline.demand.dataset import (
    FIRST_YEAR,
    HISTORY_MONTHS,
    calendar_month,
    calendar_year,
    demand_series,
    for_months,
    monthly_demand,
    months_earlier,
    spread_out,
)
from depotline.demand.metrics import error_measures
from depotline.operators.grouping import stack
from depotline.plans.run_reports import log_report
from depotline.sources.scratch import materialize
from depotline.sources.store import Replace, Store
from depotline.sources.tables import Tables

log = logging.getLogger(__name__)

DEFAULT_MODEL_CONFIG = TrendSeasonConfig()
FORECAST_TABLE = "trend_season_forecast"
METRICS_TABLE = "trend_season_metrics"

# Training window lengths for the backtest on the last year of history and for the final forecast.
FITTED_MONTHS = (HISTORY_MONTHS - 12, HISTORY_MONTHS)


def trend_season_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    curves: TrendSeasonConfig = DEFAULT_MODEL_CONFIG,
) -> DataFrame:
    """Forecast each product's third and fourth year, using only its own preceding years.

    Writes and returns 24 months per product: the ``actual`` demand where known, the ``trend`` and
    ``seasonal`` components, their sum as the ``forecast``, and a prediction interval. Forecasts and
    bounds are floored at 0. ``trend_season_metrics`` holds the third-year error metrics for this
    model and the two naive baselines, plus the empirical coverage of the intervals.
    """
    demand_df = monthly_demand(Tables(spark, source), first_year)
    series_df = materialize(demand_series(demand_df, ["product_id"], first_year))
    forecast_df = materialize(
        forecast_series(spread_out(series_df), first_year, curves)
    )
    store = Store(spark, source, target)
    store.commit(
        Replace(FORECAST_TABLE, forecast_df),
        Replace(METRICS_TABLE, _compare_with_baselines(forecast_df, series_df)),
    )
    log_report(log, METRICS_TABLE, store[METRICS_TABLE])
    return store[FORECAST_TABLE]


def forecast_series(
    series_df: DataFrame, first_year: int, curves: TrendSeasonConfig
) -> DataFrame:
    """Expand each ``history`` into monthly forecasts without a shuffle, keeping other columns."""

    @F.arrow_udf(
        f"array<struct<{', '.join(f'{field}: double' for field in YearForecast._fields)}>>"
    )
    def forecast_udf(histories: pa.Array) -> pa.Array:
        matrix = histories.flatten().to_numpy().reshape(-1, HISTORY_MONTHS)
        yearly_forecasts = [
            forecast_year(matrix[:, :num_months], curves)
            for num_months in FITTED_MONTHS
        ]
        columns = [np.hstack(component).ravel() for component in zip(*yearly_forecasts)]
        structs = pa.StructArray.from_arrays(columns, YearForecast._fields)
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * 12 * len(yearly_forecasts), structs
        )

    fitted_df = series_df.withColumn(
        "fits", forecast_udf(F.col("history").cast("array<double>"))
    )
    fit = F.element_at("fits", F.col("trend") - FITTED_MONTHS[0])
    point_forecast = fit.trend + fit.seasonal
    offsets = {"forecast": 0, "lower_bound": -fit.margin, "upper_bound": fit.margin}
    return for_months(fitted_df, FITTED_MONTHS[0] + 1, FITTED_MONTHS[-1] + 12).select(
        *series_df.drop("history").columns,
        calendar_year(first_year).alias("year"),
        calendar_month().alias("month"),
        months_earlier(0).alias("actual"),
        fit.trend.alias("trend"),
        fit.seasonal.alias("seasonal"),
        *(
            F.greatest(point_forecast + offset, F.lit(0.0)).alias(name)
            for name, offset in offsets.items()
        ),
    )


def _compare_with_baselines(forecast_df: DataFrame, series_df: DataFrame) -> DataFrame:
    baseline_metrics_df = compute_baseline_errors(series_df).withColumnRenamed(
        "baseline", "model"
    )
    is_covered = F.col("actual").between(F.col("lower_bound"), F.col("upper_bound"))
    model_metrics_df = (
        forecast_df.filter(F.isnotnull("actual"))
        .withColumnRenamed("forecast", "predicted")
        .agg(
            F.lit("trend_season").alias("model"),
            *(error_measures()[name] for name in baseline_metrics_df.columns[1:]),
            F.avg(is_covered.cast("double")).alias("interval_coverage"),
        )
    )
    return stack([model_metrics_df, baseline_metrics_df])
