"""Naive baseline forecasts used to benchmark the trained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.demand.dataset import (
    FIRST_YEAR,
    HISTORY_MONTHS,
    calendar_month,
    demand_series,
    for_months,
    monthly_demand,
    months_earlier,
)
from depotline.demand.metrics import error_measures
from depotline.operators.grouping import create_values_df, stack
from depotline.sources.schemas import QUANTITY_SUM
from depotline.sources.tables import Tables

# Each baseline predicts the demand observed at this lag, in months.
BASELINE_LAGS = {"last_month": 1, "last_year": 12}

# The third smallest to the third largest residual spans 20 of 24 residuals, about 80% coverage.
BAND_RANK = 3


def seasonal_baseline_forecast(
    spark: SparkSession, source: str, *, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Return next year's seasonal naive forecast per product, with empirical prediction intervals.

    The intervals come from each product's seasonal naive residuals over the last two years. These
    may all have the same sign, so an interval does not necessarily contain the forecast.
    """
    num_residuals = HISTORY_MONTHS - 12
    residuals = F.zip_with(
        F.slice("history", 13, num_residuals),
        F.slice("history", 1, num_residuals),
        lambda demand, prior_year_demand: demand - prior_year_demand,
    )
    series_df = _load_product_series(spark, source, first_year).withColumn(
        "errors", F.sort_array(residuals)
    )
    forecast = months_earlier(12)
    bounds = {
        name: F.greatest(forecast + F.element_at("errors", rank), F.lit(0))
        for name, rank in (("lower_bound", BAND_RANK), ("upper_bound", -BAND_RANK))
    }
    return for_months(series_df, HISTORY_MONTHS + 1, HISTORY_MONTHS + 12).select(
        "product_id",
        calendar_month().alias("month"),
        forecast.alias("forecast"),
        *(bound.cast(QUANTITY_SUM).alias(name) for name, bound in bounds.items()),
    )


def baseline_forecast_metrics(
    spark: SparkSession, source: str, *, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Evaluate the naive and seasonal naive baselines on the trained model's holdout year."""
    return compute_baseline_errors(_load_product_series(spark, source, first_year))


def compute_baseline_errors(series_df: DataFrame) -> DataFrame:
    """Compute each baseline's error metrics over the last twelve months of every ``history``."""
    predictions = F.array(
        *(
            F.struct(
                F.lit(name).alias("baseline"), months_earlier(lag).alias("predicted")
            )
            for name, lag in BASELINE_LAGS.items()
        )
    )
    holdout_df = for_months(series_df, HISTORY_MONTHS - 11, HISTORY_MONTHS)
    scored_df = holdout_df.select(
        months_earlier(0).alias("actual"), F.inline(predictions)
    )
    metrics = error_measures()
    return (
        stack(
            [
                scored_df,
                create_values_df(
                    series_df.sparkSession, list(BASELINE_LAGS), "baseline"
                ),
            ]
        )
        .groupBy("baseline")
        .agg(
            *(
                metrics[name]
                for name in ("scored_rows", "mae", "rmse", "r2", "mape", "accuracy")
            )
        )
    )


def _load_product_series(
    spark: SparkSession, source: str, first_year: int
) -> DataFrame:
    demand_df = monthly_demand(Tables(spark, source), first_year)
    return demand_series(demand_df, ["product_id"], first_year)
