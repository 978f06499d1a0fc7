"""One-month-ahead demand forecast per product and branch, with prediction intervals.

Most series are intermittent (zero in most months), so their own history carries little signal. A
single pooled regression therefore also uses the product's demand across all branches and last
year's seasonal factors for the branch and the category. Intervals are calibrated empirically on
holdout months rather than derived from an assumed error distribution.
"""

from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotline.demand.dataset import (
    FIRST_YEAR,
    HISTORY_MONTHS,
    as_doubles,
    demand_series,
    for_months,
    monthly_demand,
    months_earlier,
    spread_out,
)
from depotline.demand.features import rolling_mean
from depotline.functions.numbers import coalesce_zero
from depotline.sources.scratch import materialize, materialize_all
from depotline.sources.tables import Tables

SERIES_KEYS = ["product_id", "branch_code"]

PREDICTORS = (
    "lag_1",
    "lag_12",
    "mean_3",
    "mean_6",
    "mean_12",
    "by_branch_season",
    "by_category_season",
    "by_product_level",
    "branch_season",
)

# The first month with a full year of history, and the number of months held out for calibration.
FIRST_TRAINING_MONTH = 13
CALIBRATION_MONTHS = 6


def branch_demand_next_month(
    spark: SparkSession,
    source: str,
    *,
    coverage: float = 0.8,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Forecast demand per product and branch for the first month after the history.

    The interval from ``lower_bound`` to ``upper_bound`` always contains the forecast, and contains
    the actual demand with probability ``coverage``.
    """
    demand_df = monthly_demand(Tables(spark, source), first_year)
    return forecast_month(demand_df, HISTORY_MONTHS + 1, coverage, first_year)


def forecast_month(
    demand_df: DataFrame, month: int, coverage: float, first_year: int
) -> DataFrame:
    """Forecast ``month`` (1 is January of ``first_year``) using only the preceding months."""
    demand_df = materialize(
        demand_df.select(*SERIES_KEYS, "category_name", "year", "month", "quantity")
    )
    series_df, branch_factors_df, category_factors_df = materialize_all(
        _series_with_product_totals(demand_df, first_year),
        _compute_seasonal_factors(
            demand_df, "branch_code", "branch", month, first_year
        ),
        _compute_seasonal_factors(
            demand_df, "category_name", "category", month, first_year
        ),
    )

    def build_features(first_month: int, last_month: int) -> DataFrame:
        monthly_df = for_months(spread_out(series_df), first_month, last_month).join(
            branch_factors_df, ["branch_code", "trend"]
        )
        return _with_predictors(
            monthly_df.join(category_factors_df, ["category_name", "trend"])
        )

    holdout_start = month - CALIBRATION_MONTHS
    moments = _moments_by_month(build_features(FIRST_TRAINING_MONTH, month - 1))
    holdout_forecast = _fit_regression(
        [
            matrix
            for month_index, matrix in moments.items()
            if month_index < holdout_start
        ]
    )
    holdout_df = build_features(holdout_start, month - 1).withColumn(
        "forecast", holdout_forecast
    )

    forecast = F.col("forecast")
    past_demand = F.slice("history", 1, month - 1)
    lower = coalesce_zero(forecast + F.col("low_error") * _error_scale())
    upper = F.coalesce(forecast + F.col("high_error") * _error_scale(), 2 * forecast)
    return (
        build_features(month, month)
        .withColumn("forecast", _fit_regression(list(moments.values())))
        .join(_error_quantiles(holdout_df, coverage), "recently_active", "left")
        .select(
            *SERIES_KEYS,
            F.element_at("exact", month - 1).alias("last_quantity"),
            F.size(F.filter(past_demand, lambda quantity: quantity > 0)).alias(
                "months_with_demand"
            ),
            "forecast",
            F.greatest(F.least(lower, forecast), F.lit(0.0)).alias("lower_bound"),
            F.greatest(upper, forecast).alias("upper_bound"),
        )
    )


def _series_with_product_totals(demand_df: DataFrame, first_year: int) -> DataFrame:
    """Build each series and join its product's history across all branches as ``everywhere``."""
    series_df = as_doubles(
        demand_series(demand_df, [*SERIES_KEYS, "category_name"], first_year)
    )
    totals_df = as_doubles(demand_series(demand_df, ["product_id"], first_year)).drop(
        "exact"
    )
    return series_df.join(
        totals_df.withColumnRenamed("history", "everywhere"), "product_id"
    )


def _compute_seasonal_factors(
    demand_df: DataFrame, key: str, prefix: str, last_month: int, first_year: int
) -> DataFrame:
    """Compute ``<prefix>_season`` and ``<prefix>_share`` per branch or category and month.

    The seasonal factor is the demand twelve months earlier divided by the trailing 12-month mean.
    The share is the group's fraction of total demand over the same window.
    """
    series_df = as_doubles(demand_series(demand_df, [key], first_year))
    monthly_df = for_months(series_df, FIRST_TRAINING_MONTH, last_month)
    seasonal_factor = F.coalesce(F.try_divide(months_earlier(12), "level"), F.lit(1.0))
    share = coalesce_zero(
        F.try_divide("level", F.sum("level").over(Window.partitionBy("trend")))
    )
    return monthly_df.withColumn("level", rolling_mean(12)).select(
        key,
        "trend",
        seasonal_factor.alias(f"{prefix}_season"),
        share.alias(f"{prefix}_share"),
    )


def _with_predictors(monthly_df: DataFrame) -> DataFrame:
    """Add the predictors, the target ``quantity`` and the count of active months in the last 12."""
    level = F.col("mean_12")
    branch_season = F.col("branch_season")
    allocated_level = rolling_mean(12, "everywhere") * F.col("branch_share")
    demand_flags = ((months_earlier(lag) > 0).cast("int") for lag in range(1, 13))
    return monthly_df.withColumn("mean_12", rolling_mean(12)).withColumns(
        {
            "quantity": months_earlier(0),
            "recently_active": reduce(add, demand_flags),
            "lag_1": months_earlier(1),
            "lag_12": months_earlier(12),
            "mean_3": rolling_mean(3),
            "mean_6": rolling_mean(6),
            "by_branch_season": level * branch_season,
            "by_category_season": level * F.col("category_season"),
            "by_product_level": allocated_level * branch_season,
        }
    )


def _moments_by_month(features_df: DataFrame) -> dict[int, np.ndarray]:
    """Compute the Gram matrix of the predictors and ``quantity`` for each month.

    These small matrices are sufficient statistics for least squares, so one pass over the data
    serves both the calibration fit and the final fit.
    """
    columns = [*PREDICTORS, "quantity"]
    cross_products = [
        F.expr(f"sum({a} * {b})") for a, b in combinations_with_replacement(columns, 2)
    ]
    moments = {}
    for month_index, *values in sorted(
        features_df.groupBy("trend").agg(*cross_products).collect()
    ):
        upper_triangle = np.zeros((len(columns), len(columns)))
        upper_triangle[np.triu_indices(len(columns))] = values
        moments[month_index] = upper_triangle + np.triu(upper_triangle, 1).T
    return moments


def _fit_regression(monthly_moments: list[np.ndarray]) -> Column:
    """Fit least squares on the given months and return the prediction column, floored at 0."""
    moments = sum(monthly_moments, np.zeros((len(PREDICTORS) + 1,) * 2))
    weights, *_ = np.linalg.lstsq(moments[:-1, :-1], moments[:-1, -1], rcond=1e-12)
    terms = (F.col(name) * weight for name, weight in zip(PREDICTORS, weights.tolist()))
    return F.greatest(reduce(add, terms), F.lit(0.0))


def _error_scale() -> Column:
    """Return the residual scale; errors of summed orders grow with the square root of the mean."""
    return F.sqrt(F.col("forecast") + 1)


def _error_quantiles(scored_df: DataFrame, coverage: float) -> DataFrame:
    """Compute quantiles of the scaled residuals, grouped by recent active months (0 to 12).

    If zero-demand months alone fill the lower tail, the interval starts at 0 (``low_error`` is
    null) and all of ``1 - coverage`` is assigned to the upper tail.
    """
    tail_probability = (1 - coverage) / 2
    scaled_residual = (F.col("quantity") - F.col("forecast")) / _error_scale()
    quantiles = F.percentile_approx(
        scaled_residual, [tail_probability, coverage, 1 - tail_probability]
    )
    is_intermittent = F.avg((F.col("quantity") <= 0).cast("int")) >= tail_probability
    return scored_df.groupBy("recently_active").agg(
        F.when(~is_intermittent, quantiles[0]).alias("low_error"),
        F.when(is_intermittent, quantiles[1])
        .otherwise(quantiles[2])
        .alias("high_error"),
    )
