"""Vectorized fitting of a piecewise linear trend and yearly seasonality to monthly series.

Each series is modelled as an intercept, a trend with evenly spaced changepoints, and yearly Fourier
terms (Taylor and Letham, 2018). All terms except the intercept are regularized. The right strength
for the slope, changepoint and seasonal terms is not known in advance, so each series is fitted over
a small grid of penalties and the fits are weighted by marginal likelihood (Bayesian model
averaging). Products with steady demand thus get their own seasonality, while those with
intermittent demand get a flat forecast.

The module is pickled by value, so the package does not need to be installed on the executors.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of series fitted together; one chunk uses a few tens of megabytes.
SERIES_PER_CHUNK = 500

# Abrupt changepoints are limited to this leading fraction of the history; later ones are
# indistinguishable from outliers.
CHANGEPOINT_RANGE = 0.8


@dataclass(frozen=True)
class TrendSeasonConfig:
    """Model hyperparameters and the target coverage of the prediction intervals.

    The scales are prior standard deviations, as multiples of the series' own noise, for the yearly
    slope, each slope change and the first harmonic. Higher harmonics get smaller scales.
    """

    months_per_piece: int = 3
    harmonics: int = 6
    slope_scales: tuple[float, ...] = (0.05, 0.3, 1.5, 10.0)
    bend_scales: tuple[float, ...] = (0.01, 0.1, 2.5)
    season_scales: tuple[float, ...] = (0.1, 0.4, 1.5, 20.0)
    coverage: float = 0.8


class YearForecast(NamedTuple):
    """Trend and seasonal components and interval half-width, per series and forecast month."""

    trend: np.ndarray
    seasonal: np.ndarray
    margin: np.ndarray


def forecast_year(histories: np.ndarray, config: TrendSeasonConfig) -> YearForecast:
    """Forecast the next twelve months for each row of ``histories`` independently."""
    chunks = np.array_split(histories, len(histories) // SERIES_PER_CHUNK + 1)
    return YearForecast(
        *map(np.vstack, zip(*(_average_model_fits(chunk, config) for chunk in chunks)))
    )


def _average_model_fits(
    histories: np.ndarray, config: TrendSeasonConfig
) -> YearForecast:
    num_months = histories.shape[1]
    levels = histories.mean(axis=1, keepdims=True)
    priors, scale_grid = zip(*generate_penalty_grid(num_months, config))
    fits = [
        _fit_ridge(histories - levels, *terms(num_months, config, *scales))
        for scales in scale_grid
    ]
    log_evidence, trends, seasonals, variances = map(np.array, zip(*fits))
    weights = np.reshape(priors, (-1, 1, 1)) * np.exp(
        log_evidence - log_evidence.max(axis=0)
    )
    weights /= sum(weights)
    trend = sum(weights * trends)
    seasonal = sum(weights * seasonals)
    variance = sum(weights * (variances + (trends + seasonals - trend - seasonal) ** 2))
    normal_quantile = NormalDist().inv_cdf((1 + config.coverage) / 2)
    return YearForecast(levels + trend, seasonal, normal_quantile * np.sqrt(variance))


def generate_penalty_grid(
    num_months: int, config: TrendSeasonConfig
) -> Iterator[tuple[float, tuple]]:
    """Yield ``(prior weight, scales)`` for changepoints at every knot or a single abrupt one."""
    knots = _knots(num_months, config)
    changepoint_masks = np.eye(len(knots))[knots <= CHANGEPOINT_RANGE * num_months / 12]
    for slope_scale, season_scale in product(config.slope_scales, config.season_scales):
        yield from (
            (1, (slope_scale, changepoint_scale, season_scale))
            for changepoint_scale in config.bend_scales
        )
        yield from (
            (
                1 / len(changepoint_masks),
                (slope_scale, slope_scale * mask, season_scale),
            )
            for mask in changepoint_masks
        )


def _knots(num_months: int, config: TrendSeasonConfig) -> np.ndarray:
    return (
        np.arange(config.months_per_piece, num_months + 12, config.months_per_piece)
        / 12
    )


def terms(
    num_months: int,
    config: TrendSeasonConfig,
    slope_scale: float,
    changepoint_scale: float | np.ndarray,
    season_scale: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Build the scaled trend and seasonal design matrices for the history and the next year.

    Changepoints extend into the forecast horizon. Their coefficients stay at zero in every fit, but
    they widen the later prediction intervals.
    """
    years = np.arange(num_months + 12)[:, None] / 12
    knots = _knots(num_months, config)
    fourier_orders = np.arange(1, config.harmonics + 1)
    angles = 2 * np.pi * years * fourier_orders
    trend_terms = np.hstack(
        [slope_scale * years, changepoint_scale * np.maximum(years - knots, 0)]
    )
    return trend_terms, season_scale * np.hstack(
        [np.sin(angles) / fourier_orders, np.cos(angles) / fourier_orders]
    )


def _fit_ridge(
    centred: np.ndarray, trend_terms: np.ndarray, seasonal_terms: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit a ridge regression per series; return log evidence, forecast components and variances."""
    num_months = centred.shape[1]
    design_matrix = np.hstack([trend_terms, seasonal_terms])
    x_train, x_future = np.split(
        design_matrix - design_matrix[:num_months].mean(axis=0), [num_months]
    )
    covariance = np.linalg.inv(x_train.T @ x_train + np.eye(x_train.shape[1]))
    solver = covariance @ x_train.T
    residuals = centred - _deterministic_matmul(x_train @ solver, centred)
    noise_variance = np.maximum(sum((centred * residuals).T) / (num_months - 1), 1e-30)[
        :, None
    ]
    log_evidence = (
        np.linalg.slogdet(covariance).logabsdet
        - (num_months - 1) * np.log(noise_variance)
    ) / 2
    seasonal = _deterministic_matmul(
        seasonal_terms[num_months:] @ solver[trend_terms.shape[1] :], centred
    )
    variance_factor = (
        1 + 1 / num_months + (x_future @ covariance * x_future).sum(axis=1)
    )
    return (
        log_evidence,
        _deterministic_matmul(x_future @ solver, centred) - seasonal,
        seasonal,
        noise_variance * variance_factor,
    )


def _deterministic_matmul(matrix: np.ndarray, series: np.ndarray) -> np.ndarray:
    """Compute ``series @ matrix.T`` in a fixed order so equal series give bit-identical results."""
    return sum(values[:, None] * weights for values, weights in zip(series.T, matrix.T))
