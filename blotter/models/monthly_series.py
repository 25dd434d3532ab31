"""Model a series of monthly counts with a level, trend, seasonality and level shifts.

The model is a weighted Poisson regression on the raw counts of all months. Recent years get more
weight, and months that deviate from their neighbours are downweighted. An isolated spike, such as
a bulk load, has little effect, while a sustained rise keeps its weight and is detected as a shift.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from blotter.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Weight of each year relative to the following year.
DECAY = 0.6

# Relative monthly variation beyond Poisson noise, and the z-score that halves a month's weight.
USUAL_VARIATION, SPIKE_DEVIATIONS = 0.15, 5.0

# A level shift is added if it reduces the deviance by at least this multiple of the dispersion.
LEVEL_SHIFT_THRESHOLD = 16.0

# The trend saturates about TREND_YEARS into the past. Its extrapolation is increasingly damped
# once it has changed the log level by about TREND_DAMPING.
TREND_YEARS, TREND_DAMPING = 40.0, 0.5

_LEVEL, _TREND = 0, 1
_FLAT_PRIOR = 1e-3


@dataclass(frozen=True)
class Priors:
    """Prior standard deviations of the yearly ``trend`` and the monthly ``season`` effects."""

    trend: float
    season: float


def _compute_robust_weights(counts: np.ndarray, exposure: np.ndarray) -> np.ndarray:
    """Return monthly weights up to 1 that discount outliers from a seasonal rolling median."""
    log_rates = np.log((counts + 0.5) / exposure).reshape(-1, 12)
    season = np.median(log_rates - np.median(log_rates, axis=1, keepdims=True), axis=0)
    windows = sliding_window_view(
        np.pad((log_rates - season).ravel(), 2, constant_values=np.nan), 5
    )
    baseline = exposure * np.exp(
        np.nanmedian(windows, axis=1) + np.tile(season, len(log_rates))
    )
    z_scores = (counts - baseline) / np.sqrt(
        1 + baseline + (USUAL_VARIATION * baseline) ** 2
    )
    return 1 / (1 + (z_scores / SPIKE_DEVIATIONS) ** 4)


class _Fit:
    """A weighted Poisson regression with a normal prior on each coefficient."""

    def __init__(
        self,
        counts: np.ndarray,
        exposure: np.ndarray,
        weights: np.ndarray,
        design: np.ndarray,
        precision: np.ndarray,
    ):
        self.series = (counts, exposure, weights)
        self.design = design
        self.precision = precision
        self.coefficients = np.zeros(design.shape[1])
        newton_decrement = np.inf
        while newton_decrement > 1e-6:
            self.means = exposure * np.exp(design @ self.coefficients)
            self.curvature = (design.T * (weights * self.means)) @ design + np.diag(
                precision
            )
            gradient = (
                design.T @ (weights * (counts - self.means))
                - precision * self.coefficients
            )
            newton_step = np.linalg.solve(self.curvature, gradient)
            self.coefficients += newton_step / max(
                np.abs(design @ newton_step).max(), 1.0
            )
            newton_decrement = gradient @ newton_step
        half_deviances = (
            counts * np.log(np.maximum(counts, 1) / self.means) - counts + self.means
        )
        self.deviance = 2 * weights @ half_deviances + precision @ self.coefficients**2
        self.dispersion = max(2 * weights @ half_deviances / weights.sum(), 1.0)

    def with_best_step(self) -> "_Fit":
        """Refit with one more level shift, at the month with the highest score test statistic."""
        counts, _, weights = self.series

        def reverse_cumsum(values: np.ndarray) -> np.ndarray:
            return np.cumsum(values[::-1], axis=0)[::-1]

        residual_sums = reverse_cumsum(weights * (counts - self.means))
        cross_information = reverse_cumsum(
            self.design * (weights * self.means)[:, None]
        )
        explained = (
            cross_information * np.linalg.solve(self.curvature, cross_information.T).T
        ).sum(axis=1)
        score_statistic = residual_sums**2 / (
            np.abs(cross_information[:, _LEVEL] - explained) + _FLAT_PRIOR
        )
        # A single full-weight month at the end of the series is not enough to establish a shift.
        changepoint = np.argmax(score_statistic * (reverse_cumsum(weights) > 1))
        design = np.column_stack([self.design, np.arange(len(counts)) >= changepoint])
        return _Fit(*self.series, design, np.append(self.precision, _FLAT_PRIOR))


def fit_expected_counts(
    counts: np.ndarray, exposure: np.ndarray, priors: Priors
) -> np.ndarray:
    """Return fitted values for ``counts`` (whole years), followed by a twelve-month forecast.

    ``exposure`` is the baseline that the counts scale with. It must cover the forecast months too.
    """
    num_observed = len(counts)
    months = np.arange(num_observed + 12) - num_observed
    years = TREND_YEARS * np.tanh((months + 1) / 12 / TREND_YEARS)
    design = np.column_stack(
        [np.ones(len(months)), np.minimum(years, 0), np.eye(12)[months % 12]]
    )
    precision = np.array([_FLAT_PRIOR, priors.trend**-2, *[priors.season**-2] * 12])
    weights = _compute_robust_weights(counts, exposure[:num_observed]) * DECAY ** (
        -1 - months[:num_observed] // 12
    )
    fit = _Fit(
        counts, exposure[:num_observed], weights, design[:num_observed], precision
    )
    while True:
        candidate = fit.with_best_step()
        if (
            fit.deviance - candidate.deviance
            < LEVEL_SHIFT_THRESHOLD * candidate.dispersion
        ):
            break
        fit = candidate
    base_coefficients, level_shifts = np.split(fit.coefficients, [design.shape[1]])
    growth = TREND_DAMPING * np.arcsinh(
        base_coefficients[_TREND] * years[num_observed:] / TREND_DAMPING
    )
    forecast = exposure[num_observed:] * np.exp(
        design[num_observed:] @ base_coefficients + level_shifts.sum() + growth
    )
    return np.concatenate([fit.means, forecast])
