"""Fit a GARCH(1,1) model to each series using variance targeting.

With the long-run variance fixed at the sample variance V, the recursion for the conditional
variance h reduces to ``h = V + alpha * g``, where g is the sum of past ``r**2 - V`` terms with
exponential decay beta. One pass per beta therefore covers every alpha, and the fit is vectorized
across all series in a batch.
"""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from barledger.scaling.batches import GroupedBatch, map_series
from barledger.schemas import BAR_KEY, DOUBLE, LONG, SERIES_KEY, SERIES_TYPES

MIN_RETURNS = 50
MAX_PERSISTENCE = 0.999
GRID_POINTS = 20
REFINEMENTS = 5


def garch_fit(bars: DataFrame) -> DataFrame:
    """Return each series' maximum likelihood ``alpha`` and ``beta`` and next-bar volatility forecast."""
    fit_columns = [
        "long_variance",
        "alpha",
        "beta",
        "log_likelihood",
        "next_volatility",
    ]
    output_schema = dict(SERIES_TYPES, n=LONG, **dict.fromkeys(fit_columns, DOUBLE))
    fits = map_series(bars.select(*BAR_KEY, "close"), _fit_kernel, output_schema)
    return fits.filter(f"n >= {MIN_RETURNS} AND long_variance > 0")


class _GridSearch:
    """Track the best parameters found so far for each series in a batch."""

    def __init__(self, series: GroupedBatch):
        close = series.numbers("close")
        self._series = series
        self._has_return = series.position > 0
        self._squares = np.where(
            self._has_return, np.log(close / series.previous(close)) ** 2, 0.0
        )
        self.variance = series.total(self._squares) / (series.sizes - 1)
        self._level = series.spread(self.variance)
        self._surprises = np.where(self._has_return, self._squares - self._level, 0.0)
        self.alpha = self.beta = np.zeros(len(series.sizes))
        self.log_likelihood = np.full(len(series.sizes), -np.inf)

    def consider(self, alphas: list[np.ndarray], beta: np.ndarray) -> None:
        """Evaluate each alpha with ``beta``, keeping feasible pairs that improve the log-likelihood."""
        series = self._series
        decayed_sum = series.previous(series.accumulate(self._surprises, beta))
        for alpha in alphas:
            variance = self._level + series.spread(alpha) * decayed_sum
            loss = np.where(
                self._has_return, np.log(variance) + self._squares / variance, 0.0
            )
            log_likelihood = -0.5 * series.total(loss)
            is_feasible = (alpha >= 0) & (beta >= 0) & (alpha + beta <= MAX_PERSISTENCE)
            is_better = is_feasible & (log_likelihood > self.log_likelihood)
            self.alpha = np.where(is_better, alpha, self.alpha)
            self.beta = np.where(is_better, beta, self.beta)
            self.log_likelihood = np.where(
                is_better, log_likelihood, self.log_likelihood
            )

    def next_variance(self) -> np.ndarray:
        """Return each series' one-step-ahead variance forecast using its best parameters."""
        series = self._series
        decayed_sum = series.accumulate(self._surprises, self.beta)[
            series.starts + series.sizes - 1
        ]
        return self.variance + self.alpha * decayed_sum


def _fit_kernel(series: GroupedBatch) -> dict:
    """Run a full grid search, since the likelihood can be multimodal, then refine the best point."""
    search = _GridSearch(series)
    grid = [
        np.full(len(series.sizes), point / GRID_POINTS) for point in range(GRID_POINTS)
    ]
    for beta_index, beta in enumerate(grid):
        search.consider(grid[: GRID_POINTS - beta_index], beta)
    for refinement, beta_sign in product(range(1, REFINEMENTS + 1), [0, -1, 1]):
        step = 1 / (GRID_POINTS * 2**refinement)
        alphas = [search.alpha + sign * step for sign in (0, -1, 1)]
        search.consider(alphas, search.beta + beta_sign * step)
    return series.per_group(SERIES_KEY) | {
        "n": series.sizes - 1,
        "long_variance": search.variance,
        "alpha": search.alpha,
        "beta": search.beta,
        "log_likelihood": search.log_likelihood,
        "next_volatility": np.sqrt(search.next_variance()),
    }
