"""Seasonal ARIMA for series with missing weeks.

The change from one season earlier, ``w``, is modelled as
``w(t) - mu = phi * (w(t-1) - mu) + e(t) + theta * e(t-season)``. Its covariance between any two weeks has
a closed form, so the exact likelihood of the known weeks is that of a normal distribution, and missing weeks
are simply left out. For given ``phi`` and ``theta`` the best ``mu`` and variance follow directly; a search over
the two finds the best fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame

from shelfcast.operators.series import forecast_each_series

COARSE = (-0.9, -0.5, 0.0, 0.5, 0.9)
BOUND = 0.98


def covariance(lag: np.ndarray, phi: float, theta: float, season: int) -> np.ndarray:
    """Covariance of ``w`` over ``lag`` weeks, for errors of variance 1."""
    lags = np.arange(np.abs(lag).max() + 1)  # each distance is worked out once
    near, before, after = (np.power(phi, np.abs(lags + shift)) for shift in (0, -season, season))
    return (((1 + theta**2) * near + theta * (before + after)) / (1 - phi**2))[np.abs(lag)]


@dataclass
class Fit:
    phi: float
    theta: float
    mu: float
    sigma2: float
    loglik: float
    weights: np.ndarray  # the known weeks' part in a forecast, before their covariance with its week


def fitted(at: np.ndarray, w: np.ndarray, phi: float, theta: float, season: int) -> Fit:
    """The likeliest mean and variance for ``w`` known in the weeks ``at``."""
    matrix = covariance(at[:, None] - at[None, :], phi, theta, season)
    solved = np.linalg.solve(matrix, np.column_stack([w, np.ones(len(w))]))
    mu = solved[:, 0].sum() / solved[:, 1].sum()
    weights = solved[:, 0] - mu * solved[:, 1]
    sigma2 = float(weights @ (w - mu)) / len(w)
    half_logdet = np.log(np.diag(np.linalg.cholesky(matrix))).sum()
    loglik = -len(w) * (np.log(2 * np.pi * sigma2) + 1) / 2 - half_logdet
    return Fit(phi, theta, float(mu), sigma2, float(loglik), weights)


def best_fit(at: np.ndarray, w: np.ndarray, season: int, finest: float = 1e-3) -> Fit:
    """The likeliest fit on a coarse grid, then uphill from it in ever smaller steps."""
    best = max((fitted(at, w, *p, season) for p in product(COARSE, repeat=2)), key=lambda f: f.loglik)
    step = 0.2
    while step > finest:
        around = {(float(np.clip(best.phi + i * step, -BOUND, BOUND)), float(np.clip(best.theta + j * step, -BOUND, BOUND)))
                  for i, j in ((-1, 0), (1, 0), (0, -1), (0, 1), (-1, -1), (1, 1))}
        next_best = max((fitted(at, w, *p, season) for p in sorted(around)), key=lambda f: f.loglik)
        if next_best.loglik > best.loglik + 1e-9:
            best = next_best
        else:
            step /= 2
    return best


def forecast(x: np.ndarray, horizon: int, season: int) -> dict | None:
    """Forecast the weeks after ``x``, where NaN marks a missing one; None with less than a season of changes."""
    w = x[season:] - x[:-season] if len(x) > season else np.empty(0)
    at = np.flatnonzero(~np.isnan(w))
    if len(at) < season:
        return None
    w, ahead = w[at], len(w) + np.arange(horizon)
    latest_known = np.maximum.accumulate(np.where(np.isnan(x), 0, np.arange(len(x))))
    base = x[latest_known[ahead]]  # a season before the forecast week, or the last known value before that
    if np.ptp(w) <= 1e-9 * np.nanmax(np.abs(x)):
        return {"prediction": np.maximum(0.0, base + w[0]), **dict.fromkeys(("phi", "theta", "mu", "sigma2", "loglik"))}
    fit = best_fit(at, w, season)
    expected = fit.mu + covariance(ahead[:, None] - at[None, :], fit.phi, fit.theta, season) @ fit.weights
    return {"prediction": np.maximum(0.0, base + expected), "phi": fit.phi, "theta": fit.theta, "mu": fit.mu,
            "sigma2": fit.sigma2, "loglik": fit.loglik}


def seasonal_arima(history: DataFrame, keys: Sequence[str], date: str, target: str, last: Column,
                   horizon: int = 13, season: int = 52) -> DataFrame:
    """Forecast the ``horizon`` (at most ``season``) weeks after ``last`` for every series that changed in a season's weeks.

    Columns: keys, ``step``, ``date``, ``prediction`` (not below 0), the fitted ``phi``, ``theta``, ``mu`` and
    ``sigma2`` and their log likelihood ``loglik``. A series that always changes by the same amount goes on so
    and has no parameters.
    """
    def run(values: np.ndarray, end: pd.Timestamp) -> dict | None:
        return forecast(values, horizon, season)

    return forecast_each_series(history, keys, date, target, last, horizon, "prediction double, phi double, theta double, "
                                "mu double, sigma2 double, loglik double", run)
