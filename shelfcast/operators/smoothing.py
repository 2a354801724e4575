"""Exponential smoothing with trend and season, fitted to each series in its own task.

All candidate parameters of a series are smoothed side by side as one array,
so a fit is a single pass over its weeks for each grid of candidates.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COARSE = (0.0, 0.1, 0.3, 0.6, 1.0)


def smooth(x: np.ndarray, params: np.ndarray, season: int) -> tuple[np.ndarray, ...]:
    """Level, trend, seasonal values and squared error after ``x``, for each row of ``params``.

    ``params`` has the columns alpha, beta and gamma. The first season gives
    the starting values. NaN marks a missing week, which moves the level by
    its trend only.
    """
    alpha, beta, gamma = params.T
    start = np.nanmean(x[:season])
    later = x[season:2 * season]
    slope = 0.0 if np.isnan(later).all() else (np.nanmean(later) - start) / season
    level, trend = np.full(len(params), start), np.full(len(params), slope)
    seasonal = np.tile(np.nan_to_num(x[:season] - start), (len(params), 1))
    sse = np.zeros(len(params))
    for t in range(season, len(x)):
        at = t % season
        error = np.zeros(len(params)) if np.isnan(x[t]) else x[t] - level - trend - seasonal[:, at]
        level = level + trend + alpha * error
        trend = trend + beta * error
        seasonal[:, at] += gamma * error
        sse += error**2
    return level, trend, seasonal, sse


def fit(x: np.ndarray, season: int, refinements: int = 3) -> np.ndarray:
    """Parameters with the least squared error on a coarse grid, then on finer ones around the best."""
    candidates, reach = np.array(list(product(COARSE, repeat=3))), 0.1
    for _ in range(refinements + 1):
        with np.errstate(over="ignore", invalid="ignore"):  # some candidates diverge
            sse = smooth(x, candidates, season)[3]
        best = candidates[np.argmin(np.where(np.isfinite(sse), sse, np.inf))]
        steps = np.array(list(product((0.0, -reach, reach), repeat=3)))  # the best itself comes first
        candidates, reach = np.clip(best + steps, 0.0, 1.0), reach / 2
    return best


def holt_winters(history: DataFrame, keys: Sequence[str], date: str, target: str, last: Column,
                 horizon: int = 13, season: int = 52) -> DataFrame:
    """Forecast the ``horizon`` weeks after ``last`` for every series with two seasons of weeks.

    A series runs from its first value to ``last``; weeks without a value are
    missing. Columns: keys, ``step``, ``date``, ``prediction`` (not below 0),
    the fitted ``alpha``, ``beta`` and ``gamma``, and their squared error ``sse``.
    """
    rows = history.where(F.col(target).isNotNull()).select(
        *keys, F.lit(last).alias("_last"), (F.datediff(F.lit(last), date) / 7).cast("int").alias("_ago"), target)
    names = ("prediction", "alpha", "beta", "gamma", "sse")
    schema = T.StructType([*(rows.schema[k] for k in keys), T.StructField("step", T.IntegerType()),
                           T.StructField(date, T.DateType()), *(T.StructField(c, T.DoubleType()) for c in names)])

    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.full(pdf["_ago"].max() + 1, np.nan)
        x[len(x) - 1 - pdf["_ago"].to_numpy()] = pdf[target]
        if len(x) < 2 * season:
            return pd.DataFrame({c: pd.Series(dtype=object) for c in schema.fieldNames()})
        best, steps = fit(x, season), np.arange(1, horizon + 1)
        (level,), (trend,), (seasonal,), (sse,) = smooth(x, best[None, :], season)
        ahead = level + steps * trend + seasonal[(len(x) + steps - 1) % season]
        return pd.DataFrame({
            **{k: pdf[k].iloc[0] for k in keys}, "step": steps.astype(np.int32),
            date: [pdf["_last"].iloc[0] + pd.Timedelta(weeks=int(h)) for h in steps],
            "prediction": np.maximum(0.0, ahead), "alpha": best[0], "beta": best[1], "gamma": best[2], "sse": sse})

    return rows.groupBy(*keys).applyInPandas(forecast, schema)
