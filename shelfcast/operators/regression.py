"""Penalised least squares for every series: forecasts in parts, and what moves sales."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.series import for_each_series, forecast_each_series

YEAR = 365.25
BENDS = 0.032 * np.arange(1, 26)  # where the trend may bend, as shares of the history
WAVES = np.arange(1, 11)  # per year


def penalised_fit(x: np.ndarray, y: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Coefficients with the least squared errors plus ``penalty`` times their own squares.

    The penalties are solved as further rows, which is more exact than squaring the columns first.
    """
    rows = np.vstack([x, np.diag(np.sqrt(penalty))])
    return np.linalg.lstsq(rows, np.concatenate([y, np.zeros(len(penalty))]), rcond=None)[0]


def holiday_months(days: pd.DatetimeIndex) -> np.ndarray:
    """1 in November and December, else 0."""
    return (days.month >= 11).astype(float)


def _parts(u: np.ndarray, days: pd.DatetimeIndex) -> list[np.ndarray]:
    """The columns of trend, season and holiday."""
    years = (days - pd.Timestamp(0)).days.to_numpy() / YEAR
    angles = 2 * np.pi * np.outer(years, WAVES)
    return [np.column_stack([np.ones(len(u)), u, np.maximum(0.0, u[:, None] - BENDS)]),
            np.hstack([np.cos(angles), np.sin(angles)]), holiday_months(days)[:, None]]


def trend_season_holiday(history: DataFrame, keys: Sequence[str], date: str, target: str, last: Column,
                         horizon: int = 13, fewest: int = 52) -> DataFrame:
    """Forecast every series with ``fewest`` values as a bending trend, a yearly season and a holiday effect.

    Columns: keys, ``step``, ``date``, ``trend``, ``season``, ``holiday`` and ``prediction``, their sum but not below 0. The
    trend goes on as it last ran. Bends, waves and the holiday effect are penalised, so they stay small without need.
    """
    def run(values: np.ndarray, end: pd.Timestamp) -> dict | None:
        known = np.flatnonzero(~np.isnan(values))
        if len(known) < fewest:
            return None
        weeks = np.arange(len(values) + horizon)
        days = end + pd.to_timedelta(7 * (weeks - len(values) + 1), unit="D")
        parts = _parts(weeks / (len(values) - 1), days)
        columns = np.hstack(parts)
        penalty = np.ones(columns.shape[1])
        penalty[:2] = 0  # level and first slope
        found = penalised_fit(columns[known], values[known], penalty)
        edges = np.cumsum([p.shape[1] for p in parts])[:-1]
        trend, season, holiday = (p[-horizon:] @ c for p, c in zip(parts, np.split(found, edges)))
        return {"trend": trend, "season": season, "holiday": holiday, "prediction": np.maximum(0.0, trend + season + holiday)}

    return forecast_each_series(history, keys, date, target, last, horizon,
                                "trend double, season double, holiday double, prediction double", run)


def sales_effects(panel: DataFrame, keys: Sequence[str], date: str, target: str, price: str, promotion: str,
                  fewest: int = 52, penalty: float = 0.001) -> DataFrame:
    """How the logarithm of a series' sales moves with price, promotions, the holiday season and time.

    Columns: keys, ``weeks`` used, ``price_effect`` (the elasticity), ``promo_effect``, ``holiday_effect`` and ``trend`` per year,
    with a yearly wave accounted for. Weeks without sales or a price are left out, then series with under ``fewest``
    weeks. What never varies has no effect.
    """
    rows = panel.where((F.col(target) > 0) & (F.col(price) > 0)).select(
        *keys, F.col(date).alias("day"), F.log(target).alias("sales"), F.log(price).alias("price"),
        F.coalesce((F.col(promotion) == 1).cast("double"), F.lit(0.0)).alias("promotion"))

    def run(pdf: pd.DataFrame) -> dict | None:
        if len(pdf) < fewest:
            return None
        days = pd.DatetimeIndex(pdf["day"])
        years = (days - pd.Timestamp("2021-01-04")).days.to_numpy() / YEAR
        x = np.column_stack([pdf["price"], pdf["promotion"], holiday_months(days), years, np.cos(2 * np.pi * years),
                             np.sin(2 * np.pi * years), np.ones(len(pdf))])
        found = penalised_fit(x, pdf["sales"].to_numpy(), np.array([penalty] * 6 + [0.0]))
        return {"weeks": [len(pdf)], "price_effect": found[0], "promo_effect": found[1], "holiday_effect": found[2], "trend": found[3]}

    return for_each_series(rows, keys, "weeks long, price_effect double, promo_effect double, holiday_effect double, trend double", run)
