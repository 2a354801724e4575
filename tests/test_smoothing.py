"""Exponential smoothing with trend and season against a plain loop and a series it can fit exactly."""

import datetime as dt
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from shelfcast.operators.smoothing import COARSE, fit, holt_winters, smooth
from shelfcast.plans.forecasting import holt_winters_forecast
from tests.conftest import data_dir


def plain_error(x, alpha, beta, gamma, season):
    first, second = ([v for v in part if v is not None] for part in (x[:season], x[season:2 * season]))
    level = sum(first) / len(first)
    trend = (sum(second) / len(second) - level) / season if second else 0.0
    seasonal = [0.0 if v is None else v - level for v in x[:season]]
    total = 0.0
    for t in range(season, len(x)):
        error = 0.0 if x[t] is None else x[t] - level - trend - seasonal[t - season]
        level += trend + alpha * error
        trend += beta * error
        seasonal.append(seasonal[t - season] + gamma * error)
        total += error**2
    return total


def test_error_equals_a_plain_loop_and_no_coarse_choice_is_better():
    rng = np.random.default_rng(5)
    x = 20 + np.tile([0, 5, -3, 1], 6) + rng.normal(0, 2, 24)
    x[[3, 9, 10]] = np.nan  # missing weeks
    plain = [None if np.isnan(v) else float(v) for v in x]
    grid = np.array(list(product(COARSE, repeat=3)))
    errors = smooth(x, grid, 4)[3]
    expected = [plain_error(plain, *map(float, p), 4) for p in grid]
    np.testing.assert_allclose(errors, expected, rtol=1e-9)
    assert plain_error(plain, *map(float, fit(x, 4)), 4) <= min(expected)


def test_a_steady_series_continues_and_a_short_one_has_no_forecast(spark):
    last = dt.date(2024, 1, 1)
    rows = [("long", last - dt.timedelta(weeks=w), 7.0) for w in range(104)]
    rows += [("short", last - dt.timedelta(weeks=w), 7.0) for w in range(103)]
    history = spark.createDataFrame(rows, "k string, day date, units double")
    found = holt_winters(history, ["k"], "day", "units", F.lit(last), horizon=2).orderBy("step").collect()
    assert [(r.k, r.day, round(r.prediction, 9), r.sse) for r in found] == [
        ("long", dt.date(2024, 1, 8), 7.0, 0.0), ("long", dt.date(2024, 1, 15), 7.0, 0.0)]


def test_every_series_gets_thirteen_dated_steps(spark):
    rows = holt_winters_forecast(spark, data_dir("sf0.001")).collect()
    steps = {}
    for r in rows:
        steps.setdefault((r.retailer_id, r.object_id), []).append(r.step)
        assert r.prediction >= 0 and r.sse >= 0 and all(0 <= v <= 1 for v in (r.alpha, r.beta, r.gamma))
        assert r.date.weekday() == 0
    assert steps and all(sorted(s) == list(range(1, 14)) for s in steps.values())
    assert max(r.date for r in rows) - min(r.date for r in rows) == dt.timedelta(weeks=12)
