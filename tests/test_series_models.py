"""Seasonal ARIMA and penalised regressions against plain versions and simulated series."""

import datetime as dt
import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import arima
from shelfcast.operators.regression import sales_effects, trend_season_holiday
from shelfcast.plans.forecasting import arima_forecast, trend_season_holiday_forecast
from shelfcast.plans.insights import price_promotion_effects
from tests.conftest import data_dir

LAST = dt.date(2024, 12, 30)


def simulated(rng, n, phi, theta, season, mu=0.0, sigma=1.0):
    """Seasonal changes, by the model's own recursion."""
    e = rng.normal(0, sigma, n + 500)
    w = np.zeros(n + 500)
    for t in range(season, n + 500):
        w[t] = phi * w[t - 1] + e[t] + theta * e[t - season]
    return w[-n:] + mu


def kalman_loglik(w, phi, theta, mu, sigma2, season):
    """The likelihood week by week, from a state of the last value and the last season's errors."""
    size = season + 1
    move, noise = np.zeros((size, size)), np.zeros(size)
    move[0, 0], move[0, season] = phi, theta
    for i in range(2, size):
        move[i, i - 1] = 1
    noise[[0, 1]] = 1
    mean, spread = np.zeros(size), np.eye(size) * sigma2
    for _ in range(3000):  # to the steady spread
        spread = move @ spread @ move.T + sigma2 * np.outer(noise, noise)
    total = 0.0
    for y in w:
        if not math.isnan(y):
            error, variance = y - mu - mean[0], spread[0, 0]
            total -= (math.log(2 * math.pi * variance) + error**2 / variance) / 2
            mean, spread = mean + spread[:, 0] * error / variance, spread - np.outer(spread[:, 0], spread[0]) / variance
        mean, spread = move @ mean, move @ spread @ move.T + sigma2 * np.outer(noise, noise)
    return total, mean[0] + mu


def test_likelihood_and_forecast_equal_a_kalman_filter():
    rng = np.random.default_rng(6)
    for phi, theta in [(0.7, -0.4), (-0.3, 0.8), (0.0, 0.0)]:
        w = simulated(rng, 60, phi, theta, 4, mu=2.0)
        w[[3, 10, 11, 40]] = np.nan
        x = np.concatenate([[50.0, 60.0, 70.0, 80.0], np.zeros(60)])
        for t in range(60):
            x[t + 4] = x[t] + w[t]
        known = np.where(np.isnan(x), np.nan, x)
        w = known[4:] - known[:-4]
        got = arima.forecast(known, 1, 4)
        if got is None:
            continue
        loglik, ahead = kalman_loglik(w, got["phi"], got["theta"], got["mu"], got["sigma2"], 4)
        assert got["loglik"] == pytest.approx(loglik, abs=1e-6)
        base = known[:61][~np.isnan(known[:61])][-1]
        assert got["prediction"][0] == pytest.approx(max(0.0, base + ahead), abs=1e-6)
        at = np.flatnonzero(~np.isnan(w))
        assert got["loglik"] >= max(arima.fitted(at, w[at], *p, 4).loglik for p in product(arima.COARSE, repeat=2))


def test_parameters_of_a_simulated_series_are_recovered():
    w = simulated(np.random.default_rng(9), 400, 0.6, -0.5, 4, mu=1.0, sigma=2.0)
    fit = arima.best_fit(np.arange(400), w, 4)
    assert (fit.phi, fit.theta, fit.mu, fit.sigma2) == pytest.approx((0.6, -0.5, 1.0, 4.0), abs=0.5)


def test_steady_changes_go_on_and_short_series_have_no_forecast():
    x = np.arange(20.0)
    x[17] = np.nan
    got = arima.forecast(x, 3, 4)
    assert got["prediction"].tolist() == [20.0, 16.0 + 4, 22.0] and got["phi"] is None
    assert arima.forecast(np.arange(7.0), 3, 4) is None and arima.forecast(np.arange(3.0), 3, 4) is None


@pytest.mark.parametrize("job", [arima_forecast, trend_season_holiday_forecast])
def test_every_long_series_gets_thirteen_dated_steps(spark, job):
    rows = job(spark, data_dir("odd")).collect()
    steps = {}
    for r in rows:
        steps.setdefault((r.retailer_id, r.object_id), []).append(r.step)
        assert r.prediction >= 0 and r.date == LAST + dt.timedelta(weeks=r.step)
    assert steps and all(sorted(s) == list(range(1, 14)) for s in steps.values())


def test_parts_of_a_forecast_equal_the_normal_equations(spark):
    rng = np.random.default_rng(7)
    n = 120
    days = [LAST - dt.timedelta(weeks=n - 1 - i) for i in range(n)]
    y = 100 + 0.5 * np.arange(n) + 20 * np.cos(np.arange(n) / 8) + rng.normal(0, 3, n)
    known = sorted({0} | set(rng.choice(n, 90, replace=False).tolist()))

    def columns(day, i):
        u, v = i / (n - 1), (day - dt.date(1970, 1, 1)).days / 365.25
        return ([1, u] + [max(0.0, u - 0.032 * j) for j in range(1, 26)] + [math.cos(2 * math.pi * k * v) for k in range(1, 11)]
                + [math.sin(2 * math.pi * k * v) for k in range(1, 11)] + [float(day.month in (11, 12))])

    x = np.array([columns(days[i], i) for i in known])
    found = np.linalg.solve(x.T @ x + np.diag([0.0] * 2 + [1.0] * 46), x.T @ y[known])
    ahead = np.array([columns(LAST + dt.timedelta(weeks=h), n - 1 + h) for h in (1, 2)])
    rows = [("a", days[i], float(y[i])) for i in known] + [("short", d, 1.0) for d in days[:51]]
    got = {c: trend_season_holiday(spark.createDataFrame([(k, d, v + c) for k, d, v in rows], "k string, day date, y double"),
                                   ["k"], "day", "y", F.lit(LAST), horizon=2).orderBy("step").collect() for c in (0.0, 1000.0)}
    for r, more, a in zip(got[0.0], got[1000.0], ahead):
        assert (r.trend, r.season, r.holiday) == pytest.approx((a[:27] @ found[:27], a[27:47] @ found[27:47], a[47] * found[47]), abs=1e-5)
        assert (more.trend - 1000, more.season, more.holiday) == pytest.approx((r.trend, r.season, r.holiday), abs=1e-6)
        assert r.prediction == pytest.approx(max(0.0, a @ found), abs=1e-5)
    assert len(got[0.0]) == 2


def test_planted_effects_are_found(spark):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(150):
        day, price, promo = LAST - dt.timedelta(weeks=i), float(rng.uniform(2, 9)), int(rng.random() < 0.2)
        sales = math.exp(5 - 1.5 * math.log(price) + 0.4 * promo + 0.3 * (day.month > 10))
        rows += [("a", day, sales, price, promo), ("double", day, 2 * sales, price, promo), ("flat", day, sales, 3.0, None)]
    rows += [("a", LAST, 0.0, 1.0, 1), ("a", LAST, 5.0, None, 1), ("short", LAST, 5.0, 1.0, 1)]
    got = {r.k: r for r in sales_effects(spark.createDataFrame(rows, "k string, day date, y double, price double, promo int"),
                                         ["k"], "day", "y", "price", "promo").collect()}
    assert sorted(got) == ["a", "double", "flat"] and got["a"].weeks == 150
    assert tuple(got["a"][2:]) == pytest.approx((-1.5, 0.4, 0.3, 0.0), abs=0.01)
    assert tuple(got["double"][2:]) == pytest.approx(tuple(got["a"][2:]), abs=1e-9)
    assert got["flat"].price_effect == pytest.approx(0, abs=0.01) and got["flat"].promo_effect == pytest.approx(0, abs=1e-9)


def test_effects_are_reported_for_the_panel(spark):
    assert price_promotion_effects(spark, data_dir("odd")).where("weeks >= 52 and price_effect is not null").count() > 0
