"""Baseline holdouts on the harmonized feed panel, whose series keys may be missing."""

import math

from shelfcast.operators.evaluation import score
from shelfcast.plans.common import panel, panel_dates
from shelfcast.plans.feeds import feed_baseline_leaderboard
from shelfcast.plans.forecasting import holdout_forecasts
from tests.conftest import data_dir

METRICS = ("MAE", "RMSE", "MAPE", "sMAPE", "WAPE", "Bias")


def same_scores(a, b, keys):
    """Equal rows and counts; metrics equal up to the order of floating-point sums."""
    left = {tuple(r[k] for k in keys): r for r in a.collect()}
    right = {tuple(r[k] for k in keys): r for r in b.collect()}
    assert left.keys() == right.keys()
    for key, r in left.items():
        for m in METRICS:
            x, y = r[m], right[key][m]
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
        if "n" in r.asDict():
            assert r["n"] == right[key]["n"]


def test_null_safe_pairing_equals_plain_pairing_without_missing_keys(spark):
    base = data_dir("odd")
    p, d = panel(spark, base), panel_dates(spark, base)
    plain, _ = holdout_forecasts(p, 13, dates=d)
    safe, _ = holdout_forecasts(p, 13, dates=d, null_safe=True)
    a, b = score(plain, ["retailer_id", "model_name"]), score(safe, ["retailer_id", "model_name"])
    same_scores(a, b, ["retailer_id", "model_name"])


def test_feed_leaderboard_ranks_four_models_for_every_feed(spark):
    rows = feed_baseline_leaderboard(spark, data_dir("sf0.001")).collect()
    by_feed = {}
    for r in rows:
        by_feed.setdefault(r.retailer, []).append(r)
    assert sorted(by_feed) == ["DG", "SF", "WG"]
    for feed_rows in by_feed.values():
        assert sorted(r.rank for r in feed_rows) == [1, 2, 3, 4]
        ordered = sorted(feed_rows, key=lambda r: r.rank)
        assert all(x.MAE <= y.MAE for x, y in zip(ordered, ordered[1:]))


def test_null_safe_backtest_equals_plain_backtest_without_missing_keys(spark):
    from shelfcast.plans.forecasting import backtest_pairs
    base = data_dir("sf0.001")
    p, d = panel(spark, base), panel_dates(spark, base)
    a = score(backtest_pairs(p, dates=d), ["model_name", "fold"], with_count="n")
    b = score(backtest_pairs(p, dates=d, null_safe=True), ["model_name", "fold"], with_count="n")
    assert a.count() == 16
    same_scores(a, b, ["model_name", "fold"])


def test_feed_backtest_scores_every_feed_model_and_fold(spark):
    from shelfcast.plans.feeds import feed_series_backtest
    rows = feed_series_backtest(spark, data_dir("sf0.001")).collect()
    assert {(r.retailer, r.model_name, r.fold) for r in rows} == {
        (f, m, k) for f in ("DG", "SF", "WG")
        for m in ("naive", "seasonal_naive", "moving_average", "ses") for k in (1, 2, 3, 4)}
    assert all(r.n_test > 0 for r in rows)
