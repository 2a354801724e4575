"""User-written models plug into the forecast and backtest jobs."""

import math

import numpy as np
from pyspark.sql import functions as F

from shelfcast.operators.custom import DriftForecaster, pooled_fold_forecasts, series_forecasts
from shelfcast.operators.evaluation import score
from shelfcast.plans.common import panel, panel_dates
from shelfcast.plans.forecasting import backtest_pairs, custom_backtest_pairs, custom_forecaster
from shelfcast.operators.splits import backtest_folds, numbered_dates
from tests.conftest import data_dir


class LastValue:
    def fit(self, values):
        self.last = float(values[-1])
        return self

    def predict(self, horizon):
        return np.full(horizon, self.last)


def test_a_plugged_in_last_value_model_scores_like_the_naive_baseline(spark):
    base = data_dir("sf0.001")
    p, dates = panel(spark, base), panel_dates(spark, base)
    mine = score(custom_backtest_pairs(p, LastValue, "last", dates=dates), ["fold"], with_count="n")
    naive = score(backtest_pairs(p, dates=dates).where("model_name = 'naive'"), ["fold"], with_count="n")
    got = {r.fold: r for r in mine.collect()}
    for r in naive.collect():
        assert got[r.fold].n == r.n
        assert math.isclose(got[r.fold].MAE, r.MAE, rel_tol=1e-9)


def test_series_forecasts_skip_empty_series_and_use_the_model(spark):
    rows = [("a", "x", i, float(i)) for i in range(1, 6)] + [("b", "x", 1, None)]
    df = spark.createDataFrame(rows, "retailer_id string, object_id string, date int, units_sold double")
    fc = series_forecasts(df, ["retailer_id", "object_id"], "date", "units_sold", 3, DriftForecaster, "drift")
    got = sorted((r.retailer_id, r.step, r.prediction) for r in fc.collect())
    assert got == [("a", 1, 6.0), ("a", 2, 7.0), ("a", 3, 8.0)]


def test_pooled_model_runs_per_fold(spark):
    base = data_dir("sf0.001")
    dates = panel_dates(spark, base)
    rows = panel(spark, base).join(F.broadcast(numbered_dates(dates)), "date")
    folds = backtest_folds(dates).collect()

    def mean_model(train, test):
        m = train.agg(F.avg("units_sold")).scalar()
        return test.withColumn("prediction", m)

    out = pooled_fold_forecasts(rows, folds, mean_model)
    counts = {r.fold: r["count"] for r in out.groupBy("fold").count().collect()}
    assert sorted(counts) == [1, 2, 3, 4] and all(c > 0 for c in counts.values())


def test_custom_forecaster_report_has_every_model_and_fold(spark):
    out = custom_forecaster(spark, data_dir("sf0.001"))
    got = {(r.model_name, r.fold) for r in out.collect()}
    assert got == {(m, f) for m in ("drift", "naive", "seasonal_naive", "moving_average", "ses")
                   for f in (1, 2, 3, 4)}
