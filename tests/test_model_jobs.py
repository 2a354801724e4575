"""Model jobs over the stored panel, with a small model for speed."""

import datetime as dt
import math
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from shelfcast.operators.splits import before_cutoff, quantile_cutoff
from shelfcast.plans import forecasting, models
from shelfcast.plans.common import grid
from tests.conftest import data_dir

SMALL = {"maxIter": 5}


def test_comparison_keeps_the_baseline_rows_and_adds_the_model(spark):
    base = data_dir("sf0.001")
    both = models.model_comparison_leaderboard(spark, base, params=SMALL).collect()
    baselines = {r.model_name: r for r in forecasting.baseline_holdout_leaderboard(spark, base).collect()}
    assert sorted(r.model_name for r in both) == sorted([*baselines, "gbt"])
    for r in both:
        if r.model_name in baselines:
            for m in ("MAE", "RMSE", "MAPE", "sMAPE", "WAPE", "Bias"):
                a, b = r[m], baselines[r.model_name][m]
                assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12)
    maes = [r.MAE for r in both]
    assert maes == sorted(maes)


def test_partitions_decide_a_fit_and_shuffle_settings_do_not(spark, monkeypatch):
    used, plain = [], models.fit_pooled
    monkeypatch.setattr(models, "fit_pooled", lambda *a, **k: used.append(k["partitions"]) or plain(*a, **k))
    monkeypatch.setattr(models, "_FITTED", {})
    found, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    for shuffles in ("3", "20"):
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
        models._FITTED.clear()
        rows = models.gbt_holdout_forecast(spark, data_dir("sf0.001"), params={"maxIter": 2}, partitions=5)
        found.append(sorted((r.retailer_id, r.object_id, r.date, r.prediction) for r in rows.collect()))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert used == [5, 5] and found[0] == found[1]


def test_training_matrix_is_zero_filled_on_the_whole_grid(spark):
    base = data_dir("sf0.001")
    m = models.training_matrix(spark, base)
    assert m.count() == models.feature_rows(spark, base).count()
    numeric = [c for c in m.columns if c not in ("retailer_id", "object_id", "date")]
    nulls = m.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in numeric]).first()
    assert all(v == 0 for v in nulls)


@pytest.fixture(scope="module")
def later_rows(spark):
    """Series and date of every grid row after the row-quantile date."""
    g = grid(spark, data_dir("sf0.001"))
    later = g.where(~before_cutoff("date", quantile_cutoff(g, 0.8, "date")))
    return sorted((r.retailer_id, r.object_id, r.date) for r in later.collect())


def _check_forecast(found, later_rows):
    rows = found.collect()
    assert sorted((r.retailer_id, r.object_id, r.date) for r in rows) == later_rows
    assert all(r.prediction >= 0 for r in rows)


def test_quantile_split_forecast_scores_every_later_row(spark, later_rows):
    base = data_dir("sf0.001")
    _check_forecast(models.gbt_quantile_split(spark, base, params=SMALL).rows, later_rows)
    top = models.gbt_feature_importance(spark, base, top=5, params=SMALL)
    assert 0 < top.count() <= 5


def test_any_regressor_scores_the_same_rows(spark, later_rows):
    forest = RandomForestRegressor(numTrees=3, maxDepth=3, seed=1)
    found = models.gbt_forecast_custom(spark, data_dir("sf0.001"), forest, name="small_forest")
    assert [r.model_name for r in found.select("model_name").distinct().collect()] == ["small_forest"]
    _check_forecast(found, later_rows)


def test_model_by_segment_scores_every_retailer(spark, later_rows):
    scores = models.advanced_model_by_segment(spark, data_dir("sf0.001"), params=SMALL).collect()
    assert {r.retailer_id for r in scores} == {retailer for retailer, _, _ in later_rows}
    assert all(r.MAE is None or r.RMSE >= r.MAE >= 0 for r in scores)


def test_rolling_backtest_has_the_baselines_folds(spark):
    base = data_dir("sf0.001")
    found = {r.fold: r for r in models.gbt_rolling_backtest(spark, base, params={"maxIter": 2}).collect()}
    folds = {r.fold: r.train_end for r in forecasting.backtest_folds(spark, base).collect()}
    assert {k: r.train_end for k, r in found.items()} == folds
    assert all(r.n_test > 0 and r.RMSE >= r.MAE for r in found.values())


def _write_panel(spark, folder, units):
    """A made-up panel of three series over 90 weeks, with ``units(series, week)`` sold."""
    monday = dt.date(2022, 1, 3)
    weeks = [("r", f"o{s}", monday + dt.timedelta(weeks=w), units(s, w)) for s in range(3) for w in range(90)]
    stored = spark.read.parquet(os.path.join(data_dir("sf0.001"), "object_weeks.parquet")).schema
    made = spark.createDataFrame(weeks, "retailer_id string, object_id string, date date, units_sold double")
    made.select(*[F.col(f.name).cast(f.dataType) if f.name in made.columns
                  else F.lit(None).cast(f.dataType).alias(f.name) for f in stored]
                ).write.parquet(os.path.join(folder, "object_weeks.parquet"))
    return monday + dt.timedelta(weeks=89)


def test_quantile_split_reads_written_features(spark, tmp_path):
    _write_panel(spark, str(tmp_path), lambda s, w: 10.0 + 20 * s + 15 * (w % 2))
    rows = models.gbt_quantile_split(spark, str(tmp_path), params={"maxIter": 1}).rows
    assert rows.inputFiles() and not any("object_weeks" in f for f in rows.inputFiles())
    assert rows.count() == 3 * 18


def test_future_forecast_continues_constant_sales_and_skips_series_without_any(spark, tmp_path):
    last = _write_panel(spark, str(tmp_path), lambda s, w: None if s == 2 else 40.0)
    out = str(tmp_path / "out")
    # a series without sales has no complete lags, so the model never sees it
    rows = models.gbt_future_forecast(spark, str(tmp_path), out_dir=out, params=SMALL).collect()
    assert sorted((r.object_id, r.step, r.date) for r in rows) == [
        (o, h, last + dt.timedelta(weeks=h)) for o in ("o0", "o1") for h in range(1, 14)]
    assert all(math.isclose(r.prediction, 40.0, rel_tol=0.01) for r in rows)
    assert PipelineModel.load(os.path.join(out, "model")).stages


def test_search_ranks_by_validation_weeks_alone(spark, tmp_path):
    candidates = [{"maxIter": 1, "maxDepth": 1}, {"maxIter": 4, "maxDepth": 3}]

    def searched(name, test_sales):
        folder = str(tmp_path / name)
        _write_panel(spark, folder, lambda s, w: test_sales if w >= 78 else 10.0 + 20 * s + 15 * (w % 2))
        found = models.tune_gbt_settings(spark, folder, candidates, model_dir=str(tmp_path / f"{name}-model"))
        return found.orderBy("candidate").collect()

    low, high = searched("low", 5.0), searched("high", 500.0)
    assert [r.rank for r in low] == [r.rank for r in high] == [2, 1]
    for a, b in zip(low, high):
        assert math.isclose(a.validation_mae, b.validation_mae, rel_tol=1e-9)
        assert (a.test_mae is None) == (a.rank != 1)
    assert high[1].test_mae > low[1].test_mae
    assert PipelineModel.load(str(tmp_path / "low-model")).stages
