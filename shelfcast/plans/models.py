"""Pooled boosted-tree jobs: encoding, training matrices, holdout, quantile-split and backtest fits."""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.metrics import METRIC_NAMES
from shelfcast.operators import features as feat
from shelfcast.operators.custom import pooled_fold_forecasts
from shelfcast.operators.evaluation import score
from shelfcast.operators.models import (CATEGORICAL, GBT_DEFAULTS, PooledModel, coded_name, fit_pooled,
                                        importance_table, label_codes, with_codes)
from shelfcast.operators.panel import DATE, SERIES_KEYS, TARGET
from shelfcast.operators.splits import before_cutoff, latest_dates_start, numbered_dates, quantile_cutoff
from shelfcast.operators.splits import backtest_folds as folds_of
from shelfcast.operators.trees import HistogramForest
from shelfcast.plans.common import grid, object_weeks, panel, panel_dates
from shelfcast.plans.forecasting import holdout_forecasts
from shelfcast.session import enable_checkpoints, materialize, work_path
from shelfcast.sources.sinks import write_parquet
from shelfcast.sources.tables import table_path

KEYS = list(SERIES_KEYS)
NUMERIC = feat.model_feature_columns()
LAGS = [f"lag_{k}" for k in feat.WEEKLY_LAGS]

# Settings that the search tries unless it is given others; the first are the defaults.
CANDIDATES = ({}, {"maxIter": 100, "maxDepth": 4, "stepSize": 0.1})

# Parts that a fit deals its rows to, and so its tasks. All model jobs take another number as
# ``partitions``: more for more rows. The same number gives the same model on any cluster.
PARTITIONS = 24

# Fitted models by (session, inputs, job, parameters): several reports read
# the same fitted model, and a fit is far costlier than scoring.
_FITTED: dict = {}


def _input_stamp(spark: SparkSession, base_dir: str) -> tuple:
    """Path, length and modification time of each of the panel's files, from any store."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, "object_weeks"))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def _memo(spark: SparkSession, base_dir: str, kind: str, params: dict | None, fit):
    key = (id(spark), spark.sparkContext.applicationId, _input_stamp(spark, base_dir), kind,
           tuple(sorted((params or {}).items())))
    if key not in _FITTED:
        _FITTED[key] = fit()
    return _FITTED[key]


def feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-filled grid with leakage-free model features: lags, trailing statistics, calendar."""
    g = grid(spark, base_dir)
    out = feat.add_calendar(g, DATE, origin_from=panel_dates(spark, base_dir))
    return feat.add_series_features(out, TARGET, KEYS, DATE)


def _all_lags() -> F.Column:
    cond = F.lit(True)
    for c in LAGS:
        cond = cond & F.col(c).isNotNull()
    return cond


def label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer codes 0..k-1 in text order of each categorical panel column's values."""
    return label_codes(object_weeks(spark, base_dir), CATEGORICAL)


def training_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled model features and label of every gap-filled panel row.

    One row per series and week: the keys, ``label`` (units sold, 0 when
    missing) and one column per feature, missing values as 0.
    """
    rows = feature_rows(spark, base_dir)
    return rows.select(*KEYS, DATE, F.coalesce(F.col(TARGET), F.lit(0.0)).alias("label"),
                       *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC])


def supervised_frame(spark: SparkSession, base_dir: str, test_weeks: int = 12) -> DataFrame:
    """Model-ready rows: the full feature set minus rows with a missing lag.

    Features are computed on the whole history (train plus test), so test
    rows see the actual earlier weeks; ``split`` marks rows after the holdout
    cutoff as test.
    """
    g = grid(spark, base_dir)
    full = feat.build_features(g, TARGET, KEYS, DATE)
    test_start = latest_dates_start(panel_dates(spark, base_dir), test_weeks, DATE)
    return (full.where(_all_lags())
            .withColumn("split", F.when(F.col(DATE) >= test_start, "test").otherwise("train")))


def feature_table_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the full feature table of the gap-filled panel, write it and return it as read back."""
    g = grid(spark, base_dir)
    full = feat.build_features(g, TARGET, KEYS, DATE)
    path = out_dir or work_path(spark, "feature_table")
    return write_parquet(full, path)


@dataclass
class PooledForecast:
    """Scored rows of a pooled model with the model and its category codes."""

    rows: DataFrame
    model: PooledModel
    codes: DataFrame | None = None


def gbt_holdout(spark: SparkSession, base_dir: str, test_weeks: int = 12,
                params: dict | None = None, model_dir: str | None = None,
                partitions: int = PARTITIONS) -> PooledForecast:
    """Fit on weeks before the holdout and forecast each held-out week one step ahead."""
    return _memo(spark, base_dir, f"holdout-{test_weeks}-{model_dir}-{partitions}", params,
                 lambda: _gbt_holdout(spark, base_dir, test_weeks, params, model_dir, partitions))


def _gbt_holdout(spark: SparkSession, base_dir: str, test_weeks: int,
                 params: dict | None, model_dir: str | None, partitions: int) -> PooledForecast:
    enable_checkpoints(spark)
    rows = feature_rows(spark, base_dir).where(_all_lags())
    test_start = latest_dates_start(panel_dates(spark, base_dir), test_weeks, DATE)
    train = rows.where(F.col(DATE) < test_start)
    test = rows.where(F.col(DATE) >= test_start)
    model = fit_pooled(train, NUMERIC, TARGET, [*KEYS, DATE], params=params, name="gbt", partitions=partitions)
    model.model.write().overwrite().save(model_dir or work_path(spark, "gbt_holdout_model"))
    scored = model.predict(test)
    out = scored.select(*KEYS, DATE, F.col(TARGET).alias("actual"), "prediction",
                        F.lit("gbt").alias("model_name"))
    return PooledForecast(out, model)


def gbt_holdout_forecast(spark: SparkSession, base_dir: str, params: dict | None = None,
                         partitions: int = PARTITIONS) -> DataFrame:
    """One pooled boosted-tree model forecasting the 12 held-out weeks one step ahead."""
    return gbt_holdout(spark, base_dir, params=params, partitions=partitions).rows


def model_comparison_leaderboard(spark: SparkSession, base_dir: str, params: dict | None = None,
                                 partitions: int = PARTITIONS) -> DataFrame:
    """Held-out accuracy of the four baselines and the boosted-tree model, by MAE."""
    pairs, _ = holdout_forecasts(panel(spark, base_dir), 12, dates=panel_dates(spark, base_dir))
    base = score(pairs, ["model_name"])
    gbt = score(gbt_holdout(spark, base_dir, params=params, partitions=partitions).rows, ["model_name"])
    return base.unionByName(gbt).select("model_name", *METRIC_NAMES) \
        .orderBy(F.col("MAE").asc_nulls_last(), "model_name")


def _quantile_split_fit(spark: SparkSession, rows: DataFrame, regressor=None, params: dict | None = None,
                        name: str = "gbt", partitions: int = PARTITIONS) -> PooledForecast:
    cutoff = quantile_cutoff(rows, 0.8, DATE)
    codes = materialize(label_codes(rows, CATEGORICAL))
    rows = with_codes(rows, codes)
    train = rows.where(before_cutoff(DATE, cutoff))
    test = rows.where(~before_cutoff(DATE, cutoff))
    features = [*NUMERIC, *map(coded_name, CATEGORICAL)]
    model = fit_pooled(train, features, TARGET, [*KEYS, DATE], regressor=regressor, params=params, name=name,
                       partitions=partitions)
    out = model.predict(test).select(*KEYS, DATE, F.col(TARGET).alias("actual"), "prediction")
    return PooledForecast(out, model, codes)


def gbt_quantile_split(spark: SparkSession, base_dir: str, regressor=None, params: dict | None = None,
                       name: str = "gbt", partitions: int = PARTITIONS) -> PooledForecast:
    """Fit on grid rows up to the 0.8 row-quantile date; score every later row.

    The features are written first, as the cutoff, the codes, the fit and the scoring all read them.
    """
    enable_checkpoints(spark)

    def fitted() -> PooledForecast:
        rows = write_parquet(feature_rows(spark, base_dir), work_path(spark, "quantile_split_features"))
        return _quantile_split_fit(spark, rows, regressor, params, name, partitions)

    if regressor is not None:
        return fitted()
    return _memo(spark, base_dir, f"quantile-{name}-{partitions}", params, fitted)


def gbt_quantile_split_forecast(spark: SparkSession, base_dir: str, params: dict | None = None,
                                partitions: int = PARTITIONS) -> DataFrame:
    """Pooled boosted-tree predictions for every grid row after the 0.8 row-quantile date."""
    return gbt_quantile_split(spark, base_dir, params=params, partitions=partitions).rows


def gbt_forecast_custom(spark: SparkSession, base_dir: str, regressor=None,
                        params: dict | None = None, name: str | None = None,
                        partitions: int = PARTITIONS) -> DataFrame:
    """The pooled forecast with a caller-chosen Spark ML regressor (default: a random forest)."""
    if regressor is None:
        # the trees of a forest don't depend on each other, so ten at a time grow in one pass over the rows
        regressor = HistogramForest(numTrees=300, maxDepth=6, subsamplingRate=0.8,
                                    featureSubsetStrategy="0.8", seed=42)
        name = name or "random_forest"
    name = name or type(regressor).__name__
    res = gbt_quantile_split(spark, base_dir, regressor, params, name, partitions)
    return res.rows.withColumn("model_name", F.lit(name))


def gbt_feature_importance(spark: SparkSession, base_dir: str, top: int = 20, params: dict | None = None,
                           partitions: int = PARTITIONS) -> DataFrame:
    """The twenty most important features of the pooled boosted-tree model."""
    res = gbt_quantile_split(spark, base_dir, params=params, partitions=partitions)
    return importance_table(res.model, spark, top)


def advanced_model_by_segment(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              params: dict | None = None, partitions: int = PARTITIONS) -> DataFrame:
    """Train on the written feature table with a row-quantile split; accuracy per retailer.

    The feature table is written first and the model is trained from the
    written copy; the top 20 feature importances are saved beside the model.
    """
    enable_checkpoints(spark)
    root = out_dir or work_path(spark, "advanced_model")
    rows = write_parquet(feature_rows(spark, base_dir), os.path.join(root, "features"))
    res = _quantile_split_fit(spark, rows, params=params, partitions=partitions)
    res.model.model.write().overwrite().save(os.path.join(root, "model"))
    importance_table(res.model, spark, 20).write.mode("overwrite").parquet(
        os.path.join(root, "importances"))
    return score(res.rows, ["retailer_id"]).select("retailer_id", *METRIC_NAMES)


def gbt_rolling_backtest(spark: SparkSession, base_dir: str, horizon: int = 13,
                         n_splits: int = 4, params: dict | None = None,
                         parallelism: int = 4, partitions: int = PARTITIONS) -> DataFrame:
    """Refit the pooled model on each expanding fold; one-step-ahead accuracy per fold.

    The fold table (``n_splits`` rows) is collected because each fold is a
    separate model fit; every fit and score is distributed,
    and up to ``parallelism`` folds are fitted at once.
    """
    enable_checkpoints(spark)
    rows = feature_rows(spark, base_dir).where(_all_lags())
    dates = panel_dates(spark, base_dir)
    folds = folds_of(dates, horizon, n_splits, 52, DATE).collect()
    rows = materialize(rows.join(F.broadcast(numbered_dates(dates, DATE)), DATE))

    def fit_predict(train: DataFrame, test: DataFrame) -> DataFrame:
        return fit_pooled(train, NUMERIC, TARGET, [*KEYS, DATE], params=params, partitions=partitions).predict(test)

    scored = pooled_fold_forecasts(rows, folds, fit_predict, horizon=horizon,
                                   parallelism=parallelism)
    pairs = scored.select("fold", "train_end", F.coalesce(F.col(TARGET), F.lit(0.0)).alias("actual"),
                          "prediction")
    return score(pairs, ["fold", "train_end"], with_count="n_test") \
        .select("fold", "train_end", "n_test", *METRIC_NAMES)


def gbt_future_forecast(spark: SparkSession, base_dir: str, horizon: int = 13, out_dir: str | None = None,
                        params: dict | None = None, partitions: int = PARTITIONS) -> DataFrame:
    """Forecast every series for the ``horizon`` weeks after the panel's last one.

    The model is fitted on the whole history and saved. It forecasts one week at a time, and
    each forecast takes the place of the unknown sales in the features of the weeks after it.
    Only the last year of each series is read for that. Series without any sales value have no
    forecast. The forecasts are written and returned as read back.
    """
    enable_checkpoints(spark)
    root = out_dir or work_path(spark, "future_forecast")
    model = fit_pooled(feature_rows(spark, base_dir).where(_all_lags()), NUMERIC, TARGET, [*KEYS, DATE],
                       params=params, partitions=partitions)
    model.model.write().overwrite().save(os.path.join(root, "model"))

    dates = panel_dates(spark, base_dir)
    last = dates.agg(F.max(DATE)).first()[0]
    history = grid(spark, base_dir).select(*KEYS, DATE, TARGET)
    series = materialize(history.where(F.col(TARGET).isNotNull()).select(*KEYS).distinct())
    recent = materialize(history.join(series, KEYS, "left_semi")
                         .where(F.col(DATE) > F.date_sub(F.lit(last), 7 * max(feat.WEEKLY_LAGS))))
    steps = []
    for step in range(1, horizon + 1):
        week = F.date_add(F.lit(last), 7 * step)
        ahead = series.select(*KEYS, week.alias(DATE), F.lit(None).cast("double").alias(TARGET))
        known = reduce(DataFrame.unionByName, [s.drop("step") for s in steps], recent)
        rows = feat.add_series_features(known.unionByName(ahead), TARGET, KEYS, DATE).where(F.col(DATE) == week)
        scored = model.predict(feat.add_calendar(rows, DATE, origin_from=dates))
        steps.append(materialize(scored.select(*KEYS, DATE, F.col("prediction").alias(TARGET),
                                               F.lit(step).alias("step"))))
    forecasts = reduce(DataFrame.unionByName, steps).select(
        *KEYS, "step", DATE, F.lit("gbt").alias("model_name"), F.col(TARGET).alias("prediction"))
    return write_parquet(forecasts, os.path.join(root, "forecasts"))


def tune_gbt_settings(spark: SparkSession, base_dir: str, candidates: Sequence[dict] = CANDIDATES,
                      weeks: int = 12, model_dir: str | None = None, parallelism: int = 2,
                      partitions: int = PARTITIONS) -> DataFrame:
    """Compare boosted-tree settings on validation weeks and score the best on later test weeks.

    ``candidates`` replace defaults of the regressor. Each is fitted on the weeks before the
    validation weeks, up to ``parallelism`` at once. The one with the smallest mean absolute
    error there is fitted again on all weeks before the test weeks, scored on those and saved.
    One row per candidate; only the winner has a ``test_mae``.
    """
    enable_checkpoints(spark)
    dates = panel_dates(spark, base_dir)
    rows = materialize(feature_rows(spark, base_dir).where(_all_lags()))
    test_start = latest_dates_start(dates, weeks, DATE)
    validation_start = latest_dates_start(dates, 2 * weeks, DATE)

    def fitted(settings: dict, before) -> PooledModel:
        return fit_pooled(rows.where(F.col(DATE) < before), NUMERIC, TARGET, [*KEYS, DATE], params=settings,
                          partitions=partitions)

    def error(model: PooledModel, among: DataFrame) -> float | None:
        return model.predict(among).agg(F.avg(F.abs(F.col("_actual") - F.col("prediction")))).first()[0]

    scored = rows.withColumn("_actual", F.col(TARGET)).where(F.col(TARGET).isNotNull())
    validation = scored.where((F.col(DATE) >= validation_start) & (F.col(DATE) < test_start))
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        errors = list(pool.map(lambda c: error(fitted(c, validation_start), validation), candidates))
    order = sorted(range(len(candidates)), key=lambda i: (errors[i] is None, errors[i] or 0.0, i))
    winner = fitted(candidates[order[0]], test_start)
    winner.model.write().overwrite().save(model_dir or work_path(spark, "tuned_model"))
    test_error = error(winner, scored.where(F.col(DATE) >= test_start))

    found = []
    for i, settings in enumerate(candidates):
        used = GBT_DEFAULTS | settings
        found.append((i + 1, used["maxIter"], used["maxDepth"], used["stepSize"], used["subsamplingRate"],
                      errors[i], test_error if i == order[0] else None, order.index(i) + 1))
    return spark.createDataFrame(found, "candidate int, trees int, max_depth int, learning_rate double, "
                                        "sampling double, validation_mae double, test_mae double, rank int")
