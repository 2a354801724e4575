"""Baseline forecasting jobs: forecasts, holdouts, backtests and leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import week_start
from shelfcast.functions.metrics import METRIC_NAMES as METRICS
from shelfcast.operators.arima import seasonal_arima
from shelfcast.operators.baselines import baseline_forecasts
from shelfcast.operators.custom import DriftForecaster, series_forecasts
from shelfcast.operators.evaluation import rank_by, score
from shelfcast.operators.panel import DATE, SERIES_KEYS, TARGET, date_bound, total_series
from shelfcast.operators.pos import weekly_item_sales, with_day
from shelfcast.operators.regression import trend_season_holiday
from shelfcast.operators.smoothing import holt_winters
from shelfcast.operators.splits import (backtest_folds as folds_of, before_cutoff,
                                        last_date_before, latest_dates_start, numbered_dates,
                                        quantile_cutoff, quantile_cutoff_day)
from shelfcast.plans.common import panel, panel_dates
from shelfcast.session import work_path
from shelfcast.sources.sinks import write_parquet
from shelfcast.sources.tables import read_table

HORIZON = 13
KEYS = list(SERIES_KEYS)


def _single_model(spark: SparkSession, base_dir: str, model: str) -> DataFrame:
    p = panel(spark, base_dir)
    origin = date_bound(panel_dates(spark, base_dir), DATE, "max")
    fc = baseline_forecasts(p, KEYS, DATE, TARGET, HORIZON, origin=origin, models=[model])
    return fc.select(*KEYS, "step", DATE, "prediction")


def forecast_naive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every series 13 weeks ahead: repeat the last observed value."""
    return _single_model(spark, base_dir, "naive")


def forecast_seasonal_naive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every series 13 weeks ahead: the value one 52-week season earlier."""
    return _single_model(spark, base_dir, "seasonal_naive")


def forecast_moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every series 13 weeks ahead: the flat mean of its last four observed values."""
    return _single_model(spark, base_dir, "moving_average")


def forecast_ses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every series 13 weeks ahead: simple exponential smoothing at alpha 0.3."""
    return _single_model(spark, base_dir, "ses")


def baseline_forecast_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """All four baselines for every series, 13 weeks ahead, in one dated long table."""
    p = panel(spark, base_dir)
    origin = date_bound(panel_dates(spark, base_dir), DATE, "max")
    return baseline_forecasts(p, KEYS, DATE, TARGET, HORIZON, origin=origin)


def holdout_forecasts(p: DataFrame, test_weeks: int, keys=KEYS,
                      dates: DataFrame | None = None, date: str = DATE, target: str = TARGET,
                      null_safe: bool = False) -> tuple[DataFrame, DataFrame]:
    """Baseline forecasts for the latest ``test_weeks`` dates, paired with the test rows.

    Returns ``(pairs, test)``: pairs carry keys, date, model_name, actual and
    prediction (inner-joined on series and date); ``test`` is the test rows.
    ``dates`` may give the panel's dates more cheaply than ``p`` itself. With
    ``null_safe`` a missing key value pairs with a missing key value.
    """
    dates = p if dates is None else dates
    test_start = latest_dates_start(dates, test_weeks, date)
    cutoff = last_date_before(dates, test_start, date)
    train = p.where(F.col(date) <= cutoff)
    test = p.where(F.col(date) >= test_start)
    fc = baseline_forecasts(train, keys, date, target, test_weeks, origin=cutoff)
    actual = test.withColumnRenamed(target, "actual")
    return _pair(fc, actual, [*keys, date], null_safe), test


def baseline_holdout_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold out the 12 latest weeks and rank the four baselines by accuracy on them."""
    pairs, _ = holdout_forecasts(panel(spark, base_dir), 12, dates=panel_dates(spark, base_dir))
    scores = score(pairs, ["model_name"])
    return scores.select("model_name", *METRICS).orderBy(F.col("MAE").asc_nulls_last(), "model_name")


def best_baseline_by_retailer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which baseline best forecasts each retailer's last 13 weeks, ranked per retailer."""
    pairs, _ = holdout_forecasts(panel(spark, base_dir), 13, dates=panel_dates(spark, base_dir))
    scores = score(pairs, ["retailer_id", "model_name"])
    ranked = rank_by(scores, "MAE", ["retailer_id"], ["model_name"])
    return ranked.select("retailer_id", "model_name", F.col("rank").cast("int"), *METRICS)


def baseline_accuracy_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the four baselines on the 12-week holdout per product category."""
    pairs, _ = holdout_forecasts(panel(spark, base_dir), 12, dates=panel_dates(spark, base_dir))
    scores = score(pairs.where(F.col("category").isNotNull()), ["model_name", "category"])
    return scores.select("model_name", "category", *METRICS)


def total_series_baselines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast the all-series weekly total over as many steps as there are test dates.

    The split is the 0.8 row-quantile of panel dates; the horizon is the
    number of distinct dates after it.
    """
    p = panel(spark, base_dir)
    cutoff = quantile_cutoff(p, 0.8, DATE)
    totals = total_series(p.where(before_cutoff(DATE, cutoff)), DATE, [TARGET])
    horizon = (p.where(~before_cutoff(DATE, cutoff)).select(F.countDistinct(DATE))
               .scalar().cast("int"))
    totals = totals.withColumn("_all", F.lit(1))
    fc = baseline_forecasts(totals, ["_all"], DATE, TARGET, horizon)
    return fc.select("model_name", "step", "prediction")


def quantile_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 0.8 row-quantile date cutoff and the training and test row counts it gives."""
    p = panel(spark, base_dir)
    cut = quantile_cutoff_day(p, 0.8, DATE)
    cutoff = cut.scalar()
    counts = p.agg(F.count_if(before_cutoff(DATE, cutoff)).alias("train_rows"),
                   F.count_if(~before_cutoff(DATE, cutoff)).alias("test_rows"))
    return counts.select(cutoff.alias("cutoff_day"), "train_rows", "test_rows")


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and test parts of the panel, the test part being the 12 latest weeks."""
    p = panel(spark, base_dir)
    test_start = latest_dates_start(panel_dates(spark, base_dir), 12, DATE)
    labelled = p.withColumn("split", F.when(F.col(DATE) >= test_start, "test").otherwise("train"))
    return labelled.groupBy("split").agg(
        F.count("*").alias("n_rows"), F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.count_distinct(*KEYS).alias("n_series"))


def backtest_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four rolling-origin folds: 13-week test windows after at least 52 weeks of history."""
    return folds_of(panel_dates(spark, base_dir), HORIZON, 4, 52, DATE)


def _pair(fc: DataFrame, test: DataFrame, on: list[str], null_safe: bool) -> DataFrame:
    """Inner-join forecasts to test rows; with ``null_safe`` missing keys match each other."""
    if not null_safe:
        return fc.join(test, on=on, how="inner")
    t = test.select(*[F.col(c).alias(f"_t_{c}") for c in test.columns])
    cond = [fc[k].eqNullSafe(t[f"_t_{k}"]) for k in on]
    rest = [c for c in test.columns if c not in on]
    return fc.join(t, cond, "inner").select(fc["*"], *[t[f"_t_{c}"].alias(c) for c in rest])


def backtest_pairs(p: DataFrame, horizon: int = HORIZON, n_splits: int = 4,
                   min_train: int = 52, keys=KEYS, dates: DataFrame | None = None,
                   date: str = DATE, target: str = TARGET, null_safe: bool = False) -> DataFrame:
    """Baseline forecasts of every fold paired with the fold's test rows.

    The fold table has ``n_splits`` rows, so it is broadcast: each panel row
    is copied into the folds whose training range contains it, and the fold
    becomes one more series key, so all folds are forecast by one aggregation
    instead of a loop. Step ``h`` is the h-th test date; a missing actual
    counts as 0. With ``null_safe`` a missing key value pairs with a missing one.
    """
    dates = p if dates is None else dates
    folds = F.broadcast(folds_of(dates, horizon, n_splits, min_train, date))
    train = p.join(folds, p[date] <= folds["train_end"]).select(p["*"], "fold", "train_end")
    fc = baseline_forecasts(train, [*keys, "fold", "train_end"], date, target, horizon)
    numbered = F.broadcast(numbered_dates(dates, date))
    test = (p.join(numbered, on=date)
            .join(folds, (F.col("date_number") > folds["n_train_dates"])
                  & (F.col("date_number") <= folds["n_train_dates"] + horizon))
            .select(*keys, date, "fold", "train_end",
                    (F.col("date_number") - F.col("n_train_dates")).cast("int").alias("step"),
                    F.coalesce(F.col(target), F.lit(0.0)).alias("actual")))
    return _pair(fc, test, [*keys, "fold", "train_end", "step"], null_safe)


def rolling_origin_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the four baselines on four expanding-window folds, per model and fold."""
    pairs = backtest_pairs(panel(spark, base_dir), dates=panel_dates(spark, base_dir))
    scores = score(pairs, ["model_name", "fold", "train_end"], with_count="n_test")
    return scores.select("model_name", F.col("fold").cast("int"), "train_end", "n_test", *METRICS)


# The levels at which sales may be forecast, and the panel column that names their segments.
LEVELS = {"retailer": "retailer_id", "object": "object_id", "category": "category", "region": "region"}


def forecast_reliability_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the baselines forecast the totals of retailers, objects, categories and regions.

    Each panel row counts in one segment of each level. The segments' weekly
    totals are then backtested together, the level being part of the series key.
    """
    segments = F.inline(F.array(*[F.struct(F.lit(level).alias("level"), F.col(c).alias("segment"))
                                  for level, c in LEVELS.items()]))
    rows = panel(spark, base_dir).select(DATE, TARGET, segments).where(F.col("segment").isNotNull())
    totals = rows.groupBy("level", "segment", DATE).agg(F.coalesce(F.sum(TARGET), F.lit(0.0)).alias(TARGET))
    pairs = backtest_pairs(totals, keys=["level", "segment"], dates=panel_dates(spark, base_dir))
    scores = score(pairs, ["level", "segment", "model_name"], with_count="n_pairs")
    return scores.select("level", "segment", "model_name", "n_pairs", "MAE", "WAPE", "Bias")


def best_model_per_series_forecast(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each series' next 13 weeks as forecast by the baseline that backtests best on it.

    Errors are compared at six decimals, so that rounding noise decides no tie.
    A series without backtest rows takes the first model by name.
    """
    p, dates = panel(spark, base_dir), panel_dates(spark, base_dir)
    errors = (score(backtest_pairs(p, dates=dates), [*KEYS, "model_name"])
              .select(*KEYS, "model_name", F.round("MAE", 6).alias("MAE")))
    ahead = baseline_forecasts(p, KEYS, DATE, TARGET, HORIZON, origin=date_bound(dates, DATE, "max"))
    best = rank_by(ahead.join(errors, [*KEYS, "model_name"], "left"), "MAE", [*KEYS, "step"]).where("rank = 1")
    return write_parquet(best.select(*KEYS, "step", DATE, "model_name", "MAE", "prediction"),
                         out_dir or work_path(spark, "best_model_forecast"))


def holt_winters_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every series with two seasons of history 13 weeks ahead, by trend and yearly season."""
    last = date_bound(panel_dates(spark, base_dir), DATE, "max")
    return holt_winters(panel(spark, base_dir), KEYS, DATE, TARGET, last, HORIZON)


def arima_forecast(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each series' next 13 weeks as a seasonal ARIMA model expects them, missing weeks allowed for."""
    last = date_bound(panel_dates(spark, base_dir), DATE, "max")
    return write_parquet(seasonal_arima(panel(spark, base_dir), KEYS, DATE, TARGET, last, HORIZON),
                         out_dir or work_path(spark, "arima_forecast"))


def trend_season_holiday_forecast(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each series' next 13 weeks as a sum of trend, yearly season and holiday effect."""
    last = date_bound(panel_dates(spark, base_dir), DATE, "max")
    return write_parquet(trend_season_holiday(panel(spark, base_dir), KEYS, DATE, TARGET, last, HORIZON),
                         out_dir or work_path(spark, "trend_season_holiday_forecast"))


def _weekly_feed_forecast(weekly: DataFrame, keys: list[str], value: str, origin) -> DataFrame:
    """Baselines 13 weeks past ``origin`` on a weekly feed roll-up."""
    fc = baseline_forecasts(weekly, keys, "week", value, HORIZON, origin=origin)
    return fc.withColumnRenamed("week", DATE).select(*keys, "model_name", "step", DATE, "prediction")


def _latest_monday(rows: DataFrame, day: str):
    """The Monday of the latest day, straight from the rows (no aggregation needed for a maximum)."""
    return rows.select(F.max(week_start(day, 0))).scalar()


def category_weekly_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly category units over all stores of the category feed, 13 weeks ahead, four baselines."""
    rows = read_table(spark, base_dir, "store_category_days").where(F.col("DATE").isNotNull())
    weekly = rows.groupBy(F.col("CATEGORY").alias("category"), week_start("DATE", 0).alias("week")) \
        .agg(F.sum("CAT_QTY_SOLD").cast("double").alias("units"))
    return _weekly_feed_forecast(weekly, ["category"], "units", _latest_monday(rows, "DATE"))


def regional_weekly_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly units per state of the store-item feed, 13 weeks ahead, four baselines."""
    rows = read_table(spark, base_dir, "store_item_days").where(F.col("DATE").isNotNull())
    weekly = rows.groupBy(F.col("STATE").alias("state"), week_start("DATE", 0).alias("week")) \
        .agg(F.sum("QTY_SOLD").cast("double").alias("units"))
    return _weekly_feed_forecast(weekly, ["state"], "units", _latest_monday(rows, "DATE"))


def pos_item_baseline_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly units of every store and UPC of the POS feed, 13 weeks ahead, four baselines."""
    pos = read_table(spark, base_dir, "pos_lines")
    weekly = weekly_item_sales(pos).withColumn("units", F.col("qty").cast("double"))
    valid = with_day(pos).where(F.col("day").isNotNull())
    return _weekly_feed_forecast(weekly, ["store", "upc"], "units", _latest_monday(valid, "day"))


def custom_backtest_pairs(p: DataFrame, make_model, model_name: str, horizon: int = HORIZON,
                          n_splits: int = 4, min_train: int = 52, keys=KEYS,
                          dates: DataFrame | None = None) -> DataFrame:
    """A user-written per-series model in the rolling-origin folds, paired with the test rows.

    As with the baselines, each panel row is copied into the folds whose
    training range contains it and the fold becomes part of the series key,
    so one grouped pandas call per series and fold fits every fold at once.
    """
    dates = p if dates is None else dates
    folds = F.broadcast(folds_of(dates, horizon, n_splits, min_train, DATE))
    train = p.join(folds, p[DATE] <= folds["train_end"]).select(p["*"], "fold", "train_end")
    fc = series_forecasts(train, [*keys, "fold", "train_end"], DATE, TARGET, horizon,
                          make_model, model_name)
    numbered = F.broadcast(numbered_dates(dates, DATE))
    test = (p.join(numbered, on=DATE)
            .join(folds, (F.col("date_number") > folds["n_train_dates"])
                  & (F.col("date_number") <= folds["n_train_dates"] + horizon))
            .select(*keys, DATE, "fold", "train_end",
                    (F.col("date_number") - F.col("n_train_dates")).cast("int").alias("step"),
                    F.coalesce(F.col(TARGET), F.lit(0.0)).alias("actual")))
    return fc.join(test, on=[*keys, "fold", "train_end", "step"], how="inner")


def custom_forecaster(spark: SparkSession, base_dir: str, make_model=None,
                      model_name: str = "drift") -> DataFrame:
    """Backtest a user-written per-series model beside the four baselines, per model and fold.

    ``make_model`` returns a fresh object with ``fit(values)`` and
    ``predict(horizon)``; the default is a drift model (last value plus the
    average weekly change).
    """
    make_model = make_model or DriftForecaster
    p = panel(spark, base_dir)
    dates = panel_dates(spark, base_dir)
    custom = custom_backtest_pairs(p, make_model, model_name, dates=dates)
    pairs = custom.unionByName(backtest_pairs(p, dates=dates).select(*custom.columns))
    scores = score(pairs, ["model_name", "fold", "train_end"], with_count="n_test")
    return scores.select("model_name", F.col("fold").cast("int"), "train_end", "n_test", *METRICS)
