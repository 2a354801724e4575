"""Statistical baseline forecasts for every series in one job.

Each baseline looks at a series' non-missing values only, newest first
``y1..yn`` (missing values are dropped, which compacts positions):

naive            ``y1`` at every step
seasonal_naive   ``y[r]`` with ``r = m - ((h - 1) mod m)``, or ``y1`` when ``r > n``
moving_average   flat mean of ``y1..y_window`` (fewer when ``n < window``)
ses              simple exponential smoothing: the level starts at ``yn`` and
                 becomes ``alpha * y + (1 - alpha) * level`` for each newer value;
                 the forecast is the final level

A series without values gets no forecast. Instead of fitting one series at a
time, all four models are one grouped aggregation over a newest-first
``row_number``: the SES level unrolls to the weighted sum
``sum(alpha (1-alpha)^(r-1) y_r) + (1-alpha)^n y_n``, and the seasonal
values are the at most ``m`` newest values kept in a small map per series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BASELINE_MODELS = ("naive", "seasonal_naive", "moving_average", "ses")


def baseline_parameters(season_length: int = 52, window: int = 4, alpha: float = 0.3) -> dict:
    return {"season_length": season_length, "window": window, "alpha": alpha}


def fit_baselines(history: DataFrame, keys: Sequence[str], date: str, target: str,
                  season_length: int = 52, window: int = 4, alpha: float = 0.3) -> DataFrame:
    """One row per series with the fitted state of every baseline.

    Columns: keys, ``naive``, ``moving_average``, ``ses`` and ``_season``, a
    map from newest-first position (1..season_length) to value.
    """
    values = history.where(F.col(target).isNotNull())
    w = Window.partitionBy(*keys).orderBy(F.col(date).desc())
    ranked = values.withColumn("_r", F.row_number().over(w))
    y, r = F.col(target), F.col("_r")
    decay = 1.0 - alpha
    return ranked.groupBy(*keys).agg(
        F.max_by(y, F.col(date)).alias("naive"),
        F.avg(F.when(r <= window, y)).alias("moving_average"),
        (F.sum(F.lit(alpha) * F.pow(F.lit(decay), r - 1) * y)
         + F.pow(F.lit(decay), F.count(y)) * F.min_by(y, F.col(date))).alias("ses"),
        F.map_from_entries(F.collect_list(
            F.when(r <= season_length, F.struct(r.alias("k"), y.alias("v"))))).alias("_season"),
    )


def _seasonal_value(step: Column, season_length: int) -> Column:
    idx = F.lit(season_length) - F.pmod(step - 1, F.lit(season_length))
    return F.coalesce(F.try_element_at(F.col("_season"), idx), F.col("naive"))


def model_columns(season_length: int = 52) -> list[Column]:
    """The forecast of each baseline at the row's ``step``, from fitted states."""
    return [F.col("naive").cast("double").alias("naive"),
            _seasonal_value(F.col("step"), season_length).cast("double").alias("seasonal_naive"),
            F.col("moving_average").cast("double").alias("moving_average"),
            F.col("ses").cast("double").alias("ses")]


def forecast_steps(fitted: DataFrame, keys: Sequence[str], horizon, season_length: int = 52,
                   models: Sequence[str] = BASELINE_MODELS, wide: bool = False) -> DataFrame:
    """Expand fitted baselines to steps ``1..horizon``.

    ``horizon`` is an int or an integer Column (for example a scalar
    subquery). The long result has ``keys, model_name, step, prediction``;
    with ``wide=True`` one column per model instead.
    """
    h = horizon if isinstance(horizon, Column) else F.lit(int(horizon))
    steps = F.when(h >= 1, F.sequence(F.lit(1), h)).otherwise(F.array().cast("array<int>"))
    stepped = fitted.select(*keys, "naive", "moving_average", "ses", "_season",
                            F.explode(steps).alias("step"))
    wide_df = stepped.select(*keys, F.col("step").cast("int").alias("step"), *model_columns(season_length))
    if wide:
        return wide_df.select(*keys, "step", *models)
    # a generator keeps the series partitioning (an unpivot would drop it)
    pairs = F.array(*[F.struct(F.lit(m).alias("model_name"), F.col(m).alias("prediction"))
                      for m in models])
    return wide_df.select(*keys, "step", F.inline(pairs))


def baseline_forecasts(history: DataFrame, keys: Sequence[str], date: str, target: str,
                       horizon, origin=None, season_length: int = 52, window: int = 4,
                       alpha: float = 0.3, models: Sequence[str] = BASELINE_MODELS) -> DataFrame:
    """Forecast every series ``horizon`` steps ahead with the baselines.

    ``history`` holds the values the models may see. With ``origin`` (a date
    Column or the name of a per-series column) step ``h`` is dated
    ``origin + 7h``. Returns ``model_name, keys..., step, [date], prediction``.
    """
    fitted = fit_baselines(history, keys, date, target, season_length, window, alpha)
    carry = list(keys)
    if isinstance(origin, str) and origin not in carry:
        raise ValueError("a per-series origin column must be one of the keys")
    long = forecast_steps(fitted, carry, horizon, season_length, models)
    out_cols = ["model_name", *keys, "step"]
    if origin is not None:
        origin_col = F.col(origin) if isinstance(origin, str) else origin
        long = long.withColumn(date, F.date_add(origin_col, F.col("step") * 7))
        out_cols.append(date)
    return long.select(*out_cols, "prediction")
