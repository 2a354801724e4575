"""Plugging user-written forecasting models into the forecast and backtest jobs.

Two shapes of model are supported:

* a per-series model with ``fit(values)`` and ``predict(horizon)`` over the
  series' non-missing values in date order (the same interface as the
  built-in baselines). It runs in ``groupBy(keys).applyInPandas``: Spark
  shuffles each series to one task and passes its history as a pandas frame,
  so user code sees one series at a time and every series is forecast in
  parallel. A series holds at most one row per week, so a group is bounded.
* a pooled model: a callable ``(train, test) -> DataFrame`` of Spark
  DataFrames returning the test rows with a ``prediction`` column. It is
  called once per fold.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Code from this module runs in Python workers; ship it by value so workers
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SeriesForecaster(Protocol):
    def fit(self, values: np.ndarray) -> "SeriesForecaster": ...

    def predict(self, horizon: int) -> np.ndarray: ...


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def series_forecasts(history: DataFrame, keys: Sequence[str], date: str, target: str,
                     horizon: int, make_model: Callable[[], SeriesForecaster],
                     model_name: str) -> DataFrame:
    """Forecast every series ``horizon`` steps ahead with a user-written per-series model.

    Returns ``model_name, keys..., step, prediction``; a series without values gets no rows.
    """
    keys = list(keys)
    schema = T.StructType(_key_fields(history, keys) + [
        T.StructField("step", T.IntegerType()), T.StructField("prediction", T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf.sort_values(date)[target].dropna().to_numpy(dtype=float)
        if len(values) == 0:
            return pd.DataFrame({c: pd.Series(dtype=object) for c in schema.fieldNames()})
        pred = np.asarray(make_model().fit(values).predict(horizon), dtype=float)
        out = pd.DataFrame({"step": np.arange(1, horizon + 1, dtype=np.int32), "prediction": pred})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[schema.fieldNames()]

    slim = history.select(*keys, date, target)
    fc = slim.groupBy(*keys).applyInPandas(run, schema)
    return fc.select(F.lit(model_name).alias("model_name"), *keys, "step", "prediction")


def pooled_fold_forecasts(rows: DataFrame, folds: list, fit_predict: Callable[[DataFrame, DataFrame], DataFrame],
                          date_number: str = "date_number", horizon: int = 13,
                          parallelism: int = 1) -> DataFrame:
    """Run a pooled ``fit_predict(train, test)`` on every fold; test rows carry ``fold``.

    ``rows`` must carry ``date_number`` (1-based position of its date);
    ``folds`` are rows with ``fold``, ``train_end`` and ``n_train_dates``.
    With ``parallelism`` above 1 the folds are fitted from that many driver
    threads at once, as Spark ML's cross-validation does: a fit spends much
    of its time scheduling small jobs, so concurrent fits share the cluster.
    """
    def one(f) -> DataFrame:
        k = f["n_train_dates"]
        train = rows.where(F.col(date_number) <= k)
        test = rows.where((F.col(date_number) > k) & (F.col(date_number) <= k + horizon))
        return (fit_predict(train, test).withColumn("fold", F.lit(f["fold"]).cast("int"))
                .withColumn("train_end", F.lit(f["train_end"])))

    if parallelism > 1 and len(folds) > 1:
        with ThreadPoolExecutor(max_workers=min(parallelism, len(folds))) as pool:
            scored = list(pool.map(one, folds))
    else:
        scored = [one(f) for f in folds]
    return reduce(DataFrame.unionByName, scored)


class DriftForecaster:
    """Last value plus the average step change of the history, extended in a straight line."""

    def fit(self, values: np.ndarray) -> "DriftForecaster":
        self.last = float(values[-1])
        self.slope = float((values[-1] - values[0]) / (len(values) - 1)) if len(values) > 1 else 0.0
        return self

    def predict(self, horizon: int) -> np.ndarray:
        return np.maximum(0.0, self.last + self.slope * np.arange(1, horizon + 1))
