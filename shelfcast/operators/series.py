"""Running a function on the values of every series, each in its own task.

A series holds at most one row per week of the calendar, so it always fits into memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def for_each_series(rows: DataFrame, keys: Sequence[str], columns: str,
                    run: Callable[[pd.DataFrame], dict | None]) -> DataFrame:
    """``keys`` and ``columns`` (a schema string) of what ``run`` returns for each series.

    ``run`` gets a series' rows without ``keys`` and returns its columns by name, or None for no rows.
    """
    fields = T.StructType.fromDDL(columns).fields
    schema = T.StructType([*(rows.schema[k] for k in keys), *fields])
    names = [f.name for f in fields]

    def one(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        found = run(pdf)
        if found is None:
            return pd.DataFrame({c: pd.Series(dtype=object) for c in schema.fieldNames()})
        out = pd.DataFrame({c: found[c] for c in names})
        for at, (k, value) in enumerate(zip(keys, key)):
            out.insert(at, k, pd.Series([value] * len(out), dtype=object))
        return out

    return rows.groupBy(*keys).applyInPandas(one, schema)


def forecast_each_series(history: DataFrame, keys: Sequence[str], date: str, target: str, last: Column, horizon: int,
                         columns: str, forecast: Callable[[np.ndarray, pd.Timestamp], dict | None]) -> DataFrame:
    """``keys``, ``step`` 1..``horizon``, ``date`` (``step`` weeks after ``last``) and ``columns``.

    ``forecast`` gets the weekly values of a series from its first one to the week ``last``, NaN where one
    is missing, and the date of ``last``. It returns the columns as values or arrays, or None for no rows.
    """
    rows = history.where(F.col(target).isNotNull()).select(
        *keys, F.lit(last).alias("last"), (F.datediff(F.lit(last), date) / 7).cast("int").alias("ago"),
        F.col(target).cast("double").alias("value"))
    steps = np.arange(1, horizon + 1)

    def run(pdf: pd.DataFrame) -> dict | None:
        values = np.full(pdf["ago"].max() + 1, np.nan)
        values[len(values) - 1 - pdf["ago"].to_numpy()] = pdf["value"]
        end = pd.Timestamp(pdf["last"].iloc[0])
        found = forecast(values, end)
        return found and {"step": steps.astype(np.int32), date: [(end + pd.Timedelta(weeks=int(h))).date() for h in steps], **found}

    return for_each_series(rows, keys, f"step int, `{date}` date, {columns}", run)
