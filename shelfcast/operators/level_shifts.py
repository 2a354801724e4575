"""Cutting a series into runs of steady level, at the least total cost.

A run costs the squared distances of its values from their mean, plus a penalty that keeps noise
from being cut up. The best cut is built from the end of the series: what the values from a start on
cost at best follows from the best costs of later starts. An end of a run is given up once a cut before
it is cheaper, since it then stays so for all earlier starts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.series import for_each_series


def run_starts(x: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where the runs of the cheapest cut start; ties go to fewer runs, then to earlier starts.

    Costs that differ by less than rounding could explain count as equal.
    """
    n = len(x)
    if n < 2 * shortest:
        return [0]
    centred = x - x.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    close = 1e-9 * squares[-1]
    cost, runs, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    given_up = np.full(n + 1, -1)  # from which start down an end can't be the best any more
    ends = np.array([n])
    for start in [*range(n - shortest, shortest - 1, -1), 0]:
        reach = start + shortest
        if start == 0:
            ends = np.union1d(ends, np.arange(shortest, min(2 * shortest, n - shortest + 1)))
        elif reach <= n - shortest:
            ends = np.append(ends, reach)
        ends = ends[given_up[ends] < start]
        inside = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = inside + cost[ends]
        near = ends[total <= total.min() + close]
        best = near[np.lexsort((near, runs[near]))[0]]
        cost[start], runs[start], following[start] = total.min() + penalty, runs[best] + 1, best
        beaten = ends[total > cost[start] + close]
        given_up[beaten] = np.maximum(given_up[beaten], start - shortest)
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def level_shifts(panel: DataFrame, keys: Sequence[str], date: str, target: str, shortest: int = 26,
                 strictness: float = 3.0) -> DataFrame:
    """The runs of steady level of every series, numbered by date.

    Columns: ``keys``, ``run``, ``start_date``, ``end_date``, ``weeks`` with a value, their mean ``level`` and
    its ``change`` from the run before. A run has ``shortest`` values at least. The penalty is ``strictness`` times
    the noise, judged by the steps between neighbours, times the logarithm of the number of values.
    """
    rows = panel.where(F.col(target).isNotNull()).select(*keys, F.col(date).alias("day"), F.col(target).cast("double").alias("y"))

    def cut(pdf: pd.DataFrame) -> dict:
        pdf = pdf.sort_values("day")
        x, days = pdf["y"].to_numpy(), pdf["day"].to_numpy()
        noise = np.square(np.diff(x)).mean() / 2 if len(x) > 1 else 0.0
        starts = run_starts(x, shortest, strictness * noise * np.log(len(x)))
        ends = [*starts[1:], len(x)]
        levels = np.array([x[a:b].mean() for a, b in zip(starts, ends)])
        return {"run": np.arange(1, len(starts) + 1, dtype=np.int32), "start_date": days[starts],
                "end_date": days[np.array(ends) - 1], "weeks": np.diff([*starts, len(x)]), "level": levels,
                "change": [None, *np.diff(levels)]}

    return for_each_series(rows, keys, "run int, start_date date, end_date date, weeks long, level double, change double", cut)
