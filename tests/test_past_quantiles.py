"""Quantiles of what was known at each point against sorting it, and the ranges built on them."""

import datetime as dt
import random

import numpy as np
import pytest

from shelfcast.operators.past_quantiles import quantiles_until


def test_quantiles_equal_sorting_what_was_known(spark):
    rng = random.Random(2)
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)
    values = [(g, day(rng.randrange(30)), rng.choice([rng.gauss(0, 2), rng.gauss(1, 0.001), 0.0, 1.0, -1e9, 5e7]))
              for g in ("a", "b") for _ in range(700)] + [("few", day(5), 2.0), ("a", None, 1.0), ("a", day(1), None)]
    points = [(g, day(i)) for g in ("a", "b", "few", "none") for i in (0, 4, 5, 17, 40)]
    got = {(r.g, r.until): r.quantiles for r in quantiles_until(
        spark.createDataFrame(values, "g string, day date, value double"),
        spark.createDataFrame(points * 2, "g string, until date"), ["g"], [0.0, 0.1, 0.5, 0.9, 1.0]).collect()}
    expected = {}
    for g, until in points:
        known = [v for name, d, v in values if name == g and d and v is not None and d <= until]
        if known:
            expected[g, until] = pytest.approx(np.quantile(known, [0.0, 0.1, 0.5, 0.9, 1.0]).tolist())
    assert got == expected
