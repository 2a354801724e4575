"""Runs of steady level against a search of all cuts, and planted shifts."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from shelfcast.operators.level_shifts import run_starts
from shelfcast.plans.insights import demand_level_shifts
from tests.conftest import data_dir


def search_all(x, shortest, penalty):
    """The cheapest cut among all of them."""
    best = None
    for k in range(len(x) // shortest):
        for inner in combinations(range(shortest, len(x) - shortest + 1), k):
            edges = [0, *inner, len(x)]
            if all(b - a >= shortest for a, b in zip(edges, edges[1:])):
                parts = [x[a:b] for a, b in zip(edges, edges[1:])]
                cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(parts)
                found = (round(cost, 7), len(parts), edges[:-1])
                best = min(best or found, found)
    return best[2]


def test_the_cheapest_cut_is_found():
    rng = np.random.default_rng(1)
    for trial in range(300):
        n, shortest = int(rng.integers(1, 19)), int(rng.integers(2, 5))
        x = rng.integers(0, 4, n) + rng.integers(0, 3) * 4.0 * (np.arange(n) > n / 2)
        penalty = float(rng.choice([0.0, 0.5, 2.0, 6.0]))
        expected = search_all(x, shortest, penalty) if n >= 2 * shortest else [0]
        assert run_starts(x, shortest, penalty) == expected, (x, shortest, penalty)
        assert run_starts(x * 0.1, shortest, penalty * 0.01) == expected


def test_planted_shifts_are_found_and_steady_series_stay_whole():
    rng = np.random.default_rng(3)
    x = np.repeat([100.0, 160.0, 90.0], [60, 40, 70]) + rng.normal(0, 8, 170)
    assert run_starts(x, 26, 3 * 64 * np.log(170)) == [0, 60, 100]
    assert run_starts(np.full(200, 0.1), 26, 0.0) == [0]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_runs_cover_every_value_once(spark, scale):
    runs = demand_level_shifts(spark, data_dir(scale)).orderBy("retailer_id", "object_id", "run").collect()
    rows = {(r.retailer_id, r.object_id, r.date): r.units_sold for r in spark.read.parquet(
        f"{data_dir(scale)}/object_weeks.parquet").where("weekday(date) = 0 and not isnan(units_sold)").collect()}
    rows = {k: v for k, v in rows.items() if v is not None}
    assert sum(r.weeks for r in runs) == len(rows)
    for before, r in zip([None, *runs], runs):
        inside = [v for (a, b, d), v in rows.items() if (a, b) == (r.retailer_id, r.object_id) and r.start_date <= d <= r.end_date]
        assert r.weeks == len(inside) and r.level == pytest.approx(sum(inside) / len(inside))
        assert r.change == (None if r.run == 1 else pytest.approx(r.level - before.level))
        assert isinstance(r.start_date, dt.date) and (r.weeks >= 26 or r.run == 1)
