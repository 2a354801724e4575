"""Forecasts that add up, against a dense least-squares solution and plain baselines."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import reconcile as rec
from shelfcast.operators.reconcile import reconcile
from shelfcast.plans.hierarchy import COLUMNS, coherent_forecasts
from tests.conftest import data_dir


def plain_baselines(x):
    """Forecasts of 13 weeks from values in date order."""
    level = x[0]
    for y in x[1:]:
        level = 0.3 * y + 0.7 * level
    return {"naive": [x[-1]] * 13, "seasonal_naive": [x[-53 + h] for h in range(1, 14)],
            "moving_average": [sum(x[-4:]) / 4] * 13, "ses": [level] * 13}


def least_squares(sums, base, slack):
    """Series forecasts with the smallest weighted changes, where ``sums`` has a row per segment."""
    root = 1 / np.sqrt(slack)[:, None]
    return np.linalg.lstsq(sums * root, base * root, rcond=None)[0]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_levels_add_up_with_the_smallest_changes(spark, scale):
    weeks = {tuple(r[:]) for r in spark.read.parquet(f"{data_dir(scale)}/object_weeks.parquet")
             .where("weekday(date) = 0").selectExpr(*COLUMNS, "date", "nanvl(units_sold, null)").collect()}
    origin, first = max(w[4] for w in weeks), min(w[4] for w in weeks)
    n = (origin - first).days // 7 + 1
    values, members = defaultdict(lambda: [0.0] * n), defaultdict(set)
    for *key, date, units in weeks:
        for kept in [range(4), [0], [1], [2], [3], []]:
            segment = tuple(v if i in kept else None for i, v in enumerate(key))
            values[segment][(date - first).days // 7] += units or 0.0
            members[segment].add(tuple(key))
    bottom = sorted(k for k in values if None not in k)
    got = {(*(r[c] for c in COLUMNS), r.step): r for r in coherent_forecasts(spark, data_dir(scale)).collect()}
    assert {k[:4] for k in got} == set(values) and len(got) == 13 * len(values)
    base, slack = [], []
    for segment, x in values.items():
        errors = {m: round(sum(abs(a - p) for a, p in zip(x[-13:], f)) / 13, 6) for m, f in plain_baselines(x[:-13]).items()}
        r = got[*segment, 1]
        assert r.MAE == pytest.approx(min(errors.values()), abs=2e-6) and errors[r.model_name] == pytest.approx(r.MAE, abs=2e-6)
        base.append(plain_baselines(x)[r.model_name])
        slack.append(1 + r.MAE)
        assert [got[*segment, h].date for h in (1, 13)] == [origin + dt.timedelta(7), origin + dt.timedelta(91)]
    sums = np.array([[b in members[s] for b in bottom] for s in values], float)
    expected = sums @ least_squares(sums, np.array(base), np.array(slack))
    found = np.array([[got[*s, h].prediction for h in range(1, 14)] for s in values])
    np.testing.assert_allclose([[got[*s, h].base for h in range(1, 14)] for s in values], base, rtol=1e-9)
    np.testing.assert_allclose(found, expected, rtol=1e-7, atol=1e-6)


def test_descent_on_the_cluster_equals_a_dense_solution(spark):
    rng = np.random.default_rng(4)
    memberships = [["all", f"a{i % 2}", f"b{i % 3}"] for i in range(12)] + [[]]
    groups = ["all", "a0", "a1", "b0", "b1", "b2"]
    base, slack = rng.normal(50, 20, (19, 2)), rng.uniform(1, 30, 19)
    series = spark.createDataFrame([(i, g, base[i].tolist(), float(slack[i])) for i, g in enumerate(memberships)],
                                   "id int, groups array<string>, base array<double>, slack double")
    above = spark.createDataFrame([(g, base[13 + i].tolist(), float(slack[13 + i])) for i, g in enumerate(groups)],
                                  "group string, base array<double>, slack double")
    sums = np.vstack([np.eye(13), [[g in m for m in memberships] for g in groups]])
    expected = sums @ least_squares(sums, base, slack)
    for dense in (0, 100):
        below, totals = reconcile(series, above, ["id"], 2, dense_groups=dense)
        np.testing.assert_allclose([r.prediction for r in below.orderBy("id").collect()], expected[:13], rtol=1e-9)
        assert {r.group: pytest.approx(r.prediction) for r in totals.collect()} == dict(zip(groups, expected[13:].tolist()))


def test_rounds_of_the_descent_pass_no_table_through_the_driver(spark, monkeypatch):
    plans, plain = [], rec.materialize

    def recorded(df):
        df.collect()  # the plan is final once it has run
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return plain(df)

    monkeypatch.setattr(rec, "materialize", recorded)
    names = ["a", "b", "c"]
    overlaps = spark.createDataFrame([(a, b, 3.0 + i if a == b else 1.0) for i, a in enumerate(names) for b in names],
                                     "group string, other string, weight double")
    gaps = spark.createDataFrame([(a, [float(i), 1.0]) for i, a in enumerate(names)], "group string, gap array<double>")
    pulls = {r.group: r.pull for r in rec.pulls_by_descent(overlaps, gaps, 2).collect()}
    matrix = np.ones((3, 3)) + np.diag([2.0, 3.0, 4.0])
    np.testing.assert_allclose([pulls[a] for a in names], np.linalg.solve(matrix, [[0, 1], [1, 1], [2, 1]]), atol=1e-9)
    assert len(plans) > 2 and all("Join" in p and "Broadcast" not in p for p in plans)


def test_a_short_history_is_an_error(spark, tmp_path):
    weeks = spark.read.parquet(f"{data_dir('sf0.001')}/object_weeks.parquet")
    weeks.where(F.col("date") < "2022-03-28").write.parquet(str(tmp_path / "object_weeks.parquet"))
    with pytest.raises(ValueError, match="65 weeks"):
        coherent_forecasts(spark, str(tmp_path)).collect()
