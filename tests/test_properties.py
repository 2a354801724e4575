"""Property tests: the distributed operators agree with a direct per-series computation."""

import datetime as dt
import math
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.functions.metrics import metric_aggs
from shelfcast.operators import features as feat
from shelfcast.operators.baselines import baseline_forecasts
from shelfcast.operators.panel import fill_grid

D0 = dt.date(2023, 1, 2)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.one_of(st.none(), st.integers(-5, 60).map(float))
panels = st.lists(st.lists(st.tuples(st.integers(0, 70), values), min_size=1, max_size=40),
                  min_size=1, max_size=4)


def to_rows(panel):
    rows, seen = [], set()
    for s, weeks in enumerate(panel):
        for w, y in weeks:
            if (s, w) not in seen:
                seen.add((s, w))
                rows.append((f"r{s % 2}", f"o{s}", D0 + dt.timedelta(days=7 * w), y))
    return rows


def frame(spark, rows, parts):
    df = spark.createDataFrame(rows, "retailer_id string, object_id string, date date, units_sold double")
    return df.repartition(parts)


def brute_baselines(ys, horizon, m=52, window=4, alpha=0.3):
    vals = [y for y in ys if y is not None]
    if not vals:
        return None
    newest = vals[::-1]
    level = vals[0]
    for y in vals[1:]:
        level = alpha * y + (1 - alpha) * level
    out = {}
    for h in range(1, horizon + 1):
        r = m - ((h - 1) % m)
        out[("naive", h)] = newest[0]
        out[("seasonal_naive", h)] = newest[r - 1] if r <= len(newest) else newest[0]
        out[("moving_average", h)] = statistics.fmean(newest[:window])
        out[("ses", h)] = level
    return out


@SETTINGS
@given(panel=panels, parts=st.integers(1, 5), m=st.integers(1, 8))
def test_baselines_match_the_recursive_definitions(spark, panel, parts, m):
    rows = to_rows(panel)
    fc = baseline_forecasts(frame(spark, rows, parts), ["retailer_id", "object_id"], "date",
                            "units_sold", 5, season_length=m)
    got = {}
    for r in fc.collect():
        got.setdefault(r.object_id, {})[(r.model_name, r.step)] = r.prediction
    for s in range(len(panel)):
        ys = [y for _, _, d, y in sorted((r for r in rows if r[1] == f"o{s}"), key=lambda r: r[2])]
        expected = brute_baselines(ys, 5, m=m)
        if expected is None:
            assert f"o{s}" not in got
            continue
        for k, v in expected.items():
            assert math.isclose(got[f"o{s}"][k], v, rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(panel=panels, parts=st.integers(1, 5))
def test_rolling_features_match_a_direct_computation(spark, panel, parts):
    rows = to_rows(panel)
    g = fill_grid(frame(spark, rows, parts))
    out = g.select("object_id", "date", "units_sold",
                   *feat.lag_columns("units_sold", [1, 2]),
                   *feat.rolling_columns("units_sold", [3])).collect()
    by_series = {}
    for r in out:
        by_series.setdefault(r.object_id, []).append(r)
    for series in by_series.values():
        series.sort(key=lambda r: r.date)
        ys = [r.units_sold for r in series]
        for i, r in enumerate(series):
            assert r.lag_1 == (ys[i - 1] if i >= 1 else None)
            assert r.lag_2 == (ys[i - 2] if i >= 2 else None)
            frame_vals = [y for y in ys[max(0, i - 3):i] if y is not None]
            if frame_vals:
                assert math.isclose(r.rolling_mean_3, statistics.fmean(frame_vals), abs_tol=1e-9)
                assert r.rolling_max_3 == max(frame_vals) and r.rolling_min_3 == min(frame_vals)
            else:
                assert r.rolling_mean_3 is None
            if len(frame_vals) >= 2:
                assert math.isclose(r.rolling_std_3, statistics.stdev(frame_vals), abs_tol=1e-9)
            else:
                assert r.rolling_std_3 is None


@SETTINGS
@given(pairs=st.lists(st.tuples(values, values), min_size=1, max_size=30))
def test_metric_ordering_law(spark, pairs):
    df = spark.createDataFrame(pairs, "actual double, prediction double")
    r = df.agg(*metric_aggs()).first()
    if r.MAE is None:
        assert all(a is None or p is None for a, p in pairs)
        return
    assert r.RMSE + 1e-9 >= r.MAE >= abs(r.Bias) - 1e-9
    assert r.WAPE >= 0 and r.sMAPE >= 0


@SETTINGS
@given(vals=st.lists(st.tuples(st.sampled_from([0, 1, 1, 1, 2, 7]), st.integers(0, 10 ** 6)),
                     min_size=1, max_size=80, unique_by=lambda t: t[1]),
       parts=st.integers(1, 6))
def test_global_rank_and_exact_quantiles_match_sorting(spark, vals, parts):
    from shelfcast.operators.ordering import exact_quantiles, global_rank
    df = spark.createDataFrame(vals, "v int, id int").repartition(parts)
    ranked = {r.id: r.rank for r in global_rank(df, [F.col("v").desc(), "id"]).collect()}
    expected = sorted(vals, key=lambda t: (-t[0], t[1]))
    assert [ranked[i] for _, i in expected] == list(range(1, len(vals) + 1))
    q = exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.9, 1.0]).first()
    ordered = sorted(v for v, _ in vals)
    for prob, got in zip([0.0, 0.25, 0.5, 0.9, 1.0], [q.q_0, q.q_1, q.q_2, q.q_3, q.q_4]):
        pos = prob * (len(ordered) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        want = ordered[lo] + (ordered[hi] - ordered[lo]) * (pos - lo)
        assert math.isclose(got, want, abs_tol=1e-9)


@SETTINGS
@given(panel=panels, seed=st.integers(0, 1000), parts=st.integers(1, 4))
def test_stress_injectors_change_exact_counts_per_series(spark, panel, seed, parts):
    from shelfcast.operators import stress
    rows = to_rows(panel)
    df = frame(spark, rows, parts)
    keys = ["retailer_id", "object_id"]
    n = {}
    nonnull = {}
    for _, o, _, y in rows:
        n[o] = n.get(o, 0) + 1
        nonnull[o] = nonnull.get(o, 0) + (y is not None)
    checks = [
        (stress.inject_promotions(df, keys, "date", "units_sold", seed=seed),
         lambda o: min(math.floor(n[o] * 0.04), nonnull[o])),
        (stress.inject_anomalies(df, keys, "date", "units_sold", seed=seed),
         lambda o: min(max(1, math.floor(0.01 * n[o])), nonnull[o])),
        (stress.inject_missing(df, keys, "date", "units_sold", seed=seed),
         lambda o: math.floor(n[o] * 0.02)),
    ]
    for out, expected in checks:
        flags = {r.object_id: r.f for r in out.groupBy("object_id").agg(F.sum("flag").alias("f")).collect()}
        assert flags == {o: expected(o) for o in n}
        assert out.count() == len(rows)
