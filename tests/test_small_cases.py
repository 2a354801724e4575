"""Small hand-computed cases of the building blocks."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_int_date, sundays_between, week_start
from shelfcast.functions.metrics import metric_aggs
from shelfcast.operators import features as feat
from shelfcast.operators.baselines import baseline_forecasts
from shelfcast.operators.models import label_codes
from shelfcast.operators.ordering import exact_quantiles, global_rank
from shelfcast.operators.panel import fill_grid
from shelfcast.operators.splits import backtest_folds, quantile_cutoff_day

Y = [1.0, 2.0, 3.0, 4.0, 10.0]
D0 = dt.date(2024, 1, 1)  # a Monday


def series(spark, ys, key="a", start=D0):
    rows = [(key, "o", start + dt.timedelta(days=7 * i), y) for i, y in enumerate(ys)]
    return spark.createDataFrame(rows, "retailer_id string, object_id string, date date, units_sold double")


def test_parse_int_date_is_strict(spark):
    raw = [20240229, 20230229, 2024011, 0, None, 20241301, -20240101]
    df = spark.createDataFrame([(None if v is None else Decimal(v),) for v in raw], "raw decimal(38,0)")
    got = [r[0] for r in df.select(parse_int_date("raw")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_week_start_and_sunday_count(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 3), dt.date(2024, 1, 1), dt.date(2024, 1, 15))],
                               "d date, s date, e date")
    r = df.select(week_start("d", 0).alias("mon"), week_start("d", 6).alias("sun"),
                  sundays_between("s", "e").alias("p"),
                  sundays_between("s", "s").alias("none")).first()
    assert r.mon == dt.date(2024, 1, 1) and r.sun == dt.date(2023, 12, 31)
    assert r.p == 1 and r.none == -1


def test_fill_grid_drops_off_grid_rows_and_fills_gaps(spark):
    rows = [("a", "o", dt.date(2024, 1, 1), 1.0), ("a", "o", dt.date(2024, 1, 3), 2.0),
            ("a", "o", dt.date(2024, 1, 15), 3.0)]
    df = spark.createDataFrame(rows, "retailer_id string, object_id string, date date, units_sold double")
    got = sorted((r.date, r.units_sold) for r in fill_grid(df).collect())
    assert got == [(dt.date(2024, 1, 1), 1.0), (dt.date(2024, 1, 8), None), (dt.date(2024, 1, 15), 3.0)]


def test_rolling_mean_and_std_exclude_current_row(spark):
    df = series(spark, Y)
    out = df.select("date", *feat.rolling_columns("units_sold", [2])).orderBy("date").collect()
    assert [r.rolling_mean_2 for r in out] == [None, 1.0, 1.5, 2.5, 3.5]
    stds = [r.rolling_std_2 for r in out]
    assert stds[:2] == [None, None]
    assert all(math.isclose(s, 0.70710678, rel_tol=1e-6) for s in stds[2:4])


def test_lags_never_see_the_current_or_later_weeks(spark):
    base = series(spark, Y + [7.0, 8.0])
    changed = series(spark, Y + [700.0, 800.0])
    cols = feat.lag_columns("units_sold", [1, 2]) + feat.rolling_columns("units_sold", [2])
    a = base.select("date", *cols).where(F.col("date") <= D0 + dt.timedelta(days=35)).orderBy("date").collect()
    b = changed.select("date", *cols).where(F.col("date") <= D0 + dt.timedelta(days=35)).orderBy("date").collect()
    assert a == b


def test_baselines_on_the_small_series(spark):
    df = series(spark, Y)
    fc = baseline_forecasts(df, ["retailer_id", "object_id"], "date", "units_sold", 4,
                            season_length=3)
    got = {(r.model_name, r.step): r.prediction for r in fc.collect()}
    assert got[("naive", 1)] == 10.0
    assert got[("moving_average", 1)] == 4.75
    assert math.isclose(got[("ses", 1)], 4.7269, rel_tol=1e-9)
    assert [got[("seasonal_naive", h)] for h in (1, 2, 3, 4)] == [3.0, 4.0, 10.0, 3.0]
    fc7 = baseline_forecasts(df, ["retailer_id", "object_id"], "date", "units_sold", 4,
                             season_length=7)
    got7 = {r.step: r.prediction for r in fc7.where("model_name = 'seasonal_naive'").collect()}
    assert [got7[h] for h in (1, 2, 3, 4)] == [10.0, 10.0, 1.0, 2.0]


def test_baselines_skip_missing_values_and_empty_series(spark):
    df = series(spark, [1.0, None, 3.0]).unionByName(series(spark, [None, None], key="b"))
    fc = baseline_forecasts(df, ["retailer_id", "object_id"], "date", "units_sold", 1)
    got = {(r.retailer_id, r.model_name): r.prediction for r in fc.collect()}
    assert got[("a", "naive")] == 3.0 and got[("a", "moving_average")] == 2.0
    assert math.isclose(got[("a", "ses")], 0.3 * 3 + 0.7 * 1)
    assert not any(k[0] == "b" for k in got)


def test_metrics_on_pairs_with_a_missing_actual(spark):
    rows = [(10.0, 12.0), (0.0, 1.0), (20.0, 15.0), (None, 7.0)]
    df = spark.createDataFrame(rows, "actual double, prediction double")
    r = df.agg(*metric_aggs()).first()
    assert math.isclose(r.MAE, 2.6666667, rel_tol=1e-6)
    assert math.isclose(r.RMSE, 3.1622777, rel_tol=1e-6)
    assert math.isclose(r.MAPE, 22.5, rel_tol=1e-9)
    assert math.isclose(r.sMAPE, 82.251, rel_tol=1e-4)
    assert math.isclose(r.WAPE, 26.6666667, rel_tol=1e-6)
    assert math.isclose(r.Bias, -0.6666667, rel_tol=1e-6)
    assert r.RMSE >= r.MAE >= abs(r.Bias)


def test_metrics_without_valid_pairs(spark):
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 2.0)], "actual double, prediction double")
    r = df.agg(*metric_aggs()).first()
    assert r.MAE is None and r.MAPE is None and r.WAPE == 0.0


def test_backtest_cuts(spark):
    def dates(n):
        return spark.createDataFrame([(D0 + dt.timedelta(days=7 * i),) for i in range(n)], "date date")
    cuts = [r.n_train_dates for r in backtest_folds(dates(357)).orderBy("fold").collect()]
    assert cuts == [125, 198, 271, 344]
    cuts = [r.n_train_dates for r in backtest_folds(dates(69)).orderBy("fold").collect()]
    assert cuts == [53, 54, 55, 56]
    with pytest.raises(Exception):
        backtest_folds(dates(68)).collect()


def test_quantile_cutoff_interpolates_over_rows(spark):
    df = spark.createDataFrame([(dt.date(1970, 1, 1 + d),) for d in [0, 1, 1, 3, 10]], "date date")
    assert quantile_cutoff_day(df, 0.8).first().cutoff_day == pytest.approx(3.0 + 0.2 * 7)


def test_exact_quantiles_and_moments_match_pandas(spark):
    import pandas as pd
    vals = [5.0, 1.0, 1.0, 1.0, 9.0, 2.5, None, 7.0, 7.0, 3.0]
    df = spark.createDataFrame([(("g" if i % 2 else "h"), v) for i, v in enumerate(vals)], "k string, v double")
    got = {r.k: (r.n, r.q_0, r.q_1) for r in exact_quantiles(df, "v", [0.25, 0.5], by=["k"]).collect()}
    pdf = pd.DataFrame({"k": [("g" if i % 2 else "h") for i in range(len(vals))], "v": vals}).dropna()
    for k, grp in pdf.groupby("k"):
        assert got[k][0] == len(grp)
        assert got[k][1] == pytest.approx(grp.v.quantile(0.25))
        assert got[k][2] == pytest.approx(grp.v.quantile(0.5))


def test_global_rank_is_a_permutation_in_order(spark):
    rows = [(i % 3, f"s{i:03d}") for i in range(100)]
    df = spark.createDataFrame(rows, "v int, s string")
    ranked = global_rank(df, [F.col("v").desc(), "s"]).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, 101))
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(r.v, r.s) for r in ranked] == expected


def test_label_codes_follow_text_order(spark):
    df = spark.createDataFrame([("2",), ("10",), ("1",), (None,), ("a",), ("A ",)], "c string")
    got = {r.value: r.code for r in label_codes(df, ["c"]).collect()}
    assert got == {"1": 0, "10": 1, "2": 2, "A ": 3, "None": 4, "a": 5}
