"""Streaming jobs over small made-up files: results equal the batch rules, also across restarts."""

import datetime as dt
import math
import os
import random
import shutil
import tempfile
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from shelfcast.sources.tables import OBJECT_WEEKS, POS_LINES, STORE_CATEGORY_DAYS
from shelfcast.streaming import category_weekly, pos_daily, series_levels
from shelfcast.streaming.progress import finish


def _pos_rows():
    # made-up POS lines: a re-delivered file, a late line, an invalid date and a NULL store
    rows = []
    def line(tdate, key, store, qty, fname, fdate, rn):
        return (None if tdate is None else Decimal(tdate), key, None, None if store is None else Decimal(store),
                Decimal(4900), "I1", Decimal("2.5"), Decimal(qty), Decimal(qty) * Decimal("2.5"),
                fname, Decimal(fdate), Decimal(rn))
    rows.append(line(20240101, "T1", 7, 1, "f_20240102.csv", 20240102, 1))
    rows.append(line(20240101, "T1", 7, 2, "f_20240102.csv", 20240102, 2))
    rows.append(line(20240101, "T2", None, 3, "f_20240102.csv", 20240102, 3))
    rows.append(line(2024011, "T3", 7, 1, "f_20240102.csv", 20240102, 4))
    rows.append(line(20240102, "T4", 8, -1, "f_20240103.csv", 20240103, 1))
    rows.append(line(20240101, "T5", 7, 5, "f_20240120.csv", 20240120, 1))
    return rows


def _land(spark, rows, schema, folder, name, mtime):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path + "_dir")
    part = [f for f in os.listdir(path + "_dir") if f.startswith("part-")][0]
    shutil.copyfile(os.path.join(path + "_dir", part), path + ".parquet")
    os.utime(path + ".parquet", (mtime, mtime))


def test_category_stream_matches_batch_after_restart(spark):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=d), Decimal(s), c,
             None if (d + s) % 5 == 0 else Decimal(d + s), None if (d + s) % 5 == 0 else Decimal("1.5"))
            for d in range(20) for s in (1, 2) for c in ("Pharmacy", "pharmacy ", None)]
    work = tempfile.mkdtemp(prefix="cat-")
    landing, root = os.path.join(work, "landing"), os.path.join(work, "state")
    os.makedirs(landing)
    t0 = time.time() - 1000
    _land(spark, [r for r in rows if r[0].day <= 10], STORE_CATEGORY_DAYS, landing, "a", t0)
    category_weekly.run(spark, landing, root)
    _land(spark, [r for r in rows if r[0].day > 10], STORE_CATEGORY_DAYS, landing, "b", t0 + 1)
    got = category_weekly.run(spark, landing, root)
    df = spark.createDataFrame(rows, STORE_CATEGORY_DAYS)
    expected = df.groupBy(F.col("STORE").alias("store"), F.col("CATEGORY").alias("category"),
                          F.date_sub("DATE", F.weekday("DATE")).alias("week")).agg(
        F.count("*").alias("rows"), F.sum("CAT_QTY_SOLD").alias("qty"),
        F.sum("CAT_NET_SALES").alias("net_sales"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_forecast_scoring_counts_a_reloaded_forecast_once_across_restarts(spark):
    from shelfcast.operators.evaluation import match_forecasts, score
    from shelfcast.sources.tables import OBJECT_FORECASTS, OBJECT_WEEKS
    from shelfcast.streaming import forecast_scoring

    # made-up panel and forecasts: one forecast is loaded twice, one prediction is NaN
    weeks = [(dt.date(2024, 1, 1) + dt.timedelta(days=7 * i), "r", f"o{j}", "c", "b", "x", "y",
              None if (i + j) % 7 == 0 else float(10 + i + j), 1.0, 1.0, 1.0, 0, 1.0)
             for i in range(8) for j in range(3)]
    made = dt.datetime(2024, 1, 1, 12, 0)

    def fc(fid, model, i, j, p, hours):
        return (fid, model, dt.date(2023, 12, 25), dt.date(2024, 1, 1) + dt.timedelta(days=7 * i),
                "r", f"o{j}", p, made + dt.timedelta(hours=hours))

    first = [fc(1, "a", 0, 0, 9.0, 0), fc(2, "a", 1, 1, 14.0, 1), fc(3, "b", 2, 2, float("nan"), 2)]
    second = [fc(2, "a", 1, 1, 14.0, 1), fc(4, "b", 3, 0, 11.0, 3), fc(5, "a", 9, 0, 5.0, 4)]
    third = [fc(6, "b", 4, 1, 20.0, 5), fc(7, "a", 5, 2, 0.0, 6)]
    actuals = spark.createDataFrame(weeks, OBJECT_WEEKS)
    work = tempfile.mkdtemp(prefix="fc-")
    landing, root = os.path.join(work, "landing"), os.path.join(work, "state")
    os.makedirs(landing)
    t0 = time.time() - 1000
    _land(spark, first, OBJECT_FORECASTS, landing, "a", t0)
    _land(spark, second, OBJECT_FORECASTS, landing, "b", t0 + 1)
    forecast_scoring.run(spark, landing, actuals, root, max_files_per_trigger=1)
    _land(spark, third, OBJECT_FORECASTS, landing, "c", t0 + 2)
    got = forecast_scoring.run(spark, landing, actuals, root, max_files_per_trigger=1)
    everything = spark.createDataFrame(first + second + third, OBJECT_FORECASTS)
    expected = score(match_forecasts(everything, actuals), ["model_name"], with_count="n_pairs")
    exp = {r.model_name: r for r in expected.collect()}
    rows = got.collect()
    assert sorted(r.model_name for r in rows) == sorted(exp)
    for r in rows:
        e = exp[r.model_name]
        assert r.n_pairs == e.n_pairs
        for m in ("MAE", "RMSE", "MAPE", "sMAPE", "WAPE", "Bias"):
            assert (r[m] is None and e[m] is None) or abs(r[m] - e[m]) < 1e-9


def test_replayed_pos_batches_change_nothing(spark):
    root = tempfile.mkdtemp(prefix="pos-replay-")
    batch = spark.createDataFrame(_pos_rows(), POS_LINES)
    pos_daily.merge_batch(batch, 0, root)
    first = sorted(map(str, pos_daily.result(spark, root).collect()))
    pos_daily.merge_batch(batch, 0, root)
    assert sorted(map(str, pos_daily.result(spark, root).collect())) == first and len(first) == 3


def test_a_pos_batch_leaves_one_file_a_month(spark, tmp_path):
    # made-up lines of 200 sales in January and February
    rows = [(*_pos_rows()[0][:9], "f_20240229.csv", Decimal(20240229), Decimal(i)) for i in range(200)]
    rows = [(Decimal(20240101 + 100 * (i % 2)), f"T{i}", *r[2:]) for i, r in enumerate(rows)]
    pos_daily.merge_batch(spark.createDataFrame(rows, POS_LINES), 0, str(tmp_path))
    assert len(list((tmp_path / "lines").glob("month=*/*.parquet"))) == 2
    assert [r.lines for r in pos_daily.result(spark, str(tmp_path)).collect()] == [100, 100]


def test_category_rows_count_however_late_and_once_when_replayed(spark):
    root = tempfile.mkdtemp(prefix="cat-late-")
    feed = lambda day, units: spark.createDataFrame(
        [(day, Decimal(1), "Toys", Decimal(units), Decimal("1.5"))], STORE_CATEGORY_DAYS)
    category_weekly.merge_batch(feed(dt.date(2024, 1, 3), 5), 0, root)
    category_weekly.merge_batch(feed(dt.date(2024, 3, 20), 7), 1, root)
    for _ in range(2):  # nine weeks late, and run again after a stop
        category_weekly.merge_batch(feed(dt.date(2024, 1, 4), 100), 2, root)
    got = {r.week: (r.rows, int(r.qty)) for r in category_weekly.result(spark, root).collect()}
    assert got == {dt.date(2024, 1, 1): (2, 105), dt.date(2024, 3, 18): (1, 7)}


def test_late_forecasts_are_scored_once(spark):
    from shelfcast.sources.tables import OBJECT_FORECASTS
    from shelfcast.streaming import forecast_scoring

    root = tempfile.mkdtemp(prefix="fc-late-")
    monday = dt.date(2024, 1, 1)
    actuals = spark.createDataFrame([("r", "o", monday, 10.0)], "retailer_id string, object_id string, date date, units_sold double")
    made_up = lambda i, day: spark.createDataFrame(
        [(i, "m", monday, monday, "r", "o", 8.0, dt.datetime(2024, 1, day, 9))], OBJECT_FORECASTS)
    for batch_id, (i, day) in enumerate([(1, 30), (2, 2), (2, 2), (1, 30)]):
        forecast_scoring.merge_batch(made_up(i, day), batch_id, actuals, root)
    forecast_scoring.merge_batch(made_up(2, 2), 1, actuals, root)
    row = forecast_scoring.result(spark, root).first()
    assert (row.n_pairs, row.MAE) == (2, 2.0)


def test_live_forecasts_follow_late_and_repeated_weeks_across_restarts(spark, tmp_path):
    rng = random.Random(8)
    monday = dt.date(2024, 1, 1)
    weeks = [("r", o, monday + dt.timedelta(weeks=w), rng.choice([None, math.nan, 3.0, 8.5, 20.0]))
             for o in ("a", "b", "c") for w in range(20)] + [("r", "once", monday, 4.0), ("r", "never", monday, None)]
    arriving = weeks + weeks[5:25] + [("r", "a", monday + dt.timedelta(days=2), 99.0)]  # some arrive again, one is off its Monday
    rng.shuffle(arriving)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    fields = [OBJECT_WEEKS[c] for c in ("retailer_id", "object_id", "date", "units_sold")]
    for part in range(3):
        rows = spark.createDataFrame(arriving[part::3], StructType(fields))
        rows.coalesce(1).write.mode("append").parquet(landing)
        got = series_levels.run(spark, landing, root)
        known = {w for w in arriving[part::3]} | (known if part else set())
        expected = {}
        for o in "a", "b", "c", "once":
            series = sorted((d, y) for _, name, d, y in known if name == o and d.weekday() == 0 and y and y == y)
            if series:
                level, errors = series[0][1], []
                for _, y in series[1:]:
                    errors.append(level - y)
                    level = 0.3 * y + 0.7 * level
                mean = lambda v: pytest.approx(sum(v) / len(v)) if v else None
                expected[o] = (series[-1][0], len(series), pytest.approx(level), mean([abs(e) for e in errors]), mean(errors))
        assert {r.object_id: (r.last_date, r.weeks, r.prediction, r.MAE, r.Bias) for r in got.collect()} == expected


def test_a_stream_that_runs_out_of_time_is_an_error():
    class Endless:
        stopped = False

        def awaitTermination(self, timeout):
            return False

        def stop(self):
            self.stopped = True

    query = Endless()
    with pytest.raises(TimeoutError, match="5 seconds"):
        finish(query, 5)
    assert query.stopped
