"""Laws of the stress injectors and byte-exact sink round trips."""

import datetime as dt
import math
import os
import tempfile

from pyspark.sql import functions as F

from shelfcast.operators import stress
from shelfcast.sources.sinks import read_csv, write_csv, write_parquet
from shelfcast.sources.tables import UNIFIED

KEYS = ["retailer_id", "object_id"]


def panel(spark, n_series=6, weeks=120):
    rows = []
    for s in range(n_series):
        for w in range(weeks):
            y = None if (s + w) % 17 == 0 else float(10 + s + (w % 5))
            rows.append((f"r{s % 2}", f"o{s}", dt.date(2022, 1, 3) + dt.timedelta(days=7 * w), y))
    return spark.createDataFrame(rows, "retailer_id string, object_id string, date date, units_sold double")


def _joined(out, df):
    return out.join(df.withColumnRenamed("units_sold", "orig"), [*KEYS, "date"])


def test_promotions_change_a_fixed_share_within_bounds(spark):
    df = panel(spark)
    out = stress.inject_promotions(df, KEYS, "date", "units_sold", seed=7)
    j = _joined(out, df)
    per = j.groupBy(*KEYS).agg(F.count("*").alias("n"), F.sum("flag").alias("f"),
                               F.avg("orig").alias("base"),
                               F.min(F.when(F.col("flag") == 1, F.col("units_sold") - F.col("orig"))).alias("lo"),
                               F.max(F.when(F.col("flag") == 1, F.col("units_sold") - F.col("orig"))).alias("hi"),
                               F.count_if((F.col("flag") == 0) & ~F.col("units_sold").eqNullSafe(F.col("orig"))).alias("moved"))
    for r in per.collect():
        assert r.f == math.floor(r.n * 0.04)
        assert r.moved == 0
        assert 0.5 * r.base - 1e-9 <= r.lo and r.hi <= 1.5 * r.base + 1e-9


def test_same_seed_same_rows_and_other_seed_differs(spark):
    df = panel(spark)
    a = stress.inject_missing(df, KEYS, "date", "units_sold", seed=1)
    b = stress.inject_missing(df, KEYS, "date", "units_sold", seed=1)
    c = stress.inject_missing(df, KEYS, "date", "units_sold", seed=2)
    assert a.exceptAll(b).count() == 0
    assert a.where("flag = 1").select(*KEYS, "date").exceptAll(
        c.where("flag = 1").select(*KEYS, "date")).count() > 0
    per = a.groupBy(*KEYS).agg(F.count("*").alias("n"), F.sum("flag").alias("f")).collect()
    assert all(r.f == math.floor(r.n * 0.02) for r in per)


def test_anomalies_are_never_negative(spark):
    df = panel(spark)
    out = stress.inject_anomalies(df, KEYS, "date", "units_sold", seed=3)
    assert out.where("flag = 1 and units_sold < 0").count() == 0
    per = out.groupBy(*KEYS).agg(F.count("*").alias("n"), F.sum("flag").alias("f")).collect()
    assert all(r.f == max(1, math.floor(0.01 * r.n)) for r in per)


def test_csv_round_trip_keeps_text_byte_for_byte(spark):
    # made-up values chosen to break naive CSV handling
    text = [" lead", "trail ", 'quo"te', "com,ma", "new\nline", "ünïcödé", "UPPER ", "", "back\\slash", "\u0000", "\r\n", None]
    rows = [(dt.date(2024, 1, 1), "DG", str(i), t, float(i), None, t, t, t, t) for i, t in enumerate(text)]
    df = spark.createDataFrame(rows, UNIFIED)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv(df, path)
    back = read_csv(spark, path, UNIFIED)
    assert sorted(back.collect(), key=lambda r: r.store) == sorted(df.collect(), key=lambda r: r.store)


def test_parquet_sink_checks_the_row_count(spark):
    df = panel(spark, 2, 10)
    path = os.path.join(tempfile.mkdtemp(prefix="pq-"), "out")
    assert write_parquet(df, path, expected_rows=20).count() == 20
    try:
        write_parquet(df, path, expected_rows=21)
    except RuntimeError:
        pass
    else:
        raise AssertionError("a wrong row count must fail")
