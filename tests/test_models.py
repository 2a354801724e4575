"""Invariants of the pooled tree-ensemble forecasts on a small learnable panel."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.metrics import metric_aggs
from shelfcast.operators import features as feat
from shelfcast.operators.models import fit_pooled, importance_table, label_codes, with_codes
from shelfcast.operators.panel import fill_grid

FEW_TREES = {"maxIter": 15}
ORDER = ["retailer_id", "object_id", "date"]


@pytest.fixture(scope="module")
def rows(spark):
    # made-up series that alternate week to week: the last value is always 20 off,
    # while the value two weeks back predicts exactly, so a model can learn to beat it
    data = []
    for s in range(6):
        for w in range(160):
            d = dt.date(2021, 1, 4) + dt.timedelta(days=7 * w)
            y = float(20 + 10 * s + 20 * (w % 2))
            data.append(("r", f"o{s}", f"c{s % 2}", "b", "x", d, None if w % 29 == 5 else y))
    df = spark.createDataFrame(data, "retailer_id string, object_id string, category string, "
                                     "brand string, region string, date date, units_sold double")
    g = fill_grid(df)
    g = feat.add_calendar(g)
    return feat.add_series_features(g).persist()


def test_predictions_are_non_negative_repeatable_and_beat_naive(spark, rows):
    train = rows.where(F.col("date") < dt.date(2023, 6, 1))
    test = rows.where(F.col("date") >= dt.date(2023, 6, 1))
    numeric = feat.model_feature_columns()
    p1 = fit_pooled(train, numeric, "units_sold", ORDER, params=FEW_TREES).predict(test)
    shuffles = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    p2 = fit_pooled(train.repartition(3), numeric, "units_sold", ORDER, params=FEW_TREES).predict(test)
    spark.conf.set("spark.sql.shuffle.partitions", shuffles)
    assert p1.where("prediction < 0").count() == 0
    assert p1.count() == test.count()
    key = ["object_id", "date"]
    assert p1.select(*key, "prediction").exceptAll(p2.select(*key, "prediction")).count() == 0
    model_mae = p1.agg(*metric_aggs("units_sold", "prediction")).first().MAE
    naive_mae = p1.agg(*metric_aggs("units_sold", "lag_1")).first().MAE
    assert model_mae < naive_mae


def test_importances_are_normalized_and_ranked(spark, rows):
    numeric = feat.model_feature_columns()
    m = fit_pooled(rows, numeric, "units_sold", ORDER, params=FEW_TREES)
    imp = importance_table(m, spark, None).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    assert [r.rank for r in imp] == list(range(1, len(imp) + 1))
    assert all(a.importance >= b.importance for a, b in zip(imp, imp[1:]))
    assert len(importance_table(m, spark, 20).collect()) == min(20, len(imp))


def test_codes_cover_all_rows_and_any_number_of_values(spark):
    # made-up objects, more than 32, one of which is sold only after the training weeks
    data = [("r", None if s == 3 else f"o{s:02d}", dt.date(2024, 1, 1) + dt.timedelta(days=7 * w), float(s + w))
            for s in range(40) for w in range(6) if s != 1 or w > 3]
    df = spark.createDataFrame(data, "retailer_id string, object_id string, date date, units_sold double")
    codes = label_codes(df, ["object_id"])
    coded = with_codes(df, codes, ["object_id"])
    names = sorted({r[1] or "None" for r in data})
    assert {r.object_id or "None": r.object_id_code for r in coded.collect()} == {n: float(i) for i, n in enumerate(names)}
    train, test = coded.where("date < '2024-01-22'"), coded.where("date >= '2024-01-22'")
    out = fit_pooled(train, ["object_id_code"], "units_sold", ORDER, params={"maxIter": 2}).predict(test)
    assert out.count() == test.count() and out.where("prediction IS NULL").count() == 0


def test_a_further_boosted_tree_takes_one_pass_over_the_rows(spark, rows):
    def jobs(count):
        spark.sparkContext.setJobGroup(f"boosting-{count}", "")
        fit_pooled(rows, feat.model_feature_columns(), "units_sold", ORDER, params={"maxIter": count})
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"boosting-{count}"))
    assert jobs(9) - jobs(4) == 5
