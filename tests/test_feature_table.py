"""The written feature table against plain per-series and per-group computations in pandas."""

import numpy as np
import pytest

from shelfcast.operators import features as feat
from shelfcast.plans import models
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def table(spark):
    rows = models.feature_table_build(spark, data_dir("sf0.001")).toPandas()
    return rows.sort_values(["retailer_id", "object_id", "date"]).reset_index(drop=True)


def same(found, expected):
    np.testing.assert_allclose(found.astype(float), expected.astype(float), rtol=1e-6, atol=1e-6)


def test_series_features(table):
    units = table.groupby(["retailer_id", "object_id"])["units_sold"]
    before = units.shift(1)
    for k in feat.WEEKLY_LAGS:
        same(table[f"lag_{k}"], units.shift(k))
    rolling = before.groupby([table.retailer_id, table.object_id]).rolling(8, min_periods=1)
    for name in ("mean", "max", "min"):
        same(table[f"rolling_{name}_8"], getattr(rolling, name)().reset_index(drop=True))
    old = units.shift(5)
    same(table["rolling_growth_4"], (before - old) / (old.abs() + feat.EPS))


def test_hierarchy_means(table):
    for level in feat.HIERARCHY_LEVELS:
        column = next(c for c in table.columns if c.startswith(level) and c != level)
        known = table[table[level].notna()]
        same(known[column], known.groupby([level, "date"])["lag_1"].transform("mean"))


def test_supervised_rows_have_every_lag_and_twelve_test_weeks(spark, table):
    rows = models.supervised_frame(spark, data_dir("sf0.001")).toPandas()
    lags = [f"lag_{k}" for k in feat.WEEKLY_LAGS]
    assert len(rows) == table[lags].notna().all(axis=1).sum()
    test, train = rows[rows.split == "test"], rows[rows.split == "train"]
    assert train.date.max() < test.date.min()
    assert set(test.date) <= set(sorted(table.date.unique())[-12:])


def test_comparative_features(table):
    totals = table.groupby(["retailer_id", "date"])["units_sold"].transform("sum")
    same(table["object_share_of_retailer"], table.units_sold / (totals + feat.EPS))
    units = table.groupby("object_id")["units_sold"]
    deviation = units.transform("std").fillna(1.0)
    same(table["object_zscore"], (table.units_sold - units.transform("mean")) / (deviation + feat.EPS))
