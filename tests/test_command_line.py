"""The command-line entry point runs a job by name and writes its result."""

import os
import tempfile

from shelfcast.__main__ import jobs, main
from tests.conftest import data_dir


def test_every_plan_job_is_listed():
    names = jobs()
    for name in ("best_baseline_by_retailer", "lag_features", "harmonize_sales_feeds",
                 "gbt_holdout_forecast", "inject_missing", "profile_columns"):
        assert name in names
    assert "holdout_forecasts" not in names and "weekly_panel" not in names


def test_a_job_writes_its_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["total_series", data_dir("sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["date", "units_sold", "revenue"] and written.count() > 0
