"""Physical-plan checks: built-in expressions only, no cartesian products, pruned scans."""

import re

import pytest

from shelfcast.plans.common import available_statements
from tests.conftest import data_dir
from tests.jobs import job

# Jobs that write their result run it while being built; the checks read lazy plans only.
WRITES = {"harmonize_sales_feeds", "unified_csv_export", "weekly_sales_panel", "pos_file_audit"}


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in available_statements() if n not in WRITES])
def test_no_row_python_and_no_cartesian_product(spark, name):
    plan = executed_plan(job(name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_scan_reads_only_the_columns_a_job_needs(spark):
    plan = executed_plan(job("panel_overview")(spark, data_dir("sf0.001")))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans
    for columns in scans:
        read = {c.split("#")[0] for c in columns.split(",")}
        assert read <= {"date", "retailer_id", "object_id"}


def test_series_features_shuffle_the_panel_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = executed_plan(job("lag_features")(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    series_exchanges = re.findall(r"Exchange hashpartitioning\(retailer_id#\d+, object_id#\d+, \d+\)", plan)
    # one exchange for the panel rows and one for the series keys the grid is built from
    assert len(series_exchanges) == 2
    assert "Window" in plan and "BroadcastNestedLoopJoin" not in plan
