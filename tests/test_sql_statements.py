"""Every job that has a SQL statement of its result agrees with DuckDB running it."""

import pytest

from shelfcast.plans.common import available_statements, result_statement
from tests.compare import compare
from tests.conftest import data_dir
from tests.jobs import job

# Jobs whose result is a large grid or whose statement is slow in DuckDB run on the small scale only.
SMALL_ONLY = {"weekly_sales_panel", "pos_item_baseline_forecast", "harmonize_sales_feeds",
              "harmonize_with_source_columns", "unified_csv_export"}
CASES = [(n, "sf0.001") for n in available_statements()] + \
    [(n, "odd") for n in available_statements() if n not in SMALL_ONLY]


@pytest.mark.parametrize("name,scale", CASES)
def test_job_matches_statement(spark, name, scale):
    base = data_dir(scale)
    problems = compare(job(name)(spark, base), base, result_statement(name))
    assert not problems, problems
