"""Loading the tables the jobs share."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.dates import is_weekday
from shelfcast.operators.panel import DATE, clean_panel, fill_grid
from shelfcast.sources.tables import read_table

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def object_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weekly object panel as stored."""
    return read_table(spark, base_dir, "object_weeks")


def panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned weekly panel: identical rows once, Monday rows only."""
    return clean_panel(object_weeks(spark, base_dir))


def panel_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates of the panel's Monday rows, straight from the scan.

    Date bounds and distinct dates do not depend on de-duplication, so they
    are taken from here without waiting for the panel's shuffle.
    """
    return object_weeks(spark, base_dir).where(is_weekday(DATE, 0)).select(DATE)


def grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned panel filled to a gap-free weekly grid per series."""
    return fill_grid(panel(spark, base_dir), bounds_from=panel_dates(spark, base_dir))


def result_statement(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, used to test the job."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def available_statements() -> list[str]:
    """Names of the jobs that have a SQL statement of their result."""
    if not os.path.isdir(SQL_DIR):
        return []
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
