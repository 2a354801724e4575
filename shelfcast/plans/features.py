"""Feature jobs over the weekly object panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import is_weekday, sundays_between
from shelfcast.operators import features as feat
from shelfcast.operators.panel import (DATE, SERIES_KEYS, TARGET, date_bound, fill_grid, monthly_panel,
                                       normalize_nan, total_series as collapse)
from shelfcast.plans.common import grid, object_weeks, panel
from shelfcast.session import work_path
from shelfcast.sources.sinks import write_parquet

KEYS = list(SERIES_KEYS)
ROW_KEYS = [*KEYS, DATE]


def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly lags 1, 2, 4, 8, 12, 26 and 52 of units sold on every gap-filled panel row."""
    g = grid(spark, base_dir)
    return g.select(*ROW_KEYS, TARGET, *feat.lag_columns(TARGET, feat.WEEKLY_LAGS, KEYS, DATE))


def monthly_object_panel(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every series' monthly units, gaps filled, with lags of 1, 2, 3, 6 and 12 months."""
    months = monthly_panel(object_weeks(spark, base_dir))
    lagged = months.select(*KEYS, "month", TARGET, *feat.lag_columns(TARGET, feat.MONTHLY_LAGS, KEYS, "month"))
    return write_parquet(lagged, out_dir or work_path(spark, "monthly_panel"))


def rolling_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing mean, std, max and min of earlier weeks for windows of 4, 8 and 12 weeks."""
    g = grid(spark, base_dir)
    return g.select(*ROW_KEYS, *feat.rolling_columns(TARGET, feat.ROLLING_WINDOWS, KEYS, DATE))


def rolling_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 4- and 8-week growth rates of earlier weeks' units sold."""
    g = grid(spark, base_dir)
    return g.select(*ROW_KEYS, *feat.growth_columns(TARGET, feat.GROWTH_WINDOWS, KEYS, DATE))


def share_of_retailer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each object's share of its retailer's units sold in the same week."""
    g = grid(spark, base_dir).select(*ROW_KEYS, TARGET)
    return feat.add_share_of_group(g, TARGET).select(*ROW_KEYS, "object_share_of_retailer")


def object_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold standardized per object over all its retailers and weeks (descriptive)."""
    g = grid(spark, base_dir).select(*ROW_KEYS, TARGET)
    return feat.add_group_zscore(g, TARGET).select(*ROW_KEYS, "object_zscore")


def hierarchy_lag_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean previous-week units of each row's category and brand on the same date."""
    g = grid(spark, base_dir)
    lagged = g.select(*ROW_KEYS, "category", "brand", *feat.lag_columns(TARGET, [1], KEYS, DATE))
    out = feat.add_hierarchy_means(lagged, ("category", "brand"), "lag_1", DATE)
    return out.select(*ROW_KEYS, "category_avg_lag1", "brand_avg_lag1")


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar fields of every distinct panel row, off-Monday dates included."""
    raw = object_weeks(spark, base_dir).where(F.col(DATE).isNotNull())
    rows = raw.select(*ROW_KEYS).distinct()
    origin = date_bound(raw, DATE, "min")
    return rows.select(*ROW_KEYS, *feat.calendar_columns(DATE, origin))


def fill_missing_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The panel densified to every Monday of the table's global date range, rows unchanged."""
    raw = object_weeks(spark, base_dir)
    return fill_grid(raw.repartition(*KEYS), KEYS, DATE, bounds_from=raw)


def total_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """All series collapsed to one weekly total of units sold and revenue."""
    return collapse(panel(spark, base_dir), DATE, [TARGET, "revenue"])


def periods_between(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly Sunday anchors between each series' first and last date, minus one."""
    raw = object_weeks(spark, base_dir).where(F.col(DATE).isNotNull())
    spans = raw.groupBy(*KEYS).agg(F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date"))
    return spans.withColumn("periods", sundays_between("first_date", "last_date"))


def series_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Span, weeks present, weeks missing, weeks without a value and off-grid rows per series."""
    rows = normalize_nan(object_weeks(spark, base_dir)).repartition(*KEYS).dropDuplicates()
    on_grid = is_weekday(DATE, 0)
    stats = rows.groupBy(*KEYS).agg(
        F.min(F.when(on_grid, F.col(DATE))).alias("first_date"),
        F.max(F.when(on_grid, F.col(DATE))).alias("last_date"),
        F.count_distinct(F.when(on_grid, F.col(DATE))).alias("weeks_present"),
        F.count_distinct(F.when(on_grid & F.col(TARGET).isNull(), F.col(DATE))).alias("null_weeks"),
        F.count_if(~on_grid).alias("off_grid_rows"))
    expected = (F.datediff("last_date", "first_date") / 7 + 1).cast("long")
    return (stats.where(F.col("weeks_present") > 0)
            .select(*KEYS, "first_date", "last_date", "weeks_present",
                    expected.alias("weeks_expected"),
                    (expected - F.col("weeks_present")).alias("missing_weeks"),
                    "null_weeks", "off_grid_rows"))
