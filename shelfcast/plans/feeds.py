"""Jobs over the three raw retail feeds: harmonization, weekly roll-ups and POS audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_int_date as strict_date
from shelfcast.functions.dates import week_start as monday_of
from shelfcast.functions.dates import weekly_sequence
from shelfcast.functions.util import safe_divide
from shelfcast.functions.metrics import METRIC_NAMES
from shelfcast.operators import pos as pos_ops
from shelfcast.operators.baskets import baskets, frequent_groups
from shelfcast.operators.evaluation import rank_by, score
from shelfcast.operators.harmonize import FEEDS, harmonize, union_feeds
from shelfcast.operators.history import daily_history, judged_rows
from shelfcast.operators.quality import FEED_KEYS, feed_quality
from shelfcast.operators.panel import date_bound, spread_over, week_spine as spine_of
from shelfcast.plans.forecasting import backtest_pairs, holdout_forecasts
from shelfcast.session import materialize, work_path
from shelfcast.sources.sinks import read_csv, write_csv, write_parquet
from shelfcast.sources.tables import UNIFIED, read_table

SERIES = ["retailer", "store", "product", "category"]


def unified_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three feeds read with their declared schemas and mapped to the unified layout."""
    return union_feeds([harmonize(read_table(spark, base_dir, name), spec)
                        for name, spec in FEEDS.items()])


def harmonize_sales_feeds(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the unified sales table and return it as read back.

    The written row count is checked against the three input row counts.
    """
    expected = sum(read_table(spark, base_dir, name).count() for name in FEEDS)
    path = out_dir or work_path(spark, "unified_sales")
    # partitioned by feed, so readers of one feed skip the others' files
    return write_parquet(unified_sales(spark, base_dir), path, expected_rows=expected,
                         partition_by=["retailer"])


def harmonize_with_source_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unified sales rows with every other column that their feed delivers."""
    return union_feeds([harmonize(read_table(spark, base_dir, name), spec, keep_others=True)
                        for name, spec in FEEDS.items()])


def feed_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated, conflicting, undated and incomplete rows of each raw feed, one row per feed."""
    return union_feeds([feed_quality(read_table(spark, base_dir, name), spec, FEED_KEYS[name])
                        for name, spec in FEEDS.items()])


def unified_csv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the unified rows as CSV files with a header row and read them back."""
    path = out_dir or work_path(spark, "unified_sales_csv")
    write_csv(unified_sales(spark, base_dir), path)
    return read_csv(spark, path, UNIFIED)


def weekly_panel(unified: DataFrame) -> DataFrame:
    """Gap-free weekly panel per (retailer, store, product, category) series.

    Daily rows are summed per series and Monday-labelled week (partial
    aggregation before the shuffle). Each series then gets every Monday
    between the earliest and latest week over all feeds. Missing keys are
    ordinary values.
    """
    rows = unified.where(F.col("date").isNotNull()).withColumn("week", monday_of("date", 0))
    weekly = rows.groupBy(*SERIES, "week").agg(F.sum("qty_sold").alias("qty_sold"),
                                                F.sum("net_sales").alias("net_sales"))
    lo, hi = date_bound(rows, "week", "min"), date_bound(rows, "week", "max")
    return spread_over(weekly, SERIES, "week", weekly_sequence(lo, hi))


def weekly_sales_panel(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Roll the three feeds up to a gap-free weekly panel, write it and return it as read back."""
    path = out_dir or work_path(spark, "weekly_sales_panel")
    return write_parquet(weekly_panel(unified_sales(spark, base_dir)), path,
                         partition_by=["retailer"])


def parse_int_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct POS transaction date value beside its strict calendar reading."""
    raw = read_table(spark, base_dir, "pos_lines").select(F.col("TRANSACTIONDATE").alias("raw")).distinct()
    return raw.select("raw", strict_date("raw").alias("date"))


def week_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day of the store-item feed with its Monday- and Sunday-anchored week start."""
    days = read_table(spark, base_dir, "store_item_days").select(F.col("DATE").alias("date")) \
        .where(F.col("date").isNotNull()).distinct()
    return days.select("date", monday_of("date", 0).alias("week_monday"),
                       monday_of("date", 6).alias("week_sunday"))


def week_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every Monday of the category feed's date range."""
    days = read_table(spark, base_dir, "store_category_days").where(F.col("DATE").isNotNull())
    return spine_of(days, "DATE", "week")


def weekly_unit_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly average selling price per UPC of the store-item feed, 0 for zero quantity."""
    rows = read_table(spark, base_dir, "store_item_days").where(F.col("DATE").isNotNull())
    weekly = rows.groupBy("UPC", monday_of("DATE", 0).alias("week")).agg(
        F.coalesce(F.sum("QTY_SOLD").cast("double"), F.lit(0.0)).alias("qty"),
        F.coalesce(F.sum("NET_SALES").cast("double"), F.lit(0.0)).alias("net_sales"))
    return weekly.withColumn("avg_price", safe_divide("net_sales", "qty", 0.0))


def pos_weekly_item_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly units, net sales and line counts per store and UPC, re-delivered lines once."""
    return pos_ops.weekly_item_sales(read_table(spark, base_dir, "pos_lines"))


def pos_file_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate each delivered POS file; write the audit with a flag and return it."""
    audit = pos_ops.file_audit(read_table(spark, base_dir, "pos_lines"))
    flagged = audit.withColumn("flagged", (F.col("redelivered") > 0) | (F.col("invalid_dates") > 0))
    path = out_dir or work_path(spark, "pos_file_audit")
    written = write_parquet(flagged, path)
    return written.drop("flagged")


def approx_distinct_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct loyalty cards and exact line counts per store and week."""
    return pos_ops.distinct_cards(read_table(spark, base_dir, "pos_lines"))


def approx_line_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line net value per store."""
    return pos_ops.line_value_quantiles(read_table(spark, base_dir, "pos_lines"))


def _panel_weeks(sales: DataFrame) -> DataFrame:
    """The weeks of the feeds' panel, from their date bounds instead of the panel's many rows."""
    return spine_of(sales.where(F.col("date").isNotNull()).select(monday_of("date", 0).alias("week")), "week")


def feed_baseline_leaderboard(spark: SparkSession, base_dir: str, test_weeks: int = 13) -> DataFrame:
    """Which baseline best forecasts each feed's last 13 weeks, ranked per retailer feed.

    The three raw feeds are rolled up to the gap-free weekly panel (series
    retailer, store, product, category; missing keys are ordinary values),
    the four baselines forecast every series from the weeks before the
    holdout, and the forecasts are scored against the held-out weeks.
    """
    sales = unified_sales(spark, base_dir)
    weekly = weekly_panel(sales)
    pairs, _ = holdout_forecasts(weekly, test_weeks, SERIES, date="week", target="qty_sold",
                                 null_safe=True, dates=_panel_weeks(sales))
    scores = score(pairs, ["retailer", "model_name"])
    ranked = rank_by(scores, "MAE", ["retailer"], ["model_name"])
    return ranked.select("retailer", "model_name", F.col("rank").cast("int"), *METRIC_NAMES)


def feed_series_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four baselines on four expanding folds of the harmonized feed panel, per feed and fold.

    Folds are cut over the panel's distinct weeks (13-week test windows after
    at least 52 weeks); a missing weekly value in a test window counts as 0,
    as in the panel backtest.
    """
    sales = unified_sales(spark, base_dir)
    pairs = backtest_pairs(weekly_panel(sales), keys=SERIES, date="week", target="qty_sold", null_safe=True,
                           dates=_panel_weeks(sales))
    scores = score(pairs, ["retailer", "model_name", "fold", "train_end"], with_count="n_test")
    return scores.select("retailer", "model_name", F.col("fold").cast("int"), "train_end", "n_test",
                         *METRIC_NAMES)


def clean_sales_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one clean daily history of the three feeds, and the rows that can't be used with the reason.

    The tables are ``history`` and ``quarantine`` in ``out_dir``; the history is returned as read back. Counted,
    repeated and unusable rows must add up to the input, or the job fails.
    """
    root = out_dir or work_path(spark, "sales_history")
    feeds = {name: read_table(spark, base_dir, name) for name in FEEDS}
    judged = materialize(union_feeds([
        judged_rows(feeds[name], spec, pos_ops.LINE_ID if name == "pos_lines" else ()).withColumn("feed", F.lit(name))
        for name, spec in FEEDS.items()]))
    usable = F.col("reason").isNull()
    counted, repeated, unusable = judged.agg(
        F.count_if(usable), F.coalesce(F.sum(F.when(usable, F.col("copies") - 1)), F.lit(0)),
        F.coalesce(F.sum(F.when(~usable, F.col("copies"))), F.lit(0))).first()
    delivered = sum(feed.count() for feed in feeds.values())
    if counted + repeated + unusable != delivered:
        raise RuntimeError(f"{counted} counted, {repeated} repeated and {unusable} unusable rows, but {delivered} were delivered")
    aside = judged.where(~usable).select("feed", "reason", "delivered_date", "store", "product", "category", "quantity", "sales", "copies")
    write_parquet(aside, f"{root}/quarantine", partition_by=["feed"])
    return write_parquet(daily_history(judged), f"{root}/history", partition_by=["retailer"])


def items_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """All groups of items that at least one in a thousand baskets holds."""
    return frequent_groups(baskets(read_table(spark, base_dir, "pos_lines")))
