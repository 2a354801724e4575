"""Profiling and report tables of the weekly object panel (the data behind its charts)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators.ordering import exact_quantiles
from shelfcast.operators.panel import DATE, TARGET, normalize_nan
from shelfcast.plans.common import object_weeks

NUMERIC = ("units_sold", "revenue", "margin", "price", "promo_flag", "inventory")


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_nan(object_weeks(spark, base_dir))


def _distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rows(spark, base_dir).dropDuplicates()


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column: type, NULL count and share, distinct values, numeric or date range.

    Each column is first reduced to its distinct values with counts (map-side
    partial aggregation), so no all-columns distinct count is needed.
    """
    df = _rows(spark, base_dir)
    n = df.select(F.count("*")).scalar()
    parts = []
    for field in df.schema.fields:
        c, kind = field.name, field.dataType.simpleString()
        dtype = {"integer": "int", "bigint": "int"}.get(kind, kind)
        values = df.groupBy(c).agg(F.count("*").alias("_cnt"))
        is_num = kind in ("double", "int", "integer", "bigint", "float")
        is_date = kind == "date"
        parts.append(values.agg(
            F.lit(c).alias("column"), F.lit(dtype).alias("dtype"),
            F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("_cnt"))), F.lit(0)).cast("long")
            .alias("null_count"),
            F.count(c).alias("nunique"),
            (F.min(c).cast("double") if is_num else F.lit(None).cast("double")).alias("min_num"),
            (F.max(c).cast("double") if is_num else F.lit(None).cast("double")).alias("max_num"),
            (F.min(c) if is_date else F.lit(None).cast("date")).alias("min_date"),
            (F.max(c) if is_date else F.lit(None).cast("date")).alias("max_date")))
    out = reduce(DataFrame.unionByName, parts)
    pct = F.bround(F.lit(100.0) * F.col("null_count") / n, 2)
    return out.select("column", "dtype", "null_count", pct.alias("null_pct"), "nunique",
                      "min_num", "max_num", "min_date", "max_date")


def panel_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: rows, date range, distinct retailers and objects."""
    df = object_weeks(spark, base_dir)
    return df.agg(F.count("*").alias("n_rows"), F.min(DATE).alias("first_date"),
                  F.max(DATE).alias("last_date"),
                  F.count_distinct("retailer_id").alias("n_retailers"),
                  F.count_distinct("object_id").alias("n_objects"))


def target_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, median, bias-corrected skewness and excess kurtosis of units sold."""
    df = _rows(spark, base_dir)
    y = F.col(TARGET)
    mom = df.agg(F.count(y).alias("n"), F.avg(y).alias("mean"),
                 F.skewness(y).alias("_g1"), F.kurtosis(y).alias("_g2"),
                 F.var_pop(y).alias("_m2"))
    median = exact_quantiles(df, TARGET, [0.5], names=["median"]).select("median").scalar()
    n = F.col("n").cast("double")
    ok = F.col("_m2") > 0
    skew = F.when(ok & (n >= 3), F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(ok & (n >= 4),
                  ((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return mom.select("n", "mean", median.alias("median"), skew.alias("skew"), kurt.alias("kurtosis"))


def describe_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each numeric column, to two decimals."""
    df = _rows(spark, base_dir)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in NUMERIC
    ])).alias("_kv")).select("_kv.column", "_kv.v")
    moments = long.groupBy("column").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    quart = exact_quantiles(long, "v", [0.25, 0.5, 0.75], by=["column"],
                            names=["p25", "p50", "p75"]).drop("n")
    out = moments.join(quart, "column", "left")
    r = lambda c: F.bround(F.col(c), 2).alias(c)
    return out.select("column", "count", r("mean"), r("std"), r("min"), r("p25"), r("p50"),
                      r("p75"), r("max"))


def target_histogram(spark: SparkSession, base_dir: str, bins: int = 80) -> DataFrame:
    """Counts of units sold in equal-width bins between the minimum and the maximum.

    A value belongs to bin b when ``lower_b <= v < upper_b``; the last bin
    also takes the maximum. With one distinct value everything is in bin 1.
    """
    vals = _rows(spark, base_dir).where(F.col(TARGET).isNotNull()).select(F.col(TARGET).alias("v"))
    bounds = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    width = (hi - lo) / bins
    edge = lambda b: lo + (b - 1) * width
    guess = F.least(F.greatest(F.floor((F.col("v") - lo) / width) + 1, F.lit(1)), F.lit(bins))
    # correct the arithmetic guess against the exact bin edges
    b = (F.when(F.col("v") < edge(guess), guess - 1)
         .when((F.col("v") >= edge(guess + 1)) & (guess < bins), guess + 1).otherwise(guess))
    binned = vals.select(F.when(width == 0, F.lit(1)).otherwise(b).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count("*").alias("count"))
    spark = vals.sparkSession
    all_bins = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
                .where(lo.isNotNull()))
    out = all_bins.join(counts, "bin", "left")
    return out.select("bin", (lo + (F.col("bin") - 1) * width).alias("lower"),
                      (lo + F.col("bin") * width).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def box_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, 1.5-IQR fences and outlier counts of units sold per retailer."""
    vals = (_rows(spark, base_dir).where(F.col("retailer_id").isNotNull() & F.col(TARGET).isNotNull())
            .select("retailer_id", TARGET))
    q = exact_quantiles(vals, TARGET, [0.25, 0.5, 0.75], by=["retailer_id"],
                        names=["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("retailer_id", "n", "q1", "median", "q3",
                      (F.col("q1") - 1.5 * iqr).alias("lower_fence"),
                      (F.col("q3") + 1.5 * iqr).alias("upper_fence"))
    joined = vals.join(fences, "retailer_id")
    outside = (F.col(TARGET) < F.col("lower_fence")) | (F.col(TARGET) > F.col("upper_fence"))
    counts = joined.groupBy("retailer_id").agg(F.count_if(outside).alias("n_outliers"))
    return fences.join(counts, "retailer_id").select(
        "retailer_id", "n", "q1", "median", "q3", "lower_fence", "upper_fence", "n_outliers")


def sales_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total units sold per retailer and date."""
    df = _distinct_rows(spark, base_dir)
    return df.groupBy("retailer_id", DATE).agg(
        F.coalesce(F.sum(TARGET), F.lit(0.0)).alias(TARGET))


def seasonality_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean units sold by calendar year and ISO week, retailers pooled."""
    df = _distinct_rows(spark, base_dir)
    return df.groupBy(F.year(DATE).alias("year"), F.weekofyear(DATE).alias("week")).agg(
        F.avg(TARGET).alias("avg_units"))


def retailer_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean units sold by retailer and ISO week over all years."""
    df = _distinct_rows(spark, base_dir)
    return df.groupBy("retailer_id", F.weekofyear(DATE).alias("week")).agg(
        F.avg(TARGET).alias("avg_units"))


def smoothed_trend(spark: SparkSession, base_dir: str, window: int = 8) -> DataFrame:
    """Each retailer's total units per date beside a trailing mean over ``window`` dates.

    The window runs over the aggregated per-date totals, one row per date.
    """
    totals = sales_trend(spark, base_dir).withColumnRenamed(TARGET, "total")
    w = Window.partitionBy("retailer_id").orderBy(DATE).rowsBetween(1 - window, 0)
    return totals.select("retailer_id", DATE, "total", F.avg("total").over(w).alias("smoothed"))
