"""Growth, trend, volatility, seasonality and anomaly reports on the weekly panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import weekly_sequence
from shelfcast.operators import features as feat
from shelfcast.operators.evaluation import rank_by
from shelfcast.operators.level_shifts import level_shifts
from shelfcast.operators.ordering import global_rank
from shelfcast.operators.panel import DATE, SERIES_KEYS, TARGET, date_bound, spread_over
from shelfcast.operators.regression import sales_effects
from shelfcast.plans.common import grid, panel, panel_dates

KEYS = list(SERIES_KEYS)


def _weeks_since_start(spark: SparkSession, base_dir: str):
    start = date_bound(panel_dates(spark, base_dir), DATE, "min")
    return F.datediff(F.col(DATE), start) / 7.0


def retailer_growth_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retailers ranked by the least-squares slope of weekly total units, largest first."""
    p = panel(spark, base_dir)
    t = _weeks_since_start(spark, base_dir)
    totals = p.groupBy("retailer_id", DATE).agg(F.coalesce(F.sum(TARGET), F.lit(0.0)).alias("total"))
    fit = totals.withColumn("t", t).groupBy("retailer_id").agg(
        F.count("*").alias("n_weeks"), F.regr_slope("total", "t").alias("slope"))
    ranked = rank_by(fit, "slope", [], ["retailer_id"], descending=True)
    return ranked.select("retailer_id", "n_weeks", "slope", F.col("rank").cast("int"))


def object_trend_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every series with two or more values ranked by the slope of its weekly units."""
    p = panel(spark, base_dir).where(F.col(TARGET).isNotNull())
    t = _weeks_since_start(spark, base_dir)
    fit = (p.withColumn("t", t).groupBy(*KEYS)
           .agg(F.count(TARGET).alias("n"), F.regr_slope(TARGET, "t").alias("slope"))
           .where(F.col("n") >= 2))
    up = global_rank(fit, [F.col("slope").desc_nulls_last(), *KEYS], "rank_up")
    both = global_rank(up, [F.col("slope").asc_nulls_last(), *KEYS], "rank_down")
    return both.select(*KEYS, "n", "slope", "rank_up", "rank_down")


def object_volatility_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series ranked from most volatile to most stable by the coefficient of variation."""
    p = panel(spark, base_dir)
    stats = (p.groupBy(*KEYS).agg(F.count(TARGET).alias("_n"), F.avg(TARGET).alias("mean"),
                                  F.stddev_samp(TARGET).alias("std"))
             .where(F.col("_n") >= 2)
             .withColumn("cv", F.when(F.col("mean") != 0, F.col("std") / F.col("mean"))))
    ranked = global_rank(stats, [F.col("cv").desc_nulls_last(), *KEYS], "rank")
    return ranked.select(*KEYS, "mean", "std", "cv", "rank")


def retailer_seasonal_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak and trough ISO weeks of each retailer and the spread of its weekly means."""
    p = panel(spark, base_dir)
    weekly = (p.groupBy("retailer_id", F.weekofyear(DATE).alias("week"))
              .agg(F.avg(TARGET).alias("wm")).where(F.col("wm").isNotNull()))
    overall = p.groupBy("retailer_id").agg(F.avg(TARGET).alias("_mean"))
    s = weekly.groupBy("retailer_id").agg(
        F.min_by("week", F.struct(-F.col("wm"), F.col("week"))).alias("peak_week"),
        F.min_by("week", F.struct(F.col("wm"), F.col("week"))).alias("trough_week"),
        (F.max("wm") - F.min("wm")).alias("_spread"))
    out = s.join(overall, "retailer_id")
    return out.select("retailer_id", F.col("peak_week").cast("int"), F.col("trough_week").cast("int"),
                      F.when(F.col("_mean") != 0, F.col("_spread") / F.col("_mean")).alias("strength"))


def anomalous_weeks(spark: SparkSession, base_dir: str, threshold: float = 3.0) -> DataFrame:
    """Panel weeks whose units lie more than three standard deviations from the object's mean."""
    p = panel(spark, base_dir)
    stats = p.groupBy("object_id").agg(F.avg(TARGET).alias("_m"),
                                       F.coalesce(F.stddev_samp(TARGET), F.lit(1.0)).alias("_s"))
    z = (F.col(TARGET) - F.col("_m")) / (F.col("_s") + 1e-6)
    scored = p.where(F.col(TARGET).isNotNull()).join(stats, "object_id").withColumn("z", z)
    return scored.where(F.abs("z") > threshold).select(*KEYS, DATE, TARGET, "z")


def promo_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean weekly units in promotion weeks against other weeks, per series.

    Over the series' weeks with a units value: ``promo_weeks`` and
    ``base_weeks`` count promotion and other weeks, ``promo_mean`` and
    ``base_mean`` average their units, and ``lift = promo_mean / base_mean - 1``
    (NULL without both kinds of week or when ``base_mean`` is 0). One row per
    series with at least one value.
    """
    p = panel(spark, base_dir).where(F.col(TARGET).isNotNull())
    promo = F.col("promo_flag") == 1
    s = p.groupBy(*KEYS).agg(
        F.count_if(promo).alias("promo_weeks"), F.count_if(~promo).alias("base_weeks"),
        F.avg(F.when(promo, F.col(TARGET))).alias("promo_mean"),
        F.avg(F.when(~promo, F.col(TARGET))).alias("base_mean"))
    lift = F.when(F.col("base_mean") != 0, F.col("promo_mean") / F.col("base_mean") - 1)
    return s.withColumn("lift", lift)


def stockout_weeks(spark: SparkSession, base_dir: str, window: int = 4,
                   cover: float = 1.0) -> DataFrame:
    """Weeks where sales fell while stock ran short.

    On the gap-filled panel: rows whose closing inventory is below ``cover``
    weeks of that week's units sold and whose units sold lie below the mean
    of the previous ``window`` weeks (missing weeks skipped). ``shortfall`` is
    that mean minus the units sold. Rows without an inventory or units value
    are not judged.
    """
    g = grid(spark, base_dir)
    trailing = feat.rolling_columns(TARGET, [window], KEYS, DATE)[0]
    rows = g.select(*KEYS, DATE, TARGET, "inventory", trailing.alias("recent_mean"))
    hit = (F.col("inventory") < F.lit(cover) * F.col(TARGET)) & (F.col(TARGET) < F.col("recent_mean"))
    return rows.where(hit).withColumn("shortfall", F.col("recent_mean") - F.col(TARGET))


def retailer_decomposition(spark: SparkSession, base_dir: str, season: int = 52) -> DataFrame:
    """Each retailer's weekly units as trend, yearly season and residual.

    The trend is the centred mean over a season, with half weights at its ends.
    The season is the mean distance from the trend of weeks at the same place in
    the year, shifted to sum to 0. Fewer than two seasons of weeks are an error.
    Windows hold one retailer's weeks, so they grow with the calendar only.
    """
    dates = panel_dates(spark, base_dir)
    lo, hi = date_bound(dates, DATE, "min"), date_bound(dates, DATE, "max")
    weeks = panel(spark, base_dir).groupBy("retailer_id", DATE).agg(F.sum(TARGET).alias("total"))
    half, t, n = season // 2, F.col("t"), F.datediff(hi, lo) / 7 + 1
    enough = F.when(n >= 2 * season, True).otherwise(F.raise_error(F.lit("fewer than two seasons of weeks")))
    totals = (spread_over(weeks, ["retailer_id"], DATE, weekly_sequence(lo, hi)).where(enough.cast("boolean"))
              .select("retailer_id", DATE, F.coalesce("total", F.lit(0.0)).alias("total"),
                      (F.datediff(DATE, lo) / 7).cast("int").alias("t")))
    retailer = Window.partitionBy("retailer_id")
    near = retailer.orderBy("t").rowsBetween(-half, half)
    ends = (F.first("total").over(near) + F.last("total").over(near)) / 2
    whole = (t >= half) & (t < n - half)
    trend = totals.withColumn("trend", F.when(whole, (F.sum("total").over(near) - ends) / season))
    place = Window.partitionBy("retailer_id", t % season)
    above = trend.withColumn("above", F.avg(F.col("total") - F.col("trend")).over(place))
    mean_above = F.avg(F.when(t < season, F.col("above"))).over(retailer)  # each place once
    seasonal = above.withColumn("seasonal", F.col("above") - mean_above)
    return seasonal.select("retailer_id", DATE, "total", "trend", "seasonal",
                           (F.col("total") - F.col("trend") - F.col("seasonal")).alias("residual"))


def demand_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each series' sales moved to a new level that lasted half a year or longer."""
    return level_shifts(panel(spark, base_dir), KEYS, DATE, TARGET)


def price_promotion_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """How price, promotions and the holiday season each change a series' sales."""
    return sales_effects(panel(spark, base_dir), KEYS, DATE, TARGET, "price", "promo_flag")
