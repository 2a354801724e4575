"""Checks of a raw feed before its rows enter forecasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.harmonize import FeedSpec, feed_day

# What identifies a row of each feed.
FEED_KEYS = {"store_item_days": ("DATE", "STORE", "UPC"), "pos_lines": ("FILENAME", "ROWNUMBER"),
             "store_category_days": ("DATE", "STORE", "CATEGORY")}


def missing_store_days(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row: days between each store's first and last day on which it has no row, summed."""
    days = df.select(F.col(spec.store).alias("store"), feed_day(spec).alias("day")).dropna().distinct()
    stores = days.groupBy("store").agg(
        (F.datediff(F.max("day"), F.min("day")) + 1 - F.count("*")).alias("missing"))
    return stores.agg(F.coalesce(F.sum("missing"), F.lit(0)).alias("missing"))


def feed_quality(df: DataFrame, spec: FeedSpec, keys: Sequence[str]) -> DataFrame:
    """One row of counts over a feed, also when it is empty.

    Rows are dealt by ``keys`` once. Identical rows are then counted as one,
    and rows with equal keys are compared, without another shuffle.
    """
    distinct = df.repartition(*keys).groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    day, quantity = feed_day(spec), F.col(spec.quantity)
    by_key = distinct.groupBy(*keys).agg(
        F.sum("_copies").alias("copies"), F.count("*").alias("rows"),
        F.count_if(day.isNull()).alias("no_day"), F.count_if(quantity.isNull()).alias("no_qty"),
        F.count_if(quantity < 0).alias("negative_qty"), F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    whole_key = F.forall(F.array(*[F.col(k).isNotNull() for k in keys]), lambda there: there)

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0))

    return by_key.agg(
        total("copies").alias("n_rows"), (total("copies") - total("rows")).alias("repeated_rows"),
        F.count_if(whole_key & (F.col("rows") > 1)).alias("conflicting_keys"),
        *[total(c).alias(c) for c in ("no_day", "no_qty", "negative_qty")],
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
    ).select(F.lit(spec.retailer).alias("retailer"), "*",
             missing_store_days(df, spec).scalar().alias("missing_store_days"))
