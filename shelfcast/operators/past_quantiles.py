"""Exact quantiles of everything known at each of many points in time.

The values known at a point include those of all earlier points, so copying them to each point would multiply
the rows. Instead values are counted in narrow, ordered bins. Running counts over the bins show which bin holds
each quantile, and only the values of that bin are looked at again. All groups here are bounded by the
calendar or by a bin, however many rows one group of ``by`` holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import materialize

BINS = 500  # for each factor of e that values differ by


def ordered_bin(value: Column) -> Column:
    """A whole number that never falls as ``value`` grows."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BINS)


def quantiles_until(values: DataFrame, points: DataFrame, by: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles of the values dated up to each point: ``by``, ``until`` and ``quantiles``.

    ``values`` has the columns ``by``, ``day`` and ``value``, ``points`` the columns ``by`` and ``until``. Rows with a null
    are left out, and so are points before the first value.
    """
    counted = materialize(values.dropna().groupBy(*by, "day", "value").agg(F.count("*").alias("n"))
                          .withColumn("bin", ordered_bin(F.col("value"))))
    bins = (counted.groupBy(*by, "bin", "day").agg(F.sum("n").alias("n")).groupBy(*by, "bin")
            .agg(F.collect_list(F.struct("day", "n")).alias("days")))
    asked = points.dropna().groupBy(*by).agg(F.collect_set("until").alias("points"))
    held = bins.join(asked, list(by)).select(*by, "bin", "days", F.explode("points").alias("until")).withColumn(
        "held", F.aggregate("days", F.lit(0).cast("long"), lambda total, d: total + F.when(
            d["day"] <= F.col("until"), d["n"]).otherwise(0)))
    point = [*by, "until"]
    whole = Window.partitionBy(*point)
    running = held.withColumn("end", F.sum("held").over(whole.orderBy("bin"))).withColumn("total", F.sum("held").over(whole))
    places = F.array_distinct(F.flatten(F.array(*[
        F.array(F.floor(F.lit(q) * (F.col("total") - 1)), F.ceil(F.lit(q) * (F.col("total") - 1))) for q in probs])))
    sought = (running.where("held > 0").withColumn("place", F.explode(places))
              .where("place < end and place >= end - held")
              .select(*point, "bin", "total", "place", (F.col("place") - F.col("end") + F.col("held")).alias("before")))
    near = (sought.join(counted, [*by, "bin"]).where("day <= until")
            .groupBy(*point, "total", "place", "before", "value").agg(F.sum("n").alias("n")))
    passed = F.sum("n").over(Window.partitionBy(*point, "place").orderBy("value"))
    found = (near.withColumn("passed", passed).where("passed > before").groupBy(*point, "total", "place")
             .agg(F.min("value").alias("value")).groupBy(*point, "total")
             .agg(F.map_from_entries(F.collect_list(F.struct("place", "value"))).alias("at")))

    def quantile(q: float) -> Column:
        place = F.lit(q) * (F.col("total") - 1)
        low, high = F.element_at("at", F.floor(place)), F.element_at("at", F.ceil(place))
        return low + (high - low) * (place - F.floor(place))

    return found.select(*point, F.array(*map(quantile, probs)).alias("quantiles"))
