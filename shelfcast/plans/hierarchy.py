"""Forecasts of every level of the panel that add up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.panel import DATE, TARGET
from shelfcast.operators.reconcile import reconcile
from shelfcast.plans.common import panel, panel_dates
from shelfcast.session import materialize, work_path
from shelfcast.sources.sinks import write_parquet

COLUMNS = ["retailer_id", "object_id", "category", "region"]
HORIZON = 13
SHORTEST = 52 + HORIZON


def baselines_after(values: Column, skip: int) -> list[tuple[str, Column]]:
    """Each baseline's forecasts, as an array, from weekly values newest first without the first ``skip``."""
    steps = F.sequence(F.lit(1), F.lit(HORIZON))
    known = F.slice(values, skip + 1, F.size(values))
    level = F.aggregate(F.reverse(known), F.element_at(known, -1), lambda level, y: 0.3 * y + 0.7 * level)
    mean = sum((known[i] for i in range(1, 4)), known[0]) / 4
    flat = {"moving_average": mean, "naive": known[0], "ses": level}
    return [*((name, F.array_repeat(value, HORIZON)) for name, value in flat.items()),
            ("seasonal_naive", F.transform(steps, lambda h: F.element_at(known, 53 - h)))]


def best_baseline(values: Column) -> Column:
    """The baseline with the least mean error on the latest weeks: ``MAE``, ``model_name`` and ``base``.

    Errors are compared at six decimals; ties go by name.
    """
    actual = F.reverse(F.slice(values, 1, HORIZON))
    tried, ahead = dict(baselines_after(values, HORIZON)), dict(baselines_after(values, 0))
    errors = {name: F.aggregate(F.zip_with(p, actual, lambda p, a: F.abs(p - a)), F.lit(0.0), lambda s, e: s + e) / HORIZON
              for name, p in tried.items()}
    return F.array_min(F.array(*[F.struct(F.round(errors[name], 6).alias("MAE"), F.lit(name).alias("model_name"),
                                          ahead[name].alias("base")) for name in sorted(tried)]))


def segment_weeks(rows: DataFrame, last: dt.date, weeks: int) -> DataFrame:
    """Totals of the ``weeks`` up to ``last``, newest first in ``values``.

    There is a row for every series, for every value of each column and for the total.

    The columns that a segment sums over are NULL and its ``level`` names the one that is left, ``series``
    or ``total``. Weeks without sales are 0. A row without a value in a column belongs to no segment of it.
    """
    def segment(level: str, kept: list[str]) -> Column:
        return F.struct(F.lit(level).alias("level"), *[
            (F.col(c) if c in kept else F.lit(None).cast("string")).alias(c) for c in COLUMNS])

    levels = [segment("series", COLUMNS), *[segment(c, [c]) for c in COLUMNS], segment("total", [])]
    ago = (F.datediff(F.lit(last), DATE) / 7).cast("int")
    weekly = (rows.select(ago.alias("ago"), TARGET, F.inline(F.array(*levels)))
              .where(F.col("level").isin("series", "total") | F.coalesce(*COLUMNS).isNotNull())
              .groupBy("level", *COLUMNS, "ago").agg(F.coalesce(F.sum(TARGET), F.lit(0.0)).alias("units")))
    found = weekly.groupBy("level", *COLUMNS).agg(F.map_from_entries(F.collect_list(F.struct("ago", "units"))).alias("found"))
    return found.select("level", *COLUMNS, F.transform(
        F.sequence(F.lit(0), F.lit(weeks - 1)), lambda w: F.coalesce(F.try_element_at("found", w), F.lit(0.0))).alias("values"))


def coherent_forecasts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write forecasts of the next 13 weeks by series, retailer, object, category, region and in total that add up.

    Every segment is first forecast alone, by the baseline that did best on its latest 13 weeks. The
    forecasts are then moved until every segment equals the sum of its series, those with small
    errors the least.
    """
    first, last = panel_dates(spark, base_dir).agg(F.min(DATE), F.max(DATE)).first()
    weeks = (last - first).days // 7 + 1 if last else 0
    if weeks < SHORTEST:
        raise ValueError(f"forecasts need {SHORTEST} weeks of history, there are {weeks}")
    rows = panel(spark, base_dir).select(*COLUMNS, DATE, TARGET)
    segments = materialize(segment_weeks(rows, last, weeks)
                           .select("level", *COLUMNS, F.inline(F.array(best_baseline(F.col("values")))))
                           .withColumn("slack", 1 + F.col("MAE")))

    def name(level: str, value: Column) -> Column:
        return F.concat(F.lit(level + " "), value)

    groups = F.filter(F.array(F.lit("total "), *[name(c, F.col(c)) for c in COLUMNS]), lambda g: g.isNotNull())
    series = segments.where("level = 'series'").withColumn("groups", groups).withColumn("id", F.struct(*COLUMNS))
    named = segments.where("level <> 'series'").withColumn(
        "group", F.concat("level", F.lit(" "), F.coalesce(*COLUMNS, F.lit(""))))
    below, above = reconcile(series, named, ["id"], HORIZON)
    both = (series.join(below, "id").drop("id", "groups")
            .unionByName(named.join(above, "group").drop("group")))
    steps = both.select("*", F.posexplode(F.arrays_zip("base", "prediction")).alias("at", "step_values"))
    step = (F.col("at") + 1).cast("int")
    return write_parquet(steps.select(*COLUMNS, step.alias("step"), F.date_add(F.lit(last), 7 * step).alias(DATE), "model_name", "MAE",
                                      F.col("step_values.base").alias("base"),
                                      F.col("step_values.prediction").alias("prediction")),
                         out_dir or work_path(spark, "coherent_forecasts"))
