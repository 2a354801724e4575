"""The weekly panel: cleaning, gap filling and roll-ups.

A panel is a long table with one row per series and week. Series keys, the
date column and the target are always parameters.

Partitioning: the cleaned panel is hash-partitioned by its series keys once.
Row de-duplication, the gap-filling join and every per-series window then
reuse that partitioning, so building lag and rolling features costs a single
shuffle of the fact rows. A series holds at most one row per week of the
calendar span, so no partition can grow with the number of series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Column
from pyspark.sql import functions as F

from shelfcast.functions.dates import first_weekday_on_or_after, is_weekday, weekly_sequence
from shelfcast.functions.util import nan_to_null

SERIES_KEYS = ("retailer_id", "object_id")
DATE = "date"
TARGET = "units_sold"


def normalize_nan(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating-point column."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() in ("double", "float"):
            cols.append(nan_to_null(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def clean_panel(raw: DataFrame, keys: Sequence[str] = SERIES_KEYS, date: str = DATE,
                mondays_only: bool = True) -> DataFrame:
    """Identical rows once and, by default, only rows dated on a Monday.

    The result is hash-partitioned by the series keys (see module notes).
    """
    df = normalize_nan(raw)
    if mondays_only:
        df = df.where(is_weekday(date, 0))
    else:
        df = df.where(F.col(date).isNotNull())
    return df.repartition(*keys).dropDuplicates()


def date_bound(df: DataFrame, date: str = DATE, how: str = "min") -> Column:
    """The table-wide earliest or latest date as a scalar subquery column."""
    agg = F.min(date) if how == "min" else F.max(date)
    return df.select(agg).scalar()


def week_spine(df: DataFrame, date: str = DATE, column: str = "week") -> DataFrame:
    """Every Monday from the first Monday on or after the earliest date to the latest date.

    One row per Monday; the spine is bounded by the calendar span, not by the data volume.
    """
    lo, hi = date_bound(df, date, "min"), date_bound(df, date, "max")
    spark = df.sparkSession
    return (spark.range(1)
            .select(F.explode(weekly_sequence(first_weekday_on_or_after(lo, 0), hi)).alias(column)))


def fill_grid(panel: DataFrame, keys: Sequence[str] = SERIES_KEYS, date: str = DATE,
              bounds_from: DataFrame | None = None) -> DataFrame:
    """Give every series a row for every Monday of the global date range.

    The spine runs from the first Monday on or after the earliest date of
    ``bounds_from`` (default: the panel) to its latest date. Each series and
    Monday yields the panel rows with that key and date, repeats kept; with
    none it yields one row with the keys and date and NULL elsewhere. Panel
    rows dated off a Monday are dropped.

    The grid is generated per series with ``explode(sequence(...))`` over a
    scalar range, not with a cross join, and joined back on the series
    partitioning, so no extra shuffle is needed.
    """
    source = bounds_from if bounds_from is not None else panel
    lo, hi = date_bound(source, date, "min"), date_bound(source, date, "max")
    entities = panel.select(*keys).distinct()
    grid = entities.select(*keys, F.explode(
        weekly_sequence(first_weekday_on_or_after(lo, 0), hi)).alias(date))
    rows = panel.where(is_weekday(date, 0))
    filled = grid.join(rows, on=[*keys, date], how="left")
    return filled.select(*panel.columns)


def spread_over(values: DataFrame, keys: Sequence[str], period: str, calendar: Column) -> DataFrame:
    """Give every series a row for each period of the ``calendar`` array, NULL where it has none.

    ``values`` has one row per series and period. Each series gathers its rows
    into a map keyed by period, which holds at most one entry per period of the
    calendar span, and expands to the calendar with a lookup. The grid is
    generated after the last shuffle and needs no join; missing keys are
    ordinary values.
    """
    columns = [c for c in values.columns if c not in (*keys, period)]
    per_series = values.groupBy(*keys).agg(F.map_from_entries(F.collect_list(
        F.struct(period, F.struct(*columns)))).alias("_periods"))
    grid = per_series.select(*keys, "_periods", F.explode(calendar).alias(period))
    found = F.try_element_at(F.col("_periods"), F.col(period))
    return grid.select(*keys, period, *[found[c].alias(c) for c in columns])


def monthly_panel(raw: DataFrame, keys: Sequence[str] = SERIES_KEYS, date: str = DATE,
                  target: str = TARGET) -> DataFrame:
    """Roll a panel up to months, with a row per series and ``month`` of the whole table's span.

    Identical rows count once, whatever weekday they are dated on. A row counts
    wholly in the month of its date; a month without values is NULL.
    """
    rows = clean_panel(raw, keys, date, mondays_only=False)
    monthly = rows.groupBy(*keys, F.trunc(date, "month").alias("month")).agg(F.sum(target).alias(target))
    lo, hi = (F.trunc(date_bound(raw, date, how), "month") for how in ("min", "max"))
    months = F.when(lo <= hi, F.sequence(lo, hi, F.expr("interval 1 month")))
    return spread_over(monthly, keys, "month", months)


def total_series(panel: DataFrame, date: str = DATE,
                 targets: Sequence[str] = (TARGET, "revenue")) -> DataFrame:
    """Collapse all series into one: per date the sum of each target, 0 when all are NULL."""
    return panel.groupBy(date).agg(
        *[F.coalesce(F.sum(t), F.lit(0.0)).alias(t) for t in targets])


def group_totals(df: DataFrame, by: Sequence[str], target: str = TARGET,
                 name: str | None = None, null_as_zero: bool = True) -> DataFrame:
    """Sum of ``target`` per group, 0 (or NULL) when every value is NULL."""
    total = F.sum(target)
    if null_as_zero:
        total = F.coalesce(total, F.lit(0.0))
    return df.groupBy(*by).agg(total.alias(name or target))
