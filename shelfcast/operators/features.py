"""Time-series features of a gap-free weekly panel.

Window offsets count rows, so the panel must be gap-filled first
(:func:`shelfcast.operators.panel.fill_grid`); then ``k`` rows back is
``k`` weeks back. Every per-series feature uses the same window
specification, so Spark evaluates them in one Window operator after one
shuffle (none when the panel is already partitioned by its series keys).

Features over other groupings (a retailer's weekly total, an object's
mean and deviation, a category's mean lag) are computed as grouped
aggregates with map-side partial aggregation and joined back; adaptive
execution broadcasts those small aggregates once their size is known. A window over such a grouping would put a
whole hot retailer or category into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import week_index
from shelfcast.operators.panel import DATE, SERIES_KEYS, TARGET, date_bound
from shelfcast.session import materialize

EPS = 1e-6
WEEKLY_LAGS = (1, 2, 4, 8, 12, 26, 52)
MONTHLY_LAGS = (1, 2, 3, 6, 12)
ROLLING_WINDOWS = (4, 8, 12)
GROWTH_WINDOWS = (4, 8)
HIERARCHY_LEVELS = ("category", "brand")


def _series_window(keys: Sequence[str], date: str):
    return Window.partitionBy(*keys).orderBy(date)


def lag_columns(target: str = TARGET, lags: Sequence[int] = WEEKLY_LAGS,
                keys: Sequence[str] = SERIES_KEYS, date: str = DATE):
    """``lag_k`` = target ``k`` rows earlier in the same series."""
    w = _series_window(keys, date)
    return [F.lag(target, k).over(w).alias(f"lag_{k}") for k in lags]


def rolling_columns(target: str = TARGET, windows: Sequence[int] = ROLLING_WINDOWS,
                    keys: Sequence[str] = SERIES_KEYS, date: str = DATE):
    """Mean, sample std, max and min over the ``w`` rows before the current one.

    The current row is excluded, NULL values are skipped; the standard
    deviation needs two values.
    """
    base = _series_window(keys, date)
    cols = []
    for w in windows:
        frame = base.rowsBetween(-w, -1)
        cols += [
            F.avg(target).over(frame).alias(f"rolling_mean_{w}"),
            F.stddev_samp(target).over(frame).alias(f"rolling_std_{w}"),
            F.max(target).over(frame).alias(f"rolling_max_{w}"),
            F.min(target).over(frame).alias(f"rolling_min_{w}"),
        ]
    return cols


def growth_columns(target: str = TARGET, windows: Sequence[int] = GROWTH_WINDOWS,
                   keys: Sequence[str] = SERIES_KEYS, date: str = DATE):
    """``rolling_growth_w = (y[t-1] - y[t-w-1]) / (|y[t-w-1]| + eps)``."""
    w = _series_window(keys, date)
    prev = F.lag(target, 1).over(w)
    cols = []
    for k in windows:
        old = F.lag(target, k + 1).over(w)
        cols.append(((prev - old) / (F.abs(old) + EPS)).alias(f"rolling_growth_{k}"))
    return cols


def add_series_features(grid: DataFrame, target: str = TARGET,
                        keys: Sequence[str] = SERIES_KEYS, date: str = DATE,
                        lags: Sequence[int] = WEEKLY_LAGS,
                        windows: Sequence[int] = ROLLING_WINDOWS,
                        growth: Sequence[int] = GROWTH_WINDOWS) -> DataFrame:
    """Lags, rolling statistics and growth rates in one pass over each series."""
    return grid.select("*", *lag_columns(target, lags, keys, date),
                       *rolling_columns(target, windows, keys, date),
                       *growth_columns(target, growth, keys, date))


def add_share_of_group(df: DataFrame, target: str = TARGET,
                       by: Sequence[str] = (DATE, "retailer_id"),
                       name: str = "object_share_of_retailer") -> DataFrame:
    """``target / (group total + eps)``, the group total summing non-null values (0 if none)."""
    totals = df.groupBy(*by).agg(F.coalesce(F.sum(target), F.lit(0.0)).alias("_group_total"))
    joined = df.join(totals, on=list(by), how="left")
    return joined.withColumn(name, F.col(target) / (F.col("_group_total") + EPS)).drop("_group_total")


def add_group_zscore(df: DataFrame, target: str = TARGET, by: Sequence[str] = ("object_id",),
                     name: str = "object_zscore") -> DataFrame:
    """``(y - mean) / (std + eps)`` per group over all its rows; an undefined std counts as 1.

    Uses the whole history on purpose: a descriptive feature, not a model input.
    """
    stats = df.groupBy(*by).agg(F.avg(target).alias("_m"),
                                F.coalesce(F.stddev_samp(target), F.lit(1.0)).alias("_s"))
    joined = df.join(stats, on=list(by), how="left")
    return joined.withColumn(name, (F.col(target) - F.col("_m")) / (F.col("_s") + EPS)).drop("_m", "_s")


def add_hierarchy_means(df: DataFrame, levels: Sequence[str] = HIERARCHY_LEVELS,
                        source: str = "lag_1", date: str = DATE) -> DataFrame:
    """``{level}_avg_{source}``: mean of ``source`` over rows with the same date and level.

    NULL when the row's own level is NULL (gap rows) or the group has no value.
    Levels missing from the table are skipped.
    """
    out = df
    suffix = source.replace("_", "")
    for level in levels:
        if level not in df.columns:
            continue
        name = f"{level}_avg_{suffix}"
        means = (df.where(F.col(level).isNotNull()).groupBy(date, level)
                 .agg(F.avg(source).alias(name)))
        out = out.join(means, on=[date, level], how="left")
    return out


def calendar_columns(date: str = DATE, origin=None):
    """Calendar fields: year, quarter, month, ISO week, day of year, week index and flags."""
    d = F.col(date)
    cols = [
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("week"),
        F.dayofyear(d).alias("day_of_year"),
    ]
    if origin is not None:
        cols.append(week_index(d, origin).alias("week_index"))
    cols += [
        F.when(F.quarter(d) == 4, 1).otherwise(0).alias("is_q4"),
        F.when(F.month(d).isin(11, 12), 1).otherwise(0).alias("is_holiday_season"),
    ]
    return cols


def add_calendar(df: DataFrame, date: str = DATE, origin_from: DataFrame | None = None) -> DataFrame:
    """Add calendar fields; ``week_index`` counts weeks from the table-wide earliest date."""
    origin = date_bound(origin_from if origin_from is not None else df, date, "min")
    return df.select("*", *calendar_columns(date, origin))


def build_features(grid: DataFrame, target: str = TARGET, keys: Sequence[str] = SERIES_KEYS,
                   date: str = DATE, lags: Sequence[int] = WEEKLY_LAGS,
                   windows: Sequence[int] = ROLLING_WINDOWS,
                   include_comparative: bool = True,
                   include_hierarchical: bool = True) -> DataFrame:
    """The full feature table of a gap-filled panel.

    Calendar fields, lags, rolling statistics and growth rates per series;
    then the share of the retailer's weekly total and the object z-score
    (both use the current week's target, so they are descriptive); then the
    mean previous-week value per date and hierarchy level. The per-series
    table is materialized once (see :func:`shelfcast.session.materialize`)
    because every group aggregate is derived from it.
    """
    out = add_calendar(grid, date)
    out = add_series_features(out, target, keys, date, lags, windows)
    if include_comparative or include_hierarchical:
        # the group aggregates below all read the per-series table: compute it once
        out = materialize(out)
    if include_comparative:
        out = add_share_of_group(out, target)
        out = add_group_zscore(out, target)
    if include_hierarchical and "lag_1" in out.columns:
        out = add_hierarchy_means(out, HIERARCHY_LEVELS, "lag_1", date)
    return out


def model_feature_columns(lags: Sequence[int] = WEEKLY_LAGS,
                          windows: Sequence[int] = ROLLING_WINDOWS,
                          growth: Sequence[int] = GROWTH_WINDOWS) -> list[str]:
    """Leakage-free features: lags, trailing statistics, growth and calendar fields."""
    cols = [f"lag_{k}" for k in lags]
    for w in windows:
        cols += [f"rolling_mean_{w}", f"rolling_std_{w}", f"rolling_max_{w}", f"rolling_min_{w}"]
    cols += [f"rolling_growth_{k}" for k in growth]
    cols += ["year", "quarter", "month", "week", "day_of_year", "week_index", "is_q4",
             "is_holiday_season"]
    return cols
