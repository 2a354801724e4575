"""Temporal splits: row-quantile cutoffs, holdouts and rolling-origin folds.

Cutoffs are computed from the distinct-date table (or from date counts),
which is bounded by the calendar span rather than by the data volume, and
enter the main plan as scalar subqueries or as a tiny broadcast fold table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.panel import DATE


def quantile_cutoff_day(df: DataFrame, q: float = 0.8, date: str = DATE) -> DataFrame:
    """One row with ``cutoff_day``: the ``q`` quantile of row dates in days since 1970-01-01.

    Position ``q * (N - 1)`` of the N sorted row dates, linearly interpolated,
    so it may be fractional. Rows are first counted per date, so the ordered
    running count runs over the distinct-date table only: the value at 0-based
    position ``p`` is the earliest date whose running count exceeds ``p``.
    """
    counts = df.where(F.col(date).isNotNull()).groupBy(date).agg(F.count("*").alias("_c"))
    running = Window.orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    cum = counts.select(F.unix_date(F.col(date)).alias("_d"),
                        F.sum("_c").over(running).alias("_cum"),
                        F.sum("_c").over(everything).alias("_n"))
    pos = (F.col("_n") - 1) * F.lit(q)
    picked = cum.agg(
        F.min(F.when(F.col("_cum") > F.floor(pos), F.col("_d"))).alias("_lo"),
        F.min(F.when(F.col("_cum") > F.ceil(pos), F.col("_d"))).alias("_hi"),
        F.max(pos - F.floor(pos)).alias("_frac"))
    return picked.select(
        (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac")).cast("double").alias("cutoff_day"))


def quantile_cutoff(df: DataFrame, q: float = 0.8, date: str = DATE) -> Column:
    """The row-quantile cutoff in days since 1970-01-01 as a scalar subquery column."""
    return quantile_cutoff_day(df, q, date).scalar()


def before_cutoff(date_col, cutoff_day: Column) -> Column:
    """``date <= cutoff`` for a fractional day cutoff."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.unix_date(d).cast("double") <= cutoff_day


def latest_dates_start(df: DataFrame, k: int, date: str = DATE) -> Column:
    """The earliest of the ``k`` latest distinct dates, as a scalar subquery column."""
    latest = df.select(date).where(F.col(date).isNotNull()).distinct().orderBy(F.col(date).desc()).limit(k)
    return latest.select(F.min(date)).scalar()


def last_date_before(df: DataFrame, boundary: Column, date: str = DATE) -> Column:
    """The latest date strictly before ``boundary``, as a scalar subquery column."""
    return df.where(F.col(date) < boundary).select(F.max(date)).scalar()


def numbered_dates(df: DataFrame, date: str = DATE) -> DataFrame:
    """Distinct dates numbered 1..n in ascending order.

    The window has no partition key, but it runs over the distinct-date
    table, whose size is bounded by the calendar span.
    """
    dates = df.where(F.col(date).isNotNull()).select(date).distinct()
    return dates.withColumn("date_number", F.row_number().over(Window.orderBy(date)))


def backtest_folds(df: DataFrame, horizon: int = 13, n_splits: int = 4,
                   min_train_periods: int = 52, date: str = DATE) -> DataFrame:
    """Rolling-origin folds over the distinct dates of ``df``.

    With ``n`` dates, ``step = (n - horizon - min_train) // n_splits`` and fold
    ``i`` cuts at date number ``k = min_train + i * step``: training is dates
    1..k (expanding), the test window dates k+1..k+horizon. The job fails
    when ``n - horizon < min_train + n_splits``. Test windows overlap when
    ``step < horizon``.
    """
    dn = numbered_dates(df, date)
    ordered = Window.orderBy("date_number")
    dn = dn.select("date_number", F.col(date).alias("train_end"),
                   F.lead(date, 1).over(ordered).alias("test_start"),
                   F.lead(date, horizon).over(ordered).alias("test_end"))
    n = dn.select(F.count("*")).scalar()
    step = F.floor((n - horizon - min_train_periods) / n_splits)
    spark = df.sparkSession
    folds = spark.range(1, n_splits + 1).select(
        F.col("id").cast("int").alias("fold"),
        F.when(n - horizon < min_train_periods + n_splits,
               F.raise_error(F.concat(F.lit("too few dates for the backtest: "), n.cast("string"))))
        .alias("_check"))
    folds = folds.withColumn("n_train_dates", (F.lit(min_train_periods) + F.col("fold") * step).cast("int"))
    # the filter keeps the guard in the plan, so too short a history fails the job
    return (folds.where(F.col("_check").isNull())
            .join(dn, folds.n_train_dates == dn.date_number)
            .select("fold", "train_end", "test_start", "test_end", "n_train_dates"))
