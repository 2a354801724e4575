"""Stress-testing a panel with promotions, shocks and missing values.

Rows are picked per series in a seeded pseudo-random order: the rank of a
64-bit hash of (seed, series keys, date) within the series. The same seed
picks the same rows on any cluster and partitioning, with no random state to
carry. Uniform draws for the size of a change come from a second hash. All
of it is one window per series plus narrow expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROMOTION_RATES = {"high": 0.12, "medium": 0.06, "low": 0.02}
DEFAULT_PROMOTION_RATE = 0.04


def _uniform(seed: int, salt: str, cols: Sequence[str]) -> Column:
    """A repeatable draw in [0, 1) from a hash of the row's identity."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def _picked(df: DataFrame, keys: Sequence[str], date: str, target: str, seed: int,
            count: Column, eligible: Column | None) -> DataFrame:
    """Add ``_pick``: true for the first ``count`` eligible rows of each series in hash order."""
    series = Window.partitionBy(*keys)
    order_key = F.xxhash64(F.lit(seed), F.lit("order"), *[F.col(c) for c in [*keys, date]])
    elig = eligible if eligible is not None else F.lit(True)
    ranked = (df.withColumn("_elig", elig)
              .withColumn("_n", F.count(F.lit(1)).over(series))
              .withColumn("_base", F.avg(target).over(series))
              .withColumn("_rank", F.row_number().over(
                  Window.partitionBy(*keys, "_elig").orderBy(order_key, date))))
    return ranked.withColumn("_pick", F.col("_elig") & (F.col("_rank") <= count))


def _finish(df: DataFrame, keys, date, target, new_value: Column) -> DataFrame:
    out = df.select(*keys, date,
                    F.when(F.col("_pick"), new_value).otherwise(F.col(target)).alias(target),
                    F.col("_pick").cast("int").alias("flag"))
    return out


def inject_promotions(df: DataFrame, keys: Sequence[str], date: str, target: str,
                      level: str | None = None, level_col: str | None = None,
                      seed: int = 42) -> DataFrame:
    """Add ``u * base`` (u in [0.5, 1.5]) to ``floor(n * rate)`` non-missing rows per series.

    ``rate`` follows the promotion level (a fixed ``level`` or a per-series
    ``level_col``): 0.12 for exactly ``high``, 0.06 for ``medium``, 0.02 for ``low``, otherwise 0.04.
    """
    if level_col:
        lvl = F.col(level_col)
        rate = F.coalesce(F.create_map(*[x for k, v in PROMOTION_RATES.items()
                                         for x in (F.lit(k), F.lit(v))])[lvl],
                          F.lit(DEFAULT_PROMOTION_RATE))
    else:
        rate = F.lit(PROMOTION_RATES.get(level, DEFAULT_PROMOTION_RATE))
    picked = _picked(df, keys, date, target, seed, F.floor(F.col("_n") * rate),
                     F.col(target).isNotNull())
    u = 0.5 + _uniform(seed, "promo", [*keys, date])
    return _finish(picked, keys, date, target, F.col(target) + u * F.col("_base"))


def inject_anomalies(df: DataFrame, keys: Sequence[str], date: str, target: str,
                     seed: int = 42, rate: float = 0.01) -> DataFrame:
    """Shift ``max(1, floor(rate * n))`` non-missing rows per series by ``± u * base``.

    ``u`` is in [0.4, 0.9]; the result is floored at 0.
    """
    picked = _picked(df, keys, date, target, seed,
                     F.greatest(F.lit(1), F.floor(F.col("_n") * rate)), F.col(target).isNotNull())
    u = 0.4 + 0.5 * _uniform(seed, "size", [*keys, date])
    sign = F.when(_uniform(seed, "sign", [*keys, date]) < 0.5, F.lit(-1.0)).otherwise(F.lit(1.0))
    shocked = F.greatest(F.lit(0.0), F.col(target) + sign * u * F.col("_base"))
    return _finish(picked, keys, date, target, shocked)


def inject_missing(df: DataFrame, keys: Sequence[str], date: str, target: str,
                   seed: int = 42, frac: float = 0.02) -> DataFrame:
    """Blank ``floor(n * frac)`` rows per series (a chosen row may already be missing)."""
    picked = _picked(df, keys, date, target, seed, F.floor(F.col("_n") * frac), None)
    return _finish(picked, keys, date, target, F.lit(None).cast("double"))
