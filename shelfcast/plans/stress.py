"""Stress tests of the weekly panel: promotions, shocks and blanked values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import stress
from shelfcast.operators.panel import DATE, SERIES_KEYS, TARGET
from shelfcast.plans.common import panel
from shelfcast.sources.tables import read_table

KEYS = list(SERIES_KEYS)


def inject_promotions(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Promotion spikes on a share of each series' weeks that its promotion level sets."""
    levels = read_table(spark, base_dir, "object_promo_levels").groupBy(*KEYS).agg(
        F.max("promo_level").alias("promo_level"))  # rows of one series are copies
    rows = panel(spark, base_dir).join(levels, KEYS, "left")
    return stress.inject_promotions(rows, KEYS, DATE, TARGET, level_col="promo_level", seed=seed)


def inject_anomalies(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Rare large positive or negative shocks in each series."""
    return stress.inject_anomalies(panel(spark, base_dir), KEYS, DATE, TARGET, seed=seed)


def inject_missing(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """A fixed share of each series' units values blanked."""
    return stress.inject_missing(panel(spark, base_dir), KEYS, DATE, TARGET, seed=seed)
