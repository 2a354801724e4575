"""Scoring forecasts against actuals.

Forecasts and actuals are matched by an equi-join on series keys and date;
scores are grouped aggregates (map-side partial aggregation, then one small
shuffle). Rankings are windows over the already-aggregated score tables,
which hold one row per model and segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.metrics import metric_aggs, pair_count
from shelfcast.functions.util import nan_to_null
from shelfcast.operators.panel import SERIES_KEYS, normalize_nan

MATCH_KEYS = (*SERIES_KEYS, "date")


def score(pairs: DataFrame, by: Sequence[str], actual: str = "actual",
          prediction: str = "prediction", with_count: str | None = None) -> DataFrame:
    """The six error metrics per group; ``with_count`` names a valid-pair count column."""
    aggs = []
    if with_count:
        aggs.append(pair_count(actual, prediction).alias(with_count))
    aggs += metric_aggs(actual, prediction)
    return pairs.groupBy(*by).agg(*aggs)


def rank_by(df: DataFrame, metric: str = "MAE", within: Sequence[str] = (),
            tiebreak: Sequence[str] = ("model_name",), name: str = "rank",
            descending: bool = False) -> DataFrame:
    """1-based rank on ``metric`` within groups; ties by ``tiebreak``, NULL last."""
    m = F.col(metric)
    order = m.desc_nulls_last() if descending else m.asc_nulls_last()
    w = Window.partitionBy(*within).orderBy(order, *[F.col(c).asc_nulls_last() for c in tiebreak])
    return df.withColumn(name, F.row_number().over(w))


def stored_forecasts(forecasts: DataFrame) -> DataFrame:
    """Stored forecasts, loaded-twice rows once, NaN predictions as NULL."""
    return forecasts.withColumn("prediction", nan_to_null("prediction")).dropDuplicates()


def match_forecasts(forecasts: DataFrame, actuals: DataFrame,
                    keys: Sequence[str] = MATCH_KEYS,
                    actual_cols: Sequence[str] = ("units_sold",)) -> DataFrame:
    """Inner-join stored forecasts to the panel rows with equal keys and date.

    Both sides are de-duplicated first; unmatched forecasts are dropped.
    ``actual`` is the matched row's units_sold.
    """
    fc = stored_forecasts(forecasts)
    act = normalize_nan(actuals).dropDuplicates().select(*keys, *actual_cols)
    matched = fc.join(act, on=list(keys), how="inner")
    return matched.withColumn("actual", F.col("units_sold"))

