"""Forecast error metrics as Spark aggregate expressions.

Every metric is computed over the valid pairs of an actual ``a`` and a
prediction ``p``: both must be present, and NaN counts as missing. Pairs are
masked rather than filtered, so a group without any valid pair still yields a
row (with NULL metrics and WAPE 0). All six metrics come out of one
aggregation, which Spark computes partially on each partition before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.util import as_col, nan_to_null

EPS = 1e-6
METRIC_NAMES = ["MAE", "RMSE", "MAPE", "sMAPE", "WAPE", "Bias"]


def metric_aggs(actual="actual", prediction="prediction", eps: float = EPS) -> list[Column]:
    """Aggregates MAE, RMSE, MAPE, sMAPE, WAPE and Bias of the valid pairs.

    MAE      mean |a - p|
    RMSE     sqrt(mean (a - p)^2)
    MAPE     100 * mean |a - p| / |a| over pairs with |a| > eps, else NULL
    sMAPE    100 * mean |a - p| / ((|a| + |p|) / 2 + eps)
    WAPE     100 * sum |a - p| / (sum |a| + eps), 0 without pairs
    Bias     mean (p - a); positive means over-forecast
    """
    a = nan_to_null(as_col(actual))
    p = nan_to_null(as_col(prediction))
    valid = a.isNotNull() & p.isNotNull()
    err = F.when(valid, a - p)
    abs_err = F.abs(err)
    abs_a = F.when(valid, F.abs(a))
    return [
        F.avg(abs_err).alias("MAE"),
        F.sqrt(F.avg(err * err)).alias("RMSE"),
        (F.lit(100.0) * F.avg(F.when(valid & (F.abs(a) > eps), abs_err / F.abs(a)))).alias("MAPE"),
        (F.lit(100.0) * F.avg(F.when(valid, abs_err / ((F.abs(a) + F.abs(p)) / 2 + eps)))).alias("sMAPE"),
        (F.lit(100.0) * F.coalesce(F.sum(abs_err), F.lit(0.0))
         / (F.coalesce(F.sum(abs_a), F.lit(0.0)) + eps)).alias("WAPE"),
        F.avg(-err).alias("Bias"),
    ]


def pair_count(actual="actual", prediction="prediction") -> Column:
    """Number of valid pairs."""
    a = nan_to_null(as_col(actual))
    p = nan_to_null(as_col(prediction))
    return F.count_if(a.isNotNull() & p.isNotNull())
