"""Small helpers for building expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """Treat floating-point NaN as missing, like NULL."""
    c = as_col(c)
    return F.when(~F.isnan(c), c)


def safe_divide(n, d, default: float = 0.0, tol: float = 1e-10) -> Column:
    """``n / d``, or ``default`` when ``|d| < tol``."""
    n, d = as_col(n), as_col(d)
    return F.when(F.abs(d) < F.lit(tol), F.lit(default)).otherwise(n / d)
