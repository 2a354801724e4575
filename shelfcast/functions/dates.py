"""Date expressions: strict integer-date parsing, week labels and period counts.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.util import as_col


def parse_int_date(raw) -> Column:
    """Read a YYYYMMDD number as a date, strictly.

    Only exactly eight digits naming a real day parse; seven-digit values,
    zero, negatives, month 13 or 29 February of a common year give NULL.
    """
    text = as_col(raw).cast("decimal(38,0)").cast("string")
    return F.when(text.rlike("^[0-9]{8}$"),
                  F.try_to_date(text, "yyyyMMdd"))


def week_start(d, weekday: int = 0) -> Column:
    """The latest given weekday on or before ``d``; Monday is 0, Sunday 6."""
    d = as_col(d)
    return F.date_sub(d, F.pmod(F.weekday(d) - F.lit(weekday), F.lit(7)))


def first_weekday_on_or_after(d, weekday: int = 0) -> Column:
    """The earliest given weekday on or after ``d``; Monday is 0."""
    d = as_col(d)
    return F.date_add(d, F.pmod(F.lit(weekday) - F.weekday(d), F.lit(7)))


def is_weekday(d, weekday: int = 0) -> Column:
    """True when ``d`` falls on the given weekday; Monday is 0."""
    return F.weekday(as_col(d)) == F.lit(weekday)


def sundays_between(start, end) -> Column:
    """Number of Sundays in the closed range [start, end], minus one.

    This is the weekly period count between two dates: a span without a
    Sunday gives -1, 2024-01-01 to 2024-01-15 gives 1.
    """
    start, end = as_col(start), as_col(end)
    first_sunday = first_weekday_on_or_after(start, 6)
    return F.when(first_sunday > end, F.lit(-1)).otherwise(
        F.floor(F.datediff(end, first_sunday) / 7).cast("int"))


def week_index(d, origin) -> Column:
    """Whole weeks from ``origin`` to ``d``."""
    return F.floor(F.datediff(as_col(d), as_col(origin)) / 7).cast("int")


def weekly_sequence(start, end) -> Column:
    """Array of dates from ``start`` to ``end`` in steps of 7 days; empty when reversed."""
    start, end = as_col(start), as_col(end)
    return F.when(start <= end, F.sequence(start, end, F.expr("interval 7 days"))).otherwise(
        F.array().cast("array<date>"))
