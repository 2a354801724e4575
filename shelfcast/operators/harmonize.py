"""Mapping differently shaped retail feeds onto one unified sales layout.

Each feed is described by a :class:`FeedSpec` that binds unified roles to its
own column names; harmonizing is then a single ``select`` of casts and
aliases, so it is a narrow transformation that never shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_int_date
from shelfcast.sources.tables import UNIFIED


@dataclass(frozen=True)
class FeedSpec:
    """How one feed's columns fill the unified roles; ``None`` means the feed lacks the role."""

    retailer: str
    date: str
    store: str
    quantity: str
    sales: str
    product: str | None = None
    category: str | None = None
    department: str | None = None
    city: str | None = None
    state: str | None = None
    integer_date: bool = False


# The three known feeds: the store-item daily extract, POS transaction lines
# and the store-category daily feed.
STORE_ITEM_FEED = FeedSpec(retailer="DG", date="DATE", store="STORE", quantity="QTY_SOLD",
                           sales="NET_SALES", product="UPC", department="DEPARTMENT_DESC",
                           city="CITY", state="STATE")
POS_FEED = FeedSpec(retailer="SF", date="TRANSACTIONDATE", store="STORENUMBER",
                    quantity="ITEMQUANTITY", sales="TOTALNETPRICEAMOUNT", product="UPCNUMBER",
                    integer_date=True)
CATEGORY_FEED = FeedSpec(retailer="WG", date="DATE", store="STORE", quantity="CAT_QTY_SOLD",
                         sales="CAT_NET_SALES", category="CATEGORY")

FEEDS = {"store_item_days": STORE_ITEM_FEED, "pos_lines": POS_FEED,
         "store_category_days": CATEGORY_FEED}


def _key_text(c: Column) -> Column:
    """Numbers as plain integer text ('7'), text unchanged."""
    return c.cast("string")


def _optional(df: DataFrame, name: str | None, key: bool = False) -> Column:
    if name is None:
        return F.lit(None).cast("string")
    c = F.col(name)
    if key and dict(df.dtypes)[name].startswith("decimal"):
        c = c.cast("decimal(38,0)")
    return c.cast("string")


def feed_day(spec: FeedSpec) -> Column:
    """The calendar day of a feed's row; NULL where the feed names no real day."""
    return parse_int_date(spec.date) if spec.integer_date else F.col(spec.date).cast("date")


def harmonize(df: DataFrame, spec: FeedSpec, keep_others: bool = False) -> DataFrame:
    """One unified row per input row: nothing is dropped, merged or trimmed.

    With ``keep_others`` the feed's columns that fill no unified role follow, unchanged.
    """
    cols = [
        feed_day(spec).alias("date"),
        F.lit(spec.retailer).alias("retailer"),
        _key_text(F.col(spec.store).cast("decimal(38,0)")).alias("store"),
        _optional(df, spec.product, key=True).alias("product"),
        F.col(spec.quantity).cast("double").alias("qty_sold"),
        F.col(spec.sales).cast("double").alias("net_sales"),
        _optional(df, spec.category).alias("category"),
        _optional(df, spec.department).alias("department"),
        _optional(df, spec.city).alias("city"),
        _optional(df, spec.state).alias("state"),
    ]
    used = set(vars(spec).values())
    others = [F.col(c) for c in df.columns if c not in used] if keep_others else []
    unified = [c.cast(f.dataType).alias(f.name) for c, f in zip(cols, UNIFIED.fields)]
    return df.select(*unified, *others)


def union_feeds(frames: list[DataFrame]) -> DataFrame:
    """Stack harmonized feeds on their common fields."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
