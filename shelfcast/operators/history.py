"""Telling usable sales rows from repeats, incomplete rows and contradictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.util import as_col
from shelfcast.operators.harmonize import FeedSpec, feed_day

ROW = ("date", "store", "product", "category", "quantity", "sales")
ITEM = ("date", "store", "product", "category")


def _text(df: DataFrame, name: str | None) -> Column:
    """Numbers as plain digits, text as given, blank text as missing."""
    if name is None:
        return F.lit(None).cast("string")
    text = (F.col(name).cast("decimal(38,0)") if df.schema[name].dataType.typeName() == "decimal" else F.col(name)).cast("string")
    return F.when(F.trim(text) != "", text)


def judged_rows(df: DataFrame, spec: FeedSpec, line_id: Sequence[str] = ()) -> DataFrame:
    """Each different row of a feed once, with its ``copies`` and the ``reason`` why it can't be used, if any.

    Rows are the same if their ``line_id`` is. Without one they are the same if date, store, item, quantity and sales
    are, and a store's item with several different rows for one day is contradictory: nothing tells which is right.
    """
    columns = [feed_day(spec).alias("date"), F.col(spec.date).cast("string").alias("delivered_date"),
               _text(df, spec.store).alias("store"), _text(df, spec.product).alias("product"),
               F.upper(F.trim(_text(df, spec.category))).alias("category"),
               F.col(spec.quantity).cast("decimal(38,0)").alias("quantity"), F.col(spec.sales).cast("decimal(38,5)").alias("sales")]
    rows = df.select(F.lit(spec.retailer).alias("retailer"), *columns, *line_id)
    needed = {"date": "date", "store": "store", "item": F.coalesce("product", "category"), "quantity": "quantity", "sales": "sales"}
    missing = F.array_join(F.array_compact(F.array(*[
        F.when(as_col(c).isNull(), F.lit(name)) for name, c in needed.items()])), ", ")
    reason = F.when(missing != "", F.concat(F.lit("no "), missing))
    if line_id:
        once = rows.groupBy(*line_id).agg(F.count("*").alias("copies"), F.any_value(F.struct(*[
            c for c in rows.columns if c not in line_id])).alias("row"))
        return once.select("row.*", "copies").withColumn("reason", reason)
    once = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")).withColumn("reason", reason)
    versions = F.count("*").over(Window.partitionBy(*ITEM))
    whole = once.where("reason is null").withColumn("reason", F.when(versions > 1, F.lit("contradictory")))
    return whole.unionByName(once.where("reason is not null"))


def daily_history(judged: DataFrame) -> DataFrame:
    """Units and net sales of all usable rows per retailer, day, store and item."""
    return judged.where("reason is null").groupBy("retailer", *ITEM).agg(
        F.sum("quantity").cast("double").alias("qty_sold"), F.sum("sales").cast("double").alias("net_sales")).select(
        "retailer", *ITEM, "qty_sold", "net_sales")
