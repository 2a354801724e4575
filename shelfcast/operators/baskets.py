"""Groups of items that are often bought together."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.pos import LINE_ID, dealt_by_line
from shelfcast.session import materialize


def baskets(pos: DataFrame) -> DataFrame:
    """The different items of every basket. Returns and lines without a basket or an item don't count.

    Copies of a line are equal, so whole rows are compared: Spark does that by hashing, without sorting the lines.
    """
    lines = dealt_by_line(pos.select(*LINE_ID, "TRANSACTIONKEY", "UPCNUMBER", "ITEMQUANTITY")).distinct().where("TRANSACTIONKEY is not null and UPCNUMBER is not null and ITEMQUANTITY > 0")
    return lines.groupBy("TRANSACTIONKEY").agg(F.collect_set("UPCNUMBER").alias("items"))


def frequent_groups(found: DataFrame, support: str = "0.001") -> DataFrame:
    """Every group of two or more ``items`` that a share of at least ``support`` of the baskets in ``found`` holds whole.

    Columns: ``items`` in ascending order, ``baskets`` that hold them, their share ``support``, and ``lift``, how many times
    more often they sell together than items that don't affect each other. The groups come from frequent-pattern
    trees, built for each item on the baskets that hold it. Items that are in no frequent pair of their basket are left
    out before, as no group can hold them there.
    """
    found = materialize(found.select(F.monotonically_increasing_id().alias("basket"), "items"))
    n = found.count()
    fewest = math.ceil(Decimal(support) * n)
    if not n:
        return found.select("items", F.lit(0).cast("long").alias("baskets"), F.lit(0.0).alias("support"), F.lit(0.0).alias("lift"))
    # single items that reach the bar, numbered: at most the mean basket size divided by the support
    alone = materialize(found.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("held"))
                        .where(F.col("held") >= fewest)
                        .withColumn("number", F.row_number().over(Window.orderBy("item"))))
    together = materialize(paired_items(found, alone, fewest))
    # half a basket lower, so that rounding can't raise the bar
    share = min(1.0, (fewest - 0.5) / max(1, together.count()))
    groups = FPGrowth(itemsCol="numbers", minSupport=share).fit(together).freqItemsets.where("size(items) > 1")
    single = alone.select("number", "item", (F.col("held") / n).alias("share"))
    several = (groups.select(F.col("items").alias("group"), F.col("freq").alias("baskets"), F.explode("items").alias("number"))
               .join(F.broadcast(single), "number").groupBy("group", "baskets")
               .agg(F.sort_array(F.collect_list("item")).alias("items"), F.product("share").alias("chance")))
    return several.select("items", "baskets", (F.col("baskets") / n).alias("support"),
                          (F.col("baskets") / n / F.col("chance")).alias("lift"))


def paired_items(found: DataFrame, alone: DataFrame, fewest: int) -> DataFrame:
    """For each basket, the ``numbers`` of the items that it holds in a pair found in at least ``fewest`` baskets.

    ``alone`` numbers the items that are in so many baskets by themselves. A group in ``fewest`` baskets consists of
    such pairs, so each basket that holds it keeps all of it.
    """
    first = F.broadcast(alone.select("item", F.col("number").alias("a")))
    second = F.broadcast(alone.select(F.col("item").alias("other"), F.col("number").alias("b")))
    pairs = (found.select("basket", "items", F.explode("items").alias("item")).join(first, "item")
             .select("basket", "item", "a", F.explode("items").alias("other")).where("item < other")
             .join(second, "other").select("basket", "a", "b"))
    # at most the mean number of pairs in a basket divided by the support
    frequent = pairs.groupBy("a", "b").agg(F.count("*").alias("held")).where(F.col("held") >= fewest)
    return (pairs.join(F.broadcast(frequent.drop("held")), ["a", "b"])
            .select("basket", F.explode(F.array("a", "b")).alias("number"))
            .groupBy("basket").agg(F.collect_set("number").alias("numbers")).select("numbers"))
