"""Weekly units and sales per store and category from the daily category feed, as a stream.

Each micro-batch sums its own rows by store, category and week and writes the sums to its
partition of a table; the totals are the sums of all partitions. A row counts in its week
however late it arrives, and a batch that is run again replaces what it wrote before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import week_start
from shelfcast.sources.tables import STORE_CATEGORY_DAYS
from shelfcast.streaming.changelog import write_batch
from shelfcast.streaming.progress import finish

KEYS = ("store", "category", "week")


def merge_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Write the sums of one micro-batch of feed rows."""
    sums = (batch.where(F.col("DATE").isNotNull())
            .groupBy(F.col("STORE").alias("store"), F.col("CATEGORY").alias("category"),
                     F.to_date(week_start("DATE", 0)).alias("week"))
            .agg(F.count("*").alias("rows"), F.sum("CAT_QTY_SOLD").alias("qty"),
                 F.sum("CAT_NET_SALES").alias("net_sales")))
    write_batch(sums, os.path.join(root, "weekly"), batch_id)


def run(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int = 64,
        timeout_seconds: int | None = None) -> DataFrame:
    """Fold every feed file in ``landing_dir`` not yet seen into the weekly totals."""
    stream = (spark.readStream.schema(STORE_CATEGORY_DAYS)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))
    query = (stream.writeStream.foreachBatch(lambda batch, i: merge_batch(batch, i, root))
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True).start())
    finish(query, timeout_seconds)
    return result(spark, root)


def result(spark: SparkSession, root: str) -> DataFrame:
    """The current weekly totals per store, category and week."""
    return spark.read.parquet(os.path.join(root, "weekly")).groupBy(*KEYS).agg(
        F.sum("rows").alias("rows"), F.sum("qty").alias("qty"), F.sum("net_sales").alias("net_sales"))
