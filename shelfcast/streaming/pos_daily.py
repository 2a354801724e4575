"""Daily sales per store kept current from arriving POS extract files.

The file stream source tracks which files were processed; each micro-batch
then runs a restart-safe merge with ordinary batch operators:

1. lines are keyed by (FILENAME, ROWNUMBER); lines with an invalid
   transaction day go to the quarantine table;
2. valid lines not yet in the line store are appended to it. The store is
   partitioned by month and a re-delivered line carries its original day,
   so the anti-join reads only the months of the batch's days;
3. the store-days the batch touched are recomputed from the line store
   (exact distinct baskets included) and upserted into the result changelog.

A re-run of a batch after a failure rewrites its own quarantine and result
partitions and finds its lines already stored, so nothing is counted twice.
Late lines update their own day for as long as files keep arriving.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from shelfcast.functions.dates import parse_int_date
from shelfcast.operators.pos import LINE_ID
from shelfcast.sources.tables import POS_LINES
from shelfcast.streaming.changelog import current, write_batch
from shelfcast.streaming.progress import finish

RESULT_KEYS = ("store", "day")


def _paths(root: str) -> dict[str, str]:
    return {name: os.path.join(root, name)
            for name in ("lines", "quarantine", "daily", "checkpoint")}


def _stored_lines(spark: SparkSession, path: str, days: list) -> DataFrame | None:
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        return None
    months = sorted({d.replace(day=1) for d in days})
    return (stored.where(F.col("month").isin(months) & F.col("day").isin(days))
            .dropDuplicates(list(LINE_ID)))


def daily_store_sales(lines: DataFrame) -> DataFrame:
    """Lines, distinct baskets, units and net sales per store and day."""
    return lines.groupBy(F.col("STORENUMBER").alias("store"), "day").agg(
        F.count("*").alias("lines"), F.count_distinct("TRANSACTIONKEY").alias("transactions"),
        F.sum("ITEMQUANTITY").alias("units"), F.sum("TOTALNETPRICEAMOUNT").alias("net_sales"))


def merge_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Fold one micro-batch of POS lines into the line store, quarantine and result."""
    spark = batch.sparkSession
    p = _paths(root)
    lines = batch.dropDuplicates(list(LINE_ID)).withColumn("day", parse_int_date("TRANSACTIONDATE"))
    lines = lines.persist()
    try:
        write_batch(lines.where(F.col("day").isNull()).drop("day"), p["quarantine"], batch_id)
        valid = lines.where(F.col("day").isNotNull())
        days = [r["day"] for r in valid.select("day").distinct().collect()]
        if not days:
            return
        stored = _stored_lines(spark, p["lines"], days)
        new = valid if stored is None else valid.join(stored.select(*LINE_ID, "day"),
                                                       [*LINE_ID, "day"], "left_anti")
        # a month's lines are brought together, or each task would leave a small file in every month;
        # Spark splits the months that are large
        (new.withColumn("batch_id", F.lit(int(batch_id)))
         .withColumn("month", F.trunc("day", "month"))
         .hint("rebalance", F.col("month"))
         .write.mode("append").partitionBy("month").parquet(p["lines"]))
        # from all valid lines, not only new ones: after a stop the lines may be stored already
        touched = valid.select(F.col("STORENUMBER").alias("_store"), F.col("day").alias("_day")).distinct()
        everything = _stored_lines(spark, p["lines"], days).drop("batch_id", "month")
        affected = everything.join(touched, everything["STORENUMBER"].eqNullSafe(touched["_store"])
                                   & (everything["day"] == touched["_day"]), "left_semi")
        write_batch(daily_store_sales(affected), p["daily"], batch_id)
    finally:
        lines.unpersist()


def run(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int = 64,
        timeout_seconds: int | None = None) -> DataFrame:
    """Process every file in ``landing_dir`` not yet seen and return the current result.

    ``root`` holds the line store, quarantine, result changelog and the
    stream checkpoint; calling again after new files land resumes from the
    saved progress.
    """
    p = _paths(root)
    stream = (spark.readStream.schema(POS_LINES)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))
    query = (stream.writeStream.foreachBatch(lambda df, bid: merge_batch(df, bid, root))
             .option("checkpointLocation", p["checkpoint"]).trigger(availableNow=True).start())
    finish(query, timeout_seconds)
    return result(spark, root)


def result(spark: SparkSession, root: str) -> DataFrame:
    """The current daily sales per store."""
    return current(spark, _paths(root)["daily"], RESULT_KEYS).select(
        "store", "day", "lines", "transactions", "units", "net_sales")


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose transaction date is not a valid day, each delivered line once."""
    return spark.read.schema(POS_LINES).parquet(_paths(root)["quarantine"]) \
        .dropDuplicates(list(LINE_ID))
