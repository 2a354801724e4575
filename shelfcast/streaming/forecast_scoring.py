"""Per-model accuracy of forecast submissions, kept current as they arrive.

A forecast loaded twice repeats its ``forecast_id`` and ``created_at``. Each micro-batch
leaves out forecasts that earlier batches stored, reading only the days of its own
submissions, however late these arrive. The rest are matched with the panel's actual units
and folded into per-model sums from which every metric follows. Sums and ids go to the
batch's own partition, so a batch that is run again replaces what it wrote, and readers
always find the scores of the batches that are complete.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.metrics import EPS
from shelfcast.functions.util import nan_to_null
from shelfcast.operators.panel import normalize_nan
from shelfcast.sources.tables import OBJECT_FORECASTS
from shelfcast.streaming.changelog import write_batch
from shelfcast.streaming.progress import finish

MATCH = ["retailer_id", "object_id", "date"]


def running_sums(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Additive per-model sums of matched forecast errors."""
    a = F.col("units_sold")
    p = F.col("prediction")
    valid = a.isNotNull() & p.isNotNull()
    err = F.when(valid, a - p)
    m = forecasts.join(actuals, MATCH, "inner")
    return m.groupBy("model_name").agg(
        F.count_if(valid).alias("n_pairs"),
        F.sum(F.abs(err)).alias("sum_abs"),
        F.sum(err * err).alias("sum_sq"),
        F.sum(F.when(valid & (F.abs(a) > EPS), F.abs(err) / F.abs(a))).alias("sum_ape"),
        F.count_if(valid & (F.abs(a) > EPS)).alias("n_ape"),
        F.sum(F.when(valid, F.abs(err) / ((F.abs(a) + F.abs(p)) / 2 + EPS))).alias("sum_sape"),
        F.sum(F.when(valid, F.abs(a))).alias("sum_abs_actual"),
        F.sum(-err).alias("sum_bias"))


def scores_from_sums(sums: DataFrame) -> DataFrame:
    """MAE, RMSE, MAPE, sMAPE, WAPE and Bias from the running sums."""
    n = F.col("n_pairs")
    per = lambda c: F.when(n > 0, F.col(c) / n)
    return sums.select(
        "model_name", "n_pairs", per("sum_abs").alias("MAE"), F.sqrt(per("sum_sq")).alias("RMSE"),
        F.when(F.col("n_ape") > 0, 100 * F.col("sum_ape") / F.col("n_ape")).alias("MAPE"),
        (100 * per("sum_sape")).alias("sMAPE"),
        (100 * F.coalesce(F.col("sum_abs"), F.lit(0.0))
         / (F.coalesce(F.col("sum_abs_actual"), F.lit(0.0)) + EPS)).alias("WAPE"),
        per("sum_bias").alias("Bias"))


def merge_batch(batch: DataFrame, batch_id: int, actuals: DataFrame, root: str) -> None:
    """Store the ids and the per-model sums of one micro-batch's new forecasts."""
    spark = batch.sparkSession
    day = F.to_date("created_at")
    fresh = (batch.withColumn("prediction", nan_to_null("prediction"))
             .dropDuplicates(["forecast_id"]).withColumn("day", day)).persist()
    try:
        days = [r["day"] for r in fresh.select("day").distinct().collect()]
        new = fresh
        if batch_id > 0:
            known = (spark.read.parquet(os.path.join(root, "seen"))
                     .where((F.col("batch_id") < batch_id) & F.col("day").isin(days)))
            new = fresh.join(known.select("forecast_id"), "forecast_id", "left_anti")
        write_batch(running_sums(new, actuals), os.path.join(root, "sums"), batch_id)
        write_batch(new.select("forecast_id", "day"), os.path.join(root, "seen"), batch_id)
    finally:
        fresh.unpersist()


def run(spark: SparkSession, landing_dir: str, actuals: DataFrame, root: str,
        max_files_per_trigger: int = 8, timeout_seconds: int | None = None) -> DataFrame:
    """Score every submission file in ``landing_dir`` not yet seen; return the scores table."""
    act = normalize_nan(actuals).dropDuplicates().select(*MATCH, "units_sold")
    stream = (spark.readStream.schema(OBJECT_FORECASTS)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))
    query = (stream.writeStream.foreachBatch(lambda batch, i: merge_batch(batch, i, act, root))
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True).start())
    finish(query, timeout_seconds)
    return result(spark, root)


def result(spark: SparkSession, root: str) -> DataFrame:
    """The current scores per model."""
    sums = spark.read.parquet(os.path.join(root, "sums"))
    names = [c for c in sums.columns if c not in ("model_name", "batch_id")]
    return scores_from_sums(sums.groupBy("model_name").agg(*[F.sum(c).alias(c) for c in names]))
