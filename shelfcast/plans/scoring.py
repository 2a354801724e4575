"""Scoring stored forecasts against the weekly panel's actual units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.metrics import METRIC_NAMES
from shelfcast.operators.baselines import BASELINE_MODELS, fit_baselines, model_columns
from shelfcast.operators.evaluation import match_forecasts, rank_by, score, stored_forecasts
from shelfcast.operators.panel import DATE, SERIES_KEYS, TARGET, normalize_nan
from shelfcast.operators.past_quantiles import quantiles_until
from shelfcast.plans.common import object_weeks, panel
from shelfcast.sources.tables import read_table


def matched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored forecasts matched to the panel rows with the same series and date."""
    return match_forecasts(read_table(spark, base_dir, "object_forecasts"),
                           object_weeks(spark, base_dir), actual_cols=("units_sold", "category"))


def forecast_accuracy_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of stored forecasts per model and forecast origin."""
    s = score(matched(spark, base_dir), ["model_name", "origin_date"], with_count="n_pairs")
    return s.select("model_name", "origin_date", "n_pairs", *METRIC_NAMES)


def metrics_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of stored forecasts per model and product category.

    A segment with matches but no complete pair keeps its row.
    """
    m = matched(spark, base_dir).where(F.col("category").isNotNull())
    return score(m, ["model_name", "category"]).select("model_name", "category", *METRIC_NAMES)


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored forecast models ranked by accuracy pooled over all origins, best MAE first."""
    s = rank_by(score(matched(spark, base_dir), ["model_name"]), "MAE", [], ["model_name"])
    return s.select("model_name", F.col("rank").cast("int"), *METRIC_NAMES)


def forecast_vs_actual(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean actual and mean forecast per model, retailer and week, each over its own values."""
    m = matched(spark, base_dir)
    return m.groupBy("model_name", "retailer_id", "date").agg(
        F.avg("actual").alias("mean_actual"), F.avg("prediction").alias("mean_prediction"))


def error_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retailers ranked per stored model from most to least accurate by MAE."""
    m = matched(spark, base_dir)
    valid = F.col("actual").isNotNull() & F.col("prediction").isNotNull()
    s = m.groupBy("model_name", "retailer_id").agg(
        F.avg(F.when(valid, F.abs(F.col("actual") - F.col("prediction")))).alias("MAE"),
        F.count_if(valid).alias("n_pairs"))
    r = rank_by(s, "MAE", ["model_name"], ["retailer_id"])
    return r.select("model_name", "retailer_id", "MAE", "n_pairs", F.col("rank").cast("int"))


def forecast_value_added(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each stored model's error is below that of each baseline from the same origin.

    ``value_added`` is 1 minus the ratio of the mean absolute errors over the
    weeks that both forecast; a model at or below 0 is no better than the baseline.
    """
    p = panel(spark, base_dir).select(*SERIES_KEYS, DATE, TARGET)
    origin = [*SERIES_KEYS, "origin_date"]
    ahead = F.datediff(DATE, "origin_date")
    stored = (stored_forecasts(read_table(spark, base_dir, "object_forecasts"))
              .where((ahead > 0) & (ahead % 7 == 0)).withColumn("step", (ahead / 7).cast("int"))
              .join(p, [*SERIES_KEYS, DATE]))
    history = p.join(stored.select(*origin).distinct(), list(SERIES_KEYS)).where(F.col(DATE) <= F.col("origin_date"))
    fitted = fit_baselines(history, origin, DATE, TARGET)
    both = stored.join(fitted, origin).select("model_name", TARGET, "prediction", *model_columns())
    pairs = both.select("model_name", TARGET, "prediction", F.inline(F.array(*[
        F.struct(F.lit(m).alias("baseline"), F.col(m).alias("other")) for m in BASELINE_MODELS])))
    errors = pairs.dropna(subset=[TARGET, "prediction", "other"]).groupBy("model_name", "baseline").agg(
        F.count("*").alias("n_pairs"), F.avg(F.abs(F.col(TARGET) - F.col("prediction"))).alias("model_mae"),
        F.avg(F.abs(F.col(TARGET) - F.col("other"))).alias("baseline_mae"))
    ratio = F.col("model_mae") / F.col("baseline_mae")
    return errors.withColumn("value_added", F.when(F.col("baseline_mae") != 0, 1 - ratio))


def forecast_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The range that each stored forecast's sales should fall into four times out of five.

    It follows from how far off the same model was, as many weeks ahead, in what was known when the forecast was
    made. ``covered`` tells whether sales did fall into it.
    """
    group = ["model_name", "days_ahead"]
    actuals = normalize_nan(object_weeks(spark, base_dir)).dropDuplicates().select(
        *SERIES_KEYS, DATE, F.col(TARGET).alias("actual"))
    forecasts = (stored_forecasts(read_table(spark, base_dir, "object_forecasts"))
                 .withColumn("days_ahead", F.datediff(DATE, "origin_date")).join(actuals, [*SERIES_KEYS, DATE], "left"))
    ratios = forecasts.where("prediction > 0").select(*group, F.col(DATE).alias("day"), (F.col("actual") / F.col("prediction")).alias("value"))
    ranges = quantiles_until(ratios, forecasts.select(*group, F.col("origin_date").alias("until")), group, [0.1, 0.9])
    found = forecasts.join(ranges.withColumnRenamed("until", "origin_date"), [*group, "origin_date"], "left")
    lower, upper = (F.col("prediction") * F.col("quantiles")[i] for i in (0, 1))
    return (found.withColumn("lower", lower).withColumn("upper", upper)
            .select("forecast_id", "model_name", *SERIES_KEYS, DATE, "prediction", "lower", "upper",
                    F.when(F.col("lower").isNotNull() & F.col("actual").isNotNull(),
                           F.col("actual").between(F.col("lower"), F.col("upper")).cast("int")).alias("covered")))
