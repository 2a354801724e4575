"""Pooled tree-ensemble forecasting with Spark ML.

One model is fitted on the rows of every series at once. Categorical keys
are coded 0..k-1 in text order over all rows (NULL as the text 'None') and used as plain
numbers, features and label are zero-filled, and predictions are clipped at zero. Training is
a Spark ML ``Pipeline`` (vector assembler, regressor) that can be saved and reloaded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.ordering import running_positions
from shelfcast.operators.trees import HistogramBoosting

CATEGORICAL = ("retailer_id", "object_id", "category", "brand", "region")

# Boosting defaults: 300 trees of depth 6, learning rate 0.05, 0.8 row and
# feature sampling, seed 42, no early stopping.
GBT_DEFAULTS = {"maxIter": 300, "maxDepth": 6, "stepSize": 0.05, "subsamplingRate": 0.8,
                "featureSubsetStrategy": "0.8", "seed": 42}


def _text(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit("None"))


def label_codes(df: DataFrame, cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """One row per column and distinct value: the value's 0-based position in text order.

    NULL counts as the text 'None'. Positions come from the distributed
    ordering operator over (column, value), less each column's first
    position, so no task has to sort a whole column's distinct values.
    """
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), _text(c).alias("value")) for c in cols
    ])).alias("_cv")).select("_cv.column", "_cv.value").distinct()
    pos = running_positions(values, [F.col("column"), F.col("value")], None, "_pos")
    # one row per column
    first = pos.groupBy("column").agg(F.min("_pos").alias("_first"))
    out = pos.join(F.broadcast(first), "column")
    return out.select("column", "value", (F.col("_pos") - F.col("_first")).cast("int").alias("code"))


def coded_name(c: str) -> str:
    return f"{c}_code"


@dataclass
class PooledModel:
    """A fitted pooled model with what it was trained on."""

    model: PipelineModel
    features: list[str]
    name: str

    def importances(self) -> DataFrame | None:
        """``(feature, importance)`` of the fitted trees, or None for other regressors."""
        last = self.model.stages[-1]
        if not hasattr(last, "featureImportances"):
            return None
        values = last.featureImportances.toArray().tolist()
        return list(zip(self.features, [float(v) for v in values]))

    def predict(self, rows: DataFrame, clip: bool = True) -> DataFrame:
        """Rows with ``prediction`` = max(0, model output)."""
        scored = self.model.transform(_zero_filled(rows, self.features))
        drop = [c for c in scored.columns if c in ("_features", "_label")]
        pred = F.greatest(F.lit(0.0), F.col("_raw")) if clip else F.col("_raw")
        return scored.withColumn("prediction", pred).drop("_raw", *drop)


def _zero_filled(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    cols = [c for c in numeric if c in df.columns]
    return df.fillna(0.0, subset=cols) if cols else df


def with_codes(rows: DataFrame, codes: DataFrame, cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Add each categorical column's code from :func:`label_codes` as a number, ``<column>_code``."""
    for c in cols:
        own = codes.where(F.col("column") == c).select(
            F.col("value").alias("_value"), F.col("code").cast("double").alias(coded_name(c)))
        rows = rows.join(own, _text(c) == F.col("_value"), "left").drop("_value")
    return rows


def fit_pooled(train: DataFrame, features: Sequence[str], label: str, order: Sequence[str],
               regressor=None, params: dict | None = None, name: str = "gbt",
               partitions: int = 8) -> PooledModel:
    """Fit one regressor on all series' rows.

    ``regressor`` defaults to ``HistogramBoosting`` with :data:`GBT_DEFAULTS`; ``params`` replace
    defaults. Tree ensembles draw their samples per partition, so the rows are dealt to
    ``partitions`` by ``order``, columns that identify a row, and sorted by them: the same rows
    and settings give the same model on any cluster. Use more partitions for more rows.
    """
    stages = [VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")]
    if regressor is None:
        regressor = HistogramBoosting(**GBT_DEFAULTS | (params or {}))
    elif params:
        regressor = regressor.copy().setParams(**params)
    regressor = regressor.setFeaturesCol("_features").setLabelCol("_label").setPredictionCol("_raw")
    stages.append(regressor)
    prepared = (_zero_filled(train, features)
                .withColumn("_label", F.coalesce(F.col(label).cast("double"), F.lit(0.0)))
                .select(*dict.fromkeys([*order, *features, "_label"]))
                .repartition(partitions, *order).sortWithinPartitions(*order))
    # the feature plan (windows, joins) is evaluated once, not on every pass of the fit
    prepared = prepared.persist()
    try:
        model = Pipeline(stages=stages).fit(prepared)
    finally:
        prepared.unpersist()
    return PooledModel(model=model, features=list(features), name=name)


def importance_table(model: PooledModel, spark, top: int | None = 20) -> DataFrame:
    """``rank, feature, importance`` in descending importance, ties by feature name."""
    pairs = model.importances() or []
    df = spark.createDataFrame(pairs, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.select("rank", "feature", "importance")
