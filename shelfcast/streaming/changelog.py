"""Upsert tables kept as a per-batch changelog.

Each micro-batch writes the current values of the keys it changed into its
own ``batch_id`` partition, replacing that partition only, so a batch that is
re-run after a failure overwrites its earlier attempt instead of adding to
it. The table's current state is the newest row of each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's changed rows, replacing an earlier attempt of the same batch."""
    path = f"{root}/batch_id={int(batch_id)}"
    df.write.mode("overwrite").parquet(path)


def current(spark: SparkSession, root: str, keys: Sequence[str], schema=None) -> DataFrame:
    """The newest row of every key in a changelog table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    log = reader.parquet(root)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (log.withColumn("_newest", F.row_number().over(w)).where(F.col("_newest") == 1)
            .drop("_newest", "batch_id"))
