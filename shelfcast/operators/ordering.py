"""Global order statistics without a single-partition window.

A window with no partition key (``Window.orderBy(...)``) moves every row into
one task. Global ranks and exact quantiles are instead computed in three
distributed steps:

1. range-partition the rows on the full sort key (Spark samples the key, so a
   hot leading value is split on the remaining sort columns) and sort within
   each partition;
2. take running sums inside each partition (``mapInPandas`` keeps the
   partitioning and row order, so no further shuffle is needed);
3. add each partition's offset, from a table with one row per partition.

The sorted table is materialized once (a reliable checkpoint when the session
names a shared ``spark.checkpoint.dir``, otherwise persisted) so that the
partition totals and the rows come from the same partitioning.

Exact quantiles first count rows per (group, value), so repeated values,
however hot, become one row each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.util import as_col
from shelfcast.session import materialize


def running_positions(df: DataFrame, order: Sequence[Column], weight: str | None = None,
                      name: str = "_running", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the running sum of ``weight`` (or the row number) in global ``order``.

    Row ``i`` in the total order gets ``sum(weight[1..i])``; with no weight
    that is its 1-based position. Ties in ``order`` should be broken by unique
    columns for a repeatable result.
    """
    order = [as_col(c) for c in order]
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    base = df.withColumn("_w", w)
    ranged = base.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    schema = T.StructType(base.schema.fields + [T.StructField("_pid", T.IntegerType()),
                                                 T.StructField("_cum", T.LongType())])

    def per_partition(batches):
        from pyspark import TaskContext
        pid = TaskContext.get().partitionId()
        total = 0
        for pdf in batches:
            cum = pdf["_w"].cumsum() + total
            if len(pdf):
                total = int(cum.iloc[-1])
            pdf = pdf.assign(_pid=pid, _cum=cum.astype("int64"))
            yield pdf

    stamped = materialize(ranged.mapInPandas(per_partition, schema))
    part_totals = stamped.groupBy("_pid").agg(F.sum("_w").alias("_part_total"))
    # one row per partition: bounded by the partition count, not by the data
    offsets = part_totals.select(
        "_pid", (F.sum("_part_total").over(Window.orderBy("_pid")) - F.col("_part_total"))
        .alias("_offset"))
    out = stamped.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_offset") + F.col("_cum")).drop("_pid", "_cum", "_offset", "_w")


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based position of every row in a global total ``order``."""
    return running_positions(df, order, None, name).withColumn(name, F.col(name).cast("int"))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    by: Sequence[str] = (), names: Sequence[str] | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation at position ``q * (n - 1)``.

    One row per group of ``by`` with at least one non-null value: ``n`` and one
    column per probability (``names`` or ``q_<i>``), as doubles.
    """
    names = list(names or [f"q_{i}" for i in range(len(probs))])
    by = list(by)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*by, value).agg(F.count("*").alias("_cnt")))
    order = [F.col(c).asc_nulls_first() for c in by] + [F.col(value).asc()]
    running = running_positions(counts, order, "_cnt", "_end")
    if by:
        # positions restart in each group: subtract the rows of earlier groups
        stats = running.groupBy(*by).agg(F.sum("_cnt").alias("n"),
                                         F.min(F.col("_end") - F.col("_cnt")).alias("_start"))
        stats = stats.select(*[F.col(c).alias(f"_g_{c}") for c in by], "n", "_start")
        cond = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in by]
        ranked = (running.join(stats, on=cond)
                  .select(*by, value, "_cnt", "n", (F.col("_end") - F.col("_start")).alias("_end")))
    else:
        ranked = running.withColumn("n", counts.agg(F.sum("_cnt")).scalar())
    # a value covers 0-based positions [_end - _cnt, _end - 1]
    aggs = [F.max("n").alias("n")]
    for q, nm in zip(probs, names):
        pos = (F.col("n") - 1) * F.lit(float(q))
        lo = F.min(F.when(F.col("_end") > F.floor(pos), F.col(value)))
        hi = F.min(F.when(F.col("_end") > F.ceil(pos), F.col(value)))
        frac = F.max(pos - F.floor(pos))
        aggs.append((lo.cast("double") + (hi.cast("double") - lo.cast("double")) * frac).alias(nm))
    return ranked.groupBy(*by).agg(*aggs)
