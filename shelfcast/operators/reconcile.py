"""Make forecasts of many levels add up, changing them as little as possible.

Every series belongs to groups, such as its retailer, its category and the total, and series and
groups were forecast apart. The reconciled forecasts minimise the squared changes, each divided by
its forecast's ``slack``, while every group equals the sum of its series. The solution gives each group
one number per step, its pull; a series moves by its slack times the pulls of its groups. The pulls solve
a linear system with a row per group, so its size doesn't grow with the number of series in a group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.session import materialize

DENSE_GROUPS = 2000


def summed(steps: int, value) -> Column:
    """Aggregate an array column step by step; ``value`` gives the summand of a step."""
    return F.array(*[F.coalesce(F.sum(value(k)), F.lit(0.0)) for k in range(steps)])


def pulls_on_driver(overlaps: DataFrame, gaps: DataFrame) -> DataFrame:
    """Solve the system as one matrix. Only for a number of groups that is known to be small."""
    groups = gaps.collect()
    at = {g["group"]: i for i, g in enumerate(groups)}
    matrix = np.zeros((len(groups), len(groups)))
    for a, b, weight in overlaps.select("group", "other", "weight").collect():
        matrix[at[a], at[b]] = weight
    pulls = np.linalg.solve(matrix, np.array([g["gap"] for g in groups], float))
    return gaps.sparkSession.createDataFrame([(g["group"], p.tolist()) for g, p in zip(groups, pulls)],
                                             "group string, pull array<double>")


def pulls_by_descent(overlaps: DataFrame, gaps: DataFrame, steps: int, tolerance: float = 1e-12) -> DataFrame:
    """Solve the system by conjugate gradients on distributed tables, all steps side by side.

    A round is one join of the overlaps with the current direction and one sum per group. Only a few
    numbers per step reach the driver: the joins are merges, as a broadcast would pass all groups through
    it in every round. It ends when no step's error, weighted by the system's diagonal,
    is above ``tolerance`` of what it was.
    """
    def each(formula) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(steps - 1)), formula)

    def totals(table: DataFrame, a: str, b: str) -> np.ndarray:
        return np.array(table.agg(summed(steps, lambda k: F.col(a)[k] * F.col(b)[k])).first()[0])

    def known(values: np.ndarray) -> Column:
        return F.array(*map(F.lit, values.tolist()))

    scale = overlaps.where(F.col("group") == F.col("other")).select("group", F.col("weight").alias("scale"))
    state = materialize(gaps.join(scale.hint("merge"), "group").select(
        "group", "scale", each(lambda k: F.lit(0.0)).alias("pull"), F.col("gap").alias("rest"),
        F.transform("gap", lambda g: g / F.col("scale")).alias("way")))
    error = first = totals(state, "rest", "way")
    while (error > tolerance**2 * first).any():
        felt = (overlaps.join(state.select(F.col("group").alias("other"), "way").hint("merge"), "other").groupBy("group")
                .agg(summed(steps, lambda k: F.col("weight") * F.col("way")[k]).alias("felt")))
        state = materialize(state.join(felt.hint("merge"), "group"))
        curve = totals(state, "way", "felt")
        stride = known(np.divide(error, curve, out=np.zeros(steps), where=curve > 0))
        state = state.select("group", "scale", "way", each(lambda k: F.col("pull")[k] + stride[k] * F.col("way")[k]).alias("pull"),
                             each(lambda k: F.col("rest")[k] - stride[k] * F.col("felt")[k]).alias("rest"))
        state = state.withColumn("due", F.transform("rest", lambda r: r / F.col("scale")))
        before, error = error, totals(state, "rest", "due")
        turn = known(np.divide(error, before, out=np.zeros(steps), where=before > 0))
        state = state.select("group", "scale", "pull", "rest",
                             each(lambda k: F.col("due")[k] + turn[k] * F.col("way")[k]).alias("way"))
    return state.select("group", "pull")


def reconcile(series: DataFrame, groups: DataFrame, keys: Sequence[str], steps: int,
              dense_groups: int = DENSE_GROUPS) -> tuple[DataFrame, DataFrame]:
    """Forecasts of series and groups that add up: ``keys`` or ``group``, and ``prediction``, an array.

    ``series`` has ``keys`` without nulls, ``groups`` (the names of its groups), ``base`` (the forecast of each
    step) and ``slack`` (above 0); ``groups`` has ``group``, ``base`` and ``slack``. Up to ``dense_groups`` groups
    are solved on the driver, more on the cluster, with equal results.
    """
    members = series.select(*keys, "base", "slack", "groups", F.explode_outer("groups").alias("group"))
    pairs = series.select("slack", "groups", F.explode("groups").alias("group")).select(
        "group", "slack", F.explode("groups").alias("other"))
    own = groups.select("group", F.col("group").alias("other"), "slack")
    overlaps = materialize(pairs.unionByName(own).groupBy("group", "other").agg(F.sum("slack").alias("weight")))
    held = members.groupBy("group").agg(summed(steps, lambda k: F.col("base")[k]).alias("held"))
    gaps = materialize(groups.join(held, "group").select(
        "group", F.zip_with("base", "held", lambda b, h: b - h).alias("gap")))
    few = gaps.limit(dense_groups + 1).count() <= dense_groups
    pulls = pulls_on_driver(overlaps, gaps) if few else pulls_by_descent(overlaps, gaps, steps)
    moved = members.join(pulls, "group", "left").groupBy(*keys).agg(
        F.first("base").alias("base"), F.first("slack").alias("slack"), F.first("groups").alias("groups"),
        summed(steps, lambda k: F.col("pull")[k]).alias("pull"))
    done = materialize(moved.select(*keys, "groups", F.zip_with(
        "base", "pull", lambda b, p: b + F.col("slack") * p).alias("prediction")))
    sums = done.select(F.explode("groups").alias("group"), "prediction").groupBy("group").agg(
        summed(steps, lambda k: F.col("prediction")[k]).alias("prediction"))
    return done.drop("groups"), sums
