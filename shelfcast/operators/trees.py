"""Forests and boosted ensembles of regression trees, fitted over histograms of binned features.

Every feature is cut into at most ``maxBins`` bins once. The binned rows stay distributed, one
byte a value, in blocks of :data:`BLOCK` rows. Several trees grow at a time, by a level in each pass over the rows:
each task adds up the rows and targets of its blocks by node, feature and bin, and the driver chooses the splits from
these sums. They don't grow with the rows. Only the smaller child of a split is summed; its sibling is the rest
of their parent.

The trees of a forest start together. Boosted trees start one a pass, each on what the trees finished by then leave
unexplained, so a pass serves the first level of one tree, the second of the one before, and so on.

Targets are rounded to whole steps, so that sums are exact in any order, and the same rows in the same
partitions give the same trees on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import PredictionModel, Predictor
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 15
# A row's target as a whole number of at most MOST, plus ONE. The sum over a block then
# holds both the number of rows and the sum of their targets, exactly in a double.
MOST = 1 << 21
ONE = float(1 << 37)
# Points that a block gives of each feature's distribution
POINTS = 129
# Partial sums that the driver adds up itself; more are added up by tasks first
DIRECT = 64
NEVER = 255
# Levels with so few nodes that comparing all rows for each node is faster than looking up each row's feature
MASKED = 4
# Finished boosted trees after which the rows' targets are written anew
RENEW = 8
# Boosted trees in growth don't see each other. Their steps may add up to this much, so that they don't overshoot.
UNSEEN = 0.4


@dataclass
class Tree:
    """A complete binary tree: node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    A row goes right where its bin of ``feature`` is above ``cut``. A node without a split has the
    cut :data:`NEVER`. ``values`` belong to the nodes below the last splits, from left to right.
    """

    feature: np.ndarray
    cut: np.ndarray
    values: np.ndarray

    def position(self, bins: np.ndarray, depth: int) -> np.ndarray:
        """Each row's node among those at ``depth``, counted from the left."""
        at = np.zeros(bins.shape[1], np.uint8 if depth <= 8 else np.uint16)
        # plain integers, as comparing bytes with numpy's would widen them
        feature, cut = self.feature.tolist(), self.cut.tolist()
        for level in range(min(depth, MASKED)):
            right = np.zeros(len(at), bool)
            for node in range(1 << level):
                i = (1 << level) - 1 + node
                if cut[i] != NEVER:
                    right |= (at == node) & (bins[feature[i]] > cut[i])
            at = at * 2 + right
        if depth > MASKED:
            flat, row = bins.reshape(-1), np.arange(len(at))
            first, cuts = self.feature * len(at), self.cut.astype(np.uint8)
        for level in range(MASKED, depth):
            nodes = slice((1 << level) - 1, (2 << level) - 1)
            at = at * 2 + (flat.take(first[nodes].take(at) + row) > cuts[nodes].take(at))
        return at

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return self.values[self.position(bins, len(self.values).bit_length() - 1)]


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and targets in blocks of :data:`BLOCK` rows, whatever the size of the batches."""
    held, rows = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append((_matrix(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False)))
        rows += batch.num_rows
        while rows >= BLOCK:
            x, y = (np.concatenate(part) for part in zip(*held))
            yield x[:BLOCK], y[:BLOCK]
            held, rows = [(x[BLOCK:], y[BLOCK:])], rows - BLOCK
    if rows:
        yield tuple(np.concatenate(part) for part in zip(*held))


def _distribution(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's row count, largest absolute target and evenly spaced points of every sorted feature."""
    for x, y in _blocks(batches):
        points = np.sort(x, axis=0)[np.linspace(0, len(x) - 1, min(POINTS, len(x))).astype(int)]
        yield pa.RecordBatch.from_pydict({"rows": [len(x)], "largest": [float(np.abs(y).max())],
                                          "points": [points.tobytes()]})


def _cuts(values: np.ndarray, weights: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins - 1`` cuts between the distinct values, for bins of about equal weight.

    A very frequent value has a bin of its own and takes none of the others' share.
    """
    distinct, where = np.unique(values, return_inverse=True)
    between = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= bins:
        return between
    weight = np.bincount(where, weights)
    share = np.cumsum(np.minimum(weight, weight.sum() / bins))
    wanted = share[-1] * np.arange(1, bins) / bins
    return between[np.unique(np.minimum(np.searchsorted(share, wanted), len(between) - 1))]


def _binned(x: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """One row per feature with the bin of each value: the number of cuts below it."""
    return np.stack([np.searchsorted(c, x[:, i]).astype(np.uint8) for i, c in enumerate(cuts)])


def _binned_blocks(batches: Iterator[pa.RecordBatch], cuts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for x, y in _blocks(batches):
        yield pa.RecordBatch.from_pydict({"bins": [_binned(x, cuts).tobytes()], "target": [y.astype(float).tobytes()]})


def _block(row, features: int) -> tuple:
    """A checksum that the block's row samples start from, its bins and its targets."""
    bins = np.frombuffer(row["bins"], np.uint8).reshape(features, -1)
    return crc32(row["target"], crc32(row["bins"])), bins, np.frombuffer(row["target"])


@dataclass
class _Growing:
    """A tree in growth: its number, its level, the nodes to sum up next and the finished trees that it builds on."""

    number: int
    tree: Tree
    summed: np.ndarray
    level: int
    after: int


def _weights(binned: np.ndarray, pairs: np.ndarray, rows: np.ndarray, slot: np.ndarray, weight: np.ndarray,
             nodes: int, bins: int) -> np.ndarray:
    """The weight of these rows by feature, node and bin."""
    found = np.empty((len(binned), nodes, bins))
    if nodes * bins * bins > 2 * len(rows):
        first = slot * bins
        for i, own in enumerate(binned):
            found[i] = np.bincount(first + own.take(rows), weight, nodes * bins).reshape(nodes, bins)
        return found
    # enough rows to count by two features at once, which takes half the time
    first = slot * (bins * bins)
    for i, own in enumerate(pairs):
        both = np.bincount(first + own.take(rows), weight, nodes * bins * bins).reshape(nodes, bins, bins)
        found[2 * i] = both.sum(axis=2)
        if 2 * i + 1 < len(found):
            found[2 * i + 1] = both.sum(axis=1)
    return found


def _sums(blocks: Iterator[tuple], growing: list[_Growing], done: list[Tree], unit: float,
          features: int, bins: int, rate: float, seed: int) -> Iterator[list[np.ndarray]]:
    """Rows and targets of all blocks by tree, feature, node to sum up and bin.

    A tree's targets are what the first ``after`` trees of ``done`` leave of the blocks' targets.
    """
    found = [np.zeros((2, features, len(g.summed), bins), np.int64) for g in growing]
    for key, binned, target in blocks:
        pairs = binned[::2].astype(np.uint16) * np.uint16(bins)
        pairs[:features // 2] += binned[1::2]
        packed = {}
        for seen in range(max(g.after for g in growing) + 1):
            if seen:
                target = target - done[seen - 1].predict(binned)
            if any(g.after == seen for g in growing):
                packed[seen] = ONE + np.clip(np.rint(target / unit), -MOST, MOST)
        for g, total in zip(growing, found):
            slots = np.full(1 << g.level, -1)
            slots[g.summed] = np.arange(len(g.summed))
            slot = slots.take(g.tree.position(binned, g.level))
            used = slot >= 0
            if rate < 1:
                used &= np.random.default_rng([seed, g.number, key]).random(len(slot), np.float32) < rate
            rows = np.flatnonzero(used)
            both = _weights(binned, pairs, rows, slot.take(rows), packed[g.after].take(rows), len(g.summed), bins)
            count = np.rint(both / ONE)
            total[0] += count.astype(np.int64)
            total[1] += (both - count * ONE).astype(np.int64)
    yield found


def _unexplained(blocks: Iterator[tuple], done: list[Tree]) -> Iterator[tuple]:
    """The blocks with what these trees leave of their targets."""
    for key, binned, target in blocks:
        for tree in done:
            target = target - tree.predict(binned)
        yield key, binned, target


def _added(a: list[np.ndarray], b: list[np.ndarray]) -> list[np.ndarray]:
    return [x + y for x, y in zip(a, b)]


def _best_splits(sums: np.ndarray, least_rows: int, usable: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each node's best feature and cut, its gain, and rows and targets to the left and in all.

    ``usable`` tells by node and feature whether the node may split by it.
    """
    left = np.cumsum(sums, axis=3, dtype=float)
    every = left[..., -1:]
    left, right = left[..., :-1], every - left[..., :-1]
    with np.errstate(divide="ignore", invalid="ignore"):
        whole = every[1] ** 2 / every[0]
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - whole
        allowed = (np.minimum(left[0], right[0]) >= least_rows) & (gain > 1e-12 * whole)
    gain = np.where(allowed, gain, 0.0).transpose(1, 0, 2) * usable[:, :, None]
    nodes, _, cuts = gain.shape
    best = gain.reshape(nodes, -1).argmax(axis=1)
    feature, cut = best // cuts, best % cuts
    at = np.arange(nodes)
    return feature, cut, gain[at, feature, cut], left[:, feature, at, cut], every[:, 0, :, 0]


class _HistogramTrees(Predictor, DefaultParamsReadable, DefaultParamsWritable):
    """What forests and boosted trees share: binning the rows and growing trees by a level a pass."""

    maxDepth = Param(Params._dummy(), "maxDepth", "levels of splits, 1 to 15", TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "most bins a feature, 2 to 255", TypeConverters.toInt)
    subsamplingRate = Param(Params._dummy(), "subsamplingRate", "share of rows a tree", TypeConverters.toFloat)
    featureSubsetStrategy = Param(Params._dummy(), "featureSubsetStrategy", "share of features a node",
                                  TypeConverters.toString)
    minInstancesPerNode = Param(Params._dummy(), "minInstancesPerNode", "fewest rows a node", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of both samples", TypeConverters.toInt)
    treesAtOnce = Param(Params._dummy(), "treesAtOnce", "most trees grown together", TypeConverters.toInt)

    @keyword_only
    def __init__(self, **params):
        super().__init__()
        self._setDefault(maxDepth=5, maxBins=32, subsamplingRate=1.0, featureSubsetStrategy="1.0",
                         minInstancesPerNode=1, seed=42, **self._own_defaults)
        self.setParams(**self._input_kwargs)

    @keyword_only
    def setParams(self, **params) -> _HistogramTrees:
        return self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> HistogramForestModel:
        setting = {p.name: self.getOrDefault(p) for p in self.params if self.isDefined(p)}
        if not (1 <= setting["maxDepth"] <= 15 and 2 <= setting["maxBins"] <= NEVER):
            raise ValueError("maxDepth must be 1 to 15 and maxBins 2 to 255")
        rows = dataset.select(vector_to_array(F.col(self.getFeaturesCol())).alias("x"),
                              F.col(self.getLabelCol()).cast("double").alias("y"))
        seen = rows.mapInArrow(_distribution, "rows long, largest double, points binary").collect()
        if not seen:
            raise ValueError("no rows to fit trees on")
        features = len(rows.first()["x"])
        points = [np.frombuffer(s["points"]).reshape(-1, features) for s in seen]
        weights = np.concatenate([np.full(len(p), s["rows"] / len(p)) for s, p in zip(seen, points)])
        points = np.concatenate(points)
        cuts = [_cuts(points[:, i], weights, setting["maxBins"]) for i in range(features)]
        largest = max(s["largest"] for s in seen)

        blocks = (rows.mapInArrow(partial(_binned_blocks, cuts=cuts), "bins binary, target binary")
                  .rdd.map(partial(_block, features=features)))
        # a small table needs fewer tasks than its parts, and none needs more than there are cores
        tasks = min(blocks.ctx.defaultParallelism, math.ceil(2 * sum(s["rows"] for s in seen) / BLOCK))
        blocks = blocks.coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if blocks.ctx.getCheckpointDir():
            # every task carries the steps that led here, so jobs are faster without them
            blocks.checkpoint()
        gains = np.zeros(features)
        trees = self._ensemble(blocks, setting, largest, gains)
        model = HistogramForestModel()
        model._set(cuts=[c.tolist() for c in cuts], gains=gains.tolist(),
                   trees=[[t.feature.tolist(), t.cut.tolist(), t.values.tolist()] for t in trees])
        return self._copyValues(model)


def _started(number: int, setting: dict, features: int, after: int = 0) -> tuple[_Growing, np.ndarray]:
    """A tree that is still one node, and its sums, which are empty."""
    nodes = (1 << setting["maxDepth"]) - 1
    tree = Tree(np.zeros(nodes, int), np.full(nodes, NEVER), np.zeros(1))
    return (_Growing(number, tree, np.zeros(1, int), 0, after),
            np.zeros((2, features, 1, setting["maxBins"]), np.int64))


def _grow(blocks: RDD, growing: list[tuple[_Growing, np.ndarray]], done: list[Tree], setting: dict, unit: float,
          gains: np.ndarray) -> list[tuple[_Growing, np.ndarray]]:
    """Grow these trees by a level each, in one pass over the rows."""
    features = len(gains)
    parts = blocks.mapPartitions(partial(
        _sums, growing=[g for g, _ in growing], done=done, unit=unit, features=features, bins=setting["maxBins"],
        rate=setting["subsamplingRate"], seed=setting["seed"]))
    found = (parts.treeReduce if parts.getNumPartitions() > DIRECT else parts.reduce)(_added)
    return [(g, _split(g, sums, own, setting, unit, gains)) for (g, sums), own in zip(growing, found)]


def _split(g: _Growing, sums: np.ndarray, found: np.ndarray, setting: dict, unit: float,
           gains: np.ndarray) -> np.ndarray:
    """Split the tree's lowest nodes where that helps, and return what is known of the sums below."""
    features, level = len(gains), g.level
    used = max(1, math.ceil(float(setting["featureSubsetStrategy"]) * features))
    if level:
        sums[:, :, g.summed ^ 1] -= found
    sums[:, :, g.summed] = found
    usable = np.random.default_rng([setting["seed"], g.number, level]).random((1 << level, features)).argsort() < used
    feature, cut, gain, left, every = _best_splits(sums, setting["minInstancesPerNode"], usable)
    if not level:
        g.tree.values = every[1] / np.maximum(every[0], 1) * unit
    split = np.flatnonzero(gain > 0)
    here = (1 << level) - 1 + split
    g.tree.feature[here], g.tree.cut[here] = feature[split], cut[split]
    np.add.at(gains, feature[split], gain[split])
    values = np.repeat(g.tree.values, 2)
    right = every - left
    values[2 * split] = left[1, split] / left[0, split] * unit
    values[2 * split + 1] = right[1, split] / right[0, split] * unit
    g.tree.values = values
    # the smaller child is summed next; its sibling starts as the parent
    g.summed = 2 * split + (right[0, split] < left[0, split])
    g.level += 1
    below = np.zeros((2, features, 2 << level, setting["maxBins"]), np.int64)
    below[:, :, g.summed ^ 1] = sums[:, :, split]
    return below


class HistogramForest(_HistogramTrees):
    """Regression trees with squared error, grown independently and averaged.

    Each tree sees its own ``subsamplingRate`` of the rows, without replacement, and each node
    ``featureSubsetStrategy`` of the features, both shares. Parameters are named as in ``RandomForestRegressor``.
    """

    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    _own_defaults = {"numTrees": 20, "treesAtOnce": 10}

    @staticmethod
    def _ensemble(blocks: RDD, setting: dict, largest: float, gains: np.ndarray) -> list[Tree]:
        count, trees = setting["numTrees"], []
        try:
            for start in range(0, count, setting["treesAtOnce"]):
                numbers = range(start, min(count, start + setting["treesAtOnce"]))
                growing = [_started(n, setting, len(gains)) for n in numbers]
                for _ in range(setting["maxDepth"]):
                    growing = _grow(blocks, growing, [], setting, largest / MOST or 1.0, gains)
                trees += [g.tree for g, _ in growing]
        finally:
            blocks.unpersist()
        for tree in trees:
            tree.values = tree.values / count
        return trees


class HistogramBoosting(_HistogramTrees):
    """Regression trees with squared error, each grown on what earlier ones leave unexplained, and added up.

    The first tree counts in full and the others by ``stepSize``. Rows and features are drawn as in
    :class:`HistogramForest`; parameters are named as in ``GBTRegressor``. A tree starts in every pass while fewer than
    ``treesAtOnce`` are in growth, and it builds on all trees finished by then. With 1 it builds on every earlier tree,
    at ``maxDepth`` passes a tree instead of one. Larger steps let fewer trees grow together.
    """

    maxIter = Param(Params._dummy(), "maxIter", "number of trees", TypeConverters.toInt)
    stepSize = Param(Params._dummy(), "stepSize", "share of each later tree that counts", TypeConverters.toFloat)
    _own_defaults = {"maxIter": 20, "stepSize": 0.1, "treesAtOnce": 6}

    @staticmethod
    def _ensemble(blocks: RDD, setting: dict, largest: float, gains: np.ndarray) -> list[Tree]:
        count, step = setting["maxIter"], setting["stepSize"]
        together = max(1, min(setting["treesAtOnce"], math.floor(UNSEEN / step + 1e-9)))
        # what is left of a target can be larger than the target
        unit = 2 * largest / MOST or 1.0
        trees, growing, started, renewed = [], [], 0, 0
        held = [blocks]
        try:
            while len(trees) < count:
                # the others build on the first tree, which has most to explain
                if started < count and len(growing) < together and (trees or not started):
                    growing.append(_started(started, setting, len(gains), len(trees) - renewed))
                    started += 1
                growing = _grow(held[-1], growing, trees[renewed:], setting, unit, gains)
                for old in held[:-1]:
                    old.unpersist()
                held = held[-1:]
                for g, _ in growing:
                    if g.level == setting["maxDepth"]:
                        g.tree.values = g.tree.values * (step if g.number else 1.0)
                        trees.append(g.tree)
                growing = [(g, sums) for g, sums in growing if g.level < setting["maxDepth"]]
                known = min((g.after for g, _ in growing), default=len(trees) - renewed)
                if known >= RENEW:
                    held.append(held[-1].mapPartitions(partial(_unexplained, done=trees[renewed:renewed + known]))
                                .persist(StorageLevel.MEMORY_AND_DISK_DESER))
                    renewed += known
                    for g, _ in growing:
                        g.after -= known
        finally:
            for rows in held:
                rows.unpersist()
        return trees


class HistogramForestModel(PredictionModel, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees with the cuts of the features' bins."""

    cuts = Param(Params._dummy(), "cuts", "values between each feature's bins")
    gains = Param(Params._dummy(), "gains", "what each feature's splits took off the squared error")
    trees = Param(Params._dummy(), "trees", "feature, cut and values of each tree")

    @property
    def numFeatures(self) -> int:
        return len(self.getOrDefault(self.cuts))

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of what all splits took off the squared error."""
        gains = np.array(self.getOrDefault(self.gains))
        return Vectors.dense(gains / (gains.sum() or 1.0))

    def _scorer(self):
        cuts = [np.array(c) for c in self.getOrDefault(self.cuts)]
        trees = [Tree(*map(np.array, t)) for t in self.getOrDefault(self.trees)]

        def score(x: pd.Series) -> pd.Series:
            found = np.zeros(len(x))
            if len(x):
                bins = _binned(np.stack(x.to_numpy()), cuts)
                for tree in trees:
                    found += tree.predict(bins)
            return pd.Series(found)
        return score

    def predict(self, value) -> float:
        """The prediction for one feature vector."""
        return float(self._scorer()(pd.Series([value.toArray()]))[0])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        score = F.pandas_udf(self._scorer(), "double")
        return dataset.withColumn(self.getPredictionCol(), score(vector_to_array(F.col(self.getFeaturesCol()))))
