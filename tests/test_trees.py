"""The histogram forest against known steps and their own saved copies."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from shelfcast.operators import trees
from shelfcast.operators.trees import HistogramBoosting, HistogramForest, HistogramForestModel


@pytest.fixture(scope="module")
def rows(spark):
    # made-up rows: the label is a step in the first feature plus a smaller one in the second
    draw = np.random.default_rng(1)
    data = [(Vectors.dense(a, b, c), 100.0 * (a > 3) + 10.0 * (b > 5))
            for a, b, c in draw.integers(0, 9, (4000, 3)).tolist()]
    return spark.createDataFrame(data, ["features", "label"]).repartition(6).persist()


def _errors(model, rows):
    return [abs(r.prediction - r.label) for r in model.transform(rows).collect()]


def test_one_tree_finds_exact_steps(rows):
    model = HistogramForest(numTrees=1, maxDepth=2).fit(rows)
    assert max(_errors(model, rows)) < 1e-4
    first, second, third = model.featureImportances.toArray()
    assert first > second > third == 0 and first + second == pytest.approx(1)


def test_tasks_do_not_change_the_trees_and_saving_keeps_them(rows, tmp_path, monkeypatch):
    settings = {"numTrees": 12, "maxDepth": 3, "subsamplingRate": 0.8, "featureSubsetStrategy": "0.8"}
    monkeypatch.setattr(trees, "BLOCK", 4000)  # here it only sets the number of tasks, four
    monkeypatch.setattr(trees, "DIRECT", 0)
    model = HistogramForest(**settings).fit(rows)
    monkeypatch.undo()
    again = HistogramForest(**settings).fit(rows)
    assert again.getOrDefault("trees") == model.getOrDefault("trees")
    model.write().save(str(tmp_path / "model"))
    loaded = HistogramForestModel.load(str(tmp_path / "model"))
    assert _errors(loaded, rows) == _errors(model, rows)
    assert loaded.predict(Vectors.dense(8, 8, 0)) > loaded.predict(Vectors.dense(0, 0, 0))


def test_jobs_grow_with_levels_and_not_with_the_trees_of_a_forest(spark, rows):
    def jobs(count):
        spark.sparkContext.setJobGroup(f"forest-{count}", "")
        HistogramForest(numTrees=count, maxDepth=3).fit(rows)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"forest-{count}"))
    assert jobs(10) == jobs(1)


def test_boosted_trees_learn_what_earlier_ones_leave(rows):
    def worst(**settings):
        return max(_errors(HistogramBoosting(maxDepth=1, stepSize=0.2, **settings).fit(rows), rows))
    # one split can't tell four levels apart, so this takes several trees
    assert worst(maxIter=1) > 4
    assert worst(maxIter=60, treesAtOnce=1) < 0.1 and worst(maxIter=60) < 0.1


def test_boosted_trees_do_not_depend_on_when_targets_are_renewed(rows, monkeypatch):
    settings = {"maxIter": 12, "maxDepth": 3, "stepSize": 0.1, "subsamplingRate": 0.8, "featureSubsetStrategy": "0.8"}
    found = []
    for after in (1, 3, 100):
        monkeypatch.setattr(trees, "RENEW", after)
        found.append(HistogramBoosting(**settings).fit(rows).getOrDefault("trees"))
    assert len(found[0]) == 12 and found[0] == found[1] == found[2]
