"""Jointly grown trees against a plain recursive learner, and the laws of their samples."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from creditpulse.operators import models, trees
from creditpulse.operators.models import ForestParams, LearningRows
from creditpulse.operators.trees import Draw, Growth


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 8, (400, 4)).astype(float)
    y = (x[:, 0] + x[:, 1] * (x[:, 2] > 3) + rng.normal(size=400) > 9).astype(int)
    rows = [(i, int(t), [float(v) for v in r]) for i, (r, t) in enumerate(zip(x, y))]
    vectors = (spark.createDataFrame(rows, "k BIGINT, label INT, x ARRAY<DOUBLE>")
               .select("k", "label", array_to_vector("x").alias("features")))
    return vectors, LearningRows.prepare(vectors, "k")


def _plain_tree(x, y, weight, growth, node=1):
    """{node: (feature, threshold, share of label 1)} by trying every split of every node."""
    n, depth = len(y), node.bit_length() - 1
    a, b = weight[0] * (y == 0).sum(), weight[1] * (y == 1).sum()
    found = {node: (-1, None, b / (a + b))}
    if n < max(growth.min_split, 2 * growth.min_leaf, 2) or depth == growth.max_depth or a * b == 0:
        return found

    def mass(part):
        p, q = weight[0] * (part == 0).sum(), weight[1] * (part == 1).sum()
        if growth.impurity == "gini":
            return 2 * p * q / (p + q)
        return -sum(v * np.log(v / (p + q)) for v in (p, q) if v > 0)

    best = (1e-9, None)
    for f in range(x.shape[1]):
        for cut in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= cut
            if min(left.sum(), n - left.sum()) >= growth.min_leaf:
                gain = mass(y) - mass(y[left]) - mass(y[~left])
                if gain > best[0] + 1e-9:
                    best = (gain, (f, cut))
    if best[1]:
        f, cut = best[1]
        left = x[:, f] <= cut
        found[node] = (f, cut, b / (a + b))
        found |= _plain_tree(x[left], y[left], weight, growth, node * 2)
        found |= _plain_tree(x[~left], y[~left], weight, growth, node * 2 + 1)
    return found


@pytest.mark.parametrize("kind", ["balanced", "bootstrap"])
def test_trees_equal_a_plain_learner_with_and_without_large_nodes(data, kind):
    _, learning = data
    growths = [Growth(6, 3, 8, None, impurity=i, class_weights=kind == "bootstrap") for i in ("gini", "entropy")]
    draw = Draw(kind, learning.counts, 0.7, seed=3)
    local = learning.rows.toPandas()
    bins, label, rank = trees.unpack(local["bins"]), local["label"].to_numpy(), local["rank"].to_numpy()
    x = np.column_stack([np.append(e, np.inf)[bins[:, i]] for i, e in enumerate(learning.edges)])
    whole = trees.grow_trees(learning.rows, {0: [0, 1], 1: [0]}, growths, draw, learning.edges).toPandas()
    parts = trees.grow_trees(learning.rows.repartition(3), {0: [0, 1], 1: [0]}, growths, draw, learning.edges,
                             group_cells=200).toPandas()
    keys = ["bag", "growth", "node"]
    whole, parts = (p.sort_values(keys, ignore_index=True) for p in (whole, parts))
    assert whole.drop(columns=["bin"]).equals(parts.drop(columns=["bin"])[whole.columns.drop("bin")])
    for (bag, growth), tree in whole.groupby(["bag", "growth"]):
        row = np.repeat(np.arange(len(label)), draw.times(bag, label, rank))
        y = label[row]
        weight = len(y) / (2 * np.bincount(y)) if kind == "bootstrap" else (1, 1)
        plain = _plain_tree(x[row], y, weight, growths[growth])
        assert {n: f for n, f in zip(tree["node"], tree["feature"])} == {n: v[0] for n, v in plain.items()}
        for node, threshold, value in zip(tree["node"], tree["threshold"], tree["value"]):
            assert plain[node][1] is None or plain[node][1] == threshold
            assert value == pytest.approx(plain[node][2])


def test_bags_are_balanced_exact_and_leave_out_their_fold():
    counts = (903, 87)
    label = np.repeat([0, 1], counts)
    rank = np.concatenate([np.arange(n) for n in counts])
    draw = Draw("balanced", counts, 0.632, seed=1, folds=5)
    held = [draw.times(bag, label, rank) for bag in range(40)]
    for bag, times in enumerate(held):
        inside = [sum((rank % 5 != bag % 5) & (label == v)) for v in (0, 1)]
        assert [times[label == v].sum() for v in (0, 1)] == [int(np.ceil(min(inside) * 0.632))] * 2
        assert not times[rank % 5 == bag % 5].any() and times.max() == 1
    assert len({t.tobytes() for t in held}) == 40
    assert sum(held)[label == 1].min() > 10  # all rows of the rarer class take part


def test_search_scores_equal_separately_grown_forests(data):
    _, learning = data
    candidates = [ForestParams(num_trees=n, max_depth=d, feature_subset=s, min_leaf=2, min_split=4)
                  for n, d, s in ((3, 2, "all"), (5, 4, "all"), (4, 3, "0.5"))]
    found = {(r.trial, r.fold): (r.tp, r.fp, r.fn, r.tn)
             for r in models.cross_validate_forests(learning, candidates, 3).collect()}
    assert len(found) == 9
    local = learning.rows.toPandas()
    bins, label, fold = trees.unpack(local["bins"]), local["label"].to_numpy(), local["rank"].to_numpy() % 3
    for trial, params in enumerate(candidates):
        for f in range(3):
            nodes = trees.grow_trees(learning.rows, {t * 3 + f: [0] for t in range(params.num_trees)},
                                     [params.growth(4)], params.draw(learning.counts, 3), learning.edges).toPandas()
            table, _ = trees.TreeTable.build(nodes, ["bag"], "bin")
            refused = table.values(bins[fold == f])[0].mean(1) > 0.5
            y = label[fold == f] == 1
            assert found[trial, f] == ((refused & y).sum(), (refused & ~y).sum(), (~refused & y).sum(),
                                       (~refused & ~y).sum())


def test_search_in_slices_gives_the_same_counts(data, monkeypatch):
    _, learning = data
    candidates = [ForestParams(num_trees=4, max_depth=3), ForestParams(num_trees=2, min_leaf=1)]
    whole = {tuple(r) for r in models.cross_validate_forests(learning, candidates, 2).collect()}
    monkeypatch.setattr(models, "SLICE_NODES", 40)
    assert {tuple(r) for r in models.cross_validate_forests(learning, candidates, 2).collect()} == whole


def test_trees_of_a_search_stay_on_the_cluster(data, monkeypatch):
    def refuse(_):
        raise AssertionError("the nodes of a search must not be collected")

    monkeypatch.setattr(type(data[1].rows), "toPandas", refuse)
    found = models.cross_validate_forests(data[1], [ForestParams(num_trees=2), ForestParams(num_trees=3)], 2).collect()
    assert sum(r.tp + r.fp + r.fn + r.tn for r in found) == 2 * 400


def test_boosted_trees_follow_their_settings(data):
    vectors, learning = data
    flat = models.fit_boosted_trees(learning, 1, learning_rate=0.0).predict(vectors)
    assert flat.select("probability").distinct().count() == 1
    strict = models.fit_boosted_trees(learning, 3, min_gain=1e6)
    assert strict.nodes.where("feature >= 0").count() == 0
    model = models.fit_boosted_trees(learning, 20, learning_rate=0.3)
    used = model.nodes.where("feature >= 0").groupBy("tree").agg(F.count_distinct("feature").alias("n"))
    assert used.where("n > 2").count() == 0  # half of four features per tree
    right = model.predict(vectors).where((F.col("probability") > 0.5) == (F.col("label") == 1)).count()
    assert right > 0.85 * 400


def test_saved_forest_predicts_the_same_and_slices_add_up(spark, data, tmp_path, monkeypatch):
    vectors, learning = data
    model = models.fit_forest(learning, replace(ForestParams(), num_trees=6, max_depth=4))
    before = [r.probability for r in model.predict(vectors).orderBy("k").collect()]
    assert sum(model.feature_importances()) == pytest.approx(1)
    model.save(spark, str(tmp_path / "forest"))
    monkeypatch.setattr(models, "SLICE_NODES", 20)
    after = models.TreeModel.load(spark, str(tmp_path / "forest")).predict(vectors)
    assert np.allclose(before, [r.probability for r in after.orderBy("k").collect()], atol=1e-12)


def test_one_class_only_gives_a_constant(spark):
    rows = [(i, 0, [float(i), 1.0]) for i in range(12)]
    vectors = (spark.createDataFrame(rows, "k BIGINT, label INT, x ARRAY<DOUBLE>")
               .select("k", "label", array_to_vector("x").alias("features")))
    model = models.fit_forest(LearningRows.prepare(vectors, "k"), ForestParams(num_trees=3))
    assert [r.probability for r in model.predict(vectors).select("probability").distinct().collect()] == [0.0]


def test_forest_without_features_equals_one_that_never_had_them(spark, data):
    vectors, rows = data
    params = ForestParams(num_trees=5, max_depth=6)
    whole, without = models.fit_forests_without(rows, params, [(), (1, 3)])
    narrow = vectors.withColumn("features", array_to_vector(F.transform(
        F.array(F.lit(0), F.lit(2)), lambda i: F.element_at(vector_to_array("features"), i + 1))))

    def predictions(model, df):
        return {r["k"]: r["probability"] for r in model.predict(df).select("k", "probability").collect()}

    assert predictions(whole, vectors) == predictions(models.fit_forest(rows, params), vectors)
    expected = predictions(models.fit_forest(LearningRows.prepare(narrow, "k"), params), narrow)
    assert predictions(without, vectors) == expected != predictions(whole, vectors)
    drawn = models.fit_forests_without(rows, replace(params, feature_subset="sqrt"), [(0,)])[0]
    assert {r["feature"] for r in drawn.nodes.collect()} == {-1, 1, 2, 3}
