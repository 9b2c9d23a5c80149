"""Classifiers for imbalanced default labels.

- L2 logistic regression on MLlib: the objective ``C * sum(log-loss) + |w|^2 / 2`` is MLlib's
  ``mean(log-loss) + regParam/2 * |w|^2`` with ``regParam = 1/(C n)`` (no standardisation inside the solver, intercept
  unpenalised).
- Forests, whose trees are all grown together (:mod:`creditpulse.operators.trees`): the balanced forest gives each tree
  its own class-balanced undersample, the random forest a bootstrap sample with class weights computed on it.
- Boosted trees: second-order steps on the log-loss, one tree at a time.

Every model predicts the class-1 probability in ``probability`` (a double column) and can be saved to and loaded from
any Hadoop path.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.operators import trees
from creditpulse.operators.sampling import ranked
from creditpulse.operators.trees import Draw, Growth, TreeTable
from creditpulse.session import materialize

FEATURES, LABEL = "features", "label"
SLICE_NODES = 1_000_000  # tree nodes that the driver, or a task, holds at once
WALK_CELLS = 100_000  # rows times trees that are walked at once


def positive_probability(df: DataFrame, column: str = "probability") -> DataFrame:
    """Replace the MLlib probability vector by the class-1 probability."""
    return df.withColumn(column, vector_to_array(F.col(column))[1])


def fit_logistic(train: DataFrame, c: float = 0.1, max_iter: int = 1000, tol: float = 1e-10) -> LogisticRegressionModel:
    n = train.count()
    lr = LogisticRegression(featuresCol=FEATURES, labelCol=LABEL, regParam=1.0 / (c * n), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol)
    return lr.fit(train)


# --------------------------------------------------------------------------- rows to learn from

@dataclass
class LearningRows:
    """Labelled rows as the tree learner reads them: one byte per feature, and a random rank within each label."""

    rows: DataFrame  # key, label, rank, bins
    edges: list[np.ndarray]
    counts: tuple[int, int]

    @classmethod
    def prepare(cls, vectors: DataFrame, key: str = "SK_ID_CURR", seed: int = 42) -> LearningRows:
        """The ranks are those that give ``kfold_assign`` its folds: a row's fold is its rank modulo k."""
        data = ranked(vectors.select(key, F.col(LABEL).cast("int").alias(LABEL),
                                     vector_to_array(FEATURES).alias(FEATURES)), key, seed, [LABEL])
        data = data.withColumnRenamed("_rank", "rank")
        edges = trees.bin_edges(data)
        tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, vectors.rdd.getNumPartitions())
        rows = materialize(trees.binned_rows(data.repartition(tasks, key), edges, [key, LABEL, "rank"]))
        counts = {r[LABEL]: r["count"] for r in rows.groupBy(LABEL).count().collect()}
        return cls(rows, edges, (counts.get(0, 0), counts.get(1, 0)))


# --------------------------------------------------------------------------- forests

@dataclass(frozen=True)
class ForestParams:
    """Settings of a forest. ``feature_subset``: all, sqrt, log2 or a share of the features, drawn for every split.

    A ``balanced`` forest draws ``drawn_share`` of the rarer class for each tree, the share of distinct rows in a
    bootstrap sample, and as many rows of the other class.
    """

    balanced: bool = True
    num_trees: int = 150
    max_depth: int = 15
    feature_subset: str = "all"
    min_leaf: int = 4
    min_split: int = 10
    impurity: str = "gini"
    drawn_share: float = 0.632
    seed: int = 42

    def growth(self, width: int) -> Growth:
        tried = {"all": width, "sqrt": math.sqrt(width), "log2": math.log2(max(2, width))}
        count = tried[self.feature_subset] if self.feature_subset in tried else float(self.feature_subset) * width
        return Growth(self.max_depth, self.min_leaf, self.min_split, max(1, int(count)), impurity=self.impurity,
                      class_weights=not self.balanced)

    def draw(self, counts: tuple[int, int], folds: int = 1) -> Draw:
        return Draw("balanced" if self.balanced else "bootstrap", counts, self.drawn_share, self.seed, folds)


#: A class-weighted forest of 20 shallow trees.
RANDOM_FOREST = ForestParams(balanced=False, num_trees=20, max_depth=4, min_split=2)


@dataclass
class TreeModel:
    """A fitted forest or boosted trees: one row per node, and how the trees' values become a probability."""

    nodes: DataFrame  # tree, node, feature, threshold, cover, value, gain
    num_trees: int
    width: int
    boosted: bool = False
    learning_rate: float = 1.0
    base: float = 0.0

    def tree_slices(self) -> Iterator[pd.DataFrame]:
        """The nodes of all trees, a bounded number at a time."""
        yield from node_slices(self.nodes, "tree")

    def predict(self, df: DataFrame, column: str = "probability") -> DataFrame:
        """Add the class-1 probability: the mean of all trees, or the sigmoid of the sum of boosted ones."""
        total = F.lit(0.0)
        for part in self.tree_slices():
            table = df.sparkSession.sparkContext.broadcast(TreeTable.build(part, ["tree"], "threshold")[0])

            @F.pandas_udf("double")
            def summed(rows: pd.Series) -> pd.Series:
                if rows.empty:
                    return pd.Series([], dtype=float)
                x = np.stack(rows.to_numpy())
                return pd.Series(table.value.values(x)[0].sum(1))

            total = total + summed(vector_to_array(FEATURES))
        if self.boosted:
            return df.withColumn(column, 1 / (1 + F.exp(-(total * self.learning_rate + self.base))))
        return df.withColumn(column, total / self.num_trees)

    def feature_importances(self) -> list[float]:
        """Each feature's impurity decrease per row of its tree, averaged over trees and scaled to sum to 1."""
        roots = self.nodes.where("node = 1").select("tree", F.col("cover").alias("rows"))
        gains = (self.nodes.where("feature >= 0").join(roots, "tree").groupBy("feature")
                 .agg(F.sum(F.col("gain") / F.col("rows")).alias("gain")).collect())
        found = {r["feature"]: r["gain"] for r in gains}
        total = math.fsum(found.values())
        return [found.get(i, 0.0) / total if total > 0 else 0.0 for i in range(self.width)]

    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> None:
        mode = "overwrite" if overwrite else "errorifexists"
        self.nodes.write.mode(mode).parquet(f"{path}/nodes")
        settings = {k: v for k, v in vars(self).items() if k != "nodes"}
        spark.createDataFrame([(json.dumps(settings),)], "settings STRING").coalesce(1).write.mode(mode).json(
            f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        settings = spark.read.schema("settings STRING").json(f"{path}/settings").first()["settings"]
        return cls(spark.read.parquet(f"{path}/nodes"), **json.loads(settings))


def node_slices(nodes: DataFrame, tree: str) -> Iterator[pd.DataFrame]:
    """Collect whole trees in slices of at most :data:`SLICE_NODES` nodes (one tree at least)."""
    sizes = sorted((r[tree], r["count"]) for r in nodes.groupBy(tree).count().collect())
    first, held = 0, 0
    for i, (_, size) in enumerate(sizes):
        if held and held + size > SLICE_NODES:
            yield nodes.where(F.col(tree).between(sizes[first][0], sizes[i - 1][0])).toPandas()
            first, held = i, 0
        held += size
    if sizes:
        yield nodes.where(F.col(tree) >= sizes[first][0]).toPandas()


_TREE_COLUMNS = ["node", "feature", "threshold", "cover", "value", "gain"]


def fit_forest(data: LearningRows, params: ForestParams) -> TreeModel:
    """Grow all trees of a forest together."""
    width = len(data.edges)
    nodes = trees.grow_trees(data.rows, {t: [0] for t in range(params.num_trees)}, [params.growth(width)],
                             params.draw(data.counts), data.edges)
    return TreeModel(materialize(nodes.select(F.col("bag").alias("tree"), *_TREE_COLUMNS)), params.num_trees, width)


def fit_forests_without(data: LearningRows, params: ForestParams, left_out: list[tuple[int, ...]]) -> list[TreeModel]:
    """A forest for each set of features to leave out, all grown together on the same samples."""
    width = len(data.edges)
    growths = [replace(params.growth(width - len(out)), left_out=out) for out in left_out]
    grown = trees.grow_trees(data.rows, {t: list(range(len(growths))) for t in range(params.num_trees)}, growths,
                             params.draw(data.counts), data.edges)
    nodes = materialize(grown.select("growth", F.col("bag").alias("tree"), *_TREE_COLUMNS))
    return [TreeModel(nodes.where(F.col("growth") == g).drop("growth"), params.num_trees, width)
            for g in range(len(growths))]


def fit_boosted_trees(data: LearningRows, num_trees: int = 50, max_depth: int = 3, learning_rate: float = 0.03,
                      subsample: float = 0.5, feature_share: float = 0.5, min_gain: float = 0.4,
                      seed: int = 42) -> TreeModel:
    """Trees fitted one after another to the gradient of the log-loss, from the log-odds of all rows onwards.

    ``feature_share`` of the features are drawn for each tree. A split must raise ``G^2 / (H + 1)``, summed over the
    children, by at least ``min_gain``.
    """
    width, (negatives, positives) = len(data.edges), data.counts
    base = math.log(max(positives, 0.5) / max(negatives, 0.5))
    growth = Growth(max_depth, 1, 2, max(1, int(feature_share * width)), True, "gradient", min_gain)
    draw = Draw("subsample", data.counts, subsample, seed)
    grown: list[pd.DataFrame] = []
    for t in range(num_trees):
        so_far = TreeTable.build(pd.concat(grown), ["bag"], "bin")[0] if grown else None

        def gradients(label: np.ndarray, bins: np.ndarray) -> np.ndarray:
            margin = base if so_far is None else base + learning_rate * so_far.values(bins)[0].sum(1)
            p = 1 / (1 + np.exp(-margin)) * np.ones(len(label))
            whole = np.rint(np.stack([p - label, p * (1 - p)], 1) * trees.GRADIENT_UNIT)
            return np.column_stack([np.ones(len(label)), whole])

        # A tree has at most 2^(depth + 1) nodes.
        grown.append(trees.grow_trees(data.rows, {t: [0]}, [growth], draw, data.edges, gradients).toPandas())
    spark = data.rows.sparkSession
    nodes = pd.concat(grown)[["bag", *_TREE_COLUMNS]].rename(columns={"bag": "tree"})
    schema = "tree INT, node BIGINT, feature INT, threshold DOUBLE, cover DOUBLE, value DOUBLE, gain DOUBLE"
    return TreeModel(spark.createDataFrame(nodes, schema), num_trees, width, True, learning_rate, base)


# --------------------------------------------------------------------------- cross-validated search

def cross_validate_forests(data: LearningRows, candidates: list[ForestParams], k: int = 5) -> DataFrame:
    """``trial, fold, tp, fp, fn, tn`` of every candidate on every held-out fold.

    The trees of all candidates and folds are grown together. Tree t of a fold learns from the same rows in every
    candidate, and candidates that differ only in depth or number of trees share their trees: a shallower tree is the
    deeper one, cut off.
    """
    width = len(data.edges)
    wanted = [replace(c.growth(width), max_depth=0) for c in candidates]
    kinds = list(dict.fromkeys(wanted))
    of_kind = [[i for i, w in enumerate(wanted) if w == kind] for kind in kinds]
    growths = [replace(kind, max_depth=max(candidates[i].max_depth for i in mine))
               for kind, mine in zip(kinds, of_kind, strict=True)]
    most = [max(candidates[i].num_trees for i in mine) for mine in of_kind]
    bags = {t * k + fold: [g for g, n in enumerate(most) if t < n] for t in range(max(most)) for fold in range(k)}
    nodes = materialize(trees.grow_trees(data.rows, bags, growths, candidates[0].draw(data.counts, k), data.edges)
                        .select("bag", "growth", "node", "feature", "bin", "value"))
    # A slice holds some trees of one growth and fold, a part some rows of one fold. Each meets the other in one task.
    largest = nodes.groupBy("bag", "growth").count().agg(F.max("count")).first()[0] or 1
    per_slice = max(1, SLICE_NODES // largest)
    parts = math.ceil(sum(data.counts) * width / (k * trees.GROUP_CELLS)) or 1
    slices = F.array(*[F.struct(F.lit(g).alias("growth"), F.lit(s).alias("slice"))
                       for g, n in enumerate(most) for s in range(math.ceil(n / per_slice))])
    held_out = data.rows.select((F.col("rank") % k).cast("int").alias("fold"),
                                (F.floor(F.col("rank") / k) % parts).cast("int").alias("part"), "label", "rank", "bins",
                                F.inline(slices))
    slice_of = F.floor(F.floor(F.col("bag") / k) / per_slice).cast("int")
    grown = nodes.select("*", (F.col("bag") % k).alias("fold"), slice_of.alias("slice"),
                         F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    keys = ["fold", "part", "growth", "slice"]
    # The groups are few and small but costly, so they are dealt over all cores whatever their size.
    tasks = 4 * data.rows.sparkSession.sparkContext.defaultParallelism
    votes = (held_out.repartition(tasks, *keys).groupBy(*keys).cogroup(grown.repartition(tasks, *keys).groupBy(*keys))
             .applyInPandas(_votes(candidates, of_kind, k),
                            "trial INT, fold INT, part INT, slice INT, negatives INT, votes BINARY"))

    def tally(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        trial, fold, _ = key
        pdf = pdf.sort_values("slice")
        total = sum(np.frombuffer(v, float) for v in pdf["votes"])
        refused, negatives = total / candidates[trial].num_trees > 0.5, pdf["negatives"].iloc[0]
        fp, tp = int(refused[:negatives].sum()), int(refused[negatives:].sum())
        return pd.DataFrame({"trial": [trial], "fold": [fold], "tp": [tp], "fp": [fp],
                             "fn": [len(refused) - negatives - tp], "tn": [negatives - fp]})

    counts = votes.groupBy("trial", "fold", "part").applyInPandas(
        tally, "trial INT, fold INT, tp BIGINT, fp BIGINT, fn BIGINT, tn BIGINT")
    return counts.groupBy("trial", "fold").agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "fn", "tn")])


def _votes(candidates: list[ForestParams], of_kind: list[list[int]], k: int):
    """For held-out rows and some trees of one growth: each candidate's sum of tree values, by label and rank."""
    def vote(key: tuple, rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        fold, part, growth, number = key
        if rows.empty:
            return pd.DataFrame(columns=["trial", "fold", "part", "slice", "negatives", "votes"])
        rows = rows.sort_values(["label", "rank"])
        bins, mine = trees.unpack(rows["bins"]), of_kind[growth]
        forest, of_tree = TreeTable.build(nodes, ["bag"], "bin")
        turn = of_tree["bag"].to_numpy() // k
        depths = tuple(sorted({candidates[i].max_depth for i in mine}))
        sums = np.zeros((len(mine), len(rows)))
        step = max(1, WALK_CELLS // max(1, len(turn)))
        for first in range(0, len(rows), step):
            reached = dict(zip(depths, forest.values(bins[first:first + step], None, depths), strict=True))
            for j, i in enumerate(mine):
                sums[j, first:first + step] = reached[candidates[i].max_depth][:, turn < candidates[i].num_trees].sum(1)
        return pd.DataFrame({"trial": mine, "fold": fold, "part": part, "slice": number,
                             "negatives": int((rows["label"] == 0).sum()), "votes": [s.tobytes() for s in sums]})

    return vote


# --------------------------------------------------------------------------- uniform prediction

def predict_probability(model, df: DataFrame, column: str = "probability") -> DataFrame:
    """Class-1 probability of any model of this module as a double column."""
    if isinstance(model, TreeModel):
        return model.predict(df, column)
    model = model.copy()
    model.setProbabilityCol(column).setRawPredictionCol("_raw").setPredictionCol("_pred")
    return positive_probability(model.transform(df), column).drop("_raw", "_pred")

