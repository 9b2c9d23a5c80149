"""Training, tuning, evaluation and registration of default classifiers.

Rows are the labelled applications with the served features; the holdout is
a stratified 20% split; preprocessing statistics are fitted on the training
rows only. A trained model is saved together with its preprocessing and the
served field list, and registered as a new numbered version, so scoring jobs
reload exactly what was trained.
"""

from __future__ import annotations

import hashlib
import json
import random
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.operators import metrics, models, sampling
from creditpulse.operators.models import RANDOM_FOREST, ForestParams, LearningRows, TreeModel
from creditpulse.operators.preprocess import FeatureStandardizer
from creditpulse.plans import model_data as md
from creditpulse.sources.files import write_csv_report
from creditpulse.session import list_dir, materialize, next_numbered_dir, output_dir, path_exists, tables_state

KEY, TARGET = md.KEY, md.TARGET
FN_COST, FP_COST = 10.0, 1.0


# --------------------------------------------------------------------------- model bundle

@dataclass
class TrainedModel:
    """A fitted classifier with the preprocessing and field list it expects."""

    kind: str
    model: object
    standardizer: FeatureStandardizer
    fields: list[str]

    def predict(self, vectors: DataFrame) -> DataFrame:
        """Add ``probability`` (class 1) and ``prediction`` (probability > 0.5)."""
        out = models.predict_probability(self.model, vectors)
        return out.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))

    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> None:
        if isinstance(self.model, TreeModel):
            self.model.save(spark, f"{path}/model", overwrite)
        else:
            writer = self.model.write()
            (writer.overwrite() if overwrite else writer).save(f"{path}/model")
        self.standardizer.save(spark, f"{path}/standardizer", overwrite)
        meta = [(self.kind, json.dumps(self.fields))]
        spark.createDataFrame(meta, "kind STRING, fields STRING").coalesce(1).write.mode(
            "overwrite" if overwrite else "errorifexists").json(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TrainedModel:
        meta = spark.read.schema("kind STRING, fields STRING").json(f"{path}/meta").first()
        kind = meta["kind"]
        model = (LogisticRegressionModel.load(f"{path}/model") if kind == "logistic"
                 else TreeModel.load(spark, f"{path}/model"))
        standardizer = FeatureStandardizer.load(spark, f"{path}/standardizer")
        return cls(kind, model, standardizer, json.loads(meta["fields"]))


def _tables_key(tables_dir: str) -> str:
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def registry_root(spark: SparkSession, tables_dir: str) -> str:
    return output_dir(spark, "model_registry", _tables_key(tables_dir))


def register(spark: SparkSession, tables_dir: str, trained: TrainedModel) -> str:
    """Save ``trained`` as the next version; the marker is written last."""
    _, path = next_numbered_dir(spark, registry_root(spark, tables_dir), prefix="v")
    trained.save(spark, path)
    spark.createDataFrame([(trained.kind,)], "kind STRING").coalesce(1).write.json(f"{path}/_registered")
    return path


def latest_version(spark: SparkSession, tables_dir: str) -> str | None:
    root = registry_root(spark, tables_dir)
    versions = [v for v in list_dir(spark, root)
                if v[:1] == "v" and v[1:].isdigit() and path_exists(spark, f"{root}/{v}/_registered")]
    return f"{root}/{max(versions, key=lambda v: int(v[1:]))}" if versions else None


def trained_model(spark: SparkSession, tables_dir: str) -> TrainedModel:
    """The latest registered model for these tables, training one if none exists."""
    path = latest_version(spark, tables_dir)
    if path is None:
        model_training_run(spark, tables_dir)
        path = latest_version(spark, tables_dir)
    return TrainedModel.load(spark, path)


# --------------------------------------------------------------------------- single fits

def _holdout_output(trained: TrainedModel, test: DataFrame) -> DataFrame:
    return trained.predict(test).select(KEY, F.col(TARGET).cast("int").alias(TARGET),
                                        F.col("probability").cast("double"), F.col("prediction").cast("int"))


_ROWS_CACHE: dict[tuple, LearningRows] = {}


def learning_rows(spark: SparkSession, tables_dir: str, seed: int = 42) -> LearningRows:
    """The training rows as the tree learner reads them, prepared once per session."""
    key = (spark.sparkContext.applicationId, tables_state(spark, tables_dir), seed)
    if key not in _ROWS_CACHE:
        _ROWS_CACHE[key] = LearningRows.prepare(md.prepared(spark, tables_dir)[2], KEY, seed)
    return _ROWS_CACHE[key]


def _save_and_predict(spark: SparkSession, tables_dir: str, kind: str, model, name: str) -> DataFrame:
    data, standardizer, _, test = md.prepared(spark, tables_dir)
    trained = TrainedModel(kind, model, standardizer, data.fields)
    trained.save(spark, output_dir(spark, name, "model"), overwrite=True)
    return _holdout_output(trained, test)


def train_logistic(spark: SparkSession, tables_dir: str, c: float = 0.1) -> DataFrame:
    """L2 logistic regression on the served features; holdout probabilities."""
    model = models.fit_logistic(md.prepared(spark, tables_dir)[2], c)
    return _save_and_predict(spark, tables_dir, "logistic", model, "train_logistic")


def train_random_forest(spark: SparkSession, tables_dir: str, params: ForestParams = RANDOM_FOREST) -> DataFrame:
    """Random forest with class weights per tree (20 trees of depth 4); holdout probabilities."""
    model = models.fit_forest(learning_rows(spark, tables_dir, params.seed), params)
    return _save_and_predict(spark, tables_dir, "forest", model, "train_random_forest")


def train_balanced_forest(spark: SparkSession, tables_dir: str, params: ForestParams | None = None) -> DataFrame:
    """Forest whose every tree learns from its own balanced undersample (150 trees of depth 15); holdout probabilities."""
    params = params or ForestParams()
    model = models.fit_forest(learning_rows(spark, tables_dir, params.seed), params)
    return _save_and_predict(spark, tables_dir, "forest", model, "train_balanced_forest")


def train_boosted_trees(spark: SparkSession, tables_dir: str, seed: int = 42, **settings) -> DataFrame:
    """Gradient-boosted trees on the served features; holdout probabilities. ``settings``: see ``fit_boosted_trees``."""
    model = models.fit_boosted_trees(learning_rows(spark, tables_dir, seed), seed=seed, **settings)
    return _save_and_predict(spark, tables_dir, "boosted_trees", model, "train_boosted_trees")


def train_undersampled_logistic(spark: SparkSession, tables_dir: str, c: float = 0.1, seed: int = 42) -> DataFrame:
    """Logistic regression on a 1:1 undersample of the training rows."""
    balanced = sampling.undersample(md.prepared(spark, tables_dir)[2], KEY, "label", seed=seed)
    return _save_and_predict(spark, tables_dir, "logistic", models.fit_logistic(balanced, c), "train_undersampled_logistic")


# --------------------------------------------------------------------------- random search

#: Search space of the forests: parameter -> candidate values.
FOREST_SPACE = {
    "num_trees": [50, 100, 150, 200],
    "max_depth": [5, 8, 10, 15, 20],
    "min_leaf": [1, 2, 4, 8],
    "feature_subset": ["all", "sqrt", "log2", "0.5"],
    "impurity": ["gini", "entropy"],
}


def draw_candidates(space: dict[str, list], n_iter: int, seed: int) -> list[dict]:
    """``n_iter`` settings drawn from ``space`` with a seeded generator."""
    rng = random.Random(seed)
    keys = sorted(space)
    return [{k: rng.choice(space[k]) for k in keys} for _ in range(n_iter)]


def random_search(data: LearningRows, candidates: list[dict], estimator: ForestParams, k: int = 5,
                  scorer: str = "business_cost") -> DataFrame:
    """Score every candidate by stratified k-fold cross-validation: ``business_cost`` (least wins) or ``fbeta``, beta 2."""
    counts = models.cross_validate_forests(data, [replace(estimator, **c) for c in candidates], k)
    least_wins = scorer == "business_cost"
    if least_wins:
        score = FN_COST * F.col("fn") + FP_COST * F.col("fp")
    else:
        score = F.coalesce(F.try_divide(5 * F.col("tp"), 5 * F.col("tp") + 4 * F.col("fn") + F.col("fp")), F.lit(0.0))
    table = counts.groupBy("trial").agg(F.avg(score).alias("mean_score"), F.stddev_pop(score).alias("std_score"))
    # One row per candidate: a few dozen.
    scored = {r["trial"]: r for r in table.collect()}
    best = min(scored, key=lambda t: (scored[t]["mean_score"] * (1 if least_wins else -1), t))
    rows = [(t, json.dumps(c, sort_keys=True), float(scored[t]["mean_score"]), float(scored[t]["std_score"]), t == best)
            for t, c in enumerate(candidates)]
    return data.rows.sparkSession.createDataFrame(
        rows, "trial INT, params STRING, mean_score DOUBLE, std_score DOUBLE, best BOOLEAN")


_SEARCH_CACHE: dict[tuple, DataFrame] = {}


def searched_trials(spark: SparkSession, tables_dir: str, n_iter: int, k: int, scorer: str, seed: int,
                    estimator: ForestParams | None = None, space: dict[str, list] | None = None) -> DataFrame:
    """The trial table of the seeded search over these tables, run once per session."""
    estimator, space = replace(estimator or ForestParams(), seed=seed), space or FOREST_SPACE
    key = (spark.sparkContext.applicationId, tables_state(spark, tables_dir), n_iter, k, scorer, estimator,
           json.dumps(space, sort_keys=True))
    if key not in _SEARCH_CACHE:
        data = learning_rows(spark, tables_dir, seed)
        _SEARCH_CACHE[key] = random_search(data, draw_candidates(space, n_iter, seed), estimator, k, scorer)
    return _SEARCH_CACHE[key]


def _refit_best(spark: SparkSession, tables_dir: str, trials: DataFrame, seed: int,
                estimator: ForestParams | None = None) -> TrainedModel:
    data, standardizer, _, _ = md.prepared(spark, tables_dir)
    best = replace(estimator or ForestParams(), seed=seed, **json.loads(trials.where("best").first()["params"]))
    model = models.fit_forest(learning_rows(spark, tables_dir, seed), best)
    return TrainedModel("forest", model, standardizer, data.fields)


def random_search_cv(spark: SparkSession, tables_dir: str, n_iter: int = 50, k: int = 5, scorer: str = "business_cost",
                     seed: int = 42, estimator: ForestParams | None = None,
                     space: dict[str, list] | None = None) -> DataFrame:
    """Trial table of a random search over forests (balanced by default); the best is refitted and saved."""
    table = searched_trials(spark, tables_dir, n_iter, k, scorer, seed, estimator, space)
    _refit_best(spark, tables_dir, table, seed, estimator).save(
        spark, output_dir(spark, "random_search_cv", "best_model"), overwrite=True)
    return table


# --------------------------------------------------------------------------- the training run

def holdout_metrics(preds: DataFrame) -> DataFrame:
    """``(metric, value)`` rows of a holdout with label, prediction and probability."""
    p = materialize(preds.select(F.col(TARGET).alias("label"), "prediction", "probability"))
    cm = metrics.confusion_matrix(p).first()
    report = {r["label"]: r for r in metrics.classification_report(p).collect()}
    cost = metrics.business_cost(p, FN_COST, FP_COST).first()["cost"]
    fbeta = metrics.fbeta_scores(p, (2.0,)).first()["fbeta"]
    auc_hard = metrics.roc_auc(p, "label", "prediction").first()["auc"]
    auc = metrics.roc_auc(p, "label", "probability").first()["auc"]
    rows = [("tp", cm["tp"]), ("fp", cm["fp"]), ("fn", cm["fn"]), ("tn", cm["tn"]),
            ("n_test", cm["tp"] + cm["fp"] + cm["fn"] + cm["tn"]), ("business_cost", cost),
            ("precision_weighted", report["weighted"]["precision"]),
            ("recall_weighted", report["weighted"]["recall"]), ("f1_weighted", report["weighted"]["f1"]),
            ("fbeta_2", fbeta), ("roc_auc_hard", auc_hard), ("roc_auc", auc)]
    return preds.sparkSession.createDataFrame([(m, None if v is None else float(v)) for m, v in rows],
                                              "metric STRING, value DOUBLE")


def model_training_run(spark: SparkSession, tables_dir: str, n_iter: int = 50, k: int = 5,
                       seed: int = 42) -> DataFrame:
    """Holdout split, random search on business cost, refit, metrics, registration."""
    _, _, _, test = md.prepared(spark, tables_dir)
    run_dir = output_dir(spark, "model_training_run", _tables_key(tables_dir))
    trials = searched_trials(spark, tables_dir, n_iter, k, "business_cost", seed)
    trials.write.mode("overwrite").parquet(f"{run_dir}/trials")
    trained = _refit_best(spark, tables_dir, trials, seed)
    result = holdout_metrics(trained.predict(test))
    result.write.mode("overwrite").parquet(f"{run_dir}/metrics")
    write_csv_report(importance_table(spark, trained).orderBy(F.desc("importance"), "feature"),
                     f"{run_dir}/feature_importances", overwrite=True)
    register(spark, tables_dir, trained)
    return result


def chosen_params(spark: SparkSession, tables_dir: str, seed: int = 42) -> ForestParams:
    """The setting that the last :func:`model_training_run` over these tables chose."""
    trials = spark.read.parquet(output_dir(spark, "model_training_run", _tables_key(tables_dir)) + "/trials")
    return ForestParams(seed=seed, **json.loads(trials.where("best").first()["params"]))


# --------------------------------------------------------------------------- importances and selection

def importance_table(spark: SparkSession, trained: TrainedModel) -> DataFrame:
    return spark.createDataFrame(list(zip(trained.fields, trained.model.feature_importances(), strict=True)),
                                 "feature STRING, importance DOUBLE")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of every served feature in the registered model."""
    table = importance_table(spark, trained_model(spark, tables_dir))
    write_csv_report(table.orderBy(F.desc("importance"), "feature"), output_dir(spark, "feature_importance", "csv"),
                     overwrite=True)
    return table


def rank_feature_importances(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most important features, ranked (ties by name)."""
    table = feature_importance(spark, tables_dir)
    ordered = table.orderBy(F.desc("importance"), F.asc("feature")).limit(k).collect()
    rows = [(i + 1, r["feature"], r["importance"]) for i, r in enumerate(ordered)]
    return spark.createDataFrame(rows, "rank INT, feature STRING, importance DOUBLE")


def select_features_median(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Features whose importance reaches the median, in original order.

    The forest is fitted like the final model on every feature of the
    labelled rows, preprocessed with statistics fitted on those rows.
    """
    frame = md.feature_table(spark, tables_dir)
    fields = frame.names
    labelled = md.holdout_split(spark, tables_dir, seed).select(KEY, TARGET)
    rows, columns = md.served_matrix(frame, labelled, fields)
    rows = materialize(rows.where(F.col("_present")).withColumn("split", F.lit("train")))
    data = md.ModelData(rows, fields, columns)
    standardizer = data.standardizer()
    vectors = materialize(data.vectors(standardizer))
    model = models.fit_forest(LearningRows.prepare(vectors, KEY, seed), ForestParams(seed=seed))
    importances = model.feature_importances()
    ordered = sorted(importances)
    n = len(ordered)
    median = ordered[n // 2] if n % 2 else (ordered[n // 2 - 1] + ordered[n // 2]) / 2
    kept = [(f, i, v) for i, (f, v) in enumerate(zip(fields, importances)) if v >= median]
    out = spark.createDataFrame(kept, "feature STRING, position INT, importance DOUBLE")
    out.orderBy("position").select("feature", F.lit("float64").alias("type")).coalesce(1).write.mode(
        "overwrite").parquet(output_dir(spark, "select_features_median", "feature_schema"))
    return out
