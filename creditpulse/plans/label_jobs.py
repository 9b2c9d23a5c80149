"""Jobs over the labelled applications: samplers, class weights and metrics.

The metric jobs score a fixed, transparent rule (an external score below
0.35 flags a default) so that the evaluation code can be checked against the
labels without a trained model; the same operators evaluate trained models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.operators import metrics, sampling
from creditpulse.sources.tables import read_table

KEY, LABEL = "SK_ID_CURR", "TARGET"

# Rule used as stand-in predictions: default when EXT_SOURCE_2 is below this.
RULE_CUTOFF = 0.35


def rule_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``label``, hard ``prediction`` and a ``score`` from the external-score rule."""
    train = read_table(spark, tables_dir, "application_train")
    ext = F.col("EXT_SOURCE_2")
    return train.select(KEY, F.col(LABEL).alias("label"),
                        F.when(ext < RULE_CUTOFF, 1).otherwise(0).alias("prediction"),
                        F.coalesce(1 - ext, F.lit(0.5)).alias("score"))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_matrix(rule_predictions(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.classification_report(rule_predictions(spark, tables_dir))


def fbeta_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.fbeta_scores(rule_predictions(spark, tables_dir), (2.0, 0.7))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve of the score and of the hard predictions."""
    preds = rule_predictions(spark, tables_dir)
    by_score = metrics.roc_auc(preds, "label", "score").select(F.lit("score").alias("input"), "auc")
    by_label = metrics.roc_auc(preds, "label", "prediction").select(F.lit("prediction").alias("input"), "auc")
    return by_score.unionByName(by_label)


def business_cost(spark: SparkSession, tables_dir: str, fn_cost: float = 10.0, fp_cost: float = 1.0) -> DataFrame:
    return metrics.business_cost(rule_predictions(spark, tables_dir), fn_cost, fp_cost)


def half_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    train = read_table(spark, tables_dir, "application_train").select(KEY)
    return sampling.half_split(train, KEY, seed).select(KEY, "part")


def stratified_holdout_split(spark: SparkSession, tables_dir: str, seed: int = 42,
                             test_share: float = 0.2) -> DataFrame:
    train = read_table(spark, tables_dir, "application_train").select(KEY, LABEL)
    return sampling.stratified_split(train, KEY, LABEL, test_share, seed).select(KEY, LABEL, "split")


def kfold_assign(spark: SparkSession, tables_dir: str, k: int = 5, stratified: bool = True,
                 seed: int = 42) -> DataFrame:
    train = read_table(spark, tables_dir, "application_train").select(KEY, LABEL)
    return sampling.kfold_assign(train, KEY, LABEL, k, stratified, seed).select(KEY, LABEL, "fold")


def undersample_majority(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    train = read_table(spark, tables_dir, "application_train").select(KEY, LABEL)
    return sampling.undersample(train, KEY, LABEL, seed).select(KEY, LABEL)


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = read_table(spark, tables_dir, "application_train").select(LABEL)
    return sampling.class_weights(train, LABEL)
