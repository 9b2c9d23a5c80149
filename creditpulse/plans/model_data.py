"""Model-ready data: the served features of every labelled application.

The wide feature table is built once per session and tables folder and cut
from its lineage with a reliable checkpoint, so the preprocessing fit, the
splits and every model read materialised rows instead of re-running the
roll-ups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.functions.columns import col
from creditpulse.operators import sampling
from creditpulse.operators.features import FeatureFrame, to_long
from creditpulse.operators.preprocess import FeatureStandardizer
from creditpulse.plans import credit_features as cf
from creditpulse.plans.requests import served_fields
from creditpulse.session import checkpoint_dir, materialize, tables_state
from creditpulse.sources.tables import read_table

KEY, TARGET = cf.KEY, cf.LABEL
HOLDOUT_SEED = 42
HOLDOUT_SHARE = 0.2

_FEATURE_CACHE: dict[tuple, FeatureFrame] = {}


def feature_table(spark: SparkSession, tables_dir: str, limit: int | None = None) -> FeatureFrame:
    """The wide credit feature table, checkpointed once per session."""
    checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, tables_state(spark, tables_dir), limit)
    if key not in _FEATURE_CACHE:
        frame = cf.credit_feature_table(spark, tables_dir, limit)
        frame.df = materialize(frame.df)
        _FEATURE_CACHE[key] = frame
    return _FEATURE_CACHE[key]


def labelled_long(frame: FeatureFrame) -> DataFrame:
    """Long ``(SK_ID_CURR, TARGET, feature, value)`` rows of labelled applications."""
    labelled = FeatureFrame(frame.df.where(F.col(TARGET).isNotNull()), frame.keys, frame.features, frame.carry)
    return labelled.to_long().select(KEY, TARGET, "feature", "value")


def holdout_split(spark: SparkSession, tables_dir: str, seed: int = HOLDOUT_SEED) -> DataFrame:
    """``SK_ID_CURR, TARGET, split``: stratified 20% 'test', the rest 'train'."""
    train = read_table(spark, tables_dir, "application_train").select(KEY, TARGET)
    return sampling.stratified_split(train, KEY, TARGET, HOLDOUT_SHARE, seed).select(KEY, TARGET, "split")


@dataclass
class ModelData:
    """Raw served-feature columns ``m0..`` per labelled application plus its split."""

    rows: DataFrame  # SK_ID_CURR, TARGET, split, m0..m{k-1}
    fields: list[str]
    columns: list[str]

    def standardizer(self, where: F.Column | None = None) -> FeatureStandardizer:
        rows = self.rows if where is None else self.rows.where(where)
        long = to_long(rows, [KEY], list(zip(self.fields, self.columns)))
        return FeatureStandardizer.fit(long)

    def vectors(self, standardizer: FeatureStandardizer, where: F.Column | None = None) -> DataFrame:
        """``SK_ID_CURR, TARGET, split, label, features`` with standardised values."""
        rows = self.rows if where is None else self.rows.where(where)
        scaled = rows.select(KEY, TARGET, "split", F.col(TARGET).cast("double").alias("label"),
                             *[standardizer.expression(f, col(c)).alias(c) for f, c in zip(self.fields, self.columns)])
        assembler = VectorAssembler(inputCols=self.columns, outputCol="features", handleInvalid="keep")
        return assembler.transform(scaled).drop(*self.columns)


def served_matrix(frame: FeatureFrame, rows: DataFrame, fields: list[str]) -> tuple[DataFrame, list[str]]:
    """Left-join ``rows`` (keyed by SK_ID_CURR) to the raw values of ``fields``.

    A field missing from the feature table, or an application without a
    feature row, gives nulls, which standardise to 0.
    """
    names = dict(frame.features)
    columns = [f"m{i}" for i in range(len(fields))]
    picked = frame.df.select(F.col(KEY).alias("_k"),
                             *[(col(names[f]) if f in names else F.lit(None)).cast("double").alias(c)
                               for f, c in zip(fields, columns)])
    joined = rows.join(picked, rows[KEY] == picked["_k"], "left")
    return joined.withColumn("_present", F.col("_k").isNotNull()).drop("_k"), columns


def model_data(spark: SparkSession, tables_dir: str, seed: int = HOLDOUT_SEED,
               fields: list[str] | None = None) -> ModelData:
    """Served features of labelled applications with the holdout split."""
    frame = feature_table(spark, tables_dir)
    fields = fields or [f for f, _ in served_fields(spark, tables_dir)]
    rows, columns = served_matrix(frame, holdout_split(spark, tables_dir, seed), fields)
    return ModelData(materialize(rows), fields, columns)


_PREPARED_CACHE: dict[tuple, tuple] = {}


def prepared(spark: SparkSession, tables_dir: str, seed: int = HOLDOUT_SEED):
    """Standardiser fitted on 'train' rows plus train and test vectors (once per session)."""
    key = (spark.sparkContext.applicationId, tables_state(spark, tables_dir), seed)
    if key not in _PREPARED_CACHE:
        data = model_data(spark, tables_dir, seed)
        is_train = F.col("split") == "train"
        standardizer = data.standardizer(is_train & F.col("_present"))
        vectors = materialize(data.vectors(standardizer))
        _PREPARED_CACHE[key] = (data, standardizer, vectors.where(is_train), vectors.where(~is_train))
    return _PREPARED_CACHE[key]
