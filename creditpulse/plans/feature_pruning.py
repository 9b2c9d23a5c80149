"""Features that repeat what another feature says, found by their correlation."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.functions.columns import col
from creditpulse.plans import model_data as md
from creditpulse.plans.feature_drift import fitted_preprocessing
from creditpulse.session import output_dir

Verdict = tuple[str, bool, str | None, float | None]


def keep_first(names: list[str], constant: set[str], r: np.ndarray, threshold: float) -> list[Verdict]:
    """``(feature, kept, twin, r)`` of features in order of their names.

    A feature is dropped if it is constant or if it correlates by at least ``threshold``, either way, with a kept
    feature before it: its twin.
    """
    kept: list[int] = []
    verdicts: list[Verdict] = []
    for i in sorted(range(len(names)), key=names.__getitem__):
        twin = next((j for j in kept if abs(r[i, j]) >= threshold), None)
        if names[i] in constant:
            verdicts.append((names[i], False, None, None))
        elif twin is not None:
            verdicts.append((names[i], False, names[twin], float(r[i, twin])))
        else:
            verdicts.append((names[i], True, None, None))
            kept.append(i)
    return verdicts


def redundant_feature_pruning(spark: SparkSession, tables_dir: str, threshold: float = 0.95) -> DataFrame:
    """Which features of the preprocessed labelled applications to keep; the matrix of the kept ones is written.

    Correlations come from one pass over the wide rows. The driver holds one number for each pair of features.
    """
    frame = md.feature_table(spark, tables_dir)
    standardizer, matrix = fitted_preprocessing(spark, tables_dir)
    values = [standardizer.expression(name, col(column)) for name, column in frame.features]
    vectors = frame.df.where(F.col(md.TARGET).isNotNull()).select(array_to_vector(F.array(*values)).alias("features"))
    r = Correlation.corr(vectors, "features").first()[0].toArray()
    constant = {name for name, (_, deviation) in standardizer.stats.items() if not deviation}
    verdicts = spark.createDataFrame(keep_first([name for name, _ in frame.features], constant, r, threshold),
                                     "feature STRING, kept BOOLEAN, twin STRING, r DOUBLE")
    kept = F.broadcast(verdicts.where("kept").select("feature"))  # one row for each feature
    matrix.join(kept, "feature", "left_semi").write.mode("overwrite").parquet(
        output_dir(spark, "redundant_feature_pruning", "matrix"))
    return verdicts
