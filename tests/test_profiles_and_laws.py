"""Profiles within their stated error bounds, and encoding / model laws."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from creditpulse.operators import models
from creditpulse.operators.preprocess import FeatureStandardizer
from creditpulse.plans import feature_jobs
from creditpulse.plans.training import TrainedModel


def test_approx_profile_bounds(spark, sf001):
    pdf = pd.read_parquet(os.path.join(sf001, "installments_payments.parquet"))
    got = {r["column"]: r for r in feature_jobs.approx_column_profile(spark, sf001).collect()}
    assert set(got) == set(pdf.columns)
    for column in pdf.columns:
        values = np.sort(pdf[column].dropna().to_numpy(dtype=float))
        row = got[column]
        assert row["count"] == len(pdf) and row["missing"] == int(pdf[column].isna().sum())
        exact = len(np.unique(values))
        assert abs(row["distinct_approx"] - exact) <= 0.1 * exact
        n = len(values)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            lo = np.searchsorted(values, row[name], side="left")
            hi = np.searchsorted(values, row[name], side="right") - 1
            target = q * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi


def test_column_profile_matches_pandas(spark, sf001):
    pdf = pd.read_parquet(os.path.join(sf001, "application_train.parquet"))
    got = {r["column"]: r for r in feature_jobs.column_profile(spark, sf001).collect()}
    assert set(got) == set(pdf.columns)
    for column in ["AMT_INCOME_TOTAL", "EXT_SOURCE_1", "OCCUPATION_TYPE", "FLAG_DOCUMENT_2", "TARGET"]:
        s, row = pdf[column], got[column]
        assert row["count"] == len(s) and row["missing"] == int(s.isna().sum())
        assert row["distinct"] == s.nunique(dropna=True)
        if s.dtype == object:
            assert row["kind"] == "categorical" and row["mean"] is None
        else:
            assert row["kind"] == "numeric"
            assert np.isclose(row["mean"], s.mean()) and np.isclose(row["std"], s.std(ddof=1))
            assert row["min_value"] == s.min() and row["max_value"] == s.max()


def test_one_hot_indicators_sum_to_one(spark, sf001):
    long = feature_jobs.one_hot_dummies(spark, sf001)
    column = F.regexp_extract("feature", r"^(CREDIT_ACTIVE|CREDIT_CURRENCY|CREDIT_TYPE)_", 1)
    sums = long.groupBy("SK_ID_BUREAU", column.alias("c")).agg(F.sum("value").alias("s"))
    assert {r["s"] for r in sums.select("s").distinct().collect()} == {1}
    names = {r["feature"] for r in long.select("feature").distinct().collect()}
    assert {"CREDIT_ACTIVE_nan", "CREDIT_CURRENCY_nan", "CREDIT_TYPE_nan"} <= names


def test_factorize_first_row_is_zero(spark, sf001):
    codes = feature_jobs.factorize_flags(spark, sf001)
    first = pd.read_parquet(os.path.join(sf001, "application_train.parquet")).iloc[0]
    row = codes.where(F.col("SK_ID_CURR") == int(first["SK_ID_CURR"])).first()
    assert first["CODE_GENDER"] != "XNA"
    for c in ["CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY"]:
        assert row[c] == (0 if pd.notna(first[c]) else -1)
    assert codes.where(F.col("CODE_GENDER") < -1).count() == 0


def test_trained_model_round_trip(spark, tmp_path):
    rows = [(i, float(i % 7) - 3, float(i % 5) - 2, float((i % 7) > 3)) for i in range(80)]
    df = spark.createDataFrame(rows, "SK_ID_CURR bigint, A double, B double, label double")
    data = VectorAssembler(inputCols=["A", "B"], outputCol="features").transform(df)
    forest = models.fit_forest(models.LearningRows.prepare(data), models.ForestParams(num_trees=6, max_depth=3))
    trained = TrainedModel("forest", forest, FeatureStandardizer({"A": (0.0, 1.0)}), ["A", "B"])
    path = str(tmp_path / "model")
    trained.save(spark, path)
    again = TrainedModel.load(spark.newSession(), path)
    before = {r["SK_ID_CURR"]: r["probability"] for r in trained.predict(data).collect()}
    after = {r["SK_ID_CURR"]: r["probability"] for r in again.predict(data).collect()}
    assert before == after and again.fields == ["A", "B"] and again.standardizer.stats == {"A": (0.0, 1.0)}
    assert np.isclose(sum(forest.feature_importances()), 1.0)
