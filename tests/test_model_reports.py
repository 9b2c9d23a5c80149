"""Reports on a registered model and feature selection, against their definitions."""

from __future__ import annotations

import statistics

import pytest

from creditpulse.operators import models
from creditpulse.operators.models import ForestParams
from creditpulse.plans import feature_jobs, training
from creditpulse.plans import model_data as md

SMALL = ForestParams(num_trees=8, max_depth=4, min_leaf=1, min_split=2)


@pytest.fixture(scope="module")
def registered(spark, sf0001):
    data, standardizer, _, _ = md.prepared(spark, sf0001)
    forest = models.fit_forest(training.learning_rows(spark, sf0001), SMALL)
    trained = training.TrainedModel("forest", forest, standardizer, data.fields)
    training.register(spark, sf0001, trained)
    return trained


def test_importances_are_ranked_with_ties_by_name(spark, sf0001, registered):
    found = {r["feature"]: r["importance"] for r in training.feature_importance(spark, sf0001).collect()}
    assert found == dict(zip(registered.fields, registered.model.feature_importances(), strict=True))
    assert sum(found.values()) == pytest.approx(1) and min(found.values()) == 0
    for k in (3, len(found), len(found) + 5):
        ranked = [tuple(r) for r in training.rank_feature_importances(spark, sf0001, k).orderBy("rank").collect()]
        expected = sorted(found.items(), key=lambda f: (-f[1], f[0]))[:k]
        assert ranked == [(i, *f) for i, f in enumerate(expected, 1)]


def test_features_of_at_least_median_importance_are_kept_in_order(spark, sf0001):
    kept = training.select_features_median(spark, sf0001).orderBy("position").collect()
    names = md.feature_table(spark, sf0001).names
    assert [r["feature"] for r in kept] == [names[r["position"]] for r in kept]
    assert len(names) / 2 <= len(kept) <= len(names)
    if len(kept) < len(names):
        assert min(r["importance"] for r in kept) > 0


def test_served_fields_have_types_in_serving_order(spark, tmp_path):
    rows = [("B", "float64"), ("A b", "int64"), ("C", "object")]
    spark.createDataFrame(rows, "features string, type string").coalesce(1).write.parquet(
        str(tmp_path / "feature_schema.parquet"))
    found = feature_jobs.feature_schema_types(spark, str(tmp_path)).orderBy("position").collect()
    assert [tuple(r) for r in found] == [(0, "B", "float64", "double"), (1, "A b", "int64", "bigint"),
                                         (2, "C", "object", "string")]
