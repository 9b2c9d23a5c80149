"""Imputers: iterative regression recovers a planted relation; mean / mode rules."""

from __future__ import annotations

import numpy as np
import pandas as pd

from creditpulse.operators.impute import iterative_impute
from creditpulse.operators.preprocess import FeatureStandardizer, fit_modes


def test_iterative_imputation_recovers_linear_relation(spark):
    rng = np.random.default_rng(0)
    x, z = rng.normal(size=300), rng.normal(size=300)
    pdf = pd.DataFrame({"k": range(300), "x": x, "y": 2 * x + 1, "z": z})
    pdf.loc[::7, "y"] = np.nan
    out = iterative_impute(spark.createDataFrame(pdf), "k", ["x", "y", "z"], rounds=5, ridge=1e-6)
    got = out.toPandas().sort_values("k")["y"].to_numpy()
    assert np.abs(got - (2 * x + 1)).max() < 1e-6


def test_modes_break_ties_by_smallest_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), ("c",)], "v string")
    assert fit_modes(df, ["v"]) == {"v": "a"}
    empty = spark.createDataFrame([(None,)], "v string")
    assert fit_modes(empty, ["v"]) == {"v": None}


def test_standardizer_imputes_then_scales(spark):
    rows = [(1, "f", 1.0), (2, "f", 3.0), (3, "f", None), (4, "f", float("inf")),
            (1, "g", 5.0), (2, "g", 5.0), (1, "h", None)]
    long = spark.createDataFrame(rows, "k int, feature string, value double")
    model = FeatureStandardizer.fit(long)
    out = {(r.k, r.feature): r.value for r in model.transform_long(long).collect()}
    # f: mean 2 over {1, 3}; the imputed column {1, 3, 2, 2} has population deviation sqrt(0.5)
    assert np.isclose(out[(1, "f")], -1 / np.sqrt(0.5)) and out[(3, "f")] == 0.0 and out[(4, "f")] == 0.0
    assert out[(1, "g")] == 0.0 and out[(1, "h")] == 0.0
    values = np.array([out[(k, "f")] for k in (1, 2, 3, 4)])
    assert np.isclose(values.mean(), 0.0) and np.isclose(values.std(), 1.0)


def test_iterative_imputation_equals_regressions_on_rows(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 4)) @ rng.normal(size=(4, 4)) * [1, 10, 0.1, 3] + [0, 50, 1, -2]
    gone = rng.random(x.shape) < [0.0, 0.1, 0.3, 0.5]
    pdf = pd.DataFrame(np.where(gone, np.nan, x), columns=list("abcd")).assign(k=range(400), e=np.nan)
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "a double, b double, c double, d double, k int, e double")
    got = iterative_impute(df, "k", list("abcde"), rounds=3, ridge=2.0).toPandas().sort_values("k")
    z = np.where(gone, np.nan, x)
    mean, std = np.nanmean(z, 0), np.nanstd(z, 0)
    z = np.nan_to_num((z - mean) / std)
    for _ in range(3):
        for j in (1, 2, 3):
            others = np.column_stack([np.ones(400), np.delete(z, j, 1)])
            has = ~gone[:, j]
            penalty = np.diag([0.0, 2.0, 2.0, 2.0])
            weights = np.linalg.solve(others[has].T @ others[has] + penalty, others[has].T @ z[has, j])
            z[~has, j] = others[~has] @ weights
    assert np.allclose(got[list("abcd")], z * std + mean, atol=1e-9) and (got["e"] == 0).all()
    assert iterative_impute(df.limit(0), "k", ["a", "b"]).count() == 0
