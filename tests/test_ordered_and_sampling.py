"""Distributed running totals and the seeded exact-size samplers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from creditpulse.operators import sampling
from creditpulse.operators.ordered import rank_within, running_totals
from creditpulse.sources.tables import read_table


def test_running_totals_match_pandas_for_any_slicing(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 500), "x": rng.permutation(500).astype(float),
                        "w": rng.integers(1, 5, 500)})
    df = spark.createDataFrame(pdf)
    expected = pdf.sort_values(["g", "x"]).assign(cum=lambda d: d.groupby("g")["w"].cumsum(),
                                                  nxt=lambda d: d.groupby("g")["x"].shift(-1))
    for slices in (1, 3, 11):
        got = running_totals(df, ["g"], ["x"], ["w"], next_of="x", num_slices=slices).toPandas()
        got = got.sort_values(["g", "x"]).reset_index(drop=True)
        assert got["cum_w"].tolist() == expected["cum"].tolist()
        assert got["next_x"].fillna(-1).tolist() == expected["nxt"].fillna(-1).tolist()


def test_rank_within_without_groups(spark):
    df = spark.range(0, 200).withColumn("o", (F.col("id") * 37) % 200)
    ranks = {r["id"]: r["rank"] for r in rank_within(df, [], ["o"]).collect()}
    assert sorted(ranks.values()) == list(range(200))
    assert all(ranks[i] == (i * 37) % 200 for i in range(200))


def _train(spark, sf001):
    return read_table(spark, sf001, "application_train").select("SK_ID_CURR", "TARGET")


def test_stratified_split_sizes_and_reproducibility(spark, sf001):
    train = _train(spark, sf001)
    n = train.count()
    a = sampling.stratified_split(train, "SK_ID_CURR", "TARGET", 0.2, seed=42)
    b = sampling.stratified_split(train.repartition(7), "SK_ID_CURR", "TARGET", 0.2, seed=42)
    sa = {r["SK_ID_CURR"]: r["split"] for r in a.collect()}
    assert sa == {r["SK_ID_CURR"]: r["split"] for r in b.collect()}
    assert sum(v == "test" for v in sa.values()) == math.ceil(0.2 * n - 1e-9)
    for t, n_t in [(r["TARGET"], r["count"]) for r in train.groupBy("TARGET").count().collect()]:
        k = a.where((F.col("TARGET") == t) & (F.col("split") == "test")).count()
        assert abs(k - 0.2 * n_t) < 1
    c = sampling.stratified_split(train, "SK_ID_CURR", "TARGET", 0.2, seed=7)
    assert {r["SK_ID_CURR"]: r["split"] for r in c.collect()} != sa


def test_half_split_kfold_undersample_weights(spark, sf001):
    train = _train(spark, sf001)
    n = train.count()
    parts = sampling.half_split(train, "SK_ID_CURR", 42).groupBy("part").count().collect()
    assert {r["part"]: r["count"] for r in parts} == {"reference": n // 2, "current": n - n // 2}
    folds = sampling.kfold_assign(train, "SK_ID_CURR", "TARGET", 5, True, 42)
    sizes = folds.groupBy("TARGET", "fold").count().toPandas()
    for _, g in sizes.groupby("TARGET"):
        assert g["count"].max() - g["count"].min() <= 1 and len(g) == 5
    plain = sampling.kfold_assign(train, "SK_ID_CURR", None, 10, False, 42).groupBy("fold").count().toPandas()
    assert plain["count"].max() - plain["count"].min() <= 1
    under = sampling.undersample(train, "SK_ID_CURR", "TARGET", 42)
    counts = {r["TARGET"]: r["count"] for r in under.groupBy("TARGET").count().collect()}
    assert counts[0] == counts[1] == train.where("TARGET = 1").count()
    assert under.select("SK_ID_CURR").distinct().count() == under.count()
    w = {r["TARGET"]: r["count"] * r["weight"] for r in sampling.class_weights(train, "TARGET").collect()}
    assert math.isclose(w[0], w[1]) and math.isclose(w[0], n / 2)
