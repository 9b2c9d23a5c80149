"""Null, zero-divisor and infinity rules of the column helpers and roll-up specs."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from creditpulse.functions.columns import positive_or_zero, ratio, sentinel_to_null
from creditpulse.operators.aggregate import numeric_aggregates, share_aggregates
from creditpulse.operators.clean import clean_infinity

INF = float("inf")


def test_ratio_follows_ieee_for_zero_divisors(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-2.0, 0.0), (0.0, 0.0), (None, 1.0), (1.0, None), (1.0, 4.0)],
                               "a double, b double")
    got = [r[0] for r in df.select(ratio("a", "b")).collect()]
    assert got == [INF, -INF, None, None, None, 0.25]


def test_clean_infinity_nulls_infinities_then_clips(spark):
    df = spark.createDataFrame([(1.0,), (INF,), (-INF,), (2.0,), (None,), (1e11,), (-1e11,)], "x double")
    got = [r[0] for r in df.select(clean_infinity(F.col("x"))).collect()]
    assert got == [1.0, None, None, 2.0, None, 1e10, -1e10]


def test_sentinel_and_positive_or_zero(spark):
    df = spark.createDataFrame([(365243.0,), (-5.0,), (None,), (7.0,)], "x double")
    rows = df.select(sentinel_to_null("x").alias("s"), positive_or_zero(F.col("x")).alias("p")).collect()
    assert [r.s for r in rows] == [None, -5.0, None, 7.0]
    assert [r.p for r in rows] == [365243.0, 0.0, 0.0, 7.0]


def test_roll_up_null_rules(spark):
    rows = [
        (1, "Active", None), (1, "Active", None),      # all-null group: sum 0, mean null
        (2, "Closed", 5.0),                             # one value: var null; no Active rows
        (3, "Active", INF), (3, "Active", -INF),        # inf - inf: NaN becomes null
        (4, "Active", INF), (4, "Closed", 1.0),         # inf propagates
    ]
    df = spark.createDataFrame(rows, "k int, status string, x double")
    named = numeric_aggregates({"x": ["sum", "mean", "var", "max"]}, "ALL")
    named += numeric_aggregates({"x": ["sum", "mean"]}, "ACTIVE", F.col("status") == "Active")
    named += share_aggregates("status", ["Active", "Closed"], "ALL")
    out = {r["k"]: r for r in df.groupBy("k").agg(*[e.alias(n) for n, e in named]).collect()}
    assert out[1]["ALL_x_SUM"] == 0.0 and out[1]["ALL_x_MEAN"] is None
    assert out[2]["ALL_x_VAR"] is None and out[2]["ACTIVE_x_SUM"] is None and out[2]["ACTIVE_x_MEAN"] is None
    assert out[3]["ALL_x_SUM"] is None and out[3]["ALL_x_MEAN"] is None and out[3]["ALL_x_VAR"] is None
    assert out[4]["ALL_x_SUM"] == INF and out[4]["ALL_x_MAX"] == INF and out[4]["ALL_x_VAR"] is None
    assert out[1]["ALL_status_Active_MEAN"] == 1.0 and out[4]["ALL_status_Closed_MEAN"] == 0.5
    assert out[1]["ALL_status_nan_MEAN"] == 0.0
    assert math.isclose(out[4]["ACTIVE_x_SUM"], INF)
