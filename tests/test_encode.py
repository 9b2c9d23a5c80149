"""Encoders: named one-hot, fitted vocabulary, first-appearance codes, type narrowing."""

from __future__ import annotations

from pyspark.sql import functions as F

from creditpulse.operators.aggregate import distinct_values
from creditpulse.operators.clean import downcast_plan
from creditpulse.operators.encode import (OneHotVocabulary, code_column, dummy_expressions,
                                          factorize, first_appearance_codes)


def test_one_hot_with_missing_indicator(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",)], "col1 string")
    named = dummy_expressions(distinct_values(df, ["col1"]), with_nan=True)
    rows = df.select(*[e.alias(n) for n, e in named]).collect()
    assert [n for n, _ in named] == ["col1_a", "col1_b", "col1_nan"]
    assert [tuple(r) for r in rows] == [(1, 0, 0), (0, 1, 0), (1, 0, 0)]


def test_category_text_is_kept_verbatim(spark):
    df = spark.createDataFrame([("Retail: type 4",), ("Retail: type 4 ",), ("self-employed",), ("Self-employed",),
                                ("a.b `c`",), (None,)], "t string")
    vocab = distinct_values(df, ["t"])["t"]
    assert vocab == sorted(["Retail: type 4", "Retail: type 4 ", "self-employed", "Self-employed", "a.b `c`"])


def test_fitted_vocabulary_ignores_unseen_values(spark):
    train = spark.createDataFrame([("x",), (None,), ("y",)], "c string")
    test = spark.createDataFrame([("x",), ("z",), (None,)], "c string")
    enc = OneHotVocabulary.fit(train, ["c"])
    assert enc.vocab == {"c": ["nan", "x", "y"]}
    rows = test.select(*[e.alias(n) for n, e in enc.expressions()]).collect()
    assert [tuple(r) for r in rows] == [(0, 1, 0), (0, 0, 0), (1, 0, 0)]


def test_first_appearance_codes(spark):
    df = spark.createDataFrame([(0, "M"), (1, None), (2, "F"), (3, "M"), (4, "XX")], "pos int, g string")
    codes = first_appearance_codes(df, ["g"], F.col("pos"))
    assert codes == {"g": {"M": 0, "F": 1, "XX": 2}}
    got = [r[0] for r in df.orderBy("pos").select(code_column("g", codes["g"])).collect()]
    assert got == [0, -1, 1, 0, 2]


def test_downcast_uses_strict_bounds(spark):
    df = spark.createDataFrame([(1, 1.0, 126, 127), (4, 4.0, -5, 0)], "a bigint, b double, c bigint, d bigint")
    plan = {r["column"]: r["type_out"] for r in downcast_plan(df).collect()}
    assert plan == {"a": "tinyint", "b": "float", "c": "tinyint", "d": "smallint"}


def test_factorize_takes_any_number_of_values(spark):
    df = spark.range(25_000).select("id", F.when(F.col("id") != 7, (24_999 - F.col("id")).cast("string")).alias("g"))
    rows = factorize(df, ["g"], F.col("id")).collect()
    assert {r["id"]: r["g"] for r in rows} == {i: -1 if i == 7 else i - (i > 7) for i in range(25_000)}
