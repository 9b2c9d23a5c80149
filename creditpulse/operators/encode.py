"""Categorical encoders: first-appearance codes and named 0/1 indicators.

Vocabularies are learned in one distributed pass (``distinct`` over an
unpivot of all string columns) and the small result is turned into literal
expressions, so encoding itself is a projection with no join or shuffle.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.functions.columns import col
from creditpulse.operators.aggregate import distinct_values
from creditpulse.operators.ordered import rank_within
from creditpulse.session import materialize

NAN_LEVEL = "nan"


def string_columns(df: DataFrame, exclude: set[str] | None = None) -> list[str]:
    exclude = exclude or set()
    return [f.name for f in df.schema.fields
            if f.dataType.simpleString() == "string" and f.name not in exclude]


def numeric_columns(df: DataFrame, exclude: set[str] | None = None) -> list[str]:
    exclude = exclude or set()
    kinds = ("tinyint", "smallint", "int", "bigint", "float", "double", "boolean")
    return [f.name for f in df.schema.fields
            if (f.dataType.simpleString() in kinds or f.dataType.simpleString().startswith("decimal"))
            and f.name not in exclude]


def _first_rows(df: DataFrame, columns: list[str], order: Column) -> DataFrame:
    """``c, v, o``: the first position in ``order`` of every value of every column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), col(c).cast("string").alias("v"),
                               order.alias("o")) for c in columns])
    return (df.select(F.inline(pairs)).where(F.col("v").isNotNull())
            .groupBy("c", "v").agg(F.min("o").alias("o")))


def factorize(df: DataFrame, columns: list[str], order: Column, missing: int = -1) -> DataFrame:
    """``df`` with each column's values coded 0, 1, 2... by their first row in ``order``; null gives ``missing``.

    The codes stay on the cluster and are joined, so a column can have any number of values.
    """
    codes = materialize(rank_within(_first_rows(df, columns, order), ["c"], ["o"], "code"))
    for column in columns:
        levels = codes.where(F.col("c") == column).select(F.col("v").alias("_level"), F.col("code").alias("_code"))
        df = (df.join(levels, col(column).cast("string") == F.col("_level"), "left")
              .withColumn(column, F.coalesce(F.col("_code"), F.lit(missing)).cast("int")).drop("_level", "_code"))
    return df


def first_appearance_codes(df: DataFrame, columns: list[str], order: Column) -> dict[str, dict[str, int]]:
    """Code each column's values 0, 1, 2... by their first row in ``order``.

    For encodings whose values become column names; :func:`factorize` codes columns
    without taking their values to the driver.
    """
    if not columns:
        return {}
    rows = _first_rows(df, columns, order).collect()
    codes: dict[str, dict[str, int]] = {c: {} for c in columns}
    for c in columns:
        ranked = sorted((r for r in rows if r["c"] == c), key=lambda r: r["o"])
        codes[c] = {r["v"]: i for i, r in enumerate(ranked)}
    return codes


def code_column(column: str, codes: dict[str, int], missing: int = -1) -> Column:
    """Map values through ``codes``; null (or an unknown value) gives ``missing``."""
    if not codes:
        return F.lit(missing)
    mapping = F.create_map(*[x for v, code in codes.items() for x in (F.lit(v), F.lit(code))])
    return F.coalesce(mapping[col(column).cast("string")], F.lit(missing))


def indicator(column: str, value: str | None) -> Column:
    """1 when the column equals ``value`` exactly (``None``: is null), else 0."""
    c = col(column)
    if value is None:
        return F.when(c.isNull(), 1).otherwise(0)
    return F.when(c == F.lit(value), 1).otherwise(0)


def dummy_expressions(vocab: dict[str, list[str]], with_nan: bool) -> list[tuple[str, Column]]:
    """``COLUMN_value`` indicators for every level, plus ``COLUMN_nan``."""
    out = []
    for column, levels in vocab.items():
        out.extend((f"{column}_{v}", indicator(column, v)) for v in levels)
        if with_nan:
            out.append((f"{column}_{NAN_LEVEL}", indicator(column, None)))
    return out


class OneHotVocabulary:
    """Fitted one-hot encoder with a stored vocabulary.

    ``fit`` learns the set of values per column (a null counting as the level
    ``nan``); ``transform`` emits exactly one indicator per fitted level and
    nothing else, so unseen values encode as all zeros and the output schema
    never depends on the data being encoded.
    """

    def __init__(self, vocab: dict[str, list[str]]):
        self.vocab = vocab

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str]) -> OneHotVocabulary:
        seen = distinct_values(df, columns)
        has_null = df.select(*[F.max(col(c).isNull().cast("int")).alias(f"n{i}")
                               for i, c in enumerate(columns)]).first()
        vocab = {}
        for i, c in enumerate(columns):
            levels = set(seen.get(c, []))
            if has_null[f"n{i}"]:
                levels.add(NAN_LEVEL)
            vocab[c] = sorted(levels)
        return cls(vocab)

    def expressions(self) -> list[tuple[str, Column]]:
        out = []
        for column, levels in self.vocab.items():
            value = F.coalesce(col(column).cast("string"), F.lit(NAN_LEVEL))
            out.extend((f"{column}_{v}", F.when(value == F.lit(v), 1).otherwise(0)) for v in levels)
        return out

    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> None:
        rows = [(c, json.dumps(levels)) for c, levels in self.vocab.items()]
        spark.createDataFrame(rows, "column STRING, levels STRING").coalesce(1).write.mode(
            "overwrite" if overwrite else "errorifexists").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OneHotVocabulary:
        rows = spark.read.schema("column STRING, levels STRING").json(path).collect()
        return cls({r["column"]: json.loads(r["levels"]) for r in rows})
