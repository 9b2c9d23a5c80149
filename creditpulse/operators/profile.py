"""Column profiles: exact and sketch-based summaries of every column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpulse.functions.columns import col

_TEXT = "string"


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, missing, distinct, and min/max/mean/sample std for numbers.

    All columns are unpivoted into one ``(column, num, txt)`` table and
    profiled by a single ``groupBy(column)``.
    """
    structs = []
    for f in df.schema.fields:
        is_text = f.dataType.simpleString() == _TEXT
        num = F.lit(None).cast("double") if is_text else col(f.name).cast("double")
        txt = col(f.name) if is_text else F.lit(None).cast("string")
        structs.append(F.struct(F.lit(f.name).alias("column"),
                                F.lit("categorical" if is_text else "numeric").alias("kind"),
                                num.alias("num"), txt.alias("txt")))
    long = df.select(F.inline(F.array(*structs)))
    value = F.coalesce(F.col("txt"), F.col("num").cast("string"))
    numeric = F.col("kind") == "numeric"
    return (long.groupBy("column", "kind")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.count_if(value.isNull()).alias("missing"),
                 F.count_distinct(value).alias("distinct"),
                 F.min("num").alias("min_value"), F.max("num").alias("max_value"),
                 F.avg("num").alias("mean"), F.stddev_samp("num").alias("std"))
            .select("column", "kind", "count", "missing", "distinct",
                    *[F.when(numeric, F.col(c)).alias(c) for c in ("min_value", "max_value", "mean", "std")]))


def approx_column_profile(df: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                          accuracy: int = 10_000, rsd: float = 0.01) -> DataFrame:
    """Per numeric column: exact count and missing, HyperLogLog++ distinct
    count (relative standard deviation ``rsd``) and Greenwald-Khanna
    quantiles (rank error at most ``1 / accuracy`` of the count).

    Every statistic is a mergeable sketch, so the whole profile is one
    aggregation with partial aggregation and no sort.
    """
    numeric = [f.name for f in df.schema.fields if f.dataType.simpleString() != _TEXT]
    structs = [F.struct(F.lit(c).alias("column"), col(c).cast("double").alias("x")) for c in numeric]
    long = df.select(F.inline(F.array(*structs)))
    x = F.when(~F.isnan("x"), F.col("x"))
    q = F.percentile_approx(x, list(quantiles), accuracy)
    names = [f"p{int(round(p * 100))}" for p in quantiles]
    out = (long.groupBy("column")
           .agg(F.count(F.lit(1)).alias("count"), F.count_if(F.col("x").isNull()).alias("missing"),
                F.approx_count_distinct(x, rsd).alias("distinct_approx"), q.alias("q")))
    return out.select("column", "count", "missing", "distinct_approx",
                      *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
