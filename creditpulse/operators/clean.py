"""Cleaning and type narrowing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpulse.functions.columns import clip, col, finite_or_null

LOWER_BOUND = -1e10
UPPER_BOUND = 1e10


def clean_infinity(c: F.Column, lower: float = LOWER_BOUND, upper: float = UPPER_BOUND) -> F.Column:
    """Infinities become null first, then values are clipped; nulls stay null."""
    return clip(finite_or_null(c.cast("double")), lower, upper)


def clean_columns(df: DataFrame, columns: list[str], lower: float = LOWER_BOUND,
                  upper: float = UPPER_BOUND) -> DataFrame:
    """Apply :func:`clean_infinity` to ``columns`` in one projection."""
    targets = set(columns)
    return df.select(*[clean_infinity(col(f.name), lower, upper).alias(f.name) if f.name in targets
                       else col(f.name) for f in df.schema.fields])


# Narrow integer types in order, with their ranges; a column fits when its
# observed range lies strictly inside.
INTEGER_RANGES = [
    ("tinyint", -128, 127),
    ("smallint", -32768, 32767),
    ("int", -2147483648, 2147483647),
]
FLOAT_MAX = 3.4028235e38
_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_FLOAT_TYPES = {"float", "double"}


def narrowest_type(type_in: str, lo: float | None, hi: float | None) -> str:
    """The narrowest type whose range strictly contains ``[lo, hi]``."""
    if lo is None or hi is None:
        return type_in
    if type_in in _INTEGER_TYPES:
        for name, tmin, tmax in INTEGER_RANGES:
            if tmin < lo and hi < tmax:
                return name
        return "bigint"
    if type_in in _FLOAT_TYPES:
        return "float" if (-FLOAT_MAX < lo and hi < FLOAT_MAX) else "double"
    return type_in


def downcast_plan(df: DataFrame) -> DataFrame:
    """Per numeric column: ``column, type_in, type_out, min_value, max_value``.

    One aggregation computes every column's minimum and maximum; the type
    choice runs on that single summary row.
    """
    numeric = [f for f in df.schema.fields if f.dataType.simpleString() in _INTEGER_TYPES | _FLOAT_TYPES]
    if not numeric:
        return df.sparkSession.createDataFrame([], "column STRING, type_in STRING, type_out STRING, "
                                                   "min_value DOUBLE, max_value DOUBLE")
    finite = [F.when(~F.isnan(col(f.name).cast("double")), col(f.name).cast("double")) for f in numeric]
    summary = df.agg(*[F.min(x).alias(f"lo{i}") for i, x in enumerate(finite)],
                     *[F.max(x).alias(f"hi{i}") for i, x in enumerate(finite)])
    rows = []
    for i, f in enumerate(numeric):
        t = f.dataType.simpleString()
        lo, hi = F.col(f"lo{i}"), F.col(f"hi{i}")
        chosen = F.lit(t)
        if t in _INTEGER_TYPES:
            chosen = F.lit("bigint")
            for name, tmin, tmax in reversed(INTEGER_RANGES):
                chosen = F.when((F.lit(float(tmin)) < lo) & (hi < F.lit(float(tmax))), F.lit(name)).otherwise(chosen)
        else:
            chosen = F.when((F.lit(-FLOAT_MAX) < lo) & (hi < F.lit(FLOAT_MAX)), F.lit("float")).otherwise(F.lit(t))
        chosen = F.when(lo.isNull() | hi.isNull(), F.lit(t)).otherwise(chosen)
        rows.append(F.struct(F.lit(f.name).alias("column"), F.lit(t).alias("type_in"), chosen.alias("type_out"),
                             lo.alias("min_value"), hi.alias("max_value")))
    return summary.select(F.inline(F.array(*rows)))


def apply_downcast(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Cast columns to the types chosen by :func:`downcast_plan`."""
    types = {r["column"]: r["type_out"] for r in plan.collect()}
    return df.select(*[col(c).cast(types[c]).alias(c) if c in types else col(c) for c in df.columns])
