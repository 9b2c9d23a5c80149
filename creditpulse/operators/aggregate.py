"""Aggregation specs compiled into a single ``groupBy().agg()`` pass.

A spec maps a column to the statistics wanted for it, the shape used by the
credit roll-ups: ``{"DAYS_CREDIT": ["min", "max", "mean", "var"]}``. Output
names follow ``PREFIX_COLUMN_FUNC`` with FUNC upper-case.

Segments (for example "only active credits") are compiled as conditional
aggregates inside the same ``agg`` instead of a filter, a second
aggregation and a join: every history table is scanned and shuffled once,
and Spark's partial (map-side) aggregation collapses a hot key before the
shuffle.

Null rules, shared by all roll-ups:

- min, max, mean and var skip nulls and are null when no value remains;
- var is the sample variance (null below two values);
- sum over no value is 0; over a segment with no row it is null;
- infinities propagate; a NaN result (``inf - inf``) becomes null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditpulse.functions.columns import col, nan_to_null

AggSpec = dict[str, list[str]]


def _stat(fn: str, x: Column, cond: Column | None) -> Column:
    xc = x if cond is None else F.when(cond, x)
    if fn == "min":
        return nan_to_null(F.min(xc))
    if fn == "max":
        return nan_to_null(F.max(xc))
    if fn == "mean":
        return nan_to_null(F.avg(xc))
    if fn == "var":
        return nan_to_null(F.var_samp(xc))
    if fn == "sum":
        total = F.coalesce(nan_to_null(F.sum(xc)), F.lit(0.0))
        # A NaN sum (+inf and -inf together) is null, not 0.
        total = F.when(F.isnan(F.sum(xc)), F.lit(None).cast("double")).otherwise(total)
        if cond is None:
            return total
        return F.when(F.count_if(cond) > 0, total)
    if fn == "size":
        return F.count(F.lit(1)) if cond is None else F.count_if(cond)
    if fn == "nunique":
        return F.count_distinct(xc)
    raise ValueError(f"unknown aggregate {fn!r}")


def numeric_aggregates(spec: AggSpec, prefix: str | None, cond: Column | None = None,
                       refs: dict[str, str] | None = None) -> list[tuple[str, Column]]:
    """Named aggregate expressions for ``spec`` (optionally under ``cond``).

    ``refs`` maps a spec column name to the frame column that holds it, for
    features stored under internal names.
    """
    out = []
    refs = refs or {}
    for column, fns in spec.items():
        x = col(refs.get(column, column)).cast("double")
        for fn in fns:
            out.append((_name(prefix, f"{column}_{fn.upper()}"), _stat(fn, x, cond)))
    return out


def share_aggregates(column: str, values: Iterable[str], prefix: str,
                     with_nan: bool = True) -> list[tuple[str, Column]]:
    """Share of a group's rows in each category: the mean of its 0/1 dummy."""
    c = col(column)
    out = [(_name(prefix, f"{column}_{v}_MEAN"), F.avg(F.when(c == F.lit(v), 1.0).otherwise(0.0)))
           for v in values]
    if with_nan:
        out.append((_name(prefix, f"{column}_nan_MEAN"), F.avg(F.when(c.isNull(), 1.0).otherwise(0.0))))
    return out


def _name(prefix: str | None, rest: str) -> str:
    return f"{prefix}_{rest}" if prefix else rest


def distinct_values(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Observed non-null values of several string columns in one pass.

    The values become output column names, so they have to reach the driver; they
    are deduplicated on the cluster first.
    """
    if not columns:
        return {}
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), col(c).cast("string").alias("v")) for c in columns])
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in df.select(F.inline(pairs)).where(F.col("v").isNotNull()).distinct().collect():
        out[r["c"]].append(r["v"])
    return {c: sorted(v) for c, v in out.items()}
