"""Aggregates that can be continued: statistics kept per key, to which later rows are added without the earlier ones.

A state has one row per key: the number of rows, for every numeric column a struct of count, sum, mean, squared
deviations, minimum and maximum, for every category column the rows of each category, and for columns whose different
values are counted those values. Two states are merged by a join on the key. The features made from a state equal those
that :mod:`creditpulse.operators.aggregate` computes from all rows, up to rounding.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditpulse.functions.columns import NEG_INF, POS_INF, col, nan_to_null
from creditpulse.operators.aggregate import AggSpec, distinct_values
from creditpulse.operators.features import FeatureFrame, select_features

ROWS = "rows"


@dataclass(frozen=True)
class RollupSpec:
    """What is kept of a history table, and which features it gives."""

    key: str
    prefix: str | None
    numeric: AggSpec
    categories: tuple[str, ...]
    category_stats: tuple[str, ...] = ("mean",)  # of each category's 0/1 indicator
    count_name: str | None = None

    @property
    def measured(self) -> list[str]:
        return [c for c, fns in self.numeric.items() if set(fns) - {"size", "nunique"}]

    @property
    def counted(self) -> list[str]:
        return [c for c, fns in self.numeric.items() if "nunique" in fns]

    def name(self, rest: str) -> str:
        return f"{self.prefix}_{rest}" if self.prefix else rest


def rollup_state(rows: DataFrame, spec: RollupSpec) -> DataFrame:
    """The state of ``rows``: one scan and one shuffle, after a small pass for the categories."""
    aggregates = [F.count(F.lit(1)).alias(ROWS)]
    for c in spec.measured:
        x = col(c).cast("double")
        aggregates.append(F.struct(
            F.count(x).alias("n"), F.coalesce(F.sum(x), F.lit(0.0)).alias("sum"), F.avg(x).alias("mean"),
            (F.var_pop(x) * F.count(x)).alias("m2"), F.min(x).alias("low"), F.max(x).alias("high")).alias(f"s_{c}"))
    for c, levels in distinct_values(rows, list(spec.categories)).items():
        names = F.array(*map(F.lit, levels)).cast("array<string>")
        counts = F.array(*[F.count_if(col(c) == v) for v in levels]).cast("array<bigint>")
        aggregates.append(F.map_filter(F.map_from_arrays(names, counts), lambda _, n: n > 0).alias(f"c_{c}"))
    aggregates += [F.collect_set(col(c).cast("double")).alias(f"d_{c}") for c in spec.counted]
    return rows.where(col(spec.key).isNotNull()).groupBy(spec.key).agg(*aggregates)


def _merged_numbers(a: Column, b: Column) -> Column:
    na, nb = F.coalesce(a["n"], F.lit(0)), F.coalesce(b["n"], F.lit(0))
    step = b["mean"] - a["mean"]

    def either(both: Column, field: str) -> Column:
        return F.when(na == 0, b[field]).when(nb == 0, a[field]).otherwise(both)

    return F.struct(
        (na + nb).alias("n"), (F.coalesce(a["sum"], F.lit(0.0)) + F.coalesce(b["sum"], F.lit(0.0))).alias("sum"),
        either(a["mean"] + step * nb / (na + nb), "mean").alias("mean"),
        either(a["m2"] + b["m2"] + step * step * na * nb / (na + nb), "m2").alias("m2"),
        F.least(a["low"], b["low"]).alias("low"), F.greatest(a["high"], b["high"]).alias("high"))


def merged_state(state: DataFrame, more: DataFrame, spec: RollupSpec) -> DataFrame:
    """The state of the rows of both."""
    one, other = state.alias("a"), more.alias("b")

    def both(name: str) -> tuple[Column, Column]:
        return F.col(f"a.`{name}`"), F.col(f"b.`{name}`")

    def counts(name: str) -> Column:
        a, b = (F.coalesce(c, F.create_map().cast("map<string,bigint>")) for c in both(name))
        return F.map_zip_with(a, b, lambda _, x, y: F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0)))

    def sets(name: str) -> Column:
        a, b = (F.coalesce(c, F.array().cast("array<double>")) for c in both(name))
        return F.array_union(a, b)

    rows = [F.coalesce(c, F.lit(0)) for c in both(ROWS)]
    return one.join(other, F.col(f"a.{spec.key}") == F.col(f"b.{spec.key}"), "full").select(
        F.coalesce(*both(spec.key)).alias(spec.key), (rows[0] + rows[1]).alias(ROWS),
        *[_merged_numbers(*both(f"s_{c}")).alias(f"s_{c}") for c in spec.measured],
        *[counts(f"c_{c}").alias(f"c_{c}") for c in spec.categories],
        *[sets(f"d_{c}").alias(f"d_{c}") for c in spec.counted])


def _of_numbers(fn: str, s: Column) -> Column:
    finite = (s["sum"] < POS_INF) & (s["sum"] > NEG_INF)
    return {"min": s["low"], "max": s["high"], "sum": nan_to_null(s["sum"]),
            "mean": F.when(s["n"] > 0, nan_to_null(s["sum"] / s["n"])),
            "var": F.when((s["n"] > 1) & finite, nan_to_null(s["m2"] / (s["n"] - 1)))}[fn]


def _of_indicator(fn: str, n: Column, rows: Column) -> Column:
    """A statistic of a column with ``n`` ones among ``rows`` zeros and ones."""
    return {"min": F.when(n == rows, 1.0).otherwise(0.0), "max": F.when(n > 0, 1.0).otherwise(0.0),
            "sum": n.cast("double"), "mean": n / rows, "var": F.when(rows > 1, n * (rows - n) / rows / (rows - 1))}[fn]


def state_features(state: DataFrame, spec: RollupSpec, prefix: str) -> FeatureFrame:
    """The features of every key, with a column for each category that the state has seen."""
    rows, named = F.col(ROWS), []
    for c, fns in spec.numeric.items():
        for fn in fns:
            value = {"size": rows, "nunique": F.size(f"d_{c}") if fn == "nunique" else None}.get(fn)
            named.append((spec.name(f"{c}_{fn.upper()}"), _of_numbers(fn, F.col(f"s_{c}")) if value is None else value))
    for c in spec.categories:
        held = F.col(f"c_{c}")
        levels = sorted(r[0] for r in state.select(F.explode(F.map_keys(held))).distinct().collect())
        counts = {v: F.coalesce(F.try_element_at(held, F.lit(v)), F.lit(0)) for v in levels}
        counts["nan"] = rows - F.aggregate(F.map_values(held), F.lit(0).cast("bigint"), lambda total, n: total + n)
        named += [(spec.name(f"{c}_{v}_{fn.upper()}"), _of_indicator(fn, n, rows))
                  for v, n in counts.items() for fn in spec.category_stats]
    if spec.count_name:
        named.append((spec.count_name, rows))
    return select_features(state, [spec.key], named, prefix)
