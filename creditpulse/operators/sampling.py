"""Seeded, exact-size samplers that do not depend on partitioning.

Every row gets a pseudo-random order key ``xxhash64(seed, key)`` (ties
broken by the key itself). Ranking by that key inside a group is a
distributed running count (:func:`rank_within`), so a split is exact in
size, reproducible for the same seed and input whatever the partitioning,
and never sorts a whole class in one task. Quotas are computed from the
per-group counts, the only data that reach the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditpulse.functions.columns import col
from creditpulse.operators.ordered import rank_within

_HASH = "_h"


def with_hash(df: DataFrame, key: str, seed: int) -> DataFrame:
    return df.withColumn(_HASH, F.xxhash64(F.lit(int(seed)), col(key)))


def ranked(df: DataFrame, key: str, seed: int, group: list[str]) -> DataFrame:
    """Add ``_rank``: 0-based position in seeded random order within ``group``."""
    return rank_within(with_hash(df, key, seed), group, [_HASH, key], name="_rank").drop(_HASH)


def _group_counts(df: DataFrame, group: str) -> dict:
    return {r[group]: r["n"] for r in df.groupBy(group).agg(F.count(F.lit(1)).alias("n")).collect()}


def half_split(df: DataFrame, key: str, seed: int = 42, first: str = "reference",
               second: str = "current") -> DataFrame:
    """``part``: exactly floor(n/2) rows ``first`` and ceil(n/2) ``second``."""
    n = df.count()
    out = ranked(df, key, seed, [])
    return out.withColumn("part", F.when(F.col("_rank") < n // 2, first).otherwise(second)).drop("_rank")


def stratified_quotas(counts: dict, share: Fraction) -> dict:
    """Per-group test sizes: ceil(share * n) in total, each within 1 of share * n_g.

    Largest-remainder rounding in exact rational arithmetic.
    """
    total = sum(counts.values())
    target = math.ceil(share * total)
    exact = {g: share * n for g, n in counts.items()}
    quotas = {g: math.floor(v) for g, v in exact.items()}
    extra = target - sum(quotas.values())
    order = sorted(counts, key=lambda g: (-(exact[g] - quotas[g]), str(g)))
    for g in order[:extra]:
        quotas[g] += 1
    return quotas


def stratified_split(df: DataFrame, key: str, label: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """``split``: 'test' for a stratified random ``test_share`` of rows, else 'train'."""
    share = Fraction(str(test_share))
    quotas = stratified_quotas(_group_counts(df, label), share)
    quota = F.create_map(*[x for g, q in quotas.items() for x in (F.lit(g), F.lit(q))])
    out = ranked(df, key, seed, [label])
    return (out.withColumn("split", F.when(F.col("_rank") < quota[col(label)], "test").otherwise("train"))
            .drop("_rank"))


def kfold_assign(df: DataFrame, key: str, label: str | None = None, k: int = 5, stratified: bool = True,
                 seed: int = 42) -> DataFrame:
    """``fold`` in 0..k-1; sizes differ by at most one (within each label if stratified)."""
    group = [label] if stratified and label else []
    out = ranked(df, key, seed, group)
    return out.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_rank")


def undersample(df: DataFrame, key: str, label: str, seed: int = 42, ratio: float = 1.0) -> DataFrame:
    """Keep every minority row and ``ratio`` times as many random majority rows.

    ``key`` must be unique. Only keys are put in random order; the rows themselves are then filtered in place, by the
    hash and key at which each larger class ends.
    """
    counts = _group_counts(df, label)
    if len(counts) < 2:
        return df
    minority = min(counts, key=lambda g: (counts[g], -int(g)))
    keep = min(math.floor(counts[minority] * ratio), max(n for g, n in counts.items() if g != minority))
    if keep == 0:
        return df.where(col(label) == F.lit(minority))
    keys = with_hash(df.where(col(label) != F.lit(minority)).select(key, label), key, seed)
    lasts = rank_within(keys, [label], [_HASH, key], name="_rank").where(F.col("_rank") == keep - 1).collect()
    rows, left_out = with_hash(df, key, seed), F.lit(False)
    for last in lasts:
        after = (F.col(_HASH) > last[_HASH]) | ((F.col(_HASH) == last[_HASH]) & (col(key) > last[key]))
        left_out = left_out | ((col(label) == last[label]) & after)
    return rows.where(~left_out).drop(_HASH)


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """``(label, count, weight)`` with weight = n / (classes * count)."""
    counts = df.groupBy(col(label)).agg(F.count(F.lit(1)).alias("count"))
    every = Window.partitionBy()  # one row per class: a tiny frame
    n = F.sum("count").over(every)
    c = F.count(F.lit(1)).over(every)
    return counts.select(col(label), "count", (n / (c * F.col("count"))).alias("weight"))
