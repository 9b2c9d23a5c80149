"""Exact k-nearest-donor imputation without an all-pairs join.

Distance between rows ``a`` and ``b`` uses the ``q`` columns present in both:
``sqrt(m / q * sum (a_j - b_j)^2)`` for ``m`` columns in total. A row missing
column ``c`` takes the mean of ``c`` over its ``k`` nearest donors (rows with
``c`` present and a defined distance; ties by smaller key), the mean over all
its donors when it has fewer, and the column mean when it has none.

The search is blocked on a grid and grown in rounds:

- every donor is indexed under each non-empty subset ``S`` of its present
  columns, by the grid cell of its values on ``S``; donors with identical
  values on ``S`` are reduced to their ``k`` smallest keys first (they are at
  the same distance from everyone, so no others can ever be chosen), which
  also caps any hot duplicated point;
- in round ``r`` each pending row probes the cells within radius ``R_r`` of
  its values for every donor pattern it shares columns with, keeps the
  candidates within distance ``R_r`` and is finished when it has ``k`` of
  them (any closer donor would lie in a probed cell); the radius doubles for
  the rows still pending;
- once the radius spans the whole value range, every remaining row has seen
  all of its donors.

Each round is one join on (pattern, cell) plus a window per row over its
own candidates; pending rows are checkpointed between rounds.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditpulse.functions.columns import col
from creditpulse.session import checkpoint_dir, materialize


def _subsets(items: list[int]) -> list[tuple[int, ...]]:
    return [s for r in range(1, len(items) + 1) for s in itertools.combinations(items, r)]


def knn_fill(df: DataFrame, key: str, columns: list[str], target: str, k: int = 5) -> DataFrame:
    """``(key, value)``: ``target`` for every row, missing entries filled from donors."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    m = len(columns)
    others = [c for c in columns if c != target]
    idx = list(range(len(others)))
    base = df.select(col(key).alias("k"), col(target).cast("double").alias("y"),
                     *[col(c).cast("double").alias(f"x{i}") for i, c in enumerate(others)])
    present = [F.col(f"x{i}").isNotNull() for i in idx]
    mask = sum((F.when(p, 1 << i).otherwise(0) for i, p in enumerate(present)), F.lit(0))
    base = base.withColumn("mask", mask)
    stats = base.agg(F.avg("y").alias("mean"), F.count("y").alias("n"),
                     *[F.min(f"x{i}").alias(f"lo{i}") for i in idx],
                     *[F.max(f"x{i}").alias(f"hi{i}") for i in idx]).first()
    n_donors = stats["n"]
    lo = [stats[f"lo{i}"] for i in idx]
    span = max([(stats[f"hi{i}"] - stats[f"lo{i}"]) for i in idx if stats[f"lo{i}"] is not None] + [1e-12])
    width = {d: span * min(1.0, (4.0 * k / max(n_donors, 1)) ** (1.0 / d)) for d in range(1, len(idx) + 1)}

    def cell(i: int, d: int, name: str = "x") -> F.Column:
        return F.floor((F.col(f"{name}{i}") - F.lit(lo[i] or 0.0)) / F.lit(width[d])).cast("long")

    donors = base.where(F.col("y").isNotNull())
    entries = []
    for s in _subsets(idx):
        bits = sum(1 << i for i in s)
        has = donors.where((F.col("mask").bitwiseAND(F.lit(bits))) == F.lit(bits))
        point = [F.col("mask")] + [F.col(f"x{i}") for i in s]
        # Two-stage top-k per identical point: salted first, so a hot point is
        # cut down by many tasks before its survivors meet in one.
        salt = F.pmod(F.xxhash64("k"), F.lit(64))
        first = (has.withColumn("_r", F.row_number().over(Window.partitionBy(*point, salt).orderBy("k")))
                 .where(F.col("_r") <= k).drop("_r"))
        capped = (first.withColumn("_r", F.row_number().over(Window.partitionBy(*point).orderBy("k")))
                  .where(F.col("_r") <= k))
        entries.append(capped.select(F.col("mask").alias("dmask"), F.lit(bits).alias("smask"),
                                     F.array(*[cell(i, len(s)) for i in s]).alias("cell"),
                                     F.col("k").alias("dk"), F.col("y").alias("dy"),
                                     *[F.col(f"x{i}").alias(f"d{i}") for i in idx]))
    index = entries[0]
    for e in entries[1:]:
        index = index.unionByName(e)
    index = materialize(index)

    pending = materialize(base.where(F.col("y").isNull() & (F.col("mask") > 0)).drop("y"))
    done = []
    radius = width[1]
    limit = span * math.sqrt(m) * 2
    while True:
        probes = []
        for s in _subsets(idx):
            bits = sum(1 << i for i in s)
            reach = int(math.ceil(radius / width[len(s)]))
            extent = int(math.ceil(span / width[len(s)])) + 1
            reach = min(reach, extent)
            offsets = F.sequence(F.lit(-reach), F.lit(reach))
            rows = pending.where((F.col("mask").bitwiseAND(F.lit(bits))) == F.lit(bits))
            for j, i in enumerate(s):
                rows = rows.withColumn(f"_o{j}", F.explode(offsets))
            probe_cell = F.array(*[cell(i, len(s)) + F.col(f"_o{j}") for j, i in enumerate(s)])
            probes.append(rows.select("k", "mask", *[f"x{i}" for i in idx], F.lit(bits).alias("smask"),
                                      probe_cell.alias("cell")))
        probe = probes[0]
        for p in probes[1:]:
            probe = probe.unionByName(p)
        cand = probe.join(index, ["smask", "cell"])
        # The shared columns of a pair must be exactly the probed subset.
        cand = cand.where(F.col("mask").bitwiseAND(F.col("dmask")) == F.col("smask"))
        sq = sum((F.when(F.col("smask").bitwiseAND(F.lit(1 << i)) > 0, (F.col(f"x{i}") - F.col(f"d{i}")) ** 2)
                  .otherwise(0.0) for i in idx), F.lit(0.0))
        q = sum((F.when(F.col("smask").bitwiseAND(F.lit(1 << i)) > 0, 1).otherwise(0) for i in idx), F.lit(0))
        cand = cand.withColumn("dist", F.sqrt(F.lit(float(m)) / q * sq))
        final = radius >= limit
        if not final:
            cand = cand.where(F.col("dist") <= F.lit(radius))
        ranked = cand.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("k"))).withColumn(
            "_r", F.row_number().over(Window.partitionBy("k").orderBy("dist", "dk")))
        chosen = ranked.where((F.col("_r") <= k) & ((F.col("_n") >= k) | F.lit(final)))
        filled = materialize(chosen.groupBy("k").agg(F.avg("dy").alias("value")))
        done.append(filled)
        pending = materialize(pending.join(filled.select("k"), "k", "left_anti"))
        if final or pending.isEmpty():
            break
        radius *= 2
    fills = done[0]
    for d in done[1:]:
        fills = fills.unionByName(d)
    mean = stats["mean"] if stats["mean"] is not None else None
    out = base.select("k", "y").join(fills, "k", "left")
    value = F.coalesce(F.col("y"), F.col("value"), F.lit(mean).cast("double"))
    return out.select(F.col("k").alias(key), value.alias("value"))


def knn_impute(df: DataFrame, key: str, columns: list[str], k: int = 5) -> DataFrame:
    """Long ``(key, feature, value)`` for every row and column, gaps filled by k-NN."""
    parts = [knn_fill(df, key, columns, c, k).select(key, F.lit(c).alias("feature"), "value") for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
