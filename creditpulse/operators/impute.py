"""Model-based imputation of numeric columns.

Iterative imputation starts from column means and then, round after round,
regresses each incomplete column on all the others (ridge regression on
standardised predictors) over the rows where it is observed, and replaces
its missing entries with the predictions.

Every filled value is a linear function of the values that its row does have,
the same one for all rows that miss the same columns. So the rounds need only
the second moments of each such pattern, collected once; they work on these
functions and never on rows.
"""

from __future__ import annotations

from operator import add, mul

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpulse.functions.columns import col


def _fill_functions(moments: np.ndarray, seen: np.ndarray, order: list[int], rounds: int, ridge: float) -> np.ndarray:
    """For each pattern the matrix that turns (1, values, 0 where missing) into the completed row.

    ``moments`` holds the summed outer products of those vectors by pattern, ``seen`` what each pattern observes.
    """
    width = seen.shape[1]
    fill = np.where(seen[:, :, None], np.eye(width), 0.0)
    for _ in range(rounds):
        for target in order:
            has = seen[:, target]
            if not has.any():
                continue
            others = np.arange(width) != target
            gram = (fill[has] @ moments[has] @ fill[has].transpose(0, 2, 1)).sum(0)
            penalty = np.diag(np.r_[0.0, np.full(width - 2, ridge)])
            weights = np.linalg.solve(gram[np.ix_(others, others)] + penalty, gram[others, target])
            fill[~has, target] = weights @ fill[~has][:, others]
    return fill


def iterative_impute(df: DataFrame, key: str, columns: list[str], rounds: int = 10, ridge: float = 1.0) -> DataFrame:
    """Fill nulls of ``columns`` by round-robin ridge regressions on the other columns, fewest nulls first.

    A column without any value becomes 0. The driver holds a small matrix for each combination of missing columns
    that occurs; for n incomplete columns there are at most 2 ** n.
    """
    values = [col(c).cast("double") for c in columns]
    stats = df.agg(*[F.avg(v).alias(f"m{i}") for i, v in enumerate(values)],
                   *[F.stddev_pop(v).alias(f"s{i}") for i, v in enumerate(values)]).first()
    means = [stats[f"m{i}"] or 0.0 for i in range(len(columns))]
    stds = [stats[f"s{i}"] or 1.0 for i in range(len(columns))]
    known = [F.lit(1.0), *[F.coalesce((v - m) / s, F.lit(0.0)) for v, m, s in zip(values, means, stds, strict=True)]]
    missing = F.concat(*[F.when(v.isNull(), "1").otherwise("0") for v in values])
    work = df.select(col(key).alias(key), missing.alias("_missing"), F.array(*known).alias("_known"),
                     *[v.alias(c) for v, c in zip(values, columns, strict=True)])

    width = len(known)
    upper = [(i, j) for i in range(width) for j in range(i, width)]
    found = work.groupBy("_missing").agg(*[F.sum(F.col("_known")[i] * F.col("_known")[j]) for i, j in upper]).collect()
    if not found:
        return work.select(key, *[col(c) for c in columns])
    moments = np.zeros((len(found), width, width))
    for (i, j), sums in zip(upper, np.array([r[1:] for r in found], dtype=float).T, strict=True):
        moments[:, i, j] = moments[:, j, i] = sums
    seen = np.array([[True, *(c == "0" for c in r["_missing"])] for r in found])
    gaps = (moments[:, 0, 0, None] * ~seen).sum(0)
    order = sorted(np.flatnonzero(gaps), key=gaps.__getitem__)
    fill = _fill_functions(moments, seen, order, rounds, ridge)

    functions = df.sparkSession.createDataFrame(
        [(r["_missing"], matrix[1:].tolist()) for r, matrix in zip(found, fill, strict=True)],
        "_missing STRING, _fill ARRAY<ARRAY<DOUBLE>>")

    def filled(i: int) -> F.Column:
        guess = F.aggregate(F.zip_with(F.col("_fill")[i], "_known", mul), F.lit(0.0), add)
        return F.coalesce(col(columns[i]), guess * stds[i] + means[i]).alias(columns[i])

    return work.join(functions, "_missing").select(key, *[filled(i) for i in range(len(columns))])
