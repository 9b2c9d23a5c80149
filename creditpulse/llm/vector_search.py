"""Exact top-k search by inner product, with distributed histogram selection.

Every query is scored against every vector, in blocks. Scores are not kept:
each pass counts them in a histogram per query, sums the histograms over all
blocks and narrows the range that holds the k-th highest score, until that range
is a single value. A last pass returns the rows at or above it and breaks ties.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditpulse.session import materialize

BINS = 4096
QUERIES_PER_BLOCK = 1024
VECTORS_PER_BLOCK = 8192
SCORES_AT_ONCE = 4_000_000


def _matrix(vectors: pd.Series, width: int, exact: type) -> np.ndarray:
    """Vectors as rows; a shorter vector counts as padded with zeros."""
    out = np.zeros((len(vectors), width), dtype=exact)
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return out


def _scored(left: pd.DataFrame, right: pd.DataFrame):
    """Slices of a block of queries and vectors: scores, which of them count, and the vector ids."""
    if left.empty or right.empty:
        return
    width = max(left["vector"].map(len).max(), right["vector"].map(len).max())
    largest = [max((abs(int(x)) for v in side["vector"] for x in (v.min(), v.max()) if len(v)), default=0)
               if width else 0 for side in (left, right)]
    exact = np.float64 if width * largest[0] * largest[1] < 2**53 else np.int64
    queries, ids = _matrix(left["vector"], width, exact), left["id"].to_numpy()
    step = max(1, SCORES_AT_ONCE // len(left))
    for start in range(0, len(right), step):
        part = right.iloc[start:start + step]
        scores = (queries @ _matrix(part["vector"], width, exact).T).astype(np.int64)
        others = part["id"].to_numpy()
        yield scores, others[None, :] != ids[:, None], others


def _histogram(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def count(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        """Scores per bin of each query's range, from the top until k are counted: lower bins can't hold the k-th.

        Bin BINS holds all scores above the range.
        """
        counts = np.zeros((len(left), BINS + 2), dtype=np.int64)
        for scores, valid, _ in _scored(left, right):
            low, width = (left[c].to_numpy()[:, None] for c in ("low", "width"))
            bins = np.clip((scores - low) // width, -1, BINS) + 1
            flat = (bins + np.arange(len(left))[:, None] * (BINS + 2))[valid]
            counts += np.bincount(flat, minlength=counts.size).reshape(counts.shape)
        counts[:, 0] = 0
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        row, col = np.nonzero((counts > 0) & (above < k))
        return pd.DataFrame({"id": left["id"].to_numpy()[row], "bin": col - 1, "n": counts[row, col]})

    return count


def _selection(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def select(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        """Scores at or above each query's k-th; of equal ones only the k smallest ids of a block can matter."""
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        for scores, valid, others in _scored(left, right):
            row, col = np.nonzero(valid & (scores >= left["low"].to_numpy()[:, None]))
            found.append(pd.DataFrame({"query_id": left["id"].to_numpy()[row], "vec_id": others[col],
                                       "score": scores[row, col]}))
            best = pd.concat(found).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            found = [best.groupby("query_id").head(k)]
        return found[0]

    return select


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The k vectors with the highest inner product for each query, ties to the smaller id.

    Both inputs have ``id`` (long) and ``vector`` (array of long); the result has
    query_id, rank, vec_id and score. A vector with the query's own id is no
    candidate. With fewer than k candidates all are returned. Rows with a null id
    or vector take no part; of queries that repeat an id one is answered;
    repeated vectors each count. Queries and vectors are dealt into blocks of
    bounded size, and each pair of blocks is scored by one task.
    """
    queries = queries.dropna(subset=["id", "vector"]).groupBy("id").agg(F.min("vector").alias("vector"))
    vectors = vectors.dropna(subset=["id", "vector"])
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    sizes = [side.agg(F.count("*"), F.max(F.sqrt(length))).first() for side in (queries, vectors)]
    (n_queries, query_length), (n_vectors, vector_length) = [(n, x or 0.0) for n, x in sizes]
    query_blocks = max(1, math.ceil(n_queries / QUERIES_PER_BLOCK))
    vector_blocks = max(1, math.ceil(n_vectors / VECTORS_PER_BLOCK))
    #: No score is further from 0 than the product of the greatest lengths.
    reach = min(int(query_length * vector_length * (1 + 1e-9)) + 1, 2**61)

    def dealt(blocks: int) -> Column:
        return F.pmod(F.monotonically_increasing_id(), F.lit(blocks))

    def every_block(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    grid = vectors.select("id", "vector", dealt(vector_blocks).alias("vector_block")).withColumn(
        "query_block", every_block(query_blocks))

    def scored(ranges: DataFrame, function: Callable, schema: str) -> DataFrame:
        spread = ranges.withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(query_blocks))).withColumn(
            "vector_block", every_block(vector_blocks))
        return spread.groupBy("query_block", "vector_block").cogroup(
            grid.groupBy("query_block", "vector_block")).applyInPandas(function, schema)

    width = math.ceil((2 * reach + 1) / BINS)
    ranges = materialize(queries.withColumn("low", F.lit(-reach).cast("long")))
    from_top = Window.partitionBy("id").orderBy(F.desc("bin"))
    while True:
        ranges = ranges.withColumn("width", F.lit(width).cast("long"))
        # The bin in which the count from the top reaches k; with fewer than k scores, the lowest one that has any.
        kth = (scored(ranges, _histogram(k), "id long, bin long, n long")
               .groupBy("id", "bin").agg(F.sum("n").alias("n"))
               .withColumn("from_top", F.sum("n").over(from_top))
               .groupBy("id").agg(F.coalesce(F.max(F.when(F.col("from_top") >= k, F.col("bin"))),
                                             F.min("bin")).alias("bin")))
        ranges = materialize(ranges.join(kth, "id").select(
            "id", "vector", (F.col("low") + F.col("bin") * F.col("width")).alias("low")))
        if width == 1:
            break
        width = math.ceil(width / BINS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored(ranges, _selection(k), "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The k best matches of every ``every``-th embedding among all others.

    Components count in steps of 1/256, so scores are exact integers. Vectors
    that are null or hold a null or a value that is not finite take no part.
    """
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_k(vectors.filter(F.col("id") % every == 0), vectors, k)
