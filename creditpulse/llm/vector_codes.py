"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned from all vectors in whole numbers, so results do not depend
on how the work is divided. Most distances are never computed (LAESA): the
distance of every part to a few fixed pivots is computed once. With the distances
between pivots and codebook entries, which each round needs anew, the triangle
inequality bounds the distance of a part and an entry from below. Entries are tried
from the lowest bound upwards, until the next bound exceeds the best distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.session import fresh_output_dir, materialize, remove_fresh_dir

PARTS = 16
ENTRIES = 64
ROUNDS = 2
PIVOTS = 4
ROWS_AT_ONCE = 8192
#: Distances to pivots are kept in single precision; bounds are lowered by more than its error.
SLACK = 1e-6

Codebooks = list[np.ndarray]  # of each part: entries x components, whole numbers


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row to every point."""
    return np.sqrt(np.stack([((rows - p).astype(float) ** 2).sum(1) for p in points], 1))


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries far from each other: the first one, then always the one furthest from those chosen."""
    chosen = [0]
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(_distances(entries, entries[chosen]).min(1).argmax()))
    return entries[chosen]


def nearest_entries(rows: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of the nearest entry of each row (ties: the lower one), its squared distance, and how many were computed."""
    of_entries = _distances(entries, pivots)
    bounds = np.zeros((len(rows), len(entries)))
    for k in range(len(pivots)):
        one, other = to_pivots[:, k, None].astype(float), of_entries[None, :, k]
        np.maximum(bounds, np.abs(one - other) - SLACK * (one + other), out=bounds)
    bounds **= 2
    nearest = np.zeros(len(rows), np.int64)
    best = np.full(len(rows), np.iinfo(np.int64).max)
    active, computed = np.arange(len(rows)), 0
    while len(active):
        entry = bounds[active].argmin(1)
        going = bounds[active, entry] <= best[active]
        active, entry = active[going], entry[going]
        bounds[active, entry] = np.inf
        distance = ((rows[active] - entries[entry]) ** 2).sum(1)
        better = (distance < best[active]) | ((distance == best[active]) & (entry < nearest[active]))
        best[active[better]], nearest[active[better]] = distance[better], entry[better]
        computed += len(active)
        active = active[np.isfinite(bounds[active]).any(1)]
    return nearest, best, computed


def _cuts(width: int, parts: int) -> list[slice]:
    """Equal consecutive parts; where the width can't be divided, the first ones are one component longer."""
    ends = np.cumsum([0] + [len(p) for p in np.array_split(np.arange(width), parts)])
    return [slice(a, b) for a, b in zip(ends, ends[1:], strict=False)]


def _batches(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.iloc[start:start + ROWS_AT_ONCE]
            yield part, np.stack(part["vector"].to_numpy()), np.stack(part["to_pivots"].to_numpy())


def _updated(table: DataFrame, books: Codebooks, pivots: Codebooks, cuts: list[slice]) -> Codebooks:
    """Codebooks with each entry replaced by the floored mean of the parts nearest to it."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = [np.zeros(len(book), np.int64) for book in books]
        totals = [np.zeros_like(book) for book in books]
        for _, vectors, to_pivots in _batches(batches):
            for p, cut in enumerate(cuts):
                rows = vectors[:, cut]
                entry, _, _ = nearest_entries(rows, to_pivots[:, p * PIVOTS:][:, :len(pivots[p])], books[p], pivots[p])
                counts[p] += np.bincount(entry, minlength=len(books[p]))
                np.add.at(totals[p], entry, rows)
        for p, (count, total) in enumerate(zip(counts, totals, strict=True)):
            entry, place = np.indices(total.shape).reshape(2, -1)
            yield pd.DataFrame({"part": p, "entry": entry, "place": place, "n": count[entry], "total": total.ravel()})

    found = (table.select("vector", "to_pivots").mapInPandas(sums, "part int, entry int, place int, n long, total long")
             .groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
             .filter("n > 0").toPandas())
    new = [book.copy() for book in books]
    for p, rows in found.groupby("part"):
        new[p][rows["entry"], rows["place"]] = rows["total"] // rows["n"]
    return new


def compress_vectors(vectors: DataFrame, carry: list[str] | None = None, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """``id``, the columns to carry, ``code`` (a byte per part) and ``error`` of every vector, and the codebooks.

    ``vectors`` has ``id`` (long) and ``vector`` (array of long). Codebooks start with the vectors of the smallest ids;
    of rows that repeat an id the least vector counts there, and all of them elsewhere. Each round assigns every part
    to its nearest entry and moves the entries; unused ones stay. ``error`` is the squared distance summed over parts.
    Rows with a null id or vector take no part, nor do vectors of another length than the first one's.
    """
    if entries > 256:
        raise ValueError("a code has one byte per part, so a codebook has at most 256 entries")
    spark, carry = vectors.sparkSession, carry or []
    schema = ", ".join(["id long", *[f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.select(*carry).schema],
                        "code binary, error long"])
    vectors = vectors.dropna(subset=["id", "vector"])
    width = vectors.agg(F.min_by(F.size("vector"), F.struct("id", "vector"))).first()[0]
    if width is None:
        return spark.createDataFrame([], schema), []
    vectors = vectors.filter(F.size("vector") == width)
    first = vectors.groupBy("id").agg(F.min("vector").alias("vector")).orderBy("id").limit(entries).collect()
    start = np.array([r["vector"] for r in first], np.int64)
    cuts = _cuts(width, parts)
    books = [start[:, cut] for cut in cuts]
    pivots = [choose_pivots(book) for book in books]

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = np.stack(batch["vector"].to_numpy())
                found = np.zeros((len(rows), parts * PIVOTS), np.float32)
                for p, cut in enumerate(cuts):
                    found[:, p * PIVOTS:p * PIVOTS + len(pivots[p])] = _distances(rows[:, cut], pivots[p])
                yield batch.assign(to_pivots=list(found))

    path = fresh_output_dir(spark, "pivot_distances")
    kept = vectors.select("id", *carry, "vector")
    (kept.mapInPandas(measured, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
                      + ", to_pivots array<float>").write.parquet(path))
    table = spark.read.parquet(path)
    for _ in range(rounds):
        books = _updated(table, books, pivots, cuts)

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, rows, to_pivots in _batches(batches):
            found = [nearest_entries(rows[:, cut], to_pivots[:, p * PIVOTS:][:, :len(pivots[p])], books[p], pivots[p])
                     for p, cut in enumerate(cuts)]
            codes = np.stack([entry for entry, _, _ in found], 1).astype(np.uint8)
            yield part.drop(columns=["vector", "to_pivots"]).assign(
                code=[code.tobytes() for code in codes], error=sum(distance for _, distance, _ in found))

    codes = materialize(table.mapInPandas(coded, schema))
    remove_fresh_dir(spark, path)
    return codes, books


def whole_numbers(embedding: Column) -> Column:
    """Components in steps of 1/256, rounded down; null for a vector that is null or holds a null or non-finite value."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * 256)))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of its label as a whole, and a digest of the codebooks."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    codes, books = compress_vectors(
        table.select(F.col("vec_id").alias("id"), "label", whole_numbers(F.col("embedding")).alias("vector")), ["label"])
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    of_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
