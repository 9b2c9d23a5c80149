"""Quality scores of whole texts from a small byte-level convolutional network.

A text is read as UTF-8 bytes in overlapping chunks that cover all of it. Learned
filters slide over each chunk and keep their strongest response; the mean and
the greatest of these responses over all chunks give one probability. Training
runs on a bounded sample of labelled texts, scoring on every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 512
OVERLAP = 16
WIDTH = 6
FILTERS = 16
CHUNKS_AT_ONCE = 64
#: Most labelled texts that a model is fitted on, and most chunks that one of them gives to a training step.
TRAINING_TEXTS = 2500
TRAINING_CHUNKS = 6
EPOCHS = 14


def chunks(text: bytes) -> np.ndarray:
    """Overlapping rows of CHUNK bytes that cover the whole text, padded with zeros; one row for an empty text."""
    step = CHUNK - OVERLAP
    rows = max(1, -(-(len(text) - OVERLAP) // step))
    padded = np.zeros(rows * step + OVERLAP, dtype=np.uint8)
    padded[:len(text)] = np.frombuffer(text, dtype=np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]


@dataclass
class ByteNetwork:
    """Filter weights by place, byte and filter, and the weights of the pooled responses."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def start(cls, seed: int) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        return cls(draw.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                   draw.normal(0, 0.3, 2 * FILTERS).astype(np.float32), np.zeros(1, np.float32))

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Response of each filter at each place of each row."""
        places = rows.shape[1] - WIDTH + 1
        out = self.filters[0].take(rows[:, :places], axis=0)
        for j in range(1, WIDTH):
            out += self.filters[j].take(rows[:, j:j + places], axis=0)
        return out

    def score(self, text: bytes) -> float:
        """Probability that the text is of good quality."""
        rows = chunks(text)
        pooled = np.concatenate([self.responses(rows[i:i + CHUNKS_AT_ONCE]).max(axis=1)
                                 for i in range(0, len(rows), CHUNKS_AT_ONCE)])
        pooled = np.tanh(pooled + self.bias)
        z = np.concatenate([pooled.mean(axis=0), pooled.max(axis=0)]) @ self.weights + self.offset[0]
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    def gradients(self, rows: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the log loss for texts whose chunks are ``rows``, ``owner`` being ascending text numbers."""
        response = self.responses(rows)
        best = response.argmax(axis=1)
        pooled = np.tanh(np.take_along_axis(response, best[:, None], axis=1)[:, 0] + self.bias)
        first = np.searchsorted(owner, np.arange(len(labels)))
        count = np.diff(np.append(first, len(owner)))[:, None]
        mean, most = np.add.reduceat(pooled, first) / count, np.maximum.reduceat(pooled, first)
        features = np.hstack([mean, most])
        z = np.clip(features @ self.weights + self.offset[0], -30, 30)
        error = ((1 / (1 + np.exp(-z)) - labels) / len(labels)).astype(np.float32)
        back = error[:, None] * self.weights
        inner = (back[:, :FILTERS] / count)[owner] + back[:, FILTERS:][owner] * (pooled == most[owner])
        inner = (inner * (1 - pooled**2)).astype(np.float32)
        change = np.zeros_like(self.filters)
        row, one = np.arange(len(rows))[:, None], np.arange(FILTERS)
        for j in range(WIDTH):
            np.add.at(change[j], (rows[row, best + j], one), inner)
        return [change, inner.sum(axis=0), features.T @ error, error.sum(keepdims=True)]


def train(texts: list[bytes], labels: np.ndarray, seed: int = 7, epochs: int = EPOCHS) -> ByteNetwork:
    """Fit the network with Adam on mini-batches; long texts give random chunks to each step."""
    network, draw = ByteNetwork.start(seed), np.random.default_rng(seed)
    parts = [network.filters, network.bias, network.weights, network.offset]
    first, second, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    cut = [chunks(t) for t in texts]
    for epoch in range(epochs):
        order = draw.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // 32)):
            picked = [cut[i] if len(cut[i]) <= TRAINING_CHUNKS
                      else cut[i][draw.choice(len(cut[i]), TRAINING_CHUNKS, replace=False)] for i in batch]
            owner = np.repeat(np.arange(len(batch)), [len(p) for p in picked])
            step += 1
            rate = 0.02 * (1 - epoch / epochs)
            for part, m, v, g in zip(parts, first, second,
                                     network.gradients(np.concatenate(picked), owner, labels[batch]), strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                part -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return network


def fit_quality(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> ByteNetwork | None:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, label 0 or 1); None without any labelled text.

    At most ``texts`` labels are used, chosen by a hash of the id, so the sample fits
    the driver at any size of the corpus.
    """
    picked = (labels.dropna().withColumn("place", F.xxhash64("doc_id")).orderBy("place", "doc_id", "label")
              .limit(texts))
    sample = (docs.join(F.broadcast(picked), "doc_id")
              .select("place", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"), "label")
              .orderBy("place", "text", "label").limit(texts).collect())
    if not sample:
        return None
    return train([bytes(r["text"]) for r in sample], np.array([r["label"] for r in sample], dtype=np.float32))


def quality_score(network: ByteNetwork | None, text: Column) -> Column:
    """Score of each whole text from 0 to 1; a null text scores as empty. Without a model every score is 0.5."""
    if network is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(network.score).astype("float64")

    return score(F.coalesce(text, F.lit("")).cast("binary"))


def held_out(doc_id: Column) -> Column:
    """Documents that no model is trained on: a third, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_document_quality(spark: SparkSession, tables_dir: str) -> ByteNetwork | None:
    """Fit on the labelled documents that are not held out."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return fit_quality(docs, labels.filter(~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, marked where the document was held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    network = fit_document_quality(spark, tables_dir)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       quality_score(network, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
