"""Near-duplicate groups by SimHash: fingerprints that differ in few bits, found by a self-join of their binary trie.

The join starts at the root, paired with itself, and goes down on both sides
together. Where the two sides take different bits an error is counted, and a pair
of nodes with too many errors is dropped with all that is below it. Spark does the
upper levels, as a join of node pairs with their children, until the two nodes of a
pair hold few enough fingerprints for one task. Equal fingerprints are joined once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.llm.ngram_join import components
from creditpulse.session import materialize

WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
PAIR_PRINTS = 200_000  # fingerprints of a pair of trie nodes that one task joins
LEVEL_BITS = 4  # bits that Spark goes down at once
FRONTIER = 100_000  # node pairs that a task follows at once
FEW = 16  # pairs of fingerprints below which they are compared directly


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """SimHash of a UTF-8 text's word n-grams, repeats included; a shorter text is one n-gram, one without words gives 0."""
    found = text.lower().split()  # of bytes: ASCII letters and white space only
    size = min(words, len(found))
    set_bits, total = np.zeros(64, np.int64), len(found) - size + 1 if found else 0
    for start in range(0, total, 65_536):
        stop = min(total, start + 65_536)
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(found[i:i + size]), HASH_SEED) for i in range(start, stop)],
                          dtype=">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > total).tobytes(), "big")


def _fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield pd.Series(np.array([fingerprint(text) for text in batch], np.uint64).view(np.int64))


# --------------------------------------------------------------------------- one pair of nodes

class _Side:
    """Sorted fingerprints of a trie node, with the place where each range of equal beginnings splits."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        self.ones: dict[int, np.ndarray] = {}

    def middle(self, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
        if bit not in self.ones:
            is_set = self.prints >> np.uint64(63 - bit) & np.uint64(1)
            self.ones[bit] = np.concatenate([[0], np.cumsum(is_set, dtype=np.int64)])
        ones = self.ones[bit]
        return high - (ones[high] - ones[low])


def close_pairs(left: np.ndarray, right: np.ndarray | None, budget: int = MAX_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of fingerprints that differ in at most ``budget`` bits. Without ``right``, pairs within ``left``."""
    alone = right is None
    a = _Side(left)
    b = a if alone else _Side(right)
    # A column per pair of nodes: range on the left, range on the right, errors so far.
    waiting = [(0, np.array([[0], [len(a.prints)], [0], [len(b.prints)], [0]]))]
    while waiting:
        bit, pairs = waiting.pop()
        if pairs.shape[1] > FRONTIER:
            waiting += [(bit, part) for part in np.array_split(pairs, pairs.shape[1] // FRONTIER + 1, axis=1)]
            continue
        a_low, a_high, b_low, b_high, errors = pairs
        sizes = (a_high - a_low) * (b_high - b_low)
        few = sizes <= FEW if bit < 64 else np.ones(len(sizes), bool)
        if few.any():
            yield from _compare(a.prints, b.prints, pairs[:, few], sizes[few], alone, budget)
        a_low, a_high, b_low, b_high, errors = pairs[:, ~few]
        if not len(errors):
            continue
        a_mid, b_mid = a.middle(a_low, a_high, bit), b.middle(b_low, b_high, bit)
        same = alone & (a_low == b_low)
        below = np.concatenate([
            [a_low, a_mid, b_low, b_mid, errors], [a_mid, a_high, b_mid, b_high, errors],
            [a_low, a_mid, b_mid, b_high, errors + 1],
            [a_mid, a_high, b_low, np.where(same, b_low, b_mid), errors + 1]], axis=1)
        keep = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)
        waiting.append((bit + 1, below[:, keep]))


def _compare(a: np.ndarray, b: np.ndarray, pairs: np.ndarray, sizes: np.ndarray, alone: bool,
             budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    a_low, _, b_low, b_high, _ = np.repeat(pairs, sizes, axis=1)
    step = np.arange(len(a_low)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    i, j = a_low + step // (b_high - b_low), b_low + step % (b_high - b_low)
    close = np.bitwise_count(a[i] ^ b[j]) <= budget
    if alone:
        close &= i < j
    if close.any():
        yield i[close], j[close]


def _merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Groups after linking i and j: every member points to the first one of its group."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(further := root[root], root):
            root = further


def _join_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that connect whatever is close within a pair of nodes: at most one for each fingerprint."""
    prints = rows["print"].to_numpy().view(np.uint64)
    sides = [np.sort(prints[rows["side"] == side]) for side in (0, 1)]
    alone = not len(sides[1])
    every = np.concatenate(sides)
    root, offset = np.arange(len(every)), 0 if alone else len(sides[0])
    for i, j in close_pairs(sides[0], None if alone else sides[1]):
        root = _merge(root, i, j + offset)
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pd.DataFrame({"a": every[root[linked]].view(np.int64), "b": every[linked].view(np.int64)})


# --------------------------------------------------------------------------- the whole trie

def _beginning(print_: Column, bits: int) -> Column:
    return F.shiftrightunsigned(print_, 64 - bits)


def close_links(prints: DataFrame, pair_prints: int = PAIR_PRINTS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (``print``) with at most :data:`MAX_BITS` differing bits."""
    spark = prints.sparkSession
    level = spark.createDataFrame([(0, 0, 0)], "a long, b long, apart int")
    sent, bits = [], 0
    while bits < 64:
        bits += LEVEL_BITS
        nodes = materialize(prints.groupBy(_beginning(F.col("print"), bits).alias("node")).agg(F.count("*").alias("n")))

        def child(side: str) -> DataFrame:
            return nodes.select(F.shiftrightunsigned("node", LEVEL_BITS).alias(side), F.col("node").alias(f"{side}_node"),
                                F.col("n").alias(f"{side}_n"))

        apart = F.col("apart") + F.bit_count(F.col("a_node").bitwiseXOR(F.col("b_node")).bitwiseAND(2**LEVEL_BITS - 1))
        below = materialize(
            level.join(child("a"), "a").join(child("b"), "b")
            .filter((F.col("a") != F.col("b")) | (F.col("a_node") <= F.col("b_node")))
            .select(F.col("a_node").alias("a"), F.col("b_node").alias("b"), apart.cast("int").alias("apart"),
                    (F.col("a_n") + F.col("b_n")).alias("n")).filter(F.col("apart") <= MAX_BITS))
        ready = below.filter((F.col("n") <= pair_prints) | F.lit(bits == 64))
        ends = ready.select(F.lit(bits).alias("bits"), "a", "b", F.explode(
            F.when(F.col("a") == F.col("b"), F.array(F.struct(F.col("a").alias("node"), F.lit(0).alias("side"))))
            .otherwise(F.array(F.struct(F.col("a").alias("node"), F.lit(0).alias("side")),
                               F.struct(F.col("b").alias("node"), F.lit(1).alias("side"))))).alias("end"))
        sent.append(prints.withColumn("node", _beginning(F.col("print"), bits))
                    .join(ends.select("bits", "a", "b", "end.*"), "node").drop("node"))
        level = below.filter(F.col("n") > pair_prints).drop("n")
        if level.isEmpty():
            break
    # Joining a pair of nodes takes far longer than moving it, so the pairs are dealt over all cores.
    tasks = max(8 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (reduce(DataFrame.unionAll, sent).repartition(tasks, "bits", "a", "b").groupBy("bits", "a", "b")
            .applyInPandas(_join_nodes, "a long, b long"))


def simhash_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (64 bits as a long) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most 3 bits; a component is what links connect, named
    by its smallest id. Null and empty texts have fingerprint 0 and are linked like others. Rows that repeat an id
    each keep their own fingerprint and component; a component of null ids only has a null name.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = materialize(docs.select("doc_id", F.pandas_udf(_fingerprints, "long")(text).alias("fingerprint")))
    prints = materialize(rows.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("first")))
    labels = components(close_links(prints.select("print")))
    grouped = prints.join(labels, F.col("print") == F.col("id"), "left").withColumn(
        "component", F.coalesce("component", "print"))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "component").select(F.col("print").alias("fingerprint"), "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
