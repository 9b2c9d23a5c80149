"""Exact Jaccard join of documents on word n-grams, with the groups that its links form.

Candidates come from partitioned signatures. The n-grams of a document are hashed
into segments, as many as its size band has. Two sets that are similar enough
differ in at most H n-grams, so of any H + 1 filled segments one is equal in both.
A document therefore hands out the hashes of its H + 1 most selective segments
(those with the most n-grams; every document ranks a segment alike), and similar
documents share one of them. The few documents with too few filled segments hand
out all of them with their one-deletion neighbourhoods, or every n-gram. Candidates
are then checked exactly. Equal documents are joined once, as one set.

Passages that many documents quote can fill a segment, whose signature then joins
unrelated documents. Documents hand out some segments to spare, so they can do
without such signatures; only those that can't are compared through them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.llm.pieces import PIECE, pandas_pieces
from creditpulse.session import fresh_output_dir, materialize, remove_fresh_dir

WORDS = 5
#: Similar means 5 * |intersection| >= 4 * |union|, that is a Jaccard similarity of at least 0.8.
#: Sets that share a segment are compared all with all up to this number, and beyond it with one of them first.
CROWD = 8
#: A signature of more sets than this is one that a document does without if it can.
COMMON = 64
#: Documents whose sets are fetched with a broadcast list of ids; beyond it the list is joined by a shuffle.
BROADCAST_IDS = 4_000_000
KEPT_WORDS = 150_000
_ODD = [np.uint64(int(n) * 2 + 1) for n in np.random.default_rng(5).integers(2**40, 2**62, 8)]
_words: dict[bytes, int] = {}
_LONGS = pa.list_(pa.int64())
_SIGNED = pa.schema({"doc_id": pa.int64(), "text_hash": pa.int64(), "key": pa.int64(), "size": pa.int64(),
                     "spare": pa.int64(), "signatures": _LONGS})
_SETS = pa.schema({"shingles": _LONGS, "bits": _LONGS, "long_bits": _LONGS})


def _mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hash each 64-bit number."""
    x = (x + _ODD[salt]) * _ODD[5]
    x ^= x >> np.uint64(31)
    x *= _ODD[6]
    return x ^ x >> np.uint64(29)


def shingles(text: str, n: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams; a shorter text is one n-gram, one without words has none."""
    words = text.encode().lower().split()  # of bytes: ASCII letters and white space only
    if len(_words) > KEPT_WORDS:
        _words.clear()
    known = _words.get
    codes = [known(w) or _words.setdefault(w, xxhash.xxh64_intdigest(w)) for w in words]
    hashes = np.array(codes, dtype=np.uint64)
    if not len(hashes):
        return hashes
    size = min(n, len(hashes))
    total = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for j in range(size):
        total = _mixed(total ^ hashes[j:len(hashes) - size + 1 + j])
    return np.unique(total)


def _band_signatures(found: np.ndarray, band: int) -> tuple[np.ndarray, int]:
    """Signatures of a set in the size band that holds sizes from 2 ** band to below twice that, and how many to spare."""
    segments, most = np.uint64(2**band), len(found) // 4
    mixed = _mixed(found, 1)
    place = _mixed(found, 2) % segments
    order = np.argsort(place, kind="stable")
    place, mixed = place[order], mixed[order]
    starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    counts = np.diff(np.r_[starts, len(place)])
    content, names = np.add.reduceat(mixed, starts), place[starts] * _ODD[7] + np.uint64(band)
    full = _mixed(content ^ names, 3)
    if len(full) > most:
        chosen = full[np.lexsort((full, -counts))[:most + 3 + most // 8]]
        return chosen, len(chosen) - most - 1
    several = np.repeat(counts > 1, counts)
    without_one = (np.repeat(content, counts) - mixed)[several] ^ np.repeat(names, counts)[several]
    out = [full, _mixed(content ^ names, 4), _mixed(without_one, 4)]
    if 2 * np.count_nonzero(counts > 1) <= most:
        out.append(_mixed(found ^ np.uint64(band), 0))
    return np.unique(np.concatenate(out)), -1


def signatures(found: np.ndarray) -> tuple[np.ndarray, int]:
    """Signatures of a set in its own size band and, near the upper end, in the next one; and how many to spare."""
    if not len(found):
        return found, 0
    band = len(found).bit_length() - 1
    own, spare = _band_signatures(found, band)
    if 5 * len(found) < 4 * 2**(band + 1):
        return own, spare
    more, other = _band_signatures(found, band + 1)
    return np.concatenate([own, more]), min(spare, other)


def _pieces(batches: Iterator[pd.DataFrame | pd.Series]) -> Iterator[pd.DataFrame | pd.Series]:
    """The same rows in order, at most PIECE at a time."""
    for batch in batches:
        for first in range(0, len(batch), PIECE):
            yield batch.iloc[first:first + PIECE]


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row per document; the signatures of a set go with the first document of the partition that has it."""
    seen: set[int] = set()
    sets: dict[int, tuple[int, int]] = {}  # hash of the text: key and size of its set
    for batch in _pieces(batches):
        rows = []
        for doc_id, text, text_hash in zip(batch["doc_id"], batch["text"], batch["text_hash"], strict=True):
            handed = spare = None
            if text_hash not in sets:
                found = shingles(text)
                key = xxhash.xxh64_intdigest(found.tobytes()) - 2**63
                sets[text_hash] = key, len(found)
                if key not in seen:
                    handed, spare = signatures(found)
                    seen.add(key)
            rows.append((doc_id, text_hash, *sets[text_hash], spare, None if handed is None else handed.view(np.int64)))
        yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "key", "size", "spare", "signatures"]).astype(
            {"doc_id": "Int64", "spare": "Int64"})
    _words.clear()


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of sets with a common signature, from rows sorted by signature, key.

    Up to CROWD sets give all their pairs. More give a row each, with the first one
    as partner and the signature.
    """
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch])
        last = rest["signature"].to_numpy()[-1]
        ready = rest["signature"].to_numpy() != last
        yield _pairs(rest[ready])
        rest = rest[~ready].drop_duplicates()
    if rest is not None:
        yield _pairs(rest)


def _pairs(rows: pd.DataFrame) -> pd.DataFrame:
    signature, key, size = (rows[c].to_numpy() for c in ("signature", "key", "size"))
    if len(rows):
        new = np.r_[True, (signature[1:] != signature[:-1]) | (key[1:] != key[:-1])]
        signature, key, size = signature[new], key[new], size[new]
    starts = np.flatnonzero(np.r_[True, signature[1:] != signature[:-1]]) if len(signature) else np.zeros(0, int)
    counts = np.diff(np.r_[starts, len(signature)])
    left, right = [], []
    for step in range(1, CROWD):
        first = np.flatnonzero(np.repeat((counts > step) & (counts <= CROWD), counts))
        first = first[first + step < len(signature)]
        first = first[signature[first] == signature[first + step]]
        left.append(first)
        right.append(first + step)
    a, b = np.concatenate(left), np.concatenate(right)
    alike = 5 * np.minimum(size[a], size[b]) >= 4 * np.maximum(size[a], size[b])
    pairs = pd.DataFrame({"a": key[a][alike], "b": key[b][alike]}).drop_duplicates()
    crowd = np.repeat(counts > CROWD, counts)
    crowded = pd.DataFrame({"a": np.repeat(key[starts], counts)[crowd], "b": key[crowd], "crowd": signature[crowd]})
    return pd.concat([pairs.assign(crowd=pd.NA), crowded]).astype({"a": "int64", "b": "int64", "crowd": "Int64"})


def parity(found: np.ndarray, n_bits: int = 512) -> np.ndarray:
    """Bits, each the parity of the n-grams that hash to it. Two sets differ in at least as many n-grams as bits."""
    counts = np.bincount((found & np.uint64(n_bits - 1)).astype(np.int64), minlength=n_bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def long_parity(found: np.ndarray) -> np.ndarray:
    """Parity bits in a number that grows with the set, four to eight for each n-gram."""
    return parity(found, max(512, 4 * 2**len(found).bit_length()))


def _may_link() -> Column:
    """Whether two sets, the other's columns ending in 2, can be similar by their sizes and parity bits."""
    apart = reduce(add, [F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("bits2")[i])) for i in range(8)])
    sizes = F.col("size"), F.col("size2")
    return (5 * F.least(*sizes) >= 4 * F.greatest(*sizes)) & (9 * apart <= sizes[0] + sizes[1])


def _bits_apart(left: Column, right: Column) -> Column:
    """Number of differing bits of two long parities; the longer one is folded to the other's length."""
    length = F.least(F.size(left), F.size(right))

    def folded(bits: Column) -> Column:
        halves = F.slice(bits, F.lit(1), length), F.slice(bits, length + 1, length)
        return F.when(F.size(bits) > length, F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y))).otherwise(bits)

    differing = F.zip_with(folded(left), folded(right), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differing, F.lit(0), add)


def _with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Pairs with a column of both their sets, as ``left`` and ``right``. Sets without a pair are not moved."""
    pairs = materialize(pairs)
    paired = _few(materialize(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()))
    values = sets.select("id", column).join(paired, "id", "left_semi")
    return (pairs.join(values.select(F.col("id").alias("a"), F.col(column).alias("left")), "a")
            .join(values.select(F.col("id").alias("b"), F.col(column).alias("right")), "b"))


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, checked exactly.

    ``sets`` has id, size, bits, long_bits and shingles. Sizes and parity bits rule most
    others out before whole sets are fetched: 512 bits first, then as many as the sets need.
    """
    possible = (pairs.join(sets.select(F.col("id").alias("a"), "size", "bits"), "a")
                .join(sets.select(F.col("id").alias("b"), F.col("size").alias("size2"), F.col("bits").alias("bits2")), "b")
                .filter(_may_link()).select("a", "b", (F.col("size") + F.col("size2")).alias("total")))
    possible = _with_both(possible, sets, "long_bits").filter(9 * _bits_apart(F.col("left"), F.col("right")) <= F.col("total"))
    both = _with_both(possible.select("a", "b"), sets, "shingles")
    common = F.size(F.array_intersect("left", "right"))
    return both.filter(5 * common >= 4 * (F.size("left") + F.size("right") - common)).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: id, component.

    Each round an id takes the smallest component around it, and then the component
    of that one, so long chains shrink by more than a step a round.
    """
    edges = materialize(links.union(links.select("b", "a")).distinct())
    labels = materialize(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        around = edges.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        near = labels.join(around, F.col("id") == F.col("a")).select(
            "id", "component", F.least("component", "near").alias("near"))
        jump = labels.select(F.col("id").alias("near"), F.col("component").alias("further"))
        labels = materialize(near.join(jump, "near", "left").select(
            "id", F.least("near", "further").alias("component"), (F.least("near", "further") < F.col("component")).alias("moved")))
        if labels.filter("moved").isEmpty():
            return labels.select("id", "component")
        labels = labels.drop("moved")


def _with_hubs(found: DataFrame) -> DataFrame:
    """Pairs (a, b) of each member of a crowd and the crowd's hub.

    The hub is the member that shares signatures with the most others. In a group of
    edited copies that is the text they come from, which is most like all of them.
    """
    members = found.filter("crowd is not null").select("crowd", F.col("b").alias("id"))
    crowds = members.groupBy("crowd").agg(F.count("*").alias("n"))
    weights = members.join(crowds, "crowd").groupBy("id").agg(F.sum("n").alias("weight"))
    hubs = members.join(weights, "id").groupBy("crowd").agg(F.max_by("id", F.struct("weight", "id")).alias("hub"))
    return members.join(hubs, "crowd").filter("id != hub").select(
        F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()


def _apart(found: DataFrame, labels: DataFrame, heads: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) that share a crowd's signature and are still in different components.

    Through a common signature only documents are compared that can't do without it.
    """
    members = found.filter("crowd is not null").select("crowd", F.col("b").alias("id"))
    crowds = members.groupBy("crowd").agg(F.count("*").alias("n"))
    members = materialize(
        members.join(crowds, "crowd").join(labels, "id", "left").join(sets.select("id", "size", "bits"), "id")
        .select("crowd", "n", "id", "size", "bits", F.coalesce("component", "id").alias("component")))
    split = members.groupBy("crowd").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter(
        "low != high").select("crowd")
    needy = (members.filter(F.col("n") > COMMON).groupBy("id").agg(F.count("*").alias("common"))
             .join(heads.select(F.col("key").alias("id"), "spare"), "id").filter("common > spare").select("id"))
    members = materialize(members.join(split, "crowd").join(needy.withColumn("needy", F.lit(True)), "id", "left"))
    other = members.select("crowd", *[F.col(c).alias(f"{c}2") for c in ("id", "size", "bits", "component")])
    pairs = members.filter((F.col("n") <= COMMON) | F.col("needy")).join(other, "crowd").filter(
        (F.col("component") != F.col("component2")) & _may_link())
    return pairs.select(F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b")).distinct()


def _signature_matches(spark: SparkSession, texts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Documents (doc_id, text_hash, key, size), sets (key, head, spare), and pairs of sets with a common signature.

    A set's head is a document that has it. The signatures are the largest table of the join, so they are removed as
    soon as they are matched.
    """
    path = fresh_output_dir(spark, "shingle_signatures")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _signed(pandas_pieces(batches)):
            yield pa.RecordBatch.from_pandas(found, _SIGNED, preserve_index=False)

    texts.mapInArrow(sign, "doc_id long, text_hash long, key long, size long, spare long, signatures array<long>"
                     ).write.parquet(path)
    signed = spark.read.parquet(path)
    heads = materialize(signed.filter("size > 0").groupBy("key").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("head"), F.max("spare").alias("spare")))
    rows = (signed.filter(F.col("signatures").isNotNull())
            .select(F.explode("signatures").alias("signature"), "key", F.col("size").cast("int"))
            .repartition("signature").sortWithinPartitions("signature", "key"))
    found = materialize(materialize(rows.mapInPandas(_candidates, "a long, b long, crowd long")).distinct())
    signed = materialize(signed.select("doc_id", "text_hash", "key", "size"))
    remove_fresh_dir(spark, path)
    return signed, heads, found


def _shingle_sets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """The n-grams of each text with their parity bits."""
    for batch in _pieces(batches):
        sets = [shingles(text) for text in batch]
        yield pd.DataFrame({"shingles": [s.view(np.int64) for s in sets], "bits": [parity(s) for s in sets],
                            "long_bits": [long_parity(s) for s in sets]})
    _words.clear()


def _write_sets(texts: DataFrame, heads: DataFrame, found: DataFrame, path: str) -> None:
    """Write all sets that a pair names: id (the set's key), size, bits, long_bits, shingles."""
    named = found.select(F.col("a").alias("key")).union(found.select("b")).distinct()
    wanted = _few(materialize(heads.join(named, "key").select("key", "head.text_hash")))

    @F.arrow_udf("shingles array<long>, bits array<long>, long_bits array<long>")
    def shingle_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for found in _shingle_sets(pandas_pieces(batches)):
            yield pa.RecordBatch.from_pandas(found, _SETS, preserve_index=False).to_struct_array()

    (texts.join(wanted, "text_hash").groupBy(F.col("key").alias("id")).agg(F.min("text").alias("text"))
     .select("id", shingle_sets("text").alias("s")).select("id", "s.*", F.size("s.shingles").alias("size"))
     .write.parquet(path))


def _with_text_hash(docs: DataFrame, name: str = "text_hash") -> DataFrame:
    return docs.withColumn(name, F.xxhash64(F.coalesce("text", F.lit(""))))


def _grouped(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``size`` and ``component`` (the key of a set; null without words) of every document."""
    spark = docs.sparkSession
    texts = _with_text_hash(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    signed, heads, found = _signature_matches(spark, texts)
    sets_path = fresh_output_dir(spark, "shingle_sets")
    _write_sets(texts, heads, found, sets_path)
    sets = spark.read.parquet(sets_path)
    first = _with_hubs(found)
    links = materialize(linked(found.filter("crowd is null and a != b").select("a", "b").union(first).distinct(), sets))
    labels = components(links)
    more = materialize(linked(_apart(found, labels, heads, sets), sets))
    if not more.isEmpty():
        labels = components(links.union(more))
    remove_fresh_dir(spark, sets_path)
    return signed.join(labels, F.col("key") == F.col("id"), "left").select(
        "doc_id", "text_hash", "size", F.when(F.col("size") > 0, F.coalesce("component", "key")).alias("component"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked when the sets of their lower-cased word 5-grams have a
    Jaccard similarity of at least 0.8; a component is what links connect, named by
    its smallest id. A text without words, or a null one, is linked with nothing.
    Rows that repeat an id keep their own row and links; a row with a null id has no component.
    """
    groups = materialize(_grouped(docs))
    names = groups.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("name"))
    return groups.join(names, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("name", "doc_id")).alias("component_id"))


def _few(ids: DataFrame) -> DataFrame:
    """Ids to join by: broadcast where their count is small enough, else shuffled."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Texts without words and rows with a null id stay; of equal rows one stays.
    """
    groups = materialize(_grouped(docs).filter("component is not null and doc_id is not null").groupBy(
        "component", "doc_id", "text_hash").agg(F.count("*").alias("rows")))
    first = groups.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    marked = materialize(groups.join(first, "component").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "rows",
        (F.struct("doc_id", "text_hash") == F.col("first")).alias("stays")))

    def of(rows: DataFrame) -> tuple[DataFrame, Column]:
        return _few(rows.select("_id", "_hash")), (F.col("doc_id") == F.col("_id")) & (F.col("_text_hash") == F.col("_hash"))

    kept = _with_text_hash(docs, "_text_hash").join(*of(marked.filter("not stays")), "left_anti")
    repeated = materialize(marked.filter("stays and rows > 1"))
    if not repeated.isEmpty():
        once = kept.join(*of(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
        kept = kept.join(*of(repeated), "left_anti").unionByName(once)
    return kept.select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
