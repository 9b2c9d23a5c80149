"""Document fingerprints from spot signatures.

A signature is a common word (an anchor) with the content words that follow it.
Common words are spread over the running text and are rare in menus and lists,
so the set of signatures describes what a document says, and survives edits
elsewhere in it. Fingerprints are compared by the Jaccard likeness of the sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
ANCHORS = frozenset("""
a an and are as at be by for from in is it of on or that the this to was with
als auf aus bei das dem den der des die ein eine für im ist mit nicht sich und von zu
au aux ce dans des du elle en est et il la le les ou par pas pour qui sur un une
al con de del el ella es la las los no o para por que se su un una y
""".split())
CHAIN = 2
_PUNCTUATION = str.maketrans(dict.fromkeys(".,;:!?\"()[]«»¿¡…", " "))


def signatures(text: str, anchors: frozenset[str] = ANCHORS, chain: int = CHAIN) -> np.ndarray:
    """Sorted distinct 32-bit hashes of the signatures of a text.

    Besides the common words, the beginning of the text and one in eight other
    words (chosen by hash) are anchors, so lists and texts in other languages
    have signatures too. Only a text without words has none.
    """
    words = text.lower().translate(_PUNCTUATION).split()
    content = [w for w in words if w not in anchors]
    found, seen = {" ".join(["", *words[:chain + 1]])} if words else set(), 0
    for word in words:
        if word in anchors:
            found.add(" ".join([word, *content[seen:seen + chain]]))
        else:
            seen += 1
            if not crc32(word.encode()) & 7:
                found.add(" ".join([word, *content[seen:seen + chain]]))
    return np.unique(np.fromiter((crc32(s.encode()) for s in found), dtype=np.uint32, count=len(found)))


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Jaccard likeness of two signature sets, whatever their lengths. Two empty sets are alike."""
    common = len(np.intersect1d(left, right, assume_unique=True))
    together = len(left) + len(right) - common
    return common / together if together else 1.0


def fingerprint(found: np.ndarray) -> str:
    """The signature set as text: 8 hexadecimal digits each, ascending."""
    return found.astype(">u4").tobytes().hex()


def with_next_document(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` dealt into ranges of ids, sorted, each range followed by the first row of the next.

    That extra row is marked ``ahead``; the last range is followed by the very
    first row. Null ids come first, null texts become empty. Rows that repeat an
    id follow each other in the order of their texts.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300)).alias("place"))
    cuts = rows.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    splits = [-float("inf"), *sorted({0.0, *cuts}), float("inf")]
    rows = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(rows)
    # One row per range: few enough for the driver, whatever the number of documents.
    firsts = sorted(rows.groupBy("range").agg(F.min("place")).collect())
    follows = [(place, int(firsts[i - 1][0])) for i, (_, place) in enumerate(firsts)]
    ahead = docs.sparkSession.createDataFrame(follows, "place double, before int")
    return (rows.join(F.broadcast(ahead), "place", "left")
            .withColumn("copy", F.explode(F.filter(
                F.array(F.struct(F.col("range").cast("int").alias("range"), F.lit(False).alias("ahead")),
                        F.struct(F.col("before").alias("range"), F.lit(True).alias("ahead"))),
                lambda copy: copy["range"].isNotNull())))
            .select("copy.range", "copy.ahead", "doc_id", "text")
            .repartitionById(len(splits) - 1, "range")
            .sortWithinPartitions("range", "ahead", "doc_id", "text"))


def _edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by the beginning of the following one."""
    changed = len(text) // 4
    return text[:len(text) - changed] + following[:changed]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    before = None
    for batch in batches:
        out = []
        for part, ahead, doc_id, text in zip(batch["range"], batch["ahead"], batch["doc_id"], batch["text"],
                                             strict=True):
            if before is None and ahead:
                continue
            found = signatures(text)
            if before is not None:
                last_id, last_text, last_found = before
                edited = _edited(last_text, text)
                edited_found = signatures(edited)
                out.append((last_id, len(last_text), edited, fingerprint(last_found), fingerprint(edited_found),
                            likeness(last_found, edited_found), likeness(last_found, found)))
            before = None if ahead else (doc_id, text, found)
        yield pd.DataFrame(out, columns=["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint",
                                         "near_edited", "near_next"]).astype({"doc_id": "Int64"})


def fingerprint_stability(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents, held against an edited copy and against an unrelated text.

    The edited copy has the last quarter of its characters replaced by the
    beginning of the next document; that document is the unrelated text.
    """
    return with_next_document(docs).mapInPandas(
        _compare, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and of its edited copy, with their likeness."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return fingerprint_stability(docs).select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next")
