"""Fill-in-the-middle training texts: a document's middle part moves to its end, behind markers.

The cuts are made between units: words of the letters A to Z, and single other
characters. A text is read in blocks of fixed size. A Fenwick tree keeps how many
units and code points begin in each block, so a cut's block is found by binary
lifting, and only that block is looked at again to find the place of the cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10  # texts that stay as they are
SUFFIX_FIRST_PERCENT = 20  # of the others, those that begin with their suffix
SEED = 1


class UnitIndex:
    """Finds units in a UTF-8 text by their number."""

    def __init__(self, text: bytes, block: int = BLOCK_BYTES):
        self.text, self.block = np.frombuffer(text, np.uint8), block
        starts = np.arange(0, len(text), block)
        counts = [np.add.reduceat(marks, starts, dtype=np.int64).tolist() if len(text) else [] for marks in self._begins()]
        self.tree = [(0, 0), *zip(*counts, strict=True)]
        self.units, self.points = sum(counts[0]), sum(counts[1])
        for i in range(1, len(self.tree)):
            above = i + (i & -i)
            if above < len(self.tree):
                self.tree[above] = (self.tree[above][0] + self.tree[i][0], self.tree[above][1] + self.tree[i][1])

    def _begins(self, start: int = 0, stop: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Whether a unit and whether a code point begins at each byte."""
        before = max(0, start - 1)
        part = self.text[before:stop]
        letter = (part | 32) - np.uint8(97) < 26
        point = part & 0xC0 != 0x80
        unit = point.copy()
        unit[1:] &= ~(letter[1:] & letter[:-1])
        return unit[start - before:], point[start - before:]

    def cut(self, units: int) -> tuple[int, int]:
        """Bytes and code points that the first ``units`` units take."""
        blocks = points = 0
        left = units
        step = 1 << (len(self.tree) - 1).bit_length()
        while step := step >> 1:
            if blocks + step < len(self.tree) and self.tree[blocks + step][0] <= left:
                blocks += step
                left -= self.tree[blocks][0]
                points += self.tree[blocks][1]
        start = blocks * self.block
        if start >= len(self.text):
            return len(self.text), points
        unit, point = self._begins(start, start + self.block)
        place = int(np.flatnonzero(unit)[left])
        return start + place, points + int(np.count_nonzero(point[:place]))


_PARTS = "n long, prefix binary, middle binary, suffix binary, prefix_chars long, middle_chars long"


def _three_parts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, first, second in batches:
        rows = []
        for text, *numbers in zip(texts, first, second, strict=True):
            index = UnitIndex(text)
            (a, a_chars), (b, b_chars) = (index.cut(n) for n in sorted(n % (index.units + 1) for n in numbers))
            rows.append((index.units, text[:a], text[a:b], text[b:], a_chars, b_chars - a_chars))
        yield pd.DataFrame(rows, columns=["n", "prefix", "middle", "suffix", "prefix_chars", "middle_chars"])


def _draws(key: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2 ** 32 from a document's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` with n (units), form, prefix_chars, middle_chars and output, the text to train on.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``. Cuts and forms depend
    on ``doc_id`` and the seed alone, so rows that repeat an id are drawn alike; a null id has draws of its own. Empty
    and null texts, and those that hold a marker themselves, stay plain: their output is the text (null: empty) and
    their lengths are null. Existing columns of these names are replaced.
    """
    first, second, plain, order = _draws(F.col("doc_id"), seed)
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (plain % 100 >= 100 - PLAIN_PERCENT), "plain")
            .when(order % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm"))
    parts = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in _ADDED], text.alias("_text"),
                        form.alias("form"),
                        F.pandas_udf(_three_parts, _PARTS)(text.cast("binary"), first, second).alias("_parts"))
    prefix, middle, suffix = (F.col(f"_parts.{p}").cast("string") for p in ("prefix", "middle", "suffix"))
    cut = F.col("form") != "plain"
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.col("_text")))
    return parts.withColumns({
        "n": F.col("_parts.n"), "prefix_chars": F.when(cut, F.col("_parts.prefix_chars")),
        "middle_chars": F.when(cut, F.col("_parts.middle_chars")), "output": output}).drop("_text", "_parts")


_ADDED = ("n", "form", "prefix_chars", "middle_chars", "output")


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(F.substring(output, len(PREFIX) + 1, 2**31 - 1),
                    f"{PREFIX}|{SUFFIX}|{MIDDLE}", 3)
    return (F.when(form == "psm", F.concat(parts[0], parts[2], parts[1]))
            .when(form == "spm", F.concat(parts[1], parts[2], parts[0])).otherwise(output))


def document_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, form and lengths of every document's training text, with digests of it and of the text restored from it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
