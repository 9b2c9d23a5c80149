"""Token counts of whole texts with a word-level BPE tokenizer file.

The counts equal those of the ``tokenizers`` library on the whole text. Text of
ordinary length is counted word by word: a space always ends a token of this
kind of tokenizer, so a word counts the same wherever it stands, and repeated
words are encoded once. Huge texts are encoded in overlapping chunks with
offsets, and neighbouring chunks are spliced at a boundary that both agree on.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
CACHED_WORDS = 800_000
BATCH_CHARS = 1_000_000
_SPACE = re.compile(r"\s")


def _starts(tokenizer, text: str, begin: int, end: int) -> list[int]:
    """Where the tokens of ``text[begin:end]`` start, as positions in ``text``."""
    encoding = tokenizer.encode(text[begin:end], add_special_tokens=False)
    return [begin + start for start, _ in encoding.offsets]


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a long text, from overlapping chunks.

    A boundary is stable where a token starts right after white space: nothing
    to its left can change the tokens to its right. Two chunks are spliced at
    the last stable boundary that both encodings have inside their overlap.
    Without one, the overlap doubles, at most to all that is not counted yet. The
    next chunk is as long as that part, so the pieces of a text without white space
    double and their sum stays in proportion to the text.
    """
    total, counted_to, begin = 0, 0, 0
    end = min(chunk, len(text))
    left = _starts(tokenizer, text, begin, end)
    while end < len(text):
        width = overlap
        next_end = min(len(text), end + max(chunk, end - counted_to))
        while True:
            next_begin = max(counted_to, end - width)
            if next_begin > counted_to and not _SPACE.search(text, next_begin, end - 1):
                width *= 2
                continue
            right = _starts(tokenizer, text, next_begin, next_end)
            common = set(left).intersection(right)
            stable = max((p for p in common if next_begin < p < end and text[p - 1].isspace()), default=None)
            if stable is not None:
                total += sum(counted_to <= p < stable for p in left)
                counted_to = stable
                break
            if next_begin == counted_to:  # the right chunk covers all that is not counted yet
                break
            width *= 2
        left, end = right, next_end
    return total + sum(p >= counted_to for p in left)


class WordCounter:
    """Counts tokens of texts; keeps the counts of words it has seen, up to a bound."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.counts: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Token counts of the texts, in their order."""
        out: list[int] = []
        block: list[str] = []
        size = 0
        for text in texts:
            block.append(text)
            size += len(text)
            if size >= BATCH_CHARS:
                out += self._count_block(block)
                block, size = [], 0
        return out + self._count_block(block)

    def _count_block(self, texts: list[str]) -> list[int]:
        words = [None if len(t) > CHUNK_CHARS else t.replace("\n", " ").split(" ") for t in texts]
        if len(self.counts) > CACHED_WORDS:
            self.counts.clear()
        new = list(set().union(*(w for w in words if w)).difference(self.counts))
        encodings = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.counts.update(zip(new, map(len, encodings), strict=True))
        known = self.counts.__getitem__
        return [count_in_chunks(self.tokenizer, t) if w is None else sum(map(known, w))
                for t, w in zip(texts, words, strict=True)]


@lru_cache(maxsize=1)
def _counter(tokenizer_json: str) -> WordCounter:
    """The counter of a Python worker, kept from task to task with the words it has seen."""
    return WordCounter(tokenizer_json)


def with_token_counts(docs: DataFrame, tokenizer_path: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text in the column ``out``.

    No begin, end or other added tokens are counted; strings of special tokens
    inside a text count as the tokenizer file has it. A null text counts as
    empty: 0 tokens. Rows, repeated ones too, stay as they are; an existing
    column named ``out`` is replaced. ``tokenizer_path`` is read once on the
    driver (a vocabulary file of a few MB) and sent to the executors.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tokenizer_json.value)
        for batch in batches:
            yield pd.Series(counter.count(batch.tolist()), dtype="int64")

    return docs.withColumn(out, count(F.coalesce(F.col(text), F.lit(""))))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return with_token_counts(docs, path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
