"""Byte-level BPE encoding and decoding with a rank file.

The merge ranks are compiled into a transducer that reads a piece of text byte
by byte and emits tokens as soon as they are certain. Its states are built when
they are first reached. Decoding maps ids to bytes and runs them through an
incremental UTF-8 decoder, so neither direction needs a text in one piece.

Why one pass suffices: the encoding of a prefix, without its last token, is the
encoding of a shorter prefix. So each prefix has one possible last token: the
one that its predecessor's last token does not merge with. A state holds the
positions at which a token can still begin, with the tokens that lead there.
"""

from __future__ import annotations

import base64
import codecs
import os
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.llm.pieces import pandas_pieces

#: How texts are split before merging (the rank files are made for this pattern).
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_STATES = 150_000
NO_MERGE = 1 << 40
#: Bytes that are read before the tokens that are certain by then leave the transducer.
LOOKAHEAD = 1024
#: Bytes of pieces and their ids that are remembered, with what Python adds to each.
KEPT_BYTES = 64_000_000
PIECE_BYTES = 150


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and ids from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}


class Transducer:
    """Turns pieces of bytes into token ids, one byte at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.prefixes = {token[:n] for token in ranks for n in range(1, len(token))}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.halves: dict[int, list[int]] = {}
        self._restart()

    def _restart(self) -> None:
        #: state number -> open positions: (bytes read since, last token before)
        self.states: list[tuple[tuple[bytes, int], ...]] = [((b"", -1),)]
        self.numbers = {self.states[0]: 0}
        #: state number -> byte -> (arcs of the next state, last token, next state)
        self.arcs: list[dict[int, tuple[dict, int, int]]] = [{}]

    def forget(self) -> None:
        """Drop all states. Their arcs lead to each other, so their memory would not be free at once otherwise."""
        for arcs in self.arcs:
            arcs.clear()
        self._restart()

    def merge(self, piece: bytes, below: int = NO_MERGE) -> list[int]:
        """Merge by lowest rank, leftmost first, as long as ranks are below the given one."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        ranks = [self.ranks.get(a + b, NO_MERGE) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks and (lowest := min(ranks)) < below:
            i = ranks.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            for k in (i - 1, i):
                if 0 <= k < len(ranks):
                    ranks[k] = self.ranks.get(parts[k] + parts[k + 1], NO_MERGE)
        return [self.ranks[p] for p in parts]

    def _halves(self, token: int) -> list[int]:
        """The two tokens whose merge makes this one; none for a single byte, more if no merges make it."""
        if token not in self.halves:
            piece = self.tokens[token]
            self.halves[token] = self.merge(piece, token) if len(piece) > 1 else []
        return self.halves[token]

    def _follows(self, last: int, token: int) -> bool:
        """Whether ``token`` stays a token of its own after ``last`` (-1: at the start)."""
        key = (last, token)
        if key not in self.pairs:
            if len(self.pairs) > KEPT_STATES:
                self.pairs.clear()
            self.pairs[key] = len(self._halves(token)) <= 2 and (last < 0 or self._stay_apart(last, token))
        return self.pairs[key]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbours are never merged across their border.

        Their merges are undone from the last one back. At each step the pieces at the border would have been merged,
        had their rank come before that of the merge just undone.
        """
        limit, tokens, ranks = NO_MERGE, self.tokens, self.ranks
        while ranks.get(tokens[left] + tokens[right], NO_MERGE) >= limit:
            of_left, of_right = self._halves(left), self._halves(right)
            if of_left and (left > right or not of_right):
                limit, left = left, of_left[-1]
            elif of_right:  # of equal merges the left one comes first, so a border piece wins a tie here
                limit, right = right + 1, of_right[0]
            else:
                return True
        return False

    def _arc(self, state: int, byte: int) -> tuple[dict, int, int]:
        """Build the step from a state on a byte: where it leads, and the last token of the text so far."""
        open_positions, here, end = [], -1, bytes((byte,))
        ranks, prefixes, pairs = self.ranks, self.prefixes, self.pairs
        for read, last in self.states[state]:
            read += end
            if here < 0 and read in ranks:
                token = ranks[read]
                follows = pairs.get((last, token))
                if self._follows(last, token) if follows is None else follows:
                    here = token
            if read in prefixes:
                open_positions.append((read, last))
        open_positions.append((b"", here))
        key = tuple(open_positions)
        target = self.numbers.setdefault(key, len(self.states))
        if target == len(self.states):
            self.states.append(key)
            self.arcs.append({})
        return self.arcs[state].setdefault(byte, (self.arcs[target], here, target))

    def _last(self, state: int, byte: int) -> int:
        """The last token of a piece that ends with this byte. No state is built, as nothing follows."""
        arc = self.arcs[state].get(byte)
        if arc:
            return arc[1]
        end, known, pairs = bytes((byte,)), self.ranks.get, self.pairs
        for read, last in self.states[state]:
            token = known(read + end)
            if token is not None:
                follows = pairs.get((last, token))
                if self._follows(last, token) if follows is None else follows:
                    return token
        return -1

    def _certain(self, ends: list[int], starts: set[int]) -> int:
        """The last position that every way to the open positions passes: tokens before it are final."""
        while len(starts) > 1:
            latest = max(starts)
            starts.remove(latest)
            starts.add(latest - self.lengths[ends[latest]])
        return starts.pop()

    def _trace(self, ends: list[int], stop: int) -> list[int]:
        """The tokens up to ``stop``, from the last token of each prefix."""
        out, lengths = [], self.lengths
        while stop:
            token = ends[stop]
            out.append(token)
            stop -= lengths[token]
        return out[::-1]

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one piece. A piece that is a token itself gets that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.states) > KEPT_STATES:
            self.forget()
        out, ends, state, arcs, wait = [], [-1], 0, self.arcs[0], LOOKAHEAD
        add = ends.append
        for byte in piece[:min(LOOKAHEAD, len(piece)) - 1]:  # nothing leaves before the end of a short piece
            arcs, last, state = arcs.get(byte) or self._arc(state, byte)
            add(last)
        for byte in piece[LOOKAHEAD - 1:-1]:
            arcs, last, state = arcs.get(byte) or self._arc(state, byte)
            ends.append(last)
            if len(ends) > wait:
                final = self._certain(ends, {len(ends) - 1 - len(read) for read, _ in self.states[state]})
                out += self._trace(ends, final)
                ends = [-1, *ends[final + 1:]]
                wait = LOOKAHEAD + 2 * len(ends)
        ends.append(self._last(state, piece[-1]))
        return out + self._trace(ends, len(ends) - 1)


class Codec:
    """Encodes texts to packed ids (little-endian, 4 bytes each) and back."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.pieces: dict[str, bytes] = {}
        self.held = 0

    def _piece(self, piece: str) -> bytes:
        """Packed ids of one match of the split pattern, remembered."""
        if self.held > KEPT_BYTES:
            self.pieces.clear()
            self.held = 0
        ids = self.transducer.encode(piece.encode())
        packed = self.pieces[piece] = struct.pack(f"<{len(ids)}I", *ids)
        self.held += PIECE_BYTES + 4 * len(piece) + len(packed)
        return packed

    def _pack(self, text: str) -> bytes:
        known = self.pieces.get
        return b"".join([known(piece) or self._piece(piece) for piece in self.split(text)])

    def encode(self, text: str) -> bytes:
        """Packed ids of the text.

        The split pattern always starts a new piece at a space that follows a
        visible character, so a word after such a space is looked up whole and
        split only if it is not a known piece. Texts with other white space
        before a space go the direct way.
        """
        first, *rest = text.split(" ")
        if rest and (not first or first[-1].isspace()):
            return self._pack(text)
        known, out = self.pieces.get, [self._pack(first)]
        for word in rest:
            ids = known(" " + word)
            if ids is None:
                if not word or word[-1].isspace():
                    return self._pack(text)
                ids = self._pack(" " + word)
            out.append(ids)
        return b"".join(out)

    def decode(self, packed: bytes) -> str:
        """Text of packed ids."""
        return "".join(decoded(self.transducer.tokens, packed))


def decoded(tokens: dict[int, bytes], packed: bytes, step: int = 65_536) -> Iterator[str]:
    """Text of packed ids, piece by piece; characters that span pieces stay whole."""
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    ids = np.frombuffer(packed, dtype="<u4")
    for start in range(0, len(ids), step):
        yield decoder.decode(b"".join(map(tokens.__getitem__, ids[start:start + step].tolist())))
    yield decoder.decode(b"", final=True)


# A codec grows with the words that it meets, so each partition has its own, and its memory is free for the next stage.

def _shared_ranks(spark: SparkSession, rank_path: str):
    with open(rank_path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_text(spark: SparkSession, rank_path: str, text: Column) -> Column:
    """Ids of each whole text as binary, 4 little-endian bytes per id; null counts as empty."""
    rank_file = _shared_ranks(spark, rank_path)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(parse_ranks(rank_file.value))
        for texts in pandas_pieces(batches):
            yield pa.array([codec.encode(text) for text in texts], pa.binary())
        codec.transducer.forget()

    return encode(F.coalesce(text, F.lit("")))


def decode_ids(spark: SparkSession, rank_path: str, ids: Column) -> Column:
    """Text of each row of packed ids; null gives an empty text, a broken character the replacement character."""
    rank_file = _shared_ranks(spark, rank_path)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = {rank: token for token, rank in parse_ranks(rank_file.value).items()}
        for batch in batches:
            yield batch.map(lambda packed: "".join(decoded(tokens, packed))).astype(object)

    return decode(F.coalesce(ids, F.lit(b"")))


def encode_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """``docs`` with ``ids`` (packed) and ``decoded``, the text that the ids give back.

    Rows, repeated ones too, stay as they are; existing columns of these names
    are replaced. One worker does both, so a task holds one codec.
    """
    rank_file = _shared_ranks(docs.sparkSession, rank_path)

    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = Codec(parse_ranks(rank_file.value))
        for batch in batches:
            ids = [codec.encode(text) for text in batch]
            yield pd.DataFrame({"ids": ids, "decoded": [codec.decode(packed) for packed in ids]}, dtype=object)
        codec.transducer.forget()

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("ids", "decoded")]
    return docs.select(*kept, both(F.coalesce("text", F.lit(""))).alias("_coded")).select(
        *kept, "_coded.ids", "_coded.decoded")


def default_rank_path() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_ids(spark: SparkSession, tables_dir: str, rank_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes that they decode to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, rank_path or default_rank_path()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
