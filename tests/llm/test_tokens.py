"""Token operators against the tokenizer libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from creditpulse.llm import byte_bpe, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
WORD_FILE = os.path.join(FOLDER, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def odd_texts() -> list[str]:
    draw = random.Random(3)
    ranges = [(32, 127), (160, 1000), (0x4E00, 0x9000), (9, 14), (0x1F300, 0x1FAFF)]
    made = ["".join(chr(draw.randrange(*draw.choice(ranges))) for _ in range(80)) for _ in range(400)]
    return ["", " ", "a  b", "\n a", "don't 'll x's", "a" * 5000, "=-=" * 900, "a<|endoftext|>b c", "\x1c \x85 b", *made]


def test_transducer_equals_library(odd_texts):
    ranks = byte_bpe.parse_ranks(open(byte_bpe.default_rank_path(), "rb").read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = byte_bpe.Codec(ranks)
    for text in odd_texts:
        packed = codec.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == library.encode_ordinary(text)
        assert "".join(byte_bpe.decoded(codec.transducer.tokens, packed, step=3)) == codec.decode(packed) == text


def test_chunked_counts_equal_library(odd_texts):
    tokenizer = Tokenizer.from_file(WORD_FILE)
    whole = [len(e.ids) for e in tokenizer.encode_batch(odd_texts, add_special_tokens=False)]
    assert [token_counts.count_in_chunks(tokenizer, t, 16, 4) for t in odd_texts] == whole
    assert token_counts.WordCounter(open(WORD_FILE, encoding="utf-8").read()).count(odd_texts) == whole


def test_tables(docs, no_docs, texts):
    tokenizer = Tokenizer.from_file(WORD_FILE)
    counted = token_counts.with_token_counts(docs, WORD_FILE, out="size").collect()
    assert len(counted) == len(texts) + 2
    for row in counted:
        assert row["size"] == len(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids)
    encoded = byte_bpe.encode_documents(docs, byte_bpe.default_rank_path())
    assert all(row["decoded"] == (row["text"] or "") for row in encoded.collect())
    assert token_counts.with_token_counts(no_docs, WORD_FILE).count() == 0
    assert byte_bpe.encode_documents(no_docs, byte_bpe.default_rank_path()).count() == 0


def test_long_text_without_white_space_is_encoded_a_few_times_at_most():
    class Measured:
        def __init__(self):
            self.tokenizer, self.chars = Tokenizer.from_file(WORD_FILE), 0

        def encode(self, text, add_special_tokens):
            self.chars += len(text)
            return self.tokenizer.encode(text, add_special_tokens=add_special_tokens)

    draw = random.Random(8)
    text = "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(60_000))
    measured = Measured()
    assert token_counts.count_in_chunks(measured, text, 1000, 50) == len(
        measured.tokenizer.encode(text, add_special_tokens=False).ids)
    assert measured.chars < 4 * len(text)


def test_ends_of_words_build_no_states():
    transducer = byte_bpe.Transducer(byte_bpe.parse_ranks(open(byte_bpe.default_rank_path(), "rb").read()))
    stem = b" qzxqjw"
    transducer.encode(stem + b"a")
    built = len(transducer.states)
    for end in b"bcdefghi":
        assert transducer.encode(stem + bytes([end])) == transducer.merge(stem + bytes([end]))
    assert len(transducer.states) == built


def test_words_that_differ_in_marks_only_are_merged_once(monkeypatch):
    codec = byte_bpe.Codec(byte_bpe.parse_ranks(open(byte_bpe.default_rank_path(), "rb").read()))
    merged, encode = [], codec.transducer.encode
    monkeypatch.setattr(codec.transducer, "encode", lambda piece: merged.append(piece) or encode(piece))
    text = "so qzxqjwa, qzxqjwa. qzxqjwa\nqzxqjwa qzxqjwa!"
    assert codec.decode(codec.encode(text)) == text
    assert merged.count(b" qzxqjwa") == 1
    assert len(merged) == len(set(merged))
