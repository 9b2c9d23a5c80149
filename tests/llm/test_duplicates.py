"""N-gram join and spot signatures on small tables."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from creditpulse.llm import byte_bpe, ngram_join, spot_signatures
from creditpulse.llm.pieces import pandas_pieces


def _groups(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    """Every pair compared."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_join_equals_all_pairs(spark):
    draw = random.Random(1)
    words = [f"w{i}" for i in range(3000)]
    passage = " ".join(words[:60])
    texts = {}
    for base in range(60):
        text = draw.choices(words, k=draw.choice([1, 4, 5, 7, 12, 30, 80, 300]))
        for _ in range(draw.choice([1, 2, 5])):
            copy = list(text)
            for _ in range(draw.randrange(1 + len(copy) // 25)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts[len(texts)] = " ".join(copy)
    for _ in range(80):  # many documents that share a passage and little else
        texts[len(texts)] = passage + " " + " ".join(draw.choices(words, k=draw.choice([10, 60, 200])))
    found = ngram_join.near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == _groups(texts)


def test_long_parity_never_exceeds_the_difference(spark):
    draw = np.random.default_rng(2)
    rows, apart = [], []
    for size, other in [(3, 3), (120, 130), (1000, 1040), (4000, 4900), (9000, 9000)]:
        numbers = draw.integers(0, 2**63, size + other // 10, dtype=np.uint64)
        a, b = numbers[:size], numbers[len(numbers) - other:] if other <= len(numbers) else numbers
        rows.append((len(rows), ngram_join.long_parity(a).tolist(), ngram_join.long_parity(b).tolist()))
        apart.append(len(np.setxor1d(a, b)))
    pairs = spark.createDataFrame(rows, "i int, a array<long>, b array<long>")
    found = [r[0] for r in pairs.orderBy("i").select(ngram_join._bits_apart(F.col("a"), F.col("b"))).collect()]
    assert all(0.6 * n <= bits <= n for bits, n in zip(found, apart, strict=True))


def test_join_keeps_links_of_repeated_ids(spark):
    one, other = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    rows = [(1, one), (5, one + " more"), (5, other), (7, other + " more"), (8, other)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r["doc_id"], r["component_id"]) for r in ngram_join.near_duplicate_groups(table).collect())
    assert found == [(1, 1), (5, 1), (5, 5), (7, 5), (8, 5)]
    assert sorted(tuple(r) for r in ngram_join.one_per_group(table).collect()) == [(1, one), (5, other)]


def test_join_takes_odd_rows(docs, no_docs, texts):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicate_groups(docs).collect()}
    assert found.pop(None) == (1, None)
    assert found == _groups(texts)
    kept = ngram_join.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, *sorted({g for _, g in _groups(texts).values()})]
    assert ngram_join.one_per_group(no_docs).count() == 0


def test_fingerprints(docs, no_docs, texts):
    rows = spot_signatures.fingerprint_stability(docs.filter("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    by_id, ids = {r["doc_id"]: r for r in rows}, sorted(texts)
    assert sorted(by_id) == ids
    for i, doc_id in enumerate(ids):
        text, following = texts[doc_id] or "", texts[ids[(i + 1) % len(ids)]] or ""
        changed = len(text) // 4
        assert by_id[doc_id]["edited"] == text[:len(text) - changed] + following[:changed]
        assert by_id[doc_id]["n_chars"] == len(text)
    assert by_id[3]["fingerprint"] == by_id[4]["fingerprint"] == ""
    assert by_id[1]["near_next"] > 0.8 > by_id[6]["near_next"]
    assert spot_signatures.fingerprint_stability(docs).count() == len(texts) + 2
    assert spot_signatures.fingerprint_stability(no_docs).count() == 0


def test_likeness_of_sets_with_very_different_lengths():
    long = np.arange(100, dtype=np.uint32)
    assert spot_signatures.likeness(long[:2], long) == spot_signatures.likeness(long, long[:2]) == 0.02
    assert spot_signatures.likeness(long[:0], long) == 0 and spot_signatures.likeness(long[:0], long[:0]) == 1


def test_documents_that_share_half_their_text(spark):
    draw = random.Random(6)
    words = [f"w{i}" for i in range(20_000)]
    passage = draw.choices(words, k=100)
    texts = {i: " ".join(passage + draw.choices(words, k=100)) for i in range(0, 400, 2)}
    texts |= {i + 1: texts[i] + " one more" for i in range(0, 400, 20)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = ngram_join.near_duplicate_groups(table).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _groups(texts)


def test_tasks_hand_on_ngrams_in_small_pieces():
    texts = pd.Series([f"text {i} has a few words of its own" for i in range(1201)])
    found = list(ngram_join._shingle_sets(iter([texts])))
    assert max(map(len, found)) <= 500
    assert [list(s) for f in found for s in f["shingles"]] == [list(ngram_join.shingles(t).view(np.int64)) for t in texts]
    docs = pd.DataFrame({"doc_id": range(1201), "text": texts, "text_hash": range(1201)})
    signed = list(ngram_join._signed(iter([docs])))
    assert max(map(len, signed)) <= 500
    assert [i for f in signed for i in f["doc_id"]] == list(range(1201))


def test_texts_of_a_batch_become_strings_in_small_pieces():
    texts = pa.array([f"text {i}" for i in range(1201)])
    found = list(pandas_pieces(iter([texts, texts.slice(0, 0)])))
    assert [len(f) for f in found] == [500, 500, 201]
    assert [t for f in found for t in f] == texts.to_pylist()


def test_texts_encoded_in_pieces_keep_their_own_ids(spark):
    texts = [f"row {i} has its own words" for i in range(1201)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    ids = byte_bpe.encode_text(spark, byte_bpe.default_rank_path(), F.col("text"))
    codec = byte_bpe.Codec(byte_bpe.parse_ranks(open(byte_bpe.default_rank_path(), "rb").read()))
    assert {r["doc_id"]: bytes(r["ids"]) for r in docs.select("doc_id", ids.alias("ids")).collect()} == {
        i: codec.encode(text) for i, text in enumerate(texts)}
