"""Fill-in-the-middle texts, SimHash groups and vector codes against plain versions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from creditpulse.llm import fill_in_middle, simhash_groups, vector_codes

LETTERS = re.compile("[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def test_unit_index_finds_every_cut():
    draw = random.Random(3)
    texts = ["", "a", "é", "word", "x" * 50, " ".join("ab é 漢字 🙂 Z9".split() * 9)]
    texts += ["".join(draw.choices("abZ é漢🙂\n", k=draw.randrange(1, 90))) for _ in range(60)]
    for text in texts:
        units = LETTERS.findall(text)
        for block in (1, 3, 16, 4096):
            index = fill_in_middle.UnitIndex(text.encode(), block)
            assert (index.units, index.points) == (len(units), len(text))
            for n in range(len(units) + 1):
                before = "".join(units[:n])
                assert index.cut(n) == (len(before.encode()), len(before))


def _plain_middle(doc_id, text):
    """n, form, prefix and middle length, and output of one document."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = LETTERS.findall(text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_equal_a_plain_version_and_restore_the_text(spark, docs, no_docs):
    draw = random.Random(4)
    rows = [(i, "".join(draw.choices("ab <>SPM\né漢.", k=draw.randrange(80)))) for i in range(150)]
    # Made-up texts: one that holds a marker, a very long one without spaces, and a null id.
    rows += [(200, "a <S> b"), (201, "é1" * 60_000), (202, "y" * 70_000), (None, "no id"), (5, "another text")]
    more = spark.createDataFrame(rows, "doc_id long, text string")
    for table in (docs, more):
        found = fill_in_middle.fill_in_middle(table).withColumn(
            "restored", fill_in_middle.restored_text(F.col("output"), F.col("form"))).collect()
        assert len(found) == table.count()
        for r in found:
            assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == _plain_middle(r["doc_id"], r["text"])
            assert r["restored"] == (r["text"] or "")
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(no_docs).count() == 0
    clashing = docs.withColumn("output", F.lit("x")).withColumn("n", F.lit("y"))
    assert fill_in_middle.fill_in_middle(clashing).filter("output = 'x'").count() == 0


def _plain_print(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_groups(prints):
    """Smallest id of every (id, fingerprint) row's component, by comparing all pairs."""
    group = {p: {p} for _, p in prints}
    for a in list(group):
        for b in list(group):
            if bin(a ^ b).count("1") <= 3 and group[a] is not group[b]:
                both = group[a] | group[b]
                for p in both:
                    group[p] = both
    return [min((i for i, q in prints if q in group[p] and i is not None), default=None) for _, p in prints]


def test_simhash_groups_equal_all_pairs(spark, docs, no_docs, monkeypatch):
    draw = random.Random(6)
    words = [f"W{i}é" for i in range(500)]
    rows = [(None, "only here"), (3, "repeated id"), (3, None), (4, "")]
    for _ in range(60):
        text = draw.choices(words, k=draw.choice([1, 2, 3, 10, 200]))
        for _ in range(draw.choice([1, 4])):
            copy = list(text)
            copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append((10 + len(rows), draw.choice([" ", "\n ", "\t"]).join(copy)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for docs_ in (table, docs):
        rows = [(r["doc_id"], _plain_print(r["text"])) for r in docs_.collect()]
        expected = sorted(map(str, zip(rows, _plain_groups(rows), strict=True)))
        for limit in (200_000, 3):  # one task for each pair of upper nodes, and many levels down
            monkeypatch.setattr(simhash_groups.close_links, "__defaults__", (limit,))
            found = simhash_groups.simhash_groups(docs_).collect()
            assert sorted(str(((r["doc_id"], r["fingerprint"] % 2**64), r["component_id"])) for r in found) == expected
    assert simhash_groups.simhash_groups(no_docs).count() == 0


def test_trie_join_equals_all_pairs():
    rng = np.random.default_rng(8)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (600, 3)).astype(np.uint64)
    prints = np.unique(np.concatenate([centres, np.bitwise_xor.reduce(flips, 1) ^ rng.choice(centres, 600)]))
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    found = np.zeros_like(close)
    for i, j in simhash_groups.close_pairs(prints, None):
        assert not found[i, j].any()
        found[i, j] = True
    assert np.array_equal(found, np.triu(close, 1))
    left, right = np.sort(prints[::2]), np.sort(prints[1::2])
    pairs = {(int(left[a]), int(right[b])) for i, j in simhash_groups.close_pairs(left, right)
             for a, b in zip(i, j, strict=True)}
    assert pairs == {(int(a), int(b)) for a in left for b in right if (int(a) ^ int(b)).bit_count() <= 3}


def _plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks, with every distance computed."""
    cuts = np.array_split(np.arange(vectors.shape[1]), parts)
    books = [vectors[:entries, c].copy() for c in cuts]
    for turn in range(rounds + 1):
        apart = [((vectors[:, None, c] - book[None]) ** 2).sum(2) for c, book in zip(cuts, books, strict=True)]
        codes = [a.argmin(1) for a in apart]
        for c, book, code in zip(cuts, books, codes, strict=True):
            for e in np.unique(code) if turn < rounds else ():
                mine = vectors[code == e][:, c]
                book[e] = mine.sum(0) // len(mine)
    return np.stack(codes, 1), sum(a.min(1) for a in apart), books


def test_codes_equal_all_distances(spark):
    rng = np.random.default_rng(9)
    vectors = np.concatenate([rng.integers(-60, 60, (300, 12)), rng.integers(-3, 3, (200, 12))])[rng.permutation(500)]
    rows = [(i * 3, v.tolist(), f"g{i % 3}") for i, v in enumerate(vectors)]
    odd = [(None, [0] * 12, "x"), (1, None, "x"), (7, [1, 2], "x")]
    table = spark.createDataFrame(rows + odd, "id long, vector array<long>, extra string").repartition(5)
    for parts, entries in ((4, 16), (5, 64)):
        codes, errors, books = _plain_codes(vectors, parts, entries, 2)
        found, learned = vector_codes.compress_vectors(table, ["extra"], parts, entries)
        assert all(np.array_equal(a, b) for a, b in zip(books, learned, strict=True))
        found = found.orderBy("id").collect()
        assert [(r["id"], list(r["code"]), r["error"], r["extra"]) for r in found] == [
            (i * 3, c.tolist(), e, f"g{i % 3}") for i, (c, e) in enumerate(zip(codes, errors, strict=True))]


def test_few_vectors_and_none(spark):
    few = spark.createDataFrame([(1, [3, 4]), (1, [3, 4]), (2, [3, 4])], "id long, vector array<long>")
    codes, books = vector_codes.compress_vectors(few, parts=2)
    assert [(r["id"], bytes(r["code"]), r["error"]) for r in codes.orderBy("id").collect()] == [
        (1, b"\0\0", 0), (1, b"\0\0", 0), (2, b"\0\0", 0)]
    assert [b.tolist() for b in books] == [[[3], [3]], [[4], [4]]]
    codes, books = vector_codes.compress_vectors(few.limit(0))
    assert codes.count() == 0 and books == []


def test_pivots_spare_most_distances():
    rng = np.random.default_rng(1)
    rows = rng.integers(-40, 40, (2000, 4))
    entries = rows[:64]
    pivots = vector_codes.choose_pivots(entries)
    nearest, distance, computed = vector_codes.nearest_entries(rows, vector_codes._distances(rows, pivots), entries, pivots)
    apart = ((rows[:, None] - entries[None]) ** 2).sum(2)
    assert np.array_equal(nearest, apart.argmin(1)) and np.array_equal(distance, apart.min(1))
    assert computed < 0.25 * apart.size
