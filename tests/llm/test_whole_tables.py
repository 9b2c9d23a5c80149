"""The jobs over whole tables against plain Python versions, digests and rounding included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql.types import ArrayType, FloatType, LongType, StructField, StructType
from tokenizers import Tokenizer

from creditpulse.llm import (byte_bpe, ngram_join, private_data, source_mix, spot_signatures, token_counts, url_verdicts,
                             vector_search)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _made_texts() -> dict[int, str | None]:
    """Made-up texts; the addresses, numbers and cards in them are invented for the test."""
    draw = random.Random(11)
    words = ["river", "Mill", "naïve", "東京", "stone", "𝒳-ray", "quiet", "lantern", "of", "the", "and", "orchard"]
    texts = {i: " ".join(draw.choice(words) for _ in range(draw.randrange(1, 120))) for i in range(30)}
    # Texts that share from three quarters to all of their shingles.
    base = [f"w{i}" for i in range(104)]
    for i, changed in enumerate([0, 5, 10, 11, 12, 20]):
        texts[100 + i] = " ".join(base[:len(base) - changed] + [f"x{i}-{j}" for j in range(changed)])
    texts[200] = "é write to jo.doe+x@mail.example.org, or a@b; 10.0.0.256 10.1.2.3.4 and 192.168.1.77."
    texts[201] = "𝒳 card 4111 1111 1111 1111, not 4111 1111 1111 1112; call +44 (20) 7946-0958 or +1 555 or 4111-1111-1111-1111"
    texts[202] = "ip 1.2.3.4 mail 1.2.3.4@5.6 +12345678901234 +1234567890123456"
    texts |= {300: None, 301: "", 302: " \t\n", 303: "one two", 304: "ONE\x0btwo", 305: "z" * 9000, 306: "<|endoftext|> don't"}
    return texts


@pytest.fixture(scope="module")
def texts():
    return _made_texts()


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    sources = [None, "a", "b", "B", "é"]
    rows = [(i, t, "en", sources[min(i % 7, 4)]) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(
        f"{folder}/documents.parquet")
    return folder


def _by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def _sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_token_counts_and_ids(spark, tables, texts):
    folder = os.environ["TOKENIZER_DIR"]
    words = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    counted = _by_id(token_counts.document_token_counts(spark, tables))
    ranks = byte_bpe.parse_ranks(open(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), "rb").read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = _by_id(byte_bpe.document_ids(spark, tables))
    assert counted.keys() == encoded.keys() == texts.keys()
    for i, text in texts.items():
        n = len(words.encode(text or "", add_special_tokens=False).ids)
        assert counted[i][1:4] == (len((text or "").encode()), n, n > 2048)
        ids = library.encode_ordinary(text or "")
        assert encoded[i][1:4] == (len(ids), _sha(np.array(ids, "<u4").tobytes()), _sha(text or ""))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_private_spans(spark, tables, texts):
    def digits(s):
        return re.sub("[^0-9]", "", s)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and _luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    }
    found = _by_id(private_data.document_private_data(spark, tables))
    assert found.keys() == texts.keys()
    total = 0
    for i, text in texts.items():
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, (pattern, keep)) in
                 enumerate(kinds.items()) for m in re.finditer(pattern, text or "") if keep(m.group())]
        listed = [s for _, _, s in sorted(spans)]
        counts = tuple(sum(s.startswith(kind) for s in listed) for kind in kinds)
        assert found[i][1:6] == (*counts, _sha(",".join(listed))), text
        assert set(listed) <= set(found[i]["spans"].split(","))
        total += len(listed)
    assert total > 8


def test_groups_of_similar_texts(spark, tables, texts):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        return {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    linked = 0
    for i in sorted(texts):
        for j in sorted(texts):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                linked += 1
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert linked > 5
    found = _by_id(ngram_join.document_groups(spark, tables))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {
        i: (len(sets[i]), group[i]) for i in texts}


def test_edited_texts_and_their_likeness(spark, tables, texts):
    found = _by_id(spot_signatures.document_fingerprints(spark, tables))
    order = sorted(texts)
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        text, n = texts[i] or "", len(texts[i] or "") // 4
        edited = text[:len(text) - n] + (texts[after] or "")[:n]
        assert (found[i]["n_chars"], found[i]["edited_sha256"]) == (len(text), _sha(edited))
        assert 0 <= found[i]["near_edited"] <= 1 and 0 <= found[i]["near_next"] <= 1
        if edited == text:
            assert found[i]["fingerprint"] == found[i]["edited_fingerprint"] and found[i]["near_edited"] == 1


def test_mix_takes_what_the_weights_say(spark, tables, texts):
    documents = _by_id(spark.read.parquet(f"{tables}/documents.parquet"))
    size = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    sources = sorted({r["source"] for r in documents.values()}, key=lambda s: (s is None, s or ""))
    held = {s: sum(size[i] for i in texts if documents[i]["source"] == s) for s in sources}
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}
    target, free, left = {}, set(sources), sum(held.values())
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 3 * held[s]}
        target |= {s: 3 * held[s] for s in full} if full else share
        left -= sum(3 * held[s] for s in full)
        free = free - full if full else set()
    found = _by_id(source_mix.document_mix(spark, tables))
    assert found.keys() == texts.keys()
    taken = dict.fromkeys(sources, 0)
    for i, r in found.items():
        source = documents[i]["source"]
        assert (r["size"], r["source_size"]) == (size[i], held[source])
        assert r["target"] == pytest.approx(target[source]) and 0 <= r["taken"] <= 3 * size[i]
        taken[source] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= max(size.values()) for s in sources)


def test_nearest_vectors(spark, tmp_path):
    draw = random.Random(4)
    rows = [(i, [float(np.float32(draw.uniform(-1, 1))) for _ in range(8)]) for i in range(150)]
    rows[3], rows[50], rows[7] = (3, None), (50, [float("nan")] * 8), (7, [None] + [0.5] * 7)
    rows[20] = (20, rows[21][1])  # a tie
    schema = StructType([StructField("vec_id", LongType()), StructField("embedding", ArrayType(FloatType()))])
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "embeddings.parquet"))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if i not in (3, 7, 50)}
    expected = set()
    for q in (0, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    found = vector_search.nearest_embeddings(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score").collect()
    assert {tuple(r) for r in found} == expected and len(found) == 10


def test_url_rules(spark, tmp_path):
    cases = [("https://Shop.COM/x?q=1", "shop.com", "/x", "com/", "allow"),
             ("http://a.example.com/en/page#top", "a.example.com", "/en/page", "example.com/en/", "block"),
             ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
             ("http://x.www.example.com/en/a", "x.www.example.com", "/en/a", "www.example.com/en/", "allow"),
             ("http://notexample.com/en/a", "notexample.com", "/en/a", "com/", "allow"),
             ("http://q.net/es/?a", "q.net", "/es/", "net/es/", "block"), ("http://q.net/fr/b", "q.net", "/fr/b", "net/fr/", "block"),
             ("http://q.net/ES/b", "q.net", "/ES/b", None, None), ("http://q.net?x=/es/", "q.net", "", None, None),
             ("mailto:x", "", "", None, None), (None, "", "", None, None), ("http://plain.org", "plain.org", "", None, None)]
    spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "page_id long, url string").write.parquet(
        str(tmp_path / "pages.parquet"))
    found = _by_id(url_verdicts.page_url_verdicts(spark, str(tmp_path)), "page_id")
    for i, (url, host, path, rule, verdict) in enumerate(cases):
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule), url
        assert found[i]["verdict"] in ({verdict} if verdict else {"allow", "block"})
