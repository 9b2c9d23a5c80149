"""Private data, page text, URL verdicts and text quality."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from creditpulse.llm import main_text, private_data, text_quality, url_verdicts


def test_private_data(spark, docs, no_docs):
    # Made-up addresses and numbers.
    cases = {
        "a@b.c_d@e.f": [(0, 5, "email"), (5, 11, "email")],
        "1.2.3.4.5.6.7.8 256.1.1.1 000255.1.1.1": [(0, 7, "ip"), (8, 15, "ip"), (26, 38, "ip")],
        "4111 1111 1111 1111, 4111-1111-1111-1112": [(0, 19, "card")],
        "\U0001f44d call +1 (555) 555-1234-- now": [(7, 24, "phone")],
        "x" * 20_000 + "@": [], "": [],
    }
    table = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in private_data.find_private(table).collect()}
    assert found == dict(enumerate(cases.values()))
    hidden = private_data.without_private_data(docs)
    assert hidden.columns == docs.columns and hidden.count() == docs.count()
    assert hidden.filter("doc_id = 7").first()["text"] == "it costs 5 euro\tat [EMAIL] or [PHONE]"
    assert private_data.find_private(no_docs).count() == 0


def test_disclosing_terms(spark):
    # A made-up person whose name stands by one address only, and words that stand everywhere.
    rows = [(i, f"Today{i} Quimby at q@mail.example.com wrote text{i}") for i in range(5)]
    rows += [(10 + i, f"Today someone else wrote at text {i} to r{i}@mail.example.com") for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    hidden = {r["doc_id"]: r["text"] for r in private_data.without_private_data(table).collect()}
    assert hidden[0] == "Today0 [TERM] at [EMAIL] wrote text0"
    assert hidden[12] == "Today someone else wrote at text 2 to [EMAIL]"


def test_disclosing_terms_are_hidden_wherever_they_occur(spark):
    # A made-up person with a short name and an account: by the address, far from it, and in a text without it.
    far = "and so it went on " * 10
    rows = [(i, f"Bo Quimby77 at q@mail.example.com wrote text{i} {far}to bo (QUIMBY77)") for i in range(5)]
    rows += [(5, "Here Bo met quimby77."), (5, "Here Bo met quimby77.")]
    rows += [(10 + i, f"Someone else wrote at text {i} to r{i}@mail.example.com {far}") for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    hidden = sorted(map(tuple, private_data.without_private_data(table).collect()))
    assert hidden[0] == (0, f"[TERM] [TERM] at [EMAIL] wrote text0 {far}to [TERM] ([TERM])")
    assert hidden[5:7] == [(5, "Here [TERM] met [TERM].")] * 2
    assert hidden[9] == (12, f"Someone else wrote at text 2 to [EMAIL] {far}")


def test_minimum_cut_is_cheapest():
    draw = random.Random(4)
    for _ in range(60):
        n = draw.randint(1, 6)
        balance = [draw.randint(-9, 9) for _ in range(n)]
        edges = [(a, b, draw.randint(0, 6)) for a, b in itertools.combinations(range(n), 2) if draw.random() < 0.5]

        def cost(side, balance=balance, edges=edges):
            return (sum(abs(c) for c, s in zip(balance, side, strict=True) if c and s != (c > 0))
                    + sum(c for a, b, c in edges if side[a] != side[b]))

        assert cost(main_text.source_side(balance, edges)) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_page_text(spark):
    page = ("<title>T</title><nav><a href=/>Home</a></nav><article><h1>Title &amp; more</h1><p>First <b>bold</b>\n text, here."
            "<p>Second text.<div class='ad'>Buy!</div></article><div id=comments><p>Nice, thanks.</p></div><footer>c</footer>")
    weights = main_text.fit_weights([page] * 3)
    table = spark.createDataFrame([(1, page), (2, None), (3, "")], "id int, html string")
    found = dict(map(tuple, table.select("id", main_text.main_text(table["html"], weights)).collect()))
    assert found == {1: "Title & more First bold text, here. Second text.", 2: "", 3: ""}


def test_article_inside_a_wrapper_named_for_layout():
    article = "<article><h1>Title</h1><p>First text, here.</p><p>Second text.</p></article>"
    teaser = "<article><p>Another page, in short.</p></article>"
    whole = "Title First text, here. Second text."
    pages = {
        f"<div class='content-sidebar-wrap'><main>{article}</main><div class=sidebar>{teaser}</div></div>": whole,
        f"<div id=hasSidebar>{article}<div class=related>{teaser}</div></div><footer>c</footer>": whole,
        f"<main><div class='with-nav'>{article}</div><div id=comments>{teaser}</div></main>": whole,
        f"<div class='comments-open'>{article}</div><nav>Home</nav>": whole,
        "<div class='no-sidebar'><div itemprop=articleBody><p>First text, here.</p></div><p>Links</p></div>": "First text, here.",
        f"<div class=post><p>First text, here.</p></div><div id=comments>{teaser}</div>": "First text, here.",
        f"{article}<div class=sidebar>{teaser}</div><aside>{teaser}</aside>": whole,
    }
    weights = main_text.fit_weights(list(pages))
    assert weights.any()
    assert {page: main_text.extract(page, weights) for page in pages} == pages


def test_url_verdicts(spark):
    urls = ["https://www.Example.com/en/1", "http://a.example.com/en/2?x=/fr/", "http://b.com/x", "http://c.net/es/9",
            "http://d.org/en", "no url", None, "http://e.com", "http://notcom/x#y"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r for r in url_verdicts.filter_urls(table).collect()}
    assert [found[i]["rule"] for i in range(9)] == ["www.example.com/en/", "example.com/en/", "com/", "net/es/", *[None] * 5]
    assert [found[i]["verdict"] for i in range(4)] == ["allow", "block", "allow", "block"]
    assert {r["verdict"] for r in found.values()} == {"allow", "block"} and found[6]["host"] == found[6]["path"] == ""
    assert url_verdicts.filter_urls(table.limit(0)).count() == 0


def test_repeated_url_does_not_fill_the_training_sample(spark):
    rows = [(f"http://a{i}.com/x", f"a{i}.com", "/x", 1) for i in range(30)]
    rows += [(f"http://b{i}.net/es/1/2/3", f"b{i}.net", "/es/1/2/3", 0) for i in range(30)]
    table = spark.createDataFrame(rows, "url string, host string, path string, label int")
    first = table.orderBy(F.xxhash64("url")).limit(1)
    repeated = table.union(first.crossJoin(spark.range(50)).drop("id"))
    judged = url_verdicts.judged_by_trees(repeated, training_urls=40)
    assert {(r["label"], r["learned"]) for r in judged.collect()} == {(1, "allow"), (0, "block")}


def test_quality_on_held_out_texts(spark, sf001, docs):
    held = text_quality.document_quality(spark, sf001).filter("held_out").join(
        spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").toPandas()
    assert (held["predicted"] == held["quality"]).mean() > 0.9
    assert docs.select(text_quality.quality_score(None, docs["text"]).alias("s")).distinct().collect()[0]["s"] == 0.5


def test_chunks_cover_the_text():
    for size in (0, 1, 511, 512, 513, 5000):
        text = np.random.default_rng(size).integers(1, 255, size, dtype=np.uint8).tobytes()
        rows = text_quality.chunks(text)
        step = text_quality.CHUNK - text_quality.OVERLAP
        assert re.sub(b"\x00+$", b"", b"".join(r[:step].tobytes() for r in rows[:-1]) + rows[-1].tobytes()) == text
