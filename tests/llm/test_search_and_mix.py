"""Top-k search against sorting all scores; the source mix against its targets."""

from __future__ import annotations

import numpy as np

from creditpulse.llm import source_mix, vector_search


def test_top_k_equals_sorting(spark):
    draw = np.random.default_rng(2)
    vectors = [(i, draw.integers(-9, 9, 4).tolist()) for i in range(300)] + [(i, [3, 3, 3, 3]) for i in range(300, 500)]
    table = spark.createDataFrame([*vectors, (None, [1, 1, 1, 1]), (501, None)], "id long, vector array<long>")
    found = vector_search.top_k(table.filter("id % 50 = 0"), table, 5).collect()
    expected = []
    for query, vector in vectors[::50]:
        scores = sorted((-int(np.dot(vector, v)), i) for i, v in vectors if i != query)
        expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, found)) == sorted(expected)
    few = table.filter("id < 3")
    assert vector_search.top_k(few, few, 5).count() == 6
    assert vector_search.top_k(few.limit(0), few.limit(0), 5).count() == 0


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BLOCK_WORDS", 50)
    monkeypatch.setattr(source_mix, "SHARD_WORDS", 700)
    rows = [(i, "a b c " * (1 + i % 7), "abcd"[min(3, i % 11)]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = source_mix.plan_mix(docs).toPandas()
    assert plan["copies"].between(0, 3).all() and plan["shards"].explode().nunique() > 4
    taken = (plan["size"] * plan["copies"]).groupby(plan["source"]).sum()
    target = plan.groupby("source")["target"].first()
    assert (abs(taken - target) <= 3).all()
    assert np.isclose(target.sum(), plan["size"].sum())
    assert source_mix.mix_documents(docs).count() == plan["copies"].sum()


def test_mix_takes_odd_rows(docs, no_docs):
    first, again = (sorted(map(repr, source_mix.plan_mix(docs).collect())) for _ in range(2))
    assert first == again
    assert source_mix.mix_documents(docs).columns == docs.columns
    assert source_mix.mix_documents(docs).filter("text is null or text = ''").count() == 0
    assert source_mix.mix_documents(no_docs).count() == 0
