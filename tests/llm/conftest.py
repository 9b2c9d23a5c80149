"""Small tables with the odd rows that every corpus job has to take: nulls, empty and long texts, repeated rows."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string, shards string, size int"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    base = "the quick brown fox jumps over the lazy dog and runs to the old mill by the river at noon "
    return {1: base * 3, 2: base * 3 + "again", 3: None, 4: "", 5: "Word", 6: " ".join(f"w{i}" for i in range(9000)),
            7: "it costs 5 euro\tat a@b.co or +1 (555) 555-0123", 8: "word", 9: "x" * 40_000, 10: "the mill is old. " * 5}


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "en", None if i == 5 else "ab"[i % 2], None, "r", "s", 1) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here", None, None, None, None, None, None)], DOCUMENTS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)
