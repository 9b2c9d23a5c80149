"""Blocked k-nearest-donor imputation equals a brute-force search."""

from __future__ import annotations

import numpy as np
import pandas as pd

from creditpulse.operators.knn import knn_impute


def brute_force(pdf: pd.DataFrame, columns: list[str], k: int) -> dict:
    out = {}
    m = len(columns)
    values = pdf[columns].to_numpy(dtype=float)
    keys = pdf["key"].to_numpy()
    for c_idx, c in enumerate(columns):
        mean = np.nanmean(values[:, c_idx])
        for r in range(len(pdf)):
            a = values[r]
            if not np.isnan(a[c_idx]):
                out[(keys[r], c)] = a[c_idx]
                continue
            cands = []
            for s in range(len(pdf)):
                b = values[s]
                if s == r or np.isnan(b[c_idx]):
                    continue
                both = [j for j in range(m) if j != c_idx and not np.isnan(a[j]) and not np.isnan(b[j])]
                if not both:
                    continue
                d = np.sqrt(m / len(both) * sum((a[j] - b[j]) ** 2 for j in both))
                cands.append((d, keys[s], b[c_idx]))
            cands.sort(key=lambda t: (t[0], t[1]))
            out[(keys[r], c)] = np.mean([t[2] for t in cands[:k]]) if cands else mean
    return out


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    n = 160
    x = rng.random((n, 3)).round(2)
    x[rng.random((n, 3)) < 0.3] = np.nan
    x[:12] = [0.5, 0.5, np.nan]          # a hot duplicated point with ties
    x[12] = [np.nan, np.nan, np.nan]      # a row with no defined distance
    pdf = pd.DataFrame({"key": rng.permutation(n) + 1000, "a": x[:, 0], "b": x[:, 1], "c": x[:, 2]})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None),
                               "key bigint, a double, b double, c double")
    got = {(r["key"], r["feature"]): r["value"] for r in knn_impute(df, "key", ["a", "b", "c"], 5).collect()}
    want = brute_force(pdf, ["a", "b", "c"], 5)
    assert set(got) == set(want)
    for key, value in want.items():
        assert np.isclose(got[key], value, atol=1e-12), key
