"""Drift tests against brute-force formulas and published critical values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditpulse.functions.stats import chi_square_p, kolmogorov_p, normal_two_sided_p
from creditpulse.operators import drift


def _long(spark, ref, cur):
    rows = [("x", float(v), 0) for v in ref] + [("x", float(v), 1) for v in cur]
    df = spark.createDataFrame(rows, "feature string, value double, side int")
    return (drift.long_values(df.where("side = 0"), drift.REFERENCE)
            .unionByName(drift.long_values(df.where("side = 1"), drift.CURRENT)))


def _brute_cdfs(ref, cur):
    xs = np.unique(np.concatenate([ref, cur]))
    fr = np.searchsorted(np.sort(ref), xs, side="right") / len(ref)
    fc = np.searchsorted(np.sort(cur), xs, side="right") / len(cur)
    return xs, fr, fc


def test_wasserstein_and_ks_match_brute_force(spark):
    rng = np.random.default_rng(3)
    ref = np.round(rng.normal(0, 1, 300), 2)
    cur = np.round(rng.normal(0.4, 1.2, 200), 2)
    xs, fr, fc = _brute_cdfs(ref, cur)
    w = float(np.sum(np.abs(fr - fc)[:-1] * np.diff(xs))) / max(ref.std(), 0.001)
    d = float(np.max(np.abs(fr - fc)))
    long = _long(spark, ref, cur)
    got_w = drift.single_test(long, "wasserstein").first()
    got_k = drift.single_test(long, "ks").first()
    assert got_w.score == pytest.approx(w, rel=1e-9)
    assert got_k.statistic == pytest.approx(d, rel=1e-12)
    assert got_k.score == pytest.approx(kolmogorov_p(d * np.sqrt(300 * 200 / 500)), rel=1e-9)
    assert got_w.drifted and got_k.drifted


def test_identical_samples_do_not_drift(spark):
    values = list(range(50)) * 3
    long = _long(spark, values, values)
    report = drift.drift_report(long).first()
    assert report.test == "ks" and report.statistic == 0.0 and report.score == 1.0 and not report.drifted
    shifted = drift.single_test(_long(spark, values, [v + 10 for v in values]), "wasserstein").first()
    same = drift.single_test(_long(spark, [v + 5 for v in values], [v + 15 for v in values]), "wasserstein").first()
    assert shifted.score == pytest.approx(same.score)


def test_categorical_tests(spark):
    rows = ([("c", "a", 0)] * 30 + [("c", "b", 0)] * 10 + [("c", "a", 1)] * 10 + [("c", "b", 1)] * 10
            + [("c", "new", 1)] * 2)
    df = spark.createDataFrame(rows, "feature string, v string, side int")
    long = (drift.values_long(df.where("side = 0").select(F.col("v").alias("c")), ["c"], drift.REFERENCE)
            .unionByName(drift.values_long(df.where("side = 1").select(F.col("v").alias("c")), ["c"], drift.CURRENT)))
    chi = drift.single_test(long, "chi_square").first()
    assert chi.statistic == float("inf") and chi.score == 0.0 and chi.drifted
    js = drift.single_test(long, "jensen_shannon").first()
    p = np.array([30, 10, 0]) / 40
    q = np.array([10, 10, 2]) / 22
    m = (p + q) / 2
    kl = lambda a: np.sum(np.where(a > 0, a * np.log(np.where(a > 0, a, 1) / m), 0))
    assert js.score == pytest.approx(np.sqrt((kl(p) + kl(q)) / 2), rel=1e-12)
    z = drift.single_test(long, "z_test").first()
    share_ref, share_cur, pooled = 30 / 40, 10 / 22, 40 / 62
    stat = abs(share_ref - share_cur) / np.sqrt(pooled * (1 - pooled) * (1 / 40 + 1 / 22))
    assert z.statistic == pytest.approx(stat) and z.score == pytest.approx(normal_two_sided_p(stat))


def test_tail_functions_against_tables():
    assert normal_two_sided_p(1.959963985) == pytest.approx(0.05, abs=1e-9)
    assert chi_square_p(3.841458821, 1) == pytest.approx(0.05, abs=1e-9)
    assert chi_square_p(11.07049769, 5) == pytest.approx(0.05, abs=1e-9)
    assert chi_square_p(0.0, 3) == 1.0
    assert kolmogorov_p(1.358099) == pytest.approx(0.05, abs=1e-5)
    assert kolmogorov_p(0.0) == 1.0 and kolmogorov_p(0.2) == pytest.approx(1.0, abs=1e-12)


def test_histograms_cover_every_value(spark):
    long = _long(spark, [0, 1, 2, 3, 10], [10, 10, 5])
    rows = drift.histograms(long, 10).orderBy("bin").collect()
    assert len(rows) == 10 and rows[-1].upper == 10.0
    assert sum(r.n_ref for r in rows) == 5 and sum(r.n_cur for r in rows) == 3
    assert rows[-1].n_cur == 2 and rows[5].n_cur == 1
    flat = drift.histograms(_long(spark, [4, 4], [4]), 10).collect()
    assert len(flat) == 1 and (flat[0].lower, flat[0].upper, flat[0].n_ref, flat[0].n_cur) == (4.0, 4.0, 2, 1)


def test_chi_square_of_billions_of_rows(spark):
    counts = spark.createDataFrame([("x", "a", 3 * 10**9, 3 * 10**9), ("x", "b", 2 * 10**9, 2 * 10**9)],
                                   "feature string, txt string, n_ref long, n_cur long")
    totals = spark.createDataFrame([("x", 5 * 10**9, 5 * 10**9, 2)],
                                   "feature string, n_ref long, n_cur long, distinct long")
    assert drift.chi_square(counts, totals).first()["score"] == 1.0


@pytest.mark.parametrize("extreme", [[], [117_000_000.0]])
def test_bucket_report_is_close_to_the_exact_one(spark, extreme):
    rng = np.random.default_rng(8)
    ref = np.round(rng.lognormal(12, 0.5, 60_000), 1).tolist() + extreme
    cur = np.round(rng.lognormal(12.03, 0.5, 20_000), 1).tolist()
    rows = [("income", v, 0) for v in ref] + [("income", v, 1) for v in cur]
    rows += [("few", float(i % 3), i % 2) for i in range(6000)] + [("dense", 1e9 + i % 40, i % 2) for i in range(6000)]
    table = spark.createDataFrame(rows, "feature string, value double, side int")
    long = (drift.long_values(table.where("side = 0"), drift.REFERENCE)
            .unionByName(drift.long_values(table.where("side = 1"), drift.CURRENT)))
    exact = {r["feature"]: r for r in drift.drift_report(long).collect()}
    near = {r["feature"]: r for r in drift.approx_drift_report(long).collect()}
    assert exact.keys() == near.keys() == {"income", "few", "dense"}
    for feature, row in exact.items():
        assert near[feature]["test"] == row["test"] and near[feature]["drifted"] == row["drifted"]
        assert near[feature]["score"] == pytest.approx(row["score"], abs=0.001)


@pytest.mark.parametrize("copies", [5, 50])
def test_bucket_report_sees_shifts_within_one_bucket(spark, copies):
    far = [1.0, 10.0, 1e3, 1e4, 1e5, 1e7]
    long = _long(spark, [1_000_000 + i for i in range(80)] * copies + far, [1_000_080 + i for i in range(80)] * copies + far)
    exact, near = drift.drift_report(long).first(), drift.approx_drift_report(long).first()
    assert near.test == exact.test == ("ks" if copies == 5 else "wasserstein")
    assert near.score == pytest.approx(exact.score, abs=0.01) and near.drifted == exact.drifted
    assert near.drifted == (copies == 5)  # far values widen the distance's scale


def test_columns_without_values_keep_their_row(spark):
    kinds = {"x": drift.NUMERIC, "empty": drift.NUMERIC, "none": drift.CATEGORICAL}
    long = _long(spark, range(20), range(20))
    for report in (drift.drift_report, drift.approx_drift_report):
        rows = {r["feature"]: r for r in report(long, kinds=kinds).collect()}
        assert rows.keys() == kinds.keys() and rows["x"]["score"] == 1.0
        assert rows["empty"]["score"] is None and rows["none"]["kind"] == drift.CATEGORICAL
    assert drift.single_test(long, "ks", kinds=kinds).count() == 3


@pytest.mark.parametrize("moved, verdict", [(0, False), (1, False), (2, True), (4, True)])
def test_dataset_drifts_from_half_its_columns(spark, moved, verdict):
    columns = [_long(spark, range(40), [v + 100 * (i < moved) for v in range(40)]).withColumn("feature", F.lit(f"c{i}"))
               for i in range(4)]
    long = columns[0].unionByName(columns[1]).unionByName(columns[2]).unionByName(columns[3])
    row = drift.dataset_drift(drift.drift_report(long)).first()
    assert (row["n_features"], row["n_drifted"], row["share"], row["dataset_drifted"]) == (4, moved, moved / 4, verdict)
