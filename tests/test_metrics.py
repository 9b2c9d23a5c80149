"""Metrics reproduce the recovered confusion matrices of the logged training runs."""

from __future__ import annotations

import pytest

from creditpulse.operators import metrics

# (tp, fp, fn, tn, beta, fbeta, hard-label auc, weighted precision, recall, f1)
GOLDEN = [
    (502, 2877, 260, 6361, 2.0, 0.3905, 0.6737, 0.8988, 0.6863, 0.7595),
    (460, 2665, 302, 6573, 2.0, 0.3726, 0.6576, 0.8944, 0.7033, 0.7717),
    (289, 1245, 473, 7993, 0.7, 0.2258, 0.6222, 0.8865, 0.8282, 0.8533),
    (34, 94, 728, 9144, 2.0, 0.0535, 0.5172, 0.8759, 0.9178, 0.8899),
    (6, 14, 756, 9224, 2.0, 0.0098, 0.5032, 0.8767, 0.9230, 0.8880),
]


def _rows(spark, tp, fp, fn, tn):
    data = [(1, 1)] * tp + [(0, 1)] * fp + [(1, 0)] * fn + [(0, 0)] * tn
    return spark.createDataFrame(data, "label int, prediction int")


@pytest.mark.parametrize("case", GOLDEN)
def test_golden_confusion_matrices(spark, case):
    tp, fp, fn, tn, beta, fbeta, auc, p, r, f1 = case
    df = _rows(spark, tp, fp, fn, tn).cache()
    cm = metrics.confusion_matrix(df).first()
    assert (cm.tp, cm.fp, cm.fn, cm.tn) == (tp, fp, fn, tn)
    weighted = {x.label: x for x in metrics.classification_report(df).collect()}["weighted"]
    assert round(weighted.precision, 4) == p and round(weighted.recall, 4) == r and round(weighted.f1, 4) == f1
    assert round(metrics.fbeta_scores(df, (beta,)).first().fbeta, 4) == fbeta
    assert round(metrics.roc_auc(df, "label", "prediction").first().auc, 4) == auc
    cost = metrics.business_cost(df, 10.0, 1.0).first()
    assert cost.cost == 10.0 * fn + fp
    df.unpersist()


def test_auc_reverses_and_handles_one_class(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.1), (1, 0.4), (0, 0.4), (0, 0.8)], "label int, score double")
    auc = metrics.roc_auc(df, "label", "score").first().auc
    rev = metrics.roc_auc(df.selectExpr("label", "-score AS score"), "label", "score").first().auc
    assert auc == pytest.approx(4.5 / 6) and rev == pytest.approx(1 - auc)
    one = spark.createDataFrame([(1, 0.2), (1, 0.3)], "label int, score double")
    assert metrics.roc_auc(one, "label", "score").first().auc is None
