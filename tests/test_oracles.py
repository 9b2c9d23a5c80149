"""Jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from creditpulse.plans import application_drift, feature_jobs, label_jobs
from creditpulse.plans import sql as reference_sql

TABLES = ["application_train", "application_test", "bureau", "bureau_balance", "previous_application",
          "pos_cash_balance", "installments_payments", "credit_card_balance", "scoring_requests", "feature_schema"]

CASES = [
    (label_jobs.confusion_matrix, "rule_confusion_counts"),
    (label_jobs.business_cost, "rule_business_cost"),
    (label_jobs.fbeta_score, "rule_fbeta"),
    (label_jobs.classification_report, "rule_classification_report"),
    (label_jobs.roc_auc, "rule_roc_auc"),
    (label_jobs.class_weights, "balanced_class_weights"),
    (feature_jobs.exclude_unknown_gender, "applications_without_unknown_gender"),
    (feature_jobs.days_sentinel_to_null, "previous_days_without_sentinel"),
    (feature_jobs.installment_payment_gaps, "instalment_payment_gaps"),
    (feature_jobs.installment_features, "instalment_rollup"),
    (feature_jobs.impute_mean, "application_mean_imputation"),
    (feature_jobs.standard_scale, "application_standard_scaling"),
    (feature_jobs.impute_mode, "application_mode_imputation"),
    (application_drift.drift_histograms, "application_histograms"),
    (application_drift.wasserstein_drift, "application_wasserstein"),
    (application_drift.jensen_shannon_drift, "application_jensen_shannon"),
    (feature_jobs.bureau_balance_rollup, "bureau_balance_rollup"),
    (feature_jobs.pos_cash_features, "pos_cash_rollup"),
    (feature_jobs.one_hot_dummies, "bureau_one_hot"),
    (feature_jobs.credit_card_features, "credit_card_rollup"),
    (feature_jobs.column_profile, "application_column_profile"),
    (feature_jobs.downcast_numeric_types, "application_narrowest_types"),
    (feature_jobs.clean_infinity_clip, "application_ratios_cleaned"),
    (feature_jobs.previous_application_features, "previous_application_rollup"),
    (feature_jobs.bureau_features, "bureau_rollup"),
    (feature_jobs.impute_knn, "application_knn_imputation"),
    (application_drift.ks_drift, "application_ks"),
]


def _normal(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    return v


def _rows(rows):
    return sorted((tuple(_normal(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("job,sql_name", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql_name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    expected = con.execute(reference_sql.load(sql_name)).fetchall()
    got = job(spark, sf001).collect()
    assert len(got) == len(expected)
    exp, act = _rows(expected), _rows([tuple(r) for r in got])
    for e, a in zip(exp, act):
        assert len(e) == len(a)
        for x, y in zip(e, a):
            if isinstance(x, float) and isinstance(y, float) and not math.isinf(x):
                assert y == pytest.approx(x, rel=1e-6, abs=1e-6)
            else:
                assert x == y
