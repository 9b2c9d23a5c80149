"""Roll-ups on the real tables against independent pandas computations."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from creditpulse.plans import credit_features as cf
from creditpulse.plans import feature_jobs


def _pandas(path: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(path, f"{name}.parquet"))


def _spark_long(df) -> dict:
    return {(r[0], r[1]): r[2] for r in df.select(df.columns[0], "feature", "value").collect()}


def _close(a, b) -> bool:
    if a is None or (isinstance(a, float) and np.isnan(a)):
        return b is None or (isinstance(b, float) and np.isnan(b))
    if b is None:
        return False
    return bool(np.isclose(a, b, rtol=1e-9, atol=1e-9) or a == b)


def _nan_to_none(v):
    return None if v is None or (isinstance(v, float) and np.isnan(v)) else float(v)


def test_pos_cash_features_match_pandas(spark, sf001):
    pos = _pandas(sf001, "pos_cash_balance")
    statuses = sorted(pos["NAME_CONTRACT_STATUS"].dropna().unique())
    g = pos.groupby("SK_ID_CURR")
    want = {}
    for key, rows in g:
        vals = {"POS_MONTHS_BALANCE_MAX": rows["MONTHS_BALANCE"].max(), "POS_MONTHS_BALANCE_MEAN": rows["MONTHS_BALANCE"].mean(),
                "POS_MONTHS_BALANCE_SIZE": len(rows), "POS_SK_DPD_MAX": rows["SK_DPD"].max(),
                "POS_SK_DPD_MEAN": rows["SK_DPD"].mean(), "POS_SK_DPD_DEF_MAX": rows["SK_DPD_DEF"].max(),
                "POS_SK_DPD_DEF_MEAN": rows["SK_DPD_DEF"].mean(), "POS_COUNT": len(rows),
                "POS_NAME_CONTRACT_STATUS_nan_MEAN": rows["NAME_CONTRACT_STATUS"].isna().mean()}
        for s in statuses:
            vals[f"POS_NAME_CONTRACT_STATUS_{s}_MEAN"] = (rows["NAME_CONTRACT_STATUS"] == s).mean()
        for f, v in vals.items():
            want[(key, f)] = _nan_to_none(v)
    got = _spark_long(feature_jobs.pos_cash_features(spark, sf001))
    assert set(got) == set(want)
    assert all(_close(want[k], got[k]) for k in want)


def test_bureau_segments_and_two_level_rollup(spark, sf001):
    bureau = _pandas(sf001, "bureau")
    balance = _pandas(sf001, "bureau_balance")
    per_credit = balance.groupby("SK_ID_BUREAU").agg(MONTHS_BALANCE_MIN=("MONTHS_BALANCE", "min"),
                                                     MONTHS_BALANCE_MAX=("MONTHS_BALANCE", "max"),
                                                     MONTHS_BALANCE_SIZE=("MONTHS_BALANCE", "size"))
    rows = bureau.merge(per_credit, left_on="SK_ID_BUREAU", right_index=True, how="left")
    got = _spark_long(feature_jobs.bureau_features(spark, sf001))
    checked = 0
    for key, grp in rows.groupby("SK_ID_CURR"):
        active = grp[grp["CREDIT_ACTIVE"] == "Active"]
        expect = {
            "BURO_DAYS_CREDIT_VAR": grp["DAYS_CREDIT"].var(ddof=1),
            "BURO_AMT_CREDIT_SUM_SUM": grp["AMT_CREDIT_SUM"].sum(min_count=0),
            "BURO_MONTHS_BALANCE_SIZE_MEAN": grp["MONTHS_BALANCE_SIZE"].mean(),
            "BURO_MONTHS_BALANCE_SIZE_SUM": grp["MONTHS_BALANCE_SIZE"].fillna(0).sum(),
            "BURO_MONTHS_BALANCE_MIN_MIN": grp["MONTHS_BALANCE_MIN"].min(),
            "BURO_CREDIT_ACTIVE_Closed_MEAN": (grp["CREDIT_ACTIVE"] == "Closed").mean(),
            "ACTIVE_AMT_CREDIT_SUM_SUM": active["AMT_CREDIT_SUM"].sum() if len(active) else None,
            "ACTIVE_DAYS_CREDIT_MEAN": active["DAYS_CREDIT"].mean() if len(active) else None,
        }
        for f, v in expect.items():
            assert _close(_nan_to_none(v), got[(key, f)]), (key, f, v, got[(key, f)])
            checked += 1
    assert checked > 100


def test_application_features_rules(spark, sf001):
    train = _pandas(sf001, "application_train")
    test = _pandas(sf001, "application_test")
    union = pd.concat([train, test], ignore_index=True)
    kept = union[union["CODE_GENDER"] != "XNA"]
    frame, _ = cf.application_features(spark, sf001)
    got = _spark_long(frame.to_long().select("SK_ID_CURR", "feature", "value"))
    assert {k for k, _ in got} == set(kept["SK_ID_CURR"])
    codes = {v: i for i, v in enumerate(pd.unique(kept["FLAG_OWN_CAR"].dropna()))}
    employed = kept["DAYS_EMPLOYED"].where(kept["DAYS_EMPLOYED"] != 365243)
    for _, r in kept.head(200).iterrows():
        key = r["SK_ID_CURR"]
        assert got[(key, "FLAG_OWN_CAR")] == float(codes.get(r["FLAG_OWN_CAR"], -1))
        credit, income = r["AMT_CREDIT"], r["AMT_INCOME_TOTAL"]
        expected = income / credit if credit != 0 else (np.inf if income > 0 else None)
        assert _close(expected, got[(key, "INCOME_CREDIT_PERC")])
        e = employed.loc[_]
        assert _close(None if pd.isna(e) else float(e), got[(key, "DAYS_EMPLOYED")])
    names = {f for _, f in got}
    assert "DAYS_EMPLOYED_PERC" in names and not any(n.endswith("_nan") for n in names)
    assert "ORGANIZATION_TYPE_self-employed" in names and "ORGANIZATION_TYPE_Self-employed" in names


@pytest.mark.parametrize("name", ["credit_card_features", "previous_application_features"])
def test_every_applicant_has_every_feature(spark, sf001, name):
    long = getattr(feature_jobs, name)(spark, sf001)
    per_key = long.groupBy(long.columns[0]).count().select("count").distinct().collect()
    assert len(per_key) == 1
