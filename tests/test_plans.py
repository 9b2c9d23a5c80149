"""Physical-plan checks: one shuffle per roll-up, pruned scans, no Python in the feature plans."""

from __future__ import annotations

import re

from creditpulse.plans import credit_features as cf


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_rollup_is_one_aggregation_pass(spark, sf001):
    for block in (cf.pos_cash_features, cf.previous_application_features, cf.credit_card_features):
        plan = _plan(block(spark, sf001).df)
        assert len(re.findall(r"Exchange hashpartitioning\(SK_ID_CURR", plan)) == 1, block.__name__
        assert plan.count("Scan parquet") == 1 or plan.count("FileScan parquet") == 1
        assert "partial_" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(cf.pos_cash_features(spark, sf001).df)
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan) or re.search(r"FileScan parquet \[([^\]]*)\]", plan)
    assert read is not None
    assert "CNT_INSTALMENT" not in read.group(1) and "SK_ID_PREV" not in read.group(1)


def test_feature_table_has_no_python_evaluation(spark, sf001):
    plan = _plan(cf.credit_feature_table(spark, sf001).df)
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


def test_feature_blocks_pass_the_joins_as_one_column_each(spark, sf001):
    plan = _plan(cf.credit_feature_table(spark, sf001).df)
    # The features are taken apart once, above all joins.
    assert not re.search(r"Project \[SK_ID_CURR#\d+L, TARGET#\d+, a0000", plan)
    assert len(re.findall(r"block0#\d+\.a0000 AS", plan)) == 1
