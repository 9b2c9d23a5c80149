"""Threshold costs by counting, and the audit of small tables."""

from __future__ import annotations

import random
from creditpulse.plans.source_audit import failing_rows


def test_audit_finds_each_failing_row_once_per_check(spark):
    schema = "SK_ID_CURR bigint, DAYS_DECISION bigint, DAYS_LAST_DUE double, AMT_CREDIT double"
    rows = [(1, 5, 365243.0, 0.0), (1, 5, 365243.0, 0.0), (2, None, None, None), (2, None, None, None),
            (2, None, None, None), (9, 1, 1.0, 1.0), (None, 2, 2.0, 2.0)]
    owners = spark.createDataFrame([(1,), (2,), (2,)], "SK_ID_CURR bigint")
    found = failing_rows(spark.createDataFrame(rows, schema), "previous_application", owners).collect()
    assert sorted((r["check"], r["SK_ID_CURR"]) for r in found) == [
        ("no_date", 1), ("no_date", 1), ("no_owner", 9), ("repeated_row", 1), ("repeated_row", 2), ("repeated_row", 2),
        ("zero_divisor", 1), ("zero_divisor", 1)]
