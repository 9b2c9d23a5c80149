"""Examples from earlier loans against a plain loop over every loan."""

from __future__ import annotations

import math

import pytest

from creditpulse.plans.loan_history import loan_examples
from creditpulse.sources.tables import read_table

TABLES = ["previous_application", "installments_payments", "pos_cash_balance", "credit_card_balance"]


def test_examples_hold_only_what_was_known_about_other_loans(spark, sf0001):
    tables = {name: read_table(spark, sf0001, name) for name in TABLES}
    frame = loan_examples(tables)
    found = {r["SK_ID_PREV"]: r for r in frame.df.collect()}
    rows = {name: [r.asDict() for r in df.collect()] for name, df in tables.items()}
    loans = [r for r in rows["previous_application"] if r["NAME_CONTRACT_STATUS"] == "Approved"]
    assert len(found) == len(loans) > 50

    def mean(values):
        return sum(values) / len(values) if values else None

    seen_something = 0
    for loan in loans:
        day, row = loan["DAYS_DECISION"], found[loan["SK_ID_PREV"]]
        month = math.floor(day / 30)

        def known(name, column, before):
            return [r for r in rows[name] if r["SK_ID_CURR"] == loan["SK_ID_CURR"] and r["SK_ID_PREV"] != loan["SK_ID_PREV"]
                    and r[column] is not None and r[column] < before]

        previous, paid = known("previous_application", "DAYS_DECISION", day), known("installments_payments", "DAYS_ENTRY_PAYMENT", day)
        pos, cards = known("pos_cash_balance", "MONTHS_BALANCE", month), known("credit_card_balance", "MONTHS_BALANCE", month)
        own = [r["DAYS_ENTRY_PAYMENT"] - r["DAYS_INSTALMENT"] for r in rows["installments_payments"]
               if r["SK_ID_PREV"] == loan["SK_ID_PREV"] and r["DAYS_ENTRY_PAYMENT"] is not None]
        expected = {
            "PREV_AMT_CREDIT_MAX": max((r["AMT_CREDIT"] for r in previous), default=None),
            "PREV_DAYS_DECISION_MEAN": mean([r["DAYS_DECISION"] - day for r in previous]),
            "APPROVED_DAYS_DECISION_MIN": min((r["DAYS_DECISION"] - day for r in previous
                                               if r["NAME_CONTRACT_STATUS"] == "Approved"), default=None),
            "INSTAL_COUNT": len(paid) or None,
            "INSTAL_DAYS_ENTRY_PAYMENT_MAX": max((r["DAYS_ENTRY_PAYMENT"] - day for r in paid), default=None),
            "INSTAL_DPD_MEAN": mean([max(r["DAYS_ENTRY_PAYMENT"] - r["DAYS_INSTALMENT"], 0) for r in paid]),
            "POS_COUNT": len(pos) or None,
            "POS_MONTHS_BALANCE_MEAN": mean([r["MONTHS_BALANCE"] - month for r in pos]),
            "CC_MONTHS_BALANCE_MIN": min((r["MONTHS_BALANCE"] - month for r in cards), default=None),
            "CC_COUNT": len(cards) or None,
        }
        for feature, value in expected.items():
            got = row[frame.internal(feature)]
            assert got == (None if value is None else pytest.approx(value)), (loan["SK_ID_PREV"], feature)
            seen_something += value is not None
        assert row["late"] == (int(max(own) > 30) if own else None)
    assert seen_something > 50
