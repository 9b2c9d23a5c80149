"""Payload parsing and validation on made-up scoring requests."""

from __future__ import annotations

from creditpulse.plans import requests as rq

FIELDS = ["A", "B C", "D:E"]

# Made-up payloads covering the delivery defects of the request feed.
PAYLOADS = [
    ("r1", '{"A": 1.50, "B C": "2.5", "D:E": -3e-2, "extra": "x"}'),
    ("r2", "{'D:E': 1, 'A': 2, 'B C': ' 4 '}"),
    ("r3", '{"A": "n/a", "B C": [1.0], "D:E": null}'),
    ("r4", '{"A": 1, "B C": 2'),
    ("r5", ""),
    ("r6", None),
    ("r1", '{"A": 1.50, "B C": "2.5", "D:E": -3e-2, "extra": "x"}'),
]


def _requests(spark):
    return spark.createDataFrame(PAYLOADS, "request_id string, payload string")


def test_parsed_fields_keep_what_was_sent(spark):
    rows = {(r.request_id, r.field): r for r in rq.payload_fields(rq.distinct_requests(_requests(spark)),
                                                                  FIELDS).collect()}
    assert {k[0] for k in rows} == {"r1", "r2", "r3"}
    assert rows[("r1", "A")].raw == "1.50" and rows[("r1", "A")].number == 1.5
    assert rows[("r1", "B C")].raw == "2.5" and rows[("r1", "D:E")].number == -0.03
    assert rows[("r2", "B C")].number == 4.0
    assert rows[("r3", "A")].number is None and rows[("r3", "B C")].raw == "[1.0]"
    assert rows[("r3", "D:E")].present and rows[("r3", "D:E")].raw is None


def test_validation_lists_failing_fields_in_schema_order(spark):
    checked = rq.with_validation(rq.distinct_requests(_requests(spark)), FIELDS)
    got = {r.request_id: (r.valid, r.errors) for r in checked.collect()}
    assert got == {"r1": (True, []), "r2": (True, []), "r3": (False, ["A", "B C", "D:E"]),
                   "r4": (False, ["payload"]), "r5": (False, ["payload"]), "r6": (False, ["payload"])}


def test_numbers_are_read_as_written(spark):
    # Made-up payload: text values that look like keys and numbers, and a repeated quote.
    payload = '{"A": "it\'s, \\"B C\\": 7, ", "B C": 1.2500, \'D:E\': 1E+2 , "F": "3.0", "G": [4.0]}'
    fields = [*FIELDS, "F", "G", "H"]
    rows = rq.payload_fields(spark.createDataFrame([("r", payload)], "request_id string, payload string"), fields)
    assert [(r["raw"], r["number"], r["present"]) for r in rows.collect()] == [
        ('it\'s, "B C": 7, ', None, True), ("1.2500", 1.25, True), ("1E+2", 100.0, True), ("3.0", 3.0, True),
        ("[4.0]", None, True), (None, None, False)]


def test_long_text_values(spark):
    # Made-up payload: one very long value, full of escapes.
    payload = '{"A": "' + 'x\\"' * 50_000 + '", "B C": 2.50}'
    rows = rq.payload_fields(spark.createDataFrame([("r", payload)], "request_id string, payload string"), FIELDS).collect()
    assert [r["raw"] for r in rows] == ['x"' * 50_000, "2.50", None]
