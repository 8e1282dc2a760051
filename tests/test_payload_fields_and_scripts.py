"""Field and script reports on hand-built rows with hand-derived answers."""

from __future__ import annotations

import datetime as dt

from platewise.plans.payload_fields import payload_schema_drift
from platewise.plans.review_scripts import review_language_mix


def test_fields_and_types_of_payloads(spark):
    # Payloads made up for the test; the last five are not one JSON object.
    payloads = [
        '{"order_id": "O1", "total_amount": 1.5, "items": [{"quantity": 1}, {"quantity": 2, "Quantity": "2"}, 7]}',
        '{"order_id": null, "total_amount": "1.5", "items": {"quantity": true}, "extra": {"a": []}}',
        '{"items": "[{\\"quantity\\": 1}]", "order_id": "O2"}',
        "[1]", "", "{", '{"order_id": "O3"} {}', None,
    ]
    rows = [(None if p is None else p.encode(), dt.datetime(2024, 1, 1 + k)) for k, p in enumerate(payloads)]
    rows.append((b'{"order_id": "\xff"}', dt.datetime(2024, 2, 1)))
    found = payload_schema_drift(spark.createDataFrame(rows, "value binary, timestamp timestamp")).collect()
    assert {(r.level, r.field, r.json_type): (r.messages, r.first_seen.day, r.last_seen.day, r.is_declared) for r in found} == {
        ("order", "order_id", "string"): (2, 1, 3, True),
        ("order", "order_id", "null"): (1, 2, 2, True),
        ("order", "total_amount", "number"): (1, 1, 1, True),
        ("order", "total_amount", "string"): (1, 2, 2, True),
        ("order", "items", "array"): (1, 1, 1, True),
        ("order", "items", "object"): (1, 2, 2, True),
        ("order", "items", "string"): (1, 3, 3, True),
        ("order", "extra", "object"): (1, 2, 2, False),
        ("line", "quantity", "number"): (1, 1, 1, True),
        ("line", "Quantity", "string"): (1, 1, 1, False),
        ("line", "quantity", "boolean"): (1, 2, 2, True),
    }


def test_scripts_of_reviews(spark):
    # Reviews made up for the test.
    rows = [
        ("1", "a", "Très bon!"), ("1", "a", "Très bon!"), ("2", "a", "очень вкусно, ok"), ("3", "a", "12 !?"),
        ("4", "a", None), ("5", "a", "ab вг"), ("6", None, "好吃"),
    ]
    found = review_language_mix(spark.createDataFrame(rows, "review_id string, restaurant_id string, review_text string"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {"a": (5, 2, 1, 2, 2), None: (1, 0, 1, 0, 0)}
