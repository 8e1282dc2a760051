"""Hand-built rows with hand-derived answers: payload faults, calendar fields,
rounding, rule edges, classifier word matching, tiers, ties and change-feed
ordering."""

from __future__ import annotations

import copy
import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from platewise.functions.classify import parse_reply
from platewise.operators.changes import change_rows, live_rows, merge_changes, snapshot_state
from platewise.plans import bronze, gold, silver
from platewise.schemas import ORDER_MESSAGE, REVIEW_REPLY_COLUMNS

# An invented order payload, made up for these tests.
BASE_ORDER = {
    "order_id": "O1",
    "timestamp": "2024-03-02T19:15:00",
    "restaurant_id": "R1",
    "customer_id": "C1",
    "order_type": "delivery",
    "items": [
        {"item_id": "I1", "name": "Noodles", "category": "main", "quantity": 2, "unit_price": 12.50, "subtotal": 25.00},
        {"item_id": "I2", "name": "Tea", "category": "drink", "quantity": 1, "unit_price": 3.00, "subtotal": 3.00},
    ],
    "total_amount": 28.00,
    "payment_method": "card",
    "order_status": "delivered",
}


def messages(spark, payloads):
    """Message rows whose values are the given payloads (dicts as JSON, text
    as is, None as a NULL value)."""
    rows = []
    for i, p in enumerate(payloads):
        value = None if p is None else (p if isinstance(p, str) else json.dumps(p)).encode("utf-8")
        rows.append((None, value, "orders", 0, i, dt.datetime(2024, 3, 3, 0, 0, i), 0))
    return spark.createDataFrame(rows, ORDER_MESSAGE)


def changed(**fields):
    order = copy.deepcopy(BASE_ORDER)
    order.update(fields)
    return order


def facts(spark, payloads):
    b = bronze.bronze_orders(messages(spark, payloads))
    return silver.fact_orders(b).collect(), silver.fact_order_items(b).collect()


def test_base_order_calendar_fields(spark):
    orders, items = facts(spark, [BASE_ORDER])
    assert len(orders) == 1 and len(items) == 2
    o = orders[0]
    assert (o.order_date, o.order_hour, o.day_of_week, o.is_weekend, o.item_count) == (
        dt.date(2024, 3, 2), 19, "Saturday", True, 2,
    )
    assert o.total_amount == Decimal("28.00")


@pytest.mark.parametrize(
    "payload, n_orders, n_items",
    [
        (changed(items=json.dumps(BASE_ORDER["items"])), 1, 2),
        ("this is not json", 0, 0),
        (changed(order_id=None), 0, 0),
        (changed(restaurant_id=None), 0, 0),
        (changed(customer_id=None), 0, 2),
        (changed(timestamp="not-a-time"), 0, 2),
        (changed(timestamp="02/03/2024 19:15"), 0, 2),
        (changed(timestamp="1709406900000"), 0, 2),
        (changed(order_status="cancelled"), 0, 2),
        (changed(payment_method="Card"), 0, 2),
        (changed(order_status=None), 0, 2),
        (changed(order_type="pickup"), 1, 2),
        (changed(items=[]), 0, 0),
        (changed(items=None), 0, 0),
        (changed(items="N/A"), 0, 0),
        (changed(items=[None]), 1, 0),
        (changed(items=BASE_ORDER["items"][0]), 1, 1),
        (changed(total_amount=0.004), 0, 2),
        (changed(total_amount=100000000), 0, 2),
        (changed(total_amount="28.00"), 0, 2),
        (changed(total_amount=1.005), 1, 2),
    ],
)
def test_single_change_to_base_order(spark, payload, n_orders, n_items):
    orders, items = facts(spark, [payload])
    assert (len(orders), len(items)) == (n_orders, n_items)


def test_non_json_payload_keeps_an_all_null_bronze_row(spark):
    rows = bronze.bronze_orders(messages(spark, ["{truncated", None, ""])).collect()
    assert len(rows) == 3
    assert all(all(v is None for v in r) for r in rows)


def test_offset_time_is_converted_to_utc(spark):
    orders, _ = facts(spark, [changed(timestamp="2024-03-02T23:30:00-05:00")])
    o = orders[0]
    assert (o.order_date, o.order_hour, o.day_of_week, o.is_weekend) == (dt.date(2024, 3, 3), 4, "Sunday", True)


def test_zero_or_fractional_quantity_drops_the_line_only(spark):
    for qty in (0, 2.0):
        lines = copy.deepcopy(BASE_ORDER["items"])
        lines[1]["quantity"] = qty
        orders, items = facts(spark, [changed(items=lines)])
        assert orders[0].item_count == 2 and len(items) == 1


def test_amount_rounds_half_up(spark):
    orders, _ = facts(spark, [changed(total_amount=1.005)])
    assert orders[0].total_amount == Decimal("1.01")


def test_order_sent_twice(spark):
    b = bronze.bronze_orders(messages(spark, [BASE_ORDER, BASE_ORDER]))
    orders, items = silver.fact_orders(b), silver.fact_order_items(b)
    assert orders.count() == 2 and items.count() == 4
    day = gold.sales_summary(orders).collect()[0]
    assert (day.total_orders, day.total_revenue, day.avg_order_value) == (1, Decimal("56.00"), Decimal("28.000000"))
    fav = gold.favourite_item(orders, items).collect()[0]
    assert (fav.favourite_item, fav.total_quantity) == ("Noodles", 8)


def test_unknown_channel_counts_in_no_channel(spark):
    b = bronze.bronze_orders(messages(spark, [changed(order_type="pickup")]))
    day = gold.sales_summary(silver.fact_orders(b)).collect()[0]
    assert day.total_orders == 1 and day.dine_in_orders + day.takeaway_orders + day.delivery_orders == 0


# --- reviews -------------------------------------------------------------------------

REVIEW_SCHEMA = "review_id string, order_id string, customer_id string, restaurant_id string, rating int, review_text string, review_timestamp timestamp"


def reviews(spark, rows):
    ts = dt.datetime(2024, 3, 4, 12, 0)
    return spark.createDataFrame(
        [(f"V{i}", f"O{i}", c, r, rating, text, ts) for i, (c, r, rating, text) in enumerate(rows)], REVIEW_SCHEMA
    )


def test_keyword_classifier_matches_whole_words(spark):
    # Review texts made up for the test.
    texts = ["Chocolate cake.", "Arrived late. Food was cold.", "Great meal. Terrible service.", "GREAT, fresh!", None, ""]
    out = silver.classified_reviews(reviews(spark, [("C1", "R1", 5, t) for t in texts])).orderBy("review_id").collect()
    assert (out[0].sentiment, out[0].issue_delivery, out[0].issue_delivery_reason) == ("neutral", "false", "")
    assert (out[1].issue_delivery, out[1].issue_delivery_reason, out[1].issue_food_quality_reason) == ("true", "late", "cold")
    assert out[2].sentiment == "neutral"
    assert out[3].sentiment == "positive"
    assert out[4].analysis_json is None and out[4].sentiment is None
    assert out[5].sentiment == "neutral" and out[5].issue_pricing == "false"
    reply = json.loads(out[1].analysis_json)
    assert list(reply) == REVIEW_REPLY_COLUMNS


def test_review_rules_drop_null_text_and_negative_rating(spark):
    rows = [("C1", "R1", 5, "Great"), ("C1", "R1", -1, "Great"), ("C1", "R1", None, "Great"), ("C1", "R1", 0, None)]
    kept = silver.fact_reviews(reviews(spark, rows)).collect()
    assert [r.rating for r in kept] == [5]


def test_model_reply_with_boolean_flags_and_missing_reasons(spark):
    # Replies made up for the test: JSON booleans, and a fenced reply.
    good = '{"sentiment": "positive", "issue_delivery": true, "issue_food_quality": false, "issue_pricing": false, "issue_portion_size": false}'
    fenced = "```json\n" + good + "\n```"
    df = spark.createDataFrame([(good,), (fenced,), ('{"sentiment": "Positive"}',)], "reply string")
    rows = df.select(parse_reply(F.col("reply")).alias("r")).select("r.*").collect()
    assert (rows[0].sentiment, rows[0].issue_delivery, rows[0].issue_delivery_reason) == ("positive", "true", None)
    assert rows[1].sentiment is None
    kept = silver.REVIEW_RULES.apply(spark.createDataFrame([(r.sentiment, 3) for r in rows], "sentiment string, rating int"))
    assert kept.count() == 1


def test_restaurant_review_means_and_star_buckets(spark):
    three = [("C1", "R1", r, "ok") for r in (5, 4, 0)]
    skewed = [("C2", "R2", 1, "ok")] * 39 + [("C2", "R2", 2, "ok")]
    stats = {r.restaurant_id: r for r in gold.restaurant_review_stats(silver.fact_reviews(reviews(spark, three + skewed))).collect()}
    r1 = stats["R1"]
    assert (r1.total_reviews, r1.avg_rating) == (3, 3.0)
    assert sum(getattr(r1, f"total_{k}_stars") for k in range(1, 6)) == 2
    assert stats["R2"].avg_rating == 1.03


def test_review_of_unknown_restaurant_keeps_a_row_without_name(spark):
    dims = spark.createDataFrame([("R1", "Alpha", "Oslo")], "restaurant_id string, name string, city string")
    out = gold.restaurant_reviews(silver.fact_reviews(reviews(spark, [("C1", "R9", 4, "fine")])), dims).collect()
    assert len(out) == 1 and out[0].restaurant_name is None and out[0].city is None


# --- customers -----------------------------------------------------------------------


def test_tier_boundaries(spark):
    spends = ["999.99", "1000", "1999.99", "2000", "4999.99", "5000"]
    df = spark.createDataFrame([(f"C{i}", Decimal(s)) for i, s in enumerate(spends)], "customer_id string, lifetime_spend decimal(20,2)")
    rows = gold.customer_loyalty_tiers(df).orderBy("customer_id").collect()
    assert [r.loyalty_tier for r in rows] == ["Bronze", "Silver", "Silver", "Gold", "Gold", "Platinum"]
    assert [r.is_vip for r in rows] == [False] * 5 + [True]


def _orders_at(spark, restaurants):
    payloads = [changed(order_id=f"O{i}", restaurant_id=r) for i, r in enumerate(restaurants)]
    return silver.fact_orders(bronze.bronze_orders(messages(spark, payloads)))


def test_favourite_restaurant_ties_and_namesakes(spark):
    dims = spark.createDataFrame(
        [("R1", "Alpha"), ("R2", "Beta"), ("R3", "Beta")], "restaurant_id string, name string"
    )
    one_each = gold.favourite_restaurant(_orders_at(spark, ["R2", "R1"]), dims).collect()[0]
    assert one_each.favourite_restaurant == "Alpha"
    namesakes = gold.favourite_restaurant(_orders_at(spark, ["R2", "R2", "R3", "R3", "R1", "R1", "R1"]), dims).collect()[0]
    assert (namesakes.favourite_restaurant, namesakes.order_count) == ("Beta", 4)


def test_customer_without_orders_or_reviews(spark):
    customers = spark.createDataFrame(
        [("C1", "Ann", "a@x", "Oslo", dt.date(2023, 1, 1)), ("C2", " Bo ", None, None, None)],
        "customer_id string, name string, email string, city string, join_date date",
    )
    orders = _orders_at(spark, ["R1"])
    empty_items = silver.fact_order_items(bronze.bronze_orders(messages(spark, [])))
    empty_reviews = silver.fact_reviews(reviews(spark, []))
    dims = spark.createDataFrame([("R1", "Alpha")], "restaurant_id string, name string")
    rows = {
        r.customer_id: r
        for r in gold.customer_360(silver.clean_customers(customers), orders, empty_items, empty_reviews, dims).collect()
    }
    c2 = rows["C2"]
    assert c2.customer_name == "Bo"
    assert (c2.total_orders, c2.lifetime_spend, c2.total_reviews, c2.avg_rating) == (0, Decimal("0.00"), 0, Decimal("0.00"))
    assert (c2.loyalty_tier, c2.last_order_date, c2.favourite_item, c2.is_vip) == (None, None, None, False)
    assert rows["C1"].favourite_restaurant == "Alpha"


def test_late_update_never_revives_a_deleted_key(spark):
    customers = spark.createDataFrame(
        [("C1", "Ann", "a@x", "Oslo", dt.date(2023, 1, 1))], "customer_id string, name string, email string, city string, join_date date"
    )
    schema = "customer_id string, op string, seq bigint, name string, email string, city string, join_date date"
    values = ["name", "email", "city", "join_date"]
    state = snapshot_state(customers, "customer_id", values)
    first = spark.createDataFrame([("C1", "DELETE", 3, None, None, None, None)], schema)
    second = spark.createDataFrame([("C1", "update", 2, "Ann", "b@x", "Rome", dt.date(2023, 1, 1))], schema)
    state = merge_changes(state, change_rows(first, "customer_id", values), "customer_id", values)
    state = merge_changes(state, change_rows(second, "customer_id", values), "customer_id", values)
    assert live_rows(state, "customer_id", values).count() == 0


def test_empty_inputs_give_empty_outputs_with_schemas(spark):
    b = bronze.bronze_orders(messages(spark, []))
    summary = gold.sales_summary(silver.fact_orders(b))
    assert summary.count() == 0
    assert summary.columns == [
        "order_date", "total_orders", "total_revenue", "avg_order_value", "unique_customers",
        "unique_restaurants", "dine_in_orders", "takeaway_orders", "delivery_orders",
    ]


def test_restaurant_dimension_trims_and_keeps_latest(spark):
    # Restaurant rows made up for the test.
    rows = [
        ("R1", "Alpha", "Oslo", "thai", dt.datetime(2024, 1, 1)),
        (" R1 ", "  Alpha ", "Oslo", "thai", dt.datetime(2024, 1, 1)),
        ("R2", "Beta", "Rome", " Italian", dt.datetime(2024, 1, 1)),
        ("R2", "Beta", "Milan", "italian", dt.datetime(2024, 2, 1)),
        (None, "Nameless", "Oslo", "thai", dt.datetime(2024, 1, 1)),
        ("  ", "Blank", "Oslo", "thai", dt.datetime(2024, 1, 1)),
    ]
    df = spark.createDataFrame(
        [(i, n, c, k, None, True, u) for i, n, c, k, u in rows],
        "restaurant_id string, name string, city string, cuisine string, opened_date date, is_active boolean, updated_at timestamp",
    )
    out = {r.restaurant_id: r for r in silver.dim_restaurants(df).collect()}
    assert set(out) == {"R1", "R2"}
    assert (out["R1"].name, out["R1"].city) == ("Alpha", "Oslo")
    assert (out["R2"].city, out["R2"].cuisine) == ("Milan", "italian")
