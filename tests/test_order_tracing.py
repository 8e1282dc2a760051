"""Hand-built orders, customers and reviews with hand-derived answers for the
quarantine, revenue reconciliation, customer history and menu-item jobs."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from test_edge_cases import changed, messages

from platewise.entrypoints import changes, layers
from platewise.plans import analytics, bronze, silver
from platewise.plans.customer_history import city_sales_at_order_time, customer_history


def test_current_versions_are_the_live_customers(spark, odd_dir):
    columns = ["customer_id", "name", "email", "city", "join_date"]
    current = layers.build_customer_history(spark, odd_dir).where("is_current").select(*columns)
    live = changes.apply_customer_changes(spark, odd_dir).select(*columns)
    assert current.exceptAll(live).isEmpty() and live.exceptAll(current).isEmpty()


CUSTOMER = "customer_id string, name string, email string, city string, join_date date"
CHANGE = "customer_id string, op string, seq bigint, changed_at timestamp, name string, city string, email string, join_date date"


def _history(spark):
    day = lambda month: dt.datetime(2024, month, 1)
    customers = spark.createDataFrame([("C1", "Ada", None, " Oslo ", None), (None, "X", None, "Rome", None)], CUSTOMER)
    changes = [
        ("C1", "UPDATE", 7, day(4), "Ada", "Bergen", None, None),
        ("C1", "UPDATE", 7, day(4), "Ada", "Bergen", None, None),  # landed twice
        ("C1", "delete", 9, day(6), None, None, None, None),
        ("C2", "insert", 3, day(2), "Bo", None, None, None),
    ]
    return customer_history(customers, spark.createDataFrame(changes, CHANGE))


def test_customer_versions_end_at_the_next_change(spark):
    got = [(r.customer_id, r.version, r.city, r.valid_from, r.valid_to, r.is_current) for r in _history(spark).collect()]
    assert sorted(got, key=lambda r: r[:2]) == [
        ("C1", 1, " Oslo ", None, dt.datetime(2024, 4, 1), False),
        ("C1", 2, "Bergen", dt.datetime(2024, 4, 1), dt.datetime(2024, 6, 1), False),
        ("C2", 1, None, dt.datetime(2024, 2, 1), None, True),
    ]


def test_sales_stay_with_the_city_of_their_day(spark):
    orders = [
        changed(), changed(),  # repeats are kept
        changed(order_id="O2", timestamp="2024-04-01T00:00:00"),
        changed(order_id="O3", timestamp="2024-06-02T10:00:00"),  # after the customer was deleted
        changed(order_id="O4", customer_id="C9"),
    ]
    facts = silver.fact_orders(bronze.bronze_orders(messages(spark, orders)))
    got = {(r.month.month, r.city): (r.orders, r.customers, r.revenue) for r in city_sales_at_order_time(facts, _history(spark)).collect()}
    assert got == {
        (3, "Oslo"): (1, 1, Decimal(56)),
        (3, None): (1, 1, Decimal(28)),
        (4, "Bergen"): (1, 1, Decimal(28)),
        (6, None): (1, 1, Decimal(28)),
    }


def test_menu_item_scores_count_a_review_once(spark):
    review = "review_id string, order_id string, restaurant_id string, rating int, issue_food_quality string, issue_portion_size string"
    reviews = [
        ("V1", "O1", "R1", 2, "true", "false"), ("V1", "O1", "R1", 2, "true", "false"),
        ("V2", "O2", "R1", 5, "false", "false"), ("V3", "O3", "R2", 4, "false", "true"),
    ]
    lines = [("O1", "I1"), ("O1", "I1"), ("O2", "I1"), ("O2", "I2"), ("O3", "I9"), ("O8", "I8")]
    menu = [("I1", "Soup", "R1"), ("I2", "Tea", "R3")]
    got = analytics.menu_item_review_scores(
        spark.createDataFrame(reviews, review),
        spark.createDataFrame(lines, "order_id string, item_id string"),
        spark.createDataFrame(menu, "item_id string, name string, restaurant_id string"),
    )
    assert sorted(map(tuple, got.collect())) == [
        ("I1", "Soup", "R1", 2, 3.5, 3.5, 1, 0),
        ("I2", "Tea", "R3", 1, 5.0, None, 0, 0),
        ("I9", None, None, 1, 4.0, None, 0, 1),
    ]
