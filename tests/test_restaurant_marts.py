"""Hand-built orders and reviews with hand-derived answers for the sales cube, the
restaurant 360 mart and returns after reviews."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from platewise.operators.joins import is_small
from platewise.plans.restaurants import reorders_after_review, restaurant_360
from platewise.plans.sales_cube import BREAKDOWNS, sales_cube

ORDERS = (
    "order_id string, customer_id string, restaurant_id string, order_timestamp timestamp, order_date date, "
    "order_type string, total_amount decimal(10,2)"
)


def orders_of(spark, rows):
    """Rows of order, customer, restaurant, time and amount."""
    return spark.createDataFrame(
        [(order, customer, place, at, at.date(), "pickup" if place == "r9" else None, Decimal(amount)) for order, customer, place, at, amount in rows],
        ORDERS,
    )


def restaurants_of(spark, rows):
    return spark.createDataFrame(rows, "restaurant_id string, name string, city string, cuisine string")


def test_subtotals_count_everyone_once(spark):
    june, july = dt.datetime(2024, 6, 30), dt.datetime(2024, 7, 1)
    # Order a is repeated, and has a row in each of two cities.
    orders = orders_of(spark, [("a", "c", "r1", june, 1), ("a", "c", "r1", june, 1), ("a", "c", "r2", june, 2), ("b", "c", "r1", july, 4), ("d", "e", "r9", july, 8)])
    places = restaurants_of(spark, [("r1", "One", "Bern", "Thai"), ("r2", "Two", None, "thai")])
    cube = {(r.grouped_by, r.month, r.city, r.cuisine, r.order_type): (r.orders, r.customers, int(r.revenue)) for r in sales_cube(orders, places).collect()}
    assert {key[0] for key in cube} == {",".join(kept) for kept in BREAKDOWNS} and len(BREAKDOWNS) == 16
    assert cube["", None, None, None, None] == (3, 2, 16)
    assert {key[2]: found for key, found in cube.items() if key[0] == "city"} == {"Bern": (2, 1, 6), None: (2, 2, 10)}
    assert {key[3]: found for key, found in cube.items() if key[0] == "cuisine"} == {"thai": (2, 1, 8), None: (1, 1, 8)}
    assert cube["month,order_type", july.date(), None, None, "pickup"] == (1, 1, 8)
    assert sales_cube(orders.limit(0), places).isEmpty()


def test_every_restaurant_has_a_row(spark):
    day = dt.datetime(2024, 6, 1)
    orders = orders_of(spark, [("a", "c", "r1", day, 5), ("b", "c", "r1", day, 5), ("d", "e", "r2", day, 10), ("f", "e", "lost", day, 99)])
    places = restaurants_of(spark, [("r1", "One", "Bern", "x"), ("r2", "Two", "Bern", "x"), ("r3", "Three", "Bern", "x"), ("r4", "Four", None, "x")])
    bronze = spark.createDataFrame([("r3", "a", "Cancelled"), ("r3", "a", "cancelled"), ("r1", "b", "ready")], "restaurant_id string, order_id string, order_status string")
    items = spark.createDataFrame([("r1", "Soup", 2), ("r1", "Bread", 1), ("r1", "Bread", 1)], "restaurant_id string, item_name string, item_quantity int")
    reviews = spark.createDataFrame([("r2", "v", 4, "neutral")], "restaurant_id string, review_id string, rating int, sentiment string")
    found = {r.restaurant_id: r for r in restaurant_360(places, bronze, orders, items, reviews).collect()}
    assert {key: (r.total_orders, r.unique_customers, r.repeat_customers, r.cancelled_orders, r.best_seller, r.city_rank) for key, r in found.items()} == {
        "r1": (2, 1, 1, 0, "Bread", 1), "r2": (1, 1, 0, 0, None, 1), "r3": (0, 0, 0, 1, None, 3), "r4": (0, 0, 0, 0, None, None),
    }
    assert found["r2"].average_rating == 4.0 and found["r3"].average_rating == 0.0 and found["r3"].last_order_date is None


def test_who_returns_after_a_review(spark):
    start, day = dt.datetime(2024, 3, 1), dt.timedelta(days=1)
    tick = dt.timedelta(microseconds=1)
    # Per customer, the reviewed order "own" and others, in days after the review.
    later = {
        "at the end": [("x", 30 * day)],
        "too late": [("x", 30 * day + tick)],
        "same moment": [("x", 0 * day)],
        "own only": [("own", day), ("own", 2 * day)],
        "own first": [("own", day), ("own", 2 * day), ("x", 3 * day)],
        "tie with own": [("own", day), ("x", day)],
        "before": [("x", -day)],
    }
    rows = [(f"{who} {order}", who, "r1", start + after, 1) for who, orders in later.items() for order, after in orders]
    orders = orders_of(spark, [*rows, *rows, ("z", "elsewhere", "r2", start + 40 * day, 1)])
    reviews = [(who, f"{who} own", who, "r1", start, "negative", "true", "false") for who in later]
    reviews += [reviews[0], ("young", "q", "at the end", "r1", start + 11 * day, "positive", "true", "true"), ("no time", "q", "before", "r1", None, "neutral", "true", "true")]
    reviews = spark.createDataFrame(
        [(*row, row[-1], row[-1]) for row in reviews],
        "review_id string, order_id string, customer_id string, restaurant_id string, review_timestamp timestamp, sentiment string, "
        "issue_delivery string, issue_food_quality string, issue_pricing string, issue_portion_size string",
    )
    found = {r.finding: (r.reviews, r.returned) for r in reorders_after_review(orders, reviews).collect()}
    assert found["negative"] == found["issue_delivery"] == (7, 3)
    assert len(found) == 7 and found["positive"] == found["neutral"] == found["issue_pricing"] == (0, 0)
    nothing = reorders_after_review(orders.limit(0), reviews).collect()
    assert [(r.reviews, r.return_rate) for r in nothing] == [(0, None)] * 7


def test_wide_reference_rows_are_not_small(spark):
    table = spark.createDataFrame([("a" * 90, 1), (None, 2)], "name string, id int")
    assert is_small(table, 2, 122) and not is_small(table, 2, 121) and not is_small(table, 1)
    assert is_small(table.limit(0), 0, 0)
