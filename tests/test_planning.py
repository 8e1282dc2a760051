"""Recommendations and forecasts: their laws on stored orders, and small cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from platewise.entrypoints import planning
from platewise.entrypoints.inputs import Inputs
from platewise.plans.forecasts import forecast_restaurant_orders
from platewise.plans.recommendations import known_orders, recommend_restaurants


@pytest.fixture(scope="module")
def orders(spark, data_root):
    return Inputs(spark, os.path.join(data_root, "sf0.01")).fact_orders().toPandas()


def test_recommendations_find_held_out_orders(spark, medium_dir, orders):
    found = planning.recommend_restaurants(spark, medium_dir).toPandas()
    last = orders.order_date.max()
    held_out = orders.order_date > last - dt.timedelta(days=28)
    known, later = (set(zip(part.customer_id, part.restaurant_id, strict=True)) for part in (orders[~held_out], orders[held_out]))
    tried, fans = {}, {}
    for customer, restaurant in known:
        tried.setdefault(customer, set()).add(restaurant)
        fans[restaurant] = fans.get(restaurant, 0) + 1
    popular = sorted(fans, key=lambda one: (-fans[one], one))
    advice = {customer: part.sort_values("rank") for customer, part in found.groupby("customer_id")}
    assert advice.keys() == {customer for customer in tried if len(tried[customer]) < len(fans)}
    hits = plain_hits = 0
    for customer, part in advice.items():
        chosen = part.restaurant_id.tolist()
        assert part["rank"].tolist() == list(range(1, min(5, len(fans) - len(tried[customer])) + 1))
        assert len(set(chosen)) == len(chosen) and not set(chosen) & tried[customer] and set(chosen) <= fans.keys()
        assert part.score.is_monotonic_decreasing
        hits += sum((customer, one) in later for one in chosen)
        plain_hits += sum((customer, one) in later for one in [one for one in popular if one not in tried[customer]][:5])
    assert hits >= 0.8 * plain_hits > 0


def test_recommendations_follow_the_circle(spark):
    # Orders made up for the test: those who like A also order from C, others from D.
    rows = [(f"a{k}", one) for k in range(300) for one in ("A", "C")] + [(f"b{k}", one) for k in range(310) for one in ("B", "D")]
    rows += [("new", "A"), ("all", "A"), ("all", "B"), ("all", "C"), ("all", "D")]
    known = spark.createDataFrame([(c, r, f"{c}{r}") for c, r in rows], "customer_id string, restaurant_id string, order_id string")
    found = recommend_restaurants(known, places=2).where("customer_id in ('new', 'all')").orderBy("rank").collect()
    assert [(row.customer_id, row.rank, row.restaurant_id) for row in found] == [("new", 1, "C"), ("new", 2, "B")]
    assert recommend_restaurants(known.limit(0)).count() == 0
    dated = spark.sql("select date'2024-03-01' - int(id) as order_date from range(40)")
    assert known_orders(dated.select("order_date", F.lit(1))).count() == 12


def test_forecasts_beat_the_same_day_last_week(spark, medium_dir, orders):
    rows = planning.forecast_restaurant_orders(spark, medium_dir).collect()
    last, week = orders.order_date.max(), dt.timedelta(days=7)
    counts = orders.groupby(["restaurant_id", "order_date"]).order_id.nunique().to_dict()
    known = {restaurant for restaurant, date in counts if date <= last - week}
    assert {(row.restaurant_id, row.order_date) for row in rows} == {(one, last + dt.timedelta(days=day)) for one in known for day in range(-6, 8)}
    assert len(rows) == 14 * len(known) and all(row.forecast_orders >= 0 for row in rows)
    past = [row for row in rows if row.order_date <= last]
    assert all(row.actual_orders == counts.get((row.restaurant_id, row.order_date), 0) for row in past)
    assert all(row.actual_orders is None for row in rows if row.order_date > last)
    error = sum((row.forecast_orders - row.actual_orders) ** 2 for row in past)
    assert error <= sum((counts.get((row.restaurant_id, row.order_date - week), 0) - row.actual_orders) ** 2 for row in past)


def test_a_steady_week_is_forecast_as_it_was(spark):
    """Two orders every Monday, none on other days; nothing of last week is used."""
    days = [(f"{day}-{k}", "R", dt.date(2024, 1, 1) + dt.timedelta(days=7 * day)) for day in range(12) for k in range(2)]
    days += [(f"late{k}", "R", dt.date(2024, 3, 24)) for k in range(50)]
    facts = spark.createDataFrame(days, "order_id string, restaurant_id string, order_date date")
    rows = {row.order_date: row for row in forecast_restaurant_orders(facts).collect()}
    assert rows[dt.date(2024, 3, 18)].forecast_orders == 2 and rows[dt.date(2024, 3, 24)].forecast_orders == 0
    assert rows[dt.date(2024, 3, 31)].forecast_orders > 0 and len(rows) == 14
    assert forecast_restaurant_orders(facts.limit(0)).count() == 0
