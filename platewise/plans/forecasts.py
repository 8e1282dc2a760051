"""Daily orders per restaurant for the coming week, with a backtest.

A restaurant's expected orders on a weekday are its mean on that weekday over the
last eight weeks, leaning towards its overall level times the platform's profile of
the week.  Restaurants with few orders thus follow the platform, and large ones
their own rhythm.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.config import materialize

WEEKS = 8

#: Weeks' worth of weight that the platform's profile has.
PROFILE_WEIGHT = 8.0


def _history(counts: DataFrame, last: dt.date) -> DataFrame:
    """Orders per restaurant and weekday in the weeks up to ``last``, as an array by
    weekday, with the number of weeks since its first order."""
    first = last - dt.timedelta(days=7 * WEEKS - 1)
    recent = F.when(F.col("order_date").between(F.lit(first), F.lit(last)), F.col("orders")).otherwise(0)
    by_day = [F.sum(F.when(F.weekday("order_date") == day, recent).otherwise(0)).alias(f"day_{day}") for day in range(7)]
    weeks = F.ceil((F.datediff(F.lit(last), F.min("order_date")) + 1) / 7)
    seen = counts.where(F.col("order_date") <= F.lit(last)).groupBy("restaurant_id")
    return seen.agg(F.greatest(F.lit(1), F.least(F.lit(WEEKS), weeks)).alias("weeks"), *by_day)


def _expected(history: DataFrame, day: Column) -> tuple[Column, DataFrame]:
    """The forecast for a date ``day``, and ``history`` with the columns it needs."""
    names = [f"day_{k}" for k in range(7)]
    totals = [float(total or 0) for total in history.agg(*[F.sum(name) for name in names]).first()]
    profile = F.array(*[F.lit(7 * total / sum(totals) if sum(totals) else 1.0) for total in totals])
    level = sum((F.col(name) for name in names), F.lit(0)) / (7 * F.col("weeks"))
    own, usual = F.get(F.col("by_day"), F.weekday(day)), F.get(profile, F.weekday(day))
    forecast = (own + PROFILE_WEIGHT * F.col("level") * usual) / (F.col("weeks") + PROFILE_WEIGHT)
    return forecast, history.select("restaurant_id", "weeks", level.alias("level"), F.array(*names).alias("by_day"))


def forecast_restaurant_orders(orders_fact: DataFrame) -> DataFrame:
    """Per restaurant and date, from six days before the latest order date to seven
    days after it: ``actual_orders`` (NULL for the future) and ``forecast_orders``.

    Forecasts for past dates use only orders from before them, so they show how last
    week's forecast would have done.  Restaurants whose first order is in the last
    week are left out, as nothing was known of them."""
    counts = materialize(orders_fact.groupBy("restaurant_id", "order_date").agg(F.count_distinct("order_id").alias("orders")))
    last = counts.agg(F.max("order_date")).first()[0] or dt.date(1970, 1, 1)
    before, day = last - dt.timedelta(days=7), F.col("order_date")
    weeks = []
    for known, first in ((before, before), (last, last)):
        forecast, history = _expected(_history(counts, known), day)
        dates = F.explode(F.sequence(F.lit(first + dt.timedelta(days=1)), F.lit(first + dt.timedelta(days=7))))
        weeks.append(history.withColumn("order_date", dates).select("restaurant_id", "order_date", forecast.alias("forecast_orders")))
    known = counts.where(F.col("order_date") <= F.lit(before)).select("restaurant_id").distinct()
    found = weeks[0].unionByName(weeks[1].join(known, "restaurant_id", "left_semi"))
    actual = F.when(day <= F.lit(last), F.coalesce("orders", F.lit(0)))
    return found.join(counts, ["restaurant_id", "order_date"], "left").select(
        "restaurant_id", "order_date", actual.cast("long").alias("actual_orders"), "forecast_orders"
    )
