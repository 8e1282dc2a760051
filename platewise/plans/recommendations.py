"""Restaurants that customers have not tried yet, learned from everyone's orders.

Customers who order most from the same restaurant form a circle.  A restaurant's
score for a customer is its share of the customer's circle, which leans towards
its share of all customers while the circle is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.config import materialize
from platewise.operators.joins import join_reference
from platewise.operators.selection import top_one_per_group

#: Latest days whose orders are held out, to see how good recommendations are.
HELD_OUT_DAYS = 28

#: Customers' worth of weight that everyone's taste has within a circle.
COMMON_TASTE = 200.0


def known_orders(orders_fact: DataFrame) -> DataFrame:
    """Orders from before the held-out days."""
    last = F.lit(orders_fact.agg(F.max("order_date")).first()[0])
    return orders_fact.where(F.col("order_date") <= F.date_sub(last, HELD_OUT_DAYS))


def recommend_restaurants(known: DataFrame, places: int = 5) -> DataFrame:
    """Per ``customer_id`` of the known orders, the ``places`` best restaurants that
    it has not ordered from, or all that remain if fewer: ``rank``,
    ``restaurant_id`` and ``score``.

    A customer who knows ``t`` restaurants finds its best ones among the first ``t +
    places`` of all customers and the first ``t + places`` of its circle, so work
    grows with the known pairs and not with all possible ones."""
    pairs = materialize(known.groupBy("customer_id", "restaurant_id").agg(F.count_distinct("order_id").alias("orders")))
    favourite = top_one_per_group(pairs, ["customer_id"], "orders", "restaurant_id", "circle")
    counts = pairs.groupBy("customer_id").agg((F.count("*") + places).alias("reach"))
    customers = materialize(favourite.join(counts, "customer_id"))
    everyone = customers.count()

    # Both lists are as long as the restaurant table at most.
    popular = pairs.groupBy("restaurant_id").agg((F.count("*") / F.lit(max(everyone, 1))).alias("share"))
    popular = materialize(popular.withColumn("place", F.row_number().over(Window.orderBy(F.desc("share"), "restaurant_id"))))
    sizes = customers.groupBy("circle").agg(F.count("*").alias("members"))
    score = (F.col("fans") + COMMON_TASTE * F.col("share")) / (F.col("members") + COMMON_TASTE)
    best = Window.partitionBy("circle").orderBy(F.desc("score"), "restaurant_id")
    liked = pairs.join(customers, "customer_id").groupBy("circle", "restaurant_id").agg(F.count("*").alias("fans"))
    liked = join_reference(join_reference(liked, popular.drop("place"), "restaurant_id"), sizes, "circle")
    liked = materialize(liked.withColumn("score", score).withColumn("place", F.row_number().over(best)))

    def first(column: str) -> Column:
        return F.explode(F.sequence(F.lit(1), F.col(column))).alias("place")

    asked = join_reference(customers, sizes, "circle").select("customer_id", "circle", "members", first("reach"))
    common = COMMON_TASTE * F.col("share") / (F.col("members") + COMMON_TASTE)
    general = join_reference(asked, popular, "place").select("customer_id", "restaurant_id", common.alias("score"))
    own = join_reference(asked, liked.select("circle", "place", "restaurant_id", "score"), ["circle", "place"])
    # A restaurant on both lists has its score in the circle, which is higher.
    found = general.unionByName(own.select("customer_id", "restaurant_id", "score"))
    found = found.groupBy("customer_id", "restaurant_id").agg(F.max("score").alias("score"))
    untried = found.join(pairs.select("customer_id", "restaurant_id"), ["customer_id", "restaurant_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "restaurant_id"))
    return untried.withColumn("rank", rank).where(F.col("rank") <= places).select("customer_id", "rank", "restaurant_id", "score")
