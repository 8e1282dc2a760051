"""Gold layer: daily sales, customer 360 and restaurant review marts, and the
per-customer and per-restaurant building blocks they are made of.

Marts read all history, so a late order restates its own date at the next
refresh.  Repeated orders are not removed: they count once in distinct order
counts and once per row in sums and means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.numeric import mean_hundredths, mean_money
from platewise.operators.joins import join_reference
from platewise.operators.selection import top_one_per_group
from platewise.plans.silver import loyalty_tier
from platewise.schemas import ORDER_CHANNELS, VIP_SPEND


def _channel_orders(channel: str):
    return F.count_distinct(F.when(F.col("order_type") == channel, F.col("order_id")))


def sales_summary(orders_fact: DataFrame) -> DataFrame:
    """Per order date: distinct orders, revenue, mean order value (six places,
    never revenue / orders), distinct customers and restaurants, and distinct
    orders per channel (exact ``order_type`` match)."""
    return orders_fact.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_order_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("restaurant_id").alias("unique_restaurants"),
        *[_channel_orders(c).alias(f"{c}_orders") for c in ORDER_CHANNELS],
    )


def customer_order_stats(orders_fact: DataFrame) -> DataFrame:
    """Per customer: distinct orders, total spend, mean order value (two
    places, half up) and last order date."""
    return orders_fact.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("total_amount").alias("lifetime_spend"),
        mean_money("total_amount").alias("avg_order_value"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_loyalty_tiers(order_stats: DataFrame) -> DataFrame:
    """Loyalty tier and VIP flag of each ordering customer."""
    spend = F.col("lifetime_spend")
    return order_stats.select(
        "customer_id",
        "lifetime_spend",
        loyalty_tier(spend).alias("loyalty_tier"),
        F.coalesce(spend >= VIP_SPEND, F.lit(False)).alias("is_vip"),
    )


def customer_review_stats(reviews_fact: DataFrame) -> DataFrame:
    """Per customer (NULL its own row): distinct reviews and mean rating."""
    return reviews_fact.groupBy("customer_id").agg(
        F.count_distinct("review_id").alias("total_reviews"),
        mean_hundredths("rating").alias("avg_rating"),
    )


def favourite_restaurant(orders_fact: DataFrame, restaurants_dim: DataFrame) -> DataFrame:
    """Per customer, the restaurant name with the most order rows.

    Namesakes merge because the grouping is by name; unknown restaurants drop
    out of the inner join; ties go to the smallest name.
    """
    joined = join_reference(
        orders_fact.select("customer_id", "restaurant_id", "order_id"),
        restaurants_dim.select("restaurant_id", "name"),
        "restaurant_id",
    )
    counts = joined.groupBy("customer_id", "name").agg(F.count("order_id").alias("order_count"))
    return top_one_per_group(counts, ["customer_id"], "order_count", "name", "favourite_restaurant")


def order_item_pairs(orders_fact: DataFrame, items_fact: DataFrame) -> DataFrame:
    """Every order row paired with every line of the same order id.

    A repeated order multiplies: two order rows and two copies of a line give
    four pairs.  Both facts are shuffled once on ``order_id``.
    """
    return orders_fact.select("order_id", "customer_id").join(
        items_fact.select("order_id", "item_name", "item_quantity"), "order_id"
    )


def customer_item_quantities(orders_fact: DataFrame, items_fact: DataFrame) -> DataFrame:
    """Per customer and item name, the total quantity over order-line pairs."""
    return (
        order_item_pairs(orders_fact, items_fact)
        .groupBy("customer_id", "item_name")
        .agg(F.sum("item_quantity").alias("total_quantity"))
    )


def sorted_customer_item_quantities(orders_fact: DataFrame, items_fact: DataFrame) -> DataFrame:
    """``customer_item_quantities`` sorted by customer, item, then quantity
    descending (a distributed range sort)."""
    return customer_item_quantities(orders_fact, items_fact).orderBy(
        F.col("customer_id").asc_nulls_first(), F.col("item_name").asc(), F.col("total_quantity").desc()
    )


def favourite_item(orders_fact: DataFrame, items_fact: DataFrame) -> DataFrame:
    """Per customer, the item name with the largest total quantity; ties go to
    the smallest name."""
    totals = customer_item_quantities(orders_fact, items_fact)
    return top_one_per_group(totals, ["customer_id"], "total_quantity", "item_name", "favourite_item")


def customer_360(
    customers_dim: DataFrame,
    orders_fact: DataFrame,
    items_fact: DataFrame,
    reviews_fact: DataFrame,
    restaurants_dim: DataFrame,
) -> DataFrame:
    """One row per clean customer with order, spend, review and favourite
    measures, loyalty tier and VIP flag.

    Missing measures are 0; dates and favourites stay NULL.  All parts are
    keyed by customer, so the left joins reuse their hash partitioning.
    """
    stats = customer_order_stats(orders_fact)
    reviews = customer_review_stats(reviews_fact)
    fav_item = favourite_item(orders_fact, items_fact).select("customer_id", "favourite_item")
    fav_restaurant = favourite_restaurant(orders_fact, restaurants_dim).select(
        "customer_id", "favourite_restaurant"
    )
    spend = F.col("lifetime_spend")
    return (
        customers_dim.select("customer_id", "name", "email", "city", "join_date")
        .join(stats, "customer_id", "left")
        .join(fav_item, "customer_id", "left")
        .join(reviews, "customer_id", "left")
        .join(fav_restaurant, "customer_id", "left")
        .select(
            "customer_id",
            F.col("name").alias("customer_name"),
            "email",
            "city",
            "join_date",
            loyalty_tier(spend).alias("loyalty_tier"),
            F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
            F.coalesce(spend, F.lit(0)).cast("decimal(20,2)").alias("lifetime_spend"),
            F.coalesce("avg_order_value", F.lit(0)).cast("decimal(10,2)").alias("avg_order_value"),
            "last_order_date",
            F.coalesce("total_reviews", F.lit(0)).cast("bigint").alias("total_reviews"),
            F.coalesce("avg_rating", F.lit(0)).cast("decimal(10,2)").alias("avg_rating"),
            "favourite_item",
            "favourite_restaurant",
            F.coalesce(spend >= VIP_SPEND, F.lit(False)).alias("is_vip"),
        )
    )


def restaurant_review_stats(reviews_fact: DataFrame) -> DataFrame:
    """Per restaurant (NULL its own row): distinct reviews, mean rating (two
    places, half up), rows per star from 5 to 1 and rows per sentiment."""
    rating = F.col("rating")
    return reviews_fact.groupBy("restaurant_id").agg(
        F.count_distinct("review_id").alias("total_reviews"),
        mean_hundredths("rating").cast("double").alias("avg_rating"),
        *[F.count_if(rating == k).alias(f"total_{k}_stars") for k in (5, 4, 3, 2, 1)],
        *[
            F.count_if(F.col("sentiment") == s).alias(f"sentiment_{s}_count")
            for s in ("positive", "negative", "neutral")
        ],
    )


def restaurant_reviews(reviews_fact: DataFrame, restaurants_dim: DataFrame) -> DataFrame:
    """Review statistics of each reviewed restaurant with its name and city.

    Unreviewed restaurants are absent; a review of an unknown restaurant gets
    NULL name and city.
    """
    stats = restaurant_review_stats(reviews_fact)
    named = join_reference(
        stats, restaurants_dim.select("restaurant_id", "name", "city"), "restaurant_id", "left"
    )
    return named.select(
        "restaurant_id",
        F.col("name").alias("restaurant_name"),
        "city",
        "total_reviews",
        F.col("avg_rating").alias("average_rating"),
        *[f"total_{k}_stars" for k in (5, 4, 3, 2, 1)],
        "sentiment_positive_count",
        "sentiment_negative_count",
        "sentiment_neutral_count",
    )


def _flag_true(col: str):
    return F.lower(F.trim(F.col(col))) == "true"


def restaurant_issue_breakdown(reviews_fact: DataFrame) -> DataFrame:
    """Per restaurant, review rows and rows flagging each of the four issues
    (flag ``true`` ignoring case and surrounding spaces)."""
    return reviews_fact.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        *[
            F.count_if(_flag_true(f"issue_{issue}")).alias(f"{issue}_issues")
            for issue in ("delivery", "food_quality", "pricing", "portion_size")
        ],
    )


def customer_sentiment_counts(reviews_fact: DataFrame) -> DataFrame:
    """Per customer (NULL its own row), review rows per sentiment label."""
    return reviews_fact.groupBy("customer_id").agg(
        *[F.count_if(F.col("sentiment") == s).alias(f"{s}_reviews") for s in ("positive", "neutral", "negative")]
    )
