"""The restaurant 360 mart, and how customers return after reviewing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.operators.selection import top_one_per_group
from platewise.plans.gold import restaurant_review_stats
from platewise.schemas import SENTIMENTS

#: Days after a review within which an order counts as a return.
RETURN_DAYS = 30
ISSUES = ["issue_delivery", "issue_food_quality", "issue_pricing", "issue_portion_size"]


def restaurant_360(
    restaurants_dim: DataFrame, bronze: DataFrame, orders_fact: DataFrame, items_fact: DataFrame, reviews_fact: DataFrame
) -> DataFrame:
    """One row per clean restaurant with sales, repeat customers, cancellations,
    best seller, rating and revenue rank in its city.

    Missing measures are 0; the last order date, the best seller and the rank of a
    restaurant without a city are NULL.  Every part is aggregated to one row per
    restaurant before it is joined."""
    key = "restaurant_id"
    customers = orders_fact.groupBy(key, "customer_id").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("total_amount").alias("revenue"), F.max("order_date").alias("last_order_date")
    )
    parts = [
        orders_fact.groupBy(key).agg(F.count_distinct("order_id").alias("total_orders")),
        customers.groupBy(key).agg(
            F.sum("revenue").alias("revenue"),
            F.count("*").alias("unique_customers"),
            F.count_if(F.col("orders") >= 2).alias("repeat_customers"),
            F.max("last_order_date").alias("last_order_date"),
        ),
        bronze.where(F.lower("order_status") == "cancelled").groupBy(key).agg(F.count_distinct("order_id").alias("cancelled_orders")),
        top_one_per_group(
            items_fact.groupBy(key, "item_name").agg(F.sum("item_quantity").alias("quantity")), [key], "quantity", "item_name", "best_seller"
        ).select(key, "best_seller"),
        restaurant_review_stats(reviews_fact).select(key, "total_reviews", F.col("avg_rating").alias("average_rating")),
    ]
    joined = restaurants_dim.select(key, "name", "city", "cuisine")
    for part in parts:
        joined = joined.join(part, key, "left")
    zero = {name: F.coalesce(name, F.lit(0)) for name in ("total_orders", "unique_customers", "repeat_customers", "cancelled_orders", "total_reviews")}
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)")
    measured = joined.withColumns(zero | {"revenue": revenue, "average_rating": F.coalesce("average_rating", F.lit(0.0))})
    rank = F.rank().over(Window.partitionBy("city").orderBy(F.desc("revenue")))
    return measured.select(
        *[key, "name", "city", "cuisine", "total_orders", "revenue", "unique_customers", "repeat_customers", "last_order_date"],
        *["cancelled_orders", "best_seller", "total_reviews", "average_rating"],
        F.when(F.col("city").isNotNull(), rank).alias("city_rank"),
    )


def reorders_after_review(orders_fact: DataFrame, reviews_fact: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """Per sentiment and complaint, reviews and how many of their customers ordered
    again from the restaurant within ``days``.

    Reviews younger than that, measured from the latest order, are left out.  The
    reviewed order itself is no return, even if it is dated after its review.

    Reviews aren't joined with all later orders of their customer.  Time is cut into
    periods, an event sees its own and the next one, and one pass from late to early
    carries the nearest later order along, with the nearest of another id."""
    period = days * 24 * 3600 * 1_000_000
    pair = ["customer_id", "restaurant_id", "slot"]
    at = F.unix_micros("order_timestamp")
    orders = orders_fact.select("customer_id", "restaurant_id", "order_id", at.alias("at"), F.floor(at / period).alias("slot"))
    latest = orders.agg(F.max("at")).first()[0]

    known = reviews_fact.dropna(subset=["customer_id", "restaurant_id", "review_timestamp"]).dropDuplicates(["review_id"])
    written = known.withColumn("at", F.unix_micros("review_timestamp")).where(F.col("at") <= F.lit(latest).cast("long") - period)
    own = F.floor(F.col("at") / period)
    reviews = written.select(
        "customer_id", "restaurant_id", "order_id", "at", F.explode(F.array(own, own + 1)).alias("slot"), "review_id", "sentiment", *ISSUES
    )

    backwards = Window.partitionBy(*pair).orderBy(F.desc("at"), "order_id")
    later = F.lag(F.struct("order_id", "at")).over(backwards)
    changed = orders.withColumn("_later", later).withColumn(
        "_other", F.when(F.col("_later.order_id") != F.col("order_id"), F.col("_later.at"))
    )
    other = F.last("_other", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    steps = changed.select(*pair, "at", "order_id", F.struct("order_id", "at", other.alias("other_at")).alias("order"))

    # At equal times a review comes before the order, which is then not later.
    passing = Window.partitionBy(*pair).orderBy(F.desc("at"), F.col("order").isNotNull(), "order_id")
    events = reviews.unionByName(steps, allowMissingColumns=True)
    nearest = F.last("order", ignorenulls=True).over(passing.rowsBetween(Window.unboundedPreceding, 0))
    seen = events.withColumn("next", nearest).where("review_id is not null")
    back_at = F.when(F.col("next.order_id").eqNullSafe(F.col("order_id")), F.col("next.other_at")).otherwise(F.col("next.at"))
    returned = F.coalesce(back_at <= F.col("at") + period, F.lit(False))
    judged = seen.groupBy("review_id", "sentiment", *ISSUES).agg(F.max(returned).alias("returned"))

    findings = {name: F.col("sentiment") == name for name in SENTIMENTS} | {name: F.col(name) == "true" for name in ISSUES}
    counts = judged.agg(
        *[F.count_if(found).alias(f"{name}_reviews") for name, found in findings.items()],
        *[F.count_if(found & F.col("returned")).alias(f"{name}_returned") for name, found in findings.items()],
    )
    rows = [
        F.struct(F.lit(name).alias("finding"), F.col(f"{name}_reviews").alias("reviews"), F.col(f"{name}_returned").alias("returned"))
        for name in findings
    ]
    return counts.select(F.inline(F.array(*rows))).withColumn("return_rate", F.try_divide("returned", "reviews"))
