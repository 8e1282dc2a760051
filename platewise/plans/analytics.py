"""Analytical reports over the facts and dimensions: customers, sales, menu,
reviews and data-quality checks.

Each function is a lazy plan.  Hot keys (one restaurant or customer with a
large share of rows) are handled by aggregating before any shuffle or window,
reference tables are joined with a size-checked broadcast, and whole-table
totals are scalar subqueries rather than driver round trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.config import materialize
from platewise.functions.calendar import month_start, week_start
from platewise.functions.numeric import mean_money
from platewise.functions.parsing import decode_text, parse_order_payload, parse_order_time
from platewise.operators.evaluation import computed_once
from platewise.operators.joins import join_reference
from platewise.operators.ranking import global_rank, lower_median, quintile_score
from platewise.operators.selection import first_per_key, top_n_per_group, top_one_per_group
from platewise.schemas import BRONZE_ORDER_COLUMNS, ORDER_CHANNELS, REVIEW_ISSUES

# --- customers ---------------------------------------------------------------


def customer_rfm(orders_fact: DataFrame) -> DataFrame:
    """Recency, frequency and money per customer with quintile scores 1-5.

    The reference date is the latest order date.  Scores come from each
    customer's rank among all customers (ties share the smallest rank), via
    an exact distributed rank rather than one global window.
    """
    per_customer = orders_fact.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("total_amount").alias("monetary"),
    )
    # Read by the reference date, three ranks and a count: materialise it once
    # (reliable checkpoint in the shared checkpoint folder) instead of re-deriving it.
    per_customer = materialize(per_customer)
    reference_day = per_customer.agg(F.max("last_order_date")).scalar()
    per_customer = per_customer.select(
        "customer_id",
        F.datediff(reference_day, F.col("last_order_date")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )
    customers = per_customer.agg(F.count(F.lit(1))).scalar()
    ranked = global_rank(per_customer, "recency_days", descending=False, rank_col="_r")
    ranked = global_rank(ranked, "frequency", descending=True, rank_col="_f")
    ranked = global_rank(ranked, "monetary", descending=True, rank_col="_m")
    return ranked.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        quintile_score(F.col("_r"), customers).alias("r_score"),
        quintile_score(F.col("_f"), customers).alias("f_score"),
        quintile_score(F.col("_m"), customers).alias("m_score"),
    )


def _customer_days(orders_fact: DataFrame) -> DataFrame:
    """Distinct (customer, order date) pairs: at most one row per day per
    customer, so windows per customer stay small even for a hot customer."""
    return orders_fact.filter(F.col("customer_id").isNotNull()).select("customer_id", "order_date").distinct()


def new_vs_returning_by_day(orders_fact: DataFrame) -> DataFrame:
    """Per day, customers ordering for the first time and returning customers."""
    days = _customer_days(orders_fact)
    first = F.min("order_date").over(Window.partitionBy("customer_id"))
    return (
        days.withColumn("_first", first)
        .groupBy("order_date")
        .agg(
            F.count_if(F.col("order_date") == F.col("_first")).alias("new_customers"),
            F.count_if(F.col("order_date") > F.col("_first")).alias("returning_customers"),
        )
    )


def customer_order_gaps(orders_fact: DataFrame) -> DataFrame:
    """Mean and longest gap in days between a customer's consecutive order dates."""
    days = _customer_days(orders_fact)
    previous = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    gaps = days.withColumn("_gap", F.datediff(F.col("order_date"), previous))
    return (
        gaps.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_days"),
            F.avg("_gap").alias("mean_gap_days"),
            F.max("_gap").cast("int").alias("max_gap_days"),
        )
        .filter(F.col("order_days") >= 2)
    )


def customer_churn_risk(orders_fact: DataFrame, factor: float = 3.0) -> DataFrame:
    """Customers whose days since their last order exceed ``factor`` times
    their mean gap between order dates (at least two distinct dates).

    Days since the last order are counted to the latest order date of the
    fact, a scalar subquery.
    """
    reference_day = orders_fact.agg(F.max("order_date")).scalar()
    days = _customer_days(orders_fact)
    previous = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    per_customer = (
        days.withColumn("_gap", F.datediff(F.col("order_date"), previous))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_days"),
            F.avg("_gap").alias("mean_gap_days"),
            F.max("order_date").alias("last_order_date"),
        )
        .filter(F.col("order_days") >= 2)
        .withColumn("days_since_last", F.datediff(reference_day, F.col("last_order_date")).cast("int"))
    )
    return per_customer.filter(F.col("days_since_last") > F.lit(factor) * F.col("mean_gap_days")).select(
        "customer_id", "order_days", "mean_gap_days", "last_order_date", "days_since_last"
    )


def cohort_retention_by_join_month(customers_dim: DataFrame, orders_fact: DataFrame) -> DataFrame:
    """For each join-month cohort, members active in each later order month."""
    members = customers_dim.filter(F.col("join_date").isNotNull()).select(
        "customer_id", month_start(F.col("join_date")).alias("cohort_month")
    )
    sizes = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        orders_fact.filter(F.col("customer_id").isNotNull())
        .select("customer_id", month_start(F.col("order_date")).alias("order_month"))
        .distinct()
    )
    per_month = (
        active.join(members, "customer_id")
        .filter(F.col("order_month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "order_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return per_month.join(sizes, "cohort_month").select(
        "cohort_month",
        "order_month",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def customer_favourite_cuisine(orders_fact: DataFrame, restaurants_dim: DataFrame) -> DataFrame:
    """Per customer, the cuisine with the most distinct orders (ties: smallest)."""
    joined = join_reference(
        orders_fact.select("customer_id", "restaurant_id", "order_id"),
        restaurants_dim.select("restaurant_id", F.lower("cuisine").alias("cuisine")),
        "restaurant_id",
    ).filter(F.col("cuisine").isNotNull())
    counts = joined.groupBy("customer_id", "cuisine").agg(F.count_distinct("order_id").alias("cuisine_orders"))
    return top_one_per_group(counts, ["customer_id"], "cuisine_orders", "cuisine", "favourite_cuisine")


# --- menu and baskets ------------------------------------------------------------


def item_pair_co_occurrence(items_fact: DataFrame, min_orders: int = 20) -> DataFrame:
    """Item-name pairs bought in the same order, with support and confidence.

    Apriori pruning: a pair can reach ``min_orders`` baskets only if both
    names do, so only frequent names are paired.  Pairs are formed inside
    each basket (an order's distinct names) by an equi-join on the order id,
    so the work per order is bounded by its own number of lines.
    """
    # Baskets feed the support counts and both sides of the pair join:
    # materialise them once (two narrow columns) instead of re-parsing.
    baskets = materialize(items_fact.select("order_id", "item_name").distinct())
    support = baskets.groupBy("item_name").agg(F.count(F.lit(1)).alias("a_orders"))
    frequent = support.filter(F.col("a_orders") >= min_orders).select("item_name")
    # Frequent names come from the menus, a bounded domain; adaptive execution
    # broadcasts this side once its measured size is known.
    kept = baskets.join(frequent, "item_name", "left_semi")
    a = kept.select("order_id", F.col("item_name").alias("item_a"))
    b = kept.select("order_id", F.col("item_name").alias("item_b"))
    pairs = a.join(b, "order_id").filter(F.col("item_a") < F.col("item_b"))
    counts = (
        pairs.groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("pair_orders"))
        .filter(F.col("pair_orders") >= min_orders)
    )
    return counts.join(support.withColumnRenamed("item_name", "item_a"), "item_a").select(
        "item_a",
        "item_b",
        "pair_orders",
        "a_orders",
        (F.col("pair_orders") / F.col("a_orders")).alias("confidence"),
    )


def menu_price_drift(items_fact: DataFrame, menu_dim: DataFrame) -> DataFrame:
    """Per menu item, ordered lines and how often their unit price is off-menu."""
    menu = menu_dim.filter(F.col("price").isNotNull()).select("item_id", F.col("price").alias("menu_price"))
    joined = join_reference(items_fact.select("item_id", "item_unit_price"), menu, "item_id")
    return joined.groupBy("item_id", "menu_price").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("item_unit_price") != F.col("menu_price")).alias("off_price_lines"),
        F.min("item_unit_price").alias("min_unit_price"),
        F.max("item_unit_price").alias("max_unit_price"),
    )


def menu_category_mix(items_fact: DataFrame) -> DataFrame:
    """Lines, quantity and revenue per normalised line category and month."""
    return (
        items_fact.filter(F.col("order_date").isNotNull())
        .select(
            F.lower(F.regexp_replace("item_category", r"^\s+|\s+$", "")).alias("category"),
            month_start(F.col("order_date")).alias("order_month"),
            "item_quantity",
            "item_subtotal",
        )
        .groupBy("category", "order_month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("item_quantity").cast("bigint").alias("quantity"),
            F.sum("item_subtotal").alias("revenue"),
        )
    )


def top_items_per_restaurant(items_fact: DataFrame, n: int = 5) -> DataFrame:
    """Per restaurant, the ``n`` item names with the largest quantity sold."""
    totals = items_fact.groupBy("restaurant_id", "item_name").agg(
        F.sum("item_quantity").cast("bigint").alias("quantity"),
        F.sum("item_subtotal").alias("revenue"),
    )
    top = top_n_per_group(totals, ["restaurant_id"], [F.col("quantity").desc(), F.col("item_name").asc()], n)
    return top.select("restaurant_id", F.col("rank").cast("int"), "item_name", "quantity", "revenue")


def basket_size_distribution(orders_fact: DataFrame) -> DataFrame:
    """Orders per line count, their share of all orders and mean order value."""
    all_orders = orders_fact.agg(F.count_distinct("order_id")).scalar()
    sizes = orders_fact.groupBy("item_count").agg(
        F.count_distinct("order_id").alias("orders"),
        mean_money("total_amount").alias("avg_order_value"),
    )
    return sizes.select("item_count", "orders", (F.col("orders") / all_orders).alias("share"), "avg_order_value")


def _single_message_orders(bronze: DataFrame) -> DataFrame:
    """Order ids that occur in exactly one bronze message."""
    return (
        bronze.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_messages"))
        .filter(F.col("_messages") == 1)
        .select("order_id")
    )


def delivery_fee_by_restaurant(bronze: DataFrame, orders_fact: DataFrame, items_fact: DataFrame) -> DataFrame:
    """Per restaurant, the delivery fee its orders carry: order total minus
    line subtotals, over kept delivery orders sent in one message whose every
    line was kept.  Reports the orders used and the fee's exact lower median,
    minimum and maximum."""
    lines = items_fact.groupBy("order_id").agg(
        F.sum("item_subtotal").alias("_lines_total"), F.count(F.lit(1)).alias("_kept_lines")
    )
    fees = (
        orders_fact.filter(F.col("order_type") == "delivery")
        .join(_single_message_orders(bronze), "order_id", "left_semi")
        .join(lines, "order_id")
        .filter(F.col("_kept_lines") == F.col("item_count"))
        .select("restaurant_id", (F.col("total_amount") - F.col("_lines_total")).alias("fee"))
    )
    stats = fees.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("delivery_orders"), F.min("fee").alias("min_fee"), F.max("fee").alias("max_fee")
    )
    medians = lower_median(fees, ["restaurant_id"], "fee").withColumnRenamed("restaurant_id", "_rid")
    joined = stats.join(medians, stats["restaurant_id"].eqNullSafe(F.col("_rid")), "left")
    return joined.select(
        "restaurant_id",
        "delivery_orders",
        F.col("median").cast("decimal(21,2)").alias("median_fee"),
        "min_fee",
        "max_fee",
    )


def order_total_mismatches(bronze: DataFrame, orders_fact: DataFrame, items_fact: DataFrame) -> DataFrame:
    """Kept orders sent in exactly one message whose total differs from the sum
    of their kept line subtotals (0 when no line was kept)."""
    single = _single_message_orders(bronze)
    orders = orders_fact.join(single, "order_id", "left_semi").select(
        "order_id", F.col("total_amount").alias("order_total")
    )
    lines = items_fact.groupBy("order_id").agg(F.sum("item_subtotal").alias("_lines"))
    joined = orders.join(lines, "order_id", "left").select(
        "order_id",
        "order_total",
        F.coalesce("_lines", F.lit(0)).cast("decimal(20,2)").alias("lines_total"),
    )
    return joined.filter(F.col("order_total") != F.col("lines_total")).select(
        "order_id",
        "order_total",
        "lines_total",
        (F.col("order_total") - F.col("lines_total")).alias("difference"),
    )


# --- sales ---------------------------------------------------------------------


def hourly_order_profile(orders_fact: DataFrame) -> DataFrame:
    """Orders, revenue and mean order value by weekday and hour (UTC)."""
    return orders_fact.groupBy("day_of_week", "order_hour").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_amount").alias("revenue"),
        mean_money("total_amount").alias("avg_order_value"),
    )


def weekend_vs_weekday_sales(orders_fact: DataFrame) -> DataFrame:
    """Volume, revenue and delivery share on weekend versus weekdays."""
    delivery = F.count_distinct(F.when(F.col("order_type") == "delivery", F.col("order_id")))
    return orders_fact.groupBy("is_weekend").agg(
        F.count_distinct("order_date").alias("days"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_amount").alias("revenue"),
        (F.count_distinct("order_id") / F.count_distinct("order_date")).alias("orders_per_day"),
        (delivery / F.count_distinct("order_id")).alias("delivery_share"),
    )


def channel_mix_by_restaurant(orders_fact: DataFrame) -> DataFrame:
    """Per restaurant, distinct orders per channel and the delivery share."""
    known = F.coalesce(F.col("order_type").isin(*ORDER_CHANNELS), F.lit(False))
    per_channel = [
        F.count_distinct(F.when(F.col("order_type") == c, F.col("order_id"))).alias(f"{c}_orders")
        for c in ORDER_CHANNELS
    ]
    return orders_fact.groupBy("restaurant_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        *per_channel,
        F.count_distinct(F.when(~known, F.col("order_id"))).alias("other_orders"),
    ).withColumn("delivery_share", F.col("delivery_orders") / F.col("total_orders"))


def restaurant_daily_sales(orders_fact: DataFrame) -> DataFrame:
    """Per restaurant and day: distinct orders, revenue and mean order value."""
    return orders_fact.groupBy("restaurant_id", "order_date").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_amount").alias("revenue"),
        mean_money("total_amount").alias("avg_order_value"),
    )


def revenue_by_cuisine_month(orders_fact: DataFrame, restaurants_dim: DataFrame) -> DataFrame:
    """Monthly distinct orders and revenue per (lower-cased) cuisine."""
    joined = join_reference(
        orders_fact.select("restaurant_id", "order_id", "order_date", "total_amount"),
        restaurants_dim.select("restaurant_id", F.lower("cuisine").alias("cuisine")),
        "restaurant_id",
    )
    return joined.groupBy("cuisine", month_start(F.col("order_date")).alias("order_month")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_amount").alias("revenue"),
    )


def top_restaurants_per_city(orders_fact: DataFrame, restaurants_dim: DataFrame, n: int = 3) -> DataFrame:
    """Per city, the ``n`` restaurants with the highest revenue."""
    joined = join_reference(
        orders_fact.select("restaurant_id", "order_id", "total_amount"),
        restaurants_dim.filter(F.col("city").isNotNull()).select("restaurant_id", "name", "city"),
        "restaurant_id",
    )
    totals = joined.groupBy("city", "restaurant_id", "name").agg(
        F.sum("total_amount").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    top = top_n_per_group(totals, ["city"], [F.col("revenue").desc(), F.col("restaurant_id").asc()], n)
    return top.select("city", F.col("rank").cast("int"), "restaurant_id", "name", "revenue", "orders")


def daily_active_restaurants(orders_fact: DataFrame, restaurants_dim: DataFrame) -> DataFrame:
    """Per day, restaurants with kept orders, and how many are unknown or inactive."""
    active = orders_fact.select("order_date", "restaurant_id").distinct()
    flagged = join_reference(
        active,
        restaurants_dim.select("restaurant_id", F.lit(True).alias("_known"), "is_active"),
        "restaurant_id",
        "left",
    )
    return flagged.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("active_restaurants"),
        F.count_if(F.col("_known").isNull()).alias("unknown_restaurants"),
        F.count_if(F.col("is_active") == F.lit(False)).alias("inactive_restaurants"),
    )


def _parsed_order_time(bronze: DataFrame) -> DataFrame:
    ts = parse_order_time(F.col("timestamp"))
    timed = computed_once(bronze, *[F.col(c) for c in bronze.columns], ts.alias("order_timestamp"))
    return timed.filter(F.col("order_timestamp").isNotNull())


def payment_mix_by_day(bronze: DataFrame) -> DataFrame:
    """Per day and raw payment method: messages, distinct orders and amount."""
    return (
        _parsed_order_time(bronze)
        .groupBy(F.to_date("order_timestamp").alias("order_date"), "payment_method")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("order_id").alias("orders"),
            # Raw amounts can exceed any decimal.
            F.sum("total_amount").alias("amount"),
        )
    )


def order_status_by_day(bronze: DataFrame) -> DataFrame:
    """Per day and raw status, distinct orders."""
    return (
        _parsed_order_time(bronze)
        .groupBy(F.to_date("order_timestamp").alias("order_date"), "order_status")
        .agg(F.count_distinct("order_id").alias("orders"))
    )


# --- data checks -------------------------------------------------------------------


def duplicate_order_messages(bronze: DataFrame) -> DataFrame:
    """Order ids sent in more than one message, with distinct payloads and statuses."""
    payload = F.struct(*[F.col(c) for c in BRONZE_ORDER_COLUMNS])
    return (
        bronze.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct(payload).alias("distinct_payloads"),
            F.array_sort(F.collect_set("order_status")).alias("statuses"),
        )
        .filter(F.col("messages") >= 2)
    )


def late_arriving_messages(messages: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per order date, messages, those reaching the broker over an hour after
    the order time (compared exactly, in microseconds), and the largest lag
    in whole seconds (rounded down)."""
    order_time = parse_order_time(parse_order_payload(decode_text(F.col("value"))).getField("timestamp"))
    timed = computed_once(messages, F.col("timestamp").alias("_broker"), order_time.alias("_order")).filter(
        F.col("_order").isNotNull()
    )
    lag_micros = F.unix_micros("_broker") - F.unix_micros("_order")
    return timed.groupBy(F.to_date("_order").alias("order_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(lag_micros > late_after_seconds * 1_000_000).alias("late_messages"),
        F.max(F.floor(lag_micros / 1_000_000)).cast("bigint").alias("max_lag_seconds"),
    )


def _unknown_ids(fact: DataFrame, dim: DataFrame, key: str, source: str, use_broadcast: bool) -> DataFrame:
    per_id = fact.groupBy(F.col(key).alias("_id")).agg(F.count(F.lit(1)).alias("_rows"))
    known = dim.select(F.col(key).alias("_id"), F.lit(True).alias("_known"))
    joined = (
        join_reference(per_id, known, "_id", "left") if use_broadcast else per_id.join(known, "_id", "left")
    )
    missing = F.col("_id").isNotNull() & F.col("_known").isNull()
    return joined.agg(
        F.lit(source).alias("source"),
        F.lit(key).alias("reference"),
        F.coalesce(F.sum(F.when(missing, F.col("_rows"))), F.lit(0)).cast("bigint").alias("rows"),
        F.count_if(missing).alias("distinct_ids"),
        F.coalesce(F.sum(F.when(F.col("_id").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_rows"),
    )


def unknown_reference_report(
    orders_fact: DataFrame, reviews_fact: DataFrame, restaurants_dim: DataFrame, customers_dim: DataFrame
) -> DataFrame:
    """Kept fact rows naming restaurants or customers missing from the dimensions.

    Fact ids are counted per id first, so a hot id is one row before the join.
    """
    parts = [
        _unknown_ids(orders_fact, restaurants_dim, "restaurant_id", "fact_orders", True),
        _unknown_ids(orders_fact, customers_dim, "customer_id", "fact_orders", False),
        _unknown_ids(reviews_fact, restaurants_dim, "restaurant_id", "fact_reviews", True),
        _unknown_ids(reviews_fact, customers_dim, "customer_id", "fact_reviews", False),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- reviews ---------------------------------------------------------------------


def _flag_true(col: str):
    return F.lower(F.trim(F.col(col))) == "true"


def rating_sentiment_crosstab(reviews_fact: DataFrame) -> DataFrame:
    """Review rows per (rating, sentiment) and their share of the rating's rows."""
    counts = reviews_fact.groupBy("rating", "sentiment").agg(F.count(F.lit(1)).alias("reviews"))
    per_rating = F.sum("reviews").over(Window.partitionBy("rating"))
    return counts.withColumn("share_of_rating", F.col("reviews") / per_rating)


def restaurant_rating_trend_weekly(reviews_fact: DataFrame) -> DataFrame:
    """Weekly mean rating per restaurant and its change from the previous reviewed week."""
    weekly = (
        reviews_fact.filter(F.col("review_timestamp").isNotNull() & F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id", week_start(F.col("review_timestamp")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"))
    )
    previous = F.lag("avg_rating").over(Window.partitionBy("restaurant_id").orderBy("week_start"))
    return weekly.withColumn("change", F.col("avg_rating") - previous)


def issue_trend_weekly(reviews_fact: DataFrame) -> DataFrame:
    """Platform-wide weekly share of reviews flagging each issue."""
    return (
        reviews_fact.filter(F.col("review_timestamp").isNotNull())
        .groupBy(week_start(F.col("review_timestamp")).alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            *[
                (F.count_if(_flag_true(f"issue_{i}")) / F.count(F.lit(1))).alias(f"{i}_rate")
                for i in REVIEW_ISSUES
            ],
        )
    )


def review_rate_by_restaurant(orders_fact: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per restaurant, the share of its distinct orders that have a review."""
    orders = orders_fact.select("restaurant_id", "order_id").distinct()
    reviewed = reviews.select("order_id").distinct().withColumn("_reviewed", F.lit(1))
    return (
        orders.join(reviewed, "order_id", "left")
        .groupBy("restaurant_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.count("_reviewed").alias("reviewed_orders"))
        .withColumn("review_rate", F.col("reviewed_orders") / F.col("orders"))
    )


def review_delay_by_restaurant(orders_fact: DataFrame, reviews: DataFrame) -> DataFrame:
    """How long after the order reviews are written, per review restaurant:
    pair count, exact lower-median delay in hours and reviews dated early."""
    first_order = orders_fact.groupBy("order_id").agg(F.min("order_timestamp").alias("_ordered"))
    # Counted and ranked separately: materialise the pairs once.
    pairs = materialize(
        reviews.distinct()
        .filter(F.col("review_timestamp").isNotNull())
        .join(first_order, "order_id")
        .select(
            "restaurant_id",
            ((F.unix_micros("review_timestamp") - F.unix_micros("_ordered")) / 3_600_000_000).alias("delay_hours"),
        )
    )
    counts = pairs.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("delay_hours") < 0).alias("early_reviews"),
    )
    medians = lower_median(pairs, ["restaurant_id"], "delay_hours")
    joined = counts.join(
        medians.withColumnRenamed("restaurant_id", "_rid"),
        counts["restaurant_id"].eqNullSafe(F.col("_rid")),
        "left",
    )
    return joined.select(
        "restaurant_id", "reviews", F.col("median").alias("median_delay_hours"), "early_reviews"
    )


def menu_item_review_scores(reviews_fact: DataFrame, items_fact: DataFrame, menu: DataFrame) -> DataFrame:
    """Per menu item, the reviews of orders that held it: their number, mean
    rating and complaints, beside the mean rating of the item's restaurant.

    A review counts once per item, however often it, its order or the order's
    lines were landed.
    """
    columns = ["order_id", "restaurant_id", "rating", "issue_food_quality", "issue_portion_size"]
    reviews = first_per_key(reviews_fact, ["review_id"], [F.col(c) for c in columns], columns)
    held = items_fact.select("order_id", "item_id").distinct()
    scores = (
        held.join(reviews.drop("restaurant_id"), "order_id")
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("rating").alias("avg_rating"),
            F.count_if(F.col("issue_food_quality") == "true").alias("food_quality_issues"),
            F.count_if(F.col("issue_portion_size") == "true").alias("portion_size_issues"),
        )
    )
    means = reviews.groupBy("restaurant_id").agg(F.avg("rating").alias("restaurant_avg_rating"))
    items = menu.select("item_id", F.col("name").alias("item_name"), "restaurant_id")
    return (
        join_reference(scores, items, "item_id", "left")
        .join(means, "restaurant_id", "left")
        .select(
            "item_id", "item_name", "restaurant_id", "reviews", "avg_rating", "restaurant_avg_rating",
            "food_quality_issues", "portion_size_issues",
        )
    )


def restaurant_namesakes(restaurants_dim: DataFrame) -> DataFrame:
    """Restaurant names held by several ids, with the cities they are in."""
    return (
        restaurants_dim.groupBy("name")
        .agg(
            F.count_distinct("restaurant_id").alias("restaurants"),
            F.array_sort(F.collect_set("city")).alias("cities"),
        )
        .filter(F.col("restaurants") >= 2)
    )


def customer_city_moves(changes: DataFrame) -> DataFrame:
    """Per customer, city-bearing inserts and updates, city changes between
    consecutive ones (by sequence) and the latest city."""
    rows = changes.distinct().filter(
        F.lower("op").isin("insert", "update") & F.col("city").isNotNull()
    )
    previous = F.lag("city").over(Window.partitionBy("customer_id").orderBy("seq"))
    return (
        rows.withColumn("_moved", previous.isNotNull() & (previous != F.col("city")))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_if("_moved").alias("city_moves"),
            F.max_by("city", "seq").alias("last_city"),
        )
    )
