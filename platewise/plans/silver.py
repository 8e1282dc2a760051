"""Silver layer: order, order-line and review facts under named quality rules,
and the clean customer, restaurant and menu dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise.functions.calendar import weekday_name, weekend_flag
from platewise.functions.classify import MakeModel, with_keyword_classification, with_model_classification
from platewise.functions.parsing import parse_order_lines, parse_order_time, to_money
from platewise.operators.evaluation import computed_once
from platewise.operators.quality import QualityRules
from platewise.operators.selection import first_per_key, nulls_last
from platewise.schemas import BASE_TIER, LOYALTY_TIERS, ORDER_STATUSES, PAYMENT_METHODS, SENTIMENTS


def _in_list(column: str, values: list[str]) -> str:
    return f"{column} IN (" + ", ".join(f"'{v}'" for v in values) + ")"


# The eight rules of the order fact.
ORDER_RULES = QualityRules(
    {
        "valid_order_id": "order_id IS NOT NULL",
        "valid_order_timestamp": "order_timestamp IS NOT NULL",
        "valid_customer_id": "customer_id IS NOT NULL",
        "valid_restaurant_id": "restaurant_id IS NOT NULL",
        "valid_item_count": "item_count > 0",
        "valid_order_status": _in_list("order_status", ORDER_STATUSES),
        "valid_payment_method": _in_list("payment_method", PAYMENT_METHODS),
        "valid_total_amount": "total_amount > 0",
    }
)

# The seven rules of the order-line fact.
ORDER_LINE_RULES = QualityRules(
    {
        "valid_order_id": "order_id IS NOT NULL",
        "valid_item_id": "item_id IS NOT NULL",
        "valid_item_name": "item_name IS NOT NULL",
        "valid_restaurant_id": "restaurant_id IS NOT NULL",
        "valid_quantity": "item_quantity > 0",
        "valid_unit_price": "item_unit_price > 0",
        "valid_subtotal": "item_subtotal > 0",
    }
)

# The two rules of the review fact.
REVIEW_RULES = QualityRules(
    {
        "valid_sentiment": _in_list("sentiment", SENTIMENTS),
        "non_negative_rating": "rating >= 0",
    }
)


def order_candidates(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bronze orders with the order fact's derived columns, before its rules, and
    the further columns ``keep`` of ``bronze``."""
    parsed = bronze.select(
        *keep,
        "order_id",
        parse_order_time(F.col("timestamp")).alias("order_timestamp"),
        "restaurant_id",
        "customer_id",
        "order_type",
        parse_order_lines(F.col("items")).alias("_lines"),
        "total_amount",
        "payment_method",
        "order_status",
    )
    ts = F.col("order_timestamp")
    # Evaluated once: the rules filter these columns, and would otherwise
    # re-run the time and line parsing for each rule.
    return computed_once(
        parsed,
        *[F.col(c) for c in keep],
        F.col("order_id"),
        ts.alias("order_timestamp"),
        F.to_date(ts).alias("order_date"),
        F.hour(ts).alias("order_hour"),
        weekday_name(ts).alias("day_of_week"),
        weekend_flag(ts).alias("is_weekend"),
        F.col("restaurant_id"),
        F.col("customer_id"),
        F.col("order_type"),
        F.when(F.col("_lines").isNotNull(), F.size("_lines")).cast("int").alias("item_count"),
        to_money(F.col("total_amount")).alias("total_amount"),
        F.col("payment_method"),
        F.col("order_status"),
    )


def fact_orders(bronze: DataFrame) -> DataFrame:
    """The order fact: calendar fields in UTC, line count, decimal amount, and
    only the rows that pass all eight order rules."""
    return ORDER_RULES.apply(order_candidates(bronze))


def order_line_candidates(bronze: DataFrame) -> DataFrame:
    """One row per element of each order's ``items`` array, before the rules.

    NULL, empty or unreadable arrays give no rows; a NULL element gives a row
    of NULL line fields.  Order id, restaurant and time come from the order
    even when the order itself fails its rules.
    """
    orders = bronze.select(
        "order_id",
        "restaurant_id",
        parse_order_time(F.col("timestamp")).alias("order_timestamp"),
        F.explode(parse_order_lines(F.col("items"))).alias("line"),
    )
    return orders.select(
        "order_id",
        "restaurant_id",
        "order_timestamp",
        F.to_date("order_timestamp").alias("order_date"),
        F.col("line.item_id").alias("item_id"),
        F.col("line.name").alias("item_name"),
        F.col("line.category").alias("item_category"),
        F.col("line.quantity").alias("item_quantity"),
        F.col("line.unit_price").alias("item_unit_price"),
        F.col("line.subtotal").alias("item_subtotal"),
    )


def fact_order_items(bronze: DataFrame) -> DataFrame:
    """The order-line fact: exploded lines passing all seven line rules.
    Subtotals are not reconciled with quantity times price."""
    return ORDER_LINE_RULES.apply(order_line_candidates(bronze))


REVIEW_COLUMNS = ["review_id", "order_id", "customer_id", "restaurant_id", "rating", "review_text"]


def classified_reviews(
    reviews: DataFrame, make_model: MakeModel | None = None
) -> DataFrame:
    """Reviews with the classifier's raw reply (``analysis_json``) and its
    nine fields, before the review rules.

    Without ``make_model`` the keyword classifier runs as native expressions;
    with it, each text is sent to the supplied chat model.
    """
    base = reviews.select(*REVIEW_COLUMNS, "review_timestamp")
    if make_model is None:
        classified = with_keyword_classification(base)
    else:
        classified = with_model_classification(base, make_model)
    cols = [c for c in classified.columns if c != "review_timestamp"] + ["review_timestamp"]
    return classified.select(*cols)


def fact_reviews(
    reviews: DataFrame, make_model: MakeModel | None = None
) -> DataFrame:
    """The review fact: classified reviews passing ``valid_sentiment`` and
    ``non_negative_rating``.  With a model, the rating rule runs first so that
    no model call is spent on a review that would be dropped anyway."""
    if make_model is not None:
        reviews = reviews.filter(REVIEW_RULES.passes("non_negative_rating"))
    return REVIEW_RULES.apply(classified_reviews(reviews, make_model))


# --- dimensions --------------------------------------------------------------


def trim_text(df: DataFrame) -> DataFrame:
    """Strip leading and trailing white space from every text column, keeping case."""
    return df.select(
        *[
            F.regexp_replace(F.col(f.name), r"^\s+|\s+$", "").alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def _with_key(df: DataFrame, key: str) -> DataFrame:
    return trim_text(df).filter(F.col(key).isNotNull() & (F.col(key) != ""))


def loyalty_tier(spend: Column) -> Column:
    """Tier from lifetime spend (boundaries inclusive); NULL without orders."""
    tier = None
    for name, floor in LOYALTY_TIERS:
        tier = F.when(spend >= floor, name) if tier is None else tier.when(spend >= floor, name)
    return F.when(spend.isNotNull(), tier.otherwise(BASE_TIER))


def clean_customers(customers: DataFrame) -> DataFrame:
    """Trimmed customers, one row per id: rows equal after trimming collapse,
    otherwise the one smallest in name, email, city, join date (NULLs last)."""
    cols = ["name", "email", "city", "join_date"]
    order = [part for c in cols for part in nulls_last(F.col(c))]
    return first_per_key(_with_key(customers, "customer_id"), ["customer_id"], order, cols)


def dim_customers(customers: DataFrame, orders_fact: DataFrame) -> DataFrame:
    """The clean customer dimension with a loyalty tier from lifetime spend."""
    spend = orders_fact.groupBy("customer_id").agg(F.sum("total_amount").alias("lifetime_spend"))
    return (
        clean_customers(customers)
        .join(spend, "customer_id", "left")
        .select(
            "customer_id", "name", "email", "city", "join_date",
            loyalty_tier(F.col("lifetime_spend")).alias("loyalty_tier"),
        )
    )


def _latest_first(ts: str) -> list[Column]:
    return nulls_last(-F.unix_micros(F.col(ts)))


def dim_restaurants(restaurants: DataFrame) -> DataFrame:
    """Clean restaurants, one row per id: the latest ``updated_at``, then the
    smallest name.  Different ids may share a name."""
    cols = ["name", "city", "cuisine", "opened_date", "is_active", "updated_at"]
    order = _latest_first("updated_at") + [
        part for c in ["name", "city", "cuisine", "opened_date", "is_active"] for part in nulls_last(F.col(c))
    ]
    return first_per_key(_with_key(restaurants, "restaurant_id"), ["restaurant_id"], order, cols)


def dim_menu_items(menu_items: DataFrame) -> DataFrame:
    """Clean menu lines, one row per item id (the latest ``updated_at``).
    Prices stay as given, NULL or zero included."""
    cols = ["restaurant_id", "name", "category", "price", "is_available", "updated_at"]
    order = _latest_first("updated_at") + [
        part for c in ["restaurant_id", "name", "category", "price", "is_available"] for part in nulls_last(F.col(c))
    ]
    return first_per_key(_with_key(menu_items, "item_id"), ["item_id"], order, cols)
