"""Bronze, silver and gold datasets and their building blocks.

Jobs named ``build_`` write their table, tagged with its layer, and return what
the catalog then holds under its name.  Given a ``lake``, they write it there, where
later jobs find it, and read the facts that the lake already has instead of parsing
raw tables; otherwise the table belongs to the run alone.  The
other jobs are reports over the raw tables of one folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from platewise.config import materialize, new_run_dir
from platewise.entrypoints.inputs import Inputs
from platewise.functions.classify import MakeModel
from platewise.plans import gold, reconciliation, refresh, silver
from platewise.plans.customer_history import customer_history
from platewise.plans.restaurants import restaurant_360
from platewise.plans.sales_cube import sales_cube
from platewise.sources.sinks import Lakehouse


def _new_lake(spark: SparkSession) -> Lakehouse:
    return Lakehouse(spark, new_run_dir(spark, "layers"), prefix=f"layers_{uuid.uuid4().hex[:8]}_")


def _published(
    df: DataFrame, layer: str, name: str, lake: Lakehouse | None = None, partition_by: list[str] | None = None
) -> DataFrame:
    """Rewrite a table and return its rows, in the order of columns of ``df``."""
    lake = lake or _new_lake(df.sparkSession)
    lake.write(df, layer, name, partition_by=partition_by)
    return lake.read(layer, name).select(*df.columns)


def backfill_historical_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze orders from the topic followed by every historical order."""
    return _published(Inputs(spark, base_dir).bronze_orders(with_history=True), "bronze", "bronze_orders")


def build_fact_orders(spark: SparkSession, base_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """The order fact over the decoded topic, with its rule failures on record."""
    lake = lake or _new_lake(spark)
    refresh.write_fact_orders(Inputs(spark, base_dir).bronze_orders(), lake)
    return lake.read("silver", "fact_orders")


def quarantine_rejected_orders(spark: SparkSession, base_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Messages that the order fact rejects, kept with their payload and the
    rules they failed, so that they can be repaired and sent again."""
    rejected = reconciliation.rejected_orders(Inputs(spark, base_dir).raw.order_messages())
    return _published(rejected, "silver", "rejected_orders", lake)


def repair_rejected_orders(spark: SparkSession, base_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Rejected messages whose only faults are of format, repaired and kept as a
    table from which they can be sent again.  A ``lake`` that holds the quarantine
    table is read instead of the topic."""
    if lake is not None and lake.has("silver", "rejected_orders"):
        rejected = lake.read("silver", "rejected_orders")
    else:
        rejected = reconciliation.rejected_orders(Inputs(spark, base_dir).raw.order_messages())
    return _published(reconciliation.repaired_orders(rejected), "silver", "repaired_orders", lake)


def build_fact_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order-line fact, appended from the stream of bronze orders."""
    lake = _new_lake(spark)
    lake.write(Inputs(spark, base_dir).bronze_orders(), "bronze", "bronze_orders")
    refresh.append_fact_order_items(lake)
    return lake.read("silver", "fact_order_items")


def build_fact_reviews(spark: SparkSession, base_dir: str, make_model: MakeModel | None = None) -> DataFrame:
    """The review fact, appended from the stream of landed reviews, with the
    replies of ``make_model``'s chat model or else of the keyword classifier."""
    lake = _new_lake(spark)
    refresh.append_fact_reviews(Inputs(spark, base_dir).raw.stream("reviews"), lake, make_model)
    return lake.read("silver", "fact_reviews")


def build_dim_customers(spark: SparkSession, base_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Clean customers with a loyalty tier from lifetime spend."""
    return _published(Inputs(spark, base_dir, lake).dim_customers(), "silver", "dim_customers", lake)


def build_customer_history(spark: SparkSession, base_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Every version of each customer with the time it was valid."""
    raw = Inputs(spark, base_dir, lake).raw
    return _published(customer_history(raw.customers(), raw.customer_changes()), "silver", "customer_history", lake)


def build_dim_restaurants(spark: SparkSession, base_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Clean restaurants, one row per id."""
    return _published(Inputs(spark, base_dir, lake).dim_restaurants(), "silver", "dim_restaurants", lake)


def build_dim_menu_items(spark: SparkSession, base_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Clean menu lines, one row per item id."""
    return _published(Inputs(spark, base_dir, lake).dim_menu_items(), "silver", "dim_menu_items", lake)


def build_sales_summary(spark: SparkSession, base_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """The daily sales mart."""
    summary = gold.sales_summary(Inputs(spark, base_dir, lake).fact_orders())
    return _published(summary, "gold", "sales_summary", lake, partition_by=["order_date"])


def customer_order_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer order counts, spend, mean order and last order date."""
    return gold.customer_order_stats(Inputs(spark, base_dir).fact_orders())


def customer_loyalty_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loyalty tier and VIP flag of each ordering customer."""
    return gold.customer_loyalty_tiers(gold.customer_order_stats(Inputs(spark, base_dir).fact_orders()))


def customer_review_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer review counts and mean rating."""
    return gold.customer_review_stats(Inputs(spark, base_dir).fact_reviews())


def favourite_restaurant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's most ordered-from restaurant name."""
    inputs = Inputs(spark, base_dir)
    return gold.favourite_restaurant(inputs.fact_orders(), inputs.dim_restaurants())


def favourite_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's item name with the largest total quantity."""
    inputs = Inputs(spark, base_dir)
    return gold.favourite_item(inputs.fact_orders(), inputs.fact_order_items())


def customer_item_quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantities per customer and item name, sorted."""
    inputs = Inputs(spark, base_dir)
    return gold.sorted_customer_item_quantities(inputs.fact_orders(), inputs.fact_order_items())


def build_customer_360(spark: SparkSession, base_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """The customer 360 mart."""
    inputs = Inputs(spark, base_dir, lake)
    if lake is not None and lake.has("silver", "fact_orders") and lake.has("silver", "fact_order_items"):
        orders, items = inputs.fact_orders(), inputs.fact_order_items()
    else:
        # Both facts come from one parse of the topic; the order fact, read four
        # times, is kept as well.
        bronze_rows = materialize(inputs.bronze_orders())
        orders, items = materialize(silver.fact_orders(bronze_rows)), silver.fact_order_items(bronze_rows)
    customers = gold.customer_360(
        silver.dim_customers(inputs.raw.customers(), orders),
        orders,
        items,
        inputs.fact_reviews(),
        inputs.dim_restaurants(),
    )
    return _published(customers, "gold", "customer_360", lake)


def restaurant_review_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-restaurant review statistics before names are attached."""
    return gold.restaurant_review_stats(Inputs(spark, base_dir).fact_reviews())


def build_restaurant_reviews(spark: SparkSession, base_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """The restaurant review mart."""
    inputs = Inputs(spark, base_dir, lake)
    return _published(gold.restaurant_reviews(inputs.fact_reviews(), inputs.dim_restaurants()), "gold", "restaurant_reviews", lake)


def build_restaurant_360(spark: SparkSession, base_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """The restaurant 360 mart."""
    inputs = Inputs(spark, base_dir, lake)
    rows = materialize(inputs.bronze_orders())
    stored = lake is not None and lake.has("silver", "fact_orders") and lake.has("silver", "fact_order_items")
    orders = inputs.fact_orders() if stored else materialize(silver.fact_orders(rows))
    items = inputs.fact_order_items() if stored else silver.fact_order_items(rows)
    restaurants = restaurant_360(inputs.dim_restaurants(), rows, orders, items, inputs.fact_reviews())
    return _published(restaurants, "gold", "restaurant_360", lake)


def build_sales_cube(spark: SparkSession, base_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Sales with all subtotals.  Over the lake of the live tables, whose order fact
    takes in each message once, no message is read again."""
    inputs = Inputs(spark, base_dir, lake)
    orders = inputs.fact_orders()
    if lake is None or not lake.has("silver", "fact_orders"):
        orders = materialize(orders.select("restaurant_id", "order_date", "order_type", "order_id", "customer_id", "total_amount"))
    return _published(sales_cube(orders, inputs.dim_restaurants()), "gold", "sales_cube", lake)


def restaurant_issue_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-restaurant counts of reviews flagging each issue."""
    return gold.restaurant_issue_breakdown(Inputs(spark, base_dir).fact_reviews())


def customer_sentiment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer review counts by sentiment."""
    return gold.customer_sentiment_counts(Inputs(spark, base_dir).fact_reviews())
