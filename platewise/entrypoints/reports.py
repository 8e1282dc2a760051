"""Sales, customer, menu and review analyses over the raw tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.config import materialize
from platewise.entrypoints.inputs import Inputs
from platewise.plans import analytics, customer_history, payload_fields, reconciliation, restaurants, review_scripts, silver


def customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and money scores per customer."""
    return analytics.customer_rfm(Inputs(spark, base_dir).fact_orders())


def new_vs_returning_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-time versus returning customers per day, history included."""
    return analytics.new_vs_returning_by_day(Inputs(spark, base_dir).fact_orders(with_history=True))


def customer_order_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps between consecutive order dates per customer, history included."""
    return analytics.customer_order_gaps(Inputs(spark, base_dir).fact_orders(with_history=True))


def customer_churn_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers overdue by more than three mean gaps, history included."""
    return analytics.customer_churn_risk(Inputs(spark, base_dir).fact_orders(with_history=True))


def cohort_retention_by_join_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Join-month cohorts and their active members per later month."""
    inputs = Inputs(spark, base_dir)
    return analytics.cohort_retention_by_join_month(
        inputs.dim_customers(), inputs.fact_orders(with_history=True)
    )


def customer_favourite_cuisine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's most ordered cuisine."""
    inputs = Inputs(spark, base_dir)
    return analytics.customer_favourite_cuisine(inputs.fact_orders(), inputs.dim_restaurants())


def item_pair_co_occurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item pairs bought together, with support and confidence."""
    return analytics.item_pair_co_occurrence(Inputs(spark, base_dir).fact_order_items())


def menu_price_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered unit prices against menu prices, per menu item."""
    inputs = Inputs(spark, base_dir)
    return analytics.menu_price_drift(inputs.fact_order_items(), inputs.dim_menu_items())


def order_total_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept orders whose total differs from their kept line subtotals."""
    bronze_rows = materialize(Inputs(spark, base_dir).bronze_orders())
    return analytics.order_total_mismatches(
        bronze_rows, silver.fact_orders(bronze_rows), silver.fact_order_items(bronze_rows)
    )


def delivery_fee_by_restaurant(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivery fee per restaurant, from orders whose lines were all kept."""
    bronze_rows = materialize(Inputs(spark, base_dir).bronze_orders())
    return analytics.delivery_fee_by_restaurant(
        bronze_rows, silver.fact_orders(bronze_rows), silver.fact_order_items(bronze_rows)
    )


def duplicate_order_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids sent in several messages."""
    return analytics.duplicate_order_messages(Inputs(spark, base_dir).bronze_orders())


def late_arriving_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages reaching the broker over an hour after the order, per order date."""
    return analytics.late_arriving_messages(Inputs(spark, base_dir).raw.order_messages())


def unknown_reference_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows naming restaurants or customers missing from the dimensions."""
    inputs = Inputs(spark, base_dir)
    orders = materialize(inputs.fact_orders())
    return analytics.unknown_reference_report(
        orders,
        materialize(inputs.fact_reviews()),
        inputs.dim_restaurants(),
        silver.dim_customers(inputs.raw.customers(), orders),
    )


def rating_sentiment_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Star rating against classified sentiment."""
    return analytics.rating_sentiment_crosstab(Inputs(spark, base_dir).fact_reviews())


def restaurant_rating_trend_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly mean rating per restaurant with week-on-week change."""
    return analytics.restaurant_rating_trend_weekly(Inputs(spark, base_dir).fact_reviews())


def issue_trend_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly platform-wide issue rates."""
    return analytics.issue_trend_weekly(Inputs(spark, base_dir).fact_reviews())


def review_rate_by_restaurant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each restaurant's orders that were reviewed, history included."""
    inputs = Inputs(spark, base_dir)
    return analytics.review_rate_by_restaurant(inputs.fact_orders(with_history=True), inputs.raw.reviews())


def review_delay_by_restaurant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay between order and review per restaurant, history included."""
    inputs = Inputs(spark, base_dir)
    return analytics.review_delay_by_restaurant(inputs.fact_orders(with_history=True), inputs.raw.reviews())


def menu_item_review_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings and complaints per menu item, to find the dishes behind bad reviews."""
    inputs = Inputs(spark, base_dir)
    return analytics.menu_item_review_scores(
        inputs.fact_reviews(), inputs.fact_order_items(with_history=True), inputs.dim_menu_items()
    )


def city_sales_at_order_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales by the city customers lived in when they ordered."""
    inputs = Inputs(spark, base_dir)
    history = customer_history.customer_history(inputs.raw.customers(), inputs.raw.customer_changes())
    return customer_history.city_sales_at_order_time(inputs.fact_orders(), history)


def reconcile_order_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's latest amount against the revenue that the order fact adds up."""
    raw = Inputs(spark, base_dir).raw
    return reconciliation.order_revenue_differences(raw.order_messages(), raw.order_history())


def restaurant_namesakes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restaurant names shared by several ids."""
    return analytics.restaurant_namesakes(Inputs(spark, base_dir).dim_restaurants())


def customer_city_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """City changes per customer in the change feed."""
    return analytics.customer_city_moves(Inputs(spark, base_dir).raw.customer_changes())


def daily_active_restaurants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restaurants with kept orders per day, unknown and inactive ones counted."""
    inputs = Inputs(spark, base_dir)
    return analytics.daily_active_restaurants(inputs.fact_orders(), inputs.dim_restaurants())


def menu_category_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity and revenue per line category and month."""
    return analytics.menu_category_mix(Inputs(spark, base_dir).fact_order_items())


def hourly_order_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue by weekday and hour."""
    return analytics.hourly_order_profile(Inputs(spark, base_dir).fact_orders())


def weekend_vs_weekday_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekend against weekday sales."""
    return analytics.weekend_vs_weekday_sales(Inputs(spark, base_dir).fact_orders())


def channel_mix_by_restaurant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per channel and delivery share per restaurant."""
    return analytics.channel_mix_by_restaurant(Inputs(spark, base_dir).fact_orders())


def payment_mix_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw payment methods per day, rejected values included."""
    return analytics.payment_mix_by_day(Inputs(spark, base_dir).bronze_orders())


def order_status_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders per raw status per day."""
    return analytics.order_status_by_day(Inputs(spark, base_dir).bronze_orders())


def restaurant_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, revenue and mean order value per restaurant and day."""
    return analytics.restaurant_daily_sales(Inputs(spark, base_dir).fact_orders())


def revenue_by_cuisine_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue and orders per cuisine."""
    inputs = Inputs(spark, base_dir)
    return analytics.revenue_by_cuisine_month(inputs.fact_orders(), inputs.dim_restaurants())


def top_items_per_restaurant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five best-selling item names per restaurant."""
    return analytics.top_items_per_restaurant(Inputs(spark, base_dir).fact_order_items())


def top_restaurants_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three highest-revenue restaurants per city."""
    inputs = Inputs(spark, base_dir)
    return analytics.top_restaurants_per_city(inputs.fact_orders(), inputs.dim_restaurants())


def basket_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders by number of lines, with share and mean order value."""
    return analytics.basket_size_distribution(Inputs(spark, base_dir).fact_orders())


def payload_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields and JSON types that order payloads carry, and since when."""
    return payload_fields.payload_schema_drift(Inputs(spark, base_dir).raw.order_messages())


def review_language_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews per restaurant by the script that they are written in."""
    return review_scripts.review_language_mix(Inputs(spark, base_dir).raw.reviews())


def reorders_after_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often customers return to a restaurant after reviewing it, history included."""
    inputs = Inputs(spark, base_dir)
    orders = inputs.fact_orders(with_history=True).select("customer_id", "restaurant_id", "order_id", "order_timestamp")
    return restaurants.reorders_after_review(materialize(orders), inputs.fact_reviews())
