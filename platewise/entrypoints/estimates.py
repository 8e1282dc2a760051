"""Sketches, sampling and a classification preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.entrypoints.inputs import Inputs
from platewise.functions.classify import KeywordReplyModel, MakeModel, with_keyword_classification, with_model_classification
from platewise.plans import estimates


def approx_daily_unique_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct customers per order date."""
    return estimates.approx_daily_unique_customers(Inputs(spark, base_dir).fact_orders())


def approx_order_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketched median and 95th percentile order value per restaurant."""
    return estimates.approx_order_value_quantiles(Inputs(spark, base_dir).fact_orders())


def approx_top_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heavy-hitter item names by quantity."""
    return estimates.approx_top_items(Inputs(spark, base_dir).fact_order_items())


def sample_orders_by_restaurant(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reproducible one-percent sample of kept orders per restaurant."""
    return estimates.sample_orders_by_restaurant(Inputs(spark, base_dir).fact_orders())


PREVIEW_COLUMNS = [
    "review_id", "review_text", "analysis_json", "sentiment",
    "issue_delivery", "issue_food_quality", "issue_pricing", "issue_portion_size",
]


def preview_review_classification(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Classify ``n`` distinct reviews (the smallest ids) to check the reply
    format before a full run; no quality rule is applied."""
    reviews = Inputs(spark, base_dir).raw.reviews()
    first = reviews.select("review_id").distinct().orderBy("review_id").limit(n)
    # A few ids are broadcast, so no review text is shuffled but theirs.
    named = reviews.join(F.broadcast(first.withColumnRenamed("review_id", "_id")), F.col("review_id").eqNullSafe(F.col("_id")))
    few = named.drop("_id").dropDuplicates(["review_id"]).orderBy("review_id")
    return with_keyword_classification(few).select(*PREVIEW_COLUMNS)


def classify_reviews_model(
    spark: SparkSession, base_dir: str, make_model: MakeModel = KeywordReplyModel
) -> DataFrame:
    """Every review labelled through the per-row model path (``mapInPandas``,
    one client per partition).  Without a caller's model, the keyword rules
    stand behind the call interface that a chat model client implements."""
    reviews = Inputs(spark, base_dir).raw.reviews().select(
        "review_id", "order_id", "customer_id", "restaurant_id", "rating", "review_text"
    )
    labelled = with_model_classification(reviews, make_model)
    return labelled.select(*PREVIEW_COLUMNS, *[F.col(f"{c}_reason") for c in PREVIEW_COLUMNS[4:]])
