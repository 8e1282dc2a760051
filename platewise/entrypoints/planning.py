"""What customers may order next: recommendations and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.config import materialize
from platewise.entrypoints.inputs import Inputs
from platewise.plans import forecasts, recommendations


def recommend_restaurants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five restaurants for each customer that it hasn't tried, learned from all
    orders but those of the last four weeks."""
    orders = materialize(Inputs(spark, base_dir).fact_orders())
    return recommendations.recommend_restaurants(recommendations.known_orders(orders))


def forecast_restaurant_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each restaurant's daily orders: last week's forecast beside what came, and
    the coming week's."""
    return forecasts.forecast_restaurant_orders(Inputs(spark, base_dir).fact_orders())
