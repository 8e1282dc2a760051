"""Sketch-based estimates and reproducible sampling.

All estimates are mergeable aggregates, so Spark builds partial sketches
map-side and merges them after the shuffle: a hot restaurant or date costs one
small sketch per input partition, never its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size (log2 of buckets): ~1.6% standard error, and exact (list or
# set mode) for small counts.
HLL_LG_BUCKETS = 12
# Quantile sketch accuracy: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_unique_customers(orders_fact: DataFrame) -> DataFrame:
    """Estimated distinct customers per order date (HLL sketch)."""
    return orders_fact.groupBy("order_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_BUCKETS)).cast("bigint").alias("approx_customers")
    )


def approx_order_value_quantiles(orders_fact: DataFrame) -> DataFrame:
    """Per restaurant: exact order rows and sketched median and 95th percentile
    of order value (rank error at most rows / 10,000)."""
    q = F.percentile_approx("total_amount", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        orders_fact.groupBy("restaurant_id")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "restaurant_id",
            "orders",
            F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(10,2)").alias("p95"),
        )
    )


def approx_top_items(items_fact: DataFrame, share: float = 0.005) -> DataFrame:
    """Heavy-hitter item names by quantity sold.

    Item names come from the menus, a reference domain that does not grow
    with order volume, so per-name sums are combined map-side and are exact;
    all names holding at least ``share`` of all quantity are reported, largest
    first; there can be no more than ``1 / share`` of them.
    """
    totals = items_fact.groupBy("item_name").agg(F.sum("item_quantity").cast("bigint").alias("est_quantity"))
    all_quantity = items_fact.agg(F.sum("item_quantity")).scalar()
    return totals.filter(F.col("est_quantity") >= F.lit(share) * all_quantity).orderBy(
        F.col("est_quantity").desc(), F.col("item_name").asc()
    )


def hash_fraction(key: str, seed: int) -> F.Column:
    """A uniform value in [0, 1) per key, fixed by ``seed`` (64-bit xxhash)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 40)) / float(1 << 40)


def sample_orders_by_restaurant(orders_fact: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A reproducible Bernoulli sample of distinct kept orders per restaurant.

    Each order is kept when the hash of its id (with ``seed``) falls below
    ``fraction``: independent per order, identical on every run and cluster
    layout, and evaluated map-side without a shuffle of the sampled-out rows.
    """
    chosen = orders_fact.filter(hash_fraction("order_id", seed) < fraction)
    return chosen.groupBy("restaurant_id", "order_id").agg(F.min("total_amount").alias("total_amount"))
