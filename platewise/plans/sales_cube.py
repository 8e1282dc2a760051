"""Sales by month, city, cuisine and channel, with all subtotals.

Distinct counts don't add up over breakdowns, so each order and each customer is
first reduced to the set of finest cells in which it occurs.  Equal sets are counted
together and only then spread over the breakdowns: no fact row is ever repeated for
a subtotal, and the cube's own size bounds what is.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.operators.joins import join_reference

DIMENSIONS = ["month", "city", "cuisine", "order_type"]
BREAKDOWNS = [kept for size in range(len(DIMENSIONS) + 1) for kept in combinations(DIMENSIONS, size)]


def _cells_of(breakdown: tuple[str, ...]) -> Column:
    """The distinct cells of one breakdown that a set of finest cells falls into."""

    def reduced(cell: Column) -> Column:
        values = [cell[name] if name in breakdown else F.when(F.lit(False), cell[name]) for name in DIMENSIONS]
        return F.struct(
            F.lit(",".join(breakdown)).alias("grouped_by"),
            *[value.alias(name) for name, value in zip(DIMENSIONS, values, strict=True)],
        )

    return F.array_distinct(F.transform("cells", reduced))


def _spread(sets: DataFrame, measure: str) -> DataFrame:
    """``measure`` of sets of finest ``cells``, in every cell of every breakdown."""
    return sets.select(F.explode(F.flatten(F.array(*map(_cells_of, BREAKDOWNS)))).alias("cell"), measure).select("cell.*", measure)


def sales_cube(orders_fact: DataFrame, restaurants_dim: DataFrame) -> DataFrame:
    """Distinct orders, distinct customers and revenue in each combination of the
    dimensions that ``grouped_by`` names; the others are NULL.  A NULL among the
    named ones is a value of its own."""
    located = join_reference(
        orders_fact.select("restaurant_id", "order_date", "order_type", "order_id", "customer_id", "total_amount"),
        restaurants_dim.select("restaurant_id", "city", F.lower("cuisine").alias("cuisine")),
        "restaurant_id",
        "left",
    )
    month = F.trunc("order_date", "month").alias("month")
    sales = located.select(F.struct(month, "city", "cuisine", "order_type").alias("cell"), "order_id", "customer_id", "total_amount")

    def distinct(key: str, measure: str) -> DataFrame:
        sets = sales.groupBy(key).agg(F.sort_array(F.collect_set("cell")).alias("cells"))
        return _spread(sets.groupBy("cells").agg(F.count("*").alias(measure)), measure)

    revenue = sales.groupBy("cell").agg(F.sum("total_amount").alias("revenue"))
    parts = _spread(revenue.select(F.array("cell").alias("cells"), "revenue"), "revenue")
    for part in (distinct("order_id", "orders"), distinct("customer_id", "customers")):
        parts = parts.unionByName(part, allowMissingColumns=True)
    return parts.groupBy("grouped_by", *DIMENSIONS).agg(
        F.sum("orders").alias("orders"), F.sum("customers").alias("customers"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")
    )
