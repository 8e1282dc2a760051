"""Every version of each customer, and facts read as of their own day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.calendar import month_start
from platewise.operators.changes import snapshot_state

VALUES = ["name", "email", "city", "join_date"]


def customer_history(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version: the snapshot row, then each insert and update.

    A version holds from its change (for the snapshot row: from ever) until the
    customer's next change of any kind; a delete only ends the one before it.
    """
    first = snapshot_state(customers, "customer_id", VALUES).select(
        "customer_id", *VALUES, F.lit("insert").alias("op"), F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("bigint").alias("seq"),
    )
    later = changes.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", *VALUES, F.lower("op").alias("op"), "changed_at", F.col("seq").cast("bigint")
    )
    by_seq = Window.partitionBy("customer_id").orderBy(F.col("seq").asc_nulls_first())
    is_version = F.col("op").isin("insert", "update")
    so_far = by_seq.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        first.unionByName(later.distinct())
        .withColumn("version", F.count_if(is_version).over(so_far).cast("int"))
        .withColumn("valid_to", F.lead("changed_at").over(by_seq))
        .withColumn("is_current", F.lead("op").over(by_seq).isNull())
        .filter(is_version)
        .select("customer_id", "version", *VALUES, F.col("changed_at").alias("valid_from"), "valid_to", "is_current")
    )


def city_sales_at_order_time(orders_fact: DataFrame, history: DataFrame) -> DataFrame:
    """Sales per month and the city where the customer lived when ordering.

    Orders are reduced before the join.  The repartition after it leaves adaptive
    execution free to split the join of a customer with very many orders.
    """
    order = ["order_id", "customer_id", "order_timestamp", "order_date"]
    sales = orders_fact.groupBy(*order).agg(F.sum("total_amount").alias("amount"))
    versions = history.select(
        F.col("customer_id").alias("_id"), "version", "valid_from", "valid_to",
        F.regexp_replace("city", r"^\s+|\s+$", "").alias("city"),
    )
    at = F.col("order_timestamp")
    valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > at)
    )
    located = (
        sales.join(versions, (F.col("customer_id") == F.col("_id")) & valid, "left")
        .repartition("order_id", "customer_id")
        .groupBy(*order, "amount")
        .agg(F.max(F.struct("version", "city")).alias("at_order"))
    )
    return (
        located.groupBy(month_start(F.col("order_date")).alias("month"), F.col("at_order.city").alias("city"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("amount").cast("decimal(20,2)").alias("revenue"),
        )
    )
