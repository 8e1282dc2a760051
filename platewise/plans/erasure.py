"""Erasure of deleted customers from stored tables.

Rows that stand for sales or ratings stay, without the customer's id and words,
so totals do not change.  Replaced versions of the tables are removed too, as far as
this run wrote them; earlier ones end by the storage's retention rules.  Delete
markers are stored: a change that arrives late
revives nobody, and the next run erases again what has been added since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.plans import gold, silver
from platewise.schemas import REVIEW_ISSUES
from platewise.sources.sinks import Lakehouse

REASONS = [f"issue_{issue}_reason" for issue in REVIEW_ISSUES]

#: Stored tables that name customers, with their layer and the columns that are
#: emptied.  Customers themselves are removed.
PERSONAL_COLUMNS = {
    "customers": ("bronze", None),
    "customer_changes": ("bronze", ["name", "email", "city", "join_date"]),
    "order_history": ("bronze", ["customer_id"]),
    "orders": ("bronze", ["customer_id"]),
    "reviews": ("bronze", ["customer_id", "review_text"]),
    "fact_orders": ("silver", ["customer_id"]),
    "fact_reviews": ("silver", ["customer_id", "review_text", "analysis_json", *REASONS]),
}

MARKERS = "customer_markers"


def latest_markers(markers: DataFrame) -> DataFrame:
    """Per customer, the last change by ``seq`` and whether it is a delete."""
    last = F.max(F.struct("seq", "deleted")).alias("last")
    return markers.where("customer_id is not null").groupBy("customer_id").agg(last).select("customer_id", "last.*")


class ErasedTables:
    """The tables of one lake that name customers."""

    def __init__(self, lake: Lakehouse):
        self.lake = lake

    def _update_markers(self, changes: DataFrame) -> DataFrame:
        """Merge new changes into the stored markers; returns the deleted ids."""
        new = changes.select("customer_id", F.col("seq").cast("long").alias("seq"), (F.lower("op") == "delete").alias("deleted"))
        if self.lake.mark("bronze", MARKERS):
            new = new.unionByName(self.lake.read("bronze", MARKERS))
        self.lake.write(latest_markers(new), "bronze", MARKERS, mark="merged")
        return self.lake.read("bronze", MARKERS).where("deleted").select("customer_id", F.lit(True).alias("_erased"))

    def erase(self, changes: DataFrame) -> DataFrame:
        """Rewrite every table without the data of deleted customers.

        Returns per table its rows before and after, and ``erased_rows``, those
        that named a deleted customer.  A run that fails halfway leaves each table
        either as it was or erased, and can be repeated."""
        deleted = self._update_markers(changes)
        report = []
        for name, (layer, columns) in PERSONAL_COLUMNS.items():
            before = self.lake.read(layer, name)
            marked = before.join(deleted, "customer_id", "left")
            counts = marked.agg(F.count("*"), F.count("_erased")).first()
            if counts[1] and columns is None:
                self.lake.write(marked.where("_erased is null").select(*before.columns), layer, name)
            elif counts[1]:
                erased = [F.when(F.col("_erased").isNull(), F.col(one)).alias(one) if one in columns else one for one in before.columns]
                self.lake.write(marked.select(*erased), layer, name)
            report.append((name, counts[0], self.lake.read(layer, name).count(), counts[1]))
            self.lake.drop_old_versions(layer, name)
        return self.lake.spark.createDataFrame(report, "table_name string, rows_before long, rows_after long, erased_rows long")

    def rebuild_marts(self, restaurants: DataFrame) -> None:
        """Build the customer dimension and the marts again, from erased tables."""
        lake = self.lake
        orders, reviews = lake.read("silver", "fact_orders"), lake.read("silver", "fact_reviews")
        places = silver.dim_restaurants(restaurants)
        lake.write(silver.dim_customers(lake.read("bronze", "customers"), orders), "silver", "dim_customers")
        lake.write(silver.fact_order_items(lake.read("bronze", "orders")), "silver", "fact_order_items")
        lake.write(gold.sales_summary(orders), "gold", "sales_summary", partition_by=["order_date"])
        lake.write(gold.restaurant_reviews(reviews, places), "gold", "restaurant_reviews")
        customers, items = lake.read("silver", "dim_customers"), lake.read("silver", "fact_order_items")
        lake.write(gold.customer_360(customers, orders, items, reviews, places), "gold", "customer_360")
