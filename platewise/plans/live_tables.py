"""One lasting set of tables that streams keep current.

Each run appends what arrived since the run before: the topic and new reviews to
bronze, and their facts to silver.  Dimensions and marts are rebuilt from stored
tables, read by name, and only if something that they are made of has changed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.classify import MakeModel
from platewise.plans import gold, silver
from platewise.plans.bronze import bronze_orders
from platewise.plans.refresh import append_fact, append_fact_order_items, append_fact_reviews
from platewise.sources.sinks import Lakehouse
from platewise.sources.tables import RawTables

#: Tables in the order in which they are built, with their layer and the column
#: whose sum tells whether money was lost on the way.
LIVE_TABLES = [
    ("orders", "bronze", None),
    ("reviews", "bronze", None),
    ("fact_orders", "silver", "total_amount"),
    ("fact_order_items", "silver", "item_subtotal"),
    ("fact_reviews", "silver", None),
    ("dim_customers", "silver", None),
    ("dim_restaurants", "silver", None),
    ("dim_menu_items", "silver", None),
    ("sales_summary", "gold", "total_revenue"),
    ("customer_360", "gold", "lifetime_spend"),
    ("restaurant_reviews", "gold", None),
]


def _content(df: DataFrame) -> str:
    """Tells versions of a table apart: its row count and a sum of row hashes."""
    digest = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    return ":".join(map(str, df.agg(F.count("*"), digest).first()))


class LiveTables:
    """The live tables of one ``lake``.  ``raw`` has the reference tables, which
    are read as they are."""

    def __init__(self, lake: Lakehouse, raw: RawTables, make_model: MakeModel | None = None):
        self.lake, self.raw, self.make_model = lake, raw, make_model

    def _rebuild(self, layer: str, name: str, made_of: list[str], build: Callable[[], DataFrame], partition_by: list[str] | None = None) -> str:
        """Write a table anew unless it was made of the same; returns its mark."""
        mark = hashlib.sha256(" ".join(made_of).encode()).hexdigest()[:16]
        if self.lake.mark(layer, name) != mark:
            self.lake.write(build(), layer, name, partition_by=partition_by, mark=mark)
        return mark

    def update(self, messages: DataFrame, reviews: DataFrame) -> None:
        """Process everything that the two streams hold by now.

        A run that fails is completed by the next one: streams go on from their
        checkpoints, and marks tell which tables are behind."""
        lake, raw = self.lake, self.raw
        lake.append_stream(bronze_orders(messages), "bronze", "orders")
        lake.append_stream(reviews, "bronze", "reviews")
        stored = {name: lake.read_stream("bronze", name, lake.read("bronze", name)) for name in ("orders", "reviews")}
        append_fact(lake, "fact_orders", silver.ORDER_RULES, silver.order_candidates(stored["orders"]))
        append_fact_order_items(lake, "orders")
        append_fact_reviews(stored["reviews"], lake, self.make_model)

        def read(name: str) -> DataFrame:
            return lake.read("silver", name)

        # Facts only grow, so their number of rows tells their state.
        orders, items, opinions = (str(read(name).count()) for name in ("fact_orders", "fact_order_items", "fact_reviews"))
        customers = self._rebuild(
            "silver", "dim_customers", [_content(raw.customers()), orders], lambda: silver.dim_customers(raw.customers(), read("fact_orders"))
        )
        restaurants = self._rebuild(
            "silver", "dim_restaurants", [_content(raw.restaurants())], lambda: silver.dim_restaurants(raw.restaurants())
        )
        self._rebuild("silver", "dim_menu_items", [_content(raw.menu_items())], lambda: silver.dim_menu_items(raw.menu_items()))
        self._rebuild("gold", "sales_summary", [orders], lambda: gold.sales_summary(read("fact_orders")), ["order_date"])
        self._rebuild(
            "gold",
            "customer_360",
            [customers, restaurants, orders, items, opinions],
            lambda: gold.customer_360(*map(read, ("dim_customers", "fact_orders", "fact_order_items", "fact_reviews", "dim_restaurants"))),
        )
        self._rebuild(
            "gold",
            "restaurant_reviews",
            [opinions, restaurants],
            lambda: gold.restaurant_reviews(read("fact_reviews"), read("dim_restaurants")),
        )

    def report(self) -> DataFrame:
        """Rows of each table, read by name, and the sum of its money column."""
        parts = []
        for name, layer, money in LIVE_TABLES:
            amount = F.sum(money) if money else F.lit(None)
            parts.append(
                self.lake.read(layer, name).agg(
                    F.lit(name).alias("table_name"),
                    F.lit(layer).alias("layer"),
                    F.count("*").alias("row_count"),
                    amount.cast("decimal(38,2)").alias("amount"),
                )
            )
        report = parts[0]
        for part in parts[1:]:
            report = report.unionByName(part)
        return report
