"""Lazily derived inputs shared by the jobs: bronze rows, facts and dimensions
built from the raw tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.config import ensure_utc, shared_root
from platewise.plans import bronze, silver
from platewise.sources.sinks import Lakehouse
from platewise.sources.tables import RawTables


class Inputs:
    """Facts and dimensions of the raw tables under ``base_dir``.

    Nothing is computed until a result is acted on; each accessor returns a
    fresh lazy plan, so Catalyst prunes columns and pushes filters per use.
    A job that reads one fact several times materialises it once with
    ``config.materialize`` (a checkpoint in the shared folder) rather than
    parsing the raw payloads again for every use.

    Facts that ``lake`` holds are read from there by name.
    """

    def __init__(self, spark: SparkSession, base_dir: str, lake: Lakehouse | None = None):
        ensure_utc(spark)
        shared_root(spark)
        self.spark = spark
        self.raw = RawTables(spark, base_dir)
        self.lake = lake

    def _stored(self, name: str) -> DataFrame | None:
        return self.lake.read("silver", name) if self.lake is not None and self.lake.has("silver", name) else None

    def bronze_orders(self, with_history: bool = False) -> DataFrame:
        live = bronze.bronze_orders(self.raw.order_messages())
        if with_history:
            return bronze.backfill_historical_orders(live, self.raw.order_history())
        return live

    def fact_orders(self, with_history: bool = False) -> DataFrame:
        stored = None if with_history else self._stored("fact_orders")
        return stored if stored is not None else silver.fact_orders(self.bronze_orders(with_history))

    def fact_order_items(self, with_history: bool = False) -> DataFrame:
        stored = None if with_history else self._stored("fact_order_items")
        return stored if stored is not None else silver.fact_order_items(self.bronze_orders(with_history))

    def fact_reviews(self) -> DataFrame:
        stored = self._stored("fact_reviews")
        return stored if stored is not None else silver.fact_reviews(self.raw.reviews())

    def dim_customers(self, with_history: bool = False) -> DataFrame:
        return silver.dim_customers(self.raw.customers(), self.fact_orders(with_history))

    def dim_restaurants(self) -> DataFrame:
        return silver.dim_restaurants(self.raw.restaurants())

    def dim_menu_items(self) -> DataFrame:
        return silver.dim_menu_items(self.raw.menu_items())
