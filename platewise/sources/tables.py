"""Access to the platform's raw tables stored as Parquet under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = [
    "order_messages",
    "order_history",
    "reviews",
    "customers",
    "customer_changes",
    "restaurants",
    "menu_items",
    "review_annotations",
]


class RawTables:
    """Lazy readers for the raw tables under ``base_dir``.

    A table ``name`` is read from ``{base_dir}/{name}.parquet``, a file or a
    folder of Parquet files.  Reads are lazy, so filters and column selections
    of later steps are pushed into the Parquet scan.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def spread(self, df: DataFrame) -> DataFrame:
        """Spread rows over all cores when the stored table yields fewer read
        tasks than that (a few large row groups).

        Parsing JSON payloads and matching review text cost far more than
        moving the raw rows once, so a small input is dealt round-robin over
        the cores first.  An input that already has enough splits is left
        as read, with no shuffle.
        """
        cores = self.spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            return df.repartition(cores)
        return df

    def order_messages(self) -> DataFrame:
        return self.spread(self.read("order_messages"))

    def order_history(self) -> DataFrame:
        return self.spread(self.read("order_history"))

    def reviews(self) -> DataFrame:
        return self.spread(self.read("reviews"))

    def customers(self) -> DataFrame:
        return self.read("customers")

    def customer_changes(self) -> DataFrame:
        return self.read("customer_changes")

    def restaurants(self) -> DataFrame:
        return self.read("restaurants")

    def menu_items(self) -> DataFrame:
        return self.read("menu_items")

    def review_annotations(self) -> DataFrame:
        return self.read("review_annotations")

    def stream(self, name: str) -> DataFrame:
        """Rows of ``name`` as a file stream (new files are new input).

        A table stored as a single file is streamed through its folder with a
        file-name filter; a table folder is streamed as is.
        """
        path = self.path(name)
        reader = self.spark.readStream.schema(self.read(name).schema)
        if "://" not in path and os.path.isfile(path):
            return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
        return reader.parquet(path)
