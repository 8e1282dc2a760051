"""Jobs that keep lasting tables: live tables, review labels and erasure."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platewise.config import ensure_utc, new_run_dir
from platewise.functions.classify import MakeModel
from platewise.plans import bronze, silver
from platewise.plans.erasure import ErasedTables
from platewise.plans.live_tables import LiveTables
from platewise.plans.review_labels import ReviewLabelStore
from platewise.sources.messages import kafka_message_stream
from platewise.sources.sinks import Lakehouse
from platewise.sources.tables import RawTables


def _lake(spark: SparkSession, label: str, root: str | None, prefix: str | None) -> Lakehouse:
    """Tables under ``root``, or new ones of this run alone."""
    ensure_utc(spark)
    name = f"{label}_{uuid.uuid4().hex[:8]}_" if prefix is None else prefix
    return Lakehouse(spark, root or new_run_dir(spark, label), name)


def run_live_tables(spark: SparkSession, base_dir: str, root: str | None = None, prefix: str | None = None) -> DataFrame:
    """Bring the live tables up to date with the stored topic and reviews, and
    report what they hold.

    With the same ``root`` and ``prefix``, each call adds what arrived since the
    call before: new files of the stored tables are new deliveries."""
    lake, raw = _lake(spark, "live", root, prefix), RawTables(spark, base_dir)
    tables = LiveTables(lake, raw)
    tables.update(raw.stream("order_messages"), raw.stream("reviews"))
    return tables.report()


def follow_order_topic(
    spark: SparkSession,
    options: dict[str, str],
    base_dir: str,
    root: str,
    prefix: str = "",
    stop: Callable[[], bool] = lambda: False,
    pause: float = 60.0,
) -> DataFrame:
    """Keep the live tables under ``root`` current from a broker until ``stop``
    says so, with a ``pause`` in seconds between runs.  ``options`` come from
    ``sources.messages.kafka_options``; ``base_dir`` holds the landed tables."""
    raw = RawTables(spark, base_dir)
    tables = LiveTables(_lake(spark, "live", root, prefix), raw)
    while True:
        tables.update(kafka_message_stream(spark, options), raw.stream("reviews"))
        if stop():
            return tables.report()
        time.sleep(pause)


def build_review_label_store(
    spark: SparkSession, base_dir: str, make_model: MakeModel | None = None, path: str | None = None
) -> DataFrame:
    """Labels of every distinct review text.  Replies are kept in ``path``, and
    only texts that it lacks are sent to ``make_model``'s model."""
    store = ReviewLabelStore(spark, path or f"{new_run_dir(spark, 'review-labels')}/replies")
    reviews = RawTables(spark, base_dir).reviews()
    store.add(reviews, make_model)
    return store.labels(reviews)


def erase_deleted_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Erase customers deleted at the source from the stored tables, and report
    what was erased from each."""
    lake, raw = _lake(spark, "erasure", None, None), RawTables(spark, base_dir)
    for name in ("customers", "customer_changes", "order_history", "reviews"):
        lake.write(raw.read(name), "bronze", name)
    lake.write(bronze.bronze_orders(raw.order_messages()), "bronze", "orders")
    lake.write(silver.fact_orders(lake.read("bronze", "orders")), "silver", "fact_orders")
    lake.write(silver.fact_reviews(lake.read("bronze", "reviews")), "silver", "fact_reviews")
    tables = ErasedTables(lake)
    report = tables.erase(raw.customer_changes())
    tables.rebuild_marts(raw.restaurants())
    return report
