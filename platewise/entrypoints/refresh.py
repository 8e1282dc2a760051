"""End-to-end refresh of all layers, and restatement of late orders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.config import ensure_utc, materialize, new_run_dir
from platewise.plans import bronze, gold, silver
from platewise.plans.refresh import default_cutoff, refresh_layers, refresh_report, restate_sales_summary, summary_changes
from platewise.sources.sinks import Lakehouse
from platewise.sources.tables import RawTables


def refresh_all_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run bronze, silver and gold in order from the raw tables and report the
    rows written to each table."""
    ensure_utc(spark)
    lake = Lakehouse(spark, new_run_dir(spark, "refresh"), prefix=f"refresh_{uuid.uuid4().hex[:8]}_")
    refresh_layers(RawTables(spark, base_dir), lake)
    return refresh_report(lake)


def restate_late_orders(spark: SparkSession, base_dir: str, cutoff: F.Column | None = None) -> DataFrame:
    """Refresh the daily sales mart after late messages arrive.

    The mart built from messages up to ``cutoff`` (broker time) is written,
    then only the dates whose rows change once all messages are in are
    rewritten.  Returns those dates with orders and revenue before and after.
    """
    ensure_utc(spark)
    raw = RawTables(spark, base_dir)
    messages = raw.order_messages()
    cutoff = default_cutoff(messages) if cutoff is None else cutoff
    lake = Lakehouse(spark, new_run_dir(spark, "restate"), prefix=f"restate_{uuid.uuid4().hex[:8]}_")
    early = messages.filter(F.col("timestamp") <= cutoff)
    lake.write(gold.sales_summary(silver.fact_orders(bronze.bronze_orders(early))), "gold", "sales_summary", partition_by=["order_date"])
    # Both marts are stored once, and compared before the first one is restated.
    after = materialize(gold.sales_summary(silver.fact_orders(bronze.bronze_orders(messages))))
    changes = materialize(summary_changes(lake.read("gold", "sales_summary"), after))
    restate_sales_summary(lake, after, changes)
    return changes
