"""Customer change feed and relational landing jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from platewise.config import ensure_utc, new_run_dir
from platewise.operators.changes import change_rows, live_rows, merge_changes, snapshot_state
from platewise.plans.customer_changes import CUSTOMER_VALUES, apply_changes_in_runs, landing_order_runs
from platewise.sources.increments import IncrementalLanding
from platewise.sources.relational import Database, land_tables
from platewise.sources.sinks import Lakehouse
from platewise.sources.tables import RawTables

#: Source tables that are copied whole, and their keys.
LANDED_TABLES = {
    "customers": "customer_id",
    "restaurants": "restaurant_id",
    "menu_items": "item_id",
    "order_history": "order_id",
    "reviews": "review_id",
}

#: Growing source tables and the column in whose order their rows arrive.
GROWING_TABLES = {
    "restaurants": "updated_at",
    "menu_items": "updated_at",
    "reviews": "review_timestamp",
    "customer_changes": "changed_at",
}


def apply_customer_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer snapshot with the whole change feed applied: the latest change
    per key wins and a latest delete removes the key.

    The new state (sequences and delete markers included) is written to a
    fresh folder for later runs; the snapshot is read back from it.
    """
    ensure_utc(spark)
    raw = RawTables(spark, base_dir)
    state = snapshot_state(raw.customers(), "customer_id", CUSTOMER_VALUES)
    merged = merge_changes(
        state, change_rows(raw.customer_changes(), "customer_id", CUSTOMER_VALUES), "customer_id", CUSTOMER_VALUES
    )
    path = new_run_dir(spark, "customer-state")
    merged.write.mode("overwrite").parquet(path)
    return live_rows(spark.read.parquet(path), "customer_id", CUSTOMER_VALUES)


def apply_customer_changes_incremental(spark: SparkSession, base_dir: str, runs: int = 3) -> DataFrame:
    """The change feed applied in ``runs`` successive runs in landing order;
    equals a single run over all changes."""
    ensure_utc(spark)
    raw = RawTables(spark, base_dir)
    root = new_run_dir(spark, "customer-changes")
    return apply_changes_in_runs(spark, raw.customers(), landing_order_runs(raw.customer_changes(), runs), root)


def _landing_lake(spark: SparkSession) -> Lakehouse:
    return Lakehouse(spark, new_run_dir(spark, "landing"), prefix=f"landing_{uuid.uuid4().hex[:8]}_")


def land_relational_snapshots(
    spark: SparkSession, base_dir: str, lake: Lakehouse | None = None, database: Database | None = None
) -> DataFrame:
    """Copy the five database tables into bronze unchanged and report the rows
    landed and distinct first-column keys per table.  They are read from
    ``database``, or else from their stored copies."""
    ensure_utc(spark)
    raw = RawTables(spark, base_dir)

    sources = {
        name: raw.read(name) if database is None else database.by_key(name, key) for name, key in LANDED_TABLES.items()
    }
    return land_tables(lake or _landing_lake(spark), sources)


def land_relational_increments(
    spark: SparkSession, base_dir: str, lake: Lakehouse | None = None, database: Database | None = None
) -> DataFrame:
    """Append to bronze what four growing tables have gained since the run before
    over the same ``lake``, and report what has landed.  They are read from
    ``database``, or else from their stored copies."""
    ensure_utc(spark)
    raw, landing = RawTables(spark, base_dir), IncrementalLanding(lake or _landing_lake(spark))
    for name, mark in GROWING_TABLES.items():
        if database is None:
            landing.land(name, mark, lambda since: raw.read(name))
        else:
            landing.land(name, mark, lambda since: database.by_time(name, mark, since))
    return landing.report(GROWING_TABLES)
