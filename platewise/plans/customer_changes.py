"""Customer change feed: one-shot and incremental application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators.changes import change_rows, live_rows, merge_changes, snapshot_state

CUSTOMER_VALUES = ["name", "email", "city", "join_date"]


def apply_customer_changes_once(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Snapshot after applying all ``changes`` to ``customers`` in one run."""
    state = snapshot_state(customers, "customer_id", CUSTOMER_VALUES)
    merged = merge_changes(state, change_rows(changes, "customer_id", CUSTOMER_VALUES), "customer_id", CUSTOMER_VALUES)
    return live_rows(merged, "customer_id", CUSTOMER_VALUES)


def apply_changes_in_runs(
    spark: SparkSession,
    customers: DataFrame,
    runs: list[DataFrame],
    state_root: str,
) -> DataFrame:
    """Apply change batches one run after another.

    Each run merges its changes into the state the previous run persisted
    (per key: last sequence, delete marker and values) and writes a new state
    and snapshot.  Returns the snapshot after the last run.
    """
    state_path = f"{state_root}/state-0"
    snapshot_state(customers, "customer_id", CUSTOMER_VALUES).write.mode("overwrite").parquet(state_path)
    for i, batch in enumerate(runs, start=1):
        state = spark.read.parquet(state_path)
        merged = merge_changes(state, change_rows(batch, "customer_id", CUSTOMER_VALUES), "customer_id", CUSTOMER_VALUES)
        state_path = f"{state_root}/state-{i}"
        merged.write.mode("overwrite").parquet(state_path)
        live_rows(spark.read.parquet(state_path), "customer_id", CUSTOMER_VALUES).write.mode(
            "overwrite"
        ).parquet(f"{state_root}/snapshot")
    return spark.read.parquet(f"{state_root}/snapshot")


def landing_order_runs(changes: DataFrame, runs: int) -> list[DataFrame]:
    """Split a change table into ``runs`` successive slices in landing order.

    Landing order is the table's row order (``monotonically_increasing_id``
    over the stored files); cut points are approximate quantiles of it.
    """
    if runs <= 1:
        return [changes]
    ordered = changes.withColumn("_landing", F.monotonically_increasing_id())
    cuts = ordered.approxQuantile("_landing", [i / runs for i in range(1, runs)], 0.01)
    bounds = [None, *cuts, None]
    slices = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_landing") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("_landing") <= F.lit(hi))
        slices.append(ordered.filter(cond).drop("_landing"))
    return slices
