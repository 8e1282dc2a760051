"""Applying a change feed to a keyed snapshot.

Per key, the row with the highest sequence wins; when that row is a delete,
the key is absent from the snapshot.  Snapshot rows carry sequence 0.  The
winner is found with an aggregation (``min`` of a struct led by the negated
sequence), so exact repeated changes and hot keys are reduced map-side and the
result does not depend on arrival order.

For incremental runs the state keeps every key's last sequence and a delete
marker (a tombstone), so a change that arrives late with a lower sequence can
never revive a deleted key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators.selection import first_per_key, nulls_last


def snapshot_state(snapshot: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Initial state from a snapshot: sequence 0, not deleted; among several
    rows of one key, the one smallest in ``values`` (NULLs last)."""
    rows = snapshot.filter(F.col(key).isNotNull()).select(
        key, *values, F.lit(0).cast("bigint").alias("last_seq"), F.lit(False).alias("deleted")
    )
    order = [part for v in values for part in nulls_last(F.col(v))]
    return first_per_key(rows, [key], order, [*values, "last_seq", "deleted"])


def change_rows(changes: DataFrame, key: str, values: Sequence[str], seq: str = "seq", op: str = "op") -> DataFrame:
    """Changes in state shape; ``op`` is compared ignoring case."""
    return changes.select(
        key,
        *values,
        F.col(seq).cast("bigint").alias("last_seq"),
        (F.lower(F.col(op)) == "delete").alias("deleted"),
    )


def merge_changes(state: DataFrame, changes: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """New state: per key, the row with the highest sequence among the stored
    state and the new change rows (a change not above the stored sequence
    loses).  Deleted keys stay as tombstones."""
    candidates = state.select(key, *values, "last_seq", "deleted").unionByName(changes)
    # Highest sequence first; among equal sequences (snapshot rows) the
    # smallest values, NULLs last.
    order = [-F.col("last_seq")] + [part for v in values for part in nulls_last(F.col(v))]
    return first_per_key(candidates, [key], order, [*values, "last_seq", "deleted"])


def live_rows(state: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """The snapshot a state describes: keys whose winning row is not a delete."""
    return state.filter(~F.col("deleted")).select(key, *values, "last_seq")
