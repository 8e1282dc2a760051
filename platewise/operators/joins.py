"""Joins to reference tables with a size-checked broadcast.

Restaurants and menu lines are reference tables whose size does not grow with
order volume.  A broadcast join to them sends the small side to every task and
leaves the large fact unshuffled, which also makes a hot restaurant harmless.
The broadcast happens only after measuring the small side, in rows and bytes; beyond
either limit the join is left to the planner (a shuffle join that adaptive execution may still
turn into a broadcast at run time from measured sizes).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest reference side that is broadcast, in rows and in bytes of its values.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def is_small(reference: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT, byte_limit: int = BROADCAST_BYTE_LIMIT) -> bool:
    """Whether all rows of ``reference`` fit the limits.  Text counts with its
    length, any other value with 16 bytes."""
    width = F.lit(0)
    for field in reference.schema.fields:
        text = isinstance(field.dataType, (T.StringType, T.BinaryType))
        width = width + (F.coalesce(F.octet_length(reference[field.name]), F.lit(0)) if text else F.lit(16))
    rows, size = reference.agg(F.count("*"), F.coalesce(F.sum(width), F.lit(0))).first()
    return rows <= row_limit and size <= byte_limit


def join_reference(
    fact: DataFrame,
    reference: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``fact`` to a reference table, broadcasting it if it is proven small."""
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        return fact.join(reference, on, how)
    if is_small(reference, row_limit):
        reference = F.broadcast(reference)
    return fact.join(reference, on, how)
