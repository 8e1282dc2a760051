"""Exact rounding of means.

A mean rounded half up to two places is computed from the integer sum and
count (in cents or hundredths) with integer division, so the result never
depends on floating point or on an intermediate rounding step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _half_up_mean_hundredths(scaled_sum: str, rows: str) -> str:
    """SQL for round-half-away-from-zero of scaled_sum / rows, as an integer."""
    return (
        f"sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {rows}) DIV (2 * {rows}))"
    )


def mean_money(col_name: str) -> Column:
    """Aggregate: exact mean of a two-decimal amount, half up, as decimal(10,2)."""
    c = f"`{col_name}`"
    cents = f"sum(CAST({c} * 100 AS BIGINT))"
    rows = f"count({c})"
    mean = _half_up_mean_hundredths(cents, rows)
    return F.expr(
        f"CASE WHEN {rows} > 0 THEN CAST(CAST({mean} AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) END"
    )


def mean_hundredths(col_name: str) -> Column:
    """Aggregate: exact mean of an integer column, half up to two places, as decimal(10,2)."""
    c = f"`{col_name}`"
    scaled = f"(100 * sum(CAST({c} AS BIGINT)))"
    rows = f"count({c})"
    mean = _half_up_mean_hundredths(scaled, rows)
    return F.expr(
        f"CASE WHEN {rows} > 0 THEN CAST(CAST({mean} AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) END"
    )
