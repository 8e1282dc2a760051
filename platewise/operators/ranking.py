"""Exact global ranks and per-group order statistics without single-task steps.

A window without a partition (``rank() over (order by x)``) moves every row to
one task.  ``global_rank`` instead collapses equal values (map-side), range
partitions the distinct values, ranks inside each range and offsets each
range by the row counts of the ranges before it.

``lower_median`` finds each group's lower median exactly: equal values are
counted first, a mergeable quantile sketch cuts each group's values into slices,
and only the distinct values of the slice that holds the median are sorted.  A hot
group therefore never has all its rows in one task, however its values are tied,
and the result is exact wherever the sketch puts the cuts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.config import materialize


def global_rank(
    df: DataFrame,
    value: str,
    descending: bool = False,
    rank_col: str = "rank",
    ranges: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1 + the number of rows with a strictly better value.

    Ties share the smallest rank, as SQL ``rank()`` over the whole table.
    Rows whose value is NULL get a NULL rank.  ``ranges`` (by default the
    session's shuffle partitions) is the number of value ranges ranked in
    parallel.
    """
    if ranges is None:
        ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .repartitionByRange(ranges, order)
        .withColumn("_range", F.spark_partition_id())
    )
    # Range bounds come from a sample: materialise the ranged table once so
    # that both passes below see the same assignment of values.
    counts = materialize(counts)
    before_in_range = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(before_in_range), F.lit(0)))
    # One row per range: the offsets table has at most ``ranges`` rows.
    totals = counts.groupBy("_range").agg(F.sum("_rows").alias("_range_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_range_rows").over(earlier), F.lit(0)).alias("_offset"))
    ranks = local.join(F.broadcast(offsets), "_range").select(
        value, (F.col("_offset") + F.col("_before") + 1).alias(rank_col)
    )
    return df.join(ranks, value, "left")


def _group_join(left: DataFrame, right: DataFrame, group: Sequence[str]) -> DataFrame:
    """Join per-group values onto rows; NULL group keys match each other.

    The right side has one row per group.  Adaptive execution broadcasts it
    when its measured size is small and otherwise splits a hot group's
    partition of the left side across tasks (skew join).
    """
    renamed = right
    for g in group:
        renamed = renamed.withColumnRenamed(g, f"_g_{g}")
    cond = None
    for g in group:
        c = left[g].eqNullSafe(renamed[f"_g_{g}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "inner").drop(*[f"_g_{g}" for g in group])


#: Shares of a group's rows at which its values are cut; the slices next to the
#: median are the narrowest.
_CUTS = [0.25, 0.4, 0.49, 0.499, 0.4997, 0.5003, 0.501, 0.51, 0.6, 0.75]


def lower_median(df: DataFrame, group: Sequence[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """Per group, the lower median of ``value``: its ceil(n/2)-th smallest value.

    Returns ``group`` columns and ``median``.  NULL values are ignored.
    """
    # The sketch and the counts read the (group, value) rows: materialise them once.
    rows = materialize(df.filter(F.col(value).isNotNull()).select(*group, value))
    cuts = rows.groupBy(*group).agg(F.percentile_approx(value, _CUTS, accuracy).alias("_cuts"))
    counts = rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_rows"))
    sliced = _group_join(counts, cuts, group).select(
        *group, value, "_rows", F.size(F.filter("_cuts", lambda cut: cut < F.col(value))).alias("_slice")
    )

    # A group has at most one slice more than there are cuts.
    slices = sliced.groupBy(*group, "_slice").agg(F.sum("_rows").alias("_in_slice"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    middle = (
        slices.withColumn("_before", F.coalesce(F.sum("_in_slice").over(earlier), F.lit(0)))
        .withColumn("_k", F.ceil(F.sum("_in_slice").over(Window.partitionBy(*group)) / 2))
        .filter((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_before") + F.col("_in_slice")))
        .select(*group, F.col("_slice").alias("_middle"), (F.col("_k") - F.col("_before")).alias("_wanted"))
    )
    inside = _group_join(sliced, middle, group).filter(F.col("_slice") == F.col("_middle"))
    up_to = F.sum("_rows").over(Window.partitionBy(*group).orderBy(value))
    return (
        inside.withColumn("_up_to", up_to)
        .filter(F.col("_up_to") >= F.col("_wanted"))
        .groupBy(*group)
        .agg(F.min(value).alias("median"))
    )


def quintile_score(rank: Column, total: Column) -> Column:
    """5 for the best fifth of ranks down to 1: 5 - floor(5 * (rank - 1) / total)."""
    return (F.lit(5) - F.floor(F.lit(5) * (rank - 1) / total)).cast("int")
