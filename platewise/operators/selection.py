"""Per-key selection that survives hot keys.

``first_per_key`` and ``top_one_per_group`` are aggregations (``min`` of a
struct), so Spark reduces each key map-side before the shuffle: a key holding
a third of all rows costs one small partial result per input partition, not a
sort of all its rows in one task.  ``top_n_per_group`` ranks with a window and
is meant for already-aggregated inputs whose groups are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nulls_last(col: Column) -> list[Column]:
    """Sort-key parts that order ``col`` ascending with NULLs after values."""
    return [col.isNull(), col]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row whose ``order`` struct is smallest.

    ``order`` lists sort-key columns compared left to right (NULL sorts first
    inside a struct; use ``nulls_last`` to flip it).  ``columns`` are carried
    from the chosen row; by default all non-key columns.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(c).alias(c) for c in columns],
    )
    chosen = df.groupBy(*keys).agg(F.min(packed).alias("_row"))
    return chosen.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns])


def top_one_per_group(
    df: DataFrame,
    group: Sequence[str],
    measure: str,
    label: str,
    out_label: str,
    out_measure: str | None = None,
) -> DataFrame:
    """Per group, the ``label`` with the largest ``measure``; ties go to the
    smallest label.  Rows with a NULL measure are ignored."""
    out_measure = out_measure or measure
    best = F.min(F.struct((-F.col(measure)).alias("m"), F.col(label).alias("l")))
    return (
        df.filter(F.col(measure).isNotNull())
        .groupBy(*group)
        .agg(best.alias("_best"))
        .select(
            *group,
            F.col("_best.l").alias(out_label),
            (-F.col("_best.m")).alias(out_measure),
        )
    )


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``, numbered from 1.

    Spark pushes the limit below the shuffle (a group limit on each side), so
    only ``n`` rows per group and partition move.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
