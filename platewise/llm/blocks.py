"""Comparing all members of a cell without holding a large cell in one task.

A cell of up to ``limit`` rows is one group.  A larger one is cut into blocks,
and pairs of its blocks become groups, so no group holds over ``2 * limit`` rows
or so.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def outsider_blocks(rows: DataFrame, cell: str, member: str, limit: int | Column) -> DataFrame:
    """``rows`` with ``group`` (a 64-bit name) and ``side``, so that each pair of
    members of a cell of which at least one is an outsider meets in some group.

    ``rows`` tell the ``size`` of their cell, its number of ``outsiders`` and
    whether they are ``outside``.  All pairs of a group with side 0 are to be
    compared.  Where a cell has more than ``limit`` members, each block of its
    outsiders (side 1) meets each block of all members (side 2), so a large cell
    with few outsiders is dealt out about once.  ``limit`` may differ by cell."""
    members = F.ceil(F.col("size") / limit).cast("int")
    strangers = F.ceil(F.col("outsiders") / limit).cast("int")
    both = F.when(F.col("outside"), F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(2)))
    dealt = rows.withColumn("side", F.explode(F.when(members == 1, F.array(F.lit(0))).otherwise(both)))
    stranger = F.col("side") == 1
    own = F.pmod(F.xxhash64(member, F.lit(7)), F.when(stranger, strangers).otherwise(members)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.when(stranger, members).otherwise(strangers) - 1))
    dealt = dealt.withColumn("_own", own).withColumn("_other", other)
    first, second = F.when(stranger, F.col("_own")).otherwise(F.col("_other")), F.when(stranger, F.col("_other")).otherwise(F.col("_own"))
    return dealt.withColumn("group", F.xxhash64(cell, first, second)).drop("_own", "_other")


def single_blocks(rows: DataFrame, cell: str, size: str, member: str, limit: int) -> DataFrame:
    """``rows`` with ``group`` and ``side`` 0: cells cut into blocks of ``limit``
    members that are only compared within themselves.  Members of different cells
    meet in other blocks each time."""
    block = F.pmod(F.xxhash64(member, cell), F.ceil(F.col(size) / limit))
    return rows.withColumn("group", F.xxhash64(cell, block)).withColumn("side", F.lit(0))


def map_groups(rows: DataFrame, function: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each ``group``.

    Groups are read one after the other from sorted partitions, which for very
    many small groups is much cheaper than one call of Spark's own per group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            names = batch["group"].to_numpy()
            if not len(names):
                continue
            starts = [0, *((names[1:] != names[:-1]).nonzero()[0] + 1).tolist(), len(names)]
            if held and held[0]["group"][0].as_py() != names[0]:
                yield from _apply(function, held)
                held = []
            for start, end in zip(starts, starts[1:], strict=False):
                held.append(batch.slice(start, end - start))
                if end < len(names):
                    yield from _apply(function, held)
                    held = []
        if held:
            yield from _apply(function, held)

    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(run, schema)


def smallest_reachable(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` rows of one group, the first row that the links
    between ``left`` and ``right`` lead to."""
    first = np.arange(count)
    while True:
        before = first.copy()
        np.minimum.at(first, left, before[right])
        np.minimum.at(first, right, before[left])
        first = first[first]
        if (first == before).all():
            return first


def _apply(function: Callable[[pa.Table], pa.Table | None], held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    result = function(pa.Table.from_batches(held))
    if result is not None and len(result):
        yield from result.to_batches()
