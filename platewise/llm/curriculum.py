"""Mixing sources to target weights along a training curriculum.

Each source gets a share of the training words by weight, and a schedule that
says how its share moves while training runs.  A source's documents are lined
up in a fixed random order; the integral of the schedule says how many of its
words have been asked for by any time, and its inverse says at which time a
document's turn comes.  Sorting by that position gives the training order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.storage import ROW_KEYS, Workspace, retain, row_keys

WORD = r"[^\x20\x09-\x0D]+"

#: Slices of a source's random order whose lengths are summed separately, so
#: that no task orders a whole source.
SLICE_BITS = 12


@dataclass(frozen=True)
class MixPlan:
    """``weights`` and ``ramps`` are given to the sources in order of name,
    repeating; a ramp is the relative demand at the start and at the end."""

    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    ramps: tuple[tuple[float, float], ...] = ((1.0, 1.0), (1.0, 3.0), (3.0, 1.0))
    share: float = 1.5
    max_passes: int = 2


def _pick(values: tuple[float, ...], place: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (place % len(values) + 1).cast("int"))


def source_targets(sources: DataFrame, plan: MixPlan) -> DataFrame:
    """Words to take from each source, given ``(source, source_size)``.

    All sources share ``plan.share`` of all words by weight, but none gives more
    than ``max_passes`` times its size; what a full source leaves over is shared
    by the others by weight.  Sources fill up in order of size per weight, so
    running sums in that order tell where filling stops.  One row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room_per_weight", "source")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.row_number().over(by_name) - 1
    placed = sources.select(
        "*",
        _pick(plan.weights, place).alias("weight"),
        _pick(tuple(r[0] for r in plan.ramps), place).alias("ramp_start"),
        _pick(tuple(r[1] for r in plan.ramps), place).alias("ramp_end"),
        (plan.max_passes * F.col("source_size")).cast("double").alias("room"),
    ).withColumn("room_per_weight", F.col("room") / F.col("weight"))
    full_before = F.coalesce(F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    level = (plan.share * F.sum("source_size").over(everything) - full_before) / weight_left
    # The first source that does not fill up has the highest level of those.
    open_level = F.when(F.col("level") < F.col("room_per_weight"), F.col("level"))
    target = F.least("room", F.coalesce(F.max(open_level).over(everything) * F.col("weight"), "room"))
    return placed.withColumn("level", level).select(
        "source", "source_size", target.alias("target"), "ramp_start", "ramp_end"
    )


def training_position(demand: Column, start: Column, end: Column) -> Column:
    """Time from 0 to 1 by which ``demand``, a fraction of a source's target,
    has been asked for, if demand moves evenly from ``start`` to ``end``."""
    slope = end - start
    rising = (F.sqrt(start * start + slope * (start + end) * demand) - start) / slope
    return F.when(slope == 0, demand).otherwise(rising)


def mix_sources(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """The part that each document has in the mix, one row per document.

    ``size`` counts the words of its text, ``source_size`` and ``target`` belong
    to its source, ``taken`` counts the words that the mix takes over all
    passes, and ``passes`` lists the training position of each pass.  Documents
    are taken whole: the one where a source's target ends is taken if that brings
    the source's words nearer to the target.  A null source is a source of its own, a null or empty
    text has no words and is not taken.  Rows repeated in full are taken in turn
    like any others.
    """
    work = Workspace(docs.sparkSession, "curriculum")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select("doc_id", "source", size.alias("size"), *row_keys())
    rows = rows.withColumn("_order", F.xxhash64(*ROW_KEYS)).withColumn(
        "_slice", F.shiftright("_order", 64 - SLICE_BITS)
    )
    # A null source must meet itself in joins.
    rows = work.save(rows.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))), "sizes")

    slices = rows.groupBy("_source", "source", "_slice").agg(F.sum("size").alias("slice_size"))
    slices = work.save(slices, "slices")
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), plan)
    earlier = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    starts = starts.join(targets, starts["source"].eqNullSafe(targets["source"])).drop("source", "slice_size")

    before = Window.partitionBy("_source", "_slice").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("slice_start") + F.coalesce(F.sum("size").over(before), F.lit(0))
    placed = rows.join(starts, ["_source", "_slice"]).withColumn("offset", offset)
    passes = []
    for turn in range(plan.max_passes):
        begins = F.col("offset") + turn * F.col("source_size")
        # A document that ends past the target is taken if most of it lies before.
        wanted = (F.col("size") > 0) & (2 * (F.col("target") - begins) >= F.col("size"))
        demand = F.least(F.try_divide(begins, "target"), F.lit(1.0))
        passes.append(F.when(wanted, training_position(demand, F.col("ramp_start"), F.col("ramp_end"))))
    return placed.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.array_compact(F.array(*passes)).alias("passes"),
        "_order",
        *ROW_KEYS,
    ).withColumn("taken", F.size("passes") * F.col("size"))


def first_position() -> Column:
    """Sort key of mixed documents: the first position, or for documents that
    are not taken a place after the end, spread so that they can be split."""
    unused = 1 + (F.col("_order") / F.lit(float(2**63)) + 1) / 2
    return F.coalesce(F.get("passes", F.lit(0)), unused)


def training_order(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """Documents in the order and number in which training reads them, with the
    columns of ``docs``: a document taken twice appears twice, one not taken is
    gone.  Rows repeated in full
    appear as often as all of them together are taken."""
    turns = mixed.select(*ROW_KEYS, F.explode("passes").alias("position"))
    turns = turns.groupBy(*ROW_KEYS).agg(F.collect_list("position").alias("positions"))
    found = retain(docs, turns).select("_doc", F.explode("positions").alias("position"))
    return found.orderBy("position", "_doc.doc_id").select("_doc.*")
