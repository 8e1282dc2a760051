"""How text filters interact, in every order in which they can be applied.

A document fails some set of the filters, its mask, and is removed by the first
of these in an order.  Among all orders, sorted and numbered by their Lehmer
ranks, those that remove a mask at a given step form a few intervals.  So the
documents of a mask are added to a difference array where each interval begins
and taken off where it ends, and a prefix sum over the ranks gives what every
order removes at every step.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.storage import Workspace

#: Filters by letter, with the condition that a document fails.
FILTERS = {
    "A": "under 200 words",
    "B": "under half of the words are distinct",
    "C": "over 2% of the characters are A-Z",
    "D": "holds one of #$%&*|",
    "E": "identical to the text of a smaller doc_id",
}
LETTERS = "".join(FILTERS)
_LAST = 1 << LETTERS.index("E")

MEASURES = ("docs", "good", "toxic")


def lehmer_rank(order: tuple[int, ...], count: int) -> int:
    """Rank of the first permutation of ``range(count)`` that begins with ``order``."""
    left, rank = list(range(count)), 0
    for place, one in enumerate(order):
        rank += left.index(one) * factorial(count - 1 - place)
        left.remove(one)
    return rank


def removal_intervals(count: int) -> list[tuple[int, int, int, int]]:
    """``(mask, step, first, end)``: a document that fails the filters of the bits
    of ``mask`` is removed at ``step`` (from 1) by the orders ``first`` to ``end - 1``."""
    found = []
    for mask in range(1, 1 << count):
        failed = [k for k in range(count) if mask >> k & 1]
        passed = [k for k in range(count) if not mask >> k & 1]
        for step in range(1, len(passed) + 2):
            width = factorial(count - step)
            starts = sorted(lehmer_rank((*begin, k), count) for begin in permutations(passed, step - 1) for k in failed)
            ends = [rank + width for rank in starts]
            firsts = [rank for rank in starts if rank not in set(ends)]
            lasts = [rank for rank in ends if rank not in set(starts)]
            found += [(mask, step, first, end) for first, end in zip(firsts, lasts, strict=True)]
    return found


def text_mask(words: Column, text: Column) -> Column:
    """Bits of the filters A to D that a text with these words fails."""
    failures = [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(failures)), F.lit(0))


def count_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` and ``mask``: all, those labelled good, and those
    labelled toxic.

    Repeats of a text are found without joining its copies: every row is counted
    as a repeat first, and then the first row of each text is moved.  That is the
    row with the smallest id; a null id comes last, and of rows with the same id
    and text one is the first.
    """
    work = Workspace(docs.sparkSession, "filter-audit")
    text = F.coalesce("text", F.lit(""))
    spaced = F.translate(text, "\t\n\x0b\f\r", " " * 5)
    read = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        text.alias("text"),
        F.filter(F.split(spaced, " "), lambda word: word != "").alias("words"),
    )
    rows = read.select(
        "doc_id", "part", text_mask(F.col("words"), F.col("text")).alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest")
    )
    flags = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = work.save(rows.join(flags, "doc_id", "left").fillna(0, ["good", "toxic"]), "rows")

    kinds = ["part", "mask", "good", "toxic"]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *kinds)).alias("first")
    firsts = rows.groupBy("digest").agg(first).groupBy(*[F.col(f"first.{name}") for name in kinds]).count()
    every = rows.groupBy(*kinds).count()
    repeated = F.col("mask").bitwiseOR(F.lit(_LAST)).alias("mask")
    moved = (
        every.select("part", repeated, "good", "toxic", "count")
        .union(firsts.select("part", repeated, "good", "toxic", -F.col("count")))
        .union(firsts.select(*kinds, "count"))
    )
    return moved.groupBy("part", "mask").agg(
        F.sum("count").alias("docs"),
        F.sum(F.col("count") * F.col("good")).alias("good"),
        F.sum(F.col("count") * F.col("toxic")).alias("toxic"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, per source.

    One row for each ``part`` (a value of ``source``; null counts as the empty
    string), ``filter_order`` and ``step``, which applies that letter of the
    order.  It counts documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail the filter, but were removed before), ``unique_fails``
    (fail this filter only), ``good_lost`` and ``toxic_lost`` (removed, with that
    label), and ``shapley``, all that the filter removes over all orders.

    A null text counts as empty, documents without labels as neither good nor
    toxic; of several labels of one id, 1 wins.  An empty table gives no rows.
    """
    count, spark = len(LETTERS), docs.sparkSession
    masks = Workspace(spark, "filter-masks").save(count_masks(docs, labels), "masks")
    intervals = spark.createDataFrame(removal_intervals(count), "mask int, step int, first int, end int")

    ends = F.explode(F.map_from_arrays(F.array("first", "end"), F.array(F.lit(1), F.lit(-1)))).alias("rank", "sign")
    changes = masks.join(F.broadcast(intervals), "mask").select("part", "step", ends, *MEASURES)
    changes = changes.select("part", "step", "rank", *[(F.col("sign") * F.col(one)).alias(one) for one in MEASURES])
    ranks = F.explode(F.sequence(F.lit(0), F.lit(factorial(count) - 1))).alias("rank")
    steps = F.explode(F.sequence(F.lit(1), F.lit(count))).alias("step")
    grid = masks.select("part").distinct().select("part", ranks).select("part", steps, "rank", *[F.lit(0).alias(one) for one in MEASURES])
    deltas = changes.union(grid).groupBy("part", "step", "rank").agg(*[F.sum(one).alias(one) for one in MEASURES])
    so_far = Window.partitionBy("part", "step").orderBy("rank")
    removed = deltas.select("part", "step", "rank", *[F.sum(one).over(so_far).alias(one) for one in MEASURES])
    removed = removed.where(F.col("rank") < factorial(count))

    fails = [F.sum(F.when(F.col("mask").bitwiseAND(F.lit(1 << k)) != 0, F.col("docs")).otherwise(0)) for k in range(count)]
    alone = [F.sum(F.when(F.col("mask") == 1 << k, F.col("docs")).otherwise(0)) for k in range(count)]
    totals = masks.groupBy("part").agg(F.sum("docs").alias("all"), F.array(*fails).alias("fails"), F.array(*alone).alias("alone"))

    orders = F.array(*[F.lit("".join(one)) for one in permutations(LETTERS)])
    earlier = Window.partitionBy("part", "rank").orderBy("step")
    placed = (
        removed.join(totals, "part")
        .withColumn("filter_order", F.get(orders, F.col("rank")))
        .withColumn("letter", F.substring("filter_order", F.col("step"), F.lit(1)))
        .withColumn("place", F.instr(F.lit(LETTERS), F.col("letter")) - 1)
    )
    return placed.select(
        "part",
        "filter_order",
        "step",
        (F.col("all") - F.sum("docs").over(earlier)).alias("kept"),
        F.col("docs").alias("removed"),
        (F.get("fails", F.col("place")) - F.col("docs")).alias("redundant"),
        F.get("alone", F.col("place")).alias("unique_fails"),
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("docs").over(Window.partitionBy("part", "letter")).alias("shapley"),
    )
