"""Groups of linked rows, found on the cluster.

Links are reduced to stars around the smallest node of each group by
alternating two steps: every link moves from its smaller end to that node's own
smallest neighbour, then all smaller neighbours of a node are tied to the
smallest of them.  Links are kept as pairs of rows, so neither a group nor the
list of links is ever in one place, and the centre of a large group, on which
most links end, is split by the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.storage import Workspace, splittable

#: Neighbours of a node that are tied in one go, and most nodes that have more.
PART = 1_000
HEAVY_NODES = 100_000


def gather_links(links: DataFrame, work: Workspace, label: str, steps: int | None = None) -> DataFrame:
    """``(high, low)``: links that connect the same nodes as ``links(a, b)``, moved
    to the smallest node of each group.

    A node with very many smaller neighbours has them tied part by part, and the
    parts' smallest ones in the next step.  After a given number of ``steps`` a
    group may still have several centres."""
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    stars = work.save(links.select(high, low).where("high <> low").distinct(), f"{label}-0")
    step, before = 0, None
    while step != steps and (now := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != before and now[0]:
        step, before = step + 1, now
        # At most HEAVY_NODES nodes can have more neighbours than this.
        limit = max(PART, now[0] // HEAVY_NODES + 1)
        parts = F.ceil(F.count("*") / limit).alias("parts")
        heavy = F.broadcast(stars.groupBy("high").agg(parts).where("parts > 1"))
        smallest = stars.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("next"))
        moved = stars.join(splittable(smallest), "low", "left").select("high", F.coalesce("next", "low").alias("low"))
        part = F.pmod(F.xxhash64("low"), F.coalesce("parts", F.lit(1)))
        moved = moved.join(heavy, "high", "left").withColumn("part", part)
        least = F.min("low").over(Window.partitionBy("high", "part"))
        tied = moved.withColumn("least", least).select(
            F.explode(F.array(F.struct("high", "least"), F.struct(F.col("low").alias("high"), "least"))).alias("link")
        )
        tied = tied.select("link.high", F.col("link.least").alias("low")).where("high <> low").distinct()
        stars = work.save(tied, f"{label}-{step}")
        work.drop(f"{label}-{step - 1}")
    return stars


def connected_components(links: DataFrame, work: Workspace, label: str = "components") -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the
    smallest node that can be reached.  Nodes without links are absent."""
    stars = gather_links(links, work, label)
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("root")).union(roots)


def smallest_ids(classes: DataFrame, components: DataFrame) -> DataFrame:
    """``(class, component_id)``: per class of equal rows, the smallest id of
    all classes in its component.  ``classes`` has ``class`` and ``first_id``."""
    linked = components.withColumnRenamed("node", "class").join(classes, "class")
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = linked.join(splittable(lowest), "root").select("class", "component_id")
    return classes.join(found, "class", "left").select(
        "class", F.coalesce("component_id", "first_id").alias("component_id")
    )
