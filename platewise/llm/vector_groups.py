"""Groups of nearly equal embeddings.

Spherical k-means learns cell centres from a sample.  Every vector lives in its
nearest cell and also visits each cell whose border is within half the angle of
a link.  The way from a vector to a linked one crosses the border between their
cells, so one of the two is that close to it and visits the other's cell: no
link is missed.  Within a cell, those that live there are compared with all that
are present, by matrix products.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.blocks import map_groups, smallest_reachable
from platewise.llm.components import connected_components, smallest_ids
from platewise.llm.storage import Workspace


#: Vectors that are compared with centres, or with those of a cell, at a time.
SLICE = 1_000

#: A class with more than this part of all rows is common; so there are fewer.
COMMON = 1_000


@dataclass(frozen=True)
class VectorSettings:
    """Vectors with a cosine of at least ``cosine`` are linked.  About ``block``
    vectors live in each cell, or more if there would be over ``max_cells``
    cells; their centres are fitted on up to ``sample`` vectors."""

    cosine: float = 0.9
    sample: int = 20_000
    max_cells: int = 4_096
    rounds: int = 8
    block: int = 2_000


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors, by cosine."""
    centres = vectors[np.random.default_rng(0).choice(len(vectors), cells, replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        found, starts = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(vectors[order], starts)
        lengths = np.linalg.norm(sums, axis=1)
        usable = lengths > 0
        centres[found[usable]] = sums[usable] / lengths[usable, None]
    return centres


def _unit(vectors: pa.Array) -> np.ndarray:
    """Unit vectors, in double precision, of lists of equal length."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    # Scaling by the largest component first keeps squares of extreme values finite.
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _fit_centres(classes: DataFrame, count: int, settings: VectorSettings) -> np.ndarray:
    # A first choice by hash keeps most vectors from being sent anywhere.
    drawn = classes.where((F.xxhash64("class") / 2.0**64 + 0.5) * count <= 2 * settings.sample)
    sample = drawn.select("class", "embedding").orderBy("class").limit(settings.sample).toArrow()["embedding"]
    lengths = [len(one) for one in sample]
    width = Counter(lengths).most_common(1)[0][0]
    usable = pa.array([one.as_py() for one, n in zip(sample, lengths, strict=True) if n == width])
    vectors = _unit(usable)
    cells = min(math.ceil(count / settings.block), settings.max_cells, len(vectors))
    return spherical_kmeans(vectors, cells, settings.rounds)


def _presence(vectors: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The cell in which each unit vector lives, and a table of vectors by cells
    that is true where a vector lives or visits."""
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres[home] @ centres.T, 0))
    # Divided by ``apart``, this is the sine of the angle to the border.
    inside = near[np.arange(len(near)), home][:, None] - near
    return home, inside <= math.sqrt((1 - cosine) / 2) * apart + 1e-7


def _assign(classes: DataFrame, centres: np.ndarray, cosine: float) -> DataFrame:
    """``classes`` with ``home``, the cell in which a vector lives, and ``cells``,
    all in which it is present.  Vectors of another length than the centres have
    one cell per length, below zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(start, SLICE) for whole in batches for start in range(0, len(whole), SLICE)):
            lengths = batch["embedding"].value_lengths().to_numpy()
            for width in np.unique(lengths):
                rows = batch.take(pa.array(np.flatnonzero(lengths == width)))
                if width == centres.shape[1]:
                    home, present = _presence(_unit(rows["embedding"]), centres, cosine)
                    ends, cells = np.cumsum(present.sum(axis=1)), np.nonzero(present)[1]
                else:
                    home = cells = np.full(len(rows), -width)
                    ends = np.arange(1, len(rows) + 1)
                lists = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), cells.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*[rows[name] for name in ("class", "copies", "embedding")], pa.array(home.astype(np.int32)), lists],
                    ["class", "copies", "embedding", "home", "cells"],
                )

    schema = f"class string, copies long, embedding {classes.schema['embedding'].dataType.simpleString()}, home int, cells array<int>"
    return classes.select("class", "copies", "embedding").mapInArrow(run, schema)


def _meetings(assigned: DataFrame, block: int) -> DataFrame:
    """Rows dealt to a ``group`` for each cell.  All that are present meet those
    that live there, who have ``lives`` set.  Both are cut into blocks, so that
    no group holds much over ``2 * block`` of these and ``4 * block`` of those."""
    present = assigned.withColumn("cell", F.explode("cells"))
    sizes = present.groupBy("cell").agg(
        F.ceil(F.count_if(F.col("home") == F.col("cell")) / (2 * block)).cast("int").alias("living"),
        F.ceil(F.count("*") / (4 * block)).cast("int").alias("meeting"),
    )
    both = F.when(F.col("home") == F.col("cell"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))
    roles = present.join(F.broadcast(sizes.where("living > 0")), "cell").withColumn("lives", F.explode(both))

    def dealt(blocks: str, own: Column) -> Column:
        """The vector's own block on one side, and all blocks of the other."""
        every = F.sequence(F.lit(0), F.col(blocks) - 1)
        return F.when(own, F.array(F.pmod(F.xxhash64("class", F.lit(7)), blocks).cast("int"))).otherwise(every)

    dealt_out = roles.withColumn("_living", F.explode(dealt("living", F.col("lives")))).withColumn(
        "_meeting", F.explode(dealt("meeting", ~F.col("lives")))
    )
    return dealt_out.select(
        F.xxhash64("cell", "_living", "_meeting").alias("group"),
        *["lives", "class", "copies", "embedding", "home"],
        F.when(F.col("lives"), F.col("cells")).alias("cells"),
    )


def _compare(cosine: float):
    """Links within one group: per vector, one class that it reaches in
    the group and the number of rows linked with it that count here."""

    def run(group: pa.Table) -> pa.Table | None:
        lives = group["lives"].to_numpy()
        living, meeting = np.flatnonzero(lives), np.flatnonzero(~lives)
        if not len(living) or not len(meeting):
            return None
        vectors, copies = _unit(group["embedding"].combine_chunks()), group["copies"].to_numpy()
        names, node = np.unique(np.array(group["class"].to_pylist()), return_inverse=True)
        homes, home = np.unique(group["home"].to_numpy(), return_inverse=True)
        # Which of the homes of this group each vector that lives here visits.
        lists = group["cells"].combine_chunks()
        owner, cell = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy()
        known = np.isin(cell, homes)
        visits = np.zeros((len(group), len(homes)), dtype=bool)
        visits[owner[known], np.searchsorted(homes, cell[known])] = True

        links, stars = np.zeros(len(names)), []
        for start in range(0, len(meeting), SLICE):
            some = meeting[start : start + SLICE]
            left, right = np.nonzero(vectors[some] @ vectors[living].T >= cosine)
            left, right = some[left], living[right]
            others = node[left] != node[right]
            left, right = left[others], right[others]
            # A pair may meet in the homes of both.  Each vector counts its links
            # at home, and those with vectors that do not come there elsewhere.
            links += np.bincount(node[right], copies[left], len(names))
            away = ~visits[right, home[left]]
            links += np.bincount(node[left[away]], copies[right[away]], len(names))
            touched = np.unique(node[np.concatenate([left, right])])
            stars.append((touched, smallest_reachable(len(names), node[left], node[right])[touched]))
        linked, centres = (np.concatenate(ends) for ends in zip(*stars, strict=True))
        roots = smallest_reachable(len(names), linked, centres)
        linked = np.unique(linked)
        return pa.table({"a": names[linked], "b": names[roots[linked]], "links": links[linked].astype(np.int64)})

    return run


def _labelled(members: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``members`` with the ``labels`` of their class.  Those of common classes are
    broadcast, so that neither many equal vectors nor many unusable ones, which
    have no class, come together in one task."""
    common = F.broadcast(labels.where(F.col("copies") * COMMON > rows))
    found = members.join(common, "class", "left").where("class is null or copies is not null")
    others = members.where("class is not null").join(common, "class", "left_anti")
    return found.unionByName(others.join(labels, "class"))


def group_vectors(vectors: DataFrame, settings: VectorSettings = VectorSettings()) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest id reachable) and ``kept``, true
    for the representative of each group.

    Equal vectors are compared once and counted as linked with each other.  A
    vector that is null, empty or zero, or has a null or non-finite component,
    is linked with nothing, and so are vectors of different lengths.  Ids may
    repeat or be null; a null id counts only where its group has no other.
    """
    work = Workspace(vectors.sparkSession, "vector-groups")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    name = F.concat_ws("-", F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    rows = vectors.select("vec_id", "embedding", F.when(usable, name).alias("class"))
    members = work.save(rows.select("vec_id", "class"), "members")
    classes = (
        rows.where("class is not null")
        .groupBy("class")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    )
    classes = work.save(classes, "classes")
    count = classes.count()
    if count:
        assigned = work.save(_assign(classes, _fit_centres(classes, count, settings), settings.cosine), "assigned")
        links = work.save(map_groups(_meetings(assigned, settings.block), _compare(settings.cosine), "a string, b string, links long"), "links")
    else:
        links = vectors.sparkSession.createDataFrame([], "a string, b string, links long")
    labels = smallest_ids(classes, connected_components(links.select("a", "b"), work))
    degrees = links.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    labels = labels.join(classes.select("class", "copies"), "class").join(degrees, "class", "left")
    labels = work.save(labels, "labels")
    component = F.when(F.col("class").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return _labelled(members, labels, members.count()).select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
