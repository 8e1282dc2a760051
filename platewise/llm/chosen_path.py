"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles, sketched by minwise hashes.  In each
of several independent trees, documents branch by the value of a few hash
positions that the path so far selects: similar documents tend to take the same
branches.  Nodes that are still large branch again, within one task's memory if
they fit it; the others are compared exhaustively by sketch, and promising pairs
are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.blocks import map_groups, outsider_blocks, single_blocks, smallest_reachable
from platewise.llm.components import connected_components, gather_links, smallest_ids
from platewise.llm.storage import ROW_KEYS, Workspace, retain, row_keys, splittable
from platewise.llm.wordhash import U64, mix, shingle_set


@dataclass(frozen=True)
class JoinSettings:
    """Documents are linked if their sets of shingles of ``words`` words share
    ``percent`` of their union.

    A pair at the threshold takes the same branch with a probability of 0.8 or
    so, so ``trees`` trees miss it with less than 1 in 10,000 at one level and
    1 in 100 at three.  Nodes of up to ``leaf`` sets are compared; after
    ``levels`` levels larger ones are too, block by block.  Pairs whose sketches
    of ``hashes`` positions agree in less than ``promising`` (four standard
    errors below the threshold, which loses 1 in 30,000) are not looked at further.
    """

    words: int = 5
    percent: int = 80
    trees: int = 8
    levels: int = 6
    leaf: int = 200
    hashes: int = 64
    fine_hashes: int = 256

    @property
    def room(self) -> int:
        """Most sets of a node that branches in one task (with fine sketches, about
        1 KB a set)."""
        return 25 * self.leaf

    def promising(self, hashes: int) -> float:
        """Four standard errors below the threshold, for sketches this long."""
        share = self.percent / 100
        return share - 4 * (share * (1 - share) / hashes) ** 0.5


def sketch(shingles: np.ndarray, hashes: int) -> np.ndarray:
    """Smallest value of the set under each of ``hashes`` hash functions."""
    factors = (mix(np.arange(1, hashes + 1, dtype=U64)) >> U64(32)).astype(np.uint32) | np.uint32(1)
    short = (shingles >> U64(32)).astype(np.uint32)
    least = np.full(hashes, 2**32 - 1, np.uint32)
    for k in range(0, len(short), 2048):
        np.minimum(least, (short[k : k + 2048, None] * factors).min(axis=0), out=least)
    return least


def _describe(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Per document: size of its set, a digest of the set, and its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, sketches = [], [], []
            for text in batch["text"]:
                found = shingle_set(text.as_py(), settings.words)
                sizes.append(len(found))
                classes.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                sketches.append(sketch(found, settings.hashes).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch[name] for name in ("doc_id", *ROW_KEYS)],
                    pa.array(sizes, pa.int64()),
                    pa.array(classes, pa.binary()),
                    pa.array(sketches, pa.binary()),
                ],
                ["doc_id", *ROW_KEYS, "n_shingles", "class", "sketch"],
            )

    rows = docs.select("doc_id", *row_keys(), "text")
    schema = rows.drop("text").schema.add("n_shingles", "long").add("class", "binary").add("sketch", "binary")
    return rows.mapInArrow(run, schema)


def _sketches(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The sketches of ``rows``, one per line."""
    return np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint32).reshape(len(rows), -1)


def _branches(nodes: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and names of the child nodes.  A node's own name selects one hash
    position, and in a quarter of the nodes a second one."""
    rows, hashes = np.arange(len(nodes)), sketches.shape[1]
    choice = mix(nodes)
    first = choice % U64(hashes)
    second = (first + U64(1) + (choice >> U64(44)) % U64(hashes - 1)) % U64(hashes)
    also = rows[(choice >> U64(40)) % U64(4) == 0]
    rows, places = np.concatenate([rows, also]), np.concatenate([first, second[also]])
    values = sketches[rows, places.astype(np.int64)].astype(U64)
    return rows, mix(nodes[rows] * U64(0x9E3779B97F4A7C15) + (places << U64(32)) + values)


def _first_level(classes: DataFrame, settings: JoinSettings) -> DataFrame:
    """``(node, class, size)`` of the nodes below the trees' roots that hold two
    sets or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            sketches = _sketches(batch)
            for k in range(settings.trees):
                rows, children = _branches(np.full(len(batch), mix(U64(k + 1))), sketches)
                yield pa.RecordBatch.from_arrays(
                    [batch["class"].take(pa.array(rows)), pa.array(children.view(np.int64))], ["class", "node"]
                )

    level = classes.select("class", "sketch").mapInArrow(run, "class binary, node long")
    sizes = level.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    return level.join(splittable(sizes), "node")


def _descend(members: DataFrame) -> DataFrame:
    """``members`` in the nodes that lie ``steps`` levels below their ``node``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            sketches, steps = _sketches(batch), batch["steps"].to_numpy()
            rows, nodes = np.arange(len(batch)), batch["node"].to_numpy().view(U64)
            for step in range(int(steps.max())):
                on = steps[rows] > step
                chosen, children = _branches(nodes[on], sketches[rows[on]])
                rows = np.concatenate([rows[~on], rows[on][chosen]])
                nodes = np.concatenate([nodes[~on], children])
            below = batch.take(pa.array(rows))
            yield below.set_column(below.schema.get_field_index("node"), "node", pa.array(nodes.view(np.int64)))

    return members.mapInArrow(run, members.schema)


def _leaves(members: DataFrame, classes: DataFrame, settings: JoinSettings, work: Workspace) -> DataFrame:
    """``(node, class, root, depth, size, main, outsiders)`` of the nodes to
    compare, given ``(node, class, root)`` of the first level.

    Sets with the same root are connected, so in each node only the ``outsiders``
    of its ``main`` root are open.  Nodes without any are dropped, and one with up
    to ``settings.leaf`` of them is compared, however large its main group is.
    Others are ready once one task has room for them.  Larger ones branch again, by
    as many levels at once as halving them to that size would take, and by more in
    each later pass, so that few passes reach the deepest one."""
    columns = ["node", "class", "root", "depth", "size", "main", "outsiders"]
    found, passes = None, 0
    members = members.withColumn("depth", F.lit(1))
    while True:
        passes += 1
        groups = members.groupBy("node", "root").agg(F.count("*").alias("count"))
        sizes = groups.groupBy("node").agg(F.sum("count").alias("size"), F.max(F.struct("count", "root")).alias("most"))
        outsiders = (F.col("size") - F.col("most.count")).alias("outsiders")
        sizes = sizes.select("node", "size", F.col("most.root").alias("main"), outsiders).where("outsiders > 0")
        level = work.save(members.join(splittable(sizes), "node"), f"level-{passes}")
        done = ~_is_crowded(settings) | (F.col("size") <= settings.room)
        leaves = level.where(done).select(columns)
        found = leaves if found is None else found.unionByName(leaves)
        large = level.where(~done)
        if large.isEmpty():
            return found
        if passes == 1:
            large = large.join(classes.select("class", "sketch"), "class")
        halvings = F.floor(F.log2(F.col("size") / settings.room)).cast("int")
        steps = F.least(F.greatest(halvings, F.lit(passes)), settings.levels - F.col("depth"))
        large = large.select("node", "class", "root", "sketch", "depth", steps.alias("steps"))
        members = _descend(large).withColumn("depth", F.col("depth") + F.col("steps")).drop("steps")


def _is_crowded(settings: JoinSettings) -> Column:
    """Nodes with too many outsiders to compare that can branch again."""
    return (F.col("outsiders") > settings.leaf) & (F.col("depth") < settings.levels)


def _agreement(sketches: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Share of equal sketch positions for all pairs of a group that are to be
    compared in it, elsewhere 0."""
    count, width = sketches.shape
    if count <= 32:
        alike = (sketches[:, None] == sketches).mean(axis=2)
    else:
        alike = np.zeros((count, count), np.float32)
        for column in sketches.T:
            alike += column[:, None] == column
        alike /= width
    np.fill_diagonal(alike, 0)
    if side[0] != 0:
        alike[side[:, None] == side] = 0
    return alike


def _nearest(settings: JoinSettings):
    """For each set with a promising partner: the first, by name, of the sets
    before it that look similar enough, or null."""

    def run(group: pa.Table) -> pa.Table | None:
        classes, sketches = np.array(group["class"].to_pylist(), dtype=object), _sketches(group)
        alike = _agreement(sketches, group["side"].to_numpy())
        active = np.flatnonzero((alike >= settings.promising(sketches.shape[1])).any(axis=1))
        if not len(active):
            return None
        partners = []
        for row in active:
            near = classes[alike[row] >= settings.percent / 100]
            first = min(near, default=None)
            partners.append(first if first is not None and first < classes[row] else None)
        return pa.table({"a": pa.array(classes[active], pa.binary()), "b": pa.array(partners, pa.binary())})

    return run


def _open_rows(sketches: np.ndarray, roots: np.ndarray, side: np.ndarray, settings: JoinSettings) -> np.ndarray:
    """The sets of a group that have a promising partner to which no confirmed
    links lead yet."""
    if (roots == roots[0]).all():
        return np.empty(0, np.int64)
    promising = _agreement(sketches, side) >= settings.promising(sketches.shape[1])
    return np.flatnonzero((promising & (roots[:, None] != roots)).any(axis=1))


def _undecided(settings: JoinSettings):
    """The open rows of a group, or of the groups below it if it is a crowded node."""

    def run(group: pa.Table) -> pa.Table:
        roots = np.unique(np.array(group["root"].to_pylist(), dtype=object), return_inverse=True)[1]
        names, side = group["group"].to_numpy(), group["side"].to_numpy()
        if group["crowded"][0].as_py():
            names, side, rows = _branch_here(group, roots, settings)
        else:
            rows = _open_rows(_sketches(group), roots, side, settings)
            names, side = names[rows], side[rows]
        return pa.table({"group": names, "side": side, "class": group["class"].take(pa.array(rows))})

    return run


def _branch_here(node: pa.Table, roots: np.ndarray, settings: JoinSettings) -> tuple[np.ndarray, ...]:
    """Names, sides and rows: the open rows of the groups below a crowded node.
    It takes the same paths here as larger ones do on the cluster."""
    sketches = _sketches(node)
    rows, nodes = np.arange(len(node)), node["node"].to_numpy().view(U64)
    found = [(np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int64))]
    for depth in range(node["depth"][0].as_py(), settings.levels + 1):
        order = np.argsort(nodes, kind="stable")
        rows, nodes = rows[order], nodes[order]
        crowded = np.zeros(len(rows), bool)
        edges = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1], [True]]))
        shared = np.flatnonzero(np.diff(edges) > 1)
        for start, end in zip(edges[shared], edges[shared + 1], strict=True):
            members = rows[start:end]
            outsiders = members[roots[members] != np.bincount(roots[members]).argmax()]
            if len(outsiders) > settings.leaf and depth < settings.levels:
                crowded[start:end] = True
                continue
            for place, (group, side) in enumerate(_blocks(members, outsiders, settings.leaf)):
                chosen = _open_rows(sketches[group], roots[group], side, settings)
                name = mix(nodes[start : start + 1] + U64(place)).view(np.int64)
                found.append((np.repeat(name, len(chosen)), side[chosen], group[chosen]))
        if not crowded.any():
            break
        chosen, children = _branches(nodes[crowded], sketches[rows[crowded], : settings.hashes])
        rows, nodes = rows[crowded][chosen], children
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _blocks(members: np.ndarray, outsiders: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of rows and their sides in which each outsider meets all members,
    as ``outsider_blocks`` deals them."""
    if len(members) <= limit:
        yield members, np.zeros(len(members), np.int32)
        return
    for i in range(0, len(outsiders), limit):
        for k in range(0, len(members), limit):
            one, two = outsiders[i : i + limit], members[k : k + limit]
            yield np.concatenate([one, two]), np.repeat(np.array([1, 2], np.int32), [len(one), len(two)])


def _shared_shingles(sets: list[np.ndarray], cells: int = 20_000_000) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, by products of incidence
    matrices with up to ``cells`` cells each."""
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(one) for one in sets])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared, width = np.zeros((len(sets), len(sets))), max(1, cells // len(sets))
    for start in range(0, int(column[-1]) + 1, width):
        low, high = np.searchsorted(column, [start, start + width])
        holds = np.zeros((len(sets), int(column[high - 1]) - start + 1), np.float32)
        holds[row[low:high], column[low:high] - start] = 1
        shared += holds @ holds.T
    return shared


def _exact_links(settings: JoinSettings):
    """Links within one group by full sets: each linked set with one to which
    the group's links lead."""

    def run(group: pa.Table) -> pa.Table | None:
        sets = [one.values.to_numpy() for one in group["shingles"]]
        sizes, side = np.array([len(one) for one in sets]), group["side"].to_numpy()
        shared = _shared_shingles(sets)
        linked = 100 * shared >= settings.percent * (sizes[:, None] + sizes - shared)
        if side[0] != 0:
            linked &= side[:, None] != side
        left, right = np.nonzero(np.triu(linked, 1))
        roots = smallest_reachable(len(sets), left, right)
        rows = np.flatnonzero(roots != np.arange(len(sets)))
        classes = group["class"]
        return pa.table({"a": classes.take(pa.array(rows)), "b": classes.take(pa.array(roots[rows]))})

    return run


def _full_sets(docs: DataFrame, classes: DataFrame, settings: JoinSettings) -> DataFrame:
    """``(class, shingles, sketch)`` of the named classes, from one document of
    each, with fine sketches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), settings.words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["class"],
                    pa.array([one.view(np.int64) for one in sets], pa.list_(pa.int64())),
                    pa.array([sketch(one, settings.fine_hashes).tobytes() for one in sets], pa.binary()),
                ],
                ["class", "shingles", "sketch"],
            )

    texts = retain(docs.select("doc_id", "text"), classes.select("class", *ROW_KEYS))
    return texts.select("class", "_doc.text").mapInArrow(run, "class binary, shingles array<long>, sketch binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` whose full sets share ``percent`` of their union."""
    first = sets.select(F.col("class").alias("a"), F.col("shingles").alias("one"))
    second = sets.select(F.col("class").alias("b"), F.col("shingles").alias("two"))
    shared = F.size(F.array_intersect("one", "two"))
    union = F.size("one") + F.size("two") - F.col("shared")
    joined = splittable(pairs).join(first, "a").join(second, "b").withColumn("shared", shared)
    return joined.where(100 * F.col("shared") >= percent * union).select("a", "b")


def group_near_copies(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id that links reach), ``kept`` and the row keys.  ``kept`` is true
    for the documents that bear the smallest id of their group.

    Equal sets are compared once, so a group of copies costs no more than one
    document.  Links are confirmed in two passes: first one per set and tree, then
    all promising pairs that the links of the first pass leave apart, so that a
    large group is joined without comparing all of its pairs.

    A text with fewer words than a shingle is one shingle; a null or empty text
    or one without words is linked with nothing.  A null id counts only where its
    group has no other.
    """
    work = Workspace(docs.sparkSession, "near-copies")
    rows = work.save(_describe(docs, settings), "rows")
    classes = work.save(rows.where("class is not null").dropDuplicates(["class"]), "classes")
    firsts = rows.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first_id"))

    sketches = classes.select("class", "sketch")
    members = work.save(_first_level(classes, settings), "members")
    blocks = single_blocks(members.join(sketches, "class"), "node", "size", "class", settings.leaf)
    near = work.save(map_groups(blocks, _nearest(settings), "a binary, b binary").distinct(), "near")
    crowded = members.where(F.col("size") > settings.leaf).select("class")
    active = near.select(F.col("a").alias("class")).union(crowded).distinct()
    sets = work.save(_full_sets(docs, classes.join(splittable(active), "class", "left_semi"), settings), "sets")
    # Groups of the first pass only save comparisons, so they need not be complete.
    links = gather_links(_confirmed(near.where("b is not null"), sets, settings.percent), work, "first-pass", steps=1)
    joined = links.groupBy(F.col("high").alias("class")).agg(F.min("low").alias("root"))
    rooted = sets.select("class").distinct().join(joined, "class", "left")
    rooted = members.select("node", "class").join(
        splittable(rooted.select("class", F.coalesce("root", "class").alias("root"))), "class"
    )
    rooted = work.save(rooted, "rooted")
    leaves = _leaves(rooted, classes, settings, work).join(sets.select("class", "sketch"), "class")
    leaves = leaves.withColumn("outside", F.col("root") != F.col("main")).withColumn("crowded", _is_crowded(settings))
    # Crowded nodes that are left fit one task, which branches them.
    limit = F.when(F.col("crowded"), settings.room).otherwise(settings.leaf)
    groups = outsider_blocks(leaves, "node", "class", limit)
    undecided = map_groups(groups, _undecided(settings), "group long, side int, class binary")
    late = undecided.join(sets.select("class", "shingles"), "class")
    links = links.toDF("a", "b").union(map_groups(late, _exact_links(settings), "a binary, b binary"))
    labels = smallest_ids(firsts, connected_components(links, work, "second-pass"))
    component = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.join(labels, "class", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
        *ROW_KEYS,
    )
