"""Near-duplicate embeddings by a traversal of two cover trees at once.

Vectors are scaled to length 1, where a cosine bound is a distance bound. A
cover tree holds them in nested levels of halving radii: every node covers its
points within its radius, and its children do so within half of it. Two trees
are compared from the top; a pair of nodes whose centers lie further apart than
both covering radii and the bound together cannot hold a link and is dropped
with all that is below it. What remains at the bottom are all links, exactly.

The top of the tree is spread over the cluster: a bounded sample gives the
first centers, every vector goes to its nearest, and full cells are cut into
blocks, so one crowded region is many tasks. Equal vectors are compared once.
Only link counts and the links that hold a group together leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from follownet.operators.components import connected_components
from follownet.sources.staging import staged, table

#: Cosine from which two vectors are linked.
THRESHOLD = 0.95

#: First centers, at most, and nodes of one tree that are compared at once.
CENTERS, TILE = 128, 64

#: Blocks that all vectors are cut into, and the least and most vectors in one. A block is sent to
#: every block near it, so more blocks would only move more data.
BLOCKS, SMALLEST_BLOCK, LARGEST_BLOCK = 8, 2048, 131_072

#: Rounding that a bound on distances has to allow for.
_SLACK = 1e-7


def distance(cosine: np.ndarray | float) -> np.ndarray | float:
    """The distance of unit vectors with this cosine."""
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * cosine))


def unit(vectors: list | np.ndarray) -> np.ndarray:
    rows = np.asarray([*vectors]).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def nodes(vectors: np.ndarray, points: np.ndarray, radius: float) -> list[tuple[np.ndarray, float]]:
    """Covers ``points`` by centers more than ``radius`` apart.

    A node is its points, the center first, and the radius that covers them.
    """
    if len(points) == 1:
        return [(points, 0.0)]
    left, found = np.ones(len(points), bool), []
    for start in range(0, len(points), 256):
        ahead = vectors[points[start : start + 256]] @ vectors[points].T
        for i in np.flatnonzero(left[start : start + 256]):
            if left[start + i]:
                near = left & (ahead[i] >= 1 - radius * radius / 2)
                near[start + i] = False
                members = np.flatnonzero(near)
                found.append((points[np.r_[start + i, members]], float(distance(ahead[i][members].min(initial=1.0)))))
                left[members] = left[start + i] = False
    return found


@dataclass
class CoverTree:
    """The levels of a cover tree from the top, and its points in the order of the leaves.

    A node has the place of its center among the points, the radius that covers
    all below it, and the place of its first child in the next level. The
    children of the last level are the points.
    """

    vectors: np.ndarray
    centers: list[np.ndarray]
    radii: list[np.ndarray]
    first: list[np.ndarray]

    def below(self, level: int, found: np.ndarray) -> np.ndarray:
        """The children of the nodes ``found``."""
        starts, sizes = self.first[level][found], np.diff(self.first[level])[found]
        return np.repeat(starts - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())


def cover_tree(vectors: np.ndarray, bound: float) -> tuple[np.ndarray, CoverTree]:
    """A tree over unit ``vectors`` and the order in which it holds them.

    The radii are halved down to half the distance of a link; below that, no
    node could be told from its neighbours.
    """
    groups, levels, radius = [np.arange(len(vectors))], [], 1.0
    while radius > distance(bound) / 2:
        split = [nodes(vectors, points, radius) for points in groups]
        levels.append((np.cumsum([0, *map(len, split)]), [r for found in split for _, r in found]))
        groups = [points for found in split for points, _ in found]
        radius /= 2
    # Each node's center is the first of its points, and so the first leaf below it.
    order, starts = np.concatenate(groups), np.cumsum([0, *map(len, groups)])
    first = [f for f, _ in levels[1:]] + [starts]
    centers = [starts[:-1]]
    for children in reversed(first[:-1]):
        centers.append(centers[-1][children[:-1]])
    return order, CoverTree(vectors[order], centers[::-1], [np.array(r) for _, r in levels], first)


def linked_points(
    a: CoverTree, b: CoverTree, bound: float, level: int = 0, rows: np.ndarray | None = None, columns: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Points of either tree and which of them are linked, from all node pairs that are near enough.

    Both trees are descended at once, some nodes of the one against all of the
    other that are still near any of them.
    """
    bottom = level == len(a.centers)
    if rows is None:
        rows, columns = np.arange(len(a.centers[0])), np.arange(len(b.centers[0]))
    centers = b.vectors[columns if bottom else b.centers[level][columns]].T
    for start in range(0, len(rows), TILE):
        tile = rows[start : start + TILE]
        cosines = a.vectors[tile if bottom else a.centers[level][tile]] @ centers
        if bottom:
            near = cosines >= bound
            if a is b:
                near &= tile[:, None] != columns[None, :]
        else:
            apart = a.radii[level][tile][:, None] + (b.radii[level][columns] + distance(bound) + _SLACK)
            near = cosines >= 1 - apart * apart / 2
        in_a, in_b = near.any(1), near.any(0)
        if bottom and in_a.any():
            yield tile[in_a], columns[in_b], near[np.ix_(in_a, in_b)]
        elif in_a.any():
            below = a.below(level, tile[in_a]), b.below(level, columns[in_b])
            yield from linked_points(a, b, bound, level + 1, *below)


def holding(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of links that connect whatever ``linked`` connects."""
    if linked.sum() <= sum(linked.shape):
        return np.nonzero(linked)
    rows, columns, free_rows, free_columns = [], [], linked.any(1), np.ones(linked.shape[1], bool)
    while free_rows.any():
        latest = np.array([free_rows.argmax()])
        free_rows[latest] = False
        while len(latest):
            reached = linked[latest] & free_columns
            new = np.flatnonzero(reached.any(0))
            rows.append(latest[reached[:, new].argmax(0)])
            columns.append(new)
            free_columns[new] = False
            back = linked[:, new] & free_rows[:, None]
            latest = np.flatnonzero(back.any(1))
            rows.append(latest)
            columns.append(new[back[latest].argmax(1)] if len(new) else latest)
            free_rows[latest] = False
    return np.concatenate(rows), np.concatenate(columns)


def _packed_block(rows: pd.DataFrame, bound: float) -> pd.DataFrame:
    """One row for a block: its tree, and the ids and copies of its vectors."""
    order, tree = cover_tree(unit(list(rows["embedding"])), bound)
    return pd.DataFrame(
        {
            "block": rows["block"].iloc[:1],
            "size": rows["size"].iloc[:1],
            "ids": [rows["id"].to_numpy()[order]],
            "copies": [rows["copies"].to_numpy()[order]],
            "vectors": [np.array([*rows["embedding"].iloc[order]]).tobytes()],
            "centers": [tree.centers],
            "radii": [tree.radii],
            "first": [tree.first],
        }
    )


def compare_blocks(blocks: pd.DataFrame, bound: float, kind: type = np.float32) -> Iterator[pd.DataFrame]:
    """Links between one or two blocks: ``a, b`` for those that hold groups together, ``a, n`` for counts.

    All vectors have the same length. ``kind`` is the type of a vector's components.
    """
    sides = []
    for row in blocks.itertuples():
        vectors = unit(np.frombuffer(row.vectors, kind).reshape(len(row.ids), -1))
        tree = CoverTree(vectors, list(row.centers), list(row.radii), list(row.first))
        sides.append((np.asarray(row.ids), np.asarray(row.copies), tree, np.zeros(len(row.ids), np.int64)))
    (ids_a, copies_a, a, count_a), (ids_b, copies_b, b, count_b) = sides[0], sides[-1]
    for in_a, in_b, linked in linked_points(a, b, bound):
        count_a[in_a] += linked @ copies_b[in_b]
        if a is not b:
            count_b[in_b] += copies_a[in_a] @ linked
        row, column = holding(linked)
        yield pd.DataFrame({"a": ids_a[in_a[row]], "b": ids_b[in_b[column]], "n": 0})
    for ids, _, _, count in sides:
        yield pd.DataFrame({"a": ids[count > 0], "b": ids[count > 0], "n": count[count > 0]})


def _blocks(vectors: DataFrame, bound: float) -> tuple[DataFrame, DataFrame]:
    """Distinct vectors in blocks, one row for each length in a block, and the pairs of blocks that can hold links."""
    spark = vectors.sparkSession
    sample = vectors.orderBy(F.xxhash64("embedding"), "embedding").limit(CENTERS).select("embedding").toPandas()
    by_size = {n: unit(list(rows)) for n, rows in sample["embedding"].groupby(sample["embedding"].map(len))}
    first = dict(zip(by_size, np.cumsum([0, *map(len, by_size.values())])))

    @F.pandas_udf("cell int, apart double")
    def nearest(embeddings: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"cell": -1, "apart": 0.0}, index=embeddings.index)
        for n, rows in embeddings.groupby(embeddings.map(len)):
            if n in by_size:
                cosines = unit(list(rows)) @ by_size[n].T
                found.loc[rows.index, "cell"] = cosines.argmax(1) + first[n]
                found.loc[rows.index, "apart"] = distance(cosines.max(1))
        return found

    placed = vectors.withColumn("_at", nearest("embedding")).select("*", "_at.cell", "_at.apart").drop("_at")
    placed = staged(placed, "embeddings")
    cells = placed.groupBy("cell").agg(F.max("apart").alias("radius"), F.count(F.lit(1)).alias("n")).collect()
    cells.sort(key=lambda c: c["cell"])

    # Small cells share a block, large ones have several.
    block_size = min(max(sum(c["n"] for c in cells) // BLOCKS, SMALLEST_BLOCK), LARGEST_BLOCK)
    groups, filled = [[]], 0
    for cell in cells:
        if filled and filled + cell["n"] > block_size:
            groups.append([])
            filled = 0
        groups[-1].append(cell)
        filled += cell["n"]
    shares = [max(1, -(-sum(c["n"] for c in group) // block_size)) for group in groups]
    firsts = np.cumsum([0, *shares])
    centers = [(n, v) for n, rows in by_size.items() for v in rows]

    def near(a, b) -> bool:
        if -1 in (a["cell"], b["cell"]):
            return True
        (n, u), (m, v) = centers[a["cell"]], centers[b["cell"]]
        return n == m and distance(float(u @ v)) <= a["radius"] + b["radius"] + distance(bound) + _SLACK

    where = [(c["cell"], g, int(firsts[g]), shares[g]) for g, group in enumerate(groups) for c in group]
    where = spark.createDataFrame(where, "cell int, region int, first int, shares int")
    together = [
        (i, j) for i, a in enumerate(groups) for j, b in enumerate(groups[i:], i) if any(near(x, y) for x in a for y in b)
    ]
    together = spark.createDataFrame(together, "region int, other int")

    block = F.col("first") + F.pmod(F.xxhash64("id"), F.col("shares")).cast("int")
    parts = placed.join(F.broadcast(where), "cell").withColumn("block", block)

    size = F.size("embedding")
    blocks = parts.withColumn("size", size).select("block", "size", "id", "copies", "embedding")
    blocks = blocks.groupBy("block", "size").applyInPandas(
        lambda rows: _packed_block(rows, bound),
        "block int, size int, ids array<long>, copies array<long>, vectors binary, "
        "centers array<array<long>>, radii array<array<double>>, first array<array<long>>",
    )
    members = where.select("region", F.explode(F.expr("sequence(first, first + shares - 1)")).alias("block")).distinct()
    pairs = (
        together.join(members, "region")
        .join(members.select(F.col("region").alias("other"), F.col("block").alias("with")), "other")
        .where("block <= with")
        .select("block", "with")
    )
    return staged(blocks, "embeddings"), pairs


def link_vectors(vectors: DataFrame, bound: float = THRESHOLD) -> DataFrame:
    """Links between distinct vectors ``id, copies, embedding``: ``a, b, n``.

    A row with ``n`` 0 is a link. The others have ``a = b`` and are parts of the
    number of vectors that ``a`` is linked to, with their copies.
    """
    blocks, pairs = _blocks(vectors, bound)
    kind = np.float32 if vectors.schema["embedding"].dataType.elementType == T.FloatType() else np.float64
    sides = pairs.select("block", "with", F.explode(F.array_distinct(F.array("block", "with"))).alias("side"))
    gathered = blocks.withColumnRenamed("block", "side").join(sides, "side")

    def compared(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # Of two blocks, only one may hold vectors of this length.
        alone = key[0] != key[1] and len(rows) == 1
        found = [] if alone else list(compare_blocks(rows, bound, kind))
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")

    return gathered.groupBy("block", "with", "size").applyInPandas(compared, "a long, b long, n long")


def _comparable(embedding: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite components, and not all zeros."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def group_embeddings(embeddings: DataFrame, bound: float = THRESHOLD) -> DataFrame:
    """Adds ``n_links, component_id, kept`` to rows with ``vec_id`` and ``embedding``.

    Vectors whose cosine is ``bound`` or more are linked. ``n_links`` counts
    the other vectors linked directly, ``component_id`` is the smallest
    ``vec_id`` that links lead to, and ``kept`` says that it is the row's own.
    Vectors that are null or zero, or hold null or non-finite components, and
    rows without a ``vec_id`` have no links. Vectors of different lengths have
    none between them.
    """
    columns = [c for c in embeddings.columns if c not in ("n_links", "component_id", "kept")]
    usable = embeddings.where(F.col("vec_id").isNotNull() & _comparable(F.col("embedding")))
    distinct = staged(
        usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "embeddings"
    )
    links = staged(link_vectors(distinct, bound), "embeddings")
    counts = links.where("n > 0").groupBy("a").agg(F.sum("n").alias("n"))
    components = connected_components(links.where("n = 0").select("a", "b"))
    found = (
        distinct.join(counts, F.col("id") == F.col("a"), "left")
        .join(components, F.col("id") == F.col("node"), "left")
        .select(
            F.col("embedding").alias("_embedding"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("_links"),
            F.coalesce("component", "id").alias("_component"),
        )
    )
    linked = F.col("vec_id").isNotNull() & (F.col("embedding") == F.col("_embedding"))
    component = F.coalesce("_component", "vec_id")
    return embeddings.join(found, linked, "left").select(
        *columns,
        F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
        component.cast("long").alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all ``embeddings`` at a cosine of 0.95."""
    return group_embeddings(table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
