"""A follow graph made ready for operators that go over its edges in many rounds.

The edge list is read once and folded into one row for each pair of users, with
the number of its rows. From these come the users with their degrees, and the
edges as the rounds need them: in a grid of blocks by sender and by receiver
(:mod:`~follownet.operators.grid`), and sorted. With topic profiles, every edge also says in which topics its receiver is interested, as
one bit each, so ranks and recommendations go over the same edges.

Pairs and users are tables in the shared folder. Only the partitioned edges are
cached, since a cached table keeps its partitioning for every later join.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from follownet.operators import grid as grids
from follownet.operators.graph import vertex_degrees
from follownet.operators.grid import Grid
from follownet.operators.profiles import clean_profiles
from follownet.settings import INTEREST_THRESHOLD, TOPICS
from follownet.sources.staging import staged


@dataclass
class PreparedGraph:
    """Users and edges of a graph; ``topics`` and the topics' columns are there if it has profiles."""

    users: DataFrame  # user_id, out_rows, in_rows, buckets; games, movies, music, topics
    edges: DataFrame  # follower, block, followee, n; topics; a partition for each block, sorted by follower
    grid: Grid
    num_vertices: int
    num_dangling: int
    num_edge_rows: int

    def release(self) -> None:
        """Drop the cached edges."""
        self.edges.unpersist()


def topic_bits(of_topic) -> Column:
    """An integer with bit ``i`` set where ``of_topic(i, name)`` is true for the i-th topic."""
    bits = [F.when(of_topic(i, topic), F.lit(1 << i)).otherwise(F.lit(0)) for i, topic in enumerate(TOPICS)]
    return sum(bits[1:], bits[0])


def folded_edges(edges: DataFrame) -> DataFrame:
    """``follower, followee, n``: each pair of users once with its number of rows, kept in the shared folder."""
    return staged(edges.groupBy("follower", "followee").agg(F.count(F.lit(1)).alias("n")), "pairs")


def prepare_graph(
    edges: DataFrame,
    profiles: DataFrame | None = None,
    threshold: float = INTEREST_THRESHOLD,
    partitions: int | None = None,
    rows_per_bucket: int | None = None,
) -> PreparedGraph:
    """The users and edges of an edge list, read once; release it when no round needs it any more.

    ``edges`` with a column ``n`` are folded already.
    """
    pairs = edges if "n" in edges.columns else folded_edges(edges)
    degrees = [F.col("following").alias("out_rows"), F.col("followers").alias("in_rows")]
    users = vertex_degrees(pairs, "n").select("user_id", *degrees)
    if profiles is not None:
        values = [F.coalesce(F.col(t), F.lit(0.0)).alias(t) for t in TOPICS]
        users = users.join(clean_profiles(profiles), "user_id", "left").select("user_id", "out_rows", "in_rows", *values)
        users = users.withColumn("topics", topic_bits(lambda _, topic: F.col(topic) >= F.lit(threshold)))
    users = staged(users, "users")
    totals = users.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("out_rows") == 0).alias("dangling"),
        F.coalesce(F.sum("out_rows"), F.lit(0)).alias("rows"),
    ).first()
    parts = partitions or grids.iteration_partitions(edges.sparkSession, totals["rows"])
    size = rows_per_bucket or grids.rows_per_bucket(totals["rows"], parts)
    grid = Grid.fitting(parts, totals["n"], totals["rows"])

    columns = ["follower", "block", "followee", "n"]
    if profiles is not None:
        interested = users.where("topics != 0").select(F.col("user_id").alias("followee"), "topics")
        own = F.col("follower") == F.col("followee")
        pairs = pairs.join(interested, "followee", "left")
        pairs = pairs.withColumn("topics", F.when(own | F.col("topics").isNull(), 0).otherwise(F.col("topics")))
        columns.append("topics")
    placed = grid.moved(grid.place(pairs, users, size).select(*columns))
    partitioned = placed.sortWithinPartitions("block", "follower").persist(StorageLevel.MEMORY_AND_DISK)
    # Materialize the cache now: only a computed cached plan reports its
    # partitioning, which lets every round join against it without an exchange.
    partitioned.count()
    users = users.withColumn("buckets", grid.buckets(F.col("out_rows"), size))
    return PreparedGraph(users, partitioned, grid, totals["n"], totals["dangling"], totals["rows"])


@contextmanager
def prepared(edges: DataFrame | PreparedGraph, *args, **settings) -> Iterator[PreparedGraph]:
    """``edges`` if they are a prepared graph already; otherwise one made from them, released at the end."""
    if isinstance(edges, PreparedGraph):
        yield edges
        return
    graph = prepare_graph(edges, *args, **settings)
    try:
        yield graph
    finally:
        graph.release()
