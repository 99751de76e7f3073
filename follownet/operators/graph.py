"""Structural operators on an edge list ``follower -> followee``.

Every function takes a DataFrame with (at least) ``follower`` and ``followee``
columns, of any id type, and returns a DataFrame; nothing is collected. A row
is one delivered follow: repeated rows and self-follows are kept as given, and
each operator states how it counts them.

Skew: one followee can own a large share of all rows. Counts and distinct sets
use hash aggregation with map-side partial aggregation, so a hot key is
reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from follownet.settings import TOP_K


def _endpoint(user: str, following: Column, followers: Column) -> Column:
    return F.struct(
        F.col(user).alias("user_id"),
        following.cast("long").alias("following"),
        followers.cast("long").alias("followers"),
    )


def vertices(edges: DataFrame) -> DataFrame:
    """``user_id``: every id that follows someone or is followed, once."""
    ids = edges.select(F.explode(F.array("follower", "followee")).alias("user_id"))
    return ids.distinct()


def vertex_degrees(edges: DataFrame, rows: str | None = None) -> DataFrame:
    """``user_id, followers, following`` for every vertex, zeros included.

    Both degrees come from one scan and one shuffle: each edge row yields one
    out-record and one in-record, summed per user. Where equal rows were folded
    into one, ``rows`` names the column with their number.
    """
    n, none = F.col(rows) if rows else F.lit(1), F.lit(0)
    ends = edges.select(F.explode(F.array(_endpoint("follower", n, none), _endpoint("followee", none, n))).alias("e"))
    return ends.groupBy(F.col("e.user_id").alias("user_id")).agg(
        F.sum("e.followers").alias("followers"), F.sum("e.following").alias("following")
    )


def graph_counts(edges: DataFrame) -> DataFrame:
    """One row ``num_vertices, num_edges``: distinct ids and distinct ordered pairs.

    Vertices and edges are deduplicated together in a single shuffle. Integer
    ids are not kept one by one: 64 neighbouring ids are the bits of one
    number, so ids that lie close together, as most are, take a fraction of the
    rows. An empty input gives ``0, 0``.
    """
    if dict(edges.dtypes)["followee"] in ("tinyint", "smallint", "int", "bigint"):
        word = lambda c: F.shiftright(F.col(c).cast("long"), 6)
        bit = lambda c: F.expr(f"shiftleft(1L, CAST({c} & 63 AS INT))")
        bits, found = F.bit_or("bit").alias("bits"), F.coalesce(F.bit_count("bits"), F.lit(1))
    else:
        word, bit = F.col, lambda c: F.lit(1)
        bits, found = F.first("bit").alias("bits"), F.lit(1)

    def item(is_edge: bool, a: Column, b: str) -> Column:
        return F.struct(F.lit(is_edge).alias("is_edge"), a.alias("a"), word(b).alias("b"), bit(b).alias("bit"))

    no_one = F.lit(None).cast(edges.schema["follower"].dataType)
    items = [item(True, F.col("follower"), "followee"), item(False, no_one, "follower"), item(False, no_one, "followee")]
    groups = edges.select(F.inline(F.array(*items))).groupBy("is_edge", "a", "b").agg(bits)
    counted = [F.sum(F.when(side, found)) for side in (~F.col("is_edge"), F.col("is_edge"))]
    vertices, pairs = (F.coalesce(c, F.lit(0)).cast("long") for c in counted)
    return groups.agg(vertices.alias("num_vertices"), pairs.alias("num_edges"))


def follower_counts(edges: DataFrame) -> DataFrame:
    """``followee, count``: in-degree; repeated rows and self-follows count every time."""
    return edges.groupBy("followee").agg(F.count(F.lit(1)).alias("count"))


def following_counts(edges: DataFrame) -> DataFrame:
    """``follower, count``: out-degree, the row count PageRank divides rank by."""
    return edges.groupBy("follower").agg(F.count(F.lit(1)).alias("count"))


def top_followed(edges: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` followees with the most rows, ties to the smaller id.

    Sort-then-limit plans as a single top-k (each task keeps its own k best,
    one task merges them), never a full sort.
    """
    counts = follower_counts(edges)
    return counts.orderBy(F.desc("count"), F.asc("followee")).limit(k)


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``user_id, followees, out_degree``: each follower's sorted followee list, repeats kept.

    Repeated rows are first folded into ``(followee, n)`` pairs so the list is
    built from distinct followees and expanded at the end.
    """
    pairs = edges.groupBy("follower", "followee").agg(F.count(F.lit(1)).alias("n"))
    grouped = pairs.groupBy("follower").agg(
        F.sort_array(F.collect_list(F.struct("followee", "n"))).alias("pairs"),
        F.sum("n").alias("out_degree"),
    )
    expanded = F.flatten(F.transform("pairs", lambda p: F.array_repeat(p["followee"], p["n"].cast("int"))))
    return grouped.select(
        F.col("follower").alias("user_id"), expanded.alias("followees"), "out_degree"
    )


def dangling_vertices(edges: DataFrame) -> DataFrame:
    """``user_id`` of users who are followed but follow nobody."""
    return vertex_degrees(edges).where(F.col("following") == 0).select("user_id")


def unfollowed_vertices(edges: DataFrame) -> DataFrame:
    """``user_id`` of users who follow someone but whom nobody follows."""
    return vertex_degrees(edges).where(F.col("followers") == 0).select("user_id")


def in_degree_distribution(edges: DataFrame) -> DataFrame:
    """``followers, users``: how many vertices have each follower count, zero included."""
    return vertex_degrees(edges).groupBy("followers").agg(F.count(F.lit(1)).alias("users"))


def out_degree_distribution(edges: DataFrame) -> DataFrame:
    """``following, users``: how many vertices follow each number of others, zero included."""
    return vertex_degrees(edges).groupBy("following").agg(F.count(F.lit(1)).alias("users"))


def self_follows(edges: DataFrame) -> DataFrame:
    """``user_id, rows``: users with self-follow rows and how many."""
    loops = edges.where(F.col("follower") == F.col("followee"))
    return loops.groupBy(F.col("follower").alias("user_id")).agg(F.count(F.lit(1)).alias("rows"))


def reciprocal_follows(edges: DataFrame) -> DataFrame:
    """``user_a, user_b`` (a < b): distinct users who follow each other.

    No self-join: each row is keyed by its unordered pair with a direction
    bit, and a pair is mutual when both bits are present. Pairs hash evenly
    even when one user is followed by very many.
    """
    a = F.least("follower", "followee")
    b = F.greatest("follower", "followee")
    direction = F.when(F.col("follower") < F.col("followee"), F.lit(1)).otherwise(F.lit(2))
    keyed = edges.where(F.col("follower") != F.col("followee")).select(
        a.alias("user_a"), b.alias("user_b"), direction.alias("direction")
    )
    both = keyed.groupBy("user_a", "user_b").agg(F.bit_or("direction").alias("directions"))
    return both.where(F.col("directions") == 3).select("user_a", "user_b")


def duplicate_edges(follows: DataFrame) -> DataFrame:
    """``follower, followee, rows, exact_rows`` for pairs delivered more than once.

    ``exact_rows`` counts the rows that repeat another row of the pair in all
    four columns (null timestamps equal). Equal rows are counted before any row
    is moved, so a pair that is delivered very often is spread over many tasks.
    """
    exact = follows.groupBy("follower", "followee", "followed_at", "loaded_at").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_pair = exact.groupBy("follower", "followee").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("n") >= 2, F.col("n")).otherwise(F.lit(0))).alias("exact_rows"),
    )
    return per_pair.where(F.col("rows") >= 2)


def distinct_followers(edges: DataFrame) -> DataFrame:
    """``followee, distinct_followers``: exact number of distinct followers per followee."""
    pairs = edges.select("followee", "follower").distinct()
    return pairs.groupBy("followee").agg(F.count(F.lit(1)).alias("distinct_followers"))


# Reference SQL (DuckDB, over a view named ``follows``) for the reports above.

VERTEX_SET_SQL = "SELECT follower AS user_id FROM follows UNION SELECT followee FROM follows"

DISTINCT_COUNTS_SQL = """
SELECT (SELECT count(*) FROM (SELECT follower AS u FROM follows UNION SELECT followee FROM follows)) AS num_vertices,
       (SELECT count(*) FROM (SELECT DISTINCT follower, followee FROM follows)) AS num_edges
"""

FOLLOWER_COUNTS_SQL = "SELECT followee, count(*) AS count FROM follows GROUP BY followee"

FOLLOWING_COUNTS_SQL = "SELECT follower, count(*) AS count FROM follows GROUP BY follower"

TOP_FOLLOWED_SQL = """
SELECT followee, count(*) AS count FROM follows GROUP BY followee
ORDER BY count DESC, followee ASC LIMIT 100
"""

ADJACENCY_LISTS_SQL = """
SELECT follower AS user_id, list(followee ORDER BY followee) AS followees, count(*) AS out_degree
FROM follows GROUP BY follower
"""

DANGLING_VERTICES_SQL = """
SELECT DISTINCT followee AS user_id FROM follows
WHERE followee NOT IN (SELECT follower FROM follows)
"""

UNFOLLOWED_VERTICES_SQL = """
SELECT DISTINCT follower AS user_id FROM follows
WHERE follower NOT IN (SELECT followee FROM follows)
"""

IN_DEGREE_DISTRIBUTION_SQL = """
WITH v AS (SELECT follower AS user_id FROM follows UNION SELECT followee FROM follows),
     c AS (SELECT v.user_id, count(f.followee) AS followers
           FROM v LEFT JOIN follows f ON f.followee = v.user_id GROUP BY v.user_id)
SELECT followers, count(*) AS users FROM c GROUP BY followers
"""

OUT_DEGREE_DISTRIBUTION_SQL = """
WITH v AS (SELECT follower AS user_id FROM follows UNION SELECT followee FROM follows),
     c AS (SELECT v.user_id, count(f.follower) AS following
           FROM v LEFT JOIN follows f ON f.follower = v.user_id GROUP BY v.user_id)
SELECT following, count(*) AS users FROM c GROUP BY following
"""

SELF_FOLLOWS_SQL = """
SELECT follower AS user_id, count(*) AS "rows" FROM follows WHERE follower = followee GROUP BY follower
"""

RECIPROCAL_FOLLOWS_SQL = """
SELECT DISTINCT a.follower AS user_a, a.followee AS user_b
FROM follows a JOIN follows b ON a.follower = b.followee AND a.followee = b.follower
WHERE a.follower < a.followee
"""

DUPLICATE_EDGES_SQL = """
WITH g AS (SELECT follower, followee, followed_at, loaded_at, count(*) AS n
           FROM follows GROUP BY follower, followee, followed_at, loaded_at)
SELECT follower, followee, sum(n) AS "rows", sum(CASE WHEN n >= 2 THEN n ELSE 0 END) AS exact_rows
FROM g GROUP BY follower, followee HAVING sum(n) >= 2
"""
