"""Groups, chains and shared audiences in the follow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.operators.components import connected_components
from follownet.operators.graph import TOP_FOLLOWED_SQL, top_followed, vertex_degrees, vertices
from follownet.settings import TOP_K
from follownet.sources.staging import staged


def _component_of(users: DataFrame, links: DataFrame) -> DataFrame:
    """``user_id, component``: the smallest id that links lead to, the user's own included."""
    found = connected_components(links)
    return users.join(found, F.col("user_id") == F.col("node"), "left").select(
        "user_id", F.coalesce("component", "user_id").alias("component")
    )


def follow_components(edges: DataFrame) -> DataFrame:
    """``user_id, component, users``: the group of users that each user is joined to, in any direction.

    ``component`` is the smallest id in the group and ``users`` its size.
    """
    edges = staged(edges.select("follower", "followee"), "components")
    members = staged(_component_of(vertices(edges), edges), "components")
    return members.join(members.groupBy("component").agg(F.count(F.lit(1)).alias("users")), "component").select(
        "user_id", "component", "users"
    )


def follow_chains(edges: DataFrame) -> DataFrame:
    """``first_user, users, ring``: lines and rings of users with one follower and one followee at most.

    Repeated follows count once and self-follows are no links. A chain starts
    at the member that no other member follows; a ring has none and is named
    for its smallest id.
    """
    pairs = staged(edges.where("follower != followee").select("follower", "followee").distinct(), "chains")
    crowded = vertex_degrees(pairs).where("followers > 1 OR following > 1").select("user_id")
    sparse = staged(vertices(edges).join(crowded, "user_id", "left_anti"), "chains")
    links = pairs.join(sparse.withColumnRenamed("user_id", "follower"), "follower", "left_semi")
    links = staged(links.join(sparse.withColumnRenamed("user_id", "followee"), "followee", "left_semi"), "chains")
    followed = links.select(F.col("followee").alias("user_id"), F.lit(True).alias("followed"))
    members = _component_of(sparse, links.select("follower", "followee")).join(followed, "user_id", "left")
    return members.groupBy("component").agg(
        F.min(F.when(F.col("followed").isNull(), F.col("user_id"))).alias("first"), F.count(F.lit(1)).alias("users")
    ).select(F.coalesce("first", "component").alias("first_user"), "users", F.col("first").isNull().alias("ring"))


def audience_overlap(edges: DataFrame, k: int = TOP_K) -> DataFrame:
    """``account_a, account_b, shared, overlap`` for pairs of the ``k`` most-followed users.

    ``overlap`` is the share of users following both among those following
    either. Users who follow the same accounts are counted together before any
    pairs are made, and nobody follows more than ``k`` of them.
    """
    accounts = top_followed(edges, k).select("followee")
    followed = edges.join(F.broadcast(accounts), "followee").groupBy("follower").agg(
        F.sort_array(F.collect_set("followee")).alias("accounts")
    )
    alike = staged(followed.groupBy("accounts").agg(F.count(F.lit(1)).alias("n")), "audiences")
    sizes = alike.select(F.explode("accounts").alias("account"), "n").groupBy("account").agg(F.sum("n").alias("size"))
    firsts = alike.select("n", "accounts", F.posexplode("accounts").alias("at", "account_a"))
    later = F.expr("slice(accounts, at + 2, size(accounts))")
    shared = (
        firsts.select("n", "account_a", F.explode(later).alias("account_b"))
        .groupBy("account_a", "account_b")
        .agg(F.sum("n").alias("shared"))
    )
    # One row for each of the k accounts.
    size_a = F.broadcast(sizes.select(F.col("account").alias("account_a"), F.col("size").alias("size_a")))
    size_b = F.broadcast(sizes.select(F.col("account").alias("account_b"), F.col("size").alias("size_b")))
    overlap = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return shared.join(size_a, "account_a").join(size_b, "account_b").select(
        "account_a", "account_b", "shared", overlap.alias("overlap")
    )


# Reference SQL (DuckDB, over a view ``follows``).
AUDIENCE_OVERLAP_SQL = f"""
WITH top AS ({TOP_FOLLOWED_SQL}),
a AS (SELECT DISTINCT follower, followee FROM follows WHERE followee IN (SELECT followee FROM top)),
n AS (SELECT followee, count(*) AS n FROM a GROUP BY followee),
s AS (SELECT x.followee AS account_a, y.followee AS account_b, count(*) AS shared
      FROM a x JOIN a y ON x.follower = y.follower AND x.followee < y.followee GROUP BY ALL)
SELECT account_a, account_b, shared, shared / (p.n + q.n - shared) AS overlap
FROM s JOIN n p ON p.followee = account_a JOIN n q ON q.followee = account_b
"""
