"""Which way a recommendation came: its topic, how many follows it took, and the last follower on the way.

A poster's pair moves one follow a round, so it reaches a user in the round that
equals the length of the shortest way. On that way everybody takes the pair when
it passes: a greater one that had come to them by then would have reached the user too.
So the rounds of the propagation already hold the routes, and no search for
paths is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.operators import recommendations as rec
from follownet.operators.prepared import folded_edges
from follownet.operators.rounds import TableRounds
from follownet.settings import INTEREST_THRESHOLD, ROUNDS
from follownet.sources.staging import staged


def _arrivals(store: TableRounds) -> DataFrame:
    """``user_id, topic, place, round``: every pair that a user took, and when; their own in round 0."""
    taken = store.load(0).select("user_id", "topic", "place", F.lit(0).alias("round"))
    for t in sorted(store.committed().keys() - {0}):
        new = [F.when(rec.has_bit("changed", i), F.col(best)) for i, best in enumerate(rec.BEST)]
        changes = rec.per_topic(store.load(t).where("changed != 0"), ["user_id"], "place", new)
        taken = taken.unionByName(changes.select("user_id", "topic", "place", F.lit(t).alias("round")))
    return taken


def recommendation_routes(
    edges: DataFrame,
    profiles: DataFrame,
    directory: str,
    rounds: int = ROUNDS,
    threshold: float = INTEREST_THRESHOLD,
) -> DataFrame:
    """``user_id, recommended_user, topic, hops, via`` for users who are recommended someone else.

    ``hops`` counts the follows on the shortest way through users interested in
    ``topic``, and ``via`` is the last user before the receiver on such a way,
    the smallest id if there are several. The rounds are kept in ``directory``;
    one that holds rounds of the same input is continued.
    """
    spark: SparkSession = edges.sparkSession
    pairs = folded_edges(edges)
    store = TableRounds(spark, directory)
    found = rec.propagate(pairs, profiles, rounds, threshold, store)
    taken = staged(_arrivals(store), "arrivals")

    best = F.max_by(F.struct("src", "topic", "freq"), F.struct("freq", -F.col("topic_index"))).alias("best")
    picks = found.candidates.groupBy("user_id").agg(best).select("user_id", "best.*").where("src != user_id AND freq > 0")
    last = taken.groupBy("user_id", "topic").agg(F.max(F.struct("round", "place")).alias("last"))
    received = picks.join(last, ["user_id", "topic"]).select(
        F.col("user_id").alias("followee"), F.col("src").alias("recommended_user"), "topic", "last.place", F.col("last.round").alias("hops")
    )
    senders = taken.select(F.col("user_id").alias("follower"), "topic", "place", (F.col("round") + 1).alias("hops"))
    ways = pairs.select("follower", "followee").join(received, "followee").join(senders, ["follower", "topic", "place", "hops"])
    return ways.groupBy(F.col("followee").alias("user_id"), "recommended_user", "topic", "hops").agg(F.min("follower").alias("via"))


# Reference SQL (DuckDB, over views ``follows`` and ``topic_profiles``): a search for shortest paths from each recommended user.
RECOMMENDATION_ROUTES_SQL = (
    "WITH RECURSIVE "
    + ",\n".join(rec.propagation_ctes(ROUNDS, INTEREST_THRESHOLD))
    + f""",
picked AS MATERIALIZED (
  SELECT user_id, src, topic FROM s{ROUNDS}
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY freq DESC, topic_index) = 1),
reach AS (
  SELECT DISTINCT src, topic, src AS node, 0 AS hops FROM picked
  UNION
  SELECT r.src, r.topic, e.followee, r.hops + 1
  FROM reach r JOIN e ON e.follower = r.node JOIN i ON i.user_id = e.followee AND i.topic = r.topic WHERE r.hops < {ROUNDS}),
near AS MATERIALIZED (SELECT src, topic, node, min(hops) AS hops FROM reach GROUP BY ALL)
SELECT p.user_id, p.src AS recommended_user, p.topic, n.hops, min(e.follower) AS via
FROM picked p JOIN near n ON n.src = p.src AND n.topic = p.topic AND n.node = p.user_id
JOIN e ON e.followee = p.user_id
JOIN near b ON b.src = p.src AND b.topic = p.topic AND b.node = e.follower AND b.hops = n.hops - 1
WHERE p.src <> p.user_id GROUP BY ALL"""
)
