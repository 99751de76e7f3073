"""Topic recommendations brought up to date after some edges changed, without running everything again.

For each round, what every user held after it is kept. When the graph changes,
a round can only end otherwise for a user whose followers changed, or for one
who held, or follows from, something else in the round before. These are found
first; only their followers are asked again, and all others keep what is stored.
So the work grows with what the changes reach and not with the graph, and the
result is the same as that of a full run.

What users hold is a pair's place in the order of all pairs, as in
:mod:`~follownet.operators.recommendations`. The order depends on the profiles
only, so it stays the same while edges come and go.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.operators import recommendations as rec
from follownet.operators.graph import vertices
from follownet.operators.profiles import clean_profiles
from follownet.settings import INTEREST_THRESHOLD, ROUNDS
from follownet.sources.staging import staged


@dataclass
class StoredRounds:
    """The pairs of users of a graph, and what its interested users held after each round."""

    pairs: DataFrame  # the order: user_id, topic, topic_index, freq, place
    edges: DataFrame  # follower, followee, each pair once
    users: DataFrame  # user_id
    states: list[DataFrame]  # for rounds 0..rounds, user_id, a place for each topic, and differs (from the graph before)

    def recommendations(self, tie_break: str = rec.TOPIC_ORDER) -> DataFrame:
        """``user_id, recommended_user, post_frequency`` for every user of the graph."""
        candidates = rec.held_candidates(self.states[-1], self.pairs)
        return rec.pick_recommendations(rec.Propagation(candidates, self.users, self.pairs), tie_break)


def ordered_pairs(profiles: DataFrame, threshold: float = INTEREST_THRESHOLD) -> DataFrame:
    """``user_id, topic, topic_index, freq, place`` for every interest in ``profiles``, stored in the shared folder."""
    users = clean_profiles(profiles).withColumn("topics", rec.topic_bits(lambda _, topic: F.col(topic) >= threshold))
    return staged(rec.placed_pairs(users), "pairs")


def no_rounds(profiles: DataFrame, threshold: float = INTEREST_THRESHOLD, rounds: int = ROUNDS) -> StoredRounds:
    """An empty graph over ``profiles``, to which edges are then added.

    The threshold must be above 0, as users without a profile are interested in nothing.
    """
    if threshold <= 0:
        raise ValueError("the threshold must be above 0")
    pairs = ordered_pairs(profiles, threshold)
    no_edges = profiles.sparkSession.createDataFrame([], "follower long, followee long")
    nobody = no_edges.select(F.col("follower").alias("user_id"))
    no_state = nobody.select("user_id", *[F.lit(None).cast("long").alias(b) for b in rec.BEST])
    return StoredRounds(pairs, no_edges, nobody, [no_state.withColumn("differs", F.lit(True))] * (rounds + 1))


def refreshed(before: StoredRounds, edges: DataFrame) -> StoredRounds:
    """The rounds over ``edges``, a graph that replaces the one before; repeated rows make no difference."""
    edges = staged(edges.select("follower", "followee").distinct(), "edges")
    users = staged(vertices(edges), "users")
    sides = edges.withColumn("side", F.lit(1)).unionByName(before.edges.withColumn("side", F.lit(2)))
    changed = sides.groupBy("follower", "followee").agg(F.sum("side").alias("sides")).where("sides < 3")
    receivers = staged(changed.select(F.col("followee").alias("user_id")).distinct(), "receivers")

    first = rec.first_state(before.pairs).select("user_id", *rec.BEST).join(users, "user_id", "left_semi")
    known = before.users.withColumn("known", F.lit(True))
    first = first.join(known, "user_id", "left").select("user_id", *rec.BEST, F.col("known").isNull().alias("differs"))
    states = [staged(first, "round")]
    for kept in before.states[1:]:
        states.append(staged(_next_round(states[-1], kept, edges, receivers), "round"))
    return StoredRounds(before.pairs, edges, users, states)


def _side_by_side(**tables: DataFrame) -> DataFrame:
    """One row for each ``user_id`` with the columns of all tables that have it, the table's name before each.

    Every table has a user once at most. Uniting and grouping them moves each
    row once, however many tables there are.
    """
    named = [t.select("user_id", *[F.col(c).alias(f"{name}_{c}") for c in t.columns[1:]]) for name, t in tables.items()]
    rows = named[0]
    for more in named[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
    return rows.groupBy("user_id").agg(*[F.max(c).alias(c) for c in rows.columns[1:]])


def _next_round(now: DataFrame, kept: DataFrame, edges: DataFrame, receivers: DataFrame) -> DataFrame:
    """What users hold after a round, from what they held before it (``now``) and what is stored for it (``kept``).

    ``receivers`` are the users whose followers changed. ``differs`` marks the
    users who hold something else than what is stored, or who were not there.
    """
    others = now.where("differs").select("user_id")
    reached = edges.join(others.withColumnRenamed("user_id", "follower"), "follower", "left_semi")
    reached = reached.select(F.col("followee").alias("user_id"))
    asked = receivers.unionByName(others).unionByName(reached).distinct()

    senders = now.select(F.col("user_id").alias("follower"), *rec.BEST)
    sent = edges.join(asked.withColumnRenamed("user_id", "followee"), "followee", "left_semi").join(senders, "follower")
    received = sent.groupBy(F.col("followee").alias("user_id")).agg(*[F.max(b).alias(b) for b in rec.BEST])
    rows = _side_by_side(now=now, old=kept.drop("differs"), new=received, asked=asked.withColumn("again", F.lit(True)))

    def after(best: str):
        greatest = F.when(F.col(f"now_{best}").isNotNull(), F.greatest(f"now_{best}", f"new_{best}"))
        return F.when(F.col("asked_again"), greatest).otherwise(F.col(f"old_{best}")).alias(best)

    # Only those who are in the graph now have a value for it.
    states = rows.where("now_differs IS NOT NULL").select("*", *map(after, rec.BEST))
    differs = F.greatest(*[~F.col(b).eqNullSafe(F.col(f"old_{b}")) for b in rec.BEST])
    return states.select("user_id", *rec.BEST, differs.alias("differs"))
