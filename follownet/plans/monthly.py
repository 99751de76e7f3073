"""How recommendations change, and whether users take them, month by month of a feed of follows and unfollows.

The graphs of up to a year of months are gone through together. An edge says in
which of the months it is there, and a user's row has what the user holds in
each of them. So pairs travel through all these graphs in the same ten rounds,
and a round moves one row for an edge, with what is new in any month.

Tables with a row for each user or edge are joined by merging, since a month's
broadcasts would add up on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from follownet.functions.values import utc_date
from follownet.operators import recommendations as rec
from follownet.operators.changes import change_order, is_change
from follownet.operators.graph import vertices
from follownet.operators.refresh import ordered_pairs
from follownet.settings import ROUNDS
from follownet.sources.staging import staged

#: Months gone through together; each adds two numbers for each topic to every user's row.
MONTHS_AT_ONCE = 12

_PAIR = ["follower", "followee"]


def _valid(changes: DataFrame) -> DataFrame:
    month = F.trunc(utc_date(F.col("changed_at")), "month")
    return changes.where(is_change(F.col("action"))).withColumn("month", month)


def _any(conditions: list[Column]) -> Column:
    return F.array_contains(F.array(*conditions), True)


def edges_by_month(valid: DataFrame, months: list[date]) -> DataFrame:
    """``follower, followee, in_0, in_1, ...``: in which months' graphs a pair is, each at the end of its month."""
    latest = [F.max(F.when(F.col("month") <= F.lit(m), change_order())) for m in months]
    there = [F.coalesce(~state["gone"], F.lit(False)).alias(f"in_{i}") for i, state in enumerate(latest)]
    return valid.groupBy(*_PAIR).agg(*there).where(_any([F.col(f"in_{i}") for i in range(len(months))]))


def held_by_month(edges: DataFrame, pairs: DataFrame, months: int, rounds: int = ROUNDS) -> DataFrame:
    """``user_id`` and, for each month and topic, the place of the pair that an interested user holds after all rounds.

    Users send only what they got in the round before, and nothing is sent any
    more once nobody got anything. The columns are those of ``rec.BEST`` with
    the month's number behind.
    """
    held = {f"{b}_{i}": (b, f"in_{i}") for i in range(months) for b in rec.BEST}
    own = rec.first_state(pairs).select("user_id", *rec.BEST)
    state = own.select("*", *[F.col(b).alias(c) for c, (b, _) in held.items()], *[F.col(b).alias(f"new_{c}") for c, (b, _) in held.items()])
    state = staged(state, "round")
    edges = staged(edges.join(own.select(F.col("user_id").alias("followee")).hint("merge"), "followee", "left_semi"), "edges")
    for _ in range(rounds):
        news = [F.col(f"new_{c}") for c in held]
        senders = state.where(F.coalesce(*news).isNotNull()).select(F.col("user_id").alias("follower"), *news)
        sent = edges.join(senders.hint("merge"), "follower").select(
            F.col("followee").alias("user_id"), *[F.when(F.col(there), F.col(f"new_{c}")).alias(f"new_{c}") for c, (_, there) in held.items()]
        )
        rows = state.drop(*[f"new_{c}" for c in held]).unionByName(sent.where(F.coalesce(*news).isNotNull()), allowMissingColumns=True)
        reduced = rows.groupBy("user_id").agg(*[F.max(c).alias(c) for c in rows.columns[1:]])
        # Who isn't interested in a topic holds nothing, so nothing is greater than that.
        greater = [F.when(F.col(f"new_{c}") > F.col(c), F.col(f"new_{c}")).alias(f"new_{c}") for c in held]
        now = [F.when(F.col(c).isNotNull(), F.greatest(c, f"new_{c}")).alias(c) for c in held]
        state = staged(reduced.select("user_id", *rec.BEST, *now, *greater), "round")
        if state.where(F.coalesce(*news).isNotNull()).isEmpty():
            break
    return state.select("user_id", *held)


def monthly_recommendations(changes: DataFrame, profiles: DataFrame) -> Iterator[tuple[date, DataFrame, DataFrame, DataFrame]]:
    """Each UTC month with a follow or unfollow: its first day, its changes, who follows whom after it, and recommendations.

    The recommendations are ``user_id, recommended_user, post_frequency`` for all users of that graph.
    """
    valid, pairs = _valid(changes), ordered_pairs(profiles)
    days = [day for (day,) in valid.select("month").distinct().orderBy("month").collect()]
    for start in range(0, len(days), MONTHS_AT_ONCE):
        months = days[start : start + MONTHS_AT_ONCE]
        edges = staged(edges_by_month(valid, months), "edges")
        held = held_by_month(edges, pairs, len(months))
        for i, day in enumerate(months):
            graph = edges.where(f"in_{i}").select(*_PAIR)
            state = held.select("user_id", *[F.col(f"{b}_{i}").alias(b) for b in rec.BEST])
            found = rec.Propagation(rec.held_candidates(state, pairs.hint("merge")), vertices(graph).hint("merge"), pairs)
            yield day, valid.where(F.col("month") == F.lit(day)), graph, staged(rec.pick_recommendations(found), "recommendations")


def refreshes_by_month(changes: DataFrame, profiles: DataFrame) -> DataFrame:
    """``month, users, added, gone, changed``: users after each month, and whose recommendation is new, gone or another."""
    before, found = None, []
    for month, _, _, now in monthly_recommendations(changes, profiles):
        differing = rec.changed_recommendations(now.limit(0) if before is None else before, now)
        added, gone = F.col("old_user").isNull(), F.col("new_user").isNull()
        counts = differing.agg(F.count_if(added), F.count_if(gone), F.count_if(~added & ~gone)).first()
        found.append((month, now.count(), *counts))
        before = now
    return changes.sparkSession.createDataFrame(found, "month date, users long, added long, gone long, changed long")


def uptake_by_month(changes: DataFrame, profiles: DataFrame) -> DataFrame:
    """``month, offered, taken``: users with a recommendation of someone new, and those who follow them within the month.

    The recommendations are those of the graph before the month. A follow that
    is undone later counts as taken.
    """
    before, found = None, []
    for month, rows, edges, now in monthly_recommendations(changes, profiles):
        counts = (0, 0)
        if before is not None:
            earlier, recommended = before
            picks = recommended.where("post_frequency > 0 AND recommended_user != user_id")
            picks = picks.select(F.col("user_id").alias("follower"), F.col("recommended_user").alias("followee"))
            offered = picks.join(earlier.hint("merge"), _PAIR, "left_anti")
            follows = rows.where("action = 'follow'").select(*_PAIR).distinct().withColumn("taken", F.lit(True))
            counts = offered.join(follows.hint("merge"), _PAIR, "left").agg(F.count(F.lit(1)), F.count("taken")).first()
        found.append((month, *counts))
        before = edges, now
    return changes.sparkSession.createDataFrame(found, "month date, offered long, taken long")
