"""Suggestions, triangles, routes of recommendations and the follow history against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pytest

from follownet.operators import neighbours, profiles, routes
from follownet.plans.incremental import FollowHistoryTable
from follownet.sources.tables import FOLLOW_CHANGES_SCHEMA
from tests.conftest import edges_df, profiles_df


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def random_graph(seed, users=40, edges=220):
    """Made up for the test: one user follows and is followed by nearly all; repeats and self-follows occur."""
    rng = random.Random(seed)
    pairs = [(rng.randrange(users), rng.randrange(users)) for _ in range(edges)]
    return pairs + pairs[:20] + [(0, u) for u in range(0, users, 2)] + [(u, 0) for u in range(users)]


@pytest.mark.parametrize("size", [3, 10_000])  # with 3 rows in a cell nearly every user is crowded
def test_suggestions_and_triangles(spark, size):
    pairs = random_graph(size)
    follows, connected = defaultdict(set), defaultdict(set)
    for a, b in pairs:
        if a != b:
            follows[a].add(b)
            connected[a].add(b)
            connected[b].add(a)
    wanted = []
    for user in follows:
        shared = Counter(c for m in follows[user] for c in follows[m] if c != user and c not in follows[user])
        best = sorted(shared.items(), key=lambda s: (-s[1], s[0]))[:4]
        wanted += [(user, c, n, i) for i, (c, n) in enumerate(best, 1)]
    edges = edges_df(spark, pairs)
    assert rows_of(neighbours.follow_suggestions(edges, 4, size)) == sorted(wanted)

    found = {r["user_id"]: tuple(r)[1:] for r in neighbours.user_triangles(edges, size).collect()}
    for user in {u for pair in pairs for u in pair}:
        own = connected[user]
        closed = sum(b in connected[a] for a, b in combinations(own, 2))
        possible = len(own) * (len(own) - 1) / 2
        assert found[user] == (len(own), closed, pytest.approx(closed / possible if possible else 0.0))


def rows_moved(df) -> int:
    """Rows that the exchanges of ``df`` moved when it was collected."""
    def moved(plan) -> int:
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan":
            return moved(plan.executedPlan())
        if name.endswith("QueryStage"):
            return moved(plan.plan())
        own = plan.metrics().apply("shuffleRecordsWritten").value() if name == "Exchange" else 0
        return own + sum(moved(plan.children().apply(i)) for i in range(plan.children().size()))

    df.collect()
    return moved(df._jdf.queryExecution().executedPlan())


def test_suggestions_move_no_paths(spark):
    # All of 300 users follow one who follows 300 others: 90,000 paths.
    edges = edges_df(spark, [(u, 0) for u in range(1, 301)] + [(0, u) for u in range(1001, 1301)])
    found = neighbours.follow_suggestions(edges)
    assert 0 < rows_moved(found) < 30_000
    assert rows_of(found) == [(u, 1000 + i, 1, i) for u in range(1, 301) for i in range(1, 11)]


def test_triangles_move_no_pairs_of_contacts(spark):
    # 60 users who all know each other have 34,220 triangles, but only 1,770 connections.
    edges = edges_df(spark, combinations(range(60), 2))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        found = neighbours.user_triangles(edges)
        assert 0 < rows_moved(found) < 15_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rows_of(found) == [(u, 59, 59 * 58 // 2, 1.0) for u in range(60)]


def test_users_without_contacts_or_edges(spark):
    assert rows_of(neighbours.user_triangles(edges_df(spark, [(5, 5)]))) == [(5, 0, 0, 0.0)]
    assert rows_of(neighbours.follow_suggestions(edges_df(spark, [(5, 5), (5, 6)]))) == []
    assert rows_of(neighbours.user_triangles(edges_df(spark, []))) == []


def test_profiles_are_estimated_from_followees_only(spark):
    edges = edges_df(spark, [(1, 2), (1, 2), (1, 3), (1, 4), (4, 1), (2, 1), (5, 5)])
    known = profiles_df(spark, [(2, 4.0, None, 1.0), (2, 2.0, 3.0, 1.0), (3, 0.0, 0.0, 0.0), (9, 9.0, 0.0, 0.0)])
    found = rows_of(profiles.estimated_profiles(edges, known))
    assert found == [(1, 2.0, 1.5, 0.5, 2), (4, 0.0, 0.0, 0.0, 0), (5, 0.0, 0.0, 0.0, 0)]


def test_routes_take_the_shortest_way_through_interested_users(spark, workdir):
    # 1 reaches 5 by 2 and by 3 in two follows, by 6 and 7 in three; 4 isn't interested, 8 only in music.
    edges = edges_df(spark, [(1, 3), (1, 2), (3, 5), (2, 5), (1, 4), (4, 9), (1, 6), (6, 7), (7, 5), (5, 9), (9, 1), (1, 8)])
    values = [(u, 4.0, 0.0, 0.0) for u in (2, 3, 5, 6, 7, 9)] + [(1, 9.0, 0.0, 0.0), (4, 1.0, 0.0, 0.0), (8, 0.0, 0.0, 5.0)]
    found = rows_of(routes.recommendation_routes(edges, profiles_df(spark, values), workdir))
    assert found == [
        (2, 1, "games", 1, 1), (3, 1, "games", 1, 1), (5, 1, "games", 2, 2), (6, 1, "games", 1, 1),
        (7, 1, "games", 2, 6), (9, 1, "games", 3, 5),
    ]


def periods(changes):
    """``(from_seq, valid_from, valid_to)`` of one pair's changes, one after another."""
    numbered = defaultdict(list)
    for seq, action, at in changes:
        if action in ("follow", "unfollow"):
            numbered[seq].append((action, at))
    found, opened = [], None
    for seq, rows in sorted(numbered.items()):
        action = max(action for action, _ in rows)
        at = min(at for a, at in rows if a == action)
        if action == "follow" and opened is None:
            opened = (seq, at)
        elif action == "unfollow" and opened:
            found.append((*opened, at))
            opened = None
    return found + ([(*opened, None)] if opened else [])


def test_history_is_the_same_in_any_batches(spark, workdir):
    # Made up for the test: few numbers, so that many changes are repeated or tied.
    rng, start = random.Random(5), datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows = [
        (rng.randrange(12), rng.randrange(3), rng.randrange(3), rng.choice(["follow", "follow", "unfollow", "Follow", None]),
         start + timedelta(hours=rng.randrange(500)))
        for _ in range(200)
    ]
    by_pair = defaultdict(list)
    for seq, a, b, action, at in rows:
        by_pair[a, b].append((seq, action, at))
    wanted = {(*pair, *period) for pair, changes in by_pair.items() for period in periods(changes)}
    table = FollowHistoryTable(spark, workdir)
    assert table.read().count() == 0
    for name, batch in (("late", rows[120:]), ("none", []), ("early", rows[:120]), ("again", rows[:50])):
        assert table.merge(name, spark.createDataFrame(batch, FOLLOW_CHANGES_SCHEMA))
    assert not FollowHistoryTable(spark, workdir).merge("late", spark.createDataFrame(rows, FOLLOW_CHANGES_SCHEMA))

    def utc(at):
        return at and at.astimezone(timezone.utc)

    found = [(*tuple(r)[:3], utc(r["valid_from"]), utc(r["valid_to"])) for r in table.read().collect()]
    assert len(found) == len(wanted) and set(found) == wanted


def test_a_late_unfollow_removes_a_period(spark, workdir):
    table, at = FollowHistoryTable(spark, workdir), datetime(2025, 1, 1, tzinfo=timezone.utc)
    table.merge("a", spark.createDataFrame([(3, 1, 2, "follow", at), (3, 1, 4, "follow", at)], FOLLOW_CHANGES_SCHEMA))
    table.merge("b", spark.createDataFrame([(3, 1, 2, "unfollow", at)], FOLLOW_CHANGES_SCHEMA))
    assert [tuple(r)[:3] for r in table.read().collect()] == [(1, 4, 3)]
