"""The most-followed users from summaries equal those from counting everyone."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from follownet.operators import leaders
from follownet.operators.graph import top_followed
from tests.conftest import edges_df


@pytest.fixture(scope="module")
def pairs():
    """Twenty users with 300 to 319 followers, two by two alike, among 9,000 with one to three; some ids are null."""
    rows = [(i, user) for user in range(20) for i in range(300 + user // 2 * 2)]
    rows += [(i, 100 + i * i % 9_000) for i in range(12_000)] + [(i, None) for i in range(305)]
    random.Random(5).shuffle(rows)
    return rows


@pytest.mark.parametrize("id_type", ["long", "string"])
@pytest.mark.parametrize("k, capacity", [(7, 400), (21, 400), (7, 100_000), (40, 400), (20_000, 400)])
def test_equal_to_counting_everyone(spark, pairs, id_type, k, capacity):
    edges = edges_df(spark, pairs).select(*[F.col(c).cast(id_type).alias(c) for c in ("follower", "followee")])
    found = leaders.top_followed_in_two_passes(edges.repartition(4), k, capacity)
    assert found.collect() == top_followed(edges, k).collect()


def test_only_candidates_are_counted(spark, pairs, monkeypatch):
    counted = []
    monkeypatch.setattr(leaders, "top_followed", lambda edges, k: counted.append(edges) or top_followed(edges, k))
    edges = edges_df(spark, pairs).repartition(4)
    leaders.top_followed_in_two_passes(edges, 7, 400)
    assert counted.pop().select("followee").distinct().count() <= 21
    leaders.top_followed_in_two_passes(edges, 7, 400, most_candidates=5)
    assert counted.pop().count() == len(pairs)


def test_bounds_hold_for_every_user(spark, pairs):
    rows = leaders.follower_summaries(edges_df(spark, pairs).repartition(3), 50).collect()
    lowered, low = sum(r["lowered"] for r in rows), {}
    for r in rows:
        low[r["followee"]] = low.get(r["followee"], 0) + r["count"]
    exact = {}
    for _, user in pairs:
        exact[user] = exact.get(user, 0) + 1
    assert len(rows) <= 3 * 51 and 0 < lowered <= len(pairs) / 50
    assert all(low.get(u, 0) <= n <= low.get(u, 0) + lowered for u, n in exact.items())


def test_no_edges(spark):
    assert leaders.top_followed_in_two_passes(edges_df(spark, [])).collect() == []
