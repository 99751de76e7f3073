"""The current follow graph, its groups and chains, and shared audiences, on graphs worked out by hand."""

from __future__ import annotations

from follownet.operators import changes, components, ranking, recommendations, structure
from follownet.plans.incremental import FollowGraphTable
from follownet.sources.tables import FOLLOW_CHANGES_SCHEMA
from follownet.streaming import follows_stream as streams
from tests.conftest import edges_df, profiles_df

# Made up for the test: late, repeated and tied changes, and actions that are none.
CHANGES = [
    (5, 1, 2, "unfollow"), (3, 1, 2, "follow"), (1, 3, 2, "follow"), (1, 3, 2, "follow"), (7, 4, 2, "follow"),
    (7, 4, 2, "unfollow"), (9, 3, 2, "Unfollow"), (9, 3, 2, None), (2, 6, 5, "unfollow"), (4, 8, 8, "follow"),
]
CURRENT = {(3, 2, 1), (8, 8, 4)}


def feed(spark, rows):
    return spark.createDataFrame([(*r, None) for r in rows], FOLLOW_CHANGES_SCHEMA)


def rows_of(df):
    return {tuple(r) for r in df.collect()}


def test_latest_change_decides(spark, workdir):
    assert rows_of(changes.current_edges(feed(spark, CHANGES))) == CURRENT
    table = FollowGraphTable(spark, workdir)
    for i in (0, 5):
        table.merge(str(i), feed(spark, CHANGES[i : i + 5]))
    again = FollowGraphTable(spark, workdir)
    assert not again.merge("5", feed(spark, CHANGES[5:]))
    assert rows_of(again.current()) == CURRENT
    assert again.quarantine.read().count() == 2
    stored = again.edges.read([max(again.edges.keys())])
    assert rows_of(stored) == CURRENT  # no pair that was unfollowed is left in it
    assert again.merge("late", feed(spark, [(4, 1, 2, "follow"), (8, 4, 2, "follow"), (9, 8, 8, "unfollow")]))
    assert rows_of(again.current()) == {(3, 2, 1), (4, 2, 8)}


def test_streamed_counts_go_down_and_survive_a_restart(spark, workdir):
    paths, source = streams.StreamPaths.under(f"{workdir}/stream"), f"{workdir}/feed"
    expected = [{(2, 2), (8, 1)}, {(8, 1)}]
    batches = [[(1, 1, 2, "follow"), (1, 3, 2, "follow"), (4, 8, 8, "follow")], [(2, 1, 2, "unfollow"), (2, 3, 2, "unfollow"), (1, 1, 2, "follow")]]
    for batch, counts in zip(batches, expected):
        feed(spark, batch).coalesce(1).write.mode("append").parquet(source)
        streams.run_until_done(streams.start_current_follower_counts(spark, source, paths))
        assert rows_of(streams.read_current_follower_counts(spark, paths)) == counts
    assert rows_of(streams.read_changed_follower_counts(spark, paths, 1)) == {(2, 0)}


def test_components_of_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 3), (None, 1)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {7: 3} | {i: 100 for i in range(101, 161)}


def test_components_ignore_direction(spark):
    edges = edges_df(spark, [(2, 1), (2, 3), (4, 3), (9, 9), (7, 6), (7, 6)])
    assert rows_of(structure.follow_components(edges)) == {
        (1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4), (9, 9, 1), (6, 6, 2), (7, 6, 2),
    }


def test_chains_are_lines_rings_and_single_users(spark):
    line, ring, alone = [(5, 3), (5, 3), (3, 4), (4, 4)], [(11, 10), (10, 12), (12, 11)], [(20, 20)]
    hub = [(30, 99), (31, 99)]
    found = rows_of(structure.follow_chains(edges_df(spark, line + ring + alone + hub)))
    assert found == {(5, 3, False), (10, 3, True), (20, 1, False), (30, 1, False), (31, 1, False)}


def test_shared_audiences(spark):
    edges = edges_df(spark, [(1, 10), (1, 10), (2, 10), (1, 11), (2, 11), (3, 11), (3, 12), (4, 13)])
    assert rows_of(structure.audience_overlap(edges, 4)) == {(10, 11, 2, 2 / 3), (11, 12, 1, 1 / 3)}


def test_ranks_by_follower_bucket(spark):
    edges = edges_df(spark, [(1, 9), (2, 9), (3, 9), (9, 8)])
    ranks = spark.createDataFrame([(1, 0.1), (2, 0.1), (3, 0.1), (8, 0.2), (9, 0.5)], "user_id long, rank double")
    found = {r["min_followers"]: (r["users"], round(r["mean_rank"], 12), r["stddev_rank"]) for r in ranking.rank_by_follower_bucket(edges, ranks).collect()}
    assert found == {0: (3, 0.1, 0.0), 1: (1, 0.2, 0.0), 2: (1, 0.5, 0.0)}


def test_reach_grows_by_one_edge_a_round(spark):
    edges = edges_df(spark, [(1, 2), (2, 3), (3, 4)])
    found = recommendations.propagate(edges, profiles_df(spark, [(1, 9.0, 0.0, 0.0), (2, 4.0, 0.0, 0.0), (3, 3.0, 0.0, 5.0), (4, 2.0, 0.0, 3.0)]))
    assert [r["games"] for r in found.reached] == [2] * 10
    assert [r["music"] for r in found.reached] == [1] * 10 and found.reached[0]["movies"] == 0


def test_refresh_gives_new_changed_and_gone_users(spark):
    schema = "user_id long, recommended_user long, post_frequency double"
    old = spark.createDataFrame([(1, 5, 4.0), (2, 5, 4.0), (3, 0, 0.0)], schema)
    new = spark.createDataFrame([(1, 5, 4.0), (2, 6, 4.0), (4, 0, 0.0)], schema)
    found = rows_of(recommendations.changed_recommendations(old, new))
    assert found == {(2, 5, 4.0, 6, 4.0), (3, 0, 0.0, None, None), (4, None, None, 0, 0.0)}
