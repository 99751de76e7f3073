"""Edge cases of counting, PageRank and recommendations on small graphs built here."""

from __future__ import annotations

import pytest

from follownet.operators import graph, ranking, recommendations
from tests.conftest import edges_df, profiles_df

ROUNDS = 10


def _ranks(spark, pairs, **kwargs):
    return {r["user_id"]: r["rank"] for r in ranking.pagerank(edges_df(spark, pairs), **kwargs).collect()}


def _recs(spark, pairs, profiles, **kwargs):
    df = recommendations.recommend(edges_df(spark, pairs), profiles_df(spark, profiles), **kwargs)
    return {r["user_id"]: (r["recommended_user"], r["post_frequency"]) for r in df.collect()}


def test_no_dangling_vertex_keeps_uniform_ranks(spark):
    ranks = _ranks(spark, [(1, 2), (2, 3), (3, 1)])
    assert all(abs(v - 1 / 3) < 1e-12 for v in ranks.values())


def test_empty_graph(spark):
    empty = edges_df(spark, [])
    assert graph.graph_counts(empty).collect()[0].asDict() == {"num_vertices": 0, "num_edges": 0}
    assert ranking.pagerank(empty).count() == 0
    assert recommendations.recommend(empty, profiles_df(spark, [])).count() == 0


def test_duplicate_edge_counts_in_degrees_and_ranks_but_not_edge_count(spark):
    pairs = [(1, 2), (1, 2), (1, 3)]
    counts = graph.graph_counts(edges_df(spark, pairs)).collect()[0]
    assert (counts["num_vertices"], counts["num_edges"]) == (3, 2)
    followers = {r["followee"]: r["count"] for r in graph.follower_counts(edges_df(spark, pairs)).collect()}
    assert followers == {2: 2, 3: 1}
    ranks = _ranks(spark, pairs)
    assert abs(ranks[1] - 0.259740505) < 1e-9
    assert abs(ranks[2] - 0.406926162) < 1e-9
    assert abs(ranks[3] - 0.333333333) < 1e-9


def test_self_loop_is_an_ordinary_edge(spark):
    ranks = _ranks(spark, [(1, 1), (1, 2)])
    assert abs(ranks[1] - 0.5) < 1e-12 and abs(ranks[2] - 0.5) < 1e-12


def test_tie_at_the_cut_goes_to_smaller_id(spark):
    top = graph.top_followed(edges_df(spark, [(1, 2), (1, 3)]), k=1).collect()
    assert [(r["followee"], r["count"]) for r in top] == [(2, 1)]


def test_tie_within_topic_goes_to_higher_id(spark):
    recs = _recs(spark, [(1, 5), (9, 5)], [(u, 6.0, 2.0, 2.0) for u in (1, 9, 5)])
    assert recs[5] == (9, 6.0)


def test_tie_across_topics_follows_topic_order_or_id(spark):
    pairs = [(1, 5), (9, 5)]
    profiles = [(1, 6.0, 2.0, 2.0), (9, 2.0, 6.0, 2.0), (5, 4.0, 4.0, 2.0)]
    assert _recs(spark, pairs, profiles)[5] == (1, 6.0)
    assert _recs(spark, pairs, profiles, tie_break="user_id")[5] == (9, 6.0)


def test_threshold_is_inclusive_and_blocks_relays(spark):
    pairs = [(1, 2), (2, 3)]
    at = [(1, 9.0, 0.5, 0.5), (2, 3.0, 7.0, 0.0), (3, 4.0, 3.0, 3.0)]
    assert _recs(spark, pairs, at)[3] == (1, 9.0)
    blocked = [(1, 9.0, 0.5, 0.5), (2, 2.9, 7.1, 0.0), (3, 4.0, 3.0, 3.0)]
    assert _recs(spark, pairs, blocked)[3] == (2, 7.1)


def test_hop_limit_is_exactly_ten_rounds(spark):
    pairs = [(i, i + 1) for i in range(1, 12)]
    profiles = [(1, 9.0, 0.5, 0.5)] + [(i, 6.0, 2.0, 2.0) for i in range(2, 13)]
    recs = _recs(spark, pairs, profiles)
    assert recs[11] == (1, 9.0)
    assert recs[12] == (12, 6.0)


def test_missing_and_stray_profiles(spark):
    recs = _recs(spark, [(1, 2)], [(1, 9.0, 0.5, 0.5), (7, 10.0, 0.0, 0.0)])
    assert recs == {1: (1, 9.0), 2: (0, 0.0)}


def test_duplicate_profile_takes_per_topic_maximum(spark):
    recs = _recs(spark, [(1, 2)], [(1, 6.0, 2.0, 2.0), (1, 1.0, 8.0, 1.0)])
    assert recs[1] == (1, 8.0)


def test_nan_and_null_values_count_as_zero(spark):
    nan = float("nan")
    recs = _recs(spark, [(1, 2)], [(1, nan, None, 4.0), (2, 1.0, 1.0, 1.0)])
    assert recs[1] == (1, 4.0)
    assert recs[2] == (0, 0.0)


@pytest.mark.parametrize("rows_per_bucket", [1, 2])
def test_split_senders_give_identical_results(spark, rows_per_bucket):
    pairs = [(1, j) for j in range(2, 30)] + [(j, 1) for j in range(2, 10)] + [(5, 6), (6, 7)]
    profiles = [(j, float(j % 7), float(j % 5), 3.0) for j in range(1, 30)]
    edges = edges_df(spark, pairs)
    plain = {r["user_id"]: r["rank"] for r in ranking.pagerank(edges).collect()}
    split = {
        r["user_id"]: r["rank"]
        for r in ranking.pagerank_rounds(edges, rows_per_bucket=rows_per_bucket).ranks.collect()
    }
    assert plain.keys() == split.keys()
    assert all(abs(plain[k] - split[k]) < 1e-15 for k in plain)
    prof = profiles_df(spark, profiles)
    a = recommendations.pick_recommendations(recommendations.propagate(edges, prof))
    b = recommendations.pick_recommendations(
        recommendations.propagate(edges, prof, rows_per_bucket=rows_per_bucket)
    )
    assert sorted(a.collect()) == sorted(b.collect())


def test_text_ids_keep_leading_zeros_apart(spark):
    text = edges_df(spark, [("007", "7")], "string")
    assert graph.graph_counts(text).collect()[0]["num_vertices"] == 2
    typed = edges_df(spark, [(7, 7)])
    assert graph.graph_counts(typed).collect()[0]["num_vertices"] == 1


def test_reciprocal_and_self_follows(spark):
    pairs = [(1, 2), (2, 1), (2, 1), (3, 3), (3, 4)]
    mutual = graph.reciprocal_follows(edges_df(spark, pairs)).collect()
    assert [(r["user_a"], r["user_b"]) for r in mutual] == [(1, 2)]
    loops = graph.self_follows(edges_df(spark, pairs)).collect()
    assert [(r["user_id"], r["rows"]) for r in loops] == [(3, 1)]


def test_adjacency_lists_keep_repeats_sorted(spark):
    rows = graph.adjacency_lists(edges_df(spark, [(1, 3), (1, 2), (1, 3), (2, 2)])).collect()
    got = {r["user_id"]: (r["followees"], r["out_degree"]) for r in rows}
    assert got == {1: ([2, 3, 3], 3), 2: ([2], 1)}


def test_degree_distributions_cover_all_vertices(spark):
    pairs = [(1, 2), (1, 3), (2, 3)]
    ins = {r["followers"]: r["users"] for r in graph.in_degree_distribution(edges_df(spark, pairs)).collect()}
    outs = {r["following"]: r["users"] for r in graph.out_degree_distribution(edges_df(spark, pairs)).collect()}
    assert ins == {0: 1, 1: 1, 2: 1}
    assert outs == {2: 1, 1: 1, 0: 1}


def test_ranks_sum_to_one_and_do_not_depend_on_partitioning(spark):
    pairs = [(i, (i * 7) % 23) for i in range(40)] + [(i, 99) for i in range(5)]
    edges = edges_df(spark, pairs)
    a = {r["user_id"]: r["rank"] for r in ranking.pagerank(edges).collect()}
    b = {r["user_id"]: r["rank"] for r in ranking.pagerank(edges.repartition(3)).collect()}
    assert abs(sum(a.values()) - 1.0) < 1e-12
    assert all(abs(a[k] - b[k]) < 1e-15 for k in a)


def test_recommended_frequency_never_falls_with_more_rounds(spark):
    pairs = [(i, i + 1) for i in range(1, 15)] + [(15, 1)]
    profiles = [(i, float(i % 9), 3.5, 1.0) for i in range(1, 16)]
    edges, prof = edges_df(spark, pairs), profiles_df(spark, profiles)
    previous = None
    for rounds in (1, 3, 10):
        got = {
            r["user_id"]: r["post_frequency"]
            for r in recommendations.recommend(edges, prof, rounds=rounds).collect()
        }
        if previous:
            assert all(got[k] >= previous[k] for k in got)
        previous = got
