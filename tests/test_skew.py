"""A user holding most edge rows is spread over partitions and changes no result."""

from __future__ import annotations

from pyspark.sql import functions as F

from follownet.operators import graph, ranking, recommendations
from follownet.operators.grid import Grid
from follownet.operators.prepared import prepare_graph
from tests.conftest import edges_df, profiles_df


def _skewed_pairs():
    hot = [(0, j) for j in range(1, 6001)]  # user 0 follows 6,000 users: three quarters of the rows
    rest = [((i * 7) % 500 + 1, (i * 13) % 500 + 1) for i in range(2000)]
    hub = [(j, 10_000) for j in range(1, 400)]  # and one account followed by 399 users
    return hot + rest + hub


def _partition_sizes(df):
    return [r["n"] for r in df.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()]


def test_hot_sender_edges_are_spread_over_partitions(spark):
    edges = edges_df(spark, _skewed_pairs())
    total = edges.count()
    plain = prepare_graph(edges, rows_per_bucket=1_000_000)
    split = prepare_graph(edges, rows_per_bucket=500)
    assert max(_partition_sizes(plain.edges)) > 0.7 * total
    assert max(_partition_sizes(split.edges)) < 0.4 * total
    assert split.users.where(F.col("buckets") > 1).count() == 1


def test_split_hot_sender_gives_the_same_ranks_and_recommendations(spark):
    edges = edges_df(spark, _skewed_pairs())
    a = {r["user_id"]: r["rank"] for r in ranking.pagerank_rounds(edges, rows_per_bucket=1_000_000).ranks.collect()}
    b = {r["user_id"]: r["rank"] for r in ranking.pagerank_rounds(edges, rows_per_bucket=500).ranks.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) <= 1e-15 + 1e-12 * a[k] for k in a)
    assert abs(sum(b.values()) - 1.0) < 1e-9

    users = sorted({u for pair in _skewed_pairs() for u in pair})
    profiles = profiles_df(spark, [(u, float(u % 11), 3.0 + (u % 3), 1.0) for u in users])
    plain = recommendations.pick_recommendations(
        recommendations.propagate(edges, profiles, rows_per_bucket=1_000_000)
    )
    split = recommendations.pick_recommendations(recommendations.propagate(edges, profiles, rows_per_bucket=500))
    assert sorted(plain.collect()) == sorted(split.collect())


def test_hub_followee_counts_are_exact(spark):
    edges = edges_df(spark, _skewed_pairs())
    counts = {r["followee"]: r["count"] for r in graph.follower_counts(edges).collect()}
    assert counts[10_000] == 399
    top = graph.top_followed(edges, k=1).collect()
    assert (top[0]["followee"], top[0]["count"]) == (10_000, 399)


def _rows_moved(prepared) -> int:
    """Shares sent to blocks and sums that leave them in one round."""
    sent = prepared.users.where("out_rows > 0").select(prepared.grid.blocks_of("user_id", "buckets")).count()
    return sent + prepared.edges.select(F.spark_partition_id(), "followee").distinct().count()


def test_dense_graph_moves_fewer_rows_in_a_grid(spark, monkeypatch):
    pairs = {(i * i % 401, i * 7 % 397) for i in range(60_000)}
    pairs |= {(0, j) for j in range(397)} | {(j, 1) for j in range(401)}  # hubs on both ends
    edges = edges_df(spark, pairs)
    grid = prepare_graph(edges, partitions=36, rows_per_bucket=60)
    ranks = dict(ranking.pagerank(grid).collect())
    sizes = _partition_sizes(grid.edges)
    assert (grid.grid.rows, grid.grid.columns) == (6, 6)
    assert len(sizes) == 36 and max(sizes) < 2 * len(pairs) / 36

    monkeypatch.setattr(Grid, "fitting", classmethod(lambda cls, partitions, *_: cls(partitions, 1)))
    lines = prepare_graph(edges, partitions=36, rows_per_bucket=60)
    by_sender = dict(ranking.pagerank(lines).collect())
    assert _rows_moved(grid) < _rows_moved(lines) / 2
    assert ranks.keys() == by_sender.keys() and all(abs(ranks[u] - by_sender[u]) < 1e-14 for u in ranks)
    grid.release()
    lines.release()
