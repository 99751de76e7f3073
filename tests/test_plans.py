"""Physical-plan properties: JVM-only operators, fused top-k, fixed per-round plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from follownet.operators import graph, ranking, recommendations
from follownet.operators.prepared import prepare_graph
from follownet.operators.rounds import CheckpointRounds
from follownet.plans import jobs
from follownet.sources import edge_lines
from follownet.sources.tables import read_edges, read_topic_profiles


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tables(data_root):
    tables = os.path.join(data_root, "sf0.001")
    return os.path.join(tables, "follows.parquet"), os.path.join(tables, "topic_profiles.parquet")


def test_counting_plans_have_no_python_and_prune_columns(spark, data_root):
    follows, _ = _tables(data_root)
    edges = read_edges(spark, follows)
    for df in (graph.graph_counts(edges), graph.follower_counts(edges), graph.vertex_degrees(edges)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "followed_at" not in plan.split("ReadSchema:")[-1]


def test_top_k_is_a_single_take_ordered(spark, data_root):
    follows, _ = _tables(data_root)
    plan = _plan(graph.top_followed(read_edges(spark, follows)))
    assert "TakeOrderedAndProject" in plan
    assert "Sort [" not in plan


def test_rank_round_reuses_edge_partitioning_and_stays_small(spark, data_root):
    follows, _ = _tables(data_root)
    edges = read_edges(spark, follows)
    prepared = prepare_graph(edges)
    n = prepared.num_vertices
    ranks = prepared.users.select("user_id", F.lit(1.0 / n).alias("rank"), "out_rows", "buckets")
    store = CheckpointRounds()
    sizes = []
    for t in range(1, 4):
        step = ranking.rank_step(ranks, prepared, 0.0)
        plan = _plan(step)
        assert "Python" not in plan
        # The persisted edge table is read where it lies: no exchange just above its scan.
        lines = plan.splitlines()
        scans = [i for i, line in enumerate(lines) if "InMemoryTableScan [follower" in line]
        assert scans
        for i in scans:
            assert not any("Exchange" in line for line in lines[max(0, i - 2) : i])
        sizes.append(len(step._jdf.queryExecution().optimizedPlan().toString().splitlines()))
        ranks, _ = store.save(t, step, [])
    # From the second round on, each round starts from a checkpoint: the plan no longer grows.
    assert len(set(sizes[1:])) == 1


def test_propagation_round_reuses_topic_edge_partitioning(spark, data_root):
    follows, profiles = _tables(data_root)
    edges = read_edges(spark, follows)
    prof = read_topic_profiles(spark, profiles)
    captured = []
    original = recommendations.propagation_step

    def spy(*args):
        step = original(*args)
        captured.append(_plan(step))
        return step

    recommendations.propagation_step = spy
    try:
        recommendations.propagate(edges, prof, rounds=2)
    finally:
        recommendations.propagation_step = original
    assert captured
    for plan in captured:
        lines = plan.splitlines()
        scans = [i for i, line in enumerate(lines) if "InMemoryTableScan [followee" in line or "InMemoryTableScan [follower" in line]
        assert scans
        for i in scans:
            assert not any("Exchange" in line for line in lines[max(0, i - 2) : i])


def test_propagation_round_plan_does_not_grow(spark, data_root):
    follows, profiles = _tables(data_root)
    edges = read_edges(spark, follows)
    prof = read_topic_profiles(spark, profiles)
    sizes = []
    for rounds in (2, 5):
        result = recommendations.propagate(edges, prof, rounds=rounds)
        plan = result.candidates._jdf.queryExecution().optimizedPlan().toString()
        sizes.append(len(plan.splitlines()))
        assert "Python" not in _plan(result.candidates)
    assert sizes[0] == sizes[1]


def _counted(spark, rows, column: str):
    """``rows``, and a counter that grows with every row that is read."""
    read = spark.sparkContext.accumulator(0)

    @F.udf(rows.schema[column].dataType)
    def seen(value):
        read.add(1)
        return value

    return rows.withColumn(column, seen.asNondeterministic()(column)), read


def test_ranks_and_recommendations_read_their_edges_once(spark, data_root, workdir):
    follows, profiles = _tables(data_root)
    edges, read = _counted(spark, read_edges(spark, follows), "follower")
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    found = jobs.rank_and_recommend_job(
        spark, edges, read_topic_profiles(spark, profiles), f"{workdir}/ranks", f"{workdir}/picks", rounds=2
    )
    assert read.value == read_edges(spark, follows).count() and found.count() > 0
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_checked_edge_lines_are_parsed_once(spark, data_root, workdir):
    graph_lines, read = _counted(spark, spark.read.parquet(f"{data_root}/sf0.001/graph_lines.parquet"), "value")
    total = spark.read.parquet(f"{data_root}/sf0.001/graph_lines.parquet").count()
    edges = edge_lines.strict_integer_edges(graph_lines)
    assert edges.count() == total == read.value

    with pytest.raises(edge_lines.MalformedEdgeLines, match="too_few_tokens"):
        edge_lines.strict_integer_edges(graph_lines.unionByName(spark.createDataFrame([("7",)], "value string")))

    follow_lines, read = _counted(spark, spark.read.parquet(f"{data_root}/sf0.001/follow_lines.parquet"), "value")
    found = jobs.ingest_edge_lines(spark, follow_lines, f"{workdir}/edges", f"{workdir}/refused")
    assert read.value == sum(found.values()) and min(found.values()) > 0
