"""Exactly-once behaviour of streams, merge tables and resumable PageRank."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from follownet.operators import graph, ranking
from follownet.operators.activity import daily_new_followers
from follownet.operators.profiles import clean_profiles
from follownet.operators.rounds import TableRounds
from follownet.plans import incremental, jobs
from follownet.sources import fs
from follownet.sources.tables import read_follows, read_topic_profiles
from follownet.streaming import follows_stream as streams


def _split_follows(spark, tables_dir, out_dir, parts=4):
    """Write the follow table as several files, one per arrival slice."""
    follows = read_follows(spark, os.path.join(tables_dir, "follows.parquet"))
    sliced = follows.withColumn("slice", F.pmod(F.xxhash64("loaded_at", "follower"), F.lit(parts)))
    for i in range(parts):
        sliced.where(F.col("slice") == i).drop("slice").coalesce(1).write.parquet(f"{out_dir}/part{i}")
    return follows


def test_streams_survive_restart_and_match_batch_results(spark, data_root, workdir):
    tables = os.path.join(data_root, "sf0.001")
    follows = _split_follows(spark, tables, f"{workdir}/slices")
    source = f"{workdir}/source"
    os.makedirs(source)
    files = sorted(
        os.path.join(f"{workdir}/slices", d, f)
        for d in os.listdir(f"{workdir}/slices")
        for f in os.listdir(os.path.join(f"{workdir}/slices", d))
        if f.endswith(".parquet")
    )
    paths = {name: streams.StreamPaths.under(f"{workdir}/{name}") for name in ("fc", "gc", "top", "daily")}
    starts = {
        "fc": streams.start_follower_counts,
        "gc": streams.start_graph_counts,
        "top": streams.start_top_followed,
        "daily": streams.start_daily_new_followers,
    }
    # Two runs: the first sees half of the files, the restart sees the rest.
    for batch in (files[:2], files[2:]):
        for i, f in enumerate(batch):
            os.link(f, os.path.join(source, f"{len(os.listdir(source))}-{i}.parquet"))
        for name, start in starts.items():
            streams.run_until_done(start(spark, source, paths[name], max_files_per_trigger=1))

    edges = follows.select("follower", "followee")
    fc = sorted(tuple(r) for r in streams.read_follower_counts(spark, paths["fc"]).collect())
    assert fc == sorted(tuple(r) for r in graph.follower_counts(edges).collect())
    assert streams.read_graph_counts(spark, paths["gc"]).collect() == graph.graph_counts(edges).collect()
    top = [tuple(r) for r in streams.read_top_followed(spark, paths["top"]).orderBy(F.desc("count"), "followee").collect()]
    assert top == [tuple(r) for r in graph.top_followed(edges).collect()]
    daily = streams.read_daily_new_followers(spark, paths["daily"])
    exact = daily_new_followers(follows).select(
        "followee", "day", F.col("new_followers").alias("all_new"), F.col("follows").alias("all_follows")
    )
    # Rows later than the lateness limit may be dropped by the stream, never added.
    assert daily.join(exact, ["followee", "day"], "left_anti").count() == 0
    over = daily.join(exact, ["followee", "day"]).where(
        (F.col("new_followers") > F.col("all_new")) | (F.col("follows") > F.col("all_follows"))
    )
    assert over.count() == 0


def test_edge_table_replay_and_resume_change_nothing(spark, data_root, workdir):
    tables = os.path.join(data_root, "sf0.001")
    follows = read_follows(spark, os.path.join(tables, "follows.parquet"))
    table = incremental.EdgeTable(spark, f"{workdir}/edges")
    month = incremental.utc_month(F.col("loaded_at"))
    months = sorted(r[0] for r in follows.select(month).distinct().collect())
    # The first half arrives, then the whole log, then the same log again.
    first_half = follows.where(month < months[len(months) // 2])
    incremental.merge_follows_by_month(spark, first_half, table)
    incremental.merge_follows_by_month(spark, follows, incremental.EdgeTable(spark, f"{workdir}/edges"))
    pieces = table.log.keys()
    incremental.merge_follows_by_month(spark, follows, table)
    assert table.log.keys() == pieces and len(pieces) == len(months)
    got = sorted(tuple(r) for r in table.read().collect())
    want = follows.groupBy("follower", "followee").agg(
        F.min("followed_at"), F.min("loaded_at"), F.max("loaded_at"), F.count(F.lit(1)).cast("long")
    )
    assert got == sorted(tuple(r) for r in want.collect())
    table.compact()
    assert sorted(tuple(r) for r in table.read().collect()) == got


def test_profile_table_equals_clean_profiles_for_any_batching(spark, data_root, workdir):
    tables = os.path.join(data_root, "odd")
    profiles = read_topic_profiles(spark, os.path.join(tables, "topic_profiles.parquet"))
    want = sorted(tuple(r) for r in clean_profiles(profiles).collect())
    for batches in (1, 3):
        table = incremental.ProfileTable(spark, f"{workdir}/p{batches}")
        incremental.merge_in_batches(profiles, table, "first", batches)
        incremental.merge_in_batches(profiles, table, "first", batches)
        assert sorted(tuple(r) for r in table.read().collect()) == want


def test_rows_that_arrive_in_a_merged_month_are_merged(spark, workdir):
    old = [(1, 2, "2025-01-01 00:00:00", "2025-01-05 00:00:00"), (3, 4, "2025-02-01 00:00:00", "2025-02-05 00:00:00")]
    new = [(1, 2, "2025-01-03 00:00:00", "2025-01-20 00:00:00"), (5, 6, "2025-01-04 00:00:00", "2025-01-21 00:00:00")]
    table = incremental.EdgeTable(spark, f"{workdir}/edges")
    incremental.merge_follows_by_month(spark, _follow_rows(spark, old), table)
    table.compact()
    for _ in range(2):
        incremental.merge_follows_by_month(spark, _follow_rows(spark, old + new), table)
        assert {(r["follower"], r["followee"]): r["deliveries"] for r in table.read().collect()} == {
            (1, 2): 2, (3, 4): 1, (5, 6): 1,
        }
    table.compact()
    assert table.batch_count() == 0 and table.read().count() == 3
    # Another row of the month that was merged twice, now that a snapshot holds it.
    late = [(7, 8, "2025-01-06 00:00:00", "2025-01-30 00:00:00")]
    incremental.merge_follows_by_month(spark, _follow_rows(spark, old + new + late), table)
    table.compact()
    assert sorted(r["deliveries"] for r in table.read().collect()) == [1, 1, 1, 2]


def test_folded_batches_are_not_looked_up_again(spark, workdir, monkeypatch):
    table = incremental.ProfileTable(spark, f"{workdir}/profiles")
    rows = spark.createDataFrame([(1, 3.0, 0.0, 7.0)], "user_id long, games double, movies double, music double")
    for batch in range(6):
        table.merge(f"{batch}", rows)
    table.compact()
    opened, read_text = [], fs.read_text
    monkeypatch.setattr(fs, "read_text", lambda spark, path: opened.append(path) or read_text(spark, path))
    assert not table.merge("3", rows) and table.merge("6", rows) and table.batch_count() == 1
    assert len(opened) == 2  # the snapshot and the batch after it


def test_profiles_of_a_second_delivery_are_merged(spark, workdir):
    schema = "user_id long, games double, movies double, music double"
    table = incremental.ProfileTable(spark, f"{workdir}/profiles")
    first, second = [(1, 3.0, 0.0, 7.0)], [(1, 5.0, None, 5.0), (2, 1.0, 1.0, 8.0)]
    for name, rows in (("monday", first), ("tuesday", second), ("tuesday", second)):
        incremental.merge_in_batches(spark.createDataFrame(rows, schema), table, name)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, 5.0, 0.0, 7.0), (2, 1.0, 1.0, 8.0)]


def test_pagerank_resumes_from_committed_rounds(spark, data_root, workdir):
    edges = read_follows(spark, os.path.join(data_root, "sf0.001", "follows.parquet")).select(
        "follower", "followee"
    )
    full = {r["user_id"]: r["rank"] for r in ranking.pagerank(edges).collect()}
    own_folder = f"{workdir}/state"
    state = jobs.rank_state_dir(edges, own_folder)
    # A run that stops after round 4, then a rerun that must finish rounds 5 to 10.
    ranking.pagerank_rounds(edges, rounds=4, store=TableRounds(spark, f"{state}/rounds"))
    resumed = {r["user_id"]: r["rank"] for r in jobs.restartable_pagerank(spark, edges, own_folder).collect()}
    assert resumed.keys() == full.keys()
    assert all(abs(resumed[k] - full[k]) < 1e-15 for k in full)
    assert sorted(TableRounds(spark, f"{state}/rounds").committed()) == list(range(1, 11))
    again = {r["user_id"]: r["rank"] for r in jobs.restartable_pagerank(spark, edges, own_folder).collect()}
    assert again == resumed


def test_stored_ranks_belong_to_their_edges_and_settings(spark, workdir):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (4, 1)], "follower long, followee long")
    more = edges.union(spark.createDataFrame([(4, 2)], edges.schema))
    for graph_edges, rounds, damping in ((edges, 1, 0.85), (edges, 10, 0.85), (edges, 10, 0.5), (more, 10, 0.85)):
        stored = jobs.restartable_pagerank(spark, graph_edges, workdir, rounds, damping).collect()
        fresh = {r["user_id"]: r["rank"] for r in ranking.pagerank(graph_edges, rounds, damping).collect()}
        assert {r["user_id"]: r["rank"] for r in stored} == fresh


def _follow_rows(spark, rows):
    """Made-up follow rows: (follower, followee, followed_at, loaded_at) as ISO strings."""
    df = spark.createDataFrame(rows, "follower long, followee long, followed_at string, loaded_at string")
    return df.select(
        "follower",
        "followee",
        F.to_timestamp("followed_at").alias("followed_at"),
        F.to_timestamp("loaded_at").alias("loaded_at"),
    )


def test_daily_stream_drops_rows_later_than_the_lateness_limit(spark, workdir):
    source = f"{workdir}/source"
    early = [(1, 9, "2025-03-01 10:00:00", "2025-03-01 10:00:05"), (2, 9, "2025-03-01 11:00:00", "2025-03-01 11:00:01")]
    late_ok = [(3, 9, "2025-02-27 09:00:00", "2025-03-02 00:00:00")]  # 2 days behind: kept
    too_late = [(4, 9, "2025-02-01 09:00:00", "2025-03-02 00:00:00")]  # 28 days behind: dropped
    paths = streams.StreamPaths.under(f"{workdir}/daily")
    for i, rows in enumerate((early, late_ok + too_late)):
        _follow_rows(spark, rows).coalesce(1).write.parquet(f"{source}/part{i}")
        streams.run_until_done(
            streams.start_daily_new_followers(spark, f"{source}/part*", paths, lateness="7 days")
        )
    got = {(str(r["day"]), r["new_followers"], r["follows"]) for r in streams.read_daily_new_followers(spark, paths).collect()}
    assert got == {("2025-03-01", 2, 2), ("2025-02-27", 1, 1)}


def test_replayed_micro_batch_is_counted_once_and_compaction_keeps_counts(spark, workdir):
    paths = streams.StreamPaths("unused", f"{workdir}/out")
    table = streams._counts_table(spark, paths)
    writer = streams._merged_writer(table)
    writer(spark.createDataFrame([(9, 3)], "followee long, count long"), 0)
    writer(spark.createDataFrame([(9, 3)], "followee long, count long"), 0)  # replayed after a restart
    writer(spark.createDataFrame([(9, 5), (4, 1)], "followee long, count long"), 1)
    assert table.batch_count() == 2
    table.compact()
    assert table.batch_count() == 0
    got = {r["followee"]: r["count"] for r in streams.read_follower_counts(spark, paths).collect()}
    assert got == {9: 5, 4: 1}


def test_pagerank_resume_with_other_bucket_sizes_is_exact(spark, workdir):
    pairs = [(0, j) for j in range(1, 400)] + [(j, (j * 7) % 50) for j in range(1, 200)]
    edges = spark.createDataFrame(pairs, "follower long, followee long")
    full = {r["user_id"]: r["rank"] for r in ranking.pagerank(edges).collect()}
    store = f"{workdir}/rounds"
    ranking.pagerank_rounds(edges, rounds=3, store=TableRounds(spark, store), rows_per_bucket=50)
    resumed = ranking.pagerank_rounds(edges, store=TableRounds(spark, store), rows_per_bucket=1_000)
    got = {r["user_id"]: r["rank"] for r in resumed.ranks.collect()}
    assert all(abs(got[k] - full[k]) < 1e-15 for k in full)
