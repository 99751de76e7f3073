"""Reports over a folder of tables, one function per report.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``follows``, ``follow_lines``, ``topic_profiles`` and ``profile_lines`` as
Parquet, reads what it needs, and returns a DataFrame. Reports that write
files (jobs, incremental tables, streams) use a fresh folder under the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.operators import (
    activity,
    approx,
    changes,
    graph,
    leaders,
    lines,
    neighbours,
    profiles,
    ranking,
    recommendations,
    refresh,
    routes,
    structure,
)
from follownet.operators.prepared import folded_edges, prepared
from follownet.plans import incremental, jobs, monthly
from follownet.settings import DAMPING, INTEREST_THRESHOLD, ROUNDS, TOP_K, TOPICS
from follownet.sources import fs
from follownet.sources.edge_lines import integer_edges, malformed_edge_lines, text_edges
from follownet.sources.profile_lines import parse_profile_lines, profile_line_rejects
from follownet.sources.staging import staged
from follownet.sources.tables import (
    read_edges,
    read_follow_changes,
    read_follows,
    read_lines,
    read_topic_profiles,
    table_path,
)
from follownet.streaming import follows_stream as streams


def _follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_follows(spark, table_path(tables_dir, "follows"))


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_edges(spark, table_path(tables_dir, "follows"))


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_profiles(spark, table_path(tables_dir, "topic_profiles"))


def _edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, table_path(tables_dir, "follow_lines"), "parquet")


def _profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, table_path(tables_dir, "profile_lines"), "parquet")


# Typed graph structure ---------------------------------------------------------


def vertex_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.vertices(_edges(spark, tables_dir))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.graph_counts(_edges(spark, tables_dir))


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.follower_counts(_edges(spark, tables_dir))


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.following_counts(_edges(spark, tables_dir))


def most_followed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.top_followed(_edges(spark, tables_dir), TOP_K)


def most_followed_in_two_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``followee, count`` of the 100 most-followed users, counting only those whom summaries can't rule out."""
    return leaders.top_followed_in_two_passes(_edges(spark, tables_dir), TOP_K)


def followee_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.adjacency_lists(_edges(spark, tables_dir))


def users_following_nobody(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.dangling_vertices(_edges(spark, tables_dir))


def users_followed_by_nobody(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.unfollowed_vertices(_edges(spark, tables_dir))


def in_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.in_degree_distribution(_edges(spark, tables_dir))


def out_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.out_degree_distribution(_edges(spark, tables_dir))


def repeated_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.duplicate_edges(_follows(spark, tables_dir))


def self_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.self_follows(_edges(spark, tables_dir))


def mutual_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.reciprocal_follows(_edges(spark, tables_dir))


def sparse_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return structure.follow_chains(_edges(spark, tables_dir))


def shared_audiences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return structure.audience_overlap(_edges(spark, tables_dir), TOP_K)


# Approximate statistics --------------------------------------------------------


def estimated_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_graph_counts(_edges(spark, tables_dir))


def estimated_most_followed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_followed(_edges(spark, tables_dir), TOP_K)


def in_degree_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.in_degree_quantiles(_edges(spark, tables_dir))


def estimated_distinct_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_followers(_edges(spark, tables_dir))


# Time-based reports ------------------------------------------------------------


def new_followers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_new_followers(_follows(spark, tables_dir))


def arrival_lag_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.follow_arrival_lag(_follows(spark, tables_dir))


# Raw edge lines ----------------------------------------------------------------


def text_in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.follower_counts(text_edges(_edge_lines(spark, tables_dir)))


def text_vertex_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.vertices(text_edges(_edge_lines(spark, tables_dir)))


def ids_with_several_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.text_id_collisions(_edge_lines(spark, tables_dir))


def integer_id_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.graph_counts(integer_edges(_edge_lines(spark, tables_dir)))


def edge_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.edge_line_summary(_edge_lines(spark, tables_dir))


def edge_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_edge_lines(_edge_lines(spark, tables_dir))


def text_edge_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text-id edges written as a Parquet table and read back."""
    out = fs.new_scratch_dir(spark, "text_edges")
    text_edges(_edge_lines(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def integer_edge_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer edges, their quarantine and the number of lines in each written as Parquet; returns the edges read back."""
    out = fs.new_scratch_dir(spark, "integer_edges")
    counts = jobs.ingest_edge_lines(spark, _edge_lines(spark, tables_dir), f"{out}/edges", f"{out}/quarantine")
    spark.createDataFrame([(counts["valid"], counts["quarantined"])], "valid long, quarantined long").write.parquet(
        f"{out}/line_counts"
    )
    return spark.read.parquet(f"{out}/edges")


def counts_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counting job's two report lines, numbered."""
    out = fs.new_scratch_dir(spark, "counts_report")
    jobs.count_graph_job(spark, table_path(tables_dir, "follow_lines"), out, "parquet")
    return jobs.numbered_report_lines(spark, out)


def counting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fs.new_scratch_dir(spark, "counts_job")
    return jobs.count_graph_job(spark, table_path(tables_dir, "follow_lines"), out, "parquet")


def most_followed_parquet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fs.new_scratch_dir(spark, "top_followed_parquet")
    return jobs.top_followed_parquet_job(spark, table_path(tables_dir, "follow_lines"), out, "parquet")


def most_followed_tsv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fs.new_scratch_dir(spark, "top_followed_tsv")
    return jobs.top_followed_tsv_job(spark, table_path(tables_dir, "follow_lines"), out, "parquet")


# Profiles ----------------------------------------------------------------------


def profile_table_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile lines parsed and written as a Parquet table, read back."""
    out = fs.new_scratch_dir(spark, "profile_lines")
    parse_profile_lines(_profile_lines(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def profile_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_line_rejects(_profile_lines(spark, tables_dir))


def merged_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.clean_profiles(_profiles(spark, tables_dir))


def profile_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.profile_quality_report(_profiles(spark, tables_dir), _edges(spark, tables_dir))


def users_without_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.missing_profiles(_edges(spark, tables_dir), _profiles(spark, tables_dir))


def profiles_outside_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.stray_profiles(_edges(spark, tables_dir), _profiles(spark, tables_dir))


def topic_interests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.user_interests(_edges(spark, tables_dir), _profiles(spark, tables_dir))


# PageRank ----------------------------------------------------------------------


def ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.pagerank(_edges(spark, tables_dir))


def ranks_after_one_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.pagerank(_edges(spark, tables_dir), rounds=1)


def ranks_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.rank_history(ranking.pagerank_rounds(_edges(spark, tables_dir)))


def dangling_mass_per_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.dangling_mass_table(ranking.pagerank_rounds(_edges(spark, tables_dir), keep_history=False))


def top_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranks(spark, tables_dir).orderBy(F.desc("rank"), F.asc("user_id")).limit(TOP_K)


def rank_movement_per_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.round_deltas(ranking.pagerank_rounds(_edges(spark, tables_dir)))


def rank_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.pagerank_summary(ranking.pagerank_rounds(_edges(spark, tables_dir), keep_history=False))


def ranks_by_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.rank_by_follower_bucket(_edges(spark, tables_dir), ranks(spark, tables_dir))


def resumable_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank whose rounds are committed as tables, so a rerun resumes.

    A rerun on the same input picks up the committed rounds, and a changed
    input starts afresh.
    """
    state = f"{fs.scratch_root(spark)}/follownet/pagerank_rounds"
    return jobs.restartable_pagerank(spark, _edges(spark, tables_dir), state)


def rank_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks written as ``user_id<TAB>rank`` lines, read back as rows."""
    out = fs.new_scratch_dir(spark, "rank_lines")
    jobs.write_rank_lines(ranks(spark, tables_dir), out)
    return jobs.read_rank_lines(spark, out)


# Recommendations ---------------------------------------------------------------


def _propagation(spark: SparkSession, tables_dir: str) -> recommendations.Propagation:
    return recommendations.propagate(_edges(spark, tables_dir), _profiles(spark, tables_dir))


def topic_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommendations.pick_recommendations(_propagation(spark, tables_dir))


def recommendations_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommendations.pick_recommendations(_propagation(spark, tables_dir), recommendations.USER_ID)


def candidates_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _propagation(spark, tables_dir).candidates.select("user_id", "topic", "freq", "src")


def candidate_changes_per_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    changed = _propagation(spark, tables_dir).changed
    rows = [(t + 1, int(c)) for t, c in enumerate(changed)]
    return spark.createDataFrame(rows, "round int, changed long")


def topic_reach_per_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and round, how many interested users hold a pair that came from someone else."""
    reached = _propagation(spark, tables_dir).reached
    rows = [(topic, t, found[topic]) for topic in TOPICS for t, found in enumerate(reached, 1)]
    return spark.createDataFrame(rows, "topic string, round int, reached long")


def poster_reach_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommendations.topic_influence(_propagation(spark, tables_dir))


def recommendation_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommendations.most_recommended_users(topic_picks(spark, tables_dir))


def self_recommended(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommendations.self_recommendations(topic_picks(spark, tables_dir))


def interests_and_picks_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommendations.topic_interest_counts(_propagation(spark, tables_dir))


def recommendation_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations written as tab-separated lines, read back as text."""
    out = fs.new_scratch_dir(spark, "recommendation_lines")
    jobs.write_recommendation_lines(topic_picks(spark, tables_dir), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def user_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: follower and following counts, distinct followers, rank and recommendation."""
    pairs = folded_edges(_edges(spark, tables_dir))
    degrees = graph.vertex_degrees(pairs, "n")
    distinct = graph.distinct_followers(pairs).withColumnRenamed("followee", "user_id")
    with prepared(pairs, _profiles(spark, tables_dir)) as whole:
        rank, recs = ranking.pagerank(whole), recommendations.recommend(whole)
    joined = degrees.join(distinct, "user_id", "left").join(rank, "user_id", "left").join(recs, "user_id", "left")
    return joined.select(
        "user_id",
        "followers",
        F.coalesce(F.col("distinct_followers"), F.lit(0)).cast("long").alias("distinct_followers"),
        "following",
        "rank",
        "recommended_user",
        "post_frequency",
    )


def contact_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely each user's contacts are connected, to tell communities from loose or bought audiences."""
    return neighbours.user_triangles(_edges(spark, tables_dir))


def estimated_interests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic values for users without a profile, from those of the users they follow."""
    return profiles.estimated_profiles(_edges(spark, tables_dir), _profiles(spark, tables_dir))


def ways_of_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Through whom, on which topic and over how many follows each recommendation came, to explain it."""
    directory = fs.new_scratch_dir(spark, "recommendation_routes")
    return routes.recommendation_routes(_edges(spark, tables_dir), _profiles(spark, tables_dir), directory)


# Jobs over whole inputs --------------------------------------------------------


def rank_and_recommend_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fs.new_scratch_dir(spark, "rank_and_recommend")
    return jobs.rank_and_recommend_tables_job(
        spark,
        table_path(tables_dir, "follows"),
        table_path(tables_dir, "topic_profiles"),
        f"{out}/ranks",
        f"{out}/recommendations",
    )


def rank_and_recommend_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fs.new_scratch_dir(spark, "rank_and_recommend_text")
    return jobs.rank_and_recommend_text_job(
        spark,
        table_path(tables_dir, "graph_lines"),
        table_path(tables_dir, "profile_lines"),
        f"{out}/ranks",
        f"{out}/recommendations",
        lines_format="parquet",
    )


def suggested_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten accounts that most of each user's followees follow, written as Parquet and read back."""
    out = fs.new_scratch_dir(spark, "follow_suggestions")
    return jobs.follow_suggestions_job(spark, table_path(tables_dir, "follows"), f"{out}/suggestions")


# Incremental tables and streams -------------------------------------------------


def merged_edge_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follow log merged month by month (of ``loaded_at``) into a one-row-per-edge table."""
    table = incremental.EdgeTable(spark, fs.new_scratch_dir(spark, "edge_table"))
    incremental.merge_follows_by_month(spark, _follows(spark, tables_dir), table)
    return table.read()


def merged_profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic profiles merged batch by batch into a one-row-per-user table."""
    table = incremental.ProfileTable(spark, fs.new_scratch_dir(spark, "profile_table"))
    incremental.merge_in_batches(
        _profiles(spark, tables_dir), table, fs.fingerprint(spark, table_path(tables_dir, "topic_profiles"))
    )
    return table.read()


def _run_stream(spark: SparkSession, tables_dir: str, name: str, start, read, table: str = "follows") -> DataFrame:
    """Run a streaming query over a table until it has read everything."""
    paths = streams.StreamPaths.under(fs.new_scratch_dir(spark, name))
    streams.run_until_done(start(spark, table_path(tables_dir, table), paths))
    return read(spark, paths)


def streamed_in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_stream(
        spark, tables_dir, "follower_counts_stream", streams.start_follower_counts, streams.read_follower_counts
    )


def streamed_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_stream(
        spark, tables_dir, "graph_counts_stream", streams.start_graph_counts, streams.read_graph_counts
    )


def streamed_most_followed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_stream(
        spark, tables_dir, "top_followed_stream", streams.start_top_followed, streams.read_top_followed
    )


def streamed_new_followers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_stream(
        spark,
        tables_dir,
        "daily_new_followers_stream",
        streams.start_daily_new_followers,
        streams.read_daily_new_followers,
    )


# Follows and unfollows ------------------------------------------------------------

#: Recommendations are refreshed for the changes from this moment on.
REFRESHED_FROM = "2025-12-01 00:00:00 UTC"


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_follow_changes(spark, table_path(tables_dir, "follow_changes"))


def current_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed merged as one delivery into a table of who follows whom now."""
    table = incremental.FollowGraphTable(spark, fs.new_scratch_dir(spark, "follow_graph"))
    table.merge(fs.fingerprint(spark, table_path(tables_dir, "follow_changes")), _changes(spark, tables_dir))
    return table.current()


def follow_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed merged in batches, in no order, into a table of who followed whom from when to when."""
    table = incremental.FollowHistoryTable(spark, fs.new_scratch_dir(spark, "follow_history"))
    delivery = fs.fingerprint(spark, table_path(tables_dir, "follow_changes"))
    return incremental.merge_in_batches(_changes(spark, tables_dir), table, delivery).read()


def current_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return structure.follow_components(changes.current_edges(_changes(spark, tables_dir)))


def streamed_current_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_stream(
        spark,
        tables_dir,
        "current_follower_counts",
        streams.start_current_follower_counts,
        streams.read_current_follower_counts,
        "follow_changes",
    )


def refreshed_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose recommendation differs since the last refresh, written as Parquet and read back."""
    feed = _changes(spark, tables_dir)
    before = feed.where(F.col("changed_at") < F.expr(f"timestamp'{REFRESHED_FROM}'"))
    old = refresh.refreshed(refresh.no_rounds(_profiles(spark, tables_dir)), changes.current_edges(before))
    new = refresh.refreshed(old, changes.current_edges(feed))
    return staged(recommendations.changed_recommendations(old.recommendations(), new.recommendations()), "refresh")


def recommendation_refreshes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, how many users get another recommendation, to choose how often to refresh them."""
    return monthly.refreshes_by_month(_changes(spark, tables_dir), _profiles(spark, tables_dir))


def recommendation_uptake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, how many users follow the account that was recommended to them, to see whether it works."""
    return monthly.uptake_by_month(_changes(spark, tables_dir), _profiles(spark, tables_dir))


# Reference SQL (DuckDB, over views ``follows`` and ``topic_profiles``) for the per-user summary.
USER_GRAPH_SUMMARY_SQL = (
    "WITH "
    + ",\n".join(
        ranking.pagerank_ctes(ROUNDS, DAMPING)
        + [c for c in recommendations.propagation_ctes(ROUNDS, INTEREST_THRESHOLD) if not c.startswith("v AS")]
        + [
            """deg AS (SELECT user_id, sum(fi) AS followers, sum(fo) AS following FROM (
                 SELECT followee AS user_id, 1 AS fi, 0 AS fo FROM follows
                 UNION ALL SELECT follower, 0, 1 FROM follows) GROUP BY user_id)""",
            """dist AS (SELECT followee AS user_id, count(DISTINCT follower) AS distinct_followers
                 FROM follows GROUP BY followee)""",
            "rec AS (" + recommendations.pick_sql(ROUNDS, "freq DESC, topic_index ASC") + ")",
        ]
    )
    + f"""
SELECT v.user_id, deg.followers, coalesce(dist.distinct_followers, 0) AS distinct_followers,
       deg.following, rank, rec.recommended_user, rec.post_frequency
FROM v JOIN deg USING (user_id) LEFT JOIN dist USING (user_id)
JOIN r{ROUNDS} USING (user_id) JOIN rec USING (user_id)"""
)
