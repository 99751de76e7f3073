"""Reports compared with their reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from follownet.operators import (
    activity,
    changes,
    graph,
    lines,
    neighbours,
    profiles,
    ranking,
    recommendations,
    routes,
    structure,
)
from follownet.plans import incremental, jobs, reports
from follownet.sources import profile_lines
from follownet.sources.tables import read_edges

TABLES = ("follows", "topic_profiles", "follow_lines", "profile_lines", "follow_changes")


def ranks_from_fresh_rounds(spark, tables_dir):
    """Restartable PageRank in a folder of its own, so that nothing stored earlier is returned."""
    edges = read_edges(spark, os.path.join(tables_dir, "follows.parquet"))
    return jobs.restartable_pagerank(spark, edges, tempfile.mkdtemp(prefix="follownet-test-"))


CASES = [
    (reports.vertex_set, graph.VERTEX_SET_SQL),
    (reports.distinct_counts, graph.DISTINCT_COUNTS_SQL),
    (reports.in_degrees, graph.FOLLOWER_COUNTS_SQL),
    (reports.out_degrees, graph.FOLLOWING_COUNTS_SQL),
    (reports.most_followed, graph.TOP_FOLLOWED_SQL),
    (reports.followee_lists, graph.ADJACENCY_LISTS_SQL),
    (reports.users_following_nobody, graph.DANGLING_VERTICES_SQL),
    (reports.users_followed_by_nobody, graph.UNFOLLOWED_VERTICES_SQL),
    (reports.in_degree_histogram, graph.IN_DEGREE_DISTRIBUTION_SQL),
    (reports.out_degree_histogram, graph.OUT_DEGREE_DISTRIBUTION_SQL),
    (reports.self_loops, graph.SELF_FOLLOWS_SQL),
    (reports.mutual_follows, graph.RECIPROCAL_FOLLOWS_SQL),
    (reports.repeated_edges, graph.DUPLICATE_EDGES_SQL),
    (reports.merged_profiles, profiles.CLEAN_PROFILES_SQL),
    (reports.merged_profile_table, profiles.CLEAN_PROFILES_SQL),
    (reports.topic_interests, profiles.USER_INTERESTS_SQL),
    (reports.users_without_profile, profiles.MISSING_PROFILES_SQL),
    (reports.profiles_outside_graph, profiles.STRAY_PROFILES_SQL),
    (reports.profile_validation, profiles.PROFILE_QUALITY_REPORT_SQL),
    (reports.new_followers_per_day, activity.DAILY_NEW_FOLLOWERS_SQL),
    (reports.arrival_lag_per_day, activity.FOLLOW_ARRIVAL_LAG_SQL),
    (reports.text_in_degrees, lines.TEXT_FOLLOWER_COUNTS_SQL),
    (reports.text_vertex_set, lines.TEXT_VERTEX_SET_SQL),
    (reports.counting_job, lines.TEXT_DISTINCT_COUNTS_SQL),
    (reports.text_edge_table, lines.TEXT_EDGES_SQL),
    (reports.edge_line_quarantine, lines.MALFORMED_EDGE_LINES_SQL),
    (reports.edge_lines_report, lines.EDGE_LINE_SUMMARY_SQL),
    (reports.ranks, ranking.PAGERANK_SQL),
    (reports.ranks_after_one_round, ranking.PAGERANK_ONE_ROUND_SQL),
    (ranks_from_fresh_rounds, ranking.PAGERANK_SQL),
    (reports.rank_text_lines, ranking.PAGERANK_SQL),
    (reports.ranks_by_round, ranking.PAGERANK_BY_ROUND_SQL),
    (reports.dangling_mass_per_round, ranking.DANGLING_MASS_BY_ROUND_SQL),
    (reports.top_ranked, ranking.TOP_RANKED_USERS_SQL),
    (reports.rank_check, ranking.PAGERANK_SUMMARY_SQL),
    (reports.candidates_per_topic, recommendations.TOPIC_CANDIDATES_SQL),
    (reports.topic_picks, recommendations.TOPIC_RECOMMENDATIONS_SQL),
    (reports.recommendations_by_id, recommendations.TOPIC_RECOMMENDATIONS_ID_TIEBREAK_SQL),
    (reports.candidate_changes_per_round, recommendations.RECOMMENDATION_CHANGES_BY_ROUND_SQL),
    (reports.recommendation_reach, recommendations.MOST_RECOMMENDED_USERS_SQL),
    (reports.self_recommended, recommendations.SELF_RECOMMENDATIONS_SQL),
    (reports.interests_and_picks_per_topic, recommendations.TOPIC_INTEREST_COUNTS_SQL),
    (reports.user_summary, reports.USER_GRAPH_SUMMARY_SQL),
    (reports.integer_edge_table, lines.INTEGER_EDGES_SQL),
    (reports.integer_id_counts, lines.INTEGER_DISTINCT_COUNTS_SQL),
    (reports.ids_with_several_spellings, lines.TEXT_ID_COLLISIONS_SQL),
    (reports.most_followed_parquet_job, lines.TEXT_TOP_FOLLOWED_SQL),
    (reports.most_followed_tsv_job, lines.TEXT_TOP_FOLLOWED_SQL),
    (reports.counts_report_text, lines.COUNTS_REPORT_LINES_SQL),
    (reports.profile_table_from_lines, profile_lines.PROFILE_LINES_TABLE_SQL),
    (reports.profile_line_quarantine, profile_lines.PROFILE_LINE_REJECTS_SQL),
    (reports.merged_edge_table, incremental.EDGE_TABLE_SQL),
    (reports.rank_and_recommend_outputs, jobs.RANK_AND_RECOMMEND_SQL),
    (reports.streamed_in_degrees, graph.FOLLOWER_COUNTS_SQL),
    (reports.streamed_distinct_counts, graph.DISTINCT_COUNTS_SQL),
    (reports.streamed_most_followed, graph.TOP_FOLLOWED_SQL),
    (reports.rank_movement_per_round, ranking.PAGERANK_ROUND_DELTAS_SQL),
    (reports.poster_reach_per_topic, recommendations.TOPIC_INFLUENCE_SQL),
    (reports.current_graph, changes.CURRENT_EDGES_SQL),
    (reports.streamed_current_followers, changes.CURRENT_FOLLOWER_COUNTS_SQL),
    (reports.shared_audiences, structure.AUDIENCE_OVERLAP_SQL),
    (reports.ranks_by_popularity, ranking.RANK_BY_FOLLOWER_BUCKET_SQL),
    (reports.suggested_follows, neighbours.FOLLOW_SUGGESTIONS_SQL),
    (reports.contact_triangles, neighbours.USER_TRIANGLES_SQL),
    (reports.ways_of_recommendations, routes.RECOMMENDATION_ROUTES_SQL),
    (reports.follow_history, changes.FOLLOW_PERIODS_SQL),
]


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tzinfo") and value is not None and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def _duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, query, sql):
    tables_dir = os.path.join(data_root, folder)
    got = _rows(tuple(r) for r in query(spark, tables_dir).collect())
    want = _rows(_duck(tables_dir, sql))
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_match_reference_sql(spark, data_root, folder):
    """Means may differ in the last digit, as the order in which they are summed is open."""
    tables_dir = os.path.join(data_root, folder)
    got = sorted(tuple(r) for r in reports.estimated_interests(spark, tables_dir).collect())
    want = sorted(_duck(tables_dir, profiles.ESTIMATED_PROFILES_SQL))
    assert [(r[0], r[4]) for r in got] == [(r[0], r[4]) for r in want]
    assert [v for r in got for v in r[1:4]] == pytest.approx([v for r in want for v in r[1:4]], rel=1e-12)
