"""DataFrame-to-DataFrame operators on the follow graph and topic profiles."""

from follownet.operators.activity import daily_new_followers, follow_arrival_lag
from follownet.operators.approx import (
    approx_distinct_followers,
    approx_graph_counts,
    approx_top_followed,
    in_degree_quantiles,
)
from follownet.operators.graph import (
    adjacency_lists,
    dangling_vertices,
    distinct_followers,
    duplicate_edges,
    follower_counts,
    following_counts,
    graph_counts,
    in_degree_distribution,
    out_degree_distribution,
    reciprocal_follows,
    self_follows,
    top_followed,
    unfollowed_vertices,
    vertex_degrees,
    vertices,
)
from follownet.operators.leaders import top_followed_in_two_passes
from follownet.operators.ranking import pagerank, pagerank_rounds, pagerank_summary, rank_history, round_deltas
from follownet.operators.profiles import (
    clean_profiles,
    missing_profiles,
    profile_quality_report,
    stray_profiles,
    user_interests,
)
from follownet.operators.recommendations import (
    most_recommended_users,
    pick_recommendations,
    propagate,
    recommend,
    self_recommendations,
    topic_influence,
    topic_interest_counts,
)
from follownet.operators.rounds import CheckpointRounds, TableRounds

__all__ = [
    "CheckpointRounds",
    "TableRounds",
    "adjacency_lists",
    "approx_distinct_followers",
    "approx_graph_counts",
    "approx_top_followed",
    "clean_profiles",
    "daily_new_followers",
    "dangling_vertices",
    "distinct_followers",
    "duplicate_edges",
    "follow_arrival_lag",
    "follower_counts",
    "following_counts",
    "graph_counts",
    "in_degree_distribution",
    "in_degree_quantiles",
    "missing_profiles",
    "most_recommended_users",
    "out_degree_distribution",
    "pagerank",
    "pagerank_rounds",
    "pagerank_summary",
    "pick_recommendations",
    "profile_quality_report",
    "propagate",
    "rank_history",
    "reciprocal_follows",
    "recommend",
    "round_deltas",
    "self_recommendations",
    "self_follows",
    "stray_profiles",
    "top_followed",
    "top_followed_in_two_passes",
    "topic_influence",
    "topic_interest_counts",
    "unfollowed_vertices",
    "user_interests",
    "vertex_degrees",
    "vertices",
]
