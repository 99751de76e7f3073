"""Structured Streaming queries over a stream of follow-log files."""

from follownet.streaming.follows_stream import (
    StreamPaths,
    follow_stream,
    read_daily_new_followers,
    read_follower_counts,
    read_graph_counts,
    read_top_followed,
    run_until_done,
    start_daily_new_followers,
    start_follower_counts,
    start_graph_counts,
    start_top_followed,
)

__all__ = [
    "StreamPaths",
    "follow_stream",
    "read_daily_new_followers",
    "read_follower_counts",
    "read_graph_counts",
    "read_top_followed",
    "run_until_done",
    "start_daily_new_followers",
    "start_follower_counts",
    "start_graph_counts",
    "start_top_followed",
]
