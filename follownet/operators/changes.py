"""Who follows whom now, from a feed of follows and unfollows in any order.

The latest change of a pair decides, by ``change_seq``; an unfollow wins over a
follow with the same number. So rows may come late, repeatedly or in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_change(action: Column) -> Column:
    """Whether a row is a follow or an unfollow, spelled exactly so."""
    return F.coalesce(action.isin("follow", "unfollow"), F.lit(False))


def change_order() -> Column:
    """``change_seq, gone``: the greatest of a pair's is its state."""
    return F.struct("change_seq", (F.col("action") == "unfollow").alias("gone"))


def current_edges(changes: DataFrame) -> DataFrame:
    """``follower, followee, change_seq`` of every pair whose latest change is a follow."""
    latest = changes.where(is_change(F.col("action"))).groupBy("follower", "followee").agg(F.max(change_order()).alias("latest"))
    return latest.where("NOT latest.gone").select("follower", "followee", "latest.change_seq")


def follow_periods(changes: DataFrame) -> DataFrame:
    """``follower, followee, from_seq, valid_from, valid_to``: from when to when each pair was followed.

    ``changes`` has one row for each pair and ``change_seq``, with ``gone`` (an
    unfollow) and ``at``. A follow opens a period unless one is open, and an
    unfollow closes it; ``valid_to`` is null while a period is open. Both
    windows share one sort, which can spill.
    """
    in_order = Window.partitionBy("follower", "followee").orderBy("change_seq")
    turns = changes.withColumn("before", F.lag("gone", 1, True).over(in_order)).where("gone != before")
    ended = turns.withColumn("valid_to", F.lead("at").over(in_order)).where("NOT gone")
    return ended.select("follower", "followee", F.col("change_seq").alias("from_seq"), F.col("at").alias("valid_from"), "valid_to")


# Reference SQL (DuckDB, over a view ``follow_changes``).
CURRENT_EDGES_SQL = """
SELECT follower, followee, max(change_seq) AS change_seq
FROM follow_changes c WHERE action IN ('follow', 'unfollow')
GROUP BY follower, followee
HAVING max(change_seq) FILTER (action = 'follow') > coalesce(max(change_seq) FILTER (action = 'unfollow'), -9223372036854775808)
"""

CURRENT_FOLLOWER_COUNTS_SQL = f"SELECT followee, count(*) AS followers FROM ({CURRENT_EDGES_SQL}) GROUP BY followee"

FOLLOW_PERIODS_SQL = """
WITH c AS (SELECT follower, followee, change_seq, bool_or(action = 'unfollow') AS gone,
                  min(changed_at) FILTER (action = 'unfollow') AS gone_at, min(changed_at) AS any_at
           FROM follow_changes WHERE action IN ('follow', 'unfollow') GROUP BY ALL),
s AS (SELECT *, lag(gone, 1, true) OVER (PARTITION BY follower, followee ORDER BY change_seq) AS before FROM c),
t AS (SELECT *, CASE WHEN gone THEN gone_at ELSE any_at END AS moment FROM s WHERE gone <> before),
u AS (SELECT *, lead(moment) OVER (PARTITION BY follower, followee ORDER BY change_seq) AS valid_to FROM t)
SELECT follower, followee, change_seq AS from_seq, moment AS valid_from, valid_to FROM u WHERE NOT gone
"""
