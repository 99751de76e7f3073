"""Topic profiles: cleaning, interests and validation against the follow graph.

A profile row gives a user's posting frequency on each topic. Raw rows may
repeat, disagree, hold nulls, NaN or negative values, or name users outside
the graph. The graph jobs use one cleaned row per user: the per-topic maximum
with null and NaN read as 0.0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.functions.values import zero_if_missing
from follownet.operators.graph import vertices
from follownet.settings import INTEREST_THRESHOLD, TOPICS


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """``user_id, games, movies, music``: one row per non-null user id.

    Each topic is the maximum over the user's rows, null and NaN counting as
    0.0, so exact repeats change nothing and the result does not depend on
    row order. Users outside the graph are kept.
    """
    return (
        profiles.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(*[F.max(zero_if_missing(F.col(t))).alias(t) for t in TOPICS])
    )


def topic_values(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """``user_id, games, movies, music`` for every row of ``users``.

    Users without a profile get 0.0 on every topic; profile users not in
    ``users`` are dropped.
    """
    cleaned = clean_profiles(profiles)
    joined = users.select("user_id").join(cleaned, "user_id", "left")
    return joined.select("user_id", *[F.coalesce(F.col(t), F.lit(0.0)).alias(t) for t in TOPICS])


def long_form(values: DataFrame) -> DataFrame:
    """``user_id, topic, topic_index, freq``: three rows per user, one per topic."""
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(t).alias("topic"), F.lit(i).alias("topic_index"), F.col(t).alias("freq"))
                for i, t in enumerate(TOPICS)
            ]
        )
    ).alias("x")
    return values.select("user_id", stack).select("user_id", "x.topic", "x.topic_index", "x.freq")


def user_interests(
    edges: DataFrame, profiles: DataFrame, threshold: float = INTEREST_THRESHOLD
) -> DataFrame:
    """``user_id, topic, freq, interested``: three rows per graph user."""
    values = topic_values(vertices(edges), profiles)
    return long_form(values).select(
        "user_id", "topic", "freq", (F.col("freq") >= F.lit(threshold)).alias("interested")
    )


def missing_profiles(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """``user_id`` of graph users with no profile row at all."""
    profiled = profiles.where(F.col("user_id").isNotNull()).select("user_id")
    return vertices(edges).join(profiled, "user_id", "left_anti")


def estimated_profiles(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """``user_id, games, movies, music, based_on`` for graph users without a profile.

    Each topic is the mean over the ``based_on`` users whom they follow and who
    have a profile, 0.0 if there are none. Repeated follows count once, and
    estimates are not estimated from.
    """
    known = clean_profiles(profiles)
    missing = missing_profiles(edges, profiles)
    unprofiled = edges.join(known.select(F.col("user_id").alias("follower")), "follower", "left_anti")
    followees = unprofiled.select("follower", "followee").distinct().withColumnRenamed("followee", "user_id")
    means = [F.avg(t).alias(t) for t in TOPICS]
    found = followees.join(known, "user_id").groupBy("follower").agg(*means, F.count(F.lit(1)).alias("based_on"))
    joined = missing.join(found, F.col("user_id") == F.col("follower"), "left")
    return joined.na.fill(0, [*TOPICS, "based_on"]).select("user_id", *TOPICS, "based_on")


def stray_profiles(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """``user_id, rows``: profile users who are in no edge, with their row counts."""
    counts = (
        profiles.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counts.join(vertices(edges), "user_id", "left_anti")


def profile_quality_report(profiles: DataFrame, edges: DataFrame) -> DataFrame:
    """One row of counts describing the raw profiles against the graph.

    ``rows, null_user_rows, repeated_users, exact_repeats, null_values,
    nan_values, negative_values, off_sum_rows, stray_users, missing_users``.
    Row-level counts come from one pass over the profiles, repeats from one
    grouping of identical rows, and users from one full join with the vertex
    set; the three one-row results are combined at the end.
    """
    cells = [F.col(t) for t in TOPICS]
    all_present = F.lit(True)
    for c in cells:
        all_present = all_present & c.isNotNull() & ~F.isnan(c)
    total = cells[0] + cells[1] + cells[2]
    row_level = profiles.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_rows"),
        sum(F.count_if(c.isNull()) for c in cells).alias("null_values"),
        sum(F.count_if(F.isnan(c)) for c in cells).alias("nan_values"),
        sum(F.count_if(c < F.lit(0.0)) for c in cells).alias("negative_values"),
        F.count_if(all_present & (F.abs(total - F.lit(10.0)) > F.lit(0.01))).alias("off_sum_rows"),
    )
    identical = profiles.groupBy("user_id", *TOPICS).agg(F.count(F.lit(1)).alias("n"))
    repeats = identical.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("exact_repeats"))

    per_user = (
        profiles.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    graph_users = vertices(edges).select("user_id", F.lit(True).alias("in_graph"))
    users = per_user.join(graph_users, "user_id", "full").agg(
        F.count_if(F.col("n") >= 2).alias("repeated_users"),
        F.count_if(F.col("n").isNotNull() & F.col("in_graph").isNull()).alias("stray_users"),
        F.count_if(F.col("n").isNull()).alias("missing_users"),
    )
    combined = row_level.crossJoin(repeats).crossJoin(users)
    return combined.select(
        "rows",
        "null_user_rows",
        "repeated_users",
        "exact_repeats",
        "null_values",
        "nan_values",
        "negative_values",
        "off_sum_rows",
        "stray_users",
        "missing_users",
    )


# Reference SQL (DuckDB, over views ``follows`` and ``topic_profiles``).

_CLEAN_PROFILES = """
SELECT user_id,
       max(CASE WHEN games IS NULL OR isnan(games) THEN 0.0 ELSE games END) AS games,
       max(CASE WHEN movies IS NULL OR isnan(movies) THEN 0.0 ELSE movies END) AS movies,
       max(CASE WHEN music IS NULL OR isnan(music) THEN 0.0 ELSE music END) AS music
FROM topic_profiles WHERE user_id IS NOT NULL GROUP BY user_id
"""

CLEAN_PROFILES_SQL = _CLEAN_PROFILES

USER_INTERESTS_SQL = f"""
WITH v AS (SELECT follower AS user_id FROM follows UNION SELECT followee FROM follows),
     p AS ({_CLEAN_PROFILES}),
     x AS (SELECT v.user_id, coalesce(p.games, 0.0) AS games, coalesce(p.movies, 0.0) AS movies,
                  coalesce(p.music, 0.0) AS music FROM v LEFT JOIN p USING (user_id))
SELECT user_id, 'games' AS topic, games AS freq, games >= 3.0 AS interested FROM x
UNION ALL SELECT user_id, 'movies', movies, movies >= 3.0 FROM x
UNION ALL SELECT user_id, 'music', music, music >= 3.0 FROM x
"""

MISSING_PROFILES_SQL = """
SELECT user_id FROM (SELECT follower AS user_id FROM follows UNION SELECT followee FROM follows)
WHERE user_id NOT IN (SELECT user_id FROM topic_profiles WHERE user_id IS NOT NULL)
"""

ESTIMATED_PROFILES_SQL = f"""
WITH p AS ({_CLEAN_PROFILES}),
e AS (SELECT DISTINCT follower, followee FROM follows),
m AS ({MISSING_PROFILES_SQL})
SELECT m.user_id, coalesce(avg(p.games), 0.0) AS games, coalesce(avg(p.movies), 0.0) AS movies,
       coalesce(avg(p.music), 0.0) AS music, count(p.user_id) AS based_on
FROM m LEFT JOIN e ON e.follower = m.user_id LEFT JOIN p ON p.user_id = e.followee
GROUP BY m.user_id
"""

STRAY_PROFILES_SQL = """
SELECT user_id, count(*) AS "rows" FROM topic_profiles
WHERE user_id IS NOT NULL
  AND user_id NOT IN (SELECT follower FROM follows UNION SELECT followee FROM follows)
GROUP BY user_id
"""

PROFILE_QUALITY_REPORT_SQL = """
WITH v AS (SELECT follower AS user_id FROM follows UNION SELECT followee FROM follows),
     per_user AS (SELECT user_id, count(*) AS n FROM topic_profiles WHERE user_id IS NOT NULL GROUP BY user_id),
     same AS (SELECT count(*) AS n FROM topic_profiles GROUP BY user_id, games, movies, music)
SELECT
  (SELECT count(*) FROM topic_profiles) AS "rows",
  (SELECT count(*) FROM topic_profiles WHERE user_id IS NULL) AS null_user_rows,
  (SELECT count(*) FROM per_user WHERE n >= 2) AS repeated_users,
  (SELECT coalesce(sum(n - 1), 0) FROM same) AS exact_repeats,
  (SELECT count(*) FILTER (WHERE games IS NULL) + count(*) FILTER (WHERE movies IS NULL)
        + count(*) FILTER (WHERE music IS NULL) FROM topic_profiles) AS null_values,
  (SELECT count(*) FILTER (WHERE isnan(games)) + count(*) FILTER (WHERE isnan(movies))
        + count(*) FILTER (WHERE isnan(music)) FROM topic_profiles) AS nan_values,
  (SELECT count(*) FILTER (WHERE games < 0) + count(*) FILTER (WHERE movies < 0)
        + count(*) FILTER (WHERE music < 0) FROM topic_profiles) AS negative_values,
  (SELECT count(*) FROM topic_profiles
    WHERE games IS NOT NULL AND movies IS NOT NULL AND music IS NOT NULL
      AND NOT isnan(games) AND NOT isnan(movies) AND NOT isnan(music)
      AND abs(games + movies + music - 10) > 0.01) AS off_sum_rows,
  (SELECT count(*) FROM per_user WHERE user_id NOT IN (SELECT user_id FROM v)) AS stray_users,
  (SELECT count(*) FROM v WHERE user_id NOT IN (SELECT user_id FROM per_user)) AS missing_users
"""
