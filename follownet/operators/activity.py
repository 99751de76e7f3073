"""Time-based reports on the follow log (``followed_at``, ``loaded_at``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.functions.values import utc_date, whole_seconds_between

SECONDS_PER_DAY = 86_400


def daily_new_followers(follows: DataFrame) -> DataFrame:
    """``followee, day, new_followers, follows`` per followee and UTC day of ``followed_at``.

    Rows without ``followed_at`` are left out. ``new_followers`` counts
    distinct followers, ``follows`` counts rows. Late arrivals count on the
    day the follow happened.
    """
    timed = follows.where(F.col("followed_at").isNotNull()).select(
        "followee", "follower", utc_date(F.col("followed_at")).alias("day")
    )
    per_follower = timed.groupBy("followee", "day", "follower").agg(F.count(F.lit(1)).alias("n"))
    return per_follower.groupBy("followee", "day").agg(
        F.count(F.lit(1)).alias("new_followers"), F.sum("n").alias("follows")
    )


def follow_arrival_lag(follows: DataFrame) -> DataFrame:
    """``day, rows, untimed, max_lag_seconds, over_day`` per UTC day of ``loaded_at``.

    Lag is ``loaded_at - followed_at`` in whole seconds, rounded down.
    """
    lag = whole_seconds_between(F.col("followed_at"), F.col("loaded_at"))
    rows = follows.select(utc_date(F.col("loaded_at")).alias("day"), lag.alias("lag"), "followed_at")
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("followed_at").isNull()).alias("untimed"),
        F.max("lag").alias("max_lag_seconds"),
        F.count_if(F.col("lag") > F.lit(SECONDS_PER_DAY)).alias("over_day"),
    )


# Reference SQL (DuckDB, over a view named ``follows``).

DAILY_NEW_FOLLOWERS_SQL = """
SELECT followee, CAST(followed_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT follower) AS new_followers, count(*) AS follows
FROM follows WHERE followed_at IS NOT NULL GROUP BY ALL
"""

FOLLOW_ARRIVAL_LAG_SQL = """
SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS "rows",
       count(*) FILTER (WHERE followed_at IS NULL) AS untimed,
       max(CAST(floor((epoch_us(loaded_at) - epoch_us(followed_at)) / 1000000.0) AS BIGINT)) AS max_lag_seconds,
       count(*) FILTER (WHERE floor((epoch_us(loaded_at) - epoch_us(followed_at)) / 1000000.0) > 86400) AS over_day
FROM follows GROUP BY ALL
"""
