"""Readers for the typed tables, with declared schemas (no inference).

Only the columns a job needs are selected, so Parquet scans read just those
columns and can skip row groups for pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The typed edge log: one row per delivered follow.
FOLLOWS_SCHEMA = T.StructType(
    [
        T.StructField("follower", T.LongType()),
        T.StructField("followee", T.LongType()),
        T.StructField("followed_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Per-user posting frequencies on the three topics.
TOPIC_PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("games", T.DoubleType()),
        T.StructField("movies", T.DoubleType()),
        T.StructField("music", T.DoubleType()),
    ]
)

# Raw text exports, one line per row.
LINES_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_follows(spark: SparkSession, path: str) -> DataFrame:
    """The follow log with its declared schema."""
    return spark.read.schema(FOLLOWS_SCHEMA).parquet(path)


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Only the two endpoint columns of the follow log: ``follower, followee``."""
    return read_follows(spark, path).select("follower", "followee")


def read_topic_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Typed topic profiles with their declared schema."""
    return spark.read.schema(TOPIC_PROFILES_SCHEMA).parquet(path)


def read_lines(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Raw lines as a ``value`` column, from text files or a Parquet table of lines."""
    if fmt == "text":
        return spark.read.text(path)
    if fmt == "parquet":
        return spark.read.schema(LINES_SCHEMA).parquet(path)
    raise ValueError(f"unknown line format {fmt!r}; use 'text' or 'parquet'")


# The change feed: one row per delivered follow or unfollow, in any order.
FOLLOW_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_seq", T.LongType()),
        T.StructField("follower", T.LongType()),
        T.StructField("followee", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)


def read_follow_changes(spark: SparkSession, path: str) -> DataFrame:
    """The feed of follows and unfollows with its declared schema."""
    return spark.read.schema(FOLLOW_CHANGES_SCHEMA).parquet(path)
