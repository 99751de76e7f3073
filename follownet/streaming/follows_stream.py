"""Structured Streaming queries over a stream of follow-log files.

All queries read Parquet files with the declared follow schema, keep their
progress and aggregation state in a checkpoint folder, and hand every
micro-batch to ``foreachBatch``. Batches are written through a commit log,
keyed by batch id, so a batch that is re-run after a restart is recognised
and the results count every input row exactly once.

Queries whose output is a running aggregate write each batch's changed rows
into a :class:`~follownet.plans.incremental.MergeTable` keyed by batch id:
the table keeps the largest value per key (running counts only grow), a
re-run batch is skipped, and the table is compacted every
``COMPACT_EVERY`` batches so reads stay bounded. Each query has a matching
reader for the current result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from follownet.functions.values import utc_date
from follownet.operators.changes import change_order, is_change
from follownet.plans.incremental import Merge, MergeTable
from follownet.settings import TOP_K
from follownet.sources import fs
from follownet.sources.commit_log import CommitLog
from follownet.sources.tables import FOLLOW_CHANGES_SCHEMA, FOLLOWS_SCHEMA

DEFAULT_LATENESS = "7 days"

# Fold a stream's committed batches into one snapshot after this many.
COMPACT_EVERY = 32


@dataclass
class StreamPaths:
    """Where a streaming query keeps its checkpoint and its committed output."""

    checkpoint: str
    output: str

    @classmethod
    def under(cls, directory: str) -> StreamPaths:
        directory = directory.rstrip("/")
        return cls(f"{directory}/checkpoint", f"{directory}/output")


def follow_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The follow log as a stream of Parquet files under ``source`` (a folder or one file)."""
    reader = spark.readStream.schema(FOLLOWS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(fs.stream_source_path(spark, source))


def _batch_key(batch_id: int) -> str:
    return f"batch={batch_id:012d}"


def _committed_writer(log: CommitLog, prepare=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        key = _batch_key(batch_id)
        if key in log.keys():
            return
        log.write(key, prepare(batch, batch_id) if prepare else batch, {"batch_id": batch_id})

    return write


def _merged_writer(table: MergeTable, prepare=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch, batch_id) if prepare else batch
        if table.merge(f"{batch_id:012d}", rows) and table.batch_count() >= COMPACT_EVERY:
            table.compact()

    return write


def _max_table(spark: SparkSession, paths: StreamPaths, keys: list[str], value: str, schema: str) -> MergeTable:
    return MergeTable(spark, paths.output, keys, [Merge(value, F.col(value), "max")], schema)


def _counts_table(spark: SparkSession, paths: StreamPaths) -> MergeTable:
    return _max_table(spark, paths, ["followee"], "count", "followee long, count long")


def _graph_counts_table(spark: SparkSession, paths: StreamPaths) -> MergeTable:
    return _max_table(spark, paths, ["is_edge"], "n", "is_edge boolean, n long")


def _daily_table(spark: SparkSession, paths: StreamPaths) -> MergeTable:
    return _max_table(
        spark, paths, ["followee", "day", "follower"], "n", "followee long, day date, follower long, n long"
    )


def _start(result: DataFrame, paths: StreamPaths, writer, available_now: bool, mode: str = "update"):
    writer_stream = (
        result.writeStream.outputMode(mode)
        .foreachBatch(writer)
        .option("checkpointLocation", paths.checkpoint)
    )
    if available_now:
        writer_stream = writer_stream.trigger(availableNow=True)
    return writer_stream.start()


def start_follower_counts(
    spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Running in-degree per followee; each batch emits the counts it changed."""
    counts = follow_stream(spark, source, max_files_per_trigger).groupBy("followee").agg(
        F.count(F.lit(1)).alias("count")
    )
    return _start(counts, paths, _merged_writer(_counts_table(spark, paths)), available_now)


def read_follower_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """``followee, count`` as of the last committed batch (counts only grow)."""
    return _counts_table(spark, paths).read()


def start_graph_counts(
    spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Running distinct vertex and edge counts.

    Each row emits its edge and both endpoints as tagged items; streaming
    deduplication keeps the distinct items in the state store (partitioned
    by item, so it scales out), and a second stateful step counts them per tag.
    """
    stream = follow_stream(spark, source, max_files_per_trigger)
    none = F.lit(None).cast("long")

    def item(is_edge: bool, a: str, b):
        return F.struct(F.lit(is_edge).alias("is_edge"), F.col(a).alias("a"), b.alias("b"))

    items = stream.select(
        F.explode(
            F.array(item(True, "follower", F.col("followee")), item(False, "follower", none), item(False, "followee", none))
        ).alias("i")
    ).select("i.*")
    counts = items.dropDuplicates(["is_edge", "a", "b"]).groupBy("is_edge").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, paths, _merged_writer(_graph_counts_table(spark, paths)), available_now)


def read_graph_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """One row ``num_vertices, num_edges`` as of the last committed batch (0, 0 before any)."""
    updates = _graph_counts_table(spark, paths).read()
    return updates.agg(
        F.coalesce(F.max(F.when(~F.col("is_edge"), F.col("n"))), F.lit(0)).cast("long").alias("num_vertices"),
        F.coalesce(F.max(F.when(F.col("is_edge"), F.col("n"))), F.lit(0)).cast("long").alias("num_edges"),
    )


def start_top_followed(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    k: int = TOP_K,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The running list of the ``k`` most-followed users.

    Counts only grow, so a user outside the previous list who received no
    row in a batch cannot enter it. The new list is therefore the top ``k``
    of the previous list and the batch's changed counts; each batch reads at
    most ``k`` stored rows plus its own updates, never the whole count table.
    """
    log = CommitLog(spark, paths.output)
    counts = follow_stream(spark, source, max_files_per_trigger).groupBy("followee").agg(
        F.count(F.lit(1)).alias("count")
    )

    def next_top(batch: DataFrame, batch_id: int) -> DataFrame:
        previous_keys = sorted(key for key in log.keys() if key < _batch_key(batch_id))
        candidates = batch.select("followee", "count")
        if previous_keys:
            previous = log.read([previous_keys[-1]]).select("followee", "count")
            candidates = candidates.unionByName(previous)
        merged = candidates.groupBy("followee").agg(F.max("count").alias("count"))
        return merged.orderBy(F.desc("count"), F.asc("followee")).limit(k).coalesce(1)

    return _start(counts, paths, _committed_writer(log, next_top), available_now)


def read_top_followed(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """``followee, count``: the list written by the last committed batch."""
    log = CommitLog(spark, paths.output)
    keys = sorted(log.keys())
    if not keys:
        return spark.createDataFrame([], "followee long, count long")
    return log.read([keys[-1]]).select("followee", "count")


def start_daily_new_followers(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    lateness: str = DEFAULT_LATENESS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Daily distinct new followers per followee, by event time with a lateness limit.

    State is one count per ``(followee, day, follower)`` in a one-day event
    time window; the watermark on ``followed_at`` drops rows more than
    ``lateness`` behind the latest event seen and lets the state of closed
    days be evicted. Untimed rows are left out.
    """
    timed = (
        follow_stream(spark, source, max_files_per_trigger)
        .where(F.col("followed_at").isNotNull())
        .withWatermark("followed_at", lateness)
    )
    per_follower = timed.groupBy(
        "followee", F.window("followed_at", "1 day").alias("window"), "follower"
    ).agg(F.count(F.lit(1)).alias("n"))

    def flatten(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.select("followee", utc_date(F.col("window.start")).alias("day"), "follower", "n")

    return _start(per_follower, paths, _merged_writer(_daily_table(spark, paths), flatten), available_now)


def read_daily_new_followers(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """``followee, day, new_followers, follows`` over all committed batches."""
    latest = _daily_table(spark, paths).read()
    return latest.groupBy("followee", "day").agg(
        F.count(F.lit(1)).alias("new_followers"), F.sum("n").alias("follows")
    )


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything, re-raising its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _pairs_table(spark: SparkSession, paths: StreamPaths) -> MergeTable:
    merges = [Merge("latest", change_order(), "max")]
    return MergeTable(spark, f"{paths.output}/pairs", ["follower", "followee"], merges, FOLLOW_CHANGES_SCHEMA)


def _current_counts_table(spark: SparkSession, paths: StreamPaths) -> MergeTable:
    latest = Merge("latest", F.struct("batch", "followers"), "max")
    schema = "followee long, batch long, followers long"
    return MergeTable(spark, f"{paths.output}/counts", ["followee"], [latest], schema)


def start_current_follower_counts(
    spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Current followers per followee from a feed of follows and unfollows, so counts also go down.

    Each batch is merged into a table with the latest change of every pair, so
    late and repeated rows change nothing. Then the followers of all followees
    in the batch are counted anew and written, 0 for those whom nobody follows
    any more (:func:`read_changed_follower_counts`). Both tables know their
    batches, so one that is run again after a stop is not merged twice.
    """
    reader = spark.readStream.schema(FOLLOW_CHANGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changes = reader.parquet(fs.stream_source_path(spark, source)).where(is_change(F.col("action")))
    pairs, counts = _pairs_table(spark, paths), _current_counts_table(spark, paths)

    def write(batch: DataFrame, batch_id: int) -> None:
        key = f"{batch_id:012d}"
        pairs.merge(key, batch)
        touched = pairs.read().join(batch.select("followee").distinct(), "followee", "left_semi")
        now = touched.groupBy("followee").agg(F.count_if(~F.col("latest.gone")).alias("followers"))
        counts.merge(key, now.withColumn("batch", F.lit(batch_id).cast("long")))
        for table in (pairs, counts):
            if table.batch_count() >= COMPACT_EVERY:
                table.compact()

    return _start(changes, paths, write, available_now, "append")


def read_changed_follower_counts(spark: SparkSession, paths: StreamPaths, batch_id: int) -> DataFrame:
    """``followee, followers`` as one batch left them, for the followees that it touched."""
    written = _current_counts_table(spark, paths).log.read([_batch_key(batch_id)])
    return written.select("followee", "latest.followers")


def read_current_follower_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """``followee, followers`` as of the last committed batch, without those whom nobody follows any more."""
    return _current_counts_table(spark, paths).read().where("latest.followers > 0").select("followee", "latest.followers")
