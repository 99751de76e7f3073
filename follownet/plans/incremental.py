"""Tables kept up to date by merging batches of rows, with exactly-once batches.

A :class:`MergeTable` holds one row per key. Each merged batch is reduced to
one row per key with associative aggregates (min, max, sum) and stored as a
committed piece of a :class:`~follownet.sources.commit_log.CommitLog`; the
table is the same aggregates combined over all committed pieces. So:

* merging costs work proportional to the batch, not to the table;
* a batch that is already committed is skipped, so replays and restarts
  change nothing, and a batch interrupted mid-write is simply redone;
* :meth:`MergeTable.compact` folds all committed pieces into one snapshot
  piece, which bounds the number of files a read has to open.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from follownet.functions.values import utc_date, zero_if_missing
from follownet.operators.changes import change_order, follow_periods, is_change
from follownet.settings import TOPICS
from follownet.sources.commit_log import CommitLog
from follownet.sources.staging import staged

_COMBINE = {"min": F.min, "max": F.max, "sum": F.sum}
SNAPSHOT_PREFIX = "snapshot="
BATCH_PREFIX = "batch="


@dataclass(frozen=True)
class Merge:
    """One output column: ``how`` ('min', 'max' or 'sum') applied to ``value``."""

    name: str
    value: Column
    how: str


class MergeTable:
    def __init__(
        self,
        spark: SparkSession,
        directory: str,
        keys: list[str],
        merges: list[Merge],
        input_schema: str | StructType | None = None,
    ):
        self.spark = spark
        self.keys = keys
        self.merges = merges
        self.input_schema = input_schema
        self.log = CommitLog(spark, directory)

    def reduced(self, rows: DataFrame, *within: str) -> DataFrame:
        """One row per key, separately for each value of the columns ``within``."""
        return rows.groupBy(*within, *self.keys).agg(*[_COMBINE[m.how](m.value).alias(m.name) for m in self.merges])

    def _combine(self, pieces: DataFrame) -> DataFrame:
        return pieces.groupBy(*self.keys).agg(
            *[_COMBINE[m.how](F.col(m.name)).alias(m.name) for m in self.merges]
        )

    def merged_batches(self) -> set[str]:
        """Ids of the batches already merged."""
        return {key[len(BATCH_PREFIX) :] for key in self.log.keys() if key.startswith(BATCH_PREFIX)}

    def _committed(self) -> dict[str, dict]:
        """The last snapshot and the batches after it, or every piece where these don't suffice.

        So the number of markers read does not grow with the age of the table.
        """
        keys = self.log.keys()
        last = max((k for k in keys if k.startswith(SNAPSHOT_PREFIX)), default=None)
        snapshot = self.log.committed([last]).get(last) if last else None
        if not snapshot or "left_out" not in snapshot:
            return self.log.committed()
        folded, left_out = (set(snapshot[name].split(",")) for name in ("batches", "left_out"))
        later = self.log.committed(f"{BATCH_PREFIX}{b}" for b in self.merged_batches() - folded - left_out)
        if any(batch.get("replaces") in folded for batch in later.values()):
            return self.log.committed()
        return {last: snapshot, **later}

    def merge(self, batch_id: str, rows: DataFrame) -> bool:
        """Merge ``rows`` as batch ``batch_id``; returns False if it was already merged."""
        if batch_id in self.merged_batches():
            return False
        self.log.write(f"{BATCH_PREFIX}{batch_id}", self.reduced(rows), {"batch": batch_id})
        return True

    def _live(self, committed: dict[str, dict]) -> tuple[list[str], set[str]]:
        """Pieces that make up the table, and the ids of the batches in them.

        A batch that a later one replaces is left out, and so is every snapshot
        that holds it.
        """
        replaced = {m["replaces"] for m in committed.values() if m.get("replaces")}
        live, covered = [], set()
        for key in sorted((k for k in committed if k.startswith(SNAPSHOT_PREFIX)), reverse=True):
            batches = set(str(committed[key].get("batches", "")).split(","))
            if not batches & replaced:
                live, covered = [key], batches
                break
        own = {k[len(BATCH_PREFIX) :] for k in committed if k.startswith(BATCH_PREFIX)} - replaced
        return live + [f"{BATCH_PREFIX}{b}" for b in sorted(own - covered)], own | covered

    def _live_pieces(self) -> list[str]:
        return self._live(self._committed())[0]

    def read(self) -> DataFrame:
        """The table: one row per key over everything merged so far."""
        pieces = self.log.read(self._live_pieces())
        if pieces is None:
            empty = self.reduced(self.spark.createDataFrame([], self._empty_schema()))
            return empty
        return self._combine(pieces)

    def batch_count(self) -> int:
        """Number of committed batch pieces not yet folded into a snapshot."""
        return len([k for k in self._live_pieces() if k.startswith(BATCH_PREFIX)])

    def compact(self) -> None:
        """Fold every committed piece into one snapshot piece.

        The snapshot also names the batches that others have replaced.
        """
        known = self.merged_batches()
        batches = self._live(self._committed())[1]
        if not batches:
            return
        folded = {"batches": ",".join(sorted(batches)), "left_out": ",".join(sorted(known - batches))}
        snapshot_no = len([k for k in self.log.keys() if k.startswith(SNAPSHOT_PREFIX)])
        key = f"{SNAPSHOT_PREFIX}{snapshot_no:06d}"
        self.log.write(key, self.read(), folded)

    def _empty_schema(self) -> str:
        if self.input_schema is None:
            raise ValueError("an empty merge table needs input_schema to be read")
        return self.input_schema


class EdgeTable(MergeTable):
    """One row per distinct ``(follower, followee)`` with first and last sightings.

    Columns: ``follower, followee, first_followed_at, first_loaded_at,
    last_loaded_at, deliveries``.
    """

    def __init__(self, spark: SparkSession, directory: str):
        super().__init__(
            spark,
            directory,
            ["follower", "followee"],
            [
                Merge("first_followed_at", F.col("followed_at"), "min"),
                Merge("first_loaded_at", F.col("loaded_at"), "min"),
                Merge("last_loaded_at", F.col("loaded_at"), "max"),
                Merge("deliveries", F.lit(1).cast("long"), "sum"),
            ],
        )

    def _empty_schema(self) -> str:
        return "follower long, followee long, followed_at timestamp, loaded_at timestamp"


class ProfileTable(MergeTable):
    """One row per user: per-topic maximum, null and NaN read as 0.0."""

    def __init__(self, spark: SparkSession, directory: str):
        super().__init__(
            spark,
            directory,
            ["user_id"],
            [Merge(t, zero_if_missing(F.col(t)), "max") for t in TOPICS],
        )

    def merge(self, batch_id: str, rows: DataFrame) -> bool:
        return super().merge(batch_id, rows.where(F.col("user_id").isNotNull()))

    def _empty_schema(self) -> str:
        return "user_id long, " + ", ".join(f"{t} double" for t in TOPICS)


class FollowGraphTable:
    """Who follows whom now, merged from deliveries of follows and unfollows.

    Each delivery stores the next version of two tables. ``edges`` holds the
    pairs that are followed and no others; ``unfollows`` holds the latest
    unfollow of every other pair, so that an older follow that arrives later
    does not bring it back. Rows with another action go to ``quarantine``.
    Earlier versions stay as they were. A delivery that was merged before is
    left out, and one that was interrupted is merged again.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self.spark = spark
        self.edges, self.unfollows, self.quarantine = (
            CommitLog(spark, f"{directory}/{name}") for name in ("edges", "unfollows", "quarantine")
        )

    def _latest(self, log: CommitLog) -> DataFrame:
        """``follower, followee, change_seq`` of a table's newest complete version."""
        versions = sorted(self.edges.keys())
        if not versions:
            return self.spark.createDataFrame([], "follower long, followee long, change_seq long")
        return log.read([versions[-1]])

    def merge(self, batch_id: str, rows: DataFrame) -> bool:
        """Bring the tables up to date with one delivery; False if it was merged before."""
        versions = self.edges.keys()
        if batch_id in (version.split("=", 2)[2] for version in versions):
            return False
        if batch_id not in self.quarantine.keys():
            self.quarantine.write(batch_id, rows.where(~is_change(F.col("action"))))
        pair = ["follower", "followee"]
        states = rows.where(is_change(F.col("action"))).select(*pair, change_order().alias("latest"))
        for log, gone in ((self.edges, False), (self.unfollows, True)):
            order = F.struct("change_seq", F.lit(gone).alias("gone")).alias("latest")
            states = states.unionByName(self._latest(log).select(*pair, order))
        latest = staged(states.groupBy(*pair).agg(F.max("latest").alias("latest")), "follow_graph")
        version = f"version={len(versions):06d}={batch_id}"
        # The edges come last: a version counts once they are committed.
        for log, condition in ((self.unfollows, "latest.gone"), (self.edges, "NOT latest.gone")):
            if version not in log.keys():
                log.write(version, latest.where(condition).select(*pair, "latest.change_seq"))
        return True

    def current(self) -> DataFrame:
        """``follower, followee, change_seq`` of the pairs that are followed."""
        return self._latest(self.edges)


class FollowHistoryTable:
    """Who followed whom from when to when, merged from deliveries of follows and unfollows.

    ``changes`` keeps each numbered change of a pair once. A delivery adds to it
    and stores the periods of the pairs that it touches anew, so a change that
    arrives late corrects them, and all other pairs stay as they are. A pair's
    latest entry counts; one without a period says that none is left.
    """

    PAIR = ["follower", "followee"]

    def __init__(self, spark: SparkSession, directory: str):
        gone = F.col("action") == "unfollow"
        merges = [
            Merge("gone", gone, "max"),
            Merge("followed_at", F.when(~gone, F.col("changed_at")), "min"),
            Merge("unfollowed_at", F.when(gone, F.col("changed_at")), "min"),
        ]
        self.spark = spark
        self.changes = MergeTable(spark, f"{directory}/changes", [*self.PAIR, "change_seq"], merges)
        self.periods = CommitLog(spark, f"{directory}/periods")

    def merge(self, batch_id: str, rows: DataFrame) -> bool:
        """Bring the history up to date with one delivery; False if it was merged before."""
        entries = self.periods.keys()
        if batch_id in (entry.split("=", 2)[2] for entry in entries):
            return False
        rows = rows.where(is_change(F.col("action")))
        self.changes.merge(batch_id, rows)
        touched = rows.select(*self.PAIR).distinct()
        at = F.when(F.col("gone"), F.col("unfollowed_at")).otherwise(F.col("followed_at"))
        known = self.changes.read().join(touched, self.PAIR, "left_semi").withColumn("at", at)
        version = len(entries)
        corrected = touched.join(follow_periods(known), self.PAIR, "left").withColumn("version", F.lit(version))
        self.periods.write(f"version={version:06d}={batch_id}", corrected)
        return True

    def read(self) -> DataFrame:
        """``follower, followee, from_seq, valid_from, valid_to``: one row for each period."""
        entries = self.periods.read()
        if entries is None:
            schema = "follower long, followee long, from_seq long, valid_from timestamp, valid_to timestamp"
            return self.spark.createDataFrame([], schema)
        latest = entries.groupBy(*self.PAIR).agg(F.max("version").alias("version"))
        return entries.join(latest, [*self.PAIR, "version"], "left_semi").where("from_seq IS NOT NULL").drop("version")


def utc_month(ts: Column) -> Column:
    """The UTC calendar month of a timestamp, as ``yyyyMM``."""
    return F.date_format(utc_date(ts), "yyyyMM")


def merge_follows_by_month(spark: SparkSession, follows: DataFrame, table: EdgeTable) -> EdgeTable:
    """Bring ``table`` up to date with the follow log, one piece for each ``loaded_at`` month.

    ``follows`` is the whole log. A month is merged again, in place of its
    earlier piece, whenever its rows have changed since: their number, the
    latest ``loaded_at`` or their content. All pending months are reduced in
    one pass, and each is committed by itself, so a stopped run goes on with
    the months that are missing.
    """
    months = follows.withColumn("_month", utc_month(F.col("loaded_at")))
    content = F.sum(F.xxhash64(*follows.columns).cast("decimal(38,0)")).cast("string")
    state = F.concat_ws("/", F.count(F.lit(1)), F.max(F.unix_micros("loaded_at")), content)
    found = {r["_month"]: r["state"] for r in months.groupBy("_month").agg(state.alias("state")).collect()}

    committed = table.log.committed()
    current = table._live(committed)[1]
    merged = {
        m.get("month", k[len(BATCH_PREFIX) :]): (k[len(BATCH_PREFIX) :], m.get("state"))
        for k, m in committed.items()
        if k.startswith(BATCH_PREFIX) and k[len(BATCH_PREFIX) :] in current
    }
    pieces = {}
    for month, state in found.items():
        earlier, known = merged.get(month, (None, None))
        if known != state:
            batch = month if earlier is None else f"{month}-{uuid.uuid4().hex}"
            replaces = {"replaces": earlier} if earlier else {}
            pieces[month] = (f"{BATCH_PREFIX}{batch}", {"batch": batch, "month": month, "state": state, **replaces})
    if pieces:
        pending = months.where(F.col("_month").isin(*pieces))
        table.log.write_split(table.reduced(pending, "_month"), "_month", pieces)
    return table


def merge_in_batches(rows: DataFrame, table, delivery: str, batches: int = 4):
    """Merge the rows of one delivery into ``table`` in ``batches`` hash-split batches.

    ``delivery`` names the delivery: its batches are merged once, and those of
    another delivery are merged whatever rows they hold.
    """
    bucket = F.pmod(F.xxhash64(*rows.columns), F.lit(batches))
    for b in range(batches):
        table.merge(f"{delivery}-part{b}of{batches}", rows.where(bucket == F.lit(b)))
    return table


# Reference SQL (DuckDB, over a view ``follows``): the edge table after every row is merged.
EDGE_TABLE_SQL = """
SELECT follower, followee, min(followed_at) AS first_followed_at, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at, count(*) AS deliveries
FROM follows GROUP BY follower, followee
"""
