"""The most-followed users, exactly, without moving a count for every user.

A first pass keeps a Misra-Gries summary in each task: the most frequent users,
each with a count that is too low by at most what the summary has taken off.
The summaries bound every user's number of rows from both sides, so they tell who
may be among the first. A second pass counts the rows of only these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.operators.graph import top_followed
from follownet.settings import TOP_K
from follownet.sources.staging import staged

#: Users in one task's summary. What it takes off is below its rows divided by this number.
CAPACITY = 1 << 16

#: Candidates that are sent to all executors at most.
MOST_CANDIDATES = 1 << 20


def _folded(tables: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(tables).group_by("followee").aggregate([("count", "sum")])
    return sums.select(["followee", "count_sum"]).rename_columns(["followee", "count"])


def _reduced(summary: pa.Table, capacity: int) -> tuple[pa.Table, int]:
    """The summary with ``capacity`` users at most, and how much their counts were lowered for it."""
    if len(summary) <= capacity:
        return summary, 0
    counts = summary["count"].to_numpy()
    cut = int(np.partition(counts, -capacity - 1)[-capacity - 1])
    kept = summary.filter(pa.array(counts > cut))
    return pa.table({"followee": kept["followee"], "count": kept["count"].to_numpy() - cut}), cut


def follower_summaries(edges: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``followee, count, lowered``: one summary for each task.

    ``lowered`` is set in one row of each summary, with a count of 0, and is the
    most that a user's count may be too low, or that a missing user may have.
    """

    def summarized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows, lowered, followee = [], 0, 0, None
        for batch in batches:
            followee = batch.schema.field("followee").type
            waiting.append(pa.table({"followee": batch["followee"], "count": np.ones(len(batch), np.int64)}))
            rows += len(batch)
            if rows > capacity:
                summary, cut = _reduced(_folded(waiting), capacity)
                waiting, rows, lowered = [summary], 0, lowered + cut
        if waiting:
            summary = _folded(waiting)
            summary, cut = _reduced(summary, capacity)
            columns = {"followee": summary["followee"], "count": summary["count"], "lowered": np.zeros(len(summary), np.int64)}
            yield from pa.table(columns).to_batches()
            yield pa.record_batch({"followee": pa.nulls(1, followee), "count": np.array([0]), "lowered": np.array([lowered + cut])})

    ids = edges.select("followee")
    return ids.mapInArrow(summarized, f"followee {ids.dtypes[0][1]}, count long, lowered long")


def top_followed_in_two_passes(
    edges: DataFrame, k: int = TOP_K, capacity: int = CAPACITY, most_candidates: int = MOST_CANDIDATES
) -> DataFrame:
    """``followee, count``: the same rows as :func:`~follownet.operators.graph.top_followed`, ties included.

    It reads the edges twice, but moves at most ``capacity`` rows for each task.
    Where no user stands out, so that the summaries leave too many candidates,
    all users are counted.
    """
    summaries = staged(follower_summaries(edges, capacity), "followers")
    known = summaries.where("count > 0").groupBy("followee").agg(F.sum("count").alias("count"))
    lowered = summaries.agg(F.coalesce(F.sum("lowered"), F.lit(0))).first()[0]
    first = known.orderBy(F.desc("count"), F.asc("followee")).limit(k)
    if not lowered:
        return first  # every summary held all of its users
    found, least = first.agg(F.count(F.lit(1)), F.min("count")).first()
    if found < k or least <= lowered:
        return top_followed(edges, k)
    candidates = known.where(F.col("count") >= least - lowered).select(F.col("followee").alias("candidate"))
    if candidates.count() > most_candidates:
        return top_followed(edges, k)
    among = F.col("followee").eqNullSafe(F.col("candidate"))
    return top_followed(edges.join(F.broadcast(candidates), among, "left_semi"), k)
