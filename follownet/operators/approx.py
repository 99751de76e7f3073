"""Approximate graph statistics with bounded memory per task.

* distinct counts use HyperLogLog sketches (fixed-size, mergeable, and
  independent of row order);
* heavy hitters use mergeable Misra-Gries summaries built per partition on
  Arrow batches, so no task holds more than ``capacity`` counters plus one
  batch, whatever the skew;
* quantiles use Spark's Greenwald-Khanna percentile sketch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.operators.graph import follower_counts
from follownet.settings import TOP_K

# Relative standard error of the HyperLogLog++ counts (1%).
DISTINCT_RSD = 0.01

# log2 of the register count of the per-followee HLL sketches (16,384 registers).
FOLLOWER_SKETCH_LG_K = 14

# Counters kept per Misra-Gries summary: estimates are low by at most rows / (capacity + 1).
HEAVY_HITTER_CAPACITY = 4096

QUANTILE_ACCURACY = 10_000


def approx_graph_counts(edges: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row ``num_vertices, num_edges`` estimated with HyperLogLog++ (about 1% error)."""
    ends = edges.select(
        F.explode(F.array("follower", "followee")).alias("user_id"),
        F.xxhash64("follower", "followee").alias("edge_hash"),
    )
    estimate = ends.agg(
        F.approx_count_distinct("user_id", rsd).alias("num_vertices"),
        F.approx_count_distinct("edge_hash", rsd).alias("num_edges"),
    )
    return estimate


def approx_distinct_followers(edges: DataFrame, lg_k: int = FOLLOWER_SKETCH_LG_K) -> DataFrame:
    """``followee, distinct_followers`` estimated with one HLL sketch per followee.

    Sketches start in an exact list mode and only grow to ``2**lg_k``
    registers for large audiences, so small followees cost little memory and
    a very popular followee's partial sketches merge across tasks.
    """
    sketches = edges.groupBy("followee").agg(F.hll_sketch_agg("follower", lg_k).alias("sketch"))
    estimate = F.greatest(F.round(F.hll_sketch_estimate("sketch")).cast("long"), F.lit(1).cast("long"))
    return sketches.select("followee", estimate.alias("distinct_followers"))


def _misra_gries(capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["followee"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"followee": summary.index.astype("int64"), "count": summary.values})

    return summarize


def approx_top_followed(
    edges: DataFrame, k: int = TOP_K, capacity: int = HEAVY_HITTER_CAPACITY
) -> DataFrame:
    """``followee, count``: the ``k`` most-followed users with under-estimated counts.

    Each partition keeps a Misra-Gries summary of at most ``capacity``
    counters, updated one Arrow batch at a time; summaries are merged by
    summing. A count is low by at most ``rows / (capacity + 1)``, so every
    user far enough above the k-th count is returned and none far below it.
    """
    summaries = edges.select("followee").mapInPandas(
        _misra_gries(capacity), schema="followee long, count long"
    )
    merged = summaries.groupBy("followee").agg(F.sum("count").alias("count"))
    return merged.orderBy(F.desc("count"), F.asc("followee")).limit(k)


def in_degree_quantiles(
    edges: DataFrame, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)
) -> DataFrame:
    """``p, followers``: approximate quantiles of the follower counts of followed users."""
    counts = follower_counts(edges)
    probs = F.array(*[F.lit(p) for p in probabilities])
    values = counts.agg(
        F.percentile_approx("count", probs, QUANTILE_ACCURACY).alias("q"), F.count(F.lit(1)).alias("n")
    )
    pairs = values.where(F.col("n") > 0).select(
        F.explode(F.arrays_zip(probs.alias("p"), F.col("q").alias("followers"))).alias("x")
    )
    return pairs.select(F.col("x.p").alias("p"), F.col("x.followers").cast("long").alias("followers"))
