"""PageRank with a fixed number of synchronous rounds and dangling-mass redistribution.

With ``N`` vertices (every id in either edge column), damping ``d`` and
``out(u)`` the number of edge rows of ``u`` (repeats count)::

    rank_0(v)   = 1 / N
    D_t         = sum of rank_t(u) over users with no out-edge (0 if none)
    rank_t+1(v) = (1 - d) / N + d * (sum over rows u->v of rank_t(u) / out(u) + D_t / N)

Exactly ``rounds`` rounds run; there is no convergence test.

Plan per round (the senders and the partial sums move; the edges never do):

* the edge list is prepared once (:mod:`~follownet.operators.prepared`), and
  the per-round join with the rank vector reuses its partitions;
* each sender's ``rank / out`` goes to the blocks with its edges and is summed
  per followee with map-side partial aggregation; a block has few followees,
  and a hugely followed account costs one partial row per task;
* contributions and the vertices' own rows are reduced in one aggregation
  per user (no join back to the rank vector); the rank vector carries
  ``out_rows`` and ``buckets`` so no vertex attribute is re-joined, and
  ``D_t`` and the rank total are collected as observed metrics of the same
  job that materializes the round.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.operators.graph import vertex_degrees
from follownet.operators.prepared import PreparedGraph, prepared
from follownet.operators.rounds import CheckpointRounds, RoundStore
from follownet.settings import DAMPING, ROUNDS


@dataclass
class PageRankResult:
    """Final ranks plus the per-round history kept by the round store."""

    ranks: DataFrame  # user_id, rank
    num_vertices: int
    num_dangling: int = 0
    dangling_mass: list[float] = field(default_factory=list)  # D_t for t = 0..rounds
    rank_sum: list[float] = field(default_factory=list)  # total rank for t = 0..rounds
    rounds: list[DataFrame] = field(default_factory=list)  # user_id, rank for t = 0..rounds


def _round_metrics() -> list:
    dangling = F.coalesce(F.sum(F.when(F.col("out_rows") == 0, F.col("rank"))), F.lit(0.0))
    return [dangling.alias("dangling_mass"), F.coalesce(F.sum("rank"), F.lit(0.0)).alias("rank_sum")]


def rank_step(ranks: DataFrame, graph: PreparedGraph, dangling_mass: float, damping: float = DAMPING) -> DataFrame:
    """One synchronous round: ``ranks`` (user_id, rank, out_rows, buckets) to the next ranks.

    Contributions and the vertices' own rows are unioned and reduced in one
    aggregation per user, so every vertex (followed or not) gets its new rank
    without a join back to the rank vector. The edge side of the join is
    sorted once and hinted as a merge join, so its blocks and their order are
    used as they are and only the senders move.
    """
    n = graph.num_vertices
    senders = ranks.where(F.col("out_rows") > 0).select(
        F.col("user_id").alias("follower"),
        graph.grid.blocks_of("user_id", "buckets"),
        (F.col("rank") / F.col("out_rows")).alias("share"),
    )
    contributions = graph.grid.moved(senders).join(graph.edges.hint("merge"), ["block", "follower"]).select(
        F.col("followee").alias("user_id"),
        (F.col("share") * F.col("n")).alias("received"),
        F.lit(None).cast("long").alias("out_rows"),
        F.lit(None).cast("int").alias("buckets"),
    )
    own = ranks.select("user_id", F.lit(0.0).alias("received"), "out_rows", "buckets")
    base = (1.0 - damping) / n + damping * dangling_mass / n
    return (
        contributions.unionByName(own)
        .groupBy("user_id")
        .agg(
            (F.lit(base) + F.lit(damping) * F.sum("received")).alias("rank"),
            F.max("out_rows").alias("out_rows"),
            F.max("buckets").alias("buckets"),
        )
    )


def pagerank_rounds(
    edges: DataFrame | PreparedGraph,
    rounds: int = ROUNDS,
    damping: float = DAMPING,
    store: RoundStore | None = None,
    partitions: int | None = None,
    rows_per_bucket: int | None = None,
    keep_history: bool = True,
) -> PageRankResult:
    """Run the iteration; with ``keep_history`` keep every round's rank vector.

    Without it only the final vector is referenced, so earlier rounds'
    checkpoints can be cleaned while the job runs. With a resumable ``store`` (:class:`~follownet.operators.rounds.TableRounds`)
    rounds already committed by an earlier run are loaded, not recomputed, so
    no round is applied twice or skipped. A graph that is prepared already is
    used as it is.
    """
    store = store or CheckpointRounds()
    with prepared(edges, partitions=partitions, rows_per_bucket=rows_per_bucket) as graph:
        n = graph.num_vertices
        if n == 0:
            empty = graph.users.sparkSession.createDataFrame([], "user_id long, rank double")
            return PageRankResult(empty, 0, 0)

        rank0 = graph.users.select("user_id", F.lit(1.0 / n).alias("rank"), "out_rows", "buckets")
        result = PageRankResult(ranks=rank0, num_vertices=n, num_dangling=graph.num_dangling)
        result.dangling_mass.append(graph.num_dangling / n)
        result.rank_sum.append(n * (1.0 / n))
        result.rounds.append(rank0.select("user_id", "rank"))

        done = store.committed()
        ranks = rank0
        for t in range(1, rounds + 1):
            if t in done:
                # Bucket counts depend on this run's settings; take them from this run's users.
                loaded = store.load(t).select("user_id", "rank", "out_rows")
                ranks = loaded.join(graph.users.select("user_id", "buckets"), "user_id")
                values = done[t]
            else:
                step = rank_step(ranks, graph, result.dangling_mass[-1], damping)
                ranks, values = store.save(t, step, _round_metrics())
            result.dangling_mass.append(float(values["dangling_mass"]))
            result.rank_sum.append(float(values["rank_sum"]))
            if keep_history:
                result.rounds.append(ranks.select("user_id", "rank"))
        result.ranks = ranks.select("user_id", "rank")
        return result


def pagerank(
    edges: DataFrame | PreparedGraph, rounds: int = ROUNDS, damping: float = DAMPING, store: RoundStore | None = None
) -> DataFrame:
    """``user_id, rank`` after exactly ``rounds`` rounds; empty for an empty graph."""
    return pagerank_rounds(edges, rounds, damping, store, keep_history=False).ranks


def rank_history(result: PageRankResult) -> DataFrame:
    """``user_id, round, rank`` for every round kept in ``result`` (round 0 included)."""
    frames = [r.select("user_id", F.lit(t).alias("round"), "rank") for t, r in enumerate(result.rounds)]
    if not frames:
        return result.ranks.sparkSession.createDataFrame([], "user_id long, round int, rank double")
    history = frames[0]
    for frame in frames[1:]:
        history = history.unionByName(frame)
    return history


def round_deltas(result: PageRankResult) -> DataFrame:
    """``round, l1_change, max_change`` between each round's ranks and the previous round's.

    Shows how far the fixed-round result still is from a fixed point. Each
    comparison is one join of two rank vectors on ``user_id``.
    """
    spark = result.ranks.sparkSession
    frames = []
    for t in range(1, len(result.rounds)):
        before = result.rounds[t - 1].withColumnRenamed("rank", "before")
        diff = result.rounds[t].join(before, "user_id").select(F.abs(F.col("rank") - F.col("before")).alias("d"))
        frames.append(
            diff.agg(
                F.lit(t).alias("round"),
                F.coalesce(F.sum("d"), F.lit(0.0)).alias("l1_change"),
                F.coalesce(F.max("d"), F.lit(0.0)).alias("max_change"),
            )
        )
    if not frames:
        return spark.createDataFrame([], "round int, l1_change double, max_change double")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def pagerank_summary(result: PageRankResult) -> DataFrame:
    """One row: ``vertices, dangling, rank_sum, min_rank, max_rank`` of the final ranks.

    For an empty graph the counts are 0 and the doubles null.
    """
    ranks = result.ranks.agg(
        F.count(F.lit(1)).alias("vertices"),
        F.sum("rank").alias("rank_sum"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
    )
    return ranks.select(
        "vertices",
        F.lit(result.num_dangling).cast("long").alias("dangling"),
        "rank_sum",
        "min_rank",
        "max_rank",
    )


def rank_by_follower_bucket(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """``min_followers, users, mean_rank, stddev_rank`` for follower counts of 0, 1, 2-3, 4-7 and so on.

    A deviation below a billionth of the mean is rounding noise and given as 0.
    """
    bucket = F.expr("CASE WHEN followers = 0 THEN 0L ELSE shiftleft(1L, length(bin(followers)) - 1) END")
    buckets = vertex_degrees(edges).select("user_id", bucket.alias("min_followers"))
    found = buckets.join(ranks, "user_id").groupBy("min_followers").agg(
        F.count(F.lit(1)).alias("users"), F.avg("rank").alias("mean_rank"), F.stddev_pop("rank").alias("spread")
    )
    spread = F.when(F.col("spread") < F.col("mean_rank") * 1e-9, 0.0).otherwise(F.col("spread"))
    return found.select("min_followers", "users", "mean_rank", spread.alias("stddev_rank"))


def dangling_mass_table(result: PageRankResult) -> DataFrame:
    """``round, dangling_mass, rank_sum`` for every round kept in ``result``."""
    spark = result.ranks.sparkSession
    rows = [(t, float(d), float(s)) for t, (d, s) in enumerate(zip(result.dangling_mass, result.rank_sum))]
    return spark.createDataFrame(rows, "round int, dangling_mass double, rank_sum double")


def pagerank_ctes(rounds: int, damping: float) -> list[str]:
    ctes = [
        "v AS (SELECT follower AS user_id FROM follows UNION SELECT followee FROM follows)",
        "n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM v)",
        "o AS (SELECT follower, CAST(count(*) AS DOUBLE) AS out_rows FROM follows GROUP BY follower)",
        "r0 AS MATERIALIZED (SELECT user_id, 1.0 / (SELECT n FROM n) AS rank FROM v)",
    ]
    for t in range(1, rounds + 1):
        p = f"r{t - 1}"
        ctes.append(
            f"""r{t} AS MATERIALIZED (
  SELECT v.user_id,
         (1 - {damping}) / (SELECT n FROM n)
         + {damping} * (coalesce(s.received, 0.0)
           + (SELECT coalesce(sum(rank), 0.0) FROM {p} WHERE user_id NOT IN (SELECT follower FROM o))
             / (SELECT n FROM n)) AS rank
  FROM v LEFT JOIN (
    SELECT f.followee AS user_id, sum(r.rank / o.out_rows) AS received
    FROM follows f JOIN {p} r ON r.user_id = f.follower JOIN o ON o.follower = f.follower
    GROUP BY f.followee) s ON s.user_id = v.user_id)"""
        )
    return ctes


def pagerank_sql(rounds: int = ROUNDS, damping: float = DAMPING) -> str:
    """Reference SQL (DuckDB, over a view ``follows``): one CTE per round."""
    return "WITH " + ",\n".join(pagerank_ctes(rounds, damping)) + f"\nSELECT user_id, rank FROM r{rounds}"


def pagerank_by_round_sql(rounds: int = ROUNDS, damping: float = DAMPING) -> str:
    """Reference SQL for ``user_id, round, rank`` over rounds 0..``rounds``."""
    union = "\nUNION ALL ".join(f"SELECT user_id, {t} AS round, rank FROM r{t}" for t in range(rounds + 1))
    return "WITH " + ",\n".join(pagerank_ctes(rounds, damping)) + "\n" + union


def dangling_mass_by_round_sql(rounds: int = ROUNDS, damping: float = DAMPING) -> str:
    """Reference SQL for ``round, dangling_mass, rank_sum`` over rounds 0..``rounds``."""
    union = "\nUNION ALL ".join(
        f"""SELECT {t} AS round,
       coalesce(sum(rank) FILTER (WHERE user_id NOT IN (SELECT follower FROM o)), 0.0) AS dangling_mass,
       sum(rank) AS rank_sum FROM r{t}"""
        for t in range(rounds + 1)
    )
    return "WITH " + ",\n".join(pagerank_ctes(rounds, damping)) + "\n" + union


PAGERANK_SQL = pagerank_sql(ROUNDS)
PAGERANK_ONE_ROUND_SQL = pagerank_sql(1)
PAGERANK_BY_ROUND_SQL = pagerank_by_round_sql(ROUNDS)
DANGLING_MASS_BY_ROUND_SQL = dangling_mass_by_round_sql(ROUNDS)
TOP_RANKED_USERS_SQL = f"SELECT * FROM ({PAGERANK_SQL}) ORDER BY rank DESC, user_id LIMIT 100"
PAGERANK_SUMMARY_SQL = f"""
SELECT count(*) AS vertices,
       (SELECT count(*) FROM (SELECT followee AS u FROM follows EXCEPT SELECT follower FROM follows)) AS dangling,
       sum(rank) AS rank_sum, min(rank) AS min_rank, max(rank) AS max_rank
FROM ({PAGERANK_SQL})
"""

PAGERANK_ROUND_DELTAS_SQL = "WITH " + ",\n".join(pagerank_ctes(ROUNDS, DAMPING)) + "\n" + "\nUNION ALL ".join(
    f"""SELECT {t} AS round, coalesce(sum(abs(a.rank - b.rank)), 0.0) AS l1_change,
       coalesce(max(abs(a.rank - b.rank)), 0.0) AS max_change
FROM r{t} a JOIN r{t - 1} b USING (user_id)"""
    for t in range(1, ROUNDS + 1)
)

RANK_BY_FOLLOWER_BUCKET_SQL = (
    "WITH "
    + ",\n".join(pagerank_ctes(ROUNDS, DAMPING))
    + f"""
SELECT CASE WHEN n = 0 THEN 0 ELSE 1::BIGINT << (length(bin(n)) - 1) END AS min_followers, count(*) AS users,
       avg(rank) AS mean_rank, CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_pop(rank) END AS stddev_rank
FROM (SELECT r.rank, (SELECT count(*) FROM follows f WHERE f.followee = r.user_id) AS n FROM r{ROUNDS} r) GROUP BY 1"""
)
