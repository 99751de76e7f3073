"""Topic recommendations: the best poster that reaches each user through interested users.

Per topic, every user starts with the pair ``(own value, own id)``; pairs
compare by value, then by id. In each round, every user interested in the
topic (value >= threshold) sends its current pair to the users it follows,
and each user keeps the greatest of its pair and those received. After the
rounds, an uninterested topic counts as ``(0.0, 0)`` and the pick across
topics is the highest value, ties going to the earlier topic (games, movies,
music) or, with ``tie_break="user_id"``, to the greater pair.

Equivalently, for an interested ``(v, topic)`` the result is the greatest
pair among interested users that reach ``v`` in at most ``rounds`` edges
along interested users. So state is kept for interested users only, repeated
edges and self-follows make no difference, and only what changed in the previous
round is sent.

All pairs are sorted once, and from then on a pair is its place in that order, a
single number: the greater of two pairs is the greater number. A round joins the
changed senders with the prepared edges (:mod:`~follownet.operators.prepared`),
one row for each pair of users whatever the number of topics they share, and
reduces the messages and the state with one ``max`` for each topic. Receivers
that hold the greatest pair of a topic are settled: nothing can change them, so
once most are, edges that lead to them are left out.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from follownet.operators.grid import Grid
from follownet.operators.prepared import PreparedGraph, prepared, topic_bits
from follownet.operators.rounds import CheckpointRounds, RoundStore
from follownet.settings import INTEREST_THRESHOLD, ROUNDS, TOPICS

TOPIC_ORDER = "topic_order"
USER_ID = "user_id"

#: Unsettled receivers that are sent to all executors at most, at 12 bytes each.
MOST_UNSETTLED = 1_000_000

#: State columns: for each topic, the place of the best pair so far, null if the user isn't interested.
BEST = [f"best_{topic}" for topic in TOPICS]


@dataclass
class Propagation:
    """Candidates after the last round, and how many changed in each round."""

    candidates: DataFrame  # user_id, topic, topic_index, freq, src
    vertices: DataFrame  # user_id
    interested: DataFrame  # user_id, topic, topic_index, freq
    changed: list[int] = field(default_factory=list)  # rounds 1..rounds
    reached: list[dict[str, int]] = field(default_factory=list)  # per round and topic, users with another's pair


def has_bit(bits: str, i: int) -> Column:
    return F.col(bits).bitwiseAND(F.lit(1 << i)) != 0


def per_topic(rows: DataFrame, keys: list[str], name: str, values: list[Column]) -> DataFrame:
    """``keys, topic, topic_index`` and ``name``: one row for each of ``values`` that isn't null."""
    cells = [
        F.when(v.isNotNull(), F.struct(F.lit(t).alias("topic"), F.lit(i).alias("topic_index"), v.alias(name)))
        for i, (t, v) in enumerate(zip(TOPICS, values))
    ]
    return rows.select(*keys, F.inline(F.array_compact(F.array(*cells))))


def interested_topics(users: DataFrame) -> DataFrame:
    """``user_id, topic, topic_index, freq`` for each topic that one of a prepared graph's users is interested in."""
    return per_topic(users, ["user_id"], "freq", [F.when(has_bit("topics", i), F.col(t)) for i, t in enumerate(TOPICS)])


def propagate(
    edges: DataFrame | PreparedGraph,
    profiles: DataFrame | None = None,
    rounds: int = ROUNDS,
    threshold: float = INTEREST_THRESHOLD,
    store: RoundStore | None = None,
    partitions: int | None = None,
    rows_per_bucket: int | None = None,
) -> Propagation:
    """Run the topic propagation and return the per-topic candidates.

    A graph that was prepared with its profiles already needs none here, and
    keeps the threshold that it was prepared with.
    """
    store = store or CheckpointRounds()
    with prepared(edges, profiles, threshold, partitions, rows_per_bucket) as graph:
        done = store.committed()
        if 0 in done:
            pairs = store.load(0)
        else:
            # Kept as a round of its own, since other runs may number the pairs otherwise.
            pairs, _ = store.save(0, placed_pairs(graph.users), [])
        greatest = dict(pairs.groupBy("topic").agg(F.max("place")).collect())

        # Bucket counts depend on this run's settings; a stored round takes them from this run's users.
        buckets = graph.users.select("user_id", "buckets")
        state = first_state(pairs).join(buckets, "user_id")
        changed_counts: list[int] = []
        reached: list[dict[str, int]] = []
        unsettled = F.coalesce(*[F.when(F.col(b) < greatest.get(t, 0), True) for t, b in zip(TOPICS, BEST)], F.lit(False))
        metrics = [F.coalesce(F.sum(F.bit_count("changed")), F.lit(0)).alias("changed"), F.count_if(unsettled).alias("unsettled")]
        metrics += [F.count_if(has_bit("moved", i)).alias(topic) for i, topic in enumerate(TOPICS)]
        metrics += [F.count(F.lit(1)).alias("interested")]
        values: dict[str, int] = {}
        for t in range(1, rounds + 1):
            if t in done:
                state, values = store.load(t).drop("buckets").join(buckets, "user_id"), done[t]
            elif values and values["changed"] == 0:
                pass  # nothing is sent any more
            else:
                few = values and values["unsettled"] <= min(MOST_UNSETTLED, values["interested"] // 2)
                open_edges = edges_to_unsettled(graph.edges, state, greatest) if few else graph.edges
                state, values = store.save(t, propagation_step(state, open_edges, graph.grid), metrics)
            changed_counts.append(int(values["changed"]))
            reached.append({topic: int(values[topic]) for topic in TOPICS})

        candidates = held_candidates(state, pairs)
        return Propagation(candidates, graph.users.select("user_id"), pairs.drop("place"), changed_counts, reached)


def placed_pairs(users: DataFrame) -> DataFrame:
    """``user_id, topic, topic_index, freq, place``: all pairs, numbered in their order by value and id.

    Store it before use: another evaluation may number the pairs otherwise.
    """
    in_order = interested_topics(users).repartitionByRange("freq", "user_id").sortWithinPartitions("freq", "user_id")
    return in_order.withColumn("place", F.monotonically_increasing_id())


def held_candidates(state: DataFrame, pairs: DataFrame) -> DataFrame:
    """``user_id, topic, topic_index, freq, src``: the pairs at the places that users hold."""
    held = per_topic(state, ["user_id"], "place", [F.col(b) for b in BEST])
    # Few pairs are held by many users: their values are looked up once each.
    known = held.select("place").distinct().join(pairs.select("place", "freq", F.col("user_id").alias("src")), "place")
    return held.join(known, "place").select("user_id", "topic", "topic_index", "freq", "src")


def first_state(pairs: DataFrame) -> DataFrame:
    """``user_id``, the places of the user's own pairs, and ``changed, moved``: all of them are new, none from others."""
    own = [F.max(F.when(F.col("topic") == t, F.col("place"))).alias(b) for t, b in zip(TOPICS, BEST)]
    state = pairs.groupBy("user_id").agg(*own)
    return state.select("*", topic_bits(lambda i, _: F.col(BEST[i]).isNotNull()).alias("changed"), F.lit(0).alias("moved"))


def edges_to_unsettled(edges: DataFrame, state: DataFrame, greatest: dict[str, int]) -> DataFrame:
    """The edges, and of their topics those, whose receiver doesn't hold the topic's greatest pair yet.

    The receivers left are broadcast; the caller checks how many they are.
    """
    left = topic_bits(lambda i, topic: F.col(BEST[i]) < greatest.get(topic, 0))
    receivers = state.select(F.col("user_id").alias("followee"), left.alias("left")).where("left != 0")
    joined = edges.join(F.broadcast(receivers), "followee").where("topics & left != 0")
    return joined.withColumn("topics", F.expr("topics & left")).select(edges.columns)


def propagation_messages(state: DataFrame, edges: DataFrame, grid: Grid) -> DataFrame:
    """``user_id`` and the places sent to it: one row for each edge from a changed sender in a topic that both share."""
    senders = state.where("changed != 0").select(
        F.col("user_id").alias("follower"), grid.blocks_of("user_id", "buckets"), "changed", *BEST
    )
    sent = grid.moved(senders).join(edges.hint("merge"), ["block", "follower"]).withColumn("sent", F.expr("topics & changed"))
    return sent.where("sent != 0").select(
        F.col("followee").alias("user_id"), *[F.when(has_bit("sent", i), F.col(b)).alias(b) for i, b in enumerate(BEST)]
    )


def propagation_step(state: DataFrame, edges: DataFrame, grid: Grid) -> DataFrame:
    """One round: changed senders push their pairs along edges; receivers keep the greatest.

    Messages and the current state rows are unioned and reduced in a single
    aggregation per user; every message goes to an interested receiver, which
    always has a state row. The edges stay in their
    blocks; only the senders move.
    """
    own = [f"own_{b}" for b in BEST]
    before = state.select("user_id", *BEST, *[F.col(b).alias(o) for b, o in zip(BEST, own)], "moved", "buckets")
    rows = before.unionByName(propagation_messages(state, edges, grid), allowMissingColumns=True)
    reduced = rows.groupBy("user_id").agg(*[F.max(c).alias(c) for c in [*BEST, *own, "moved", "buckets"]])
    changed = topic_bits(lambda i, _: F.col(BEST[i]) > F.col(own[i]))
    return reduced.withColumn("changed", changed).select(
        "user_id", *BEST, "changed", F.expr("moved | changed").alias("moved"), "buckets"
    )


def pick_recommendations(propagation: Propagation, tie_break: str = TOPIC_ORDER) -> DataFrame:
    """``user_id, recommended_user, post_frequency``: one row per vertex.

    Users interested in no topic get ``(0, 0.0)``.
    """
    cands = propagation.candidates
    if tie_break == TOPIC_ORDER:
        best = F.max_by(F.struct("src", "freq"), F.struct("freq", -F.col("topic_index")))
    elif tie_break == USER_ID:
        best = F.max(F.struct("freq", "src"))
    else:
        raise ValueError(f"tie_break must be {TOPIC_ORDER!r} or {USER_ID!r}")
    picks = cands.groupBy("user_id").agg(best.alias("best"))
    joined = propagation.vertices.join(picks, "user_id", "left")
    return joined.select(
        "user_id",
        F.coalesce(F.col("best.src"), F.lit(0).cast("long")).alias("recommended_user"),
        F.coalesce(F.col("best.freq"), F.lit(0.0)).alias("post_frequency"),
    )


def picked_topics(propagation: Propagation) -> DataFrame:
    """``user_id, topic``: the topic each user's recommendation comes from (interested users only)."""
    best = F.max_by(F.col("topic"), F.struct("freq", -F.col("topic_index")))
    return propagation.candidates.groupBy("user_id").agg(best.alias("topic"))


def topic_influence(propagation: Propagation) -> DataFrame:
    """``topic, src, reached_users``: per topic, how many interested users' best pair comes from ``src``.

    A user counts for the originator of their own candidate, themselves included.
    """
    return propagation.candidates.groupBy("topic", "src").agg(F.count(F.lit(1)).alias("reached_users"))


def changed_recommendations(old: DataFrame, new: DataFrame) -> DataFrame:
    """``user_id, old_user, old_frequency, new_user, new_frequency`` where two results differ.

    The values of a result that does not have the user are null.
    """
    old = old.select("user_id", F.col("recommended_user").alias("old_user"), F.col("post_frequency").alias("old_frequency"))
    new = new.select("user_id", F.col("recommended_user").alias("new_user"), F.col("post_frequency").alias("new_frequency"))
    same = F.col("old_user").eqNullSafe(F.col("new_user")) & F.col("old_frequency").eqNullSafe(F.col("new_frequency"))
    return old.join(new, "user_id", "full").where(~same)


def recommend(
    edges: DataFrame | PreparedGraph,
    profiles: DataFrame | None = None,
    rounds: int = ROUNDS,
    threshold: float = INTEREST_THRESHOLD,
    tie_break: str = TOPIC_ORDER,
    store: RoundStore | None = None,
) -> DataFrame:
    """``user_id, recommended_user, post_frequency`` for every vertex of ``edges``."""
    return pick_recommendations(propagate(edges, profiles, rounds, threshold, store), tie_break)


def most_recommended_users(recommendations: DataFrame) -> DataFrame:
    """``recommended_user, users, max_frequency`` over picks with a positive frequency."""
    picked = recommendations.where(F.col("post_frequency") > F.lit(0.0))
    return picked.groupBy("recommended_user").agg(
        F.count(F.lit(1)).alias("users"), F.max("post_frequency").alias("max_frequency")
    )


def self_recommendations(recommendations: DataFrame) -> DataFrame:
    """``user_id, post_frequency`` of users recommended to themselves with a positive frequency."""
    own = (F.col("recommended_user") == F.col("user_id")) & (F.col("post_frequency") > F.lit(0.0))
    return recommendations.where(own).select("user_id", "post_frequency")


def topic_interest_counts(propagation: Propagation) -> DataFrame:
    """``topic, interested_users, picked``: always one row per topic, in topic order."""
    spark = propagation.candidates.sparkSession
    topics = spark.createDataFrame([(i, t) for i, t in enumerate(TOPICS)], "topic_index int, topic string")
    interested = propagation.interested.groupBy("topic").agg(F.count(F.lit(1)).alias("interested_users"))
    picked = picked_topics(propagation).groupBy("topic").agg(F.count(F.lit(1)).alias("picked"))
    joined = F.broadcast(topics).join(interested, "topic", "left").join(picked, "topic", "left")
    return joined.orderBy("topic_index").select(
        "topic",
        F.coalesce(F.col("interested_users"), F.lit(0)).cast("long").alias("interested_users"),
        F.coalesce(F.col("picked"), F.lit(0)).cast("long").alias("picked"),
    )


def propagation_ctes(rounds: int, threshold: float) -> list[str]:
    """DuckDB CTEs ``s0`` .. ``s<rounds>``: every interested user sends every round."""
    clean = ", ".join(
        f"max(CASE WHEN {t} IS NULL OR isnan({t}) THEN 0.0 ELSE {t} END) AS {t}" for t in TOPICS
    )
    long_form_sql = "\n    UNION ALL ".join(
        f"SELECT user_id, '{t}' AS topic, {i} AS topic_index, coalesce({t}, 0.0) AS freq FROM x"
        for i, t in enumerate(TOPICS)
    )
    ctes = [
        "v AS (SELECT follower AS user_id FROM follows UNION SELECT followee FROM follows)",
        f"p AS (SELECT user_id, {clean} FROM topic_profiles WHERE user_id IS NOT NULL GROUP BY user_id)",
        "x AS (SELECT v.user_id, p.games, p.movies, p.music FROM v LEFT JOIN p USING (user_id))",
        f"i AS (SELECT * FROM ({long_form_sql}) WHERE freq >= {threshold})",
        "e AS (SELECT DISTINCT follower, followee FROM follows)",
        "s0 AS MATERIALIZED (SELECT user_id, topic, topic_index, freq, user_id AS src FROM i)",
    ]
    for t in range(1, rounds + 1):
        prev = f"s{t - 1}"
        ctes.append(
            f"""m{t} AS (
  SELECT e.followee AS user_id, s.topic, s.freq, s.src
  FROM {prev} s JOIN e ON e.follower = s.user_id)""")
        ctes.append(
            f"""b{t} AS (
  SELECT m.user_id, m.topic, m.freq, max(m.src) AS src
  FROM m{t} m JOIN (SELECT user_id, topic, max(freq) AS freq FROM m{t} GROUP BY ALL) top
    ON m.user_id = top.user_id AND m.topic = top.topic AND m.freq = top.freq
  GROUP BY ALL)""")
        better = "(b.freq > s.freq OR (b.freq = s.freq AND b.src > s.src))"
        ctes.append(
            f"""s{t} AS MATERIALIZED (
  SELECT s.user_id, s.topic, s.topic_index,
         CASE WHEN {better} THEN b.freq ELSE s.freq END AS freq,
         CASE WHEN {better} THEN b.src ELSE s.src END AS src
  FROM {prev} s LEFT JOIN b{t} b ON b.user_id = s.user_id AND b.topic = s.topic)""")
    return ctes


def _with(ctes: list[str], select: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + select


def pick_sql(rounds: int, order: str) -> str:
    return f"""SELECT v.user_id, coalesce(c.src, 0) AS recommended_user, coalesce(c.freq, 0.0) AS post_frequency
FROM v LEFT JOIN (
  SELECT user_id, src, freq, row_number() OVER (PARTITION BY user_id ORDER BY {order}) AS k FROM s{rounds}
) c ON c.user_id = v.user_id AND c.k = 1"""


_CTES = propagation_ctes(ROUNDS, INTEREST_THRESHOLD)

TOPIC_CANDIDATES_SQL = _with(_CTES, f"SELECT user_id, topic, freq, src FROM s{ROUNDS}")
TOPIC_RECOMMENDATIONS_SQL = _with(_CTES, pick_sql(ROUNDS, "freq DESC, topic_index ASC"))
TOPIC_RECOMMENDATIONS_ID_TIEBREAK_SQL = _with(_CTES, pick_sql(ROUNDS, "freq DESC, src DESC"))
RECOMMENDATION_CHANGES_BY_ROUND_SQL = _with(
    _CTES,
    "\nUNION ALL ".join(
        f"""SELECT {t} AS round, count(*) FILTER (WHERE a.freq <> b.freq OR a.src <> b.src) AS changed
FROM s{t} a JOIN s{t - 1} b ON a.user_id = b.user_id AND a.topic = b.topic"""
        for t in range(1, ROUNDS + 1)
    ),
)
MOST_RECOMMENDED_USERS_SQL = f"""
SELECT recommended_user, count(*) AS users, max(post_frequency) AS max_frequency
FROM ({TOPIC_RECOMMENDATIONS_SQL}) WHERE post_frequency > 0 GROUP BY recommended_user
"""
SELF_RECOMMENDATIONS_SQL = f"""
SELECT user_id, post_frequency FROM ({TOPIC_RECOMMENDATIONS_SQL})
WHERE recommended_user = user_id AND post_frequency > 0
"""
TOPIC_INTEREST_COUNTS_SQL = _with(
    _CTES,
    f"""SELECT t.topic, (SELECT count(*) FROM i WHERE i.topic = t.topic) AS interested_users,
       (SELECT count(*) FROM (
          SELECT user_id, topic, row_number() OVER (PARTITION BY user_id ORDER BY freq DESC, topic_index) AS k
          FROM s{ROUNDS}) c WHERE c.k = 1 AND c.topic = t.topic) AS picked
FROM (VALUES {", ".join(f"('{t}')" for t in TOPICS)}) t(topic)""",
)

TOPIC_INFLUENCE_SQL = _with(
    _CTES, f"SELECT topic, src, count(*) AS reached_users FROM s{ROUNDS} GROUP BY topic, src"
)
