"""What users two follows apart have in common: accounts to suggest, and triangles.

Both need paths of two steps, of which a popular user in the middle has as many
as followers times followees. Suggestions go through them inside the cells of a
grid, where nothing but lists of followees is moved. For triangles, such a
user's rows are cut into cells of limited size on both sides. So no task
receives all of their paths, and nobody is left out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from follownet.operators.graph import vertices
from follownet.sources.staging import staged

#: Rows on either side of a cell, about; a cell gives at most the square of it in paths.
ROWS_PER_CELL = 10_000

#: Pairs of users on either side of a cell in which suggestions are looked for, about.
PAIRS_PER_CELL = 5_000_000

#: Tasks to which the cells are dealt at most, unless there are very many cores.
MOST_TASKS = 2_000

#: Paths gone through at once in a task, about, and numbers of shared followees told apart at first.
_PATHS_AT_ONCE, _LEVELS = 250_000, 64

SUGGESTIONS = 10


def _share(parts: str) -> Column:
    return F.coalesce(F.col(parts), F.lit(1))


def two_steps(into: DataFrame, out: DataFrame, size: int = ROWS_PER_CELL) -> DataFrame:
    """``into`` joined with ``out`` on ``middle``, crowded middles cell by cell.

    Rows into a middle are dealt to ``into_parts`` parts, rows out of it to
    ``out_parts``, and each row goes to every cell that its part meets.
    """
    n_in, n_out = (side.groupBy("middle").agg(F.count(F.lit(1)).alias(n)) for side, n in ((into, "n_in"), (out, "n_out")))
    parts = [F.ceil(F.col(n) / size).alias(p) for n, p in (("n_in", "into_parts"), ("n_out", "out_parts"))]
    crowded = n_in.join(n_out, "middle").where((F.col("n_in") > size) | (F.col("n_out") > size)).select("middle", *parts)
    crowded = staged(crowded, "crowded")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64(*side.columns), _share(f"{own}_parts")).alias(own)
        cells = F.explode(F.sequence(F.lit(0).cast("long"), _share(f"{other}_parts") - 1)).alias(other)
        return side.join(crowded, "middle", "left").select(*side.columns, part, cells)

    return dealt(into, "into", "out").join(dealt(out, "out", "into"), ["middle", "into", "out"]).drop("into", "out")


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its length."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _best(keys: np.ndarray, known: np.ndarray, users: int, accounts: int, k: int) -> tuple[np.ndarray, ...]:
    """User, account and number of paths of the ``k`` best accounts of each user that are not ``known`` to them.

    ``keys`` has ``user * accounts + account`` for every path.
    """
    keys = np.sort(keys)
    firsts = np.flatnonzero(np.diff(keys, prepend=-1))
    keys, shared = keys[firsts], np.diff(firsts, append=len(keys))
    if not len(keys):
        return keys, keys, shared
    place = np.minimum(np.searchsorted(keys, known), len(keys) - 1)
    shared[place[keys[place] == known]] = 0
    # Most accounts are reached once, which only matters to users with few others.
    often = shared > 1
    few = np.bincount(keys[often] // accounts, minlength=users) < k
    left = np.flatnonzero(often | (few[keys // accounts] & (shared > 0)) if few.any() else often)
    (user, account), shared = np.divmod(keys[left], accounts), shared[left]
    # Of these, only accounts at or above the level that k of the user's reach are put in order.
    level = np.minimum(shared, _LEVELS - 1)
    at_least = np.bincount(user * _LEVELS + level, minlength=users * _LEVELS).reshape(users, _LEVELS)[:, ::-1].cumsum(1)
    high = np.flatnonzero(level >= (at_least >= k).sum(1)[user] - 1)
    high = high[np.lexsort((account[high], -shared[high], user[high]))]
    best = high[np.arange(len(high)) - np.searchsorted(user[high], user[high]) < k]
    return user[best], account[best], shared[best]


def _best_in_cell(following: pa.Table, lists: pa.Table, k: int) -> pa.Table:
    """The ``k`` best suggestions for each user of ``following`` among the accounts in ``lists``.

    Both have ``user_id`` and ``followees``: all of them in ``following``, and
    those that belong to the cell in ``lists``, for every user who follows one.
    """
    users, owners = following["user_id"].to_numpy(), lists["user_id"].to_numpy()
    middles = following["followees"].combine_chunks().flatten().to_numpy()
    n_middles, n_listed = (pc.list_value_length(t["followees"]).to_numpy() for t in (following, lists))
    # Accounts are numbered in the order of their ids, which decides between equal ones.
    accounts, listed = np.unique(lists["followees"].combine_chunks().flatten().to_numpy(), return_inverse=True)
    by_owner, list_starts = np.argsort(owners), np.cumsum(n_listed) - n_listed

    def list_of(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the lists of these users start, and their lengths."""
        place = by_owner[np.minimum(np.searchsorted(owners, ids, sorter=by_owner), len(owners) - 1)]
        return list_starts[place], np.where(owners[place] == ids, n_listed[place], 0)

    found = [(users[:0], accounts[:0], users[:0])]
    if len(owners) and len(users):
        (starts, lengths), (own_starts, own_lengths) = list_of(middles), list_of(users)
        first = np.concatenate([[0], np.cumsum(n_middles)])
        paths = np.concatenate([[0], np.cumsum(lengths)])[first]
        # As many users at a time as have so many paths together, but one at least.
        turns = (paths[1:] + np.arange(len(users)) * _LEVELS) // _PATHS_AT_ONCE
        cuts = np.flatnonzero(np.diff(turns, prepend=-1, append=turns[-1] + 1))
        for a, b in zip(cuts, cuts[1:]):
            of_pairs, n = slice(first[a], first[b]), b - a
            kind = np.int32 if n * len(accounts) < 1 << 31 else np.int64  # half the size sorts in half the time
            base = np.arange(n, dtype=kind) * kind(len(accounts))
            reached = listed[_ranges(starts[of_pairs], lengths[of_pairs])].astype(kind)
            reached += np.repeat(base, paths[a + 1 : b + 1] - paths[a:b])
            known = np.repeat(base, own_lengths[a:b]) + listed[_ranges(own_starts[a:b], own_lengths[a:b])]
            itself = np.minimum(np.searchsorted(accounts, users[a:b]), len(accounts) - 1)
            known = np.concatenate([known, (base + itself)[accounts[itself] == users[a:b]]])
            user, account, shared = _best(reached, known.astype(kind), n, len(accounts), k)
            found.append((users[a:b][user], accounts[account], shared))
    return pa.table(dict(zip(("user_id", "suggested_user", "shared"), map(np.concatenate, zip(*found)))))


def follow_suggestions(edges: DataFrame, k: int = SUGGESTIONS, size: int = PAIRS_PER_CELL) -> DataFrame:
    """``user_id, suggested_user, shared, position``: the accounts that most of a user's followees follow.

    Only accounts that the user doesn't follow yet count, at most ``k`` for each
    user; equal ones go by the smaller id. Repeated follows count once and
    self-follows not at all. Ids are integers.

    Users are dealt to the rows of a grid, and accounts to its columns. A cell gets
    whom its users follow and who follows its accounts, about ``size`` pairs of
    each, goes through the paths between them and gives the best ``k`` of each
    user. So paths are never moved or stored, only lists of followees.
    """
    ends = [F.col(end).cast("long").alias(end) for end in ("follower", "followee")]
    pairs = staged(edges.where("follower != followee").select(*ends).distinct(), "pairs")
    cores = edges.sparkSession.sparkContext.defaultParallelism
    lines = max(math.isqrt(2 * cores), math.ceil(pairs.count() / size))
    tasks = min(lines * lines, max(8 * cores, MOST_TASKS))

    def line(user: str) -> Column:
        return F.pmod(F.xxhash64(user), F.lit(lines))

    def in_cells(lists: DataFrame) -> DataFrame:
        cell = F.col("row") * lines + F.col("column")
        dealt = lists.select((cell % tasks).cast("int").alias("task"), cell.alias("cell"), "user_id", "followees")
        return dealt.repartitionById(tasks, "task").groupBy("task", "cell")

    every_line = F.explode(F.sequence(F.lit(0), F.lit(lines - 1)))
    user, followees = F.col("follower").alias("user_id"), F.collect_list("followee").alias("followees")
    following = pairs.groupBy(user).agg(followees).select("*", line("user_id").alias("row"), every_line.alias("column"))
    lists = pairs.groupBy(user, line("followee").alias("column")).agg(followees).select("*", every_line.alias("row"))
    found = in_cells(following).cogroup(in_cells(lists)).applyInArrow(
        lambda left, right: _best_in_cell(left, right, k), "user_id long, suggested_user long, shared long"
    )
    best_first = Window.partitionBy("user_id").orderBy(F.desc("shared"), "suggested_user")
    return found.withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= k)


def user_triangles(edges: DataFrame, size: int = ROWS_PER_CELL) -> DataFrame:
    """``user_id, contacts, triangles, clustering``: how closely a user's contacts are connected with one another.

    Users are connected if either follows the other. Each triangle is looked for
    only from its corner with the fewest contacts. So a user is asked for pairs
    of busier contacts alone, and of these nobody has more than the square root
    of twice the number of connections. A list of them goes along each
    connection and is compared with the list at its other end, so that pairs of
    contacts are never rows of their own.
    """
    ends = [F.least("follower", "followee").alias("a"), F.greatest("follower", "followee").alias("b")]
    links = staged(edges.where("follower != followee").select(*ends).distinct(), "links")
    both = links.select(F.explode(F.array("a", "b")).alias("user_id"))
    contacts = staged(both.groupBy("user_id").agg(F.count(F.lit(1)).alias("contacts")), "contacts")
    for end in ("a", "b"):
        of_end = contacts.select(F.col("user_id").alias(end), F.struct("contacts", "user_id").alias(f"{end}_order"))
        links = links.join(of_end, end)
    low, high = F.least("a_order", "b_order"), F.greatest("a_order", "b_order")
    upward = staged(links.select(low["user_id"].alias("low"), high["user_id"].alias("middle")), "upward")

    busier = staged(upward.groupBy("low").agg(F.sort_array(F.collect_list("middle")).alias("busier")), "busier")
    beyond = two_steps(upward, busier.select(F.col("low").alias("middle"), F.col("busier").alias("beyond")), size)
    closing = beyond.join(busier, "low").select("low", "middle", F.array_intersect("busier", "beyond").alias("third"))
    # One row for each connection and for each third corner, with the triangles that it stands for.
    corner = lambda user, n: F.struct(user.alias("user_id"), n.alias("n"))
    n = F.size("third")
    corners = F.concat(
        F.array(corner(F.col("low"), n), corner(F.col("middle"), n)), F.transform("third", lambda user: corner(user, F.lit(1)))
    )
    triangles = closing.where(n > 0).select(F.inline(corners))

    counted = triangles.groupBy("user_id").agg(F.sum("n").alias("triangles"))
    pairs = F.col("contacts") * (F.col("contacts") - 1) / 2
    return (
        vertices(edges).join(contacts, "user_id", "left").join(counted, "user_id", "left")
        .na.fill(0, ["contacts", "triangles"])
        .withColumn("clustering", F.when(F.col("contacts") > 1, F.col("triangles") / pairs).otherwise(F.lit(0.0)))
        .select("user_id", "contacts", "triangles", "clustering")
    )


# Reference SQL (DuckDB, over a view ``follows``).
FOLLOW_SUGGESTIONS_SQL = f"""
WITH e AS (SELECT DISTINCT follower, followee FROM follows WHERE follower <> followee),
c AS (SELECT a.follower AS user_id, b.followee AS suggested_user, count(*) AS shared
      FROM e a JOIN e b ON b.follower = a.followee WHERE b.followee <> a.follower GROUP BY ALL)
SELECT user_id, suggested_user, shared,
       row_number() OVER (PARTITION BY user_id ORDER BY shared DESC, suggested_user) AS position
FROM c WHERE NOT EXISTS (FROM e WHERE e.follower = c.user_id AND e.followee = c.suggested_user)
QUALIFY position <= {SUGGESTIONS}
"""

USER_TRIANGLES_SQL = """
WITH l AS (SELECT DISTINCT least(follower, followee) AS a, greatest(follower, followee) AS b
           FROM follows WHERE follower <> followee),
v AS (SELECT follower AS user_id FROM follows UNION SELECT followee FROM follows),
t AS (SELECT x.a, x.b, y.b AS c FROM l x JOIN l y ON y.a = x.b JOIN l z ON z.a = x.a AND z.b = y.b),
n AS (SELECT user_id, count(*) AS contacts FROM (SELECT unnest([a, b]) AS user_id FROM l) GROUP BY user_id),
k AS (SELECT user_id, count(*) AS triangles FROM (SELECT unnest([a, b, c]) AS user_id FROM t) GROUP BY user_id)
SELECT user_id, coalesce(contacts, 0) AS contacts, coalesce(triangles, 0) AS triangles,
       CASE WHEN contacts > 1 THEN coalesce(triangles, 0) / (contacts * (contacts - 1) / 2) ELSE 0.0 END AS clustering
FROM v LEFT JOIN n USING (user_id) LEFT JOIN k USING (user_id)
"""
