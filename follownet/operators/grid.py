"""Edges in a grid of blocks: rows by sender, columns by receiver.

Iterative jobs join the state of every user with the edges in every round and
then sum per receiver. With edges spread by sender alone, each partition has
edges to nearly all users of a dense graph, so hardly anything is summed before
it moves. In a grid, a sender's state goes to the blocks of one row, and a block
only has receivers of one column, so its sums are few. A round then moves
``columns * users`` states and ``rows * users`` sums at most, in place of one
message for nearly every edge; a sparse graph gets a single column.

Users with a large share of all edges are spread further. The edges of such a
sender fill several rows, and its state is sent to each of them. The edges of
such a receiver fill all columns, which adds one sum for each block. There are at
most ``edges / size`` of either, so the tables that name them can be broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Smallest bucket size considered: below this, splitting costs more than it saves.
MIN_ROWS_PER_BUCKET = 50_000

# Target number of buckets per partition when sizing buckets from the edge count.
BUCKETS_PER_PARTITION = 2

# Edge rows per partition of a persisted edge table, as a lower bound on partition size.
ROWS_PER_PARTITION = 1_000_000


def iteration_partitions(spark, edge_rows: int) -> int:
    """Partitions for a persisted edge table that every round joins against.

    About one for each million edge rows, so they stay the same size however
    large the graph is, and at least one for each core, so that all of them
    work in every round.
    """
    return max(1, spark.sparkContext.defaultParallelism, math.ceil(edge_rows / ROWS_PER_PARTITION))


def rows_per_bucket(total_edges: int, partitions: int, minimum: int = MIN_ROWS_PER_BUCKET) -> int:
    """Bucket size so that no bucket holds much more than a partition's fair share of edges."""
    fair_share = math.ceil(total_edges / max(1, partitions * BUCKETS_PER_PARTITION))
    return max(minimum, fair_share)


def _line(user: str, lines: int) -> Column:
    return F.pmod(F.xxhash64(user), F.lit(lines))


@dataclass(frozen=True)
class Grid:
    """``rows * columns`` blocks of edges, each of them one partition."""

    rows: int
    columns: int

    @classmethod
    def fitting(cls, partitions: int, users: int, edges: int) -> Grid:
        """The grid of about ``partitions`` blocks over which a round moves the fewest rows."""

        def moved(columns: int) -> int:
            return columns * users + min(edges, math.ceil(partitions / columns) * users)

        columns = min(range(1, math.isqrt(partitions) + 1), key=moved)
        return cls(math.ceil(partitions / columns), columns)

    def buckets(self, out_edges: Column, size: int) -> Column:
        """Over how many rows a sender with ``out_edges`` edges is spread (1 for nearly all)."""
        needed = F.ceil(out_edges / F.lit(size * self.columns))
        return F.least(F.greatest(F.lit(1), needed), F.lit(self.rows)).cast("int")

    def place(self, edges: DataFrame, users: DataFrame, size: int) -> DataFrame:
        """Adds ``block`` to edges; ``users`` has ``user_id, out_rows, in_rows``."""
        senders = users.where(F.col("out_rows") > size * self.columns).select(
            F.col("user_id").alias("follower"), self.buckets(F.col("out_rows"), size).alias("_buckets")
        )
        receivers = users.where(F.col("in_rows") > size * self.rows).select(
            F.col("user_id").alias("followee"), F.lit(True).alias("_hub")
        )
        joined = edges.join(F.broadcast(senders), "follower", "left").join(F.broadcast(receivers), "followee", "left")
        bucket = F.pmod(F.xxhash64("followee", F.lit("row")), F.coalesce("_buckets", F.lit(1)))
        column = F.when(F.col("_hub"), _line("follower", self.columns)).otherwise(_line("followee", self.columns))
        return joined.withColumn("block", self._block(_line("follower", self.rows) + bucket, column)).drop("_buckets", "_hub")

    def _block(self, row: Column, column: Column) -> Column:
        return (F.pmod(row, F.lit(self.rows)) * self.columns + column).cast("int")

    def blocks_of(self, sender: str, buckets: str) -> Column:
        """One row for each ``block`` that may have edges of a sender."""
        def block(i: Column) -> Column:
            return self._block(_line(sender, self.rows) + F.floor(i / self.columns), i % self.columns)

        return F.explode(F.transform(F.sequence(F.lit(0), F.col(buckets) * self.columns - 1), block)).alias("block")

    def moved(self, rows: DataFrame) -> DataFrame:
        """``rows`` with a ``block``, each in the partition of its block."""
        return rows.repartitionById(self.rows * self.columns, "block")
