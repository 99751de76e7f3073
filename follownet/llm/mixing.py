"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words; its documents are then taken
``target / size of the source`` times each on average. Within a source the
documents are lined up by size, their expected copies are summed from the
front, one random offset is added, and a document is emitted once for every
integer that the running sum crosses. So the words taken stay within about one
document of the target, whatever the sizes are.

The line-up is a range sort, so a source that holds most of the rows is spread
over many tasks; positions within a source come from row counts of the sorted
partitions, a table of a few rows for each partition.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from follownet.sources.staging import staged, table

#: What a word is: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Source weights in code-point order of the sources, repeating.
WEIGHTS = (3, 1, 2)


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    most_copies: float = 2.0,
    within: tuple[str, ...] = (),
) -> DataFrame:
    """Adds ``target``: each source's part of ``share`` times all words.

    ``sizes`` has one row for each source: ``source, source_size``. Sources in
    code-point order, null last, take ``weights`` in turn. No target exceeds
    ``most_copies`` times the source; what is above goes to the others by
    weight. With the sources in order of the level at which each is full, every
    one yields the level at which it and those after it would share what the
    earlier, full ones leave; the common level is the highest of these that
    does not fill its own source.

    With columns ``within``, the rows of each of their values are shared out for themselves.
    """
    everything = Window.partitionBy(*within)
    named = everything.orderBy(F.col("source").asc_nulls_last())
    filling = everything.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    turn = F.row_number().over(named) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights))
    most = F.lit(float(most_copies)) * F.col("source_size")
    leveled = (
        sizes.withColumn("weight", weight)
        .withColumn("most", most)
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("budget", F.lit(float(share)) * F.sum("source_size").over(everything))
        .withColumn("full_before", F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("level", (F.col("budget") - F.col("full_before")) / F.sum("weight").over(onward))
        .withColumn("common", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
    )
    target = F.coalesce(F.least(F.col("most"), F.col("common") * F.col("weight")), F.col("most"))
    return leveled.select(*within, "source", "source_size", target.alias("target"))


def allocate_copies(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    most_copies: float = 2.0,
    seed: int = 0,
    within: tuple[str, ...] = (),
) -> DataFrame:
    """Adds ``source_size, target, copies`` to rows that have ``doc_id``, ``source`` and ``size``.

    ``copies`` is how often the mix takes the row. Equal input and ``seed``
    give equal copies. A null source is a source of its own, a null or
    repeated ``doc_id`` is a row like any other, and a source without words is
    not taken at all. With columns ``within``, each of their values is mixed for itself.
    """
    keys = [*within, "source"]
    rows = documents.drop("source_size", "target", "copies")
    order = [*map(F.col, keys), F.col("size"), F.col("doc_id"), F.xxhash64(*rows.columns)]
    lined_up = staged(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_slot", F.monotonically_increasing_id()),
        "mix",
    ).withColumn("_part", F.shiftright("_slot", 33))

    stretches = lined_up.groupBy(*keys, "_part").agg(
        F.min("_slot").alias("_first"), F.count(F.lit(1)).alias("_rows"), F.sum("size").alias("_words")
    )
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.withColumn("_ahead", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    totals = stretches.groupBy(*keys).agg(F.sum("_words").alias("source_size"))
    targets = source_targets(totals, weights, share, most_copies, within)
    # A multiple of 2**-20, so that adding it to whole numbers is exact.
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    same = reduce(and_, [F.col(f"_{k}").eqNullSafe(F.col(k)) for k in keys])
    stretches = (
        stretches.withColumnsRenamed({k: f"_{k}" for k in keys})
        .join(targets, same)
        .select(
            *[f"_{k}" for k in keys], F.col("_part").alias("_in"), "_first", "_ahead", "source_size", "target",
            F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("_rate"),
            offset.alias("_offset"),
        )
    )
    place = F.col("_slot") - F.col("_first") + F.col("_ahead")
    crossed = lambda n: F.floor(F.col("_rate") * n + F.col("_offset"))
    joined = lined_up.join(stretches, (F.col("_part") == F.col("_in")) & same)
    return joined.select(
        *[lined_up[c] for c in rows.columns],
        "source_size",
        "target",
        (crossed(place + 1) - crossed(place)).cast("int").alias("copies"),
    )


def mix_sources(documents: DataFrame, within: tuple[str, ...] = (), **settings) -> DataFrame:
    """The mixed corpus: rows of ``documents`` repeated as often as the mix takes them.

    Sizes are word counts of ``text``; ``within`` and ``settings`` are those of
    :func:`allocate_copies`. The columns stay as they are.
    """
    # Only sizes are lined up; texts are joined to their copies, in partitions of no particular order.
    keyed = documents.select(
        F.struct("*").alias("document"),
        F.xxhash64("doc_id", "source", "text", *within).alias("k1"),
        F.xxhash64(F.lit(1), "doc_id", "source", "text", *within).alias("k2"),
    )
    columns = [f"document.{c}" for c in ("doc_id", "source", *within)]
    sizes = keyed.select("k1", "k2", *columns, word_count(F.col("document.text")).alias("size"))
    taken = allocate_copies(sizes, within=within, **settings).groupBy("k1", "k2").agg(
        F.sum("copies").alias("all"), F.count(F.lit(1)).alias("rows")
    )
    # Equal rows share their copies; what doesn't divide evenly goes to the first of them.
    turn = F.row_number().over(Window.partitionBy("k1", "k2").orderBy("k1"))
    copies = F.floor(F.col("all") / F.col("rows")) + (turn <= F.col("all") % F.col("rows")).cast("long")
    rows = keyed.join(taken.where("all > 0"), ["k1", "k2"]).select("document", copies.cast("int").alias("copies"))
    repeated = rows.where("copies > 0").select("document", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select("document.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``, how many of its words the mix takes, repeats counted."""
    sized = table(spark, tables_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")
    )
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return allocate_copies(sized).select("doc_id", "size", "source_size", "target", taken, "source", "copies")
