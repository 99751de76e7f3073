"""Removing passages of three or more lines that an earlier place already holds.

Every run of three consecutive lines is hashed. A run that occurs more than
once stays where it first occurs, in order of document and line; all later
occurrences are removed, and since runs overlap, their covered lines merge
into whole passages. So the first copy of every removed line is kept.

Everything is Spark expressions: runs are reduced to one row for each content
before they meet again, so a passage in a third of all documents costs one
partial row for each task, and the join back has one row a content on one side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.sources.staging import table

#: Lines in a run.
RUN = 3


def _runs(lines: Column) -> Column:
    """Start and 128-bit hash of every run that isn't blank throughout."""

    def run(i: Column) -> Column:
        parts = [F.get(lines, i + k) for k in range(RUN)]
        blank = F.trim(F.concat(*parts)) == ""
        return F.when(
            ~blank,
            F.struct(i.alias("at"), F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit(RUN), *parts).alias("h2")),
        )

    starts = F.sequence(F.lit(0), F.size(lines) - RUN)
    return F.when(F.size(lines) >= RUN, F.filter(F.transform(starts, run), lambda r: r.isNotNull()))


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with later occurrences removed from ``text``; adds ``n_lines, n_removed``.

    Lines end at a line feed and are compared exactly. Documents of fewer than
    three lines stay whole. A null text stays null and has no lines. Rows that
    repeat both ``doc_id`` (null included) and ``text`` are one document that
    was delivered twice: they lose the same lines and never each other's.
    """
    keyed = documents.drop("n_lines", "n_removed").withColumn("_text_key", F.xxhash64("text"))
    split = keyed.select("doc_id", "_text_key", F.split("text", "\n", -1).alias("lines"))
    runs = split.select("doc_id", "_text_key", F.explode(_runs(F.col("lines"))).alias("run"))
    runs = runs.select(F.struct("doc_id", "_text_key", "run.at").alias("place"), "run.h1", "run.h2")
    first = runs.groupBy("h1", "h2").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    repeated = first.where("first < last").drop("last")
    later = runs.join(repeated, ["h1", "h2"]).where("place > first")
    covered = (
        later.groupBy(F.col("place.doc_id").alias("_id"), F.col("place._text_key").alias("_key"))
        .agg(F.collect_set("place.at").alias("_starts"))
        .withColumn(
            "_covered", F.flatten(F.transform("_starts", lambda i: F.sequence(i, i + F.lit(RUN - 1))))
        )
        .drop("_starts")
    )
    joined = keyed.join(
        covered, keyed["doc_id"].eqNullSafe(covered["_id"]) & (keyed["_text_key"] == covered["_key"]), "left"
    )
    joined = joined.withColumn("_lines", F.split("text", "\n", -1))
    lines = F.col("_lines")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_covered")
    text = F.when(F.col("_covered").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")
    )
    n_removed = F.coalesce(F.size(F.array_distinct("_covered")), F.lit(0))
    return joined.select(
        *[(text.alias(c) if c == "text" else keyed[c]) for c in keyed.columns if c != "_text_key"],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        n_removed.alias("n_removed"),
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``, its lines, how many are removed, and the text that stays."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents).select("doc_id", "n_lines", "n_removed", "text")
