"""Ingest of edge-list text: one ``follower<whitespace>followee`` per line.

Two readings of the same lines exist:

* text ids (:func:`text_edges`): the first two tokens as exact text, used by
  the counting and most-followed jobs; lines with fewer than two tokens are
  dropped;
* integer ids (:func:`integer_edges`): both tokens must be signed 64-bit
  integers; other lines are quarantined with a reason
  (:func:`malformed_edge_lines`) or make the read fail.

Tokens are maximal runs of characters other than ASCII whitespace, so spaces,
tabs, runs of both, a leading separator and a trailing CR are all accepted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from follownet.functions.text import evaluated_once, integer_id, leading_tokens, token_count
from follownet.sources.staging import staged
from follownet.sources.tables import read_lines

TOO_FEW_TOKENS = "too_few_tokens"
NOT_AN_INTEGER = "not_an_integer"


class MalformedEdgeLines(ValueError):
    """Raised when a strict integer read finds lines that are not integer pairs."""


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """``value, first, second, has_more``: the first two tokens and a third-token flag.

    The line is split once per row, whatever later filters refer to.
    """
    return lines.select("value", evaluated_once(leading_tokens(F.col("value"))))


def text_edges(lines: DataFrame) -> DataFrame:
    """``follower string, followee string``: one row per line with two or more tokens.

    Ids are kept as exact text (``007``, ``7`` and ``u7`` are three users);
    repeated lines give repeated rows.
    """
    tok = tokenize_lines(lines)
    return tok.where(F.col("second").isNotNull()).select(
        F.col("first").alias("follower"), F.col("second").alias("followee")
    )


def _typed(lines: DataFrame) -> DataFrame:
    tok = tokenize_lines(lines)
    typed = F.struct(
        token_count(F.col("first"), F.col("second"), F.col("has_more")).alias("tokens"),
        integer_id(F.col("first")).alias("follower"),
        integer_id(F.col("second")).alias("followee"),
    )
    return tok.select("value", evaluated_once(typed))


def checked_lines(lines: DataFrame) -> DataFrame:
    """``value, follower, followee, reason``: every line with its two integer ids, or why it has none."""
    typed = _typed(lines)
    reason = F.when(F.col("tokens") < 2, F.lit(TOO_FEW_TOKENS)).when(
        F.col("follower").isNull() | F.col("followee").isNull(), F.lit(NOT_AN_INTEGER)
    )
    return typed.select("value", "follower", "followee", reason.alias("reason"))


def integer_edges(lines: DataFrame) -> DataFrame:
    """``follower bigint, followee bigint`` for every line whose first two tokens are integers."""
    return checked_lines(lines).where("reason IS NULL").select("follower", "followee")


def malformed_edge_lines(lines: DataFrame) -> DataFrame:
    """``value, reason`` for every line that is not a pair of 64-bit integers.

    The reason is ``too_few_tokens`` (blank lines included) or ``not_an_integer``.
    """
    return checked_lines(lines).where("reason IS NOT NULL").select("value", "reason")


def split_edge_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both halves of the integer read, valid edges and the quarantine, from lines that are parsed once."""
    refused = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    rows = staged(checked_lines(lines).select(refused, "follower", "followee", "reason"), "edge_lines")
    edges = rows.where("reason IS NULL").select("follower", "followee")
    return edges, rows.where("reason IS NOT NULL").select("value", "reason")


def strict_integer_edges(lines: DataFrame) -> DataFrame:
    """Integer edges, failing if any line is malformed.

    Every line is parsed once: its edge is written to a fresh table in the
    shared folder while malformed lines are looked out for, and that table is
    returned only if there were none. So a caller never writes output from a
    partly valid file.
    """
    malformed = F.when(F.col("reason").isNotNull(), F.struct(F.substring("value", 1, 80), "reason"))
    seen = Observation(f"edge_lines_{uuid.uuid4().hex[:8]}")
    rows = checked_lines(lines).observe(seen, F.max(malformed).alias("malformed"))
    edges = staged(rows.where("reason IS NULL").select("follower", "followee"), "edge_lines")
    if seen.get["malformed"]:
        value, reason = seen.get["malformed"]
        raise MalformedEdgeLines(f"edge list has malformed lines, e.g. {value!r} ({reason})")
    return edges


def read_edge_list(
    spark: SparkSession,
    path: str,
    id_type: str = "text",
    on_malformed: str = "drop",
    fmt: str = "text",
) -> DataFrame:
    """Read an edge-list file as ``follower, followee``.

    ``id_type="text"`` keeps ids as exact text (lines with fewer than two
    tokens are dropped); ``id_type="long"`` reads 64-bit ids, and
    ``on_malformed`` decides whether other lines are dropped (``"drop"``) or
    make the read fail (``"fail"``). ``fmt`` is ``"text"`` for text files or
    ``"parquet"`` for a table of lines in a ``value`` column.
    """
    lines = read_lines(spark, path, fmt)
    if id_type == "text":
        if on_malformed == "fail":
            short = tokenize_lines(lines).where(F.col("second").isNull()).limit(1).collect()
            if short:
                raise MalformedEdgeLines(f"edge list has lines with fewer than two tokens, e.g. {short[0]['value'][:80]!r}")
        return text_edges(lines)
    if id_type == "long":
        return strict_integer_edges(lines) if on_malformed == "fail" else integer_edges(lines)
    raise ValueError("id_type must be 'text' or 'long'")
