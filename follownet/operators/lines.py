"""Validation reports on raw edge-list lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.functions.text import evaluated_once, integer_id, leading_tokens, token_count


def edge_line_summary(lines: DataFrame) -> DataFrame:
    """One row: ``lines, distinct_lines, blank_lines, short_lines, text_edges,
    integer_edges, extra_token_lines``.

    Identical lines are grouped first (one shuffle with partial aggregation),
    so each distinct text is tokenized once and weighted by its repeats.
    """
    distinct = lines.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    tok = distinct.select("n", evaluated_once(leading_tokens(F.col("value"))))
    typed = tok.select(
        "n",
        token_count(F.col("first"), F.col("second"), F.col("has_more")).alias("tokens"),
        (integer_id(F.col("first")).isNotNull() & integer_id(F.col("second")).isNotNull()).alias(
            "integer_pair"
        ),
    )

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0))), F.lit(0)).cast("long")

    return typed.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        weighted(F.col("tokens") == 0).alias("blank_lines"),
        weighted(F.col("tokens") == 1).alias("short_lines"),
        weighted(F.col("tokens") >= 2).alias("text_edges"),
        weighted(F.col("integer_pair")).alias("integer_edges"),
        weighted(F.col("tokens") >= 3).alias("extra_token_lines"),
    )


def text_id_collisions(lines: DataFrame) -> DataFrame:
    """``user_id, spellings, occurrences``: integer ids written in two or more ways.

    Only the first two tokens of lines with at least two tokens are ids.
    ``occurrences`` counts token positions, repeats included.
    """
    tok = lines.select(evaluated_once(leading_tokens(F.col("value")))).where(F.col("second").isNotNull())
    ids = tok.select(F.explode(F.array("first", "second")).alias("text"))
    per_text = (
        ids.select("text", integer_id(F.col("text")).alias("user_id"))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", "text")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_id = per_text.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("occurrences")
    )
    return per_id.where(F.col("spellings") >= 2)


# Reference SQL (DuckDB, over a view ``follow_lines``). Tokens are runs of
# characters other than ASCII whitespace.

_TOKENS = r"regexp_extract_all(value, '[^ \t\n\v\f\r]+')"

TEXT_EDGES_SQL = f"""
SELECT t[1] AS follower, t[2] AS followee
FROM (SELECT {_TOKENS} AS t FROM follow_lines) WHERE len(t) >= 2
"""

TEXT_FOLLOWER_COUNTS_SQL = f"SELECT followee, count(*) AS count FROM ({TEXT_EDGES_SQL}) GROUP BY followee"

TEXT_VERTEX_SET_SQL = f"""
SELECT follower AS user_id FROM ({TEXT_EDGES_SQL}) UNION SELECT followee FROM ({TEXT_EDGES_SQL})
"""

TEXT_DISTINCT_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM ({TEXT_VERTEX_SET_SQL})) AS num_vertices,
       (SELECT count(*) FROM (SELECT DISTINCT follower, followee FROM ({TEXT_EDGES_SQL}))) AS num_edges
"""

_INTEGER = "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN TRY_CAST({0} AS BIGINT) END"

MALFORMED_EDGE_LINES_SQL = f"""
SELECT value, CASE WHEN len(t) < 2 THEN 'too_few_tokens' ELSE 'not_an_integer' END AS reason
FROM (SELECT value, {_TOKENS} AS t FROM follow_lines)
WHERE len(t) < 2 OR {_INTEGER.format('t[1]')} IS NULL OR {_INTEGER.format('t[2]')} IS NULL
"""

EDGE_LINE_SUMMARY_SQL = f"""
WITH x AS (SELECT value, {_TOKENS} AS t FROM follow_lines)
SELECT count(*) AS lines, count(DISTINCT value) AS distinct_lines,
       count(*) FILTER (WHERE len(t) = 0) AS blank_lines,
       count(*) FILTER (WHERE len(t) = 1) AS short_lines,
       count(*) FILTER (WHERE len(t) >= 2) AS text_edges,
       count(*) FILTER (WHERE len(t) >= 2 AND {_INTEGER.format('t[1]')} IS NOT NULL
                          AND {_INTEGER.format('t[2]')} IS NOT NULL) AS integer_edges,
       count(*) FILTER (WHERE len(t) >= 3) AS extra_token_lines
FROM x
"""

_INTEGER_EDGES = f"""
SELECT {_INTEGER.format('t[1]')} AS follower, {_INTEGER.format('t[2]')} AS followee
FROM (SELECT {_TOKENS} AS t FROM follow_lines) WHERE len(t) >= 2
"""

INTEGER_EDGES_SQL = f"SELECT * FROM ({_INTEGER_EDGES}) WHERE follower IS NOT NULL AND followee IS NOT NULL"

INTEGER_DISTINCT_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM (SELECT follower AS u FROM ({INTEGER_EDGES_SQL})
                              UNION SELECT followee FROM ({INTEGER_EDGES_SQL}))) AS num_vertices,
       (SELECT count(*) FROM (SELECT DISTINCT follower, followee FROM ({INTEGER_EDGES_SQL}))) AS num_edges
"""

TEXT_ID_COLLISIONS_SQL = f"""
WITH x AS (SELECT {_TOKENS} AS t FROM follow_lines),
     ids AS (SELECT t[1] AS text FROM x WHERE len(t) >= 2 UNION ALL SELECT t[2] FROM x WHERE len(t) >= 2),
     v AS (SELECT text, {_INTEGER.format('text')} AS user_id FROM ids)
SELECT user_id, count(DISTINCT text) AS spellings, count(*) AS occurrences
FROM v WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(DISTINCT text) >= 2
"""

TEXT_TOP_FOLLOWED_SQL = f"""
SELECT followee, count(*) AS count FROM ({TEXT_EDGES_SQL}) GROUP BY followee
ORDER BY count DESC, followee ASC LIMIT 100
"""

COUNTS_REPORT_LINES_SQL = f"""
SELECT 1 AS line_number, 'num_vertices=' || num_vertices AS line FROM ({TEXT_DISTINCT_COUNTS_SQL})
UNION ALL SELECT 2, 'num_edges=' || num_edges FROM ({TEXT_DISTINCT_COUNTS_SQL})
"""
