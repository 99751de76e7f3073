"""Ingest of the tab-separated profile export ``user<TAB>games<TAB>movies<TAB>music``.

The export may or may not start with a header line; header lines are rejected
by the id rule rather than skipped by position, so a headerless file loses no
user. A trailing CR is ignored, missing fields are null, fields after the
fourth are ignored and values that are not decimal literals are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.functions.text import decimal_value, evaluated_once, integer_id, is_blank, strip_trailing_cr
from follownet.settings import TOPICS
from follownet.sources.tables import TOPIC_PROFILES_SCHEMA

BLANK = "blank"
BAD_USER = "bad_user"
MISSING_FIELD = "missing_field"
BAD_VALUE = "bad_value"


def _fields(lines: DataFrame) -> DataFrame:
    line = strip_trailing_cr(F.col("value"))
    split = lines.select("value", evaluated_once(F.struct(line.alias("line"), F.split(line, "\t", 5).alias("fields"))))
    fields = F.col("fields")
    parsed = F.struct(
        is_blank(F.col("line")).alias("blank"),
        F.size(fields).alias("n_fields"),
        integer_id(F.get(fields, 0)).alias("user_id"),
        *[decimal_value(F.get(fields, i + 1)).alias(t) for i, t in enumerate(TOPICS)],
    )
    return split.select("value", evaluated_once(parsed))


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """``user_id, games, movies, music`` for every non-blank line with a valid id.

    Repeated lines give repeated rows; unparsable values are null.
    """
    parsed = _fields(lines)
    return parsed.where(~F.col("blank") & F.col("user_id").isNotNull()).select(
        "user_id", *TOPICS
    )


def profile_line_rejects(lines: DataFrame) -> DataFrame:
    """``value, reason`` for lines that give no row or a row with a missing value.

    The first matching reason applies: ``blank``, ``bad_user``,
    ``missing_field`` (fewer than four fields), ``bad_value``.
    """
    parsed = _fields(lines)
    any_bad_value = F.lit(False)
    for t in TOPICS:
        any_bad_value = any_bad_value | F.col(t).isNull()
    reason = (
        F.when(F.col("blank"), F.lit(BLANK))
        .when(F.col("user_id").isNull(), F.lit(BAD_USER))
        .when(F.col("n_fields") < 4, F.lit(MISSING_FIELD))
        .when(any_bad_value, F.lit(BAD_VALUE))
    )
    return parsed.select("value", reason.alias("reason")).where(F.col("reason").isNotNull())


def read_topics_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated profile files read with the declared schema.

    A header line parses as a row with a null id and is dropped, so files with
    and without a header give the same rows.
    """
    return (
        spark.read.schema(TOPIC_PROFILES_SCHEMA)
        .option("sep", "\t")
        .option("mode", "PERMISSIVE")
        .csv(path)
        .where(F.col("user_id").isNotNull())
    )


# Reference SQL (DuckDB, over a view ``profile_lines``).

_DECIMAL = (
    "CASE WHEN trim({0}, ' ') = 'NaN' THEN CAST('NaN' AS DOUBLE) "
    "WHEN regexp_full_match(trim({0}, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim({0}, ' ') AS DOUBLE) END"
)

_PARSED = f"""
SELECT value,
       regexp_full_match(line, '[ \\t\\n\\v\\f\\r]*') AS blank,
       len(parts) AS n_fields,
       CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS BIGINT) END AS user_id,
       {_DECIMAL.format('parts[2]')} AS games,
       {_DECIMAL.format('parts[3]')} AS movies,
       {_DECIMAL.format('parts[4]')} AS music
FROM (SELECT value, line, string_split(line, chr(9)) AS parts
      FROM (SELECT value, regexp_replace(value, '\\r$', '') AS line FROM profile_lines))
"""

PROFILE_LINES_TABLE_SQL = f"""
SELECT user_id, games, movies, music FROM ({_PARSED}) WHERE NOT blank AND user_id IS NOT NULL
"""

PROFILE_LINE_REJECTS_SQL = f"""
SELECT value, CASE WHEN blank THEN 'blank' WHEN user_id IS NULL THEN 'bad_user'
                   WHEN n_fields < 4 THEN 'missing_field' ELSE 'bad_value' END AS reason
FROM ({_PARSED})
WHERE blank OR user_id IS NULL OR n_fields < 4 OR games IS NULL OR movies IS NULL OR music IS NULL
"""
