"""Writers for job outputs: Parquet tables and header-less tab-separated text.

Text output is built with ``concat_ws`` and written with ``write.text``, so no
field is ever quoted or escaped, and doubles keep their shortest exact form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from follownet.functions.values import tsv_line

FAIL_IF_EXISTS = "errorifexists"
REPLACE = "overwrite"


def write_parquet(df: DataFrame, path: str, mode: str = FAIL_IF_EXISTS) -> None:
    df.write.mode(mode).parquet(path)


def write_tsv(df: DataFrame, columns: list[str], path: str, mode: str = FAIL_IF_EXISTS) -> None:
    """One ``a<TAB>b<TAB>...`` line per row, no header, in the order of ``df``'s partitions."""
    df.select(tsv_line(*[F.col(c) for c in columns]).alias("value")).write.mode(mode).text(path)


def write_sorted_tsv(
    df: DataFrame,
    columns: list[str],
    order: list[Column],
    path: str,
    mode: str = FAIL_IF_EXISTS,
    single_file: bool = False,
) -> None:
    """Like :func:`write_tsv` but the lines follow ``order`` across the whole output.

    A global sort range-partitions the rows, and part files are numbered in
    range order, so reading the parts in name order gives the sorted lines.
    ``single_file`` merges the sorted partitions, in order, into one file; use
    it only for small, bounded outputs such as a top-k list.
    """
    lines = df.orderBy(*order).select(tsv_line(*[F.col(c) for c in columns]).alias("value"))
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode(mode).text(path)


def write_lines(lines: DataFrame, path: str, mode: str = FAIL_IF_EXISTS) -> None:
    """A one-column ``value`` frame as a text file, keeping row order, in one part file."""
    lines.coalesce(1).write.mode(mode).text(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Tab-separated lines read back into typed columns (no quoting, no header)."""
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), "\t")
    return lines.select(
        *[F.get(parts, i).cast(field.dataType).alias(field.name) for i, field in enumerate(schema)]
    )
