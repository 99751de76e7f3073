"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from follownet.sources import fs


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to a fresh shared folder and read back.

    Later steps read the files instead of recomputing ``df``, whatever happens
    to the executors that made it.
    """
    path = fs.new_scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
