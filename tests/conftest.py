from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="follownet-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("follownet-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def workdir() -> str:
    return tempfile.mkdtemp(prefix="follownet-test-")


def edges_df(spark, pairs, id_type: str = "long"):
    return spark.createDataFrame(list(pairs), f"follower {id_type}, followee {id_type}")


def profiles_df(spark, rows):
    return spark.createDataFrame(list(rows), "user_id long, games double, movies double, music double")


def lines_df(spark, lines):
    return spark.createDataFrame([(v,) for v in lines], "value string")
