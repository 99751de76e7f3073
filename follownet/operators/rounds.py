"""Where iterative jobs keep the state of each finished round.

Each round's state is materialized before the next round starts, which cuts
the lineage (the plan never grows with the round count) and bounds the work
lost when an executor dies to the current round.

* :class:`CheckpointRounds` uses reliable ``DataFrame.checkpoint`` in the
  session's checkpoint folder; nothing survives the session.
* :class:`TableRounds` writes each round as a Parquet table under a folder of
  the caller's choice, plus a commit marker with the round's metrics, so a
  stopped run resumes from the last committed round. Every write goes to a
  fresh attempt folder and is only used once its marker is complete, so a
  half-written round is never read and nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from follownet.sources.commit_log import CommitLog


class RoundStore(Protocol):
    def save(self, round_no: int, df: DataFrame, metrics: list[Column]) -> tuple[DataFrame, dict]:
        """Materialize ``df`` as round ``round_no``; return it re-read and its metric values."""

    def committed(self) -> dict[int, dict]:
        """Metrics of every committed round, by round number."""

    def load(self, round_no: int) -> DataFrame:
        """The state of a committed round."""


class CheckpointRounds:
    """Rounds kept as reliable checkpoints for the life of the session.

    Not resumable, and it holds no reference to earlier rounds, so with
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` enabled Spark removes
    a round's files once the caller drops it.
    """

    def save(self, round_no: int, df: DataFrame, metrics: list[Column]) -> tuple[DataFrame, dict]:
        observation = Observation(f"round_{round_no}_{uuid.uuid4().hex[:8]}")
        observed = df.observe(observation, *metrics) if metrics else df
        saved = observed.checkpoint(eager=True)
        values = dict(observation.get) if metrics else {}
        return saved, values

    def committed(self) -> dict[int, dict]:
        return {}

    def load(self, round_no: int) -> DataFrame:
        raise KeyError(round_no)


class TableRounds:
    """Rounds written as Parquet tables under ``directory``, resumable across runs."""

    def __init__(self, spark: SparkSession, directory: str) -> None:
        self.log = CommitLog(spark, directory)

    def save(self, round_no: int, df: DataFrame, metrics: list[Column]) -> tuple[DataFrame, dict]:
        observation = Observation(f"round_{round_no}_{uuid.uuid4().hex[:8]}")
        observed = df.observe(observation, *metrics) if metrics else df
        path = self.log.write(f"round={round_no}", observed, lambda: dict(observation.get) if metrics else {})
        values = dict(observation.get) if metrics else {}
        return self.log.spark.read.parquet(path), values

    def committed(self) -> dict[int, dict]:
        return {int(k.split("=", 1)[1]): v for k, v in self.log.committed().items() if k.startswith("round=")}

    def load(self, round_no: int) -> DataFrame:
        return self.log.spark.read.parquet(self.committed()[round_no]["path"])
