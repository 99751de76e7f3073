"""A write-once commit log for tables written piece by piece.

Each piece (a round, a batch) is written under a key to a fresh attempt
folder, then committed by creating a small JSON marker that names the
attempt and carries a few metric values. The marker is written under a
temporary name and renamed into place, so a piece counts only once it is
completely written and committed; a write interrupted at any point is
invisible, and a replay after a commit is detected and skipped. Nothing is
ever overwritten or deleted.

Layout under ``directory``::

    data/<key>/attempt=<id>/...       the piece itself
    _commits/<key>@<id>.json         its marker
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from follownet.sources import fs


class CommitLog:
    def __init__(self, spark: SparkSession, directory: str) -> None:
        self.spark = spark
        self.directory = directory.rstrip("/")

    def _marker_root(self) -> str:
        return f"{self.directory}/_commits"

    def write(self, key: str, df: DataFrame, metrics=None) -> str:
        """Write ``df`` as piece ``key`` and commit it; returns the piece's path.

        ``metrics`` is a dict, or a callable returning one that is called after
        the write (for values observed while writing).
        """
        attempt = uuid.uuid4().hex
        path = f"{self.directory}/data/{key}/attempt={attempt}"
        df.write.parquet(path)
        values = metrics() if callable(metrics) else (metrics or {})
        self.commit(key, attempt, values)
        return path

    def commit(self, key: str, attempt: str, metrics: dict) -> None:
        marker = json.dumps({"key": key, "attempt": attempt, **metrics})
        fs.write_text_atomically(self.spark, f"{self._marker_root()}/{key}@{attempt}.json", marker)

    def write_split(self, df: DataFrame, column: str, pieces: dict[str, tuple[str, dict]]) -> None:
        """Write ``df`` once and commit each value of ``column`` in ``pieces`` as a piece of its own.

        ``pieces`` maps a value to the key and metrics of its piece.
        """
        attempt = uuid.uuid4().hex
        df.write.partitionBy(column).parquet(f"{self.directory}/data/attempt={attempt}")
        for value, (key, metrics) in pieces.items():
            self.commit(key, attempt, {**metrics, "folder": f"data/attempt={attempt}/{column}={value}"})

    def _markers(self) -> dict[str, str]:
        root = self._marker_root()
        found: dict[str, str] = {}
        for name in fs.list_names(self.spark, root):
            if not name.endswith(".json"):
                continue
            key, sep, _ = name[: -len(".json")].rpartition("@")
            if sep and key not in found:
                found[key] = f"{root}/{name}"
        return found

    def keys(self) -> set[str]:
        """Keys of all committed pieces."""
        return set(self._markers())

    def committed(self, keys: Iterable[str] | None = None) -> dict[str, dict]:
        """Marker values (``attempt``, ``path`` and metrics) of the committed pieces, all or those in ``keys``."""
        result: dict[str, dict] = {}
        markers = self._markers()
        for key in markers if keys is None else markers.keys() & set(keys):
            marker = markers[key]
            values = json.loads(fs.read_text(self.spark, marker))
            values.pop("key", None)
            folder = values.get("folder") or f"data/{key}/attempt={values['attempt']}"
            values["path"] = f"{self.directory}/{folder}"
            result[key] = values
        return result

    def read(self, keys: list[str] | None = None) -> DataFrame | None:
        """The committed pieces (all, or those in ``keys``) as one DataFrame; None if there are none."""
        paths = [piece["path"] for _, piece in sorted(self.committed(keys).items())]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)
