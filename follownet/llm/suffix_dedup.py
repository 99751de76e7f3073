"""Removing every byte of a long passage that occurs anywhere else.

A passage counts from ``LENGTH`` bytes on. Sorting the suffixes of a whole
corpus would move each text hundreds of times over, so only suffixes that can
matter are sorted. Of the short strings in any passage of that length, the one
with the smallest hash is its anchor; equal passages have the same anchor at
the same place. Around an anchor lies all text of the passages it stands for.

* An anchor that occurs once has no repeated passage.
* Anchors whose surroundings are all equal are repeated with all of them.
* For the others, the suffixes that begin at the anchor are sorted, one for each
  different surrounding. A scan of their common prefixes with a stack gives the
  tree of intervals, each of which is a set of places that share a string to
  the right. Where what stands to their left differs, a repeat can't be extended
  and is maximal: it goes to all of its places, not only to neighbours.

Counts are reduced before the shuffle, so a text in a third of all rows is a few
rows for each task. An anchor with too many different surroundings for one task
is settled by counting its passages, which spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.sources.staging import staged, table

#: Bytes of the shortest passage that is removed, and of an anchor, a power of two.
LENGTH, ANCHOR = 200, 64

#: Different surroundings of an anchor that are sorted in one task, at most.
CROWDED = 50_000

#: Bytes looked at at a time; positions within them fit into the bits that hashes leave.
_CHUNK, _PLACE_BITS = 1 << 19, np.uint64(20)

_BYTES = np.random.default_rng(64).integers(1, 1 << 63, 256, dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15


def anchors(data: np.ndarray, length: int = LENGTH, size: int = ANCHOR) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all passages of ``length`` bytes."""
    places, hashes = [], []
    for start in range(0, max(0, len(data) - length + 1), _CHUNK):
        hashed, width, factor = _BYTES[data[start : start + _CHUNK + length - 1]], 1, _FACTOR
        while width < size:
            hashed = hashed[:-width] * np.uint64(factor) + hashed[width:]
            width, factor = 2 * width, factor * factor % (1 << 64)
        hashed = (hashed ^ (hashed >> np.uint64(29))) * np.uint64(_FACTOR)
        least = hashed >> _PLACE_BITS << _PLACE_BITS | np.arange(len(hashed), dtype=np.uint64)
        span, covered = length - size + 1, 1
        while covered < span:
            step = min(covered, span - covered)
            least, covered = np.minimum(least[:-step], least[step:]), covered + step
        found = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
        found = found[np.r_[True, found[1:] != found[:-1]]]
        places.append(found + start)
        hashes.append(hashed[found])
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    places, hashes = np.concatenate(places), np.concatenate(hashes)
    new = np.r_[True, places[1:] != places[:-1]]
    return places[new], hashes[new]


def surroundings(place: int, length: int, size: int, end: int) -> tuple[int, int]:
    """Where the passages lie that an anchor can stand for."""
    return max(0, place - (length - size)), min(end, place + length)


def _common(rows: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Common prefix of each row with the next one in ``order``."""
    a, b = order[:-1], order[1:]
    same = rows[a] == rows[b]
    common = np.where(same.all(1), rows.shape[1], same.argmin(1))
    return np.minimum(common, np.minimum(lengths[a], lengths[b]))


def _padded(parts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    joined = b"".join(p.ljust(width, b"\0") for p in parts)
    return np.frombuffer(joined, np.uint8).reshape(len(parts), width), np.array([*map(len, parts)])


def common_prefix_intervals(common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Intervals ``(shared, first, end)`` of a sorted suffix list, inner ones first."""
    stack: list[tuple[int, int]] = []
    for i, shared in enumerate([*common.tolist(), 0]):
        first = i
        while stack and stack[-1][0] > shared:
            above, first = stack.pop()
            yield above, first, i + 1
        if shared and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))


def maximal_repeats(before: list[bytes], after: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """How far repeats of ``length`` or more reach to both sides of each place of an anchor.

    ``before`` has what stands to the left of the places, backwards, and
    ``after`` what begins there. Zeros where a place is in no repeat.
    """
    left, right = np.zeros(len(after), np.int64), np.zeros(len(after), np.int64)
    order = np.array(sorted(range(len(after)), key=after.__getitem__))
    backward, sizes = _padded(before, max(1, *map(len, before)))
    forward = _padded(after, max(map(len, after)))
    by_left = np.empty(len(before), np.int64)
    by_left[sorted(range(len(before)), key=before.__getitem__)] = np.arange(len(before))
    for shared, first, end in common_prefix_intervals(_common(*forward, order)):
        # In order of what stands to the left, the places next to one share most with it.
        members = order[first:end]
        members = members[by_left[members].argsort()]
        extended = _common(backward, sizes, members)
        reach = np.maximum(np.r_[0, extended], np.r_[extended, 0])
        long = reach + shared >= length
        found = members[long]
        left[found] = np.maximum(left[found], reach[long])
        right[found] = np.maximum(right[found], shared)
    return left, right


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts, ends)):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


def _bytes(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def repeated_spans(texts: DataFrame, length: int = LENGTH, size: int = ANCHOR, crowded: int = CROWDED) -> DataFrame:
    """``key, spans``: where texts have strings of ``length`` bytes that also start elsewhere.

    ``texts`` has ``key`` and ``data``; rows with the same key hold the same
    bytes, and each counts as a place of its own. Spans may overlap.
    """

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data in batch["data"]:
                view = memoryview(data.as_buffer())
                places, hashes = anchors(np.frombuffer(view, np.uint8), length, size)
                around = (view[slice(*surroundings(p, length, size, len(view)))] for p in places.tolist())
                found.append((places, hashes, np.fromiter(map(xxhash.xxh64_intdigest, around), np.uint64, len(places))))
            places, hashes, around = map(np.concatenate, zip(*found)) if found else (np.empty(0, np.uint64),) * 3
            texts = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            columns = batch["key"].take(pa.array(texts)), places, hashes, around
            yield pa.RecordBatch.from_arrays(
                [columns[0], *(pa.array(c.astype(np.int64)) for c in columns[1:])], ["key", "place", "anchor", "around"]
            )

    places = staged(texts.mapInArrow(anchored, "key binary, place long, anchor long, around long"), "passages")
    shared = places.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), F.min("around").alias("low"), F.max("around").alias("high")
    )
    # Written first, so that the join can split an anchor that very many places have.
    shared = staged(shared.where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed")), "passages")
    candidates = staged(places.join(shared, "anchor"), "passages")

    kinds = candidates.where("mixed").groupBy("anchor", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "place")).alias("at")
    )
    kinds = staged(kinds, "passages")
    wanted = kinds.groupBy(F.col("at.key").alias("key")).agg(
        F.collect_list(F.struct("at.place", "anchor", "around", "n")).alias("wanted")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, wanted in zip(batch["data"].to_pylist(), batch["wanted"].to_pylist()):
                rows = []
                for w in wanted:
                    first, end = surroundings(w["place"], length, size, len(data))
                    before, after = data[first : w["place"]][::-1], data[w["place"] : end]
                    rows.append({"anchor": w["anchor"], "around": w["around"], "n": w["n"], "before": before, "after": after})
                yield pa.RecordBatch.from_pylist(rows, cut_schema)

    cut_schema = pa.schema(
        {"anchor": pa.int64(), "around": pa.int64(), "n": pa.int64(), "before": pa.binary(), "after": pa.binary()}
    )
    contexts = (
        texts.join(wanted, "key")
        .select("data", "wanted")
        .mapInArrow(cut, "anchor long, around long, n long, before binary, after binary")
        .groupBy("anchor", "around")
        .agg(F.first("n").alias("n"), F.first("before").alias("before"), F.first("after").alias("after"))
    )
    crowds = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where(F.col("kinds") > crowded)
    crowds = crowds.select("anchor")

    reach_schema = pa.schema({"anchor": pa.int64(), "around": pa.int64(), "left": pa.int64(), "right": pa.int64()})

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[dict] = []
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if rest and rest[0]["anchor"] != row["anchor"]:
                    found += reached(rest)
                    rest = []
                rest.append(row)
            yield pa.RecordBatch.from_pylist(found, reach_schema)
        if rest:
            yield pa.RecordBatch.from_pylist(reached(rest), reach_schema)

    def reached(rows: list[dict]) -> list[dict]:
        if all(r["n"] > 1 for r in rows):
            return []
        left, right = maximal_repeats([r["before"] for r in rows], [r["after"] for r in rows], length)
        return [
            {"anchor": r["anchor"], "around": r["around"], "left": a, "right": b}
            for r, a, b in zip(rows, left.tolist(), right.tolist())
            if b and r["n"] == 1
        ]

    sorted_out = (
        contexts.join(crowds, "anchor", "left_anti")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(grouped, "anchor long, around long, left long, right long")
    )
    reach = staged(sorted_out.unionByName(_counted(contexts.join(crowds, "anchor"), length)), "passages")

    # Surroundings that recur as a whole need no sorting. Copies of a text give the same spans, so each
    # place counts once here, and no task receives all places of a passage that very many texts share.
    alone = kinds.where("n = 1").select("at.*", "anchor", "around")
    whole = candidates.select("key", "place").distinct().join(alone.select("key", "place"), ["key", "place"], "left_anti")
    spans = whole.select(
        "key", F.greatest(F.lit(0), F.col("place") - (length - size)).alias("start"), (F.col("place") + length).alias("end")
    ).unionByName(
        alone.join(reach, ["anchor", "around"]).select(
            "key", (F.col("place") - F.col("left")).alias("start"), (F.col("place") + F.col("right")).alias("end")
        )
    )
    return spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _counted(contexts: DataFrame, length: int) -> DataFrame:
    """The reach of repeats where an anchor has too many surroundings, by counting every passage."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                whole = row["before"][::-1] + row["after"]
                starts = range(len(whole) - length + 1)
                yield pa.RecordBatch.from_pydict(
                    {
                        "anchor": [row["anchor"]] * len(starts),
                        "around": [row["around"]] * len(starts),
                        "n": [row["n"]] * len(starts),
                        "left": [len(row["before"]) - i for i in starts],
                        "passage": [xxhash.xxh128_digest(whole[i : i + length]) for i in starts],
                    }
                )

    passage = ["anchor", "left", "passage"]
    each = contexts.mapInArrow(passages, "anchor long, around long, n long, left long, passage binary")
    often = each.groupBy(*passage).agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").drop("kinds")
    return (
        each.where("n = 1")
        .join(often, passage)
        .groupBy("anchor", "around")
        .agg(F.max("left").alias("left"), (length - F.min("left")).alias("right"))
    )


def remove_repeated_passages(documents: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """Adds ``kept, n_removed, n_spans`` to rows with ``text``.

    ``kept`` is the UTF-8 text without the bytes of any string of ``length``
    bytes that also starts elsewhere, in the same text or another; no copy
    stays. Since a string may begin within a character, it is binary.
    ``n_spans`` counts the removed stretches. A null text counts as empty.
    """
    columns = [c for c in documents.columns if c not in ("kept", "n_removed", "n_spans")]
    data = _bytes(F.col("text"))
    texts = documents.select(F.unhex(F.md5(data)).alias("key"), data.alias("data"))
    spans = repeated_spans(texts, length, crowded=crowded)

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def removed(data: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, *found in zip(data, starts, ends):
            spans = merged(*found) if found[0] is not None else []
            kept, at, total = [], 0, 0
            for start, end in spans:
                end = min(end, len(text))
                kept.append(text[at:start])
                at, total = end, total + end - start
            rows.append((b"".join([*kept, text[at:]]), total, len(spans)))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    keyed = documents.select(*columns, F.unhex(F.md5(data)).alias("_key"), data.alias("_data"))
    found = keyed.join(spans.withColumnRenamed("key", "_key"), "_key", "left")
    return found.select(*columns, removed("_data", "spans.start", "spans.end").alias("_left")).select(*columns, "_left.*")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``, how much of it also occurs elsewhere, and a digest of the rest."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
