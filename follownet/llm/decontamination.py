"""Finding benchmark passages in documents by Wu-Manber multi-pattern search.

Every run of ten words of a benchmark item is a test string. A search looks at
a place in a text and at the block of bytes before it: a table says how far the
nearest test string with that block would end from there, and the search moves
on by that much. Only where a string may end, the buckets of strings with the
same last and first block are looked up, and direct comparison confirms them.

Texts are searched in many places at once, each of which moves on by itself.
Strings of very different lengths have tables of their own, as one short string
would otherwise shorten every step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.llm.words import word_lists, words
from follownet.sources.staging import staged, table

#: Words of a test string.
WINDOW = 10

#: Bytes of test strings that are searched for at a time, which bounds what executors receive.
MOST_BYTES = 64 << 20

#: Lengths at which other tables begin, and the bytes from which a string's tables are made at most.
_LENGTHS, _LONGEST = (0, 8, 16, 32), 64

#: Bytes of a block.
_BLOCK = 8

#: Bytes of text that each of the places at which a search begins covers, and of texts searched together.
_STRETCH, _TOGETHER = 256, 4 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _blocks(data: bytes) -> np.ndarray:
    """For each byte of ``data``, the eight from there on as a number."""
    return np.ndarray(len(data) - _BLOCK + 1, "<u8", data, strides=(1,))


class Strings:
    """Shift table and buckets for strings of similar lengths."""

    def __init__(self, strings: list[bytes], numbers: list[int]):
        self.strings, self.numbers = strings, np.array(numbers)
        self.shortest = min(_LONGEST, min(map(len, strings)))
        self.block = min(_BLOCK, self.shortest)
        # Shifts that leave a block's own bytes, which are the last of eight.
        self.cut = np.uint64(8 * (_BLOCK - self.block))
        joined = bytes(_BLOCK) + b"".join(s[: self.shortest] for s in strings)
        blocks = _blocks(joined)
        ends = _BLOCK + self.shortest * np.arange(1, len(strings) + 1)
        farthest = self.shortest - self.block
        self.fold = np.uint64(64 - min(24, 4 + (len(strings) * (farthest + 1)).bit_length()))
        self.shift = np.full(1 << (64 - int(self.fold)), farthest + 1, np.uint8)
        for back in range(farthest, -1, -1):
            self.shift[self._folded(blocks, ends - back)] = back
        keys = self._keys(blocks, ends)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def _folded(self, blocks: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return ((blocks[ends - _BLOCK] >> self.cut) * _FACTOR) >> self.fold

    def _keys(self, blocks: np.ndarray, ends: np.ndarray) -> np.ndarray:
        last = blocks[ends - _BLOCK] >> self.cut
        first = blocks[ends - _BLOCK - self.shortest + self.block] >> self.cut
        return last * _FACTOR ^ first

    def possible_ends(self, blocks: np.ndarray, size: int) -> np.ndarray:
        """Where the first ``shortest`` bytes of a string may end in ``size`` bytes after the first eight."""
        at = np.arange(_BLOCK + self.shortest, _BLOCK + size + 1, _STRETCH)
        until = np.minimum(at + _STRETCH, _BLOCK + size + 1)
        found = [at[:0]]
        while len(at):
            step = self.shift[self._folded(blocks, at)]
            found.append(at[step == 0])
            at = at + np.maximum(step, 1)
            inside = at < until
            at, until = at[inside], until[inside]
        return np.concatenate(found)

    def occurrences(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Start, end and number of every string in ``data``, which begins with eight bytes of padding."""
        blocks = _blocks(data)
        ends = self.possible_ends(blocks, len(data) - _BLOCK)
        keys = self._keys(blocks, ends)
        first, last = (np.searchsorted(self.keys, keys, side) for side in ("left", "right"))
        for i in np.flatnonzero(first < last):
            start = int(ends[i]) - self.shortest
            for which in self.order[first[i] : last[i]]:
                string = self.strings[which]
                if data.startswith(string, start):
                    yield start, start + len(string), int(self.numbers[which])


class Windows:
    """All test strings, with the items that hold each."""

    def __init__(self, windows: list[str], items: list[list[str]]):
        self.items = items
        spaced = [f" {w} ".encode("utf-8", "surrogatepass") for w in windows]
        by_length: dict[int, list[int]] = {}
        for i, string in enumerate(spaced):
            by_length.setdefault(sum(len(string) >= n for n in _LENGTHS), []).append(i)
        self.tables = [Strings([spaced[i] for i in some], some) for some in by_length.values()]

    def search(self, texts: list[bytes]) -> list[tuple[np.ndarray, list[str]]]:
        """For each text of words between single spaces, the hit words' numbers and the items found."""
        starts = np.cumsum([_BLOCK, *(len(t) + 1 for t in texts)])
        data = bytes(_BLOCK) + b"\n".join(texts) + b"\n"
        found: dict[int, list[tuple[int, int, int]]] = {}
        for strings in self.tables:
            for start, end, number in strings.occurrences(data):
                found.setdefault(int(np.searchsorted(starts, start, "right")) - 1, []).append((start, end, number))
        return [self._hits(t, starts[i], found[i]) if i in found else (np.empty(0, np.int32), []) for i, t in enumerate(texts)]

    def _hits(self, text: bytes, offset: int, found: list[tuple[int, int, int]]) -> tuple[np.ndarray, list[str]]:
        starts, ends, numbers = np.array(found).T
        spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x20)
        change = np.zeros(len(spaces), np.int64)
        np.add.at(change, np.searchsorted(spaces, starts - offset), 1)
        np.add.at(change, np.searchsorted(spaces, ends - offset - 1), -1)
        items = {item for n in np.unique(numbers) for item in self.items[n]}
        return np.flatnonzero(change.cumsum() > 0).astype(np.int32), sorted(items)


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``words, items``: every run of ``window`` words once, with the ids of the items that have it.

    An item of fewer words, but not of none, is one run. Ids are given as
    text; an item without one still gives its runs.
    """
    split = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    runs = F.transform(starts, lambda i: F.array_join(F.slice("all", i, window), " "))
    return (
        split.where(F.size("all") > 0)
        .select("item", F.explode(F.array_distinct(runs)).alias("words"))
        .groupBy("words")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )


def _searched(documents: DataFrame, windows: DataFrame) -> DataFrame:
    rows = windows.toArrow()
    shared = documents.sparkSession.sparkContext.broadcast(Windows(rows["words"].to_pylist(), rows["items"].to_pylist()))

    def search(texts: list[bytes], counts: list[int]) -> pa.StructArray:
        hits, items = zip(*shared.value.search(texts))
        lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, hits)], dtype=np.int32), np.concatenate(hits))
        columns = [pa.array(counts, pa.int64()), lists, pa.array(items, pa.list_(pa.string()))]
        return pa.StructArray.from_arrays(columns, ["n_words", "hit_words", "items"])

    @F.arrow_udf("n_words long, hit_words array<int>, items array<string>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            done, texts, counts, size = [], [], [], 0
            for text in batch:
                lists = list(map(len, pieces := [b" ".join(some) for some in word_lists(text.as_py()) if some]))
                texts.append(b" " + b" ".join(pieces) + b" " if lists else b"")
                counts.append(texts[-1].count(b" ") - 1 if lists else 0)
                size += len(texts[-1])
                if size > _TOGETHER:
                    done.append(search(texts, counts))
                    texts, counts, size = [], [], 0
            if texts:
                done.append(search(texts, counts))
            yield pa.concat_arrays(done)

    kept = [c for c in documents.columns if c not in ("n_words", "hit_words", "items")]
    return documents.select(*kept, found(F.col("text").cast("binary")).alias("_found")).select(*kept, "_found.*")


def find_benchmark_words(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Adds ``n_words``, ``hit_words`` and ``items`` to rows with ``text``.

    ``hit_words`` has the numbers, from 0, of the words inside any run of
    ``window`` words that an item of ``benchmark`` (``item_id, text``) has too,
    and ``items`` the ids of these items, sorted as text. A null or empty text
    has no words; with an empty benchmark, nothing is hit.

    The test strings are sent to all executors. Beyond ``MOST_BYTES`` they are
    searched for in parts, one after the other.
    """
    windows = staged(item_windows(benchmark, window), "benchmark")
    size = windows.agg(F.sum(F.octet_length("words") + 16 * F.size("items"))).first()[0] or 0
    parts = math.ceil(size / MOST_BYTES)
    if parts <= 1:
        return _searched(documents, windows)

    columns = [c for c in documents.columns if c not in ("n_words", "hit_words", "items")]
    rows = staged(documents.select(*columns, F.monotonically_increasing_id().alias("_row")), "decontamination")
    found = None
    for part in range(parts):
        some = windows.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == part)
        hits = staged(_searched(rows.select("_row", "text"), some).drop("text"), "decontamination")
        found = hits if found is None else found.unionByName(hits)

    def together(column: str):
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(column)))).alias(column)

    merged = found.groupBy("_row").agg(F.max("n_words").alias("n_words"), together("hit_words"), together("items"))
    return rows.join(merged, "_row").drop("_row")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``, its words that are in passages of ``benchmark``, and of how many items."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_words(documents, table(spark, tables_dir, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
