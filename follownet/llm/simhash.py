"""Near-duplicate documents by SimHash, compared exactly in tiles.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it set; documents whose fingerprints differ in at most a few bits
belong together.

Fingerprints are compared once each, whatever number of documents share them.
Of the blocks into which the 64 bits are cut, two at least agree between any
two fingerprints within the distance, so fingerprints only meet others that
share two blocks. There, tiles are compared whole with exclusive-or and bit
counts; fingerprints are sorted by their own bit count, and tile pairs whose
counts lie further apart than the distance are skipped. Where very many
fingerprints share two blocks, the tile pairs are spread over tasks. Only links that hold a
group together leave a task, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.operators.components import connected_components
from follownet.sources.staging import staged, table

#: Shingles hashed at a time, which bounds the memory for very long texts.
_CHUNK = 16_384

#: Fingerprints on either side of a tile.
_TILE = 2_048

#: Fingerprints of one tile where tile pairs go to different tasks.
_SPREAD_TILE = 8_192


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, as a signed integer; 0 without words.

    A-Z are lowered and words are separated by ASCII white space. Every
    shingle counts as often as it occurs; a text of fewer words than a shingle
    has one shingle, the whole sequence.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, _CHUNK):
        part = words[start : start + _CHUNK + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total).view(">i8")[0])


def simhash(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Adds ``fingerprint``, a 64-bit integer, to rows with ``text``."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return documents.withColumn("fingerprint", fingerprints("text"))


def group_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all of ``prints`` within ``distance`` of each other, directly or in steps.

    Starting anywhere, everything near the latest members joins, until nothing
    does; each member is linked to the first of its group.
    """
    prints = prints[np.argsort(np.bitwise_count(prints), kind="stable")]
    counts = np.bitwise_count(prints).astype(np.int64)
    left = np.arange(len(prints))
    found: list[np.ndarray] = []
    heads: list[np.ndarray] = []
    while len(left) > 1:
        head, latest, left = left[0], left[:1], left[1:]
        while len(latest) and len(left):
            near = np.zeros(len(left), bool)
            for i in range(0, len(latest), _TILE):
                tile = latest[i : i + _TILE]
                low, high = counts[tile].min() - distance, counts[tile].max() + distance
                first, end = np.searchsorted(counts[left], [low, high + 1])
                for j in range(first, end, _TILE):
                    other = left[j : min(j + _TILE, end)]
                    apart = np.bitwise_count(prints[tile][:, None] ^ prints[other][None, :])
                    near[j : j + len(other)] |= (apart <= distance).any(0)
            latest, left = left[near], left[~near]
            found.append(prints[latest])
            heads.append(np.full(len(latest), prints[head]))
    if not found:
        return prints[:0], prints[:0]
    return np.concatenate(found), np.concatenate(heads)


def sorted_group_links(
    keys: np.ndarray, prints: np.ndarray, distance: int, small: int = 16
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within each run of equal ``keys``; runs of up to ``small`` are done all at once."""
    prints = prints.view(np.uint64)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    remaining = np.repeat(np.where(sizes <= small, starts + sizes, 0), sizes) - np.arange(len(keys))
    for step in range(1, small):
        at = np.flatnonzero(remaining > step)
        if not len(at):
            break
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
        yield prints[near], prints[near + step]
    for start, size in zip(starts[sizes > small], sizes[sizes > small]):
        part = slice(start, start + size)
        yield group_links(prints[part], distance)


def tile_pairs(keyed: DataFrame, distance: int, size: int) -> DataFrame:
    """``fingerprint, key``, with keys of more than ``2 * size`` fingerprints cut into pairs of tiles.

    A tile has fingerprints of one bit count, ``size`` of them or so. Each goes
    to every pair that its tile forms with one whose bit count is near enough,
    and a pair gets a key of its own.
    """
    keyed = keyed.withColumn("bits", F.bit_count("fingerprint"))
    counts = keyed.groupBy("key", "bits").agg(F.count(F.lit(1)).alias("n"))
    tiles = F.collect_list(F.struct("bits", F.ceil(F.col("n") / size).cast("int").alias("parts"))).alias("tiles")
    crowded = counts.groupBy("key").agg(F.sum("n").alias("n"), tiles).where(F.col("n") > 2 * size)
    crowded = staged(crowded.select("key", "tiles"), "simhash")

    parts = F.expr("filter(tiles, t -> t.bits = bits)[0].parts")
    own = F.struct("bits", F.pmod(F.xxhash64("fingerprint"), parts).cast("int").alias("part"))
    near = F.expr(
        f"""flatten(transform(filter(tiles, t -> abs(t.bits - bits) <= {distance}),
            t -> transform(sequence(0, t.parts - 1), i -> named_struct('bits', t.bits, 'part', i))))"""
    )
    placed = keyed.join(crowded, "key", "left").select("fingerprint", "key", "tiles", own.alias("own"), near.alias("near"))
    met = placed.select("fingerprint", "key", "tiles", "own", F.explode_outer("near").alias("other"))
    pair = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    return met.select("fingerprint", F.when(F.col("tiles").isNull(), F.col("key")).otherwise(pair).alias("key"))


def link_fingerprints(prints: DataFrame, distance: int = 2, size: int = _SPREAD_TILE) -> DataFrame:
    """``a, b``: links between fingerprints that differ in at most ``distance`` bits.

    ``prints`` has each ``fingerprint`` once. Not every pair is returned, but
    all that are near are connected through the links. Fingerprints that share
    two blocks are compared in one task, or in tiles of ``size`` where they are many.
    """
    width, blocks = 64 // (distance + 2), distance + 2
    ends = [*range(0, width * blocks, width), 64]
    masks = [(1 << ends[i + 1]) - (1 << ends[i]) for i in range(blocks - 1)] + [(1 << 64) - (1 << ends[blocks - 1])]
    pairs = [a | b for a, b in combinations(masks, 2)]
    shared = [
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)))
        for i, m in enumerate(pairs)
    ]
    keyed = prints.select("fingerprint", F.explode(F.array(*shared)).alias("key"))
    together = tile_pairs(keyed, distance, size).repartition("key").sortWithinPartitions("key")

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"fingerprint": [], "key": []}, dtype="int64")
        for batch in batches:
            rows = pd.concat([rest, batch], ignore_index=True)
            # The last key may go on in the next batch.
            last = int(np.searchsorted(rows["key"].to_numpy(), rows["key"].iloc[-1])) if len(rows) else 0
            rest = rows.iloc[last:]
            yield from linked(rows.iloc[:last])
        yield from linked(rest)

    def linked(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if len(rows) > 1:
            for a, b in sorted_group_links(rows["key"].to_numpy(), rows["fingerprint"].to_numpy(), distance):
                yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return together.mapInPandas(links, "a long, b long")


def group_near_duplicates(rows: DataFrame, distance: int = 2) -> DataFrame:
    """Adds ``component_id`` and ``kept`` to rows with ``doc_id`` and ``fingerprint``.

    ``component_id`` is the smallest ``doc_id`` that can be reached through
    fingerprints at most ``distance`` bits apart, the row's own included; rows
    without a ``doc_id`` are linked too, and have null where no row of their
    group has one. ``kept`` is true for exactly one row of each group, one
    with the smallest ``doc_id``. Repeated rows are rows like any other.
    """
    columns = [c for c in rows.columns if c not in ("component_id", "kept")]
    rows = staged(rows.select(*columns, F.monotonically_increasing_id().alias("_row")), "simhash")
    head = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_row"))
    prints = staged(rows.groupBy("fingerprint").agg(head.alias("head")), "simhash")
    linked = connected_components(link_fingerprints(prints.select("fingerprint"), distance))
    prints = prints.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "head", F.coalesce("component", "fingerprint").alias("_group")
    )
    groups = prints.groupBy("_group").agg(F.min("head").alias("_head"))
    heads = prints.join(groups, "_group").select(F.col("fingerprint").alias("_print"), "_head")
    return rows.join(heads, F.col("fingerprint") == F.col("_print")).select(
        *columns,
        F.col("_head.doc_id").alias("component_id"),
        (F.col("_row") == F.col("_head._row")).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``, its SimHash of three-word shingles and its group at 2 bits."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = group_near_duplicates(simhash(documents).drop("text"))
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "kept"
    )
