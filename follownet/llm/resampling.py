"""Drawing documents like a target text, by importance resampling of hashed n-grams.

A document weighs more, the more of its runs of one to three words are commoner
in the target than in the corpus. Adding one random number to every weight and
taking the greatest sums draws documents without replacement, in proportion to
the exponential of their weights.

N-grams are counted by the CRC-32 of their text. A document is scanned once for
the running CRCs at its words' ends. As the CRC of a whole is that of its first
part, shifted by the length of the rest, plus that of the rest, two running CRCs
give that of the words between them: the shifted first part cancels out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.llm.words import word_lists
from follownet.sources.staging import staged, table

#: Longest n-gram, number of buckets, words that a document needs to be drawn, and how many of these are drawn.
NGRAM, BUCKETS, LEAST_WORDS, PERCENT = 3, 10_000, 20, 5

#: Scale of weights and scores, which are whole numbers.
SCALE = 1000

#: The CRC-32 polynomial, lowest power first.
_POLYNOMIAL = 0xEDB88320

#: Shifts of fewer bytes have a table of their own.
_NEAR = 64


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(_POLYNOMIAL), table >> 1)
    return table


_BYTE = _byte_table()


def _apply(shift: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """``crcs`` shifted by a table that says where each value of each of their four bytes goes."""
    return shift[0][crcs & 255] ^ shift[1][(crcs >> 8) & 255] ^ shift[2][(crcs >> 16) & 255] ^ shift[3][crcs >> 24]


def _near_shifts() -> np.ndarray:
    """Tables for shifts by 0 to ``_NEAR`` - 1 bytes."""
    shift = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    return np.array(list(accumulate(range(_NEAR - 1), lambda s, _: _BYTE[s & 255] ^ (s >> 8), initial=shift)))


_SHIFTS = _near_shifts()


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each of ``crcs`` after as many zero bytes as ``lengths`` says."""
    near = lengths % _NEAR
    crcs = np.bitwise_xor.reduce([_SHIFTS[near, i, (crcs >> np.uint32(8 * i)) & 255] for i in range(4)])
    rest, shift = lengths // _NEAR, _apply(_SHIFTS[1], _SHIFTS[-1])
    while rest.any():
        odd = np.flatnonzero(rest & 1)
        crcs[odd] = _apply(shift, crcs[odd])
        rest, shift = rest >> 1, _apply(shift, shift)
    return crcs


def ngram_crcs(text: bytes | None, longest: int = NGRAM) -> Iterator[np.ndarray]:
    """CRC-32 of all runs of one to ``longest`` words joined by a space, a piece of the text at a time.

    Each word is taken with the space before it, so that a run starts one byte
    after the end of the word before it.
    """
    ends, places = np.zeros(1, np.uint32), np.zeros(1, np.int64)
    for found in word_lists(text):
        running = accumulate(found, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=int(ends[-1]))
        before = len(ends) - 1
        ends = np.concatenate([ends[:-1], np.fromiter(running, np.uint32, len(found) + 1)])
        sizes = np.fromiter(map(len, found), np.int64, len(found)) + 1
        places = np.concatenate([places, places[-1] + sizes.cumsum()])
        starts = shifted(ends, np.ones_like(places)) ^ np.uint32(crc32(b" "))
        for size in range(1, longest + 1):
            last = np.arange(max(before + 1, size), len(ends))
            yield ends[last] ^ shifted(starts[last - size], places[last] - places[last - size] - 1)
        ends, places = ends[-longest:], places[-longest:]


def bucket_counts(documents: DataFrame) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for crcs in ngram_crcs(text.as_py()):
                    counts += np.bincount(crcs % BUCKETS, minlength=BUCKETS)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([filled, counts[filled]], ["bucket", "n"])

    texts = documents.select(F.col("text").cast("binary").alias("text"))
    totals = texts.mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[totals["bucket"]] = totals["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What an n-gram adds to a document's weight, by bucket; every bucket counts once more than it is filled."""
    corpus, target = corpus.astype(float), target.astype(float)
    ratio = (target + 1) * (corpus.sum() + BUCKETS) / ((corpus + 1) * (target.sum() + BUCKETS))
    return np.floor(SCALE * np.log(ratio)).astype(np.int64)


def weigh_documents(documents: DataFrame, target: DataFrame) -> DataFrame:
    """Adds ``n_words, n_features, weight``: how much each text is like those of ``target``, not the other documents.

    Both tables have ``text``. A text without words has no n-grams and weighs 0.
    """
    gains = documents.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(documents), bucket_counts(target)))

    def weighed(text: bytes | None) -> tuple[int, int, int]:
        sizes, weight = [0], 0
        for crcs in ngram_crcs(text):
            sizes.append(len(crcs))
            weight += int(gains.value[crcs % BUCKETS].sum())
        return sum(sizes[1::NGRAM]), sum(sizes), weight

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            columns = np.array([weighed(t.as_py()) for t in texts], np.int64).reshape(-1, 3).T
            yield pa.StructArray.from_arrays(list(map(pa.array, columns)), ["n_words", "n_features", "weight"])

    kept = [c for c in documents.columns if c not in ("n_words", "n_features", "weight")]
    return documents.select(*kept, weights(F.col("text").cast("binary")).alias("_w")).select(*kept, "_w.*")


def draw_documents(
    weighed: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = 42
) -> DataFrame:
    """Adds ``score`` and ``rank`` to rows with ``doc_id, n_words, weight``.

    ``percent`` of the rows with ``least_words`` or more are drawn: those with
    the highest scores, ties going to the smaller ``doc_id``. They have their
    rank, from 1, and all others null. The score adds to the weight a random
    number that depends on ``doc_id`` and ``seed`` only; without a ``doc_id``
    there is none, and the row is never drawn.

    Rows are sorted into partitions by score, and ranks put together from the
    rows' places there and the partitions' row counts.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    score = F.col("weight") + F.floor(-SCALE * F.log(-F.log(even)))
    rows = staged(weighed.drop("score", "rank").withColumn("score", score), "weights")

    eligible = F.col("score").isNotNull() & (F.col("n_words") >= least_words)
    order = [F.when(eligible, F.col("score")).desc_nulls_last(), F.col("doc_id")]
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    in_order = staged(in_order.withColumn("_slot", F.monotonically_increasing_id()), "ranks")

    part = F.shiftright("_slot", 33)
    sizes = in_order.groupBy(part.alias("_part")).agg(F.count(F.lit(1)), F.count_if(eligible)).orderBy("_part").collect()
    drawn = sum(size[2] for size in sizes) * percent // 100
    ahead = accumulate((size[1] for size in sizes[:-1]), initial=0)
    # One row for each partition.
    firsts = rows.sparkSession.createDataFrame(
        [(size[0], before) for size, before in zip(sizes, ahead)], "_part long, _ahead long"
    )
    place = F.col("_ahead") + F.col("_slot") - F.shiftleft(part, 33) + 1
    placed = in_order.withColumn("_part", part).join(F.broadcast(firsts), "_part")
    return placed.select(*rows.columns, F.when(place <= drawn, place).alias("rank"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of all ``documents`` against the texts of ``benchmark``, and which of them are drawn."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    weighed = weigh_documents(documents, table(spark, tables_dir, "benchmark")).drop("text")
    return draw_documents(weighed).select("doc_id", "n_features", "weight", "score", "rank")
