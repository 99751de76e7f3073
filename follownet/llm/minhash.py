"""Document fingerprints by one-permutation MinHash, and how alike they say texts are.

The hashes of a text's word shingles fall into bins once, and each bin keeps
its smallest. An empty bin takes over a filled one, drawn evenly by the bin's
own fixed order, so that the bins of two texts agree as often as the texts
share shingles. Only the low-order bits of every bin are kept, packed; the
agreement that these show by chance is taken off the likeness.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from follownet.sources.staging import staged, table

#: Words in a shingle, bins in a fingerprint, and bits kept of a bin (4, so that a hex digit is a bin).
SHINGLE_WORDS, BINS, BITS = 5, 256, 4

_RANDOM = np.random.default_rng(2**31 - 1)
_FACTORS = _RANDOM.integers(1 << 62, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_DONORS = np.array([_RANDOM.permutation(BINS) for _ in range(BINS)])
_EMPTY = np.uint64(2**64 - 1)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads every bit of the hashes over all others."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(factor)
    return hashes ^ (hashes >> np.uint64(33))


def bins(text: str) -> np.ndarray:
    """The low-order bits of all bins; zeros for a text without words.

    A text of fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").split()
    if not words:
        return np.zeros(BINS, np.uint8)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    total = len(words) - size + 1
    shingles = _mixed(sum(hashed[i : i + total] * _FACTORS[i] for i in range(size)))
    smallest = np.full(BINS, _EMPTY)
    np.minimum.at(smallest, (shingles >> np.uint64(56)).astype(np.intp), shingles)
    filled = smallest != _EMPTY
    empty = np.flatnonzero(~filled)
    donors = _DONORS[empty]
    smallest[empty] = smallest[donors[np.arange(len(empty)), filled[donors].argmax(1)]]
    return (smallest & np.uint64(2**BITS - 1)).astype(np.uint8)


def packed(low_bits: np.ndarray) -> str:
    """Bins as hex digits."""
    return (low_bits[::2] << 4 | low_bits[1::2]).tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles, 0 to 1, without the agreement by chance."""
    chance = 2.0**-BITS
    return float(min(1.0, max(0.0, ((a == b).mean() - chance) / (1 - chance))))


def fingerprints(documents: DataFrame) -> DataFrame:
    """Adds ``fingerprint`` (hex digits) to rows with ``text``; null counts as empty."""

    @F.pandas_udf("string")
    def printed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([packed(bins(t or "")) for t in texts], dtype=object)

    return documents.withColumn("fingerprint", printed("text"))


_COMPARED = {
    "doc_id": pa.int64(),
    "n_chars": pa.int64(),
    "edited_sha256": pa.string(),
    "fingerprint": pa.string(),
    "edited_fingerprint": pa.string(),
    "near_edited": pa.float64(),
    "near_next": pa.float64(),
}
_ENDS = {"text": pa.string(), "end": pa.int64()}


def _sql_schema(fields: dict[str, pa.DataType]) -> str:
    names = {pa.int64(): "long", pa.string(): "string", pa.float64(): "double"}
    return ", ".join(f"{name} {names[kind]}" for name, kind in fields.items())


def _compared(doc_id: int | None, text: str, own: np.ndarray, after: str, following: np.ndarray) -> dict:
    half = len(text) // 2
    edited = text[: len(text) - half] + after[:half]
    other = bins(edited)
    return {
        "doc_id": doc_id,
        "n_chars": len(text),
        "edited_sha256": sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
        "fingerprint": packed(own),
        "edited_fingerprint": packed(other),
        "near_edited": likeness(own, other),
        "near_next": likeness(own, following),
    }


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each document of a partition with the next; both ends come out with their texts."""
    last, schema = None, pa.schema(_COMPARED | _ENDS)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            text = text or ""
            own = bins(text)
            rows.append(_compared(*last, text, own) if last else {"text": text, "end": 0})
            last = doc_id, text, own
        yield pa.RecordBatch.from_pylist(rows, schema)
    if last:
        yield pa.RecordBatch.from_pylist([{"doc_id": last[0], "text": last[1], "end": 1}], schema)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_compared(r["doc_id"], r["text"], bins(r["text"]), r["after"], bins(r["after"])) for r in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(_COMPARED))


def compare_with_next(documents: DataFrame) -> DataFrame:
    """How fingerprints react to an edit: every text against the next, and against a mix of both.

    The edited text has the second half of its characters replaced by as many
    from the start of the next document in order of ``doc_id``, then of text;
    the last document is followed by the first. The texts are sorted into
    partitions once, and only the first and last document of a partition meet
    others outside it. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``, one row for each input row.
    """
    order = [F.col("doc_id"), F.xxhash64("text")]
    in_order = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    found = in_order.mapInArrow(_neighbours, _sql_schema(_COMPARED | _ENDS))
    found = staged(found.withColumn("part", F.spark_partition_id()), "minhash")

    # The last document of each partition goes with the first one of the next. Which partition that
    # is follows from their numbers alone, so no task gets the texts of them all.
    first = found.where("end = 0").select(F.col("part").alias("next"), F.col("text").alias("after"))
    onward = Window.orderBy("next")
    lowest = F.min("next").over(onward.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    numbers = first.select(F.col("next").alias("part"), F.coalesce(F.lead("next").over(onward), lowest).alias("next"))
    last = found.where("end = 1").select("doc_id", "text", "part").join(numbers, "part").join(first, "next")
    across = last.select("doc_id", "text", "after").mapInArrow(_pairs, _sql_schema(_COMPARED))
    return found.where("end IS NULL").select(*_COMPARED).unionByName(across)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all ``documents``, compared with an edited text and with the next document."""
    return compare_with_next(table(spark, tables_dir, "documents"))
