"""Language identification by the nearest of several centroids per language.

A text becomes a normalized TF-IDF vector of its letter n-grams, hashed to a
fixed number of dimensions. The vectors of each language's sample are
clustered, so a language may have several centroids, one for each kind of text
that it is written in. A text takes the language of the centroid with the
highest cosine, and is rejected when even that one is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from follownet.functions.text import evaluated_once
from follownet.sources.staging import table

#: Bytes in an n-gram and dimensions of a vector.
NGRAM, DIMENSIONS = 3, 4096

#: Labelled documents of each language that a model is fitted on, at most.
SAMPLE = 400

#: Centroids of each language, at most.
CLUSTERS = 4

#: Cosine below which a text is too far from every centroid to be in any known language, and the
#: length from which it holds. A shorter text has fewer n-grams in common with any centroid, so for
#: it the bound falls with the square root of its length. With English, French, German or Spanish left
#: out of the model in turn, about nine in ten texts in that language are below the bound. Of the others,
#: only texts that repeat a single made-up word may be.
LEAST_SIMILARITY, FULL_LENGTH = 0.22, 400

#: What texts without a language are called.
UNKNOWN = "und"

#: Tasks that draw the sample of one language, before one task draws from what they found.
_DRAWS = 64

_CHUNK = 1 << 20
_LETTER = regex.compile(r"\p{L}")


def _letters() -> np.ndarray:
    """For each byte, what it counts as: lower case for A-Z, a space for other ASCII but a-z."""
    kept = np.arange(256, dtype=np.uint32)
    for byte in range(128):
        char = chr(byte)
        kept[byte] = ord(char.lower()) if char.isalpha() else 0x20
    return kept


_LETTERS = _letters()


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram occurs in the whole text."""
    data = np.frombuffer(f" {text} ".encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(DIMENSIONS)
    for start in range(0, max(1, len(data) - NGRAM + 1), _CHUNK):
        part = _LETTERS[data[start : start + _CHUNK + NGRAM - 1]]
        grams = sum(part[i : len(part) - NGRAM + 1 + i] << np.uint32(8 * i) for i in range(NGRAM))
        hashed = (grams * np.uint32(2_654_435_761)) >> np.uint32(20)
        counts += np.bincount(hashed, minlength=DIMENSIONS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=-1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


@dataclass
class Centroids:
    """A fitted model: the weight of each n-gram, and unit centroids with their languages."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]

    def vector(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.sqrt(counts) * self.weights)

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language and cosine of the nearest centroid; unknown at 0 for a text without letters."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        cosines = self.centroids @ self.vector(ngram_counts(text))
        best = int(cosines.argmax())
        return self.languages[best], float(min(1.0, max(0.0, cosines[best])))


def clustered(vectors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of ``vectors`` by cosine, each of the first ones far from those before it."""
    centers = vectors[:1]
    while len(centers) < min(clusters, len(vectors)):
        centers = np.vstack([centers, vectors[(vectors @ centers.T).max(1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centers.T).argmax(1)
        centers = _unit(np.array([vectors[nearest == i].sum(0) for i in np.unique(nearest)]))
    return centers


def fit_centroids(labelled: DataFrame, sample: int = SAMPLE, clusters: int = CLUSTERS) -> Centroids:
    """A model from ``doc_id, text, lang``; rows without an id, a text or a language are left out.

    Of each language it takes the ``sample`` documents that come first by a
    hash of their ids, and only their n-gram counts leave the executors.
    """
    rows = labelled.where("doc_id IS NOT NULL AND lang IS NOT NULL").withColumn("_draw", F.xxhash64("doc_id"))
    # First within groups of partitions, since every partition has its own candidates.
    drawn = rows.select("lang", "_draw", (F.spark_partition_id() % _DRAWS).alias("_part"))
    for keys in (["lang", "_part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("_draw"))
        drawn = drawn.withColumn("_place", place).where(F.col("_place") <= sample)
    cuts = drawn.groupBy("lang").agg(F.max("_draw").alias("_cut"))
    # One row for each language, as many as the model itself will hold.
    chosen = rows.join(F.broadcast(cuts), "lang").where("_draw <= _cut AND text IS NOT NULL").select("lang", "text")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [ngram_counts(t).astype(np.float32).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "counts": counts})

    found = chosen.mapInPandas(counted, "lang string, counts binary").toPandas().sort_values(["lang", "counts"])
    counts = np.array([np.frombuffer(c, np.float32) for c in found["counts"]]).reshape(-1, DIMENSIONS)
    model = Centroids(np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1, np.empty((0, DIMENSIONS)), [])
    vectors = model.vector(counts)
    for language in found["lang"].unique():
        centers = clustered(vectors[(found["lang"] == language).to_numpy()], clusters)
        model.centroids = np.vstack([model.centroids, centers])
        model.languages += [language] * len(centers)
    return model


def _least_score(least: float) -> Column:
    return least * F.sqrt(F.least(F.lit(1.0), F.length("text") / FULL_LENGTH))


def identify_language(documents: DataFrame, model: Centroids, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the cosine with the nearest centroid.

    ``lang_pred`` is ``und`` for texts that are null, have no letter, or are
    rejected because their score is below ``least`` (less for short texts).
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.nearest(t) for t in texts], columns=["lang_pred", "score"])

    kept = [c for c in documents.columns if c not in ("lang_pred", "score")]
    found = documents.select(*kept, identified("text").alias("_found"), _least_score(least).alias("_bound"))
    # A generator, so that a later filter on the language does not identify it once more.
    found = found.select(*kept, "_bound", evaluated_once(F.col("_found")))
    language = F.when(F.col("score") < F.col("_bound"), UNKNOWN).otherwise(F.col("lang_pred"))
    return found.select(*kept, language.alias("lang_pred"), "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document of ``documents``, from a model that a quarter of them is kept from."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = documents.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = fit_centroids(documents.where("NOT held_out"))
    return identify_language(documents, model, least=0.0).select("doc_id", "held_out", "lang_pred", "score")
