"""Ranked lexical search for a set of queries, one term at a time with limited accumulators.

Texts are read once, for how often each holds the terms of the queries. These
counts are then searched in blocks of documents: a query goes through its terms
from the rarest on and keeps an accumulator with the score so far for each
document met. Once all terms that are left could not lift a new document above
the k-th best score so far, no more accumulators are made; the existing ones are
updated to the end, so their scores are exact. Each task passes on its k best
documents for a query, and the best of these are the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from follownet.llm.words import word_lists, words
from follownet.sources.staging import staged, table

#: Documents returned for each query.
MOST = 10

#: Bytes of query terms that are searched for at a time, which bounds what executors receive.
MOST_BYTES = 32 << 20

#: Parts in which the tasks' results are first compared.
_PARTS = 64


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id, terms``: the different words of all rows with an ``item_id``; null is one, too."""
    term = F.explode(words(F.col("text"))).alias("term")
    return queries.select("item_id", term).groupBy("item_id").agg(F.collect_set("term").alias("terms"))


def term_counts(documents: DataFrame, terms: list[str]) -> DataFrame:
    """``doc_id, n_terms, terms, counts``: each text's words, and how often it has which of ``terms``."""
    shared = documents.sparkSession.sparkContext.broadcast({t.encode(): i for i, t in enumerate(terms)})

    @F.arrow_udf("n_terms long, terms array<int>, counts array<long>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        numbers = shared.value
        for texts in batches:
            totals, found, counts = [], [], []
            for text in texts:
                words = Counter()
                for some in word_lists(text.as_py()):
                    words.update(some)
                known = words.keys() & numbers.keys()
                totals.append(words.total())
                found.append([numbers[w] for w in known])
                counts.append([words[w] for w in known])
            columns = [pa.array(totals, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.StructArray.from_arrays(columns, ["n_terms", "terms", "counts"])

    return documents.select("doc_id", counted(F.col("text").cast("binary")).alias("_c")).select("doc_id", "_c.*")


class Best:
    """The best documents of one query so far: highest score first, then smallest id."""

    def __init__(self, most: int):
        self.most = most
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """What a score has to reach, 0 until there are enough."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 0

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        first = np.lexsort([ids, -scores])[: self.most]
        self.scores, self.ids = scores[first], ids[first]


class Postings:
    """A block of documents by term: which have it, and what it adds to their scores."""

    def __init__(self, ids: np.ndarray, documents: np.ndarray, terms: np.ndarray, gains: np.ndarray):
        order = np.argsort(terms, kind="stable")
        self.ids, self.documents, self.gains = ids, documents[order], gains[order]
        self.terms, self.starts = np.unique(terms[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(terms))
        self.most = np.maximum.reduceat(self.gains, self.starts) if len(terms) else self.gains

    def search(self, query: np.ndarray, best: Best) -> None:
        """Adds the best documents for the terms of ``query``, rarest first, to ``best``."""
        at = np.searchsorted(self.terms, query)
        at = at[np.append(self.terms, -1)[at] == query]
        left = self.most[at][::-1].cumsum()[::-1]
        scores, growing = np.zeros(len(self.ids), np.int64), True
        for term, bound in zip(at, left):
            documents = self.documents[self.starts[term] : self.ends[term]]
            gains = self.gains[self.starts[term] : self.ends[term]]
            if growing:
                enough = len(scores) >= best.most
                partial = int(np.partition(scores, -best.most)[-best.most]) if enough else 0
                growing = bound >= max(partial, best.least)
            if not growing:
                known = scores[documents] > 0
                documents, gains = documents[known], gains[known]
            scores[documents] += gains
        found = np.flatnonzero((scores > 0) & (scores >= best.least))
        best.add(scores[found], self.ids[found])


def _ranked(counts: DataFrame, terms: list[str], queries: list[np.ndarray], most: int) -> DataFrame:
    """``query, doc_id, score``: the best ``most`` documents that each task found for each query."""
    held = counts.where("n_terms > 0")
    totals = held.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    n, length = totals
    frequencies = np.zeros(len(terms), np.int64)
    for term, documents in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequencies[term] = documents
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(f) + 1))) for f in frequencies], np.int64)
    rarest_first = [q[np.argsort(frequencies[q], kind="stable")] for q in queries]
    shared = counts.sparkSession.sparkContext.broadcast((weights, rarest_first))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries = shared.value
        found = [Best(most) for _ in queries]
        for batch in batches:
            sizes = batch["terms"].value_lengths().to_numpy()
            size = 100 - 90 + 90 * batch["n_terms"].to_numpy() * n // length
            term, count = (batch[c].flatten().to_numpy() for c in ("terms", "counts"))
            gains = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * size.repeat(sizes)))
            postings = Postings(batch["doc_id"].to_numpy(), np.arange(len(sizes)).repeat(sizes), term, gains)
            for query, best in zip(queries, found):
                postings.search(query, best)
        query = np.repeat(np.arange(len(found)), [len(b.ids) for b in found])
        columns = [np.concatenate([getattr(b, c) for b in found]) for c in ("ids", "scores")]
        yield pa.RecordBatch.from_arrays([query, *columns], ["query", "doc_id", "score"])

    return held.where("doc_id IS NOT NULL").mapInArrow(search, "query long, doc_id long, score long")


def search_documents(documents: DataFrame, queries: DataFrame, most: int = MOST) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``most`` documents with the highest scores for each query.

    ``documents`` has ``doc_id, text`` and ``queries`` has ``item_id, text``;
    rows with the same ``item_id`` are one query. A document's score sums, over
    the query's words that it holds, a weight that falls with the number of
    documents holding the word, times a share that grows with its occurrences
    and shrinks with the document's length. Only scores above 0 count, and ties
    go to the smaller ``doc_id``. Documents without an id count as documents,
    but are never found. Repeated rows are found as often as they are there.

    The queries' words are sent to all executors. Beyond ``MOST_BYTES``, the
    queries are searched for in parts, one after the other.
    """
    asked = staged(query_terms(queries), "queries")
    size = asked.agg(F.sum(F.octet_length(F.array_join("terms", ",")))).first()[0] or 0
    parts, results = max(1, math.ceil(size / MOST_BYTES)), []
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        terms = sorted({t for r in rows for t in r["terms"]})
        numbers = {t: i for i, t in enumerate(terms)}
        counts = staged(term_counts(documents, terms), "search")
        found = _ranked(counts, terms, [np.array([numbers[t] for t in r["terms"]], np.int64) for r in rows], most)
        names = documents.sparkSession.createDataFrame(
            [(i, r["item_id"]) for i, r in enumerate(rows)], f"query long, item_id {dict(queries.dtypes)['item_id']}"
        )
        results.append(found.join(F.broadcast(names), "query").withColumn("query", F.col("query") * parts + part))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)

    def first(*keys):
        return F.row_number().over(Window.partitionBy("query", *keys).orderBy(F.desc("score"), "doc_id"))

    few = found.withColumn("rank", first(F.pmod("doc_id", F.lit(_PARTS)))).where(F.col("rank") <= most)
    return few.withColumn("rank", first()).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten ``documents`` that are most alike in words to each item of ``benchmark``."""
    return search_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
