"""Searching documents for benchmark texts and choosing documents like them, against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from functools import partial
from hashlib import sha256
from zlib import crc32

import pytest

from follownet.llm import decontamination, resampling, search
from follownet.llm.words import word_lists

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
VOCABULARY = ["".join(random.Random(i).choices("abcdeéZ7", k=1 + i % 6)) for i in range(60)]


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return "".join(chosen.choice(VOCABULARY) + chosen.choice([" ", " ", ", ", "\n", "-"]) for _ in range(words))


def words(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return WORD.findall(lowered)


ITEMS = [(i, prose(i, 8 + 3 * i)) for i in range(30)]
# The same item twice, the text of another item, short items, one without words and one without an id.
ITEMS += [ITEMS[3], (40, ITEMS[12][1]), (41, "É"), (42, prose(900, 3)), (43, " ,"), (44, None), (None, prose(901, 15))]
TEXTS = [prose(100 + i, i * 7) + ITEMS[i % 30][1][i % 5 :] + prose(200 + i, 30) for i in range(60)]
TEXTS += [None, "", "...", "é É", "a" * 5000, ITEMS[20][1].upper(), ITEMS[20][1], ITEMS[20][1], prose(5, 20000) + ITEMS[29][1]]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def brute_hits(text: str | None, items: list[tuple], window: int) -> tuple[int, list[int], list[str]]:
    found, hit, names = words(text), set(), set()
    places: dict[tuple, list[int]] = {}
    for size in range(1, window + 1):
        for i in range(len(found) - size + 1):
            places.setdefault(tuple(found[i : i + size]), []).append(i)
    for item, content in items:
        own = words(content)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for place in places.get(tuple(own[i : i + size]), []):
                hit.update(range(place, place + size))
                names.add(str(item))
    return len(found), sorted(hit), sorted(names - {"None"})


@pytest.mark.parametrize("most_bytes", [decontamination.MOST_BYTES, 5000])
def test_benchmark_words_are_found_wherever_they_occur(documents, benchmark, monkeypatch, most_bytes):
    monkeypatch.setattr(decontamination, "MOST_BYTES", most_bytes)
    found = decontamination.find_benchmark_words(documents(TEXTS), benchmark).orderBy("doc_id").collect()
    assert [(r["n_words"], r["hit_words"], r["items"]) for r in found] == [brute_hits(t, ITEMS, 10) for t in TEXTS]


def test_without_a_benchmark_or_documents_nothing_is_hit(documents, benchmark):
    found = decontamination.find_benchmark_words(documents(TEXTS), benchmark.limit(0))
    assert found.where("size(hit_words) + size(items) > 0").count() == 0 and found.count() == len(TEXTS)
    assert decontamination.find_benchmark_words(documents(TEXTS).limit(0), benchmark).count() == 0


def test_running_crcs_give_those_of_all_ngrams(monkeypatch):
    monkeypatch.setattr(resampling, "word_lists", partial(word_lists, piece=10))
    for text in ["", "one", *(prose(i, i) + " ".join("ab"[i % 2] * 40 * i for i in range(9)) for i in range(1, 40))]:
        found = words(text)
        expected = Counter(crc32(" ".join(found[i : i + n]).encode()) for n in (1, 2, 3) for i in range(len(found) - n + 1))
        assert Counter(int(c) for crcs in resampling.ngram_crcs(text.encode()) for c in crcs) == expected


def brute_features(texts: list) -> list[list[int]]:
    found = []
    for own in map(words, texts):
        grams = [" ".join(own[i : i + n]) for n in (1, 2, 3) for i in range(len(own) - n + 1)]
        found.append([crc32(g.encode()) % 10000 for g in grams])
    return found


def test_documents_are_drawn_by_their_likeness_to_the_target(documents, benchmark):
    features, target = brute_features(TEXTS), brute_features([text for _, text in ITEMS])
    s, t = (Counter(b for some in f for b in some) for f in (features, target))
    all_s, all_t = s.total(), t.total()
    rows = []
    for i, own in enumerate(features):
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in own)
        h = int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    long = [r for r in rows if len(words(TEXTS[r[0]])) >= 20]
    drawn = sorted(long, key=lambda r: (-r[3], r[0]))[: len(long) * 30 // 100]
    ranks = {r[0]: n for n, r in enumerate(drawn, 1)}
    weighed = resampling.weigh_documents(documents(TEXTS), benchmark)
    found = resampling.draw_documents(weighed, percent=30).orderBy("doc_id")
    assert [tuple(r) for r in found.select("doc_id", "n_features", "weight", "score", "rank").collect()] == [
        (*r, ranks.get(r[0])) for r in rows
    ]


def test_ties_missing_ids_and_empty_tables_when_drawing(spark, documents, benchmark):
    rows = spark.createDataFrame([(i, 20, 0) for i in range(10)] * 2 + [(None, 99, 10**9), (11, 19, 10**9)], "doc_id long, n_words long, weight long")
    found = resampling.draw_documents(rows, percent=50).where("rank IS NOT NULL").orderBy("rank").collect()
    assert [r["rank"] for r in found] == list(range(1, 11)) and {r["doc_id"] for r in found} <= set(range(10))
    assert resampling.draw_documents(resampling.weigh_documents(documents(TEXTS).limit(0), benchmark)).count() == 0


def brute_ranking(rows: list[tuple], items: list[tuple], most: int) -> list[tuple]:
    counts = [(i, Counter(words(t))) for i, t in rows]
    held = [(i, c) for i, c in counts if c]
    n, length = len(held), sum(c.total() for _, c in held)
    queries: dict = {}
    for item, text in items:
        queries.setdefault(item, set()).update(words(text))
    found = []
    for item, terms in queries.items():
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in held) + 1))) for t in terms}
        scores = []
        for i, own in held:
            size = 10 + 90 * own.total() * n // length
            score = sum(weights[t] * (10**9 * own[t] // (1000 * own[t] + 8 * size)) for t in terms if t in own)
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("most_bytes", [search.MOST_BYTES, 1000])
def test_the_best_documents_are_those_with_the_highest_scores(documents, benchmark, monkeypatch, most_bytes):
    monkeypatch.setattr(search, "MOST_BYTES", most_bytes)
    rows = list(enumerate(TEXTS + [prose(i % 70, 5 + i % 50) for i in range(400)]))
    rows += [(None, TEXTS[7]), rows[9]]
    table = documents([]).sparkSession.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = search.search_documents(table, benchmark, most=7).collect()
    assert sorted(map(tuple, found), key=str) == brute_ranking(rows, ITEMS, 7)


def test_searching_without_queries_or_documents_finds_nothing(documents, benchmark):
    assert search.search_documents(documents(TEXTS), benchmark.limit(0)).count() == 0
    assert search.search_documents(documents([None, "", "?"]), benchmark).count() == 0
    assert search.search_documents(documents(TEXTS).limit(0), benchmark).count() == 0
