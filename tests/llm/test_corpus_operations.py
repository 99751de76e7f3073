"""Each operation on small tables against plain Python, with odd rows among them."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

from follownet.llm import (
    bpe,
    cover_tree,
    language,
    line_dedup,
    minhash,
    mixing,
    pseudonyms,
    simhash,
    suffix_dedup,
    token_counts,
)
from follownet.operators import components

WORDS = ["".join(random.Random(i).choices("abcdeé", k=1 + i % 7)) for i in range(200)]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


ODD = [None, "", " ", "\n\n\n\n", "a", "a" * 3000, prose(1, 3000), "é🙂́ \x00 <|endoftext|>", prose(2, 50), prose(2, 50)]


def test_every_operation_takes_odd_and_empty_tables(spark, documents, data_root):
    path = bpe.tokenizer_file("word_bpe_49k.json")
    model = language.fit_centroids(documents(ODD))
    operations = {
        "lines": line_dedup.remove_repeated_lines,
        "passages": suffix_dedup.remove_repeated_passages,
        "prints": minhash.fingerprints,
        "next": minhash.compare_with_next,
        "groups": lambda d: simhash.group_near_duplicates(simhash.simhash(d)),
        "language": lambda d: language.identify_language(d, model),
        "pseudonyms": lambda d: pseudonyms.pseudonymize(d, "key"),
        "ids": lambda d: bpe.encode_texts(d, path),
        "tokens": lambda d: token_counts.count_tokens(d, path),
    }
    odd = documents(ODD).unionByName(documents(ODD[-2:])).unionByName(documents(["x"]).withColumn("doc_id", F.lit(None).cast("long")))
    odd = odd.withColumn("n_removed", F.lit("mine")).withColumn("score", F.lit("mine")).withColumn("ids", F.lit("mine"))
    for name, operation in operations.items():
        assert operation(odd).count() == len(ODD) + 3, name
        empty = operation(odd.limit(0))
        assert empty.count() == 0 and empty.schema == operation(odd).schema, name
    assert mixing.mix_sources(odd.limit(0)).count() == 0
    assert mixing.mix_sources(odd).columns == odd.columns


def brute_passages(texts: list[bytes], length: int) -> list[bytes]:
    seen: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i : i + length]] = seen.get(t[i : i + length], 0) + 1
    kept = []
    for t in texts:
        stays = [True] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                stays[i : i + length] = [False] * length
        kept.append(bytes(b for b, s in zip(t, stays) if s))
    return kept


@pytest.mark.parametrize("crowded", [suffix_dedup.CROWDED, 2])
def test_repeated_passages_go_wherever_they_occur(documents, crowded):
    shared = [prose(i, n) for i, n in ((10, 40), (11, 60), (12, 200))]
    texts = [prose(100 + i, i) + shared[i % 3][i % 9 :] + prose(200 + i, 20) for i in range(40)]
    texts += ["a" * 500, "ab" * 200, shared[0][:199], texts[0], "", None]
    found = suffix_dedup.remove_repeated_passages(documents(texts), crowded=crowded)
    kept = {r["doc_id"]: bytes(r["kept"]) for r in found.collect()}
    assert [kept[i] for i in range(len(texts))] == brute_passages([(t or "").encode() for t in texts], 200)


def test_intervals_of_common_prefixes():
    suffixes = sorted(["banana"[i:] for i in range(6)])
    common = np.array([len(os.path.commonprefix(p)) for p in zip(suffixes, suffixes[1:])])
    found = {(suffixes[a][:n], b - a) for n, a, b in suffix_dedup.common_prefix_intervals(common)}
    assert found == {("a", 3), ("ana", 2), ("na", 2)}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_those_of_the_library(spark, documents, name):
    path = bpe.tokenizer_file(name)
    chosen = random.Random(5)
    texts = ["".join(chosen.choices("aAbs' \t\n\x1c\xa0éÉΣσ1²½。!<|endoftext|>🙂́", k=i % 60)) for i in range(600)]
    texts += ["the" * 2000, "a" * 4000, "".join(chosen.choices("ainthe", k=6000)), "x<|endoftext|>y", "", prose(3, 900)]
    library = Library.from_file(path)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    rows = token_counts.count_tokens(bpe.encode_texts(documents(texts), path), path).collect()
    found = {r["doc_id"]: r for r in rows}
    for i, ids in enumerate(expected):
        assert found[i]["ids"] == ids and found[i]["n_tokens"] == len(ids)
        assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_likeness_follows_the_share_of_common_shingles():
    errors = []
    for seed in range(60):
        a, b = prose(seed, 400), prose(seed, 200) + " " + prose(seed + 1000, 200)
        shingles = [{tuple(t.split()[i : i + 5]) for i in range(396)} for t in (a, b)]
        errors.append(minhash.likeness(minhash.bins(a), minhash.bins(b)) - len(shingles[0] & shingles[1]) / len(shingles[0] | shingles[1]))
    assert abs(np.mean(errors)) < 0.02 and np.abs(errors).max() < 0.15
    assert minhash.likeness(minhash.bins(""), minhash.bins("")) == 1.0


def test_the_edited_text_takes_its_end_from_the_next_document(documents):
    rows = minhash.compare_with_next(documents(["abcdef", "XY", "12345678"])).orderBy("doc_id").collect()
    edited = ["abcXY", "X1", "1234abcd"]
    assert [r["edited_fingerprint"] for r in rows] == [minhash.packed(minhash.bins(t)) for t in edited]


def test_languages_of_held_out_texts(spark):
    syllables = {"x": ["ka", "to", "mi"], "y": ["sch", "ung", "er"], "z": ["eau", "ont", "ique"]}
    rows = []
    for i in range(300):
        lang, chosen = "xyz"[i % 3], random.Random(i)
        words = ["".join(chosen.choices(syllables[lang], k=3)) for _ in range(12)]
        rows.append((i, " ".join(words), lang))
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_centroids(texts.where("doc_id < 150"), sample=20)
    found = language.identify_language(texts.where("doc_id >= 150"), model)
    assert found.where("lang = lang_pred").count() >= 148
    odd = spark.createDataFrame([(0, "12 34 !"), (1, None), (2, "漢字仮名交じり文です" * 50)], "doc_id long, text string")
    assert {r["lang_pred"] for r in language.identify_language(odd, model).collect()} == {language.UNKNOWN}


@pytest.mark.parametrize("left_out", ["en", "fr"])
def test_texts_in_an_unlearned_language_of_the_same_script_are_unknown(spark, data_root, left_out):
    texts = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    model = language.fit_centroids(texts.where(F.col("lang") != left_out))
    unknown = F.avg((F.col("lang_pred") == language.UNKNOWN).cast("int")).alias("unknown")
    found = language.identify_language(texts, model).groupBy((F.col("lang") == left_out).alias("new")).agg(unknown).collect()
    shares = {r["new"]: r["unknown"] for r in found}
    assert shares[True] > 0.8 and shares[False] == 0


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    # All of these are made up for the test.
    texts = [
        ("call +1 (361) 555-8283 or 4689387053447877", "4689-3870-5344-7877 on 2024-02-29"),
        ("me.66@mail5.example.com, 10.0.0.1", "ssn 123-45-6789"),
        ("4689387053447878 2023-02-30 999.1.1.1 000-12-3456", ""),
    ]
    rows = spark.createDataFrame([(i, t) for i, pair in enumerate(texts) for t in pair], "doc_id long, text string")
    a, b, c, d, same, _ = (r["text"] for r in pseudonyms.pseudonymize(rows, "key").collect())
    assert a.rpartition(" ")[2] == b.split()[0].replace("-", "") != "4689387053447877"
    assert sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(a[-16:]))) % 10 == 0
    assert same == texts[2][0] and "mail5" not in c and "123-45-6789" not in d


def test_every_date_moves_to_another_of_the_same_form(spark):
    # The first and last years, and a middle period with leap days at its ends.
    spans = [("0001-01-01", "0199-12-31"), ("1800-01-01", "2199-12-31"), ("9800-01-01", "9999-12-31")]
    for first, last in spans:
        days = spark.sql(f"SELECT explode(sequence(DATE '{first}', DATE '{last}')) AS day").repartition(8)
        days = days.select(F.date_format("day", "yyyy-MM-dd").alias("text"))
        moved = pseudonyms.pseudonymize(days, "key").agg(
            F.count_distinct("text"), F.min("text"), F.max("text"), F.max(F.length("text"))
        )
        assert list(moved.first()) == [days.count(), first, last, 10]


@pytest.mark.parametrize("repeated", ["{}.x", "a{}", "{}1", "{}1-", "{}(1", "{}+1 ", "{}1.", "{}4111 1111 "])
def test_pseudonyms_take_very_long_runs(spark, repeated):
    # Made up: endless addresses and numbers.
    text = "x@y" + repeated.format("") * 100_000 + " 10.0.0.1"
    found = pseudonyms.pseudonymize(spark.createDataFrame([(text,)], "text string"), "key").first()
    assert not found["text"].endswith(" 10.0.0.1")


def test_pseudonyms_of_values_side_by_side(spark):
    # All of these are made up for the test.
    card, ssn, phone, date = "4111 1111 1111 1111", "123-45-6789", "555-123-4567", "2024-02-29"
    texts = [card, ssn, phone, date, "4689387053447877", "3782 822463 10005", "6222 0212 3456 7890 128"]
    shapes = ["{0} 12/26", "{0} 123", "{0}-123", "2024 {0}", "42 {4}", "42-{4}", "4711 {1}", "4711-{1}", "{2} {3}", "{3} {2}"]
    shapes += ["{0} {0} {4}", "{1} {0} {3}", "{5} 1234", "7 {6}", "{0} 10.0.0", "1234 1234 1234 1234 {1}", "000-12-{3}"]
    rows = spark.createDataFrame(list(enumerate(texts + [s.format(*texts) for s in shapes])), "doc_id long, text string")
    found = [r["text"] for r in pseudonyms.pseudonymize(rows, "key").orderBy("doc_id").collect()]
    alone = found[: len(texts)]
    assert all(a != b for a, b in zip(alone, texts))
    assert found[len(texts) :] == [s.format(*alone) for s in shapes]


def test_pseudonyms_of_european_dates_and_phones(spark):
    # All of these are made up for the test.
    texts = ["2024-02-29", "29.02.2024", "29/02/2024", "29-2-2024", "+49 30 1234567", "+49301234567", "+33 1 23 45 67 89"]
    texts += ["555-123-4567", "+1 555-123-4567", "+15551234567", "30.02.2024", "+49 30 1234567 29.02.2024", "+49 30 1234567 555-123-4567"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["text"] for r in pseudonyms.pseudonymize(rows, "key").orderBy("doc_id").collect()]
    year, month, day = found[0].split("-")
    assert found[0] != texts[0] and found[1:4] == [f"{day}.{month}.{year}", f"{day}/{month}/{year}", f"{int(day)}-{int(month)}-{year}"]
    assert found[4].replace(" ", "") == found[5] != texts[5] and found[5][:3] == "+49"
    assert found[6] != texts[6] and [len(part) for part in found[6].split()] == [3, 1, 2, 2, 2, 2] and found[6][:3] == "+33"
    assert found[8] == "+1 " + found[7] and found[9] == "+1" + found[7].replace("-", "")
    assert found[10:] == [texts[10], f"{found[4]} {found[1]}", f"{found[4]} {found[7]}"]


def reachable(near: np.ndarray) -> list[int]:
    labels = np.arange(len(near))
    while True:
        smaller = np.array([min(labels[i], labels[row].min(initial=len(near))) for i, row in enumerate(near)])
        if (smaller == labels).all():
            return labels.tolist()
        labels = smaller


def test_simhash_groups_equal_all_pairs(spark):
    chosen = np.random.default_rng(3)
    centers = chosen.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = [int(c) for c in centers] + [0, 0, (1 << 64) - 1]
    prints += [int(chosen.choice(centers)) ^ (1 << int(a)) ^ (1 << int(b)) for a, b in chosen.integers(0, 64, (400, 2))]
    values = np.array(prints, np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    rows = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values.view(np.int64))], "doc_id long, fingerprint long")
    found = simhash.group_near_duplicates(rows).orderBy("doc_id").collect()
    expected = reachable(near)
    assert [r["component_id"] for r in found] == expected
    assert [r["kept"] for r in found] == [i == c for i, c in enumerate(expected)]


@pytest.mark.parametrize("size", [5, 40])
def test_crowded_fingerprints_are_linked_across_tiles(spark, size):
    """All share their upper 32 bits, so they are compared in many pairs of tiles."""
    chosen = np.random.default_rng(6)
    values = np.unique(np.uint64(7 << 40) | chosen.integers(0, 1 << 11, 300, dtype=np.uint64) << np.uint64(3))
    prints = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    found = {r["node"]: r["component"] for r in components.connected_components(simhash.link_fingerprints(prints, 1, size)).collect()}
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 1
    assert [found.get(int(v), int(v)) for v in values] == [int(values[i]) for i in reachable(near)]


def test_embedding_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "LARGEST_BLOCK", 60)
    chosen = np.random.default_rng(4)
    centers = chosen.normal(size=(30, 16))
    vectors = (centers[chosen.integers(0, 30, 300)] + chosen.normal(size=(300, 16)) * 0.2).astype(np.float32)
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [float("inf")] * 16, []]
    rows += [(300 + i, v) for i, v in enumerate(odd)]
    found = cover_tree.group_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = found.orderBy("vec_id").collect()
    unit = cover_tree.unit(list(vectors))
    near = unit @ unit.T >= 0.95
    assert [r["n_links"] for r in found] == [*(near.sum(1) - 1).tolist(), *[0] * len(odd)]
    assert [r["component_id"] for r in found] == [*reachable(near), *range(300, 300 + len(odd))]


@pytest.mark.parametrize("smallest", [cover_tree.SMALLEST_BLOCK, 20])
def test_embeddings_of_other_lengths_leave_links_as_they_are(spark, monkeypatch, smallest):
    monkeypatch.setattr(cover_tree, "SMALLEST_BLOCK", smallest)
    chosen = np.random.default_rng(5)
    centers = chosen.normal(size=(10, 16))
    vectors = (centers[chosen.integers(0, 10, 200)] + chosen.normal(size=(200, 16)) * 0.1).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200, [1.0] * 8), (201, [1.0] * 7 + [1.1]), (202, [1.0] * 5)]
    found = cover_tree.group_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = found.orderBy("vec_id").collect()
    unit = cover_tree.unit(list(vectors))
    near = unit @ unit.T >= 0.95
    assert [r["n_links"] for r in found] == [*(near.sum(1) - 1).tolist(), 1, 1, 0]
    assert [r["component_id"] for r in found] == [*reachable(near), 200, 200, 202]


def test_lines_stay_where_they_first_occur(documents):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\nd\ny", "b\nc\nd", "a\nb", "r\nr\nr\nr\nr", None]
    rows = line_dedup.remove_repeated_lines(documents(texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == ["a\nb\nc\nd", "x\ny", "", "a\nb", "r", None]
    assert [r["n_removed"] for r in rows] == [0, 4, 3, 0, 4, 0]


def test_mix_meets_its_targets(documents):
    texts = [prose(i, 1 + i % 90) for i in range(900)]
    mixed = documents(texts, source=lambda i: "abc"[min(2, i % 5)])
    sized = mixed.withColumn("size", mixing.word_count(F.col("text"))).drop("text")
    first = {r["doc_id"]: r for r in mixing.allocate_copies(sized).collect()}
    assert first == {r["doc_id"]: r for r in mixing.allocate_copies(sized).collect()}
    total = sum(r["size"] for r in first.values())
    assert abs(sum({r["source"]: r["target"] for r in first.values()}.values()) - 1.5 * total) < 1e-6 * total
    for source in "abc":
        rows = [r for r in first.values() if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in rows) - rows[0]["target"]) <= 180
        assert max(r["copies"] for r in rows) <= 2 and rows[0]["target"] <= 2 * rows[0]["source_size"] + 1e-6


def test_the_mixed_corpus_has_each_row_as_often_as_it_is_taken(documents):
    rows = documents([prose(i, 1 + i % 30) for i in range(100)] + [None])
    rows = rows.unionByName(rows.where("doc_id < 20")).unionByName(rows.where("doc_id < 20"))
    sized = rows.withColumn("size", mixing.word_count(F.col("text")))
    expected = {r["doc_id"]: r["n"] for r in mixing.allocate_copies(sized).groupBy("doc_id").agg(F.sum("copies").alias("n")).collect() if r["n"]}
    assert {r["doc_id"]: r["count"] for r in mixing.mix_sources(rows).groupBy("doc_id").count().collect()} == expected
