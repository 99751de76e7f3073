"""Every column of the reports over a table of documents, against plain Python and the tokenizers library."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from zlib import crc32

import pytest
import xxhash
from tokenizers import Tokenizer as Library

from follownet.llm import bpe, language, minhash, simhash, token_counts

WORDS = ["".join(random.Random(i).choices("abcdeéÉZ", k=1 + i % 7)) for i in range(150)]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


TEXTS = [None, "", " \n", "a", "é🙂", "one two", "12 34", prose(1, 2500), *(prose(i, 20 * i) for i in range(2, 40)), prose(9, 180)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with ``documents`` whose held-out rows have a language of their own."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "own" if held_out(i) else "abc"[i % 2]) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4).write.parquet(f"{folder}/documents.parquet")
    return folder


def held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 4 == 2


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_tokens_and_their_digests(spark, tables):
    library = Library.from_file(bpe.tokenizer_file("word_bpe_49k.json"))
    expected = []
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))))
    assert [tuple(r) for r in bpe.encoded_documents(spark, tables).orderBy("doc_id").collect()] == expected


def test_token_counts_and_the_limit(spark, tables):
    library = Library.from_file(bpe.tokenizer_file("byte_bpe_50k.json"))
    counts = [len(library.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    expected = [(i, len((t or "").encode()), n, n > 512) for i, (t, n) in enumerate(zip(TEXTS, counts))]
    assert [tuple(r) for r in token_counts.document_token_counts(spark, tables).orderBy("doc_id").collect()] == expected
    assert {row[-1] for row in expected} == {True, False}


def test_fingerprints_of_documents_and_edited_texts(spark, tables):
    texts, expected = [t or "" for t in TEXTS], []
    for i, text in enumerate(texts):
        after, half = texts[(i + 1) % len(texts)], len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        own, other, following = map(minhash.bins, (text, edited, after))
        prints = minhash.packed(own), minhash.packed(other)
        likeness = minhash.likeness(own, other), minhash.likeness(own, following)
        expected.append((i, len(text), digest(edited), *prints, *likeness))
    assert [tuple(r) for r in minhash.document_fingerprints(spark, tables).orderBy("doc_id").collect()] == expected


def test_held_out_documents_are_not_learned_from(spark, tables):
    found = language.document_languages(spark, tables).orderBy("doc_id").collect()
    assert [r["held_out"] for r in found] == [held_out(i) for i in range(len(TEXTS))]
    assert {r["lang_pred"] for r in found} == {"a", "b", "und"} and all(0 <= r["score"] <= 1 for r in found)
    assert [r["doc_id"] for r in found if r["lang_pred"] == "und"] == [0, 1, 2, 6]


def test_fingerprint_bits_are_those_of_most_shingles(spark, tables):
    expected = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = [sum(h >> b & 1 for h in hashes) * 2 > len(hashes) for b in range(64)]
        expected.append(f"{sum(1 << b for b, set_ in enumerate(bits) if set_):016x}")
    found = simhash.near_duplicate_documents(spark, tables).orderBy("doc_id").collect()
    assert [r["fingerprint"] for r in found] == expected
    assert [r["component_id"] for r in found][:3] == [0, 0, 0]
