"""Byte-pair encoding of texts to token ids and back, from a tokenizer's JSON file.

A text is cut into pre-tokens, and each pre-token runs through a transducer
that emits a token as soon as nothing that follows can change it. How many
symbols that takes is worked out from the merge list beforehand, so memory
stays the same however long a pre-token is. Decoding feeds the bytes of one
token after another to an incremental UTF-8 decoder.
"""

from __future__ import annotations

import codecs
import gc
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from follownet.sources.staging import table

#: Pre-tokens of byte-level tokenizers that name no pattern of their own.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces whose tokens a worker remembers; beyond that it starts anew.
REMEMBERED = 200_000

#: Symbols added to the transducer's window at a time.
_STEP = 128

_NO_RULE = 1 << 60

#: Texts coded at a time, whose ids are in memory together.
_ROWS = 256

#: A space that begins a piece of text, and one that doesn't.
_INNER_SPACE, _OTHER_SPACE = re.compile(r" (?=\S)"), re.compile(r" (?!\S)")


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, all other bytes in turn
    for the characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class Merges:
    """A merge list, applied to sequences of symbols."""

    def __init__(self, rules: list[tuple[str, str]], word_end: str = ""):
        self.ranks = {rule: rank for rank, rule in enumerate(rules)}
        self.word_end = word_end

    @cached_property
    def lookahead(self) -> int:
        """Symbols after a token that can still decide about it, at most.

        Let two texts part at some place. Tokens before it can only differ if
        a merge takes in the last common token in one text and not in the
        other; the place then moves to that token's start, and any further
        move needs a later rule whose right side begins with that token. So
        the farthest move is the longest chain of ever later rules.
        """
        reach: dict[str, int] = {}
        for left, right in sorted(self.ranks, key=self.ranks.__getitem__):
            moved = len(left) + max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
            reach[left] = max(reach.get(left, 0), moved)
        return max(reach.values(), default=0)

    def merged(self, symbols: list[str]) -> list[str]:
        """``symbols``, a list that is changed, after all merges: the earliest rule first, from the left."""
        rank = self.ranks.get
        found = [rank(pair, _NO_RULE) for pair in zip(symbols, symbols[1:])]
        while found and (best := min(found)) != _NO_RULE:
            i = found.index(best)
            del found[i]
            symbols[i] = token = symbols[i] + symbols.pop(i + 1)
            if i:
                found[i - 1] = rank((symbols[i - 1], token), _NO_RULE)
            if i < len(found):
                found[i] = rank((token, symbols[i + 1]), _NO_RULE)
        return symbols

    def tokens(self, symbols: str) -> Iterable[str]:
        """The tokens of one pre-token."""
        if len(symbols) > _STEP + 2 * self.lookahead:
            return self._stream(symbols)
        return self.merged([*symbols[:-1], symbols[-1] + self.word_end])

    def _stream(self, symbols: str) -> Iterator[str]:
        """Tokens one by one, from a window of constant size.

        What is left after an emitted token is tokenized as if it stood
        alone, since no merge crosses the token's end.
        """
        start, size = 0, _STEP + 2 * self.lookahead
        while len(symbols) - start > size:
            stable = start + size - self.lookahead
            for token in self.merged(list(symbols[start : start + size])):
                if start + len(token) > stable:
                    break
                start += len(token)
                yield token
        yield from self.merged([*symbols[start:-1], symbols[-1] + self.word_end])


class Tokenizer:
    """Encodes and decodes as the byte-pair model in a tokenizer's JSON file says."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        rules = [tuple(r.split(" ")) if isinstance(r, str) else tuple(r) for r in model["merges"]]
        self.merges = Merges(rules, model.get("end_of_word_suffix") or "")
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.byte_decoder = (spec.get("decoder") or {}).get("type") == "ByteLevel"
        normalizer = spec.get("normalizer") or {}
        self.normalizers = [n["type"] for n in normalizer.get("normalizers", [normalizer]) if n]
        before = spec["pre_tokenizer"]
        split = [p for p in before.get("pretokenizers", [before]) if p["type"] == "Split"]
        self.pattern = split[0]["pattern"]["Regex"] if split else BYTE_LEVEL_PATTERN

    def __getstate__(self) -> dict:
        lazy = {"_find", "_symbols", "_by_id", "_cut", "_bytes"}
        return {k: v for k, v in self.__dict__.items() if k not in lazy}

    @cached_property
    def _find(self):
        return regex.compile(self.pattern).findall

    @cached_property
    def _cut(self):
        return regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split

    @cached_property
    def _symbols(self) -> dict[int, str]:
        return dict(enumerate(byte_symbols()))

    @cached_property
    def _by_id(self) -> dict[int, str]:
        return {i: t for t, i in [*self.vocabulary.items(), *self.special.items()]}

    @cached_property
    def _bytes(self) -> dict[str, bytes]:
        value = {s: b for b, s in self._symbols.items()}
        own = {t: bytes(map(value.__getitem__, t)) for t in self.vocabulary}
        return own | {t: t.encode() for t in self.special}

    def normalized(self, text: str) -> str:
        if "NFC" in self.normalizers and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        if "Lowercase" in self.normalizers:
            text = text.replace("Σ", "σ").lower()  # each capital sigma by itself, not by its place
        return text

    def pre_tokens(self, piece: str) -> list[str]:
        return self._find(piece)

    def spelled(self) -> Iterator[tuple[str, str]]:
        """Every vocabulary token with the text it stands for, where that is valid UTF-8."""
        for token in self.vocabulary:
            try:
                yield token, self._bytes[token].decode("utf-8")
            except UnicodeDecodeError:
                continue

    def pre_token_tokens(self, pre_token: str) -> Iterable[str]:
        if not (pre_token.isascii() and pre_token.isalnum()):  # those stand for themselves
            pre_token = pre_token.encode("utf-8", "surrogatepass").decode("latin-1").translate(self._symbols)
        return self.merges.tokens(pre_token)

    def pre_token_ids(self, pre_token: str) -> bytes:
        """The ids as 32-bit integers, so that those of a text only need joining."""
        return array("i", map(self.vocabulary.__getitem__, self.pre_token_tokens(pre_token))).tobytes()

    def segments(self, text: str) -> Iterator[tuple[list[str], int | None]]:
        """Normalized pieces up to each special token, with that token's id, and those after the last.

        Every piece but the first begins with a space, which is left out here.
        Pre-tokens never go on across a space before a visible character.
        """
        parts = self._cut(text) if self.special and any(s in text for s in self.special) else [text]
        for i in range(0, len(parts), 2):
            special = self.special[parts[i + 1]] if i + 1 < len(parts) else None
            part = self.normalized(parts[i])
            yield _INNER_SPACE.split(part) if _OTHER_SPACE.search(part) else part.split(" "), special

    def encode(self, text: str, remembered: Remembered) -> np.ndarray:
        """Token ids of a text; ``remembered`` has those of pieces that begin with a space."""
        ids = []
        for (first, *others), special in self.segments(text):
            ids.extend(map(self.pre_token_ids, self.pre_tokens(first)))
            ids.extend(map(remembered.__getitem__, others))
            if special is not None:
                ids.append(array("i", [special]).tobytes())
        return np.frombuffer(b"".join(ids), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; a tokenizer without a decoder joins its tokens by a space."""
        tokens = map(self._by_id.__getitem__, ids.tolist())
        if not self.byte_decoder:
            return " ".join(tokens)
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        return "".join(map(utf8.decode, map(self._bytes.__getitem__, tokens))) + utf8.decode(b"", True)


def remembered_pieces(tokenizer: Tokenizer) -> Remembered:
    """Ids of pieces that begin with a space, put together from those of their pre-tokens."""
    ids = Remembered(tokenizer.pre_token_ids)
    return Remembered(lambda piece: b"".join(map(ids.__getitem__, tokenizer.pre_tokens(" " + piece))))


class Remembered(dict):
    """Results of ``work`` by argument, forgotten all at once when there are too many."""

    def __init__(self, work, most: int = REMEMBERED):
        self.work, self.most = work, most
        gc.freeze()  # spares the vocabulary, which stays, from every later search for garbage

    def __missing__(self, key):
        value = self.work(key)
        if len(self) >= self.most:
            self.clear()
        if len(key) <= 64:
            self[key] = value
        return value


def encode_texts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Adds ``ids``, the token ids of ``text``, and ``decoded``, the text they stand for.

    No special tokens are added, but their strings in a text are read as such.
    An empty text has no ids. The file at ``tokenizer_path`` is read once, where
    this function is called, and sent to the executors.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Tokenizer(tokenizer_path))
    kept = documents.drop("ids", "decoded")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared.value
        remembered = remembered_pieces(tokenizer)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(start, _ROWS)
                ids = [tokenizer.encode(t or "", remembered) for t in rows["text"].to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(ids))
                texts = pa.array(map(tokenizer.decode, ids), pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, lists, texts], [*rows.schema.names, "ids", "decoded"])

    schema = StructType([*kept.schema, *StructType.fromDDL("ids array<int>, decoded string")])
    return kept.mapInArrow(coded, schema)


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Per document of ``documents``, its number of tokens and digests of its ids and decoded text.

    Without a ``tokenizer_path``, it is ``word_bpe_49k.json`` in TOKENIZER_DIR.
    """
    path = tokenizer_path or tokenizer_file("word_bpe_49k.json")
    coded = encode_texts(table(spark, tables_dir, "documents").select("doc_id", "text"), path)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
