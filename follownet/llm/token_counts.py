"""Token counts of texts without spelling out their tokens.

Most pre-tokens of a text are vocabulary strings. Which of these encode to
exactly one token by themselves is worked out once from the merge list; a
pre-token among them counts as one, and only the others go through the merges.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.llm.bpe import Remembered, Tokenizer, tokenizer_file
from follownet.sources.staging import table

#: Tokens above which a document counts as over the limit.
TOKEN_LIMIT = 512


class TokenCounter:
    """Counts tokens with the tokenizer in a JSON file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer(path)
        self.whole = self._whole_strings()

    def _whole_strings(self) -> frozenset[str]:
        """Vocabulary strings that are one pre-token and whose merges end in one token."""
        found = set()
        for token, spelled in self.tokenizer.spelled():
            if self.tokenizer.pre_tokens(spelled) == [spelled]:
                if list(self.tokenizer.pre_token_tokens(spelled)) == [token]:
                    found.add(spelled)
        return frozenset(found)

    def pre_token(self, pre_token: str) -> int:
        """1 for a whole string; all others go through the merges."""
        return 1 if pre_token in self.whole else sum(1 for _ in self.tokenizer.pre_token_tokens(pre_token))

    def remembered(self) -> Remembered:
        """Tokens of pieces that begin with a space."""
        counts = Remembered(self.pre_token)
        return Remembered(lambda piece: sum(map(counts.__getitem__, self.tokenizer.pre_tokens(" " + piece))))

    def count(self, text: str, remembered: Remembered) -> int:
        """Tokens of a text, with what ``remembered()`` gave."""
        total = 0
        for (first, *others), special in self.tokenizer.segments(text):
            total += sum(map(self.pre_token, self.tokenizer.pre_tokens(first)))
            total += sum(map(remembered.__getitem__, others)) + (special is not None)
        return total


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Adds ``n_tokens``, the number of tokens of ``text``, 0 for an empty one.

    No special tokens are added; their strings in a text count as one token.
    The file at ``tokenizer_path`` is read once, where this function is called.
    """
    shared = documents.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_path))

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = shared.value
        remembered = counter.remembered()
        for texts in batches:
            yield pd.Series([counter.count(t or "", remembered) for t in texts], dtype="int64")

    return documents.withColumn("n_tokens", counts("text"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Per document of ``documents``, its bytes and tokens and whether these exceed the limit.

    Without a ``tokenizer_path``, it is ``byte_bpe_50k.json`` in TOKENIZER_DIR.
    """
    path = tokenizer_path or tokenizer_file("byte_bpe_50k.json")
    counted = count_tokens(table(spark, tables_dir, "documents").select("doc_id", "text"), path)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", over_limit.alias("over_limit"))
