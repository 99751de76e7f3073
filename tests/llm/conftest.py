from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts, with clashing extra columns."""

    def build(texts, first=0, source=lambda i: f"s{i % 2}"):
        rows = [(first + i, t, "en", source(i), len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return build
