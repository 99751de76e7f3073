"""Reusable Column expressions: line tokens, id and value parsing, output text."""

from follownet.functions.text import (
    decimal_value,
    evaluated_once,
    integer_id,
    is_blank,
    leading_tokens,
    strip_trailing_cr,
    token_count,
)
from follownet.functions.values import (
    double_text,
    tsv_line,
    utc_date,
    whole_seconds_between,
    zero_if_missing,
)

__all__ = [
    "decimal_value",
    "double_text",
    "evaluated_once",
    "integer_id",
    "is_blank",
    "leading_tokens",
    "strip_trailing_cr",
    "token_count",
    "tsv_line",
    "utc_date",
    "whole_seconds_between",
    "zero_if_missing",
]
