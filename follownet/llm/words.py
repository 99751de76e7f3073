"""Words of texts as bytes, for operations that compare words and not characters.

A word is a run of ASCII letters and digits and of characters beyond ASCII;
everything else separates words. Only A-Z are lowered.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What each byte of a text counts as: itself, lower case for A-Z, a space for other ASCII characters.
_SPACED = bytes(b if b > 127 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

#: The same words as a pattern, once A-Z are lowered.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_lists(text: bytes | None, piece: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists from about ``piece`` bytes of it at a time."""
    spaced, start = (text or b"").translate(_SPACED), 0
    while start < len(spaced):
        end = spaced.find(b" ", start + piece) if len(spaced) - start > piece else -1
        end = len(spaced) if end < 0 else end
        yield spaced[start:end].split()
        start = end


def words(text: Column) -> Column:
    """The words of a short text as an array of strings."""
    return F.regexp_extract_all(F.translate(text, _CAPITALS, _CAPITALS.lower()), F.lit(WORD), F.lit(0))
