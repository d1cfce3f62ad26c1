"""Splitting texts into words, on their UTF-8 bytes.

Working on bytes lower-cases A-Z only and never touches other letters; every
byte of a non-ASCII character is 0x80 or above.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ALNUM = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_WORD_BYTES = bytes(b if b >= 0x80 else bytes([b]).lower()[0] if b in _ALNUM else 0x20 for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

#: The same words as a Java pattern over lower-cased text: what lies between them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def alnum_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_WORD_BYTES).split()


def alnum_word_spans(text: bytes) -> list[tuple[int, int]]:
    """Byte offsets (start, end) of each word that ``alnum_words`` returns, in the original text."""
    return [m.span() for m in _WORD.finditer(text)]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, _UPPER, _LOWER)


def alnum_word_array(text: Column) -> Column:
    """The words of ``alnum_words`` as a SQL array; a null text has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")
