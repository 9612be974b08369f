"""Whitespace handling. Spark's built-in ``trim`` only removes U+0020."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# U+3000 is the highest whitespace code point.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return true for null, empty or whitespace-only text. A non-breaking space is not blank.

    As a fast path, text that starts with a visible ASCII character skips the regex.
    """
    return text.isNull() | ~(text.between("!", "~") | text.rlike(r"\P{javaWhitespace}"))


def matches_fully(text: Column, pattern: str) -> Column:
    """Return true if the entire string matches the regex."""
    return text.rlike(rf"\A(?:{pattern})\z")
