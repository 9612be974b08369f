"""Decimal parsing. Sign and finiteness are checked on the raw string, before any rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adweir.functions.text import matches_fully
from adweir.schemas import MONEY_TYPE

_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_NON_FINITE_PATTERN = r"(?i)[+-]?(?:s?nan|inf|infinity)"


def zero_money() -> Column:
    """Return a zero literal of ``MONEY_TYPE``."""
    return F.lit(0).cast(MONEY_TYPE)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(amount, zero_money())


def is_numeric(text: Column) -> Column:
    """Return true for a finite decimal string of any size, with or without an exponent."""
    return matches_fully(text, _NUMBER_PATTERN)


def is_not_finite(text: Column) -> Column:
    """Return true for the common spellings of NaN and infinity."""
    return matches_fully(text, _NON_FINITE_PATTERN)


def is_negative(text: Column) -> Column:
    """Return true if the numeric string is below 0, even if it would round to 0."""
    return text.rlike(r"\A-[0.]*+[1-9]")


def parse_money(text: Column) -> Column:
    """Parse an amount, rounding half up to six places; null if non-numeric or on overflow.

    Near-zero values skip the decimal cast, which would expand an exponent such as 1e-999999999.
    """
    is_near_zero = F.abs(text.try_cast("double")) < 1e-7
    return F.when(
        is_numeric(text),
        F.when(is_near_zero, zero_money()).otherwise(text.try_cast(MONEY_TYPE)),
    )
