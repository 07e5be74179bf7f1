"""Text cleaning and typed parsing of quote fields, as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteflow.schema import MISSING, MONEY_TYPE, PERCENT_TYPE, PRICE_TYPE

# Unicode white space (Java's (?U)\s) plus the four separator controls Python also treats as space.
_WS = r"[\s\x1c-\x1f]"
_SPACES = "\t\n\x0b\f\r \x1c\x1d\x1e\x1f\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
_BLANK = rf"(?U)^{_WS}*$"
_PADDED = rf"(?U)^{_WS}|{_WS}$"


def scrub(c: Column) -> Column:
    """Replace every character outside ASCII letters, digits and space with one space.

    Lossy by design (``$1.99T`` becomes `` 1 99T``); kept for compatibility with the lake format.
    """
    return F.regexp_replace(c, "[^a-zA-Z0-9 ]", " ")


def trim_ws(c: Column) -> Column:
    """Trim Unicode white space from both ends."""
    return F.trim(c, F.lit(_SPACES))


def is_blank(c: Column) -> Column:
    """True for a non-NULL value that is empty or only white space."""
    return c.isNotNull() & c.rlike(_BLANK)


def is_padded(c: Column) -> Column:
    """True for a non-blank value that starts or ends with white space."""
    return c.isNotNull() & ~c.rlike(_BLANK) & c.rlike(_PADDED)


def rank_from_trimmed(t: Column) -> Column:
    """Integer rank of already trimmed text: only digits, else NULL."""
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def parse_rank(c: Column) -> Column:
    """Integer rank when the trimmed text is only digits, else NULL."""
    return rank_from_trimmed(trim_ws(c))


def money_digits(c: Column) -> Column:
    """Trimmed money text without one leading '$', the spaces after it, and all commas."""
    t = trim_ws(c)
    t = F.when(t.startswith("$"), F.ltrim(F.substr(t, F.lit(2)))).otherwise(t)
    return F.replace(t, F.lit(","), F.lit(""))


_money_digits = money_digits


_DIGITS = r"^(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_NUMBER = rf"{_DIGITS}$"


def money_from_digits(t: Column, dtype=MONEY_TYPE) -> Column:
    """Decimal of money text already reduced by :func:`money_digits`; no suffix allowed."""
    return F.when(t.rlike(_NUMBER), t.try_cast(dtype))


def parse_money(c: Column, dtype=MONEY_TYPE) -> Column:
    """Exact decimal of a money text such as ``$13,879,561,515``; NULL unless digits with at most
    one decimal point remain.  No suffix is allowed."""
    return money_from_digits(money_digits(c), dtype)


def parse_price(c: Column) -> Column:
    """Price as ``decimal(38,12)``."""
    return parse_money(c, PRICE_TYPE)


def parse_market_cap(c: Column) -> Column:
    """Market cap as ``decimal(38,2)``; a trailing K, M, B or T multiplies by 10^3 .. 10^12.

    The suffix is rewritten as a decimal exponent before the cast, so no multiplication (and no
    loss of scale) happens.
    """
    return cap_from_digits(money_digits(c))


def cap_from_digits(t: Column) -> Column:
    """Market cap of money text already reduced by :func:`money_digits`."""
    written = t
    for suffix, exponent in (("K", "E3"), ("M", "E6"), ("B", "E9"), ("T", "E12")):
        written = F.replace(written, F.lit(suffix), F.lit(exponent))
    return F.when(t.rlike(rf"{_DIGITS}(?:[KMBT]\z|$)"), written.try_cast(MONEY_TYPE))


def parse_percent(c: Column) -> Column:
    """Signed percent change as ``decimal(12,4)``, rounded half up; NULL for anything else."""
    return percent_from_trimmed(trim_ws(c))


def percent_from_trimmed(t: Column) -> Column:
    """Percent change of already trimmed text."""
    return F.when(t.rlike(r"^[+-]?(?=\.?[0-9])[0-9]*\.?[0-9]*$"), t.try_cast(PERCENT_TYPE))


def is_missing(c: Column) -> Column:
    """True when the crawler marked the field as missing."""
    return c == F.lit(MISSING)
