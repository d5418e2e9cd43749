"""Typing rules for delivered text.

Each rule is a native Spark expression (regular expressions, ``try_to_date``, ``try_cast``), so
it stays inside whole-stage code generation and gives the same answer with ANSI mode on or off:
nothing here raises on bad input, it returns null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date, ignoring outer white space: yyyy, yyyy-M or yyyy-M-d (one or two digit parts),
# optionally followed by a space or 'T' and a time of day, with an optional zone.
LENIENT_DATE_PATTERN = (
    r"\A([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?"
    r"(?:[ T](?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:[.][0-9]+)?)?"
    r" ?(?:Z|UTC|[+-][0-9]{2}(?::?[0-9]{2})?)?)?\z"
)

# Outer white space that the lenient date rule ignores: space, tab, line feed, carriage
# return, form feed and vertical tab.
OUTER_WHITESPACE = " \t\n\r\f\x0b"

# A whole number with an optional sign and fraction, or a fraction alone, between optional
# outer spaces. Values are truncated toward zero.
LENIENT_INT_PATTERN = r"\A *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *\z"

# Exactly two-digit day, two-digit month and four-digit year joined by '-'.
DAY_FIRST_DATE_PATTERN = r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z"

# A parenthesised group, shortest match, with the white space before it.
PARENTHETICAL_WITH_SPACE_PATTERN = r"\s*\(.*?\)"

# The text inside the first parenthesised group, shortest match.
PARENTHETICAL_CONTENT_PATTERN = r"\((.*?)\)"

# Version label for product names that carry none.
SINGLE_VERSION = "single version"

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove outer U+0020 spaces only; tabs and no-break spaces stay."""
    return F.btrim(_col(c), F.lit(" "))


def lenient_date(c: Column | str) -> Column:
    """Read a date written as yyyy, yyyy-M or yyyy-M-d, with an optional time after it.

    Outer white space is ignored. A missing month or day means the first one. Anything else,
    including impossible calendar dates, gives null. One regular expression checks the shape;
    Spark's own string-to-date cast, which reads exactly these forms, gives the value.
    """
    text = F.btrim(_col(c), F.lit(OUTER_WHITESPACE))
    date_part = F.substring_index(F.substring_index(text, " ", 1), "T", 1)
    return F.when(text.rlike(LENIENT_DATE_PATTERN), date_part.try_cast("date"))


def day_first_date(c: Column | str) -> Column:
    """Read a strict dd-MM-yyyy date; any other shape or an impossible date gives null."""
    col = _col(c)
    return F.when(col.rlike(DAY_FIRST_DATE_PATTERN), F.try_to_date(col, "dd-MM-yyyy"))


def lenient_int(c: Column | str) -> Column:
    """Read a whole number, truncating any fraction toward zero.

    Accepts an optional sign and digits with an optional fraction, or a fraction alone, between
    optional outer spaces. Anything else, or a value beyond 32 bits, gives null. One regular
    expression checks the shape; the digits before the point are the value.
    """
    col = _col(c)
    whole = F.substring_index(F.btrim(col, F.lit(" ")), ".", 1)
    value = F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("bigint"))
    return F.when(
        col.rlike(LENIENT_INT_PATTERN) & value.between(_INT_MIN, _INT_MAX), value.cast("int")
    )


def strip_parenthetical(c: Column | str) -> Column:
    """Drop every shortest ``(...)`` group together with the white space before it."""
    return F.regexp_replace(_col(c), PARENTHETICAL_WITH_SPACE_PATTERN, "")


def extract_parenthetical(c: Column | str) -> Column:
    """Text inside the first shortest ``(...)`` group; empty when there is none."""
    return F.regexp_extract(_col(c), PARENTHETICAL_CONTENT_PATTERN, 1)


def default_if_blank(c: Column | str, default: str = SINGLE_VERSION) -> Column:
    """Replace null or the empty string by a default; a lone space is kept."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(default))


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / 86_400_000_000).cast("int"))


def month_label(c: Column | str) -> Column:
    """The yyyy-MM label of a date."""
    return F.date_format(_col(c), "yyyy-MM")
