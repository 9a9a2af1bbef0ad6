"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def latin1(col) -> Column:
    """Read Latin-1 bytes as text: every byte becomes the character with that
    code point (0xF6 is 'ö'), so the length in characters equals the length in
    bytes. A column that holds text already stays as it is, so nothing is
    decoded twice; the type is known when Spark plans the query, which leaves
    one of the two ways."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.typeof(c) == "binary", F.decode(c.cast("binary"), "ISO-8859-1")).otherwise(c.cast("string"))


def is_blank(col) -> Column:
    """True for null, empty or white-space-only text, Unicode spaces included."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (F.regexp_replace(c, r"(?U)\s", "") == F.lit(""))


def contains_ignore_case(col, text: str) -> Column:
    """True when ``text`` occurs anywhere in the column, ignoring case.
    A null column gives null, which every filter treats as false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c).contains(text.lower())


def percent_encode(col) -> Column:
    """Percent-encode text for a URL path segment.

    Every UTF-8 byte other than the unreserved characters A-Z, a-z, 0-9, '-',
    '.', '_' and '~' becomes '%' and two upper-case hex digits. Spark's
    ``url_encode`` follows HTML form encoding instead, which writes a space as
    '+', leaves '*' alone and encodes '~'; the three replacements turn its
    output into the path form. A '+' in that output can only stand for a
    space, because a literal '+' is already written as '%2B'.
    """
    c = F.col(col) if isinstance(col, str) else col
    encoded = F.url_encode(c)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))
