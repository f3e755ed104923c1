"""Lenient casts, rounding and text folding as Spark Column expressions.

All helpers build on built-in functions so they stay inside whole-stage
code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-case letters that Unicode builds from a plain letter and marks, and those plain letters.
ACCENTED_UPPER = "".join(c for c in map(chr, range(0x2000)) if c.isupper() and unicodedata.decomposition(c))
PLAIN_UPPER = "".join(unicodedata.normalize("NFD", c)[0] for c in ACCENTED_UPPER)

# White space removed around text values, and the characters a plain decimal may hold.
WHITESPACE = " \t\n\r\f\x0b"
DECIMAL_CHARS = "0123456789.+-"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def lenient_int(c: Column | str) -> Column:
    """Text read as a whole number ignoring surrounding white space, else NULL.

    ``' 3'`` is 3 and ``'07'`` is 7; ``'600.0'``, ``''`` and ``'bus'`` are NULL.
    (Spark's checked cast already trims white space and rejects fractions.)
    """
    return _col(c).try_cast("int")


def lenient_long(c: Column | str) -> Column:
    """As :func:`lenient_int`, as a 64-bit integer."""
    return _col(c).try_cast("bigint")


def only_chars(c: Column, allowed: str) -> Column:
    """True when ``c`` consists of ``allowed`` characters only (a cheap, regex-free test)."""
    return F.translate(c, allowed, "") == ""


def lenient_decimal(c: Column | str) -> Column:
    """Text read as a number with a decimal point (white space ignored), else NULL.

    Only digits, one point and a sign are accepted: a decimal comma, an
    exponent, a type suffix or words such as ``NaN`` give NULL.
    """
    t = _col(c)
    return F.when(only_chars(t, DECIMAL_CHARS + WHITESPACE), t.try_cast("double"))


def service_time_secs(c: Column | str) -> Column:
    """``H:MM:SS`` service time as seconds since the service day's midnight.

    Hours past 24 are kept (``25:30:00`` is 91800).  NULL when any of the
    three parts is missing or is not a whole number.
    """
    parts = F.split(_col(c), ":")
    h, m, s = (lenient_long(F.try_element_at(parts, F.lit(i))) for i in (1, 2, 3))
    return h * 3600 + m * 60 + s


def yyyymmdd_date(c: Column | str) -> Column:
    """Eight-digit ``YYYYMMDD`` text as a date; anything else (or an impossible date) is NULL."""
    t = _col(c)
    return F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def _clear_of_half(c: Column, places: int, exact: Column) -> Column:
    """``exact``, or the nearest step of ``places`` decimals where ``c`` is positive and not near a half.

    There both are the same double, and decimals, which cost far more, are left out.
    """
    steps = c.cast("double") * 10.0**places
    clear = (steps > 0) & (steps < 1e9) & (F.abs(steps - F.floor(steps) - 0.5) > 1e-6)
    return F.when(clear, F.rint(steps) / 10.0**places).otherwise(exact)


def round_half_away(c: Column | str, places: int = 0) -> Column:
    """Round halves away from zero at ``places`` decimals, returning a double.

    The double is first settled to a 9-decimal fixed-point value, so a mean such
    as 201/200 rounds as the decimal 1.005 it stands for, and a sum of fractions
    that is mathematically a half (1/3 + 1/6) rounds the same way whatever order
    the floating-point additions ran in.
    """
    c = _col(c)
    return _clear_of_half(c, places, F.round(c.cast("decimal(38,9)"), places).cast("double"))


def round_half_even(c: Column | str, places: int = 0) -> Column:
    """Round halves to even at ``places`` decimals (banker's rounding), as a double."""
    c = _col(c)
    return _clear_of_half(c, places, F.bround(c.cast("decimal(38,9)"), places).cast("double"))


def fold_text(c: Column | str) -> Column:
    """Upper-case, drop accents (precomposed or combining) and trim."""
    up = F.upper(_col(c))
    plain = F.translate(up, ACCENTED_UPPER, PLAIN_UPPER)
    return strip_space(F.regexp_replace(plain, r"\p{M}", ""))


def date_key(c: Column | str) -> Column:
    """A date as ``YYYY-MM-DD`` text, for surrogate keys."""
    return F.date_format(_col(c), "yyyy-MM-dd")
