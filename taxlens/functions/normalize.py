"""Normalisation and derivation expressions.

All of these are built from Spark's own functions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, the end of the text: Java's $ also matches before a
# final line terminator (including U+0085), which would let '0\x85' pass.
# Characters that count as white space at either end, the same as Java's \s.
_SPACE = " \t\n\x0b\f\r"
# A taxpayer number is 1 to 8 ASCII digits once trimmed.
_TIN_PATTERN = r"^\s*[0-9]{1,8}\s*\z"
# A product code is a plain decimal number: optional sign, digits, optional fraction.
_NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"
TIN_WIDTH = 8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Strip leading and trailing white space of any kind."""
    return F.btrim(_col(c), F.lit(_SPACE))


def is_valid_tin(c: Column | str) -> Column:
    """True when the trimmed text is 1 to 8 ASCII digits; NULL input gives NULL."""
    return _col(c).rlike(_TIN_PATTERN)


def normalize_tin(c: Column | str) -> Column:
    """Canonical 8-digit taxpayer number, or NULL when the input is not one.

    ``'7'``, ``' 00000007 '`` and ``'00000007'`` all give ``'00000007'``;
    empty text, other characters or more than 8 digits give NULL.
    """
    return F.when(is_valid_tin(c), F.lpad(clean_text(c), TIN_WIDTH, "0"))


def is_number_text(c: Column | str) -> Column:
    """True when the trimmed text reads as a plain decimal number."""
    return _col(c).rlike(_NUMBER_PATTERN)


def normalize_product_code(c: Column | str) -> Column:
    """Canonical product code: the number written without trailing zeros, one decimal at least.

    ``2710``, ``2710.00`` and ``' 2710.0'`` give ``'2710.0'``; ``56.10`` gives
    ``'56.1'``. Text that is not a number (``'n/a'``, ``'27 10'``) gives NULL.
    Codes are compared as numbers, so a leading zero is not kept.
    """
    t = clean_text(c)
    # Worked out on the text, so that codes of any length stay exact, and by
    # trimming zeros, as patterns would take most of the time of a job over all lines.
    digits = F.translate(t, "+-", "")
    bare = F.btrim(F.when(digits.contains("."), digits).otherwise(F.concat(digits, F.lit("."))), F.lit("0"))
    canonical = F.concat(F.when(t.startswith("-") & (bare != "."), "-").otherwise(""), F.when(bare.startswith("."), "0").otherwise(""),
                         bare, F.when(bare.endswith("."), "0").otherwise(""))
    return F.when(is_number_text(c), canonical)


def capitalise(c: Column | str) -> Column:
    """Trimmed text with an upper-case first letter and the rest lower case."""
    t = clean_text(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def to_ts(day: str | _dt.date) -> Column:
    """A ``timestamp_ntz`` literal at midnight of the given ISO day."""
    d = _dt.date.fromisoformat(day) if isinstance(day, str) else day
    return F.lit(_dt.datetime(d.year, d.month, d.day))


def day_after(day: str | _dt.date) -> Column:
    """Midnight after the given day: the exclusive upper bound of a whole end day."""
    d = _dt.date.fromisoformat(day) if isinstance(day, str) else day
    return to_ts(d + _dt.timedelta(days=1))


def time_bucket(c: Column | str, grain: str = "hour") -> Column:
    """Truncate a wall-clock timestamp to ``hour``, ``day``, ``week`` (Monday) or ``month``."""
    if grain not in ("hour", "day", "week", "month", "quarter", "year"):
        raise ValueError(f"unknown grain {grain!r}")
    c = _col(c)
    if grain in ("hour", "day"):
        day = c.cast("date").cast("timestamp_ntz")
        return day + F.make_dt_interval(hours=F.hour(c)) if grain == "hour" else day
    return F.trunc(c.cast("date"), grain).cast("timestamp_ntz")


def year_flag(c: Column | str) -> Column:
    """The four-digit year of a date or timestamp, as text."""
    return F.year(_col(c)).cast("string")


def time_flag(c: Column | str, grain: str = "year") -> Column:
    """Period label of a date or timestamp: ``2023``, ``2023-Q1`` or ``2023-01``."""
    c = _col(c)
    if grain == "year":
        return year_flag(c)
    if grain == "quarter":
        return F.concat(year_flag(c), F.lit("-Q"), F.quarter(c).cast("string"))
    if grain == "month":
        return F.date_format(c, "yyyy-MM")
    raise ValueError(f"unknown grain {grain!r}")


def productivity(revenue: Column | str, employees: Column | str) -> Column:
    """Revenue per employee as a double; NULL when the headcount is 0 or NULL."""
    r, e = _col(revenue).cast("double"), _col(employees).cast("double")
    return F.when(e != 0, r / e)


def profitability(revenue: Column | str, cost: Column | str) -> Column:
    """Profit margin ``(revenue - cost) / revenue``; NULL when revenue is 0 or NULL."""
    r, k = _col(revenue), _col(cost)
    return F.when(r != 0, (r - k).cast("double") / r.cast("double"))
