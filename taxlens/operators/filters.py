"""Row filters of an analysis request.

A filter argument of ``None`` keeps every row; an empty list keeps none.
Date filters compare the stored timestamp with literals, so the bounds reach
the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxlens.functions import capitalise, day_after, normalize_product_code, normalize_tin, to_ts


def _as_list(values) -> list | None:
    if values is None:
        return None
    if isinstance(values, (str, int, float)):
        return [values]
    if isinstance(values, Mapping):
        return list(values.keys())
    return list(values)


def year_bounds(year: str | int) -> tuple[Column, Column]:
    """``[Jan 1, next Jan 1)`` of a calendar year as timestamp literals."""
    y = int(year)
    return to_ts(f"{y:04d}-01-01"), to_ts(f"{y + 1:04d}-01-01")


def filter_year(df: DataFrame, time_col: str, year: str | int | None) -> DataFrame:
    """Keep one calendar year of a fact table."""
    if year is None:
        return df
    lo, hi = year_bounds(year)
    return df.where((F.col(time_col) >= lo) & (F.col(time_col) < hi))


def filter_period(df: DataFrame, time_flags, flag_col: str = "TIME_FLAG") -> DataFrame:
    """Keep feature rows of the given period flags."""
    flags = _as_list(time_flags)
    if flags is None:
        return df
    return df.where(F.col(flag_col).isin([str(f) for f in flags]))


def filter_entities(df: DataFrame, tins, tin_col: str = "tin") -> DataFrame:
    """Keep the taxpayers of a list, a dictionary (its keys) or a one-column DataFrame.

    Listed numbers are normalised like the stored ones. A DataFrame of ids is
    applied as a left-semi join, which never duplicates rows.
    """
    if tins is None:
        return df
    if isinstance(tins, DataFrame):
        ids = tins.select(normalize_tin(tins.columns[0]).alias(tin_col)).where(F.col(tin_col).isNotNull())
        return df.join(ids, tin_col, "left_semi")
    wanted = sorted({_py_tin(t) for t in _as_list(tins)} - {None})
    return df.where(F.col(tin_col).isin(wanted))


# The white space trimmed around ids, as in the column expressions (Java's \s).
_SPACE = " \t\n\x0b\f\r"


def _py_tin(value) -> str | None:
    t = str(value).strip(_SPACE)
    return t.zfill(8) if t.isascii() and t.isdigit() and 1 <= len(t) <= 8 else None


def canonical_codes(codes) -> list[str] | None:
    """Canonical spellings of a code list given as numbers or strings (junk dropped)."""
    from decimal import Decimal, InvalidOperation

    values = _as_list(codes)
    if values is None:
        return None
    out = set()
    for v in values:
        try:
            d = Decimal(str(v).strip(_SPACE))
        except InvalidOperation:
            continue
        if not d.is_finite():
            continue
        text = format(d, "f")
        if "." in text:
            text = text.rstrip("0")
        text = text + "0" if text.endswith(".") else (text if "." in text else text + ".0")
        out.add("0.0" if text == "-0.0" else text)
    return sorted(out)


def filter_product_codes(df: DataFrame, codes, code_col: str = "adg_code",
                         normalized: bool = False) -> DataFrame:
    """Keep rows whose code equals one of ``codes`` as a number (``2710`` matches ``2710.00``)."""
    wanted = canonical_codes(codes)
    if wanted is None:
        return df
    c = F.col(code_col) if normalized else normalize_product_code(code_col)
    return df.where(c.isin(wanted))


def filter_sector(df: DataFrame, sector, sector_col: str = "sector") -> DataFrame:
    """Keep one or more sectors, compared after trimming and capitalising."""
    values = _as_list(sector)
    if values is None:
        return df
    wanted = sorted({str(s).strip().capitalize() for s in values})
    return df.where(capitalise(sector_col).isin(wanted))


def filter_date_range(df: DataFrame, time_col: str, start_date, end_date) -> DataFrame:
    """Keep ``start_date`` 00:00 up to the end of ``end_date`` (the whole end day)."""
    return df.where((F.col(time_col) >= to_ts(start_date)) & (F.col(time_col) < day_after(end_date)))


def in_range(time_col: str, start_date, end_date) -> Column:
    """True when the timestamp lies in ``[start_date, end_date]``, whole end day included."""
    return (F.col(time_col) >= to_ts(start_date)) & (F.col(time_col) < day_after(end_date))


def tag_windows(df: DataFrame, time_col: str, start_date, end_date, time_range) -> DataFrame:
    """Add ``in_baseline`` and ``in_evaluation`` and drop rows in neither window."""
    range_start, range_end = time_range
    return (df.withColumns({
        "in_baseline": in_range(time_col, start_date, end_date),
        "in_evaluation": in_range(time_col, range_start, range_end),
    }).where(F.col("in_baseline") | F.col("in_evaluation")))
