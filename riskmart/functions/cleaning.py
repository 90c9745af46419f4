"""Cleaning expressions for dirty text, placeholders and impossible values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number, optionally negative, once underscores are removed.
WHOLE_NUMBER = r"^-?[0-9]+$"
# A plain decimal number: optional minus, digits, optional fraction.
PLAIN_NUMBER = r"^-?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_underscores(c) -> Column:
    """Remove every underscore (``'__10000__'`` -> ``'10000'``)."""
    return F.regexp_replace(_col(c), "_", "")


def parse_whole_number(c) -> Column:
    """Underscores removed, a whole number (optional minus) as int; anything else NULL."""
    s = strip_underscores(c)
    return F.when(s.rlike(WHOLE_NUMBER), s.try_cast("int"))


def parse_number(c) -> Column:
    """Underscores removed, a plain decimal number as double; empty or other text NULL.

    Only plain digits with an optional fraction count, so text such as
    ``'NaN'`` or ``'1e5'`` is not a number here.
    """
    s = strip_underscores(c)
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def parse_int(c) -> Column:
    """A count written as text: a plain number, fraction truncated, as int."""
    return parse_number(c).try_cast("int")


def within(c, lo=None, hi=None, lo_inclusive: bool = True, hi_inclusive: bool = True) -> Column:
    """Keep a value inside its bounds, NULL otherwise (the row is kept)."""
    c = _col(c)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((c >= lo) if lo_inclusive else (c > lo))
    if hi is not None:
        cond = cond & ((c <= hi) if hi_inclusive else (c < hi))
    return F.when(cond, c)


def null_placeholder(c, token: str) -> Column:
    """NULL a junk token such as ``'_______'``; other text is kept as is."""
    return F.nullif(_col(c), F.lit(token))


def credit_history_months(c) -> Column:
    """``'10 Years and 9 Months'`` -> 129; a missing part counts 0; NULL stays NULL."""
    c = _col(c)
    years = F.regexp_extract(c, r"([0-9]+)\s*Year", 1).try_cast("int")
    months = F.regexp_extract(c, r"([0-9]+)\s*Month", 1).try_cast("int")
    return F.when(c.isNotNull(), F.coalesce(years, F.lit(0)) * 12 + F.coalesce(months, F.lit(0)))


def count_list_items(c) -> Column:
    """Items of a comma separated list: commas + 1; NULL gives 0."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(0)).otherwise(
        (F.length(c) - F.length(F.regexp_replace(c, ",", "")) + 1).cast("int"))
