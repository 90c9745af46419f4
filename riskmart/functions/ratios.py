"""Derived applicant features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def guarded_ratio(num: Column, den: Column) -> Column:
    """``num / den`` when the denominator is above 0, else NULL."""
    return F.when(den > 0, num / den)


def loans_per_credit_year(loans: Column, history_months: Column) -> Column:
    """Loans per year of credit history, the history floored at half a year.

    ``greatest`` skips NULLs, so an unknown history divides by 0.5.
    """
    return loans / F.greatest(history_months / F.lit(12.0), F.lit(0.5))
