"""Delinquency expressions over one ledger row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def installments_missed(overdue: Column, due: Column) -> Column:
    """``ceil(overdue / due)`` on exact amounts; 0 when either is NULL or due is 0."""
    quotient = F.try_divide(overdue, F.when(due != 0, due))
    return F.coalesce(F.ceil(quotient).try_cast("int"), F.lit(0))


def first_missed_date(snapshot_date: Column, missed: Column) -> Column:
    """Snapshot minus the missed instalments in calendar months; NULL if none missed."""
    return F.when(missed > 0, F.add_months(snapshot_date, -missed))


def days_past_due(snapshot_date: Column, first_missed: Column, overdue: Column) -> Column:
    """Calendar days since the first missed instalment while overdue, else 0.

    Overdue with no missed instalment (due 0) has no first-miss date and so a
    NULL day count.
    """
    return F.when(overdue > 0, F.datediff(snapshot_date, first_missed)).otherwise(F.lit(0))


def default_flag(dpd: Column, threshold: int) -> Column:
    """1 when days past due reach the threshold, else 0 (NULL counts as 0)."""
    return F.when(dpd >= threshold, F.lit(1)).otherwise(F.lit(0))


def label_definition(threshold: int, mob: int) -> str:
    """Tag of a label definition, e.g. ``'30dpd_6mob'``."""
    return f"{threshold}dpd_{mob}mob"
