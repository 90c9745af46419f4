"""Month arithmetic and month spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def first_of_month(value) -> dt.date:
    d = as_date(value)
    return d.replace(day=1)


def add_months(value, n: int) -> dt.date:
    d = as_date(value)
    m = d.year * 12 + (d.month - 1) + n
    return dt.date(m // 12, m % 12 + 1, 1)


def month_list(start, end) -> list[dt.date]:
    """First-of-month dates from start's month through ``end``, inclusive."""
    first, last = first_of_month(start), as_date(end)
    out = []
    while first <= last:
        out.append(first)
        first = add_months(first, 1)
    return out


def month_spine(spark: SparkSession, start, end, name: str = "snapshot_date") -> DataFrame:
    """One row per first-of-month date from start's month up to ``end``; empty if reversed.

    Built with ``sequence`` on the executors; a reversed range gives no rows
    instead of the error ``sequence`` raises.
    """
    lo = F.trunc(F.lit(as_date(start)), "MM")
    hi = F.lit(as_date(end))
    seq = F.when(lo <= hi, F.sequence(lo, hi, F.expr("interval 1 month"))).otherwise(
        F.array().cast("array<date>"))
    return spark.range(1).select(F.explode(seq).alias(name))
