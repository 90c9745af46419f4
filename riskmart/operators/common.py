"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.functions.dates import as_date
from riskmart.session import ensure_checkpoint_dir


def keep_months(df: DataFrame, first=None, last=None, col: str = "snapshot_date") -> DataFrame:
    """Rows whose month lies in ``first..last`` (inclusive; either bound may be open)."""
    if first is not None:
        df = df.where(F.col(col) >= F.lit(as_date(first)))
    if last is not None:
        df = df.where(F.col(col) <= F.lit(as_date(last)))
    return df


def latest_version(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    A top-1 ``row_number`` lets Spark keep only each key's best row before
    the shuffle (window group limit), so repeated versions cost little.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last())
    return (df.withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1).drop("_version_rank"))


def stack_columns(df: DataFrame, keys: list[str], columns: list[str],
                  name_col: str = "column_name", value_col: str = "value",
                  value_type: str = "double") -> DataFrame:
    """Unpivot ``columns`` into (name, value) rows next to ``keys``."""
    casted = df.select(*keys, *[F.col(c).cast(value_type).alias(c) for c in columns])
    return casted.unpivot(keys, columns, name_col, value_col)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used for small per-group tables (edges, totals) that a plan reads several
    times, and for de-duplicated inputs that several reports share: the
    upstream plan runs once and a lost executor does not recompute it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def enforce_schema(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the listed columns (a value that does not fit becomes NULL); others pass through.

    ``try_cast`` keeps one bad value from failing a whole job under ANSI mode.
    """
    return df.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c)
                       for c in df.columns])
