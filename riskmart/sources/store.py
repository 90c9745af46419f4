"""Month-partitioned stores.

Every stored table is partitioned by a month column (``snapshot_date`` unless
stated).  Writing replaces exactly the months a run is responsible for: months
that have rows are replaced through Spark's dynamic partition overwrite, and
months that were requested but came out empty are replaced by an empty
partition, so a rerun never leaves stale rows behind.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV: quotes escaped by doubling, and NULL written as \N so that it stays
# apart from the empty string (which is written as "").
_CSV_OPTIONS = {"header": "true", "escape": '"', "quoteAll": "false", "nullValue": "\\N"}


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any file system that Spark reads."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _save(df: DataFrame, path: str, fmt: str, partitions: list[str]) -> None:
    writer = df.write.mode("overwrite").format(fmt)
    if partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partitions)
    if fmt == "csv":
        writer = writer.options(**_CSV_OPTIONS)
    writer.save(path)


def write_months(df: DataFrame, path: str, months=None, *,
                 partition_col: str = "snapshot_date", fmt: str = "parquet",
                 extra_partitions: tuple[str, ...] = (), whole: bool = False
                 ) -> dict[dt.date, int]:
    """Replace the months of ``df`` and every month listed in ``months`` at ``path``.

    With ``whole`` the run answers for every month in the store.  A stored partition
    that the run answers for and has no rows for (an emptied month, a model that is
    gone) is emptied.  Returns the number of rows written per month of ``months``.

    The frame is computed once, in a single write; rows are first gathered by
    partition, so that the number of files follows the amount of data.
    """
    spark = df.sparkSession
    partitions = [*extra_partitions, partition_col]
    requested = {_as_date(m) for m in (months or [])}

    def stored() -> dict[tuple, tuple[str, int]]:
        """A file name and the row count of each stored partition the run answers for."""
        reader = spark.read.schema(df.schema).format(fmt)
        if fmt == "csv":
            reader = reader.options(**_CSV_OPTIONS).option("multiLine", "true")
        found = reader.load(path)
        if not whole:
            found = found.where(F.col(partition_col).isin(sorted(requested)))
        found = found.groupBy(*partitions).agg(F.min("_metadata.file_path").alias("_file"),
                                               F.count(F.lit(1)).alias("_rows"))
        return {tuple(r[p] for p in partitions): (r["_file"], r["_rows"]) for r in found.collect()}

    before = stored() if (requested or whole) and exists(spark, path) else {}
    _save(df.hint("rebalance", *[F.col(p) for p in partitions]), path, fmt, partitions)
    after = stored() if requested or before else {}

    # File names are never used twice: a partition that kept its file was not written.
    stale = {key for key, (file, _) in after.items() if before.get(key, ("",))[0] == file}
    emptied = [unquote(after[key][0]).rsplit("/", 1)[0] for key in stale]
    counts = dict.fromkeys(requested, 0)
    for key, (_, rows) in after.items():
        if key not in stale and key[-1] in counts:
            counts[key[-1]] += rows
    if not extra_partitions:
        stored_months = {key[-1] for key in after}
        emptied += [f"{path.rstrip('/')}/{partition_col}={m.isoformat()}"
                    for m in sorted(requested - stored_months)]
    if emptied:
        rowless = spark.createDataFrame([], T.StructType([f for f in df.schema.fields
                                                          if f.name not in partitions]))
        for folder in emptied:
            _save(rowless, folder, fmt, [])
    return counts


def read_store(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet") -> DataFrame:
    """Read every month of a store with a declared schema, columns in schema order."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**_CSV_OPTIONS).option("multiLine", "true")
    return reader.load(path).select(*[f.name for f in schema.fields])


def read_months(spark: SparkSession, path: str, schema: T.StructType, first=None,
                last=None, fmt: str = "parquet",
                partition_col: str = "snapshot_date") -> DataFrame:
    """Read the months ``first..last`` (inclusive, either open) of a store.

    The bounds become partition filters, so only those folders are listed and read.
    """
    df = read_store(spark, path, schema, fmt)
    if first is not None:
        df = df.where(F.col(partition_col) >= F.lit(_as_date(first)))
    if last is not None:
        df = df.where(F.col(partition_col) <= F.lit(_as_date(last)))
    return df


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a small, ordered report as one CSV file with a header.

    Used only for report-sized frames (one row per model and month).  The
    frame is sorted by the caller; a single partition keeps that order.
    """
    (df.coalesce(1).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path))


# Reference SQL (DuckDB dialect): a landed month range holds the raw rows of
# those months unchanged.
def landed_rows_sql(table: str, first: str = "2023-01-01", last: str = "2024-12-01") -> str:
    return f"SELECT * FROM {table} WHERE snapshot_date BETWEEN DATE '{first}' AND DATE '{last}'"


BRONZE_LEDGER_LANDING_SQL = landed_rows_sql("loan_ledger")
BRONZE_ATTRIBUTES_LANDING_SQL = landed_rows_sql("applicant_attributes")
BRONZE_FINANCIALS_LANDING_SQL = landed_rows_sql("applicant_financials")
BRONZE_CLICKSTREAM_LANDING_SQL = landed_rows_sql("clickstream")
