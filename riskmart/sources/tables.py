"""Read raw source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmart.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir``; known tables get their declared schema."""
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV with a header and a declared schema.

    Quotes are escaped by doubling (``escape='"'``), so text holding commas or
    double quotes reads back intact.  An empty field is NULL and a quoted empty field
    is empty text: Spark tells them apart only if the null value is no empty text.
    """
    return (spark.read.schema(schema).option("header", True).option("escape", '"').option("nullValue", "\0")
            .option("multiLine", True).csv(path))
