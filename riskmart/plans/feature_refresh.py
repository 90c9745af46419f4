"""Bring a lasting feature store up to date after applicant or clickstream rows arrive late.

A late clickstream row changes the features of every later application of its customer, and
no others.  A refresh traces the arriving rows to those applications, computes them again from
the histories of their customers, and rewrites only the application months they lie in.

The store holds the landed sources, the silver tables and the feature store, by month.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.operators import gold, silver
from riskmart.operators.common import checkpointed
from riskmart.operators.gold import feature_store_cte
from riskmart.schemas import FEATURE_STORE_COLUMNS
from riskmart.sources.store import read_store, write_months

#: Source, silver table, and how one becomes the other.
CLEANED = {"applicant_attributes": ("silver_attributes", silver.silver_attributes),
           "applicant_financials": ("silver_financials", silver.silver_financials),
           "clickstream": ("silver_clickstream", silver.silver_clickstream)}
SOURCES = tuple(CLEANED)
KEYS = ["customer_id", "snapshot_date"]


def build(spark: SparkSession, sources: dict[str, DataFrame], root: str) -> None:
    """Build all tables at ``root`` from raw rows, in place of what is there."""
    for source, (name, clean) in CLEANED.items():
        write_months(sources[source], f"{root}/{source}", whole=True)
        write_months(clean(sources[source]), f"{root}/{name}", whole=True)
    tables = [spark.read.parquet(f"{root}/{name}") for name, _ in CLEANED.values()]
    write_months(gold.feature_store(*tables), f"{root}/feature_store", whole=True)
    spark.range(1).write.mode("overwrite").parquet(f"{root}/_built")


def _land(spark: SparkSession, arriving: DataFrame, source: str, root: str) -> None:
    """Add rows to a landed source and clean the months they belong to again."""
    months = [r["snapshot_date"] for r in arriving.select("snapshot_date").distinct().collect()]
    if months:
        landed = read_store(spark, f"{root}/{source}", arriving.schema).where(F.col("snapshot_date").isin(months))
        rows = checkpointed(landed.unionByName(arriving.exceptAll(landed)))
        name, clean = CLEANED[source]
        write_months(rows, f"{root}/{source}", months)
        write_months(clean(rows), f"{root}/{name}", months)


def refresh(spark: SparkSession, arriving: dict[str, DataFrame], root: str) -> DataFrame:
    """Add ``arriving`` raw rows per source to the store; returns the features of all affected applications.

    Affected are the applications of a month and customer with arriving applicant rows, and those of customers
    with arriving clickstream rows from that month on.  Rows that were landed before are not
    landed again, and features are written last, so a refresh can be repeated, or
    run again after a stop.
    """
    for source in SOURCES:
        _land(spark, arriving[source], source, root)
    attributes, financials, clicks = (spark.read.parquet(f"{root}/{name}") for name, _ in CLEANED.values())
    since = (arriving["clickstream"].groupBy("customer_id").agg(F.min("snapshot_date").alias("since")))
    later = attributes.join(since, "customer_id").where(F.col("snapshot_date") >= F.col("since")).select(*KEYS)
    direct = arriving["applicant_attributes"].select(*KEYS).unionByName(arriving["applicant_financials"].select(*KEYS))
    affected = checkpointed(later.unionByName(attributes.join(direct, KEYS, "left_semi").select(*KEYS)).distinct())
    months = [r["snapshot_date"] for r in affected.select("snapshot_date").distinct().collect()]

    customers = affected.select("customer_id").distinct()
    fresh = checkpointed(gold.feature_store(
        attributes.join(affected, KEYS, "left_semi"), financials.where(F.col("snapshot_date").isin(months)),
        clicks.join(customers, "customer_id", "left_semi")))
    if months:
        stored = read_store(spark, f"{root}/feature_store", fresh.schema).where(F.col("snapshot_date").isin(months))
        others = checkpointed(stored.join(affected, KEYS, "left_anti").select(*FEATURE_STORE_COLUMNS))
        write_months(reduce(DataFrame.unionByName, [others, fresh]), f"{root}/feature_store", months)
    return fresh


# Reference SQL (DuckDB dialect): the feature-store rows that a missed March 2024 can change.
LATE_FEATURE_REFRESH_SQL = f"""WITH {feature_store_cte()}
SELECT {", ".join(FEATURE_STORE_COLUMNS)} FROM feature_store
WHERE snapshot_date = DATE '2024-03-01' OR (snapshot_date > DATE '2024-03-01' AND customer_id IN
  (SELECT customer_id FROM clickstream WHERE snapshot_date = DATE '2024-03-01'))"""
