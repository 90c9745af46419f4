"""Current-state ledger: merge batches so each loan and month keeps its latest version.

Merging is idempotent and order-free because the result per key is the row
with the greatest ``ingested_at`` of everything seen, and rows sharing key
and ``ingested_at`` are identical.  Only the months a batch touches are
read and rewritten (the batch's months prune the target's partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.operators.common import checkpointed, latest_version
from riskmart.schemas import LOAN_LEDGER
from riskmart.sources.store import exists

KEYS = ["loan_id", "snapshot_date"]


def merge_latest(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Merge ``batch`` into the month-partitioned table at ``target``.

    The merged months are materialised in the checkpoint folder before they
    are written back, so the target is never read and overwritten by the
    same job; Spark's dynamic partition overwrite then swaps in exactly
    those months.  Older versions never replace newer ones.
    """
    cols = [f.name for f in LOAN_LEDGER.fields]
    incoming = batch.select(*cols)
    if exists(spark, target):
        months = [r[0] for r in incoming.select("snapshot_date").distinct().collect()]
        current = (spark.read.schema(LOAN_LEDGER).parquet(target).select(*cols)
                   .where(F.col("snapshot_date").isin([m for m in months if m is not None])
                          | (F.col("snapshot_date").isNull() & F.lit(None in months))))
        incoming = incoming.unionByName(current)
    merged = checkpointed(latest_version(incoming, KEYS, "ingested_at"))
    (merged.hint("rebalance", F.col("snapshot_date")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(target))


def read_current(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(LOAN_LEDGER).parquet(target).select(*[f.name for f in LOAN_LEDGER.fields])


# Reference SQL (DuckDB dialect): the current state is the latest landed
# version of each loan and month.
LEDGER_UPSERT_SQL = """SELECT * FROM loan_ledger
QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY ingested_at DESC) = 1"""
