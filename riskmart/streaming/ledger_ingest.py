"""Ingest ledger files as a stream into an append-only landed table.

The stream reads parquet files with the declared ledger schema, in whatever
order and batch sizes they arrive, drops exact re-deliveries across batches
and appends to a table partitioned by snapshot month.  Exactly-once results
across stops and restarts come from Structured Streaming itself: the file
source and the dedup state are recorded in the checkpoint, and the file
sink commits each batch in its own log, so a replayed batch is never
written twice.

Re-deliveries are recognised by (loan_id, snapshot_date, ingested_at): rows
equal in those are copies of one landed row, so the dedup state holds three
columns per row rather than twelve.  A restatement (same loan and month,
new ``ingested_at``) is a different row and is kept.  For large state use
the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmart.schemas import LOAN_LEDGER

ROW_IDENTITY = ["loan_id", "snapshot_date", "ingested_at"]


def ledger_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    reader = spark.readStream.schema(LOAN_LEDGER)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
           max_files_per_trigger: int | None = None) -> None:
    """Process every file available under ``source`` now, then stop.

    Rerunning with the same ``checkpoint`` continues where the last run
    stopped: files already processed are skipped and rows already landed
    are dropped as re-deliveries.
    """
    stream = ledger_stream(spark, source, max_files_per_trigger).dropDuplicates(ROW_IDENTITY)
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).partitionBy("snapshot_date")
             .trigger(availableNow=True).start(target))
    query.awaitTermination()


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    """The landed table (only committed files, through the sink's log)."""
    return spark.read.schema(LOAN_LEDGER).parquet(target).select(
        *[f.name for f in LOAN_LEDGER.fields])


# Reference SQL (DuckDB dialect): once drained, the landed table holds each
# distinct ledger row once.
LEDGER_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM loan_ledger"
