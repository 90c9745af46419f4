"""Bring a lasting ledger store up to date after late and restated rows arrive.

The store holds the landed ledger, the silver loans and the labels, each partitioned by
month.  A refresh reads and rewrites only the months that receive rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.operators.common import checkpointed
from riskmart.operators.gold import label_store, label_store_cte
from riskmart.operators.silver import silver_loans
from riskmart.schemas import LOAN_LEDGER
from riskmart.sources.store import exists, read_store, write_months


def is_built(spark: SparkSession, root: str) -> bool:
    """Whether ``build`` has finished at ``root``: it marks a finished store."""
    return exists(spark, f"{root}/_built/_SUCCESS")


def build(spark: SparkSession, ledger: DataFrame, root: str) -> None:
    """Build the three tables at ``root`` from raw ledger rows, in place of what is there."""
    loans = silver_loans(ledger)
    write_months(ledger, f"{root}/loan_ledger", whole=True)
    write_months(loans, f"{root}/silver_loans", whole=True)
    write_months(label_store(read_store(spark, f"{root}/silver_loans", loans.schema)),
                 f"{root}/label_store", whole=True)
    spark.range(1).write.mode("overwrite").parquet(f"{root}/_built")


def refresh(spark: SparkSession, arriving: DataFrame, root: str) -> DataFrame:
    """Add ``arriving`` ledger rows to the store and report on each month that receives rows.

    Counts the arriving rows, the month's loans and labels afterwards, and the loans whose
    label changed, appeared or went.  Rows that the store has landed already are not landed
    again, so a refresh can be repeated, or run again after a stop.  The labels are
    written last, so that a stopped run does not hide which of them changed.
    """
    received = checkpointed(arriving.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n_new_rows")))
    months = sorted(r["snapshot_date"] for r in received.collect())
    touched = F.col("snapshot_date").isin(months)

    landed = read_store(spark, f"{root}/loan_ledger", LOAN_LEDGER).where(touched)
    ledger = checkpointed(landed.unionByName(arriving.exceptAll(landed)))
    write_months(ledger, f"{root}/loan_ledger", months)
    loans = silver_loans(ledger)
    write_months(loans, f"{root}/silver_loans", months)

    loans = read_store(spark, f"{root}/silver_loans", loans.schema).where(touched)
    labels = checkpointed(label_store(loans))
    before = read_store(spark, f"{root}/label_store", labels.schema).where(touched)
    keys = ["snapshot_date", "loan_id"]
    versions = before.select(*keys, F.struct("label").alias("old"), F.lit(None).alias("new")).unionByName(
        labels.select(*keys, F.lit(None).alias("old"), F.struct("label").alias("new")))
    label_counts = (versions.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
                    .groupBy("snapshot_date").agg(
                        F.count("new").alias("n_labels"),
                        F.count_if(~F.col("old").eqNullSafe(F.col("new"))).alias("n_labels_changed")))
    loan_counts = loans.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n_loans"))
    report = checkpointed(
        received.join(loan_counts, "snapshot_date", "left").join(label_counts, "snapshot_date", "left")
        .select("snapshot_date", "n_new_rows", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                                 for c in ("n_loans", "n_labels", "n_labels_changed")]))
    write_months(labels, f"{root}/label_store", months)
    return report


# Reference SQL (DuckDB dialect): the labels of two whole builds, compared.
_EARLY = "ingested_at < TIMESTAMPTZ '2024-10-01 00:00:00+00'"
LATE_DATA_REFRESH_SQL = f"""WITH {label_store_cte()},
early_labels AS (
  WITH early AS (SELECT * FROM loan_ledger WHERE {_EARLY}),
  {label_store_cte().replace("FROM loan_ledger", "FROM early").replace("silver_loans", "early_loans")
   .replace("label_store", "labels")}
  SELECT * FROM labels
),
changed AS (
  SELECT COALESCE(a.snapshot_date, b.snapshot_date) AS snapshot_date, count(*) AS n
  FROM early_labels a FULL JOIN label_store b ON a.loan_id = b.loan_id AND a.snapshot_date = b.snapshot_date
  WHERE a.loan_id IS NULL OR b.loan_id IS NULL OR a.label <> b.label GROUP BY 1
)
SELECT r.snapshot_date, r.n AS n_new_rows,
       (SELECT count(*) FROM silver_loans s WHERE s.snapshot_date = r.snapshot_date) AS n_loans,
       (SELECT count(*) FROM label_store s WHERE s.snapshot_date = r.snapshot_date) AS n_labels,
       COALESCE(c.n, 0) AS n_labels_changed
FROM (SELECT snapshot_date, count(*) AS n FROM loan_ledger WHERE NOT {_EARLY} GROUP BY 1) r
LEFT JOIN changed c USING (snapshot_date)"""
