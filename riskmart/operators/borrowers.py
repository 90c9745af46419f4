"""How applicants repaid their earlier loans, as far as the ledger showed it at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.operators.silver import silver_attributes_cte, typed_loans


def known_loans(ledger: DataFrame) -> DataFrame:
    """All versions of the ledger's rows, cleaned, with the months in which each one held.

    A version holds from the month in which it landed until the month in which the next
    version of the same loan and month did.  So one pass over the ledger tells what was
    known in every month.
    """
    versions = Window.partitionBy("loan_id", "snapshot_date").orderBy("ingested_at")
    held = ledger.withColumn("known_from", F.trunc("ingested_at", "MM")).withColumn(
        "known_until", F.lead("known_from").over(versions))
    # of versions that landed in one month, and of copies, only the last one ever held
    return typed_loans(held.where("known_until IS NULL OR known_from < known_until"), "known_from", "known_until")


def repeat_borrower_history(applications: DataFrame, ledger: DataFrame) -> DataFrame:
    """Repayment of each application's earlier loans, without knowledge of later corrections.

    An application joins the ledger versions that held in its month.  Applications without earlier loans stay, with zeros and no ``max_dpd``.
    """
    loans = known_loans(ledger).select(
        "customer_id", "loan_id", "loan_start_date", F.col("snapshot_date").alias("observed"), "balance", "dpd",
        "known_from", "known_until")
    keys = ["customer_id", "snapshot_date"]
    applied = applications.select(*keys).distinct()
    month = F.trunc("snapshot_date", "MM")
    earlier = loans.join(applied, "customer_id").where(
        (F.col("observed") <= F.col("snapshot_date")) & (F.col("loan_start_date") < F.col("snapshot_date"))
        & (F.col("known_from") <= month) & (F.col("known_until").isNull() | (F.col("known_until") > month)))
    now = F.col("observed") == F.col("snapshot_date")
    # few rows are left here; dealing them anew lets Spark split a customer with very many loans in the join
    history = earlier.repartition(*keys).groupBy(*keys).agg(
        F.count_distinct("loan_id").alias("n_prior_loans"),
        F.count_if(now & (F.col("balance") > 0)).alias("n_running"),
        F.sum(F.when(now, F.col("balance"))).alias("running_balance"),
        F.count_if(F.col("dpd") >= 30).alias("n_months_30dpd"),
        F.max("dpd").alias("max_dpd"))
    return applied.join(history, keys, "left").fillna(0, ["n_prior_loans", "n_running", "n_months_30dpd"]).withColumn(
        "running_balance", F.coalesce("running_balance", F.lit(0)).cast("decimal(28,2)")).select(
        *keys, "n_prior_loans", "n_running", "running_balance", "n_months_30dpd", "max_dpd")


# Reference SQL (DuckDB dialect): the whole ledger as known in each application month.
REPEAT_BORROWER_HISTORY_SQL = f"""WITH {silver_attributes_cte()},
applied AS (SELECT DISTINCT customer_id, snapshot_date FROM silver_attributes),
known AS (
  SELECT a.month, l.*, COALESCE(CASE WHEN round(due_amt * 100) <> 0 AND overdue_amt IS NOT NULL
         THEN CAST(ceil(round(overdue_amt * 100) / round(due_amt * 100)) AS INTEGER) END, 0) AS missed
  FROM (SELECT DISTINCT snapshot_date AS month FROM applied) a
  JOIN loan_ledger l ON l.ingested_at < a.month + INTERVAL 1 MONTH AND l.snapshot_date <= a.month
  QUALIFY row_number() OVER (PARTITION BY a.month, loan_id, l.snapshot_date ORDER BY ingested_at DESC) = 1
),
loans AS (
  SELECT month, customer_id, loan_id, snapshot_date = month AS now, CAST(COALESCE(balance, 0) AS DECIMAL(18,2)) AS balance,
         CASE WHEN COALESCE(overdue_amt, 0) > 0 THEN date_diff('day',
           CASE WHEN missed > 0 THEN CAST(snapshot_date - to_months(missed) AS DATE) END, snapshot_date) ELSE 0 END AS dpd
  FROM known WHERE loan_start_date < month
)
SELECT a.customer_id, a.snapshot_date, count(DISTINCT loan_id) AS n_prior_loans,
       count(DISTINCT loan_id) FILTER (WHERE now AND balance > 0) AS n_running,
       COALESCE(sum(balance) FILTER (WHERE now), 0) AS running_balance,
       count(*) FILTER (WHERE dpd >= 30) AS n_months_30dpd, CAST(max(dpd) AS INTEGER) AS max_dpd
FROM applied a LEFT JOIN loans l ON l.customer_id = a.customer_id AND l.month = a.snapshot_date
GROUP BY ALL"""
