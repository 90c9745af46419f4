"""Portfolio reports over the loan ledger: default rates, vintages, delinquency,
late arrivals and validation rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.operators.gold import label_store_cte
from riskmart.operators.silver import LEDGER_MONEY, silver_loans_cte

MICROS_PER_DAY = 86_400_000_000


def default_rate_by_application_month(labels: DataFrame, mob: int = 6) -> DataFrame:
    """Share of labelled loans in default, by application month (label date - mob)."""
    return (labels.groupBy(F.add_months("snapshot_date", -mob).alias("application_month"))
            .agg(F.count(F.lit(1)).alias("n_loans"),
                 F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("bigint")
                 .alias("n_defaults"))
            .select("application_month", "n_loans", "n_defaults",
                    (F.col("n_defaults") / F.col("n_loans")).alias("default_rate")))


def vintage_curve(silver_loans: DataFrame, dpd: int = 30,
                  cutoff: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Bad rate by months on book for loans started before ``cutoff``."""
    rows = silver_loans.where(F.col("loan_start_date") < F.lit(cutoff))
    return (rows.groupBy("mob")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.avg(F.when(F.col("dpd") >= dpd, 1.0).otherwise(0.0)).alias("bad_rate")))


def portfolio_delinquency(silver_loans: DataFrame, dpd: int = 30) -> DataFrame:
    """Monthly loans, exact balance and overdue totals, and the 30+ dpd share."""
    return (silver_loans.groupBy("snapshot_date")
            .agg(F.count(F.lit(1)).alias("n_loans"),
                 F.sum("balance").cast("decimal(28,2)").alias("balance_total"),
                 F.sum("overdue_amt").cast("decimal(28,2)").alias("overdue_total"),
                 F.sum(F.when(F.col("dpd") >= dpd, 1).otherwise(0)).cast("bigint")
                 .alias("n_dpd_30"))
            .select("snapshot_date", "n_loans", "balance_total", "overdue_total", "n_dpd_30",
                    (F.col("n_dpd_30") / F.col("n_loans")).alias("dpd_30_rate")))


def arrears_bucket(dpd: Column) -> Column:
    """Days past due as a bucket's name."""
    return (F.when(dpd.isNull(), "unknown").when(dpd <= 0, "current").when(dpd < 30, "1-29")
            .when(dpd < 60, "30-59").when(dpd < 90, "60-89").otherwise("90+"))


def roll_rates(silver_loans: DataFrame) -> DataFrame:
    """Loans that move between days-past-due buckets from each month to the next.

    A loan without a row one month later is 'gone'.  Months after which no loan
    at all has a row, such as the newest, are left out.
    """
    bucket = arrears_bucket(F.col("dpd"))
    by_loan = Window.partitionBy("loan_id").orderBy("snapshot_date")
    next_month = F.add_months("snapshot_date", 1)
    rows = silver_loans.select("loan_id", "snapshot_date", "balance", bucket.alias("from_bucket"))
    moves = rows.select("snapshot_date", "balance", "from_bucket", F.coalesce(
        F.when(F.lead("snapshot_date").over(by_loan) == next_month, F.lead("from_bucket").over(by_loan)),
        F.lit("gone")).alias("to_bucket"))
    counts = (moves.groupBy("snapshot_date", "from_bucket", "to_bucket")
              .agg(F.count("*").alias("n_loans"), F.sum("balance").cast("decimal(28,2)").alias("balance_total")))
    later = silver_loans.select(F.add_months("snapshot_date", -1).alias("snapshot_date")).distinct()
    return (counts.join(later, "snapshot_date", "left_semi")
            .withColumn("roll_rate", F.col("n_loans") / F.sum("n_loans").over(
                Window.partitionBy("snapshot_date", "from_bucket"))))


def delay_days(snapshot_date, ingested_at):
    """Whole days (rounded down) from the snapshot's midnight UTC to landing."""
    micros = F.unix_micros(ingested_at) - F.unix_date(snapshot_date).cast("bigint") * MICROS_PER_DAY
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def late_ledger_rows(ledger: DataFrame, lag_days: int = 30) -> DataFrame:
    """Rows, late rows (delay above ``lag_days``) and the longest delay per snapshot month."""
    d = delay_days(F.col("snapshot_date"), F.col("ingested_at"))
    return (ledger.select("snapshot_date", d.alias("delay_days"))
            .groupBy("snapshot_date")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(F.when(F.col("delay_days") > lag_days, 1).otherwise(0)).cast("bigint")
                 .alias("n_late"),
                 F.max("delay_days").alias("max_delay_days")))


def ledger_rules(lag_days: int = 30) -> dict[str, F.Column]:
    """Validation rules on raw ledger rows, each a predicate that is true when broken."""
    any_null = None
    any_negative = None
    for c in LEDGER_MONEY:
        n, neg = F.col(c).isNull(), F.col(c) < 0
        any_null = n if any_null is None else (any_null | n)
        any_negative = neg if any_negative is None else (any_negative | neg)
    return {
        "null_customer_id": F.col("customer_id").isNull(),
        "null_installment_num": F.col("installment_num").isNull(),
        "null_amount": any_null,
        "zero_due_with_overdue": (F.col("due_amt") == 0) & (F.col("overdue_amt") > 0)
        & (F.col("installment_num") > 0),
        "negative_amount": any_negative,
        "beyond_tenure": F.col("installment_num") > F.col("tenure"),
        "late_arrival": delay_days(F.col("snapshot_date"), F.col("ingested_at")) > lag_days,
    }


def flag_rule_breaks(ledger: DataFrame, lag_days: int = 30) -> DataFrame:
    """Every raw row with the array of rule names it breaks (empty when it passes)."""
    rules = ledger_rules(lag_days)
    names = F.array(*[F.when(F.coalesce(pred, F.lit(False)), F.lit(name))
                      for name, pred in rules.items()])
    return ledger.withColumn("failed_rules", F.filter(names, lambda x: x.isNotNull()))


def ledger_quality_checks(ledger: DataFrame, lag_days: int = 30) -> DataFrame:
    """Raw rows breaking each rule (repeats counted; a row can break several).

    One aggregate pass computes every rule's count, then the counts are
    unpivoted so each rule has a row even when nothing breaks it.
    """
    rules = ledger_rules(lag_days)
    counts = ledger.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(name)
                          for name, pred in rules.items()])
    return counts.unpivot([], list(rules), "rule", "n_rows")


def split_quarantine(ledger: DataFrame, lag_days: int = 30) -> tuple[DataFrame, DataFrame]:
    """(passing rows unchanged, failing rows with their rule names)."""
    flagged = flag_rule_breaks(ledger, lag_days)
    passing = flagged.where(F.size("failed_rules") == 0).drop("failed_rules")
    failing = flagged.where(F.size("failed_rules") > 0)
    return passing, failing


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the ledger reports.


DEFAULT_RATE_BY_APPLICATION_MONTH_SQL = f"""WITH {label_store_cte()}
SELECT CAST(snapshot_date - INTERVAL 6 MONTH AS DATE) AS application_month,
       count(*) AS n_loans, sum(label)::BIGINT AS n_defaults, sum(label) / count(*) AS default_rate
FROM label_store GROUP BY 1"""

VINTAGE_CURVE_SQL = f"""WITH {silver_loans_cte()}
SELECT mob, count(*) AS n_rows, avg(CASE WHEN dpd >= 30 THEN 1.0 ELSE 0.0 END) AS bad_rate
FROM silver_loans WHERE loan_start_date < DATE '2024-01-01' GROUP BY mob"""

PORTFOLIO_DELINQUENCY_SQL = f"""WITH {silver_loans_cte()}
SELECT snapshot_date, count(*) AS n_loans,
       CAST(sum(balance) AS DECIMAL(28,2)) AS balance_total,
       CAST(sum(overdue_amt) AS DECIMAL(28,2)) AS overdue_total,
       count(*) FILTER (WHERE dpd >= 30) AS n_dpd_30,
       count(*) FILTER (WHERE dpd >= 30) / count(*) AS dpd_30_rate
FROM silver_loans GROUP BY snapshot_date"""

ROLL_RATES_SQL = f"""WITH {silver_loans_cte()},
bucketed AS (
  SELECT loan_id, snapshot_date, balance,
         CASE WHEN dpd IS NULL THEN 'unknown' WHEN dpd = 0 THEN 'current' WHEN dpd < 30 THEN '1-29'
              WHEN dpd < 60 THEN '30-59' WHEN dpd < 90 THEN '60-89' ELSE '90+' END AS bucket
  FROM silver_loans
),
moves AS (
  SELECT a.snapshot_date, a.bucket AS from_bucket, coalesce(b.bucket, 'gone') AS to_bucket, a.balance
  FROM bucketed a LEFT JOIN bucketed b
    ON a.loan_id = b.loan_id AND b.snapshot_date = CAST(a.snapshot_date + INTERVAL 1 MONTH AS DATE)
  WHERE CAST(a.snapshot_date + INTERVAL 1 MONTH AS DATE) IN (SELECT snapshot_date FROM bucketed)
)
SELECT snapshot_date, from_bucket, to_bucket, count(*) AS n_loans,
       CAST(sum(balance) AS DECIMAL(28,2)) AS balance_total,
       count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, from_bucket) AS roll_rate
FROM moves GROUP BY snapshot_date, from_bucket, to_bucket"""

_DELAY_SQL = ("CAST(floor((epoch_us(ingested_at) - CAST(date_diff('day', DATE '1970-01-01', snapshot_date)"
              " AS BIGINT) * 86400000000) / 86400000000) AS INTEGER)")

LATE_LEDGER_ROWS_SQL = f"""SELECT snapshot_date, count(*) AS n_rows,
       count(*) FILTER (WHERE {_DELAY_SQL} > 30) AS n_late, max({_DELAY_SQL}) AS max_delay_days
FROM loan_ledger GROUP BY snapshot_date"""

_AMOUNTS = LEDGER_MONEY
LEDGER_QUALITY_CHECKS_SQL = f"""
SELECT 'null_customer_id' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS n_rows FROM loan_ledger
UNION ALL SELECT 'null_installment_num', count(*) FILTER (WHERE installment_num IS NULL) FROM loan_ledger
UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE {" OR ".join(c + " IS NULL" for c in _AMOUNTS)})
  FROM loan_ledger
UNION ALL SELECT 'zero_due_with_overdue',
  count(*) FILTER (WHERE due_amt = 0 AND overdue_amt > 0 AND installment_num > 0) FROM loan_ledger
UNION ALL SELECT 'negative_amount', count(*) FILTER (WHERE {" OR ".join(c + " < 0" for c in _AMOUNTS)})
  FROM loan_ledger
UNION ALL SELECT 'beyond_tenure', count(*) FILTER (WHERE installment_num > tenure) FROM loan_ledger
UNION ALL SELECT 'late_arrival', count(*) FILTER (WHERE {_DELAY_SQL} > 30) FROM loan_ledger"""
