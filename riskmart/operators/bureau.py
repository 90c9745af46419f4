"""Monthly reports of all loans to a credit bureau."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.operators.borrowers import known_loans
from riskmart.operators.ledger_reports import arrears_bucket

#: The payment history's character for each days-past-due bucket; a month without a row has '-'.
MARKS = {"current": "0", "1-29": "1", "30-59": "2", "60-89": "3", "90+": "4", "unknown": "U"}
HISTORY_MONTHS = 24


def bureau_report(ledger: DataFrame) -> DataFrame:
    """One report per observed month: each loan's payment history as it was known then.

    The history starts with the report's own month and goes back month by month.
    ``n_corrected`` counts earlier months that the report before showed otherwise,
    because rows came late or were restated.  A loan without a row in the month is
    reported only to correct it.  A loan's rows are gathered once, at most a few per
    month of its life, and all its reports are derived from them.
    """
    mark = F.create_map(*[F.lit(x) for pair in MARKS.items() for x in pair])[arrears_bucket(F.col("dpd"))]
    rows = known_loans(ledger).select(
        "loan_id", F.struct(
            F.col("snapshot_date").alias("month"), F.greatest("known_from", "snapshot_date").alias("known_from"),
            "known_until", mark.alias("mark"), "customer_id", "balance", "overdue_amt").alias("row"))
    # a report can only be new or differ in a month in which a row became known
    loans = (rows.where("row.known_until IS NULL OR row.known_from < row.known_until")
             .groupBy("loan_id").agg(F.collect_list("row").alias("rows"))
             .select("loan_id", "rows", F.explode(F.expr("array_distinct(rows.known_from)")).alias("snapshot_date"))
             .join(ledger.select("snapshot_date").distinct(), "snapshot_date", "left_semi"))

    def known(month: str) -> str:
        return f"filter(rows, r -> r.known_from <= {month} AND (r.known_until IS NULL OR r.known_until > {month}))"

    def marks(month: str) -> str:
        # the outer transform is over one map, so that it is built once and not again for each month of the history
        return (f"transform(array(map_from_entries(transform({known(month)}, r -> struct(r.month, r.mark)))), seen -> "
                f"transform(sequence(0, {HISTORY_MONTHS - 1}), i -> "
                "coalesce(try_element_at(seen, add_months(snapshot_date, -i)), '-')))[0]")

    reports = loans.select(
        "snapshot_date", "loan_id", F.expr(marks("snapshot_date")).alias("now"),
        F.expr(marks("add_months(snapshot_date, -1)")).alias("before"),
        F.expr(f"get(filter({known('snapshot_date')}, r -> r.month = snapshot_date), 0)").alias("row"))
    return reports.select(
        "snapshot_date", "loan_id", "row.customer_id", F.concat_ws("", "now").alias("history"),
        F.expr("size(filter(slice(arrays_zip(now, before), 2, size(now)), m -> m.now != m.before))").alias("n_corrected"),
        "row.balance", "row.overdue_amt", F.col("row").isNotNull().alias("current")
    ).where("current OR n_corrected > 0").drop("current")


# Reference SQL (DuckDB dialect): the whole ledger as known in each month, compared month by month.
BUREAU_REPORT_SQL = f"""WITH months AS (SELECT DISTINCT snapshot_date AS month FROM loan_ledger),
times AS (SELECT month FROM months UNION SELECT CAST(month - INTERVAL 1 MONTH AS DATE) FROM months),
latest AS (
  SELECT t.month, l.*, COALESCE(CASE WHEN round(due_amt * 100) <> 0 AND overdue_amt IS NOT NULL
         THEN CAST(ceil(round(overdue_amt * 100) / round(due_amt * 100)) AS INTEGER) END, 0) AS missed
  FROM times t JOIN loan_ledger l ON l.ingested_at < t.month + INTERVAL 1 MONTH AND l.snapshot_date <= t.month
  QUALIFY row_number() OVER (PARTITION BY t.month, loan_id, l.snapshot_date ORDER BY ingested_at DESC) = 1
),
late AS (
  SELECT *, CASE WHEN COALESCE(overdue_amt, 0) > 0 THEN date_diff('day',
         CASE WHEN missed > 0 THEN CAST(snapshot_date - to_months(missed) AS DATE) END, snapshot_date) ELSE 0 END AS dpd
  FROM latest
),
known AS (
  SELECT month, loan_id, snapshot_date, customer_id, CAST(COALESCE(balance, 0) AS DECIMAL(18,2)) AS balance,
         CAST(COALESCE(overdue_amt, 0) AS DECIMAL(18,2)) AS overdue_amt,
         CASE WHEN dpd IS NULL THEN 'U' WHEN dpd = 0 THEN '0' WHEN dpd < 30 THEN '1' WHEN dpd < 60 THEN '2'
              WHEN dpd < 90 THEN '3' ELSE '4' END AS mark
  FROM late
),
grid AS (
  SELECT month, loan_id, i, CAST(month - to_months(CAST(i AS INTEGER)) AS DATE) AS seen,
         CAST(month - INTERVAL 1 MONTH AS DATE) AS before
  FROM (SELECT DISTINCT month, loan_id FROM known JOIN months USING (month)), range({HISTORY_MONTHS}) r(i)
),
histories AS (
  SELECT g.month, g.loan_id, string_agg(COALESCE(k.mark, '-'), '' ORDER BY i) AS history,
         CAST(count(*) FILTER (WHERE i > 0 AND COALESCE(k.mark, '-') <> COALESCE(p.mark, '-')) AS INTEGER) AS n_corrected
  FROM grid g LEFT JOIN known k ON k.month = g.month AND k.loan_id = g.loan_id AND k.snapshot_date = g.seen
  LEFT JOIN known p ON p.month = g.before AND p.loan_id = g.loan_id AND p.snapshot_date = g.seen
  GROUP BY ALL
)
SELECT h.month AS snapshot_date, h.loan_id, k.customer_id, history, n_corrected, k.balance, k.overdue_amt
FROM histories h LEFT JOIN known k ON k.month = h.month AND k.loan_id = h.loan_id AND k.snapshot_date = h.month
WHERE k.loan_id IS NOT NULL OR n_corrected > 0"""
