"""Silver layer: typed and cleaned copies of the four monthly sources.

Every job is a projection over its source plus one de-duplication shuffle:
the ledger keeps the latest landed version of each loan and month, the
applicant tables and the clickstream collapse exact repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.functions import cleaning as C
from riskmart.functions.ledger import days_past_due, first_missed_date, installments_missed
from riskmart.operators.common import enforce_schema, keep_months, latest_version
from riskmart.schemas import ACTIVITY_COLUMNS

LEDGER_MONEY = ["loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]
MONEY_TYPE = "decimal(18,2)"

SILVER_LOANS_COLUMNS = ["loan_id", "customer_id", "loan_start_date", "tenure", "installment_num",
                        *LEDGER_MONEY, "snapshot_date", "mob", "installments_missed",
                        "first_missed_date", "dpd"]


def silver_loans(ledger: DataFrame, first=None, last=None) -> DataFrame:
    """Typed loan ledger with months on book, instalments missed, first miss and dpd.

    Restated rows are resolved first: the latest ``ingested_at`` of each loan
    and month wins.  Money is exact to the cent (decimal), so the instalment
    count ``ceil(overdue / due)`` is exact.  The count is taken on the raw
    values; afterwards every NULL count or amount becomes 0.
    """
    return typed_loans(latest_version(keep_months(ledger, first, last), ["loan_id", "snapshot_date"],
                                      "ingested_at"))


def typed_loans(rows: DataFrame, *kept: str) -> DataFrame:
    """Ledger rows with clean types and delinquency columns, next to the columns to keep."""
    raw = {c: F.col(c).try_cast(MONEY_TYPE) for c in LEDGER_MONEY}
    missed = installments_missed(raw["overdue_amt"], raw["due_amt"])
    typed = rows.select(
        "loan_id", "customer_id", "loan_start_date",
        F.coalesce(F.col("tenure"), F.lit(0)).alias("tenure"),
        F.coalesce(F.col("installment_num"), F.lit(0)).alias("installment_num"),
        *[F.coalesce(raw[c], F.lit(0).cast(MONEY_TYPE)).alias(c) for c in LEDGER_MONEY],
        "snapshot_date",
        F.coalesce(F.col("installment_num"), F.lit(0)).alias("mob"),
        missed.alias("installments_missed"), *kept,
    )
    first_miss = first_missed_date(F.col("snapshot_date"), F.col("installments_missed"))
    return typed.select(
        *[c for c in typed.columns],
        first_miss.alias("first_missed_date"),
        days_past_due(F.col("snapshot_date"), first_miss, F.col("overdue_amt")).alias("dpd"),
    )


def silver_attributes(attributes: DataFrame, first=None, last=None) -> DataFrame:
    """Applicant attributes with a parsed, bounded age and no personal data.

    Age keeps whole numbers 18..100 after underscores are removed; the
    occupation placeholder becomes NULL; name and SSN are dropped.
    """
    rows = keep_months(attributes, first, last).distinct()
    return rows.select(
        "customer_id",
        C.within(C.parse_whole_number("age"), 18, 100).alias("age"),
        C.null_placeholder("occupation", "_______").alias("occupation"),
        "snapshot_date",
    )


# Numeric text columns of the financials and their bounds (None: unbounded).
FINANCIAL_TEXT_NUMBERS = {
    "annual_income": ("double", 0, 300000, False),
    "num_of_loan": ("int", 0, 20, True),
    "num_of_delayed_payment": ("int", 0, 50, True),
    "changed_credit_limit": ("double", None, None, True),
    "outstanding_debt": ("double", None, None, True),
    "amount_invested_monthly": ("double", None, None, True),
    "monthly_balance": ("double", -100000, 100000, True),
}
FINANCIAL_TYPED_BOUNDS = {
    "num_bank_accounts": (0, 20),
    "num_credit_card": (0, 20),
    "interest_rate": (1, 40),
}


def _financial_column(name: str):
    if name in FINANCIAL_TEXT_NUMBERS:
        kind, lo, hi, lo_inclusive = FINANCIAL_TEXT_NUMBERS[name]
        parsed = C.parse_int(name) if kind == "int" else C.parse_number(name)
        if lo is None and hi is None:
            return parsed.alias(name)
        return C.within(parsed, lo, hi, lo_inclusive=lo_inclusive).alias(name)
    if name in FINANCIAL_TYPED_BOUNDS:
        lo, hi = FINANCIAL_TYPED_BOUNDS[name]
        return C.within(F.col(name), lo, hi).alias(name)
    if name == "credit_mix":
        return C.null_placeholder(name, "_").alias(name)
    if name == "payment_behaviour":
        return C.null_placeholder(name, "!@9#%8").alias(name)
    if name == "credit_history_months":
        return C.credit_history_months("credit_history_age").alias(name)
    if name == "num_loan_types":
        return C.count_list_items("type_of_loan").alias(name)
    return F.col(name)


SILVER_FINANCIALS_COLUMNS = [
    "customer_id", "annual_income", "monthly_inhand_salary", "num_bank_accounts",
    "num_credit_card", "interest_rate", "num_of_loan", "delay_from_due_date",
    "num_of_delayed_payment", "changed_credit_limit", "num_credit_inquiries", "credit_mix",
    "outstanding_debt", "credit_utilization_ratio", "payment_of_min_amount",
    "total_emi_per_month", "amount_invested_monthly", "payment_behaviour", "monthly_balance",
    "credit_history_months", "num_loan_types", "snapshot_date",
]


def silver_financials(financials: DataFrame, first=None, last=None) -> DataFrame:
    """Applicant financials: numbers parsed from dirty text, placeholders and impossible
    values nulled, credit history in months and the number of loan types."""
    rows = keep_months(financials, first, last).distinct()
    return rows.select(*[_financial_column(c) for c in SILVER_FINANCIALS_COLUMNS])


def silver_clickstream(clickstream: DataFrame, first=None, last=None) -> DataFrame:
    """Monthly activity measures typed as int, exact repeated rows collapsed."""
    rows = keep_months(clickstream, first, last).distinct()
    types = dict.fromkeys(ACTIVITY_COLUMNS, "int") | {"customer_id": "string", "snapshot_date": "date"}
    return enforce_schema(rows.select(*types), types)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each silver table holds.  Raw
# tables are views under their own names; the tests compare the operators
# with these queries over the default months 2023-01-01..2024-12-01.

_MONTHS = "snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'"
_NUM = r"'^-?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"


def _sql_number(c: str) -> str:
    s = f"replace({c}, '_', '')"
    return f"(CASE WHEN regexp_matches({s}, {_NUM}) THEN TRY_CAST({s} AS DOUBLE) END)"


def _sql_int(c: str) -> str:
    return f"TRY_CAST(trunc({_sql_number(c)}) AS INTEGER)"


def _sql_within(expr: str, lo, hi, lo_inclusive=True) -> str:
    lo_op = ">=" if lo_inclusive else ">"
    return f"(CASE WHEN ({expr}) {lo_op} {lo} AND ({expr}) <= {hi} THEN ({expr}) END)"


def silver_loans_cte(where: str = "TRUE") -> str:
    money = ", ".join(f"CAST(COALESCE({c}, 0) AS DECIMAL(18,2)) AS {c}" for c in LEDGER_MONEY)
    return f"""
silver_loans_latest AS (
  SELECT * FROM loan_ledger WHERE {where}
  QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY ingested_at DESC) = 1
), silver_loans_missed AS (
  SELECT *, COALESCE(CASE WHEN round(due_amt * 100) <> 0 AND overdue_amt IS NOT NULL
      THEN CAST(ceil(round(overdue_amt * 100) / round(due_amt * 100)) AS INTEGER) END, 0) AS missed
  FROM silver_loans_latest
), silver_loans AS (
  SELECT loan_id, customer_id, loan_start_date, COALESCE(tenure, 0) AS tenure,
         COALESCE(installment_num, 0) AS installment_num, {money}, snapshot_date,
         COALESCE(installment_num, 0) AS mob, missed AS installments_missed,
         CASE WHEN missed > 0 THEN CAST(snapshot_date - to_months(missed) AS DATE) END
           AS first_missed_date,
         CASE WHEN COALESCE(overdue_amt, 0) > 0 THEN
           date_diff('day', CASE WHEN missed > 0 THEN CAST(snapshot_date - to_months(missed) AS DATE) END,
                     snapshot_date) ELSE 0 END AS dpd
  FROM silver_loans_missed
)"""


SILVER_LOANS_SQL = f"WITH {silver_loans_cte(_MONTHS)} SELECT * FROM silver_loans"


def silver_attributes_cte(where: str = "TRUE") -> str:
    age = "replace(age, '_', '')"
    return f"""
silver_attributes AS (
  SELECT customer_id,
         CASE WHEN regexp_matches({age}, '^-?[0-9]+$') AND TRY_CAST({age} AS INTEGER) BETWEEN 18 AND 100
              THEN TRY_CAST({age} AS INTEGER) END AS age,
         nullif(occupation, '_______') AS occupation, snapshot_date
  FROM (SELECT DISTINCT * FROM applicant_attributes WHERE {where})
)"""


SILVER_ATTRIBUTES_SQL = f"WITH {silver_attributes_cte(_MONTHS)} SELECT * FROM silver_attributes"


def silver_financials_cte(where: str = "TRUE") -> str:
    cols = {
        "annual_income": _sql_within(_sql_number("annual_income"), 0, 300000, False),
        "num_bank_accounts": _sql_within("num_bank_accounts", 0, 20),
        "num_credit_card": _sql_within("num_credit_card", 0, 20),
        "interest_rate": _sql_within("interest_rate", 1, 40),
        "num_of_loan": _sql_within(_sql_int("num_of_loan"), 0, 20),
        "num_of_delayed_payment": _sql_within(_sql_int("num_of_delayed_payment"), 0, 50),
        "changed_credit_limit": _sql_number("changed_credit_limit"),
        "outstanding_debt": _sql_number("outstanding_debt"),
        "amount_invested_monthly": _sql_number("amount_invested_monthly"),
        "monthly_balance": _sql_within(_sql_number("monthly_balance"), -100000, 100000),
        "credit_mix": "nullif(credit_mix, '_')",
        "payment_behaviour": "nullif(payment_behaviour, '!@9#%8')",
        "credit_history_months": (
            "CASE WHEN credit_history_age IS NOT NULL THEN "
            "COALESCE(TRY_CAST(regexp_extract(credit_history_age, '([0-9]+)\\s*Year', 1) AS INTEGER), 0) * 12"
            " + COALESCE(TRY_CAST(regexp_extract(credit_history_age, '([0-9]+)\\s*Month', 1) AS INTEGER), 0)"
            " END"),
        "num_loan_types": ("CASE WHEN type_of_loan IS NULL THEN 0 ELSE "
                           "length(type_of_loan) - length(replace(type_of_loan, ',', '')) + 1 END"),
    }
    select = ", ".join(f"{cols.get(c, c)} AS {c}" for c in SILVER_FINANCIALS_COLUMNS)
    return f"""
silver_financials AS (
  SELECT {select} FROM (SELECT DISTINCT * FROM applicant_financials WHERE {where})
)"""


SILVER_FINANCIALS_SQL = f"WITH {silver_financials_cte(_MONTHS)} SELECT * FROM silver_financials"


def silver_clickstream_cte(where: str = "TRUE") -> str:
    return f"""
silver_clickstream AS (SELECT DISTINCT * FROM clickstream WHERE {where})"""


SILVER_CLICKSTREAM_SQL = f"WITH {silver_clickstream_cte(_MONTHS)} SELECT * FROM silver_clickstream"
