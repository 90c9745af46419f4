"""Declared schemas of the raw sources and the column order of derived tables.

Raw tables are always read with these schemas (never inferred), so a month
with odd values cannot change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

N_ACTIVITY = 20
ACTIVITY_COLUMNS = [f"fe_{i}" for i in range(1, N_ACTIVITY + 1)]

_S, _D, _I, _F, _TS, _L = (T.StringType(), T.DateType(), T.IntegerType(),
                           T.DoubleType(), T.TimestampType(), T.LongType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LOAN_LEDGER = _struct(
    ("loan_id", _S), ("customer_id", _S), ("loan_start_date", _D), ("tenure", _I),
    ("installment_num", _I), ("loan_amt", _F), ("due_amt", _F), ("paid_amt", _F),
    ("overdue_amt", _F), ("balance", _F), ("snapshot_date", _D), ("ingested_at", _TS),
)

APPLICANT_ATTRIBUTES = _struct(
    ("customer_id", _S), ("name", _S), ("age", _S), ("ssn", _S), ("occupation", _S),
    ("snapshot_date", _D),
)

APPLICANT_FINANCIALS = _struct(
    ("customer_id", _S), ("annual_income", _S), ("monthly_inhand_salary", _F),
    ("num_bank_accounts", _I), ("num_credit_card", _I), ("interest_rate", _I),
    ("num_of_loan", _S), ("type_of_loan", _S), ("delay_from_due_date", _I),
    ("num_of_delayed_payment", _S), ("changed_credit_limit", _S),
    ("num_credit_inquiries", _I), ("credit_mix", _S), ("outstanding_debt", _S),
    ("credit_utilization_ratio", _F), ("credit_history_age", _S),
    ("payment_of_min_amount", _S), ("total_emi_per_month", _F),
    ("amount_invested_monthly", _S), ("payment_behaviour", _S), ("monthly_balance", _S),
    ("snapshot_date", _D),
)

CLICKSTREAM = _struct(*[(c, _I) for c in ACTIVITY_COLUMNS], ("customer_id", _S),
                      ("snapshot_date", _D))

MODEL_RUNS = _struct(
    ("model_version", _S), ("model_family", _S), ("train_date", _D), ("trained_at", _TS),
    ("feature_columns", T.ArrayType(_S)), ("train_start", _D), ("train_end", _D),
    ("oot_start", _D), ("oot_end", _D), ("n_train", _L), ("n_test", _L), ("n_oot", _L),
    ("label_rate_train", _F), ("label_rate_test", _F), ("label_rate_oot", _F),
    ("auc_train", _F), ("auc_test", _F), ("auc_oot", _F), ("hp_params", _S),
)

PROMOTION_REQUESTS = _struct(("model_version", _S), ("requested_at", _TS), ("reason", _S))

SCORE_LOG = _struct(("model_version", _S), ("customer_id", _S), ("snapshot_date", _D),
                    ("score", _F), ("scored_at", _TS))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "loan_ledger": LOAN_LEDGER,
    "applicant_attributes": APPLICANT_ATTRIBUTES,
    "applicant_financials": APPLICANT_FINANCIALS,
    "clickstream": CLICKSTREAM,
    "model_runs": MODEL_RUNS,
    "promotion_requests": PROMOTION_REQUESTS,
    "score_log": SCORE_LOG,
}

# The four monthly sources that the medallion pipeline lands.
MONTHLY_SOURCES = ["loan_ledger", "applicant_attributes", "applicant_financials", "clickstream"]

SILVER_FINANCIAL_COLUMNS = [
    "annual_income", "monthly_inhand_salary", "num_bank_accounts", "num_credit_card",
    "interest_rate", "num_of_loan", "delay_from_due_date", "num_of_delayed_payment",
    "changed_credit_limit", "num_credit_inquiries", "credit_mix", "outstanding_debt",
    "credit_utilization_ratio", "payment_of_min_amount", "total_emi_per_month",
    "amount_invested_monthly", "payment_behaviour", "monthly_balance",
    "credit_history_months", "num_loan_types",
]

CATEGORICAL_FEATURES = ["occupation", "credit_mix", "payment_of_min_amount", "payment_behaviour"]

DERIVED_FEATURES = ["debt_to_income", "emi_to_salary", "loans_per_credit_year",
                    "num_credit_products"]

ACTIVITY_ARRAYS = ["fe_mean", "fe_std", "fe_latest"]

FEATURE_STORE_COLUMNS = (["customer_id", "age", "occupation", "snapshot_date"]
                         + SILVER_FINANCIAL_COLUMNS + ACTIVITY_ARRAYS
                         + ["has_clickstream"] + DERIVED_FEATURES)
