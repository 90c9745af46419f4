"""Gold layer: the label store and the point-in-time feature store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.functions.ledger import default_flag, label_definition
from riskmart.functions.ratios import guarded_ratio, loans_per_credit_year
from riskmart.operators.silver import (silver_attributes_cte, silver_clickstream_cte,
                                       silver_financials_cte, silver_loans_cte)
from riskmart.schemas import ACTIVITY_COLUMNS, FEATURE_STORE_COLUMNS, SILVER_FINANCIAL_COLUMNS

LABEL_COLUMNS = ["loan_id", "customer_id", "label", "label_def", "snapshot_date"]


def label_store(silver_loans: DataFrame, dpd: int = 30, mob: int = 6) -> DataFrame:
    """One label per loan at exactly ``mob`` months on book.

    The label is the state at that month (1 when at least ``dpd`` days past
    due), not "ever late"; ``snapshot_date`` is the label date.
    """
    return (silver_loans.where(F.col("mob") == mob)
            .select("loan_id", "customer_id",
                    default_flag(F.col("dpd"), dpd).alias("label"),
                    F.lit(label_definition(dpd, mob)).alias("label_def"),
                    "snapshot_date"))


def applicant_join(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """Each cleaned attributes row with the same customer's financials of the same month.

    A left join on customer and month: applicants without financials keep
    NULL financial columns; financials without attributes are dropped.
    """
    fin = financials.select("customer_id", "snapshot_date", *SILVER_FINANCIAL_COLUMNS)
    joined = attributes.join(fin, ["customer_id", "snapshot_date"], "left")
    return joined.select("customer_id", "age", "occupation", "snapshot_date",
                         *SILVER_FINANCIAL_COLUMNS)


def monthly_activity(clickstream: DataFrame) -> DataFrame:
    """Per customer and month: ``month_row``, the month's row of each ``fe_i``, and ``totals``.

    Repeated rows count once.  Of several different rows in a month, ``month_row`` is the
    smallest, NULLs first, and ``totals`` holds their counts, sums and sums of squares (exact: 64-bit, squares
    38-digit decimals).  Such months are rare; elsewhere ``totals`` is NULL, as they follow from
    the row, and rows stay short until ``with_totals`` spells them out.
    """
    fe, keys = ACTIVITY_COLUMNS, ["customer_id", "snapshot_date"]
    history = clickstream.select(*keys, *fe).distinct()
    # the maximum per column is the only row itself, and lets Spark aggregate by hash instead of sorting all rows
    months = history.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), *[F.max(c).alias(f"m_{c}") for c in fe])
    several = months.where("n_rows > 1").select(*[F.col(k).alias(f"_{k}") for k in keys])
    totals = F.struct(*[F.count(c).alias(f"n_{c}") for c in fe], *[F.sum(c).alias(f"s_{c}") for c in fe],
                      *[F.sum(_square(F.col(c))).alias(f"q_{c}") for c in fe])
    first = (history.join(several, F.col("customer_id").eqNullSafe(F.col("_customer_id"))
                          & F.col("snapshot_date").eqNullSafe(F.col("_snapshot_date")))
             .groupBy("_customer_id", "_snapshot_date").agg(F.min(F.struct(*fe)).alias("first"), totals.alias("totals")))
    joined = months.join(first, F.col("customer_id").eqNullSafe(F.col("_customer_id"))
                         & F.col("snapshot_date").eqNullSafe(F.col("_snapshot_date")), "left")
    only = F.struct(*[F.col(f"m_{c}").alias(c) for c in fe])
    return joined.select(*keys, F.coalesce("first", only).alias("month_row"), "totals")


#: Running totals of a customer's activity.
TOTALS = [f"{k}_{c}" for k in ("n", "s", "q") for c in ACTIVITY_COLUMNS]


def _square(value: Column) -> Column:
    return value.cast("decimal(38,0)") * value.cast("decimal(38,0)")


def with_totals(months: DataFrame) -> DataFrame:
    """``months`` with one column for each of ``TOTALS`` instead of ``totals``."""
    def total(name: str) -> Column:
        value = F.col("month_row").getField(name[2:])
        alone = {"n": value.isNotNull().cast("bigint"), "s": value.cast("bigint"), "q": _square(value)}[name[0]]
        return F.when(F.col("totals").isNull(), alone).otherwise(F.col("totals").getField(name))

    return months.select(*[c for c in months.columns if c != "totals"], *[total(c).alias(c) for c in TOTALS])


def carried_activity(months: DataFrame, month) -> DataFrame:
    """Each customer's totals and latest row over all of ``months``, as one row dated ``month``."""
    latest = F.max_by("month_row", "snapshot_date").alias("month_row")
    spelt = with_totals(months)
    return (spelt.groupBy("customer_id").agg(*[F.sum(c).cast(spelt.schema[c].dataType).alias(c) for c in TOTALS], latest)
            .select("customer_id", F.lit(month).cast("date").alias("snapshot_date"), *TOTALS, "month_row"))


def carried_months(carried: DataFrame) -> DataFrame:
    """Rows of ``carried_activity`` in the form of ``monthly_activity``."""
    return carried.select("customer_id", "snapshot_date", "month_row", F.struct(*TOTALS).alias("totals"))


def point_in_time_features(applications: DataFrame, clickstream: DataFrame) -> DataFrame:
    """Clickstream summary per application, using only months up to the application.

    For every distinct (customer_id, snapshot_date) application: the mean and
    sample deviation of each ``fe_i`` over the customer's distinct activity
    rows dated on or before the application month, and the latest such row
    (ties within a month go to the smallest row, NULLs first).
    """
    return features_as_of(applications, monthly_activity(clickstream))


def features_as_of(applications: DataFrame, months: DataFrame) -> DataFrame:
    """Clickstream summary per application from monthly (or carried) activity totals.

    Each customer has at most one row per month, however many rows the clickstream has.
    A running window per customer accumulates the exact totals, so the sample deviation has no
    rounding before the final division.  No application is paired
    with individual history rows and future months are never read into an
    earlier application's totals.  Rows are dealt and sorted while they are short; their
    sixty totals are spelt out only as the window passes over them.
    """
    fe, keys = ACTIVITY_COLUMNS, ["customer_id", "snapshot_date"]
    markers = applications.select(*keys).distinct().select(
        *keys, F.lit(1).alias("is_application"),
        *[F.lit(None).cast(months.schema[c].dataType).alias(c) for c in ("month_row", "totals")])
    # an application follows the activity of its own month
    upto = (Window.partitionBy("customer_id").orderBy("snapshot_date", "is_application")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    dealt = (months.withColumn("is_application", F.lit(0)).unionByName(markers).repartition("customer_id")
             .sortWithinPartitions("customer_id", "snapshot_date", "is_application"))
    running = with_totals(dealt).select(
        *keys, "is_application", *[F.sum(c).over(upto).alias(c) for c in TOTALS],
        F.last("month_row", ignorenulls=True).over(upto).alias("latest_row"),
    ).where(F.col("is_application") == 1)

    def mean(c):
        n = F.col(f"n_{c}")
        return F.when(n > 0, F.col(f"s_{c}").cast("double") / n)

    def std(c):
        n = F.col(f"n_{c}").cast("decimal(20,0)")
        s, q = F.col(f"s_{c}").cast("decimal(20,0)"), F.col(f"q_{c}")
        spread = (n * q - s * s).cast("double")
        return F.when(F.col(f"n_{c}") >= 2,
                      F.sqrt(F.greatest(spread, F.lit(0.0))
                             / (F.col(f"n_{c}").cast("double") * (F.col(f"n_{c}") - 1))))

    mean_arr = F.array(*[mean(c) for c in fe])
    return running.select(
        "customer_id", "snapshot_date",
        mean_arr.alias("fe_mean"),
        F.array(*[std(c) for c in fe]).alias("fe_std"),
        F.array(*[F.col("latest_row").getField(c) for c in fe]).alias("fe_latest"),
        F.when(mean(fe[0]).isNotNull(), 1).otherwise(0).alias("has_clickstream"),
    )


def add_derived_features(df: DataFrame) -> DataFrame:
    """Debt to income, EMI to salary, loans per credit year, credit products."""
    return df.select(
        *df.columns,
        guarded_ratio(F.col("outstanding_debt"), F.col("annual_income")).alias("debt_to_income"),
        guarded_ratio(F.col("total_emi_per_month"), F.col("monthly_inhand_salary"))
        .alias("emi_to_salary"),
        loans_per_credit_year(F.col("num_of_loan"), F.col("credit_history_months"))
        .alias("loans_per_credit_year"),
        (F.col("num_bank_accounts") + F.col("num_credit_card") + F.col("num_of_loan"))
        .alias("num_credit_products"),
    )


def feature_store(attributes: DataFrame, financials: DataFrame, clickstream: DataFrame) -> DataFrame:
    """The point-in-time feature store: one row per cleaned application.

    Inputs are silver tables.  Attributes are left-joined to the same month's
    financials, then to the clickstream summary as of the application month,
    and the four derived ratios are added.  Activity statistics are arrays of
    20 (element i is ``fe_i``); the columns exist even without clickstream.
    """
    return feature_rows(attributes, financials, monthly_activity(clickstream))


def feature_rows(attributes: DataFrame, financials: DataFrame, months: DataFrame) -> DataFrame:
    """The feature store from monthly (or carried) activity totals instead of the clickstream."""
    joined = applicant_join(attributes, financials).join(
        features_as_of(attributes, months), ["customer_id", "snapshot_date"], "left")
    return add_derived_features(joined).select(*FEATURE_STORE_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).  Point-in-time features are stated the
# direct way: every application joined to all of its customer's earlier
# activity rows, then aggregated.


_FE = ACTIVITY_COLUMNS


def label_store_cte(dpd: int = 30, mob: int = 6) -> str:
    return f"""{silver_loans_cte()}, label_store AS (
  SELECT loan_id, customer_id, CASE WHEN dpd >= {dpd} THEN 1 ELSE 0 END AS label,
         '{dpd}dpd_{mob}mob' AS label_def, snapshot_date
  FROM silver_loans WHERE mob = {mob}
)"""


LABEL_STORE_SQL = f"WITH {label_store_cte()} SELECT * FROM label_store"

_APPLICANT_JOIN_SELECT = ", ".join(
    ["a.customer_id", "a.age", "a.occupation", "a.snapshot_date"]
    + [f"f.{c}" for c in SILVER_FINANCIAL_COLUMNS])


def applicant_join_cte() -> str:
    return f"""{silver_attributes_cte()}, {silver_financials_cte()}, applicant_join AS (
  SELECT {_APPLICANT_JOIN_SELECT} FROM silver_attributes a
  LEFT JOIN silver_financials f ON a.customer_id = f.customer_id AND a.snapshot_date = f.snapshot_date
)"""


APPLICANT_JOIN_SQL = f"WITH {applicant_join_cte()} SELECT * FROM applicant_join"


def point_in_time_cte() -> str:
    nulls = "[" + ", ".join("NULL::INTEGER" for _ in _FE) + "]"
    order = ", ".join(f"h.{c} ASC NULLS FIRST" for c in _FE)
    return f"""{silver_attributes_cte()}, {silver_clickstream_cte()},
pit_apps AS (SELECT DISTINCT customer_id, snapshot_date FROM silver_attributes),
pit_pairs AS (
  SELECT a.customer_id, a.snapshot_date, h.snapshot_date AS h_date, {", ".join("h." + c for c in _FE)}
  FROM pit_apps a LEFT JOIN silver_clickstream h
    ON h.customer_id = a.customer_id AND h.snapshot_date <= a.snapshot_date
),
pit_stats AS (
  SELECT customer_id, snapshot_date,
         [{", ".join(f"avg({c})" for c in _FE)}] AS fe_mean,
         [{", ".join(f"stddev_samp({c})" for c in _FE)}] AS fe_std
  FROM pit_pairs GROUP BY customer_id, snapshot_date
),
pit_latest AS (
  SELECT h.customer_id, h.snapshot_date, [{", ".join("h." + c for c in _FE)}] AS fe_latest
  FROM pit_pairs h WHERE h.h_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY h.customer_id, h.snapshot_date
                             ORDER BY h.h_date DESC, {order}) = 1
),
point_in_time AS (
  SELECT s.customer_id, s.snapshot_date, s.fe_mean, s.fe_std,
         COALESCE(l.fe_latest, {nulls}) AS fe_latest,
         CASE WHEN s.fe_mean[1] IS NOT NULL THEN 1 ELSE 0 END AS has_clickstream
  FROM pit_stats s LEFT JOIN pit_latest l
    ON s.customer_id = l.customer_id AND s.snapshot_date = l.snapshot_date
)"""


POINT_IN_TIME_FEATURES_SQL = f"WITH {point_in_time_cte()} SELECT * FROM point_in_time"


def feature_store_cte() -> str:
    fin = ", ".join(f"f.{c}" for c in SILVER_FINANCIAL_COLUMNS)
    return f"""{point_in_time_cte()}, {silver_financials_cte()},
feature_store AS (
  SELECT a.customer_id, a.age, a.occupation, a.snapshot_date, {fin},
         p.fe_mean, p.fe_std, p.fe_latest, p.has_clickstream,
         CASE WHEN f.annual_income > 0 THEN f.outstanding_debt / f.annual_income END AS debt_to_income,
         CASE WHEN f.monthly_inhand_salary > 0 THEN f.total_emi_per_month / f.monthly_inhand_salary END
           AS emi_to_salary,
         f.num_of_loan / greatest(f.credit_history_months / 12.0, 0.5) AS loans_per_credit_year,
         f.num_bank_accounts + f.num_credit_card + f.num_of_loan AS num_credit_products
  FROM silver_attributes a
  LEFT JOIN silver_financials f ON a.customer_id = f.customer_id AND a.snapshot_date = f.snapshot_date
  LEFT JOIN point_in_time p ON a.customer_id = p.customer_id AND a.snapshot_date = p.snapshot_date
)"""


FEATURE_STORE_SQL = f"WITH {feature_store_cte()} SELECT * FROM feature_store"
