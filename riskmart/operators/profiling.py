"""Profiling of the raw sources: sizes, dirt, value ranges, domains and coverage.

These reports motivate and check the cleaning rules.  Each is one or two
aggregations over the raw tables; nothing is collected row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskmart.functions import cleaning as C
from riskmart.functions.dates import month_spine
from riskmart.operators.ranking import exact_quantiles


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def source_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns and distinct non-NULL customers of each raw source."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("n_rows"),
               F.count_distinct("customer_id").alias("n_customers"))
        .select(F.lit(name).alias("table_name"), "n_rows",
                F.lit(len(df.columns)).alias("n_columns"), "n_customers")
        for name, df in tables.items()])


def attribute_checks() -> dict[str, F.Column]:
    """Dirt in raw applicant attributes (true when the row shows it)."""
    age = C.strip_underscores("age")
    return {
        "age_with_underscore": F.col("age").contains("_"),
        "age_out_of_range": age.rlike(C.WHOLE_NUMBER)
        & ((age.try_cast("double") < 18) | (age.try_cast("double") > 100)),
        "garbled_ssn": F.col("ssn") == "#F%$D@*&8",
        "occupation_placeholder": F.col("occupation") == "_______",
    }


def financial_checks() -> dict[str, F.Column]:
    """Dirt in raw applicant financials (true when the row shows it)."""
    return {
        "income_with_underscore": F.col("annual_income").contains("_"),
        "credit_mix_placeholder": F.col("credit_mix") == "_",
        "behaviour_placeholder": F.col("payment_behaviour") == "!@9#%8",
    }


def _count_checks(df: DataFrame, checks: dict[str, F.Column]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in checks.items()])
    return counts.unpivot([], list(checks), "check", "n_rows")


def dirty_value_counts(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """Raw rows showing each known kind of dirt (NULLs never count)."""
    return _count_checks(attributes, attribute_checks()).unionByName(
        _count_checks(financials, financial_checks()))


PROFILED_TEXT_NUMBERS = ["annual_income", "num_of_loan", "num_of_delayed_payment",
                         "outstanding_debt", "monthly_balance"]
PROFILED_TYPED_NUMBERS = ["num_bank_accounts", "num_credit_card", "interest_rate",
                          "delay_from_due_date"]


def profiled_values(financials: DataFrame) -> DataFrame:
    """(column_name, value) pairs of the profiled financial columns, underscores removed."""
    cols = ([C.parse_number(c).alias(c) for c in PROFILED_TEXT_NUMBERS]
            + [F.col(c).cast("double").alias(c) for c in PROFILED_TYPED_NUMBERS])
    names = PROFILED_TEXT_NUMBERS + PROFILED_TYPED_NUMBERS
    return financials.select(*cols).unpivot([], names, "column_name", "value")


def _all_columns(spark: SparkSession, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], "column_name string")


def numeric_profile(financials: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Count, min, max and the 0.99 quantile of each profiled column.

    The quantile is exact (linear interpolation) through the distributed
    ranking helper, or Spark's approximate percentile when
    ``approx_accuracy`` is given.  An all-NULL column gets NULL statistics.
    """
    values = profiled_values(financials)
    stats = values.groupBy("column_name").agg(
        F.count("value").alias("n_values"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *([F.percentile_approx("value", 0.99, approx_accuracy).alias("p99_approx")]
          if approx_accuracy else []))
    names = _all_columns(financials.sparkSession, PROFILED_TEXT_NUMBERS + PROFILED_TYPED_NUMBERS)
    out = names.join(stats, "column_name", "left")
    if approx_accuracy:
        return out.select("column_name", F.coalesce("n_values", F.lit(0)).alias("n_values"),
                          "min_value", "max_value", "p99_approx")
    p99 = exact_quantiles(values, ["column_name"], "value", [0.99]).select(
        "column_name", F.col("quantile").alias("p99"))
    return (out.join(p99, "column_name", "left")
            .select("column_name", F.coalesce("n_values", F.lit(0)).alias("n_values"),
                    "min_value", "max_value", "p99"))


CATEGORICAL_SOURCES = {"occupation": "applicant_attributes", "credit_mix": "applicant_financials",
                       "payment_of_min_amount": "applicant_financials",
                       "payment_behaviour": "applicant_financials"}


def category_values(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """(column_name, value) for the four raw categorical columns, NULLs kept."""
    fin_cols = [c for c, t in CATEGORICAL_SOURCES.items() if t == "applicant_financials"]
    return (attributes.select(F.lit("occupation").alias("column_name"),
                              F.col("occupation").alias("value"))
            .unionByName(financials.select(*fin_cols)
                         .unpivot([], fin_cols, "column_name", "value")))


def category_domains(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """Distinct raw values of each categorical column, NULL included, with row counts."""
    return (category_values(attributes, financials).groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def top_categories(df: DataFrame, column: str = "occupation", k: int = 20) -> DataFrame:
    """The k most frequent non-NULL values; ties go to the smaller value (binary order)."""
    top = (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
           .agg(F.count(F.lit(1)).alias("n_rows"))
           .orderBy(F.col("n_rows").desc(), F.col("value").asc()).limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col("value").asc()))
    return top.select(rank.cast("int").alias("rank"), "value", "n_rows")


def offending_rows(attributes: DataFrame, rule: str, n: int = 20) -> DataFrame:
    """The first ``n`` raw attribute rows breaking ``rule``, by (customer_id, snapshot_date)."""
    predicate = attribute_checks()[rule]
    cols = attributes.columns
    return (attributes.where(F.coalesce(predicate, F.lit(False)))
            .orderBy("customer_id", "snapshot_date", *[c for c in cols
                                                       if c not in ("customer_id", "snapshot_date")])
            .limit(n))


def snapshots_per_customer(clickstream: DataFrame) -> DataFrame:
    """Distinct clickstream months per customer, summarised over customers."""
    per_customer = (clickstream.where(F.col("customer_id").isNotNull())
                    .select("customer_id", "snapshot_date").distinct()
                    .groupBy("customer_id").agg(F.count("snapshot_date").alias("n_months")))
    return per_customer.agg(F.count(F.lit(1)).alias("n_customers"),
                            F.min("n_months").alias("min_months"),
                            F.max("n_months").alias("max_months"),
                            F.avg("n_months").alias("mean_months"))


def _key_presence(base: DataFrame, other: DataFrame, key: str) -> DataFrame:
    a = base.where(F.col(key).isNotNull()).select(key, F.lit(1).alias("in_base"), F.lit(0).alias("in_other"))
    k = other.where(F.col(key).isNotNull()).select(key, F.lit(0).alias("in_base"), F.lit(1).alias("in_other"))
    return a.unionByName(k).groupBy(key).agg(F.max("in_base").alias("in_base"),
                                             F.max("in_other").alias("in_other"))


def key_coverage(base: DataFrame, other: DataFrame, key: str = "customer_id") -> DataFrame:
    """Customers with and without clickstream, and |K| / |A| as a percentage.

    The percentage divides all clickstream customers (not only applicants)
    by the applicant customers, so it can pass 100.
    """
    presence = _key_presence(base, other, key)
    counts = presence.agg(F.sum("in_other").alias("with_clickstream"),
                          F.count_if((F.col("in_base") == 1) & (F.col("in_other") == 0))
                          .alias("without_clickstream"),
                          F.sum("in_base").alias("n_base"))
    return counts.select(F.col("with_clickstream").cast("bigint"),
                         F.col("without_clickstream").cast("bigint"),
                         F.round(100.0 * F.col("with_clickstream") / F.col("n_base"), 1)
                         .alias("coverage_pct"))


def missing_keys(base: DataFrame, other: DataFrame, key: str = "customer_id") -> DataFrame:
    """Distinct non-NULL keys of ``base`` that never appear in ``other``."""
    return (base.where(F.col(key).isNotNull()).select(key).distinct()
            .join(other.where(F.col(key).isNotNull()).select(key), key, "left_anti"))


def approx_distinct_customers(tables: dict[str, DataFrame], rsd: float = 0.02) -> DataFrame:
    """Rows (exact) and approximate distinct customers per source and month (HyperLogLog++)."""
    return _union([
        df.groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
        .select(F.lit(name).alias("table_name"), "snapshot_date", "n_rows", "approx_customers")
        for name, df in tables.items()])


def month_spine_counts(spark: SparkSession, ledger: DataFrame, start, end) -> DataFrame:
    """First-of-month dates from start's month to ``end`` with the ledger rows of each month."""
    spine = month_spine(spark, start, end)
    counts = (ledger.groupBy(F.trunc("snapshot_date", "MM").alias("snapshot_date"))
              .agg(F.count(F.lit(1)).alias("n_ledger_rows")))
    return (spine.join(counts, "snapshot_date", "left")
              .select("snapshot_date", F.coalesce("n_ledger_rows", F.lit(0)).alias("n_ledger_rows")))


def monthly_row_counts(spark: SparkSession, tables: dict[str, DataFrame], first, last) -> DataFrame:
    """Raw rows per source and month of the spine; months without rows show 0."""
    spine = month_spine(spark, first, last)
    grid = _union([spine.select(F.lit(n).alias("table_name"), "snapshot_date") for n in tables])
    counts = _union([df.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(n).alias("table_name"), "snapshot_date", "n_rows")
                     for n, df in tables.items()])
    return (grid.join(counts, ["table_name", "snapshot_date"], "left")
            .select("table_name", "snapshot_date", F.coalesce("n_rows", F.lit(0)).alias("n_rows")))


NATURAL_KEYS = {"loan_ledger": ["loan_id", "snapshot_date"],
                "score_log": ["model_version", "customer_id", "snapshot_date"]}


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeated rows and conflicting natural keys per source.

    Rows are first grouped by all columns (NULLs equal), then those distinct
    rows by natural key: a key with more than one distinct row conflicts.
    Both steps aggregate map-side, so a hot key costs one row per task.
    """
    frames = []
    for name, df in tables.items():
        key = NATURAL_KEYS.get(name, ["customer_id", "snapshot_date"])
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = distinct_rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_variants"),
                                                  F.sum("_n").alias("_rows"))
        frames.append(per_key.agg(
            F.sum("_rows").cast("bigint").alias("n_rows"),
            F.sum("_variants").cast("bigint").alias("n_distinct_rows"),
            F.count(F.lit(1)).alias("n_keys"),
            F.count_if(F.col("_variants") > 1).alias("n_conflicting_keys"))
            .select(F.lit(name).alias("table_name"), "*"))
    return _union(frames)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the profiling reports.

_MONTHLY_SOURCES = ["loan_ledger", "applicant_attributes", "applicant_financials", "clickstream"]

SOURCE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, "
    f"(SELECT count(*) FROM (DESCRIBE {t}))::INTEGER AS n_columns, "
    f"count(DISTINCT customer_id) AS n_customers FROM {t}" for t in _MONTHLY_SOURCES)

_AGE = "replace(age, '_', '')"
DIRTY_VALUE_COUNTS_SQL = f"""
SELECT 'age_with_underscore' AS "check", count(*) FILTER (WHERE contains(age, '_')) AS n_rows
  FROM applicant_attributes
UNION ALL SELECT 'age_out_of_range', count(*) FILTER (WHERE regexp_matches({_AGE}, '^-?[0-9]+$')
  AND (TRY_CAST({_AGE} AS DOUBLE) < 18 OR TRY_CAST({_AGE} AS DOUBLE) > 100)) FROM applicant_attributes
UNION ALL SELECT 'garbled_ssn', count(*) FILTER (WHERE ssn = '#F%$D@*&8') FROM applicant_attributes
UNION ALL SELECT 'occupation_placeholder', count(*) FILTER (WHERE occupation = '_______')
  FROM applicant_attributes
UNION ALL SELECT 'income_with_underscore', count(*) FILTER (WHERE contains(annual_income, '_'))
  FROM applicant_financials
UNION ALL SELECT 'credit_mix_placeholder', count(*) FILTER (WHERE credit_mix = '_') FROM applicant_financials
UNION ALL SELECT 'behaviour_placeholder', count(*) FILTER (WHERE payment_behaviour = '!@9#%8')
  FROM applicant_financials"""


def _profile_values_sql() -> str:
    num = r"'^-?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"
    parts = []
    for c in PROFILED_TEXT_NUMBERS:
        s = f"replace({c}, '_', '')"
        parts.append(f"SELECT '{c}' AS column_name, CASE WHEN regexp_matches({s}, {num}) "
                     f"THEN TRY_CAST({s} AS DOUBLE) END AS value FROM applicant_financials")
    for c in PROFILED_TYPED_NUMBERS:
        parts.append(f"SELECT '{c}', CAST({c} AS DOUBLE) FROM applicant_financials")
    return " UNION ALL ".join(parts)


NUMERIC_PROFILE_SQL = f"""WITH v AS ({_profile_values_sql()})
SELECT column_name, count(value) AS n_values, min(value) AS min_value, max(value) AS max_value,
       quantile_cont(value, 0.99) AS p99
FROM v GROUP BY column_name"""

CATEGORY_DOMAINS_SQL = """
SELECT 'occupation' AS column_name, occupation AS value, count(*) AS n_rows
  FROM applicant_attributes GROUP BY occupation
UNION ALL SELECT 'credit_mix', credit_mix, count(*) FROM applicant_financials GROUP BY credit_mix
UNION ALL SELECT 'payment_of_min_amount', payment_of_min_amount, count(*) FROM applicant_financials
  GROUP BY payment_of_min_amount
UNION ALL SELECT 'payment_behaviour', payment_behaviour, count(*) FROM applicant_financials
  GROUP BY payment_behaviour"""

TOP_CATEGORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, value COLLATE "binary" ASC) AS INTEGER) AS rank,
       value, n_rows
FROM (SELECT occupation AS value, count(*) AS n_rows FROM applicant_attributes
      WHERE occupation IS NOT NULL GROUP BY occupation)
QUALIFY rank <= 20"""

SNAPSHOTS_PER_CUSTOMER_SQL = """
SELECT count(*) AS n_customers, min(n) AS min_months, max(n) AS max_months, avg(n) AS mean_months
FROM (SELECT customer_id, count(DISTINCT snapshot_date) AS n FROM clickstream
      WHERE customer_id IS NOT NULL GROUP BY customer_id)"""

KEY_COVERAGE_SQL = """
WITH a AS (SELECT DISTINCT customer_id FROM applicant_attributes WHERE customer_id IS NOT NULL),
     k AS (SELECT DISTINCT customer_id FROM clickstream WHERE customer_id IS NOT NULL)
SELECT (SELECT count(*) FROM k) AS with_clickstream,
       (SELECT count(*) FROM a WHERE customer_id NOT IN (SELECT customer_id FROM k)) AS without_clickstream,
       round(100.0 * (SELECT count(*) FROM k) / (SELECT count(*) FROM a), 1) AS coverage_pct"""

MISSING_KEYS_SQL = """
SELECT DISTINCT customer_id FROM applicant_attributes
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM clickstream WHERE customer_id IS NOT NULL)"""

_SPINE = ("SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))"
          " AS DATE) AS snapshot_date")

MONTH_SPINE_SQL = f"""WITH spine AS ({_SPINE})
SELECT s.snapshot_date, count(l.snapshot_date) AS n_ledger_rows
FROM spine s LEFT JOIN loan_ledger l ON date_trunc('month', l.snapshot_date) = s.snapshot_date
GROUP BY s.snapshot_date"""

MONTHLY_ROW_COUNTS_SQL = f"WITH spine AS ({_SPINE}) " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, s.snapshot_date, count(x.snapshot_date) AS n_rows FROM spine s "
    f"LEFT JOIN {t} x ON x.snapshot_date = s.snapshot_date GROUP BY s.snapshot_date"
    for t in _MONTHLY_SOURCES + ["score_log"])


def _duplicate_sql(t: str, key: list[str]) -> str:
    k = ", ".join(key)
    return (f"SELECT '{t}' AS table_name, sum(n)::BIGINT AS n_rows, sum(v)::BIGINT AS n_distinct_rows, "
            f"count(*) AS n_keys, count(*) FILTER (WHERE v > 1) AS n_conflicting_keys FROM ("
            f"SELECT {k}, count(*) AS v, sum(n) AS n FROM (SELECT *, count(*) AS n FROM {t} "
            f"GROUP BY ALL) GROUP BY {k})")


DUPLICATE_ROW_REPORT_SQL = " UNION ALL ".join(
    _duplicate_sql(t, NATURAL_KEYS.get(t, ["customer_id", "snapshot_date"]))
    for t in _MONTHLY_SOURCES + ["score_log"])

OFFENDING_ROWS_SQL = """SELECT * FROM applicant_attributes WHERE ssn = '#F%$D@*&8'
ORDER BY customer_id NULLS FIRST, snapshot_date NULLS FIRST, name NULLS FIRST, age NULLS FIRST,
         ssn NULLS FIRST, occupation NULLS FIRST
LIMIT 20"""
