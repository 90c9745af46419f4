"""Training data: temporal windows, the labelled training set and seeded splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.functions.dates import add_months, as_date
from riskmart.operators.gold import feature_store_cte, label_store_cte
from riskmart.operators.ranking import cumulative_weights
from riskmart.schemas import FEATURE_STORE_COLUMNS

FEATURE_COLUMNS = [c for c in FEATURE_STORE_COLUMNS if c not in ("customer_id", "snapshot_date")]


def split_windows(train_date, train_months: int = 12, oot_months: int = 2) -> dict:
    """Label-date windows: train/test ``[td - 14m, td - 2m)`` and OOT ``[td - 2m, td)``."""
    td = as_date(train_date)
    oot_start = add_months(td, -oot_months)
    train_start = add_months(oot_start, -train_months)
    return {"train_start": train_start, "train_end": oot_start, "oot_start": oot_start,
            "oot_end": td}


def temporal_split(labels: DataFrame, train_date, train_months: int = 12,
                   oot_months: int = 2) -> DataFrame:
    """Labels tagged 'train_test' or 'oot' by label date; rows outside both windows dropped."""
    w = split_windows(train_date, train_months, oot_months)
    d = F.col("snapshot_date")
    split = (F.when((d >= F.lit(w["oot_start"])) & (d < F.lit(w["oot_end"])), F.lit("oot"))
             .when((d >= F.lit(w["train_start"])) & (d < F.lit(w["train_end"])), F.lit("train_test")))
    return (labels.where((d >= F.lit(w["train_start"])) & (d < F.lit(w["oot_end"])))
            .withColumn("split", split))


def training_set(split_labels: DataFrame, features: DataFrame, mob: int = 6) -> DataFrame:
    """Labels left-joined to the features of the application month (label date - mob).

    Labels without features keep NULL features (training keeps them).

    The features arrive dealt by customer and month.  Joining on the month's number
    instead of its date makes Spark deal both sides anew, and only then can it split the many labels of
    one customer, such as a placeholder for loans without an applicant record.
    """
    labels = split_labels.select(
        "loan_id", "customer_id", "label", "label_def",
        F.col("snapshot_date").alias("label_snapshot_date"),
        F.add_months("snapshot_date", -mob).alias("application_date"), "split").withColumn(
        "_month", F.unix_date("application_date"))
    feats = features.select("customer_id", F.unix_date("snapshot_date").alias("_month"), *FEATURE_COLUMNS)
    return (labels.join(feats, ["customer_id", "_month"], "left")
            .select("loan_id", "customer_id", "label", "label_def", "label_snapshot_date",
                    "application_date", "split", *FEATURE_COLUMNS))


def stratified_split(rows: DataFrame, test_fraction: float = 0.2, seed: int = 88,
                     keys: tuple[str, ...] = ("loan_id", "label_snapshot_date")) -> DataFrame:
    """Split 'train_test' rows into 'train' and 'test', keeping each label's share.

    Each row gets a seeded 64-bit hash of its key and its number among the rows
    that share the key; within each label class
    the ``round(test_fraction * n)`` rows with the smallest hashes are the
    test rows.  The ranks come from the distributed ranking helper, so the
    split is exact, repeatable and independent of partitioning, and no class
    is gathered into one task.  Rows of other splits pass through unchanged.
    """
    pool = rows.where(F.col("split") == "train_test")
    same_key = Window.partitionBy(*keys).orderBy(F.xxhash64(*rows.columns))
    hashed = (pool.withColumn("_copy", F.row_number().over(same_key))
              .withColumn("_h", F.xxhash64(*keys, F.when(F.col("_copy") > 1, F.col("_copy")), F.lit(seed)))
              .drop("_copy"))
    ranks = cumulative_weights(hashed.select("label", "_h", F.lit(1).cast("bigint").alias("_one")),
                               ["label"], "_h", ["_one"])
    quota = F.round(F.lit(test_fraction) * F.col("total__one"))
    assigned = (hashed.join(ranks.select("label", "_h", "below__one", "total__one"), ["label", "_h"])
                .withColumn("split", F.when(F.col("below__one") < quota, F.lit("test"))
                            .otherwise(F.lit("train")))
                .drop("_h", "below__one", "total__one"))
    return assigned.select(*rows.columns).unionByName(rows.where(F.col("split") != "train_test"))


def split_stats(rows: DataFrame) -> DataFrame:
    """Rows and label rate per split."""
    return rows.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.avg("label").alias("label_rate"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the windows and the training set.


TEMPORAL_SPLIT_CTE = f"""{label_store_cte()}, temporal_split AS (
  SELECT loan_id, customer_id, label, label_def, snapshot_date,
         CASE WHEN snapshot_date >= DATE '2024-07-01' THEN 'oot' ELSE 'train_test' END AS split
  FROM label_store WHERE snapshot_date >= DATE '2023-07-01' AND snapshot_date < DATE '2024-09-01'
)"""

TEMPORAL_SPLIT_SQL = (f"WITH {TEMPORAL_SPLIT_CTE} "
                      "SELECT loan_id, customer_id, label, snapshot_date, split FROM temporal_split")

_FEATURES = ", ".join(f"f.{c}" for c in FEATURE_COLUMNS)

TRAINING_SET_SQL = f"""WITH {TEMPORAL_SPLIT_CTE.replace(label_store_cte(), label_store_cte()
                                                          .replace("silver_loans", "tl_loans"))},
{feature_store_cte()}
SELECT t.loan_id, t.customer_id, t.label, t.label_def, t.snapshot_date AS label_snapshot_date,
       CAST(t.snapshot_date - INTERVAL 6 MONTH AS DATE) AS application_date, t.split, {_FEATURES}
FROM temporal_split t LEFT JOIN feature_store f
  ON f.customer_id = t.customer_id AND f.snapshot_date = CAST(t.snapshot_date - INTERVAL 6 MONTH AS DATE)"""

CATEGORY_VOCABULARY_SQL = "WITH ts AS (" + TRAINING_SET_SQL + ") " + " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value, '{c}_' || {c} AS feature_name FROM ts "
    f"WHERE {c} IS NOT NULL UNION ALL SELECT '{c}', NULL, '{c}_nan'"
    for c in ("occupation", "credit_mix", "payment_of_min_amount", "payment_behaviour"))
