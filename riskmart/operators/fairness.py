"""Whether a model's decisions treat groups of applicants alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.operators.gold import label_store_cte
from riskmart.operators.scores import latest_scores_cte, matured_labels
from riskmart.operators.silver import silver_attributes_cte

#: First ages of the age groups; the last one is open.
AGE_GROUPS = [18, 25, 35, 45, 55, 65]


def age_group(age: Column) -> Column:
    """An age's group, such as '25-34'; NULL below the first group and without an age."""
    group = F.when(age >= AGE_GROUPS[-1], f"{AGE_GROUPS[-1]}+")
    for low, after in reversed(list(zip(AGE_GROUPS, AGE_GROUPS[1:]))):
        group = group.when((age >= low) & (age < after), f"{low}-{after - 1}")
    return group


def fairness_audit(scores: DataFrame, attributes: DataFrame, labels: DataFrame, cutoff: float = 0.5,
                   mob: int = 6) -> DataFrame:
    """Approvals and wrong refusals per model, for each age group and each occupation.

    A score below ``cutoff`` is approved.  ``approval_ratio`` compares a group with the
    model's most approved group of the same attribute.  Refusals of customers who repaid
    and defaults among approved ones come from labels ``mob`` months after the
    application.  Applicants without an attribute form the group 'unknown'.
    """
    keys = ["customer_id", "snapshot_date"]
    cases = (scores.where(F.col("score").isNotNull()).select("model_version", *keys, "score")
             .join(attributes.select(*keys, "age", "occupation"), keys, "left")
             .withColumn("label_date", F.add_months("snapshot_date", mob))
             .join(matured_labels(labels), ["customer_id", "label_date"], "left"))
    approved = F.col("score") < cutoff
    good = F.col("n_labels") - F.col("n_defaults")
    counts = {"n_cases": F.lit(1), "n_approved": F.when(approved, 1), "n_good": good,
              "n_good_refused": F.when(~approved, good), "n_outcomes_approved": F.when(approved, F.col("n_labels")),
              "n_defaults_approved": F.when(approved, F.col("n_defaults"))}
    # one row per model, age group and occupation is left before attributes are set apart
    both = cases.groupBy("model_version", age_group(F.col("age")).alias("age"), "occupation").agg(
        *[F.sum(c).alias(name) for name, c in counts.items()])
    groups = (both.unpivot(["model_version", *counts], ["age", "occupation"], "attribute", "group_value")
              .groupBy("model_version", "attribute", F.coalesce("group_value", F.lit("unknown")).alias("group_value"))
              .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
              .withColumn("approval_rate", F.col("n_approved") / F.col("n_cases")))
    highest = F.max("approval_rate").over(Window.partitionBy("model_version", "attribute"))
    return groups.select(
        "model_version", "attribute", "group_value", "n_cases", "approval_rate",
        F.try_divide("approval_rate", highest).alias("approval_ratio"),
        F.try_divide("n_good_refused", "n_good").alias("good_refusal_rate"),
        F.try_divide("n_defaults_approved", "n_outcomes_approved").alias("approved_default_rate"))


# Reference SQL (DuckDB dialect).
FAIRNESS_AUDIT_SQL = f"""WITH {label_store_cte()}, {latest_scores_cte()}, {silver_attributes_cte()},
cases AS (
  SELECT s.model_version, s.customer_id, s.snapshot_date, s.score < 0.5 AS approved, a.occupation,
         CASE WHEN age >= 65 THEN '65+' WHEN age >= 55 THEN '55-64' WHEN age >= 45 THEN '45-54'
              WHEN age >= 35 THEN '35-44' WHEN age >= 25 THEN '25-34' WHEN age >= 18 THEN '18-24' END AS age
  FROM latest_scores s LEFT JOIN silver_attributes a USING (customer_id, snapshot_date) WHERE s.score IS NOT NULL
),
named AS (
  SELECT *, 'age' AS attribute, COALESCE(age, 'unknown') AS group_value FROM cases
  UNION ALL SELECT *, 'occupation', COALESCE(occupation, 'unknown') FROM cases
),
approvals AS (
  SELECT model_version, attribute, group_value, count(*) AS n_cases, avg(approved::INT) AS approval_rate
  FROM named GROUP BY ALL
),
outcomes AS (
  SELECT model_version, attribute, group_value,
         avg((NOT approved)::INT) FILTER (WHERE label = 0) AS good_refusal_rate,
         avg(label) FILTER (WHERE approved) AS approved_default_rate
  FROM named n JOIN label_store l ON l.customer_id = n.customer_id
       AND l.snapshot_date = CAST(n.snapshot_date + INTERVAL 6 MONTH AS DATE)
  GROUP BY ALL
)
SELECT model_version, attribute, group_value, n_cases, approval_rate,
       approval_rate / nullif(max(approval_rate) OVER (PARTITION BY model_version, attribute), 0) AS approval_ratio,
       good_refusal_rate, approved_default_rate
FROM approvals LEFT JOIN outcomes USING (model_version, attribute, group_value)"""
