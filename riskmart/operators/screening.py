"""Screening of features before training: how well each one alone tells defaults apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.operators.common import checkpointed
from riskmart.operators.datasets import TRAINING_SET_SQL
from riskmart.operators.monitoring import feature_values_sql
from riskmart.operators.preprocess import NUMERIC_FEATURES, numeric_expressions
from riskmart.operators.ranking import bucket_of, decile_edges
from riskmart.schemas import CATEGORICAL_FEATURES


def information_value(rows: DataFrame, n_bins: int = 10, eps: float = 1e-6) -> DataFrame:
    """Information value of every feature of labelled feature-store rows.

    Numeric features are cut at their own deciles, each category is a bin, and NULLs
    form one further bin.  With g and b a bin's shares of all non-defaults and all
    defaults, plus ``eps``, the value is the sum of (g - b) * ln(g / b); it is NULL if
    ``rows`` lack a class.  Only counts per bin are shuffled, except for the ranking
    of numeric values that finds the deciles.
    """
    numbers = numeric_expressions()
    inputs = checkpointed(rows.select("label", *[e.alias(n) for n, e in numbers.items()], *CATEGORICAL_FEATURES))
    values = inputs.unpivot(["label"], list(numbers), "column_name", "value")
    edges = checkpointed(decile_edges(values, ["column_name"], "value", n_bins))
    numeric = values.join(edges, "column_name", "left").select("label", "column_name", F.when(
        F.col("value").isNotNull(), bucket_of(F.col("value"), F.col("edges"))).cast("string").alias("bin"))
    categories = inputs.unpivot(["label"], CATEGORICAL_FEATURES, "column_name", "bin")
    bins = numeric.unionByName(categories).groupBy("column_name", "bin").agg(
        F.count_if(F.col("label") == 0).alias("n_good"), F.count_if(F.col("label") == 1).alias("n_bad"))

    def share(count: str) -> F.Column:
        return F.try_divide(F.col(count), F.sum(count).over(Window.partitionBy("column_name"))) + eps

    shares = bins.select("column_name", F.when(F.col("bin").isNull(), F.col("n_good") + F.col("n_bad"))
                         .otherwise(0).alias("n_null"), share("n_good").alias("g"), share("n_bad").alias("b"))
    return shares.groupBy("column_name").agg(
        F.sum("n_null").alias("n_null"),
        F.sum((F.col("g") - F.col("b")) * F.log(F.col("g") / F.col("b"))).alias("iv"))


# Reference SQL (DuckDB dialect).  Its standard deviations carry rounding noise, so they are
# rounded before they are ranked; otherwise equal ones could fall on both sides of an edge.
INFORMATION_VALUE_SQL = f"""WITH labelled AS (SELECT * FROM ({TRAINING_SET_SQL}) WHERE split = 'train_test'),
wide AS (SELECT label, {feature_values_sql()}, {", ".join(CATEGORICAL_FEATURES)} FROM labelled),
numbers AS (SELECT label, column_name,
            CASE WHEN column_name LIKE 'fe_%_std' THEN round(value, 9) ELSE value END AS value
            FROM (SELECT label, {", ".join(NUMERIC_FEATURES)} FROM wide)
            UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(NUMERIC_FEATURES)}))),
edges AS (SELECT column_name, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS edges
          FROM numbers GROUP BY column_name),
bins AS (
  SELECT label, column_name, CASE WHEN value IS NOT NULL THEN
         CAST(len(list_filter(edges, lambda x: x <= value)) AS VARCHAR) END AS bin
  FROM numbers JOIN edges USING (column_name)
  UNION ALL
  FROM (SELECT label, {", ".join(CATEGORICAL_FEATURES)} FROM wide)
  UNPIVOT INCLUDE NULLS (bin FOR column_name IN ({", ".join(CATEGORICAL_FEATURES)})) SELECT label, column_name, bin
),
counts AS (SELECT column_name, bin, count(*) FILTER (WHERE label = 0) AS n_good,
                  count(*) FILTER (WHERE label = 1) AS n_bad FROM bins GROUP BY ALL),
shares AS (
  SELECT column_name, CASE WHEN bin IS NULL THEN n_good + n_bad ELSE 0 END AS n_null,
         n_good / nullif(sum(n_good) OVER (PARTITION BY column_name), 0) + 1e-6 AS g,
         n_bad / nullif(sum(n_bad) OVER (PARTITION BY column_name), 0) + 1e-6 AS b
  FROM counts
)
SELECT column_name, sum(n_null)::BIGINT AS n_null, sum((g - b) * ln(g / b)) AS iv FROM shares GROUP BY column_name"""
