"""Score-log analytics: de-duplication, exact AUC on matured cohorts, volume and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.operators.common import latest_version
from riskmart.operators.gold import label_store_cte
from riskmart.operators.ranking import cumulative_weights, exact_auc, population_stability

SCORE_KEYS = ["model_version", "customer_id", "snapshot_date"]


def latest_scores(score_log: DataFrame) -> DataFrame:
    """The latest score per model, customer and application month (NULL scores kept)."""
    return latest_version(score_log, SCORE_KEYS, "scored_at").select(
        *SCORE_KEYS, "score", "scored_at")


def latest_runs(model_runs: DataFrame) -> DataFrame:
    """One row per model version: its run with the latest ``trained_at``."""
    return latest_version(model_runs, ["model_version"], "trained_at")


def scoring_months(scores: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Non-NULL latest scores dated on or after their model's train date.

    Earlier months are back-scores: they feed matured-cohort AUC but are not
    monitored as live scoring months.
    """
    train = (latest_runs(model_runs).select("model_version", "train_date"))
    return (scores.where(F.col("score").isNotNull()).join(train, "model_version")
            .where(F.col("snapshot_date") >= F.col("train_date")).drop("train_date"))


def matured_labels(labels: DataFrame) -> DataFrame:
    """Labels pre-aggregated per customer and label month: counts of labels and defaults.

    Joining scores to this instead of to raw label rows keeps a customer with
    very many loans (such as a placeholder id) to one row per month.
    """
    return (labels.groupBy("customer_id", F.col("snapshot_date").alias("label_date"))
            .agg(F.count(F.lit(1)).alias("n_labels"),
                 F.sum(F.col("label").cast("bigint")).alias("n_defaults")))


def matched_scores(scores: DataFrame, labels: DataFrame, mob: int = 6,
                   model_col: str = "model_version") -> DataFrame:
    """Non-NULL scores with the counts of their customer's labels ``mob`` months later."""
    return (scores.where(F.col("score").isNotNull())
            .withColumn("label_date", F.add_months("snapshot_date", mob))
            .join(matured_labels(labels), ["customer_id", "label_date"])
            .select(model_col, F.col("snapshot_date").alias("application_month"), "score",
                    "n_labels", "n_defaults",
                    (F.col("n_labels") - F.col("n_defaults")).alias("n_good")))


def gains_table(scores: DataFrame, labels: DataFrame, mob: int = 6) -> DataFrame:
    """Defaults caught and default rate left at each tenth of a model's scores, riskiest first.

    A score's band is 1 + the whole part of 10 x (pairs with a higher score) / (all
    pairs), so equal scores share a band and a band can be missing.
    """
    pairs = cumulative_weights(matched_scores(scores, labels, mob), ["model_version"], "score",
                               ["n_labels", "n_defaults"])
    banded = pairs.withColumn("band", F.expr(
        "cast(1 + 10 * (total_n_labels - below_n_labels - n_labels) div total_n_labels as int)"))
    bands = banded.groupBy("model_version", "band").agg(
        F.min("score").alias("min_score"), F.sum("n_labels").alias("n_pairs"),
        F.sum("n_defaults").alias("n_defaults"))
    model = Window.partitionBy("model_version")
    so_far = model.orderBy("band").rowsBetween(Window.unboundedPreceding, 0)
    n, bad = F.col("n_pairs"), F.col("n_defaults")
    n_left = F.sum(n).over(model) - F.sum(n).over(so_far)
    bad_left = F.sum(bad).over(model) - F.sum(bad).over(so_far)
    return bands.select(
        "model_version", "band", "min_score", "n_pairs", "n_defaults", (bad / n).alias("default_rate"),
        F.try_divide(F.sum(bad).over(so_far), F.sum(bad).over(model)).alias("default_capture"),
        F.try_divide(F.sum(n - bad).over(so_far), F.sum(n - bad).over(model)).alias("non_default_capture"),
        F.try_divide(bad_left, n_left).alias("remaining_default_rate"))


def cohort_stats(scores: DataFrame, labels: DataFrame, mob: int = 6,
                 model_col: str = "model_version") -> DataFrame:
    """Per model and application month: matched labels, defaults, exact AUC and mean score.

    Non-NULL scores join the labels of the same customer dated ``mob`` months
    after the scored application month (one row per matched label).
    """
    joined = matched_scores(scores, labels, mob, model_col)
    keys = [model_col, "application_month"]
    auc = exact_auc(joined, keys, "score", "n_defaults", "n_good")
    sums = joined.groupBy(*keys).agg(F.sum("n_labels").alias("n"),
                                     F.sum("n_defaults").alias("n_defaults"),
                                     F.sum(F.col("score") * F.col("n_labels")).alias("score_sum"))
    return sums.join(auc.select(*keys, "auc"), keys, "left")


def score_auc(scores: DataFrame, labels: DataFrame, mob: int = 6) -> DataFrame:
    """Exact AUC and Gini per model and application month with matured labels."""
    stats = cohort_stats(latest_scores(scores) if "scored_at" in scores.columns else scores,
                         labels, mob)
    return stats.select("model_version", "application_month", "n", "n_defaults", "auc",
                        (2 * F.col("auc") - 1).alias("gini"))


def score_summary(live_scores: DataFrame, model_col: str = "model_version") -> DataFrame:
    """Rows scored and mean score per model and scoring month."""
    return (live_scores.groupBy(model_col, "snapshot_date")
            .agg(F.count(F.lit(1)).alias("n_scored"), F.avg("score").alias("avg_score")))


def deployment_baseline(live_scores: DataFrame, model_col: str = "model_version") -> DataFrame:
    """Each model's earliest scoring month and the number of scores in it."""
    summary = score_summary(live_scores, model_col)
    return (summary.groupBy(model_col)
            .agg(F.min_by(F.struct("snapshot_date", "n_scored"), "snapshot_date").alias("_first"))
            .select(model_col, F.col("_first.snapshot_date").alias("deployment_month"),
                    F.col("_first.n_scored").alias("n_baseline")))


def baseline_scores(live_scores: DataFrame, model_col: str = "model_version") -> DataFrame:
    """The scores of each model's deployment month."""
    first = live_scores.groupBy(model_col).agg(F.min("snapshot_date").alias("snapshot_date"))
    return live_scores.join((first), [model_col, "snapshot_date"])


def score_psi(live_scores: DataFrame, model_col: str = "model_version",
              approx_accuracy: int | None = None) -> DataFrame:
    """PSI of every scoring month's scores against the model's deployment month (10 bins)."""
    base = baseline_scores(live_scores, model_col)
    return population_stability(live_scores, base, [model_col], "snapshot_date", "score",
                                approx_accuracy=approx_accuracy)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).  AUC is stated by its pairwise definition.


def latest_scores_cte() -> str:
    return """latest_scores AS (
  SELECT model_version, customer_id, snapshot_date, score, scored_at FROM score_log
  QUALIFY row_number() OVER (PARTITION BY model_version, customer_id, snapshot_date
                             ORDER BY scored_at DESC) = 1
), live_scores AS (
  SELECT s.* FROM latest_scores s
  JOIN (SELECT model_version, train_date FROM model_runs
        QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY trained_at DESC) = 1) r
    USING (model_version)
  WHERE s.score IS NOT NULL AND s.snapshot_date >= r.train_date
)"""


LATEST_SCORES_SQL = f"WITH {latest_scores_cte()} SELECT * FROM latest_scores"

SCORE_SUMMARY_SQL = f"""WITH {latest_scores_cte()}
SELECT model_version, snapshot_date, count(*) AS n_scored, avg(score) AS avg_score
FROM live_scores GROUP BY ALL"""

DEPLOYMENT_BASELINE_SQL = f"""WITH {latest_scores_cte()}
SELECT model_version, min(snapshot_date) AS deployment_month,
       count(*) FILTER (WHERE snapshot_date = (SELECT min(snapshot_date) FROM live_scores x
                                               WHERE x.model_version = l.model_version)) AS n_baseline
FROM live_scores l GROUP BY model_version"""


def cohort_pairs_cte() -> str:
    return f"""{label_store_cte()}, {latest_scores_cte()},
cohort AS (
  SELECT s.model_version, s.snapshot_date AS application_month, s.score, l.label
  FROM latest_scores s JOIN label_store l
    ON l.customer_id = s.customer_id AND l.snapshot_date = CAST(s.snapshot_date + INTERVAL 6 MONTH AS DATE)
  WHERE s.score IS NOT NULL
),
cohort_auc AS (
  SELECT p.model_version, p.application_month,
         CASE WHEN count(n.score) = 0 THEN NULL ELSE
           (count(*) FILTER (WHERE p.score > n.score) + 0.5 * count(*) FILTER (WHERE p.score = n.score))
           / count(*) END AS auc
  FROM cohort p JOIN cohort n
    ON p.model_version = n.model_version AND p.application_month = n.application_month
   AND p.label = 1 AND n.label = 0
  GROUP BY ALL
),
cohort_stats AS (
  SELECT c.model_version, c.application_month, count(*) AS n, sum(c.label)::BIGINT AS n_defaults,
         avg(c.score) AS avg_score, avg(c.label) AS default_rate, a.auc
  FROM cohort c LEFT JOIN cohort_auc a USING (model_version, application_month)
  GROUP BY c.model_version, c.application_month, a.auc
)"""


GAINS_TABLE_SQL = f"""WITH {cohort_pairs_cte()},
ranked AS (
  SELECT *, rank() OVER (PARTITION BY model_version ORDER BY score DESC) - 1 AS above,
         count(*) OVER (PARTITION BY model_version) AS n
  FROM cohort
),
bands AS (
  SELECT model_version, CAST(1 + 10 * above // n AS INTEGER) AS band, min(score) AS min_score,
         count(*) AS n_pairs, sum(label)::BIGINT AS n_defaults
  FROM ranked GROUP BY ALL
),
summed AS (
  SELECT *, sum(n_pairs) OVER m AS n, sum(n_defaults) OVER m AS bad,
         sum(n_pairs) OVER t AS n_so_far, sum(n_defaults) OVER t AS bad_so_far
  FROM bands WINDOW m AS (PARTITION BY model_version), t AS (PARTITION BY model_version ORDER BY band)
)
SELECT model_version, band, min_score, n_pairs, n_defaults, n_defaults / n_pairs AS default_rate,
       bad_so_far / nullif(bad, 0) AS default_capture,
       (n_so_far - bad_so_far) / nullif(n - bad, 0) AS non_default_capture,
       (bad - bad_so_far) / nullif(n - n_so_far, 0) AS remaining_default_rate
FROM summed"""

SCORE_AUC_SQL = f"""WITH {cohort_pairs_cte()}
SELECT model_version, application_month, n, n_defaults, auc, 2 * auc - 1 AS gini FROM cohort_stats"""


def psi_sql(values: str, baseline: str, group: str, period: str, value: str) -> str:
    """PSI stated directly: deciles interpolated between ranked baseline values, bins by
    counting edges at or below a value."""
    return f"""psi_ranked AS (
  SELECT {group}, {value}, row_number() OVER (PARTITION BY {group} ORDER BY {value}) - 1 AS k,
         count(*) OVER (PARTITION BY {group}) AS n
  FROM {baseline} WHERE {value} IS NOT NULL
), psi_pos AS (
  SELECT DISTINCT r.{group}, q.q, q.q * (r.n - 1) AS pos
  FROM psi_ranked r CROSS JOIN (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[])
                                AS q) q
), psi_edge_values AS (
  SELECT p.{group}, p.q, p.pos,
         max(CASE WHEN r.k = floor(p.pos) THEN r.{value} END) AS lo,
         max(CASE WHEN r.k = ceil(p.pos) THEN r.{value} END) AS hi
  FROM psi_pos p JOIN psi_ranked r ON r.{group} = p.{group} AND r.k IN (floor(p.pos), ceil(p.pos))
  GROUP BY p.{group}, p.q, p.pos
), psi_edges AS (
  SELECT {group}, list(lo + (pos - floor(pos)) * (hi - lo) ORDER BY q) AS edges
  FROM psi_edge_values GROUP BY {group}
), psi_binned_base AS (
  SELECT b.{group}, len(list_filter(e.edges, lambda x: x <= b.{value})) AS bin
  FROM {baseline} b JOIN psi_edges e USING ({group})
), psi_base AS (
  SELECT {group}, bin, count(*) / sum(count(*)) OVER (PARTITION BY {group}) AS share
  FROM psi_binned_base GROUP BY {group}, bin
), psi_binned_cur AS (
  SELECT c.{group}, c.{period}, len(list_filter(e.edges, lambda x: x <= c.{value})) AS bin
  FROM {values} c JOIN psi_edges e USING ({group}) WHERE c.{value} IS NOT NULL
), psi_cur AS (
  SELECT {group}, {period}, bin, count(*) / sum(count(*)) OVER (PARTITION BY {group}, {period}) AS share
  FROM psi_binned_cur GROUP BY {group}, {period}, bin
), psi_periods AS (
  SELECT DISTINCT c.{group}, c.{period} FROM {values} c JOIN psi_edges e USING ({group})
), psi_grid AS (
  SELECT p.{group}, p.{period}, unnest(range(10)) AS bin FROM psi_periods p
), psi AS (
  SELECT g.{group}, g.{period},
         CASE WHEN bool_or(c.share IS NOT NULL) THEN
           sum((COALESCE(c.share, 0) + 1e-6 - (COALESCE(b.share, 0) + 1e-6))
               * ln((COALESCE(c.share, 0) + 1e-6) / (COALESCE(b.share, 0) + 1e-6))) END AS psi
  FROM psi_grid g
  LEFT JOIN psi_cur c ON c.{group} = g.{group} AND c.{period} = g.{period} AND c.bin = g.bin
  LEFT JOIN psi_base b ON b.{group} = g.{group} AND b.bin = g.bin
  GROUP BY g.{group}, g.{period}
)"""


SCORE_PSI_SQL = f"""WITH {latest_scores_cte()},
baseline AS (SELECT * FROM live_scores l WHERE snapshot_date =
             (SELECT min(snapshot_date) FROM live_scores x WHERE x.model_version = l.model_version)),
{psi_sql('live_scores', 'baseline', 'model_version', 'snapshot_date', 'score')}
SELECT model_version, snapshot_date, psi FROM psi"""
