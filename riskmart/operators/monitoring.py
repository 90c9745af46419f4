"""Monitoring: cohort performance, drift, governance verdicts and report series.

Everything is computed for every model and scoring month in one plan.  A
monitored ``model_id`` is either a model version or the alias ``champion``;
the alias takes, month by month, the scores of the model that was live then,
and keeps its own drift baseline (its first monitored month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.operators.common import checkpointed
from riskmart.operators.gold import feature_store_cte
from riskmart.operators.preprocess import NUMERIC_FEATURES
from riskmart.operators.ranking import exact_auc, population_stability
from riskmart.operators.registry import RESOLVE_CHAMPION_CTE
from riskmart.operators.scores import (cohort_pairs_cte, cohort_stats, latest_runs, matured_labels,
                                       psi_sql, score_psi, score_summary, scoring_months)

AUC_FLOOR = 0.85
PSI_WATCH = 0.10
PSI_RETRAIN = 0.25
CHAMPION = "champion"


def monitored_scores(latest: DataFrame, model_runs: DataFrame,
                     champions: DataFrame | None = None) -> DataFrame:
    """Live scores keyed by (model_id, model_name): every version, plus the champion alias.

    ``champions`` maps each month to its live model (snapshot_date, champion_model).
    """
    live = scoring_months(latest, model_runs)
    own = live.select(F.col("model_version").alias("model_id"),
                      F.col("model_version").alias("model_name"),
                      "customer_id", "snapshot_date", "score")
    if champions is None:
        return own
    alias = (live.join((champions.withColumnRenamed("champion_model",
                                                                       "model_version")),
                       ["model_version", "snapshot_date"])
             .select(F.lit(CHAMPION).alias("model_id"), F.col("model_version").alias("model_name"),
                     "customer_id", "snapshot_date", "score"))
    return own.unionByName(alias)


def cohort_performance(monitored: DataFrame, all_scores: DataFrame, labels: DataFrame,
                       mob: int = 6) -> DataFrame:
    """Per model_id and scoring month M: the cohort whose labels matured in M.

    The cohort is the model's non-NULL scores of application month M - mob
    joined to the labels dated M.  An empty cohort gives size 0 and NULL metrics.
    """
    months = monitored.select("model_id", "model_name", "snapshot_date").distinct()
    stats = cohort_stats(all_scores, labels, mob).withColumnRenamed("model_version", "model_name")
    joined = months.join(
        stats, (months["model_name"] == stats["model_name"])
        & (F.add_months(months["snapshot_date"], -mob) == stats["application_month"]), "left")
    return joined.select(
        "model_id", months["model_name"], "snapshot_date",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_labels_matured"),
        F.col("auc"), F.round(2 * F.col("auc") - 1, 4).alias("gini"),
        (F.col("n_defaults") / F.col("n")).alias("actual_default_rate"),
        (F.col("score_sum") / F.col("n")).alias("avg_predicted_prob"))


def drift(monitored: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """PSI of each model_id's monthly scores against its first monitored month."""
    return score_psi(monitored, "model_id", approx_accuracy)


def _clean(c):
    return F.when(~F.isnan(c), c)


def verdict(auc, prev_auc, psi):
    """``retrain`` / ``watch`` / ``ok`` from cohort AUC, the previous AUC and PSI.

    Comparisons are strict and NULL (or NaN) never counts as low or high.
    """
    auc, prev_auc, psi = _clean(auc), _clean(prev_auc), _clean(psi)
    low = F.coalesce(auc < AUC_FLOOR, F.lit(False))
    prev_low = F.coalesce(prev_auc < AUC_FLOOR, F.lit(False))
    return (F.when((low & prev_low) | F.coalesce(psi > PSI_RETRAIN, F.lit(False)), F.lit("retrain"))
            .when(low | F.coalesce(psi > PSI_WATCH, F.lit(False)), F.lit("watch"))
            .otherwise(F.lit("ok")))


def governance(cohort: DataFrame, psi: DataFrame, key: str = "model_id") -> DataFrame:
    """Verdict rows per model and scoring month, with the previous row's AUC."""
    rows = psi.join(cohort.select(key, "snapshot_date", "auc"), [key, "snapshot_date"], "left")
    prev = F.lag("auc").over(Window.partitionBy(key).orderBy("snapshot_date"))
    with_prev = rows.select(key, "snapshot_date", "auc", prev.alias("prev_auc"), "psi")
    return with_prev.select("*", verdict(F.col("auc"), F.col("prev_auc"), F.col("psi"))
                            .alias("status"))


MONITORING_COLUMNS = [
    "snapshot_date", "model_id", "model_name", "cohort_application_month", "n_labels_matured",
    "auc", "gini", "actual_default_rate", "avg_predicted_prob", "n_scored_this_month",
    "avg_score_this_month", "psi_vs_deployment", "auc_oot_at_training", "auc_drop", "status",
]


def monitoring_table(latest: DataFrame, labels: DataFrame, model_runs: DataFrame,
                     champions: DataFrame | None, mob: int = 6) -> DataFrame:
    """The 15-column monitoring row per model_id and scoring month.

    The monitored scores (every version plus the champion alias) feed five
    aggregates, so they are checkpointed once.
    """
    monitored = checkpointed(monitored_scores(latest, model_runs, champions))
    summary = score_summary(monitored, "model_id")
    names = monitored.select("model_id", "snapshot_date", "model_name").distinct()
    cohort = cohort_performance(monitored, latest, labels, mob)
    psi = drift(monitored)
    gov = governance(cohort, psi)
    oot = (latest_runs(model_runs).select(
        F.col("model_version").alias("model_name"),
        F.round("auc_oot", 4).alias("auc_oot_at_training")))
    keys = ["model_id", "snapshot_date"]
    rows = (summary.join(names, keys)
            .join(cohort.drop("model_name"), keys, "left")
            .join(gov.select(*keys, "psi", "status"), keys, "left")
            .join(oot, "model_name", "left"))
    return rows.select(
        "snapshot_date", "model_id", "model_name",
        F.date_format(F.add_months("snapshot_date", -mob), "yyyy-MM-dd")
        .alias("cohort_application_month"),
        F.col("n_labels_matured").cast("int").alias("n_labels_matured"),
        "auc", "gini", "actual_default_rate", "avg_predicted_prob",
        F.col("n_scored").cast("int").alias("n_scored_this_month"),
        F.col("avg_score").alias("avg_score_this_month"),
        F.round("psi", 4).alias("psi_vs_deployment"),
        "auc_oot_at_training",
        F.round(F.col("auc_oot_at_training") - F.col("auc"), 4).alias("auc_drop"),
        "status")


SUMMARY_COLUMNS = [c for c in MONITORING_COLUMNS
                   if c not in ("model_name", "avg_score_this_month", "auc_oot_at_training")]


def monitoring_summary(monitoring: DataFrame) -> DataFrame:
    """The 12-column cross-model report, ordered by model_id then month."""
    return monitoring.select(*SUMMARY_COLUMNS).orderBy("model_id", "snapshot_date")


def performance_series(monitoring: DataFrame) -> DataFrame:
    """Monthly AUC per model_id with its first OOT AUC and the AUC floor."""
    first = Window.partitionBy("model_id").orderBy("snapshot_date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return monitoring.select(
        "model_id", "snapshot_date", "auc",
        F.first("auc_oot_at_training").over(first).alias("auc_oot_first"),
        F.lit(AUC_FLOOR).alias("auc_floor"))


def stability_series(monitoring: DataFrame) -> DataFrame:
    """Monthly PSI per model_id with the watch and retrain thresholds."""
    return monitoring.select("model_id", "snapshot_date", "psi_vs_deployment",
                             F.lit(PSI_WATCH).alias("psi_watch"),
                             F.lit(PSI_RETRAIN).alias("psi_retrain"))


def calibration_series(monitoring: DataFrame) -> DataFrame:
    """Predicted default rate per model_id and month, plus one actual rate per month."""
    predicted = monitoring.select(F.lit("predicted").alias("series"),
                                  F.col("model_id").alias("series_name"), "snapshot_date",
                                  F.col("avg_predicted_prob").alias("rate"))
    actual = (monitoring.groupBy("snapshot_date")
              .agg(F.min_by("actual_default_rate", "model_id").alias("rate"))
              .select(F.lit("actual").alias("series"), F.lit("actual").alias("series_name"),
                      "snapshot_date", "rate"))
    return predicted.unionByName(actual)


def champion_challenger(latest: DataFrame, labels: DataFrame, champions: DataFrame, psi: DataFrame,
                        mob: int = 6) -> DataFrame:
    """Each month's live champion against every other scored model.

    Both AUCs are taken on the same cohort: labels of that month whose customer both
    models scored at application.  ``psi`` is the ``score_psi`` of every model;
    a model with no common cohort keeps its row, with size 0 and NULL AUCs.
    """
    scored = latest.where(F.col("score").isNotNull()).select(
        F.add_months("snapshot_date", mob).alias("snapshot_date"), "customer_id", "model_version", "score")
    live = champions.select("snapshot_date", "champion_model")
    champion = (scored.join(live, "snapshot_date").where(F.col("model_version") == F.col("champion_model"))
                .select("snapshot_date", "customer_id", "champion_model", F.col("score").alias("champion_score")))
    cohort = (scored.join(champion, ["snapshot_date", "customer_id"])
              .where(F.col("model_version") != F.col("champion_model"))
              .join(matured_labels(labels).withColumnRenamed("label_date", "snapshot_date"),
                    ["snapshot_date", "customer_id"]))
    sides = cohort.select(
        "snapshot_date", "model_version", "n_defaults", (F.col("n_labels") - F.col("n_defaults")).alias("n_good"),
        F.inline(F.array(F.struct(F.lit("champion").alias("side"), F.col("champion_score").alias("score")),
                         F.struct(F.lit("challenger").alias("side"), F.col("score").alias("score")))))
    keys = ["snapshot_date", "model_version"]
    aucs = exact_auc(sides, [*keys, "side"], "score", "n_defaults", "n_good").groupBy(*keys).agg(
        F.max(F.col("n_pos") + F.col("n_neg")).alias("n_cohort"),
        *[F.max(F.when(F.col("side") == side, F.col("auc"))).alias(f"auc_{side}")
          for side in ("champion", "challenger")])
    champion_psi = psi.select("snapshot_date", F.col("model_version").alias("champion_model"),
                              F.col("psi").alias("psi_champion"))
    return (psi.join(live, "snapshot_date").where(F.col("model_version") != F.col("champion_model"))
            .join(aucs, keys, "left").join(champion_psi, ["snapshot_date", "champion_model"], "left")
            .select("snapshot_date", "champion_model", F.col("model_version").alias("challenger_model"),
                    F.coalesce("n_cohort", F.lit(0)).cast("bigint").alias("n_cohort"),
                    "auc_champion", "auc_challenger",
                    (F.col("auc_challenger") - F.col("auc_champion")).alias("auc_diff"),
                    "psi_champion", F.col("psi").alias("psi_challenger"),
                    (F.col("psi") - F.col("psi_champion")).alias("psi_diff")))


def feature_psi(features: DataFrame, numeric_columns: list[str], baseline_month,
                approx_accuracy: int | None = None) -> DataFrame:
    """PSI of each numeric feature per application month after ``baseline_month``."""
    long = (features.select("snapshot_date",
                            *[F.col(c).cast("double").alias(c) for c in numeric_columns])
            .unpivot(["snapshot_date"], numeric_columns, "column_name", "value"))
    base_month = F.lit(baseline_month).cast("date")
    baseline = long.where(F.col("snapshot_date") == base_month)
    current = long.where(F.col("snapshot_date") > base_month)
    return population_stability(current, baseline, ["column_name"], "snapshot_date", "value",
                                approx_accuracy=approx_accuracy)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the monitoring reports: the champion
# alias from the promotion replay, cohort AUC by its pairwise definition,
# PSI from quantile_cont deciles, and the verdict rules.

def _monitoring_ctes(with_champion: bool) -> str:
    champion = ""
    if with_champion:
        champion = """
  UNION ALL
  SELECT 'champion', l.model_version, l.customer_id, l.snapshot_date, l.score
  FROM live_scores l JOIN champion_months c
    ON c.champion_model = l.model_version AND c.snapshot_date = l.snapshot_date"""
    return f"""{RESOLVE_CHAMPION_CTE}, {cohort_pairs_cte()},
runs AS (SELECT model_version, auc_oot FROM model_runs
         QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY trained_at DESC) = 1),
monitored AS (
  SELECT model_version AS model_id, model_version AS model_name, customer_id, snapshot_date, score
  FROM live_scores{champion}
),
summary AS (
  SELECT model_id, snapshot_date, any_value(model_name) AS model_name, count(*) AS n_scored,
         avg(score) AS avg_score
  FROM monitored GROUP BY model_id, snapshot_date
),
perf AS (
  SELECT s.model_id, s.snapshot_date, s.model_name, COALESCE(c.n, 0) AS n_labels_matured, c.auc,
         round(2 * c.auc - 1, 4) AS gini, c.n_defaults / c.n AS actual_default_rate,
         c.avg_score AS avg_predicted_prob, s.n_scored, s.avg_score
  FROM summary s LEFT JOIN cohort_stats c
    ON c.model_version = s.model_name
   AND c.application_month = CAST(s.snapshot_date - INTERVAL 6 MONTH AS DATE)
),
baseline AS (SELECT * FROM monitored m WHERE snapshot_date =
             (SELECT min(snapshot_date) FROM monitored x WHERE x.model_id = m.model_id)),
{psi_sql('monitored', 'baseline', 'model_id', 'snapshot_date', 'score')},
gov AS (
  SELECT p.model_id, p.snapshot_date, p.auc,
         lag(p.auc) OVER (PARTITION BY p.model_id ORDER BY p.snapshot_date) AS prev_auc, x.psi
  FROM psi x LEFT JOIN perf p USING (model_id, snapshot_date)
),
verdicts AS (
  SELECT *, CASE WHEN (COALESCE(auc < 0.85, false) AND COALESCE(prev_auc < 0.85, false))
                      OR COALESCE(psi > 0.25, false) THEN 'retrain'
                 WHEN COALESCE(auc < 0.85, false) OR COALESCE(psi > 0.10, false) THEN 'watch'
                 ELSE 'ok' END AS status
  FROM gov
),
monitoring AS (
  SELECT p.snapshot_date, p.model_id, p.model_name,
         strftime(CAST(p.snapshot_date - INTERVAL 6 MONTH AS DATE), '%Y-%m-%d') AS cohort_application_month,
         CAST(p.n_labels_matured AS INTEGER) AS n_labels_matured, p.auc, p.gini,
         p.actual_default_rate, p.avg_predicted_prob,
         CAST(p.n_scored AS INTEGER) AS n_scored_this_month, p.avg_score AS avg_score_this_month,
         round(v.psi, 4) AS psi_vs_deployment, round(r.auc_oot, 4) AS auc_oot_at_training,
         round(round(r.auc_oot, 4) - p.auc, 4) AS auc_drop, v.status
  FROM perf p LEFT JOIN verdicts v USING (model_id, snapshot_date)
  LEFT JOIN runs r ON r.model_version = p.model_name
)"""


COHORT_PERFORMANCE_SQL = f"""WITH RECURSIVE {_monitoring_ctes(False)}
SELECT model_id AS model_version, snapshot_date, n_labels_matured, auc, gini, actual_default_rate,
       avg_predicted_prob FROM perf"""

GOVERNANCE_STATUS_SQL = f"""WITH RECURSIVE {_monitoring_ctes(False)}
SELECT model_id AS model_version, snapshot_date, auc, prev_auc, psi, status FROM verdicts"""

MONITORING_TABLE_SQL = f"WITH RECURSIVE {_monitoring_ctes(True)} SELECT * FROM monitoring"

MONITORING_SUMMARY_SQL = f"""WITH RECURSIVE {_monitoring_ctes(True)}
SELECT {", ".join(SUMMARY_COLUMNS)} FROM monitoring ORDER BY model_id, snapshot_date"""

PERFORMANCE_SERIES_SQL = f"""WITH RECURSIVE {_monitoring_ctes(True)}
SELECT model_id, snapshot_date, auc,
       first(auc_oot_at_training ORDER BY snapshot_date) OVER (PARTITION BY model_id) AS auc_oot_first,
       0.85 AS auc_floor FROM monitoring"""

STABILITY_SERIES_SQL = f"""WITH RECURSIVE {_monitoring_ctes(True)}
SELECT model_id, snapshot_date, psi_vs_deployment, 0.10 AS psi_watch, 0.25 AS psi_retrain
FROM monitoring"""

CALIBRATION_SERIES_SQL = f"""WITH RECURSIVE {_monitoring_ctes(True)}
SELECT 'predicted' AS series, model_id AS series_name, snapshot_date, avg_predicted_prob AS rate
FROM monitoring
UNION ALL
SELECT 'actual', 'actual', snapshot_date, arg_min(actual_default_rate, model_id) FROM monitoring
GROUP BY snapshot_date"""


CHAMPION_CHALLENGER_SQL = f"""WITH RECURSIVE {RESOLVE_CHAMPION_CTE}, {cohort_pairs_cte()},
baseline AS (SELECT * FROM live_scores l WHERE snapshot_date =
             (SELECT min(snapshot_date) FROM live_scores x WHERE x.model_version = l.model_version)),
{psi_sql('live_scores', 'baseline', 'model_version', 'snapshot_date', 'score')},
common AS (
  SELECT m.snapshot_date, b.model_version AS challenger_model, l.label, a.score AS champion_score, b.score
  FROM champion_months m
  JOIN label_store l ON l.snapshot_date = m.snapshot_date
  JOIN latest_scores a ON a.model_version = m.champion_model AND a.customer_id = l.customer_id
   AND a.snapshot_date = CAST(m.snapshot_date - INTERVAL 6 MONTH AS DATE)
  JOIN latest_scores b ON b.customer_id = a.customer_id AND b.snapshot_date = a.snapshot_date
   AND b.model_version <> a.model_version
  WHERE a.score IS NOT NULL AND b.score IS NOT NULL
),
sizes AS (SELECT snapshot_date, challenger_model, count(*) AS n FROM common GROUP BY ALL),
aucs AS (
  SELECT p.snapshot_date, p.challenger_model,
         avg((1 + sign(p.champion_score - n.champion_score)) / 2) AS auc_champion,
         avg((1 + sign(p.score - n.score)) / 2) AS auc_challenger
  FROM common p JOIN common n USING (snapshot_date, challenger_model)
  WHERE p.label = 1 AND n.label = 0 GROUP BY ALL
)
SELECT m.snapshot_date, m.champion_model, p.model_version AS challenger_model, COALESCE(s.n, 0) AS n_cohort,
       a.auc_champion, a.auc_challenger, a.auc_challenger - a.auc_champion AS auc_diff,
       c.psi AS psi_champion, p.psi AS psi_challenger, p.psi - c.psi AS psi_diff
FROM champion_months m
JOIN psi p ON p.snapshot_date = m.snapshot_date AND p.model_version <> m.champion_model
LEFT JOIN psi c ON c.snapshot_date = m.snapshot_date AND c.model_version = m.champion_model
LEFT JOIN sizes s ON s.snapshot_date = m.snapshot_date AND s.challenger_model = p.model_version
LEFT JOIN aucs a ON a.snapshot_date = m.snapshot_date AND a.challenger_model = p.model_version"""


def feature_values_sql() -> str:
    from_arrays = {"mean": "fe_mean", "std": "fe_std", "latest": "fe_latest"}
    cols = []
    for name in NUMERIC_FEATURES:
        if name.startswith("fe_") and name.rsplit("_", 1)[1] in from_arrays:
            base, kind = name.rsplit("_", 1)
            idx = int(base.split("_")[1])
            cols.append(f"CAST({from_arrays[kind]}[{idx}] AS DOUBLE) AS {name}")
        else:
            cols.append(f"CAST({name} AS DOUBLE) AS {name}")
    return ", ".join(cols)


FEATURE_PSI_SQL = f"""WITH {feature_store_cte()},
wide AS (SELECT snapshot_date, {feature_values_sql()} FROM feature_store),
long AS (UNPIVOT wide ON {", ".join(NUMERIC_FEATURES)} INTO NAME column_name VALUE value),
long_all AS (
  SELECT w.snapshot_date, c.column_name, l.value
  FROM (SELECT DISTINCT snapshot_date FROM wide) w
  CROSS JOIN (SELECT unnest([{", ".join(repr(c) for c in NUMERIC_FEATURES)}]) AS column_name) c
  LEFT JOIN long l ON l.snapshot_date = w.snapshot_date AND l.column_name = c.column_name
),
feature_baseline AS (SELECT * FROM long WHERE snapshot_date = DATE '2024-09-01'),
feature_current AS (SELECT * FROM long_all WHERE snapshot_date > DATE '2024-09-01'),
{psi_sql('feature_current', 'feature_baseline', 'column_name', 'snapshot_date', 'value')}
SELECT column_name, snapshot_date, psi FROM psi"""
