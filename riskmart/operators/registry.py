"""Model registry: leaderboards, champion selection, promotion replay and the
champion alias resolved per month.

The registry tables (runs, selections, promotion requests) hold one row per
trained model or manual request; they are small by nature.  Promotion replay
orders the whole event log in one window, which is fine at that size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskmart.functions.dates import month_spine
from riskmart.operators.scores import latest_runs


def candidate_leaderboard(model_runs: DataFrame, train_date=None) -> DataFrame:
    """Candidates (latest run per version) with 4-decimal AUCs, OOT Gini and overfit gap."""
    runs = latest_runs(model_runs)
    if train_date is not None:
        runs = runs.where(F.col("train_date") == F.lit(train_date).cast("date"))
    return runs.select(
        "model_version", "model_family", "train_date",
        F.round("auc_train", 4).alias("auc_train"), F.round("auc_test", 4).alias("auc_test"),
        F.round("auc_oot", 4).alias("auc_oot"),
        F.round(2 * F.col("auc_oot") - 1, 4).alias("gini_oot"),
        F.round(F.col("auc_train") - F.col("auc_test"), 4).alias("overfit_gap"),
        "hp_params")


def select_champion(leaderboard: DataFrame, max_gap: float = 0.10) -> DataFrame:
    """Each train date's winner: best OOT AUC among candidates with gap <= ``max_gap``.

    When nobody is eligible everybody is; test AUC, then the smallest name,
    break ties; a NULL OOT AUC ranks below any value.
    """
    by_date = Window.partitionBy("train_date")
    order = by_date.orderBy(
        F.coalesce(F.col("overfit_gap") <= max_gap, F.lit(False)).desc(),
        F.col("auc_oot").desc_nulls_last(), F.col("auc_test").desc_nulls_last(),
        F.col("model_version").asc())
    ranked = leaderboard.select("*", F.row_number().over(order).alias("_rank"),
                                F.count(F.lit(1)).over(by_date).cast("int").alias("n_candidates"))
    return ranked.where(F.col("_rank") == 1).select(
        F.col("train_date").alias("selected_on"), "model_version", "auc_oot", "auc_test",
        "overfit_gap", "n_candidates")


def _midnight_utc(date_col):
    return F.timestamp_seconds(F.unix_date(date_col).cast("bigint") * 86400)


def promotion_log(selections: DataFrame, requests: DataFrame) -> DataFrame:
    """Replay selections and promotion requests in time order.

    The first selection's winner goes live.  A later winner becomes the
    proposal (replacing any older one) unless it is already live.  A request
    naming the current proposal promotes it and clears the proposal; other
    requests change nothing.

    Expressed with windows over the event log: a request is a promotion when
    it is the first request for the winner of the latest selection before it
    and that selection made a proposal.  The live model before any event is
    the model of the latest such promotion or the first winner.
    """
    sel = selections.select(_midnight_utc(F.col("selected_on")).alias("event_time"),
                            F.lit(0).alias("kind"), "model_version")
    req = (requests.select(F.col("requested_at").alias("event_time"), F.lit(1).alias("kind"),
                           "model_version").distinct())
    timeline = Window.orderBy("event_time", "kind", "model_version")
    upto = timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = timeline.rowsBetween(Window.unboundedPreceding, -1)
    events = sel.unionByName(req).select(
        "*", F.sum(1 - F.col("kind")).over(upto).alias("sel_no"))
    events = events.select(
        "*", F.last(F.when(F.col("kind") == 0, F.col("model_version")), ignorenulls=True)
        .over(upto).alias("sel_winner"))
    matches = (F.col("kind") == 1) & (F.col("sel_no") > 1) & (F.col("model_version") == F.col("sel_winner"))
    first_match = Window.partitionBy("sel_no", "model_version", "kind").orderBy("event_time")
    events = events.select(
        "*", (matches & (F.row_number().over(first_match) == 1)).alias("candidate"))
    sets_live = ((F.col("kind") == 0) & (F.col("sel_no") == 1)) | F.col("candidate")
    events = events.select(
        "*", F.last(F.when(sets_live, F.col("model_version")), ignorenulls=True)
        .over(before).alias("live_before"))
    proposes = ((F.col("kind") == 0) & (F.col("sel_no") > 1)
                & (F.col("model_version") != F.col("live_before")))
    events = events.select("*", proposes.alias("proposes"))
    events = events.select(
        "*", F.last(F.when(F.col("kind") == 0, F.col("proposes")), ignorenulls=True)
        .over(upto).alias("sel_proposed"))
    event = (F.when((F.col("kind") == 0) & (F.col("sel_no") == 1), F.lit("live"))
             .when(F.col("proposes"), F.lit("proposed"))
             .when(F.col("candidate") & F.col("sel_proposed"), F.lit("promoted")))
    live_after = (F.when((F.col("kind") == 0) & (F.col("sel_no") == 1), F.col("model_version"))
                  .when(F.col("proposes"), F.col("live_before"))
                  .otherwise(F.col("model_version")))
    return (events.select("event_time", event.alias("event"), "model_version",
                          live_after.alias("live_model_version"))
            .where(F.col("event").isNotNull()))


def resolve_champion(spark: SparkSession, log: DataFrame, first, last) -> DataFrame:
    """The live model for each month: after every promotion-log event before the next month."""
    spine = month_spine(spark, first, last).select(
        "snapshot_date", _midnight_utc(F.add_months("snapshot_date", 1)).alias("event_time"),
        F.lit(0).alias("kind"), F.lit(0).alias("step"),
        F.lit(None).cast("string").alias("live_model_version"))
    events = log.select(F.lit(None).cast("date").alias("snapshot_date"), "event_time",
                        F.lit(1).alias("kind"),
                        # of events at one time, the promotion comes after the proposal
                        F.when(F.col("event") == "promoted", 1).otherwise(0).alias("step"),
                        "live_model_version")
    upto = (Window.orderBy("event_time", "kind", "step")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    asof = spine.unionByName(events).select(
        "snapshot_date", "kind",
        F.last("live_model_version", ignorenulls=True).over(upto).alias("champion_model"))
    return (asof.where((F.col("kind") == 0) & F.col("champion_model").isNotNull())
            .select("snapshot_date", "champion_model"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).  The promotion log is stated as a literal
# replay: a recursive walk over the numbered events carrying (live, proposal).

LEADERBOARD_CTE = """leaderboard AS (
  SELECT model_version, model_family, train_date, round(auc_train, 4) AS auc_train,
         round(auc_test, 4) AS auc_test, round(auc_oot, 4) AS auc_oot,
         round(2 * auc_oot - 1, 4) AS gini_oot, round(auc_train - auc_test, 4) AS overfit_gap, hp_params
  FROM model_runs
  QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY trained_at DESC) = 1
)"""

CANDIDATE_LEADERBOARD_SQL = (f"WITH {LEADERBOARD_CTE} SELECT * FROM leaderboard "
                             "WHERE train_date = DATE '2024-09-01'")

SELECTIONS_CTE = f"""{LEADERBOARD_CTE}, selections AS (
  SELECT train_date AS selected_on, model_version, auc_oot, auc_test, overfit_gap,
         CAST(count(*) OVER (PARTITION BY train_date) AS INTEGER) AS n_candidates
  FROM leaderboard
  QUALIFY row_number() OVER (PARTITION BY train_date ORDER BY COALESCE(overfit_gap <= 0.10, false) DESC,
          auc_oot DESC NULLS LAST, auc_test DESC NULLS LAST, model_version) = 1
)"""

SELECT_CHAMPION_SQL = f"WITH {SELECTIONS_CTE} SELECT * FROM selections"

PROMOTION_LOG_CTE = f"""{SELECTIONS_CTE},
events AS (
  SELECT row_number() OVER (ORDER BY event_time, kind, model_version) AS i, * FROM (
    SELECT CAST(selected_on AS TIMESTAMPTZ) AS event_time, 0 AS kind, model_version FROM selections
    UNION SELECT requested_at, 1, model_version FROM promotion_requests)
),
replay AS (
  SELECT 0::BIGINT AS i, NULL::TIMESTAMPTZ AS event_time, NULL::VARCHAR AS event,
         NULL::VARCHAR AS model_version, NULL::VARCHAR AS live, NULL::VARCHAR AS proposal
  UNION ALL
  SELECT e.i, e.event_time,
    CASE WHEN e.kind = 0 AND r.live IS NULL THEN 'live'
         WHEN e.kind = 0 AND e.model_version <> r.live THEN 'proposed'
         WHEN e.kind = 1 AND e.model_version = r.proposal THEN 'promoted' END,
    e.model_version,
    CASE WHEN e.kind = 0 AND r.live IS NULL THEN e.model_version
         WHEN e.kind = 1 AND e.model_version = r.proposal THEN e.model_version ELSE r.live END,
    CASE WHEN e.kind = 0 AND r.live IS NULL THEN NULL
         WHEN e.kind = 0 AND e.model_version <> r.live THEN e.model_version
         WHEN e.kind = 0 THEN NULL
         WHEN e.kind = 1 AND e.model_version = r.proposal THEN NULL ELSE r.proposal END
  FROM replay r JOIN events e ON e.i = r.i + 1
),
promotion_log AS (
  SELECT event_time, event, model_version, live AS live_model_version FROM replay WHERE event IS NOT NULL
)"""

PROMOTION_LOG_SQL = f"WITH RECURSIVE {PROMOTION_LOG_CTE} SELECT * FROM promotion_log"

RESOLVE_CHAMPION_CTE = f"""{PROMOTION_LOG_CTE},
champion_months AS (
  SELECT s.snapshot_date,
         (SELECT p.live_model_version FROM promotion_log p
          WHERE p.event_time < CAST(s.snapshot_date + INTERVAL 1 MONTH AS TIMESTAMPTZ)
          ORDER BY p.event_time DESC, p.event DESC LIMIT 1) AS champion_model
  FROM (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))
               AS DATE) AS snapshot_date) s
)"""

RESOLVE_CHAMPION_SQL = (f"WITH RECURSIVE {RESOLVE_CHAMPION_CTE} SELECT * FROM champion_months "
                        "WHERE champion_model IS NOT NULL")
