"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

A job reads the raw tables it needs (declared schemas, one parquet file or
folder per table), runs the operators and returns a DataFrame.  Jobs whose
purpose is to build a stored table write it, partitioned by month, under a
fresh folder in the session's shared checkpoint folder and return what they
read back.  Defaults are the pipeline's standard parameters: months
2023-01-01 to 2024-12-01, labels at 30 dpd and 6 months on book, train date
2024-09-01.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskmart.functions.dates import add_months, month_list
from riskmart.operators import (borrowers, bureau, datasets, drift, fairness, gold, ledger_reports, monitoring, preprocess, profiling,
                                reasons, registry, scores, scoring, screening, silver, training)
from riskmart.operators.common import checkpointed, keep_months
from riskmart.plans import cycle, feature_refresh, medallion, refresh, upsert
from riskmart.schemas import RAW_SCHEMAS
from riskmart.session import work_dir
from riskmart.sources.store import exists, read_months, read_store, write_months, write_single_csv
from riskmart.sources.tables import read_csv, read_table
from riskmart.streaming import ledger_ingest

FIRST_MONTH = dt.date(2023, 1, 1)
LAST_MONTH = dt.date(2024, 12, 1)
TRAIN_DATE = dt.date(2024, 9, 1)


def _stored(spark: SparkSession, df: DataFrame, name: str, path: str | None, first=FIRST_MONTH,
            last=LAST_MONTH) -> DataFrame:
    """Write ``df`` by month to ``path`` and read it back; no ``first`` means all months."""
    path = path or work_dir(spark, name)
    months = month_list(first, last) if first is not None else None
    write_months(df, path, months, whole=months is None)
    return read_store(spark, path, df.schema)


# ---------------------------------------------------------------- silver / gold


def silver_loans_frame(spark, data_dir, first=FIRST_MONTH, last=LAST_MONTH):
    return silver.silver_loans(read_table(spark, data_dir, "loan_ledger"), first, last)


def silver_attributes_frame(spark, data_dir, first=FIRST_MONTH, last=LAST_MONTH):
    return silver.silver_attributes(read_table(spark, data_dir, "applicant_attributes"),
                                    first, last)


def silver_financials_frame(spark, data_dir, first=FIRST_MONTH, last=LAST_MONTH):
    return silver.silver_financials(read_table(spark, data_dir, "applicant_financials"),
                                    first, last)


def silver_clickstream_frame(spark, data_dir, first=FIRST_MONTH, last=LAST_MONTH):
    return silver.silver_clickstream(read_table(spark, data_dir, "clickstream"), first, last)


def label_store_frame(spark, data_dir, dpd=30, mob=6):
    return gold.label_store(silver_loans_frame(spark, data_dir, None, None), dpd, mob)


def feature_store_frame(spark, data_dir, first=None, last=None):
    return gold.feature_store(silver_attributes_frame(spark, data_dir, first, last),
                              silver_financials_frame(spark, data_dir, first, last),
                              silver_clickstream_frame(spark, data_dir, None, last))


def silver_loans(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Typed ledger with delinquency columns, written by snapshot month."""
    return _stored(spark, silver_loans_frame(spark, data_dir), "silver_loans", path)


def silver_attributes(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Cleaned applicant attributes without personal data, written by month."""
    return _stored(spark, silver_attributes_frame(spark, data_dir), "silver_attributes", path)


def silver_financials(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Cleaned applicant financials, written by month."""
    return _stored(spark, silver_financials_frame(spark, data_dir), "silver_financials", path)


def silver_clickstream(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Typed monthly clickstream, written by month."""
    return _stored(spark, silver_clickstream_frame(spark, data_dir), "silver_clickstream", path)


def label_store(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Loan labels at 6 months on book (30 dpd), written by label month."""
    return _stored(spark, label_store_frame(spark, data_dir), "label_store", path, None)


def applicant_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned attributes left-joined to the same month's cleaned financials."""
    return gold.applicant_join(silver_attributes_frame(spark, data_dir, None, None),
                               silver_financials_frame(spark, data_dir, None, None))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clickstream mean, deviation and latest row as of each application month."""
    return gold.point_in_time_features(silver_attributes_frame(spark, data_dir, None, None),
                                       silver_clickstream_frame(spark, data_dir, None, None))


def feature_store(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The 89-feature point-in-time store, written by application month."""
    return _stored(spark, feature_store_frame(spark, data_dir), "feature_store", path, None)


# ---------------------------------------------------------------- ledger reports


def default_rate_by_application_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of loans 30 dpd at month six, by application month."""
    return ledger_reports.default_rate_by_application_month(label_store_frame(spark, data_dir))


def vintage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad rate by months on book for loans started before 2024-01-01."""
    return ledger_reports.vintage_curve(silver_loans_frame(spark, data_dir, None, None))


def portfolio_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly loans, balances, overdue totals and 30+ dpd share."""
    return ledger_reports.portfolio_delinquency(silver_loans_frame(spark, data_dir, None, None))


def roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-month movement of loans between days-past-due buckets."""
    return ledger_reports.roll_rates(silver_loans_frame(spark, data_dir, None, None))


def repeat_borrower_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each applicant had repaid earlier loans, as the ledger showed it at application."""
    return borrowers.repeat_borrower_history(silver_attributes_frame(spark, data_dir, None, None),
                                             read_table(spark, data_dir, "loan_ledger"))


def bureau_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Monthly credit-bureau reports, written by month; a report already at ``path`` stays as it is."""
    path = path or work_dir(spark, "bureau_report")
    reports = bureau.bureau_report(read_table(spark, data_dir, "loan_ledger"))
    if exists(spark, path):
        sent = read_store(spark, path, reports.schema).select("snapshot_date").distinct().collect()
        reports = reports.where(~F.col("snapshot_date").isin([r.snapshot_date for r in sent]))
    write_months(reports, path)
    return read_store(spark, path, reports.schema)


def late_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-landing ledger rows per snapshot month (lag 30 days)."""
    return ledger_reports.late_ledger_rows(read_table(spark, data_dir, "loan_ledger"))


def ledger_quality_checks(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rule break counts; rows go to the tables ``passing`` and ``quarantine`` under ``path``."""
    ledger = read_table(spark, data_dir, "loan_ledger")
    passing, failing = ledger_reports.split_quarantine(ledger)
    root = path or work_dir(spark, "ledger_checks")
    write_months(passing, f"{root}/passing", whole=True)
    write_months(failing, f"{root}/quarantine", whole=True)
    return ledger_reports.ledger_quality_checks(ledger)


# ---------------------------------------------------------------- scores and registry



def _latest(spark, data_dir):
    return checkpointed(scores.latest_scores(read_table(spark, data_dir, "score_log")))


def _runs(spark, data_dir):
    return read_table(spark, data_dir, "model_runs")


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score log without rescored and repeated rows."""
    return _latest(spark, data_dir)


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC and Gini per model and application month with matured labels."""
    return scores.score_auc(_latest(spark, data_dir), label_store_frame(spark, data_dir))


def gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaults caught and default rate left at each tenth of a model's scores."""
    return scores.gains_table(_latest(spark, data_dir), label_store_frame(spark, data_dir))


def fairness_audit(spark: SparkSession, data_dir: str, cutoff: float = 0.5) -> DataFrame:
    """Approvals and wrong refusals by age group and occupation, per model."""
    return fairness.fairness_audit(_latest(spark, data_dir), silver_attributes_frame(spark, data_dir, None, None),
                                   label_store_frame(spark, data_dir), cutoff)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows scored and mean score per model and scoring month."""
    live = scores.scoring_months(_latest(spark, data_dir), _runs(spark, data_dir))
    return scores.score_summary(live)


def deployment_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's deployment (first scoring) month and its number of scores."""
    live = scores.scoring_months(_latest(spark, data_dir), _runs(spark, data_dir))
    return scores.deployment_baseline(live)


def score_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each model's monthly scores against its deployment month."""
    live = scores.scoring_months(_latest(spark, data_dir), _runs(spark, data_dir))
    return scores.score_psi(live)


def score_psi_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score PSI that ranks only the baseline scores near each decile, for very large score logs."""
    live = scores.scoring_months(_latest(spark, data_dir), _runs(spark, data_dir))
    return scores.score_psi(live, approx_accuracy=100_000).withColumnRenamed("psi", "psi_approx")


def candidate_leaderboard(spark: SparkSession, data_dir: str, train_date=TRAIN_DATE) -> DataFrame:
    """Candidates of the 2024-09-01 training with rounded metrics."""
    return registry.candidate_leaderboard(_runs(spark, data_dir), train_date)


def _selections(spark, data_dir):
    return registry.select_champion(registry.candidate_leaderboard(_runs(spark, data_dir)))


def select_champion(spark: SparkSession, data_dir: str, selections_path: str | None = None
                    ) -> DataFrame:
    """Each train date's champion; appended to a selections table."""
    picked = _selections(spark, data_dir)
    path = selections_path or work_dir(spark, "selections")
    # One partition per train date: new dates are added, a rerun replaces its date.
    write_months(picked, path, partition_col="selected_on")
    return read_store(spark, path, picked.schema)


def _promotion_log(spark, data_dir):
    return registry.promotion_log(_selections(spark, data_dir),
                                  read_table(spark, data_dir, "promotion_requests"))


def promotion_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selections and promotion requests replayed in time order."""
    return _promotion_log(spark, data_dir)


def _champions(spark, data_dir, first=FIRST_MONTH, last=LAST_MONTH):
    return registry.resolve_champion(spark, _promotion_log(spark, data_dir), first, last)


def resolve_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live champion model of each month, as of that month."""
    return _champions(spark, data_dir)


def cohort_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's matured cohort per scoring month: size, AUC, Gini, rates."""
    latest = _latest(spark, data_dir)
    monitored = monitoring.monitored_scores(latest, _runs(spark, data_dir))
    perf = monitoring.cohort_performance(monitored, latest, label_store_frame(spark, data_dir))
    return perf.select(F.col("model_id").alias("model_version"), "snapshot_date",
                       "n_labels_matured", "auc", "gini", "actual_default_rate",
                       "avg_predicted_prob")


def governance_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retrain / watch / ok verdict per model."""
    latest = _latest(spark, data_dir)
    monitored = monitoring.monitored_scores(latest, _runs(spark, data_dir))
    perf = monitoring.cohort_performance(monitored, latest, label_store_frame(spark, data_dir))
    gov = monitoring.governance(perf, monitoring.drift(monitored))
    return gov.withColumnRenamed("model_id", "model_version")


def monitoring_frame(spark, data_dir):
    latest = _latest(spark, data_dir)
    return monitoring.monitoring_table(latest, label_store_frame(spark, data_dir),
                                       _runs(spark, data_dir), _champions(spark, data_dir))


def monitoring_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The monitoring table, written by model_id and scoring month."""
    table = monitoring_frame(spark, data_dir)
    path = path or work_dir(spark, "model_monitoring")
    write_months(table, path, extra_partitions=("model_id",), whole=True)
    return read_store(spark, path, table.schema)


def monitoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-model report, written as one ordered CSV file."""
    report = monitoring.monitoring_summary(monitoring_frame(spark, data_dir))
    path = work_dir(spark, "monitoring_summary")
    write_single_csv(report, path)
    return read_store(spark, path, report.schema, fmt="csv").orderBy("model_id", "snapshot_date")


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live champion against each other model per month: AUC on one cohort, and PSI."""
    latest, runs = _latest(spark, data_dir), _runs(spark, data_dir)
    psi = checkpointed(scores.score_psi(scores.scoring_months(latest, runs)))
    champions = checkpointed(resolve_champion(spark, data_dir))
    return monitoring.champion_challenger(latest, label_store_frame(spark, data_dir), champions, psi)


def performance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data behind the AUC chart."""
    return monitoring.performance_series(monitoring_frame(spark, data_dir))


def stability_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data behind the PSI chart."""
    return monitoring.stability_series(monitoring_frame(spark, data_dir))


def calibration_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data behind the calibration chart."""
    return monitoring.calibration_series(monitoring_frame(spark, data_dir))


# ---------------------------------------------------------------- profiling



def _sources(spark, data_dir, names):
    return {n: read_table(spark, data_dir, n) for n in names}


_MONTHLY = ["loan_ledger", "applicant_attributes", "applicant_financials", "clickstream"]


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and distinct customers of each raw source."""
    return profiling.source_profile(_sources(spark, data_dir, _MONTHLY))


def dirty_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known kinds of dirt in raw attributes and financials."""
    return profiling.dirty_value_counts(read_table(spark, data_dir, "applicant_attributes"),
                                        read_table(spark, data_dir, "applicant_financials"))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and exact 99th percentile of raw numeric financial columns."""
    return profiling.numeric_profile(read_table(spark, data_dir, "applicant_financials"))


def numeric_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As numeric_profile with an approximate 99th percentile."""
    return profiling.numeric_profile(read_table(spark, data_dir, "applicant_financials"),
                                     approx_accuracy=10_000)


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw values of the categorical columns, NULL included."""
    return profiling.category_domains(read_table(spark, data_dir, "applicant_attributes"),
                                      read_table(spark, data_dir, "applicant_financials"))


def top_categories(spark: SparkSession, data_dir: str, column="occupation", k=20) -> DataFrame:
    """The k most frequent values of a raw categorical column, by default the 20 of occupation."""
    return profiling.top_categories(read_table(spark, data_dir, profiling.CATEGORICAL_SOURCES[column]),
                                    column, k)


def offending_rows(spark: SparkSession, data_dir: str, rule="garbled_ssn", n=20) -> DataFrame:
    """The first 20 attribute rows with a garbled SSN."""
    return profiling.offending_rows(read_table(spark, data_dir, "applicant_attributes"), rule, n)


def snapshots_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clickstream months per customer, summarised."""
    return profiling.snapshots_per_customer(read_table(spark, data_dir, "clickstream"))


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant customers with and without clickstream."""
    return profiling.key_coverage(read_table(spark, data_dir, "applicant_attributes"),
                                  read_table(spark, data_dir, "clickstream"))


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant customers with no clickstream rows at all."""
    return profiling.missing_keys(read_table(spark, data_dir, "applicant_attributes"),
                                  read_table(spark, data_dir, "clickstream"))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per source and month."""
    return profiling.approx_distinct_customers(_sources(spark, data_dir, _MONTHLY))


def month_spine(spark: SparkSession, data_dir: str, start=FIRST_MONTH, end=LAST_MONTH) -> DataFrame:
    """Backfill months 2023-01 to 2024-12 with the ledger rows of each."""
    return profiling.month_spine_counts(spark, read_table(spark, data_dir, "loan_ledger"),
                                        start, end)


def monthly_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per source and month, empty months as zero."""
    return profiling.monthly_row_counts(
        spark, _sources(spark, data_dir, _MONTHLY + ["score_log"]), FIRST_MONTH, LAST_MONTH)


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows and conflicting natural keys per source."""
    return profiling.duplicate_row_report(_sources(spark, data_dir, _MONTHLY + ["score_log"]))


# ---------------------------------------------------------------- training data



def split_labels_frame(spark, data_dir, train_date=TRAIN_DATE):
    return datasets.temporal_split(label_store_frame(spark, data_dir), train_date)


def training_set_frame(spark, data_dir, train_date=TRAIN_DATE):
    """Labels of the training windows with features of the months that they applied in."""
    windows = datasets.split_windows(train_date)
    features = feature_store_frame(spark, data_dir, add_months(windows["train_start"], -6),
                                   add_months(windows["oot_end"], -6))
    return datasets.training_set(split_labels_frame(spark, data_dir, train_date), features)


def assigned_frame(spark, data_dir, train_date=TRAIN_DATE, columns=("*",)):
    """``columns`` of the training-set rows with split train / test / oot, materialised once."""
    rows = checkpointed(training_set_frame(spark, data_dir, train_date).select(*columns))
    return checkpointed(datasets.stratified_split(rows))


SPLIT_COLUMNS = ("loan_id", "label_snapshot_date", "label", "split")


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels tagged train_test or oot for the 2024-09-01 training."""
    return split_labels_frame(spark, data_dir).select("loan_id", "customer_id", "label",
                                                      "snapshot_date", "split")


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels joined to the features of their application month."""
    return training_set_frame(spark, data_dir)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 stratified train/test split of the train_test rows."""
    rows = assigned_frame(spark, data_dir, columns=SPLIT_COLUMNS)
    return rows.where(F.col("split").isin("train", "test"))


def split_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and label rate of the train, test and OOT splits."""
    return datasets.split_stats(assigned_frame(spark, data_dir, columns=SPLIT_COLUMNS))


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each feature alone separates defaults, over the rows to train and test on."""
    rows = training_set_frame(spark, data_dir).where(F.col("split") == "train_test")
    return screening.information_value(rows)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category vocabulary learned on every labelled training row."""
    return preprocess.category_vocabulary(training_set_frame(spark, data_dir))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-store rows encoded against the training vocabulary."""
    entries = preprocess.vocabulary_entries(category_vocabulary(spark, data_dir))
    return preprocess.one_hot_encode(feature_store_frame(spark, data_dir), entries)


def align_features(spark: SparkSession, data_dir: str,
                   model_version="credit_model_logistic_2024_09_01") -> DataFrame:
    """Feature-store inputs forced to a stored model's feature column list."""
    run = scores.latest_runs(_runs(spark, data_dir)).where(F.col("model_version") == model_version)
    columns = [r["feature_columns"] for r in run.select("feature_columns").collect()]
    feature_columns = list(columns[0] or []) if columns else []
    entries = preprocess.vocabulary_entries(category_vocabulary(spark, data_dir))
    inputs = preprocess.model_inputs(feature_store_frame(spark, data_dir), entries,
                                     ["customer_id", "snapshot_date"])
    return preprocess.align_features(inputs, feature_columns)


def _fitted_preprocessing(spark, data_dir, train_date=TRAIN_DATE):
    rows = assigned_frame(spark, data_dir, train_date)
    entries = preprocess.vocabulary_entries(preprocess.category_vocabulary(rows))
    keys = ["loan_id", "label_snapshot_date", "label", "split"]
    inputs = preprocess.model_inputs(rows, entries, keys)
    columns = preprocess.NUMERIC_FEATURES + [e[2] for e in entries]
    stats = preprocess.preprocessing_stats(inputs.where(F.col("split") == "train"), columns,
                                           {e[2] for e in entries})
    return rows, entries, stats


def preprocessing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-only medians, means and population deviations of every model input."""
    return _fitted_preprocessing(spark, data_dir)[2]


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense standardised feature arrays for every training-set row."""
    rows, entries, stats = _fitted_preprocessing(spark, data_dir)
    order = {c: i for i, c in enumerate(preprocess.NUMERIC_FEATURES + [e[2] for e in entries])}
    stat_rows = sorted(((r["column_name"], r["median"], r["mean"], r["std_pop"])
                        for r in stats.collect()), key=lambda t: order[t[0]])
    return preprocess.design_matrix(rows, entries, stat_rows,
                                    ["loan_id", "label_snapshot_date", "label", "split"])


# ---------------------------------------------------------------- training and scoring


SCORING_MONTH = dt.date(2024, 12, 1)

# Search plans of the runnable jobs: 10 grid points at most and 3 stratified folds.  Forests
# and logistic regression search their full grids.  Boosted trees are grown one after another, so
# their jobs use fewer of them and finish in minutes on one machine; pass
# ``training.SearchPlan()`` to the library for the full grids.
FULL = training.SearchPlan(parallelism=8)
FEW_TREES = training.SearchPlan(space=training.SearchSpace(trees=(10, 20)), parallelism=8)
JOB_PLANS = {"boosted_depthwise": FEW_TREES, "boosted_leafwise": FEW_TREES, "random_forest": FULL, "logistic": FULL}


def _search_report(spark, family, run: training.FittedRun) -> DataFrame:
    rows = [(family, i + 1, json.dumps(p, sort_keys=True), float(auc), p == run.params)
            for i, (p, auc) in enumerate(sorted(run.cv_results, key=lambda t: -t[1]))]
    return spark.createDataFrame(
        rows, "model_family string, rank int, hp_params string, mean_cv_auc double, selected boolean")


def _train(spark, data_dir, family, train_date=TRAIN_DATE):
    training.check_family(family)
    rows = assigned_frame(spark, data_dir, train_date)
    return rows, training.train_family(rows, family, JOB_PLANS[family])


def train_boosted_depthwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random search over the depth-wise boosted-tree grid; CV AUC per point."""
    return _search_report(spark, "boosted_depthwise", _train(spark, data_dir, "boosted_depthwise")[1])


def train_boosted_leaf_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random search over the leaf-capped boosted-tree grid; CV AUC per point."""
    return _search_report(spark, "boosted_leafwise", _train(spark, data_dir, "boosted_leafwise")[1])


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression over four penalty strengths; CV AUC per point."""
    return _search_report(spark, "logistic", _train(spark, data_dir, "logistic")[1])


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random search over the random-forest grid; CV AUC per point."""
    return _search_report(spark, "random_forest", _train(spark, data_dir, "random_forest")[1])


def hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random search of 10 of the 18 forest grid points with 3 stratified folds."""
    return _search_report(spark, "random_forest", _train(spark, data_dir, "random_forest")[1])


def _run(spark, data_dir, family, bank, train_date=TRAIN_DATE):
    """Train and save one family; returns the fitted model and its run record."""
    training.check_family(family)
    return scoring.train_and_save(spark, assigned_frame(spark, data_dir, train_date), family, train_date,
                                  JOB_PLANS[family], bank)


def training_run(spark: SparkSession, data_dir: str, train_date=TRAIN_DATE, family: str = "logistic",
                 bank: str | None = None) -> DataFrame:
    """Train one family end to end, save the model and return its run record.

    ``bank`` is the model folder (a fresh one under the checkpoint folder by
    default); the run record is appended to its ``model_runs`` table.
    """
    bank = bank or work_dir(spark, "model_bank")
    return _run(spark, data_dir, family, bank, train_date)[1].drop("trained_at")


def _all_labels_with_features(spark, data_dir):
    labels = label_store_frame(spark, data_dir).withColumn("split", F.lit("all"))
    return datasets.training_set(labels, feature_store_frame(spark, data_dir))


def sanity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leakage check: 200-tree forest, applications before 2024-01 vs later; AUC per split."""
    _, auc = training.sanity_model(_all_labels_with_features(spark, data_dir), dt.date(2024, 1, 1))
    return auc


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most important features of the sanity forest."""
    model, _ = training.sanity_model(_all_labels_with_features(spark, data_dir), dt.date(2024, 1, 1))
    top = training.feature_importance(model, preprocess.NUMERIC_FEATURES)
    return spark.createDataFrame(top, "rank int, feature string, importance double")


def batch_score(spark: SparkSession, data_dir: str, month=SCORING_MONTH, bank: str | None = None,
                version: str | None = None) -> DataFrame:
    """Score one month's applicants with model ``version`` of the model folder ``bank``.

    Without a version, a logistic model is trained and saved there first.
    """
    bank = bank or work_dir(spark, "model_bank")
    if version is None:
        version = _run(spark, data_dir, "logistic", bank)[1].first()["model_version"]
    model, _ = scoring.load_artifact(spark, f"{bank}/{version}")
    feats = feature_store_frame(spark, data_dir, month, month)
    scored = scoring.batch_score(model, feats, version)
    path = work_dir(spark, "predictions")
    write_months(scored, path, [month], extra_partitions=("model_id",))
    return read_store(spark, path, scored.schema)


def score_reasons(spark: SparkSession, data_dir: str, bank: str | None = None, version: str | None = None,
                  path: str | None = None) -> DataFrame:
    """Score every application with a saved logistic model and name what raised its score most.

    Model ``version`` is loaded from the model folder ``bank``.  Without a version, a
    logistic model is trained and saved there first.  Results are written by
    application month to ``path``.
    """
    bank = bank or work_dir(spark, "model_bank")
    if version is None:
        version = _run(spark, data_dir, "logistic", bank)[1].first()["model_version"]
    model, record = scoring.load_artifact(spark, f"{bank}/{version}")
    explained = reasons.score_reasons(model, record.first()["feature_columns"], feature_store_frame(spark, data_dir))
    return _stored(spark, explained, "score_reasons", path, None)


def shadow_score(spark: SparkSession, data_dir: str, month=SCORING_MONTH, bank: str | None = None,
                 path: str | None = None) -> DataFrame:
    """Score one month's applicants with every candidate of the latest training and with the champion.

    Candidates and champion follow from ``model_runs`` and ``promotion_requests``.  A model that
    the folder ``bank`` lacks is trained for its train date and saved there first.  Results
    are keyed by requested and resolved name and written to ``path``.
    """
    bank = bank or work_dir(spark, "model_bank")
    runs = scores.latest_runs(_runs(spark, data_dir)).where(F.col("train_date") <= F.lit(month)).select(
        "model_family", "train_date").collect()  # one row a model
    known = {training.model_version(*r): r for r in runs}
    latest = max((r["train_date"] for r in runs), default=None)
    requested = {v: v for v, r in known.items() if r["train_date"] == latest}
    for r in _champions(spark, data_dir, month, month).collect():
        requested[monitoring.CHAMPION] = r["champion_model"]
    by_date: dict = {}
    for version in set(requested.values()):
        if not exists(spark, f"{bank}/{version}/run"):
            by_date.setdefault(known[version]["train_date"], []).append(version)
    for train_date, versions in by_date.items():
        rows = assigned_frame(spark, data_dir, train_date)
        for family in (known[version]["model_family"] for version in versions):
            scoring.train_and_save(spark, rows, family, train_date, JOB_PLANS[family], bank)
    scored = scoring.shadow_score(spark, feature_store_frame(spark, data_dir, month, month), requested, bank)
    path = path or work_dir(spark, "predictions")
    write_months(scored, path, [month], extra_partitions=("model_id",))
    return read_store(spark, path, scored.schema)


def monthly_cycle(spark: SparkSession, data_dir: str, first=FIRST_MONTH, last=LAST_MONTH, train_date=TRAIN_DATE,
                  path: str | None = None) -> DataFrame:
    """Build, train, select, score and monitor every month of the range; rows written per month and task.

    ``path`` is the lasting store; a later call may add or redo single months.
    """
    return cycle.run_months(spark, _monthly_sources(spark, data_dir), path or work_dir(spark, "cycle"), first, last,
                            train_date, JOB_PLANS)


def model_artifact_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fitted model with its run record, reload both and compare scores row by row."""
    bank = work_dir(spark, "model_bank")
    fitted, record = _run(spark, data_dir, "logistic", bank)
    version = record.first()["model_version"]
    model, stored = scoring.load_artifact(spark, f"{bank}/{version}")
    feats = feature_store_frame(spark, data_dir)
    before = scoring.batch_score(fitted, feats, version).withColumnRenamed(
        "model_predictions", "before")
    after = scoring.batch_score(model, feats, version).withColumnRenamed("model_predictions", "after")
    keys = ["customer_id", "snapshot_date", "model_id", "model_name"]
    # applicants with several rows in a month are paired in the order of their scores
    before = before.withColumn("copy", F.row_number().over(Window.partitionBy(*keys).orderBy("before")))
    after = after.withColumn("copy", F.row_number().over(Window.partitionBy(*keys).orderBy("after")))
    both = before.join(after, [*keys, "copy"], "full_outer")
    compared = both.agg(F.count(F.lit(1)).alias("n_rows"),
                        F.count_if(F.col("before").eqNullSafe(F.col("after"))).alias("n_identical"),
                        F.max(F.abs(F.col("before") - F.col("after"))).alias("max_abs_diff"))
    meta = stored.select("model_version", "train_start", "train_end", "oot_start", "oot_end",
                         "auc_train", "auc_test", "auc_oot", F.size("feature_columns").alias("n_features"))
    return meta.join(compared, F.lit(True), "left")


# ---------------------------------------------------------------- landing, medallion, streams


def _land(spark, raw, name, path, first=FIRST_MONTH, last=LAST_MONTH, fmt="parquet"):
    path = path or work_dir(spark, f"bronze_{name}")
    write_months(keep_months(raw, first, last), path, month_list(first, last), fmt=fmt)
    return read_months(spark, path, raw.schema, first, last, fmt=fmt)


def land_csv(spark: SparkSession, source: str, name: str, path: str | None = None) -> DataFrame:
    """Land the CSV files at ``source``, which hold rows of table ``name``, unchanged by month.

    Months that the files hold rows of are replaced in the table at ``path``; others stay.
    """
    raw = read_csv(spark, source, RAW_SCHEMAS[name])
    path = path or work_dir(spark, f"bronze_{name}")
    write_months(raw, path)
    return read_store(spark, path, raw.schema)


def land_deliveries(spark: SparkSession, deliveries: str, path: str | None = None) -> dict[str, DataFrame]:
    """Land a folder of CSV deliveries, ``<table>/<delivery>/*.csv``, as one table per source."""
    root = path or work_dir(spark, "bronze")
    return {name: land_csv(spark, f"{deliveries}/{name}/*", name, f"{root}/{name}") for name in _MONTHLY}


def bronze_ledger_landing(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Raw ledger landed unchanged by snapshot month (2023-01 to 2024-12)."""
    return _land(spark, read_table(spark, data_dir, "loan_ledger"), "loan_ledger", path)


def bronze_attributes_landing(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Raw applicant attributes landed unchanged, personal data included."""
    return _land(spark, read_table(spark, data_dir, "applicant_attributes"), "applicant_attributes", path)


def bronze_financials_landing(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Raw applicant financials landed unchanged."""
    return _land(spark, read_table(spark, data_dir, "applicant_financials"), "applicant_financials", path)


def bronze_clickstream_landing(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Raw clickstream landed unchanged."""
    return _land(spark, read_table(spark, data_dir, "clickstream"), "clickstream", path)


def _monthly_sources(spark, data_dir):
    return {n: read_table(spark, data_dir, n) for n in _MONTHLY}


def medallion_month(spark: SparkSession, data_dir: str, month=dt.date(2024, 6, 1),
                    path: str | None = None) -> DataFrame:
    """Land, clean, label and featurise one month; rows written per table."""
    root = path or work_dir(spark, "medallion")
    return medallion.run_month(spark, _monthly_sources(spark, data_dir), root, month)


def medallion_backfill(spark: SparkSession, data_dir: str, first=FIRST_MONTH,
                       last=LAST_MONTH, path: str | None = None, run_id: str | None = None) -> DataFrame:
    """Land, clean, label and featurise every month of the range.

    A stopped run goes on where it was if called again with its ``path`` and ``run_id``.
    """
    root = path or work_dir(spark, "medallion")
    return medallion.run_range(spark, _monthly_sources(spark, data_dir), root, first, last, run_id)


def ledger_stream_ingest(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Stream the ledger into an append-only landed table without re-deliveries.

    Called again with the same ``path``, it takes in only the files that are new.
    """
    root = path or work_dir(spark, "ledger_stream")
    ledger_ingest.ingest(spark, f"{data_dir.rstrip('/')}/loan_ledger*.parquet", f"{root}/landed",
                         f"{root}/_checkpoint")
    return ledger_ingest.read_landed(spark, f"{root}/landed")


def ledger_upsert(spark: SparkSession, data_dir: str,
                  cut=dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc),
                  path: str | None = None) -> DataFrame:
    """Current-state ledger at ``path``: rows landed before and after a cut merged as two batches."""
    target = path or work_dir(spark, "ledger_current")
    ledger = read_table(spark, data_dir, "loan_ledger")
    upsert.merge_latest(spark, ledger.where(F.col("ingested_at") < F.lit(cut)), target)
    upsert.merge_latest(spark, ledger.where(F.col("ingested_at") >= F.lit(cut)), target)
    return upsert.read_current(spark, target)


def late_data_refresh(spark: SparkSession, data_dir: str,
                      as_of=dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc),
                      path: str | None = None) -> DataFrame:
    """Add the ledger rows landed from ``as_of`` on to a store of the earlier ones; report per month.

    The store at ``path`` is built first if it is not there.
    """
    root = path or work_dir(spark, "ledger_store")
    ledger = read_table(spark, data_dir, "loan_ledger")
    if not refresh.is_built(spark, root):
        refresh.build(spark, ledger.where(F.col("ingested_at") < F.lit(as_of)), root)
    return refresh.refresh(spark, ledger.where(F.col("ingested_at") >= F.lit(as_of)), root)


def late_feature_refresh(spark: SparkSession, data_dir: str, late_month=dt.date(2024, 3, 1),
                         path: str | None = None) -> DataFrame:
    """Add a missed month of applicant and clickstream rows to a store; the features it can change.

    The store at ``path`` is built first, without that month, if it is not there.
    """
    root = path or work_dir(spark, "feature_store_refresh")
    sources = {n: read_table(spark, data_dir, n) for n in feature_refresh.SOURCES}
    late = F.col("snapshot_date") == F.lit(late_month)
    if not refresh.is_built(spark, root):
        feature_refresh.build(spark, {n: rows.where(~late) for n, rows in sources.items()}, root)
    return feature_refresh.refresh(spark, {n: rows.where(late) for n, rows in sources.items()}, root)


def score_drift_bands(spark: SparkSession, data_dir: str, month=None, path: str | None = None) -> DataFrame:
    """How each model's score bands filled or emptied since deployment, for ``month`` or all months.

    Bands are saved at ``path`` when a model first appears.
    """
    path = path or work_dir(spark, "score_bands")
    live = scores.scoring_months(scores.latest_scores(keep_months(
        read_table(spark, data_dir, "score_log"), month, month)), _runs(spark, data_dir))
    if month is None or not exists(spark, path):
        everything = scores.scoring_months(_latest(spark, data_dir), _runs(spark, data_dir))
        drift.save_bands(everything, path)
        live = everything if month is None else live
    return drift.compare_with_bands(live, spark.read.parquet(path))


def feature_psi(spark: SparkSession, data_dir: str, baseline_month=TRAIN_DATE) -> DataFrame:
    """PSI of each numeric feature per application month after 2024-09-01."""
    features = feature_store_frame(spark, data_dir, baseline_month)
    num = preprocess.numeric_expressions()
    wide = features.select("snapshot_date", *[e.alias(n) for n, e in num.items()])
    return monitoring.feature_psi(checkpointed(wide), list(num), baseline_month)
