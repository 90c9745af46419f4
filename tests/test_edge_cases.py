"""Edge cases of the cleaning, delinquency, feature, metric and registry rules,
on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from riskmart import jobs
from riskmart.functions.dates import month_spine
from riskmart.operators import gold, monitoring, preprocess, profiling, ranking, registry, silver
from riskmart.operators.datasets import stratified_split
from riskmart.schemas import APPLICANT_FINANCIALS, CLICKSTREAM, LOAN_LEDGER

D = dt.date
TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _ledger(spark, rows):
    full = []
    for i, (snap, due, overdue) in enumerate(rows):
        full.append((f"LN{i}", f"C{i}", D(2023, 1, 1), 10, 6, 10000.0, due, 0.0, overdue, 5000.0,
                     snap, TS))
    return spark.createDataFrame(full, LOAN_LEDGER)


def test_delinquency_and_labels(spark):
    rows = [(D(2023, 7, 1), 1000.0, 0.0), (D(2023, 7, 1), 1000.0, 1000.0),
            (D(2023, 3, 1), 1000.0, 1000.0), (D(2024, 3, 1), 1000.0, 1000.0),
            (D(2023, 9, 1), 1000.0, 2500.0), (D(2023, 7, 1), 0.0, 0.0),
            (D(2023, 7, 1), 0.0, 500.0), (D(2023, 7, 1), 1000.0, None)]
    out = {r["loan_id"]: r for r in silver.silver_loans(_ledger(spark, rows)).collect()}
    expect = [(0, None, 0), (1, D(2023, 6, 1), 30), (1, D(2023, 2, 1), 28), (1, D(2024, 2, 1), 29),
              (3, D(2023, 6, 1), 92), (0, None, 0), (0, None, None), (0, None, 0)]
    for i, (missed, first, dpd) in enumerate(expect):
        r = out[f"LN{i}"]
        assert (r["installments_missed"], r["first_missed_date"], r["dpd"]) == (missed, first, dpd), i
    labels = {r["loan_id"]: r["label"] for r in
              gold.label_store(silver.silver_loans(_ledger(spark, rows))).collect()}
    assert [labels[f"LN{i}"] for i in range(8)] == [0, 1, 0, 0, 1, 0, 0, 0]


def test_exact_decimal_instalments(spark):
    # 2.1 / 0.7 is 3 exactly; binary doubles would round the quotient up to 4.
    out = silver.silver_loans(_ledger(spark, [(D(2023, 7, 1), 0.7, 2.1)])).collect()[0]
    assert out["installments_missed"] == 3


def test_restatement_latest_wins(spark):
    base = (f"LN1", "C1", D(2023, 1, 1), 10, 3, 1000.0, 100.0, 0.0, 100.0, 700.0, D(2023, 4, 1))
    rows = [base + (TS,), base[:8] + (0.0, 700.0, D(2023, 4, 1), TS + dt.timedelta(days=3))]
    out = silver.silver_loans(spark.createDataFrame(rows, LOAN_LEDGER)).collect()
    assert len(out) == 1 and out[0]["overdue_amt"] == 0 and out[0]["dpd"] == 0


def test_attribute_cleaning(spark):
    rows = [("C1", "n", a, "s", o, D(2023, 1, 1)) for a, o in
            [("34_", "_______"), ("18", "Doctor"), ("100", " doctor "), ("17", None),
             ("101", "x"), ("-500", "x"), ("", "x"), (None, "x"), ("4.5", "x")]]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "customer_id string, name string, age string, ssn string, "
                                     "occupation string, snapshot_date date")
    out = silver.silver_attributes(df).collect()
    assert len(out) == 9
    ages = sorted((r["age"] for r in out), key=lambda x: (x is None, x))
    assert ages[:3] == [18, 34, 100] and ages[3:] == [None] * 6
    occ = {r["occupation"] for r in out}
    assert None in occ and " doctor " in occ and "_______" not in occ


def _fin(spark, **over):
    base = {f.name: None for f in APPLICANT_FINANCIALS.fields}
    base.update(customer_id="C1", snapshot_date=D(2023, 1, 1))
    base.update(over)
    return spark.createDataFrame([tuple(base[f.name] for f in APPLICANT_FINANCIALS.fields)],
                                 APPLICANT_FINANCIALS)


@pytest.mark.parametrize("over,column,expected", [
    ({"amount_invested_monthly": "__10000__"}, "amount_invested_monthly", 10000.0),
    ({"changed_credit_limit": "_"}, "changed_credit_limit", None),
    ({"annual_income": "0"}, "annual_income", None),
    ({"annual_income": "300000_"}, "annual_income", 300000.0),
    ({"annual_income": "300000.01"}, "annual_income", None),
    ({"credit_history_age": "10 Years and 9 Months"}, "credit_history_months", 129),
    ({"credit_history_age": "1 Year"}, "credit_history_months", 12),
    ({"credit_history_age": "NA"}, "credit_history_months", 0),
    ({"credit_history_age": None}, "credit_history_months", None),
    ({"type_of_loan": "A, B, and C"}, "num_loan_types", 3),
    ({"type_of_loan": "A, A"}, "num_loan_types", 2),
    ({"type_of_loan": None}, "num_loan_types", 0),
    ({"num_of_loan": "-100"}, "num_of_loan", None),
    ({"num_of_loan": "3_"}, "num_of_loan", 3),
    ({"delay_from_due_date": -5}, "delay_from_due_date", -5),
    ({"credit_mix": "_"}, "credit_mix", None),
    ({"payment_behaviour": "!@9#%8"}, "payment_behaviour", None),
    ({"monthly_balance": "-333333333333333333333333_"}, "monthly_balance", None),
    ({"interest_rate": 41}, "interest_rate", None),
])
def test_financial_cleaning(spark, over, column, expected):
    assert silver.silver_financials(_fin(spark, **over)).collect()[0][column] == expected


def _clicks(spark, rows):
    full = [tuple([v] + [1] * 19 + [c, d]) for c, d, v in rows]
    return spark.createDataFrame(full, CLICKSTREAM)


def test_point_in_time_uses_only_past_months(spark):
    clicks = _clicks(spark, [("C1", D(2023, 1, 1), 10), ("C1", D(2023, 2, 1), 20),
                             ("C1", D(2023, 3, 1), 30), ("C1", D(2023, 4, 1), 999),
                             ("C2", D(2023, 5, 1), 7), ("C3", D(2023, 2, 1), 5)])
    apps = spark.createDataFrame([("C1", D(2023, 3, 1)), ("C2", D(2023, 3, 1)),
                                  ("C3", D(2023, 3, 1))], "customer_id string, snapshot_date date")
    out = {r["customer_id"]: r for r in gold.point_in_time_features(apps, clicks).collect()}
    c1 = out["C1"]
    assert c1["fe_mean"][0] == 20 and math.isclose(c1["fe_std"][0], 10.0) and c1["fe_latest"][0] == 30
    assert c1["has_clickstream"] == 1
    c2 = out["C2"]
    assert c2["fe_mean"] == [None] * 20 and c2["fe_latest"] == [None] * 20
    assert c2["has_clickstream"] == 0
    c3 = out["C3"]
    assert c3["fe_mean"][0] == 5 and c3["fe_std"][0] is None and c3["has_clickstream"] == 1


def test_latest_row_tie_takes_smallest_row_nulls_first(spark):
    rows = [tuple([5] + [2] * 19 + ["C1", D(2023, 3, 1)]),
            tuple([None] + [9] * 19 + ["C1", D(2023, 3, 1)]),
            tuple([4] + [1] * 19 + ["C1", D(2023, 1, 1)])]
    clicks = spark.createDataFrame(rows, CLICKSTREAM)
    apps = spark.createDataFrame([("C1", D(2023, 3, 1))], "customer_id string, snapshot_date date")
    out = gold.point_in_time_features(apps, clicks).collect()[0]
    assert out["fe_latest"][0] is None and out["fe_latest"][1] == 9


def test_derived_features(spark):
    df = spark.createDataFrame(
        [(4, 24, 0.0, 1.0, 2, None, 1), (4, 3, 10.0, 2.0, 1, 1, 1), (4, None, None, None, 1, 1, 1)],
        "num_of_loan int, credit_history_months int, monthly_inhand_salary double, "
        "total_emi_per_month double, num_bank_accounts int, num_credit_card int, x int")
    df = df.select("*", F.lit(1.0).alias("outstanding_debt"), F.lit(0.0).alias("annual_income"))
    out = gold.add_derived_features(df).collect()
    assert [r["loans_per_credit_year"] for r in out] == [2.0, 8.0, 8.0]
    assert out[0]["emi_to_salary"] is None and out[1]["emi_to_salary"] == 0.2
    assert out[0]["num_credit_products"] is None and out[1]["num_credit_products"] == 6
    assert all(r["debt_to_income"] is None for r in out)


def test_auc_with_tie_and_one_class(spark):
    df = spark.createDataFrame([("a", 0.1, 0), ("a", 0.4, 0), ("a", 0.4, 1), ("a", 0.8, 1),
                                ("b", 0.3, 1), ("b", 0.5, 1)], "g string, s double, y int")
    df = df.select("g", "s", F.col("y").alias("pos"), (1 - F.col("y")).alias("neg"))
    out = {r["g"]: r["auc"] for r in ranking.exact_auc(df, ["g"], "s", "pos", "neg").collect()}
    assert out == {"a": 0.875, "b": None}


def test_auc_equals_pairwise_definition(spark):
    import random
    rnd = random.Random(7)
    rows = [("g", round(rnd.random(), 2), rnd.randint(0, 1)) for _ in range(300)]
    pos = [s for _, s, y in rows if y == 1]
    neg = [s for _, s, y in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    df = spark.createDataFrame(rows, "g string, s double, y int").select(
        "g", "s", F.col("y").alias("pos"), (1 - F.col("y")).alias("neg"))
    got = ranking.exact_auc(df, ["g"], "s", "pos", "neg", n_buckets=8).collect()[0]["auc"]
    assert math.isclose(got, brute, rel_tol=1e-12)


def test_quantiles_and_preprocessing_stats(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    q = ranking.exact_quantiles(df.select(F.lit("g").alias("g"), "x"), ["g"], "x", [0.5, 0.99])
    got = {r["prob"]: r["quantile"] for r in q.collect()}
    assert got[0.5] == 2.5 and math.isclose(got[0.99], 3 + 0.97 * 7)
    stats = preprocess.preprocessing_stats(df, ["x"]).collect()[0]
    assert stats["median"] == 2.5 and math.isclose(stats["mean"], 3.7)
    assert math.isclose(stats["std_pop"], math.sqrt(10.36))


def test_psi_examples(spark):
    base = spark.createDataFrame([("m", v) for v in (0.125, 0.25, 0.75, 0.875)], "g string, v double")
    cur = spark.createDataFrame([("m", 1, v) for v in (0.125, 0.5, 0.75, 0.875)],
                                "g string, p int, v double")
    psi = ranking.population_stability(cur, base, ["g"], "p", "v", n_bins=2).collect()[0]["psi"]
    assert round(psi, 4) == 0.2747
    flat = spark.createDataFrame([("m", 0.5)] * 6, "g string, v double")
    flat_cur = flat.select("g", F.lit(1).alias("p"), "v")
    assert ranking.population_stability(flat_cur, flat, ["g"], "p", "v").collect()[0]["psi"] == 0


@pytest.mark.parametrize("auc,prev,psi,status", [
    (0.85, 0.80, 0.10, "ok"), (None, 0.80, 0.0, "ok"), (0.84, None, 0.0, "watch"),
    (0.90, 0.80, 0.25, "watch"), (0.84, 0.84, 0.0, "retrain"), (0.95, 0.95, 0.26, "retrain"),
    (0.90, 0.90, 0.10004, "watch")])
def test_governance_verdicts(spark, auc, prev, psi, status):
    df = spark.createDataFrame([(auc, prev, psi)], "a double, p double, s double")
    got = df.select(monitoring.verdict(F.col("a"), F.col("p"), F.col("s")).alias("v")).collect()
    assert got[0]["v"] == status


def test_previous_auc_skips_gaps(spark):
    cohort = spark.createDataFrame([("m", D(2024, 9, 1), 0.84), ("m", D(2024, 11, 1), 0.84)],
                                   "model_id string, snapshot_date date, auc double")
    psi = cohort.select("model_id", "snapshot_date", F.lit(0.0).alias("psi"))
    out = {r["snapshot_date"]: r["status"] for r in monitoring.governance(cohort, psi).collect()}
    assert out[D(2024, 11, 1)] == "retrain" and out[D(2024, 9, 1)] == "watch"


def _board(spark, rows):
    return spark.createDataFrame(
        [(name, D(2024, 9, 1), 0.9, oot, gap) for name, gap, oot in rows],
        "model_version string, train_date date, auc_test double, auc_oot double, overfit_gap double")


def test_champion_selection(spark):
    assert registry.select_champion(_board(spark, [("a", 0.15, 0.95), ("b", 0.10, 0.90)])
                                    ).collect()[0]["model_version"] == "b"
    assert registry.select_champion(_board(spark, [("a", 0.15, 0.95), ("b", 0.11, 0.90)])
                                    ).collect()[0]["model_version"] == "a"


def test_promotion_replay(spark):
    sel = spark.createDataFrame([(D(2024, 3, 1), "a"), (D(2024, 9, 1), "b")],
                                "selected_on date, model_version string")
    req = spark.createDataFrame(
        [("zzz", dt.datetime(2024, 9, 5)), ("b", dt.datetime(2024, 10, 7)),
         ("b", dt.datetime(2024, 10, 7)), ("b", dt.datetime(2024, 11, 1))],
        "model_version string, requested_at timestamp")
    log = registry.promotion_log(sel, req).orderBy("event_time").collect()
    assert [(r["event"], r["model_version"], r["live_model_version"]) for r in log] == [
        ("live", "a", "a"), ("proposed", "b", "a"), ("promoted", "b", "b")]
    months = {r["snapshot_date"]: r["champion_model"] for r in
              registry.resolve_champion(spark, registry.promotion_log(sel, req),
                                        D(2024, 1, 1), D(2024, 11, 1)).collect()}
    assert D(2024, 2, 1) not in months and months[D(2024, 9, 1)] == "a"
    assert months[D(2024, 10, 1)] == "b"


def test_stratified_split_quota_and_repeatability(spark):
    rows = [(f"L{i}", D(2024, 1, 1), int(i % 10 < 3), "train_test") for i in range(503)]
    rows += [("O1", D(2024, 8, 1), 1, "oot")]
    schema = "loan_id string, label_snapshot_date date, label int, split string"
    df = spark.createDataFrame(rows, schema)
    a = stratified_split(df).collect()
    b = stratified_split(df.repartition(7)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    for label in (0, 1):
        n = sum(1 for r in rows if r[2] == label and r[3] == "train_test")
        test = sum(1 for r in a if r["label"] == label and r["split"] == "test")
        assert abs(test - round(0.2 * n)) <= 1
    assert [r["split"] for r in a if r["loan_id"] == "O1"] == ["oot"]


def test_one_hot_unseen_and_null(spark):
    rows = spark.createDataFrame([("A",), ("B",), (None,)], "credit_mix string")
    vocab = preprocess.vocabulary_entries(preprocess.category_vocabulary(rows, ["credit_mix"]))
    score = spark.createDataFrame([("k1", D(2024, 1, 1), "A"), ("k2", D(2024, 1, 1), None),
                                   ("k3", D(2024, 1, 1), "C")],
                                  "customer_id string, snapshot_date date, credit_mix string")
    out = {r["customer_id"]: tuple(r)[2:] for r in preprocess.one_hot_encode(score, vocab).collect()}
    assert out == {"k1": (1, 0, 0), "k2": (0, 0, 1), "k3": (0, 0, 0)}


def test_align_fills_missing_with_zero(spark):
    df = spark.createDataFrame([("c", D(2024, 1, 1), 5.0, 7.0)],
                               "customer_id string, snapshot_date date, a double, extra double")
    out = preprocess.align_features(df, ["b", "a"])
    assert out.columns == ["customer_id", "snapshot_date", "b", "a"]
    assert tuple(out.collect()[0])[2:] == (0.0, 5.0)


def test_month_spine_bounds(spark):
    got = [r[0] for r in month_spine(spark, "2023-01-15", "2023-03-01").collect()]
    assert got == [D(2023, 1, 1), D(2023, 2, 1), D(2023, 3, 1)]
    assert month_spine(spark, "2023-03-15", "2023-02-01").count() == 0


def test_key_coverage_can_pass_100(spark):
    a = spark.createDataFrame([("a",), ("b",)], "customer_id string")
    k = spark.createDataFrame([("a",), ("x",), ("y",)], "customer_id string")
    r = profiling.key_coverage(a, k).collect()[0]
    assert (r["with_clickstream"], r["without_clickstream"], r["coverage_pct"]) == (3, 1, 150.0)


def test_auc_of_very_large_groups(spark):
    rows = spark.createDataFrame([("a", 0.9, 4_000_000_000, 0), ("a", 0.1, 0, 4_000_000_000)],
                                 "g string, score double, pos long, neg long")
    assert ranking.exact_auc(rows, ["g"], "score", "pos", "neg").first()["auc"] == 1.0


def test_split_quota_holds_with_repeated_keys(spark):
    rows = spark.createDataFrame(
        [(f"LN{i}", dt.date(2024, 1, 1), int(i % 3 == 0), "train_test", copy) for i in range(15) for copy in range(4)],
        "loan_id string, label_snapshot_date date, label int, split string, feature int")
    got = {(r["label"], r["split"]): r["count"]
           for r in stratified_split(rows).groupBy("label", "split").count().collect()}
    assert got == {(0, "test"): 8, (0, "train"): 32, (1, "test"): 4, (1, "train"): 16}


def test_champion_after_proposal_and_promotion_at_one_time(spark):
    at = dt.datetime(2024, 3, 1)
    events = [(dt.datetime(2024, 1, 1), "live", "a", "a"), (at, "proposed", "b", "a"), (at, "promoted", "b", "b")]
    for order in (events, events[::-1]):
        log = spark.createDataFrame(order, "event_time timestamp, event string, model_version string, "
                                           "live_model_version string")
        got = registry.resolve_champion(spark, log, "2024-01-01", "2024-04-01").orderBy("snapshot_date").collect()
        assert [r["champion_model"] for r in got] == ["a", "a", "b", "b"]


def test_categories_that_differ_by_case_or_hold_dots(spark):
    rows = spark.createDataFrame([(1.0, 0.0, 5.0), (0.0, 1.0, 7.0)], "a double, b double, c double").toDF(
        "job_Doctor", "job_doctor", "job_Dr. Med")
    got = {r["column_name"]: r["mean"] for r in preprocess.preprocessing_stats(rows, rows.columns).collect()}
    assert got == {"job_Doctor": 0.5, "job_doctor": 0.5, "job_Dr. Med": 6.0}


def test_top_categories_of_the_financials(spark, sf001):
    assert jobs.top_categories(spark, sf001, "credit_mix", 2).count() == 2
