"""Properties: no leakage from the future, PSI of a sample against itself, and a
complete quarantine split."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskmart.operators import gold, ledger_reports, ranking
from riskmart.schemas import CLICKSTREAM, LOAN_LEDGER

D = dt.date


def _click_rows(values):
    return [tuple([v] + [i] * 19 + ["C1", D(2023, 1 + i, 1)]) for i, v in enumerate(values)]


@settings(max_examples=5, deadline=None)
@given(past=st.lists(st.integers(-50, 50), min_size=1, max_size=5),
       future=st.lists(st.integers(-1000, 1000), min_size=1, max_size=4))
def test_future_clickstream_never_changes_features(spark, past, future):
    apps = spark.createDataFrame([("C1", D(2023, len(past), 1))],
                                 "customer_id string, snapshot_date date")
    before = spark.createDataFrame(_click_rows(past), CLICKSTREAM)
    later = [tuple([v] + [0] * 19 + ["C1", D(2023, 6 + i, 1)]) for i, v in enumerate(future)]
    after = before.unionByName(spark.createDataFrame(later, CLICKSTREAM))
    a = gold.point_in_time_features(apps, before).collect()
    b = gold.point_in_time_features(apps, after).collect()
    assert a == b


@settings(max_examples=4, deadline=None)
@given(values=st.lists(st.floats(0, 1, allow_nan=False), min_size=1, max_size=60))
def test_psi_of_a_sample_against_itself_is_zero(spark, values):
    base = spark.createDataFrame([("m", float(v)) for v in values], "g string, v double")
    cur = base.select("g", F.lit(1).alias("p"), "v")
    psi = ranking.population_stability(cur, base, ["g"], "p", "v").collect()[0]["psi"]
    assert abs(psi) < 1e-12


def test_quarantine_split_is_complete(spark):
    ts = dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)
    rows = [("L1", "C1", D(2023, 1, 1), 10, 3, 100.0, 10.0, 10.0, 0.0, 70.0, D(2024, 1, 1), ts),
            ("L2", None, D(2023, 1, 1), 10, 11, 100.0, 0.0, 0.0, 5.0, 70.0, D(2024, 1, 1), ts),
            ("L3", "C3", D(2023, 1, 1), 10, 2, -1.0, 10.0, None, 0.0, 70.0, D(2024, 1, 1),
             ts + dt.timedelta(days=60))]
    ledger = spark.createDataFrame(rows, LOAN_LEDGER)
    passing, failing = ledger_reports.split_quarantine(ledger)
    assert [r["loan_id"] for r in passing.collect()] == ["L1"]
    rules = {r["loan_id"]: set(r["failed_rules"]) for r in failing.collect()}
    assert rules == {"L2": {"null_customer_id", "zero_due_with_overdue", "beyond_tenure"},
                     "L3": {"null_amount", "negative_amount", "late_arrival"}}
    counts = {r["rule"]: r["n_rows"] for r in ledger_reports.ledger_quality_checks(ledger).collect()}
    assert counts["late_arrival"] == 1 and counts["null_installment_num"] == 0


@settings(max_examples=4, deadline=None)
@given(values=st.lists(st.integers(-20, 20), min_size=1, max_size=80),
       q=st.sampled_from([0.0, 0.1, 0.5, 0.99, 1.0]))
def test_exact_quantile_matches_linear_interpolation(spark, values, q):
    import numpy as np
    df = spark.createDataFrame([("g", float(v)) for v in values], "g string, v double")
    got = ranking.exact_quantiles(df, ["g"], "v", [q], n_buckets=4).collect()[0]["quantile"]
    assert abs(got - float(np.percentile(values, q * 100, method="linear"))) < 1e-9
