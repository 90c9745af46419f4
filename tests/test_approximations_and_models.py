"""Queries without a SQL statement, checked against brute force or held-out accuracy."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskmart import jobs
from riskmart.operators import profiling


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approximate_p99_rank_error_within_one_percent(spark, folder):
    approx = {r["column_name"]: r for r in jobs.numeric_profile_approx(spark, folder).collect()}
    values = profiling.profiled_values(jobs.read_table(spark, folder, "applicant_financials"))
    for name, row in approx.items():
        col = sorted(r["value"] for r in values.where(F.col("column_name") == name)
                     .where(F.col("value").isNotNull()).collect())
        n = len(col)
        assert row["n_values"] == n
        if n == 0:
            continue
        lo = np.searchsorted(col, row["p99_approx"], side="left")
        hi = np.searchsorted(col, row["p99_approx"], side="right")
        target = 0.99 * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, name


def test_approximate_distinct_customers(spark, folder):
    approx = jobs.approx_distinct_customers(spark, folder)
    exact = jobs.read_table(spark, folder, "clickstream").groupBy("snapshot_date").agg(
        F.count_distinct("customer_id").alias("exact"), F.count(F.lit(1)).alias("rows"))
    rows = (approx.where(F.col("table_name") == "clickstream").join(exact, "snapshot_date")
            .collect())
    assert rows and all(r["n_rows"] == r["rows"] for r in rows)
    good = sum(abs(r["approx_customers"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)
    assert good >= 0.95 * len(rows)


def test_approximate_psi_close_to_exact(spark, folder):
    exact = {(r["model_version"], r["snapshot_date"]): r["psi"]
             for r in jobs.score_psi(spark, folder).collect()}
    approx = {(r["model_version"], r["snapshot_date"]): r["psi_approx"]
              for r in jobs.score_psi_approx(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.01 + 0.05 * abs(v), k


def test_design_matrix_is_standardised_on_train(spark, folder):
    rows = jobs.design_matrix(spark, folder).collect()
    train = np.array([r["features"] for r in rows if r["split"] == "train"])
    assert len({len(r["features"]) for r in rows}) == 1
    assert np.allclose(train.mean(axis=0), 0.0, atol=1e-9)
    std = train.std(axis=0)
    assert np.all((np.abs(std - 1.0) < 1e-9) | (std < 1e-12))


def test_sanity_model_beats_chance_out_of_time(spark, folder):
    out = {r["split"]: r for r in jobs.sanity_model(spark, folder).collect()}
    assert set(out) == {"train", "test"}
    assert out["test"]["auc"] > 0.6 and out["train"]["n_rows"] > 0


def test_batch_scores_are_probabilities_for_every_applicant(spark, folder):
    scored = jobs.batch_score(spark, folder).collect()
    apps = (jobs.feature_store_frame(spark, folder)
            .where(F.col("snapshot_date") == F.lit(jobs.SCORING_MONTH)).count())
    assert len(scored) == apps
    assert all(0.0 <= r["model_predictions"] <= 1.0 and not math.isnan(r["model_predictions"])
               for r in scored)


def test_sketched_quantiles_are_exact(spark):
    """Groups of every size, with and without ties, NULLs and a value that most rows share."""
    from riskmart.operators import ranking
    v = F.floor(F.pow(F.rand(5), 1.3) * F.col("kinds")) / F.col("kinds")
    sizes = [(n, kinds) for n in (1, 2, 3, 11, 999, 1001, 30_000) for kinds in (2, 400, 10**9)]
    rows = (spark.createDataFrame(sizes, "n int, kinds int")
            .select("n", "kinds", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i"))
            .select("n", "kinds", F.when(F.col("i") % 7 != 3, v).alias("v"))).cache()
    probs = [i / 10 for i in range(1, 10)]
    got = {(r["n"], r["kinds"], r["prob"]): r["quantile"] for r in
           ranking.sketched_quantiles(rows, ["n", "kinds"], "v", probs, 10_000).collect()}
    frame = rows.toPandas().dropna()
    for (n, kinds), group in frame.groupby(["n", "kinds"]):
        for q in probs:
            assert math.isclose(got.pop((n, kinds, q)), np.quantile(group["v"], q), rel_tol=1e-9, abs_tol=1e-12)
    assert not got
