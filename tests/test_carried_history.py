"""Features that build on carried history, late feature rows, and saved score bands."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskmart import jobs
from riskmart.operators import drift, gold, scores
from riskmart.plans import feature_refresh
from riskmart.schemas import ACTIVITY_COLUMNS
from tests.compare import assert_same

MONTHS = [dt.date(2024, m, 1) for m in (3, 4, 5, 6)]


def features(spark, root, months):
    rows = spark.read.parquet(f"{root}/gold/feature_store").where(F.col("snapshot_date").isin(months)).collect()
    return sorted(str(sorted(r.asDict().items())) for r in rows)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_late_rows_refresh_the_features_they_change(spark, data_root, tmp_path, table):
    folder, root = os.path.join(data_root, table), str(tmp_path / "late")
    assert_same(jobs.late_feature_refresh(spark, folder, path=root), folder, feature_refresh.LATE_FEATURE_REFRESH_SQL)
    whole = str(tmp_path / "whole")
    feature_refresh.build(spark, {n: jobs.read_table(spark, folder, n) for n in feature_refresh.SOURCES}, whole)
    early = set(glob.glob(f"{root}/feature_store/snapshot_date=2023-*/*.parquet"))
    for _ in range(2):
        for name in ("silver_attributes", "silver_financials", "silver_clickstream", "feature_store"):
            built, refreshed = (spark.read.parquet(f"{at}/{name}") for at in (whole, root))
            refreshed = refreshed.select(built.columns)
            assert refreshed.exceptAll(built).count() == built.exceptAll(refreshed).count() == 0
        jobs.late_feature_refresh(spark, folder, path=root)  # the same rows once more
    assert set(glob.glob(f"{root}/feature_store/snapshot_date=2023-*/*.parquet")) == early


def test_score_bands_add_up(spark, sf001, tmp_path):
    path = str(tmp_path / "bands")
    rows = jobs.score_drift_bands(spark, sf001, path=path).collect()
    psi = {(r.model_version, r.snapshot_date): r.psi for r in jobs.score_psi(spark, sf001).collect()}
    summary = {(r.model_version, r.snapshot_date): r.n_scored for r in jobs.score_summary(spark, sf001).collect()}
    found: dict = {}
    for r in rows:
        found.setdefault((r.model_version, r.snapshot_date), []).append(r)
    assert set(found) == set(psi) == set(summary)
    for key, bands in found.items():
        bands.sort(key=lambda r: r.band)
        assert [b.band for b in bands] == list(range(1, 11))
        assert sum(b.psi_part for b in bands) == pytest.approx(psi[key], abs=1e-9)
        assert sum(b.n_current for b in bands) == summary[key]
        assert bands[0].lower_edge is None and bands[-1].upper_edge is None
        assert [b.upper_edge for b in bands[:-1]] == [b.lower_edge for b in bands[1:]]
    month = dt.date(2024, 11, 1)
    alone = jobs.score_drift_bands(spark, sf001, month, path).collect()
    assert sorted(map(str, alone)) == sorted(str(r) for r in rows if r.snapshot_date == month)
    assert spark.read.parquet(path).count() == len({k[0] for k in found})


def test_bands_of_equal_scores(spark, tmp_path):
    first, later = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    rows = [("m", "c", first, 0.5)] * 20 + [("m", "c", later, s) for s in (0.1, 0.5, 0.9, None)]
    live = spark.createDataFrame(rows, "model_version string, customer_id string, snapshot_date date, score double")
    drift.save_bands(live, str(tmp_path / "b"))
    drift.save_bands(live, str(tmp_path / "b"))
    saved = spark.read.parquet(str(tmp_path / "b"))
    found = {(r.snapshot_date, r.band): r for r in drift.compare_with_bands(live, saved).collect()}
    assert len(found) == 20 and found[first, 10].n_baseline == 20 and found[first, 10].psi_part == 0
    assert [found[later, b].n_current for b in range(1, 11)] == [1, *[0] * 8, 2]
    b, c = np.array([0, 1]) + 1e-6, np.array([1 / 3, 2 / 3]) + 1e-6
    assert found[later, 1].psi_part + found[later, 10].psi_part == pytest.approx(float(((c - b) * np.log(c / b)).sum()))
    assert math.isclose(scores.score_psi(live.where("score is not null")).where(F.col("snapshot_date") == later).first().psi,
                        sum(found[later, b].psi_part for b in range(1, 11)))


def test_only_months_with_several_rows_carry_totals(spark):
    march, april, may = MONTHS[:3]
    given = [("a", march, 3), ("a", march, 3), ("a", april, 5), ("a", april, -1), ("b", march, None)]
    clicks = spark.createDataFrame(given, "customer_id string, snapshot_date date, v int").select(
        "customer_id", "snapshot_date", *[F.col("v").alias(c) for c in ACTIVITY_COLUMNS])
    months = gold.monthly_activity(clicks)
    assert {(r.customer_id, r.snapshot_date): r.totals is None for r in months.collect()} == {
        ("a", march): True, ("a", april): False, ("b", march): True}
    spelt = {(r.customer_id, r.snapshot_date): (r.n_fe_1, r.s_fe_1, r.q_fe_1, r.month_row.fe_1)
             for r in gold.with_totals(months).collect()}
    assert spelt == {("a", march): (1, 3, 9, 3), ("a", april): (2, 4, 26, -1), ("b", march): (0, None, None, None)}
    asked = spark.createDataFrame([(c, may) for c in "abc"], "customer_id string, snapshot_date date")
    carried = gold.carried_months(gold.carried_activity(months, april))
    for history in (months, carried):
        found = {r.customer_id: (r.fe_mean[0], r.fe_std[0], r.fe_latest[0], r.has_clickstream)
                 for r in gold.features_as_of(asked, history).select(
                     "customer_id", "fe_mean", "fe_std", "fe_latest", "has_clickstream").collect()}
        assert found == {"a": (7 / 3, pytest.approx(np.std([3, 5, -1], ddof=1)), -1, 1),
                         "b": (None, None, None, 0), "c": (None, None, None, 0)}
