"""Physical-plan properties: filters and column pruning reach the scan, and no
operator falls back to Python UDFs, cartesian products or nested-loop joins."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riskmart import jobs
from riskmart.operators import datasets


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_month_bounds_are_pushed_to_the_scan(spark, small):
    plan = _plan(jobs.silver_loans_frame(spark, small))
    assert "PushedFilters: [IsNotNull(snapshot_date), GreaterThanOrEqual(snapshot_date" in plan


def test_reports_read_only_needed_columns(spark, small):
    plan = _plan(jobs.late_ledger_rows(spark, small))
    assert "ReadSchema: struct<snapshot_date:date,ingested_at:timestamp>" in plan


@pytest.mark.parametrize("name", ["feature_store", "score_auc", "score_psi", "monitoring_table",
                                  "training_set", "duplicate_row_report", "numeric_profile"])
def test_no_python_udf_or_cartesian(spark, small, name):
    frame = {"feature_store": jobs.feature_store_frame, "monitoring_table": jobs.monitoring_frame,
             "training_set": jobs.training_set_frame}.get(name, getattr(jobs, name))
    plan = _plan(frame(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_point_in_time_window_runs_on_monthly_aggregates(spark, small):
    plan = _plan(jobs.point_in_time_features(spark, small))
    window_at = plan.index("Window [")
    agg_at = plan.index("SortAggregate", window_at)
    assert agg_at > window_at


def test_labels_of_a_placeholder_customer_are_split(spark, sf001):
    labels = jobs.split_labels_frame(spark, sf001)
    many = labels.limit(1).withColumn("customer_id", F.lit("CUS_0x0000")).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(60_000)))).withColumn(
        "loan_id", F.concat("loan_id", F.col("copy").cast("string"))).drop("copy")
    options = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
               "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
               "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in options}
    try:
        for k, v in options.items():
            spark.conf.set(k, v)
        rows = datasets.training_set(labels.repartition(40).unionByName(many.repartition(40)),
                                     jobs.feature_store_frame(spark, sf001))
        assert len(rows.collect()) > 60_000
        assert "skew=true" in _plan(rows)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
