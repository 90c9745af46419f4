"""Grids, seeded search plans and an end-to-end training run on small tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql.types import IntegerType, StructField, StructType

from riskmart import jobs
from riskmart.sources.tables import read_table


@pytest.fixture(scope="module")
def circles(spark):
    """Points labelled by whether they lie in one of two circles, which takes many leaves."""
    rng = np.random.default_rng(1)
    points = rng.uniform(-2, 2, size=(1500, 3))
    labels = (np.hypot(points[:, 0] - 1, points[:, 1]) < 0.8) | (np.hypot(points[:, 0] + 1, points[:, 1]) < 0.8)
    return spark.createDataFrame([(int(y), Vectors.dense(x), i % 3) for i, (x, y) in enumerate(zip(points, labels))],
                                 StructType([StructField("label", IntegerType()), StructField("features", VectorUDT()),
                                             StructField("fold", IntegerType())])).cache()


def test_split_stats_count_the_assigned_rows(spark, sf001):
    rows = jobs.assigned_frame(spark, sf001).select("split", "label").collect()
    found = {r.split: (r.n_rows, r.label_rate) for r in jobs.split_stats(spark, sf001).collect()}
    for split in ("train", "test", "oot"):
        labels = [r.label for r in rows if r.split == split]
        assert found[split] == (len(labels), pytest.approx(sum(labels) / len(labels)))
