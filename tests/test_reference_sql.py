"""Every query that has reference SQL gives the same rows as DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from riskmart import jobs
from riskmart.operators import ( monitoring
                                )
from riskmart.plans import refresh
from tests.compare import assert_same


def test_monitoring_summary_is_ordered(spark, sf001):
    assert_same(jobs.monitoring_summary(spark, sf001), sf001, monitoring.MONITORING_SUMMARY_SQL,
                ordered=True)
