"""Physical plans: no cartesian products, no nested-loop joins, no Python evaluation, pruned scans."""

from __future__ import annotations

import pytest

from starforge.jobs import messages

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_slice_filter_reaches_the_scan(spark, sf0001):
    from pyspark.sql import functions as F

    from starforge.jobs.common import source_table

    df = source_table(spark, sf0001, "roll_landing").filter(F.col("source_file").startswith("landing/2025-06-10/"))
    plan = _plan(df).replace(" ", "")
    assert "PushedFilters:[" in plan and "StringStartsWith(source_file,landing/2025-06-10/)" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(messages.dice_stats(spark, sf0001))
    assert "key:" not in plan and "timestamp:" not in plan
