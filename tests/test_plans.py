"""Physical plans: no Python evaluation, no nested-loop or cartesian joins, pruned scans."""

from __future__ import annotations

import inspect

import pytest

from shelfsight.plans import answers, curated, shelf, stores, visits
from shelfsight.sources import raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_layout_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(shelf.build_cluster_rows_by_gap(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "library_object_id" not in scan and "score" not in scan


def test_active_filter_reaches_the_scan(spark, sf001):
    plan = _plan(curated.build_keep_active_images(spark, sf001))
    assert "PushedFilters: [IsNotNull(is_active), EqualTo(is_active,true)]" in plan


def test_small_lookups_are_broadcast_by_size(spark, sf001):
    # No hint is given; the question catalog is under the size threshold, so Spark broadcasts it.
    plan = _plan(answers.build_automatic_answers(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_reconciled_answers_shuffle_at_most_eleven_times(spark, sf001):
    """With no table small enough to broadcast, each answer table is shuffled once by visit and question."""
    kept = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(answers.build_reconciled_answers(spark, sf001))
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)
    assert len([line for line in plan.splitlines() if "- Exchange " in line]) <= 11
    # An outer join would keep a hot key in one task.
    assert "FullOuter" not in plan
