"""Physical plans: group limits before the shuffle, no Python in batch jobs,
pruned scans, no grouping of rows that are mostly distinct before the shuffle."""

from __future__ import annotations

from fleetlens.plans import alerts, intake, panel, reports
from fleetlens.sources.export import _dealt_out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tail_uses_group_limit(spark, small_dir):
    plan = _plan(panel.fleet_current_means(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_copies_meet_before_they_are_grouped(spark, small_dir):
    plan = _plan(intake.distinct_readings(spark, small_dir))
    assert "Aggregate" in plan and "Aggregate" not in plan.split("Exchange")[-1]


def test_filters_do_not_repeat_the_parsing_of_event_times(spark, small_dir):
    plan = _plan(reports.in_range_named(spark, small_dir, "2025-04-10", "2025-04-12"))
    assert plan.count("try_cast(") == 6  # the event time and five channels


def test_export_is_computed_once(spark, small_dir):
    """No range partitioning, for which Spark computes the rows a first time to sample them."""
    rows = reports.export_rows(reports.in_range_named(spark, small_dir))
    plan = _plan(_dealt_out(rows, 4))
    assert "rangepartitioning" not in plan and "shufflepartitionidpassthrough" in plan
