"""Plan shapes that would not hold at scale are absent from the jobs' plans:
cartesian products and nested-loop joins, row-at-a-time Python functions, and
windows or sorts that gather a whole table into one partition."""

from __future__ import annotations

import re

import pytest

from starling.plans import audits, listening, loads, maintenance, reports, sketches

JOBS = [
    loads.top_listeners_after_load,
    reports.user_activity_stats,
    reports.session_summary,
    reports.churned_users,
    reports.match_rate_by_day,
    reports.weekly_retention_by_registration_month,
    reports.latest_event_per_user,
    reports.new_listeners_per_day,
    reports.daily_active_listeners,
    reports.duplicate_events_report,
    reports.new_song_ids,
    listening.level_changes,
    listening.sessionize_by_inactivity,
    listening.song_transitions,
    audits.audit_fact_orphans,
    audits.star_quality_report,
    audits.audit_string_widths,
    maintenance.upsert_user_levels,
    maintenance.dedupe_known_plays,
    sketches.approx_daily_listeners,
    sketches.approx_top_songs,
]

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
WINDOW_LINE = re.compile(r"Window (\[.*)$")


def _bracket_groups(text: str) -> int:
    """Number of top-level [...] groups in ``text``."""
    depth, groups = 0, 0
    for ch in text:
        if ch == "[":
            if depth == 0:
                groups += 1
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


def unpartitioned_window(plan: str) -> bool:
    """A window node printed with only its expressions and ordering, i.e.
    without partition keys (Spark prints [exprs], [partition], [order])."""
    for line in plan.splitlines():
        m = WINDOW_LINE.search(line)
        if m and _bracket_groups(m.group(1)) < 3:
            return True
    return False


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_unscalable_operator(spark, sf001, job):
    df = job(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    for name in BANNED:
        assert name not in plan, name
    assert not unpartitioned_window(plan), "window over one partition"


def test_the_window_check_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    df.collect()
    assert unpartitioned_window(df._jdf.queryExecution().executedPlan().toString())
