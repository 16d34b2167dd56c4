"""Each report against its SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from starling.plans import listening
from starling.plans import reports as R
from tests.oracle import assert_same

CASES = [
    (R.count_songplays, R.COUNT_SONGPLAYS_SQL),
    (R.count_songplay_users, R.COUNT_SONGPLAY_USERS_SQL),
    (R.top_listeners, R.TOP_LISTENERS_SQL),
    (R.plays_by_hour, R.PLAYS_BY_HOUR_SQL),
    (R.plays_by_weekday_and_level, R.PLAYS_BY_WEEKDAY_AND_LEVEL_SQL),
    (R.top_songs, R.TOP_SONGS_SQL),
    (R.top_artists, R.TOP_ARTISTS_SQL),
    (R.paid_share_by_day, R.PAID_SHARE_BY_DAY_SQL),
    (R.plays_by_state, R.PLAYS_BY_STATE_SQL),
    (R.count_log_events, R.COUNT_LOG_EVENTS_SQL),
    (R.count_log_users, R.COUNT_LOG_USERS_SQL),
    (R.page_funnel, R.PAGE_FUNNEL_SQL),
    (R.error_rate_by_day, R.ERROR_RATE_BY_DAY_SQL),
    (R.listener_platforms, R.LISTENER_PLATFORMS_SQL),
    (R.daily_active_listeners, R.DAILY_ACTIVE_LISTENERS_SQL),
    (R.listening_hours_by_month, R.LISTENING_HOURS_BY_MONTH_SQL),
    (R.duplicate_events_report, R.DUPLICATE_EVENTS_REPORT_SQL),
    (R.user_activity_stats, R.USER_ACTIVITY_STATS_SQL),
    (R.session_summary, R.SESSION_SUMMARY_SQL),
    (R.repeat_listens, R.REPEAT_LISTENS_SQL),
    (R.churned_users, R.CHURNED_USERS_SQL),
    (R.latest_event_per_user, R.LATEST_EVENT_PER_USER_SQL),
    (R.new_listeners_per_day, R.NEW_LISTENERS_PER_DAY_SQL),
    (R.weekly_retention_by_registration_month, R.WEEKLY_RETENTION_BY_REGISTRATION_MONTH_SQL),
    (R.match_rate_by_day, R.MATCH_RATE_BY_DAY_SQL),
    (R.catalog_by_decade, R.CATALOG_BY_DECADE_SQL),
    (R.artists_with_several_names, R.ARTISTS_WITH_SEVERAL_NAMES_SQL),
    (R.conflicting_song_records, R.CONFLICTING_SONG_RECORDS_SQL),
    (R.new_song_ids, R.NEW_SONG_IDS_SQL),
    (R.unmatched_plays_by_reason, R.UNMATCHED_PLAYS_BY_REASON_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_matches_sql(spark, data_dir, report, sql, scale):
    root = f"{data_dir}/{scale}"
    assert_same(report(spark, root), root, sql)


NARROW = [R.daily_active_listeners, R.user_activity_stats, R.session_summary, R.churned_users, R.latest_event_per_user, listening.song_transitions]


@pytest.mark.parametrize("report", NARROW, ids=lambda r: r.__name__)
def test_repeated_events_are_told_apart_without_grouping_by_wide_columns(spark, sf001, report):
    plan = report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line or "Window [" in line]
    assert grouped and not any("user_agent" in line for line in grouped)
