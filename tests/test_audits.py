"""Edge case tests for feed audits and data quality reports. The invalid values are synthetic."""

import json

from tests.hand_made import (
    assert_rows,
    day,
    channel_item,
    listed,
    measured,
    staged_video_row,
    response,
    subscriber_log_row,
    video,
)
from viewledger.feeds.pages import listing_statistics_mismatches, statistics_requests
from viewledger.feeds.quarantine import quarantine_response_items, quarantine_responses
from viewledger.feeds.records import listing_titles
from viewledger.plans.staging import stage_subscribers, staging_funnel
from viewledger.plans.videos import upsert_change_preview
from viewledger.quality.names import channel_name_groups, channel_name_history
from viewledger.quality.report import warehouse_quality_report
from viewledger.quality.snapshots import subscriber_glitches
from viewledger.quality.videos import early_frozen_videos, stale_video_attributes

TRACKED_CHANNEL_ROWS = [{"channel_id": channel} for channel in "aabc"]


def test_stages_latest_valid_response_per_tracked_channel_as_strings(run):
    responses = [
        response("a", channel_item("a", subscriberCount="1")),
        response("a", channel_item("a", subscriberCount="1.2K")),
        response("a"),
        response("b", channel_item("b")),
        response("c", channel_item("c", subscriberCount=None)),
        response("A", channel_item("A")),
    ]
    assert_rows(
        run(
            stage_subscribers,
            tracked_channels=TRACKED_CHANNEL_ROWS,
            channel_responses=responses,
        ),
        "channel_id snapshot_day subscriber_count",
        ("a", "2025-03-01", "1.2K"),
        ("b", "2025-03-01", "0"),
        ("c", "2025-03-01", None),
    )


def test_funnel_counts_listed_videos_by_first_failed_check(run):
    timestamps = {"1": "2025-02-22T00:00:00Z", "2": "2025-02-21T23:59:59Z", "3": "soon"}
    pages = [
        response(
            "a", *map(listed, timestamps, timestamps.values()), listed("4"), listed("4")
        )
    ]
    funnel_df = run(
        staging_funnel,
        tracked_channels=TRACKED_CHANNEL_ROWS,
        channel_responses=[response("a", channel_item("a"))],
        listing_responses=[
            *pages,
            response("b", listed("5", "soon")),
            response("z", listed("6")),
        ],
        statistics_responses=[
            response("a", measured("1"), measured("4", duration=None))
        ],
    )
    single_video_outcomes = (
        "staged",
        "too_old",
        "bad_published_at",
        "no_channel_response",
        "untracked_channel",
    )
    assert_rows(
        funnel_df,
        "outcome videos",
        ("no_statistics", 2),
        *((outcome, 1) for outcome in single_video_outcomes),
    )


def test_extracts_ids_only_from_json_object_items(run):
    serialised_item = json.dumps(listed("hidden"))
    items = (
        {"video_id": "own"} | listed("x"),
        {"video_id": ""} | listed('"x"'),
        {"id": "x"},
        serialised_item,
    )
    page = response("a", *items, [listed("nested")])
    escaped_page = response(
        "a", body='{"items": ["%s"]}' % serialised_item.replace('"', r"\u0022")
    )
    assert_rows(
        run(listing_titles, listing_responses=[page, escaped_page]),
        "position video_label",
        *enumerate(("own", '"x"', "N/A", "N/A", "N/A")),
        (0, "N/A"),
    )


def test_quarantines_body_with_trailing_text_despite_injected_brackets(run):
    valid_body = json.dumps({"items": [listed("x")]})
    suffixes = (
        '],"x":[1',
        '],"objects":[' + valid_body,
        ",{}]}",
        '],"closed":true}',
        ",null",
    )
    pages = [response("a", body=valid_body + suffix) for suffix in ("", *suffixes)]
    assert_rows(
        run(quarantine_responses, listing_responses=pages),
        "reason",
        *[("malformed",)] * 5,
    )


def test_quarantines_item_once_per_validation_error(run):
    statistics_items = (
        measured("1", " 1e3 "),
        measured("2", "1e30", "P1M"),
        measured("3", None),
        {},
    )
    quarantined_df = run(
        quarantine_response_items,
        listing_responses=[
            response("a", listed("1"), listed("", "2025-02-30T00:00:00Z"))
        ],
        statistics_responses=[
            response("a", *statistics_items),
            response("a", {}, http_status=500),
        ],
    )
    assert_rows(
        quarantined_df,
        "feed position reason",
        ("listing", 1, "no_id"),
        ("listing", 1, "bad_published_at"),
        ("statistics", 1, "bad_count"),
        ("statistics", 1, "bad_duration"),
        ("statistics", 2, "bad_count"),
        *(
            ("statistics", 3, reason)
            for reason in ("no_id", "no_statistics", "no_duration")
        ),
    )


PAGES = {
    "listing_responses": [
        response("a", *map(listed, "baa")),
        response("a", listed("c"), listed("d"), page=2),
        response("a", page=3),
    ],
    "statistics_responses": [
        response("a", *map(measured, "aBc"), measured("d", duration=None)),
        response("a", measured("d"), page=2, http_status=503),
    ],
}


def test_requests_preserve_order_and_duplicates_and_are_answered_only_by_valid_responses(
    run,
):
    assert_rows(
        run(statistics_requests, **PAGES),
        "page published_after video_ids id_count answered",
        (1, "2025-02-22T00:00:00Z", "b,a,a", 3, True),
        (2, "2025-02-22T00:00:00Z", "c,d", 2, False),
    )


def test_counts_mismatches_across_pages_by_exact_id(run):
    assert_rows(
        run(listing_statistics_mismatches, **PAGES),
        "video_id listed_rows statistics_rows problem",
        ("a", 2, 1, "unequal_repeats"),
        ("b", 1, 0, "no_statistics"),
        ("B", 0, 1, "not_listed"),
        ("d", 1, 0, "no_statistics"),
    )


def test_upsert_preview_update_window_starts_at_midnight_seven_days_ago(run):
    staged = [
        staged_video_row("a", "known", 1, 4, published=offset)
        for offset in (-6, -6.001)
    ]
    staged += [
        staged_video_row("a", "new", 1, published=-400),
        staged_video_row("a", "known", 1, published_at=""),
    ]
    stored = [video("a", "known", 0, views) for views in (3, 9)]
    assert_rows(
        run(upsert_change_preview, staged_videos=staged, video_stats=stored),
        "action stored_rows view_change",
        ("update", 2, -5),
        ("frozen", 2, None),
        ("insert", 0, None),
        ("reject", 2, None),
    )


def test_quality_report_counts_rows_and_includes_passing_checks(run):
    stored = [video("a", "1", 0, 5, 5, 0)] * 3 + [video("A", "2", None, 1, 2, -1)]
    stored += [video("a", "3", 0, None, 1, 1, updated_on=day(1))]
    log = [subscriber_log_row("a", 0, 0), subscriber_log_row("a", 0, None)]
    assert_rows(
        run(
            warehouse_quality_report,
            video_stats=stored,
            subscriber_log=log,
            tracked_channels=TRACKED_CHANNEL_ROWS,
        ),
        "table_name check_name checked_rows failed_rows",
        ("video_stats", "repeated_key", 5, 2),
        ("video_stats", "bad_count", 5, 2),
        ("video_stats", "untracked_channel", 5, 1),
        ("video_stats", "no_publication", 5, 1),
        ("video_stats", "likes_above_views", 5, 1),
        ("video_stats", "no_snapshot", 5, 2),
        ("subscriber_log", "repeated_key", 2, 1),
        ("subscriber_log", "bad_count", 2, 1),
        ("subscriber_log", "untracked_channel", 2, 0),
    )


def test_staleness_check_flags_stored_nulls_and_ignores_staged_nulls(run):
    stored = [
        video("a", "v", 0, title="T", duration_seconds=seconds)
        for seconds in (9, 10, 7)
    ]
    latest = staged_video_row("a", "v", 2, channel_name="A", duration_seconds=7)
    assert_rows(
        run(
            stale_video_attributes,
            video_stats=stored,
            staged_videos=[latest, staged_video_row("a", "v", 1, title="t")],
        ),
        "attribute stored_value current_value stale_rows seen_on",
        ("channel_name", None, "A", 3, day(2)),
        ("duration_seconds", "10", "7", 2, day(2)),
    )


def test_video_is_frozen_early_if_outside_update_window_and_tracked_under_seven_days(
    run,
):
    day_offsets = {
        "six": (-7, -1),
        "seven": (-7, 0),
        "open": (-6, -6),
        "announced": (-8, -9),
    }
    stored = [
        video("a", video_id, published, updated_on=day(updated))
        for video_id, (published, updated) in day_offsets.items()
    ]
    frozen_df = run(early_frozen_videos, video_stats=stored * 2)
    assert_rows(frozen_df, "video_id days_followed", ("six", 6), ("announced", -1))


def test_glitch_differs_from_both_adjacent_snapshots_by_more_than_2x(run):
    middle_counts = {"dip": 49, "half": 50, "twice": 200, "spike": 201, "hidden": 0}
    series = {name: (100, count, 100) for name, count in middle_counts.items()} | {
        "grown": (1, 9, 9)
    }
    log = [
        subscriber_log_row(name, *row)
        for name, counts in series.items()
        for row in enumerate(counts)
    ]
    glitches_df = run(subscriber_glitches, subscriber_log=log)
    assert_rows(
        glitches_df,
        "channel_id glitch",
        ("dip", "dip"),
        ("spike", "spike"),
        ("hidden", "dip"),
    )


def test_name_history_spans_gaps_and_adds_version_when_name_reverts(run):
    names = (
        (1, "Ann"),
        (1, "Ann"),
        (2, None),
        (5, "Ann"),
        (6, "Ann"),
        (6, "ann"),
        (9, "Ann"),
    )
    assert_rows(
        run(
            channel_name_history,
            subscriber_log=[
                subscriber_log_row("a", offset, 1, name) for offset, name in names
            ],
        ),
        "version_no channel_name valid_from valid_to logged_days",
        (1, "Ann", day(1), day(6), 2),
        (2, "ann", day(6), day(9), 1),
        (3, "Ann", day(9), None, 1),
    )


def test_name_groups_are_transitive_and_ignore_blank_names(run):
    names = (
        ("c", "One"),
        ("b", " one "),
        ("b", "Two"),
        ("x", " "),
        ("y", ""),
        ("z", "one\t"),
    )
    groups_df = run(
        channel_name_groups,
        subscriber_log=[
            subscriber_log_row(channel, 1, 1, name) for channel, name in names
        ]
        * 2,
        video_stats=[video("a", "v", 0, channel_name="TWO")],
    )
    expected = [(channel, "a", 3) for channel in "abc"] + [
        (channel, channel, 1) for channel in "xyz"
    ]
    assert_rows(groups_df, "channel_id group_id group_size", *expected)
