"""Test each report's edge cases using handwritten rows and manually computed results."""

from datetime import date

import pytest

from tests.hand_made import (
    assert_rows,
    day,
    staged_video_row,
    subscriber_log_row,
    video,
)
from viewledger.models.effects import engagement_elasticity
from viewledger.reports import leaderboards, publishing, subscribers, videos

RANKING_INPUTS = {
    "video_stats": [
        video("a", "1", -6, 60, 5, 1, channel_name="old"),
        video("a", "2", 9, 40, None, 1, channel_name="new"),
        video("b", "3", 0, 100, 5, 2),
        video("c", "4", 0, None, None, None),
        video("d", "5", -6.001, 999, 99, 9),
        video("e", "6", 0, 10, 6, 0),
    ],
    "subscriber_log": [
        *(
            subscriber_log_row(channel, 1, count)
            for channel, count in (("a", 7), ("a", 3), ("b", 7))
        ),
        subscriber_log_row("c", 2, 99),
    ],
}


def test_ranking_best_first_keeps_ties_ignores_renames_and_treats_nulls_as_zero(run):
    assert_rows(
        run(leaderboards.ranking_best_first, **RANKING_INPUTS),
        "channel_id total_views subscriber_count rank_by_likes mean_rank rank_of_day",
        ("a", 100, 7, 2, 1.25, 1),
        ("b", 100, 7, 2, 1.25, 1),
        ("e", 10, 0, 1, 2.5, 3),
        ("c", 0, 0, 4, 3.5, 4),
    )


def test_pareto_tiers_group_non_dominated_channels_and_default_to_five_tiers(run):
    tiers = run(leaderboards.channel_pareto_tiers, tiers=2, **RANKING_INPUTS)
    assert_rows(tiers, "channel_id tier", ("a", 1), ("b", 1), ("e", 1), ("c", 2))
    default_tiers = run(
        leaderboards.channel_pareto_tiers,
        video_stats=[video(c, c, 0, -int(c)) for c in "123456"],
    )
    assert_rows(default_tiers, "channel_id tier", *((str(n), n) for n in range(1, 6)))


def test_rank_movement_compares_only_with_previous_calendar_day(run):
    staged = [
        staged_video_row("a", "1", 1, 5),
        staged_video_row("a", "1", 1, 3),
        staged_video_row("b", "2", 1, 5),
    ]
    staged += [
        staged_video_row("c", "3", 1, None),
        staged_video_row("c", "3", 2, 9),
        staged_video_row("a", "1", 2, 6),
    ]
    assert_rows(
        run(
            leaderboards.rank_movement,
            staged_videos=[*staged, staged_video_row("b", "2", 3, 99)],
        ),
        "run_date channel_id total_views rank_by_views previous_rank places_gained",
        (day(1), "a", 5, 1, None, None),
        (day(1), "b", 5, 1, None, None),
        (day(1), "c", 0, 3, None, None),
        (day(2), "c", 9, 1, 3, 2),
        (day(2), "a", 6, 2, 1, -1),
        (day(3), "b", 99, 1, None, None),
    )


def test_top_decile_cutoff_rounds_up_and_inactive_day_ends_streak(run):
    other_videos = [
        video(f"x{n}", "v", day_num, 1)
        for day_num, size in ((1, 9), (2, 8))
        for n in range(size)
    ]
    top = [video("a", "v", day_num, 9) for day_num in (1, 2, 4)] + [
        video("b", "v", day_num, 8) for day_num in (1, 2)
    ]
    assert_rows(
        run(
            leaderboards.top_rank_streaks,
            video_stats=[*other_videos, *top, video("b", "v", 4, 9)],
        ),
        "channel_id first_day last_day streak_days best_rank",
        ("a", day(1), day(2), 2, 1),
        ("a", day(4), day(4), 1, 1),
        ("b", day(1), day(1), 1, 2),
        ("b", day(4), day(4), 1, 1),
    )


def test_global_ranks_leave_gaps_after_ties_and_ignore_nulls(run):
    stored = [
        video("c", "a", 0, 5, 1),
        video("c", "a", 0, 2, 3),
        video("c", "b", 0, 5, None),
    ]
    assert_rows(
        run(
            leaderboards.video_global_ranks,
            video_stats=[*stored * 2, video("c", "c", 0, -1, 0)],
        ),
        "video_id view_count like_count rank_by_views rank_by_likes rank_by_comments",
        ("a", 5, 3, 1, 1, None),
        ("b", 5, None, 1, None, None),
        ("c", -1, 0, 3, 2, None),
    )


def test_engagement_rate_is_ratio_of_sums_over_valid_rows(run):
    stored = [
        video("a", "1", 0, 10, 5, 0),
        video("a", "2", 0, 90, 5, 1),
        video("b", "3", 0, 10, 1, 1),
    ]
    stored += [
        video("b", "4", 0, 9, 9, None),
        video("c", "5", 0, 0, 1, 1),
        video("c", "6", 0, 5, -1, 1),
    ]
    assert_rows(
        run(leaderboards.channel_engagement_leaderboard, video_stats=stored),
        "channel_id videos likes_per_view rank_by_likes_per_view rank_by_comments_per_view",
        ("a", 2, 0.1, 1, 2),
        ("b", 1, 0.1, 1, 1),
    )


def test_tied_channels_have_same_monthly_cumulative_share(run):
    stored = [
        video(channel, "v", 1, views)
        for channel, views in zip("abcde", (50, 20, 20, 10, 0))
    ]
    assert_rows(
        run(
            leaderboards.channel_share_of_views,
            video_stats=[*stored, video("a", "w", 0.999, 7)],
        ),
        "month_start channel_id view_share cumulative_share",
        (day(1), "a", 0.5, 0.5),
        (day(1), "b", 0.2, 0.9),
        (day(1), "c", 0.2, 0.9),
        (day(1), "d", 0.1, 1.0),
        (date(2025, 2, 1), "a", 1.0, 1.0),
    )


def test_weekly_growth_requires_positive_snapshot_exactly_seven_days_earlier(run):
    counts = ((1, 90), (1, 100), (2, 0), (3, None), (8, 150), (9, 140), (10, 160))
    assert_rows(
        run(
            subscribers.subscriber_growth,
            subscriber_log=[subscriber_log_row("a", *row) for row in counts],
        ),
        "snapshot_date gained days_elapsed growth_7d",
        (day(1), None, None, None),
        (day(2), -100, 1, None),
        (day(8), 150, 6, 0.5),
        (day(9), -10, 1, None),
        (day(10), 20, 1, None),
    )


def test_gap_fill_interpolates_linearly_without_extrapolating(run):
    log = [
        subscriber_log_row("a", *row)
        for row in ((1, 0), (2, None), (4, 10), (4, 7), (6, None))
    ]
    assert_rows(
        run(
            subscribers.subscriber_gap_fill,
            subscriber_log=[*log, subscriber_log_row("b", 2, 5)],
        ),
        "channel_id snapshot_date last_known days_stale estimate",
        ("a", day(1), 0, 0, 0.0),
        ("a", day(2), 0, 1, 10 / 3),
        ("a", day(3), 0, 2, 20 / 3),
        ("a", day(4), 10, 0, 10.0),
        ("b", day(2), 5, 0, 5.0),
    )


def test_views_per_subscriber_uses_latest_snapshot_as_of_publish_date(run):
    log = [
        subscriber_log_row("a", *row)
        for row in ((-300, 10), (2, 20), (2, 50), (3, None), (5, 0))
    ]
    stored = [
        video("a", f"on {day_num}", day_num, 100)
        for day_num in (None, -301, 1, 2, 4, 5)
    ]
    assert_rows(
        run(
            subscribers.views_per_subscriber, video_stats=stored * 2, subscriber_log=log
        ),
        "video_id snapshot_date subscriber_count views_per_subscriber",
        ("on None", None, None, None),
        ("on -301", None, None, None),
        ("on 1", day(-300), 10, 10.0),
        ("on 2", day(2), 50, 2.0),
        ("on 4", day(2), 50, 2.0),
        ("on 5", day(5), 0, None),
    )


def test_weeks_start_on_monday_and_change_is_null_after_missing_week(run):
    stored = [
        video("a", "1", 2.999, 5),
        video("a", "2", 3, None),
        video("a", "3", 17, 1),
    ]
    log = [
        subscriber_log_row("a", *row)
        for row in ((2, 10), (8, 99), (9, 12), (9, 15), (24, 30))
    ]
    assert_rows(
        run(subscribers.weekly_channel_report, video_stats=stored, subscriber_log=log),
        "week_start videos total_views subscribers subscriber_change",
        (day(-4), 1, 5, 10, None),
        (day(3), 1, 0, 15, 5),
        (day(17), 1, 1, None, None),
        (day(24), 0, 0, 30, None),
    )


def test_videos_by_publish_day_preserves_arrival_order_and_accepts_malformed_dates(run):
    times = {
        "z": "2025-02-28T09:00:00Z",
        "y": "soon",
        "x": "2025-02-28T01:00:00Z",
        "w": None,
    }
    staged = [
        staged_video_row("a", video_id, 1, published_at=text)
        for video_id, text in times.items()
    ]
    assert_rows(
        run(videos.videos_by_publish_day, staged_videos=staged[::-1]),
        "publish_day day_order video_count videos.video_id",
        ("2025-02-28", 1, 2, ["z", "x"]),
        ("soon", 2, 1, ["y"]),
    )


def test_daily_gains_span_missed_runs_and_can_be_negative_or_null(run):
    counts = ((5, None, 9), (4, 8, 3), (1, 10, 1), (1, 9, 7))
    assert_rows(
        run(
            videos.video_daily_gains,
            staged_videos=[staged_video_row("a", "v", *row) for row in counts],
        ),
        "run_date view_count days_elapsed views_gained likes_gained",
        (day(1), 10, None, None, None),
        (day(4), 8, 3, -2, 2),
        (day(5), None, 1, None, 6),
    )


def test_growth_curve_requires_positive_views_on_day_six(run):
    counts = [
        ("p", 1, 20),
        ("p", 6, 100),
        ("p", 7, 500),
        ("q", 1, 30),
        ("q", 6, 10),
        ("q", 2, -1),
    ]
    counts += [("r", 1, 5), ("r", 6, 0), ("s", 1, 5)]
    assert_rows(
        run(
            videos.view_growth_curve,
            staged_videos=[staged_video_row("a", *row) for row in counts],
        ),
        "age_days videos mean_share median_share",
        (1, 2, 1.6, 1.6),
        (6, 2, 1.0, 1.0),
    )


def test_breakout_requires_5x_lift_and_five_baseline_videos_in_prior_28_days(run):
    stored = [video("a", f"usual {n}", 0, 10) for n in range(5)] + [
        video("a", "same day", 28, 49)
    ]
    stored += [video("a", "just enough", 28, 50), video("a", "a day late", 29, 9_999)]
    stored += [video("b", f"usual {n}", 0, 1) for n in range(4)] + [
        video("b", "too few", 1, 999)
    ]
    assert_rows(
        run(videos.breakout_videos, video_stats=stored * 2),
        "video_id baseline_videos baseline_views lift",
        ("just enough", 5, 10.0, 5.0),
    )


def test_broadcast_lifecycle_uses_latest_reading_with_non_null_type(run):
    states = (
        (1, "upcoming", 0),
        (2, "upcoming", 0),
        (3, "live", 0),
        (4, "none", 7_200),
        (5, None, 1),
    )
    staged = [
        staged_video_row(
            "a", "show", day_num, day_num, video_type=state, duration_seconds=s
        )
        for day_num, state, s in states
    ]
    assert_rows(
        run(
            videos.broadcast_lifecycle,
            staged_videos=[
                *staged,
                staged_video_row("a", "clip", 1, video_type="none"),
            ],
        ),
        "video_id announced_on live_on ended_on latest_type duration_seconds view_count",
        ("show", day(1), day(3), day(4), "none", 7_200, 4),
    )


def test_sixty_second_video_is_long_and_subtotals_count_distinct_channels(run):
    stored = [
        video("a", "1", 1, 10, 1, duration_seconds=59, video_type="none"),
        video("a", "2", 1, 30, None, duration_seconds=60, video_type="none"),
        video("b", "3", None, None, video_type="LIVE"),
    ]
    cube = run(publishing.format_performance, video_stats=stored)
    assert_rows(
        cube.where(
            "(video_type = 'all') = (publish_month = 'all') and length_class != 'short'"
        ),
        "length_class video_type publish_month videos channels total_views likes_per_view",
        ("long", "none", "2025-03", 1, 1, 30, None),
        ("long", "all", "all", 1, 1, 30, None),
        ("unknown", "unknown", "unknown", 1, 1, 0, None),
        ("unknown", "all", "all", 1, 1, 0, None),
        ("all", "none", "2025-03", 2, 1, 40, 0.1),
        ("all", "unknown", "unknown", 1, 1, 0, None),
        ("all", "all", "all", 3, 2, 40, 0.1),
    )


@pytest.mark.parametrize("audience", [1, 1_000])
def test_publish_slot_lift_is_independent_of_channel_size(run, audience):
    stored = [
        video("a", "1", 3.25, 30),
        video("a", "2", 2.999, 10),
        video("a", "3", 2.999, 0),
    ]
    stored += [video("b", "4", 3.25, 5 * audience)]
    assert_rows(
        run(publishing.publish_slot_performance, video_stats=stored),
        "weekday_no hour_no videos channels median_views median_lift",
        (1, 6, 2, 2, (30 + 5 * audience) / 2, 1.25),
        (7, 23, 1, 1, 10.0, 0.5),
    )


def test_cadence_treats_equal_timestamps_as_zero_gap_and_includes_inactive_channels(
    run,
):
    times = (("1", -3), ("2", -3), ("3", -2.5), ("3", 1), ("4", 2), ("5", None))
    stored = [video("a", *row) for row in times] + [
        video("b", "6", 1.999),
        video("gone", "7", 0),
    ]
    tracked = [{"channel_id": channel} for channel in "aabc"]
    assert_rows(
        run(
            publishing.publishing_cadence, video_stats=stored, tracked_channels=tracked
        ),
        "channel_id videos active_days median_gap_hours longest_gap_hours days_silent",
        ("a", 3, 1, 6.0, 12.0, 4),
        ("b", 1, 1, None, None, 0),
        ("c", 0, 0, None, None, None),
    )


def test_hashtags_match_at_word_start_ignore_case_and_break_ties_by_channel_id(run):
    stored = [
        video("b", "1", 0, 5, title="#Café_2 again\t#CAFÉ_2, it&#39;s no#tag #"),
        video("a", "2", 0, 5, title="line\n#café_2!#glued"),
        video("a", "2", 0, 99, title=None),
        video("a", "3", 0, None, title="#new"),
    ]
    assert_rows(
        run(publishing.hashtag_performance, video_stats=stored),
        "hashtag videos channels total_views top_channel_id",
        ("café_2", 2, 2, 10, "a"),
        ("new", 1, 1, 0, "a"),
    )


def test_elasticity_requires_three_view_counts_and_is_scale_invariant(run):
    likes = {
        "root": (2, 4, 8),
        "scaled": (20, 40, 80),
        "flat": (7, 7, 7),
        "few": (1, 2, 0),
    }
    stored = [
        video(channel, "v", 0, *row)
        for channel in likes
        for row in zip((4, 16, 64), likes[channel])
    ]
    assert_rows(
        run(engagement_elasticity, video_stats=stored),
        "channel_id videos elasticity",
        ("root", 3, 0.5),
        ("scaled", 3, 0.5),
        ("flat", 3, 0.0),
        ("few", 2, None),
    )
