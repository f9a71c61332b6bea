"""Check that late, corrected and repaired rows are applied exactly once to a persistent warehouse."""

import random

import pytest

from tests.hand_made import (
    assert_rows,
    day,
    build_response_tables,
    moment,
    staged_video_row,
    video,
)
from tests.messy_data import generate_messy_tables
from tests.stops import Stopped, stop_before_publishing, list_published_versions
from tests.support import assert_same_records, collect_records, write_inputs
from viewledger.functions.engagement import MAX_TOTAL
from viewledger.plans.daily import daily_run, daily_run_catch_up
from viewledger.plans.merge import VIDEO_STATS
from viewledger.plans.ranking import ranking_same_day_rerun
from viewledger.plans.repairs import recover_quarantined_videos
from viewledger.plans.staging import keep_staged_batches
from viewledger.plans.subscribers import append_subscriber_log
from viewledger.plans.videos import (
    REJECTED_VIDEOS,
    merge_belated_batch,
    replay_video_batches,
)
from viewledger.sources.inputs import read_input
from viewledger.sources.warehouse import Warehouse
from viewledger.streaming.videos import stream_video_upsert

TRACKED_CHANNEL_ROWS = [{"channel_id": channel} for channel in "abc"]


def concat_tables(*datasets):
    return {
        table: sum((dataset[table] for dataset in datasets), [])
        for table in datasets[0]
    }


def test_incremental_replay_of_out_of_order_rows_matches_full_replay(spark, tmp_path):
    tables = generate_messy_tables(seed=21)
    staged = random.Random(1).sample(
        tables["staged_videos"], len(tables["staged_videos"])
    )
    for count in (len(staged) // 4, len(staged) // 2, len(staged)):
        data_dir = write_inputs(
            tmp_path, **(tables | {"staged_videos": staged[:count]})
        )
        merged_df = replay_video_batches(spark, data_dir, str(tmp_path / "warehouse"))
    assert_same_records(
        merged_df, collect_records(replay_video_batches(spark, data_dir))
    )


def test_corrected_row_supersedes_original_even_after_failure(spark, tmp_path):
    def replay(*rows):
        staged = [*rows, *duplicates]
        data_dir = write_inputs(
            tmp_path, staged_videos=staged, video_stats=[video("c", "old", None, 1)]
        )
        return replay_video_batches(spark, data_dir, data_dir)

    duplicates = [
        staged_video_row("c", "twice", 1, 7),
        staged_video_row("c", "twice", 1, 8),
    ]
    wrong_id = staged_video_row("c", "old", 1, 5)
    undated = staged_video_row("c", "late", 1, 6, published_at=None)
    replay(wrong_id, undated)
    with stop_before_publishing(VIDEO_STATS.name), pytest.raises(Stopped):
        replay(wrong_id | {"video_id": "typo"}, undated)
    assert_rows(
        replay(
            wrong_id | {"video_id": "new"},
            undated | {"published_at": "2025-02-28T00:00:00Z"},
        ),
        "video_id view_count writer",
        ("old", 1, "manual_load"),
        *(
            (*row, "daily_etl")
            for row in (("new", 5), ("late", 6), ("twice", 7), ("twice", 8))
        ),
    )
    assert Warehouse(spark, str(tmp_path)).table(REJECTED_VIDEOS).read().isEmpty()


def test_resized_batch_applies_each_duplicate_exactly_once_after_failure(
    spark, tmp_path
):
    def replay(count):
        data_dir = write_inputs(tmp_path, staged_videos=[*duplicates[:count], newer])
        return replay_video_batches(spark, data_dir, data_dir)

    duplicates = [staged_video_row("c", "v", 1, 5) for _ in range(3)]
    newer = staged_video_row("c", "v", 2, 9)
    replay(1)
    with stop_before_publishing(VIDEO_STATS.name), pytest.raises(Stopped):
        replay(3)
    for count in (3, 1, 2):
        assert_rows(replay(count), "view_count inserted_on", *[(9, day(1))] * count)


def test_snapshot_corrected_in_place_is_appended_to_log(spark, tmp_path):
    row = {
        "row_id": 1,
        "run_date": day(1),
        "channel_id": "a",
        "snapshot_day": "2025-03-01",
    }
    for count in ("1.2K", "1200"):
        data_dir = write_inputs(
            tmp_path, staged_subscribers=[row | {"subscriber_count": count}]
        )
        log_df = append_subscriber_log(spark, data_dir, data_dir)
    assert_rows(log_df, "subscriber_count", (1_200,))


def test_late_batch_backdates_inserts_and_preserves_newer_counts(spark, tmp_path):
    late = [
        staged_video_row("c", name, 1, 1, title="first")
        for name in ("taken", "taken", "own", "old")
    ]
    newer = [
        staged_video_row("c", name, 2, 2, title="second")
        for name in ("taken", "old", "other")
    ]
    stored = [video("c", "old", 0, title="stored")]
    data_dir = write_inputs(tmp_path, staged_videos=late + newer, video_stats=stored)
    merged_df = merge_belated_batch(spark, data_dir, data_dir, day(1))
    assert_rows(
        merged_df,
        "video_id title view_count inserted_on effect",
        *[("taken", "first", 2, day(1), "revised")] * 2,
        ("own", "first", 1, day(1), "inserted"),
        ("old", "stored", 2, day(0), "unchanged"),
        ("other", "second", 2, day(2), "unchanged"),
    )
    rerun_df = merge_belated_batch(spark, data_dir, data_dir, day(1))
    assert_same_records(
        rerun_df, [row | {"effect": "unchanged"} for row in collect_records(merged_df)]
    )


def test_recovered_rows_stay_merged_and_unrecoverable_rows_stay_quarantined(
    spark, tmp_path
):
    rejected = [
        staged_video_row("c", name, 2, 9, published_at="soon")
        for name in ("stored", "staged", "lost")
    ]
    valid = [
        staged_video_row("c", name, 1, 3, published=-1.5)
        for name in ("stored", "staged")
    ]
    stored = [video("c", "stored", publish_day, 1) for publish_day in (None, -1)]
    data_dir = write_inputs(
        tmp_path, staged_videos=rejected + valid, video_stats=stored
    )
    with stop_before_publishing(VIDEO_STATS.name, version=2), pytest.raises(Stopped):
        recover_quarantined_videos(spark, data_dir, data_dir)
    report_df = recover_quarantined_videos(spark, data_dir, data_dir)
    assert_rows(
        report_df,
        "video_id published_at time_source views_before views_after",
        ("stored", moment(-1), "warehouse", 3, 9),
        ("staged", moment(-1.5), "staging", 3, 9),
        ("lost", None, "none", None, None),
    )
    assert_rows(
        Warehouse(spark, data_dir).table(REJECTED_VIDEOS).read(), "video_id", ("lost",)
    )
    versions_before_rerun = list_published_versions(data_dir)
    assert_same_records(
        recover_quarantined_videos(spark, data_dir, data_dir),
        collect_records(report_df),
    )
    assert list_published_versions(data_dir) == versions_before_rerun


def test_catch_up_backfills_late_channel_and_preserves_existing_rows(spark, tmp_path):
    on_time = build_response_tables(
        (1, "a", {"v": "10"}), (2, "a", {"v": "1000"}), (2, "c", {"x": "1"})
    )
    data_dir = write_inputs(tmp_path, tracked_channels=TRACKED_CHANNEL_ROWS, **on_time)
    initial_rows = collect_records(daily_run_catch_up(spark, data_dir, data_dir))
    all_responses = concat_tables(on_time, build_response_tables((1, "b", {"w": "20"})))
    write_inputs(tmp_path, tracked_channels=TRACKED_CHANNEL_ROWS, **all_responses)
    ranking_df = daily_run_catch_up(spark, data_dir, data_dir)
    assert_same_records(ranking_df.where("channel_id != 'b'"), initial_rows)
    assert_rows(
        ranking_df.where("channel_id = 'b'"), "ranking_date rank_by_views", (day(1), 1)
    )
    log_df = read_input(spark, data_dir, "subscriber_log").where("channel_id = 'b'")
    assert_rows(log_df, "snapshot_date subscriber_count", (day(1), 5))

    versions_before_rerun = list_published_versions(data_dir)
    write_inputs(tmp_path, tracked_channels=TRACKED_CHANNEL_ROWS[:1], **all_responses)
    daily_run_catch_up(spark, data_dir, data_dir)
    assert list_published_versions(data_dir) == versions_before_rerun


def test_late_responses_replace_staged_batches_only_for_affected_day(spark, tmp_path):
    datasets = [
        build_response_tables((1, "a", {"superseded": "9"}), (2, "a", {"v": "2"}))
    ]
    datasets += [build_response_tables((1, "a", {"v": "1"}), (1, "b", {"w": "3"}))]
    for count in (1, 2):
        data_dir = write_inputs(
            tmp_path,
            tracked_channels=TRACKED_CHANNEL_ROWS,
            **concat_tables(*datasets[:count]),
        )
        batches_df = keep_staged_batches(spark, data_dir, data_dir)
    expected = ((day(1), "a", 1), (day(2), "a", 2), (day(1), "b", 3))
    assert_rows(
        batches_df,
        "batch_kind run_date channel_id view_count",
        *(("videos", *row) for row in expected),
        *(("subscribers", *row[:2], None) for row in expected),
    )
    assert (
        read_input(spark, data_dir, "staged_videos").select("row_id").distinct().count()
        == 3
    )
    assert_rows(
        stream_video_upsert(spark, data_dir), "video_id view_count", ("v", 2), ("w", 3)
    )


def test_ranking_persists_pass_number_per_row(spark, tmp_path):
    staged = [
        staged_video_row("a", "v", 1, 1, channel_name="renamed"),
        staged_video_row("b", "w", 1, 3),
    ]
    data_dir = write_inputs(
        tmp_path, video_stats=[video("a", "v", 0, 5)], staged_videos=staged
    )
    for _ in range(2):
        ranking_df = ranking_same_day_rerun(spark, data_dir, data_dir)
        assert_rows(
            ranking_df,
            "channel_id total_views rank_by_views pass_no",
            ("a", 5, 1, 1),
            ("b", 3, 1, 2),
        )


def test_int64_overflow_is_clamped_and_logged_without_failing_the_run(
    spark, tmp_path, caplog
):
    responses = build_response_tables(
        (1, "a", {"v": "9e18", "w": "9e18"}), (1, "b", {"x": "7"})
    )
    ranking_df = daily_run(
        spark,
        write_inputs(tmp_path, tracked_channels=TRACKED_CHANNEL_ROWS, **responses),
    )
    assert_rows(
        ranking_df,
        "channel_id total_views rank_by_views",
        ("a", MAX_TOTAL, 1),
        ("b", 7, 2),
    )
    assert f"held at {MAX_TOTAL}" in caplog.text
