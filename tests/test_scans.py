"""Tests for table scan counts and for preserving edge-case rows when scans are shared."""

import pytest

from tests.hand_made import (
    assert_rows,
    day,
    build_response_tables,
    moment,
    staged_video_row,
    subscriber_log_row,
    video,
)
from tests.support import rows_read, shuffle_rows_written, write_inputs
from viewledger.plans.daily import daily_run_catch_up
from viewledger.plans.repairs import recover_quarantined_videos
from viewledger.plans.staging import keep_staged_batches
from viewledger.plans.videos import (
    merge_belated_batch,
    replay_video_batches,
    upsert_video_stats,
)

# Each scan test uses one table large enough to make reads of the other tables negligible.
ROWS = 2_000


def count_table_scans(spark, job, data_dir, **options):
    """Run a job, collect its result and return the number of scans of the large table."""
    rows_before = rows_read(spark)
    job(spark, data_dir, data_dir, **options).collect()
    return round((rows_read(spark) - rows_before) / ROWS)


def old_videos():
    return [video("a", str(n), -50, n) for n in range(ROWS)]


def repeated_staged_rows(run):
    return [staged_video_row("a", "often", run, n, published=-3) for n in range(ROWS)]


def test_first_run_scans_initial_videos_twice(spark, tmp_path):
    tables = build_response_tables((1, "a", {"v": "10"})) | {
        "tracked_channels": [{"channel_id": "a"}]
    }
    data_dir = write_inputs(
        tmp_path, video_stats=[*old_videos(), video("a", "v", 0)], **tables
    )
    assert count_table_scans(spark, daily_run_catch_up, data_dir) == 2


def test_first_run_scans_initial_subscriber_log_once(spark, tmp_path):
    tables = build_response_tables((1, "a", {"v": "10"})) | {
        "tracked_channels": [{"channel_id": "a"}]
    }
    log_rows = [subscriber_log_row(str(n), -50, n) for n in range(ROWS)]
    data_dir = write_inputs(tmp_path, subscriber_log=log_rows, **tables)
    assert count_table_scans(spark, daily_run_catch_up, data_dir) == 1


def test_staging_tables_share_one_tracked_channels_join(spark, tmp_path):
    tracked = [{"channel_id": str(n)} for n in range(ROWS)]
    data_dir = write_inputs(
        tmp_path,
        tracked_channels=tracked,
        **build_response_tables((1, "0", {"v": "10"})),
    )
    # One scan each for the join, the fingerprint and the report of unfetched channels.
    assert count_table_scans(spark, keep_staged_batches, data_dir) == 3


def test_first_merge_preserves_duplicates_null_dates_and_missing_ids(run):
    existing = [
        video("a", video_id, published, 1)
        for video_id in ("v", "idle", None)
        for published in (0, 0, None)
    ]
    staged = [staged_video_row("a", video_id, 1, 5) for video_id in ("v", None, "", "")]
    assert_rows(
        run(replay_video_batches, video_stats=existing, staged_videos=staged),
        "video_id published_at view_count",
        *(
            (video_id, published_at, views)
            for video_id, views in (("v", 5), ("idle", 1), (None, 5))
            for published_at in (moment(0), moment(0), None)
        ),
        *[("", moment(0), 5)] * 2,
    )


# Staged videos are scanned six times from staging and twice from the journal; video stats are
# scanned twice from the input and three times from the warehouse.
@pytest.mark.parametrize(
    ("large", "expected"), [("staged_videos", 8), ("video_stats", 5)]
)
def test_recovery_loads_affected_video_rows_once(spark, tmp_path, large, expected):
    staged = [
        staged_video_row("a", "often", 1, published=-3),
        staged_video_row("a", "v", 3, 3),
    ]
    tables = {
        "staged_videos": [*staged, staged_video_row("a", "v", 2, 9, published_at=None)]
    }
    bulk_rows = {"staged_videos": repeated_staged_rows(2), "video_stats": old_videos()}
    tables[large] = tables.get(large, []) + bulk_rows[large]
    data_dir = write_inputs(tmp_path, **tables)
    replay_video_batches(spark, data_dir, data_dir)
    assert count_table_scans(spark, recover_quarantined_videos, data_dir) == expected


def test_replay_with_late_rows_does_not_duplicate_or_drop_unaffected_rows(
    spark, tmp_path
):
    existing = [
        video("a", "frozen", -50, 1),
        video("a", None, -2, 1),
        video("a", "idle", -1, 1),
    ] * 2
    existing += [video("a", "fresh", -1, 1), video("a", "fresh", None, 1)]
    on_time_rows = [
        staged_video_row("a", "v", 1, 1),
        staged_video_row("a", "v", 2, 2),
        staged_video_row("a", None, 2, 2),
    ]
    late_rows = [
        staged_video_row("a", video_id, 1, 7) for video_id in ("v", "fresh", None)
    ]
    late_rows += [staged_video_row("a", "frozen", 1, 7, published=-50)]
    for staged in (on_time_rows, on_time_rows + late_rows):
        data_dir = write_inputs(tmp_path, video_stats=existing, staged_videos=staged)
        merged_df = replay_video_batches(spark, data_dir, data_dir)
    distinct_rows = [("frozen", 1), ("idle", 1), ("fresh", 7), ("v", 2), (None, 7)]
    assert_rows(merged_df, "video_id view_count", *distinct_rows * 2)


def test_late_batch_is_scanned_once_across_merge_steps(spark, tmp_path):
    write_inputs(tmp_path, staged_videos=[staged_video_row("a", "v", 2, 1)])
    replay_video_batches(spark, str(tmp_path), str(tmp_path))
    write_inputs(tmp_path, staged_videos=repeated_staged_rows(1))
    # One scan each for the merge, the fingerprint, the quarantine and the returned table.
    assert count_table_scans(spark, upsert_video_stats, str(tmp_path)) == 4


def test_late_batch_merge_does_not_compare_or_join_unaffected_days(spark, run):
    staged = [
        staged_video_row("a", "v", run_number, run_number) for run_number in (1, 2)
    ]
    tables = {"video_stats": old_videos(), "staged_videos": staged}
    merged_df = run(merge_belated_batch, belated_day=day(1), **tables)
    read_before = rows_read(spark)
    shuffled_before = shuffle_rows_written(spark)
    assert sorted(row.effect for row in merged_df.collect()) == [
        "revised",
        *["unchanged"] * ROWS,
    ]
    assert (
        rows_read(spark) - read_before < ROWS + 50
        and shuffle_rows_written(spark) - shuffled_before < 50
    )


@pytest.mark.parametrize("runs", [(), (1,), (2,), (1, 2)])
def test_merge_effect_applies_to_all_duplicates_regardless_of_empty_batches(run, runs):
    existing = [
        video("a", video_id, published, 1)
        for video_id in ("spread", None)
        for published in (0, 0, -50, None)
    ]
    existing += [video("a", "frozen", published, 1) for published in (-50, -90)]
    batches = {
        1: [
            staged_video_row("a", video_id, 1, 5)
            for video_id in ("spread", None, "new", "new")
        ],
        2: [staged_video_row("a", "frozen", 2, 5, published=-50)],
    }
    staged = [row for run_number in runs for row in batches[run_number]]
    expected_effect = "revised" if 1 in runs else "unchanged"
    assert_rows(
        run(
            merge_belated_batch,
            video_stats=existing,
            staged_videos=staged,
            belated_day=day(1),
        ),
        "video_id effect",
        # Rows with a null ID do not identify a video, so they are always reported as unchanged.
        *[("spread", expected_effect), (None, "unchanged")] * 4,
        *[("frozen", "unchanged")] * 2,
        *[("new", "inserted")] * (2 if 1 in runs else 0),
    )
