"""Batch upserts and appends: single-pass and incremental loads, reruns and failure recovery."""

from datetime import date, datetime

import pytest

from tests import row_by_row
from tests.messy_data import generate_messy_tables
from tests.stops import Stopped, stop_before_publishing
from tests.support import assert_same_records, collect_records, write_inputs
from viewledger.plans.merge import VIDEO_STATS
from viewledger.plans.ranking import daily_channel_ranking, ranking_backfill
from viewledger.plans.subscribers import REJECTED_SNAPSHOTS, append_subscriber_log
from viewledger.plans.videos import (
    REJECTED_VIDEOS,
    replay_video_batches,
    upsert_video_stats,
)
from viewledger.quality.videos import compact_video_stats
from viewledger.sources.inputs import read_input
from viewledger.sources.warehouse import Warehouse

RUN_DAY = date(2025, 3, 1)
DERIVED_COLUMNS = ("is_short", "likes_per_view", "comments_per_view")


def stored_video(video_id, published_at):
    audit = {
        "updated_on": date(2025, 2, 23),
        "inserted_on": date(2025, 2, 23),
        "writer": "manual",
    }
    video = {"video_id": video_id, "channel_id": "c", "title": "old", "view_count": 1}
    return video | audit | {"published_at": published_at}


def staged_video(row_id, video_id, published_at, views, run_date=RUN_DAY):
    video = {
        "video_id": video_id,
        "channel_id": "c",
        "title": "new",
        "view_count": views,
    }
    return video | {
        "row_id": row_id,
        "run_date": run_date,
        "published_at": published_at,
    }


def test_upsert_updates_recent_skips_old_inserts_new_and_rejects_invalid(
    spark, tmp_path
):
    data_dir = write_inputs(
        tmp_path,
        video_stats=[
            stored_video("seven days", datetime(2025, 2, 22)),
            stored_video("seven days", None),
            stored_video("seven days", datetime(2023, 5, 6)),
            stored_video("eight days", datetime(2025, 2, 21)),
        ],
        staged_videos=[
            staged_video(1, "seven days", "2025-02-22T00:00:00Z", 5),
            staged_video(2, "seven days", "2025-02-22T00:00:00Z", None),
            staged_video(3, "eight days", "2025-02-21T23:59:59Z", 5),
            staged_video(4, "unknown", "2020-01-01T00:00:00Z", 7),
            staged_video(5, "unknown", "2020-01-01T00:00:00Z", 8),
            staged_video(6, "undated", "soon", 9),
        ],
    )
    merged_df = upsert_video_stats(spark, data_dir, data_dir)
    assert sorted(
        merged_df.select("video_id", "title", "view_count", "writer").collect()
    ) == [
        ("eight days", "old", 1, "manual"),
        *[("seven days", "old", 5, "daily_etl")] * 3,
        ("unknown", "new", 7, "daily_etl"),
        ("unknown", "new", 8, "daily_etl"),
    ]
    (rejected,) = Warehouse(spark, data_dir).table(REJECTED_VIDEOS).read().collect()
    assert (rejected.row_id, rejected.reason) == (6, "bad_published_at")
    # When the warehouse is in the data directory, reports read the merged table.
    assert_same_records(
        read_input(spark, data_dir, "video_stats"), collect_records(merged_df)
    )


def test_upsert_rewrites_only_partitions_with_updated_videos(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        video_stats=[stored_video("old", datetime(2025, 2, 20))],
        staged_videos=[
            staged_video(1, "new", "2025-02-28T00:00:00Z", 1),
            staged_video(2, "new", "2025-02-28T00:00:00Z", 2, date(2025, 3, 2)),
            staged_video(3, "old", "2025-02-20T00:00:00Z", 2, date(2025, 3, 2)),
        ],
    )
    first_files = set(upsert_video_stats(spark, data_dir, data_dir).inputFiles())
    second_files = set(
        upsert_video_stats(spark, data_dir, data_dir, date(2025, 3, 2)).inputFiles()
    )
    assert ["period=2025-02-20" in path for path in first_files & second_files] == [
        True
    ]


def test_replay_matches_sequential_upserts_and_recovers_from_failure(spark, tmp_path):
    tables = generate_messy_tables(seed=11)
    data_dir = write_inputs(tmp_path, **tables)
    expected = tables["video_stats"]
    for run_day, batch in row_by_row.split_by_run_day(tables["staged_videos"]).items():
        expected = row_by_row.merge(expected, batch, run_day)
    assert_same_records(
        replay_video_batches(spark, data_dir).drop(*DERIVED_COLUMNS), expected
    )

    first_day_rows = collect_records(upsert_video_stats(spark, data_dir, data_dir))
    with stop_before_publishing(VIDEO_STATS.name), pytest.raises(Stopped):
        replay_video_batches(spark, data_dir, data_dir)
    assert_same_records(
        Warehouse(spark, data_dir).table(VIDEO_STATS).read(), first_day_rows
    )
    for _ in range(2):
        assert_same_records(
            replay_video_batches(spark, data_dir, data_dir).drop(*DERIVED_COLUMNS),
            expected,
        )


def test_late_row_in_old_batch_does_not_overwrite_newer_counts(spark, tmp_path):
    staged = [
        staged_video(1, "a", "2025-02-28T00:00:00Z", 10),
        staged_video(2, "a", "2025-02-28T00:00:00Z", 20, date(2025, 3, 2)),
    ]
    data_dir = write_inputs(tmp_path, staged_videos=staged)
    replay_video_batches(spark, data_dir, data_dir)
    write_inputs(
        tmp_path,
        staged_videos=[*staged, staged_video(3, "b", "2025-02-28T00:00:00Z", 5)],
    )
    merged_df = replay_video_batches(spark, data_dir, data_dir).select(
        "video_id", "view_count"
    )
    assert sorted(merged_df.collect()) == [("a", 20), ("b", 5)]


def test_append_matches_sequential_appends_and_is_idempotent(spark, tmp_path):
    tables = generate_messy_tables(seed=12)
    data_dir = write_inputs(tmp_path, **tables)
    expected = tables["subscriber_log"]
    for run_day, batch in row_by_row.split_by_run_day(
        tables["staged_subscribers"]
    ).items():
        expected = row_by_row.append(expected, batch, run_day)
    assert_same_records(append_subscriber_log(spark, data_dir, data_dir), expected)
    rejected = collect_records(
        Warehouse(spark, data_dir).table(REJECTED_SNAPSHOTS).read()
    )
    assert {row["reason"] for row in rejected} == {"bad_day", "bad_count"}

    # New row IDs make the batches look new, so the snapshots must be deduplicated against the log.
    renumbered = [
        row | {"row_id": -row["row_id"]} for row in tables["staged_subscribers"]
    ]
    write_inputs(tmp_path, **(tables | {"staged_subscribers": renumbered}))
    assert_same_records(append_subscriber_log(spark, data_dir, data_dir), expected)
    assert_same_records(
        Warehouse(spark, data_dir).table(REJECTED_SNAPSHOTS).read(), rejected
    )


@pytest.mark.parametrize("job", [daily_channel_ranking, ranking_backfill])
def test_ranking_is_idempotent(spark, messy_dir, tmp_path, job):
    first_run_rows = collect_records(job(spark, messy_dir, str(tmp_path)))
    assert_same_records(job(spark, messy_dir, str(tmp_path)), first_run_rows)


def test_compaction_rewrites_merged_table_and_is_stable_on_rerun(
    spark, messy_dir, tmp_path
):
    warehouse_dir = str(tmp_path)
    merged_df = upsert_video_stats(spark, messy_dir, warehouse_dir)
    compacted = collect_records(compact_video_stats(spark, messy_dir, warehouse_dir))
    assert sum(row["copies"] for row in compacted) == merged_df.count()
    rerun_df = compact_video_stats(spark, messy_dir, warehouse_dir)
    assert_same_records(rerun_df, [row | {"copies": 1} for row in compacted])
    assert_same_records(
        upsert_video_stats(spark, messy_dir, warehouse_dir).drop(*DERIVED_COLUMNS),
        compacted,
    )
