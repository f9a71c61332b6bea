"""Tests that archiving and restoring channels neither loses nor duplicates rows."""

import numpy as np
import pytest

from tests.hand_made import assert_rows, staged_video_row, subscriber_log_row, video
from tests.stops import Stopped, stop_before_publishing, list_published_versions
from tests.support import assert_same_records, read_input_rows, write_inputs
from viewledger.operators import bloom
from viewledger.plans.archive import (
    archive_untracked_channels,
    open_archives,
    restore_tracked_channels,
)
from viewledger.plans.ranking import daily_channel_ranking
from viewledger.plans.subscribers import SUBSCRIBER_LOG
from viewledger.plans.videos import upsert_video_stats
from viewledger.sources.warehouse import Warehouse


def tracked_channel_rows(channels):
    return [{"channel_id": channel} for channel in channels]


def open_log_archive(spark, data_dir):
    return open_archives(Warehouse(spark, data_dir), data_dir)[1]


def assert_no_snapshot_lost(spark, data_dir):
    archive = open_log_archive(spark, data_dir)
    assert_same_records(
        archive.live.read().union(archive.read()),
        read_input_rows(data_dir, "subscriber_log"),
    )


def test_archiving_recovers_from_failure_and_excludes_channels_from_ranking(
    spark, tmp_path
):
    data_dir = write_inputs(
        tmp_path,
        tracked_channels=tracked_channel_rows("abc") * 2,
        video_stats=[
            video("a", "1", 0),
            video("a ", "2", None),
            *[video("A", "3", 0)] * 2,
        ],
        subscriber_log=[
            subscriber_log_row("a", 1, 5),
            *[subscriber_log_row("A", -40, None)] * 2,
        ],
    )
    with stop_before_publishing(SUBSCRIBER_LOG.name), pytest.raises(Stopped):
        archive_untracked_channels(spark, data_dir, data_dir)
    assert_rows(
        archive_untracked_channels(spark, data_dir, data_dir),
        "table_name channel_id live_rows archived_rows",
        *(("video_stats", *row) for row in (("a", 1, 0), ("a ", 0, 1), ("A", 0, 2))),
        *(("subscriber_log", *row) for row in (("a", 1, 0), ("A", 0, 2))),
    )
    assert_no_snapshot_lost(spark, data_dir)
    versions_before_rerun = list_published_versions(data_dir)
    archive_untracked_channels(spark, data_dir, data_dir)
    assert list_published_versions(data_dir) == versions_before_rerun
    assert_rows(daily_channel_ranking(spark, data_dir, data_dir), "channel_id", ("a",))


def test_restore_skips_rows_reinserted_since_archiving(spark, tmp_path):
    input_tables = {
        "video_stats": [
            video("a", "1", 0, 10),
            *[video("a", "2", None)] * 2,
            video("b", "3", 0),
        ],
        "subscriber_log": [
            subscriber_log_row("a", -40, None),
            subscriber_log_row("b", 1, 5),
        ],
        "staged_videos": [staged_video_row("a", "1", 1, 30)],
    }
    data_dir = write_inputs(tmp_path, **input_tables)
    archive_untracked_channels(spark, data_dir, data_dir)
    write_inputs(tmp_path, tracked_channels=tracked_channel_rows("aa"), **input_tables)
    upsert_video_stats(spark, data_dir, data_dir)
    assert_rows(
        restore_tracked_channels(spark, data_dir, data_dir),
        "table_name channel_id live_rows archived_rows",
        *(("video_stats", *row) for row in (("a", 3, 1), ("b", 0, 1))),
        *(("subscriber_log", *row) for row in (("a", 1, 0), ("b", 0, 1))),
    )
    versions_before_rerun = list_published_versions(data_dir)
    restore_tracked_channels(spark, data_dir, data_dir)
    assert list_published_versions(data_dir) == versions_before_rerun
    video_stats_df = upsert_video_stats(spark, data_dir, data_dir)
    assert_rows(
        video_stats_df, "video_id view_count", ("1", 30), ("2", None), ("2", None)
    )


def test_archive_and_restore_are_exact_despite_bloom_filter_false_positives(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        bloom, "filter_words", lambda _: ~np.zeros(bloom.MIN_WORDS, np.uint64)
    )
    data_dir = write_inputs(
        tmp_path,
        subscriber_log=[subscriber_log_row(channel, 1, 5) for channel in "aabc"],
    )
    archive = open_log_archive(spark, data_dir)
    for move_rows, tracked, archived in (
        (archive.take_untracked, "c", "aab"),
        (archive.return_tracked, "ac", "b"),
    ):
        move_rows(
            spark.createDataFrame(tracked_channel_rows(tracked), "channel_id string")
        )
        assert_rows(archive.read(), "channel_id", *zip(archived))
        assert_no_snapshot_lost(spark, data_dir)


def test_interrupted_archive_or_restore_is_reverted_by_inverse_operation(
    spark, tmp_path
):
    data_dir = write_inputs(
        tmp_path,
        subscriber_log=[subscriber_log_row(channel, 1, 5) for channel in "aabc"],
    )

    def move_rows(method_name, channels):
        tracked_df = spark.createDataFrame(
            tracked_channel_rows(channels), "channel_id string"
        )
        getattr(open_log_archive(spark, data_dir), method_name)(tracked_df)

    def assert_archived(channels):
        assert_rows(
            open_log_archive(spark, data_dir).read(), "channel_id", *zip(channels)
        )
        assert_no_snapshot_lost(spark, data_dir)

    move_rows("take_untracked", "bc")
    with stop_before_publishing(SUBSCRIBER_LOG.name), pytest.raises(Stopped):
        move_rows("return_tracked", "abc")
    assert_archived("aa")
    move_rows("take_untracked", "c")
    assert_archived("aab")
    with stop_before_publishing(SUBSCRIBER_LOG.name), pytest.raises(Stopped):
        move_rows("take_untracked", "")
    move_rows("return_tracked", "ac")
    assert_archived("b")
    move_rows("take_untracked", "c")
    move_rows("return_tracked", "abc")
    assert_archived("")
