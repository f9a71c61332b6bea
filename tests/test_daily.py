"""End-to-end tests of the daily job against a row-by-row reference implementation."""

from datetime import date
from pathlib import Path

import pytest

from tests import row_by_row
from tests.messy_data import generate_messy_tables
from tests.stops import Stopped, stop_before_publishing
from tests.support import (
    assert_same_records,
    read_input_rows,
    collect_records,
    query_records,
    write_inputs,
)
from viewledger.crosscheck import load_statement
from viewledger.feeds.quarantine import rejected_responses_table
from viewledger.feeds.responses import FEEDS
from viewledger.plans.daily import daily_run, daily_run_catch_up
from viewledger.plans.merge import VIDEO_STATS
from viewledger.plans.ranking import CHANNEL_RANKING, read_ranking
from viewledger.plans.staging import (
    UNFETCHED_CHANNELS,
    VIDEOS_STG,
    InputFingerprints,
    stage_videos,
)
from viewledger.plans.subscribers import SUBSCRIBER_LOG
from viewledger.sources.inputs import MAINTAINED_TABLES
from viewledger.sources.warehouse import Warehouse

FIRST_DAY = date(2025, 3, 1)
SECOND_DAY = date(2025, 3, 2)


def assert_warehouse_after(warehouse, data_dir, *days):
    staged_videos = row_by_row.split_by_run_day(
        query_records(load_statement("landed_videos"), data_dir)
    )
    staged_snapshots = row_by_row.split_by_run_day(
        query_records(load_statement("landed_subscribers"), data_dir)
    )
    videos = read_input_rows(data_dir, "video_stats")
    log = read_input_rows(data_dir, "subscriber_log")
    ranking = []
    for day in days:
        videos = row_by_row.merge(videos, staged_videos.get(day, []), day)
        log = row_by_row.append(log, staged_snapshots.get(day, []), day)
        ranking += row_by_row.compute_ranking(videos, log, day)
    assert_same_records(
        warehouse.table(MAINTAINED_TABLES["video_stats"]).read(), videos
    )
    assert_same_records(warehouse.table(SUBSCRIBER_LOG).read(), log)
    assert_same_records(read_ranking(warehouse), ranking)


def unfinished_days(warehouse, data_dir):
    fingerprints = InputFingerprints(warehouse.spark, data_dir, FIRST_DAY)
    return fingerprints.days_unknown_to(warehouse.table(CHANNEL_RANKING))


def get_file_mtimes(root_dir):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }


def test_daily_run_recovers_from_each_publish_failure_and_is_idempotent(
    spark, messy_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    input_mtimes = get_file_mtimes(messy_dir)
    failpoints = (
        "rejected_listing_responses",
        "video_stats",
        "subscriber_log",
        "channel_ranking",
    )
    for table in failpoints:
        with stop_before_publishing(table), pytest.raises(Stopped):
            daily_run(spark, messy_dir, str(tmp_path))
    daily_run(spark, messy_dir, str(tmp_path))
    assert_warehouse_after(warehouse, messy_dir, FIRST_DAY)

    output_mtimes = get_file_mtimes(tmp_path)
    daily_run(spark, messy_dir, str(tmp_path))
    assert get_file_mtimes(tmp_path) == output_mtimes
    assert get_file_mtimes(messy_dir) == input_mtimes


def test_catch_up_resumes_at_first_unfinished_day(spark, messy_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with stop_before_publishing(VIDEO_STATS.name, version=2), pytest.raises(Stopped):
        daily_run_catch_up(spark, messy_dir, str(tmp_path))
    assert unfinished_days(warehouse, messy_dir) == [SECOND_DAY]

    # Overwrite the staging table between runs; the resumed run must detect this and restage.
    stage_videos(spark, messy_dir, str(tmp_path), FIRST_DAY)
    ranking_df = daily_run_catch_up(spark, messy_dir, str(tmp_path))
    assert {row.ranking_date for row in ranking_df.collect()} == {FIRST_DAY, SECOND_DAY}
    assert_warehouse_after(warehouse, messy_dir, FIRST_DAY, SECOND_DAY)
    assert unfinished_days(warehouse, messy_dir) == []

    rejected = query_records(load_statement("quarantine_responses"), messy_dir)
    for feed in FEEDS:
        stored_df = (
            warehouse.table(rejected_responses_table(feed))
            .read()
            .drop("http_status", "body")
        )
        assert_same_records(
            stored_df, [row for row in rejected if row["feed"] == feed.name]
        )
    gaps = query_records(load_statement("fetch_coverage_gaps"), messy_dir)
    unfetched = [row for row in gaps if not row["has_channel"]]
    assert_same_records(warehouse.table(UNFETCHED_CHANNELS).read(), unfetched)


def test_rerun_ingests_late_responses_and_preserves_existing_rankings(spark, tmp_path):
    tables = generate_messy_tables(seed=13)
    non_response_tables = {
        name: rows for name, rows in tables.items() if "responses" not in name
    }
    data_dir = write_inputs(tmp_path / "data", **non_response_tables)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    initial_rows = collect_records(daily_run(spark, data_dir, warehouse.folder.path))
    assert warehouse.table(VIDEOS_STG).read().isEmpty()
    assert_warehouse_after(warehouse, data_dir, FIRST_DAY)

    write_inputs(tmp_path / "data", **tables)
    ranked_channel_ids = {row["channel_id"] for row in initial_rows}
    full_ranking = query_records(load_statement("daily_run"), data_dir)
    new_rows = [
        row for row in full_ranking if row["channel_id"] not in ranked_channel_ids
    ]
    assert initial_rows and new_rows
    assert_same_records(
        daily_run(spark, data_dir, warehouse.folder.path), initial_rows + new_rows
    )
