"""Tests that streaming output is independent of arrival order, batching and restarts."""

import random
import threading
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.stops import stop_before_publishing
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    read_input_rows,
    query_records,
)
from viewledger.crosscheck import load_statement
from viewledger.jobs import JOBS
from viewledger.sources.inputs import SCHEMAS, input_path
from viewledger.sources.warehouse import Warehouse
from viewledger.streaming.feeds import REJECTED_LISTINGS
from viewledger.streaming.runner import TriggerConfig
from viewledger.streaming.subscribers import REJECTED_NEW_SNAPSHOTS
from viewledger.streaming.videos import (
    REJECTED_READINGS,
    VIEW_MILESTONES,
    stream_view_milestones,
)

NUM_PARTS = 3
STATIC_TABLES = ("tracked_channels", "subscriber_log", "video_stats")

# The worst-case table to fail on for each stream: other tables have already committed the batch.
FAILURE_POINTS = {
    "stream_listing_ingest": "listed_videos_rejects",
    "stream_match_statistics": "matched_statistics_measured",
    "stream_fetch_error_rates": "fetch_error_rates",
    "stream_subscriber_log": "new_snapshots",
    "stream_video_upsert": "current_videos",
    "stream_daily_leaderboard": "daily_leaderboard",
    "stream_upload_windows": "upload_windows_videos",
    "stream_view_milestones": "view_milestones",
}

# For each stream with a quarantine: the table spec and a query for its expected row count.
QUARANTINES = {
    "stream_listing_ingest": (
        REJECTED_LISTINGS,
        f"""SELECT (SELECT count(reason) FROM ({load_statement("judged_responses")})
                    WHERE feed = 'listing')
                   + count(*) - count(video_id) AS n FROM ({load_statement("listing_items")})""",
    ),
    "stream_subscriber_log": (
        REJECTED_NEW_SNAPSHOTS,
        f"""WITH subscriber_batches AS (FROM staged_subscribers)
            SELECT count(*) AS n
            FROM staged_subscribers ANTI JOIN ({load_statement("valid_snapshots")}) USING (row_id)""",
    ),
    "stream_video_upsert": (
        REJECTED_READINGS,
        f"""SELECT count(*) AS n
            FROM staged_videos ANTI JOIN ({load_statement("valid_readings")}) USING (row_id)""",
    ),
}


def land_input_parts(source_dir, data_dir, *parts):
    """Write the given parts of each shuffled streaming table, and the static tables in full."""
    for table in SCHEMAS:
        rows, table_dir = read_input_rows(source_dir, table), Path(
            input_path(data_dir, table)
        )
        table_dir.mkdir(parents=True, exist_ok=True)
        random.Random(table).shuffle(rows)
        rows_by_part = (
            {0: rows}
            if table in STATIC_TABLES
            else {n: rows[n::NUM_PARTS] for n in parts}
        )
        for part, part_rows in rows_by_part.items():
            temp_file = table_dir / f"_{part}"
            pq.write_table(make_arrow_table(table, part_rows), temp_file)
            temp_file.replace(table_dir / f"{part}.parquet")


@pytest.mark.parametrize("name", FAILURE_POINTS)
def test_stream_handles_out_of_order_rows_late_files_and_restart(
    spark, messy_dir, tmp_path, name
):
    data_dir = str(tmp_path / "data")
    warehouse_dir = str(tmp_path / "warehouse")
    land_input_parts(messy_dir, data_dir, 0, 1)
    with stop_before_publishing(FAILURE_POINTS[name], version=2):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            JOBS[name](spark, data_dir, warehouse_dir, TriggerConfig(files_per_batch=1))

    land_input_parts(messy_dir, data_dir, 2)
    result_df = JOBS[name](
        spark, data_dir, warehouse_dir, TriggerConfig(files_per_batch=1)
    )
    assert_matches_sql(result_df, load_statement(name), messy_dir)
    if name in QUARANTINES:
        spec, sql = QUARANTINES[name]
        quarantined_count = Warehouse(spark, warehouse_dir).table(spec).read().count()
        assert query_records(sql, messy_dir) == [{"n": quarantined_count}]


def test_stream_with_trigger_interval_picks_up_new_files(spark, messy_dir, tmp_path):
    data_dir = str(tmp_path / "data")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    stream_args = (
        spark,
        data_dir,
        warehouse.folder.path,
        TriggerConfig(1, "200 milliseconds"),
    )

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while str(batch_id) not in warehouse.table(VIEW_MILESTONES).marks.values():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    land_input_parts(messy_dir, data_dir, 0)
    stream_thread = threading.Thread(target=stream_view_milestones, args=stream_args)
    stream_thread.start()
    try:
        wait_for_batch(0)
        land_input_parts(messy_dir, data_dir, 1, 2)
        wait_for_batch(2)
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()
    milestones_df = warehouse.table(VIEW_MILESTONES).read()
    assert_matches_sql(
        milestones_df, load_statement("stream_view_milestones"), messy_dir
    )
