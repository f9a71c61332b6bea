"""Scalability tests covering data skew, shuffle volume and query plans."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, sha2, spark_partition_id, when

from tests.hand_made import assert_rows, day, staged_video_row, video
from tests.support import (
    make_arrow_table,
    session_settings,
    shuffle_bytes_written,
    shuffle_rows_written,
    write_inputs,
)
from viewledger.feeds.records import listing_records
from viewledger.feeds.responses import LISTING, read_parsed_responses
from viewledger.jobs import JOBS
from viewledger.operators.joins import anti_join, lookup, skew_safe_left_join
from viewledger.operators.ordering import with_ranks
from viewledger.plans.archive import (
    archive_untracked_channels,
    restore_tracked_channels,
)
from viewledger.plans.merge import JOURNAL, plan_merge
from viewledger.plans.ranking import channel_totals
from viewledger.plans.repairs import recover_quarantined_videos
from viewledger.plans.videos import (
    replay_video_batches,
    upsert_video_stats,
    valid_readings,
)
from viewledger.sources.inputs import read_input
from viewledger.sources.warehouse import Warehouse
from viewledger.streaming.videos import stream_video_upsert, stream_view_milestones

RUN_DAY = date(2025, 3, 1)
ROWS = 60_000
TITLE_BYTES = 4_000

# Lower the size thresholds so Spark treats kilobytes like hundreds of megabytes on a cluster.
LARGE_INPUT_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "5000",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(ROWS, numPartitions=12).select(
        key.alias("key"), sha2(col("id").cast("string"), 512).alias("payload")
    )


def largest_task_share(df):
    rows = df.select(spark_partition_id().alias("task"), "payload").toPandas()
    return rows.task.value_counts(normalize=True).max()


def long_title(seed):
    """Generate a synthetic title that compresses poorly, so it shows up in shuffle metrics."""
    return random.Random(seed).randbytes(TITLE_BYTES // 2).hex()


def explain_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_lookup_splits_hot_key_across_tasks_unlike_plain_join(lopsided):
    key_counts = lopsided.groupBy("key").count().where(col("count") > 0)
    assert largest_task_share(lopsided.join(key_counts, "key")) > 1 / 3
    assert largest_task_share(lookup(lopsided, key_counts, ["key"], "inner")) < 0.1


def test_hot_key_is_split_in_anti_join_and_on_right_side_of_left_join(spark, lopsided):
    keys = spark.range(ROWS).toDF("key")
    assert (
        largest_task_share(anti_join(lopsided, keys.where("key % 7 = 1"), ["key"]))
        < 0.1
    )
    assert largest_task_share(skew_safe_left_join(keys, lopsided, ["key"])) < 0.1


@pytest.mark.parametrize("measure", ["key", "nullif(key, 0)"])
def test_global_rank_distributes_tied_rows_across_tasks(lopsided, measure):
    ranked = with_ranks(lopsided, {"rank": expr(measure)})
    assert largest_task_share(ranked.where(col("rank") > 0)) < 0.15


def test_ranks_are_unchanged_when_shuffle_output_is_lost(spark, lopsided):
    key_counts = lopsided.groupBy("key").count()
    ranked = with_ranks(key_counts, {"by_key": "key", "by_count": "count"})
    before = sorted(ranked.collect())
    spark_env = spark.sparkContext._jsc.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(ranked.collect()) == before


def test_rank_planning_scales_to_many_shuffle_partitions(spark):
    with session_settings(spark, LARGE_CLUSTER_CONF):
        ranked = with_ranks(spark.range(ROWS, numPartitions=2), {"rank": "id"})
        top_rows = ranked.where(col("rank") <= 2).collect()
    assert sorted(top_rows) == [(ROWS - 2, 2), (ROWS - 1, 1)]


@pytest.mark.parametrize(
    "name", ["top_videos_per_channel", "newest_videos_per_channel"]
)
def test_top_n_jobs_apply_partial_limit_before_shuffle(spark, tiny_dir, capsys, name):
    plan = explain_plan(JOBS[name](spark, tiny_dir), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_ranking_pushes_down_date_filter_and_prunes_title_column(
    spark, tiny_dir, capsys
):
    plan = explain_plan(
        channel_totals(read_input(spark, tiny_dir, "video_stats"), RUN_DAY), capsys
    )
    assert (
        "GreaterThanOrEqual(published_at,2025-02-22T00:00)" in plan
        and "title" not in plan
    )


def test_plan_merge_reads_three_target_columns_and_one_batch(spark, tiny_dir, capsys):
    readings = valid_readings(read_input(spark, tiny_dir, "staged_videos", RUN_DAY))
    readings = readings.withColumn("turn", lit(0))
    plan = explain_plan(
        plan_merge(read_input(spark, tiny_dir, "video_stats"), readings), capsys
    )
    assert (
        "ReadSchema: struct<video_id:string,published_at:timestamp_ntz,inserted_on:date>"
        in plan
    )
    assert "EqualTo(run_date,2025-03-01)" in plan


@pytest.mark.parametrize(
    "job", [upsert_video_stats, stream_video_upsert, stream_view_milestones]
)
def test_incremental_batch_does_not_shuffle_unaffected_history(spark, tmp_path, job):
    def ingest_batch(day_num, rows):
        pq.write_table(
            make_arrow_table("staged_videos", rows), staging_dir / f"{day_num}.parquet"
        )
        options = {"run_day": day(day_num)} if job is upsert_video_stats else {}
        rows_before = shuffle_rows_written(spark)
        return (
            job(spark, str(tmp_path), str(tmp_path), **options),
            shuffle_rows_written(spark) - rows_before,
        )

    staging_dir = tmp_path / "staged_videos.parquet"
    staging_dir.mkdir()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        _, initial_shuffle_rows = ingest_batch(
            -50,
            [
                staged_video_row("c", str(n), -50, 1_000, published=-50)
                for n in range(5_000)
            ],
        )
        ingest_batch(1, [staged_video_row("c", "new", 1, 1_000)])
        table, update_shuffle_rows = ingest_batch(
            2, [staged_video_row("c", "new", 2, 2_000)]
        )
    assert (
        table.count() == 5_001
        and initial_shuffle_rows >= 5_000
        and update_shuffle_rows < 50
    )


def test_replay_shuffles_full_rows_only_for_inserts(spark, run):
    staged = [
        staged_video_row(
            "c", str(n), day_num, day_num, title=long_title(f"{n} {day_num}")
        )
        for n in range(50)
        for day_num in range(1, 8)
    ]
    bytes_before = shuffle_bytes_written(spark)
    merged = run(replay_video_batches, staged_videos=staged)
    assert shuffle_bytes_written(spark) - bytes_before < len(staged) * TITLE_BYTES / 2
    assert_rows(
        merged, "title view_count", *((long_title(f"{n} 1"), 7) for n in range(50))
    )


def test_quarantine_recovery_does_not_shuffle_or_rewrite_unaffected_partitions(
    spark, tmp_path
):
    staged = [
        staged_video_row("c", str(n), 2, 1, published=-3, title=long_title(n))
        for n in range(300)
    ]
    staged += [
        staged_video_row("c", "mended", 1, 3),
        staged_video_row("c", "mended", 2, 9, published_at=None),
    ]
    data_dir = write_inputs(tmp_path, staged_videos=staged)
    files_before = set(replay_video_batches(spark, data_dir, data_dir).inputFiles())
    bytes_before = shuffle_bytes_written(spark)
    report = recover_quarantined_videos(spark, data_dir, data_dir)
    assert_rows(report, "video_id views_before views_after", ("mended", 3, 9))
    assert shuffle_bytes_written(spark) - bytes_before < len(staged) * TITLE_BYTES / 10
    assert Warehouse(spark, data_dir).table(JOURNAL).read().count() == len(staged)
    files_after = set(replay_video_batches(spark, data_dir, data_dir).inputFiles())
    assert files_before & files_after == {
        path for path in files_before if f"period={day(-3)}" in path
    }


def test_history_is_shuffled_once_on_archive_and_not_on_restore(spark, tmp_path):
    def run_and_measure_shuffle(job, channels):
        tracked = [{"channel_id": channel} for channel in channels]
        data_dir = write_inputs(tmp_path, video_stats=stored, tracked_channels=tracked)
        bytes_before = shuffle_bytes_written(spark)
        counts = job(spark, data_dir, data_dir)
        return counts, (shuffle_bytes_written(spark) - bytes_before) / (
            len(stored) * TITLE_BYTES
        )

    stored = [video("abc"[n % 3], str(n), 0, title=long_title(n)) for n in range(300)]
    _, archive_shuffle_ratio = run_and_measure_shuffle(archive_untracked_channels, "")
    counts, restore_shuffle_ratio = run_and_measure_shuffle(
        restore_tracked_channels, "ab"
    )
    assert archive_shuffle_ratio < 1.2 and restore_shuffle_ratio < 0.1
    assert_rows(
        counts,
        "channel_id live_rows archived_rows",
        ("a", 100, 0),
        ("b", 100, 0),
        ("c", 0, 100),
    )


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("approx_")])
def test_approx_jobs_scan_with_full_parallelism_and_avoid_joins(
    spark, tiny_dir, capsys, name
):
    plan = explain_plan(JOBS[name](spark, tiny_dir), capsys)
    assert "Coalesce" not in plan and "Join" not in plan


def test_retry_audit_prunes_body_column(spark, tiny_dir, capsys):
    assert "body" not in explain_plan(
        JOBS["fetch_retry_audit"](spark, tiny_dir), capsys
    )


def test_filtering_parsed_responses_does_not_reparse_json(spark, tiny_dir, capsys):
    parsed = read_parsed_responses(spark, tiny_dir, LISTING)
    base_plan, filtered_plan = (
        explain_plan(df, capsys) for df in (parsed, listing_records(parsed))
    )
    assert (
        filtered_plan.count("from_json") == base_plan.count("from_json")
        and "Python" not in filtered_plan
    )
