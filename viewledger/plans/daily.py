"""Daily pipeline: stage raw responses, merge videos, append subscriber snapshots, rank channels.

Each stage commits its table together with a fingerprint of the day's input, so a restarted run
can skip completed stages using only the state in the warehouse. If more responses have landed in
the meantime, the fingerprint changes and the stages run again, updating counts and inserting
missing rows without creating duplicates.
"""

import logging
from datetime import date
from enum import IntEnum
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from viewledger.functions.engagement import sum_or_zero
from viewledger.plans.batches import Batches
from viewledger.plans.merge import VIDEO_STATS, VideoTable
from viewledger.plans.ranking import CHANNEL_RANKING, rank_stored, read_ranking
from viewledger.plans.staging import (
    SUBSCRIBERS_STG,
    VIDEOS_STG,
    InputFingerprints,
    stage_day,
)
from viewledger.plans.subscribers import (
    SUBSCRIBER_LOG,
    append_snapshots,
    open_subscriber_log,
)
from viewledger.plans.videos import valid_readings
from viewledger.settings import DEFAULT_RUN_DAY, EPOCH
from viewledger.sources.warehouse import TableSpec, Warehouse

logger = logging.getLogger(__name__)


class Stage(IntEnum):
    """Pipeline stages in execution order."""

    STAGING = 1
    VIDEOS = 2
    SUBSCRIBERS = 3
    RANKING = 4


def run_stages(
    warehouse: Warehouse,
    data_dir: str,
    batch: Batches,
    stop_after: Stage = Stage.RANKING,
) -> None:
    """Run one day's stages in order through ``stop_after``, skipping completed stages."""
    (run_day,) = batch.days
    videos = VideoTable(warehouse, data_dir)
    log = open_subscriber_log(warehouse, data_dir)

    def read_staged(spec: TableSpec) -> DataFrame:
        return warehouse.table(spec).read().withColumn("run_date", lit(run_day))

    stages = {
        Stage.STAGING: lambda: stage_day(warehouse, data_dir, batch),
        Stage.VIDEOS: lambda: videos.merge(
            valid_readings(read_staged(VIDEOS_STG)), batch
        ),
        Stage.SUBSCRIBERS: lambda: append_snapshots(
            warehouse, log, read_staged(SUBSCRIBERS_STG), batch
        ),
        Stage.RANKING: lambda: rank_stored(
            warehouse, videos, log, run_day, batch.marks
        ),
    }
    for stage, run_stage in stages.items():
        if stage <= stop_after:
            logger.info("Run %s: %s", run_day, stage.name.lower())
            run_stage()


def channel_checksums(warehouse: Warehouse, run_day: date) -> DataFrame:
    """Aggregate the three output tables into per-channel checksums for comparing runs."""
    source_dfs = (
        warehouse.table(spec).read().withColumn("source", lit(spec.name))
        for spec in (VIDEO_STATS, SUBSCRIBER_LOG, CHANNEL_RANKING)
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), source_dfs
    )
    is_video = col("source") == VIDEO_STATS.name
    return combined_df.groupBy("channel_id").agg(
        count_if(is_video).alias("video_rows"),
        count_if(is_video & (col("updated_on") == run_day)).alias("refreshed_rows"),
        sum_or_zero("view_count").alias("total_views"),
        count_if(col("source") == SUBSCRIBER_LOG.name).alias("log_rows"),
        count_if(col("source") == CHANNEL_RANKING.name).alias("ranking_rows"),
        F.min("rank_of_day").alias("rank_of_day"),
    )


def daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_day: date = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Run the full pipeline for one day and return that day's stored ranking.

    This is the entry point for schedulers. A new warehouse is seeded from the read-only input
    tables video_stats and subscriber_log. Invalid responses and rows are quarantined with a reason
    and never block other channels.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run_stages(
        warehouse,
        data_dir,
        InputFingerprints(spark, data_dir, run_day, run_day).batch(run_day),
    )
    return read_ranking(warehouse, run_day)


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_day: date = DEFAULT_RUN_DAY,
    stop_after: Stage = Stage.VIDEOS,
) -> DataFrame:
    """Simulate an interrupted run, restart it and return the per-channel checksums.

    The checksums match those of an uninterrupted run, wherever the first attempt stopped.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    batch = InputFingerprints(spark, data_dir, run_day, run_day).batch(run_day)
    run_stages(warehouse, data_dir, batch, stop_after)
    run_stages(warehouse, data_dir, batch)
    return channel_checksums(warehouse, run_day)


def daily_run_catch_up(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: date = EPOCH,
) -> DataFrame:
    """Process every landed day that is incomplete or has new responses; return all rankings.

    Days run oldest first. Reprocessing a day appends late-arriving channels to its ranking, using
    the counts as of that day, and leaves existing rows unchanged. Change detection scans the
    responses of all runs on or after ``since``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    fingerprints = InputFingerprints(spark, data_dir, since)
    for run_day in fingerprints.days_unknown_to(warehouse.table(CHANNEL_RANKING)):
        run_stages(warehouse, data_dir, fingerprints.batch(run_day))
    return read_ranking(warehouse)
