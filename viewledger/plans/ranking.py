"""Build the daily channel ranking by seven-day views, likes and comments, and by subscribers.

This table has three counterintuitive conventions. rank_of_day sorts the mean of the four ranks in
descending order, so 1 is the worst performer. Null totals rank first. A channel has one row per
combination of channel name and snapshot for the day. The ``ranking_best_first`` report provides
the ranking without these conventions.
"""

import logging
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from viewledger.functions.dates import utc_date, window_start_date, in_window
from viewledger.functions.engagement import MAX_TOTAL, TOTALS, saturating_sum
from viewledger.operators.joins import anti_join, skew_safe_left_join
from viewledger.operators.ordering import with_ranks
from viewledger.plans.merge import VideoTable
from viewledger.plans.subscribers import append_staged, open_subscriber_log
from viewledger.plans.videos import merge_staged
from viewledger.scratch import checkpoint_with_metric
from viewledger.session import run_concurrently
from viewledger.settings import DEFAULT_RUN_DAY, WINDOW_DAYS, WRITER
from viewledger.sources.inputs import read_supplied_history
from viewledger.sources.warehouse import Marks, Table, TableSpec, Warehouse

logger = logging.getLogger(__name__)

# Maps each rank column to the measure it is ordered by.
RANK_MEASURES = {
    "rank_by_views": "total_views",
    "rank_by_likes": "total_likes",
    "rank_by_comments": "total_comments",
    "rank_by_subscribers": "subscriber_count",
}

RANKING_STG = TableSpec(
    "ranking_stg",
    "ranking_date date, channel_id string, channel_name string, total_views bigint, "
    "total_likes bigint, total_comments bigint, total_videos bigint, subscriber_count bigint, "
    "rank_by_views bigint, rank_by_likes bigint, rank_by_comments bigint, "
    "rank_by_subscribers bigint, rank_of_day bigint",
)
# pass_no is the ranking pass that wrote the row, numbered from 1 within each day.
CHANNEL_RANKING = TableSpec(
    "channel_ranking",
    f"{RANKING_STG.schema}, inserted_on date, updated_on date, writer string, pass_no int",
    dated_by="ranking_date",
)

_RANKING_KEY = ("channel_id", "ranking_date")


def mean_of(*rank_columns: str) -> Column:
    """Return the row-wise mean of the given rank columns."""
    return sum(map(col, rank_columns)) / len(rank_columns)


def channel_totals(videos: DataFrame, run_day: date) -> DataFrame:
    """Aggregate videos published at most seven days before the run, by channel ID and name."""
    return (
        videos.where(in_window(col("published_at"), run_day))
        .groupBy("channel_id", "channel_name")
        .agg(*_total_aggregates())
        .withColumn("ranking_date", lit(run_day))
    )


def rank_totals(totals_df: DataFrame, log: DataFrame) -> DataFrame:
    """Join channel totals to same-day subscriber snapshots and rank within each ranking_date."""
    overflow_metric = count_if(greatest(*TOTALS) == MAX_TOTAL)
    totals_df, overflow_count = checkpoint_with_metric(totals_df, overflow_metric)
    if overflow_count:
        logger.warning(
            "%d ranking rows have a total that is held at %d.",
            overflow_count,
            MAX_TOTAL,
        )
    snapshots_df = log.select(
        "channel_id", col("snapshot_date").alias("ranking_date"), "subscriber_count"
    )
    joined_df = skew_safe_left_join(totals_df, snapshots_df, _RANKING_KEY).withColumn(
        "subscriber_count", coalesce(col("subscriber_count").cast("long"), lit(0))
    )
    ranked_df = with_ranks(joined_df, RANK_MEASURES, by=["ranking_date"])
    return with_ranks(
        ranked_df, {"rank_of_day": mean_of(*RANK_MEASURES)}, by=["ranking_date"]
    )


def rank_channels(videos: DataFrame, log: DataFrame, run_day: date) -> DataFrame:
    """Rank the channels for one day. A channel without a snapshot that day has 0 subscribers."""
    snapshots_df = log.where(col("snapshot_date") == run_day)
    return rank_totals(channel_totals(videos, run_day), snapshots_df)


def rank_stored(
    warehouse: Warehouse,
    videos: VideoTable,
    log: Table,
    run_day: date,
    marks: Marks | None = None,
) -> None:
    """Rank one day from recent video and subscriber partitions, unless ``marks`` are committed.

    The result overwrites the ranking staging table. Channels not yet ranked for that day are then
    appended to the ranking table; existing rows are never rewritten. Batches from later days are
    ignored even if they have already been merged.
    """
    staging_table = warehouse.table(RANKING_STG)
    ranking_table = warehouse.table(CHANNEL_RANKING)
    if ranking_table.has(marks):
        return
    recent_videos_df = videos.published_from(window_start_date(run_day), as_of=run_day)
    staging_table.replace(
        rank_channels(recent_videos_df, log.read_from(run_day), run_day)
    )
    new_df = anti_join(
        staging_table.read(), read_ranking(warehouse, run_day), _RANKING_KEY
    )
    pass_count_key = f"{run_day} passes"
    pass_no = int(ranking_table.marks.get(pass_count_key, 0)) + 1
    ranking_table.append(
        _with_audit_columns(new_df, pass_no),
        {**(marks or {}), pass_count_key: str(pass_no)},
    )


def read_ranking(warehouse: Warehouse, run_day: date | None = None) -> DataFrame:
    """Return the stored ranking for ``run_day``, or for all days if it is omitted."""
    partitions = run_day and [CHANNEL_RANKING.period_of(run_day)]
    return warehouse.table(CHANNEL_RANKING).read(partitions).drop("pass_no")


def daily_channel_ranking(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_day: date = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Rank the channels that published in the last seven days; store and return the ranking."""
    warehouse = Warehouse(spark, warehouse_dir)
    videos = VideoTable(warehouse, data_dir)
    log = open_subscriber_log(warehouse, data_dir)
    rank_stored(warehouse, videos, log, run_day)
    return read_ranking(warehouse, run_day)


def ranking_same_day_rerun(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_day: date = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Rank a day before and after applying its staged batches; return the rows with their pass_no.

    Rows from the first pass are unchanged. The second pass adds only previously unranked channels.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    pre_merge_tables = VideoTable(warehouse, data_dir), open_subscriber_log(
        warehouse, data_dir
    )
    batch_df = read_supplied_history(spark, data_dir, "staged_videos", run_day)
    # The first pass reads the versions opened above, so the batches can be applied concurrently.
    _, videos, log = run_concurrently(
        spark,
        partial(rank_stored, warehouse, *pre_merge_tables, run_day),
        partial(merge_staged, warehouse, data_dir, batch_df),
        partial(append_staged, warehouse, data_dir, run_day),
    )
    rank_stored(warehouse, videos, log, run_day)
    return warehouse.table(CHANNEL_RANKING).read([CHANNEL_RANKING.period_of(run_day)])


def ranking_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and overwrite the ranking for every day in the subscriber log, in one pass.

    Each day includes the videos inserted on or before it, using their current counts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    log_df = open_subscriber_log(warehouse, data_dir).read()
    days = sorted(day for (day,) in log_df.select("snapshot_date").distinct().collect())
    partitions = [CHANNEL_RANKING.period_of(day) for day in days]
    ranking_table = warehouse.table(CHANNEL_RANKING)
    if days:
        totals_df = _totals_by_day(VideoTable(warehouse, data_dir).stored.read(), days)
        ranking_table.replace(
            _with_audit_columns(rank_totals(totals_df, log_df), pass_no=1), partitions
        )
    return ranking_table.read(partitions).drop(
        "inserted_on", "updated_on", "writer", "pass_no"
    )


def _totals_by_day(videos: DataFrame, days: list[date]) -> DataFrame:
    """Return channel totals for multiple days without a range join of videos to days.

    A video counts from its insertion until seven days after its publication. Videos with the same
    date range are pre-aggregated, and only those aggregates are exploded into one row per day.
    """
    start_date = greatest("inserted_on", lit(days[0])).alias("first")
    end_date = least(
        date_add(utc_date("published_at"), WINDOW_DAYS), lit(days[-1])
    ).alias("last")
    return (
        videos.where(col("published_at").isNotNull())
        .select("*", start_date, end_date)
        .where(col("first") <= col("last"))
        .groupBy("channel_id", "channel_name", "first", "last")
        .agg(*_total_aggregates())
        .withColumn("ranking_date", explode(sequence("first", "last")))
        .where(col("ranking_date").isin(days))
        .groupBy("ranking_date", "channel_id", "channel_name")
        .agg(*(saturating_sum(name).alias(name) for name in (*TOTALS, "total_videos")))
    )


def _total_aggregates() -> list[Column]:
    sums = [saturating_sum(column).alias(name) for name, column in TOTALS.items()]
    return [*sums, count("video_id").alias("total_videos")]


def _with_audit_columns(ranked_df: DataFrame, pass_no: int) -> DataFrame:
    ranking_date = col("ranking_date")
    return ranked_df.withColumns(
        {
            "inserted_on": ranking_date,
            "updated_on": ranking_date,
            "writer": lit(WRITER),
            "pass_no": lit(pass_no),
        }
    )
