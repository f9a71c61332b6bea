"""Rankings of channels and videos. Ties share a rank and the following ranks are skipped."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, trunc

from viewledger.functions.dates import utc_date, trailing_days_window, window_start_date
from viewledger.functions.engagement import (
    COUNT_COLUMNS,
    RATIOS,
    sum_or_zero,
    saturating_sum,
    totals_or_zero,
)
from viewledger.operators.ordering import with_ranks, with_running_total
from viewledger.operators.pareto import pareto_tiers
from viewledger.plans.ranking import RANK_MEASURES, mean_of
from viewledger.settings import DEFAULT_RUN_DAY
from viewledger.sources.inputs import read_input, read_since


def active_channel_metrics(
    spark: SparkSession, data_dir: str, run_day: date
) -> DataFrame:
    """Return the four ranking metrics for each recently active channel, with nulls set to 0."""
    totals_df = (
        read_since(spark, data_dir, "video_stats", window_start_date(run_day))
        .groupBy("channel_id")
        .agg(*totals_or_zero())
    )
    subscribers_df = (
        read_since(spark, data_dir, "subscriber_log", run_day)
        .where(col("snapshot_date") == run_day)
        .groupBy("channel_id")
        .agg(F.max("subscriber_count").cast("long").alias("subscriber_count"))
    )
    return totals_df.join(subscribers_df, "channel_id", "left").fillna(
        {"subscriber_count": 0}
    )


def ranking_best_first(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Build the advertiser-facing ranking: one row per channel, where rank 1 is the best.

    Renamed channels stay in a single row, and null counts are treated as 0 instead of ranking first.
    """
    ranked_df = with_ranks(
        active_channel_metrics(spark, data_dir, run_day), RANK_MEASURES
    )
    mean_ranks_df = ranked_df.withColumn("mean_rank", mean_of(*RANK_MEASURES))
    return with_ranks(mean_ranks_df, {"rank_of_day": "mean_rank"}, descending=False)


def channel_pareto_tiers(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY, tiers: int = 5
) -> DataFrame:
    """Return the channels in the top Pareto tiers, which avoids having to weight the metrics.

    Tier 1 is the Pareto frontier: channels for which no other is at least as good on all four
    metrics and better on one. Each later tier is the frontier after removing the earlier tiers.
    """
    return pareto_tiers(
        active_channel_metrics(spark, data_dir, run_day),
        list(RANK_MEASURES.values()),
        tiers,
    )


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's day-over-day rank change, based on the views staged per run date."""
    totals_df = (
        read_input(spark, data_dir, "staged_videos")
        .groupBy("run_date", "channel_id", "video_id")
        .agg(F.max("view_count").alias("view_count"))
        .groupBy("run_date", "channel_id")
        .agg(sum_or_zero("view_count").alias("total_views"))
    )
    previous_day_window = trailing_days_window("channel_id", "run_date", 1)
    return (
        with_ranks(totals_df, {"rank_by_views": "total_views"}, by=["run_date"])
        .withColumn("previous_rank", F.max("rank_by_views").over(previous_day_window))
        .withColumn("places_gained", col("previous_rank") - col("rank_by_views"))
    )


def top_rank_streaks(spark: SparkSession, data_dir: str, one_in: int = 10) -> DataFrame:
    """Find each channel's streaks of consecutive publication days in the top 1/one_in by views."""
    totals_df = (
        read_input(spark, data_dir, "video_stats")
        .where(col("published_at").isNotNull() & col("view_count").isNotNull())
        .groupBy(utc_date("published_at").alias("day"), "channel_id")
        .agg(saturating_sum("view_count").alias("views"))
    )
    ranked_df = with_ranks(totals_df, {"rank": "views"}, by=["day"], size="channels")
    # Gaps and islands: within a streak the date and the row number increase together, so their
    # difference identifies the streak.
    row_number = F.row_number().over(Window.partitionBy("channel_id").orderBy("day"))
    return (
        ranked_df.where((col("rank") - 1) * one_in < col("channels"))
        .withColumn("streak", date_sub("day", row_number))
        .groupBy("channel_id", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("streak_days"),
            F.min("rank").alias("best_rank"),
        )
        .drop("streak")
    )


def video_global_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank videos globally by views, likes and comments; null counts get a null rank."""
    rank_metrics = dict(
        zip(("rank_by_views", "rank_by_likes", "rank_by_comments"), COUNT_COLUMNS)
    )
    videos_df = (
        read_input(spark, data_dir, "video_stats")
        .groupBy("video_id")
        .agg(*(F.max(count_col).alias(count_col) for count_col in COUNT_COLUMNS))
    )
    return with_ranks(videos_df, rank_metrics, rank_nulls=False)


def channel_engagement_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by engagement: likes per view and comments per view.

    Each metric is a ratio of sums, so a video with very few views cannot inflate it.
    """
    ratios = (
        (saturating_sum(count_col) / saturating_sum("view_count")).alias(name)
        for name, count_col in RATIOS.items()
    )
    channels_df = (
        read_input(spark, data_dir, "video_stats")
        .where(col("view_count") > 0)
        .where((col("like_count") >= 0) & (col("comment_count") >= 0))
        .groupBy("channel_id")
        .agg(
            count("*").alias("videos"),
            saturating_sum("view_count").alias("total_views"),
            *ratios,
        )
    )
    return with_ranks(channels_df, {f"rank_by_{name}": name for name in RATIOS})


def channel_share_of_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's share and cumulative share of views per publication month.

    cumulative_share includes all channels with at least as many views. The faster it approaches
    1, the more concentrated the audience is.
    """
    totals_df = (
        read_input(spark, data_dir, "video_stats")
        .where(col("published_at").isNotNull() & (col("view_count") > 0))
        .groupBy(
            trunc(utc_date("published_at"), "month").alias("month_start"), "channel_id"
        )
        .agg(saturating_sum("view_count").alias("total_views"))
    )
    running_totals_df = with_running_total(
        totals_df, "total_views", "total_views", ["month_start"], descending=True
    )
    return running_totals_df.select(
        *totals_df.columns,
        (col("total_views") / col("group_total")).alias("view_share"),
        (col("running_total") / col("group_total")).alias("cumulative_share"),
    )
