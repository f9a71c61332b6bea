"""Video-level reports: newest, most viewed and breakout videos, and metric growth over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    datediff,
    desc,
    lag,
    posexplode,
    sort_array,
    struct,
    substring_index,
    when,
)

from viewledger.functions.dates import utc_date, trailing_days_window
from viewledger.functions.engagement import COUNT_COLUMNS, RATIOS, engagement_ratios
from viewledger.operators.joins import lookup
from viewledger.operators.ordering import summarize, with_ranks
from viewledger.operators.picks import max_row_per_group, top_per_group
from viewledger.plans.videos import valid_readings
from viewledger.settings import VIDEO_TYPES, WINDOW_DAYS
from viewledger.sources.inputs import read_input

# Video age, in days since the publish date, at the last snapshot of its first week.
WEEK_END_AGE = WINDOW_DAYS - 1


def newest_videos_per_channel(
    spark: SparkSession, data_dir: str, size: int = 5
) -> DataFrame:
    """Return the ``size`` most recently published videos for each channel."""
    videos = (
        read_input(spark, data_dir, "video_stats")
        .where(col("published_at").isNotNull())
        .groupBy("channel_id", "video_id")
        .agg(F.max("published_at").alias("published_at"))
    )
    newest_videos = top_per_group(
        videos, ["channel_id"], [desc("published_at"), "video_id"], size, "recency"
    )
    return newest_videos.select("channel_id", "recency", "video_id", "published_at")


def top_videos_per_channel(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Return each channel's ``size`` most viewed videos with their likes and comments per view."""
    with_views = read_input(spark, data_dir, "video_stats").where(
        col("view_count").isNotNull()
    )
    videos = max_row_per_group(with_views, ["channel_id", "video_id"], COUNT_COLUMNS)
    return (
        top_per_group(
            videos, ["channel_id"], [desc("view_count"), "video_id"], size, "place"
        )
        .withColumns(engagement_ratios())
        .select("channel_id", "place", "video_id", "view_count", *RATIOS)
    )


def videos_by_publish_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect videos into one array per run, channel and publish day, ordered by ``row_id``.

    The publish day is the part of ``published_at`` before the "T". Days are ranked by their minimum
    ``row_id``. Ranking uses only the keys, to avoid shuffling all of a channel's arrays to one task.
    """
    group_keys = ["run_date", "channel_id", "publish_day"]
    grouped_by_day = (
        read_input(spark, data_dir, "staged_videos")
        .where(col("published_at").isNotNull())
        .withColumn("publish_day", substring_index("published_at", "T", 1))
        .groupBy(*group_keys)
    )
    first_row_ids = grouped_by_day.agg(F.min("row_id").alias("arrival"))
    day_ranks = with_ranks(
        first_row_ids,
        {"day_order": "arrival"},
        ["run_date", "channel_id"],
        descending=False,
    )
    entry = struct("row_id", struct("video_id", "title", "published_at").alias("video"))
    video_arrays = grouped_by_day.agg(
        sort_array(collect_list(entry))["video"].alias("videos")
    )
    return video_arrays.join(day_ranks, group_keys).select(
        *group_keys,
        col("day_order").cast("int"),
        F.size("videos").cast("long").alias("video_count"),
        "videos",
    )


def video_daily_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each video's cumulative view, like and comment counts to deltas between runs."""
    staged_videos = read_input(spark, data_dir, "staged_videos")
    window = Window.partitionBy("video_id").orderBy("run_date")
    gain_columns = zip(
        ("views_gained", "likes_gained", "comments_gained"), COUNT_COLUMNS
    )
    return max_row_per_group(
        staged_videos, ["video_id", "run_date"], COUNT_COLUMNS
    ).select(
        "video_id",
        "run_date",
        "view_count",
        datediff("run_date", lag("run_date").over(window)).alias("days_elapsed"),
        *(
            (col(count) - lag(count).over(window)).alias(gain)
            for gain, count in gain_columns
        ),
    )


def view_growth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cumulative share of first-week views by channel and video age in days."""
    age_days = datediff("run_date", utc_date("published_at"))
    views_by_age = (
        F.max(when(col("age_days") == days, col("view_count")))
        for days in range(WINDOW_DAYS)
    )
    view_shares = (
        valid_readings(read_input(spark, data_dir, "staged_videos"))
        .withColumn("age_days", age_days)
        .where((col("view_count") >= 0) & col("age_days").between(0, WEEK_END_AGE))
        .groupBy("channel_id", "video_id")
        .agg(array(*views_by_age).alias("curve"))
        .withColumn("week_views", col("curve")[WEEK_END_AGE])
        .where(col("week_views") > 0)
        .select(
            "channel_id", "week_views", posexplode("curve").alias("age_days", "views")
        )
        .withColumn("share", col("views") / col("week_views"))
    )
    return summarize(view_shares, "share", ["channel_id", "age_days"]).select(
        "channel_id",
        "age_days",
        col("count").alias("videos"),
        col("mean").alias("mean_share"),
        col("median").alias("median_share"),
    )


def breakout_videos(
    spark: SparkSession,
    data_dir: str,
    factor: int = 5,
    baseline_days: int = 28,
    min_baseline_videos: int = 5,
) -> DataFrame:
    """Return videos with at least ``factor`` times their channel's baseline views.

    The baseline is the mean view count of videos published in the preceding ``baseline_days`` days.
    The rolling window runs over daily totals rather than individual videos. The comparison uses
    exact decimal arithmetic so that videos exactly at the threshold are included.
    """
    videos = (
        read_input(spark, data_dir, "video_stats")
        .where(col("published_at").isNotNull() & (col("view_count") >= 0))
        .groupBy("channel_id", "video_id")
        .agg(
            F.max(utc_date("published_at")).alias("published_on"),
            F.max("view_count").alias("view_count"),
        )
    )
    join_keys = ["channel_id", "published_on"]
    decimal_views = col("view_count").cast("decimal(19,0)")
    baseline_window = trailing_days_window(
        "channel_id", "published_on", 1, baseline_days
    )
    baselines = (
        videos.groupBy(*join_keys)
        .agg(F.count("*").alias("videos"), F.sum(decimal_views).alias("views"))
        .select(
            *join_keys,
            F.sum("videos").over(baseline_window).alias("baseline_videos"),
            F.sum("views").over(baseline_window).alias("baseline_total"),
        )
        .where(
            (col("baseline_videos") >= min_baseline_videos)
            & (col("baseline_total") > 0)
        )
    )
    return (
        lookup(videos, baselines, join_keys, "inner")
        .where(decimal_views * col("baseline_videos") >= factor * col("baseline_total"))
        .withColumn(
            "baseline_views",
            col("baseline_total").cast("double") / col("baseline_videos"),
        )
        .withColumn("lift", col("view_count") / col("baseline_views"))
        .drop("baseline_total")
    )


def broadcast_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first run dates on which each broadcast was upcoming, live and ended.

    The video table retains the first-seen type and duration, so a stream of several hours stays
    recorded there as an 'upcoming' short of 0 seconds. This report takes the actual state,
    duration and view count from the latest snapshot with a valid type.
    """
    state = col("video_type")
    run_date = col("run_date")
    latest = F.max(
        struct("run_date", "row_id", "video_type", "duration_seconds", "view_count")
    )
    return (
        read_input(spark, data_dir, "staged_videos")
        .where(state.isin(*VIDEO_TYPES))
        .groupBy("channel_id", "video_id")
        .agg(
            F.min(when(state == "upcoming", run_date)).alias("announced_on"),
            F.min(when(state == "live", run_date)).alias("live_on"),
            F.min(when(state == "none", run_date)).alias("ended_on"),
            latest["video_type"].alias("latest_type"),
            latest["duration_seconds"].alias("duration_seconds"),
            latest["view_count"].alias("view_count"),
        )
        .where(coalesce("announced_on", "live_on").isNotNull())
    )
