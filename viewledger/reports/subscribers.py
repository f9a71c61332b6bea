"""Subscriber time series reports.

The log is first aggregated to one row per channel and day, so window partitions are bounded by
the number of days, regardless of how many log rows a channel has.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    last,
    lead,
    lit,
    max_by,
    sequence,
    trunc,
    unix_date,
    when,
)

from viewledger.functions.dates import utc_date, trailing_days_window
from viewledger.functions.engagement import TOTALS, totals_or_zero
from viewledger.operators.joins import lookup
from viewledger.sources.inputs import read_input


def daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum subscriber count per channel and day, excluding rows with a null count."""
    return (
        read_input(spark, data_dir, "subscriber_log")
        .where(col("subscriber_count").isNotNull())
        .groupBy("channel_id", "snapshot_date")
        .agg(F.max("subscriber_count").cast("long").alias("subscriber_count"))
    )


def subscriber_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's gain since the previous snapshot and growth over exactly 7 days."""
    date_window = Window.partitionBy("channel_id").orderBy(unix_date("snapshot_date"))
    subscriber_count = col("subscriber_count")
    week_ago_count = F.max(subscriber_count).over(
        trailing_days_window("channel_id", "snapshot_date", 7)
    )
    return daily_snapshots(spark, data_dir).withColumns(
        {
            "gained": subscriber_count - lag(subscriber_count).over(date_window),
            "days_elapsed": datediff(
                "snapshot_date", lag("snapshot_date").over(date_window)
            ),
            "growth_7d": when(
                week_ago_count > 0, (subscriber_count - week_ago_count) / week_ago_count
            ),
        }
    )


def subscriber_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the gaps in each channel's daily series between its first and last snapshot.

    Missed snapshots cannot be fetched later. Each missing day gets the forward-filled count, its
    age in days and an estimate linearly interpolated towards the next snapshot.
    """
    date_window = Window.partitionBy("channel_id").orderBy("snapshot_date")
    subscriber_count = col("subscriber_count")
    days_stale = col("days_stale")
    days_to_next = datediff(lead("snapshot_date").over(date_window), "snapshot_date")
    count_delta = lead(subscriber_count).over(date_window) - subscriber_count
    return (
        daily_snapshots(spark, data_dir)
        .withColumns(
            {
                "span": coalesce(days_to_next, lit(1)),
                "change": coalesce(count_delta, lit(0)),
            }
        )
        .withColumn("days_stale", explode(sequence(lit(0), col("span") - 1)))
        .select(
            "channel_id",
            date_add("snapshot_date", days_stale).alias("snapshot_date"),
            subscriber_count.alias("last_known"),
            days_stale,
            (subscriber_count + col("change") * days_stale / col("span")).alias(
                "estimate"
            ),
        )
    )


def views_per_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each video's views by its channel's subscriber count as of the publication date.

    The as-of join forward-fills snapshots to find the latest one on or before each distinct
    channel and publication date, then equi-joins the result to the videos.
    """
    join_keys = ["channel_id", "published_on"]
    video_stats_df = read_input(spark, data_dir, "video_stats")
    video_stats_df = video_stats_df.withColumn("published_on", utc_date("published_at"))
    videos_df = video_stats_df.groupBy("channel_id", "video_id").agg(
        F.max("published_on").alias("published_on"),
        F.max("view_count").alias("view_count"),
    )
    snapshots_df = daily_snapshots(spark, data_dir).withColumn(
        "published_on", col("snapshot_date")
    )
    publish_dates_df = (
        video_stats_df.select(*join_keys).distinct().withColumn("asked", lit(True))
    )
    as_of_window = Window.partitionBy("channel_id").orderBy("published_on")
    forward_fill_cols = ("snapshot_date", "subscriber_count")
    subscribers_df = (
        publish_dates_df.unionByName(snapshots_df, allowMissingColumns=True)
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(as_of_window)
                for name in forward_fill_cols
            }
        )
        .where("asked")
        .select(*join_keys, *forward_fill_cols)
    )
    ratio = when(
        col("subscriber_count") > 0, col("view_count") / col("subscriber_count")
    )
    return lookup(videos_df, subscribers_df, join_keys).withColumn(
        "views_per_subscriber", ratio
    )


def weekly_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's uploads, engagement and subscriber change by week (starting Monday)."""
    uploads_df = (
        read_input(spark, data_dir, "video_stats")
        .where(col("published_at").isNotNull())
        .groupBy(
            "channel_id", trunc(utc_date("published_at"), "week").alias("week_start")
        )
        .agg(count("*").alias("videos"), *totals_or_zero())
    )
    subscribers_df = (
        daily_snapshots(spark, data_dir)
        .groupBy("channel_id", trunc("snapshot_date", "week").alias("week_start"))
        .agg(max_by("subscriber_count", "snapshot_date").alias("subscribers"))
    )
    previous_week_count = F.max("subscribers").over(
        trailing_days_window("channel_id", "week_start", 7)
    )
    return (
        uploads_df.join(subscribers_df, ["channel_id", "week_start"], "full")
        .fillna(0, ["videos", *TOTALS])
        .withColumn("subscriber_change", col("subscribers") - previous_week_count)
    )
