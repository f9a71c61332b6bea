"""Summary report of the warehouse's data quality checks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from viewledger.functions.engagement import COUNT_COLUMNS, sum_or_zero
from viewledger.operators.joins import lookup
from viewledger.plans.subscribers import SNAPSHOT_KEY
from viewledger.sources.inputs import read_input


def warehouse_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the video table and the subscriber log that fail each of nine checks.

    Both tables are checked for duplicate keys, null or negative counts and untracked channels.
    Videos are also checked for a null published_at, more likes than views and a missing snapshot
    on their last update date. Every check is reported, even with no failures. Both tables are
    aggregated to one row per channel and day before any join.
    """
    videos_df = read_input(spark, data_dir, "video_stats")
    tracked_df = read_input(spark, data_dir, "tracked_channels").distinct()
    tracked_df = tracked_df.withColumn("is_tracked", lit(True))
    daily_log_df = (
        read_input(spark, data_dir, "subscriber_log")
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count("*").alias("rows"),
            count_if(_any_null_or_negative("subscriber_count")).alias("bad_count"),
        )
    )
    daily_videos_df = videos_df.groupBy(
        "channel_id", col("updated_on").alias("snapshot_date")
    ).agg(
        count("*").alias("rows"),
        count_if(_any_null_or_negative(*COUNT_COLUMNS)).alias("bad_count"),
        count_if(col("published_at").isNull()).alias("no_publication"),
        count_if(col("like_count") > col("view_count")).alias("likes_above_views"),
    )
    snapshot_keys_df = daily_log_df.select(*SNAPSHOT_KEY, lit(True).alias("is_logged"))

    duplicate_checks = {"repeated_key": col("rows") - 1}
    common_checks = {
        "bad_count": col("bad_count"),
        "untracked_channel": _unmatched_row_count("is_tracked"),
    }
    video_checks = {
        "no_publication": col("no_publication"),
        "likes_above_views": col("likes_above_views"),
        "no_snapshot": _unmatched_row_count("is_logged"),
    }
    rows_per_video_df = videos_df.groupBy("video_id").agg(count("*").alias("rows"))
    daily_videos_df = lookup(
        lookup(daily_videos_df, snapshot_keys_df, SNAPSHOT_KEY),
        tracked_df,
        ["channel_id"],
    )
    daily_log_df = lookup(daily_log_df, tracked_df, ["channel_id"])
    return (
        _summarize_checks("video_stats", rows_per_video_df, duplicate_checks)
        .union(
            _summarize_checks(
                "video_stats", daily_videos_df, common_checks | video_checks
            )
        )
        .union(
            _summarize_checks(
                "subscriber_log", daily_log_df, duplicate_checks | common_checks
            )
        )
    )


def _any_null_or_negative(*count_cols: str) -> Column:
    return (
        array_min(array(*(coalesce(count_col, lit(-1)) for count_col in count_cols)))
        < 0
    )


def _unmatched_row_count(match_flag_col: str) -> Column:
    return when(col(match_flag_col).isNull(), col("rows"))


def _summarize_checks(
    table_name: str, counts_df: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    """Sum the per-group row and failure counts, then unpivot to one row per check."""
    failure_totals = (
        sum_or_zero(failure_count).alias(name) for name, failure_count in checks.items()
    )
    return (
        counts_df.agg(sum_or_zero("rows").alias("checked_rows"), *failure_totals)
        .unpivot("checked_rows", list(checks), "check_name", "failed_rows")
        .select(
            lit(table_name).alias("table_name"),
            "check_name",
            "checked_rows",
            "failed_rows",
        )
    )
