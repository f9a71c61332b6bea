"""Publishing reports: video formats, time slots, cadence and hashtags."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_format,
    datediff,
    explode,
    hour,
    lit,
    lower,
    regexp_extract_all,
    struct,
    try_divide,
    weekday,
    when,
)

from viewledger.functions.dates import utc_date, epoch_micros
from viewledger.functions.engagement import RATIOS, is_short, sum_or_zero
from viewledger.operators.joins import lookup
from viewledger.operators.ordering import successive_gaps, summarize
from viewledger.session import run_concurrently
from viewledger.settings import DEFAULT_RUN_DAY, VIDEO_TYPES
from viewledger.sources.inputs import read_input

# Matches '#' at the start or after whitespace, followed by Unicode letters, digits or underscores.
_HASHTAG_PATTERN = r"(?:\A|[ \t\r\n])#([\p{L}\p{Nd}_]+)"

_MICROS_PER_HOUR = 3_600_000_000


def format_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shorts, long videos and broadcasts on reach and engagement, with all subtotals.

    Rolled-up dimensions are labelled 'all'. Videos are pre-aggregated by channel, so the cube
    expands only the aggregated rows into its eight grouping sets.
    """
    dimensions = {
        "length_class": when(is_short(), "short").when(~is_short(), "long"),
        "video_type": when(col("video_type").isin(*VIDEO_TYPES), col("video_type")),
        "publish_month": date_format(utc_date("published_at"), "yyyy-MM"),
    }
    measures = {"videos": lit(1), "total_views": col("view_count")}
    for count_col in RATIOS.values():
        has_valid_counts = (col("view_count") > 0) & (col(count_col) >= 0)
        measures[count_col] = when(has_valid_counts, col(count_col))
        measures[f"views_with_{count_col}"] = when(has_valid_counts, col("view_count"))
    ratios = (
        try_divide(F.sum(count_col), F.sum(f"views_with_{count_col}")).alias(name)
        for name, count_col in RATIOS.items()
    )
    return (
        read_input(spark, data_dir, "video_stats")
        .withColumns(dimensions)
        .fillna("unknown", list(dimensions))
        .groupBy(*dimensions, "channel_id")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .cube(*dimensions)
        .agg(
            F.sum("videos").alias("videos"),
            count_distinct("channel_id").alias("channels"),
            sum_or_zero("total_views").alias("total_views"),
            *ratios,
        )
        .fillna("all", list(dimensions))
    )


def publish_slot_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median views and lift by UTC publication weekday (1 is Monday) and hour.

    Lift is a video's views divided by its channel's median, so large channels do not dominate.
    """
    slot_cols = ["weekday_no", "hour_no"]
    videos_df = (
        read_input(spark, data_dir, "video_stats")
        .where(col("published_at").isNotNull() & (col("view_count") > 0))
        .withColumn("weekday_no", weekday(utc_date("published_at")) + 1)
        .withColumn("hour_no", hour("published_at"))
    )

    def compute_medians(
        df: DataFrame, value_col: str, group_cols: list[str], output_col: str
    ) -> DataFrame:
        return summarize(df, value_col, group_cols).select(
            *group_cols, col("median").alias(output_col)
        )

    def compute_median_lifts() -> DataFrame:
        channel_medians_df = compute_medians(
            videos_df, "view_count", ["channel_id"], "usual_views"
        )
        lifts_df = lookup(
            videos_df, channel_medians_df, ["channel_id"], "inner"
        ).withColumn("lift", col("view_count") / col("usual_views"))
        return compute_medians(lifts_df, "lift", slot_cols, "median_lift")

    median_views_df, median_lifts_df = run_concurrently(
        spark,
        lambda: compute_medians(videos_df, "view_count", slot_cols, "median_views"),
        compute_median_lifts,
    )
    slot_counts_df = videos_df.groupBy(*slot_cols).agg(
        count("*").alias("videos"), count_distinct("channel_id").alias("channels")
    )
    return slot_counts_df.join(median_views_df, slot_cols).join(
        median_lifts_df, slot_cols
    )


def publishing_cadence(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Measure how regularly each tracked channel has published up to the end of the run day.

    Includes inactive channels, which are excluded from the ranking.
    """
    end_of_day = lit(run_day + timedelta(days=1)).cast("timestamp_ntz")
    videos_df = (
        read_input(spark, data_dir, "video_stats")
        .where(col("published_at") < end_of_day)
        .groupBy("channel_id", "video_id")
        .agg(F.min("published_at").alias("published_at"))
    )
    activity_df = videos_df.groupBy("channel_id").agg(
        count("*").alias("videos"),
        count_distinct(utc_date("published_at")).alias("active_days"),
        datediff(lit(run_day), F.max(utc_date("published_at"))).alias("days_silent"),
    )
    publish_times_df = videos_df.withColumn("moment", epoch_micros(col("published_at")))
    gap_stats_df = summarize(
        successive_gaps(publish_times_df, "moment", ["channel_id"]),
        "gap",
        ["channel_id"],
    )
    return (
        read_input(spark, data_dir, "tracked_channels")
        .distinct()
        .join(activity_df, "channel_id", "left")
        .join(gap_stats_df, "channel_id", "left")
        .fillna(0, ["videos", "active_days"])
        .select(
            "channel_id",
            "videos",
            "active_days",
            (col("median") / _MICROS_PER_HOUR).alias("median_gap_hours"),
            (col("maximum") / _MICROS_PER_HOUR).alias("longest_gap_hours"),
            "days_silent",
        )
    )


def extract_hashtags(title: Column) -> Column:
    """Extract a title's hashtags, preserving case and omitting the leading '#'."""
    return regexp_extract_all(title, lit(_HASHTAG_PATTERN))


def hashtag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hashtag's video, channel and view counts, and its top channel by views.

    Hashtags are lowercased. Aggregation runs by video, then channel, then hashtag, to limit skew
    from popular hashtags in the final stage.
    """
    top_channel_id = F.min(struct(-col("views"), "channel_id"))["channel_id"]
    return (
        read_input(spark, data_dir, "video_stats")
        .where(col("title").contains("#"))
        .withColumn("hashtag", explode(extract_hashtags(col("title"))))
        .groupBy(lower("hashtag").alias("hashtag"), "channel_id", "video_id")
        .agg(F.max("view_count").alias("views"))
        .groupBy("hashtag", "channel_id")
        .agg(count("*").alias("videos"), sum_or_zero("views").alias("views"))
        .groupBy("hashtag")
        .agg(
            F.sum("videos").alias("videos"),
            count("*").alias("channels"),
            F.sum("views").alias("total_views"),
            top_channel_id.alias("top_channel_id"),
        )
    )
