"""Flatten parsed responses into channel, listing and statistics records.

A request can have multiple responses. They are deduplicated by keeping the latest valid one.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, get, lit, max_by

from viewledger.feeds.quarantine import parse_and_quarantine_feed
from viewledger.feeds.responses import (
    CHANNEL,
    COUNT_FIELDS,
    LISTING,
    PAGE_KEY,
    STATISTICS,
    explode_items,
    read_parsed_responses,
    filter_valid_responses,
)
from viewledger.functions.engagement import is_short
from viewledger.functions.parsing import parse_count, parse_duration
from viewledger.sources.warehouse import Warehouse

# Placeholder label for a listing item with no video ID.
NO_VIDEO_ID = "N/A"


def is_listed(item: Column) -> Column:
    """Return whether a listing item is a video rather than a playlist or a malformed entry."""
    return item["video_id"].isNotNull()


def is_measured(item: Column) -> Column:
    """Return whether a statistics item has a video ID, statistics and a duration."""
    return (
        item["video_id"].isNotNull()
        & item["has_statistics"]
        & item["duration_text"].isNotNull()
    )


def parse_metrics(item: Column) -> list[Column]:
    """Parse a statistics item's three counts and duration_seconds; invalid values become null."""
    counts = [
        parse_count(item[field]).alias(name)
        for name, (field, _) in COUNT_FIELDS.items()
    ]
    return [*counts, parse_duration(item["duration_text"]).alias("duration_seconds")]


def get_latest_pages(
    parsed_df: DataFrame, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Return the items matching ``predicate`` in each page's latest valid response, in order."""
    latest_items = max_by(F.filter("items", predicate), "response_id")
    return (
        filter_valid_responses(parsed_df)
        .groupBy(*PAGE_KEY)
        .agg(latest_items.alias("items"))
    )


def channel_records(parsed_df: DataFrame) -> DataFrame:
    """Return the name and raw subscriber count for each requested channel and run."""
    return (
        filter_valid_responses(parsed_df)
        .groupBy("run_date", col("channel_id").alias("requested_id"))
        .agg(max_by(get("items", 0), "response_id").alias("item"))
        .select(
            "run_date",
            "requested_id",
            col("item.id").alias("channel_id"),
            "item.channel_name",
            "item.subscriber_count",
        )
    )


def listing_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per listed video, with its title, publish time and type as strings."""
    return explode_items(get_latest_pages(parsed_df, is_listed))


def statistics_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per complete statistics item, with numeric counts, duration and is_short."""
    return (
        get_latest_pages(parsed_df, is_measured)
        .select(*PAGE_KEY, explode("items").alias("item"))
        .select(
            *PAGE_KEY, "item.position", "item.video_id", *parse_metrics(col("item"))
        )
        .withColumn("is_short", is_short())
    )


def read_channel_responses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the channel feed into one name and subscriber count per channel and run.

    A response with no channel is quarantined as an error rather than treated as an empty result.
    """
    return channel_records(
        parse_and_quarantine_feed(Warehouse(spark, warehouse_dir), data_dir, CHANNEL)
    )


def read_listing_responses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the listing feed into one row per listed video.

    The ID comes from video_id, falling back to id.videoId. Items with neither are quarantined.
    """
    return listing_records(
        parse_and_quarantine_feed(Warehouse(spark, warehouse_dir), data_dir, LISTING)
    )


def read_statistics_responses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the statistics feed into counts, duration in seconds and the is_short flag.

    The API omits hidden counts, which default to 0. Items without a duration are dropped and
    quarantined. Items with unparseable values are also recorded in the quarantine.
    """
    return statistics_records(
        parse_and_quarantine_feed(Warehouse(spark, warehouse_dir), data_dir, STATISTICS)
    )


def listing_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every listing item's title and raw publish time, without deduplicating responses."""
    return explode_items(
        filter_valid_responses(read_parsed_responses(spark, data_dir, LISTING))
    ).select(
        "response_id",
        "position",
        coalesce("video_id", lit(NO_VIDEO_ID)).alias("video_label"),
        "title",
        "published_at",
    )
