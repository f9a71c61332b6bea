"""Quality issues caused by the video merge rules: duplicates, stale attributes, early freezes."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, inline, lit, struct

from viewledger.functions.dates import utc_date, window_start
from viewledger.functions.engagement import COUNT_COLUMNS, RATIOS
from viewledger.operators.joins import lookup
from viewledger.operators.picks import max_row_per_group
from viewledger.plans.merge import VIDEO_STATS, VideoTable, with_derived
from viewledger.settings import DEFAULT_RUN_DAY, WINDOW_DAYS
from viewledger.sources.inputs import read_input
from viewledger.sources.warehouse import Warehouse

# Video table spec used by compaction. Other readers do not select the extra column.
COMPACTED_VIDEOS = replace(VIDEO_STATS, schema=f"{VIDEO_STATS.schema}, copies bigint")

# Attributes that are set on insert and never updated, although they can change at the source.
UNREFRESHED_ATTRIBUTES = ("channel_name", "title", "video_type", "duration_seconds")


def deduplicate_videos(videos_df: DataFrame) -> DataFrame:
    """Return the latest row for each video, with its original row count in ``copies``.

    Ties are broken by the highest counts, then by the remaining columns, to be deterministic.
    """
    order_cols = ("updated_on", *COUNT_COLUMNS)
    tiebreak_cols = [
        name for name in videos_df.columns if name not in ("video_id", *order_cols)
    ]
    deduplicated_df = max_row_per_group(
        videos_df, ["video_id"], [*order_cols, *tiebreak_cols], copies=count("*")
    )
    return deduplicated_df.select(*videos_df.columns, "copies")


def compact_video_stats(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rewrite the warehouse's video table with one row per video and return it.

    Readers see the previous table until the new one is complete.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(COMPACTED_VIDEOS)
    derived_cols = ("is_short", *RATIOS)
    videos_df = VideoTable(warehouse, data_dir).stored.read().drop(*derived_cols)
    table.replace(with_derived(deduplicate_videos(videos_df)))
    return table.read().drop(*derived_cols)


def stale_video_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored names, titles, types and durations that differ from the latest staged row.

    The merge only updates counts, so it misses edited titles and finished broadcasts. Values are
    compared as strings, and null staged values are ignored.
    """
    staged_df = read_input(spark, data_dir, "staged_videos")
    latest_df = staged_df.groupBy("video_id").agg(
        F.max(struct("run_date", "row_id", *UNREFRESHED_ATTRIBUTES)).alias("latest")
    )
    comparisons = (
        struct(
            lit(name).alias("attribute"),
            col(name).cast("string").alias("stored_value"),
            col("latest")[name].cast("string").alias("current_value"),
        )
        for name in UNREFRESHED_ATTRIBUTES
    )
    current_value = col("current_value")
    return (
        lookup(
            read_input(spark, data_dir, "video_stats"), latest_df, ["video_id"], "inner"
        )
        .select(
            "video_id",
            col("latest.run_date").alias("seen_on"),
            inline(array(*comparisons)),
        )
        .where(
            current_value.isNotNull() & ~current_value.eqNullSafe(col("stored_value"))
        )
        .groupBy("video_id", "attribute", "current_value", "seen_on")
        .agg(
            F.min("stored_value").alias("stored_value"), count("*").alias("stale_rows")
        )
        .select(
            "video_id",
            "attribute",
            "stored_value",
            "current_value",
            "stale_rows",
            "seen_on",
        )
    )


def early_frozen_videos(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """List the videos tracked for less than seven days that are now outside the refresh window.

    Their first-week counts will stay incomplete.
    """
    days_followed = datediff("updated_on", "published_on").alias("days_followed")
    return (
        read_input(spark, data_dir, "video_stats")
        .where(col("published_at").isNotNull())
        .groupBy("channel_id", "video_id")
        .agg(
            F.max(utc_date("published_at")).alias("published_on"),
            F.max("updated_on").alias("updated_on"),
            F.max("view_count").alias("view_count"),
        )
        .select(
            "channel_id",
            "video_id",
            "published_on",
            "updated_on",
            days_followed,
            "view_count",
        )
        .where(col("published_on") < window_start(run_day))
        .where(col("days_followed") < WINDOW_DAYS)
    )
