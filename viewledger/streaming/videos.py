"""Streaming jobs for staged video readings."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from viewledger.functions.arrays import numeric_array_literal
from viewledger.functions.dates import utc_date, in_window
from viewledger.functions.engagement import COUNT_COLUMNS, TOTALS, totals_or_zero
from viewledger.operators.joins import anti_join, semi_join
from viewledger.operators.ordering import with_ranks
from viewledger.plans.ranking import mean_of
from viewledger.plans.videos import rejected_readings, valid_readings
from viewledger.scratch import checkpoint
from viewledger.session import run_concurrently
from viewledger.settings import WINDOW_DAYS
from viewledger.sources.inputs import SCHEMAS
from viewledger.sources.warehouse import BY_MONTH, Marks, TableSpec, Warehouse
from viewledger.streaming.runner import TriggerConfig, StreamJob, fold_into

_COUNT_FIELDS = "view_count bigint, like_count bigint, comment_count bigint"

# first_row and is_fresh track a row's source readings, so that later readings can be merged in.
CURRENT_VIDEOS = TableSpec(
    "current_videos",
    "video_id string, channel_id string, channel_name string, title string, "
    f"published_at timestamp_ntz, video_type string, {_COUNT_FIELDS}, duration_seconds bigint, "
    "updated_on date, inserted_on date, first_row bigint, is_fresh boolean",
    dated_by="inserted_on",
)
REJECTED_READINGS = TableSpec(
    "current_videos_rejects",
    f"{SCHEMAS['staged_videos']}, reason string",
    "run_date",
    BY_MONTH,
)

_DAILY_COUNTS = TableSpec(
    "daily_leaderboard_counts",
    f"run_date date, channel_id string, video_id string, {_COUNT_FIELDS}",
    dated_by="run_date",
)
DAILY_LEADERBOARD = TableSpec(
    "daily_leaderboard",
    "run_date date, channel_id string, total_views bigint, total_likes bigint, "
    "total_comments bigint, mean_rank double, place bigint",
    dated_by="run_date",
)

_UPLOADS = TableSpec(
    "upload_windows_videos",
    "channel_id string, video_id string, published_at timestamp_ntz",
    dated_by="published_at",
    grain=BY_MONTH,
)
UPLOAD_WINDOWS = TableSpec(
    "upload_windows",
    "channel_id string, window_start date, videos bigint, last_published_at timestamp_ntz",
    dated_by="window_start",
    grain=BY_MONTH,
)

VIEW_MILESTONES = TableSpec(
    "view_milestones",
    "video_id string, milestone bigint, reached_on date, view_count bigint",
    dated_by="reached_on",
)

MILESTONES = (1_000, 10_000, 100_000, 1_000_000)
LEADERBOARD_PLACES = 10


def stream_video_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert incoming readings into a table with one row per video, and return the table.

    Metadata comes from the video's earliest reading. Counts come from the latest reading taken
    within seven days of publication, so late data never overwrites newer counts. Rows with
    an invalid publication time are quarantined.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def upsert_batch(batch_df: DataFrame, marks: Marks) -> None:
        readings = valid_readings(batch_df).withColumns(
            {
                "updated_on": col("run_date"),
                "inserted_on": col("run_date"),
                "first_row": col("row_id"),
                "is_fresh": in_window(col("published_at"), col("run_date")),
            }
        )
        table = warehouse.table(CURRENT_VIDEOS)
        run_concurrently(
            spark,
            partial(
                fold_into, table, readings, ["video_id"], _merge_video_readings, marks
            ),
            partial(
                warehouse.table(REJECTED_READINGS).append,
                rejected_readings(batch_df),
                marks,
            ),
        )

    job = StreamJob("video_upsert", warehouse, data_dir, pace)
    job.run(job.read("staged_videos"), upsert_batch)
    return warehouse.table(CURRENT_VIDEOS).read().drop("first_row", "is_fresh")


def stream_daily_leaderboard(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update the top ten channels per run date as readings arrive, and return the leaderboard.

    Channels are ordered by the mean of their view, like and comment ranks. Each video is counted
    once per day, using its maximum counts. Only dates with new readings are re-ranked.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    merge_keys = ["run_date", "channel_id", "video_id"]

    def aggregate_max_counts(readings: DataFrame) -> DataFrame:
        return readings.groupBy(*merge_keys).agg(
            *(F.max(column).alias(column) for column in COUNT_COLUMNS)
        )

    def refresh_leaderboard(batch_df: DataFrame, marks: Marks) -> None:
        counts_table = warehouse.table(_DAILY_COUNTS)
        periods = fold_into(
            counts_table, batch_df, merge_keys, aggregate_max_counts, marks
        )
        warehouse.table(DAILY_LEADERBOARD).replace(
            _top_channels(counts_table.read(periods)), periods, marks
        )

    job = StreamJob("daily_leaderboard", warehouse, data_dir, pace)
    job.run(job.read("staged_videos"), refresh_leaderboard)
    return warehouse.table(DAILY_LEADERBOARD).read()


def stream_upload_windows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update and return distinct upload counts per channel over seven-day sliding windows.

    A window starts every midnight. Videos are reported on many days, so uploads are stored for
    deduplication. Only new uploads are exploded into their seven windows, and they increment only
    the windows that do not already count the video.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    video_keys = ["channel_id", "video_id"]
    window_keys = ["channel_id", "window_start"]

    def aggregate_windows(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*window_keys).agg(
            F.sum("videos").alias("videos"),
            F.max("last_published_at").alias("last_published_at"),
        )

    def count_uploads(batch_df: DataFrame, marks: Marks) -> None:
        uploads_table = warehouse.table(_UPLOADS)
        incoming_df = checkpoint(
            valid_readings(batch_df).select(*video_keys, "published_at").distinct()
        )
        existing_df = checkpoint(
            semi_join(
                uploads_table.read(_overlapping_months(incoming_df)),
                incoming_df,
                video_keys,
            )
        )
        new_df = anti_join(incoming_df, existing_df, incoming_df.columns)
        deltas_df = _window_deltas(new_df, semi_join(existing_df, new_df, video_keys))
        # Commit counts first: otherwise a retry would skip these uploads as already seen.
        fold_into(
            warehouse.table(UPLOAD_WINDOWS),
            deltas_df,
            window_keys,
            aggregate_windows,
            marks,
        )
        uploads_table.append(new_df, marks)

    job = StreamJob("upload_windows", warehouse, data_dir, pace)
    job.run(job.read("staged_videos"), count_uploads)
    return warehouse.table(UPLOAD_WINDOWS).read()


def stream_view_milestones(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Record the first run date on which each video reached each of four view milestones.

    A milestone is retained if the count later drops, and backdated if an earlier reading arrives.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    merge_keys = ["video_id", "milestone"]

    def get_earliest_milestones(milestones_df: DataFrame) -> DataFrame:
        earliest = F.min(
            struct("reached_on", (-col("view_count")).alias("negated_views"))
        )
        return milestones_df.groupBy(*merge_keys).agg(
            earliest["reached_on"].alias("reached_on"),
            (-earliest["negated_views"]).alias("view_count"),
        )

    def upsert_batch(batch_df: DataFrame, marks: Marks) -> None:
        fold_into(
            warehouse.table(VIEW_MILESTONES),
            batch_df,
            merge_keys,
            get_earliest_milestones,
            marks,
        )

    job = StreamJob("view_milestones", warehouse, data_dir, pace)
    milestones_df = (
        job.read("staged_videos")
        .select("video_id", col("run_date").alias("reached_on"), "view_count")
        .withColumn("milestone", explode(numeric_array_literal(MILESTONES)))
        .where(col("view_count") >= col("milestone"))
    )
    job.run(milestones_df, upsert_batch)
    return warehouse.table(VIEW_MILESTONES).read()


def _merge_video_readings(readings: DataFrame) -> DataFrame:
    """Merge raw or previously merged readings into one row per video."""
    metadata_cols = (
        "channel_id",
        "channel_name",
        "title",
        "published_at",
        "video_type",
        "duration_seconds",
    )
    counts_struct = struct("updated_on", *COUNT_COLUMNS, "is_fresh")
    reading_struct = struct(
        "inserted_on", "first_row", *metadata_cols, counts_struct.alias("counted")
    )
    return (
        readings.groupBy("video_id")
        .agg(
            F.min(reading_struct).alias("first"),
            F.max(when(col("is_fresh"), counts_struct)).alias("fresh"),
        )
        .select(
            "video_id", "first.*", coalesce("fresh", "first.counted").alias("current")
        )
        .select("*", "current.*")
        .drop("counted", "current")
    )


def _top_channels(counts_df: DataFrame) -> DataFrame:
    rank_cols = {f"rank_by_{total}": total for total in TOTALS}
    totals_df = counts_df.groupBy("run_date", "channel_id").agg(*totals_or_zero())
    mean_rank_df = with_ranks(totals_df, rank_cols, ["run_date"]).withColumn(
        "mean_rank", mean_of(*rank_cols)
    )
    ranked_df = with_ranks(
        mean_rank_df.drop(*rank_cols),
        {"place": "mean_rank"},
        ["run_date"],
        descending=False,
    )
    return ranked_df.where(col("place") <= LEADERBOARD_PLACES)


def _overlapping_months(uploads_df: DataFrame) -> list[str]:
    """Return the monthly partitions that may hold uploads sharing a window with ``uploads_df``."""
    window_duration = lit(timedelta(days=WINDOW_DAYS))
    bounds = array(
        col("published_at") - window_duration, col("published_at") + window_duration
    )
    return _UPLOADS.periods_of(uploads_df.select(explode(bounds).alias("published_at")))


def _window_deltas(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the count increment (1 if new, else 0) and latest publish time per video and window.

    A video may already be stored with a different publish time, e.g. a rescheduled broadcast.
    """
    publish_date = utc_date("published_at")
    return (
        new_df.withColumn("is_new", lit(1))
        .unionByName(existing_df.withColumn("is_new", lit(0)))
        .withColumn(
            "window_start",
            explode(sequence(date_sub(publish_date, WINDOW_DAYS - 1), publish_date)),
        )
        .groupBy("channel_id", "window_start", "video_id")
        .agg(
            F.min("is_new").alias("videos"),
            F.max("published_at").alias("last_published_at"),
        )
    )
