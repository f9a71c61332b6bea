"""Merge the supplied staged batches into the video table using the rules in ``plans.merge``.

Batches that the daily job stages from landed responses are merged by that job instead.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    translate,
    when,
)

from viewledger.functions.dates import in_window
from viewledger.functions.parsing import parse_instant
from viewledger.operators.bloom import might_be_in
from viewledger.operators.joins import lookup
from viewledger.plans.batches import get_pending_batches
from viewledger.plans.merge import VideoTable
from viewledger.scratch import checkpoint
from viewledger.settings import DEFAULT_RUN_DAY
from viewledger.sources.inputs import SCHEMAS, read_supplied_history, read_input
from viewledger.sources.warehouse import TableSpec, Warehouse

REJECTED_VIDEOS = TableSpec(
    "rejected_videos", f"{SCHEMAS['staged_videos']}, reason string", dated_by="run_date"
)

# Publication timestamps recovered for rejected rows, and the key that identifies those rows.
REPAIRS = TableSpec(
    "repaired_publications",
    "row_id bigint, run_date date, video_id string, published_at timestamp_ntz, "
    "time_source string, views_before bigint",
    dated_by="run_date",
)
ROW_KEY = ("row_id", "run_date", "video_id")


def valid_readings(staged: DataFrame) -> DataFrame:
    """Parse published_at as a timestamp and return the staged rows where it is valid."""
    parsed_df = staged.withColumn("published_at", parse_instant(col("published_at")))
    return parsed_df.where(col("published_at").isNotNull())


def rejected_readings(staged: DataFrame) -> DataFrame:
    """Return the staged rows without a valid published_at as is, with a rejection reason."""
    invalid_df = staged.where(parse_instant(col("published_at")).isNull())
    return invalid_df.withColumn("reason", lit("bad_published_at"))


def merge_staged(warehouse: Warehouse, data_dir: str, staged: DataFrame) -> VideoTable:
    """Merge new or changed batches and quarantine invalid rows. Expects complete batches."""
    video_table = VideoTable(warehouse, data_dir)
    repairs_table = warehouse.table(REPAIRS)
    reject_candidates_df = staged
    if repairs_table.periods:
        staged, reject_candidates_df = _apply_repairs(staged, repairs_table.read())
    batches = get_pending_batches(video_table.stored, staged)
    if batches.days:
        is_pending = col("run_date").isin(batches.days)
        rejected_df = rejected_readings(reject_candidates_df.where(is_pending))
        write_quarantine = partial(
            warehouse.table(REJECTED_VIDEOS).replace_days, rejected_df, batches.days
        )
        video_table.merge(
            valid_readings(staged.where(is_pending)), batches, write_quarantine
        )
    return video_table


def upsert_video_stats(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_day: date = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Upsert one day's staged videos into the video table and return the stored table.

    New videos are inserted without deduplication. An existing video with multiple staged rows is
    updated from the highest one, ordered by views, likes and comments.
    """
    batch_df = read_supplied_history(spark, data_dir, "staged_videos", run_day)
    return merge_staged(
        Warehouse(spark, warehouse_dir), data_dir, batch_df
    ).stored.read()


def replay_video_batches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the video table from all staged batches and return it.

    A single merge gives the same result as merging the batches oldest first. Batches that were
    already applied are skipped, unless rows have since been added or corrected.
    """
    staged = read_supplied_history(spark, data_dir, "staged_videos")
    return merge_staged(Warehouse(spark, warehouse_dir), data_dir, staged).stored.read()


def merge_belated_batch(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    belated_day: date = date(2025, 3, 11),
) -> DataFrame:
    """Merge a late-arriving batch after all other batches and report its effect on each video.

    The final state is the same as if the batch had arrived on time. Returns the full table with an
    effect column: 'inserted' for a new video, 'revised' if any of its rows changed, and
    'unchanged' otherwise.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    on_time_df = read_supplied_history(spark, data_dir, "staged_videos").where(
        col("run_date") != belated_day
    )
    late_df = read_supplied_history(spark, data_dir, "staged_videos", belated_day)
    old_table = merge_staged(warehouse, data_dir, on_time_df).stored
    new_table = merge_staged(warehouse, data_dir, late_df).stored

    # A merge rewrites every daily partition containing a changed video, so compare only those.
    before_df = old_table.read_apart_from(new_table)
    after_df = new_table.read_apart_from(old_table)
    combined_df = before_df.withColumn("is_new", lit(False)).union(
        after_df.withColumn("is_new", lit(True))
    )
    old_count, new_count = col("old"), col("new")
    effect = when(F.sum(old_count) == 0, "inserted").when(
        bool_or(old_count != new_count), "revised"
    )
    effects_df = (
        combined_df.where(might_be_in(late_df, ["video_id"]))
        .groupBy(*after_df.columns)
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
        .groupBy("video_id")
        .agg(effect.alias("effect"))
    )
    return (
        lookup(after_df, effects_df.dropna(), ["video_id"])
        .unionByName(new_table.read_shared_with(old_table), allowMissingColumns=True)
        .fillna({"effect": "unchanged"})
    )


def upsert_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge, classifying each staged row as reject, insert, frozen or update.

    Each row is evaluated independently against the current table. Nothing is written.
    """
    stored_df = (
        read_input(spark, data_dir, "video_stats")
        .groupBy("video_id")
        .agg(count("*").alias("stored_rows"), F.max("view_count").alias("stored_views"))
    )
    action = (
        when(col("published_at").isNull(), "reject")
        .when(col("stored_rows").isNull(), "insert")
        .when(in_window(col("published_at"), col("run_date")), "update")
        .otherwise("frozen")
    )
    view_change = when(
        col("action") == "update", col("view_count") - col("stored_views")
    )
    return (
        read_input(spark, data_dir, "staged_videos")
        .withColumn("published_at", parse_instant(col("published_at")))
        .transform(lookup, stored_df, ["video_id"])
        .withColumn("action", action)
        .select(
            "row_id",
            "run_date",
            "video_id",
            "action",
            coalesce("stored_rows", lit(0)).alias("stored_rows"),
            view_change.alias("view_change"),
        )
    )


def _apply_repairs(
    staged: DataFrame, repairs_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply stored published_at repairs and return (all rows, originally invalid rows).

    Only the invalid rows are joined, and the result is checkpointed so the join runs only once.
    """
    iso_timestamp = concat(
        translate(col("published_at").cast("string"), " ", "T"), lit("Z")
    )
    is_valid = parse_instant(col("published_at")).isNotNull()
    repaired_df = lookup(
        staged.where(~is_valid),
        repairs_df.select(*ROW_KEY, iso_timestamp.alias("repair")),
        ROW_KEY,
    )
    repaired_df = repaired_df.withColumn(
        "published_at", coalesce("repair", "published_at")
    ).drop("repair")
    repaired_df = checkpoint(repaired_df)
    return staged.where(is_valid).union(repaired_df), repaired_df
