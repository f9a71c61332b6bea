"""Repair and reprocess readings quarantined by the video merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from viewledger.operators.bloom import might_be_in
from viewledger.operators.joins import anti_join, lookup
from viewledger.plans.videos import (
    REJECTED_VIDEOS,
    REPAIRS,
    ROW_KEY,
    merge_staged,
    valid_readings,
)
from viewledger.scratch import checkpoint_with_metric
from viewledger.sources.inputs import read_supplied_history
from viewledger.sources.warehouse import Warehouse


def recover_quarantined_videos(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Repair and merge the readings that were rejected for an invalid publication time.

    The time is filled with the video's earliest published_at in the warehouse's seed data
    (time_source 'warehouse'), falling back to the staged batches ('staging'). If neither has one
    ('none'), the reading stays quarantined. Repairs are persisted and applied by every later
    merge, so the input files need no changes and recovery is idempotent.

    Returns every reading that was ever rejected, with its video's maximum stored view count
    before and after the repair.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    staged_df = read_supplied_history(spark, data_dir, "staged_videos")
    before_df = merge_staged(warehouse, data_dir, staged_df).stored.read()
    repairs_table = warehouse.table(REPAIRS)
    quarantine_table = warehouse.table(REJECTED_VIDEOS)
    rejected_df = anti_join(
        quarantine_table.read().select(*ROW_KEY), repairs_table.read(), ROW_KEY
    )
    is_candidate = might_be_in(
        rejected_df.union(repairs_table.read().select(*ROW_KEY)), ["video_id"]
    )

    def aggregate_by_video(df: DataFrame, **aggregates) -> DataFrame:
        agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
        return df.where(is_candidate).groupBy("video_id").agg(*agg_exprs)

    sources = {
        "warehouse": read_supplied_history(spark, data_dir, "video_stats"),
        "staging": valid_readings(staged_df),
    }
    combined_df = before_df.select("video_id", "view_count")
    max_views = F.max("view_count")
    for name, source_df in sources.items():
        timestamps_df = source_df.select("video_id", col("published_at").alias(name))
        combined_df = combined_df.unionByName(timestamps_df, allowMissingColumns=True)
    lookup_df = aggregate_by_video(
        combined_df, views_before=max_views, **{name: F.min(name) for name in sources}
    )
    rejected_df = lookup(rejected_df, lookup_df, ["video_id"])
    time_source = coalesce(
        *(when(col(name).isNotNull(), name) for name in sources), lit("none")
    )
    results_df = rejected_df.withColumns(
        {"published_at": coalesce(*sources), "time_source": time_source}
    )
    results_df = results_df.select(*REPAIRS.columns)
    results_df, repaired_count = checkpoint_with_metric(
        results_df, count("published_at")
    )

    after_df = before_df
    is_repaired = col("published_at").isNotNull()
    if repaired_count:
        repairs_table.append(results_df.where(is_repaired))
        after_df = merge_staged(warehouse, data_dir, staged_df).stored.read()
    report_df = repairs_table.read().union(results_df.where(~is_repaired))
    return lookup(
        report_df, aggregate_by_video(after_df, views_after=max_views), ["video_id"]
    )
