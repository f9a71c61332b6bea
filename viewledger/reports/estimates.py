"""Sketch-based counts, quantiles and ranks that avoid the shuffle cost of exact results.

Each scan task aggregates its own rows, so only bounded-size sketches are shuffled. Sketches are
merged in two stages, first by salt bucket, so that a skewed group's sketches are not all merged
in a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_entries,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from viewledger.functions.arrays import count_at_most, numeric_array_literal
from viewledger.functions.engagement import RATIOS
from viewledger.sources.inputs import read_input

# A theta sketch keeps the 2 ** 14 smallest hashes. It is exact up to that many videos, has a
# standard error of 0.8% above that, and is unaffected by duplicates or row order.
_SKETCH_SIZE_LOG2 = 14

# A KLL sketch is exact up to this many values; above that, its rank error is under 0.2%.
_KLL_SIZE = 2_000

# Each quantile boundary has a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000

_MERGE_SALT_BUCKETS = 256

_REPORTED_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_PERCENTILE_STEPS = 250


def approx_distinct_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct staged videos per channel, per run date and overall."""
    sketch = theta_sketch_agg(xxhash64("video_id"), _SKETCH_SIZE_LOG2)
    grain = (
        when(col("channel_id").isNotNull(), "channel")
        .when(col("run_date").isNotNull(), "day")
        .otherwise("all")
    )
    group_value = coalesce("channel_id", col("run_date").cast("string"), lit("all"))
    return (
        read_input(spark, data_dir, "staged_videos")
        .groupBy("channel_id", "run_date", _lane())
        .agg(count("*").alias("readings"), sketch.alias("sketch"))
        .groupingSets([["channel_id"], ["run_date"], []], "channel_id", "run_date")
        .agg(
            F.sum("readings").alias("readings"),
            theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_SIZE_LOG2)).alias(
                "videos"
            ),
        )
        .select(
            grain.alias("grain"), group_value.alias("group_value"), "readings", "videos"
        )
    )


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of each channel's views and engagement ratios."""
    views = col("view_count")
    metrics = {"views": views.cast("double")}
    metrics |= {
        name: when(col(count_col) >= 0, col(count_col) / views)
        for name, count_col in RATIOS.items()
    }
    quantiles = (
        kll_sketch_get_quantile_double("sketch", lit(probability)).alias(name)
        for name, probability in _REPORTED_QUANTILES.items()
    )
    return (
        read_input(spark, data_dir, "video_stats")
        .where(views > 0)
        .withColumns(metrics)
        .unpivot("channel_id", list(metrics), "metric", "value")
        .where(col("value").isNotNull())
        .groupBy("channel_id", "metric", _lane())
        .agg(kll_sketch_agg_double("value", _KLL_SIZE).alias("sketch"))
        .groupBy("channel_id", "metric")
        .agg(kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"))
        .withColumn("value_count", kll_sketch_get_n_double("sketch"))
        .select("channel_id", "metric", "value_count", *quantiles)
    )


def approx_view_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each video's view percentile (cume_dist) for its run date, to within 0.005.

    Evenly spaced quantiles are computed per run date, and each video is located among them by
    binary search, which avoids a sort. There is only one quantile array per day, so the arrays
    are passed as a scalar subquery instead of being joined.
    """
    videos_df = (
        read_input(spark, data_dir, "staged_videos")
        .where(col("view_count").isNotNull())
        .groupBy("run_date", "video_id")
        .agg(F.max("view_count").alias("view_count"))
    )
    num_steps = _PERCENTILE_STEPS
    probabilities = numeric_array_literal(
        [step / num_steps for step in range(1, num_steps + 1)]
    )
    quantiles_df = videos_df.groupBy("run_date").agg(
        percentile_approx("view_count", probabilities, _QUANTILE_ACCURACY).alias(
            "ladder"
        )
    )
    quantile_map_df = quantiles_df.agg(
        map_from_entries(collect_list(struct("run_date", "ladder")))
    )
    quantile_bucket = count_at_most(col("ladder"), col("view_count"), num_steps)
    return videos_df.withColumn(
        "ladder", quantile_map_df.scalar()[col("run_date")]
    ).select(*videos_df.columns, (quantile_bucket / num_steps).alias("view_percentile"))


def _lane() -> Column:
    return (spark_partition_id() % _MERGE_SALT_BUCKETS).alias("lane")
