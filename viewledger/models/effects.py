"""Regression models of views and likes, fitted on the stored videos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    exp,
    hour,
    lit,
    log,
    log1p,
    regr_slope,
    weekday,
    when,
)

from viewledger.functions.arrays import numeric_array_literal
from viewledger.functions.dates import utc_date
from viewledger.operators.effects import fit_crossed_effects
from viewledger.sources.inputs import read_input

HOURS_PER_WEEK = 168


def channel_and_slot_effects(
    spark: SparkSession, data_dir: str, penalty: float = 10.0
) -> DataFrame:
    """Estimate the separate effects of channel and publishing slot (hour of the week) on views.

    Log views are modelled with one effect per channel and one per slot (0 is Monday 00:00 UTC).
    view_factor is the multiplicative effect on views. ``penalty`` shrinks the factors of channels
    and slots with few videos toward 1.
    """
    videos = read_input(spark, data_dir, "video_stats").where(
        col("published_at").isNotNull() & (col("view_count") >= 0)
    )
    slot = weekday(utc_date("published_at")) * 24 + hour("published_at")
    model = fit_crossed_effects(
        videos, log1p("view_count"), "channel_id", slot, HOURS_PER_WEEK, penalty
    )
    channel_effects = model.keys.select(
        lit("channel"), "channel_id", "key_rows", exp("key_effect")
    )
    slot_index = col("id").cast("int")
    slot_effects = spark.range(HOURS_PER_WEEK).select(
        lit("slot"),
        slot_index.cast("string"),
        numeric_array_literal(model.level_rows)[slot_index],
        exp(numeric_array_literal(model.level_effects)[slot_index]),
    )
    effects = channel_effects.union(slot_effects).toDF(
        "effect_kind", "effect_id", "videos", "view_factor"
    )
    return effects.where(col("videos") > 0)


def engagement_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regression slope of log likes on log views for each channel.

    A slope of 1 means likes are proportional to views; below 1, the like rate falls as views grow.
    The slope requires at least three distinct view counts and is exactly 0 if likes are constant.
    """
    slope = when(F.min("like_count") == F.max("like_count"), 0.0).otherwise(
        regr_slope(log("like_count"), log("view_count"))
    )
    return (
        read_input(spark, data_dir, "video_stats")
        .where((col("view_count") > 0) & (col("like_count") > 0))
        .groupBy("channel_id")
        .agg(
            count("*").alias("videos"),
            when(count_distinct("view_count") >= 3, slope).alias("elasticity"),
        )
    )
