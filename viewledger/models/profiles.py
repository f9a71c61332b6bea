"""Profile channels by reach, engagement and format for similarity search and segmentation."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    log,
    stddev_pop,
    struct,
    when,
)

from viewledger.functions.engagement import is_short
from viewledger.operators.neighbours import nearest_neighbours
from viewledger.scratch import checkpoint
from viewledger.session import run_concurrently
from viewledger.sources.inputs import read_input

PROFILE_FEATURES = ("z_reach", "z_likes", "z_comments", "z_shorts")

# K-means only finds a local optimum, so it is run with several seeds.
_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 100

# Cluster centres have converged once they move by less than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01


def channel_profiles(videos: DataFrame) -> DataFrame:
    """Return four features per channel, standardised across channels; constant features are 0.

    The features are the log of mean views, likes per view, comments per view and the share of
    shorts, computed over rows with positive views and valid likes, comments and duration.
    """
    views = col("view_count").cast("double")
    feature_exprs = (
        log(avg(views)),
        F.sum(col("like_count").cast("double")) / F.sum(views),
        F.sum(col("comment_count").cast("double")) / F.sum(views),
        avg(is_short().cast("double")),
    )
    has_valid_counts = (col("like_count") >= 0) & (col("comment_count") >= 0)
    raw_features = checkpoint(
        videos.where(
            (col("view_count") > 0)
            & has_valid_counts
            & col("duration_seconds").isNotNull()
        )
        .groupBy("channel_id")
        .agg(
            *(
                expr.alias(feature)
                for feature, expr in zip(PROFILE_FEATURES, feature_exprs)
            )
        )
    )
    moments = raw_features.agg(
        *(_moments(feature).alias(feature) for feature in PROFILE_FEATURES)
    ).first()
    return raw_features.withColumns(
        {
            feature: _standardise(feature, moments[feature])
            for feature in PROFILE_FEATURES
        }
    )


def similar_channels(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return each channel's ``size`` nearest neighbours by profile, as options for advertisers."""
    profiles = channel_profiles(read_input(spark, data_dir, "video_stats"))
    points = profiles.select(
        col("channel_id").alias("id"), array(*PROFILE_FEATURES).alias("point")
    )
    return nearest_neighbours(points, size).toDF(
        "channel_id", "place", "similar_id", "distance"
    )


def segment_channels(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster channels into segments with k-means, numbered from 0 in ascending order of reach.

    If there are at most ``segments`` distinct profiles, each gets its own segment.
    """
    profiles = channel_profiles(read_input(spark, data_dir, "video_stats"))
    centres = profiles.select(*PROFILE_FEATURES).distinct().take(segments + 1)
    if len(centres) > segments:
        centres = _fit_cluster_centres(profiles, segments)
    distances = array(*(_squared_distance(centre) for centre in sorted(centres)))
    nearest_index = array_position(distances, array_min(distances).cast("double")) - 1
    return profiles.withColumn("segment", nearest_index.cast("int"))


def _fit_cluster_centres(profiles: DataFrame, segments: int) -> list[list[float]]:
    points = profiles.withColumn("features", array_to_vector(array(*PROFILE_FEATURES)))
    kmeans = KMeans(
        k=segments,
        initSteps=segments,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
    )
    fit_tasks = (partial(kmeans.fit, points, {kmeans.seed: seed}) for seed in _SEEDS)
    best_model = min(
        run_concurrently(profiles.sparkSession, *fit_tasks),
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _squared_distance(centre: Sequence[float]) -> Column:
    return sum(
        (col(feature) - value) ** 2 for feature, value in zip(PROFILE_FEATURES, centre)
    )


def _moments(feature: str) -> Column:
    # Rounding error can give a constant feature a tiny non-zero stddev, so compare min and max.
    stddev = when(F.min(feature) < F.max(feature), stddev_pop(feature))
    return struct(avg(feature).alias("mean"), stddev.alias("deviation"))


def _standardise(feature: str, moments: Row) -> Column:
    if moments.deviation:
        return (col(feature) - moments.mean) / moments.deviation
    # Avoid a literal 0: if every feature were a literal, a join on the profile would have no key.
    return col(feature) - col(feature)
