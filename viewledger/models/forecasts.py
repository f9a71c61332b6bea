"""Forecasts of views, engagement and subscribers.

Each forecast trains only on data before a cut-off date and predicts from that date onward, so the
same job supports both planning and backtesting.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    explode,
    expm1,
    floor,
    greatest,
    hour,
    last,
    least,
    lit,
    log,
    log1p,
    max_by,
    sequence,
    sqrt,
    struct,
    var_pop,
    when,
)

from viewledger.functions.dates import utc_date
from viewledger.operators.effects import fit_crossed_effects
from viewledger.operators.joins import lookup
from viewledger.plans.videos import valid_readings
from viewledger.reports.subscribers import daily_snapshots
from viewledger.reports.videos import WEEK_END_AGE
from viewledger.scratch import checkpoint
from viewledger.settings import SHORT_SECONDS
from viewledger.sources.inputs import read_input

# Lower bounds of the length classes, in seconds. Live broadcasts have duration 0 and fall below
# the first bound; null durations get a separate, final class.
_LENGTH_BOUNDS = (1, SHORT_SECONDS, 600, 3_600)
_LENGTH_CLASSES = len(_LENGTH_BOUNDS) + 2
_DAY_PARTS = 6

# Regularisation strength: the number of videos at which an effect is shrunk by half.
_GROWTH_PENALTY = 1.0
_LIKE_RATE_PENALTY = 0.5

# High engagement means at least one like per this many views.
VIEWS_PER_LIKE = 20

# sigmoid(1.702 * x) approximates the standard normal CDF to within 0.01.
_LOGISTIC_SCALE = 1.702

# Window size, in snapshots, for measuring subscriber growth rates.
_SPAN_SNAPSHOTS = 7


def forecast_week_views(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = date(2025, 3, 5),
    min_log_growth: float = 0.05,
    max_log_growth: float = 2.0,
) -> DataFrame:
    """Predict each video's first-week views from its views on the day after publication.

    Growth in log views is modelled as the product of a channel factor and a factor for video length
    and time of day, since a video published late has had fewer hours by its first reading. Videos
    with no views yet, such as scheduled broadcasts, fall back to the channel's first-week baseline.

    During training, growth is clamped to [``min_log_growth``, ``max_log_growth``] to limit the
    influence of viral or inflated videos on a channel's estimate. The lower bound must be positive.
    """
    videos = checkpoint(_first_week_stats(read_input(spark, data_dir, "staged_videos")))
    train_df = videos.where(
        (col("published_on") < cut_off) & col("week_views").isNotNull()
    )
    log_early_views = log1p("early_views")
    log_week_views = log1p("week_views")
    model = fit_crossed_effects(
        train_df.where(col("early_views") > 0),
        log(_clamp(log_week_views - log_early_views, min_log_growth, max_log_growth)),
        "channel_id",
        col("kind"),
        _LENGTH_CLASSES * _DAY_PARTS,
        _GROWTH_PENALTY,
    )
    channel_baselines = train_df.groupBy("channel_id").agg(
        avg(log_week_views).alias("usual_week")
    )
    log_baseline = coalesce(
        "usual_week", train_df.agg(avg(log_week_views)).scalar(), lit(0.0)
    )
    log_forecast = log_early_views + exp(model.predict(col("kind")))
    predicted = expm1(
        when(col("early_views") > 0, log_forecast).otherwise(log_baseline)
    )
    return (
        videos.where(col("published_on") >= cut_off)
        .transform(
            lookup,
            channel_baselines.join(model.keys, "channel_id", "left"),
            ["channel_id"],
        )
        .select(
            "video_id",
            "published_on",
            "early_views",
            predicted.alias("predicted_views"),
        )
    )


def predict_high_engagement(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = date(2025, 2, 15),
    min_like_rate: float = 0.005,
    max_like_rate: float = 0.5,
) -> DataFrame:
    """Predict the probability that a new video gets at least one like per twenty views.

    The prediction uses none of the video's own counts. The log like rate of earlier videos is
    modelled by channel and length. The probability of reaching the threshold is based on the
    residual variance, inflated for channels with little history. is_high is the actual outcome,
    for evaluation.

    During training, rates are clamped to [``min_like_rate``, ``max_like_rate``] to limit the
    influence of hidden like counts on a channel's estimate. The lower bound must be positive.
    """
    views = F.max("view_count")
    likes = F.max("like_count")
    videos = checkpoint(
        read_input(spark, data_dir, "video_stats")
        .where(col("published_at").isNotNull())
        .where((col("view_count") > 0) & (col("like_count") >= 0))
        .groupBy("channel_id", "video_id")
        .agg(
            F.max(utc_date("published_at")).alias("published_on"),
            (likes.cast("decimal(19,0)") * VIEWS_PER_LIKE >= views).alias("is_high"),
            log(_clamp(likes / views, min_like_rate, max_like_rate)).alias("log_rate"),
            _length_class(F.max("duration_seconds")).alias("length"),
        )
    )
    train_df = videos.where(col("published_on") < cut_off)
    log_rate = col("log_rate")
    length_class = col("length")
    model = fit_crossed_effects(
        train_df,
        log_rate,
        "channel_id",
        length_class,
        _LENGTH_CLASSES,
        _LIKE_RATE_PENALTY,
    )
    estimate = model.predict(length_class)
    (residual_variance,) = (
        lookup(train_df, model.keys, ["channel_id"])
        .agg(var_pop(log_rate - estimate))
        .first()
    )

    variance_scale = 1 + 1 / (coalesce("key_rows", lit(0)) + _LIKE_RATE_PENALTY)
    z_score = (estimate + math.log(VIEWS_PER_LIKE)) / sqrt(
        (residual_variance or 1.0) * variance_scale
    )
    probability = 1 / (1 + exp(-_LOGISTIC_SCALE * z_score))
    return (
        videos.where(col("published_on") >= cut_off)
        .transform(lookup, model.keys, ["channel_id"])
        .withColumn("high_probability", probability)
        .select("channel_id", "video_id", "published_on", "is_high", "high_probability")
    )


def forecast_subscribers(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = date(2025, 2, 22),
    days: int = 7,
    half_life_days: float = 28.0,
    max_factor: float = 2.0,
) -> DataFrame:
    """Forecast each channel's subscriber count for ``days`` days, starting at the cut-off.

    The last known count is extrapolated at the channel's weighted median daily growth rate.
    Measuring rates over week-long windows smooths out rounded counts, and the median is robust to
    one-off jumps. Every historical window contributes, with a weight that halves every
    ``half_life_days``. However stale the history, a count changes by at most ``max_factor``.
    Hidden counts, logged as 0, are excluded.
    """
    subscribers = col("subscriber_count")
    snapshot_date = col("snapshot_date")
    channel_window = Window.partitionBy("channel_id")
    lookback = channel_window.orderBy(snapshot_date.desc()).rowsBetween(
        1, _SPAN_SNAPSHOTS
    )
    rate = log(subscribers / last(subscribers).over(lookback)) / datediff(
        snapshot_date, last(snapshot_date).over(lookback)
    )
    # Partial windows at the start of a history are noisier, so they are down-weighted.
    decay = F.pow(
        0.5,
        datediff(F.max(snapshot_date).over(channel_window), snapshot_date)
        / half_life_days,
    )
    weight = decay * count("*").over(lookback)
    at_or_above_median = 2 * F.sum("weight").over(
        channel_window.orderBy("rate")
    ) >= F.sum("weight").over(channel_window)
    trends = (
        daily_snapshots(spark, data_dir)
        .where((subscribers > 0) & (snapshot_date < cut_off))
        .withColumns({"rate": rate, "weight": weight})
        .withColumn("upper_rate", when(at_or_above_median, col("rate")))
        .groupBy("channel_id")
        .agg(
            F.max(snapshot_date).alias("last_day"),
            max_by(subscribers, snapshot_date).alias("last_known"),
            coalesce(F.min("upper_rate"), lit(0.0)).alias("rate"),
        )
    )
    horizon = sequence(lit(cut_off), lit(cut_off + timedelta(days=days - 1)))
    growth = exp(col("rate") * datediff("forecast_date", "last_day"))
    predicted = col("last_known") * _clamp(growth, 1 / max_factor, max_factor)
    return trends.withColumn("forecast_date", explode(horizon)).select(
        "channel_id",
        "forecast_date",
        "last_known",
        predicted.alias("predicted_subscribers"),
    )


def _first_week_stats(staged: DataFrame) -> DataFrame:
    """Return the day-1 reading and first-week views of each video that has a day-1 reading."""
    age_days = datediff("run_date", "published_on")
    day_part = floor(hour("published_at") * _DAY_PARTS / 24).cast("int")
    feature_cross = _length_class(col("duration_seconds")) * _DAY_PARTS + day_part
    reading = struct(
        col("view_count").alias("early_views"),
        "channel_id",
        feature_cross.alias("kind"),
    )
    return (
        valid_readings(staged)
        .where(col("view_count") >= 0)
        .groupBy("video_id", "run_date")
        .agg(
            F.min(utc_date("published_at")).alias("published_on"),
            F.max(reading).alias("reading"),
        )
        .withColumn(
            "published_on", F.min("published_on").over(Window.partitionBy("video_id"))
        )
        .groupBy("video_id", "published_on")
        .agg(
            F.max(when(age_days == 1, col("reading"))).alias("early"),
            F.max(when(age_days == WEEK_END_AGE, col("reading.early_views"))).alias(
                "week_views"
            ),
        )
        .where(col("early").isNotNull())
        .select("video_id", "published_on", "early.*", "week_views")
    )


def _length_class(duration: Column) -> Column:
    class_index = sum((duration >= bound).cast("int") for bound in _LENGTH_BOUNDS)
    return coalesce(class_index, lit(_LENGTH_CLASSES - 1))


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))
