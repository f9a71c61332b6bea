"""Detect inflated view counts that lack the likes and comments expected from organic traffic.

Each video's readings are processed chronologically. Views explained by its interactions are
credited as organic, and its engagement rates are always computed over credited views. This stops a
surge of purchased views from lowering the baseline for later surges.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    greatest,
    lit,
    log,
    sort_array,
    struct,
    try_divide,
    when,
)

from viewledger.operators.joins import lookup
from viewledger.operators.picks import max_row_per_group
from viewledger.scratch import checkpoint_with_metric
from viewledger.sources.inputs import read_input

# A surge is suspicious if it has less than this fraction of the expected interactions.
SUSPICIOUS_SHARE = 0.15

# Surges below either threshold cannot be distinguished from random noise.
MIN_SURGE_VIEWS = 1_000
MIN_EXPECTED_INTERACTIONS = 30

# Minimum view multiple over the video's credited views (jump) or the channel baseline (outlier).
JUMP_FACTOR = 2
OUTLIER_FACTOR = 5

# Weight of the global prior in each channel's baseline, as a number of videos, so that small
# channels can be scored too.
PRIOR_VIDEOS = 1

_SIGNALS = {"likes": "like_count", "comments": "comment_count"}
_SURGE_METRICS = (
    "unexplained_views",
    "surge_views",
    "expected_interactions",
    "observed_interactions",
)

# Per-video state: maximum views, last non-null signals, surge totals and first suspicious date.
_STATE_SCHEMA = ", ".join(
    [
        *(f"{name}: double" for name in ("views", *_SIGNALS, *_SURGE_METRICS)),
        "since: date",
    ]
)


def suspicious_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag videos whose views surged without matching likes and comments.

    Organic views generate interactions at a steady rate, even when a video goes viral; purchased
    views do not. evidence is 'jump' if a reading surged relative to the video's previous one, and
    read_on is then the first such date. Otherwise it is 'outlier': the latest reading is anomalous
    compared with the channel's other videos, which catches videos inflated before their first
    reading. A stored video counts as a reading on its last update date.

    The result has one row per flagged video, summed over its surges. unexplained_views are the
    views not accounted for by interactions. If likes are hidden or unknown, only comments are used,
    and vice versa; readings with neither are not scored.
    """
    flagged = _score_videos(spark, data_dir).where(col("unexplained_views") > 0)
    return flagged.select(
        "channel_id",
        "video_id",
        _SURGE_METRICS[0],
        "evidence",
        "read_on",
        *_SURGE_METRICS[1:],
    )


def inflated_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channels with suspicious videos and the share of their views that is unexplained.

    total_views is the sum of the maximum view count of each video that has views.
    """
    unexplained_views = F.sum("unexplained_views")
    return (
        _score_videos(spark, data_dir)
        .groupBy("channel_id")
        .agg(
            F.count("*").alias("videos"),
            count_if(col("unexplained_views") > 0).alias("suspicious_videos"),
            F.sum("peak_views").alias("total_views"),
            unexplained_views.alias("unexplained_views"),
            (unexplained_views / F.sum("peak_views")).alias("unexplained_share"),
        )
        .where(col("suspicious_videos") > 0)
    )


def _score_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's peak views and suspicious surge totals, which are zero if it has none."""
    stored = _select_readings(read_input(spark, data_dir, "video_stats"), "updated_on")
    staged = _select_readings(read_input(spark, data_dir, "staged_videos"), "run_date")
    video_key = ["channel_id", "video_id"]
    daily_readings = max_row_per_group(
        stored.union(staged), [*video_key, "read_on"], ["views", *_SIGNALS]
    )
    scorable_reading = when(
        coalesce(*_SIGNALS).isNotNull(), struct("read_on", "views", *_SIGNALS)
    )
    history = sort_array(collect_list(scorable_reading))
    video_states = (
        daily_readings.groupBy(*video_key)
        .agg(
            F.max("views").alias("peak_views"),
            F.max("read_on").alias("last_read"),
            aggregate(
                history, lit(None).cast(f"struct<{_STATE_SCHEMA}>"), _update_state
            ).alias("state"),
        )
        .select(*video_key, "peak_views", "last_read", "state.*")
        .withColumn("credited", col("views") - col("unexplained_views"))
    )
    reading = struct(col("credited").alias("views"), *_SIGNALS)
    outlier_metrics = _compute_surge_metrics(
        reading, col("usual"), col("usual.views"), OUTLIER_FACTOR
    )
    return _with_channel_baseline(video_states).select(
        *video_key,
        "peak_views",
        when(col("since").isNull(), "outlier").otherwise("jump").alias("evidence"),
        coalesce("since", "last_read").alias("read_on"),
        *(
            _null_safe_add(col(name), outlier_metrics[name]).alias(name)
            for name in _SURGE_METRICS
        ),
    )


def _select_readings(videos: DataFrame, date_col: str) -> DataFrame:
    """Select rows with views. A signal of 0 means the count is hidden and is converted to null."""
    counts = {
        name: col(count) for name, count in {"views": "view_count", **_SIGNALS}.items()
    }
    visible_counts = (
        when(count > 0, count.cast("double")).alias(name)
        for name, count in counts.items()
    )
    with_views = videos.where(col("view_count") > 0)
    return with_views.select(
        "channel_id", "video_id", col(date_col).alias("read_on"), *visible_counts
    )


def _update_state(state: Column, reading: Column) -> Column:
    """Update a video's state, initially null, with the next reading."""
    credited_views = state["views"] - state["unexplained_views"]
    surge = _compute_surge_metrics(reading, state, credited_views, JUMP_FACTOR)
    suspicious_on = when(surge["surge_views"].isNotNull(), reading["read_on"])
    return struct(
        greatest(state["views"], reading["views"]).alias("views"),
        *(
            coalesce(reading[signal], state[signal]).alias(signal)
            for signal in _SIGNALS
        ),
        *(
            _null_safe_add(state[name], surge[name]).alias(name)
            for name in _SURGE_METRICS
        ),
        coalesce(state["since"], suspicious_on).alias("since"),
    )


def _with_channel_baseline(videos: DataFrame) -> DataFrame:
    """Add the ``usual`` column: a leave-one-out channel baseline of credited views and signals.

    It uses geometric means of views and rates, which are robust to a few inflated videos.
    """
    log_cols = {"log_credited": log("credited")}
    log_cols |= {
        f"log_{signal}": log(try_divide(signal, "credited")) for signal in _SIGNALS
    }
    videos, global_means = checkpoint_with_metric(
        videos.withColumns(log_cols), array(*map(avg, log_cols))
    )
    channel_stats = videos.groupBy("channel_id").agg(
        *(F.sum(log_col).alias(f"sum_{log_col}") for log_col in log_cols),
        *(F.count(log_col).alias(f"count_{log_col}") for log_col in log_cols),
    )

    def leave_one_out_mean(log_col: str, prior: float | None) -> Column:
        num_others = col(f"count_{log_col}") - col(log_col).isNotNull().cast("int")
        total = _null_safe_add(
            col(f"sum_{log_col}"), -col(log_col)
        ) + PRIOR_VIDEOS * lit(prior).cast("double")
        return exp(total / (num_others + PRIOR_VIDEOS))

    views, *rates = map(leave_one_out_mean, log_cols, global_means)
    signals = ((views * rate).alias(signal) for signal, rate in zip(_SIGNALS, rates))
    baseline = struct(views.alias("views"), *signals)
    return lookup(videos, channel_stats, ["channel_id"]).withColumn("usual", baseline)


def _compute_surge_metrics(
    reading: Column, baseline: Column, credited_views: Column, min_factor: int
) -> dict[str, Column]:
    """Return the four surge metrics for views above the baseline, or nulls if not suspicious.

    Only signals that are non-null in both the reading and the baseline are compared.
    """
    surge_views = reading["views"] - baseline["views"]
    signal_deltas = [reading[signal] - baseline[signal] for signal in _SIGNALS]
    baseline_signals = [
        when(reading[signal].isNotNull(), baseline[signal]) for signal in _SIGNALS
    ]
    observed = greatest(_null_safe_add(*signal_deltas), lit(0.0))
    expected = try_divide(
        surge_views * _null_safe_add(*baseline_signals), credited_views
    )
    is_suspicious = (
        (surge_views >= (min_factor - 1) * credited_views)
        & (surge_views >= MIN_SURGE_VIEWS)
        & (expected >= MIN_EXPECTED_INTERACTIONS)
        & (observed < SUSPICIOUS_SHARE * expected)
    )
    values = (
        surge_views * (1 - try_divide(observed, expected)),
        surge_views,
        expected,
        observed,
    )
    return {
        name: when(is_suspicious, value) for name, value in zip(_SURGE_METRICS, values)
    }


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0.0)) + coalesce(right, lit(0.0))
