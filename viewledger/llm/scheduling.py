"""Assign each slot to the highest-priority released job without a sequential scan of the slots.

Lower-priority jobs never delay higher-priority ones, so the jobs up to a given rank occupy exactly
the slots at which their backlog is non-empty. This follows from a running sum of +1 per release
and -1 per slot: a slot goes to a lower-priority job exactly when the sum reaches a new minimum.

Fifteen such sums partition the slots into sixteen rank ranges. Each range is a smaller instance of
the same problem, so every pass resolves one more hexadecimal digit of the rank assigned to a slot.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, shiftleft, shiftright, when

from viewledger.llm.rows import stored

_DIGIT_BITS = 4
_DIGIT_THRESHOLDS = range((1 << _DIGIT_BITS) - 1)

# Rank ranges larger than 2 ** _TIME_BUCKET_BITS are summed in time buckets of that many slots.
_TIME_BUCKET_BITS = 12


def assign_slots(jobs: DataFrame) -> DataFrame:
    """Add a slot column to jobs with release and rank (consecutive from 0, the highest priority).

    The schedule must have no idle slots: the n-th release (zero-based) must be at or before slot n.
    """
    jobs = stored(jobs)
    n_jobs = jobs.count()
    releases_df = jobs.select(
        col("release").alias("time"), lit(False).alias("is_slot"), "rank"
    )
    events_df = releases_df.union(
        jobs.sparkSession.range(n_jobs).select("id", lit(True), lit(0))
    )
    for shift in reversed(range(0, max(n_jobs - 1, 0).bit_length(), _DIGIT_BITS)):
        events_df = _with_rank_digit(events_df, shift)
    return jobs.join(
        events_df.where("is_slot").select("rank", col("time").alias("slot")), "rank"
    )


def _with_rank_digit(events_df: DataFrame, shift: int) -> DataFrame:
    """Compute the digit at bit offset ``shift`` of each slot's rank, given its higher digits."""
    rank = col("rank")
    is_slot = col("is_slot")
    partition_keys = ["range", "stretch"]
    use_time_buckets = shift + _DIGIT_BITS > _TIME_BUCKET_BITS
    digit = shiftright(rank, shift) % (1 << _DIGIT_BITS)
    delta_cols = {
        f"step{n}": when(is_slot, -1).otherwise((digit <= n).cast("int"))
        for n in _DIGIT_THRESHOLDS
    }
    partition_cols = {
        "range": shiftright(rank, shift + _DIGIT_BITS),
        "stretch": (
            shiftright("time", _TIME_BUCKET_BITS) if use_time_buckets else lit(0)
        ),
    }
    window = Window.partitionBy(*partition_keys).orderBy("time", "is_slot")
    running_window, preceding_window = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    sums_df = events_df.withColumns(partition_cols | delta_cols).withColumns(
        {f"sum{n}": F.sum(f"step{n}").over(running_window) for n in _DIGIT_THRESHOLDS}
    )
    sums_df = sums_df.withColumns(
        {f"low{n}": F.min(f"sum{n}").over(preceding_window) for n in _DIGIT_THRESHOLDS}
    )
    if use_time_buckets:
        sums_df = sums_df.join(_compute_backlog(sums_df), partition_keys)
    else:
        sums_df = sums_df.withColumns(
            {f"waiting{n}": lit(0) for n in _DIGIT_THRESHOLDS}
        )
    slot_digit = sum(
        (col(f"sum{n}") < least(f"low{n}", -col(f"waiting{n}"))).cast("bigint")
        for n in _DIGIT_THRESHOLDS
    )
    updated_rank = when(is_slot, rank + shiftleft(slot_digit, shift)).otherwise(rank)
    result_df = sums_df.select("time", "is_slot", updated_rank.alias("rank"))
    # A bucketed pass reads its events twice. Materialise it so the plan does not double each pass.
    return stored(result_df) if use_time_buckets else result_df


def _compute_backlog(sums_df: DataFrame) -> DataFrame:
    """Return the backlog at the start of each time bucket, per rank range and digit threshold."""
    buckets_df = sums_df.groupBy("range", "stretch").agg(
        *(F.sum(f"step{n}").alias(f"change{n}") for n in _DIGIT_THRESHOLDS),
        *(F.min(f"sum{n}").alias(f"dip{n}") for n in _DIGIT_THRESHOLDS),
    )
    window = Window.partitionBy("range").orderBy("stretch")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    start_sums = {
        f"start{n}": coalesce(F.sum(f"change{n}").over(preceding_window), lit(0))
        for n in _DIGIT_THRESHOLDS
    }
    running_mins = [
        F.min(col(f"start{n}") + col(f"dip{n}")).over(preceding_window)
        for n in _DIGIT_THRESHOLDS
    ]
    return buckets_df.withColumns(start_sums).select(
        "range",
        "stretch",
        *(
            (col(f"start{n}") - least(running_mins[n], lit(0))).alias(f"waiting{n}")
            for n in _DIGIT_THRESHOLDS
        ),
    )
