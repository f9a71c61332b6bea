"""Exact ranks, running totals, medians and gaps within groups of any size.

A window sorts its whole partition in one task, which fails for "all channels of a day" or "all
videos of the largest channel". These operators range-partition the values into slices at
approximate quantiles, sort each slice independently and add an offset for the preceding slices. The
quantiles only affect load balancing: results are exact for any slice boundaries.

A value frequent enough to be a boundary gets its own slice. Its rows are all tied and need no
sorting, so they are salted (the ``_lane`` column) into one bucket per quantile the value spans.

Grouping columns must not be null.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    avg,
    coalesce,
    count,
    desc,
    desc_nulls_first,
    get,
    lag,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    posexplode,
    rank,
    when,
)

from viewledger.functions.arrays import count_at_most, numeric_array_literal
from viewledger.scratch import checkpoint_with_metric
from viewledger.session import get_shuffle_partitions

# Using several slices per shuffle partition reduces skew from hash partitioning.
SLICES_PER_PARTITION = 4
MAX_SLICES = 20_000

_SAMPLES_PER_SLICE = 50


def with_ranks(
    df: DataFrame,
    metrics: Mapping[str, Column | str],
    by: Sequence[str] = (),
    descending: bool = True,
    rank_nulls: bool = True,
    size: str | None = None,
) -> DataFrame:
    """Add one bigint rank column for each entry of ``metrics`` (output column name to metric).

    As with SQL's RANK, ties share a rank and the following ranks are skipped. Nulls sort as the
    largest value, or are excluded from the ranking if ``rank_nulls`` is false. All metrics must
    have the same numeric type; they are ranked in the same shuffle. ``size`` names an optional
    output column for the number of ranked rows in the group.
    """
    (indexed_df, row_count), group_cols = _assign_row_ids(df), [*by, "_measure"]
    # For one metric, shuffle whole rows. For several, shuffle only keys and values, then join once.
    keep_cols = indexed_df.columns if len(metrics) == 1 else ["_row", *by]
    exploded = posexplode(array(*metrics.values())).alias("_measure", "_value")
    sliced_df = _assign_slices(
        indexed_df.select(*keep_cols, exploded), row_count * len(metrics), "_value"
    )

    is_ranked = lit(rank_nulls) | F.col("_value").isNotNull()
    local_rank = rank().over(_slice_window(group_cols, "_value", descending))
    windowed_df = _with_slice_offsets(
        sliced_df, group_cols, local_rank, is_ranked.cast("int"), descending
    )
    new_cols = {
        name: when(
            is_ranked & (F.col("_measure") == i), F.col("_before") + F.col("_inside")
        )
        for i, name in enumerate(metrics)
    }
    if size:
        new_cols[size] = F.col("_group_weight")
    if len(metrics) == 1:
        return windowed_df.select(
            *df.columns, *(col.alias(name) for name, col in new_cols.items())
        )
    ranks_df = windowed_df.groupBy("_row").agg(
        *(F.max(col).alias(name) for name, col in new_cols.items())
    )
    return indexed_df.join(ranks_df, "_row").drop("_row")


def with_running_total(
    df: DataFrame,
    value_col: str,
    weight_col: str,
    by: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add running_total and group_total: the cumulative and total sums of ``weight_col`` by group.

    Rows are ordered by ``value_col``. The running total includes the current row and all its ties.
    """
    local_sum = F.sum(weight_col).over(_slice_window(by, value_col, descending))
    windowed_df = _with_slice_offsets(
        _assign_slices(*_assign_row_ids(df), value_col),
        by,
        local_sum,
        F.col(weight_col),
        descending,
    )
    local_total = when(F.col("_slice") % 2 == 1, F.col("_slice_weight")).otherwise(
        F.col("_inside")
    )
    return windowed_df.select(
        *df.columns,
        (F.col("_before") + local_total).alias("running_total"),
        F.col("_group_weight").alias("group_total"),
    )


def summarize(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return the count, mean, exact median and maximum of each group's non-null values.

    The median of an even number of values is the mean of the middle two.
    """
    frequencies_df = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*by, F.col(value_col).cast("double").alias("_value"))
        .agg(count("*").alias("_copies"))
    )
    cumulative = F.col("running_total")
    frequency = F.col("_copies")
    total = F.col("group_total")
    is_middle = (2 * cumulative >= total) & (2 * (cumulative - frequency) <= total)
    return (
        with_running_total(frequencies_df, "_value", "_copies", by)
        .groupBy(*by)
        .agg(
            F.sum(frequency).alias("count"),
            (F.sum(F.col("_value") * frequency) / F.sum(frequency)).alias("mean"),
            avg(when(is_middle, F.col("_value"))).alias("median"),
            F.max("_value").alias("maximum"),
        )
    )


def successive_gaps(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return ``by`` and ``gap``, the difference between consecutive sorted values in each group."""
    sliced_df = _assign_slices(
        *_assign_row_ids(df.select(*by, value_col).where(F.col(value_col).isNotNull())),
        value_col,
    )
    previous_value = lag(value_col).over(_slice_window(by, value_col, descending=False))
    local_gaps_df = sliced_df.select(
        *by, (F.col(value_col) - previous_value).alias("gap")
    )
    ranges_df = sliced_df.groupBy(*by, "_slice", "_lane").agg(
        F.min(value_col).alias("_first"), F.max(value_col).alias("_last")
    )
    previous_max = lag("_last").over(Window.partitionBy(*by).orderBy("_slice", "_lane"))
    boundary_gaps_df = ranges_df.select(
        *by, (F.col("_first") - previous_max).alias("gap")
    )
    return local_gaps_df.unionByName(boundary_gaps_df).where(F.col("gap").isNotNull())


def _assign_row_ids(df: DataFrame) -> tuple[DataFrame, int]:
    """Add unique row IDs and count the rows. A checkpoint keeps the IDs stable across retries."""
    indexed_df = df.withColumn("_row", monotonically_increasing_id())
    return checkpoint_with_metric(indexed_df, count("*"))


def _assign_slices(df: DataFrame, row_count: int, value_col: str) -> DataFrame:
    """Add the slice ID ``_slice``, which increases with the value, and the salt ``_lane``.

    Slice 2n holds the values between the n-th boundary and the next, slice 2n - 1 those equal to
    the n-th boundary, and the last slice the nulls. All rows in an odd slice are therefore tied.
    """
    num_slices = min(
        SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_SLICES
    )
    bound_counts = Counter(
        _estimate_slice_bounds(df.select(value_col), row_count, num_slices) or [0]
    )
    bounds = numeric_array_literal(list(bound_counts))
    salt_counts = numeric_array_literal(list(bound_counts.values()))

    position = F.col("_passed")
    is_null = F.col(value_col).isNull()
    is_bound = get(bounds, position - 1) == F.col(value_col)
    slice_id = (
        when(is_null, 2 * len(bound_counts) + 1)
        .when(is_bound, 2 * position - 1)
        .otherwise(2 * position)
    )
    num_salts = (
        when(is_null, num_slices)
        .when(is_bound, get(salt_counts, position - 1))
        .otherwise(1)
    )
    binned_df = df.withColumn(
        "_passed", count_at_most(bounds, F.col(value_col), len(bound_counts))
    )
    return binned_df.withColumns(
        {"_slice": slice_id, "_lane": pmod(F.hash("_row"), num_salts)}
    )


def _estimate_slice_bounds(
    df: DataFrame, row_count: int, num_slices: int
) -> list | None:
    """Estimate bounds for equal-sized slices from a bounded sample, as range partitioning does."""
    sample_size = _SAMPLES_PER_SLICE * num_slices
    sample_df = df.sample(sample_size / max(row_count, sample_size), seed=0)
    quantiles = numeric_array_literal([i / num_slices for i in range(1, num_slices)])
    ((bounds,),) = sample_df.agg(
        percentile_approx(*df.columns, quantiles, sample_size)
    ).collect()
    return bounds


def _with_slice_offsets(
    sliced_df: DataFrame,
    by: Sequence[str],
    window_expr: Column,
    weight: Column,
    descending: bool,
) -> DataFrame:
    """Add the per-slice window result ``_inside`` and the weight sums needed to make it global.

    These are ``_before`` (all preceding slices), ``_slice_weight`` and ``_group_weight``. The
    window that computes them sees at most three rows per quantile, regardless of group size.
    """
    keys = [*by, "_slice", "_lane"]
    window = Window.partitionBy(*by).orderBy(
        desc("_slice") if descending else asc("_slice")
    )
    frames = {
        "_before": window.rangeBetween(Window.unboundedPreceding, -1),
        "_slice_weight": window.rangeBetween(Window.currentRow, Window.currentRow),
        "_group_weight": window.rangeBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    sums = (
        coalesce(F.sum("_weight").over(frame), lit(0)).alias(name)
        for name, frame in frames.items()
    )
    offsets_df = (
        sliced_df.groupBy(*keys)
        .agg(F.sum(weight).alias("_weight"))
        .select(*keys, *sums)
    )
    return sliced_df.withColumn("_inside", window_expr).join(offsets_df, keys, "left")


def _slice_window(by: Sequence[str], value_col: str, descending: bool) -> WindowSpec:
    order_by = desc_nulls_first(value_col) if descending else asc_nulls_last(value_col)
    return Window.partitionBy(*by, "_slice", "_lane").orderBy(order_by)
