"""Video engagement counts and derived metrics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, signum, when

from viewledger.settings import SHORT_SECONDS

# The count columns of a snapshot, in the order used to compare two snapshots.
COUNT_COLUMNS = ("view_count", "like_count", "comment_count")

# Maps each total column to the count column it sums.
TOTALS = {
    "total_views": "view_count",
    "total_likes": "like_count",
    "total_comments": "comment_count",
}

MAX_TOTAL = 2**63 - 1

# Maps each engagement ratio to its numerator column. The denominator is view_count.
RATIOS = {"likes_per_view": "like_count", "comments_per_view": "comment_count"}


def per_view(count: Column, views: Column) -> Column:
    """Divide a count by views, returning signed infinity for nonzero / 0 and null for 0 / 0."""
    return when(views != 0, count / views).when(
        (views == 0) & (count != 0), signum(count) * math.inf
    )


def engagement_ratios() -> dict[str, Column]:
    """Return likes_per_view and comments_per_view expressions over the three count columns."""
    return {
        name: per_view(col(count), col("view_count")) for name, count in RATIOS.items()
    }


def is_short() -> Column:
    """Check whether a video is a short based on duration_seconds; null if that is unknown."""
    return col("duration_seconds") < SHORT_SECONDS


def saturating_sum(count: Column | str) -> Column:
    """Sum a count column, clamping the result to the bigint range on overflow.

    Raising would let one outlier channel fail the whole job, and null would imply an unknown value.
    """
    exact_sum = F.sum(
        (col(count) if isinstance(count, str) else count).cast("decimal(19,0)")
    )
    limit = when(exact_sum > 0, MAX_TOTAL).when(exact_sum < 0, -MAX_TOTAL - 1)
    return coalesce(exact_sum.try_cast("bigint"), limit)


def sum_or_zero(count: Column | str) -> Column:
    """Return the ``saturating_sum`` of a count column, or 0 if all values are null."""
    return coalesce(saturating_sum(count), lit(0))


def totals_or_zero() -> list[Column]:
    """Return the total_views, total_likes and total_comments aggregates, treating null as 0."""
    return [sum_or_zero(count).alias(name) for name, count in TOTALS.items()]
