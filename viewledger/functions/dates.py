"""Date arithmetic on dates and UTC timestamp_ntz values, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import col, date_sub, lit, unix_date

from viewledger.settings import WINDOW_DAYS


def window_start_date(run_date: date) -> date:
    """Return the earliest publication date that a run lists, refreshes and ranks."""
    return run_date - timedelta(days=WINDOW_DAYS)


def window_start(run_date: Column | date) -> Column:
    """Return ``window_start_date`` as a column expression."""
    return date_sub(lit(run_date), WINDOW_DAYS)


def in_window(published_at: Column, run_date: Column | date) -> Column:
    """Check whether ``published_at`` is at or after midnight on the window's start date."""
    return published_at >= window_start(run_date).cast("timestamp_ntz")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of the named timestamp column."""
    return col(timestamp).cast("date")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch, without casting to a timezone-aware timestamp."""
    elapsed = timestamp - lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(20,6)") * 1_000_000).cast("long")


def trailing_days_window(
    key: str, date_col: str, min_days: int, max_days: int | None = None
) -> WindowSpec:
    """Return a per-key range window from ``max_days`` to ``min_days`` days before the current row.

    Use it on data with one row per key and date, so partition size is bounded by the date range.
    """
    window = Window.partitionBy(key).orderBy(unix_date(date_col))
    return window.rangeBetween(-(max_days or min_days), -min_days)
