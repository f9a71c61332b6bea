"""Anomaly detection for logged subscriber counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, greatest, last, least, when

from viewledger.reports.subscribers import daily_snapshots


def subscriber_glitches(
    spark: SparkSession, data_dir: str, factor: int = 2
) -> DataFrame:
    """Return the snapshots whose subscriber count is an outlier relative to both neighbours.

    Neighbours are the nearest positive counts before and after. Real growth persists, so a count
    more than ``factor`` times lower than both (dip, usually a hidden count logged as 0) or higher
    than both (spike) is treated as bad data. Because the log is first-write-wins, the value stays
    in the log and has already determined that day's rank by subscribers.
    """
    date_window = Window.partitionBy("channel_id").orderBy("snapshot_date")
    reverse_date_window = Window.partitionBy("channel_id").orderBy(
        desc("snapshot_date")
    )
    subscriber_count = col("subscriber_count")
    nearest_positive = last(
        when(subscriber_count > 0, subscriber_count), ignorenulls=True
    )
    neighbour_counts = {
        "previous_count": nearest_positive.over(
            date_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "next_count": nearest_positive.over(
            reverse_date_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    anomaly_type = when(
        subscriber_count * factor < least(*neighbour_counts), "dip"
    ).when(subscriber_count > greatest(*neighbour_counts) * factor, "spike")
    return (
        daily_snapshots(spark, data_dir)
        .withColumns(neighbour_counts)
        .withColumn("glitch", anomaly_type)
        .dropna(subset=[*neighbour_counts, "glitch"])
    )
