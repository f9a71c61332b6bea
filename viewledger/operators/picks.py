"""Select the top rows per group. Each task reduces its own rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the ``columns`` of the maximum row for each key, plus any named ``aggregates``.

    Rows are compared by ``columns`` from left to right, nulls lowest and strings by code point.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*columns)).alias("_greatest"), *agg_exprs)
        .select(*keys, "_greatest.*", *aggregates)
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies row number limits of up to 1000 both before and after the shuffle, so each task
    shuffles at most ``limit`` rows even for the largest group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)
