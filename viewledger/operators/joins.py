"""Equi-joins structured so that Spark's skew join optimization can split hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def lookup(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed on any key, to ``other`` using null-safe equality.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain join to a per-key
    aggregate meets neither condition, so the hot key stays in one task. Null-safe equality makes
    the join partition on derived expressions, which meets both. No broadcast hint is used: Spark
    broadcasts ``other`` only after checking its size.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``other``, which may contain duplicate keys."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``other``."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_anti")


def skew_safe_left_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``rows`` to ``other`` when either side may be skewed.

    Spark cannot split the right side of a left join, but it can split both sides of an inner join.
    """
    return lookup(rows, other, keys, "inner").unionByName(
        anti_join(rows, other, keys), allowMissingColumns=True
    )
