"""Ridge regression on two crossed factors: a high-cardinality key and a low-cardinality level.

The model is ``y = mean + key effect + level effect``, with an L2 penalty on all effects. Given the
level effects, each key's effect has a closed form. Substituting it into the normal equations (a
Schur complement) leaves one small linear system in the levels, whose coefficients are sums over the
keys. The exact solution therefore takes one pass over the data and no iteration.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    struct,
)

from viewledger.functions.arrays import numeric_array_literal
from viewledger.scratch import checkpoint


@dataclass(frozen=True)
class CrossedEffects:
    """A fitted model. ``keys`` holds the key, key_rows and key_effect; levels are list indices."""

    mean: float
    keys: DataFrame
    level_rows: list[int]
    level_effects: list[float]

    def predict(self, level: Column) -> Column:
        """Return the fitted value for rows joined to ``keys``. Unseen keys get a zero effect."""
        key_effect = coalesce("key_effect", lit(0.0))
        return self.mean + key_effect + numeric_array_literal(self.level_effects)[level]


def fit_crossed_effects(
    df: DataFrame, y: Column, key_col: str, level: Column, levels: int, penalty: float
) -> CrossedEffects:
    """Fit the model. ``level`` is an integer in ``[0, levels)``; at most a few hundred levels."""
    key_stats_df = checkpoint(
        df.groupBy(key_col, level.alias("level"))
        .agg(count("*").alias("size"), F.sum(y).alias("total"))
        .groupBy(key_col)
        .agg(
            F.sum("size").alias("key_rows"),
            F.sum("total").alias("key_total"),
            collect_list(struct("level", "size", "total")).alias("cells"),
        )
    )
    sums = _aggregate_normal_equations(key_stats_df, levels, penalty)
    absorbed_counts, absorbed_totals, counts, totals = (
        sums[:, :levels],
        *sums[:, levels:].T,
    )
    mean = float(totals.sum() / max(counts.sum(), 1))
    lhs = np.diag(counts + penalty) - absorbed_counts
    rhs = (totals - absorbed_totals) - mean * (counts - absorbed_counts.sum(axis=1))
    level_effects = np.linalg.solve(lhs, rhs).tolist()

    effects_array = numeric_array_literal(level_effects)
    explained_total = aggregate(
        "cells",
        lit(0.0),
        lambda acc, cell: acc + cell["size"] * (mean + effects_array[cell["level"]]),
    )
    key_effect = (col("key_total") - explained_total) / (col("key_rows") + penalty)
    key_effects_df = key_stats_df.select(
        key_col, "key_rows", key_effect.alias("key_effect")
    )
    return CrossedEffects(
        mean, key_effects_df, counts.astype(int).tolist(), level_effects
    )


def _aggregate_normal_equations(
    key_stats_df: DataFrame, levels: int, penalty: float
) -> np.ndarray:
    """Sum the normal equation terms over all keys into a matrix with one row per level.

    Each row holds the counts absorbed by the key effects (one column per level) and the absorbed
    sum of y, followed by the level's row count and sum of y.
    """
    shape = (levels, levels + 3)

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(shape)
        for batch in batches:
            key_idx = np.repeat(np.arange(len(batch)), batch["level"].map(len))
            level_idx = np.concatenate(batch["level"].to_numpy())
            counts, totals = np.zeros((2, len(batch), levels))
            counts[key_idx, level_idx] = np.concatenate(batch["size"].to_numpy())
            totals[key_idx, level_idx] = np.concatenate(batch["total"].to_numpy())
            weights = counts.T / (counts.sum(axis=1) + penalty)
            sums += np.column_stack(
                [
                    weights @ counts,
                    weights @ totals.sum(axis=1),
                    counts.sum(axis=0),
                    totals.sum(axis=0),
                ]
            )
        (nonzero_idx,) = np.nonzero(sums.ravel())
        yield pd.DataFrame({"entry": nonzero_idx, "value": sums.ravel()[nonzero_idx]})

    partial_sums_df = key_stats_df.select(
        "cells.level", "cells.size", "cells.total"
    ).mapInPandas(compute_partial_sums, "entry long, value double")
    sums = np.zeros(shape)
    for flat_idx, value in partial_sums_df.groupBy("entry").sum("value").collect():
        sums.flat[flat_idx] = value
    return sums
