"""Compute the top Pareto tiers (skyline layers) of a table.

A row dominates another if it is at least as large in every metric and larger in at least one.
Removing rows can only improve the tiers of the rest, so a row outside the requested tiers within
any block is also outside them globally and can be pruned. The remaining candidates are partitioned
into cells of nearby points, and tiers are computed one at a time across all cells.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from viewledger.operators.cells import Cells, as_matrix
from viewledger.operators.joins import lookup
from viewledger.scratch import checkpoint_as_table, checkpoint_with_metric
from viewledger.session import get_shuffle_partitions

BLOCK_SIZE = 10_000

_CELL_POINT_SCHEMA = "point array<bigint>, cell long"


def pareto_tiers(
    df: DataFrame, metrics: Sequence[str], num_tiers: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return rows in tiers 1 to ``num_tiers`` with their tier. Metrics must be non-null bigints."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    input_df, count = checkpoint_with_metric(
        df.withColumn("point", array(*metrics)), F.count("*")
    )

    def prune_block(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf[["point"]][
            _compute_block_tiers(as_matrix(pdf["point"]), num_tiers) > 0
        ]

    block_id = pmod(xxhash64("point"), count // block_size + num_partitions).alias(
        "block"
    )
    by_block = input_df.select("point", block_id).distinct().groupBy("block")
    candidates_df = by_block.applyInPandas(prune_block, "point array<bigint>")
    candidates_df, count = checkpoint_with_metric(candidates_df, F.count("*"))

    cells = Cells.fit(
        candidates_df, count, min(block_size, count // num_partitions + 1)
    )
    points_df = candidates_df.withColumns(
        {"cell": cells.cell_of("point"), "tier": lit(0)}
    )
    for tier in range(1, num_tiers + 1):
        provisional_df = checkpoint_as_table(_with_local_frontier(points_df, tier))
        dominated_df = _find_dominated_candidates(
            provisional_df.where(col("tier") == tier), cells, len(metrics)
        )
        points_df = provisional_df.unionByName(dominated_df.withColumn("tier", lit(0)))
    tiers_df = (
        points_df.groupBy("point")
        .agg(F.min("tier").alias("tier"))
        .where(col("tier") > 0)
    )
    return lookup(input_df, tiers_df, ["point"], "inner").drop("point")


def _with_local_frontier(points_df: DataFrame, tier: int) -> DataFrame:
    """Provisionally assign ``tier`` to the Pareto frontier of each cell's unassigned points.

    A second row for a point, with tier 0, means its previous provisional tier was rejected.
    """

    def assign_tier(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        cell_pdf = cell_pdf.sort_values("tier")
        points, first_idx = np.unique(
            as_matrix(cell_pdf["point"]), axis=0, return_index=True
        )
        tiers = cell_pdf["tier"].to_numpy()[first_idx]
        tiers[tiers == 0] = tier * _compute_block_tiers(points[tiers == 0], 1)
        return cell_pdf.iloc[first_idx].assign(tier=tiers)

    return points_df.groupBy("cell").applyInPandas(
        assign_tier, f"{_CELL_POINT_SCHEMA}, tier int"
    )


def _find_dominated_candidates(
    candidates_df: DataFrame, cells: Cells, num_dims: int
) -> DataFrame:
    """Return the candidates that are dominated by a candidate in another cell.

    A candidate is checked only against cells whose upper bounds are at least as large in every
    metric. When the metrics trade off, as in a large tier, only a few neighbouring cells qualify.
    """
    max_coords = array(*(F.max(col("point")[axis]) for axis in range(num_dims)))
    bounds = cells.ceilings(
        dict(candidates_df.groupBy("cell").agg(max_coords).collect()), num_dims
    )

    def build_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            point_idx, cell_ids = cells.reaching(as_matrix(batch["point"]), bounds)
            queries_pdf = batch.iloc[point_idx].assign(visited=cell_ids)
            yield queries_pdf[queries_pdf["cell"] != queries_pdf["visited"]]

    def find_dominated(
        queries_pdf: pd.DataFrame, cell_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if queries_pdf.empty or cell_pdf.empty:
            return pd.DataFrame()
        query_points = np.ascontiguousarray(as_matrix(queries_pdf["point"]).T)
        is_dominated = np.zeros(len(queries_pdf), dtype=bool)
        for cell_point in as_matrix(cell_pdf["point"])[:, :, None]:
            is_dominated |= (query_points <= cell_point).all(axis=0)
        return queries_pdf.loc[is_dominated, ["point", "cell"]]

    points_df = candidates_df.drop("tier")
    queries = points_df.mapInPandas(
        build_queries, f"{_CELL_POINT_SCHEMA}, visited long"
    ).groupBy("visited")
    return (
        queries.cogroup(points_df.groupBy("cell"))
        .applyInPandas(find_dominated, _CELL_POINT_SCHEMA)
        .distinct()
    )


def _compute_block_tiers(points: np.ndarray, num_tiers: int) -> np.ndarray:
    """Return the tier of each of a block's distinct points, or 0 if beyond ``num_tiers``."""
    # In descending rank-sum order, the first remaining point is non-dominated and prunes many.
    rank_sums = sum(np.unique(metric, return_inverse=True)[1] for metric in points.T)
    sorted_idx = np.argsort(-rank_sums)
    metrics = np.ascontiguousarray(points.T)
    tiers = np.zeros(len(points), dtype=np.int32)
    for tier in range(1, num_tiers + 1):
        remaining = sorted_idx[tiers[sorted_idx] == 0]
        while len(remaining):
            best = remaining[0]
            tiers[best] = tier
            remaining = remaining[
                reduce(or_, (metric[remaining] > metric[best] for metric in metrics))
            ]
    return tiers
