"""Exact k-nearest-neighbour search in low dimensions, without comparing all pairs.

Points are partitioned into small cells. A point's neighbours within its own cell give an upper
bound on the distance to its true neighbours, so only cells within that radius are searched.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from viewledger.operators.cells import Cells, as_matrix
from viewledger.operators.joins import lookup
from viewledger.operators.picks import top_per_group
from viewledger.scratch import checkpoint

CELL_SIZE = 512

_DISTANCES_PER_BLOCK = 1 << 20

# Widens the search radius enough to cover floating-point error in distances.
_TOLERANCE_FACTOR = 1 + 1e-9


def nearest_neighbours(
    points_df: DataFrame, k: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return id, place, neighbour and distance for the ``k`` nearest neighbours of each point.

    ``points_df`` must be deterministic, with a unique string ``id`` and a ``point`` array of
    doubles. ``place`` is the 1-based rank by Euclidean distance, with ties broken by ID. A row is
    never its own neighbour.

    Duplicate points are queried once. Only their k + 1 smallest IDs can appear as neighbours, so a
    cell holds at most that many copies of any point.
    """
    limit = k + 1
    candidates_df = checkpoint(
        top_per_group(points_df, ["point"], ["id"], limit, "copy")
    )
    cells = Cells.fit(candidates_df, candidates_df.count(), cell_size)
    indexed_df = candidates_df.withColumn("cell", cells.cell_of("point"))

    def build_queries(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        query_points = cell_pdf["point"][cell_pdf["copy"] == 1]
        centres = as_matrix(query_points)
        radii = np.full(len(query_points), np.inf)
        if len(cell_pdf) >= limit:
            for block, distances in _distance_blocks(
                centres, as_matrix(cell_pdf["point"])
            ):
                radii[block] = (
                    np.partition(distances, k, axis=1)[:, k] * _TOLERANCE_FACTOR
                )
        idx, cell_ids = cells.overlapping(
            centres - radii[:, None], centres + radii[:, None]
        )
        return pd.DataFrame(
            {
                "origin": query_points.to_numpy()[idx],
                "radius": radii[idx],
                "visited": cell_ids,
            }
        )

    def search_cell(queries_pdf: pd.DataFrame, cell_pdf: pd.DataFrame) -> pd.DataFrame:
        if queries_pdf.empty or cell_pdf.empty:
            return pd.DataFrame()
        return pd.concat(
            _nearest_in_cell(queries_pdf, cell_pdf.sort_values("id"), limit)
        )

    queries_df = indexed_df.groupBy("cell").applyInPandas(
        build_queries, "origin array<double>, radius double, visited long"
    )
    matches_df = (
        queries_df.groupBy("visited")
        .cogroup(indexed_df.groupBy("cell"))
        .applyInPandas(
            search_cell, "point array<double>, distance double, neighbour string"
        )
    )
    nearest_df = (
        top_per_group(matches_df, ["point"], ["distance", "neighbour"], limit, "place")
        .groupBy("point")
        .agg(sort_array(collect_list(struct("distance", "neighbour"))).alias("nearest"))
    )
    neighbours = F.slice(
        F.filter("nearest", lambda x: x["neighbour"] != col("id")), 1, k
    )
    return (
        lookup(points_df, nearest_df, ["point"], "inner")
        .select("id", posexplode(neighbours).alias("index", "found"))
        .select(
            "id", (col("index") + 1).alias("place"), "found.neighbour", "found.distance"
        )
    )


def _nearest_in_cell(
    queries_pdf: pd.DataFrame, cell_pdf: pd.DataFrame, limit: int
) -> Iterator[pd.DataFrame]:
    """Yield up to ``limit`` nearest points in the cell within each query's search radius."""
    query_points = queries_pdf["origin"].to_numpy()
    radii = queries_pdf["radius"].to_numpy()
    blocks = _distance_blocks(
        as_matrix(queries_pdf["origin"]), as_matrix(cell_pdf["point"])
    )
    for block, distances in blocks:
        query_idx, candidate_idx = np.nonzero(distances <= radii[block, None])
        matches_pdf = pd.DataFrame(
            {
                "point": query_points[block][query_idx],
                "distance": distances[query_idx, candidate_idx],
                "neighbour": cell_pdf["id"].to_numpy()[candidate_idx],
            },
            index=query_idx,
        )
        yield matches_pdf.sort_values("distance", kind="stable").groupby(level=0).head(
            limit
        )


def _distance_blocks(
    queries: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the query-to-target distance matrix in blocks of rows to bound memory use."""
    block_size = max(_DISTANCES_PER_BLOCK // len(targets), 1)
    for start in range(0, len(queries), block_size):
        block = slice(start, start + block_size)
        squared_distances = sum(
            (query[:, None] - target) ** 2
            for query, target in zip(queries[block].T, targets.T)
        )
        yield block, np.sqrt(squared_distances)
