"""Partition a low-dimensional space into cells with roughly equal numbers of points.

This is multidimensional range partitioning: split values come from a bounded sample and affect
only load balancing, never results.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

_SAMPLES_PER_CELL = 32
_MAX_DEPTH = 15


def as_matrix(points: pd.Series) -> np.ndarray:
    """Stack a non-empty Series of coordinate arrays into a matrix with one row per point."""
    return np.stack(points.to_numpy())


@dataclass(frozen=True)
class Cells:
    """A k-d tree. Node n routes points <= its split value to node 2n and the rest to 2n + 1."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points_df: DataFrame, num_points: int, cell_size: int) -> "Cells":
        """Fit a tree to the ``point`` column, with about ``cell_size`` points per cell."""
        depth = min(math.ceil(math.log2(max(num_points / cell_size, 1))), _MAX_DEPTH)
        axes = np.zeros(2**depth, dtype=int)
        splits = np.full(2**depth, np.inf)
        fraction = min(_SAMPLES_PER_CELL * 2**depth / max(num_points, 1), 1.0)
        sample = (
            points_df.select("point").sample(fraction, seed=0).collect()
            if depth
            else []
        )
        stack = [(1, np.array([row.point for row in sample], dtype=float))]
        while stack:
            node, node_points = stack.pop()
            if node < 2 ** depth and len(node_points) > 1:
                axes[node], splits[node] = _find_best_split(node_points)
                above = node_points[:, axes[node]] > splits[node]
                stack += [
                    (2 * node, node_points[~above]),
                    (2 * node + 1, node_points[above]),
                ]
        return cls(depth, axes, splits)

    def overlapping(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return box indices and cell IDs for each overlap of a [low, high] box with a cell."""
        box_idx = np.arange(len(low))
        nodes = np.ones(len(low), dtype=int)
        for _ in range(self.depth):
            axes, splits = self.axes[nodes], self.cuts[nodes]
            below = low[box_idx, axes] <= splits
            above = high[box_idx, axes] > splits
            box_idx = np.concatenate([box_idx[below], box_idx[above]])
            nodes = np.concatenate([2 * nodes[below], 2 * nodes[above] + 1])
        return box_idx, nodes

    def ceilings(
        self, cell_bounds: Mapping[int, Sequence[int]], num_dims: int
    ) -> np.ndarray:
        """Return the per-axis upper bounds of every node, given those of the non-empty cells."""
        upper_bounds = np.full(
            (2 ** (self.depth + 1), num_dims), np.iinfo(np.int64).min
        )
        for cell, bounds in cell_bounds.items():
            upper_bounds[cell] = bounds
        for node in reversed(range(1, 2**self.depth)):
            upper_bounds[node] = upper_bounds[2 * node : 2 * node + 2].max(axis=0)
        return upper_bounds

    def reaching(
        self, points: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point indices and cell IDs where the cell's upper bounds are all >= the point."""
        point_idx = np.arange(len(points))
        nodes = np.ones(len(points), dtype=int)
        for _ in range(self.depth):
            point_idx = np.tile(point_idx, 2)
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
            in_bounds = (bounds[nodes] >= points[point_idx]).all(axis=1)
            point_idx = point_idx[in_bounds]
            nodes = nodes[in_bounds]
        return point_idx, nodes

    def cell_of(self, point_col: str) -> Column:
        """Return the ID of the cell that contains each row's point."""

        @pandas_udf("long")
        def find_cell(points: pd.Series) -> pd.Series:
            coordinates = as_matrix(points)
            point_idx, cell_ids = self.overlapping(coordinates, coordinates)
            return pd.Series(cell_ids[np.argsort(point_idx)])

        return find_cell(point_col)


def _find_best_split(points: np.ndarray) -> tuple[int, float]:
    """Return the axis and value of the best median split, scored by spread and balance."""
    medians = np.median(points, axis=0)
    spread = np.abs(points - medians).mean(axis=0)
    splits = np.where(
        (points > medians).any(axis=0), medians, np.nextafter(medians, -np.inf)
    )
    fraction_above = (points > splits).mean(axis=0)
    axis = int(np.argmax(spread * np.minimum(fraction_above, 1 - fraction_above) ** 2))
    return axis, splits[axis]
